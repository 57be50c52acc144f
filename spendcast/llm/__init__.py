"""Operators that prepare text and vectors for training language models.

Each module is one operator over a DataFrame, plus a thin job function
taking (spark, tables_dir) that applies it to the whole table it is meant
for. Nothing outside this package imports it.
"""
