"""Columns shared by the operators on embedding tables (vec_id, embedding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))  # NaN counts as largest
    return F.coalesce(F.size(embedding) > 0, F.lit(False)) & F.coalesce(F.forall(embedding, finite), F.lit(False))
