"""Run one job from the command line.

    python -m spendcast <job> <tables_dir> [--param key=value ...] [--output path] [--show n]

The job's DataFrame is written as Parquet to ``--output`` (replacing it), or
its first rows are printed. Parameters are converted to the type that
the job declares (yes/no values as true or false, dates and times in ISO form).
"""

from __future__ import annotations

import argparse
import inspect

from spendcast.plans import drift, evaluation, experiments, feature_store, features, ingest, monitoring, outcomes, scoring, training
from spendcast.session import build_session
from spendcast.streaming import alarms, carts, events

MODULES = [features, feature_store, training, evaluation, scoring, experiments, drift, ingest, monitoring, outcomes, events, alarms, carts]


def available_jobs() -> dict:
    """Public functions taking (spark, tables_dir, ...) in the job modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def typed_params(job, pairs: list[str]) -> dict:
    """KEY=VALUE texts as keyword arguments of ``job``, in their declared types."""
    declared = inspect.signature(job).parameters
    out = {}
    for name, text in (p.split("=", 1) for p in pairs):
        if name not in declared:
            raise SystemExit(f"{job.__name__} has no parameter {name}")
        kind = str(declared[name].annotation).split(" | ")[0]
        if kind == "bool":
            if text.lower() not in ("true", "false"):
                raise SystemExit(f"{name} must be true or false")
            out[name] = text.lower() == "true"
        else:
            out[name] = {"int": int, "float": float}.get(kind, str)(text)
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="spendcast", description="Run a spendcast job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    params = typed_params(jobs[args.job], args.param)
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.tables_dir, **params)
    if isinstance(df, list):  # a live stream: its running queries
        spark.streams.awaitAnyTermination()
        return
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
