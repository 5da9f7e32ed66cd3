"""Command line: list the named queries or run one over a source folder.

    python -m salesmart list
    python -m salesmart run monthly_sales /data/raw --show 20
    python -m salesmart run warehouse_build /data/raw --output /data/reports/build
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from salesmart import jobs


def named_queries() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or not inspect.isfunction(fn):
            continue
        sig = inspect.signature(fn)
        returns = sig.return_annotation
        if (list(sig.parameters) == ["spark", "source_dir"] and fn.__module__ == jobs.__name__
                and returns in ("DataFrame", DataFrame)):
            out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("name")
    run.add_argument("source_dir", help="folder holding the raw tables as <name>.parquet")
    run.add_argument("--output", help="write the result as Parquet to this path (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    queries = named_queries()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'python -m salesmart list'")

    from pyspark.sql import SparkSession

    from salesmart.config import tune_session

    spark = SparkSession.builder.appName(f"salesmart-{args.name}").getOrCreate()
    tune_session(spark)
    df = queries[args.name](spark, args.source_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
