"""Run one job from the command line and write its result as Parquet.

    python -m plaza vip_customers /data/shop /data/out/vip min_orders=3 over=1000000
    spark-submit plaza/__main__.py add_order_lines /data/shop /data/out/outcomes output=/data/shop-after

Parameters are ``name=value``; values are Python literals (numbers, strings,
lists, None), dates as ``2025-06-30``. The result is written to a new path.
"""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import sys

from pyspark.sql import SparkSession

from plaza.jobs import all_jobs
from plaza.session import RECOMMENDED_CONF, ensure_checkpoint_dir
from plaza.sources.sinks import write_new


def parse_value(text: str):
    """A Python literal, an ISO date or datetime, or else the text itself."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        pass
    for parse in (dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="plaza", description="Run one plaza job and write its result.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source", help="folder holding one <table>.parquet per table")
    parser.add_argument("result", help="new path for the result table")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    args = parser.parse_args(argv)
    params = {}
    for item in args.params:
        name, _, value = item.partition("=")
        params[name] = parse_value(value)
    builder = SparkSession.builder.appName(f"plaza-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    write_new(jobs[args.job](spark, args.source, **params), args.result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
