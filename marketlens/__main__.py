"""Run one query or job from the command line.

    python -m marketlens QUERY SOURCE_DIR [--set NAME=VALUE ...] [--out PATH] [--format parquet|csv|json] [--show N]
    python -m marketlens --list

QUERY is a function name from ``marketlens.plans`` (baskets, listings,
measurements, their jobs) or ``marketlens.streaming.queries``; SOURCE_DIR
holds the ``<table>.parquet`` inputs. The result is written to ``--out`` or
its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import os
import re

from pyspark import SparkConf
from pyspark.sql import SparkSession

from marketlens.plans.baskets import jobs as basket_jobs
from marketlens.plans.baskets import queries as basket_queries
from marketlens.plans.listings import jobs as listing_jobs
from marketlens.plans.listings import queries as listing_queries
from marketlens.plans.measurements import jobs as measurement_jobs
from marketlens.plans.measurements import queries as measurement_queries
from marketlens.session import local_session
from marketlens.streaming import queries as streaming_queries

MODULES = [
    basket_queries,
    basket_jobs,
    listing_queries,
    listing_jobs,
    measurement_queries,
    measurement_jobs,
    streaming_queries,
]


def find_query(name: str):
    """The public function called ``name`` taking (spark, source_dir, ...)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                return fn
    raise SystemExit(f"unknown query: {name}")


def query_names() -> list[str]:
    """Every query and job the command line can run."""
    names = set()
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                    names.add(name)
    return sorted(names)


def command_session() -> SparkSession:
    """The session that ``spark-submit`` configures, or a local one if no master is set."""
    if SparkConf().contains("spark.master") or os.environ.get("MASTER"):
        return SparkSession.builder.appName("marketlens").getOrCreate()
    return local_session()


def job_parameters(given: list[str]) -> dict[str, object]:
    """``name=value`` pairs as keyword arguments; whole numbers, true and false become values."""
    known = {"true": True, "false": False}
    pairs = [p.split("=", 1) for p in given]
    return {name: int(value) if re.fullmatch(r"-?\d+", value) else known.get(value, value) for name, value in pairs}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true", help="list the queries and jobs, then exit")
    parser.add_argument("query", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as out_dir, cutoff, k or model_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(query_names()))
        return
    if not args.query or not args.source_dir:
        parser.error("give a QUERY and a SOURCE_DIR, or --list")
    spark = command_session()
    df = find_query(args.query)(spark, args.source_dir, **job_parameters(args.set))
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        elif args.format == "json":
            writer.json(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
