"""CLI command for running a named query."""

from argparse import Namespace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tradegrain.catalog import Query, named_queries


def add_commands(subparsers: Any) -> None:
    query_parser = subparsers.add_parser(
        "query", help="Run one step, study or view over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(
        title="queries", metavar="NAME", required=True
    )
    for name, query in named_queries().items():
        parser = query_subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        parser.add_argument(
            "--data", metavar="FOLDER", required=True, help="folder of input tables"
        )
        parser.add_argument(
            "--out",
            metavar="FOLDER",
            help="new folder for the whole result; without it, a preview",
        )
        parser.set_defaults(run=partial(_run, query))


def _run(query: Query, spark: SparkSession, args: Namespace) -> None:
    result = query(spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)
