"""Command-line interface with one subcommand per job.

The exit status is 0 on success, 1 if a data quality check fails, and 2 if the job fails for any other reason.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tradegrain.cli import analysis, audits, ingest, queries, streams, warehouse
from tradegrain.errors import ChecksFailed, TradegrainError
from tradegrain.session import build_session
from tradegrain.sources.scratch import scratch_scope

log = logging.getLogger("tradegrain")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tradegrain",
        description="Turn swap logs into one flagged trade table and its reports.",
        epilog="Arguments can be kept in a file, one per line, and passed as @file.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (ingest, warehouse, audits, analysis, streams, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except ChecksFailed as error:
        log.error("failed checks: %s", error)
        return 1
    except TradegrainError as error:
        log.error("%s", error)
        return 2
    except Exception:
        log.exception("the job failed")
        return 2
    return 0
