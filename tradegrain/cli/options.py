"""Shared CLI options and helpers that resolve them to input tables and configuration objects."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradegrain.errors import ConfigError
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.landing import LandedTable
from tradegrain.schemas import TABLE_SCHEMAS
from tradegrain.settings import DustLimits, IngestSettings
from tradegrain.sources.json_files import NODE_HEADERS, NODE_LOGS, read_checkpoint_files
from tradegrain.sources.segmented import DEFAULT_SEGMENT_ROWS
from tradegrain.sources.tables import read_parquet, table_location
from tradegrain.sources.yaml_files import read_chain_list, read_pool_list

Run = Callable[[SparkSession, Namespace], None]
OptionAdder = Callable[[ArgumentParser], None]

# Tables that also accept non-Parquet input: table name -> (file extensions, reader).
_NON_PARQUET_READERS = {
    "pools": ((".yaml", ".yml"), read_pool_list),
    "chains": ((".yaml", ".yml"), read_chain_list),
    "pool_checkpoints": ((".json",), read_checkpoint_files),
}
_LANDED_FORMATS = {"raw_logs": NODE_LOGS, "block_headers": NODE_HEADERS}


def add_command(
    subparsers: Any, name: str, handler: Run, *shared_options: OptionAdder
) -> ArgumentParser:
    """Register a subcommand, using the docstring of `handler` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in shared_options:
        add_options(parser)
    return parser


def table_options(*table_names: str) -> OptionAdder:
    """Return a function that adds `--data` for the input directory and a location override for each table."""

    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--data",
            metavar="FOLDER",
            help="folder that holds input tables as <name>.parquet",
        )
        for name in table_names:
            extensions, _ = _NON_PARQUET_READERS.get(name, ((), None))
            formats = ", *".join(["Parquet", *extensions])
            parser.add_argument(
                _option_flag(name),
                metavar="LOCATION",
                help=f"the table {name} ({formats}), if not in --data",
            )

    return add_options


def input_location(args: Namespace, name: str) -> str:
    if location := getattr(args, name):
        return location
    if args.data is None:
        raise ConfigError(f"give {_option_flag(name)} or --data")
    return table_location(args.data, name)


def read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    location = input_location(args, name)
    if (
        name in _LANDED_FORMATS
        and (
            landing_table := LandedTable(spark, location, _LANDED_FORMATS[name])
        ).exists()
    ):
        return landing_table.read()
    extensions, reader = _NON_PARQUET_READERS.get(name, ((), None))
    return (
        reader(spark, location)
        if location.endswith(extensions)
        else read_parquet(spark, location, TABLE_SCHEMAS[name])
    )


def warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", metavar="FOLDER", required=True, help="root folder of the stores"
    )


def out_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", metavar="FOLDER", required=True, help="folder that takes the output"
    )


def strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a faulty pool or a failed data check",
    )


def segment_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--segment-rows",
        type=int,
        default=DEFAULT_SEGMENT_ROWS,
        metavar="ROWS",
        help="most rows per file; an update rewrites the files in which a row changes (%(default)s)",
    )


def ingest_options(parser: ArgumentParser) -> None:
    defaults = IngestSettings()
    for name, help_text in (
        ("lookback", "blocks to ingest for a pool without a checkpoint"),
        (
            "confirmations",
            "depth at which a block is final, on chains whose own value is 0",
        ),
        ("chunk_size", "blocks per chunk of a range"),
        ("window_blocks", "blocks after which a backfill saves its progress"),
    ):
        parser.add_argument(
            _option_flag(name),
            type=int,
            default=getattr(defaults, name),
            metavar="BLOCKS",
            help=f"{help_text} (%(default)s)",
        )


def load_pool_config(spark: SparkSession, args: Namespace) -> PoolConfig:
    settings = IngestSettings(
        args.chunk_size, args.lookback, args.confirmations, args.window_blocks
    )
    return PoolConfig(
        read_input_table(spark, args, "pools"),
        read_input_table(spark, args, "chains"),
        settings,
    )


def dust_options(parser: ArgumentParser) -> None:
    defaults = DustLimits()
    parser.add_argument(
        "--dust-dollars",
        type=float,
        default=defaults.stable,
        help="a smaller trade is dust (%(default)s)",
    )
    parser.add_argument(
        "--dust-tokens",
        type=float,
        default=defaults.token,
        help="a trade smaller on both sides is dust (%(default)s)",
    )


def dust_limits(args: Namespace) -> DustLimits:
    return DustLimits(stable=args.dust_dollars, token=args.dust_tokens)


def print_rows(rows: Iterable[dict[str, Any]]) -> None:
    """Print rows as JSON Lines so the output is both human- and machine-readable."""
    for row in rows:
        print(json.dumps(row, default=str))


def print_dataframe(df: DataFrame) -> None:
    """Print a DataFrame as JSON Lines, fetching one partition at a time."""
    print_rows(row.asDict(recursive=True) for row in df.toLocalIterator())


def _option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
