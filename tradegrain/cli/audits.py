"""CLI commands for warehouse audits. Results can be large, so they are written as Parquet to a new directory."""

from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from tradegrain.cli import options
from tradegrain.cli.options import (
    add_command,
    read_input_table,
    load_pool_config,
    table_options,
)
from tradegrain.ingest.config import valid_chains
from tradegrain.warehouse import audits, maintenance
from tradegrain.warehouse.layout import Warehouse


def add_commands(subparsers: Any) -> None:
    audit_parser = subparsers.add_parser(
        "audit", help="Find what a warehouse holds twice or lacks."
    )
    audit_subparsers = audit_parser.add_subparsers(
        title="audits", metavar="AUDIT", required=True
    )
    shared_options = (options.warehouse_option, options.out_option)
    add_command(audit_subparsers, "folders", _audit_folders, *shared_options)
    add_command(audit_subparsers, "duplicates", _audit_duplicates, *shared_options)
    add_command(
        audit_subparsers,
        "reorgs",
        _audit_reorgs,
        *shared_options,
        table_options("chains")
    )
    add_command(
        audit_subparsers,
        "blocks",
        _blocks,
        *shared_options,
        table_options("block_headers")
    )
    add_command(
        audit_subparsers,
        "gaps",
        _audit_gaps,
        *shared_options,
        table_options("raw_logs", "pools", "chains"),
        options.ingest_options
    )


def _audit_folders(spark: SparkSession, args: Namespace) -> None:
    """Summarize the rows, swaps and blocks in each partition of the swap store."""
    maintenance.describe_partitions(
        Warehouse(spark, args.warehouse).swaps
    ).write.parquet(args.out)


def _audit_duplicates(spark: SparkSession, args: Namespace) -> None:
    """List duplicate swaps in the swap store."""
    audits.find_duplicate_swaps(
        Warehouse(spark, args.warehouse).swaps.read()
    ).write.parquet(args.out)


def _audit_reorgs(spark: SparkSession, args: Namespace) -> None:
    """Report each chain's share of swaps re-mined in a reorg even though ingestion waited for finality."""
    chains = valid_chains(read_input_table(spark, args, "chains"))
    audits.remined_swaps(
        Warehouse(spark, args.warehouse).swaps.read(), chains
    ).write.parquet(args.out)


def _blocks(spark: SparkSession, args: Namespace) -> None:
    """List blocks that contain stored swaps but are missing from the block store."""
    warehouse = Warehouse(spark, args.warehouse)
    headers = read_input_table(spark, args, "block_headers")
    audits.find_unenriched_blocks(
        warehouse.swaps.read(), warehouse.blocks.read(), headers
    ).write.parquet(args.out)


def _audit_gaps(spark: SparkSession, args: Namespace) -> None:
    """Count the swaps covered by each pool's checkpoint but missing from the swap store."""
    warehouse = Warehouse(spark, args.warehouse)
    logs = read_input_table(spark, args, "raw_logs")
    gaps = audits.find_store_gaps(
        warehouse.swaps.read(),
        logs,
        load_pool_config(spark, args),
        warehouse.checkpoints.read(),
    )
    gaps.write.parquet(args.out)
