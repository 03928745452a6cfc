"""CLI commands for ingesting logs and block headers from blockchain nodes."""

from argparse import Namespace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from tradegrain.cli import options
from tradegrain.cli.options import (
    add_command,
    read_input_table,
    print_dataframe,
    print_rows,
    table_options,
)
from tradegrain.ingest import backfill, enrich, landing
from tradegrain.ingest.config import valid_chains
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.headers import invalid_headers
from tradegrain.ingest.ranges import RANGE_COLUMNS, build_log_requests, plan_ranges
from tradegrain.sources.json_files import NODE_HEADERS, NODE_LOGS
from tradegrain.sources.segmented import SegmentedTable
from tradegrain.sources.stores import BlockStore, SwapStore
from tradegrain.warehouse import merges
from tradegrain.warehouse.layout import Warehouse

_NODE_FORMATS = {"logs": NODE_LOGS, "headers": NODE_HEADERS}


def add_commands(subparsers: Any) -> None:
    config_options = (options.ingest_options, options.strict_option)
    add_command(
        subparsers,
        "validate-config",
        _validate_config,
        table_options("pools", "chains"),
        *config_options
    )

    land_parser = add_command(subparsers, "land", _land, options.out_option)
    land_parser.add_argument("kind", choices=_NODE_FORMATS)
    land_parser.add_argument("source", help="file, folder or pattern of JSON lines")
    chain_group = land_parser.add_mutually_exclusive_group()
    chain_group.add_argument(
        "--chain",
        help="chain of all lines; otherwise the one that a file's folder is named after",
    )
    chain_group.add_argument(
        "--stamped",
        action="store_true",
        help="the lines bring their own id, chain and fetched_at",
    )

    input_options = table_options("pools", "chains", "chain_tips")
    plan_parser = add_command(
        subparsers,
        "plan",
        _plan,
        options.warehouse_option,
        input_options,
        options.ingest_options,
    )
    plan_parser.add_argument(
        "--requests",
        metavar="FOLDER",
        help="new folder for one JSON line per chunk to fetch",
    )

    input_options = table_options("raw_logs", "pools", "chains", "chain_tips")
    backfill_parser = add_command(
        subparsers,
        "backfill",
        _backfill,
        options.warehouse_option,
        input_options,
        *config_options
    )
    backfill_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="day to store the swaps under (today, UTC)",
    )

    input_options = table_options("block_headers", "chains")
    enrich_parser = add_command(
        subparsers,
        "enrich-blocks",
        _enrich_blocks,
        options.warehouse_option,
        input_options,
    )
    enrich_parser.add_argument(
        "--swaps",
        metavar="FOLDER",
        help="swap store to read instead of the warehouse's",
    )
    enrich_parser.add_argument(
        "--blocks",
        metavar="FOLDER",
        help="block store to write instead of the warehouse's",
    )

    output_options = (options.out_option, options.segment_option)
    input_options = table_options("raw_logs", "pools", "chains")
    add_command(
        subparsers,
        "merge-swaps",
        _merge_swaps,
        input_options,
        options.ingest_options,
        *output_options
    )
    add_command(
        subparsers,
        "merge-headers",
        _merge_headers,
        table_options("block_headers"),
        *output_options
    )


def _validate_config(spark: SparkSession, args: Namespace) -> None:
    """Validate the configuration and report whether each pool is ingested or why it is skipped."""
    config = options.load_pool_config(spark, args)
    print_dataframe(config.report())
    config.validate(args.strict)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Append new JSON lines from nodes to a typed landing table and print total loaded and quarantined row counts."""
    landing_table = landing.LandedTable(spark, args.out, _NODE_FORMATS[args.kind])
    landing_table.land(args.source, args.chain, args.stamped)
    print_rows(
        [
            {
                "loaded": landing_table.read().count(),
                "quarantined": landing_table.quarantined().count(),
            }
        ]
    )


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Print the finalized block range pending ingestion for each active pool."""
    config = options.load_pool_config(spark, args)
    checkpoints = Warehouse(spark, args.warehouse).checkpoints.read()
    config.validate()
    ranges = plan_ranges(
        config, read_input_table(spark, args, "chain_tips"), checkpoints
    )
    print_dataframe(ranges.selectExpr(*RANGE_COLUMNS))
    if args.requests:
        build_log_requests(ranges, args.chunk_size).write.json(args.requests)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Ingest new finalized swaps for each active pool and advance its checkpoint."""
    warehouse = Warehouse(spark, args.warehouse)
    config = options.load_pool_config(spark, args)
    chain_tips = read_input_table(spark, args, "chain_tips")
    logs = read_input_table(spark, args, "raw_logs")
    ranges = backfill.backfill(
        logs,
        config,
        chain_tips,
        warehouse.swaps,
        warehouse.checkpoints,
        warehouse.log_quarantine,
        args.run_date,
        args.strict,
    )
    print_dataframe(
        backfill.run_statistics(ranges, warehouse.swaps, warehouse.checkpoints)
    )


def _enrich_blocks(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each chain's block metadata using the headers of the blocks that contain its swaps."""
    warehouse = Warehouse(spark, args.warehouse)
    swap_store = SwapStore(spark, args.swaps) if args.swaps else warehouse.swaps
    block_store = BlockStore(spark, args.blocks) if args.blocks else warehouse.blocks
    headers = read_input_table(spark, args, "block_headers")
    chains = valid_chains(read_input_table(spark, args, "chains"))
    warehouse.header_quarantine.add(invalid_headers(headers), "header_id")
    print_rows(enrich.enrich_blocks(swap_store.read(), headers, chains, block_store))


def _merge_swaps(spark: SparkSession, args: Namespace) -> None:
    """Decode logs and upsert them into a table with one row per swap."""
    swaps = decode_logs(
        read_input_table(spark, args, "raw_logs"),
        options.load_pool_config(spark, args).pool_lookup(),
    )
    merge_result = merges.merge_swaps(
        SegmentedTable(spark, args.out, args.segment_rows), swaps
    )
    print_dataframe(merge_result.groupBy("action").count())


def _merge_headers(spark: SparkSession, args: Namespace) -> None:
    """Upsert headers into a table with one row per block."""
    headers = read_input_table(spark, args, "block_headers")
    merges.merge_headers(SegmentedTable(spark, args.out, args.segment_rows), headers)
