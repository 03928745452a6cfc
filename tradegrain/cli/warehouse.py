"""CLI commands for building, publishing and maintaining warehouse tables."""

from argparse import Namespace
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import SparkSession

from tradegrain.cli import options
from tradegrain.cli.options import (
    add_command,
    dust_limits,
    read_input_table,
    print_dataframe,
    print_rows,
    table_options,
)
from tradegrain.dashboard.changes import publish_changes
from tradegrain.dashboard.panels import PANELS
from tradegrain.dashboard.snapshot import describe_snapshot, snapshot_marts
from tradegrain.errors import ChecksFailed
from tradegrain.plans.checks import check_swaps, describe_failures
from tradegrain.sources.published import PublishedTable, superseded
from tradegrain.sources.tables import materialize_summary
from tradegrain.warehouse import build, directed, loading, maintenance, refresh, repair
from tradegrain.warehouse.incremental import IncrementalTrades
from tradegrain.warehouse.layout import Warehouse, read_trade_table

_IMPORTED_TABLES = ("raw_swaps", "raw_blocks", "pool_checkpoints")


def add_commands(subparsers: Any) -> None:
    warehouse_option = options.warehouse_option
    dust_options = options.dust_options
    strict_option = options.strict_option
    add_command(
        subparsers,
        "adopt",
        _import_tables,
        warehouse_option,
        table_options(*_IMPORTED_TABLES),
    )
    add_command(subparsers, "load-raw", _load_raw, warehouse_option)
    add_command(
        subparsers, "build", _build, warehouse_option, dust_options, strict_option
    )
    add_command(subparsers, "check", _check, warehouse_option)
    update_parser = add_command(
        subparsers,
        "update-trades",
        _update_trades,
        warehouse_option,
        dust_options,
        options.segment_option,
    )
    update_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="start afresh, for instance with other dust limits",
    )
    add_command(subparsers, "snapshot", _publish_snapshot, warehouse_option)
    add_command(subparsers, "panel", _print_panel, warehouse_option).add_argument(
        "name", choices=PANELS
    )
    refresh_input_options = table_options(
        "raw_logs", "block_headers", "pools", "chains", "chain_tips"
    )
    add_command(
        subparsers,
        "refresh",
        _refresh,
        warehouse_option,
        refresh_input_options,
        options.ingest_options,
        dust_options,
        strict_option,
    )
    run_parser = add_command(
        subparsers, "run", _run, table_options("raw_logs", "chain_tips")
    )
    run_parser.add_argument(
        "config", help="folder with pipelines.yaml, pools.yaml and chains.yaml"
    )
    repair_input_options = table_options("raw_logs", "pools", "chains")
    repair_parser = add_command(
        subparsers,
        "repair",
        _repair,
        warehouse_option,
        repair_input_options,
        options.ingest_options,
        dust_options,
    )
    repair_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="day to store the swaps under (today, UTC)",
    )
    changes_parser = add_command(
        subparsers, "changes", _diff_trades, options.out_option
    )
    for side in ("old", "new"):
        changes_parser.add_argument(
            side, help=f"the {side} snapshot, marts or Parquet table of trades"
        )
    add_command(subparsers, "compact", _compact, warehouse_option)
    add_command(subparsers, "superseded", _list_superseded).add_argument(
        "table", help="root of a table or store"
    )


def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import swaps, blocks and checkpoints from earlier runs into a warehouse."""
    Warehouse(spark, args.warehouse).adopt(
        *(read_input_table(spark, args, name) for name in _IMPORTED_TABLES)
    )


def _load_raw(spark: SparkSession, args: Namespace) -> None:
    """Load the swap and block stores into two raw tables and print their row counts."""
    warehouse = Warehouse(spark, args.warehouse)
    print_dataframe(
        loading.describe_raw_tables(
            loading.load_raw_tables(warehouse.swaps, warehouse.blocks, warehouse.raw)
        )
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build, validate and publish the trade, volume and orderflow marts."""
    warehouse = Warehouse(spark, args.warehouse)
    marts = build.build_marts(
        warehouse.swaps.read(),
        warehouse.blocks.read(),
        warehouse.marts,
        dust_limits(args),
        args.strict,
    )
    print_dataframe(marts["volume_by_protocol"])


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run all data quality checks on the stored swaps and exit with status 1 if any fail."""
    check_results = materialize_summary(
        check_swaps(Warehouse(spark, args.warehouse).swaps.read())
    )
    print_dataframe(check_results)
    if failures := describe_failures(check_results):
        raise ChecksFailed(failures)


def _update_trades(spark: SparkSession, args: Namespace) -> None:
    """Update the incremental trade table from the swap store."""
    warehouse = Warehouse(spark, args.warehouse)
    trades = IncrementalTrades(
        warehouse.incremental_trades(args.segment_rows), dust_limits(args)
    )
    trades.catch_up(warehouse.swaps, warehouse.blocks, args.rebuild)
    print_rows([{"last_ingest_day": trades.last_ingest_day()}])


def _publish_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard tables from the marts and print their row counts."""
    warehouse = Warehouse(spark, args.warehouse)
    print_dataframe(
        describe_snapshot(snapshot_marts(warehouse.marts, warehouse.snapshot))
    )


def _print_panel(spark: SparkSession, args: Namespace) -> None:
    """Print a dashboard panel from the snapshot, in display order."""
    print_dataframe(PANELS[args.name](Warehouse(spark, args.warehouse).snapshot.read()))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest, enrich, build and publish in order, stopping at the first stage that fails."""
    snapshot = refresh.refresh(
        Warehouse(spark, args.warehouse),
        read_input_table(spark, args, "raw_logs"),
        read_input_table(spark, args, "block_headers"),
        options.load_pool_config(spark, args),
        read_input_table(spark, args, "chain_tips"),
        dust_limits(args),
        args.strict,
    )
    print_dataframe(refresh.describe_refresh(snapshot))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the ingestion and trade labelling pipelines defined in a YAML config directory."""
    logs = read_input_table(spark, args, "raw_logs")
    chain_tips = read_input_table(spark, args, "chain_tips")
    print_dataframe(directed.run_configured_pipelines(args.config, logs, chain_tips))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Restore swaps covered by the checkpoints but missing from the swap store, and update the trade table."""
    warehouse = Warehouse(spark, args.warehouse)
    logs = read_input_table(spark, args, "raw_logs")
    run_date = args.run_date or datetime.now(UTC).date()
    restored_swaps = repair.restore_missing_swaps(
        warehouse,
        logs,
        options.load_pool_config(spark, args),
        run_date,
        dust_limits(args),
    )
    print_dataframe(repair.describe_restored_swaps(restored_swaps))


def _diff_trades(spark: SparkSession, args: Namespace) -> None:
    """Write the row-level diff of two trade tables and print change counts per chain."""
    old_trades = read_trade_table(spark, args.old)
    new_trades = read_trade_table(spark, args.new)
    print_dataframe(
        publish_changes(old_trades, new_trades, PublishedTable(spark, args.out))
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the swap store into fewer files, dropping replayed duplicates and superseded rows."""
    print_dataframe(maintenance.compact(Warehouse(spark, args.warehouse).swaps))


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List paths no longer referenced by a table's current version, for cleanup by a retention job."""
    print_rows({"location": location} for location in superseded(spark, args.table))
