"""Incremental batch ingestion: write each active pool's new finalized swaps and advance its checkpoint."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, with_columns
from tradegrain.functions.words import parse_hex_quantity
from tradegrain.ingest.checkpoints import CheckpointTable
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_triaged
from tradegrain.ingest.ranges import prune_logs_to_ranges, plan_ranges
from tradegrain.ingest.triage import IS_MALFORMED, QUARANTINE_RECORD, triage_logs
from tradegrain.sources.scratch import materialize, scratch_scope
from tradegrain.sources.stores import Quarantine, SwapStore

_NO_WINDOW = -1


def backfill(
    logs: DataFrame,
    config: PoolConfig,
    chain_tips: DataFrame,
    store: SwapStore,
    checkpoints: CheckpointTable,
    quarantine: Quarantine,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the pending block ranges of all pools and return the planned ranges with a `run_date` column.

    Logs are scanned once. Swaps are then written one block window at a time, with a checkpoint after each.
    An interrupted run can be restarted and resumes from its incomplete window. Writes are at-least-once:
    that window's swaps may be written again, and staging deduplicates them.
    """
    config.validate(strict)
    date_literal = f"DATE '{run_date or datetime.now(UTC).date()}'"
    # Materialize the ranges so checkpoints cannot get ahead of the written swaps if a chain tip advances mid-run.
    ranges = materialize(
        with_columns(
            plan_ranges(config, chain_tips, checkpoints.read()), run_date=date_literal
        )
    )
    window_blocks = config.settings.window_blocks
    with scratch_scope(logs.sparkSession):
        triaged = triage_logs(
            prune_logs_to_ranges(logs, ranges), config.pool_lookup(ranges)
        )
        block = parse_hex_quantity("block_number_hex")
        filtered_logs = triaged.filter(
            f"{IS_MALFORMED} OR verdict = 'swap' AND {block} BETWEEN from_block AND to_block"
        )
        window_expr = f"IF({IS_MALFORMED}, {_NO_WINDOW}, ({block} - from_block) DIV {window_blocks})"
        windowed = materialize(
            with_columns(filtered_logs, window_no=window_expr),
            partition_by=["window_no"],
        )
        quarantine.add(
            windowed.filter(f"window_no = {_NO_WINDOW}")
            .selectExpr(QUARANTINE_RECORD)
            .select("rejected.*"),
            "log_id",
        )

        nonempty_windows = {
            window_no
            for (window_no,) in windowed.select("window_no").distinct().collect()
        } - {_NO_WINDOW}
        (last_window,) = ranges.selectExpr(
            f"greatest(max((to_block - from_block) DIV {window_blocks}), 0)"
        ).first()
        # Skipped empty windows are covered by the next processed window's checkpoint.
        for window_no in sorted({0, *nonempty_windows, last_window}):
            if window_no in nonempty_windows:
                swaps = decode_triaged(
                    windowed.filter(f"window_no = {window_no}"),
                    f"{date_literal} AS ingested_date",
                )
                store.append(swaps, allow_empty=True)
            checkpoints.advance(
                with_columns(
                    ranges, to_block=_window_end_block(f"{window_no}L", window_blocks)
                )
            )
    return ranges


def window_statistics(
    ranges: DataFrame, window_blocks: int, store: SwapStore
) -> DataFrame:
    """Count the stored rows in each block window of the 'due' ranges, including empty windows."""
    due_ranges = ranges.filter("status = 'due'")
    swaps = (
        store.read()
        .selectExpr("pool AS pool_address", "block_number")
        .join(due_ranges, "pool_address")
    )
    event_counts = (
        swaps.filter("block_number BETWEEN from_block AND to_block")
        .groupBy(
            "pool_address",
            *named(window_no=f"(block_number - from_block) DIV {window_blocks}"),
        )
        .agg(*named(events="count(*)"))
    )
    windows = due_ranges.selectExpr(
        "*",
        f"explode(sequence(0, (to_block - from_block) DIV {window_blocks})) AS window_no",
    )
    return windows.join(event_counts, ["pool_address", "window_no"], "left").selectExpr(
        "chain",
        "pool_address",
        "window_no",
        f"from_block + {window_blocks} * window_no AS window_from",
        f"{_window_end_block('window_no', window_blocks)} AS window_to",
        "coalesce(events, 0) AS events",
    )


def run_statistics(
    ranges: DataFrame, store: SwapStore, checkpoints: CheckpointTable
) -> DataFrame:
    """Return the stored row count, min and max block, and pool checkpoint for each range of a completed run."""
    swaps = store.read().selectExpr(
        "pool AS pool_address", "ingested_date AS run_date", "block_number"
    )
    event_stats = (
        swaps.join(ranges, ["pool_address", "run_date"])
        .filter("block_number BETWEEN from_block AND to_block")
        .groupBy("pool_address")
        .agg(
            *named(
                events="count(*)",
                min_block="min(block_number)",
                max_block="max(block_number)",
            )
        )
    )
    pool_stats = ranges.join(event_stats, "pool_address", "left").join(
        checkpoints.read(), "pool_address", "left"
    )
    return pool_stats.selectExpr(
        "chain",
        "pool_address",
        "protocol",
        "status",
        "from_block",
        "to_block",
        "chunks",
        "coalesce(events, 0) AS events",
        "min_block",
        "max_block",
        "last_block",
    )


def _window_end_block(window_no: str, width: int) -> str:
    return f"least(from_block + {width} * ({window_no} + 1) - 1, to_block)"
