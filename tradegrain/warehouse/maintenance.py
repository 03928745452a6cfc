"""Partition statistics and compaction for the swap store."""

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named
from tradegrain.plans.staging import winning_copies
from tradegrain.sources.stores import SWAP_PARTITION_COLUMNS, SwapStore


def describe_partitions(store: SwapStore) -> DataFrame:
    """Return the row count, distinct swap count and block range of each partition."""
    return (
        store.read()
        .groupBy(*SWAP_PARTITION_COLUMNS)
        .agg(
            *named(
                row_count="count(*)",
                swap_count="count(DISTINCT tx_hash, log_index)",
                min_block="min(block_number)",
                max_block="max(block_number)",
            )
        )
    )


def compact(store: SwapStore) -> DataFrame:
    """Deduplicate swaps and compact small files, leaving retained rows unchanged in their original partitions.

    The old version stays intact and current until the rewrite completes. Returns compaction statistics per pool.
    """
    original_swaps = store.read()
    store.rewrite(winning_copies(original_swaps))
    before_and_after = original_swaps.selectExpr(
        *SWAP_PARTITION_COLUMNS, "false AS kept"
    ).union(store.read().selectExpr(*SWAP_PARTITION_COLUMNS, "true AS kept"))
    partition_counts = before_and_after.groupBy(*SWAP_PARTITION_COLUMNS).agg(
        *named(old="count_if(NOT kept)", new="count_if(kept)")
    )
    return partition_counts.groupBy("chain", "pool").agg(
        *named(
            rows_before="sum(old)",
            rows_after="sum(new)",
            folders_after="count_if(new > 0)",
        )
    )
