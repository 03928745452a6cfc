"""Streaming swap deduplication that handles replays, late arrivals and chain reorgs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradegrain.functions.sql import named, struct_of
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.operators.joins import materialize_distinct_keys, filter_by_keys
from tradegrain.plans.staging import winning_copies
from tradegrain.schemas import SWAP_KEY, TRANSACTION_KEY
from tradegrain.sources.segmented import BlockRange
from tradegrain.streaming.runner import SegmentedJob


class SwapDeduplicationJob(SegmentedJob):
    """A streaming job that maintains a deduplicated table with one row per swap.

    The state store holds only the min and max block number of each transaction, not full rows. Each batch
    uses these ranges to locate the existing swaps of its transactions without a full table scan.
    """

    def _merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Union and deduplicate the existing and incoming rows of the batch's transactions."""
        return winning_copies(existing.unionByName(incoming))

    def _follow(
        self,
        swap_versions: DataFrame,
        on_change: Callable[[list[BlockRange]], None] | None = None,
    ) -> StreamingQuery:
        """Upsert each micro-batch into the swap table and call `on_change` with the block ranges that may have changed."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            block_ranges = self._swaps.spans_of(
                batch, "block_number", "coalesce(last_block, block_number)"
            )
            # Check the batch ID so that a batch replayed after a restart is not merged twice.
            if block_ranges and self._swaps.notes().get("batch_id") != batch_id:
                incoming = batch.filter("last_block IS NULL").drop("last_block")
                existing = filter_by_keys(
                    self._swaps.locate(block_ranges),
                    materialize_distinct_keys(incoming, TRANSACTION_KEY),
                )
                self._swaps.revise(
                    existing,
                    self._merge(existing.select(incoming.columns), incoming),
                    batch_id=batch_id,
                )
            if block_ranges and on_change:
                on_change(block_ranges)

        return self._for_each_batch(
            swap_versions.unionByName(
                _track_tx_block_ranges(swap_versions), allowMissingColumns=True
            ),
            upsert_batch,
        )


def _track_tx_block_ranges(swap_versions: DataFrame) -> DataFrame:
    """Return a stream of block ranges (`block_number` to `last_block`) for transactions seen in multiple blocks.

    Hash collisions are safe because they only widen a range.
    """
    by_transaction = swap_versions.groupBy(
        "chain", *named(transaction="xxhash64(tx_hash)")
    )
    block_ranges = by_transaction.agg(
        *named(first_block="min(block_number)", last_block="max(block_number)")
    )
    return block_ranges.filter("first_block < last_block").selectExpr(
        "chain", "first_block AS block_number", "last_block"
    )


class CurrentSwapsJob(SwapDeduplicationJob):
    """Maintains the latest version and delivery count of each swap."""

    _VALUES = (
        "pool_address",
        "trader",
        "direction",
        "amount_sold_raw",
        "amount_bought_raw",
    )

    def start(self, logs: DataFrame, config: PoolConfig) -> list[StreamingQuery]:
        swaps = decode_logs(logs, config.frozen_pools())
        swap_versions = swaps.selectExpr(
            *SWAP_KEY, "block_number", "log_id", *self._VALUES, "1L AS deliveries"
        )
        self._swaps.ensure(swap_versions.schema)
        return [self._follow(swap_versions)]

    def read(self) -> DataFrame:
        id_columns = ("chain", "tx_hash", "log_index", "log_id", "block_number")
        return self._swaps.read().selectExpr(*id_columns, *self._VALUES, "deliveries")

    def _merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        latest_expr = f"max({struct_of(['block_number', 'log_id', *self._VALUES])})"
        swaps = (
            existing.unionByName(incoming)
            .groupBy(*SWAP_KEY)
            .agg(*named(best=latest_expr, deliveries="sum(deliveries)"))
        )
        return swaps.selectExpr(*SWAP_KEY, "best.*", "deliveries")
