"""Burst and sandwich flags, published once a block has enough confirmations to be final."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradegrain.functions.sql import named
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.operators.groups import build_groupings
from tradegrain.plans import flags
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY
from tradegrain.sources.segmented import SegmentedTable, BlockRange
from tradegrain.streaming.winners import SwapDeduplicationJob

# Maps each chain to its highest finalized block number.
FinalizedBlockHeights = dict[str, int]


class FinalizedBlockFlagsJob(SwapDeduplicationJob):
    """Publish the swaps of finalized blocks with their block-level flags.

    A block is finalized once the chain's latest swap is at least `confirmations` blocks ahead of it. Newer
    swaps are buffered in the job's swap table. Late or moved swaps trigger corrections to already published rows.
    """

    def start(self, logs: DataFrame, config: PoolConfig) -> list[StreamingQuery]:
        pools = config.frozen_pools()
        raw_swaps = decode_logs(logs, pools).selectExpr(
            *SWAP_KEY, "block_number", "log_id", "pool_address", "direction"
        )
        self._swaps.ensure(raw_swaps.schema)
        self._published.ensure(_compute_block_flags(self._swaps.read(())).schema)
        confirmations = dict(
            pools.selectExpr("chain", "confirmations").distinct().collect()
        )
        return [self._follow(raw_swaps, partial(self._publish, confirmations))]

    def read(self) -> DataFrame:
        return self._published.read()

    @cached_property
    def _published(self) -> SegmentedTable:
        return self._table_like_swaps("flags")

    def _publish(
        self, confirmations: dict[str, int], changed_ranges: list[BlockRange]
    ) -> None:
        previous_heights: FinalizedBlockHeights = self._published.notes().get(
            "final_blocks", {}
        )
        finalized_heights = dict(previous_heights)
        for chain, _, latest_block in changed_ranges:
            finalized_heights[chain] = max(
                latest_block - confirmations[chain], finalized_heights.get(chain, -1)
            )
        newly_finalized = [
            BlockRange(chain, previous_heights.get(chain, -1) + 1, block)
            for chain, block in finalized_heights.items()
        ]
        clamped_ranges = (
            BlockRange(chain, first, min(last, finalized_heights[chain]))
            for chain, first, last in changed_ranges + newly_finalized
        )
        if block_ranges := [r for r in clamped_ranges if r.first_block <= r.last_block]:
            self._published.revise(
                self._published.locate(block_ranges),
                _compute_block_flags(self._swaps.read(block_ranges)),
                final_blocks=finalized_heights,
            )


def _compute_block_flags(swaps: DataFrame) -> DataFrame:
    (by_block,) = build_groupings(swaps, SWAP_KEY, BLOCK_KEY)
    return by_block.attach(swaps, flags.block_window_spec()).select(
        "chain",
        "tx_hash",
        "log_index",
        "block_number",
        "pool_address",
        "same_block_pool_swap_count",
        "same_block_pool_tx_count",
        *named(**flags.BLOCK_FLAGS),
    )
