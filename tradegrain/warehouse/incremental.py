"""Incremental updates to the trade table from the swap and block stores."""

from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named
from tradegrain.operators.groups import build_groupings
from tradegrain.operators.joins import (
    materialize_distinct_keys,
    broadcast_or_materialize,
    filter_by_keys,
)
from tradegrain.plans.pricing import price_swaps
from tradegrain.plans.staging import stage_blocks, cast_swaps
from tradegrain.plans.trades import (
    select_canonical_columns,
    flag_blocks,
    flag_transactions,
    build_range_partitioned_trades,
)
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY, TRANSACTION_KEY
from tradegrain.settings import DustLimits
from tradegrain.sources.published import TableParts
from tradegrain.sources.scratch import materialize, scratch_scope
from tradegrain.sources.segmented import SegmentedTable, BlockRange
from tradegrain.sources.stores import BlockStore, SwapStore

# Stored with each trade so that later duplicates can be ranked against its source record.
_DELIVERY_COLUMNS = ("log_id", "ingested_date")

# Returns at least the stored blocks in the given ranges, or all blocks if passed None.
_BlockReader = Callable[[Collection[BlockRange] | None], DataFrame]


class IncrementalTrades:
    """A segmented table of canonical trades whose metadata tracks the dust limits and processed inputs.

    Data and metadata are committed together, and duplicates are resolved by rank rather than arrival order.
    Updates are therefore idempotent and safe to retry after an interruption.
    """

    def __init__(self, table: SegmentedTable, limits: DustLimits = DustLimits()):
        self._table = table
        self.limits = limits

    def read(self) -> DataFrame:
        return self._table.read().drop(*_DELIVERY_COLUMNS)

    def parts(self) -> TableParts:
        return self._table.parts(without=_DELIVERY_COLUMNS)

    def last_ingest_day(self) -> date | None:
        day = self._table.notes().get("last_ingest_day")
        return date.fromisoformat(day) if day else None

    def require_same_limits(self) -> None:
        self.limits.require_same(self._table.notes())

    def catch_up(
        self, swap_store: SwapStore, block_store: BlockStore, rebuild: bool = False
    ) -> None:
        """Process new files from both stores, regardless of their ingest date partition.

        Set `rebuild` for a full refresh from all files, which is required to change the dust limits.
        """
        metadata = {} if rebuild else self._table.notes()
        self.limits.require_same(metadata)
        new_swaps, appends = swap_store.read_beyond(metadata.get("appends", {}))
        previous_block_files = metadata.get("block_files", {})
        block_files = {
            name: list(block_range)
            for name, block_range in block_store.contents().items()
        }
        all_block_files = previous_block_files | block_files
        restated = {
            BlockRange(*all_block_files[name])
            for name in previous_block_files.keys() ^ block_files.keys()
        }
        if restated or appends != metadata.get("appends"):
            self._update(
                new_swaps,
                block_store.read,
                restated,
                rebuild,
                appends=appends,
                block_files=block_files,
            )

    def apply(self, new_swaps: DataFrame, raw_blocks: DataFrame) -> None:
        """Upsert raw swaps, which may be new, replayed, late-arriving or re-mined in a higher block."""
        self.require_same_limits()
        self._update(
            new_swaps, lambda _block_ranges: raw_blocks, restated=(), rebuild=False
        )

    def _update(
        self,
        new_swaps: DataFrame,
        read_blocks: _BlockReader,
        restated: Collection[BlockRange],
        rebuild: bool,
        **metadata: Any
    ) -> None:
        max_ingest_date = new_swaps.agg(*named(day="max(ingested_date)")).first()["day"]
        ingest_dates = [
            day.isoformat() for day in (max_ingest_date, self.last_ingest_day()) if day
        ]
        metadata |= self.limits.as_notes() | {
            "last_ingest_day": max(ingest_dates, default=None)
        }
        with scratch_scope(new_swaps.sparkSession):
            if self._table.exists() and not rebuild:
                self._table.revise(
                    *self._revision(new_swaps, read_blocks, restated), **metadata
                )
            else:
                trades, ranged = build_range_partitioned_trades(
                    new_swaps,
                    read_blocks(None),
                    self.limits,
                    extra_columns=_DELIVERY_COLUMNS,
                )
                self._table.replace(trades, places=new_swaps, ranged=ranged, **metadata)

    def _revision(
        self,
        new_swaps: DataFrame,
        read_blocks: _BlockReader,
        restated: Collection[BlockRange],
    ) -> tuple[DataFrame, DataFrame]:
        """Return the existing and recomputed trades for the blocks affected by an update.

        A swap affects the flags of its transaction and of both its old and new block. The transaction may be
        stored in any block, so all of the table's keys are scanned, but only matching keys are shuffled.
        """
        all_trades = self._table.read()
        priced_swaps = price_swaps(cast_swaps(new_swaps))
        input_columns = [
            column for column in priced_swaps.columns if column in all_trades.columns
        ]
        incoming = materialize(priced_swaps.selectExpr(*input_columns))
        tx_keys = materialize_distinct_keys(incoming, TRANSACTION_KEY)
        block_keys = incoming.select(*BLOCK_KEY).union(
            filter_by_keys(all_trades, tx_keys).select(*BLOCK_KEY)
        )
        if restated:
            block_keys = block_keys.union(
                self._outdated_blocks(restated, read_blocks(restated))
            )
        affected_blocks = materialize_distinct_keys(block_keys, BLOCK_KEY)
        block_ranges = self._table.spans_of(affected_blocks)
        existing = materialize(
            filter_by_keys(self._table.locate(block_ranges), affected_blocks)
        )

        by_transaction, by_block = build_groupings(
            incoming.union(existing.selectExpr(*input_columns)),
            SWAP_KEY,
            TRANSACTION_KEY,
            BLOCK_KEY,
        )
        swap_versions = incoming.union(
            filter_by_keys(existing, tx_keys).selectExpr(*input_columns)
        )
        updated_trades = flag_transactions(swap_versions, by_transaction, self.limits)
        common_columns = [
            column for column in updated_trades.columns if column in existing.columns
        ]
        other_tx_trades = existing.join(
            broadcast_or_materialize(tx_keys), list(TRANSACTION_KEY), "left_anti"
        )
        blocks = filter_by_keys(read_blocks(block_ranges), affected_blocks)
        flagged_trades = flag_blocks(
            updated_trades.selectExpr(*common_columns).union(
                other_tx_trades.selectExpr(*common_columns)
            ),
            by_block,
            blocks,
        )
        return existing, select_canonical_columns(flagged_trades, *_DELIVERY_COLUMNS)

    def _outdated_blocks(
        self, block_ranges: Collection[BlockRange], raw_blocks: DataFrame
    ) -> DataFrame:
        """Return the keys of blocks in `block_ranges` where the trades' fee recipient no longer matches `raw_blocks`."""
        stored_recipients = (
            self._table.read(block_ranges)
            .selectExpr(*BLOCK_KEY, "fee_recipient AS shown")
            .distinct()
        )
        joined = stored_recipients.join(
            stage_blocks(raw_blocks), list(BLOCK_KEY), "left"
        )
        return joined.filter("NOT shown <=> fee_recipient").select(*BLOCK_KEY)
