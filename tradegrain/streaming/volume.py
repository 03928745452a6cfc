"""Streaming volume aggregates that stay exact when a swap is superseded by another version."""

from collections.abc import Collection, Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradegrain.functions.measures import volume_sum_or_zero
from tradegrain.functions.sql import named, with_columns
from tradegrain.functions.times import block_time, utc_hour
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.headers import decode_headers
from tradegrain.operators.groups import GroupWindowSpec, build_groupings
from tradegrain.operators.joins import materialize_distinct_keys, filter_by_keys
from tradegrain.plans import flags
from tradegrain.plans.marts import MART_KEY, VOLUME_MEASURES
from tradegrain.plans.pricing import price_swaps
from tradegrain.plans.staging import DEDUP_ORDER, cast_swaps, winning_copies
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY, TRANSACTION_KEY
from tradegrain.settings import DustLimits
from tradegrain.sources.published import PublishedTable
from tradegrain.sources.scratch import materialize, scratch_scope
from tradegrain.sources.segmented import STORED_AT, SegmentedTable, BlockRange
from tradegrain.sources.tables import create_local_df
from tradegrain.streaming.winners import SwapDeduplicationJob


class VolumeMartJob(SwapDeduplicationJob):
    """Maintains the `volume_by_protocol` mart from a stream of raw swaps.

    The mart also stores partial aggregates per swap table segment. Each batch aggregates its new segments and
    recombines all partials. Nothing is subtracted, so sums do not drift and min/max values stay correct.
    """

    _COMBINERS = dict.fromkeys(VOLUME_MEASURES, "sum") | {
        "min_block": "min",
        "max_block": "max",
    }

    def start(
        self, raw_swaps: DataFrame, limits: DustLimits = DustLimits()
    ) -> list[StreamingQuery]:
        value_exprs = (
            "protocol",
            *flags.PEER_KEY,
            "direction",
            "volume_quote_stable",
            f"{flags.is_dust(limits)} AS is_dust",
        )
        self_churn_placeholder = "boolean(NULL) AS is_self_churn"
        swap_versions = price_swaps(cast_swaps(raw_swaps)).selectExpr(
            *SWAP_KEY, *DEDUP_ORDER, *value_exprs, self_churn_placeholder
        )
        self._swaps.ensure(swap_versions.schema, **limits.as_notes())
        limits.require_same(self._swaps.notes())
        self._mart.ensure(self._parts(()).schema)
        return [self._follow(swap_versions, self._update)]

    def read(self) -> DataFrame:
        return self._mart.read().filter("segment IS NULL").drop("segment")

    @cached_property
    def _mart(self) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.folder}/mart")

    def _merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Deduplicate the swaps and recompute the self-churn flag for their transactions."""
        swap_versions = existing.unionByName(incoming)
        (by_transaction,) = build_groupings(swap_versions, SWAP_KEY, TRANSACTION_KEY)
        # Hot transaction keys are read twice, so the tie-break must be deterministic even for exact replays.
        deduplicate = partial(winning_copies, rank=(*DEDUP_ORDER, "is_self_churn"))
        trades = by_transaction.attach(
            swap_versions, flags.TRANSACTION_WINDOW_SPEC, reduce=deduplicate
        )
        return with_columns(trades, is_self_churn=flags.IS_SELF_CHURN)

    def _update(self, _changed_ranges: list[BlockRange]) -> None:
        current_segments = self._swaps.segments().keys()
        aggregated_segments = set(self._mart.notes().get("segments", ()))
        unchanged = create_local_df(
            self.spark,
            ({"segment": name} for name in current_segments & aggregated_segments),
            "segment string",
        )
        partial_aggs = filter_by_keys(self._mart.read(), unchanged).unionByName(
            self._parts(current_segments - aggregated_segments)
        )
        grouping_sets = [[*MART_KEY, "segment"], list(MART_KEY)]
        agg_exprs = {
            name: f"{combiner}({name})" for name, combiner in self._COMBINERS.items()
        }
        self._mart.replace(
            partial_aggs.groupingSets(grouping_sets, *grouping_sets[0]).agg(
                *named(**agg_exprs)
            ),
            segments=sorted(current_segments),
        )

    def _parts(self, segments: Iterable[str]) -> DataFrame:
        swaps = self._swaps.locate_segments(segments)
        trades = with_columns(
            swaps, is_clean=flags.IS_CLEAN, segment=f"{STORED_AT}.segment"
        )
        return trades.groupBy(*MART_KEY, "segment").agg(*named(**VOLUME_MEASURES))


class HourlyVolumeJob(SwapDeduplicationJob):
    """Maintains trade counts, dust counts and dollar volume per chain, protocol and UTC hour of block time.

    Headers are snapshotted at job start. Swaps without a block timestamp are excluded until the job is
    restarted with a header for their block. Each hourly row is stored under the hour's first block number,
    and a batch recomputes only the hours that contain or previously contained its swaps.
    """

    _HOUR_KEY = (*MART_KEY, "hour_start")
    _MEASURES = {
        "trades": "count(*)",
        "dust_trades": "count_if(is_dust)",
        "volume": volume_sum_or_zero(),
    }

    def start(
        self,
        logs: DataFrame,
        config: PoolConfig,
        headers: DataFrame,
        limits: DustLimits = DustLimits(),
    ) -> list[StreamingQuery]:
        priced_swaps = price_swaps(cast_swaps(decode_logs(logs, config.frozen_pools())))
        value_exprs = (
            "block_number",
            "log_id",
            "protocol",
            "volume_quote_stable",
            f"{flags.is_dust(limits)} AS is_dust",
        )
        swap_versions = priced_swaps.selectExpr(*SWAP_KEY, *value_exprs)
        self._swaps.ensure(swap_versions.schema, **limits.as_notes())
        limits.require_same(self._swaps.notes())
        self._take_in(headers)
        return [self._follow(swap_versions, self._update)]

    def read(self) -> DataFrame:
        return self._hours.read().drop("block_number")

    @cached_property
    def _block_hours(self) -> SegmentedTable:
        return self._table_like_swaps("block_hours")

    @cached_property
    def _hours(self) -> SegmentedTable:
        return self._table_like_swaps("hours")

    def _take_in(self, headers: DataFrame) -> None:
        """Rebuild the block-to-hour lookup and hourly aggregates if the header IDs changed since the last start."""
        (header_checksum,) = headers.selectExpr(
            "coalesce(bit_xor(xxhash64(header_id)), 0)"
        ).first()
        if self._hours.notes().get("header_deliveries") == header_checksum:
            return
        hour_expr = f"{utc_hour(block_time('block_timestamp'))} AS hour_start"
        with scratch_scope(self.spark):
            block_hours = materialize(
                decode_headers(headers)
                .selectExpr(*BLOCK_KEY, hour_expr)
                .filter("hour_start IS NOT NULL")
            )
            (by_hour,) = build_groupings(
                block_hours, BLOCK_KEY, ["hour_start", "chain"]
            )
            bounds_spec = GroupWindowSpec(
                totals={
                    "first_block": "min(block_number)",
                    "last_block": "max(block_number)",
                }
            )
            self._block_hours.replace(
                by_hour.attach(block_hours, bounds_spec), places=block_hours
            )
            hourly_totals = self._summed(self._swaps.read(), self._block_hours.read())
            self._hours.replace(
                hourly_totals, places=block_hours, header_deliveries=header_checksum
            )

    def _update(self, changed_ranges: Collection[BlockRange]) -> None:
        affected_hours = materialize_distinct_keys(
            self._block_hours.read(changed_ranges),
            ["chain", "hour_start", "first_block", "last_block"],
        )
        block_ranges = self._hours.spans_of(affected_hours, "first_block", "last_block")
        hour_keys = affected_hours.select("hour_start", "chain")
        hourly_totals = self._summed(
            self._swaps.read(block_ranges),
            filter_by_keys(self._block_hours.read(block_ranges), hour_keys),
        )
        self._hours.revise(
            filter_by_keys(self._hours.locate(block_ranges), hour_keys), hourly_totals
        )

    def _summed(self, swaps: DataFrame, block_hours: DataFrame) -> DataFrame:
        """Aggregate swaps by hour, pre-aggregating per block so that hot blocks cannot skew the join."""
        block_totals = (
            swaps.groupBy(*BLOCK_KEY, "protocol")
            .agg(*named(**self._MEASURES))
            .join(block_hours, list(BLOCK_KEY))
        )
        by_hour = block_totals.groupBy(
            *self._HOUR_KEY, *named(block_number="first_block")
        )
        return by_hour.agg(*named(**{name: f"sum({name})" for name in self._MEASURES}))
