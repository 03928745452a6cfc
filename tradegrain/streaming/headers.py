"""Join a stream of logs with a stream of block headers, with no limit on how late either side arrives."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.headers import parse_headers, deduplicate_headers
from tradegrain.operators.groups import GroupLookup, build_groupings
from tradegrain.operators.joins import materialize_distinct_keys, filter_by_keys
from tradegrain.schemas import BLOCK_KEY
from tradegrain.sources.segmented import SegmentedTable
from tradegrain.streaming.runner import SegmentedJob

_SWAP_COLUMNS = ("log_id", "chain", "block_number", "tx_hash", "log_index")
_HEADER_COLUMNS = (
    "chain",
    "block_number",
    "header_id",
    "fee_recipient",
    "block_timestamp",
)


class SwapHeaderJoinJob(SegmentedJob):
    """Left-join every swap delivery to its block's deduplicated header. Header columns are null until one arrives.

    Spark's built-in stream-stream join cannot update emitted rows and drops late matches. This job stores both
    sides in segmented tables instead, and each micro-batch re-joins the blocks affected by either side.
    """

    def start(
        self, logs: DataFrame, config: PoolConfig, headers: DataFrame
    ) -> list[StreamingQuery]:
        swaps = decode_logs(logs, config.frozen_pools()).selectExpr(*_SWAP_COLUMNS)
        parsed_headers = parse_headers(headers).selectExpr(*_HEADER_COLUMNS)
        combined_stream = swaps.unionByName(parsed_headers, allowMissingColumns=True)
        self._swaps.ensure(combined_stream.schema)
        self._headers.ensure(parsed_headers.schema)
        return [self._for_each_batch(combined_stream, self._apply)]

    def read(self) -> DataFrame:
        return self._swaps.read()

    @cached_property
    def _headers(self) -> SegmentedTable:
        return self._table_like_swaps("headers")

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        block_ranges = self._swaps.spans_of(batch_df)
        block_keys = materialize_distinct_keys(batch_df, BLOCK_KEY)
        existing_headers = filter_by_keys(
            self._headers.locate(block_ranges), block_keys
        )
        new_headers = batch_df.filter("header_id IS NOT NULL").select(*_HEADER_COLUMNS)
        self._headers.revise(
            existing_headers,
            deduplicate_headers(
                new_headers.union(existing_headers.select(*_HEADER_COLUMNS))
            ),
        )

        existing_swaps = filter_by_keys(self._swaps.locate(block_ranges), block_keys)
        # A replayed batch's swaps may already be stored, so the union is deduplicated below.
        swaps = (
            batch_df.filter("log_id IS NOT NULL")
            .select(*_SWAP_COLUMNS)
            .union(existing_swaps.select(*_SWAP_COLUMNS))
        )
        (by_block,) = build_groupings(swaps, ["log_id"], BLOCK_KEY)
        self._swaps.revise(
            existing_swaps,
            by_block.attach(
                swaps.distinct(), GroupLookup(self._headers.read(block_ranges))
            ),
        )
