"""Tables clustered by block number, so that an update reads and rewrites only files near the affected blocks."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradegrain.errors import ConfigError
from tradegrain.functions.sql import named, struct_of, text, with_columns
from tradegrain.operators.joins import broadcast_or_materialize
from tradegrain.sources.folders import table_writer
from tradegrain.sources.published import (
    VERSION_GLOB,
    PublishedOutput,
    TableParts,
    new_version,
)
from tradegrain.sources.scratch import materialize
from tradegrain.sources.tables import create_local_df

DEFAULT_SEGMENT_ROWS = 500_000

# Once a chain has this many small segments of similar size, the next update compacts them.
MERGED_SEGMENTS = 16

# The column added by `locate` that holds each row's segment and row index.
STORED_AT = "stored_at"

_SEGMENT_GLOB = f"{VERSION_GLOB}/chain=*/age=*/*.parquet"
_ROW_LOCATION_EXPR = f"struct(substring_index(_metadata.file_path, '/', -4) AS segment, _metadata.row_index) AS {STORED_AT}"


class BlockRange(NamedTuple):
    """An inclusive range of blocks on one chain."""

    chain: str
    first_block: int
    last_block: int


class SegmentStats(NamedTuple):
    """The chain, block range and row count of one segment file."""

    chain: str
    first_block: int
    last_block: int
    rows: int


class SegmentedTable(PublishedOutput):
    """A table with `chain` and `block_number` columns, stored as segments: single-chain files of at most `segment_rows` rows.

    Inserts create new segments, and updates rewrite only the affected ones (copy-on-write). Most updates
    occur near the chain tip, so segments closer to the tip cover fewer blocks.
    """

    def __init__(
        self, spark: SparkSession, root: str, segment_rows: int = DEFAULT_SEGMENT_ROWS
    ):
        if segment_rows < 1:
            raise ConfigError(f"a segment must hold at least 1 row, got {segment_rows}")
        super().__init__(spark, root)
        self.segment_rows = segment_rows

    def segments(self) -> dict[str, SegmentStats]:
        """Return statistics for the current segments, keyed by name."""
        return _parse_segments(self._releases.current())

    def spans_of(
        self, rows: DataFrame, first: str = "block_number", last: str = "block_number"
    ) -> list[BlockRange]:
        """Return block ranges that cover all rows: at most a few hundred per chain, narrowest near the tip."""
        tip_distance = (
            f"abs(double({first}) - {_chain_tip_expr(self.segments().values())})"
        )
        buckets = rows.groupBy(
            "chain", F.expr(f"floor(4 * log2({tip_distance} + 1)) AS band")
        )
        return [
            BlockRange(*row)
            for row in buckets.agg(F.min(F.expr(first)), F.max(F.expr(last)))
            .drop("band")
            .collect()
        ]

    def parts(self, without: Collection[str] = ()) -> TableParts:
        """Return the current files for other outputs to link to, excluding the columns in `without`."""
        release = self._releases.require_current()
        fields = [
            field
            for field in release["schema"]["fields"]
            if field["name"] not in without
        ]
        return TableParts(
            self.root, release["folders"], release["schema"] | {"fields": fields}
        )

    def read(self, block_ranges: Collection[BlockRange] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `block_ranges`. Later writes do not affect the result."""
        return self.locate(block_ranges).drop(STORED_AT)

    def locate(self, block_ranges: Collection[BlockRange] | None = None) -> DataFrame:
        """Return the same rows as `read`, plus the `STORED_AT` column that `revise` requires."""
        release = self._releases.require_current()
        if block_ranges is None:
            return self._located(release["schema"], release["segments"])
        overlapping_segments = [
            name
            for name, segment in _parse_segments(release).items()
            if any(_overlaps_range(segment, r) for r in block_ranges)
        ]
        return filter_by_block_ranges(
            self._located(release["schema"], overlapping_segments), block_ranges
        )

    def locate_segments(self, names: Iterable[str]) -> DataFrame:
        return self._located(self._releases.require_current()["schema"], names)

    def ensure(self, schema: StructType, **notes: Any) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish({}, {}, schema, notes)

    def replace(
        self,
        rows: DataFrame,
        places: DataFrame | None = None,
        ranged: bool = False,
        **notes: Any,
    ) -> None:
        """Atomically replace the table's contents with `rows`.

        `places` is an optional, cheaper DataFrame covering roughly the same blocks, used to find the chain tips.
        Set `ranged` to skip the shuffle when `rows` is already range-partitioned by chain and block.
        """
        previous_release = self._releases.current()
        block_ranges = _collect_block_ranges(rows if places is None else places)
        self._publish(
            previous_release,
            self._write(rows, block_ranges, ranged),
            rows.schema,
            notes,
        )

    def replace_chains(self, rows: DataFrame) -> None:
        """Replace the chains present in `rows`, leaving the files of other chains untouched."""
        previous_release = self._releases.current()
        block_ranges = _collect_block_ranges(rows)
        replaced_chains = {block_range.chain for block_range in block_ranges}
        retained_segments = {
            name: segment
            for name, segment in _parse_segments(previous_release).items()
            if segment.chain not in replaced_chains
        }
        self._publish(
            previous_release,
            retained_segments | self._write(rows, block_ranges),
            rows.schema,
            {},
        )

    def revise(
        self,
        before: DataFrame,
        after: DataFrame,
        added: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Replace `before`, a subset of rows from `locate`, with `after`. Unchanged rows do not trigger a rewrite.

        `added` holds extra rows that are known to be new and so skip the diff. It should be cheap to re-read.
        """
        previous_release = self._releases.require_current()
        schema, segments = StructType.fromJson(
            previous_release["schema"]
        ), _parse_segments(previous_release)
        join_key_exprs = (
            f"xxhash64({', '.join(schema.names)}) AS row_hash",
            f"{struct_of(schema.names)} AS row",
        )
        old_df = before.selectExpr(*join_key_exprs, STORED_AT)
        new_df = after.selectExpr(*join_key_exprs, "true AS is_new")
        diff_df = old_df.join(new_df, ["row_hash", "row"], "full").filter(
            f"{STORED_AT} IS NULL OR is_new IS NULL"
        )
        changes = materialize(diff_df.selectExpr("row.*", STORED_AT))
        if added is not None:
            changes = changes.unionByName(
                added.select(schema.names), allowMissingColumns=True
            )
        if change_stats := _collect_segment_stats(changes):
            segments_to_rewrite = {
                name for name, _ in change_stats if name
            } | self._crowding(segments)
            deleted_positions = broadcast_or_materialize(
                changes.select(STORED_AT).filter(f"{STORED_AT} IS NOT NULL")
            )
            retained_rows = self._located(
                previous_release["schema"], segments_to_rewrite
            ).join(deleted_positions, STORED_AT, "left_anti")
            rows = (
                changes.filter(f"{STORED_AT} IS NULL")
                .unionByName(retained_rows)
                .drop(STORED_AT)
            )
            new_segments = self._write(
                rows, [*segments.values(), *(stats for _, stats in change_stats)]
            )
            segments = {
                name: segment
                for name, segment in segments.items()
                if name not in segments_to_rewrite
            } | new_segments
        if (
            change_stats
            or previous_release["notes"] | notes != previous_release["notes"]
        ):
            self._publish(previous_release, segments, schema, notes)

    def _crowding(self, segments: dict[str, SegmentStats]) -> set[str]:
        """Select small segments to compact. Compaction is size-tiered, so each row is rewritten only a few times."""
        size_tiers = defaultdict(list)
        for name, segment in segments.items():
            if segment.rows < self.segment_rows // 8:
                size_tiers[segment.chain, segment.rows.bit_length() // 3].append(name)
        return {
            name
            for names in size_tiers.values()
            if len(names) >= MERGED_SEGMENTS
            for name in names
        }

    def _located(self, schema: dict, names: Iterable[str]) -> DataFrame:
        if paths := sorted(map(unquote, names)):
            return TableParts(self.root, paths, schema).read(
                self.spark, _ROW_LOCATION_EXPR
            )
        null_location_expr = (
            f"CAST(NULL AS struct<segment string, row_index bigint>) AS {STORED_AT}"
        )
        return TableParts(self.root, [], schema).read(self.spark, null_location_expr)

    def _write(
        self,
        rows: DataFrame,
        block_ranges: Iterable[BlockRange | SegmentStats],
        ranged: bool = False,
    ) -> dict[str, SegmentStats]:
        """Write segments, split by row limit and at each eightfold increase in tip distance (in units of 64 blocks)."""
        version = new_version()
        with_age_df = with_columns(
            rows,
            age=f"floor(log(8, greatest(({_chain_tip_expr(block_ranges)} - block_number) / 64, 1)))",
        )
        # The row hash acts as a salt, so a skewed block can be split across range partitions.
        partitioned_df = (
            with_age_df
            if ranged
            else with_age_df.repartitionByRange(
                "chain", "block_number", F.xxhash64(*rows.columns)
            )
        )
        writer = table_writer(
            partitioned_df.sortWithinPartitions("chain", "age", "block_number")
        ).partitionBy("chain", "age")
        writer.option("maxRecordsPerFile", self.segment_rows).parquet(
            f"{self.root}/{version}"
        )
        written_df = TableParts(self.root, [version], rows.schema.jsonValue()).read(
            self.spark, _ROW_LOCATION_EXPR
        )
        return dict(_collect_segment_stats(written_df))

    def _publish(
        self,
        previous_release: dict,
        segments: dict[str, SegmentStats],
        schema: StructType,
        notes: dict,
    ) -> None:
        self._releases.publish(
            previous_release,
            sorted(map(unquote, segments)),
            patterns=[_SEGMENT_GLOB],
            segments=segments,
            schema=schema.toNullable().jsonValue(),
            notes=previous_release.get("notes", {}) | notes,
        )


def filter_by_block_ranges(
    rows: DataFrame, block_ranges: Collection[BlockRange]
) -> DataFrame:
    """Return the rows whose block falls within any of the given ranges."""
    schema = "chain string, first_block bigint, last_block bigint"
    ranges_df = create_local_df(
        rows.sparkSession, map(BlockRange._asdict, block_ranges), schema
    ).toDF("_chain", "_first", "_last")
    join_condition = F.expr("chain = _chain AND block_number BETWEEN _first AND _last")
    return rows.join(broadcast_or_materialize(ranges_df), join_condition, "left_semi")


def _parse_segments(release: dict) -> dict[str, SegmentStats]:
    return {
        name: SegmentStats(*stats)
        for name, stats in release.get("segments", {}).items()
    }


def _overlaps_range(segment: SegmentStats, block_range: BlockRange) -> bool:
    chain, first, last = block_range
    return (
        segment.chain == chain
        and segment.first_block <= last
        and first <= segment.last_block
    )


def _collect_block_ranges(rows: DataFrame) -> list[BlockRange]:
    """Return one range per chain, from its lowest block to its highest."""
    ranges_df = rows.groupBy("chain").agg(F.min("block_number"), F.max("block_number"))
    return [BlockRange(*row) for row in ranges_df.collect()]


def _collect_segment_stats(
    located_df: DataFrame,
) -> list[tuple[str | None, SegmentStats]]:
    """Collect one row of statistics per segment file, plus one per chain for rows without a segment."""
    groups = located_df.groupBy(
        *named(name=f"{STORED_AT}.segment", chain="coalesce(chain, '')")
    )
    stats_df = groups.agg(F.min("block_number"), F.max("block_number"), F.count("*"))
    return [(name, SegmentStats(*stats)) for name, *stats in stats_df.collect()]


def _chain_tip_expr(block_ranges: Iterable[BlockRange | SegmentStats]) -> str:
    """Build a SQL expression that maps a row's chain to its highest block in `block_ranges`."""
    tips = {
        r.chain: r.last_block for r in sorted(block_ranges, key=lambda r: r.last_block)
    }
    when_clauses = " ".join(
        f"WHEN {text(chain)} THEN {block}D" for chain, block in tips.items()
    )
    return f"CASE chain {when_clauses} ELSE 0D END" if tips else "0D"
