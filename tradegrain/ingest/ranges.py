"""Plan the range of finalized blocks left to ingest for each pool and split it into chunks."""

from pyspark.sql import Column, DataFrame

from tradegrain.functions.sql import named, text, with_columns
from tradegrain.ingest.checkpoints import highest_checkpoints
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.triage import SWAP_TOPIC
from tradegrain.sources.tables import collect_summary

RANGE_COLUMNS = (
    "chain",
    "pool_address",
    "protocol",
    "confirmations",
    "checkpoint_block",
    "from_block",
    "to_block",
    "status",
    "chunks",
)

# Chunk numbers are generated in batches of this size to keep the exploded arrays small, even for long ranges.
CHUNKS_PER_RUN = 10_000


def plan_ranges(
    config: PoolConfig, tips: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return the active pools with `from_block`..`to_block`, a `status` and the number of `chunks`.

    A range ends at the chain's last finalized block. It starts after the pool's checkpoint, or at the start of
    the lookback window for a new pool. The status is 'due', 'caught_up' or 'no_final_block'.
    """
    settings = config.settings
    latest_checkpoints = highest_checkpoints(checkpoints).withColumnRenamed(
        "last_block", "checkpoint_block"
    )
    pools = (
        config.active_pools()
        .join(tips, "chain", "left")
        .join(latest_checkpoints, "pool_address", "left")
    )
    with_end = with_columns(
        pools,
        to_block="CASE WHEN tip_block >= confirmations THEN tip_block - confirmations END",
    )
    start_expr = f"coalesce(checkpoint_block + 1, greatest(to_block - {settings.lookback - 1}, 0))"
    return with_columns(
        with_columns(
            with_end, from_block=f"CASE WHEN to_block IS NOT NULL THEN {start_expr} END"
        ),
        status="""CASE WHEN to_block IS NULL THEN 'no_final_block'
                       WHEN from_block > to_block THEN 'caught_up' ELSE 'due' END""",
        chunks=f"IF(from_block <= to_block, (to_block - from_block) DIV {settings.chunk_size} + 1, 0)",
    )


def build_log_requests(ranges: DataFrame, chunk_size: int) -> DataFrame:
    """Build one node log request per chunk of the pending ranges, with the pool address and event topic."""
    batches = ranges.filter("status = 'due'").selectExpr(
        "*", f"explode(sequence(0, chunks - 1, {CHUNKS_PER_RUN})) AS run"
    )
    chunks = batches.repartition("pool_address", "run").selectExpr(
        "*",
        f"explode(sequence(run, least(run + {CHUNKS_PER_RUN}, chunks) - 1)) AS chunk_no",
    )
    return chunks.select(
        "chain",
        "pool_address",
        *named(topic0=SWAP_TOPIC),
        "chunk_no",
        *_chunk_bounds(chunk_size),
    )


def prune_logs_to_ranges(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter `LandedTable` logs to the bounds of their chain's pending ranges, keeping null block numbers.

    The filter is pushed down to the scan. Input with no numeric `block_number` column is returned unfiltered.
    """
    if "block_number" not in logs.columns:
        return logs
    bounds = (
        ranges.filter("status = 'due'")
        .groupBy("chain")
        .agg(*named(low="min(from_block)", high="max(to_block)"))
    )
    predicates = [
        f"(chain = {text(row['chain'])} AND block_number >= {row['low']} AND block_number <= {row['high']})"
        for row in collect_summary(bounds)
    ]
    return logs.filter(" OR ".join(["block_number IS NULL", *predicates]))


def decode_swaps_in_ranges(
    logs: DataFrame, config: PoolConfig, ranges: DataFrame
) -> DataFrame:
    """Decode the swaps within their pool's pending range, adding `from_block` and `to_block`."""
    pools = config.pool_lookup(ranges.filter("status = 'due'"))
    swaps = decode_logs(
        prune_logs_to_ranges(logs, ranges), pools, "from_block", "to_block"
    )
    return swaps.filter("block_number BETWEEN from_block AND to_block")


def chunk_manifest(logs: DataFrame, config: PoolConfig, ranges: DataFrame) -> DataFrame:
    """Summarize the swaps in each chunk. Chunk numbers are derived from the swaps, so empty chunks never appear."""
    size = config.settings.chunk_size
    swaps = with_columns(
        decode_swaps_in_ranges(logs, config, ranges),
        chunk_no=f"(block_number - from_block) DIV {size}",
    )
    return swaps.groupBy("chain", "pool_address", "chunk_no", *_chunk_bounds(size)).agg(
        *named(
            events="count(*)",
            min_block="min(block_number)",
            max_block="max(block_number)",
        )
    )


def _chunk_bounds(size: int) -> list[Column]:
    return named(
        chunk_from=f"from_block + {size} * chunk_no",
        chunk_to=f"least(from_block + {size} * (chunk_no + 1) - 1, to_block)",
    )
