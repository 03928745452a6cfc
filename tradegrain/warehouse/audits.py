"""Data quality audits for duplicate, missing and late-arriving records."""

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, with_columns
from tradegrain.functions.times import block_time, utc_date
from tradegrain.ingest.checkpoints import highest_checkpoints
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.headers import decode_headers, parse_headers
from tradegrain.operators.groups import GroupLookup, build_groupings
from tradegrain.operators.ranking import first_row_per_key
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY
from tradegrain.sources.scratch import materialize

# A swap is late if it arrives more than this many seconds after its block timestamp.
LATE_ARRIVAL_THRESHOLD_SECONDS = 3600


def find_duplicate_swaps(raw_swaps: DataFrame) -> DataFrame:
    """Return duplicated swaps, classified as 'replay' (same block) or 'reorg' (multiple blocks)."""
    swap_stats = raw_swaps.groupBy("chain", "tx_hash", "log_index").agg(
        *named(
            copies="count(*)",
            block_count="count(DISTINCT block_number)",
            min_block="min(block_number)",
            kept_block="max(block_number)",
            first_ingested_date="min(ingested_date)",
            last_ingested_date="max(ingested_date)",
        )
    )
    return with_columns(
        swap_stats.filter("copies > 1"), kind="IF(block_count > 1, 'reorg', 'replay')"
    )


def remined_swaps(raw_swaps: DataFrame, chains: DataFrame) -> DataFrame:
    """Summarize the swaps re-mined in a higher block per chain, alongside the chain's required confirmations.

    Ingestion stores only confirmed blocks, so any re-mined swap means the confirmation count was too low.
    The number of blocks a swap moved is not the reorg depth. `chains` comes from `valid_chains`; chains
    without re-mined swaps are included in the result.
    """
    swap_stats = raw_swaps.groupBy(*SWAP_KEY).agg(
        *named(blocks_moved="max(block_number) - min(block_number)")
    )
    # Add a placeholder row per configured chain so that chains without swaps appear in the result.
    chain_stats = (
        swap_stats.unionByName(chains.select("chain"), allowMissingColumns=True)
        .groupBy("chain")
        .agg(
            *named(
                swaps="count(blocks_moved)",
                remined_swaps="count_if(blocks_moved > 0)",
                mean_blocks_moved="avg(nullif(blocks_moved, 0))",
                max_blocks_moved="max(nullif(blocks_moved, 0))",
            )
        )
    )
    return chain_stats.join(chains, "chain", "left").selectExpr(
        "chain",
        "confirmations",
        "swaps",
        "remined_swaps",
        "try_divide(remined_swaps, swaps) AS remined_share",
        "mean_blocks_moved",
        "max_blocks_moved",
    )


def compute_arrival_delays(
    logs: DataFrame, config: PoolConfig, headers: DataFrame
) -> DataFrame:
    """Summarize the delay from block time to a swap's first arrival, per chain and UTC block date.

    This shows how long daily metrics keep changing. Each swap is counted once, using the earliest delivery
    from its final block. Swaps without a block timestamp are excluded.
    """
    deliveries = decode_logs(logs, config.pool_lookup(), "fetched_at")
    arrivals = deliveries.selectExpr(*SWAP_KEY, "block_number", "fetched_at AS landed")
    first_arrivals = materialize(
        first_row_per_key(arrivals, SWAP_KEY, ["block_number DESC", "landed"])
    )
    block_times = decode_headers(headers).selectExpr(
        *BLOCK_KEY, f"{block_time('block_timestamp')} AS mined"
    )
    (by_block,) = build_groupings(first_arrivals, SWAP_KEY, BLOCK_KEY)
    enriched_arrivals = by_block.attach(
        first_arrivals, GroupLookup(block_times)
    ).filter("mined IS NOT NULL")
    delay_expr = "unix_seconds(landed) - unix_seconds(mined)"
    return enriched_arrivals.groupBy("chain", *named(block_date=utc_date("mined"))).agg(
        *named(
            swaps="count(*)",
            late_swaps=f"count_if({delay_expr} > {LATE_ARRIVAL_THRESHOLD_SECONDS})",
            mean_delay_seconds=f"avg({delay_expr})",
            max_delay_seconds=f"max({delay_expr})",
        )
    )


def find_unenriched_blocks(
    raw_swaps: DataFrame, raw_blocks: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return blocks that have swaps but no row in `raw_blocks`, flagging those whose header has arrived."""
    join_key = list(BLOCK_KEY)
    swap_blocks = raw_swaps.groupBy(*join_key).agg(
        *named(swap_rows="count(*)", first_ingested_date="min(ingested_date)")
    )
    known_blocks = raw_blocks.selectExpr(*join_key, "true AS stored").union(
        parse_headers(headers).selectExpr(*join_key, "false")
    )
    block_status = known_blocks.groupBy(*join_key).agg(*named(stored="bool_or(stored)"))
    return (
        swap_blocks.join(block_status, join_key, "left")
        .filter("stored IS NOT TRUE")
        .selectExpr(
            "chain",
            "block_number",
            "swap_rows",
            "first_ingested_date",
            "stored IS NOT NULL AS header_landed",
        )
    )


def get_checkpointed_swaps(
    logs: DataFrame, config: PoolConfig, checkpoints: DataFrame
) -> DataFrame:
    """Return the decoded swaps at or before their pool's checkpoint, which should already be stored."""
    pools = config.pool_lookup(_get_checkpointed_pools(config, checkpoints))
    return (
        decode_logs(logs, pools, "last_block")
        .filter("block_number <= last_block")
        .drop("last_block")
    )


def find_store_gaps(
    raw_swaps: DataFrame, logs: DataFrame, config: PoolConfig, checkpoints: DataFrame
) -> DataFrame:
    """Count the checkpointed swaps, and those missing from the store, for each active pool with a checkpoint."""
    join_key = list(SWAP_KEY)
    pools = _get_checkpointed_pools(config, checkpoints)
    expected_swaps = (
        get_checkpointed_swaps(logs, config, checkpoints)
        .groupBy(*join_key, "pool_address")
        .agg(*named(lowest="min(block_number)", highest="max(block_number)"))
    )
    stored_keys = with_columns(
        raw_swaps.selectExpr(*join_key).distinct(), stored="true"
    )
    gaps = (
        expected_swaps.join(stored_keys, join_key, "left")
        .groupBy("pool_address")
        .agg(
            *named(
                covered_swaps="count(*)",
                missing_swaps="count_if(stored IS NULL)",
                first_missing_block="min(lowest) FILTER (WHERE stored IS NULL)",
                last_missing_block="max(highest) FILTER (WHERE stored IS NULL)",
            )
        )
    )
    return pools.join(gaps, "pool_address", "left").selectExpr(
        "chain",
        "pool_address",
        "last_block",
        "coalesce(covered_swaps, 0) AS covered_swaps",
        "coalesce(missing_swaps, 0) AS missing_swaps",
        "first_missing_block",
        "last_missing_block",
    )


def _get_checkpointed_pools(config: PoolConfig, checkpoints: DataFrame) -> DataFrame:
    return config.active_pools().join(highest_checkpoints(checkpoints), "pool_address")
