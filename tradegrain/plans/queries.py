"""Queries that build each layer of the warehouse model from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.functions.sql import named
from tradegrain.operators.groups import GroupWindowSpec
from tradegrain.plans import checks, flags, marts, pricing, staging, trades
from tradegrain.settings import DustLimits
from tradegrain.sources.tables import read_table

_TRADE_KEY = ("chain", "tx_hash", "log_index")


def noise_flagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with the noise and multi-swap flags, for reports that need no block-level flags."""
    return trades.build_noise_flagged_trades(read_table(spark, data_dir, "raw_swaps"))


def flagged_trades(
    spark: SparkSession, data_dir: str, with_blocks: bool = False
) -> DataFrame:
    """Return trades with all flags, optionally enriched with block time and builder."""
    raw_blocks = read_table(spark, data_dir, "raw_blocks") if with_blocks else None
    return trades.build_flagged_trades(
        read_table(spark, data_dir, "raw_swaps"), raw_blocks=raw_blocks
    )


def stage_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per swap log, dropping replayed and superseded duplicates."""
    return staging.stage_swaps(read_table(spark, data_dir, "raw_swaps"))


def stage_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of block metadata per chain and block."""
    return staging.stage_blocks(read_table(spark, data_dir, "raw_blocks"))


def price_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's decimal-adjusted amounts, price and USD volume."""
    return pricing.price_swaps(stage_swaps(spark, data_dir)).selectExpr(
        *_TRADE_KEY,
        "pool",
        "amount_sold",
        "amount_bought",
        "price_token1_per_token0",
        "volume_token0",
        "volume_quote_stable",
    )


def flag_dust(
    spark: SparkSession, data_dir: str, limits: DustLimits = DustLimits()
) -> DataFrame:
    """Flag trades too small to count as economic activity, and show which limit they fall below."""
    priced_df = pricing.price_swaps(stage_swaps(spark, data_dir))
    return priced_df.select(
        *_TRADE_KEY,
        *named(**flags.dust_conditions(limits), is_dust=flags.is_dust(limits)),
    )


def flag_self_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades whose trader also swapped in a different direction in the same pool and transaction."""
    directions_spec = GroupWindowSpec(
        within=flags.PEER_KEY, distinct={"distinct_directions": "direction"}
    )
    tx_flagged_df, by_transaction = trades.group_trades_by_transaction(
        read_table(spark, data_dir, "raw_swaps")
    )
    enriched_df = by_transaction.attach(tx_flagged_df, directions_spec)
    return enriched_df.selectExpr(
        *_TRADE_KEY,
        "peer_count AS swaps_in_tx_pool",
        "distinct_directions",
        "is_self_churn",
    )


def flag_multi_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades whose transaction contains multiple swaps."""
    flagged_df = trades.build_multi_swap_flags(read_table(spark, data_dir, "raw_swaps"))
    return flagged_df.selectExpr(*_TRADE_KEY, "same_tx_swap_count", "is_multi_swap_tx")


def flag_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades whose pool has swaps from multiple transactions in the same block."""
    return flagged_trades(spark, data_dir).selectExpr(
        *_TRADE_KEY,
        "block_number",
        "pool_address",
        "same_block_pool_swap_count",
        "same_block_pool_tx_count",
        "is_same_block_pool_burst",
    )


def flag_sandwich_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades that are part of an A-B-A direction pattern within a pool and block."""
    return flagged_trades(spark, data_dir).selectExpr(
        *_TRADE_KEY,
        "block_number",
        "pool_address",
        "direction",
        "is_potential_sandwich_leg",
    )


def canonical_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical trade table across all chains and protocols, with all flags."""
    return trades.canonical_trades(
        read_table(spark, data_dir, "raw_swaps"),
        read_table(spark, data_dir, "raw_blocks"),
    )


def timed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades enriched with block time, block hash and fee recipient."""
    enriched_df = trades.enrich_swaps_with_blocks(
        read_table(spark, data_dir, "raw_swaps"),
        read_table(spark, data_dir, "raw_blocks"),
    )
    return enriched_df.selectExpr(
        *_TRADE_KEY,
        "block_number",
        "has_block",
        "block_time",
        "block_hash",
        "fee_recipient",
    )


def volume_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and clean trade counts and USD volume per chain and protocol."""
    return marts.volume_by_protocol(noise_flagged_trades(spark, data_dir))


def orderflow_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orderflow flag counts, volumes and rates per chain and protocol."""
    return marts.orderflow_signals(flagged_trades(spark, data_dir))


def schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all not-null, accepted-value and uniqueness checks."""
    return checks.check_swaps(read_table(spark, data_dir, "raw_swaps"))
