"""The canonical trade table: one row per swap log across all chains and protocols, with all flags.

The plan requires two shuffles. The first, by transaction, deduplicates swaps and flags self-churn and
multi-swaps. The second, by block, flags bursts and sandwiches and joins the block metadata.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrain.functions.sql import struct_of, with_columns
from tradegrain.functions.times import block_time
from tradegrain.operators.groups import (
    GroupWindowSpec,
    Grouping,
    GroupLookup,
    build_groupings,
)
from tradegrain.plans import flags
from tradegrain.plans.pricing import price_swaps
from tradegrain.plans.staging import (
    stage_blocks,
    stage_swaps,
    cast_swaps,
    winning_copies,
)
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY, TRANSACTION_KEY
from tradegrain.settings import DustLimits
from tradegrain.sources.scratch import materialize

TRADE_COLUMNS = (
    "chain",
    "chain_id",
    "protocol",
    "pool_address",
    "pool",
    "block_number",
    "block_time",
    "tx_hash",
    "log_index",
    "trader",
    "token_sold",
    "token_bought",
    "amount_sold",
    "amount_bought",
    "amount_sold_raw",
    "amount_bought_raw",
    "price_token1_per_token0",
    "volume_token0",
    "volume_quote_stable",
    "is_dust",
    "is_self_churn",
    "is_clean",
    "same_tx_swap_count",
    "is_multi_swap_tx",
    "same_block_pool_swap_count",
    "same_block_pool_tx_count",
    "is_same_block_pool_burst",
    "is_potential_sandwich_leg",
    "is_orderflow_interesting",
    "fee_recipient",
    "token0_symbol",
    "token1_symbol",
    "direction",
    "fee_tier",
)
FLAG_COLUMNS = tuple(column for column in TRADE_COLUMNS if column.startswith("is_"))

# No flag rule reads these columns. Packing them into a struct lets each sort and window copy them as one field.
_PASSTHROUGH_COLUMNS = (
    "chain_id",
    "protocol",
    "pool",
    "token_sold",
    "token_bought",
    "amount_sold_raw",
    "amount_bought_raw",
    "price_token1_per_token0",
    "volume_token0",
    "token0_symbol",
    "token1_symbol",
    "fee_tier",
)


def canonical_trades(
    raw_swaps: DataFrame,
    raw_blocks: DataFrame,
    limits: DustLimits = DustLimits(),
    timed: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the canonical trade table. `block_time` is null unless `timed` is set."""
    trades = flag_blocks(*_build_packed_trades(raw_swaps, limits), raw_blocks)
    return select_canonical_columns(
        trades.selectExpr("*", "carried.*"), *extra_columns, timed=timed
    )


def build_range_partitioned_trades(
    raw_swaps: DataFrame,
    raw_blocks: DataFrame,
    limits: DustLimits = DustLimits(),
    extra_columns: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Build `canonical_trades` range-partitioned by chain and block, avoiding a third shuffle on write.

    Also return whether range partitioning was applied, which is impossible if a block is too large for one task.
    """
    tx_flagged_df, by_block = _build_packed_trades(raw_swaps, limits)
    if by_block.hot:
        trades = flag_blocks(tx_flagged_df, by_block, raw_blocks)
    else:
        builder_lookup = GroupLookup(
            select_block_details(raw_blocks).select(*BLOCK_KEY, "fee_recipient")
        )
        trades = flag_blocks(
            builder_lookup.ranged(tx_flagged_df, BLOCK_KEY, ("chain", "block_number")),
            by_block,
        )
    return (
        select_canonical_columns(trades.selectExpr("*", "carried.*"), *extra_columns),
        not by_block.hot,
    )


def _build_packed_trades(
    raw_swaps: DataFrame, limits: DustLimits
) -> tuple[DataFrame, Grouping]:
    """Return `flag_transactions` output with passthrough columns packed in `carried`, plus the block grouping."""
    typed_swaps = cast_swaps(raw_swaps)
    by_transaction, by_block = build_groupings(
        typed_swaps, SWAP_KEY, TRANSACTION_KEY, BLOCK_KEY
    )
    packed_df = with_columns(
        price_swaps(typed_swaps), carried=struct_of(_PASSTHROUGH_COLUMNS)
    ).drop(*_PASSTHROUGH_COLUMNS)
    tx_flagged_df = flag_transactions(packed_df, by_transaction, limits)
    # Trades with the same pool, direction and trader share most values, so clustering greatly improves compression.
    sorted_df = tx_flagged_df.sortWithinPartitions(
        F.xxhash64("pool_address", "direction"), "trader"
    )
    # Hot blocks are read twice, so materialize to avoid recomputing the first shuffle.
    return materialize(sorted_df) if by_block.hot else sorted_df, by_block


def select_canonical_columns(
    trades: DataFrame, *extra_columns: str, timed: bool = False
) -> DataFrame:
    """Project flagged, block-enriched trades to the canonical columns plus `extra_columns`."""
    if not timed:
        trades = with_columns(trades, block_time="CAST(NULL AS TIMESTAMP)")
    return trades.selectExpr(*TRADE_COLUMNS, *extra_columns)


def build_multi_swap_flags(raw_swaps: DataFrame) -> DataFrame:
    """Return each swap key with its transaction's swap count and multi-swap flag, reading only key columns."""
    (by_transaction,) = build_groupings(raw_swaps, SWAP_KEY, TRANSACTION_KEY)
    swap_count_spec = GroupWindowSpec(totals=flags.TRANSACTION_WINDOW_SPEC.totals)
    counts_df = by_transaction.attach(
        raw_swaps.selectExpr(*SWAP_KEY),
        swap_count_spec,
        reduce=lambda df: df.distinct(),
    )
    return with_columns(counts_df, is_multi_swap_tx=flags.IS_MULTI_SWAP)


def build_noise_flagged_trades(
    raw_swaps: DataFrame, limits: DustLimits = DustLimits()
) -> DataFrame:
    """Build priced trades with only the row-level and transaction-level flags, using a single shuffle."""
    return group_trades_by_transaction(raw_swaps, limits)[0]


def group_trades_by_transaction(
    raw_swaps: DataFrame, limits: DustLimits = DustLimits()
) -> tuple[DataFrame, Grouping]:
    """Return noise-flagged trades and their grouping, which can add window columns without another shuffle."""
    typed_swaps = cast_swaps(raw_swaps)
    (by_transaction,) = build_groupings(typed_swaps, SWAP_KEY, TRANSACTION_KEY)
    return (
        flag_transactions(price_swaps(typed_swaps), by_transaction, limits),
        by_transaction,
    )


def build_flagged_trades(
    raw_swaps: DataFrame,
    limits: DustLimits = DustLimits(),
    raw_blocks: DataFrame | None = None,
) -> DataFrame:
    """Build priced trades with all flags and their window columns, plus block metadata if `raw_blocks` is given."""
    typed_swaps = cast_swaps(raw_swaps)
    by_transaction, by_block = build_groupings(
        typed_swaps, SWAP_KEY, TRANSACTION_KEY, BLOCK_KEY
    )
    return flag_blocks(
        flag_transactions(price_swaps(typed_swaps), by_transaction, limits),
        by_block,
        raw_blocks,
    )


def flag_transactions(
    priced_swaps: DataFrame, by_transaction: Grouping, limits: DustLimits
) -> DataFrame:
    """Deduplicate swaps and add the dust, self-churn, multi-swap and clean flags."""
    trades = by_transaction.attach(
        priced_swaps, flags.TRANSACTION_WINDOW_SPEC, reduce=winning_copies
    )
    return with_columns(
        with_columns(trades, **flags.transaction_flags(limits)), is_clean=flags.IS_CLEAN
    )


def flag_blocks(
    trades: DataFrame, by_block: Grouping, raw_blocks: DataFrame | None = None
) -> DataFrame:
    """Add the flags computed per pool and block to the output of `flag_transactions`."""
    lookups = (
        [] if raw_blocks is None else [GroupLookup(select_block_details(raw_blocks))]
    )
    flagged_df = with_columns(
        by_block.attach(trades, flags.block_window_spec(), *lookups),
        **flags.BLOCK_FLAGS,
    )
    return with_columns(flagged_df, is_orderflow_interesting=flags.IS_INTERESTING)


def select_block_details(raw_blocks: DataFrame) -> DataFrame:
    """Select the block metadata used to enrich trades."""
    return stage_blocks(raw_blocks).selectExpr(
        *BLOCK_KEY,
        "true AS has_block",
        f"{block_time('block_timestamp')} AS block_time",
        "block_hash",
        "fee_recipient",
    )


def enrich_swaps_with_blocks(raw_swaps: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Left join staged swaps to block metadata. Unmatched swaps have `has_block` set to false."""
    (by_block,) = build_groupings(raw_swaps, SWAP_KEY, BLOCK_KEY)
    enriched_df = by_block.attach(
        stage_swaps(raw_swaps), GroupLookup(select_block_details(raw_blocks))
    )
    return with_columns(enriched_df, has_block="has_block IS NOT NULL")
