"""Staging layer: cast and deduplicate raw data to one row per swap log and one row per block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, named_struct
from tradegrain.operators.joins import find_duplicate_hashes, split_by_bloom_filter
from tradegrain.operators.ranking import first_row_per_key
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY

# Deduplication keeps the record with the highest block number, then the latest delivery ID (`log_id`).
# Records without a delivery ID are older than those with one and are ordered by ingestion date.
DEDUP_ORDER = ("block_number", "log_id", "ingested_date")

_STAGING_EXPRS = {
    "chain": "chain",
    "chain_id": "chain_id",
    "protocol": "protocol",
    "pool_address": "lower(pool_address)",
    "block_number": "block_number",
    "log_index": "log_index",
    "tx_hash": "tx_hash",
    "trader": "lower(trader)",
    "sender": "lower(sender)",
    "token0_symbol": "token0_symbol",
    "token1_symbol": "token1_symbol",
    "token0_decimals": "try_cast(token0_decimals AS INT)",
    "token1_decimals": "try_cast(token1_decimals AS INT)",
    "amount0_raw": "try_cast(amount0_raw AS DECIMAL(38, 0))",
    "amount1_raw": "try_cast(amount1_raw AS DECIMAL(38, 0))",
    "token_sold": "token_sold",
    "token_bought": "token_bought",
    "amount_sold_raw": "try_cast(amount_sold_raw AS DECIMAL(38, 0))",
    "amount_bought_raw": "try_cast(amount_bought_raw AS DECIMAL(38, 0))",
    "sold_decimals": "try_cast(sold_decimals AS INT)",
    "bought_decimals": "try_cast(bought_decimals AS INT)",
    "direction": "direction",
    "quote_token": "quote_token",
    "quote_is_stable": "quote_is_stable",
    "fee_tier": "try_cast(fee_tier AS INT)",
}
STAGED_COLUMNS = tuple(_STAGING_EXPRS)


def cast_swaps(swaps: DataFrame) -> DataFrame:
    """Cast stored or newly decoded swaps to the staging schema, plus the deduplication ordering columns.

    Addresses are lowercased. Amounts exceeding 38 digits become null, and their rows are retained.
    """
    existing_columns = swaps.columns
    dedup_exprs = {
        "log_id": "log_id" if "log_id" in existing_columns else "bigint(NULL)",
        "ingested_date": (
            "ingested_date" if "ingested_date" in existing_columns else "date(NULL)"
        ),
    }
    return swaps.selectExpr(
        *(
            f"{expression} AS {name}"
            for name, expression in (_STAGING_EXPRS | dedup_exprs).items()
        )
    )


def winning_copies(copies: DataFrame, rank: Sequence[str] = DEDUP_ORDER) -> DataFrame:
    """Deduplicate swaps, keeping the first row by the available `rank` columns (descending, nulls last)."""
    existing_columns = copies.columns
    return first_row_per_key(
        copies,
        SWAP_KEY,
        [f"{column} DESC" for column in rank if column in existing_columns],
    )


def stage_swaps(swaps: DataFrame, written: bool = False) -> DataFrame:
    """Cast swaps and deduplicate them by (chain, tx_hash, log_index).

    Set `written` if the input is cheap to rescan: duplicate keys are found first, and only candidate rows are shuffled.
    """
    typed_swaps = cast_swaps(swaps)
    if not written:
        return winning_copies(typed_swaps).selectExpr(*STAGED_COLUMNS)
    candidates_df, unique_df = split_by_bloom_filter(
        typed_swaps, SWAP_KEY, find_duplicate_hashes(typed_swaps, SWAP_KEY)
    )
    return winning_copies(candidates_df).union(unique_df).selectExpr(*STAGED_COLUMNS)


def stage_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Return the latest record per (chain, block_number), breaking ties on the remaining columns.

    Aggregating tells Spark the key is unique, so it can eliminate a left join that uses none of these columns.
    """
    block_struct = named_struct(
        block_timestamp="block_timestamp",
        fee_recipient="lower(fee_recipient)",
        block_hash="block_hash",
        chain_id="chain_id",
    )
    return (
        raw_blocks.groupBy(*BLOCK_KEY)
        .agg(*named(best=f"max({block_struct})"))
        .selectExpr(
            "chain",
            "best.chain_id",
            "block_number",
            "best.fee_recipient",
            "best.block_hash",
            "best.block_timestamp",
        )
    )
