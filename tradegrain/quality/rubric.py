"""Labelling rules for exported trades, which come from a single chain and have decimal-adjusted amounts.

These differ from the warehouse rules in three ways: missing amounts default to 0, self-churn requires both
known directions, and trades without a block number are never flagged as sandwich legs.
"""

from pyspark.sql import DataFrame

from tradegrain.functions.measures import finite_or_null
from tradegrain.functions.sql import (
    double,
    named_struct,
    inline_structs,
    struct_of,
    text,
    with_columns,
)
from tradegrain.operators.groups import build_groupings
from tradegrain.plans import flags
from tradegrain.plans.trades import FLAG_COLUMNS
from tradegrain.settings import DustLimits


def is_export_dust(limits: DustLimits) -> str:
    """Return the SQL dust predicate for rows labelled by `annotate_trades`."""
    return f"""(quote_is_stable AND coalesce(volume_quote_stable < {double(limits.stable)}, false)
        OR greatest(amount_sold, amount_bought) < {double(limits.token)})"""


def annotate_trades(
    trade_rows: DataFrame,
    limits: DustLimits = DustLimits(),
    blockless_alone: bool = False,
) -> DataFrame:
    """Clean the numeric columns and add all flags, along with the window columns they depend on.

    Rows with a null block number are grouped as one block, or as one block each if `blockless_alone` is set.
    """
    df = with_columns(
        _clean_numeric_columns(trade_rows),
        log_index="coalesce(log_index, 0)",
        own_block="IF(block_number IS NULL, row_id, 0)" if blockless_alone else "0",
    )
    by_transaction, by_block = build_groupings(
        df, ["row_id"], ["tx_hash"], ["block_number", "own_block"]
    )
    df = by_transaction.attach(df, flags.TRANSACTION_WINDOW_SPEC)
    return _add_labels(
        by_block.attach(df, flags.block_window_spec(order=("log_index", "row_id"))),
        limits,
    )


def find_rule_mismatches(
    flagged_trades: DataFrame, limits: DustLimits = DustLimits()
) -> DataFrame:
    """Return one row per trade and flag where the warehouse and export rules disagree.

    Both rule sets use the same grouping and ordering, so the window columns in `flagged_trades` are reused.
    """
    baseline_df = with_columns(
        flagged_trades, warehouse=struct_of(FLAG_COLUMNS), quote_is_stable="true"
    )
    relabelled_df = _add_labels(_clean_numeric_columns(baseline_df), limits)
    comparison_structs = (
        named_struct(
            flag=text(flag), warehouse_value=f"warehouse.{flag}", rubric_value=flag
        )
        for flag in FLAG_COLUMNS
    )
    comparison_df = relabelled_df.selectExpr(
        "chain", "tx_hash", "log_index", inline_structs(comparison_structs)
    )
    return comparison_df.filter("warehouse_value <> rubric_value")


def _clean_numeric_columns(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        amount_sold=f"coalesce({finite_or_null('amount_sold')}, 0D)",
        amount_bought=f"coalesce({finite_or_null('amount_bought')}, 0D)",
        volume_quote_stable=finite_or_null("volume_quote_stable"),
        quote_is_stable="coalesce(quote_is_stable, true)",
    )


def _add_labels(windowed_df: DataFrame, limits: DustLimits) -> DataFrame:
    warehouse_rules = flags.transaction_flags(limits) | flags.BLOCK_FLAGS
    export_overrides = {
        "is_dust": is_export_dust(limits),
        "is_self_churn": f"{flags.HAS_KNOWN_DIRECTION} AND {flags.HAS_REVERSE_PEER}",
        "is_potential_sandwich_leg": f"block_number IS NOT NULL AND {warehouse_rules['is_potential_sandwich_leg']}",
    }
    flagged_df = with_columns(windowed_df, **(warehouse_rules | export_overrides))
    return with_columns(
        flagged_df,
        is_clean=flags.IS_CLEAN,
        is_orderflow_interesting=flags.IS_INTERESTING,
    )
