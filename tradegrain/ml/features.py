"""Model features and rule-based weak labels."""

from pyspark.sql import DataFrame

from tradegrain.functions.measures import finite_or_null
from tradegrain.functions.sql import named, with_columns
from tradegrain.plans.flags import HAS_REVERSE_PEER
from tradegrain.quality.rubric import annotate_trades
from tradegrain.settings import DustLimits

_FEATURE_EXPRS = {
    "amount_sold": "amount_sold",
    "amount_bought": "amount_bought",
    "volume_quote_stable": "volume_quote_stable",
    "log1p_volume": "log1p(greatest(volume_quote_stable, 0D))",
    "min_amount": "least(amount_sold, amount_bought)",
    "quote_is_stable": "int(quote_is_stable)",
    "dir_0_to_1": "int(direction = '0_to_1')",
    "dir_1_to_0": "int(direction = '1_to_0')",
    "peer_count": "peer_count",
    "has_reverse_peer": f"int({HAS_REVERSE_PEER})",
    "same_tx_swap_count": "same_tx_swap_count",
    "same_block_pool_swap_count": "same_block_pool_swap_count",
    "same_block_pool_tx_count": "same_block_pool_tx_count",
}
_LABEL_EXPRS = {
    "is_noisy": "int(NOT is_clean)",
    "is_orderflow_interesting": "int(is_orderflow_interesting)",
    "is_clean": "int(is_clean)",
    "is_dust": "int(is_dust)",
    "is_self_churn": "int(is_self_churn)",
}
FEATURES = tuple(_FEATURE_EXPRS)


def build_export_features(
    trade_rows: DataFrame, limits: DustLimits = DustLimits()
) -> DataFrame:
    """Build features and labels for exported trades, keyed by `row_id`. The output contains no nulls."""
    return _select_features(annotate_trades(trade_rows, limits), "row_id")


def build_warehouse_features(flagged_trades: DataFrame) -> DataFrame:
    """Build features and labels for warehouse trades, reusing the columns computed during flagging."""
    trades = with_columns(
        flagged_trades, quote_is_stable="volume_quote_stable IS NOT NULL"
    )
    return _select_features(trades, "chain", "tx_hash", "log_index")


def _select_features(labelled: DataFrame, *key_columns: str) -> DataFrame:
    numeric_columns = ("amount_sold", "amount_bought", "volume_quote_stable")
    filled = with_columns(
        labelled,
        **{name: f"coalesce({finite_or_null(name)}, 0D)" for name in numeric_columns},
    )
    return filled.select(*key_columns, *named(**_FEATURE_EXPRS, **_LABEL_EXPRS))
