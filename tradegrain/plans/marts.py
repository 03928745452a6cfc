"""Trade counts and USD volume per chain and protocol."""

from pyspark.sql import DataFrame

from tradegrain.functions.measures import volume_sum, volume_sum_or_zero
from tradegrain.functions.sql import named, with_columns

MART_KEY = ("chain", "protocol")

VOLUME_MEASURES = {
    "trade_count": "count(*)",
    "clean_trade_count": "count_if(is_clean)",
    "dust_trade_count": "count_if(is_dust)",
    "self_churn_trade_count": "count_if(is_self_churn)",
    "volume_quote_stable": volume_sum(),
    "clean_volume_quote_stable": volume_sum("is_clean"),
    "min_block": "min(block_number)",
    "max_block": "max(block_number)",
}
_SIGNAL_MEASURES = {
    "trade_count": "count(*)",
    "multi_swap_trades": "count_if(is_multi_swap_tx)",
    "burst_trades": "count_if(is_same_block_pool_burst)",
    "sandwich_proxy_trades": "count_if(is_potential_sandwich_leg)",
    "interesting_trades": "count_if(is_orderflow_interesting)",
    "clean_trades": "count_if(is_clean)",
    "total_volume_quote_stable": volume_sum_or_zero(),
    "clean_volume_quote_stable": volume_sum_or_zero("is_clean"),
    "interesting_volume_quote_stable": volume_sum_or_zero("is_orderflow_interesting"),
}


def volume_by_protocol(trades: DataFrame) -> DataFrame:
    """Aggregate total and clean trade counts and volumes. A volume is null if no trade has a USD value."""
    return trades.groupBy(*MART_KEY).agg(*named(**VOLUME_MEASURES))


def aggregate_market_metrics(trades: DataFrame) -> DataFrame:
    """Compute the volume mart plus the orderflow mart's counts and volumes in a single pass."""
    return trades.groupBy(*MART_KEY).agg(*named(**_SIGNAL_MEASURES | VOLUME_MEASURES))


def orderflow_signals(trades: DataFrame) -> DataFrame:
    """Aggregate orderflow flag counts, volumes and rates per chain and protocol."""
    aggregated_df = trades.groupBy(*MART_KEY).agg(*named(**_SIGNAL_MEASURES))
    return with_columns(
        aggregated_df,
        interesting_trade_rate="round(interesting_trades / trade_count, 4)",
        interesting_volume_share="round(try_divide(interesting_volume_quote_stable, total_volume_quote_stable), 4)",
    )
