"""Trade and summary views, formatted and ordered for the dashboard."""

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named
from tradegrain.operators.ordering import add_row_numbers
from tradegrain.operators.ranking import top_n_per_group
from tradegrain.plans.marts import MART_KEY

TRADES_PAGE_ROWS = 25
ORDERFLOW_PAGE_ROWS = 30

# Cast block numbers to strings so front ends don't apply numeric formatting.
_BLOCK_NUMBER = "string(block_number) AS block_number"
_FEE_RECIPIENT = "coalesce(fee_recipient, '') AS fee_recipient"

# Dashboard aliases for the volume mart's count columns.
_NOISE_COUNTS = {
    "trades": "trade_count",
    "clean_trades": "clean_trade_count",
    "dust_trades": "dust_trade_count",
    "self_churn_trades": "self_churn_trade_count",
}


def trades_view(trades: DataFrame) -> DataFrame:
    """Return all trades with row numbers, ordered by chain and then newest first."""
    display_df = trades.selectExpr(
        "chain",
        "chain_id",
        "protocol",
        "pool",
        "pool_address",
        "block_number",
        "tx_hash",
        "log_index",
        "trader",
        "token_sold",
        "token_bought",
        "amount_sold",
        "amount_bought",
        "amount_sold_raw",
        "amount_bought_raw",
        "coalesce(price_token1_per_token0, 0D) AS price_token1_per_token0",
        "volume_token0",
        "volume_quote_stable",
        "is_dust",
        "is_self_churn",
        "is_clean",
        "is_multi_swap_tx",
        "is_same_block_pool_burst",
        "is_potential_sandwich_leg",
        "is_orderflow_interesting",
        _FEE_RECIPIENT,
        "direction",
        "fee_tier",
    )
    return _with_row_position(display_df, "log_index DESC")


def orderflow_trades_view(trades: DataFrame) -> DataFrame:
    """Return orderflow-flagged trades, newest block first, then by log index to show patterns in execution order."""
    display_df = trades.filter("is_orderflow_interesting").selectExpr(
        "chain",
        "protocol",
        "pool",
        "pool_address",
        "block_number",
        "tx_hash",
        "log_index",
        "trader",
        "volume_quote_stable",
        "price_token1_per_token0",
        "fee_tier",
        "is_clean",
        "int(is_multi_swap_tx) AS multi_swap",
        "int(is_same_block_pool_burst) AS burst",
        "int(is_potential_sandwich_leg) AS sandwich_proxy",
        _FEE_RECIPIENT,
        "direction",
    )
    return _with_row_position(display_df, "log_index")


def first_pages(trades: DataFrame) -> DataFrame:
    """Return the first page of both trade views in a single pass, without a global sort."""
    page_expr = "explode(IF(is_orderflow_interesting, array('trades', 'orderflow'), array('trades'))) AS page"
    order_by = [
        "chain",
        "block_number DESC",
        "IF(page = 'trades', log_index, 0) DESC",
        "log_index",
        "tx_hash",
    ]
    max_page_rows = max(TRADES_PAGE_ROWS, ORDERFLOW_PAGE_ROWS)
    ranked_df = top_n_per_group(
        trades.selectExpr("*", page_expr), ["page"], order_by, max_page_rows, "place"
    )
    return ranked_df.filter(
        f"place <= IF(page = 'trades', {TRADES_PAGE_ROWS}, {ORDERFLOW_PAGE_ROWS})"
    ).selectExpr(
        "page",
        "bigint(place) AS row_position",
        "chain",
        "protocol",
        "pool",
        _BLOCK_NUMBER,
        "tx_hash",
        "log_index",
        "trader",
        "direction",
        "volume_quote_stable",
        "is_clean",
        _FEE_RECIPIENT,
    )


def noise_summary(market_metrics: DataFrame) -> DataFrame:
    """Return noise metrics from `aggregate_market_metrics`, ranked by clean volume and by orderflow-flagged volume.

    The unpartitioned ranking windows only sort aggregated rows, one per chain and protocol.
    """

    def build_rank_expr(volume_column: str) -> str:
        return f"row_number() OVER (ORDER BY {volume_column} DESC NULLS LAST, chain, protocol)"

    return market_metrics.select(
        *MART_KEY,
        *named(
            **_NOISE_COUNTS,
            volume_stable="coalesce(volume_quote_stable, 0D)",
            clean_volume_stable="coalesce(clean_volume_quote_stable, 0D)",
            clean_volume_rank=build_rank_expr("clean_volume_quote_stable"),
            interesting_volume_rank=build_rank_expr("interesting_volume_quote_stable"),
        ),
    )


def headline_totals(market_metrics: DataFrame) -> DataFrame:
    """Sum the `aggregate_market_metrics` output across all chains and protocols into a single row."""
    count_columns = _NOISE_COUNTS | {
        column: column for column in ("interesting_trades", "sandwich_proxy_trades")
    }
    return market_metrics.agg(
        *named(
            **{
                alias: f"coalesce(sum({column}), 0)"
                for alias, column in count_columns.items()
            },
            volume_stable="sum(volume_quote_stable)",
            clean_volume_stable="sum(clean_volume_quote_stable)",
            interesting_volume="coalesce(sum(interesting_volume_quote_stable), 0D)",
        )
    )


def _with_row_position(display_df: DataFrame, order_within_block: str) -> DataFrame:
    numbered_df = add_row_numbers(
        display_df,
        ["chain", "block_number DESC", order_within_block, "tx_hash"],
        "row_position",
    )
    select_exprs = (
        _BLOCK_NUMBER if column == "block_number" else column
        for column in display_df.columns
    )
    return numbered_df.selectExpr("row_position", *select_exprs)
