"""Convert raw integer amounts to decimal-adjusted token amounts, prices and USD volumes."""

from pyspark.sql import DataFrame

from tradegrain.functions.sql import with_columns


def price_swaps(typed_swaps: DataFrame) -> DataFrame:
    """Add the pool label, decimal-adjusted amounts, price and volume columns.

    USD volume is only available for pools quoted in a stablecoin. The two log families use opposite
    sign conventions, so volumes and prices use absolute values.
    """
    scaled_df = with_columns(
        typed_swaps,
        pool="concat(token0_symbol, '/', token1_symbol)",
        amount_sold=_scale_by_decimals("amount_sold_raw", "sold_decimals"),
        amount_bought=_scale_by_decimals("amount_bought_raw", "bought_decimals"),
        volume_token0=f"abs({_scale_by_decimals('amount0_raw', 'token0_decimals')})",
        volume_token1=f"abs({_scale_by_decimals('amount1_raw', 'token1_decimals')})",
    )
    return with_columns(
        scaled_df,
        price_token1_per_token0="""
            CASE WHEN volume_token0 > 0 AND volume_token1 > 0 THEN volume_token1 / volume_token0 END""",
        volume_quote_stable="""
            CASE WHEN quote_is_stable AND quote_token = 'token0' THEN volume_token0
                 WHEN quote_is_stable AND quote_token = 'token1' THEN volume_token1 END""",
    )


def _scale_by_decimals(raw_amount: str, decimals: str) -> str:
    return f"double({raw_amount}) / pow(10, {decimals})"
