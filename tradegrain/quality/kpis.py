"""Quality and orderflow KPIs as a metric table."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tradegrain.functions.measures import rate
from tradegrain.functions.sql import named_struct, inline_structs, text
from tradegrain.quality.scorecard import RATES, VOLUMES


class Indicator(NamedTuple):
    """A KPI definition whose `value` is a SQL expression over the scorecard aggregates."""

    metric: str
    unit: str
    value: str
    definition: str


# In display order.
INDICATORS = (
    Indicator("trades", "count", "trades", "Trades, each swap log counted once"),
    Indicator(
        "clean_rate",
        "share",
        RATES["clean_rate"],
        "Trades that are neither dust nor self-churn",
    ),
    Indicator(
        "dust_rate",
        "share",
        RATES["dust_rate"],
        "Trades below the dollar limit or tiny on both sides",
    ),
    Indicator(
        "self_churn_rate",
        "share",
        RATES["self_churn_rate"],
        "Trades that their trader reverses in the same pool and transaction",
    ),
    Indicator(
        "noise_share_of_volume",
        "share",
        VOLUMES["noise_share_of_volume"],
        "Dollar volume of dust and self-churn",
    ),
    Indicator(
        "interesting_rate",
        "share",
        RATES["interesting_rate"],
        "Trades with at least one orderflow flag",
    ),
    Indicator(
        "interesting_volume_share",
        "share",
        rate("interesting_dollars", VOLUMES["total_volume"]),
        "Dollar volume of trades with at least one orderflow flag",
    ),
    Indicator(
        "sandwich_proxy_rate",
        "share",
        rate("potential_sandwich_leg", "trades"),
        "Trades in an A-B-A run of directions within a pool and block",
    ),
    Indicator(
        "multi_swap_rate",
        "share",
        rate("multi_swap", "trades"),
        "Trades that share their transaction",
    ),
    Indicator(
        "burst_rate",
        "share",
        rate("burst", "trades"),
        "Trades whose pool several transactions hit in that block",
    ),
    Indicator(
        "total_volume_quote_stable",
        "usd",
        VOLUMES["total_volume"],
        "Dollar volume of all trades",
    ),
    Indicator(
        "clean_volume_quote_stable",
        "usd",
        VOLUMES["clean_volume"],
        "Dollar volume of the clean trades",
    ),
)


def build_kpi_table(summary_df: DataFrame) -> DataFrame:
    """Build a table with one row per KPI from the scorecard aggregates."""
    kpi_structs = (
        named_struct(
            metric=text(indicator.metric),
            display_order=str(position),
            value=f"double({indicator.value})",
            unit=text(indicator.unit),
            definition=text(indicator.definition),
        )
        for position, indicator in enumerate(INDICATORS, start=1)
    )
    return summary_df.selectExpr(inline_structs(kpi_structs))


def select_kpis(
    kpis: DataFrame, unit: str | None = None, metric: str | None = None
) -> DataFrame:
    """Filter KPIs by unit and/or metric name, if given."""
    for column, filter_value in (("unit", unit), ("metric", metric)):
        if filter_value is not None:
            kpis = kpis.filter(f"{column} = {text(filter_value)}")
    return kpis
