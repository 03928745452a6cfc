"""Mann-Whitney U test comparing the dollar volume of orderflow-interesting trades with other trades."""

from math import sqrt
from typing import Any

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named
from tradegrain.inference.distributions import exact_u_cdf, normal_tail
from tradegrain.operators.ordering import add_running_counts
from tradegrain.sources.tables import create_local_df, collect_summary

MIN_GROUP_SIZE = 3

# Use the exact p-value when the smaller group is at most this size and there are no ties.
EXACT_GROUP_SIZE = 8

_SCHEMA = """
    n_interesting bigint, n_other bigint, statistic double, p_value double,
    median_interesting double, median_other double
"""


def mann_whitney(trades: DataFrame) -> DataFrame:
    """Compute the U statistic, two-sided p-value and exact group medians. Return no rows if a group is too small.

    Trades are first aggregated by volume, so tied values collapse to a single row. Ranks and medians are
    then derived from running counts over those rows.
    """
    volume_counts = trades.groupBy(
        *named(volume="coalesce(volume_quote_stable, 0D)")
    ).agg(
        *named(
            interesting="count_if(is_orderflow_interesting)",
            other="count_if(NOT is_orderflow_interesting)",
        )
    )
    ranked, group_sizes = add_running_counts(
        volume_counts, ["volume"], ["interesting", "other"]
    )
    results = []
    if min(group_sizes.values()) >= MIN_GROUP_SIZE:
        aggregates = named(
            twice_u="sum(CAST(interesting AS DECIMAL(19, 0)) * (2 * other_before + other))",
            ties="sum(pow(interesting + other, 3) - (interesting + other))",
            volumes="count(*)",
            **{f"n_{group}": f"{size}L" for group, size in group_sizes.items()},
            **{
                f"median_{group}": _median(group, size)
                for group, size in group_sizes.items()
            },
        )
        (summary,) = collect_summary(ranked.agg(*aggregates))
        results.append(
            summary
            | {"statistic": int(summary["twice_u"]) / 2, "p_value": _p_value(summary)}
        )
    return create_local_df(trades.sparkSession, results, _SCHEMA).selectExpr(
        "n_interesting",
        "n_other",
        "statistic",
        "round(least(p_value, 1D), 6) AS p_value",
        "median_interesting",
        "median_other",
        "median_interesting - median_other AS estimate",
    )


def _median(group: str, size: int) -> str:
    lower, upper = (
        f"min(volume) FILTER (WHERE {group}_before + {group} >= {rank})"
        for rank in ((size + 1) // 2, size // 2 + 1)
    )
    return f"({lower} + {upper}) / 2"


def _p_value(summary: dict[str, Any]) -> float:
    if summary["volumes"] == 1:
        return 1.0
    n_small, n_large = sorted((summary["n_interesting"], summary["n_other"]))
    n = n_small + n_large
    n_pairs = n_small * n_large
    twice_u = int(summary["twice_u"])
    if n_small <= EXACT_GROUP_SIZE and summary["volumes"] == n:
        return 2 * exact_u_cdf(
            min(twice_u // 2, n_pairs - twice_u // 2), n_small, n_large
        )
    variance = n_pairs / 12 * (n + 1 - summary["ties"] / (n * (n - 1)))
    return 2 * normal_tail((abs(twice_u - n_pairs) / 2 - 0.5) / sqrt(variance))
