"""Chi-square test of independence between interesting orderflow and the block's fee recipient."""

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named
from tradegrain.inference.distributions import chi_square_tail
from tradegrain.sources.tables import create_local_df, collect_summary

TOP_RECIPIENTS = 4


def recipient_crosstab(trades: DataFrame, top_n: int = TOP_RECIPIENTS) -> DataFrame:
    """Count interesting and other trades for the `top_n` fee recipients by trade count, grouping the rest as 'other'.

    The 'other' row is the grand total minus the top recipients, so only those few rows leave the aggregation.
    """
    recipients = trades.selectExpr(
        "coalesce(fee_recipient, 'unknown') AS recipient", "is_orderflow_interesting"
    )
    counts = recipients.rollup("recipient").agg(
        *named(total="count(*)", flagged="count_if(is_orderflow_interesting)")
    )
    top_counts = counts.orderBy(["total", "recipient"], ascending=[False, True]).limit(
        top_n + 1
    )

    def build_group_count(column: str) -> str:
        """Convert the grand total (null recipient, always sorted first) to the 'other' count; keep the rest as is."""
        top_sum = f"sum(IF(recipient IS NULL, 0, {column})) OVER ()"
        return f"IF(recipient IS NULL, {column} - {top_sum}, {column})"

    groups = top_counts.select(
        *named(
            recipient_rank=f"IF(recipient IS NULL, {top_n + 1}, row_number() OVER (ORDER BY total DESC, recipient) - 1)",
            recipient_group="coalesce(recipient, 'other')",
            trades=build_group_count("total"),
            interesting_trades=build_group_count("flagged"),
        )
    )
    return groups.filter("trades > 0").selectExpr(
        "*", "trades - interesting_trades AS other_trades"
    )


def chi_square(crosstab: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test on `recipient_crosstab`, with Yates' continuity correction for two groups.

    The result is empty unless there are at least two groups and both trade classes are present.
    """
    observed = [
        (row["interesting_trades"], row["other_trades"])
        for row in collect_summary(crosstab)
    ]
    column_totals = [sum(column) for column in zip(*observed)]
    n, dof = sum(column_totals), len(observed) - 1
    results = []
    if dof >= 1 and all(column_totals):
        correction = 0.5 if dof == 1 else 0.0
        cells = [
            (count, sum(group) * total / n)
            for group in observed
            for count, total in zip(group, column_totals)
        ]
        statistic = sum(
            max(abs(count - expected) - correction, 0.0) ** 2 / expected
            for count, expected in cells
        )
        results.append(
            {
                "n": n,
                "dof": dof,
                "statistic": statistic,
                "p_value": chi_square_tail(statistic, dof),
            }
        )
    result_df = create_local_df(
        crosstab.sparkSession,
        results,
        "n bigint, dof int, statistic double, p_value double",
    )
    return result_df.selectExpr(
        "n", "dof", "round(statistic, 4) AS statistic", "round(p_value, 6) AS p_value"
    )
