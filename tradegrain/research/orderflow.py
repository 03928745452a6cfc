"""Orderflow pattern analysis: prevalence, concentration and overlap with the noise filters."""

from pyspark.sql import DataFrame

from tradegrain.functions.measures import (
    CLASSIFICATION_METRICS,
    confusion_counts,
    rate,
    volume_sum_or_zero,
)
from tradegrain.functions.sql import named, with_columns
from tradegrain.operators.groups import GroupWindowSpec, build_groupings
from tradegrain.plans.trades import FLAG_COLUMNS
from tradegrain.quality.rubric import annotate_trades
from tradegrain.settings import DustLimits
from tradegrain.sources.reports import write_report
from tradegrain.sources.scratch import materialize
from tradegrain.sources.tables import materialize_summary, collect_summary

_STUDY_METADATA = {
    "hypothesis": "The noise filters leave most of the volume that has orderflow structure in the clean figures.",
    "method": "Each exported row is flagged among the rows of its transaction and of its pool and block, and summed.",
    "limitations": [
        "A trade that was exported twice counts twice, and makes its transaction look like a multi-swap.",
        "A row without a block is taken to be alone in one, so it can be neither a burst nor a sandwich leg.",
        "A row without a dollar volume counts in every rate and in no volume.",
        "The sandwich flag compares only the directions of neighbours, and not who traded or at what price.",
    ],
}


def orderflow_summary(
    trade_rows: DataFrame, limits: DustLimits = DustLimits()
) -> DataFrame:
    """Summarize exported trades in one row, with the rate of each flag and the volume for the main flags.

    A trade with a null block number is treated as the only trade in its block. A null log index defaults to 1.
    """
    indexed_trades = with_columns(trade_rows, log_index="coalesce(log_index, 1)")
    volume_exprs = {
        "total_volume": volume_sum_or_zero(),
        "clean_volume": volume_sum_or_zero("is_clean"),
        "interesting_volume": volume_sum_or_zero("is_orderflow_interesting"),
        "sandwich_proxy_volume": volume_sum_or_zero("is_potential_sandwich_leg"),
    }
    return annotate_trades(indexed_trades, limits, blockless_alone=True).agg(
        *named(
            trades="count(*)",
            **{
                f"{flag.removeprefix('is_')}_rate": rate(
                    f"count_if({flag})", "count(*)"
                )
                for flag in FLAG_COLUMNS
            },
            **{name: f"round({expr}, 4)" for name, expr in volume_exprs.items()},
            interesting_share_of_volume=rate(
                volume_exprs["interesting_volume"], volume_exprs["total_volume"]
            ),
            clean_share_of_volume=rate(
                volume_exprs["clean_volume"], volume_exprs["total_volume"]
            ),
        )
    )


def report_orderflow(
    trade_rows: DataFrame, source: str, report_dir: str, augmented: bool = False
) -> DataFrame:
    """Write the orderflow report as JSON and return the `orderflow_summary` it is based on."""
    summary = materialize_summary(orderflow_summary(trade_rows))
    (evidence,) = collect_summary(summary)
    write_report(
        trade_rows.sparkSession,
        report_dir,
        "orderflow",
        source,
        augmented=augmented,
        evidence=evidence,
        **_STUDY_METADATA,
    )
    return summary


def flag_overlap(trades: DataFrame) -> DataFrame:
    """Aggregate trade count and volume per chain and flag combination, with their shares of the chain totals."""
    flag_cols = [
        flag
        for flag in FLAG_COLUMNS
        if flag not in ("is_clean", "is_orderflow_interesting")
    ]
    flag_stats = trades.groupBy("chain", *flag_cols).agg(
        *named(trades="count(*)", volume=volume_sum_or_zero())
    )
    # These window partitions stay small: five flags give at most 32 rows per chain.
    return with_columns(
        flag_stats,
        trade_share="trades / sum(trades) OVER (PARTITION BY chain)",
        volume_share="try_divide(volume, sum(volume) OVER (PARTITION BY chain))",
    )


def compare_noise_to_orderflow(trades: DataFrame) -> DataFrame:
    """Evaluate "not clean" as a predictor of "interesting" per chain, including the false negative volume."""
    confusion_exprs = confusion_counts("is_orderflow_interesting", "NOT is_clean")
    missed_volume_expr = volume_sum_or_zero("is_orderflow_interesting AND is_clean")
    confusion_matrix = trades.groupBy("chain").agg(
        *named(**confusion_exprs, missed_volume=missed_volume_expr)
    )
    return confusion_matrix.select(
        "chain", *confusion_exprs, *named(**CLASSIFICATION_METRICS), "missed_volume"
    )


def builder_concentration(trades: DataFrame) -> DataFrame:
    """Aggregate interesting orderflow per chain and fee recipient. Lift > 1 means a rate above the chain average."""
    attributed_trades = with_columns(
        trades, fee_recipient="coalesce(fee_recipient, 'unknown')"
    )
    builder_stats = materialize(
        attributed_trades.groupBy("chain", "fee_recipient").agg(
            *named(
                blocks="count(DISTINCT block_number)",
                trades="count(*)",
                interesting_trades="count_if(is_orderflow_interesting)",
                sandwich_proxy_trades="count_if(is_potential_sandwich_leg)",
                interesting_volume=volume_sum_or_zero("is_orderflow_interesting"),
                interesting_rate="count_if(is_orderflow_interesting) / count(*)",
            )
        )
    )
    (by_chain,) = build_groupings(builder_stats, ["fee_recipient"], ["chain"])
    window_spec = GroupWindowSpec(
        totals={
            "chain_trades": "sum(trades)",
            "chain_interesting": "sum(interesting_trades)",
        }
    )
    return by_chain.attach(builder_stats, window_spec).selectExpr(
        *builder_stats.columns,
        "try_divide(interesting_trades, chain_interesting) AS share_of_interesting",
        "try_divide(interesting_rate, chain_interesting / chain_trades) AS lift",
    )
