"""Quality scorecard: label distribution, clean versus total volume, and sensitivity to the dust threshold.

Trades are aggregated in one pass into a single summary row, from which the headline and threshold tables are derived.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tradegrain.errors import InputError
from tradegrain.functions.measures import (
    rate,
    share,
    volume_sum_or_zero,
    wilson_interval,
)
from tradegrain.functions.sql import array_of, double, named, named_struct, with_columns
from tradegrain.plans.flags import is_dust
from tradegrain.plans.trades import FLAG_COLUMNS
from tradegrain.quality.rubric import annotate_trades, is_export_dust
from tradegrain.settings import DustLimits
from tradegrain.sources.reports import write_report
from tradegrain.sources.tables import materialize_summary, collect_summary

# USD dust thresholds evaluated in the sensitivity sweep.
SWEEP_THRESHOLDS = (0.1, 0.5, 1.0, 5.0, 10.0)

# Above this noise share, total volume no longer reflects real trading activity.
NOISE_CAVEAT_SHARE = 0.5

# Defaults for columns that may be missing from older trade tables.
_MISSING_COLUMN_DEFAULTS = dict.fromkeys(FLAG_COLUMNS, "false") | dict.fromkeys(
    ("amount_sold", "amount_bought", "volume_quote_stable"), "double(NULL)"
)

_COUNTS = (
    "trades",
    "dust",
    "self_churn",
    "clean",
    "orderflow_interesting",
    "potential_sandwich_leg",
)
RATES = {
    "dust_rate": rate("dust", "trades"),
    "self_churn_rate": rate("self_churn", "trades"),
    "clean_rate": rate("clean", "trades"),
    "interesting_rate": rate("orderflow_interesting", "trades"),
}
VOLUMES = {
    "total_volume": "round(all_dollars, 6)",
    "clean_volume": "round(clean_dollars, 6)",
    "noisy_volume": "round(noisy_dollars, 6)",
    "noise_share_of_volume": rate("noisy_dollars", "all_dollars"),
}
_CAVEAT_CONDITIONS = {
    "noise_caveat": f"{VOLUMES['noise_share_of_volume']} > {double(NOISE_CAVEAT_SHARE)}",
    "flat_sweep_caveat": f"{rate('array_min(sweep.clean)', 'trades')} = {rate('array_max(sweep.clean)', 'trades')}",
}
_CAVEAT_TEXTS = {
    "noise_caveat": "More than half of the volume is dust or self-churn. Quote the clean volume, not the total.",
    "flat_sweep_caveat": "No dust limit in the sweep moves the clean rate, so these trades cannot guide its choice.",
}


def tally(
    trades: DataFrame,
    limits: DustLimits = DustLimits(),
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    dust_rule: Callable[[DustLimits], str] = is_dust,
) -> DataFrame:
    """Aggregate labelled trades into one row of counts and unrounded volumes, with per-threshold metrics in `sweep`.

    Only the dust rule depends on the threshold, so the sweep needs no regrouping. Flag columns missing
    from older tables default to false.
    """
    existing_columns = trades.columns
    if "is_clean" not in existing_columns:
        raise InputError(
            "the trade table has no is_clean column, so it is not labelled"
        )
    filled_df = with_columns(
        trades,
        **{
            name: value
            for name, value in _MISSING_COLUMN_DEFAULTS.items()
            if name not in existing_columns
        },
    )

    def build_noise_measures(dust_expr: str, clean_expr: str) -> dict[str, str]:
        return {
            "dust": f"count_if({dust_expr})",
            "clean": f"count_if({clean_expr})",
            "clean_dollars": volume_sum_or_zero(clean_expr),
            "noisy_dollars": volume_sum_or_zero(f"NOT ({clean_expr})"),
        }

    def build_threshold_struct(threshold: float) -> str:
        dust_expr = dust_rule(replace(limits, stable=threshold))
        return named_struct(
            dust_usdc_threshold=double(threshold),
            **build_noise_measures(dust_expr, f"NOT ({dust_expr} OR is_self_churn)"),
        )

    return filled_df.agg(
        *named(
            trades="count(*)",
            self_churn="count_if(is_self_churn)",
            multi_swap="count_if(is_multi_swap_tx)",
            burst="count_if(is_same_block_pool_burst)",
            potential_sandwich_leg="count_if(is_potential_sandwich_leg)",
            orderflow_interesting="count_if(is_orderflow_interesting)",
            all_dollars=volume_sum_or_zero(),
            interesting_dollars=volume_sum_or_zero("is_orderflow_interesting"),
            **build_noise_measures("is_dust", "is_clean"),
            sweep=array_of(map(build_threshold_struct, thresholds)),
        )
    )


def headline_scorecard(summary_df: DataFrame) -> DataFrame:
    """Return the scorecard based on the trades' existing labels."""
    return summary_df.select(*_COUNTS, *named(**RATES, **VOLUMES, **_CAVEAT_CONDITIONS))


def threshold_scorecard(summary_df: DataFrame) -> DataFrame:
    """Return one scorecard row per sweep threshold."""
    sweep_df = summary_df.drop(
        "dust", "clean", "clean_dollars", "noisy_dollars"
    ).selectExpr("*", "inline(sweep)")
    return sweep_df.select(
        "dust_usdc_threshold",
        *_COUNTS,
        *named(**RATES, **VOLUMES, **_CAVEAT_CONDITIONS),
    )


def threshold_sweep(summary_df: DataFrame) -> DataFrame:
    """Report the sensitivity of the clean rate and clean volume to the USD dust threshold."""
    return threshold_scorecard(summary_df).selectExpr(
        "dust_usdc_threshold",
        "clean_rate",
        "dust_rate",
        "clean_volume AS clean_volume_quote_stable",
        "noise_share_of_volume",
    )


def score_trades(
    trades: DataFrame,
    source: str,
    report_folder: str,
    limits: DustLimits = DustLimits(),
) -> DataFrame:
    """Write the scorecard for a labelled trade table and return its aggregates."""
    return _report(tally(trades, limits), source, report_folder)


def score_export(
    trade_rows: DataFrame,
    source: str,
    report_folder: str,
    limits: DustLimits = DustLimits(),
) -> DataFrame:
    """Label exported trades, write their scorecard and return its aggregates."""
    return _report(
        tally(annotate_trades(trade_rows, limits), limits, dust_rule=is_export_dust),
        source,
        report_folder,
    )


def pool_scorecard(trades: DataFrame) -> DataFrame:
    """Compute noise metrics per pool, with a Wilson interval showing clean rate uncertainty in low-activity pools."""
    ci_low, ci_high = wilson_interval("count_if(is_clean)", "count(*)")
    pool_metrics_df = trades.groupBy("chain", "pool_address").agg(
        *named(
            trades="count(*)",
            clean_rate="count_if(is_clean) / count(*)",
            dust_rate="count_if(is_dust) / count(*)",
            self_churn_rate="count_if(is_self_churn) / count(*)",
            interesting_rate="count_if(is_orderflow_interesting) / count(*)",
            clean_ci_low=ci_low,
            clean_ci_high=ci_high,
            total_volume=volume_sum_or_zero(),
            noise_share_of_volume=share(
                volume_sum_or_zero("NOT is_clean"), volume_sum_or_zero()
            ),
        )
    )
    return with_columns(
        pool_metrics_df,
        noise_caveat=f"noise_share_of_volume > {double(NOISE_CAVEAT_SHARE)}",
    )


def _report(summary_df: DataFrame, source: str, report_folder: str) -> DataFrame:
    summary_df = materialize_summary(summary_df)
    (metrics,) = collect_summary(headline_scorecard(summary_df))
    write_report(
        summary_df.sparkSession,
        report_folder,
        "scorecard",
        source,
        label_distribution={name: metrics[name] for name in (*_COUNTS, *RATES)},
        volume_impact={name: metrics[name] for name in VOLUMES},
        threshold_sweep=collect_summary(threshold_sweep(summary_df)),
        caveats=[caveat for name, caveat in _CAVEAT_TEXTS.items() if metrics[name]],
    )
    return summary_df
