"""Summary table of confidence intervals and tests, each with its hypothesis and a readable interpretation."""

from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame

from tradegrain.functions.sql import with_columns
from tradegrain.inference.independence import chi_square, recipient_crosstab
from tradegrain.inference.intervals import noise_share_interval, wilson_rates
from tradegrain.inference.rank_test import mann_whitney
from tradegrain.schemas import SWAP_KEY
from tradegrain.session import run_concurrently
from tradegrain.settings import DEFAULT_SEED
from tradegrain.sources.tables import create_local_df, collect_summary

TESTED_COLUMNS = (
    *SWAP_KEY,
    "volume_quote_stable",
    "is_clean",
    "is_dust",
    "is_orderflow_interesting",
    "fee_recipient",
)

_SCHEMA = """
    test_name string, hypothesis string, statistic double, p_value double,
    estimate double, ci_low double, ci_high double, n bigint, interpretation string
"""

_HYPOTHESES = {
    "wilson_clean_rate": "What share of the trades is clean?",
    "wilson_interesting_rate": "What share of the trades carries an orderflow flag?",
    "wilson_dust_rate": "What share of the trades is dust?",
    "bootstrap_noise_volume_share": "What share of the dollar volume is dust or self-churn?",
    "mannwhitney_volume_interesting_vs_other": "Do interesting trades have the same dollar sizes as the others?",
    "chi2_interesting_vs_fee_recipient": "Is interesting orderflow independent of the block's fee recipient?",
}
_INTERVAL_TEMPLATE = (
    "{estimate:.2%}, with a 95% interval from {ci_low:.2%} to {ci_high:.2%}"
)

Results = list[dict[str, Any]]


def stat_tests(trades: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Run the statistical tests and return up to six rows, omitting tests with insufficient data.

    The tests read `TESTED_COLUMNS` concurrently, so pass a materialized table to avoid recomputing its lineage.
    """
    tests: list[Callable[[DataFrame], Results]] = [
        _wilson_rate_results,
        partial(_noise_share_results, seed=seed),
        _sizes,
    ]
    if "fee_recipient" in trades.columns:
        tests.append(_chi_square_results)
    results = chain(
        *run_concurrently(
            trades.sparkSession, *(partial(test, trades) for test in tests)
        )
    )
    rows = (
        result | {"hypothesis": _HYPOTHESES[result["test_name"]]} for result in results
    )
    return create_local_df(trades.sparkSession, rows, _SCHEMA)


def _wilson_rate_results(trades: DataFrame) -> Results:
    return _collect_with_interpretation(
        wilson_rates(trades),
        "{successes} of {n} trades: " + _INTERVAL_TEMPLATE,
        statistic="estimate",
    )


def _noise_share_results(trades: DataFrame, seed: int) -> Results:
    return _collect_with_interpretation(
        noise_share_interval(trades, seed),
        "Noise makes up " + _INTERVAL_TEMPLATE,
        test_name="'bootstrap_noise_volume_share'",
        statistic="estimate",
    )


def _sizes(trades: DataFrame) -> Results:
    return _collect_with_interpretation(
        mann_whitney(trades),
        "The medians are ${median_interesting:,.2f} and ${median_other:,.2f}; two-sided p = {p_value:.6f}",
        test_name="'mannwhitney_volume_interesting_vs_other'",
        estimate="round(estimate, 6)",
        n="n_interesting + n_other",
    )


def _chi_square_results(trades: DataFrame) -> Results:
    return _collect_with_interpretation(
        chi_square(recipient_crosstab(trades)),
        "Chi-square is {statistic:.2f} with {dof} degrees of freedom; p = {p_value:.6f}",
        test_name="'chi2_interesting_vs_fee_recipient'",
        estimate="double(dof)",
    )


def _collect_with_interpretation(
    results: DataFrame, template: str, **columns: str
) -> Results:
    rows = collect_summary(with_columns(results, **columns))
    return [row | {"interpretation": template.format(**row)} for row in rows]
