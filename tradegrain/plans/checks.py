"""Data quality checks for staged swaps, trades and marts. Checks report failure counts instead of raising."""

from dataclasses import dataclass, field
from functools import cache, reduce

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, is_in, named_struct, inline_structs, text
from tradegrain.operators.joins import find_duplicate_hashes, split_by_bloom_filter
from tradegrain.plans.marts import orderflow_signals, volume_by_protocol
from tradegrain.plans.staging import stage_swaps
from tradegrain.plans.trades import FLAG_COLUMNS, build_flagged_trades
from tradegrain.schemas import PROTOCOLS, SWAP_KEY
from tradegrain.sources.scratch import materialize
from tradegrain.sources.tables import collect_summary


@dataclass(frozen=True)
class Expectations:
    """Constraints for one model: non-null columns, accepted values per column, and a unique grain."""

    not_null: tuple[str, ...]
    accepted_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    grain: tuple[str, ...] = ()


EXPECTATIONS = {
    "stage_swaps": Expectations(SWAP_KEY, {"protocol": PROTOCOLS}, SWAP_KEY),
    "canonical_trades": Expectations(
        (
            *SWAP_KEY,
            "is_clean",
            "is_orderflow_interesting",
            "is_potential_sandwich_leg",
        ),
        {"protocol": PROTOCOLS},
        SWAP_KEY,
    ),
    "volume_by_protocol": Expectations(("trade_count",)),
    "orderflow_signals": Expectations(("trade_count", "interesting_trade_rate")),
}


def check_swaps(raw_swaps: DataFrame) -> DataFrame:
    """Build and validate all four models from raw swaps without publishing them."""
    required_columns = (
        *SWAP_KEY,
        "protocol",
        "block_number",
        "volume_quote_stable",
        *FLAG_COLUMNS,
    )
    trades = materialize(build_flagged_trades(raw_swaps).selectExpr(*required_columns))
    return run_checks(
        stage_swaps=stage_swaps(raw_swaps),
        canonical_trades=trades,
        volume_by_protocol=volume_by_protocol(trades),
        orderflow_signals=orderflow_signals(trades),
    )


def run_checks(written: DataFrame | None = None, **models: DataFrame) -> DataFrame:
    """Return one result row per model and check. Model names must be keys of `EXPECTATIONS`.

    `written` marks one of the models as cheap to rescan, so only its keys with duplicate hashes are shuffled.
    """

    @cache
    def find_duplicate_candidates(grain: tuple[str, ...]) -> DataFrame:
        return split_by_bloom_filter(
            written, grain, find_duplicate_hashes(written, grain)
        )[0]

    def run_model_checks(model: str, df: DataFrame) -> DataFrame:
        grain = EXPECTATIONS[model].grain
        return check_model(
            model,
            df,
            EXPECTATIONS[model],
            find_duplicate_candidates(grain) if grain and df is written else None,
        )

    return reduce(
        DataFrame.union, (run_model_checks(model, df) for model, df in models.items())
    )


def describe_failures(results_df: DataFrame) -> str:
    """Format the failed checks as a message, or return an empty string if all passed."""
    failed_checks = collect_summary(results_df.filter("NOT passed"))
    return "; ".join(
        "{model} {check_name}: {failures} failures".format(**check)
        for check in failed_checks
    )


def check_model(
    model: str,
    df: DataFrame,
    expectations: Expectations,
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Run a model's checks in one pass. If given, `candidates_df` must include every row with a duplicate grain key."""
    failure_conditions = {
        f"not_null:{column}": f"{column} IS NULL" for column in expectations.not_null
    }
    for column, values in expectations.accepted_values.items():
        failure_conditions[f"accepted_values:{column}"] = f"NOT {is_in(column, values)}"
    count_exprs = {"rows_checked": "count(*)"} | {
        check: f"count_if({condition})"
        for check, condition in failure_conditions.items()
    }
    counts_df = df.groupBy(*(expectations.grain if candidates_df is None else ())).agg(
        *named(**count_exprs)
    )
    check_names = list(failure_conditions)
    if expectations.grain:
        uniqueness_exprs = {"unique:grain": "count_if(rows_checked > 1)"}
        if candidates_df is None:
            counts_df = counts_df.agg(
                *named(
                    **{name: f"coalesce(sum(`{name}`), 0)" for name in count_exprs},
                    **uniqueness_exprs,
                )
            )
        else:
            key_counts_df = candidates_df.groupBy(*expectations.grain).agg(
                *named(rows_checked="count(*)")
            )
            counts_df = counts_df.crossJoin(
                key_counts_df.agg(*named(**uniqueness_exprs)).hint("broadcast")
            )
        check_names.extend(uniqueness_exprs)
    result_structs = (
        named_struct(
            model=text(model),
            check_name=text(check),
            rows_checked="rows_checked",
            failures=f"`{check}`",
            passed=f"`{check}` = 0",
        )
        for check in check_names
    )
    return counts_df.selectExpr(inline_structs(result_structs))
