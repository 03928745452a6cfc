"""SQL expressions for sums, ratios and rates, with consistent null and zero handling across reports."""

WILSON_Z = 1.96


def finite_or_null(column: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"CASE WHEN abs({column}) < double('Infinity') THEN {column} END"


def volume_sum(condition: str | None = None) -> str:
    """Sum the dollar volume of trades matching `condition`; null if no matching trade has a volume."""
    return "sum(volume_quote_stable)" + (
        f" FILTER (WHERE {condition})" if condition else ""
    )


def volume_sum_or_zero(condition: str | None = None) -> str:
    """Return `volume_sum` with null coalesced to 0."""
    return f"coalesce({volume_sum(condition)}, 0D)"


def share(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rate(numerator: str, denominator: str) -> str:
    """Return `share` rounded half up to four decimal places for reporting."""
    return f"round({share(numerator, denominator)}, 4)"


def wilson_interval(successes: str, trials: str) -> tuple[str, str]:
    """Return the lower and upper bounds of the 95% Wilson score interval, rounded to six decimal places."""
    z = f"{WILSON_Z}D"
    p = f"({successes} / {trials})"
    n = f"double({trials})"
    centre = f"{p} + {z} * {z} / (2 * {n})"
    margin = f"{z} * sqrt({p} * (1 - {p}) / {n} + {z} * {z} / (4 * {n} * {n}))"
    denominator = f"(1 + {z} * {z} / {n})"
    return (
        f"round(greatest(({centre} - {margin}) / {denominator}, 0D), 6)",
        f"round(least(({centre} + {margin}) / {denominator}, 1D), 6)",
    )


def confusion_counts(actual: str, predicted: str) -> dict[str, str]:
    """Build aggregates for the four confusion matrix counts from two boolean expressions."""
    return {
        "tn": f"count_if(NOT ({actual}) AND NOT ({predicted}))",
        "fp": f"count_if(NOT ({actual}) AND ({predicted}))",
        "fn": f"count_if(({actual}) AND NOT ({predicted}))",
        "tp": f"count_if(({actual}) AND ({predicted}))",
    }


# Metrics for the positive class, computed from the `confusion_counts` columns.
CLASSIFICATION_METRICS = {
    "disagreement_count": "fp + fn",
    "accuracy": rate("tp + tn", "tn + fp + fn + tp"),
    "precision": rate("tp", "tp + fp"),
    "recall": rate("tp", "tp + fn"),
    "f1": rate("2 * tp", "2 * tp + fp + fn"),
    "disagreement_rate": rate("fp + fn", "tn + fp + fn + tp"),
}
