"""Mix sources to target weights: full epochs first, then a weighted sample for the remainder of each budget.

Each document's sampling key is an exponential random value divided by its quality weight. Ordering a source by
this key yields a weighted sample without replacement (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006). Documents are selected in that order until their cumulative size reaches the budget.

The cumulative size is computed over coarse key buckets, then over finer buckets within the one that exhausts the
budget, and finally over the keys of a single fine bucket. This yields one cutoff per source without sorting a
whole source in one task or shuffling any text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.errors import ConfigError
from tradegrain.functions.sql import array_of, double, named, with_columns
from tradegrain.llm.arrays import count_per_row, to_byte_buffer
from tradegrain.llm.draws import exponential
from tradegrain.llm.text import Words, apply_text_udf
from tradegrain.operators.joins import broadcast_or_materialize
from tradegrain.operators.ordering import add_row_numbers
from tradegrain.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
SourceWeights = Callable[[DataFrame], DataFrame]

# Coarse and fine buckets per unit of ln(key). Regardless of the weights, a source spans at most a few thousand
# coarse buckets, and a fine bucket is expected to hold less than a millionth of the source's keys.
_BANDS_PER_UNIT = (2**6, 2**19)
_MIN_QUALITY = 1e-9


def fixed_weights(weights: Mapping[str | None, float]) -> SourceWeights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cycled_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            with_columns(sources, unnamed="source IS NULL"),
            ["unnamed", "source"],
            "turn",
        )
        weight = f"{array_of(map(double, weights))}[(turn - 1) % {len(weights)}]"
        return numbered.selectExpr(*sources.columns, f"{weight} AS weight")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Mix settings: `budget` times the corpus size is split by weight, with each source capped at `max_epochs`."""

    weights: SourceWeights
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs > 0):
            raise ConfigError(
                "a mixture needs a budget of 0 or more and a positive number of epochs"
            )


def measure_size_and_quality() -> Column:
    """Return the default measure: `size` in words, and `quality` as the fraction of lowercase letters and whitespace.

    Non-ASCII characters count as lowercase letters. All-caps text, markup and numeric tables score lower than prose.
    """

    def measure(texts: pa.Array) -> pa.StructArray:
        data, offsets = to_byte_buffer(texts)
        n_non_prose = count_per_row(
            (data > ord(" ")) & (data < 0x80) & (data - np.uint8(ord("a")) >= 26),
            offsets,
        )
        quality = 1 - n_non_prose / np.maximum(np.diff(offsets), 1)
        return pa.record_batch(
            {"size": Words.of(texts).counts, "quality": quality}
        ).to_struct_array()

    return apply_text_udf(measure, "struct<size long, quality double>")


def plan_mix(
    docs: DataFrame, mixture: Mixture, measure: Column | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `quality` and `copies`, and its source's `source_size` and `target`.

    `measure` is a struct of `size` and `quality`, and defaults to `measure_size_and_quality`. Budget that a source
    cannot use within `max_epochs` is redistributed to the others by weight. Each source ends up within half a
    document of its target.

    Null is treated as a separate source. Null or empty text has size 0, and rows with null, NaN or non-positive
    quality are sampled last. Duplicate rows get the same key; if they tie at the cutoff, as many as fit are
    selected. Other columns are ignored. Empty input returns no rows.
    """
    keyed = materialize(_with_sampling_key(docs, mixture, measure, F.col("doc_id")))
    planned = _with_copy_counts(keyed, _compute_cutoffs(keyed, mixture))
    return planned.selectExpr(
        "row AS doc_id", "source", "size", "quality", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, measure: Column | None = None
) -> DataFrame:
    """Repeat each row by its `plan_mix` copy count, preserving all columns."""
    keyed = _with_sampling_key(docs, mixture, measure, F.struct("*"))
    planned = _with_copy_counts(
        keyed,
        _compute_cutoffs(materialize(keyed.select("source", "size", "key")), mixture),
    )
    return planned.selectExpr("row", "explode(array_repeat(0, int(copies)))").select(
        "row.*"
    )


def _with_sampling_key(
    docs: DataFrame, mixture: Mixture, measure: Column | None, row: Column
) -> DataFrame:
    draw = exponential(mixture.seed, "doc_id", "text")
    measure = measure_size_and_quality() if measure is None else measure
    measured = docs.select(row, F.col("source").cast("string"), draw, measure).toDF(
        "row", "source", "draw", "measure"
    )
    size = "greatest(bigint(measure.size), 0) AS size"
    quality = f"least(greatest(nanvl(double(measure.quality), 0), {_MIN_QUALITY}), 1 / {_MIN_QUALITY})"
    return measured.selectExpr(
        "row", "source", size, f"{quality} AS quality", f"draw / {quality} AS key"
    )


def _compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target size, split into full `epochs` and a remainder, `rest`."""
    cap = f"source_size * {double(mixture.max_epochs)}"
    weighted = materialize(
        with_columns(mixture.weights(sources), weight="greatest(weight, 0)", cap=cap)
    )
    targets = with_columns(
        weighted,
        target=f"least(cap, weight * {double(_solve_size_per_weight(weighted, mixture))})",
    )
    with_epochs = with_columns(
        targets, epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    return with_epochs.selectExpr(
        "source",
        "source_size",
        "target",
        "epochs",
        "target - epochs * source_size AS rest",
    )


def _solve_size_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Solve for the size per unit of weight that meets the budget, subject to the per-source caps.

    Each iteration redistributes the budget that capped sources cannot use, until no more sources reach their cap.
    This is Newton's method, so a few aggregations suffice for any number of sources. The sums are exact, which
    keeps the result deterministic.
    """
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = f"cap <= weight * {double(size_per_weight)}"
        capped_size = (
            f"sum(IF({is_capped}, source_size, 0)) * {double(mixture.max_epochs)}"
        )
        uncapped_weight = (
            f"sum(CAST(weight AS DECIMAL(38, 18))) FILTER (WHERE NOT {is_capped})"
        )
        estimate_expr = f"try_divide(sum(source_size) * {double(mixture.budget)} - {capped_size}, {uncapped_weight})"
        n_capped, estimate = sources.selectExpr(
            f"count_if({is_capped})", estimate_expr
        ).first()
        if n_capped == prev_n_capped or estimate is None:
            return size_per_weight
        size_per_weight = max(size_per_weight, estimate)
        prev_n_capped = n_capped


def _compute_cutoffs(keyed: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target, epochs, the `cut_key` that exhausts its budget, and how many tied rows fit."""
    targets = _compute_source_targets(
        keyed.groupBy("source").agg(*named(source_size="sum(size)")), mixture
    )
    candidates = _join_on_source(keyed, targets.select("source", "rest"))
    for buckets_per_unit in _BANDS_PER_UNIT:
        bucket = f"floor(ln(key) * {buckets_per_unit})"
        cutoff_buckets = materialize(
            _find_remainder_cutoff(candidates, bucket).select("source", "step", "rest")
        )
        candidates = (
            _join_on_source(keyed, cutoff_buckets)
            .filter(f"{bucket} = step")
            .drop("step")
        )
    cutoff_keys = _find_remainder_cutoff(candidates, "key").selectExpr(
        "source AS cut_source",
        "step AS cut_key",
        "tied",
        "bigint(round(tied * rest / size)) AS fitting",
    )
    return materialize(
        targets.join(cutoff_keys, F.expr("source <=> cut_source"), "left").drop(
            "cut_source", "rest"
        )
    )


def _find_remainder_cutoff(df: DataFrame, step_expr: str) -> DataFrame:
    """Find the `step` where each source's cumulative size reaches `rest`, and deduct earlier steps from `rest`."""
    steps = df.groupBy("source", "rest", *named(step=step_expr)).agg(
        *named(size="sum(size)", tied="count(*)")
    )
    preceding_size = "sum(size) OVER (PARTITION BY source ORDER BY step ROWS UNBOUNDED PRECEDING) - size"
    return with_columns(steps, rest=f"rest - ({preceding_size})").filter(
        "rest > 0 AND rest <= size"
    )


def _with_copy_counts(keyed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    joined = _join_on_source(keyed, cutoffs)
    with_copies = with_columns(
        joined,
        copies="epochs + IF(key < cut_key OR key = cut_key AND fitting = tied, 1, 0)",
    )
    has_partial_tie = "fitting BETWEEN 1 AND tied - 1"
    if cutoffs.filter(has_partial_tie).isEmpty():
        return with_copies
    needs_tiebreak = f"coalesce(key = cut_key AND {has_partial_tie}, false)"
    tied_rows = materialize(
        with_columns(
            joined.filter(needs_tiebreak), read_as="monotonically_increasing_id()"
        )
    )
    # A source's tied rows get consecutive row numbers, so each value of `place % tied` occurs exactly once.
    numbered = add_row_numbers(tied_rows, ["source", "read_as"], "place")
    resolved_ties = with_columns(
        numbered, copies="epochs + IF(place % tied < fitting, 1, 0)"
    )
    return with_copies.filter(f"NOT {needs_tiebreak}").unionByName(
        resolved_ties.drop("read_as", "place")
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = broadcast_or_materialize(
        per_source.withColumnRenamed("source", "own_source")
    )
    return df.join(lookup, F.expr("source <=> own_source")).drop("own_source")
