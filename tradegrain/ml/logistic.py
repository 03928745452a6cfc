"""Class-balanced logistic regression on standardised features."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrain.functions.sql import array_of, double, named, with_columns
from tradegrain.ml.features import FEATURES
from tradegrain.ml.splitting import require_both_classes
from tradegrain.sources import files
from tradegrain.sources.tables import create_local_df, collect_summary

MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class FeatureTerm:
    """A feature with its scaling parameters and coefficient."""

    term: str
    feature_mean: float
    feature_std: float
    coefficient: float = 0.0

    def standardised(self) -> str:
        if self.feature_std == 0:
            return "0D"
        return f"(({self.term} - ({double(self.feature_mean)})) / {double(self.feature_std)})"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Scoring uses plain column expressions, so it works in batch and streaming queries."""

    label: str
    terms: tuple[FeatureTerm, ...]
    intercept: float

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the `probability` of class 1 and the `prediction`."""
        weighted_terms = (
            f"({double(term.coefficient)}) * {term.standardised()}"
            for term in self.terms
        )
        margin = " + ".join([double(self.intercept), *weighted_terms])
        scored = with_columns(features, probability=f"1 / (1 + exp(-({margin})))")
        return with_columns(scored, prediction="int(probability > 0.5D)")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients, with one row per feature and one for the intercept."""
        rows = [
            *map(asdict, self.terms),
            {"term": "intercept", "coefficient": self.intercept},
        ]
        return create_local_df(
            spark,
            rows,
            "term string, feature_mean double, feature_std double, coefficient double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature names, scaling parameters and coefficients to a new JSON file."""
        files.create_text_atomically(
            spark, path, json.dumps(asdict(self), indent=2) + "\n"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        saved = json.loads(files.read_text(spark, path))
        return cls(
            saved["label"],
            tuple(FeatureTerm(**term) for term in saved["terms"]),
            saved["intercept"],
        )


def fit(df: DataFrame, label: str, features: Sequence[str] = FEATURES) -> LogisticModel:
    """Fit a model by minimising class-balanced log loss plus an L2 penalty of half the squared coefficients.

    The input is scanned three times, so pass a materialized table rather than an expensive query plan.
    """
    # Detect constant features with min = max, because rounding can give them a tiny nonzero standard deviation.
    scaling_exprs = {
        name: f"array(avg({name}), IF(min({name}) = max({name}), 0D, stddev_pop({name})))"
        for name in features
    }
    (stats,) = collect_summary(
        df.agg(
            *named(
                _rows="count(*)", _positives=f"count_if({label} = 1)", **scaling_exprs
            )
        )
    )
    n_rows = stats["_rows"]
    n_positive = stats["_positives"]
    require_both_classes(label, n_rows, n_positive)
    terms = [FeatureTerm(name, *stats[name]) for name in features]
    class_weight = f"IF({label} = 1, {double(n_rows / (2 * n_positive))}, {double(n_rows / (2 * (n_rows - n_positive)))})"
    train_df = df.select(
        array_to_vector(F.expr(array_of(term.standardised() for term in terms))).alias(
            "features"
        ),
        *named(label=f"double({label})", weight=class_weight),
    )
    # Spark divides the loss by the total weight, which is n_rows, so scale the penalty to match.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(train_df)
    weights = model.coefficients.toArray().tolist()
    return LogisticModel(
        label,
        tuple(replace(t, coefficient=w) for t, w in zip(terms, weights)),
        model.intercept,
    )
