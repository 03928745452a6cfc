"""Classifier training and holdout evaluation against the rule-based labels."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from tradegrain.functions.measures import CLASSIFICATION_METRICS, confusion_counts
from tradegrain.functions.sql import double, named, text, with_columns
from tradegrain.ml import logistic
from tradegrain.ml.features import FEATURES, build_warehouse_features
from tradegrain.ml.splitting import TEST_SHARE, stratified_split
from tradegrain.settings import DEFAULT_SEED
from tradegrain.sources.reports import write_report
from tradegrain.sources.tables import materialize_summary, collect_summary

# Label column for each training target.
TARGETS = {"noise": "is_noisy", "orderflow": "is_orderflow_interesting"}

# Models with a holdout F1 below this threshold are marked as exploratory.
MIN_TRUSTED_F1 = 0.7


class TrainingResult(NamedTuple):
    """The outcome of one training run."""

    model_file: str
    predictions: DataFrame
    holdout: DataFrame


def train(
    features: DataFrame,
    target: str,
    source: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> TrainingResult:
    """Fit on the training set only, score all rows, and write the model and its report to `output_dir`."""
    spark = features.sparkSession
    label = TARGETS[target]
    split_df = stratified_split(
        features.selectExpr("row_id", *FEATURES, label), label, test_share, seed
    )
    model = logistic.fit(split_df.filter("split = 'train'"), label)
    model_file = f"{output_dir}/{target}_model/{uuid4().hex}.json"
    model.save(spark, model_file)
    predictions = model.predict(split_df).selectExpr(
        "row_id", "split", f"{label} AS label", "probability", "prediction"
    )
    holdout = materialize_summary(evaluate_holdout(predictions, label))
    (metrics,) = collect_summary(holdout)
    write_report(
        spark,
        output_dir,
        f"{target}_report",
        source,
        target=label,
        seed=seed,
        model_file=model_file,
        features=FEATURES,
        metrics=metrics,
        caveats=_build_caveats(target, metrics["exploratory"]),
    )
    return TrainingResult(model_file, predictions, holdout)


def evaluate_holdout(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the split sizes and test set classification metrics against the rule-based labels."""
    confusion_exprs = confusion_counts("label = 1", "prediction = 1")
    counts = predictions.agg(
        *named(
            target=text(label),
            n_rows="count(*)",
            n_positive="count_if(label = 1)",
            n_train="count_if(split = 'train')",
            n_test="count_if(split = 'test')",
            **{
                name: f"{expr} FILTER (WHERE split = 'test')"
                for name, expr in confusion_exprs.items()
            },
        )
    )
    return with_columns(
        with_columns(counts, **CLASSIFICATION_METRICS),
        exploratory=f"f1 < {double(MIN_TRUSTED_F1)}",
    )


def score_trades(model: logistic.LogisticModel, flagged_trades: DataFrame) -> DataFrame:
    """Return the prediction for every warehouse trade alongside its unchanged rule-based `label`."""
    return model.predict(build_warehouse_features(flagged_trades)).selectExpr(
        "chain",
        "tx_hash",
        "log_index",
        f"{model.label} AS label",
        "probability",
        "prediction",
        f"prediction <> {model.label} AS disagrees",
    )


def _build_caveats(target: str, exploratory: bool) -> list[str]:
    caveats = [
        "The labels come from the rules, so good scores show that the model mimics them and no more.",
        "The stored flags remain the record; use the model to find trades worth a second look.",
    ]
    if target == "orderflow":
        caveats.append(
            "An orderflow flag describes structure and does not prove that value was extracted."
        )
    if exploratory:
        caveats.append(
            f"The F1 on the held-out rows is under {MIN_TRUSTED_F1}, so do not rely on this model."
        )
    return caveats
