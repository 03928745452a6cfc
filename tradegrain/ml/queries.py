"""ML queries over a directory of input tables. Artifacts are written to a new scratch directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradegrain.ml import augment, features, logistic, splitting, training
from tradegrain.plans.queries import flagged_trades
from tradegrain.session import run_concurrently
from tradegrain.sources.scratch import materialize, new_scratch_folder
from tradegrain.sources.tables import read_table, table_location


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thirteen features and five weak labels for each exported trade."""
    return features.build_export_features(read_table(spark, data_dir, "trade_rows"))


def augment_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append seeded synthetic trades from five scenarios to the exported trades."""
    return augment.augment(read_table(spark, data_dir, "trade_rows"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported trade's noise label and its assignment in a 75/25 train/test split."""
    labels = trade_features(spark, data_dir).selectExpr("row_id", "is_noisy AS label")
    return splitting.stratified_split(labels, "label")


def fit_noise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the noise model on all exported trades, save it, and return its coefficients."""
    return _load_noise_model(spark, data_dir).coefficients(spark)


def score_warehouse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every warehouse trade with the saved noise model and flag disagreements with the rule-based label."""
    return training.score_trades(
        _load_noise_model(spark, data_dir), flagged_trades(spark, data_dir)
    )


def train_noise_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the noise classifier on the training set and return predictions for all rows."""
    return _train(trade_features(spark, data_dir), "noise", data_dir).predictions


def train_orderflow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the orderflow-interesting classifier on the training set and return predictions for all rows."""
    return _train(trade_features(spark, data_dir), "orderflow", data_dir).predictions


def classifier_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both classifiers against the rule-based labels on their holdout sets."""
    features_df = materialize(trade_features(spark, data_dir))
    noise, orderflow = run_concurrently(
        spark,
        *(
            partial(_train, features_df, target, data_dir)
            for target in training.TARGETS
        ),
    )
    return noise.holdout.union(orderflow.holdout)


def _train(rows: DataFrame, target: str, data_dir: str) -> training.TrainingResult:
    return training.train(
        rows,
        target,
        table_location(data_dir, "trade_rows"),
        new_scratch_folder(rows.sparkSession, "models"),
    )


def _load_noise_model(spark: SparkSession, data_dir: str) -> logistic.LogisticModel:
    model_file = f"{new_scratch_folder(spark, 'models')}/noise_model.json"
    logistic.fit(
        materialize(trade_features(spark, data_dir)), training.TARGETS["noise"]
    ).save(spark, model_file)
    return logistic.LogisticModel.load(spark, model_file)
