"""Test stratified splitting, model fitting (against Newton's method), holdout metrics and synthetic trades."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tests.compare import assert_tables_equal, rows, run_sql
from tests.made_up import BACK, FORTH
from tradegrain.errors import ConfigError, InputError
from tradegrain.ml import augment, logistic, queries, training
from tradegrain.ml.features import FEATURES
from tradegrain.ml.splitting import stratified_split
from tradegrain.sources.reports import read_latest_report
from tradegrain.sources.tables import read_table
from tradegrain.specs import render_spec_sql


class NewtonFit:
    """NumPy reference for the logistic regression objective, minimized with Newton's method."""

    def __init__(self, features, label):
        feature_matrix = features[list(FEATURES)].to_numpy(float)
        self.labels = features[label].to_numpy()
        self.means = feature_matrix.mean(axis=0)
        self.deviations = feature_matrix.std(axis=0)
        self.design = np.c_[
            (feature_matrix - self.means)
            / np.where(self.deviations, self.deviations, 1),
            np.ones(len(feature_matrix)),
        ]
        self.weights = len(feature_matrix) / (2 * np.bincount(self.labels)[self.labels])
        self.penalty = np.diag([1.0] * len(FEATURES) + [0.0])
        coefficients = np.zeros(len(self.penalty))
        for _ in range(100):
            probabilities = np.exp(-np.logaddexp(0, -self.design @ coefficients))
            gradient = (
                self.design.T @ (self.weights * (probabilities - self.labels))
                + self.penalty @ coefficients
            )
            hessian = (
                self.design.T
                * (self.weights * probabilities * (1 - probabilities))
                @ self.design
                + self.penalty
            )
            step = np.linalg.solve(hessian, gradient)
            coefficients = min(
                (coefficients - step / 2**halvings for halvings in range(10)),
                key=self.objective,
            )
        self.minimum = self.objective(coefficients)

    def objective(self, coefficients):
        margins = self.design @ coefficients
        losses = np.logaddexp(0, margins) - self.labels * margins
        return self.weights @ losses + coefficients @ self.penalty @ coefficients / 2

    def assert_matched_by(self, coefficients_df):
        terms_pdf = (
            coefficients_df.toPandas().set_index("term").loc[[*FEATURES, "intercept"]]
        )
        assert terms_pdf.feature_mean[:-1].to_numpy() == approx(self.means)
        assert terms_pdf.feature_std[:-1].to_numpy() == approx(self.deviations)
        assert self.objective(terms_pdf.coefficient.to_numpy()) == approx(
            self.minimum, rel=1e-3
        )


def f1_and_accuracy(scored_pdf):
    is_correct = scored_pdf.label == scored_pdf.prediction
    true_positives = scored_pdf.label[is_correct].sum()
    return (
        2 * true_positives / (2 * true_positives + (~is_correct).sum()),
        is_correct.mean(),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_fit_minimizes_objective(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features_pdf = run_sql(render_spec_sql("trade_features"), data_dir).to_pandas()
    NewtonFit(features_pdf, "is_noisy").assert_matched_by(
        queries.fit_noise_model(spark, data_dir)
    )


def test_training_fits_on_train_split_and_evaluates_on_test_split(
    spark, sample_dir, tmp_path
):
    result = training.train(
        queries.trade_features(spark, sample_dir), "orderflow", "sample", str(tmp_path)
    )
    scored_pdf = result.predictions.toPandas().merge(
        run_sql(render_spec_sql("trade_features"), sample_dir).to_pandas()
    )
    saved_model = logistic.LogisticModel.load(spark, result.model_file)
    NewtonFit(
        scored_pdf[scored_pdf.split == "train"], "is_orderflow_interesting"
    ).assert_matched_by(saved_model.coefficients(spark))

    metrics = read_latest_report(spark, str(tmp_path), "orderflow_report")["metrics"]
    assert (metrics["f1"], metrics["accuracy"]) == approx(
        f1_and_accuracy(scored_pdf[scored_pdf.split == "test"]), abs=5e-5
    )
    assert ((scored_pdf.probability > 0.5) == scored_pdf.prediction).all()


@pytest.mark.parametrize(
    ("query", "label", "lowest_f1"),
    [
        (queries.train_noise_classifier, "is_noisy", 0.75),
        (queries.train_orderflow_classifier, "is_orderflow_interesting", 0.7),
    ],
)
def test_classifier_scores_edge_cases_and_meets_f1_threshold(
    spark, mixed_dir, query, label, lowest_f1
):
    features_pdf = run_sql(render_spec_sql("trade_features"), mixed_dir).to_pandas()
    scored_pdf = query(spark, mixed_dir).toPandas().merge(features_pdf, how="outer")
    assert (scored_pdf.label == scored_pdf[label]).all()
    assert scored_pdf.probability.between(0, 1).all()
    assert f1_and_accuracy(scored_pdf[scored_pdf.split == "test"])[0] >= lowest_f1


def test_classifiers_agree_with_rule_based_labels_on_holdout(spark, sample_dir):
    noise_report, orderflow_report = (
        queries.classifier_holdout_report(spark, sample_dir).orderBy("target").collect()
    )
    assert min(noise_report.f1, noise_report.accuracy) >= 0.75
    assert orderflow_report.f1 >= 0.7
    for report in (noise_report, orderflow_report):
        assert (
            report.tn + report.fp + report.fn + report.tp
            == report.n_test
            == report.n_rows - report.n_train
        )
        assert not report.exploratory


def test_noise_model_generalizes_to_warehouse_trades(spark, mixed_dir):
    scored_pdf = queries.score_warehouse_trades(spark, mixed_dir).toPandas()
    trades_pdf = (
        run_sql(render_spec_sql("canonical_trades"), mixed_dir)
        .to_pandas()
        .merge(scored_pdf, how="outer")
    )
    assert (trades_pdf.label == ~trades_pdf.is_clean).all()
    assert scored_pdf.probability.between(0, 1).all()
    assert (scored_pdf.disagrees == (scored_pdf.label != scored_pdf.prediction)).all()
    assert min(f1_and_accuracy(scored_pdf)) >= 0.75


def test_stratified_split_is_exact_per_class_and_depends_only_on_seed(spark):
    labelled_df = spark.range(1003).selectExpr("id AS row_id", "int(id < 101) AS label")
    split_rows = rows(stratified_split(labelled_df, "label"))
    holdout_counts = Counter(label for _, label, split in split_rows if split == "test")
    assert [holdout_counts[0], holdout_counts[1]] == approx([902 / 4, 101 / 4], abs=1)
    assert np.mean(
        [row_id for row_id, _, split in split_rows if split == "test"]
    ) == approx(501, abs=50)
    assert rows(stratified_split(labelled_df.repartition(5), "label")) == split_rows
    assert rows(stratified_split(labelled_df, "label", seed=7)) != split_rows


def test_stratified_split_holds_out_quarter_of_each_class_on_edge_cases(spark, odd_dir):
    split_pdf = queries.stratified_split(spark, odd_dir).toPandas()
    class_counts = (
        run_sql(render_spec_sql("trade_features"), odd_dir)
        .to_pandas()
        .is_noisy.value_counts()
    )
    assert split_pdf.label.value_counts().to_dict() == class_counts.to_dict()
    assert split_pdf[
        split_pdf.split == "test"
    ].label.value_counts().to_dict() == approx((class_counts / 4).to_dict(), abs=1)


def test_rejects_single_class_input_and_invalid_test_share(spark):
    labelled_df = spark.range(10).selectExpr("id AS row_id", "1 AS label")
    with pytest.raises(InputError, match="both classes"):
        stratified_split(labelled_df, "label")
    with pytest.raises(InputError, match="both classes"):
        logistic.fit(labelled_df, "label", ["row_id"])
    with pytest.raises(ConfigError, match="test share"):
        stratified_split(labelled_df, "label", test_share=1)


def test_synthetic_trades_match_expected_pattern_per_kind(spark):
    synthetic_pdf = (
        augment.generate_synthetic_trades(spark, draws=1000)
        .toPandas()
        .sort_values(["draw", "log_index"])
    )
    assert synthetic_pdf.groupby("kind").draw.nunique().tolist() == approx(
        [200] * 5, abs=45
    )
    assert (
        synthetic_pdf.groupby("tx_hash").draw.nunique().max()
        == synthetic_pdf.groupby("trader").draw.nunique().max()
        == 1
    )
    expected_patterns = {
        "clean": (20, 5000, [1], ([FORTH], [BACK]), 1),
        "dust": (0.01, 0.99, [1], ([FORTH],), 1),
        "churn": (10, 200, [1, 0.99], ([FORTH, BACK],), 1),
        "sandwich": (50, 400, [1, 0.6, 0.9], ([FORTH, BACK, FORTH],), 3),
    }
    for (kind, _), legs_pdf in synthetic_pdf[synthetic_pdf.kind != "micro"].groupby(
        ["kind", "draw"]
    ):
        min_volume, max_volume, volume_ratios, allowed_directions, tx_count = (
            expected_patterns[kind]
        )
        volumes = legs_pdf.volume_quote_stable.to_numpy()
        assert min_volume <= volumes[0] <= max_volume
        assert volumes / volumes[0] == approx(volume_ratios)
        assert legs_pdf.direction.tolist() in allowed_directions
        assert legs_pdf.tx_hash.nunique() == tx_count
    micro_pdf = synthetic_pdf[synthetic_pdf.kind == "micro"]
    assert (
        micro_pdf[["amount_sold", "amount_bought"]].stack().between(1e-12, 1e-7).all()
    )
    assert micro_pdf.volume_quote_stable.isna().all()


def test_augmentation_preserves_base_rows_and_is_deterministic_per_seed(spark, odd_dir):
    augmented_df = queries.augment_trade_rows(spark, odd_dir)
    assert_tables_equal(
        augmented_df.where("kind = 'base'").drop("kind", "draw"),
        read_table(spark, odd_dir, "trade_rows"),
    )
    synthetic_rows = rows(augmented_df.where("kind <> 'base'").drop("row_id"))
    assert (
        synthetic_rows
        == rows(augment.generate_synthetic_trades(spark, seed=42))
        != rows(augment.generate_synthetic_trades(spark, seed=7))
    )
