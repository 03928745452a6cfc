import numpy as np
import pytest

from tests.llm import corpus
from tradegrain.llm.compression_classifier import CompressionClassifier


def spam(seed, count):
    """Generate deliberately corrupted synthetic text."""
    return " ".join(word.upper() + "$$$" for word in corpus.random_words(seed, count))


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.create_docs_df(
        spark,
        [(n, (corpus.prose if n % 3 else spam)(n, 40 + n % 200)) for n in range(3000)],
    )


@pytest.fixture(scope="module")
def classifier(docs):
    # 10% of the labels are flipped, and some are null, invalid or duplicated.
    label_expr = "CASE doc_id % 101 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE int((doc_id % 3 > 0) = (doc_id % 10 > 0)) END"
    labels = docs.where("doc_id < 2400").selectExpr("doc_id", f"{label_expr} AS label")
    return CompressionClassifier.fit(
        corpus.with_conflicting_columns(docs), labels.union(labels), max_labels=2000
    )


def test_held_out_scores_separate_classes_and_reflect_label_noise(docs, classifier):
    scores = classifier.score(docs.where("doc_id >= 2400")).toPandas()
    is_good = scores.doc_id % 3 > 0
    assert ((scores.score >= 0.5) == is_good).all()
    assert [
        scores.score[is_good].mean(),
        scores.score[~is_good].mean(),
    ] == pytest.approx([0.9, 0.1], abs=0.04)


def test_edge_case_scores_depend_only_on_text(odd_docs, classifier):
    scores = classifier.score(odd_docs).collect()
    by_id = {row.doc_id: row for row in scores}
    assert len(scores) == len(corpus.edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert (
        by_id[0].margin == by_id[1].margin == 0 and by_id[14].score == by_id[15].score
    )


def test_fit_handles_edge_cases_single_class_and_empty_input(odd_docs, no_docs):
    one_class = CompressionClassifier.fit(
        odd_docs, odd_docs.selectExpr("doc_id", "1 AS label")
    )
    assert one_class.bad == b"" and np.all(
        one_class.score(odd_docs).toPandas().score > 0.5
    )
    untrained = CompressionClassifier.fit(
        no_docs, no_docs.selectExpr("doc_id", "1 AS label")
    )
    assert {row.score for row in untrained.score(odd_docs).collect()} == {0.5}
    assert untrained.score(no_docs).collect() == []
