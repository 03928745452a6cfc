import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tradegrain.llm import language_model
from tradegrain.llm.language_model import score_documents

END = " "


class ReferenceModel:
    """Pure-Python reference language model that interpolates recursively over n-gram counts."""

    def __init__(self, texts, order, smoothing):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.ngrams(text)
                for start in range(len(ngram))
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.shares = sum(unigram_counts) + len(unigram_counts) + 1

    def ngrams(self, text):
        tokens = (END, *corpus.split_words(text, lower=True), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.shares
        context_count = self.counts[ngram[:-1]]
        weight = math.sqrt(context_count) / (math.sqrt(context_count) + self.smoothing)
        return weight * self.counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * self.probability(ngram[1:])

    def scores(self, text):
        ngrams = self.ngrams(text)
        num_in_vocab = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        return (
            len(ngrams),
            num_in_vocab,
            self.total,
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_matches_reference_model(docs, rows, order, block_words):
    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 4 != 1

    model = ReferenceModel(
        [row[1] for row in rows if is_training_doc(row[0])], order, 2.0
    )
    expected = corpus.sorted_rows(
        (row[0], not is_training_doc(row[0]), *model.scores(row[1])) for row in rows
    )
    scored = score_documents(
        docs, F.expr("doc_id % 4 <> 1"), order, 2.0, block_words
    ).drop("perplexity")
    for actual_row, expected_row in zip(
        corpus.sorted_rows(scored.collect()), expected, strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    rows = [
        (doc_id, corpus.prose(doc_id % 70, doc_id * 13 % 400)) for doc_id in range(120)
    ]
    assert_matches_reference_model(
        corpus.create_docs_df(spark, rows), rows, order, block_words=1500
    )


def test_edge_case_scores_match_reference(odd_docs):
    assert_matches_reference_model(
        odd_docs, corpus.edge_case_rows(), 3, block_words=100_000
    )


def test_block_scored_in_chunks_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_AUTOMATON_WORDS", 100)
    rows = [
        (doc_id, corpus.prose(doc_id % 7, (0, 1, 30, 150, 0, 150)[doc_id % 6]))
        for doc_id in range(60)
    ]
    assert_matches_reference_model(
        corpus.create_docs_df(spark, rows), rows, 3, block_words=100_000
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b a", ""], 3, 2.0)
    for context in [(END,), (END, "a"), ("a", "b"), ("c", "c"), ("new", "a")]:
        assert sum(
            model.probability((*context, word)) for word in ("a", "b", "c", END, "new")
        ) == pytest.approx(1)


def test_word_order_affects_held_out_perplexity(spark):
    words = corpus.random_words(1, 50)
    rows = [(doc_id, " ".join(words)) for doc_id in range(1, 40)] + [
        (0, " ".join(reversed(words)))
    ]
    scores = score_documents(corpus.create_docs_df(spark, rows), F.expr("doc_id > 1"))
    reversed_doc, original_doc = scores.filter("held_out").orderBy("doc_id").collect()
    assert original_doc.base_score == pytest.approx(reversed_doc.base_score)
    assert original_doc.perplexity < reversed_doc.perplexity / 5


def test_empty_input_and_empty_training_set(spark, no_docs):
    assert score_documents(no_docs, F.lit(True)).collect() == []
    untrained = score_documents(
        corpus.create_docs_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert sorted(untrained.collect()) == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
