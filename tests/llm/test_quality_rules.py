from collections import Counter

import pytest

from tests.llm import corpus
from tradegrain.llm.quality_rules import LineRules, clean_documents, evaluate_documents

BODY = corpus.prose(7, 300)


def reference_counts(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_edge_case_counts_match_reference(odd_docs):
    results = evaluate_documents(odd_docs).collect()
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text, _ in corpus.edge_case_rows()
    ]
    assert corpus.sorted_rows(row[:7] for row in results) == corpus.sorted_rows(
        expected
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_line_rules_remove_noise_and_preserve_prose(spark):
    # Synthetic web page noise, paired with the counter each line should increment.
    noise_lines = [
        ("cheap shoes red shoes best shoes", "n_punctuation_lines"),
        ("BUY!! NOW!! GREAT!! DEALS!!", "n_punctuation_lines"),
        ("win$$$ big### today.", "n_punctuation_lines"),
        ("Start | News | About the team | Shop.", "n_navigation_lines"),
        ("  » Read more...", "n_navigation_lines"),
        ("This site uses cookies to work.", "n_boilerplate_lines"),
        (BODY.split("\n")[0], "n_boilerplate_lines"),
    ]
    docs = corpus.create_docs_df(
        spark,
        [(doc_id, f"{BODY}\n{line}") for doc_id, (line, _) in enumerate(noise_lines)],
    )
    for row in evaluate_documents(docs).collect():
        assert (row.kept, row.clean_text, row[noise_lines[row.doc_id][1]]) == (
            True,
            BODY,
            1,
        )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "It costs $5, or 10% more.",
        'She said: "Go home!"',
        "As follows:",
        "这是一句话。",
    ],
)
def test_preserves_valid_lines(spark, line):
    assert (
        evaluate_documents(corpus.create_docs_df(spark, [(1, f"{line}\n{BODY}")]))
        .first()
        .clean_text
        == f"{line}\n{BODY}"
    )


def test_rejects_document_exceeding_max_removed_share(spark):
    docs = corpus.create_docs_df(
        spark, [(1, BODY + "\n" + " ".join(corpus.random_words(8, 300)))]
    )
    result = evaluate_documents(docs).first()
    assert (
        0.45 < result.removed_share < 0.55
        and not result.base_failed
        and not result.kept
    )
    assert (
        evaluate_documents(
            docs, LineRules(max_removed_share=0.6, boilerplate_phrases=())
        )
        .first()
        .kept
    )


def test_cleaning_preserves_other_columns(odd_docs):
    cleaned = clean_documents(odd_docs)
    expected = (
        evaluate_documents(odd_docs)
        .filter("kept")
        .select("doc_id", "clean_text")
        .collect()
    )
    rows = cleaned.collect()
    assert cleaned.columns == odd_docs.columns
    assert corpus.sorted_rows(row[:2] for row in rows) == corpus.sorted_rows(expected)
    assert {row[name] for row in rows for name in corpus.CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_empty_input(no_docs):
    assert (
        evaluate_documents(no_docs).collect()
        == clean_documents(no_docs).collect()
        == []
    )
