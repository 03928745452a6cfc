"""Tests for secret scanning. All keys, passwords and digests are synthetic."""

import random
import string

import pyarrow as pa
import pytest

from tests.llm import corpus
from tradegrain.errors import InputError
from tradegrain.llm.secret_candidates import ShapeFeatureExtractor, find_candidates
from tradegrain.llm.secret_scan import SecretScanner, find_frequent_words
from tradegrain.sources.tables import create_local_df

DICTIONARY = ["river", "stone", "garden", "window", "yellow", "market", "winter"]
FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def finding(seed):
    """Generate a labeled finding. Each negative case differs from a positive only in context, path or dictionary coverage."""
    rng = random.Random(seed)
    digest = rng.randbytes(20).hex()
    letters = "".join(rng.choices(string.ascii_lowercase, k=20))
    path, prefix, value, is_secret = rng.choice(
        [
            ("app/main.py", "apiToken = ", digest, True),
            ("app/main.py", "commit ", digest, False),
            ("tests/main.py", "apiToken = ", digest, False),
            (None, "", letters, True),
            (None, "", "".join(rng.choices(DICTIONARY, k=4))[:20], False),
        ]
    )
    before = f"{corpus.prose(seed, 4)} {prefix}"
    after = f" {corpus.prose(-seed, 3)}"
    return {
        "path": path,
        "before": before,
        "value": value,
        "after": after,
        "is_secret": is_secret,
    }


@pytest.fixture(scope="module")
def scanner(spark):
    findings = [*map(finding, range(1500)), {}, {"is_secret": False}]
    return SecretScanner.fit(
        create_local_df(spark, findings, FINDINGS_SCHEMA), DICTIONARY, max_findings=1000
    )


def test_candidates_use_character_offsets_and_do_not_overlap():
    text = "é🙂 abcdefgh12345678 short pw='a$b%c^d&0123456789abcdef' db://me:hunter22@host see https://a.b/c k=tiny"
    (matches,) = find_candidates(pa.array(["x" * 15, text])[1:]).to_pylist()
    assert [match["value"] for match in matches] == [
        "abcdefgh12345678",
        "a$b%c^d&0123456789abcdef",
        "hunter22",
    ]
    assert all(
        text[match["start"] :].startswith(match["value"] + match["after"])
        for match in matches
    )


def test_extracts_shape_features():
    length, _, coverage, *_ = features = ShapeFeatureExtractor(DICTIONARY).measure(
        "RiverStone42"
    )
    assert (length, coverage) == (12, 10 / 12) and sum(features[5:]) == pytest.approx(1)


def test_classifies_held_out_findings_before_and_after_reload(spark, scanner, tmp_path):
    held_out = list(map(finding, range(2000, 2400)))
    rows = [
        (i, sample["before"] + sample["value"] + sample["after"], sample["path"])
        for i, sample in enumerate(held_out)
    ]
    results = sorted(
        scanner.scan(corpus.create_docs_df(spark, rows), path="source").collect()
    )
    assert [row[:3] for row in results] == [
        (i, len(sample["before"]), len(sample["value"]))
        for i, sample in enumerate(held_out)
    ]
    assert sum(
        row.is_secret == sample["is_secret"] for row, sample in zip(results, held_out)
    ) >= 0.98 * len(held_out)
    scanner.save(spark, str(tmp_path))
    assert (
        sorted(
            SecretScanner.load(spark, str(tmp_path))
            .scan(corpus.create_docs_df(spark, rows), "source")
            .collect()
        )
        == results
    )


def test_handles_edge_cases_and_empty_input(scanner, odd_docs, no_docs):
    spans = [row[:3] for row in scanner.scan(odd_docs).collect()]
    assert sorted(spans) == [(10, 0, 70_000), (11, 0, 40), (11, 41, 40), (11, 82, 41)]
    assert scanner.scan(no_docs).collect() == find_frequent_words(no_docs) == []


def test_frequent_words_are_counted_across_all_documents(spark):
    docs = corpus.create_docs_df(
        spark,
        [
            (1, "Stone river the the the"),
            (2, None),
            (3, "stone winter RIVER x1234 x1234 zebra"),
        ],
    )
    assert find_frequent_words(docs, 3) == ["river", "stone", "winter"]


def test_fit_rejects_single_class_training_data(spark):
    with pytest.raises(InputError):
        SecretScanner.fit(
            create_local_df(spark, [finding(1)], FINDINGS_SCHEMA), DICTIONARY
        )
