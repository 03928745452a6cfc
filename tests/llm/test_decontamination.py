import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tradegrain.llm.decontamination import (
    BenchmarkIndex,
    MatchRule,
    drop_contaminated,
    find_contamination,
    shingles_of,
)
from tradegrain.llm.item_sieve import ItemSieve
from tradegrain.llm.simhash import HammingIndex

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (i, " ".join(corpus.random_words(100 + i, 6 + 5 * i))) for i in range(25)
]


def create_benchmark_df(spark, items):
    return corpus.create_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def build_benchmark_index(items, rule):
    return BenchmarkIndex(pa.table(list(zip(*items)), names=["item_id", "text"]), rule)


def plain_matches(text):
    """Compare every window with every item. No two `BENCHMARK_ITEMS` share a shingle, so weights are uniform."""

    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    words, matches = text.split(), []
    for item_id, item in BENCHMARK_ITEMS:
        item_shingles, size = count_shingles(item.split()), len(item.split())
        if item_shingles & count_shingles(words):
            windows = [
                count_shingles(words[start : start + size])
                for start in range(max(len(words) - size, 0) + 1)
            ]
            similarities = [
                (window & item_shingles).total() / (window | item_shingles).total()
                for window in windows
            ]
            if max(similarities) >= 0.8:
                matches.append(
                    (
                        item_id,
                        max(similarities),
                        np.argmax(similarities),
                        min(size, len(words)),
                    )
                )
    return matches


@pytest.mark.parametrize(("radius", "blocks"), [(0, 2), (3, 4), (17, 6), (9, 10)])
def test_hamming_index_radius_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    kinds = rng.integers(0, 3, 200)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % (radius + 3), replace=False))
        for i in range(2000)
    ]
    queries = np.tile(indexed, 10) ^ np.array(flip_masks, np.uint64)
    query_kinds = rng.integers(0, 3, 2000)
    batches = HammingIndex(indexed, kinds, radius, blocks).search(queries, query_kinds)
    is_match = (np.bitwise_count(queries[:, None] ^ indexed) <= radius) & (
        query_kinds[:, None] == kinds
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_match))
    )


def edited_passages():
    """Generate copies of benchmark items with up to two edits, some embedded in random text."""
    rng, texts = random.Random(0), []
    for i in range(400):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        context = corpus.random_words(1000 + i, rng.choice((0, 30)))
        texts.append(" ".join(context[:20] + words + context[20:]))
    return texts


def test_search_matches_brute_force_on_edited_passages():
    texts = edited_passages()
    expected = list(map(plain_matches, texts))

    def search(rule):
        return [
            [tuple(m.values()) for m in matches]
            for matches in build_benchmark_index(BENCHMARK_ITEMS, rule)
            .search(pa.array(texts))
            .to_pylist()
        ]

    assert search(MatchRule(radius=64, blocks=64)) == expected
    actual = search(MatchRule())
    assert not any(
        matches and not expected_matches
        for matches, expected_matches in zip(actual, expected)
    )
    assert sum(map(bool, actual)) >= 0.99 * sum(map(bool, expected)) > 200


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, threshold):
    shingler = partial(shingles_of, width=5)
    texts = pa.array(edited_passages())
    clean_texts = pa.array([corpus.prose(seed, 500) for seed in range(2000, 2200)])
    for items in (BENCHMARK_ITEMS, BENCHMARK_ITEMS[12:13]):
        prefilter = ItemSieve.of(create_benchmark_df(spark, items), 2**15, shingler)
        matches = (
            build_benchmark_index(
                items, MatchRule(threshold=threshold, radius=64, blocks=64)
            )
            .search(texts)
            .to_pylist()
        )
        is_contaminated = np.array(list(map(bool, matches)))
        assert (
            is_contaminated.any()
            and prefilter.passes(*shingler(texts), threshold)[is_contaminated].all()
        )
        assert prefilter.passes(*shingler(clean_texts), threshold).sum() <= 2


def test_partitioned_benchmark_finds_same_matches_in_two_corpus_scans(spark):
    rows = list(enumerate(edited_passages()))
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    docs = corpus.create_docs_df(spark, rows)
    benchmark = create_benchmark_df(spark, BENCHMARK_ITEMS)
    instrumented_docs = docs.withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    partitioned_result = find_contamination(
        instrumented_docs, benchmark, part_bytes=4000
    ).collect()
    assert rows_read.value == 2 * len(rows)
    assert sorted(partitioned_result) == sorted(
        find_contamination(docs, benchmark).collect()
    )


def test_shared_instruction_alone_is_not_contamination():
    instruction = " ".join(corpus.random_words(1, 100))
    items = [
        (i, f"{instruction} {' '.join(corpus.random_words(i + 2, 8))}")
        for i in range(30)
    ]
    texts = pa.array(
        [f"{instruction} and then a question that nobody has asked", items[7][1]]
    )
    actual = build_benchmark_index(items, MatchRule()).search(texts).to_pylist()
    assert [[match["item_id"] for match in matches] for matches in actual] == [[], [7]]


def test_shingle_weights_are_independent_of_benchmark_partitioning(spark):
    # Synthetic items and texts. Items 0 to 3 fill the first partition and share words only with later ones.
    def make_words(seed, count):
        return [f"w{seed}x{pos}" for pos in range(count)]

    short_prefix = make_words(100, 20)
    long_prefix = make_words(101, 100)
    items = [
        short_prefix + make_words(0, 25),
        long_prefix + make_words(1, 8),
        make_words(2, 24),
        make_words(102, 20) + make_words(3, 25),
        make_words(4, 900),
    ]
    for i in range(11):
        items += [
            short_prefix + make_words(10 + i, 25),
            long_prefix + make_words(30 + i, 8),
            make_words(102, 20) + make_words(50 + i, 25),
        ]
        items += [
            items[2][-9:] + make_words(70 + i, 20),
            items[2][-9:-5] + make_words(103, 5) + make_words(200 + i, 20),
        ]
    items.append(items[3][-4:] + make_words(104, 20))
    texts = [
        items[0][:10] + ["edit"] + items[0][11:],
        long_prefix + make_words(105, 8),
        # These two have enough known shingles to be compared only if shingles from later partitions are counted.
        items[2][:-5] + make_words(103, 5),
        items[3][9:] + make_words(104, 1),
    ]
    docs = corpus.create_docs_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark = create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    expected = [
        [(0, 211 / 256, 0, 45)],
        [],
        [(2, 120 / 135, 0, 24)],
        [(3, 207 / 224, 0, 37)],
    ]
    for part_bytes in (10**6, 8000):
        actual = sorted(
            find_contamination(docs, benchmark, part_bytes=part_bytes).collect()
        )
        assert [list(map(tuple, row.matches)) for row in actual] == expected


@pytest.mark.parametrize(
    ("lengths", "part_bytes"),
    [((10, 11, 12, 20, 48), 10**6), ((10, 48), 600), ((12, 20), 600)],
)
def test_short_item_matches_after_any_single_edit(spark, lengths, part_bytes):
    # Synthetic items, and copies with one word substituted, inserted or deleted.
    items = {
        length: [f"w{length}x{pos}" for pos in range(length)] for length in lengths
    }
    texts = []
    expected_ids = []
    for length, words in items.items():
        for pos in range(length):
            for inserted, num_deleted in ((["edit"], 1), (["edit"], 0), ([], 1)):
                passage = " ".join(words[:pos] + inserted + words[pos + num_deleted :])
                texts += [passage, f"some words before {passage} and some after"]
                expected_ids += [[length]] * 2
    benchmark = create_benchmark_df(
        spark, [(length, " ".join(words)) for length, words in items.items()]
    )
    actual = find_contamination(
        corpus.create_docs_df(spark, list(enumerate(texts))),
        benchmark,
        part_bytes=part_bytes,
    ).collect()
    assert [
        [match.item_id for match in row.matches] for row in sorted(actual)
    ] == expected_ids


def test_matches_one_edit_but_not_two_edits_or_different_template_value(spark):
    # Synthetic items and texts.
    template = " ".join(f"t{pos}" for pos in range(80)).replace("t40", "{}")
    item = "a b c d e f g h i j k l m n o"
    benchmark = create_benchmark_df(
        spark, [(99, item), *((i, template.format(i)) for i in range(20))]
    )
    texts = [
        item.replace("h", "x"),
        item.replace("h i", "x y"),
        template.format("other"),
    ]
    docs = corpus.create_docs_df(spark, list(enumerate(texts)))
    actual = sorted(find_contamination(docs, benchmark).collect())
    assert [list(map(tuple, row.matches)) for row in actual] == [
        [(99, 6 / 16, 0, 15)],
        [],
        [],
    ]
    assert drop_contaminated(docs, benchmark, MatchRule(threshold=1)).count() == len(
        texts
    )


@pytest.mark.parametrize("part_bytes", [10**6, 8000])
def test_edge_cases_with_single_and_multiple_benchmark_partitions(spark, part_bytes):
    contaminated_rows = [
        (50, f"{corpus.prose(9, 100_000)} {BENCHMARK_ITEMS[3][1].upper()}", "a"),
        (
            51,
            f"{BENCHMARK_ITEMS[24][1].replace(' ', ', ')}!\n{BENCHMARK_ITEMS[0][1]}. {BENCHMARK_ITEMS[0][1]}",
            "a",
        ),
        *[(None, BENCHMARK_ITEMS[5][1], None)] * 2,
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_docs_df(spark, corpus.edge_case_rows() + contaminated_rows)
    )
    benchmark = create_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[5],
            (30, None),
            (31, ""),
            (32, "two words"),
            (None, "a b c d e f"),
        ],
    )
    actual = find_contamination(docs, benchmark, part_bytes=part_bytes).collect()
    assert len(actual) == len(corpus.edge_case_rows() + contaminated_rows)
    assert corpus.sorted_rows(
        (row.doc_id, list(map(tuple, row.matches))) for row in actual if row.matches
    ) == [
        (50, [(3, 1.0, 100_000, 21)]),
        (51, [(0, 1.0, 126, 6), (24, 1.0, 0, 126)]),
        *[(None, [(5, 1.0, 0, 31)] * 2)] * 2,
    ]
    decontaminated = drop_contaminated(docs, benchmark, part_bytes=part_bytes)
    assert decontaminated.columns == docs.columns
    assert corpus.sorted_rows(
        row[:3] for row in decontaminated.collect()
    ) == corpus.sorted_rows(corpus.edge_case_rows())


def test_empty_input_and_empty_benchmark(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(odd_docs, create_benchmark_df(spark, [])).count() == len(
        corpus.edge_case_rows()
    )
