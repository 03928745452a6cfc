import random
from itertools import combinations

import pytest

from tests.llm import corpus
from tradegrain.llm import jaccard_join
from tradegrain.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tradegrain.operators import joins


def reference_clusters(rows, percent=80, width=5):
    """Return the expected result for each row and the number of clusters, using an all-pairs comparison."""
    shingle_sets = []
    for row in rows:
        words = corpus.split_words(row[1], lower=True)
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    degrees, labels = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if labels[a] != labels[b]:
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    min_ids = {
        label: min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        for label in set(labels)
    }
    return [
        (row[0], len(shingles), min_ids[label], degree)
        for row, shingles, label, degree in zip(rows, shingle_sets, labels, degrees)
    ], len(min_ids)


def generate_near_duplicates(seed):
    """Generate documents derived from one another by small edits, many with a common prefix."""
    rng = random.Random(seed)
    prefix = corpus.random_words(0, 60)
    texts = [
        prefix[: rng.choice((0, 60))] + corpus.random_words(n, rng.randint(1, 150))
        for n in range(1, 40)
    ]
    for _ in range(400):
        words = list(rng.choice(texts[-5:] if rng.random() < 0.5 else texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = corpus.random_words(
                rng.random(), rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))


def edited_copies(count, edits):
    """Yield `count` copies of a 200-word text, each with `edits` words replaced. Ids start at 1."""
    for doc_id in range(1, count + 1):
        words = [f"w{pos}" for pos in range(200)]
        for pos in random.Random(doc_id).sample(range(200), edits):
            words[pos] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


@pytest.mark.parametrize(
    ("percent", "width", "tile_shingles"),
    [(80, 5, 2**18), (80, 5, 2000), (45, 2, 5000)],
)
def test_clusters_match_brute_force(spark, percent, width, tile_shingles):
    rows = generate_near_duplicates(tile_shingles)
    actual = cluster_near_duplicates(
        corpus.create_docs_df(spark, rows),
        percent,
        width,
        tile_shingles,
        block_words=5000,
    )
    assert corpus.sorted_rows(actual.collect()) == corpus.sorted_rows(
        reference_clusters(rows, percent, width)[0]
    )


def test_relayed_frequencies_produce_same_clusters(spark):
    rows = generate_near_duplicates(1)
    actual = cluster_near_duplicates(
        corpus.create_docs_df(spark, rows), block_words=900
    )
    assert corpus.sorted_rows(actual.collect()) == corpus.sorted_rows(
        reference_clusters(rows)[0]
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    words = [f"w{i}" for i in range(400)]
    # Adjacent documents share 8 of 10 shingles. The last document shares 7 of 9 with the first.
    rows = [
        (300 - start, " ".join(words[start : start + 13])) for start in range(300)
    ] + [(0, " ".join(words[:11]))]
    actual = sorted(
        cluster_near_duplicates(corpus.create_docs_df(spark, rows)).collect()
    )
    assert actual == [
        (0, 7, 0, 0),
        (1, 9, 1, 1),
        *((doc_id, 9, 1, 2) for doc_id in range(2, 300)),
        (300, 9, 1, 1),
    ]


def test_edge_case_clusters_match_brute_force(odd_docs):
    expected, _ = reference_clusters(corpus.edge_case_rows())
    assert corpus.sorted_rows(
        cluster_near_duplicates(odd_docs).collect()
    ) == corpus.sorted_rows(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_duplicate = (40, corpus.prose(3, 249_000), "late")
    rows = [
        *corpus.edge_case_rows(),
        long_duplicate,
        (None, corpus.prose(4, 60), "twin"),
        (None, corpus.prose(2, 30), "twin"),
    ]
    docs = corpus.with_conflicting_columns(corpus.create_docs_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    actual, (expected, num_clusters) = deduplicated.collect(), reference_clusters(rows)
    assert deduplicated.columns == docs.columns and {
        row.text_hash for row in actual
    } == {"mine"}
    assert len(actual) == num_clusters == reference_clusters(actual)[1]
    assert {row.doc_id for row in actual} == {
        component for _, _, component, _ in expected
    }


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (45, 2)])
def test_deduplication_with_cluster_cores_matches_brute_force(spark, percent, width):
    rows = generate_near_duplicates(percent)
    deduplicated = drop_near_duplicates(
        corpus.create_docs_df(spark, rows), percent, width, tile_shingles=1500
    ).collect()
    representative_ids = {
        component for _, _, component, _ in reference_clusters(rows, percent, width)[0]
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(representative_ids)


@pytest.mark.parametrize(
    "family",
    [
        pytest.param(
            [*edited_copies(800, edits=1)], id="all alike, without an original"
        ),
        pytest.param(
            [*edited_copies(800, edits=4), *edited_copies(1, edits=0)],
            id="alike through their original",
        ),
    ],
)
def test_deduplicating_large_cluster_avoids_quadratic_tile_pairs(
    spark, monkeypatch, family
):
    original_tile_pairs = jaccard_join._tile_pairs
    counts = {}

    def spy_tile_pairs(tiles, percent):
        pairs = original_tile_pairs(tiles, percent)
        counts.update(tiles=tiles.count(), pairs=pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_tile_pairs", spy_tile_pairs)
    deduplicated = drop_near_duplicates(
        corpus.create_docs_df(spark, family), tile_shingles=4096
    ).collect()
    assert [row.doc_id for row in deduplicated] == [1]
    assert counts["pairs"] < counts["tiles"] and counts["tiles"] > 90


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
