from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tradegrain.llm.draws import exponential
from tradegrain.llm.mixing import (
    Mixture,
    cycled_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
)

MIXTURE = Mixture(cycled_weights((3, 1, 2)), budget=1.5, max_epochs=2)
SOURCES = [
    "Web",
    "big",
    "big",
    "big",
    "big",
    "big",
    "code",
    "code",
    "éclair",
    "éclair",
    "éclair",
    None,
]
ROWS = [
    (doc_id, corpus.prose(doc_id, 1 + doc_id * 7 % 90), SOURCES[doc_id % 12])
    for doc_id in range(1200)
]


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets, remaining_budget = (
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)},
        {},
        1.5 * sizes.total(),
    )
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name], remaining_budget = (
                2 * sizes[name],
                remaining_budget - 2 * sizes[name],
            )
            del weights[name]
    return targets | {
        name: remaining_budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(plan, rows):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    assert len(plan) == len(rows)
    assert {
        name: source_rows[0].target for name, source_rows in by_source.items()
    } == pytest.approx(reference_targets(rows))
    for source_rows in by_source.values():
        copies = {row.copies for row in source_rows}
        assert max(copies) - min(copies) <= 1 and max(copies) <= 2
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2
        )


def test_mix_matches_reference_sort_by_sampling_key(spark):
    docs = corpus.create_docs_df(spark, ROWS)
    plan = plan_mix(docs, MIXTURE).collect()
    assert_meets_targets(plan, ROWS)
    draws = dict(docs.select("doc_id", exponential(0, "doc_id", "text")).collect())
    cumulative_sizes = Counter()
    for row in sorted(plan, key=lambda row: draws[row.doc_id] / row.quality):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source] + row.size / 2 <= remainder
        )
        cumulative_sizes[row.source] += row.size
    assert corpus.sorted_rows(
        plan_mix(docs.repartition(7), MIXTURE).collect()
    ) == corpus.sorted_rows(plan)


def test_many_sources_with_skewed_sizes_meet_targets(spark):
    rows = [
        (doc_id, "word " * (1 + 20_000 // doc_id), f"host{doc_id}")
        for doc_id in range(1, 1000)
    ]
    assert_meets_targets(
        plan_mix(corpus.create_docs_df(spark, rows), MIXTURE).collect(), rows
    )


def test_excess_budget_caps_every_source_at_max_epochs(spark):
    plan = plan_mix(
        corpus.create_docs_df(spark, ROWS[:50]),
        Mixture(cycled_weights((0.1, 0.7)), budget=5, max_epochs=2),
    )
    assert {(row.copies, row.target / row.source_size) for row in plan.collect()} == {
        (2, 2)
    }


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id < 19000, 'web', 'unnamed') AS source"
    )
    measure = F.expr(
        "struct(1 AS size, element_at(array(1, 3, NULL, double('NaN')), int(doc_id % 4 + 1)) AS quality)"
    )
    mixed = mix_documents(
        docs, Mixture(fixed_weights({"web": 1}), budget=0.04), measure
    ).collect()
    sample_counts = Counter(row.doc_id % 4 for row in mixed)
    assert (
        sample_counts.total() == 800
        and sample_counts.keys() == {0, 1}
        and 2.3 < sample_counts[1] / sample_counts[0] < 3.5
    )
    assert {row.source for row in mixed} == {"web"}


def test_meets_targets_when_cutoff_falls_among_duplicate_rows(spark):
    rows = [(1, "one two three", "a")] * 301 + [(2, "four five", "b")] * 200
    assert_meets_targets(
        plan_mix(corpus.create_docs_df(spark, rows), MIXTURE).collect(), rows
    )


def test_edge_case_mix_follows_plan_and_preserves_columns(odd_docs):
    plan = plan_mix(odd_docs, MIXTURE).collect()
    assert_meets_targets(plan, corpus.edge_case_rows())
    mixed = mix_documents(odd_docs, MIXTURE)
    assert mixed.columns == odd_docs.columns
    expected = [
        (row.doc_id, row.source, "mine") for row in plan for _ in range(row.copies)
    ]
    assert corpus.sorted_rows(
        mixed.select("doc_id", "source", "copies").collect()
    ) == corpus.sorted_rows(expected)


def test_empty_input_and_null_text(spark, no_docs):
    assert (
        plan_mix(no_docs, MIXTURE).collect()
        == mix_documents(no_docs, MIXTURE).collect()
        == []
    )
    row = plan_mix(corpus.create_docs_df(spark, [(1, None, None)]), MIXTURE).first()
    assert (row.size, row.source_size, row.target, row.copies) == (0, 0, 0, 0)
