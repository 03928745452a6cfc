"""Tests for the corpus queries and pipeline, run against the sample tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_tables_equal, physical_plan
from tests.llm import corpus
from tradegrain.llm import queries, statements
from tradegrain.sources import files
from tradegrain.sources.scratch import materialize, new_scratch_folder


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.language_model_scores,
            statements.ADD_ONE_SCORES_SQL,
            id="add-one scores",
        ),
        pytest.param(
            queries.quality_verdicts, statements.TEXT_COUNTS_SQL, id="text counts"
        ),
        pytest.param(
            queries.near_duplicate_classes,
            statements.JACCARD_COMPONENTS_SQL,
            id="components",
        ),
    ],
)
def test_queries_match_reference_sql(spark, sample_dir, documents, query, statement):
    ids = documents["doc_id"].unique()
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids],
        }
    )
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", documents)
            .register("folds", folds)
            .sql(statement)
            .to_arrow_table()
        )
    assert_tables_equal(
        query(spark, sample_dir).select(expected.column_names), expected
    )


def test_shard_manifest_uses_no_python_udfs(spark, sample_dir, documents):
    manifest = queries.shard_manifest(spark, sample_dir)
    assert not any(
        keyword in physical_plan(manifest) for keyword in ("Python", "Arrow", "Pandas")
    )
    contents = {
        row["doc_id"]: (row["text"] or "").encode() for row in documents.to_pylist()
    }
    rows = manifest.collect()
    assert {row[:4] for row in rows} == {
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in contents.items()
    }
    assert all(row.grown_shard in (row.shard, 8) for row in rows)


def test_quality_scores_predict_held_out_labels(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.8


def test_every_verbatim_benchmark_item_is_reported(spark, sample_dir, documents):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    verbatim_ids = {
        row["doc_id"]
        for row in documents.to_pylist()
        if any(item in (row["text"] or "") for item in items)
    }
    leaks = {
        row.doc_id: row
        for row in queries.benchmark_leaks(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert verbatim_ids and all(
        leaks[doc_id].similarity == 1 for doc_id in verbatim_ids
    )
    assert len(leaks) <= 1.2 * len(verbatim_ids)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # Synthetic benchmark item and page boilerplate.
    item = corpus.prose(99, 30)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    base_rows = [
        (100 + i, corpus.prose(100 + i, 3000), f"source{i % 3}") for i in range(60)
    ]
    injected_rows = [
        (200, base_rows[0][1] + " One more sentence.", "source1"),
        (201, f"{corpus.prose(6, 90)}\n{item}", "source1"),
        (202, corpus.prose(7, 90) + "\nHome | News | Shop", None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_docs_df(
            spark, corpus.edge_case_rows() + base_rows + injected_rows
        )
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    results = []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())

    cleaned, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in rows) for rows in results[:4]
    )
    assert cleaned == Counter(
        [14, 14, 15, 16, 17, 17, 18, None, *range(100, 160), 200, 201, 202]
    )
    assert all(
        row.n_chars == len(row.text) and "|" not in row.text for row in results[0]
    )
    assert cleaned - deduplicated == Counter(
        [14, 15, 200]
    ) and deduplicated - decontaminated == Counter([201])
    assert (
        mixed.keys() <= decontaminated.keys() and mixed.total() > decontaminated.total()
    )
    packed_ids = (
        doc_id
        for row in results[4]
        for doc_id, offset in zip(row.doc_ids, row.doc_offsets)
        if offset == 0
    )
    assert Counter(packed_ids) == mixed


def test_pipeline_on_empty_tables_retains_only_final_stage_input(
    spark, documents, sample_dir, tmp_path
):
    pq.write_table(documents[:0], tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet")[:0],
        tmp_path / "benchmark.parquet",
    )
    scratch_glob = new_scratch_folder(spark, "scratch").rpartition("-")[0] + "-*"
    existing_paths = set(files.glob_paths(spark, scratch_glob))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(files.glob_paths(spark, scratch_glob)) - existing_paths) == 1
