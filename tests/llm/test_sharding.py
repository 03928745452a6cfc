from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tradegrain.errors import ConfigError
from tradegrain.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tradegrain.session import default_settings


def collect_shard_assignments(spark, *weight_lists):
    return (
        spark.range(30_000)
        .select(*(rendezvous_shard(F.col("id"), weights) for weights in weight_lists))
        .collect()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shard for shard, in collect_shard_assignments(spark, [1, 2, 0, 3]))
    assert [sizes[shard] / 5000 for shard in range(4)] == pytest.approx(
        [1, 2, 0, 3], rel=0.05
    )


def test_resharding_minimizes_row_movement(spark):
    rows = collect_shard_assignments(spark, [1] * 8, [1] * 9, [1, 1, 0, 1, 1, 1, 1, 1])
    moved = [after_add for before, after_add, _ in rows if after_add != before]
    assert set(moved) == {8} and len(moved) == pytest.approx(len(rows) / 9, rel=0.05)
    assert all(
        (before == 2) == (after_drain != before) for before, _, after_drain in rows
    )


def test_thousands_of_shards_pass_codegen_and_rows_move_only_to_new_shards(spark):
    old_shard, new_shard = (
        rendezvous_shard(F.col("id"), [1] * num_shards) for num_shards in (1000, 4000)
    )
    with default_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        rows = (
            spark.range(1000)
            .select(old_shard.alias("before"), new_shard.alias("after"))
            .collect()
        )
    assert all(after == before or 1000 <= after < 4000 for before, after in rows)
    assert sum(after == before for before, after in rows) == pytest.approx(250, rel=0.2)


def test_edge_case_rows_get_contiguous_slots_and_keep_their_columns(odd_docs):
    sharded_df = assign_shards(odd_docs, [1, 1, 1])
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert corpus.sorted_rows(row[:3] for row in rows) == corpus.sorted_rows(
        corpus.edge_case_rows()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns) and {
        row.key for row in rows
    } == {"mine"}


def test_skewed_key_assignment_is_independent_of_key_type_and_partitioning(spark):
    skewed_df = spark.range(9000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 7, id) AS doc_id"
    )
    bigint_rows = assign_shards(skewed_df, [1] * 8).collect()
    assert_contiguous_slots(bigint_rows)
    int_rows = assign_shards(
        skewed_df.selectExpr("int(doc_id)").repartition(2), [1] * 8
    ).collect()
    assert sorted(bigint_rows) == sorted(int_rows)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = corpus.create_docs_df(spark, corpus.edge_case_rows())
    write_shards(docs, str(tmp_path / "shards"), [1, 2])
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert corpus.sorted_rows(written_df.collect()) == corpus.sorted_rows(
        assign_shards(docs, [1, 2]).drop("slot").collect()
    )


def test_accepts_empty_input_and_rejects_invalid_weights(no_docs):
    assert assign_shards(no_docs, [1, 1]).collect() == []
    for weights in ([], [0, 0], [1, -1], [float("nan")]):
        with pytest.raises(ConfigError):
            assign_shards(no_docs, weights)
