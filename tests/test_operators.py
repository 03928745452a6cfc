"""Test the skew-safe operators against brute-force reference implementations."""

from random import Random

import pytest

from tests.compare import physical_plan, rows
from tradegrain.operators import joins, skew
from tradegrain.operators.components import connected_components
from tradegrain.operators.groups import GroupWindowSpec, GroupLookup, build_groupings
from tradegrain.operators.ordering import (
    forward_fill,
    add_row_numbers,
    add_running_counts,
)
from tradegrain.operators.ranking import first_row_per_key
from tradegrain.session import default_settings
from tradegrain.sources.tables import create_local_df

MEMBERS_SCHEMA = "id bigint, key string, colour string, value bigint"


@pytest.fixture
def many_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def members():
    """Return skewed rows: about a third share one hot key, and another third have a null key."""
    rng = Random(5)
    return [
        {
            "id": row_id,
            "key": rng.choice(("hot", None, f"key{rng.randrange(40)}")),
            "colour": rng.choice(("red", "blue", None)),
            "value": rng.randrange(30),
        }
        for row_id in range(300)
    ]


@pytest.mark.parametrize(
    ("hot_rows", "listed"),
    [(1000, 100), (150, 100), (20, 100), (20, 1)],
    ids=[
        "no hot group",
        "hot groups",
        "hot runs of ties",
        "more hot groups than are fetched",
    ],
)
def test_group_windows_and_lookups_are_exact_across_skew_thresholds(
    spark, members, monkeypatch, hot_rows, listed
):
    monkeypatch.setattr(skew, "FETCHED_GROUPS", listed)
    df = create_local_df(spark, members, MEMBERS_SCHEMA)
    name_by_key = {"hot": "crowded", "key1": "quiet"}
    lookup_df = create_local_df(
        spark,
        [{"key": key, "name": name_by_key[key]} for key in name_by_key],
        "key string, name string",
    )
    neighbours = {"before": ("id", -2), "after": ("id", 1)}
    with default_settings(spark, {skew.HOT_GROUP_ROWS_CONF: str(hot_rows)}):
        (grouping,) = build_groupings(df, ["id"], ["key"])
        result_df = grouping.attach(
            df,
            GroupWindowSpec(
                order=("colour",),
                totals={"size": "count(*)"},
                tie_totals={"colour_sum": "sum(value)"},
            ),
            GroupWindowSpec(
                order=("id",), distinct={"kinds": "value"}, neighbours=neighbours
            ),
            GroupLookup(lookup_df),
        )
    assert (grouping.hot is None) == (hot_rows == 1000)

    def compute_expected_row(row):
        group = [other for other in members if other["key"] == row["key"]]
        padded_ids = [None, None, *(other["id"] for other in group), None]
        index = padded_ids.index(row["id"])
        colour_sum = sum(
            other["value"] for other in group if other["colour"] == row["colour"]
        )
        distinct_count = len({other["value"] for other in group})
        return (
            row["id"],
            len(group),
            colour_sum,
            distinct_count,
            padded_ids[index - 2],
            padded_ids[index + 1],
            name_by_key.get(row["key"]),
        )

    assert rows(
        result_df, "id", "size", "colour_sum", "kinds", "before", "after", "name"
    ) == list(map(compute_expected_row, members))


@pytest.fixture
def lopsided(spark):
    """Return 2.1 million rows with a third in group 0. Group 1 is also large, but well below partition size."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 90000 THEN 1 ELSE id END AS key"
    return spark.range(2_100_000).selectExpr("id", key_expr)


def test_only_partition_sized_groups_are_detected_as_hot(lopsided):
    by_key, by_id = build_groupings(lopsided, ["id"], ["key"], ["id"])
    assert rows(by_key.hot.members(lopsided).select("key").distinct()) == [(0,)]
    assert by_id.hot is None


def test_hot_group_is_distributed_across_partitions(spark, lopsided, many_partitions):
    (by_key,) = build_groupings(lopsided, ["id"], ["key"])
    lookup_df = spark.range(5).selectExpr("id AS key", "1 AS size")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for spec in (
            GroupWindowSpec(totals={"size": "count(*)"}),
            GroupLookup(lookup_df),
        ):
            partition_ids_df = by_key.attach(lopsided, spec).selectExpr(
                "spark_partition_id() AS task", "size"
            )
            partition_counts = rows(
                partition_ids_df.groupBy("task").agg({"*": "count", "size": "max"}),
                "count(1)",
            )
            assert max(partition_counts)[0] < 2_100_000 / 5


def test_hot_group_in_small_file_is_distributed_across_partitions(
    spark, tmp_path, many_partitions
):
    spark.range(1_000_000).selectExpr("'one' AS key", "id % 1000 AS id").write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert joins.estimate_size_bytes(df) < 2**20
    (by_key,) = build_groupings(df, ["id"], ["key"])
    partition_ids_df = by_key.attach(
        df, GroupWindowSpec(totals={"size": "count(*)"})
    ).selectExpr("spark_partition_id()", "size")
    partition_counts = rows(
        partition_ids_df.groupBy(*partition_ids_df).count(), "count", "size"
    )
    assert max(partition_counts)[0] < 200_000 and {
        group_size for _, group_size in partition_counts
    } == {1_000_000}


def test_detects_all_hot_groups_beyond_fetch_limit(spark, small_hot_limit, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(30 * (skew.FETCHED_GROUPS + 50)).selectExpr(
        "id", "id DIV 30 AS key"
    )
    (by_key,) = build_groupings(df, ["id"], ["key"])
    assert by_key.hot.members(df).count() == df.count()
    assert rows(
        by_key.attach(df, GroupWindowSpec(totals={"size": "count(*)"}))
        .select("size")
        .distinct()
    ) == [(30,)]


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 0], ids=["few keys", "too many keys to broadcast"]
)
def test_filter_by_keys_filters_before_shuffle(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = joins.filter_by_keys(
            spark.range(77_777), spark.range(-30, 90_000, 7)
        )
        assert (
            "BroadcastHashJoin"
            in physical_plan(matched_df).partition("77777")[0].rpartition("Exchange")[2]
        )
        assert rows(matched_df) == [(key,) for key in range(5, 77_777, 7)]


def test_forward_fill_spans_all_null_partitions(spark, many_partitions):
    sparse_df = spark.range(900).selectExpr(
        "id", "IF(id IN (5, 700), id, NULL) AS value"
    )
    expected = [
        (row_id, None if row_id < 5 else 5 if row_id < 700 else 700)
        for row_id in range(900)
    ]
    assert rows(forward_fill(sparse_df, ["id"], "value")) == expected


def test_row_numbers_are_consecutive_across_partitions(spark, members, many_partitions):
    numbered_df = add_row_numbers(
        create_local_df(spark, members, MEMBERS_SCHEMA),
        ["value DESC", "id"],
        "position",
    )
    sorted_rows = sorted(members, key=lambda row: (-row["value"], row["id"]))
    assert rows(numbered_df, "position", "id") == [
        (position, row["id"]) for position, row in enumerate(sorted_rows, start=1)
    ]


def test_running_counts_accumulate_across_partitions(spark, members, many_partitions):
    running_df, totals = add_running_counts(
        create_local_df(spark, members, MEMBERS_SCHEMA), ["id"], ["value"]
    )
    values = [row["value"] for row in members]
    assert rows(running_df, "id", "value_before") == [
        (row_id, sum(values[:row_id])) for row_id in range(len(values))
    ]
    assert totals == {"value": sum(values)}


def test_first_row_per_key_partially_deduplicates_before_shuffle(spark, members):
    plan = physical_plan(
        first_row_per_key(
            create_local_df(spark, members, MEMBERS_SCHEMA), ["key"], ["id"]
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_connected_components_match_brute_force(spark, many_partitions):
    rng = Random(8)
    path_edges = [(f"p{i}", f"p{i + 1}") for i in range(150)]
    star_edges = [("hub", f"s{leaf}") for leaf in range(100)]
    random_edges = [
        (f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(50)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        ("alone", "alone"),
        *star_edges[:5],
    ]
    expected = set()
    for edge in edges:
        overlapping = {component for component in expected if component & set(edge)}
        expected = expected - overlapping | {frozenset(edge).union(*overlapping)}

    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a string, b string"
    )
    actual = rows(
        connected_components(edges_df, edges_per_chunk=25), "component", "node"
    )
    assert {
        frozenset(node for label, node in actual if label == component)
        for component, _ in actual
    } == expected
    assert len(actual) == sum(map(len, expected))


def test_broadcasts_only_within_size_limit(spark, monkeypatch):
    fact_df = spark.range(100)
    lookup_df = spark.range(10)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(
            fact_df.join(joins.broadcast_or_materialize(lookup_df), "id")
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
        assert "Broadcast" not in physical_plan(
            fact_df.join(joins.broadcast_or_materialize(lookup_df), "id")
        )
