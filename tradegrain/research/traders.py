"""Trader analysis: distinct address counts, heavy hitters and self-churn clusters."""

from math import ceil

from pyspark.sql import DataFrame

from tradegrain.errors import ConfigError
from tradegrain.functions.measures import volume_sum_or_zero
from tradegrain.functions.sql import named
from tradegrain.operators.components import connected_components
from tradegrain.operators.groups import GroupWindowSpec, build_groupings
from tradegrain.operators.ranking import top_n_per_group
from tradegrain.plans.marts import MART_KEY
from tradegrain.sources.scratch import materialize

# A theta sketch is exact up to 2^14 distinct values and has a standard error of 0.8% above that.
_SKETCH_BITS = 14


def distinct_traders(trades: DataFrame) -> DataFrame:
    """Estimate distinct traders and transactions per protocol, per chain and overall; '*' marks a rolled-up key.

    Sketches are built once per chain and protocol, then merged for the higher rollup levels.
    Theta sketches keep the smallest hashes, so the estimates do not depend on row order.
    """
    hash_exprs = {
        "traders": "xxhash64(trader)",
        "clean_traders": "CASE WHEN is_clean THEN xxhash64(trader) END",
        "transactions": "xxhash64(chain, tx_hash)",
    }
    sketch_exprs = {
        name: f"theta_sketch_agg({expr}, {_SKETCH_BITS})"
        for name, expr in hash_exprs.items()
    }
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in hash_exprs
    }
    protocol_sketches = trades.groupBy(*MART_KEY).agg(
        *named(trades="count(*)", **sketch_exprs)
    )
    rollup_counts = protocol_sketches.rollup(*MART_KEY).agg(
        *named(trades="sum(trades)", **estimate_exprs)
    )
    return rollup_counts.selectExpr(
        "CASE WHEN chain IS NULL THEN 'all' WHEN protocol IS NULL THEN 'chain' ELSE 'protocol' END AS level",
        "coalesce(chain, '*') AS chain",
        "coalesce(protocol, '*') AS protocol",
        "trades",
        *hash_exprs,
    )


def frequent_traders(trades: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the traders with at least `min_percent` of their chain's swaps, with exact counts.

    At most 100 / min_percent traders can reach that share, so only the top rows per chain are compared with
    the chain total. The total is itself one of those rows and ranks first.
    """
    if not 0 < min_percent <= 100:
        raise ConfigError(
            f"min_percent must lie above 0 and at most at 100, got {min_percent}"
        )
    grouping_sets = [["chain", "trader"], ["chain"]]
    trade_counts = trades.groupingSets(grouping_sets, "chain", "trader").agg(
        *named(trades="count(*)")
    )
    top_counts = top_n_per_group(
        trade_counts, ["chain"], ["trades DESC"], ceil(100 / min_percent) + 1, "place"
    )
    with_totals = top_counts.selectExpr(
        "chain",
        "trader",
        "trades",
        "max(trades) OVER (PARTITION BY chain) AS chain_trades",
    )
    return with_totals.filter(
        f"trader IS NOT NULL AND trades * 100 >= chain_trades * {min_percent}"
    )


def top_churn_traders(trades: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top traders per chain by self-churn trade count, with their self-churn rate."""
    trader_stats = trades.groupBy("chain", "trader").agg(
        *named(
            churn_trades="count_if(is_self_churn)",
            churn_transactions="count(DISTINCT CASE WHEN is_self_churn THEN tx_hash END)",
            trades="count(*)",
            churn_volume=volume_sum_or_zero("is_self_churn"),
        )
    )
    churn_traders = trader_stats.filter("churn_trades > 0")
    return top_n_per_group(
        churn_traders, ["chain"], ["churn_trades DESC", "trader"], top_n, "trader_rank"
    ).selectExpr(
        "chain",
        "trader_rank",
        "trader",
        "churn_trades",
        "churn_transactions",
        "trades",
        "churn_volume",
        "churn_trades / trades AS churn_rate",
    )


def churn_clusters(trades: DataFrame) -> DataFrame:
    """Cluster addresses into connected components of the sender-trader graph of self-churn trades.

    Each cluster belongs to one chain and uses its smallest address as its ID.
    """
    pair_counts = materialize(
        trades.filter("is_self_churn").groupBy("chain", "sender", "trader").count()
    )
    edges = pair_counts.selectExpr(
        f"{_node_id_expr('sender')} AS a", f"{_node_id_expr('trader')} AS b"
    )
    # Attribute each trade to its sender only, to avoid double counting it within the cluster.
    endpoints = pair_counts.selectExpr(
        "chain", "stack(2, sender, count, trader, 0L) AS (address, trades)"
    )
    addresses = endpoints.groupBy("chain", "address").agg(
        *named(trades="sum(trades)", node=_node_id_expr("address"))
    )
    members = materialize(addresses.join(connected_components(edges), "node"))
    (by_cluster,) = build_groupings(members, ["node"], ["component"])
    totals = {
        "cluster_id": "min(address)",
        "cluster_size": "count(*)",
        "cluster_trades": "sum(trades)",
    }
    return by_cluster.attach(members, GroupWindowSpec(totals=totals)).selectExpr(
        "chain", "address", *totals
    )


def _node_id_expr(address_col: str) -> str:
    return f"concat(length(chain), ':', chain, {address_col})"
