"""Row-level diffs between trade tables, so downstream consumers can trace changes in their metrics."""

from pyspark.sql import DataFrame

from tradegrain.errors import InputError
from tradegrain.functions.sql import named, struct_of, text
from tradegrain.operators.joins import select_key_hashes, split_by_bloom_filter
from tradegrain.plans.trades import TRADE_COLUMNS
from tradegrain.schemas import SWAP_KEY
from tradegrain.sources.published import PublishedTable
from tradegrain.sources.scratch import materialize, scratch_scope

_COMPARED_COLUMNS = [column for column in TRADE_COLUMNS if column not in SWAP_KEY]
_REPORTED_COLUMNS = {
    "block_number": "block_number",
    "volume": "volume_quote_stable",
    "is_clean": "is_clean",
    "is_orderflow_interesting": "is_orderflow_interesting",
}

# SHA-256 of the full row, or null if any key column is null, since null join keys never match. The inner xxhash64
# captures details lost in JSON serialization, such as microseconds.
_ROW_HASH = f"""CASE WHEN {" AND ".join(f"{column} IS NOT NULL" for column in SWAP_KEY)}
    THEN unhex(sha2(to_json({struct_of(TRADE_COLUMNS)}) || xxhash64({", ".join(TRADE_COLUMNS)}), 256)) END"""


def trade_changes(old_trades: DataFrame, new_trades: DataFrame) -> DataFrame:
    """Return one row per 'added', 'removed' or 'changed' trade, with `changed_columns` and selected old/new values.

    Both tables are scanned twice. The first pass shuffles only hashes, and the second only the trades that may differ.
    """
    for trades in (old_trades, new_trades):
        if missing_columns := [
            column for column in TRADE_COLUMNS if column not in trades.columns
        ]:
            raise InputError(
                f"not a trade table, since it lacks: {', '.join(missing_columns)}"
            )
    old_trades, new_trades = _filter_change_candidates(
        old_trades.select(*TRADE_COLUMNS), new_trades.select(*TRADE_COLUMNS)
    )
    old_structs = old_trades.selectExpr(
        *SWAP_KEY, f"{struct_of(_COMPARED_COLUMNS)} AS old"
    )
    new_structs = new_trades.selectExpr(
        *SWAP_KEY, f"{struct_of(_COMPARED_COLUMNS)} AS new"
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, {text(column)})"
        for column in _COMPARED_COLUMNS
    )
    return (
        old_structs.join(new_structs, list(SWAP_KEY), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "chain",
            "tx_hash",
            "log_index",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            *(
                f"{side}.{column} AS {side}_{alias}"
                for alias, column in _REPORTED_COLUMNS.items()
                for side in ("old", "new")
            ),
        )
    )


def publish_changes(
    old_trades: DataFrame, new_trades: DataFrame, change_feed: PublishedTable
) -> DataFrame:
    """Overwrite `change_feed` with the output of `trade_changes` and return counts of each change type per chain."""
    with scratch_scope(change_feed.spark):
        change_feed.replace(trade_changes(old_trades, new_trades))
    count_exprs = {
        change_type: f"count_if(change = {text(change_type)})"
        for change_type in ("added", "removed", "changed")
    }
    return change_feed.read().groupBy("chain").agg(*named(**count_exprs))


def _filter_change_candidates(
    old_trades: DataFrame, new_trades: DataFrame
) -> list[DataFrame]:
    """Drop most unchanged trades from both tables using row hashes and a Bloom filter."""
    # Hashes depend on data types, so first coerce both tables to a common schema.
    old_trades, new_trades = old_trades.union(new_trades.limit(0)), new_trades.union(
        old_trades.limit(0)
    )
    old_hashes = select_key_hashes(old_trades, SWAP_KEY, f"{_ROW_HASH} AS old")
    new_hashes = select_key_hashes(new_trades, SWAP_KEY, f"{_ROW_HASH} AS new")
    candidate_key_hashes = materialize(
        old_hashes.join(new_hashes, "key_hash", "full")
        .filter("(old = new) IS NOT TRUE")
        .select("key_hash")
    )
    return [
        split_by_bloom_filter(trades, SWAP_KEY, candidate_key_hashes)[0]
        for trades in (old_trades, new_trades)
    ]
