"""Classify raw logs as swaps, other events, logs from unknown pools or malformed logs."""

from pyspark.sql import DataFrame

from tradegrain.functions import words
from tradegrain.functions.sql import is_in, with_columns
from tradegrain.schemas import V2_PROTOCOLS
from tradegrain.sources.scratch import materialize
from tradegrain.sources.stores import Quarantine

# topic0 of the Swap event in each protocol family: the Keccak-256 hash of the event signature.
V2_SWAP_TOPIC = "0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822"
V3_SWAP_TOPIC = "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"

IS_V2 = f"({is_in('protocol', V2_PROTOCOLS)})"
SWAP_TOPIC = f"IF({IS_V2}, '{V2_SWAP_TOPIC}', '{V3_SWAP_TOPIC}')"

# Predicates that a Swap event must satisfy, keyed by rejection reason.
_VALIDATION_RULES = {
    "bad_address_topic": f"{words.is_topic('get(topics, 1)')} AND {words.is_topic('get(topics, 2)')}",
    "bad_data": words.has_min_words("data_hex", f"IF({IS_V2}, 4, 5)"),
    "bad_block_number": words.is_hex_quantity("block_number_hex"),
    "bad_log_index": words.is_hex_quantity("log_index_hex"),
    "no_transaction_hash": "transaction_hash IS NOT NULL",
}

_VERDICT = f"""CASE
    WHEN protocol IS NULL THEN 'unknown_pool'
    WHEN NOT lower(get(topics, 0)) <=> {SWAP_TOPIC} THEN 'other_event'
    {" ".join(f"WHEN ({predicate}) IS NOT TRUE THEN '{reason}'" for reason, predicate in _VALIDATION_RULES.items())}
    ELSE 'swap' END"""

IS_MALFORMED = is_in("verdict", _VALIDATION_RULES)

# The quarantine record of a malformed log, as a struct. Null for all other logs.
QUARANTINE_RECORD = f"""CASE WHEN {IS_MALFORMED} THEN struct(
    log_id, chain, address, topics, data_hex, block_number_hex, transaction_hash, log_index_hex, fetched_at,
    verdict AS reason) END AS rejected"""


def triage_logs(logs: DataFrame, pools: DataFrame) -> DataFrame:
    """Add the pool columns, a `status` and a `verdict` to each log. Supports batch and streaming input.

    `pools` comes from `PoolConfig.pool_lookup`. The status is 'swap', 'other_event', 'unknown_pool' or
    'malformed'. The verdict equals the status, except for malformed logs, where it names the first failed rule.
    """
    joined = with_columns(logs, pool_address="lower(address)").join(
        pools, ["chain", "pool_address"], "left"
    )
    return with_columns(
        with_columns(joined, verdict=_VERDICT),
        status=f"IF({IS_MALFORMED}, 'malformed', verdict)",
    )


def malformed_logs(logs: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the raw Swap events that cannot be decoded, with a `reason` column added."""
    return (
        triage_logs(logs, pools)
        .filter(IS_MALFORMED)
        .selectExpr(*logs.columns, "verdict AS reason")
    )


def classify_and_quarantine_logs(
    logs: DataFrame, pools: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Quarantine the malformed logs and return every log's status, scanning the large log table only once."""
    output_columns = ("log_id", "chain", "protocol", "status")
    classified = materialize(
        triage_logs(logs, pools).selectExpr(*output_columns, QUARANTINE_RECORD)
    )
    quarantine.add(
        classified.filter("status = 'malformed'").selectExpr("rejected.*"), "log_id"
    )
    return classified.selectExpr(*output_columns)
