"""Noise and orderflow flag rules, and the transaction and block window specs they depend on.

Flags label trades and never filter them out. The orderflow flags describe structure only: they are proxies
for contended flow, not proof that value was extracted.
"""

from tradegrain.functions.sql import double
from tradegrain.operators.groups import GroupWindowSpec
from tradegrain.settings import DustLimits

HAS_KNOWN_DIRECTION = "direction IN ('0_to_1', '1_to_0')"

# Bitmask with one bit per known direction and one for all other values. Two codes sum to 3 only when
# they are the two known directions.
DIRECTION_CODE = "CASE direction WHEN '0_to_1' THEN 1 WHEN '1_to_0' THEN 2 ELSE 4 END"

# A trade's peers are all trades with the same transaction, pool and trader, including the trade itself.
PEER_KEY = ("pool_address", "trader")

TRANSACTION_WINDOW_SPEC = GroupWindowSpec(
    order=PEER_KEY,
    totals={"same_tx_swap_count": "count(*)"},
    tie_totals={
        "peer_count": "count(*)",
        "peer_directions": f"bit_or({DIRECTION_CODE})",
    },
)
HAS_REVERSE_PEER = "(peer_directions & 3 = 3)"
IS_MULTI_SWAP = "same_tx_swap_count >= 2"

# A trade with a known direction is self-churn if any peer has a different direction, even an unknown one.
IS_SELF_CHURN = f"{HAS_KNOWN_DIRECTION} AND bit_count(peer_directions) >= 2"

LOG_ORDER = ("log_index", "tx_hash")


def block_window_spec(order: tuple[str, ...] = LOG_ORDER) -> GroupWindowSpec:
    """Build the window spec for aggregates and lag/lead directions within each pool and block."""
    offsets = {"two_before": -2, "one_before": -1, "one_after": 1, "two_after": 2}
    return GroupWindowSpec(
        within=("pool_address",),
        order=order,
        totals={
            "same_block_pool_swap_count": "count(*)",
            "lowest_tx": "min(tx_hash)",
            "highest_tx": "max(tx_hash)",
        },
        distinct={"same_block_pool_tx_count": "tx_hash"},
        neighbours={name: (DIRECTION_CODE, offset) for name, offset in offsets.items()},
    )


def is_alternating(first: str, middle: str, last: str) -> str:
    """Return a SQL predicate that checks whether three direction codes form an A-B-A pattern."""
    return f"({first} + {middle} = 3 AND {middle} + {last} = 3)"


def dust_conditions(limits: DustLimits) -> dict[str, str]:
    """Return SQL predicates for the stable and token dust limits. A null amount is never below a limit."""
    stable_limit = double(limits.stable)
    token_limit = double(limits.token)
    return {
        "below_stable_limit": f"coalesce(volume_quote_stable < {stable_limit}, false)",
        "below_token_limit": f"coalesce(amount_sold < {token_limit} AND amount_bought < {token_limit}, false)",
    }


def is_dust(limits: DustLimits) -> str:
    return f"({' OR '.join(dust_conditions(limits).values())})"


def transaction_flags(limits: DustLimits) -> dict[str, str]:
    """Return the flag expressions that depend only on trade columns and `TRANSACTION_WINDOW_SPEC`."""
    return {
        "is_dust": is_dust(limits),
        "is_self_churn": IS_SELF_CHURN,
        "is_multi_swap_tx": IS_MULTI_SWAP,
    }


# Flags that depend on `block_window_spec`. Bursts are detected by comparing the min and max transaction
# hashes, so plans that do not select the distinct transaction count avoid the sort it requires.
BLOCK_FLAGS = {
    "is_same_block_pool_burst": "lowest_tx <> highest_tx",
    "is_potential_sandwich_leg": f"""coalesce(
        {is_alternating("two_before", "one_before", DIRECTION_CODE)}
        OR {is_alternating("one_before", DIRECTION_CODE, "one_after")}
        OR {is_alternating(DIRECTION_CODE, "one_after", "two_after")}, false)""",
}

IS_CLEAN = "NOT is_dust AND NOT is_self_churn"
IS_INTERESTING = "is_multi_swap_tx OR is_same_block_pool_burst OR is_potential_sandwich_leg OR is_self_churn"
