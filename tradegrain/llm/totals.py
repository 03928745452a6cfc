"""Distributed count aggregation over 64-bit keys that returns to each sender the global totals of its keys.

Keys are range-partitioned across shards. A sender splits its sorted keys into one request per receiver. Responses
preserve request order, so they omit the keys. However frequent a key is, each sender sends it at most once.

With millions of shards, each request would hold a single key and each shard would have millions of senders. Above
`fan_out` shards, requests are therefore routed through relays. A relay serves a range of shards for a subset of
senders: it merges their counts, forwards them as a single sender, and returns the totals. This limits each node to
roughly `fan_out` peers, and one relay layer supports `fan_out` squared shards.
"""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tradegrain.llm.arrays import from_binary, to_binary
from tradegrain.llm.text import mix64
from tradegrain.session import default_settings
from tradegrain.sources.scratch import materialize, scratch_scope

REQUEST_SCHEMA = "receiver long, sender long, keys binary, small binary, large binary"
_RESPONSE_SCHEMA = "receiver long, sender long, small binary, large binary, distinct_keys long, occurrences long"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and delete its shuffle files, which are no longer needed."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


@dataclass(frozen=True)
class Route:
    """Routing topology for `shards` shards, with `layers` relay layers and at most `fan_out` receivers per sender."""

    shards: int
    fan_out: int
    layers: int

    @classmethod
    def shortest(cls, shards: int, max_fan_out: int) -> "Route":
        """Return the route with the fewest layers that `max_fan_out` allows, then the smallest fan-out."""
        hops = next(hops for hops in count(1) if max(max_fan_out, 2) ** hops >= shards)
        return cls(
            shards,
            next(fan_out for fan_out in count(1) if fan_out**hops >= shards),
            hops - 1,
        )

    def questions(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build `REQUEST_SCHEMA` rows from distinct keys sorted in ascending order.

        Each shard range has as many relays as shards, so a relay has about the same load as a shard.
        """
        shards_per_range = self.fan_out**self.layers
        range_ids = (
            (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).view(np.int64) // shards_per_range
        relay_offset = int(mix64(np.array([sender], np.uint64))[0]) % shards_per_range
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        offsets = np.append(starts, len(keys))
        addresses = {
            "receiver": range_ids[starts] * shards_per_range + relay_offset,
            "sender": np.full(len(starts), sender),
        }
        return pa.record_batch(
            addresses
            | {"keys": to_binary(keys, offsets)}
            | _pack_counts(counts, offsets)
        )


def resolve_requests(questions: DataFrame, route: Route) -> DataFrame:
    """Send the requests along `route` and return a materialized table with one response per request.

    Across all rows, `distinct_keys` sums to the number of positive totals, and `occurrences` to their grand total.
    """
    if route.layers == 0:
        return materialize_and_free_shuffle(
            questions.groupBy("receiver").applyInArrow(
                _aggregate_requests, _RESPONSE_SCHEMA
            )
        )
    spark = questions.sparkSession
    next_route = replace(route, layers=route.layers - 1)

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            from_binary(requests["keys"], np.uint64)[0], return_inverse=True
        )
        return pa.table(
            next_route.questions(
                requests["receiver"][0].as_py(),
                keys,
                _sum_by_key(requests, key_indices),
            )
        )

    with scratch_scope(spark) as keep, default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        requests_by_relay = materialize(questions).groupBy("receiver")
        responses = resolve_requests(
            requests_by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA), next_route
        )
        return keep(
            requests_by_relay.cogroup(responses.groupBy("sender")).applyInArrow(
                _relay_responses, _RESPONSE_SCHEMA
            )
        )


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into the total for each of its keys."""
    return _unpack_counts(answers.sort_by("receiver"))


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    keys, offsets = from_binary(questions["keys"], np.uint64)
    key_indices, _ = pd.factorize(keys, size_hint=len(keys))
    totals = _sum_by_key(questions, key_indices)
    return _build_responses(
        questions, totals[key_indices], offsets, np.count_nonzero(totals), totals.sum()
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    keys, offsets = from_binary(questions["keys"], np.uint64)
    _, key_indices = np.unique(keys, return_inverse=True)
    distinct_keys, occurrences = (
        answers[name].to_numpy().sum() for name in ("distinct_keys", "occurrences")
    )
    return _build_responses(
        questions,
        unpack_totals(answers)[key_indices],
        offsets,
        distinct_keys,
        occurrences,
    )


def _sum_by_key(questions: pa.Table, key_indices: np.ndarray) -> np.ndarray:
    return np.bincount(key_indices, _unpack_counts(questions)).astype(np.int64)


def _build_responses(
    questions: pa.Table,
    totals: np.ndarray,
    offsets: np.ndarray,
    distinct_keys: int,
    occurrences: int,
) -> pa.Table:
    is_first = np.arange(questions.num_rows) == 0
    summary = {
        "distinct_keys": is_first * distinct_keys,
        "occurrences": is_first * occurrences,
    }
    addresses = {"receiver": questions["receiver"], "sender": questions["sender"]}
    return pa.table(addresses | _pack_counts(totals, offsets) | summary)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as single bytes, since nearly all fit. The sentinel 255 refers to the next value in `large`."""
    overflow_indices = np.flatnonzero(counts >= 255)
    return {
        "small": to_binary(np.minimum(counts, 255).astype(np.uint8), offsets),
        "large": to_binary(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    counts = from_binary(packed["small"], np.uint8)[0].astype(np.int64)
    counts[counts == 255] = from_binary(packed["large"], np.int64)[0]
    return counts
