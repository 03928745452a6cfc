from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tradegrain.llm.totals import REQUEST_SCHEMA, Route, resolve_requests, unpack_totals


def generate_counts(num_senders):
    """Return (keys, counts) per sender. One sender is empty, the rest share a key, and counts span 0 to beyond uint8."""
    rng = np.random.default_rng(0)
    key_pool = np.append(
        rng.integers(0, 2**64, 3000, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    sender_keys = [
        np.unique(np.append(rng.choice(key_pool, 200), key_pool[0]))
        for _ in range(num_senders - 1)
    ] + [key_pool[:0]]
    return {
        i << 33: (keys, rng.choice([0, 0, 1, 254, 255, 10**9], len(keys)))
        for i, keys in enumerate(sender_keys)
    }


@pytest.mark.parametrize(("max_fan_out", "layers"), [(50, 0), (8, 1), (4, 2)])
def test_every_route_returns_exact_totals_to_each_sender(spark, max_fan_out, layers):
    route = Route.shortest(50, max_fan_out)
    counts_by_sender = generate_counts(60)
    expected = Counter()
    assert route.layers == layers
    for keys, counts in counts_by_sender.values():
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
    requests = pa.Table.from_batches(
        [
            route.questions(sender, *payload)
            for sender, payload in counts_by_sender.items()
        ]
    )
    assert max(Counter(requests["sender"].to_pylist()).values()) <= max_fan_out

    responses = resolve_requests(
        spark.createDataFrame(requests.combine_chunks(), REQUEST_SCHEMA), route
    ).toArrow()
    for sender, (keys, _) in counts_by_sender.items():
        assert unpack_totals(
            responses.filter(pc.field("sender") == sender)
        ).tolist() == [expected[key] for key in keys]
    assert pc.sum(responses["distinct_keys"]).as_py() == len(+expected)
    assert pc.sum(responses["occurrences"]).as_py() == expected.total()


def test_route_batches_requests_and_spreads_hot_key_with_millions_of_shards():
    route = Route.shortest(16_000_000, 8000)
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64))
    counts = np.ones(len(keys), np.int64)
    assert route.layers == 1 and route.questions(0, keys, counts).num_rows == 4000
    receiver_counts = Counter(
        route.questions(i << 33, keys[:1], counts[:1])["receiver"][0]
        for i in range(4000)
    )
    assert max(receiver_counts.values()) < 12
