import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tradegrain.errors import ConfigError
from tradegrain.llm.packing import (
    END_OF_TEXT,
    as_matrices,
    best_fit,
    pack_documents,
    write_sequences,
)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_tightest_bin(capacity):
    rng = random.Random(capacity)
    sizes = sorted((rng.randint(1, capacity) for _ in range(500)), reverse=True)
    free_space = []
    for size, bin_index in zip(sizes, best_fit(sizes, capacity)):
        tightest = min((space for space in free_space if space >= size), default=None)
        if tightest is None:
            free_space.append(capacity)
        assert free_space[bin_index] == (tightest or capacity)
        free_space[bin_index] -= size


def test_written_sequences_round_trip_all_tokens(odd_docs, vocabulary, tmp_path):
    length = 128
    eos_id = vocabulary.special[END_OF_TEXT]
    write_sequences(
        pack_documents(odd_docs, vocabulary, length, shard_text_bytes=1_000_000),
        str(tmp_path / "out"),
    )
    table = pq.read_table(tmp_path / "out")
    matrices = as_matrices(table, vocabulary, length)
    segments = []
    for row, ids, positions in zip(
        table.to_pylist(), matrices["input_ids"], matrices["position_ids"], strict=True
    ):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert (ids[row["n_tokens"] :] == eos_id).all() and not positions[
            row["n_tokens"] :
        ].any()
        for doc_id, offset, (start, stop) in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"])
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            segments.append((doc_id, offset, ids[start:stop].tolist()))

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text, _ in corpus.edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        expected += [
            (doc_id, start, ids[start : start + length])
            for start in range(0, len(ids), length)
        ]
    assert corpus.sorted_rows(segments) == corpus.sorted_rows(expected)
    assert (
        table.group_by(["shard", "sequence"]).aggregate([]).num_rows == table.num_rows
    )
    assert len(set(table["shard"].to_pylist())) == 2


def test_packing_is_deterministic_with_low_padding(spark, vocabulary):
    rows = [
        (doc_id, corpus.prose(doc_id, 1 + doc_id * 37 % 300)) for doc_id in range(800)
    ]
    first, second = (
        pack_documents(
            corpus.create_docs_df(spark, rows, num_partitions), vocabulary, 512
        ).collect()
        for num_partitions in (2, 5)
    )
    assert corpus.sorted_rows(first) == corpus.sorted_rows(second)
    assert sum(row.n_tokens for row in first) > 0.98 * 512 * len(first)


def test_duplicate_rows_are_balanced_across_shards(spark, vocabulary):
    docs = corpus.create_docs_df(spark, [(1, corpus.prose(1, 20))] * 2000)
    packed = pack_documents(docs, vocabulary, 256, shard_text_bytes=30_000)
    shard_sizes = [row["count"] for row in packed.groupBy("shard").count().collect()]
    assert len(shard_sizes) >= 8 and max(shard_sizes) < 2 * min(shard_sizes)


def test_empty_input_and_invalid_parameters(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).collect() == []
    for parameters in ({"length": 0}, {"end_token": "</s>"}):
        with pytest.raises(ConfigError):
            pack_documents(no_docs, vocabulary, **parameters)
