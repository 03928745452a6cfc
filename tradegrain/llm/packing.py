"""Pack token ids into fixed-length training sequences using best-fit-decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped (Ding et al., "Fewer truncations
improve language modeling", 2024). Segments are hash-partitioned into shards of bounded size and each shard is
packed independently, so the token ids are shuffled only once, in binary form.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrain.errors import ConfigError
from tradegrain.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from tradegrain.llm.text import Batches, doc_id, map_texts
from tradegrain.llm.tokens import Vocabulary

SEQUENCE_LENGTH = 2048
END_OF_TEXT = "<|endoftext|>"

# Approximate input text size per shard. With thousands of segments per shard, padding stays well under 1%.
SHARD_TEXT_BYTES = 16 * 2**20

_POSITION_TYPE = "<u2"
_TOKENS_PER_BATCH = 2**19
_SEGMENT_SCHEMA = "doc_id long, doc_offset long, repeat long, ids binary"
_SEQUENCE_SCHEMA = """shard long, sequence int, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    end_token: str = END_OF_TEXT,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence, keyed by `shard` and `sequence`.

    input_ids: `length` little-endian token ids, padded with `end_token` after the first `n_tokens`.
    position_ids: `length` 16-bit positions, which restart at 0 for each segment and are 0 in the padding.
    cu_seqlens: the cumulative segment lengths, from 0 to `n_tokens`.
    doc_ids, doc_offsets: each segment's document id and its starting token offset in that document.

    `end_token` is appended to every document, so null or empty text yields just that token. Duplicate rows are each
    packed, and null ids are preserved. Segments of equal length are placed in document id order.
    Other columns are ignored. Empty input returns no sequences.
    """
    if not 1 <= length <= 2**16:
        raise ConfigError("a sequence holds 1 to 65,536 tokens")
    if end_token not in vocabulary.special:
        raise ConfigError(f"the vocabulary has no special token {end_token}")
    end_id = vocabulary.special[end_token]
    id_type = vocabulary.id_type
    create_encoder = vocabulary.share(docs.sparkSession)

    def tokenize_and_split(batches: Batches) -> Batches:
        # Salt duplicate rows to spread them across shards. A retried task assigns the same salts in any row order.
        counters = defaultdict(count)
        for batch, encoding in create_encoder().encode_batches(batches):
            ids, offsets = encoding.token_ids()
            salts = np.array(
                [
                    next(counters[row_hash])
                    for row_hash in batch["row_hash"].to_numpy().tolist()
                ]
            )
            yield _split_into_segments(
                batch["doc_id"],
                salts,
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                length,
            )

    def pack(batches: Batches) -> Batches:
        yield from _pack_shard(pa.Table.from_batches(batches), length, end_id, id_type)

    # Even empty text produces a segment, which uses about as much memory as 32 bytes of text.
    text_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 32)
        ).first()[0]
        or 0
    )
    shard = F.pmod(
        F.xxhash64("doc_id", "doc_offset", "repeat", "ids"),
        F.lit(text_bytes // shard_text_bytes + 1),
    )
    segments = map_texts(
        docs,
        tokenize_and_split,
        _SEGMENT_SCHEMA,
        doc_id(),
        F.xxhash64("doc_id", "text").alias("row_hash"),
    )
    return (
        segments.withColumn("shard", shard)
        .drop("repeat")
        .groupBy("shard")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def write_sequences(sequences: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory of Parquet files, each of which can be loaded with `as_matrices`."""
    sequences.write.option("compression", "zstd").option(
        "parquet.enable.dictionary", "false"
    ).parquet(output_dir)


def as_matrices(
    sequences: pa.Table, vocabulary: Vocabulary, length: int = SEQUENCE_LENGTH
) -> dict[str, np.ndarray]:
    """Decode `input_ids` and `position_ids` into matrices with one row per sequence, for use in a data loader."""
    dtypes = {"input_ids": vocabulary.id_type, "position_ids": _POSITION_TYPE}
    return {
        name: from_binary(sequences[name], dtype)[0].reshape(-1, length)
        for name, dtype in dtypes.items()
    }


class BinCapacityIndex:
    """Index of bins by free space, backed by a segment tree that stores the maximum free space in each subtree."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its id and free space, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        value = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the bin where it leaves the least free space, and return the bin ids."""
    bins = BinCapacityIndex(capacity)
    n_bins = 0
    assignments = []
    for size in sizes:
        bin_id, free_space = bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        if free_space > size:
            bins.put(bin_id, free_space - size)
        assignments.append(bin_id)
    return assignments


def _split_into_segments(
    doc_ids: pa.Array,
    salts: np.ndarray,
    ids: np.ndarray,
    token_counts: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Split each document into segments of at most `length` tokens."""
    segment_counts = -(-token_counts // length)
    doc_indices = parent_indices(segment_counts)
    doc_offsets = concat_ranges(0, segment_counts) * length
    sizes = np.minimum(token_counts[doc_indices] - doc_offsets, length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "doc_offset": doc_offsets,
            "repeat": salts[doc_indices],
            "ids": to_binary(ids, lengths_to_offsets(sizes)),
        }
    )


def _pack_shard(segments: pa.Table, length: int, pad_id: int, id_type: str) -> Batches:
    sizes = pc.binary_length(segments["ids"]).to_numpy() // np.dtype(id_type).itemsize
    segments = segments.append_column("size", pa.array(sizes)).combine_chunks()
    tiebreakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    longest_first = pc.sort_indices(
        segments, [("size", "descending"), *tiebreakers]
    ).to_numpy()
    bin_ids = np.array(best_fit(sizes[longest_first].tolist(), length))
    packed_order = longest_first[np.argsort(bin_ids, kind="stable")]
    segments_per_bin = np.bincount(bin_ids)
    bin_offsets = lengths_to_offsets(segments_per_bin)
    bins_per_batch = max(_TOKENS_PER_BATCH // length, 1)
    for start in range(0, len(segments_per_bin), bins_per_batch):
        counts = segments_per_bin[start : start + bins_per_batch]
        batch_segments = segments.take(
            packed_order[bin_offsets[start] : bin_offsets[start + len(counts)]]
        )
        yield _build_sequences(
            batch_segments.to_batches()[0], start, counts, length, pad_id, id_type
        )


def _build_sequences(
    segments: pa.RecordBatch,
    start: int,
    counts: np.ndarray,
    length: int,
    pad_id: int,
    id_type: str,
) -> pa.RecordBatch:
    """Build padded sequences numbered from `start`, where `counts` gives the number of segments in each."""
    ids, token_offsets = from_binary(segments["ids"], id_type)
    segment_offsets = lengths_to_offsets(counts)
    sequence_offsets = token_offsets[segment_offsets]
    token_mask = np.arange(length) < np.diff(sequence_offsets)[:, None]
    input_ids = np.full(token_mask.shape, pad_id, id_type)
    positions = np.zeros(token_mask.shape, _POSITION_TYPE)
    input_ids[token_mask], positions[token_mask] = ids, concat_ranges(
        0, np.diff(token_offsets)
    )
    cu_seqlens = token_offsets[
        concat_ranges(segment_offsets[:-1], counts + 1)
    ] - np.repeat(sequence_offsets[:-1], counts + 1)
    row_offsets = np.arange(len(counts) + 1) * length
    return pa.record_batch(
        {
            "shard": segments["shard"][: len(counts)],
            "sequence": np.arange(start, start + len(counts), dtype=np.int32),
            "n_tokens": np.diff(sequence_offsets).astype(np.int32),
            "input_ids": to_binary(input_ids, row_offsets),
            "position_ids": to_binary(positions, row_offsets),
            "cu_seqlens": pa.ListArray.from_arrays(
                lengths_to_offsets(counts + 1), cu_seqlens.astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(segment_offsets, segments["doc_id"]),
            "doc_offsets": pa.ListArray.from_arrays(
                segment_offsets, segments["doc_offset"]
            ),
        }
    )
