"""Compute exact corpus-wide n-gram counts and join them back to the documents that contain the n-grams.

The full n-gram table does not fit on one machine, and one Spark row per occurrence is many times larger than the
text. The corpus is therefore materialized once as blocks of word IDs. In a `tally`, each block sends its distinct
keys and local counts to the shards that own them and receives the global totals (see `totals`).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.llm.arrays import slice_by_size, lengths_to_offsets
from tradegrain.llm.text import (
    LOWERCASE_TABLE,
    Batches,
    Words,
    doc_id,
    map_texts,
    slice_by_bytes,
)
from tradegrain.llm.totals import REQUEST_SCHEMA, Route, resolve_requests, unpack_totals
from tradegrain.sources.scratch import materialize

# Target number of words per block and keys per shard. Processing either takes about 200 MB of memory.
BLOCK_WORDS = 1_000_000

# A block sends at most one message per this many words, to keep row overhead small relative to the keys.
_WORDS_PER_MESSAGE = 128

_BLOCKS_SCHEMA = "size long, doc_ids array<long>, tags array<long>, lengths binary, vocabulary binary, words binary"


@dataclass(frozen=True)
class Block:
    """An in-memory batch of whole documents. Document i has the word hashes `words[offsets[i] : offsets[i + 1]]`."""

    doc_ids: pa.Array
    tags: np.ndarray
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.RecordBatch | pa.Table, row: int) -> "Block":
        offsets = lengths_to_offsets(
            np.frombuffer(batch["lengths"][row].as_buffer(), np.int64)
        )
        byte_planes = pa.decompress(
            batch["words"][row].as_buffer(), 4 * offsets[-1], "zstd"
        )
        word_ids = (
            np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
            .view("<u4")
            .ravel()
        )
        words = np.frombuffer(batch["vocabulary"][row].as_buffer(), np.uint64)[word_ids]
        return cls(
            batch["doc_ids"][row].values,
            batch["tags"][row].values.to_numpy(),
            offsets,
            words,
        )

    def parts(self, max_words: int) -> Iterator["Block"]:
        """Split this block into smaller blocks. A document longer than `max_words` gets its own block."""
        for rows in slice_by_size(np.diff(self.offsets) + 1, max_words):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield Block(
                self.doc_ids[rows],
                self.tags[rows],
                offsets - offsets[0],
                self.words[offsets[0] : offsets[-1]],
            )


@dataclass(frozen=True)
class ShardTotals:
    """The materialized shard responses to every block's count requests."""

    answers: DataFrame

    def summary(self) -> tuple[int, int]:
        """Return the number of keys with a positive total and the sum of all totals."""
        distinct_keys, occurrences = self.answers.agg(
            F.sum("distinct_keys"), F.sum("occurrences")
        ).first()
        return distinct_keys or 0, occurrences or 0


class BlockedCorpus:
    """A corpus materialized as blocks of ASCII-lowercased words. `tag` is an integer stored with each document."""

    def __init__(
        self, docs: DataFrame, tag: Column, block_words: int = BLOCK_WORDS
    ) -> None:
        pack_fn = partial(_pack_blocks, block_words=block_words)
        blocks = map_texts(
            docs, pack_fn, _BLOCKS_SCHEMA, doc_id(), tag.cast("long").alias("tag")
        )
        self._blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        num_shards = (
            self._blocks.agg(F.sum("size")).first()[0] or 0
        ) // block_words + 1
        self._route = Route.shortest(num_shards, block_words // _WORDS_PER_MESSAGE)

    def tally(
        self, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> ShardTotals:
        """Aggregate per-block counts into corpus-wide totals.

        `count_fn` must return a block's distinct 64-bit hashes in ascending order and a count for each.
        """
        route = self._route

        def build_requests(batches: Batches) -> Batches:
            for batch in batches:
                for row, block_id in enumerate(batch["block"].to_pylist()):
                    yield route.questions(
                        block_id, *count_fn(Block.from_row(batch, row))
                    )

        return ShardTotals(
            resolve_requests(
                self._blocks.mapInArrow(build_requests, REQUEST_SCHEMA), route
            )
        )

    def map_with_totals(
        self,
        shard_totals: Sequence[ShardTotals],
        map_fn: Callable[[Block, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `map_fn` to each block and the corpus-wide totals of its keys, one array per `shard_totals` entry."""
        indices = range(len(shard_totals))
        response_dfs = [
            result.answers.withColumn("tally", F.lit(index))
            for index, result in enumerate(shard_totals)
        ]
        responses = reduce(DataFrame.union, response_dfs).select(
            "sender", "tally", "receiver", "small", "large"
        )

        def process_block(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
            totals = [
                unpack_totals(
                    block_responses.filter(pc.equal(block_responses["tally"], i))
                )
                for i in indices
            ]
            return map_fn(Block.from_row(block_table, 0), totals)

        return (
            self._blocks.groupBy("block")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def _pack_blocks(batches: Batches, block_words: int) -> Batches:
    buffer, size = [], 0
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], block_words // 2):
            words = Words.of(batch["text"][rows], LOWERCASE_TABLE)
            # Use `take` to copy the IDs; a slice would keep the batch and all its text in memory.
            metadata = batch.select(["doc_id", "tag"]).take(
                np.arange(rows.start, rows.stop)
            )
            buffer.append((metadata, words.counts, words.hashes()))
            size += len(words.starts) + metadata.num_rows
            if size >= block_words:
                yield _encode_block(*zip(*buffer))
                buffer, size = [], 0
    if buffer:
        yield _encode_block(*zip(*buffer))


def _encode_block(
    metadata: Sequence[pa.RecordBatch],
    lengths: Sequence[np.ndarray],
    hashes: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Dictionary-encode a block's words and split the word IDs into byte planes for better compression."""
    docs = pa.Table.from_batches(metadata)
    word_ids, vocabulary = pd.factorize(np.concatenate(hashes))
    byte_planes = word_ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "size": [len(word_ids) + docs.num_rows],
            "doc_ids": pa.ListArray.from_arrays(
                [0, docs.num_rows], docs["doc_id"].combine_chunks()
            ),
            "tags": pa.ListArray.from_arrays(
                [0, docs.num_rows], docs["tag"].combine_chunks()
            ),
            "lengths": [np.concatenate(lengths).tobytes()],
            "vocabulary": [vocabulary.tobytes()],
            "words": [
                pa.compress(
                    np.ascontiguousarray(byte_planes).tobytes(), "zstd", asbytes=True
                )
            ],
        }
    )
