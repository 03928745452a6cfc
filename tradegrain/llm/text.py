"""Text processing within Spark tasks: size-bounded slicing, word splitting, and 64-bit word and n-gram hashes."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrain.llm.arrays import slice_by_size, to_byte_buffer, concat_ranges

Batches = Iterator[pa.RecordBatch]
TextFunction = Callable[[pa.Array], pa.Array]

# Process texts in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**20

# A task holds several off-heap copies of each batch it passes to Python. Spark's default is 64 MB.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# Translation tables that define word boundaries: any byte mapped to a space is a separator.
_CONTROL_WHITESPACE = b"\t\n\v\f\r"
_SEPARATOR_BYTES = _CONTROL_WHITESPACE + string.punctuation.encode()
PRESERVE_CASE_TABLE = bytes.maketrans(
    _CONTROL_WHITESPACE, b" " * len(_CONTROL_WHITESPACE)
)
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes.maketrans(
    _SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def sanitized_text_column() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group rows into slices of about `slice_bytes`. Texts are never split, so an oversized one gets its own slice."""
    return slice_by_size(np.diff(to_byte_buffer(texts)[1]), slice_bytes)


def map_texts(
    docs: DataFrame, func: Callable[[Batches], Batches], schema: str, *columns: Column
) -> DataFrame:
    """Apply `func` to Arrow batches containing `columns` and the sanitized `text` column."""
    _set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(*columns, sanitized_text_column()).mapInArrow(func, schema)


def apply_text_udf(func: TextFunction, result_type: str) -> Column:
    """Return a column computed by applying `func` to slices of `text`, producing one value per row."""
    return apply_text_udf_with_setup(lambda: func, result_type)


def apply_text_udf_with_setup(
    setup: Callable[[], TextFunction], result_type: str
) -> Column:
    """Like `apply_text_udf`, but each task first calls `setup` to build the function."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = setup()
        for texts in batches:
            for rows in slice_by_bytes(texts):
                yield func(texts[rows])

    _set_default_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitized_text_column()
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. It is not restored, as DataFrames are evaluated lazily."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche mixer, in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word. The empty sequence has hash 0."""
    return mix64(prefix_hashes * _HASH_MULTIPLIER + word_hashes)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words, including those that cross text boundaries."""
    count = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + count]
    return mix64(ngram_hashes)


def find_ngram_starts(
    word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and per-text counts of the `width`-word n-grams that lie within a single text."""
    counts = np.maximum(np.diff(word_offsets) - width + 1, 0)
    return concat_ranges(word_offsets[:-1], counts), counts


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as spans of `data`. Text i contains words `offsets[i]` to `offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = PRESERVE_CASE_TABLE) -> "Words":
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        space_prefixed, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(empty, texts, space)
        )
        data = space_prefixed.tobytes().translate(translation) + b" " * 8
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[0::2],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, vectorised across words in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")

        hashes = mix64(
            read_chunks(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = extend(
                hashes[pending],
                read_chunks(self.starts[pending] + offset, remaining_bytes),
            )
            pending = pending[remaining_bytes > 8]
        for word, start, length in zip(
            pending.tolist(),
            self.starts[pending].tolist(),
            self.lengths[pending].tolist(),
        ):
            hashes[word] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes
