"""Byte-level BPE token counts and token ids, with a fast path for pre-tokens that encode to a single token.

A vocabulary entry does not always encode to one token, because the merge rules may never produce it.
`Vocabulary.from_file` therefore tokenizes every entry once and caches those that encode to themselves. Tasks look up
these pre-tokens directly and apply merges only to the rest, once per distinct pre-token in a slice.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tradegrain.errors import ConfigError
from tradegrain.llm.arrays import (
    count_per_row,
    to_byte_buffer,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from tradegrain.llm.merges import MAX_BYTES, BpeMerges
from tradegrain.llm.pretokens import PreTokenizer
from tradegrain.llm.text import Batches, doc_id, map_texts, slice_by_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-to-Unicode mapping of byte-level BPE: visible bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Larger slices benefit more from pre-token deduplication.
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, the ids of strings verified to encode to one token, and the inputs for `BpeMerges`."""

    definition: str
    whole: dict[bytes, int]
    special: dict[str, int]
    size: int
    byte_ids: np.ndarray
    rules: np.ndarray

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` file, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigError("name a tokenizer file, or its folder in TOKENIZER_DIR")
        tokenizer = Tokenizer.from_file(
            str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        )
        definition = tokenizer.to_str()
        config = json.loads(definition)
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_BYTE_SYMBOLS)}
        single_tokens = {
            bytes(map(symbol_to_byte.get, entry)): token_id
            for entry, token_id in ids.items()
            if symbol_to_byte.keys() >= set(entry)
            and [token.id for token in tokenizer.model.tokenize(entry)] == [token_id]
        }
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_ids = np.array([ids[symbol] for symbol in _BYTE_SYMBOLS], np.int32)
        rules = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in config["model"]["merges"]],
            np.int32,
        )
        return cls(
            definition,
            single_tokens,
            special,
            max((ids | special).values()) + 1,
            byte_ids,
            rules.reshape(-1, 3),
        )

    @property
    def id_type(self) -> str:
        """The narrowest NumPy dtype that holds every token id."""
        return "<u2" if self.size <= 2**16 else "<u4"

    def share(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the vocabulary (about the size of its file) and return an encoder factory for tasks to call."""
        broadcast = spark.sparkContext.broadcast(vars(self))
        return lambda: Encoder(Vocabulary(**broadcast.value))


@dataclass(frozen=True)
class Encoding:
    """Texts as dictionary-encoded pre-tokens. `pieces` indexes `spellings`, the token ids per distinct pre-token."""

    spellings: pa.Array
    pieces: np.ndarray
    offsets: np.ndarray
    id_type: str

    @cached_property
    def _piece_sizes(self) -> np.ndarray:
        return np.diff(from_binary(self.spellings, self.id_type)[1])[self.pieces]

    def token_counts(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self._piece_sizes)[self.offsets])

    def whole_counts(self) -> np.ndarray:
        return count_per_row(self._piece_sizes == 1, self.offsets)

    def token_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids, pre_token_offsets = from_binary(
            self.spellings.take(self.pieces), self.id_type
        )
        return ids, pre_token_offsets[self.offsets]


class Encoder:
    """Encodes slices of texts within a task. Special token strings in a text are encoded as those tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._definition = vocabulary.definition
        self._special = vocabulary.special
        self._id_type = vocabulary.id_type
        self._whole = pa.array(list(vocabulary.whole))
        self._whole_ids = np.array(list(vocabulary.whole.values()))
        self._any_special = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._pre_tokenizer = PreTokenizer()
        self._merges = BpeMerges(vocabulary.byte_ids, vocabulary.rules)

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, Encoding]]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield batch[rows], self.encode(batch["text"][rows])

    def encode(self, texts: pa.Array) -> Encoding:
        if (
            not self._special
            or not pc.any(pc.match_substring_regex(texts, self._any_special)).as_py()
        ):
            return self._encode_plain(texts)
        split_texts = [
            re.split(f"({self._any_special})", text) for text in texts.to_pylist()
        ]
        plain = self._encode_plain(
            pa.array(
                [segment for parts in split_texts for segment in parts[0::2]],
                pa.string(),
            )
        )
        names = list(self._special)
        special_indices = [
            len(plain.spellings) + names.index(name)
            for parts in split_texts
            for name in parts[1::2]
        ]
        special_offsets = lengths_to_offsets([len(parts) // 2 for parts in split_texts])
        segment_offsets = special_offsets + np.arange(len(split_texts) + 1)
        special_ids = pa.array(
            [np.array(self._special[name], self._id_type).tobytes() for name in names]
        )
        return Encoding(
            pa.concat_arrays([plain.spellings, special_ids]),
            np.insert(
                plain.pieces, np.delete(plain.offsets, segment_offsets), special_indices
            ),
            plain.offsets[segment_offsets] + special_offsets,
            self._id_type,
        )

    def _encode_plain(self, texts: pa.Array) -> Encoding:
        pre_tokens, offsets = self._pre_tokenizer.split(texts)
        encoded = pre_tokens.dictionary_encode()
        return Encoding(
            self._spell(encoded.dictionary),
            encoded.indices.to_numpy(),
            offsets,
            self._id_type,
        )

    def _spell(self, pre_tokens: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(pre_tokens)
        lengths = np.diff(offsets)
        cache_pos = pc.index_in(pre_tokens, self._whole).fill_null(-1).to_numpy()
        cached = np.flatnonzero(cache_pos >= 0)
        short = np.flatnonzero((cache_pos < 0) & (lengths <= MAX_BYTES))
        encoded = [(cached, self._whole_ids[None, cache_pos[cached]])]
        encoded += [
            (short[indices], ids)
            for indices, ids in self._merges.apply(data, offsets[short], lengths[short])
        ]
        for index in np.flatnonzero((cache_pos < 0) & (lengths > MAX_BYTES)):
            tokens = self._library.model.tokenize(
                pre_tokens[index].as_py().decode("latin-1").translate(_BYTE_SYMBOLS)
            )
            encoded.append(([index], np.array([[token.id] for token in tokens])))

        sizes = np.zeros(len(pre_tokens), np.int64)
        for indices, ids in encoded:
            sizes[indices] = len(ids)
        starts = lengths_to_offsets(sizes)
        all_ids = np.empty(sizes.sum(), self._id_type)
        for indices, ids in encoded:
            all_ids[starts[indices] + np.arange(len(ids))[:, None]] = ids
        return to_binary(all_ids, starts)

    @cached_property
    def _library(self) -> Tokenizer:
        """The lazily loaded fallback tokenizer, which merges the rare long pre-tokens using a heap."""
        return Tokenizer.from_str(self._definition)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole` (tokens that needed no merge) per row, without a shuffle.

    Counts match the `tokenizers` library without added tokens. Null or empty texts have zero tokens, long texts are
    not truncated, and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty result.
    """
    create_encoder = vocabulary.share(docs.sparkSession)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch, encoding in create_encoder().encode_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(to_byte_buffer(batch["text"])[1]),
                    "n_tokens": encoding.token_counts(),
                    "n_whole": encoding.whole_counts(),
                }
            )

    return map_texts(
        docs,
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_whole long",
        doc_id(),
    )


def _require_plain_byte_level(config: dict) -> None:
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    has_token_flags = any(
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    )
    has_extra_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not has_extra_options
        and model["vocab"].keys() >= set(_BYTE_SYMBOLS)
    )
    if config["normalizer"] or has_token_flags or not (is_byte_level and is_plain_bpe):
        raise ConfigError(
            "only byte-level BPE without normaliser, prefix space or stripping tokens is supported"
        )
