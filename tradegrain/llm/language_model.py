"""Document scoring with an unpruned n-gram language model built from corpus-wide counts.

The full model is never loaded on a single machine. Each block of documents receives the global counts of its own
n-grams, builds the reachable subset of the backoff automaton from them, and traverses it once.

Unigrams use add-one (Laplace) smoothing, with one extra count shared by all out-of-vocabulary words. A context seen
c times interpolates its relative frequencies, weighted by sqrt(c) / (sqrt(c) + smoothing), with the probabilities
of the next shorter context.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.errors import ConfigError
from tradegrain.llm.arrays import lengths_to_offsets, concat_ranges
from tradegrain.llm.automaton import ROOT, BackoffAutomaton
from tradegrain.llm.blocks import BLOCK_WORDS, Block, BlockedCorpus
from tradegrain.llm.text import extend

ORDER = 3
SMOOTHING = 30.0

# An automaton uses about 180 bytes per input word, so blocks are scored in parts of this many words.
_AUTOMATON_WORDS = 2**18

# End-of-document token, which also serves as the context for the next document's first word.
_BOUNDARY = np.uint64(1)

_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    smoothing: float = SMOOTHING,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Train on the rows where `training` is true, and score every row.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-document token. Returns each
    row's `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus-wide total),
    log10 probability under the unigram model (`base_score`) and the full model (`score`), and `perplexity`.

    A null or empty text consists of just the end-of-document token, and long texts are not truncated. Duplicate rows
    are each counted and scored. Rows where `training` is null are held out; without training rows, every score is 0.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if order < 1 or not smoothing > 0:
        raise ConfigError(
            "a language model needs an order of 1 or more and positive smoothing"
        )
    corpus = BlockedCorpus(docs, F.coalesce(training, F.lit(False)), block_words)
    ngram_counts = [
        corpus.tally(partial(_training_counts, width=width))
        for width in range(1, order + 1)
    ]
    distinct_tokens, train_tokens = ngram_counts[0].summary()
    score_fn = partial(
        _score_block,
        train_tokens=train_tokens,
        distinct_tokens=distinct_tokens,
        smoothing=smoothing,
    )
    scores = corpus.map_with_totals(ngram_counts, score_fn, _SCORES_SCHEMA)
    return scores.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def _token_stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's concatenated tokens, preceded by a boundary token, and the token count per document."""
    return np.insert(block.words, block.offsets, _BOUNDARY), np.diff(block.offsets) + 1


def _ngrams(
    stream: np.ndarray, sizes: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram end positions and keys for each width from 1 to `order`. N-grams never cross document boundaries."""
    context_lengths = concat_ranges(1, sizes)
    keys = np.zeros(len(stream), np.uint64)
    for width in range(1, order + 1):
        keys = extend(np.roll(keys, 1), stream)
        ends = np.flatnonzero(context_lengths >= width - 1) + 1
        yield ends, keys[ends]


def _training_counts(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct n-grams and their training counts.

    N-grams that occur only in held-out documents are kept with count 0 so that their global totals are also fetched.
    """
    stream, sizes = _token_stream(block)
    ends, keys = next(islice(_ngrams(stream, sizes, width), width - 1, None))
    distinct_keys, counts = np.unique(keys, return_counts=True)
    held_out_keys, held_out_counts = np.unique(
        keys[np.repeat(block.tags == 0, sizes)[ends - 1]], return_counts=True
    )
    counts[np.searchsorted(distinct_keys, held_out_keys)] -= held_out_counts
    return distinct_keys, counts


def _distinct_ngrams(block: Block, order: int) -> Iterator[np.ndarray]:
    """Yield the block's distinct n-gram keys for each width, sorted ascending to align with their totals."""
    for _, keys in _ngrams(*_token_stream(block), order):
        keys.sort()
        yield np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))


def _score_block(
    block: Block,
    totals: list[np.ndarray],
    train_tokens: int,
    distinct_tokens: int,
    smoothing: float,
) -> pa.Table:
    block_keys = list(_distinct_ngrams(block, len(totals)))
    scores = []
    for part in block.parts(_AUTOMATON_WORDS):
        indices = map(np.searchsorted, block_keys, _distinct_ngrams(part, len(totals)))
        scores.append(
            _score_part(
                part,
                list(map(np.take, totals, indices)),
                train_tokens,
                distinct_tokens,
                smoothing,
            )
        )
    return pa.concat_tables(scores)


def _score_part(
    block: Block,
    totals: list[np.ndarray],
    train_tokens: int,
    distinct_tokens: int,
    smoothing: float,
) -> pa.Table:
    stream, sizes = _token_stream(block)
    oov_prob = 1 / (train_tokens + distinct_tokens + 1)
    automaton, token_counts = _build_reachable_automaton(
        stream, sizes, totals, oov_prob, smoothing
    )
    sum_by_document = partial(np.add.reduceat, indices=lengths_to_offsets(sizes)[:-1])
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.tags == 0,
            "n_tokens": sizes,
            "n_known": sum_by_document(np.sign(token_counts)),
            "train_tokens": np.full(len(sizes), train_tokens),
            "base_score": sum_by_document(np.log10((token_counts + 1) * oov_prob)),
            "score": sum_by_document(automaton.traverse(stream)[1:]),
        }
    )


def _build_reachable_automaton(
    stream: np.ndarray,
    sizes: np.ndarray,
    totals: list[np.ndarray],
    oov_prob: float,
    smoothing: float,
) -> tuple[BackoffAutomaton, np.ndarray]:
    """Return the backoff automaton for the stream's n-grams and the training count of each token in the stream.

    N-gram ids start after the root and are assigned by width, then by key. N-grams seen in training become arcs,
    and all but the highest-order n-grams are also states.
    """
    width_offsets = lengths_to_offsets([1, *map(len, totals)])[1:]
    counts = np.concatenate([[0], *totals])
    state_count = width_offsets[-2]
    keys = np.zeros(len(counts), np.uint64)
    suffixes = np.full(len(counts), ROOT, np.int32)
    targets = np.arange(len(counts), dtype=np.int32)
    probabilities = (counts + 1) * oov_prob
    backoff_weights = smoothing / (np.sqrt(counts[:state_count]) + smoothing)
    backoff_weights[ROOT] = oov_prob

    ngram_id_at = np.full(len(stream), ROOT, np.int32)
    for width, (ends, ngrams) in enumerate(_ngrams(stream, sizes, len(totals)), 1):
        id_range = slice(width_offsets[width - 1], width_offsets[width])
        keys[id_range], inverse = np.unique(ngrams, return_inverse=True)
        positions = np.empty(id_range.stop - id_range.start, np.int64)
        positions[inverse] = ends
        contexts, suffixes[id_range] = (
            ngram_id_at[positions - 1],
            ngram_id_at[positions],
        )
        ngram_id_at[ends] = id_range.start + inverse
        if width == 1:
            ngram_id_at[0] = ngram_id_at[-1]
            token_counts = counts[ngram_id_at[1:]]
        else:
            frequency = counts[id_range] / np.maximum(counts[contexts], 1)
            probabilities[id_range] = frequency + backoff_weights[contexts] * (
                probabilities[suffixes[id_range]] - frequency
            )
        truncates_context = (width == len(totals)) | (width > 1) & (
            stream[positions] == _BOUNDARY
        )
        targets[id_range] = np.where(
            truncates_context, targets[suffixes[id_range]], targets[id_range]
        )

    is_arc = counts > 0
    automaton = BackoffAutomaton(
        order=len(totals),
        state_keys=keys[:state_count].copy(),
        failure_targets=suffixes[:state_count].copy(),
        failure_weights=np.log10(backoff_weights),
        arc_keys=pd.Index(keys[is_arc]),
        arc_targets=targets[is_arc],
        arc_weights=np.log10(probabilities[is_arc]),
    )
    return automaton, token_counts
