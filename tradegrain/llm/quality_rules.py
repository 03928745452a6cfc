"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lose too much text.

This preserves good prose on pages with menus and cookie notices, which document-level rules would either drop
entirely or keep with the boilerplate. The job runs in a single pass without a shuffle.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.llm.arrays import (
    count_per_row,
    to_byte_buffer,
    lengths_to_offsets,
    parent_indices,
)
from tradegrain.llm.text import (
    Words,
    doc_id,
    extend,
    apply_text_udf,
    hash_ngrams,
    find_ngram_starts,
)

# Symbols that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

# Link labels that appear on their own line, and notices that sites put on every page.
NAVIGATION_PHRASES = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]|[:;]\s*$"""
_REPEATED_PUNCTUATION = r"[!?]{2,}"
_MENU_SEPARATOR = r"\s[|>›·•]\s"
_REPEAT_WINDOW = 8
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))

_QUALITY_RESULT_SCHEMA = """struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_lines long, n_punctuation_lines long, n_navigation_lines long,
    n_boilerplate_lines long, removed_share double, clean_text string>"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for removing lines and rejecting documents.

    punctuation: the line has no sentence terminator, or exceeds `max_marks_per_word` symbols and runs such as "!!".
    navigation: the line is one of `navigation_phrases`, or a menu averaging at most `max_menu_item_words` per item.
    boilerplate: the line duplicates an earlier one, or has at most `max_notice_words` words and contains one of
    `boilerplate_phrases`.

    A document fails the base checks if it has fewer than `min_words` words, or more than `max_repeat_percent` of
    them are in repeated 8-grams. It is also rejected if cleaning removes more than `max_removed_share` of its word
    characters, or leaves fewer than `min_words` words.
    """

    max_marks_per_word: float = 0.5
    max_menu_item_words: int = 4
    max_notice_words: int = 30
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_share: float = 0.4


def evaluate_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return each row's `doc_id`, text statistics, violating line counts per rule, `clean_text` and `kept` flag.

    word_chars: number of characters in words. n_dup_lines: number of non-blank lines that duplicate an earlier line.
    n_repeat_words: number of words in repeated 8-grams. base_failed: whether the document fails the base checks.

    Null or empty text has zero counts and is rejected. Long texts are not truncated, lines without words are kept,
    and duplicate rows get the same result. Other columns are ignored. Empty input returns no rows.
    """
    return docs.select(doc_id(), _quality_result_column(rules)).select(
        "doc_id", "verdict.*"
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with cleaned text and all other columns unchanged."""
    accepted = docs.select(
        F.struct("*").alias("row"), _quality_result_column(rules)
    ).where("verdict.kept")
    return accepted.select(
        F.col("row").withField("text", F.col("verdict.clean_text")).alias("row")
    ).select("row.*")


def _quality_result_column(rules: LineRules) -> Column:
    return apply_text_udf(
        lambda texts: _evaluate_texts(texts, rules), _QUALITY_RESULT_SCHEMA
    ).alias("verdict")


def _evaluate_texts(texts: pa.Array, rules: LineRules) -> pa.StructArray:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    line_counts = pc.list_value_length(doc_lines).to_numpy()
    line_offsets = lengths_to_offsets(line_counts)

    def sum_by_doc(line_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(line_values)[line_offsets])

    words = Words.of(lines)
    data, byte_offsets = to_byte_buffer(lines)
    continuation_bytes = count_per_row((data & 0xC0) == 0x80, byte_offsets)
    n_chars = (
        np.diff(lengths_to_offsets(words.lengths)[words.offsets]) - continuation_bytes
    )
    n_symbols = count_per_row(
        np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool), byte_offsets
    )
    has_words = words.counts > 0
    doc_line_keys = (
        parent_indices(line_counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_words & pd.Index(doc_line_keys).duplicated()

    has_bad_punctuation = has_words & _has_bad_punctuation(
        lines, words.counts, n_symbols, rules
    )
    is_navigation = has_words & _is_navigation(lines, words.counts, rules)
    is_boilerplate = is_duplicate | has_words & _is_boilerplate(
        lines, words.counts, rules
    )
    keep_mask = ~(has_bad_punctuation | is_navigation | is_boilerplate)

    n_words = sum_by_doc(words.counts)
    word_chars = sum_by_doc(n_chars)
    n_repeat_words = _count_repeated_words(words.hashes(), words.offsets[line_offsets])
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    removed_share = sum_by_doc(n_chars * ~keep_mask) / np.maximum(word_chars, 1)
    has_enough_text = (removed_share <= rules.max_removed_share) & (
        sum_by_doc(words.counts * keep_mask) >= rules.min_words
    )
    clean_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(sum_by_doc(keep_mask)), lines.filter(keep_mask)
    )
    result = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_by_doc(n_symbols),
        "n_dup_lines": sum_by_doc(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & has_enough_text,
        "n_lines": sum_by_doc(has_words),
        "n_punctuation_lines": sum_by_doc(has_bad_punctuation),
        "n_navigation_lines": sum_by_doc(is_navigation),
        "n_boilerplate_lines": sum_by_doc(is_boilerplate),
        "removed_share": removed_share,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", texts.type)),
    }
    return pa.record_batch(result).to_struct_array()


def _has_bad_punctuation(
    lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: LineRules
) -> np.ndarray:
    n_marks = (
        n_symbols + pc.count_substring_regex(lines, _REPEATED_PUNCTUATION).to_numpy()
    )
    return ~_matches(lines, _SENTENCE_END) | (
        n_marks > rules.max_marks_per_word * n_words
    )


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: LineRules
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_item_words * (n_separators + 1)
    )
    return is_menu | _contains_phrase(
        lines, r"^\PL*(?:{})\PL*$", rules.navigation_phrases
    )


def _is_boilerplate(
    lines: pa.Array, n_words: np.ndarray, rules: LineRules
) -> np.ndarray:
    is_notice = n_words <= rules.max_notice_words
    is_notice[is_notice] = _contains_phrase(
        lines.filter(is_notice), r"\b(?:{})\b", rules.boilerplate_phrases
    )
    return is_notice


def _contains_phrase(
    lines: pa.Array, pattern_template: str, phrases: tuple[str, ...]
) -> np.ndarray:
    return _matches(
        lines, "(?i)" + pattern_template.format("|".join(map(re.escape, phrases)))
    ) & bool(phrases)


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_repeated_words(hashes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, counts = find_ngram_starts(word_offsets, _REPEAT_WINDOW)
    ngram_keys = extend(
        hash_ngrams(hashes, _REPEAT_WINDOW)[starts],
        parent_indices(counts).view(np.uint64),
    )
    repeated_starts = starts[pd.Index(ngram_keys).duplicated(keep=False)]
    covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return count_per_row(covered, word_offsets)
