"""Synthetic test documents and pure-Python reference helpers."""

import random
import re
import string

from tradegrain.sources.tables import create_local_df

SCHEMA = "doc_id long, text string, source string"

# Column names that could collide with the jobs' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "tag",
    "block",
    "shard",
    "slot",
    "verdict",
    "matches",
    "copies",
    "quality",
    "score",
    "a",
    "kept",
    "n_tokens",
    "component_id",
    "text_hash",
    "draw",
    "measure",
    "label",
    "odd.name",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an be ci do er fa gu hi jo ka lé mo nu ör pa".split()


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        for _ in range(count)
    ]


def prose(seed, count):
    """Generate `count` random words as ten-word sentences, three sentences per line."""
    words = random_words(seed, count)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def edge_case_rows():
    """Return rows with nulls in every column; empty, unusual and very long texts; and duplicate texts, rows and ids."""
    texts = [
        None,
        "",
        " \t\n\r\v\f ",
        "\n\n",
        "one",
        "One",
        "two words",
        "a\x00b a\x00 a",
        "no break here\x85 x",
        "ÄÖÜ äöü ẞ 🙂🙂 漢字かな交じり文。",
        "x" * 70_000,
        "y" * 40 + " " + "y" * 40 + " " + "y" * 41,
        "la " * 500,
        "it's <|endoftext|> we'll\r\n\r\n  see",
        prose(1, 200),
        prose(1, 200),
        prose(1, 200).upper(),
        prose(2, 30),
        prose(3, 250_000),
    ]
    rows = [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(texts)]
    return [
        *rows,
        rows[14],
        rows[0],
        (None, prose(4, 60), "source0"),
        (None, None, None),
        (17, prose(5, 40), None),
    ]


def create_docs_df(spark, rows, num_partitions=3):
    """Create a repartitioned DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return create_local_df(spark, records, SCHEMA).repartition(num_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
