import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm import corpus
from tradegrain.errors import ConfigError
from tradegrain.llm.tokens import Vocabulary, count_tokens

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"' \n\t\r\x1c\x85  　sStmdlrve1٣½!.é漢🙂́\x00",
        "'ll",
        "'re",
        " the",
        "<|endoftext|>",
        "<|",
    ]
)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def encoder(spark, vocabulary):
    return vocabulary.share(spark)()


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=14).map("".join) | st.text(max_size=20),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    encoding = encoder.encode(pa.array(["sliced off", *texts])[1:])
    ids, offsets = encoding.token_ids()
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert encoding.token_counts().tolist() == list(map(len, expected))


def test_token_ids_match_reference_for_sample_texts_and_repeated_patterns(
    encoder, library, sample_dir
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].drop_null().to_pylist()
    )
    texts += [
        (pattern * length)[:length]
        for pattern in ("a", "=", " ", "the", "漢字")
        for length in range(300)
    ]
    expected = [
        token
        for encoding in library.encode_batch(texts, add_special_tokens=False)
        for token in encoding.ids
    ]
    assert encoder.encode(pa.array(texts)).token_ids()[0].tolist() == expected


def test_token_counts_match_reference_for_edge_case_rows(odd_docs, vocabulary, library):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(library.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text, _ in corpus.edge_case_rows()
    ]
    assert corpus.sorted_rows(
        count_tokens(odd_docs, vocabulary).drop("n_whole").collect()
    ) == corpus.sorted_rows(expected)


def test_fast_path_excludes_vocab_entries_unreachable_by_merges(
    spark, vocabulary, tmp_path
):
    definition = json.loads(vocabulary.definition) | {"added_tokens": []}
    definition["model"]["vocab"] = {
        entry: i for i, entry in enumerate([*ByteLevel.alphabet(), "ab", "bc", "abc"])
    }
    definition["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    (tmp_path / "tiny.json").write_text(json.dumps(definition))
    tiny_vocab = Vocabulary.from_file(tmp_path / "tiny.json")
    assert {entry for entry in tiny_vocab.whole if len(entry) > 1} == {b"ab", b"bc"}
    counts = count_tokens(
        corpus.create_docs_df(spark, [(1, "abc"), (2, "bc")]), tiny_vocab
    )
    assert corpus.sorted_rows(counts.collect()) == [(1, 3, 2, 0), (2, 2, 1, 1)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ConfigError):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_empty_input(no_docs, vocabulary):
    assert count_tokens(no_docs, vocabulary).collect() == []
