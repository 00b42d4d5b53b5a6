"""Tests that packed sequences have power-of-two lengths and reproduce the tokenizer's output."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopfloor.llm.packing import decompose_lengths, pack_documents
from shopfloor.llm.tokens import DEFAULT_TOKENIZER, TOKENIZER_DIR_ENV_VAR, Encoder
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *"aZ7é商🙂'.,_ \n\t\r\x0b\x00\x1c\x7f\x85   　́²",
    *["  ", "'s", "'ll", "the", " of", "<|endoftext|>"],
]


def read_tokenizer_file(filename):
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_distinct_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    [(_, token_ids, token_counts)] = encoder.encode(pa.array(texts).cast(pa.binary()))
    actual = [
        chunk.tolist() for chunk in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_lengths_decompose_into_max_length_chunks_then_powers_of_two():
    lengths, doc_indices = decompose_lengths(np.array([1, 8, 21, 7]), max_length=8)
    assert lengths.tolist() == [1, 8, 8, 8, 4, 1, 4, 2, 1]
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 3, 3, 3]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, tmp_path):
    documents_df = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    sequences = pack_documents(documents_df, str(tmp_path / "packed")).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    partitions = {path.name for path in tmp_path.glob("packed/length=*")}
    assert (
        {"length=1", "length=1024"}
        < partitions
        <= {f"length={2**bit}" for bit in range(11)}
    )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in sequences:
        assert len(row.ids) == 4 * row.length
        actual[row.doc_id, row.doc_tokens] += enumerate(
            np.frombuffer(row.ids, "<u4").tolist(), row.start
        )
    tokenizer = Tokenizer.from_str(read_tokenizer_file(DEFAULT_TOKENIZER))
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id, len(token_ids)] += enumerate(token_ids)
    assert actual.keys() == expected.keys()
    assert all(
        sorted(actual[doc_key]) == sorted(token_ids)
        for doc_key, token_ids in expected.items()
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_corpus(spark, []), max_length=1000)
