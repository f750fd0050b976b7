"""Tests for byte-level and word-level BPE against the tiktoken and tokenizers libraries."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowage.llm import tokens
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *"aeSt.,'1 \n\t\r\x1c\x85\xa0\u2003\u3000éßµÿJ\u030c\u0301Σ日😀",
    "'re",
    "the",
    "  ",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library(ranks_path) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def word_definition(tokenizer_dir) -> str:
    return (tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def word_tokenizer(word_definition) -> Tokenizer:
    return Tokenizer.from_str(word_definition)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_ids_by_text(ids: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    return [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(edge_case_texts)
def test_cached_word_encoding_matches_full_text_encoding(
    ranks_path, library, word_definition, word_tokenizer, texts
):
    batch = pa.array(texts, pa.string())
    full_texts = [text or "" for text in texts]
    assert split_ids_by_text(
        *tokens.load_codec(ranks_path.read_bytes()).encode(batch)
    ) == [*map(library.encode_ordinary, full_texts)]
    expected = [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in full_texts
    ]
    assert (
        split_ids_by_text(*tokens.load_word_encoder(word_definition).encode(batch))
        == expected
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
    st.integers(0, 60),
)
def test_joined_encodings_match_reference_bpe_for_arbitrary_ranks(
    merges, text, split_index
):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    codec = tokens.BytePairCodec(ranks)
    data = text.encode()
    assert codec.join(
        codec.reduce(data[:split_index]), codec.reduce(data[split_index:])
    ) == tuple(ranks[part] for part in parts)


def test_edge_case_rows_match_tiktoken_and_round_trip(
    unruly_documents, ranks_path, library
):
    documents = unruly_documents.selectExpr("*", "1 AS decoded")
    result = tokens.decode_documents(
        tokens.encode_documents(documents, ranks_path), ranks_path
    ).collect()
    assert len(result) == unruly_documents.count()
    for row in result:
        assert (
            row.ids == pack_token_ids(library.encode_ordinary(row.text or ""))
            and row.decoded == (row.text or "").encode()
        )


def test_token_round_trip_hashes_ids_and_bytes_without_shuffle(
    spark, sample_dir, sample_texts, library
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result = tokens.token_round_trip(spark, sample_dir)
    assert collect_sorted_rows(
        result
    ) == expected and "Exchange" not in get_physical_plan(result)


def test_load_word_encoder_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        tokens.load_word_encoder(
            (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert tokens.token_round_trip(spark, empty_corpus_dir).collect() == []
