"""Tests for BPE merging and decoding against the sentencepiece library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stowage.llm import pieces
from stowage.llm.texts import bounds_from_lengths
from tests.support import create_df, get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *"aeSt.,;=-1 \n\t\r\0\xa0▁éß́Σ日😀�\U0010ffff",
    "the",
    "ing",
    " " * 7,
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return tokenizer_dir / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(model_path), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def codec(model_path) -> pieces.SentencePieceCodec:
    return pieces.SentencePieceCodec(model_path.read_bytes())


def split_ids_by_text(ids: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    return [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece_on_edge_case_texts(codec, library, texts):
    assert split_ids_by_text(
        *codec.encode(pa.array(texts, pa.string()))
    ) == library.encode([text or "" for text in texts])


def test_encode_matches_sentencepiece_on_piece_pairs_and_whitespace_runs(
    codec, library
):
    vocabulary = library.id_to_piece(
        np.random.default_rng(0).permutation(library.get_piece_size()).tolist()
    )
    texts = [
        *map("".join, zip(vocabulary, vocabulary[1:])),
        *(" " * n + suffix for n in range(70) for suffix in ("", "a")),
    ]
    assert split_ids_by_text(*codec.encode(pa.array(texts))) == library.encode(texts)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_decode_matches_sentencepiece_on_arbitrary_id_sequences(codec, library, data):
    special_pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "▁",
        "▁▁",
        "▁a",
        "a",
        "<0x20>",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]
    sequences = data.draw(
        st.lists(
            st.lists(st.sampled_from(library.piece_to_id(special_pieces)), max_size=6),
            min_size=1,
        )
    )
    ids = np.array([token_id for seq in sequences for token_id in seq], np.uint32)
    assert codec.decode(
        ids, bounds_from_lengths([*map(len, sequences)])
    ).to_pylist() == [library.decode(seq) for seq in sequences]


def test_check_detects_incorrect_token_id(codec):
    texts = pa.array(["one text", None])
    ids, bounds = codec.encode(texts)
    codec.check(texts, ids, bounds)
    with pytest.raises(RuntimeError, match="differently"):
        codec.check(texts, ids + (np.arange(len(ids)) == 1), bounds)


def test_check_detects_misencoded_word_in_unsampled_text(model_path):
    faulty_codec = pieces.SentencePieceCodec(model_path.read_bytes())
    texts = pa.array(["one", "two"])
    faulty_codec.merge = lambda word, merge=faulty_codec.merge: merge(
        word.replace("w", "o")
    )
    with pytest.raises(RuntimeError, match="differently"):
        faulty_codec.check(texts, *faulty_codec.encode(texts), every=16)


def test_rejects_model_that_normalizes_input(model_path):
    # Append synthetic normalizer settings that override the model's own and collapse whitespace.
    with pytest.raises(ValueError, match="normalizes its input"):
        pieces.SentencePieceCodec(model_path.read_bytes() + b"\x1a\x02\x20\x01")


@pytest.mark.parametrize("in_one_visit", [True, False])
def test_edge_case_rows_match_sentencepiece_and_round_trip(
    unruly_documents, model_path, library, in_one_visit
):
    encoded = pieces.encode_pieces(
        unruly_documents.selectExpr("*", "1 AS decoded"), model_path, 1, in_one_visit
    )
    rows = (
        encoded if in_one_visit else pieces.decode_pieces(encoded, model_path)
    ).collect()
    assert len(rows) == unruly_documents.count()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_null_ids_decode_to_empty_string(spark, model_path):
    assert collect_sorted_rows(
        pieces.decode_pieces(create_df(spark, "ids binary", [(None,)]), model_path)
    ) == [(None, "")]


def test_piece_round_trip_hashes_ids_and_texts_without_shuffle(
    spark, sample_dir, sample_texts, library
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = library.encode(text)
        contents = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    result = pieces.piece_round_trip(spark, sample_dir)
    assert collect_sorted_rows(
        result
    ) == expected and "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("encode(") == 1


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert pieces.piece_round_trip(spark, empty_corpus_dir).collect() == []
