"""Tests for fill-in-the-middle against a token-list reference, and for BoundarySet against a NumPy array."""

import hashlib
import re

import numpy as np
import pytest

from stowage.llm import infill
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def compute_expected_infill(
    doc_id: int | None, text: str | None, seed: int = 1
) -> tuple:
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first_draw, second_draw, apply_draw, order_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or apply_draw % 100 >= 90
    ):
        return len(tokens), "plain", None, None, text
    start, stop = sorted(draw % (len(tokens) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:stop], tokens[stop:])
    )
    if order_draw % 100 < 20:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def assert_infill_round_trip(documents, seed: int = 1) -> list:
    rows = infill.restore_texts(infill.fill_in_middle(documents, seed)).collect()
    assert len(rows) == documents.count()
    for row in rows:
        actual = (row.n, row.form, row.prefix_chars, row.middle_chars, row.output)
        assert actual == compute_expected_infill(
            row.doc_id, row.text, seed
        ) and row.restored == (row.text or "")
    return rows


def test_rank_and_select_match_array_for_all_container_types():
    rng = np.random.default_rng(0)
    span = infill.CONTAINER_SPAN
    masks = [rng.random(span) < density for density in (0.01, 0, 0.5, 1, 0.95)]
    masks += [
        np.arange(span) % 1000 > 300,
        np.repeat(rng.random(span // 128) < 0.5, 128) & masks[2],
        np.ones(5, bool),
    ]
    is_member = np.concatenate(masks)
    boundaries = infill.BoundarySet(is_member)
    members = np.flatnonzero(is_member)
    container_types = [
        type(container).__name__.removesuffix("Container")
        for container in boundaries.containers
    ]
    assert container_types == [
        "Array",
        "Array",
        "Bitmap",
        "Run",
        "Bitmap",
        "Run",
        "Bitmap",
        "Run",
    ]
    assert np.array_equal(boundaries.select(np.arange(len(members))), members)
    assert np.array_equal(
        boundaries.rank(np.arange(len(is_member))), np.cumsum(is_member) - is_member
    )


def test_infill_round_trip_hashes_output_and_text_in_one_pass(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        *split_fields, output = compute_expected_infill(doc_id, text)
        expected.append(
            (
                doc_id,
                *split_fields,
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in (output, text)
                ),
            )
        )
    result = infill.infill_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result) == expected and {row[2] for row in expected} == {
        "plain",
        "psm",
        "spm",
    }
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("_find_cuts(") == 1
    )


def test_preserves_extra_columns_for_edge_case_rows(unruly_documents):
    rows = assert_infill_round_trip(
        unruly_documents.selectExpr("*", "1 AS n", "2 AS form", "3 AS restored"), 7
    )
    assert {row.kept for row in rows} == {"c", None}


def test_round_trips_texts_containing_full_or_partial_sentinels(spark):
    texts = [
        "a<P>b",
        "<S>",
        "x<M>",
        "<P",
        "<<S<M",
        "S>P>M>",
        "<p>",
        "@[`{AZaz",
        "é😀",
        "7",
        "1 " * 70_000 + "ab",
    ]
    assert_infill_round_trip(
        create_df(
            spark, "doc_id bigint, text string", list(enumerate(texts * 12, start=-9))
        )
    )


def test_accepts_custom_sentinels_and_rejects_ambiguous_ones(odd_documents):
    sentinels = infill.Sentinels("<|prefix|>", "<|suffix|>", "<|middle|>")
    rows = infill.restore_texts(
        infill.fill_in_middle(odd_documents, percent=100, sentinels=sentinels),
        sentinels,
    ).collect()
    assert all(
        row.restored == row.text and sentinels.middle in row.output
        for row in rows
        if row.text
    )
    with pytest.raises(ValueError, match="angle brackets"):
        infill.fill_in_middle(odd_documents, sentinels=infill.Sentinels("##"))


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert infill.infill_round_trip(spark, empty_corpus_dir).collect() == []
