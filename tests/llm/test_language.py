import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowage.llm import language
from tests.support import create_df, collect_sorted_rows

# Synthetic test sentences.
ENGLISH = "the weather on the northern coast is rather wet, and there is nothing that anyone can do about it. "
GERMAN = "das wetter an der nördlichen küste ist ziemlich nass, und niemand kann etwas dagegen unternehmen. "


def count_phrases(text: str | bytes, sample: str | bytes) -> int:
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        count, start = count + 1, stop
    return count


def normalize_text(text: str) -> bytes:
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1),
    st.sampled_from([1, 50, 700]),
)
@example("a" * 7, ["a", "", "ab"], 9000)
@example("ab" * 900, ["ab", "ba"], 4000)
def test_automaton_phrase_counts_match_substring_search(sample, texts, n_repeats):
    texts = [text * n_repeats for text in texts]
    counts = language.count_phrases(
        *language.normalize_texts(pa.array(texts)), [language.build_parser(sample)]
    )
    assert counts.tolist() == [[count_phrases(text, sample) for text in texts]]


def test_document_languages_matches_reference_cross_parsing_and_ignores_held_out_labels(
    spark, sample_dir, tmp_path
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = {
        lang: normalize_text(text)
        for lang, text in language.build_language_samples(
            documents.filter(~held_out)
        ).items()
    }
    relabelled = documents.withColumn(
        "lang", F.when(held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    result = language.document_languages(spark, str(tmp_path))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        language.document_languages(spark, sample_dir)
    )

    rows = (
        result.filter("held_out AND lang_pred != 'und'")
        .join(documents, "doc_id")
        .collect()
    )
    assert max(len(row.text) for row in rows) > 5000
    for row in rows:
        counts = {
            lang: count_phrases(normalize_text(row.text), sample)
            for lang, sample in samples.items()
        }
        best_lang = min(
            counts, key=lambda lang: counts[lang] * np.log2(len(samples[lang]) + 256)
        )
        assert (row.lang_pred, row.mean_match_bytes) == (
            best_lang,
            len(normalize_text(row.text)) / counts[best_lang],
        )


def test_full_sample_automaton_is_under_two_megabytes(sample_texts):
    parser = language.build_parser(
        " ".join(sample_texts.values())[: 512 * language.PASSAGE_CHARS]
    )
    assert parser.symbols.nbytes + parser.targets.nbytes < 2 << 20


def test_predicts_language_of_held_out_documents(spark, larger_dir):
    documents = spark.read.parquet(f"{larger_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        language.document_languages(spark, larger_dir)
        .join(documents, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == documents.count() and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) > 0.99 and all(0 <= row.score <= 1 for row in rows)


def test_uses_full_text_and_breaks_ties_by_language_code(spark):
    texts = [ENGLISH * 50 + GERMAN * 500, "THE WET COAST", "12, 34!", "", None]
    documents = create_df(spark, "doc_id int, text string", list(enumerate(texts)))
    rows = collect_sorted_rows(
        language.identify_languages(
            documents, {"en-GB": ENGLISH, "en": ENGLISH, "de": GERMAN}
        )
    )
    assert [row[1] for row in rows] == ["de", "en", "und", "und", "und"]
    assert (
        rows[0][2] > 0.99
        and 0.4 < rows[1][2] <= 0.5
        and {row[2] for row in rows[2:]} == {0}
    )


def test_language_samples_exclude_mislabelled_documents(spark):
    rows = [
        (n, text[n:] + text[:n], lang)
        for n in range(20)
        for text, lang in ((ENGLISH, "en"), (GERMAN, "de"))
    ]
    rows += [
        (50, ENGLISH, "de"),
        (51, "unlabelled", None),
        (52, None, "fr"),
        (None, "123", "es"),
    ]
    samples = language.build_language_samples(
        create_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    assert set(samples) == {"de", "en"} and "weather" not in samples["de"]


def test_classifies_every_edge_case_row_with_or_without_samples(unruly_documents):
    samples = language.build_language_samples(
        unruly_documents.withColumn("lang", F.lit("xx"))
    )
    for input_samples, expected_langs in ((samples, {"xx", "und"}), ({}, {"und"})):
        rows = language.identify_languages(unruly_documents, input_samples).collect()
        assert (
            len(rows) == unruly_documents.count()
            and {row.lang_pred for row in rows} == expected_langs
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert language.document_languages(spark, empty_corpus_dir).collect() == []
