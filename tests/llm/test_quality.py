import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowage.llm import quality
from tests.llm.brute_force import base_measurements
from tests.support import create_df, get_physical_plan, collect_sorted_rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a ", "é", "#", "\n", "\r"])).map("".join),
        min_size=1,
    )
)
def test_text_metrics_match_brute_force(texts):
    metrics = quality.compute_text_metrics(pa.array(texts, pa.string()))
    assert [*zip(*(metrics[name] for name in quality.BASE_METRICS))] == [
        *map(base_measurements, texts)
    ]


def test_quality_verdicts_applies_base_rules_without_shuffle(
    spark, sample_dir, sample_texts
):
    result = quality.quality_verdicts(spark, sample_dir)
    rows = result.collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: base_measurements(text) for doc_id, text in sample_texts.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (row.failure_bits == 0)
    assert "Exchange" not in get_physical_plan(result)


def test_rule_ledger_handles_edge_case_rows_and_preserves_extra_columns(
    odd_documents, unruly_documents, odd_texts
):
    rule_results = quality.apply_policy(quality.rule_ledger(odd_documents))
    expected = sorted(
        (doc_id, *base_measurements(text), "a") for doc_id, text in odd_texts.items()
    )
    assert (
        collect_sorted_rows(
            rule_results.select("doc_id", *quality.BASE_METRICS, "score")
        )
        == expected
    )
    assert quality.rule_ledger(unruly_documents).count() == unruly_documents.count()


def test_each_rule_sets_its_failure_bit_and_ablation_counts_failures(spark):
    # Synthetic texts: one that passes, one that fails each rule, and one that fails two rules.
    words = [f"word{a}{b}" for a in "abcdef" for b in "ghijk"]
    clean = " ".join(words)
    texts = [
        clean,
        None,
        f"{clean} {clean}",
        "# ".join(words),
        "\n".join([clean, *["again"] * 4]),
    ]
    texts += [
        " ".join(word * 3 for word in words),
        clean.upper(),
        "12345678 ".join(words),
        " and ".join(words),
    ]
    texts += ["NO WAY"]
    rule_results = quality.rule_ledger(
        create_df(spark, "doc_id int, text string", list(enumerate(texts)))
    )
    failure_bits = [
        bits
        for _, bits in collect_sorted_rows(
            rule_results.select("doc_id", "failure_bits")
        )
    ]
    assert failure_bits == [0, 1, 2, 4, 8, 16, 32, 64, 128, 33]
    assert [
        quality.apply_policy(rule_results, policy).filter("kept").count()
        for policy in ("v1", "v2")
    ] == [7, 1]

    report = {row[:2]: row[2:] for row in quality.ablate_rules(rule_results).collect()}
    assert len(report) == 10
    assert report["v1", "too_few_words"] == (7, 2, 2, 2, 1)
    assert report["v2", "shouting"] == (1, 2, 1, 30, 33)


def test_current_policy_rejects_low_quality_without_dropping_more_clean_documents(
    spark, larger_dir
):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    rows = quality.quality_verdicts(spark, larger_dir).join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.05
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.995
    )


def test_trees_learn_xor_and_vectorized_predictions_match_tree_traversal():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    model = quality.fit_trees(rows[:2000], labels[:2000])
    assert np.mean((model.predict(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def predict_by_traversal(row):
        margin = model.bias
        for features, thresholds, leaves in zip(*model[1:], strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert model.predict(rows[:20]) == pytest.approx(
        [*map(predict_by_traversal, rows[:20])]
    )


def test_predicts_quality_of_held_out_documents(spark, larger_dir):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    rows = quality.quality_scores(spark, larger_dir).join(labels, "doc_id").collect()
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.98
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_quality_scores_matches_local_training_and_ignores_held_out_labels(
    spark, sample_dir, sample_texts, tmp_path
):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    train_labels = {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 5
    }
    flipped_labels = [
        (doc_id, train_labels.get(doc_id, 1 - label))
        for doc_id, label in labels.items()
    ]
    create_df(spark, "doc_id bigint, quality int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(
        spark, "doc_id bigint, text string", [*sample_texts.items()]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(quality.quality_scores(spark, str(tmp_path)))
    assert len(train_labels) < len(labels) and actual == collect_sorted_rows(
        quality.quality_scores(spark, sample_dir)
    )

    features = {
        doc_id: quality.text_features(pa.array([text]))[0]
        for doc_id, text in sorted(sample_texts.items())
    }
    hashed_ids = create_df(
        spark, "id bigint", [(doc_id,) for doc_id in train_labels]
    ).selectExpr("xxhash64(id)", "id")
    model = quality.fit_trees(
        *(
            np.array([lookup[doc_id] for _, doc_id in collect_sorted_rows(hashed_ids)])
            for lookup in (features, train_labels)
        )
    )
    assert [row[2] for row in actual] == pytest.approx(
        model.predict(np.array([*features.values()]))
    )


@pytest.mark.parametrize(
    "marks", [[], [1], [0, 1, None, 7]], ids=["no labels", "one class", "odd labels"]
)
def test_scores_every_edge_case_row(spark, unruly_documents, odd_texts, marks):
    labels = create_df(
        spark,
        "doc_id bigint, quality int",
        [*zip([None, 5000, *odd_texts, *odd_texts], marks * 40)],
    )
    scored = quality.score_quality(
        unruly_documents, quality.train_classifier(unruly_documents, labels, 50)
    ).collect()
    assert len(scored) == unruly_documents.count() and all(
        0 < row.score < 1 for row in scored
    )
    assert (
        len({row.score for row in scored if not odd_texts.get(row.doc_id, "text")}) == 1
    )


@pytest.mark.parametrize(
    "job",
    [quality.quality_verdicts, quality.quality_rule_ablation, quality.quality_scores],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []
