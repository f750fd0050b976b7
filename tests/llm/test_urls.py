"""Tests for URL filtering rules and the URL classifier. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import urls
from tests.support import create_df, get_physical_plan, collect_sorted_rows

UNTRAINED_WEIGHTS = [0.0] * 9


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://a.example.com/en/1?x=/fr/#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://WWW.Example.COM/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "x://net/fr/\nhttp://b.com/",
            "net",
            "/fr/\nhttp://b.com/",
            "net/fr/",
            "block",
        ),
        (
            "://Ä.net/es/" + "a" * 100_000,
            "Ä.net",
            "/es/" + "a" * 100_000,
            "net/es/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)),
    ]
    pages_df = create_df(
        spark, "url string, host int, verdict int", [(case[0], 1, 2) for case in cases]
    )
    classified_df = urls.classify_urls(pages_df, UNTRAINED_WEIGHTS).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [tuple(row) for row in classified_df.collect()] == cases


def test_model_generalizes_to_held_out_urls_without_overriding_rules(spark):
    keywords_by_verdict = {
        "block": ["casino", "jackpot", "pills"],
        "allow": ["library", "museum", "garden"],
    }
    rows = [
        (
            (
                f"https://{keyword}{i}.example.org/{i}"
                if i % 2
                else f"https://x{i}.org/{keyword}"
            ),
            verdict,
        )
        for i in range(30)
        for verdict, keywords in keywords_by_verdict.items()
        for keyword in keywords
    ]
    edge_cases = [
        (None, "block"),
        ("https://a.org/", None),
        ("https://b.org/", "maybe"),
        ("no scheme", "allow"),
        rows[0],
    ]
    weights = urls.train_url_model(
        create_df(spark, "url string, verdict string", rows[:120] + edge_cases)
    )
    held_out = [
        *rows[120:],
        ("https://casino.com/jackpot", "allow"),
        ("https://museum.net/fr/library", "block"),
    ]
    classified_df = urls.classify_urls(
        create_df(spark, "url string, expected string", held_out), weights
    )
    assert collect_sorted_rows(classified_df.select("url", "verdict")) == sorted(
        held_out
    )


def test_scores_match_reference_logistic_regression_and_generalize_to_unseen_hosts(
    spark,
):
    rng = np.random.default_rng(0)
    n_buckets = 512
    penalty = 1e-3
    topics = {
        "block": ["casino", "poker", "pills", "bets"],
        "allow": ["library", "museum", "garden", "news"],
    }
    rows = []
    for i, verdict in enumerate(rng.choice(list(topics), 400).tolist()):
        host = "-".join(
            rng.permutation(
                [rng.choice(topics[verdict]), "".join(rng.choice([*"abcdefgh"], 5))]
            )
        )
        is_mislabelled = i < 300 and i % 20 == 0
        rows.append(
            (
                f"https://{host}{i}.org/{rng.integers(999)}",
                "allow" if is_mislabelled else verdict,
            )
        )
    weights = urls.train_url_model(
        create_df(spark, "url string, verdict string", rows[:300]),
        n_buckets,
        penalty=penalty,
    )
    predictions = urls.classify_urls(
        create_df(spark, "url string, expected string", rows), weights
    ).collect()

    ngrams = [
        (i, part, row[part][start : start + size])
        for i, row in enumerate(predictions)
        for part in ("host", "path")
        for size in (3, 4, 5)
        for start in range(len(row[part]) - size + 1)
    ]
    bucket = F.pmod(F.hash(F.hash("part", "ngram")), F.lit(n_buckets))
    features = np.zeros((400, n_buckets))
    for i, column in (
        create_df(spark, "n int, part string, ngram string", ngrams)
        .select("n", bucket)
        .collect()
    ):
        features[i, column] = 1
    features = np.column_stack(
        [np.ones(400), features / np.linalg.norm(features, axis=1, keepdims=True)]
    )
    x_train = features[:300]
    y_train = [row.expected == "block" for row in predictions[:300]]
    coefs = np.zeros(n_buckets + 1)
    ridge = 300 * penalty * np.diag([0] + [1] * n_buckets)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x_train @ coefs))
        hessian = x_train.T * probs * (1 - probs) @ x_train + ridge
        coefs -= np.linalg.solve(hessian, x_train.T @ (probs - y_train) + ridge @ coefs)

    assert [row.block_score for row in predictions] == pytest.approx(
        1 / (1 + np.exp(-features @ coefs)), abs=1e-3
    )
    assert np.mean([row.verdict == row.expected for row in predictions[300:]]) > 0.95


def run_job(spark, data_dir, pages_dir: str, labelled_urls: list[tuple]):
    spark.read.parquet(f"{pages_dir}/pages.parquet").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    create_df(spark, "url string, verdict string", labelled_urls).write.parquet(
        f"{data_dir}/url_labels.parquet"
    )
    return urls.url_verdicts(spark, str(data_dir))


def test_job_classifies_every_page_in_jvm_without_reading_html(
    spark, sample_dir, tmp_path
):
    verdicts_df = run_job(
        spark,
        tmp_path,
        sample_dir,
        [("http://casino.org/", "block"), ("http://museum.org/", "allow")],
    )
    rows = verdicts_df.collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert [
        term
        for term in ("Python", "Arrow", "Exchange", "html")
        if term in get_physical_plan(verdicts_df)
    ] == []


def test_empty_input_returns_zero_weights_and_no_rows(
    spark, empty_corpus_dir, tmp_path
):
    assert (
        urls.train_url_model(
            create_df(spark, "url string, verdict string", []), n_buckets=8
        )
        == UNTRAINED_WEIGHTS
    )
    assert run_job(spark, tmp_path, empty_corpus_dir, []).collect() == []
