"""Classify pages as allowed or blocked by URL, using explicit rules with a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Parsing and scoring use built-in
Spark functions, and training uses Spark ML, so no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
EXAMPLES_PER_TASK = 5000
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str = ""
) -> DataFrame:
    """Classify every page's URL after training on a small (url, verdict) table, ``url_labels`` by default."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_pages(
        pages, spark.read.parquet(labels_path or f"{data_dir}/url_labels.parquet")
    )


def classify_pages(pages: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Train on ``labels_df`` and return each page's ``page_id`` with its `classify_urls` result."""
    classified_df = classify_urls(
        pages.select("page_id", "url"), train_url_model(labels_df)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if ``url`` is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return {
        "host": F.translate(
            F.regexp_extract(url, HOST_AND_PATH, 1), UPPER_CASE, UPPER_CASE.lower()
        ),
        "path": F.regexp_extract(url, HOST_AND_PATH, 2),
    }


def hashed_ngrams() -> Column:
    """Return a 32-bit hash for each n-gram of ``host`` and ``path``. The two parts are hashed separately."""

    def hash_part_ngrams(part: str, size: int) -> Column:
        # A lookahead finds overlapping n-grams in one pass, regardless of URL length.
        ngrams = F.regexp_extract_all(F.lower(part), F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(part), ngram))

    return F.concat(
        *(
            hash_part_ngrams(part, size)
            for part in ("host", "path")
            for size in NGRAM_SIZES
        )
    )


def ngram_buckets(n_buckets: int) -> Column:
    """Return the distinct 1-based `HashingTF` buckets of `hashed_ngrams`. `HashingTF` hashes integers as SQL does."""
    return F.array_distinct(
        F.transform(
            hashed_ngrams(), lambda ngram: F.pmod(F.hash(ngram), F.lit(n_buckets)) + 1
        )
    )


def block_probability(buckets: Column, weights: Sequence[float]) -> Column:
    """Compute a URL's block probability from its L2-normalized n-gram vector. ``weights[0]`` is the intercept."""
    # One string is far cheaper to send to the JVM than thousands of numbers, and Spark constant-folds it.
    weight_array = F.split(F.lit(",".join(map(repr, weights))), ",").cast(
        "array<double>"
    )
    weight_sum = F.aggregate(
        buckets, F.lit(0.0), lambda acc, bucket: acc + F.get(weight_array, bucket)
    )
    return 1 / (
        1
        + F.exp(
            -weights[0] - weight_sum / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))
        )
    )


def train_url_model(
    labels_df: DataFrame,
    n_buckets: int = 1 << 14,
    max_rows: int = 100_000,
    penalty: float = 1e-4,
) -> list[float]:
    """Fit weights to ``labels_df`` (url, verdict) with Spark ML, with an L2 ``penalty`` on all but the intercept.

    Training uses at most ``max_rows`` distinct rows, sampled by hash. Rows with a null URL or a verdict other
    than allow or block are ignored. If either class is missing, all weights are 0 and the model blocks nothing.
    """
    training_df = materialize(
        labels_df.filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "verdict")
        .limit(max_rows)
        .withColumns(url_parts(F.col("url")))
        .select(
            hashed_ngrams().alias("ngrams"),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
    )
    n_examples, n_blocked = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < n_blocked < n_examples:
        return [0.0] * (n_buckets + 1)
    stages = [
        HashingTF(
            inputCol="ngrams", outputCol="present", numFeatures=n_buckets, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(regParam=penalty, standardization=False),
    ]
    model = (
        Pipeline(stages=stages)
        .fit(training_df.repartition(-(-n_examples // EXAMPLES_PER_TASK)))
        .stages[-1]
    )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def classify_urls(
    pages: DataFrame,
    weights: Sequence[float],
    rules: Sequence[UrlRule] = RULES,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to a DataFrame with a ``url`` column.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, ``rule`` is
    null and the model blocks scores above ``block_threshold``. A null or malformed URL has no n-grams, so its
    score depends only on the intercept. Duplicate rows are preserved, and existing columns with an output
    column's name are overwritten. Long URLs are scored without truncation, and empty input returns no rows.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_conditions = [
        (
            rule,
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
        )
        for rule in sorted_rules
    ]
    rule_names = (
        F.when(condition, rule.host + rule.path) for rule, condition in rule_conditions
    )
    rule_verdicts = (
        F.when(condition, rule.verdict) for rule, condition in rule_conditions
    )
    model_verdict = F.when(F.col("block_score") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.withColumns(url_parts(F.col("url")))
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        # Stage the n-gram buckets in the score column, so they are computed once and overwrite no other column.
        .withColumn("block_score", ngram_buckets(len(weights) - 1))
        .withColumn("block_score", block_probability(F.col("block_score"), weights))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )
