"""Rule-based and model-based document quality filtering, built on the same text metrics.

The rule ledger evaluates every rule once and stores the failures as a bitmask, so that policies can be changed
and compared without rescanning the text. The classifier learns from labels which metrics matter.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.texts import (
    Words,
    to_binary_array,
    run_indices,
    remaining_in_run,
    run_bounds,
    slice_batches,
    split_words,
    text_bytes,
)
from stowage.scratch import new_scratch_path

REPEAT_WINDOW = 5

# The byte values counted by each character metric. A non-ASCII character is counted by its UTF-8 lead byte.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_upper": bytes(range(ord("A"), ord("Z") + 1)),
    "n_lower": bytes(range(ord("a"), ord("z") + 1)),
    "n_digits": b"0123456789",
    "n_punctuation": b".,;:",
    "n_exclamations": b"!?",
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}
NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_METRICS = (
    *BASE_METRICS,
    *(name for name in CHARACTER_CLASSES if name not in BASE_METRICS),
    "n_lines",
    "n_distinct_words",
    "n_top_word",
)

# A rule's index is its bit position in stored ledgers, so new rules must be appended.
RULES = (
    "too_few_words",
    "repeated_phrases",
    "many_symbols",
    "repeated_lines",
    "odd_word_length",
    "shouting",
    "few_letters",
    "one_word_dominates",
)

# Released policies are immutable; add a new version to change the rule set.
POLICIES = {"v1": RULES[:2], "v2": RULES[:8]}
BASE_POLICY, CURRENT_POLICY = "v1", "v2"

ACCEPT_SCORE = 0.3


def quality_verdicts(
    spark: SparkSession, data_dir: str, policy: str = CURRENT_POLICY
) -> DataFrame:
    """Return each document's metrics, its failed rules, and whether it passes ``policy``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    verdicts = apply_policy(rule_ledger(documents.select("doc_id", "text")), policy)
    return verdicts.select(
        "doc_id", *BASE_METRICS, "base_failed", "kept", "failure_bits", "policy"
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule ledger, then report how many documents and words each rule of each policy filters out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    ledger_path = new_scratch_path(spark, "rule_ledger")
    rule_ledger(documents.select("doc_id", "text")).write.parquet(ledger_path)
    return ablate_rules(spark.read.parquet(ledger_path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 20% of the documents held out, then score every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = train_classifier(documents, labels.filter(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `TEXT_METRICS` of each text. All metrics are 0 for a null or empty text.

    ``word_chars`` counts non-whitespace code points. Blank lines are ignored, and ``n_dup_lines`` counts
    lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered by any 5-gram that
    occurs more than once in the text. ``n_top_word`` is the count of its most frequent word.
    """
    data, bounds = text_bytes(texts)
    words = split_words(data, bounds)
    histogram = np.bincount(
        run_indices(bounds) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    metrics = {
        name: histogram[:, list(byte_values)].sum(axis=1)
        for name, byte_values in CHARACTER_CLASSES.items()
    }
    metrics["word_chars"] = np.diff(bounds) - histogram[:, list(NON_WORD_BYTES)].sum(
        axis=1
    )
    metrics["n_words"] = np.diff(words.bounds)
    metrics["n_lines"], metrics["n_dup_lines"] = _count_lines(data, bounds, words)
    metrics["n_repeat_words"] = _count_repeat_words(words)

    text_word_keys, counts = np.unique(
        run_indices(words.bounds) << 32 | words.codes, return_counts=True
    )
    metrics["n_distinct_words"] = np.bincount(
        text_word_keys >> 32, minlength=len(texts)
    )
    metrics["n_top_word"] = np.zeros(len(texts), np.int64)
    np.maximum.at(metrics["n_top_word"], text_word_keys >> 32, counts)
    return {name: metrics[name] for name in TEXT_METRICS}


def _count_lines(
    data: np.ndarray, bounds: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    newlines = np.flatnonzero(data == ord("\n"))
    # Each newline becomes its own segment, which has no words and is filtered out with the blank lines.
    line_bounds = np.unique(np.concatenate([bounds, newlines, newlines + 1]))
    has_word = np.diff(np.searchsorted(words.starts, line_bounds)) > 0
    codes = (
        to_binary_array(data, line_bounds)
        .dictionary_encode()
        .indices.to_numpy()[has_word]
    )
    text_indices = np.searchsorted(bounds, line_bounds[:-1][has_word], side="right") - 1
    n_lines = np.bincount(text_indices, minlength=len(bounds) - 1)
    return n_lines, n_lines - np.bincount(
        np.unique(text_indices << 32 | codes) >> 32, minlength=len(n_lines)
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams. Prefixes are extended word by word and pruned once unique."""
    text_indices = run_indices(words.bounds)
    starts = np.flatnonzero(remaining_in_run(words.bounds) >= REPEAT_WINDOW)
    group_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        keys = group_ids << 32 | words.codes[starts + offset]
        order = np.argsort(keys)
        group_bounds = run_bounds(keys[order])
        group_ids = run_indices(group_bounds)
        is_repeated = (np.diff(group_bounds) > 1)[group_ids]
        starts = starts[order[is_repeated]]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.bounds) - 1)


def _passthrough_columns(
    documents: DataFrame, output_columns: tuple[str, ...]
) -> list[str]:
    """Return the columns other than ``text`` that do not collide with ``output_columns``. They never leave the JVM."""
    return [
        f"`{name}`"
        for name in documents.columns
        if name.lower() not in ("text", *output_columns)
    ]


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in small batches, as an Arrow UDF."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return text_udf.asNondeterministic()("text")


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Replace each row's ``text`` with its `TEXT_METRICS` and ``failure_bits``, a bitmask of the failed `RULES`.

    Other columns pass through unless they collide with an output column. Rows are evaluated independently, so
    duplicates are preserved. A null or empty text fails only ``too_few_words``, and a text exactly at a threshold
    passes the rule. Empty input returns no rows. Each text is processed whole, using tens of times its size in memory.
    """
    passthrough = _passthrough_columns(documents, (*TEXT_METRICS, "failure_bits"))
    schema = ", ".join(f"{name} long" for name in TEXT_METRICS)
    metrics = _apply_text_udf(
        lambda texts: pa.record_batch(compute_text_metrics(texts)).to_struct_array(),
        schema,
    )
    ledger = documents.select(*passthrough, metrics.alias("text")).select(
        *passthrough, "text.*"
    )

    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_letters = F.col("n_upper") + F.col("n_lower") + F.col("n_non_ascii")
    # Scripts written without spaces have long "words", so only ASCII counts towards the maximum word length.
    ascii_chars = word_chars - F.col("n_non_ascii")
    failures = {
        "too_few_words": n_words < 10,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 20 * n_words,
        "many_symbols": 100 * F.col("n_symbols") > 30 * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "odd_word_length": (word_chars < 2 * n_words) | (ascii_chars > 15 * n_words),
        "shouting": 100 * F.col("n_upper") > 60 * n_letters,
        "few_letters": 100 * n_letters < 50 * word_chars,
        "one_word_dominates": (F.col("n_top_word") >= 10)
        & (100 * F.col("n_top_word") > 30 * n_words),
    }
    failure_bits = sum(
        F.shiftleft(failures[rule].cast("long"), bit) for bit, rule in enumerate(RULES)
    )
    return ledger.withColumn("failure_bits", failure_bits)


def policy_mask(policy: str) -> int:
    """Return the bitmask of the rules that ``policy`` enforces."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``policy`` to a ledger. The base policy's rules are always enforced."""
    failure_bits = F.col("failure_bits")
    base_mask = policy_mask(BASE_POLICY)
    return ledger.withColumns(
        {
            "base_failed": failure_bits.bitwiseAND(base_mask) != 0,
            "kept": failure_bits.bitwiseAND(base_mask | policy_mask(policy)) == 0,
            "policy": F.lit(policy),
        }
    )


def ablate_rules(ledger: DataFrame) -> DataFrame:
    """For each rule of each policy, count the documents that fail it and those that fail only that rule.

    ``co_failure_bits`` is the bitmask of rules that ever fail together with it. The ledger is pre-aggregated
    to one row per distinct bitmask. An empty ledger returns no rows.
    """
    policy_rules = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(policy_mask(policy)).alias("mask"),
            F.lit(rule).alias("rule"),
            F.lit(1 << RULES.index(rule)).alias("bit"),
        )
        for policy, rules in POLICIES.items()
        for rule in rules
    ]
    policy_failures = F.col("failure_bits").bitwiseAND(F.col("mask"))
    fails_rule = policy_failures.bitwiseAND(F.col("bit")) != 0
    fails_only_rule = policy_failures == F.col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        ledger.groupBy("failure_bits")
        .agg(F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words"))
        .select("*", F.inline(F.array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("n_documents", policy_failures == 0).alias("n_kept"),
            sum_if("n_documents", fails_rule).alias("n_failed"),
            sum_if("n_documents", fails_only_rule).alias("n_regained"),
            sum_if("n_words", fails_only_rule).alias("words_regained"),
            F.bit_or(F.when(fails_rule, policy_failures).otherwise(0)).alias(
                "co_failure_bits"
            ),
        )
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Build a feature matrix with one row per text: its word count, followed by length-normalized ratios."""
    metrics = compute_text_metrics(texts)
    per_word_metrics = (
        "word_chars",
        "n_symbols",
        "n_repeat_words",
        "n_lines",
        "n_distinct_words",
        "n_top_word",
    )
    return np.column_stack(
        [
            metrics["n_words"],
            metrics["n_dup_lines"] / metrics["n_lines"].clip(1),
            *(metrics[name] / metrics["n_words"].clip(1) for name in per_word_metrics),
            *(
                metrics[name] / metrics["word_chars"].clip(1)
                for name in CHARACTER_CLASSES
            ),
        ]
    )


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees of equal depth, with one array row per tree and nodes in level order.

    A sample moves from node ``i`` to ``2 * i + 2`` if its feature exceeds the threshold, else to ``2 * i + 1``.
    A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level per step."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return 1 / (
            1 + np.exp(-self.bias - self.leaves[trees, nodes - n_splits].sum(axis=1))
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    n_bins: int = 64,
    learning_rate: float = 0.2,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit gradient-boosted trees with logistic loss, choosing splits from gradient histograms over quantile bins.

    ``l2_penalty`` regularizes the leaf values. With no training samples, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, 2**depth - 1)
    model = BoostedTrees(
        bias,
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((n_trees, 2**depth)),
    )
    if not len(labels):
        return model
    bin_edges = np.array([_bin_edges(values, n_bins) for values in samples.T])
    bins = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, samples.T, strict=True)
        ]
    )

    margins = np.full(len(labels), bias)
    for tree in range(n_trees):
        probability = 1 / (1 + np.exp(-margins))
        gradient, hessian = probability - labels, probability * (1 - probability)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in (2**level for level in range(depth)):
            # Cumulative gradient and hessian histograms, indexed by feature, node and bin.
            histogram_indices = nodes * n_bins + bins
            left_gradient, left_hessian = (
                np.array(
                    [
                        np.bincount(indices, weights, n_nodes * n_bins)
                        for indices in histogram_indices
                    ]
                )
                .reshape(-1, n_nodes, n_bins)
                .cumsum(axis=2)
                for weights in (gradient, hessian)
            )
            right_gradient = left_gradient[..., -1:] - left_gradient
            right_hessian = left_hessian[..., -1:] - left_hessian
            scores = left_gradient**2 / (
                left_hessian + l2_penalty
            ) + right_gradient**2 / (right_hessian + l2_penalty)
            gains = (scores - scores[..., -1:]).transpose(1, 0, 2).reshape(n_nodes, -1)
            split_feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
            split_bin[gains.max(axis=1) < 1e-6] = n_bins - 1
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[split_feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        step = np.bincount(nodes, gradient, 2**depth) / (
            np.bincount(nodes, hessian, 2**depth) + l2_penalty
        )
        model.leaves[tree] = -learning_rate * step
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value. The last edge is infinite."""
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> BoostedTrees:
    """Train a classifier for ``labels.quality`` on at most ``max_rows`` labelled documents, sampled by id hash.

    Features are collected to the driver, but the text is not. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Multiple labels for one document are averaged.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "features", pa.array(list(text_features(batch["text"])))
            )

    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("doc_id").alias("draw"), "label", "text")
        .mapInArrow(featurize, "draw long, label double, features array<double>")
        .orderBy("draw", "features")
        .take(max_rows)
    )
    return fit_trees(
        np.array([row.features for row in examples]),
        np.array([row.label for row in examples]),
    )


def score_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = ACCEPT_SCORE
) -> DataFrame:
    """Replace each row's ``text`` with ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``.

    Other columns pass through unless they collide with an output column. Duplicates are preserved, and a
    null text is scored as an empty one. Empty input returns no rows. Each text is processed whole, using
    tens of times its size in memory.
    """
    score = _apply_text_udf(
        lambda texts: pa.array(model.predict(text_features(texts))), "double"
    )
    scored = documents.select(
        *_passthrough_columns(documents, ("score", "predicted")), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
