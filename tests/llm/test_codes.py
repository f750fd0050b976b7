"""Tests for product quantization against a brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from stowage.llm import codes
from tests.support import counting_rows, create_df, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def squared_distances(subvectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((subvectors[:, None] - centroids) ** 2).sum(axis=-1)


def compute_expected_codes(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows)
    vectors = np.array(
        [[math.floor(1024 * value) for value in vector] for _, vector, _ in rows]
    )
    components, indexes, errors = [], [], 0
    for subvectors in np.split(vectors, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            nearest = squared_distances(subvectors, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = (
                    subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        components += centroids.ravel().tolist()
        indexes.append(squared_distances(subvectors, centroids).argmin(axis=1).tolist())
        errors += squared_distances(subvectors, centroids).min(axis=1)
    label_errors = Counter()
    for (_, _, label), error in zip(rows, errors.tolist(), strict=True):
        label_errors[label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return [
        (vec_id, bytes(code).hex(), error, label_errors[label], digest)
        for (vec_id, _, label), *code, error in zip(
            rows, *indexes, errors.tolist(), strict=True
        )
    ]


@pytest.mark.parametrize("degree", [2, 16])
@pytest.mark.parametrize(
    ("width", "spread"), [(1, 300), (2, 4), (3, 9), (16, 2), (16, 400), (2, 10**9)]
)
def test_gnat_finds_nearest_centroid_and_breaks_ties_by_index(
    monkeypatch, degree, width, spread
):
    # Small spreads make ties and duplicate centroids common; the largest exceeds double precision.
    monkeypatch.setattr(codes, "DEGREE", degree)
    rng = np.random.default_rng(width)
    centroids = rng.integers(-spread, spread, (256, width))
    queries = rng.integers(-spread, spread, (5000, width))
    indexes, sq_distances = codes.Gnat.over(centroids).nearest(queries)
    assert np.array_equal(indexes, squared_distances(queries, centroids).argmin(axis=1))
    assert np.array_equal(
        sq_distances, squared_distances(queries, centroids).min(axis=1)
    )


def test_gnat_prunes_most_centroids_in_clustered_codebook(monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (16, 16))
    centroids, queries = (
        centres.repeat(n, axis=0) + rng.integers(-50, 50, (16 * n, 16))
        for n in (16, 100)
    )
    tree = codes.Gnat.over(centroids)
    distance_fn = codes._squared_distances
    comparisons = []
    monkeypatch.setattr(
        codes,
        "_squared_distances",
        lambda a, b: comparisons.append(len(a) * len(b)) or distance_fn(a, b),
    )
    assert np.array_equal(
        tree.nearest(queries)[0], squared_distances(queries, centroids).argmin(axis=1)
    )
    assert sum(comparisons) <= 32 * len(queries)


def test_vector_codes_matches_reference(spark, larger_dir):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{larger_dir}/embeddings.parquet").collect()
    ]
    assert len(rows) > 256 and collect_sorted_rows(
        codes.vector_codes(spark, larger_dir)
    ) == compute_expected_codes(rows)


@pytest.mark.parametrize("n_vectors", [3, 600])
def test_drops_invalid_rows_and_groups_null_labels(
    spark, tmp_path, like_a_cluster, n_vectors
):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-30, 30, (n_vectors, 8)) / 2048).tolist()
    valid_rows = [
        (3 * n - 50, vectors[n if n % 3 else 0], (None, 1, 1, 2)[n % 4])
        for n in range(n_vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 7,
        [0.5] * 4,
        *([value] + [0.0] * 7 for value in (None, math.nan, -math.inf, 1e300)),
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, vectors[0], 1),
        *((-100 - n, vector, 1) for n, vector in enumerate(invalid_vectors)),
    ]
    conflicting_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "'a' AS code", "'b' AS error", "'c' AS label_error"
    )
    conflicting_df.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(
        codes.vector_codes(spark, str(tmp_path))
    ) == compute_expected_codes(valid_rows)


def test_error_equals_squared_reconstruction_distance(spark):
    vectors = np.random.default_rng(2).normal(0, 0.2, (300, 6))
    embeddings = create_df(
        spark, SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    codebooks = codes.train_codebooks(
        embeddings, n_parts=3, n_entries=20, n_rounds=1, scale=100
    )
    for row in codes.decode_vectors(
        codes.encode_vectors(embeddings, codebooks), codebooks
    ).collect():
        scaled = np.floor(100 * np.array([row.embedding, row.decoded]))
        assert len(row.code) == 3 and ((scaled[0] - scaled[1]) ** 2).sum() == row.error
    assert collect_sorted_rows(
        codes.decode_vectors(create_df(spark, "code binary", [(None,)]), codebooks)
    ) == [(None, None)]


def test_training_shuffles_partial_sums_not_vectors(spark):
    embeddings = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    with counting_rows(spark) as counts:
        codes.train_codebooks(embeddings, n_parts=2, n_entries=10, n_rounds=1)
    assert counts["shuffled"] < 100


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert codes.vector_codes(spark, empty_corpus_dir).collect() == []
