"""Tests for similarity joins against a brute-force all-pairs comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from stowage.llm import near_duplicates
from tests.llm.brute_force import connected_components, cosine_groups, jaccard_groups
from tests.support import counting_rows, create_df, collect_sorted_rows


def as_rows(values_by_id: dict) -> list[tuple]:
    return sorted((key, *values) for key, values in values_by_id.items())


def test_similar_documents_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [row[:3] for row in as_rows(jaccard_groups(sample_texts))]
    assert (
        collect_sorted_rows(near_duplicates.similar_documents(spark, sample_dir))
        == expected
    )


def test_edge_case_rows_match_brute_force_when_groups_are_tiled(
    unruly_documents, odd_texts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 6)
    assert collect_sorted_rows(
        near_duplicates.jaccard_components(unruly_documents)
    ) == as_rows(jaccard_groups(odd_texts))


def test_small_overlapping_sets_match_brute_force(spark):
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9)))
        for doc_id in range(300)
    }
    result = near_duplicates.jaccard_components(
        create_df(spark, "doc_id int, text string", list(texts.items())), 1, 60
    )
    assert collect_sorted_rows(result) == as_rows(jaccard_groups(texts, 1, 60))


def test_components_are_exact_without_link_counts(spark, monkeypatch, like_a_cluster):
    # Blocks this small defer most links to the second pass.
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 5)
    rng = random.Random(4)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9)))
        for doc_id in range(300)
    }
    texts |= {300: None, 301: "", 302: texts[0]}
    documents = create_df(spark, "doc_id int, text string", list(texts.items()))
    result = near_duplicates.jaccard_components(documents, 1, 65, count_links=False)
    assert collect_sorted_rows(result) == [
        row[:3] for row in as_rows(jaccard_groups(texts, 1, 65))
    ]


@pytest.mark.parametrize("n_families", [1, 2])
def test_shuffle_scales_linearly_even_when_clusters_share_a_candidate_group(
    spark, tmp_path, monkeypatch, n_families
):
    # All texts share 36 of their 46 shingles: enough to become candidates, but too few to link two clusters.
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 16)
    shared_prefix = " ".join(f"word{i}" for i in range(40))
    shuffle_counts = []
    cluster_texts = [
        " ".join(f"family{cluster}word{i}" for i in range(9))
        for cluster in range(n_families)
    ]
    for n_documents in (400, 1600):
        rows = [
            (n, f"{shared_prefix} {cluster_texts[n % n_families]} ending{n}")
            for n in range(n_documents)
        ]
        create_df(spark, "doc_id int, text string", rows).write.parquet(
            f"{tmp_path}/{n_documents}/documents.parquet"
        )
        with counting_rows(spark) as counts:
            actual = collect_sorted_rows(
                near_duplicates.similar_documents(spark, f"{tmp_path}/{n_documents}")
            )
        assert actual == [
            (doc_id, 46, doc_id % n_families) for doc_id in range(n_documents)
        ]
        shuffle_counts.append(counts["shuffled"])
    assert shuffle_counts[1] < 4.5 * shuffle_counts[0]


def test_similar_embeddings_keeps_lowest_id_per_component(spark, larger_dir):
    vectors = dict(
        spark.read.parquet(f"{larger_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, root, n_links in as_rows(cosine_groups(vectors))
    ]
    assert (
        collect_sorted_rows(near_duplicates.similar_embeddings(spark, larger_dir))
        == expected
    )


def test_handles_edge_case_vectors_and_cluster_larger_than_leaf_size(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 40)
    rng = np.random.default_rng(0)
    vectors = [
        None,
        [],
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors += [
        [1.0, 2.0],
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [-1.0, -2.0],
        [1.0, 2.0, 0.0],
    ]
    vectors += (1 + rng.normal(0, 0.02, (100, 16))).tolist() + rng.normal(
        0, 1, (200, 16)
    ).tolist()
    rows = [(vec_id, vector, "clash") for vec_id, vector in enumerate(vectors)]
    rows += [rows[9], (10, None, None), (None, [1.0, 2.0], None)]
    embeddings = create_df(
        spark, "vec_id int, embedding array<double>, node string", rows
    )
    result = near_duplicates.cosine_components(embeddings, leaf_size=16).select(
        "vec_id", "component_id", "n_links"
    )
    assert collect_sorted_rows(result) == as_rows(
        cosine_groups(dict(enumerate(vectors)))
    )


def test_deep_trees_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9501] * 400 + [0.9499] * 100:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    embeddings = create_df(
        spark, "vec_id int, embedding array<double>", list(enumerate(vectors))
    )
    n_links = [
        row[1]
        for row in collect_sorted_rows(
            near_duplicates.cosine_components(embeddings, leaf_size=8)
        )
    ]
    assert (
        set(n_links[800:]) == {0}
        and max(n_links) == 1
        and np.mean(n_links[:800]) > 0.99
    )


def test_forest_bounds_leaf_size_and_cluster_replication_for_anisotropic_vectors(spark):
    # Unrelated vectors have a cosine similarity of about 0.75. The first 500 have a match at 0.95; a third form one cluster.
    rng = np.random.default_rng(2)
    offsets = rng.normal(0, 1 / 16, (30_000, 64))
    offsets[500:1000] = 0.8 * offsets[:500] + 0.6 * offsets[500:1000]
    offsets[20_000:] = offsets[-1] + offsets[20_000:] / 20
    table = pa.table(
        {"id": np.arange(30_000), "embedding": list(offsets + math.sqrt(0.75 / 64))}
    )
    assignments = near_duplicates.assign_forest_leaves(
        spark.createDataFrame(table), 8, 128, 0.3 * math.sqrt(0.1)
    ).toArrow()
    ids = assignments["id"].to_numpy()
    nodes = assignments["node"].to_numpy()

    _, leaf_sizes = np.unique_counts(nodes[~np.isin(nodes, nodes[ids >= 20_000])])
    assert leaf_sizes.max() <= 2 * 128 and np.mean(np.bincount(ids)[20_000:]) < 2 * 8
    shares_leaf = [
        not set(nodes[ids == vec_id]).isdisjoint(nodes[ids == vec_id + 500])
        for vec_id in range(500)
    ]
    assert np.mean(shares_leaf) > 0.9


@pytest.mark.parametrize(
    "edges_per_task", [10, 1000], ids=["spread over tasks", "within a task"]
)
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = connected_components({node for edge in edges for node in edge}, edges)
    result = near_duplicates.connected_components(
        create_df(spark, "a int, b int", edges).repartition(8), edges_per_task
    )
    assert collect_sorted_rows(result) == sorted(
        (node, root) for node, (root, _) in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "job", [near_duplicates.similar_documents, near_duplicates.similar_embeddings]
)
def test_empty_table_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []
