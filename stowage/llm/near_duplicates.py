"""Find near duplicates and group them into connected components, by Jaccard (texts) or cosine (vectors) similarity.

Both jobs reduce exact duplicates to one representative, assign representatives to candidate groups, and
compare within groups. A large group is split into blocks, and each pair of blocks forms one *tile*, so no
task holds more than two blocks. A pair that shares several groups is counted only in the first. Instead of
all matching pairs, a tile returns each member's link count and one edge that keeps its component connected.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.repeats import (
    HashedSpans,
    early_shuffle_cleanup,
    deduplicate_by_id,
    find_repeated_spans,
)
from stowage.llm.texts import (
    HASH_MULTIPLIER,
    bounds_from_lengths,
    run_indices,
    run_bounds,
    mix_hash,
    slice_batches,
    split_words,
    text_bytes,
    window_hashes,
)
from stowage.operators.joins import SizedDataFrame, lookup_join, materialize_with_size
from stowage.scratch import new_scratch_path, ensure_checkpoint_dir
from stowage.sources.location import Location

LINKS_SCHEMA = "id long, n_links long, root long"

# Approximate limits per block. A block has fewer members if their token sets are large.
BLOCK_MEMBERS, BLOCK_TOKENS = 2048, 1 << 18

# Sentinel weight: a pair that shares a token with this weight is excluded regardless of its overlap.
VETO = -(2**31 - 1)

# Maximum number of cells in the token-by-probe membership matrix.
MAX_PROBE_CELLS = 1 << 25

# Approximate size of a word plus its separator. Used only to size buckets.
BYTES_PER_SHINGLE = 6

# Size of the pool of random projection directions shared by all tree nodes.
N_DIRECTIONS = 4096

# Each pass builds up to PASS_LEVELS tree levels. Splits are chosen from a sample while it has enough vectors left.
PASS_LEVELS = 9
SAMPLE_SIZE = 4096
MIN_SAMPLE_SIZE = 16

# A node is not split if its children would still need more than this fraction of its comparisons.
MAX_WORK_LEFT = 0.9

# Sentinel split values for a leaf node and for a node deferred to the next pass.
LEAF, UNDECIDED = -np.inf, np.inf


def similar_documents(
    spark: SparkSession, data_dir: str, percent: int = 75
) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of 75% or more."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard_components(documents, percent=percent, count_links=False)


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group the embeddings with a cosine similarity of 0.95 or more, and mark each group's lowest id as kept."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return cosine_components(embeddings, threshold).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def jaccard_components(
    documents: DataFrame, width: int = 5, percent: int = 75, count_links: bool = True
) -> DataFrame:
    """Cluster ``documents`` with an exact self-join on the Jaccard similarity of their shingles.

    Uses prefix filtering: shingles are ordered globally by ascending frequency, and two sets that reach
    ``percent`` must share a shingle in their prefixes, so a set is assigned only to its prefix's groups. Within
    a group, the sets form a trie that `_probe_trie` traverses. Shingles that occur in exactly the same documents
    always match together, so they are merged into one weighted *token*; a long text with one near duplicate has
    just one. Tokens with the same minimum document id share a group, so a cluster appears in only a few groups.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component)
    and ``n_links`` (the number of directly linked documents, including exact duplicates). A text of fewer than
    ``width`` words is one shingle. A null or wordless text has none and is never linked. Null and duplicate ids
    are handled by `deduplicate_by_id`; other columns are ignored. ``percent`` is inclusive, and empty input
    returns no rows. Long texts are compared in full, which takes tens of times their size in task memory.

    Counting the links in a cluster of near duplicates requires comparing all its pairs. With ``count_links``
    disabled, ``n_links`` is omitted and the same components are found with work linear in the cluster size.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    spark = documents.sparkSession
    scratch_dir = new_scratch_path(spark, "similar_documents")
    texts = deduplicate_by_id(documents.select("doc_id", "text"))

    def extract_shingle_spans(batch: pa.Array) -> HashedSpans:
        shingles, bounds = shingle_sets(batch, width)
        placeholders = np.zeros(len(shingles), np.int16)
        return HashedSpans(run_indices(bounds), placeholders, placeholders, shingles)

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = shingle_sets(batch["text"], width)
            sizes = np.diff(bounds)
            is_candidate = (sizes > 0) & (
                100 * batch["n_places"].fill_null(0).to_numpy() >= percent * sizes
            )
            digests = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, bounds[1:-1])
            ]
            candidate_shingles = shingles[is_candidate[run_indices(bounds)]].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary(), mask=~is_candidate),
                    "shingles": pa.ListArray.from_arrays(
                        bounds_from_lengths(sizes * is_candidate), candidate_shingles
                    ),
                }
            )

    with early_shuffle_cleanup(spark):
        # A document is a candidate only if enough of its shingles occur elsewhere. For the rest, store only the size.
        n_shingles = (
            texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // BYTES_PER_SHINGLE
        shared_counts = (
            find_repeated_spans(texts, extract_shingle_spans, n_shingles)
            .drop("spans")
            .checkpoint()
        )
        (
            texts.join(shared_counts, "doc_id", "left")
            .mapInArrow(
                build_sets, "id long, size long, digest binary, shingles array<long>"
            )
            .write.parquet(f"{scratch_dir}/sets")
        )
        sets = spark.read.parquet(f"{scratch_dir}/sets")
        candidates = sets.filter(F.col("digest").isNotNull())
        representatives, _, n_bytes = materialize_with_size(
            candidates.groupBy("digest").agg(
                F.min("id").alias("id"),
                F.min("size").alias("size"),
                F.count("*").alias("n_copies"),
            )
        )

        postings = candidates.join(representatives, "id", "left_semi").select(
            "id", F.explode("shingles").alias("hash")
        )
        (
            postings.groupBy("hash")
            .agg(
                F.count("*").alias("frequency"),
                F.min("id").alias("first_holder"),
                F.bit_xor(F.xxhash64("id")).alias("token"),
            )
            .filter(F.col("frequency") > 1)
            .write.parquet(f"{scratch_dir}/vocabulary")
        )
        vocabulary = spark.read.parquet(f"{scratch_dir}/vocabulary")
        token_key = ["frequency", "first_holder", "token"]
        window = (
            Window.partitionBy("id")
            .orderBy(*map(F.desc, token_key))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        # The prefix ends where the remaining tokens could not reach the threshold even if they all matched.
        prefix = F.filter(
            "path", lambda entry: 100 * entry["remaining"] >= percent * F.col("size")
        )
        ordered_sets = (
            lookup_join(
                postings, vocabulary, ["hash"], n_bytes=np.inf, counted_in="frequency"
            )
            .groupBy("id", *token_key)
            .agg(F.count("*").cast("int").alias("weight"))
            .withColumn("remaining", F.sum("weight").over(window))
            .groupBy("id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*token_key, "weight", "remaining"))
                ).alias("path")
            )
            .join(representatives.drop("digest"), "id")
            .select(
                "id",
                "size",
                "n_copies",
                "path.token",
                "path.weight",
                F.array_distinct(prefix["first_holder"]),
            )
            .toDF("id", "size", "n_copies", "tokens", "weights", "groups")
            .checkpoint()
        )

        # A member's load is its token count plus a fixed overhead that limits the number of members per block.
        load = F.size("tokens") + BLOCK_TOKENS // BLOCK_MEMBERS
        members = ordered_sets.select(
            "id", load.alias("load"), F.explode("groups").alias("group")
        )
        n_blocks = F.when(F.count("*") > 1, F.ceil(F.sum("load") / BLOCK_TOKENS))
        groups = members.groupBy("group").agg(n_blocks.alias("n_blocks")).dropna()
        # Every group key is a representative's id, so the representatives' size is an upper bound for the groups.
        assignments = lookup_join(members, groups, ["group"], n_bytes=n_bytes)
        assignments = assignments.withColumn(
            "block", F.pmod(F.xxhash64("id"), "n_blocks")
        )
        if count_links:
            links = _link_similar_sets(
                _replicate_to_tiles(assignments, "group", F.col("n_blocks")),
                ordered_sets,
                percent,
            )
        else:
            links = _find_spanning_links(assignments, ordered_sets, percent)
        labeled = _propagate_to_duplicates(
            candidates.select("id", "size", "digest"), representatives, n_bytes, links
        )
        unlinked = sets.filter(F.col("digest").isNull()).select("id", "size")
        all_documents = labeled.unionByName(
            unlinked, allowMissingColumns=True
        ).checkpoint()
    Location(spark, scratch_dir).erase()

    components = all_documents.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def _find_spanning_links(
    assignments: DataFrame, ordered_sets: DataFrame, percent: int
) -> DataFrame:
    """Find enough links to determine the exact components without comparing all pairs in a large cluster.

    The first pass compares each block of a group only with block 0, which is enough to connect a cluster of
    near duplicates. Further links within a component are redundant, so the second pass compares only the members
    outside each group's largest component, both with each other and with that component. If there are many,
    as when two clusters share a group, `_filter_cross_component_candidates` prunes both sides first.
    """
    links = _link_similar_sets(
        _replicate_to_tiles(assignments, "group", F.lit(1)), ordered_sets, percent
    )
    roots = connected_components(links.select("id", "root")).withColumn(
        "n_links", F.lit(None).cast("long")
    )
    large_group_members = (
        assignments.filter(F.col("n_blocks") > 1)
        .join(roots, "id", "left")
        .select("id", "load", "group", F.coalesce("root", "id").alias("root"))
        .checkpoint()
    )
    unresolved_groups, n_unresolved, n_bytes = _find_multi_component_groups(
        large_group_members
    )
    if n_unresolved and not unresolved_groups.filter(F.col("n_open") > 1).isEmpty():
        large_group_members = _filter_cross_component_candidates(
            large_group_members, ordered_sets, percent
        )
        unresolved_groups, n_unresolved, n_bytes = _find_multi_component_groups(
            large_group_members
        )
    if not n_unresolved:
        return roots
    id_hash = F.xxhash64("id")
    n_open = F.col("n_open")
    n_main = F.col("n_settled")
    block = F.when(
        F.col("root") == F.col("family"), n_open + F.pmod(id_hash, n_main)
    ).otherwise(F.pmod(id_hash, n_open))
    reassigned = lookup_join(
        large_group_members, unresolved_groups, ["group"], n_bytes=n_bytes
    )
    reassigned = reassigned.withColumns({"block": block, "n_blocks": n_open + n_main})
    return _link_similar_sets(
        _replicate_to_tiles(reassigned, "group", n_open), ordered_sets, percent
    ).unionByName(roots)


def _find_multi_component_groups(members: DataFrame) -> SizedDataFrame:
    """Return the groups that contain more than one component.

    ``family`` is the largest component; ``n_open`` and ``n_settled`` count the blocks outside and inside it.
    """
    return materialize_with_size(
        members.groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(F.struct("load", "root"))["root"].alias("family"),
            F.ceil((F.sum("load") - F.max("load")) / BLOCK_TOKENS).alias("n_open"),
            F.ceil(F.max("load") / BLOCK_TOKENS).alias("n_settled"),
        )
        .filter(F.col("n_open") > 0)
    )


def _filter_cross_component_candidates(
    members: DataFrame, ordered_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep the ``members`` that could link to a member of another component.

    Such a pair can overlap only in tokens shared across components. Its union includes all of one set plus the
    shingles exclusive to the other set's component, whose count is bounded below by the minimum in the group.
    """
    tokens = members.select("id", "root").distinct().join(ordered_sets, "id")
    tokens = tokens.select(
        "id",
        "root",
        "size",
        F.inline(F.arrays_zip("tokens", "weights")).alias("token", "weight"),
    )
    shared_tokens = (
        tokens.groupBy("token")
        .agg((F.min("root") != F.max("root")).alias("contested"))
        .filter("contested")
    )
    overlaps = (
        lookup_join(tokens, shared_tokens, ["token"])
        .groupBy("id", "size")
        .agg(F.sum("weight").alias("reach"))
    )
    scored = members.join(overlaps, "id").checkpoint()
    min_exclusive = scored.groupBy("group").agg(
        F.min(F.col("size") - F.col("reach")).alias("kept")
    )
    is_candidate = 100 * F.col("reach") >= percent * (F.col("size") + F.col("kept"))
    return (
        lookup_join(scored, min_exclusive, ["group"])
        .filter(is_candidate)
        .select(*members.columns)
    )


def _link_similar_sets(
    tiles: DataFrame, ordered_sets: DataFrame, percent: int
) -> DataFrame:
    """Attach each member's token set and run the similarity join within each tile."""
    # Prepend earlier groups to each path as VETO tokens, so a pair is linked only in the first group it shares.
    earlier_groups = F.sort_array(
        F.filter("groups", lambda group: group < F.col("group"))
    )
    return (
        tiles.join(ordered_sets, "id")
        .withColumn("tokens", F.concat(earlier_groups, "tokens"))
        .withColumn(
            "weights",
            F.concat(F.array_repeat(F.lit(VETO), F.size(earlier_groups)), "weights"),
        )
        .drop("groups")
        .groupBy("group", "low_block", "high_block")
        .applyInArrow(lambda tile: _join_tile_sets(tile, percent), LINKS_SCHEMA)
        .checkpoint()
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text, and the per-text bounds."""
    words = split_words(*text_bytes(pc.ascii_lower(texts)))
    # Zero-pad each text so that windows never cross into the next text and a short text still fills one window.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    windows = window_hashes(padded, width)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    shingles = np.concatenate(
        [
            np.sort(windows[start : start + n])
            for start, n in zip(starts, counts, strict=True)
        ]
    )
    unique_indices = run_bounds(run_indices(bounds_from_lengths(counts)), shingles)[:-1]
    return shingles[unique_indices], np.searchsorted(
        unique_indices, bounds_from_lengths(counts)
    )


def _join_tile_sets(tile: pa.Table, percent: int) -> pa.Table:
    """Link the similar sets in a tile, excluding pairs that share a VETO token."""
    stored, probes = _sides(tile)
    sizes = tile["size"].to_numpy()
    bounds = bounds_from_lengths(pc.list_value_length(tile["tokens"]).to_numpy())
    vocabulary, codes = np.unique(
        pc.list_flatten(tile["tokens"]).to_numpy(), return_inverse=True
    )
    weights = np.zeros(len(vocabulary), np.int64)
    weights[codes] = pc.list_flatten(tile["weights"]).to_numpy()

    paths = np.split(codes, bounds[1:-1])
    stored = np.array(
        sorted(stored, key=lambda member: paths[member].tobytes()), np.int64
    )
    linked = np.zeros((len(stored), len(probes)), bool)
    chunk_size = max(MAX_PROBE_CELLS // len(vocabulary), 1)
    for start in range(0, len(probes) if len(stored) else 0, chunk_size):
        chunk = slice(start, start + chunk_size)
        linked[:, chunk] = _probe_trie(
            paths, sizes, weights, stored, probes[chunk], percent
        )
    return _summarize_links(tile, stored, probes, linked)


def _probe_trie(
    paths: list[np.ndarray],
    sizes: np.ndarray,
    weights: np.ndarray,
    stored: np.ndarray,
    probes: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a boolean matrix of matches between the ``stored`` sets (rows) and the ``probes`` (columns).

    The stored paths are sorted, so they form an implicit trie: a node is a range of paths with a common
    prefix. All probes traverse it together. A probe's overlap with a node is computed once for the whole
    subtree, and the probe is pruned when even the largest remaining weight could not supply the overlap
    required by the subtree's smallest set.
    """
    match_weights = weights.clip(0)
    max_overlap = np.array([match_weights[path].sum() for path in paths])
    has_token = np.zeros((len(weights), len(probes)), bool)
    for column, probe in enumerate(probes):
        has_token[paths[probe], column] = True

    def meets_threshold(
        overlap: np.ndarray, size: int, columns: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= percent * (size + sizes[probes[columns]] - overlap)

    linked = np.zeros((len(stored), len(probes)), bool)
    stack = [
        (0, len(stored), 0, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
    ]
    while stack:
        low, high, depth, consumed, columns, overlap = stack.pop()
        first = paths[stored[low]]
        last = paths[stored[high - 1]]
        subtree = stored[low:high]
        mismatches = np.flatnonzero(
            first[depth : len(last)] != last[depth : len(first)]
        )
        end = depth + mismatches[0] if len(mismatches) else len(first)
        edge = first[depth:end]
        overlap, consumed = (
            overlap + weights[edge] @ has_token[edge][:, columns],
            consumed + match_weights[edge].sum(),
        )

        upper_bound = np.minimum(
            overlap + max_overlap[subtree].max() - consumed,
            max_overlap[probes[columns]],
        )
        is_candidate = meets_threshold(upper_bound, sizes[subtree].min(), columns)
        columns, overlap = columns[is_candidate], overlap[is_candidate]
        if not len(columns):
            continue
        for next_token, rows in groupby(
            range(low, high), lambda row: paths[stored[row]][end : end + 1].tobytes()
        ):
            rows = list(rows)
            if next_token:
                stack.append((rows[0], rows[-1] + 1, end, consumed, columns, overlap))
            else:
                for row in rows:
                    linked[row, columns] = meets_threshold(
                        overlap, sizes[stored[row]], columns
                    )
    return linked


def cosine_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    n_trees: int = 8,
    leaf_size: int = 512,
    spill: float = 0.3,
    n_rounds: int = 4,
) -> DataFrame:
    """Cluster ``embeddings`` (vec_id, embedding) by cosine similarity, using a forest of random-projection trees.

    A node splits its vectors near their median along a random direction. Vectors close to the split go to both
    children: ``spill`` sets that margin, as a fraction of the typical projected distance of a pair at the
    ``threshold``. Nodes are split until they hold about ``leaf_size`` vectors. A dense cluster that no split can
    shrink is compared exhaustively, in tiles. Similarities are computed exactly, in double precision, so there are
    no false positives. A pair is missed only if every tree separates it. About 4% of splits separate a pair right
    at the threshold, and more do if all vectors share a direction; add trees for billions of vectors.

    Each vector is shuffled to all of its leaves, which replicates the table many times. Leaves are therefore
    compared in ``n_rounds`` rounds, with only one round's copies on disk at a time. This does not affect the result.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of directly linked vectors, including exact
    duplicates) and ``component_id`` (the minimum id in the component). A vector that is null, empty or zero, or has
    a null or non-finite element, is never linked, nor are vectors of different lengths. Null and duplicate
    ids are handled by `deduplicate_by_id`; other columns are ignored. The threshold is inclusive, and
    empty input returns no rows.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    ).toDF("id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < np.inf)
    valid_rows = rows.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )

    def add_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "digest", pa.array(map(xxhash.xxh3_128_digest, values), pa.binary())
            )

    with early_shuffle_cleanup(spark):
        valid_rows = valid_rows.mapInArrow(
            add_digest, f"{rows.schema.toDDL()}, digest binary"
        ).checkpoint()
        representatives, _, n_bytes = materialize_with_size(
            valid_rows.groupBy("digest").agg(
                F.min("id").alias("id"), F.count("*").alias("n_copies")
            )
        )
        vectors = (
            valid_rows.drop("digest")
            .join(representatives.drop("digest"), "id")
            .checkpoint()
        )

        members = assign_forest_leaves(
            vectors, n_trees, leaf_size, spill * sqrt(2 - 2 * threshold)
        )
        sizes = members.groupBy("node").agg(
            F.ceil(F.count("*") / BLOCK_MEMBERS).alias("n_blocks")
        )
        large_leaves, _, large_leaves_bytes = materialize_with_size(
            sizes.filter(F.col("n_blocks") > 1)
        )
        leaves_by_id = members.groupBy("id").agg(F.collect_list("node").alias("leaves"))
        leaf_vectors = (
            vectors.join(leaves_by_id, "id")
            .checkpoint()
            .withColumn("node", F.explode("leaves"))
        )
        links_by_round = []
        for round_index in range(n_rounds):
            round_vectors = leaf_vectors.filter(
                F.pmod("node", F.lit(n_rounds)) == round_index
            )
            assignments = (
                lookup_join(
                    round_vectors,
                    large_leaves,
                    ["node"],
                    "left",
                    n_bytes=large_leaves_bytes,
                )
                .fillna({"n_blocks": 1})
                .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
                .withColumn(
                    "leaves", F.filter("leaves", lambda leaf: leaf < F.col("node"))
                )
            )
            links_by_round.append(
                _replicate_to_tiles(
                    assignments,
                    "node",
                    F.col("n_blocks"),
                    "embedding",
                    "n_copies",
                    "leaves",
                )
                .groupBy("node", "low_block", "high_block")
                .applyInArrow(
                    lambda tile: _link_similar_vectors(tile, threshold), LINKS_SCHEMA
                )
                .checkpoint()
            )
        links = reduce(lambda acc, df: acc.union(df), links_by_round)
        labeled = _propagate_to_duplicates(
            valid_rows.select("id", "digest"), representatives, n_bytes, links
        )

    return rows.join(labeled, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def assign_forest_leaves(
    vectors: DataFrame, n_trees: int, leaf_size: int, margin: float
) -> DataFrame:
    """Assign valid ``vectors`` (id, embedding) to leaves, returning one (id, node) row per assignment.

    Each pass counts the vectors in unfinished nodes, samples each oversized node to choose its next levels of splits,
    and routes its vectors through them. Every split shrinks its node, so the pass count is logarithmic in table size.
    """
    vectors = vectors.select("id", "embedding")
    roots = F.array(
        *(F.xxhash64(F.lit(tree), F.size("embedding")) for tree in range(n_trees))
    )
    frontier = vectors.select(
        "id", F.explode(roots).alias("node"), F.lit(False).alias("is_leaf")
    )
    finished = frontier.limit(0)
    while True:
        sizes = frontier.filter(~F.col("is_leaf")).groupBy("node").count()
        oversized, n_oversized, n_bytes = materialize_with_size(
            sizes.filter(F.col("count") > leaf_size)
        )
        if not n_oversized:
            return finished.unionByName(frontier).drop("is_leaf").checkpoint()
        with_counts = lookup_join(
            frontier, oversized, ["node"], "left", n_bytes=n_bytes
        )
        finished = finished.unionByName(
            with_counts.filter(F.isnull("count")).drop("count")
        )
        to_split = with_counts.filter(F.isnotnull("count")).join(vectors, "id")
        splits = (
            to_split.filter(F.pmod(F.xxhash64("id", "node"), "count") < SAMPLE_SIZE)
            .groupBy("node")
            .applyInArrow(
                lambda sample: _choose_splits(sample, leaf_size, margin),
                "node long, count long, cuts binary",
            )
        )
        joined = lookup_join(
            to_split.select("id", "node", "embedding"),
            splits,
            ["node"],
            counted_in="count",
        )
        frontier = joined.mapInArrow(
            partial(_route_vectors, margin), "id long, node long, is_leaf boolean"
        ).checkpoint()


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows. Scaling by the largest magnitude first avoids overflow."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(4)
def _projection_directions(dimension: int) -> np.ndarray:
    return np.random.default_rng(dimension).standard_normal((N_DIRECTIONS, dimension))


def _child_node_ids(left_parents: np.ndarray, right_parents: np.ndarray) -> np.ndarray:
    """Return the left child ids of ``left_parents``, followed by the right child ids of ``right_parents``.

    A node's id also determines its projection direction.
    """
    return mix_hash(
        np.concatenate(
            [left_parents + HASH_MULTIPLIER, right_parents - HASH_MULTIPLIER]
        )
    )


def _choose_splits(sample: pa.Table, leaf_size: int, margin: float) -> pa.Table:
    """Choose the split values for one node's subtree, stored in level order from index 1.

    Each split is the quantile that minimizes the remaining comparisons. That is close to the median, unless a
    dense cluster there would spill into both children.
    """
    vectors = _normalize_vectors(sample["embedding"])
    weight = sample["count"][0].as_py() / len(sample)
    splits = np.full(1 << PASS_LEVELS, UNDECIDED, np.float16)
    stack = [(1, sample["node"][:1].to_numpy().view(np.uint64), np.arange(len(sample)))]
    while stack:
        slot, node, rows = stack.pop()
        if slot >= len(splits) or (weight > 1 and len(rows) < MIN_SAMPLE_SIZE):
            continue
        splits[slot] = LEAF
        if weight * len(rows) <= leaf_size:
            continue
        proj = (
            vectors[rows]
            @ _projection_directions(vectors.shape[1])[node[0] % N_DIRECTIONS]
        )
        candidates = np.sort(proj)[len(rows) * np.arange(1, 16) // 16].astype(
            np.float16
        )
        distances = proj - candidates[:, None]
        left = distances <= margin
        right = distances >= -margin
        costs = left.mean(axis=1) ** 2 + right.mean(axis=1) ** 2
        if costs.min() <= MAX_WORK_LEFT:
            best = costs.argmin()
            children = _child_node_ids(node, node)
            splits[slot] = candidates[best]
            stack += [
                (2 * slot, children[:1], rows[left[best]]),
                (2 * slot + 1, children[1:], rows[right[best]]),
            ]
    return (
        sample.select(["node", "count"])
        .slice(0, 1)
        .append_column("cuts", pa.array([splits.tobytes()]))
    )


def _route_vectors(
    margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each vector down its node's subtree, as far as the split values in ``cuts`` are defined."""
    for batch in batches:
        for dimension in pc.unique(
            pc.list_value_length(batch["embedding"])
        ).to_pylist():
            same_dimension = batch.filter(
                pc.equal(pc.list_value_length(batch["embedding"]), dimension)
            )
            for chunk in pa.Table.from_batches([same_dimension]).to_batches(
                max_chunksize=1024
            ):
                vectors = _normalize_vectors(chunk["embedding"])
                splits = text_bytes(chunk["cuts"])[0].view(np.float16)
                rows = np.arange(len(chunk))
                nodes = chunk["node"].to_numpy().view(np.uint64)
                splits = splits.reshape(len(chunk), -1)
                slots = np.ones(len(chunk), np.int64)
                while len(rows):
                    # Slot 0 is always UNDECIDED, so nodes deeper than this pass are mapped to it.
                    split = splits[rows, slots * (slots < splits.shape[1])]
                    done = np.isinf(split)
                    output_columns = [
                        chunk["id"].take(rows[done]),
                        nodes[done].view(np.int64),
                        split[done] == LEAF,
                    ]
                    yield pa.record_batch(output_columns, ["id", "node", "is_leaf"])
                    rows = rows[~done]
                    nodes = nodes[~done]
                    slots = slots[~done]
                    proj = np.einsum(
                        "ij,ij->i",
                        vectors[rows],
                        _projection_directions(dimension)[nodes % N_DIRECTIONS],
                    )
                    left = proj - split[~done] <= margin
                    right = proj - split[~done] >= -margin
                    rows = np.concatenate([rows[left], rows[right]])
                    nodes = _child_node_ids(nodes[left], nodes[right])
                    slots = np.concatenate([2 * slots[left], 2 * slots[right] + 1])


def _link_similar_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Link the similar vectors in a tile, excluding pairs that also share one of their earlier ``leaves``."""
    left, right = _sides(tile)
    vectors = _normalize_vectors(tile["embedding"])
    linked = (vectors[left] @ vectors[right].T >= threshold) & (left[:, None] != right)
    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))

    earlier_leaves = (
        tile["leaves"]
        .take(np.concatenate([left[rows], right[columns]]))
        .combine_chunks()
    )
    leaves, codes = np.unique(earlier_leaves.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(earlier_leaves), len(leaves)), np.float32)
    membership[pc.list_parent_indices(earlier_leaves).to_numpy(), codes] = 1
    linked[np.ix_(rows, columns)] &= (
        membership[: len(rows)] @ membership[len(rows) :].T == 0
    )
    return _summarize_links(tile, left, right, linked)


def _replicate_to_tiles(
    members: DataFrame, key: str, n_open: Column, *extra_cols: str
) -> DataFrame:
    """Replicate each group member to every tile that includes its ``block``, one of the group's ``n_blocks``.

    The first ``n_open`` blocks are paired with every block, including themselves. The rest are paired only with
    those. Of a member's other columns, only ``extra_cols`` are retained.
    """
    n_tiles = F.when(F.col("block") < n_open, F.col("n_blocks")).otherwise(n_open)
    return (
        members.select(
            key,
            "id",
            "block",
            *extra_cols,
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
        )
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("other")
    )


def _sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which may be the same block."""
    blocks, low, high = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    return np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)


def _summarize_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> pa.Table:
    """Return one row per linked member, with its link count and the minimum id of its component within the tile."""
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    if tile["low_block"][0] == tile["high_block"][0]:
        linked = linked & (left[:, None] < right)
    rows, columns = np.nonzero(linked)
    first, second = left[rows], right[columns]
    n_links = np.bincount(first, n_copies[second], len(ids)) + np.bincount(
        second, n_copies[first], len(ids)
    )

    sorted_ids, codes = np.unique(ids, return_inverse=True)
    roots = _union_find(len(ids), codes[first], codes[second])
    summary = pa.table(
        {
            "id": ids,
            "n_links": n_links.astype(np.int64),
            "root": sorted_ids[roots[codes]],
        }
    )
    return summary.filter(n_links > 0)


def _union_find(n_nodes: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component.

    Repeatedly attaches each root to its smallest adjacent root, then applies path compression.
    """
    roots = np.arange(n_nodes)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[first] != roots[second]
        first = roots[first[unmerged]]
        second = roots[second[unmerged]]
    return roots


def _propagate_to_duplicates(
    rows: DataFrame, representatives: DataFrame, n_bytes: int, links: DataFrame
) -> DataFrame:
    """Replace each row's ``digest`` with the ``component_id`` and ``n_links`` of its representative.

    ``n_bytes`` is the size of ``representatives``, an upper bound on the size of the lookup table.
    """
    components_by_digest = (
        representatives.join(
            links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(connected_components(links.select("id", "root")), "id", "left")
        .select(
            "digest",
            F.coalesce("root", "id").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    return lookup_join(rows, components_by_digest, ["digest"], n_bytes=n_bytes).drop(
        "digest"
    )


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Map each ``id`` in the two-column ``edges`` to its component's minimum id, ``root``. Roots get no row.

    Edges point from the larger id to the smaller. Each task first contracts its own edges into stars, about
    ``edges_per_task`` at a time, without a shuffle. Two steps then alternate until the stars of all tasks have
    merged, which takes few rounds even for long chains (Kiveris et al., 2014). The small-star step connects a
    node's smaller neighbours to the smallest of them. The large-star step replaces each edge's smaller endpoint
    with that endpoint's minimum neighbour. Neither step collects an adjacency list, and hot nodes are salted.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered, n_buffered = [batch], len(batch)
            while (
                n_buffered < edges_per_task
                and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
                n_buffered += len(batch)
            endpoints = np.concatenate(
                [
                    chunk[name].to_numpy()
                    for name in ("id", "root")
                    for chunk in buffered
                ]
            )
            ids, codes = np.unique(endpoints, return_inverse=True)
            roots = ids[_union_find(len(ids), codes[:n_buffered], codes[n_buffered:])]
            yield pa.record_batch(
                {"id": ids[ids != roots], "root": roots[ids != roots]}
            )

    ensure_checkpoint_dir(edges.sparkSession)
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    edges = (
        edges.coalesce(edges.count() // edges_per_task + 1)
        .select(F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("root"))
        .filter(F.col("id") != F.col("root"))
        .mapInArrow(contract_edges, "id long, root long")
        .checkpoint()
    )
    while True:
        # The graph has converged to a forest of stars when no edge's larger endpoint appears in another edge.
        unconverged_nodes = (
            edges.select(F.posexplode(F.array("id", "root")).alias("end", "node"))
            .groupBy("node")
            .agg(
                F.count("*").alias("n_edges"),
                F.bool_or(F.col("end") == 0).alias("is_upper"),
            )
            .filter((F.col("n_edges") > 1) & F.col("is_upper"))
        )
        if unconverged_nodes.isEmpty():
            return edges
        min_roots = edges.groupBy("id").agg(F.min("root").alias("least"))
        source_id = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(
            F.col("root")
        )
        edges = lookup_join(edges, min_roots, ["id"]).select(
            source_id.alias("id"), F.col("least").alias("root")
        )
        next_roots = edges.groupBy("id").agg(F.min("root")).toDF("root", "onward")
        edges = (
            lookup_join(edges, next_roots, ["root"], "left")
            .select("id", F.coalesce("onward", "root").alias("root"))
            .distinct()
            .checkpoint()
        )
