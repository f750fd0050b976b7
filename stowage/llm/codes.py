"""Compress embeddings to one byte per subvector using product quantization (Jégou et al., 2011).

Components are first converted to integers, so sums, distances and ties are exact and results do not depend on
partitioning. Each subvector is assigned to its nearest centroid (codebook entry) using a geometric near-neighbour
access tree, or GNAT (Brin, 1995). Training shuffles only each task's partial sums per centroid, never the vectors.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.repeats import deduplicate_by_id
from stowage.llm.texts import pack_runs, text_bytes
from stowage.operators.joins import lookup_join
from stowage.scratch import materialize

# Maximum number of pivots (split points) per tree node.
DEGREE = 16

# Number of vectors searched at a time, which bounds a task's memory usage.
BLOCK_ROWS = 4096


class Codebooks(NamedTuple):
    """Integer ``entries`` indexed by (subspace, centroid, component). Component x is quantized to floor(scale * x)."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Split ``vectors`` into integer subvectors, indexed by (subspace, row, component)."""
        values = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        ).astype(np.int64)
        return values.reshape(len(vectors), len(self.entries), -1).swapaxes(0, 1)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to four bytes, and return its code, quantization error and its label's total error."""
    embeddings = deduplicate_by_id(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    codebooks = train_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = encode_vectors(embeddings, codebooks).select(
        "vec_id", "code", "error", F.struct("label").alias("label")
    )
    encoded = materialize(encoded)
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(
            F.lit(",".join(map(str, codebooks.entries.ravel().tolist()))), 256
        ).alias("codebooks_sha256"),
    )


def train_codebooks(
    embeddings: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    n_rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit one codebook for each of the ``n_parts`` equal-sized subspaces of ``embeddings`` (vec_id, embedding).

    Centroids are initialized from the vectors with the lowest ids, with ties broken by vector and null ids last.
    Each iteration scans all vectors once and updates every non-empty cluster's centroid to the mean of its
    subvectors, rounded down. All rows are used, including duplicates, except those `encode_vectors` would drop.
    The dimension is the most common vector length divisible by ``n_parts``, with ties going to the shorter one.
    If there are no vectors, the codebooks are empty.
    """
    if not 0 < n_entries <= 256:
        raise ValueError(
            "a codebook has from 1 to 256 entries, so that an index fits a byte"
        )
    size = F.size("embedding")
    valid = embeddings.select("vec_id", "embedding").filter(
        (size > 0) & (size % n_parts == 0) & _components_within_limit(np.inf)
    )
    size_mode = (
        valid.groupBy(size.alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    codebooks = Codebooks(
        np.empty(
            (n_parts, 0, size_mode["size"] // n_parts if size_mode else 1), np.int64
        ),
        scale,
    )
    encodable = embeddings.select("vec_id", "embedding").filter(
        _is_encodable(codebooks)
    )
    initial_vectors = (
        encodable.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    if not len(initial_vectors):
        return codebooks
    codebooks = codebooks._replace(
        entries=codebooks.parts_of(initial_vectors["embedding"].combine_chunks())
    )
    for _ in range(n_rounds):
        codebooks = _update_centroids(encodable.select("embedding"), codebooks)
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each ``embedding``'s ``code`` (one byte per subvector) and ``error`` (the sum of squared distances).

    Ties go to the lower centroid index. A row is dropped if its vector is null, does not match the codebook
    dimension, or has a component that is null, non-finite, or large enough that the error could overflow 64 bits
    (about 185,000 for 64 components at the default scale). Duplicate rows are preserved, and existing ``code`` and
    ``error`` columns are overwritten. Returns no rows if the input or the codebooks are empty.
    """

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [Gnat.over(centroids) for centroids in codebooks.entries]
        for vectors in batches:
            matches = [
                tree.nearest(subvecs)
                for tree, subvecs in zip(
                    trees, codebooks.parts_of(vectors), strict=True
                )
            ]
            indexes, errors = np.stack(matches, axis=-1)
            codes = pack_runs(
                indexes.astype(np.uint8).ravel(),
                np.arange(len(vectors) + 1) * len(trees),
            )
            yield pa.record_batch(
                {"code": codes, "error": errors.sum(axis=1)}
            ).to_struct_array()

    return (
        embeddings.filter(_is_encodable(codebooks) & F.lit(codebooks.entries.size > 0))
        .withColumn("code", encode("embedding"))
        .withColumns({"code": F.col("code.code"), "error": F.col("code.error")})
    )


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or overwrite ``decoded``, the vector reconstructed from each ``code``. Null codes decode to null.

    Each integer centroid component maps to the midpoint of its quantization interval.
    """

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes, bounds = text_bytes(codes)
        n_parts, _, subvec_dim = codebooks.entries.shape
        values = (
            codebooks.entries[np.arange(n_parts), indexes.reshape(-1, n_parts)].ravel()
            + 0.5
        ) / codebooks.scale
        return pa.ListArray.from_arrays(
            (bounds * subvec_dim).astype(np.int32), values, mask=codes.is_null()
        )

    return encoded.withColumn("decoded", decode("code"))


def _components_within_limit(limit: float) -> Column:
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    return F.forall("embedding", lambda value: F.abs(value) < limit)


def _is_encodable(codebooks: Codebooks) -> Column:
    max_component = isqrt((2**63 - 1) // codebooks.dimension) // 2 - 2
    return (F.size("embedding") == codebooks.dimension) & _components_within_limit(
        max_component / codebooks.scale
    )


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. The driver collects one row per component of each assigned centroid."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = [Gnat.over(centroids) for centroids in codebooks.entries]
        totals, counts = np.zeros((2, *codebooks.entries.shape), np.int64)
        for batch in batches:
            for subspace, subvecs in enumerate(codebooks.parts_of(batch["embedding"])):
                indexes, _ = trees[subspace].nearest(subvecs)
                np.add.at(totals[subspace], indexes, subvecs)
                counts[subspace] += np.bincount(indexes, minlength=counts.shape[1])[
                    :, None
                ]
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells, "total": totals.flat[cells], "count": counts.flat[cells]}
        )

    # Per-task sums fit in 64 bits, but the global sum could overflow.
    total = F.sum(F.col("total").cast("decimal(20,0)"))
    count = F.sum("count")
    means = (
        vectors.mapInArrow(compute_partial_sums, "cell long, total long, count long")
        .groupBy("cell")
        .agg(F.call_function("div", total - F.pmod(total, count), count).alias("mean"))
        .toArrow()
    )
    centroids = codebooks.entries.copy()
    centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return codebooks._replace(entries=centroids)


class Gnat:
    """A GNAT node with well-separated pivots, each with a subtree of the entries nearest to it.

    For each pivot and subtree, the node stores the range of distances from the pivot to the subtree's entries.
    By the triangle inequality, a query's distances to the pivots then give a lower bound on its distance to each
    subtree. Bounds are integers, rounded conservatively so that no candidate subtree is pruned. The nearest entry
    is always selected by exact squared distance.
    """

    def __init__(self, entries: np.ndarray, indexes: np.ndarray):
        pivots = np.arange(len(entries))
        if len(entries) > DEGREE:
            pivots, min_sq_dists = [0], np.iinfo(np.int64).max
            while len(pivots) < DEGREE:
                min_sq_dists = np.minimum(
                    min_sq_dists, _squared_distances(entries[pivots[-1:]], entries)[0]
                )
                pivots.append(min_sq_dists.argmax())
            pivots = np.sort(pivots)
        self._points = entries[pivots]
        self._indexes = indexes[pivots]
        self._subtrees = []

        entries = np.delete(entries, pivots, axis=0)
        indexes = np.delete(indexes, pivots)
        sq_dists = _squared_distances(self._points, entries)
        nearest = sq_dists.argmin(axis=0)
        dists = _integer_sqrt(sq_dists)
        for pivot in np.unique(nearest):
            mask = nearest == pivot
            low = dists[:, mask].min(axis=1, keepdims=True)
            high = dists[:, mask].max(axis=1, keepdims=True) + 1
            self._subtrees.append(
                (pivot, low, high, Gnat(entries[mask], indexes[mask]))
            )

    @classmethod
    def over(cls, entries: np.ndarray) -> "Gnat":
        """Build the tree for a codebook. Duplicate entries are skipped, since ties always go to the first one."""
        unique_indexes = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        return cls(entries[unique_indexes], unique_indexes)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest entry. Ties go to the lowest index."""
        indexes, sq_dists = np.full((2, len(queries)), np.iinfo(np.int64).max)
        for start in range(0, len(queries), BLOCK_ROWS):
            self._search(
                queries,
                np.arange(start, min(start + BLOCK_ROWS, len(queries))),
                indexes,
                sq_dists,
            )
        return indexes, sq_dists

    def _search(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        indexes: np.ndarray,
        sq_dists: np.ndarray,
    ) -> None:
        """Update the best ``indexes`` and ``sq_dists`` in place for the queries in ``rows``."""
        pivot_sq_dists = _squared_distances(self._points, queries[rows])
        nearest = pivot_sq_dists.argmin(axis=0)
        min_sq = pivot_sq_dists.min(axis=0)
        improved = (min_sq < sq_dists[rows]) | (
            (min_sq == sq_dists[rows]) & (self._indexes[nearest] < indexes[rows])
        )
        indexes[rows[improved]], sq_dists[rows[improved]] = (
            self._indexes[nearest[improved]],
            min_sq[improved],
        )
        if not self._subtrees:
            return

        dists = _integer_sqrt(pivot_sq_dists)
        lower_bounds = [
            np.maximum(dists - high, low - 1 - dists).max(axis=0)
            for _, low, high, _ in self._subtrees
        ]
        # Search the nearest pivot's subtree first, since a match there prunes the most.
        for is_first_pass in (True, False):
            for (pivot, _, _, subtree), lower_bound in zip(
                self._subtrees, lower_bounds, strict=True
            ):
                # A subtree whose lower bound equals the best distance may still contain a tie with a lower index.
                active_rows = rows[
                    ((nearest == pivot) == is_first_pass)
                    & (lower_bound.clip(0) ** 2 <= sq_dists[rows])
                ]
                if len(active_rows):
                    subtree._search(queries, active_rows, indexes, sq_dists)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact pairwise squared distances between ``points`` (rows) and ``others`` (columns)."""
    points_sq = np.einsum("ij,ij->i", points, points)
    others_sq = np.einsum("ij,ij->i", others, others)
    # Matrix multiplication is several times faster in float64 than in int64, and exact if no sum can exceed 2**53.
    dtype = (
        np.float64
        if max(points_sq.max(), others_sq.max(initial=0)) < 2**53
        else np.int64
    )
    return (
        points_sq[:, None]
        + others_sq
        - 2 * (points.astype(dtype) @ others.astype(dtype).T).astype(np.int64)
    )


def _integer_sqrt(values: np.ndarray) -> np.ndarray:
    """Return square roots rounded down. Floating-point roots can be off by one, so they are corrected as integers."""
    roots = np.sqrt(values).astype(np.int64)
    return roots - (roots**2 > values) + ((roots + 1) ** 2 <= values)
