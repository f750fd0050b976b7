"""Remove passages that already occur earlier in the corpus, at word or byte level.

The word-level job compacts a de Bruijn graph, and the byte-level job sorts suffixes by prefix doubling.
Both are exact. Both first exclude duplicate documents from the search and reduce the rest to *candidate
spans* that may contain a repeat. To find these, each window is represented by its minimizer, the minimum
hash of the shorter n-grams inside it. Equal windows have equal minimizers, and adjacent windows usually
share one, so few need to be shuffled. A window whose minimizer occurs nowhere else cannot repeat.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.repeats import (
    BUCKETS_PER_TASK,
    HashedSpans,
    early_shuffle_cleanup,
    deduplicate_by_id,
    find_repeated_spans,
)
from stowage.llm.texts import (
    HASH_MULTIPLIER,
    bounds_from_lengths,
    run_indices,
    pack_runs,
    remaining_in_run,
    run_bounds,
    slice_batches,
    split_words,
    text_bytes,
    unpack_runs,
    window_hashes,
)
from stowage.operators.joins import lookup_join
from stowage.scratch import new_scratch_path
from stowage.sources.catalog import Namespace
from stowage.sources.location import Location
from stowage.sources.parquet import estimate_sort_tasks

# Approximate size of a word, including its trailing space. Only used to size buckets.
BYTES_PER_WORD = 6

# Maximum number of windows in a minimizer span, so that its length fits in two bytes.
MAX_WINDOWS_PER_SPAN = 1 << 14

# Candidate spans are split into pieces of at most PIECE_WINDOWS windows, which are grouped into blocks of at
# most BLOCK_BYTES bytes. Three offsets within a block can be packed into one long.
PIECE_WINDOWS, BLOCK_BYTES = 512, 1 << 20

# The initial ranks are the raw bytes, as many as fit in a non-negative long.
SEED_BYTES = 7

# Sentinel rank for a prefix that is known to occur only once and needs no further sorting.
UNIQUE = -1

# Target number of suffixes per range partition, and size limits for the sample used to pick range boundaries.
SUFFIXES_PER_RANGE = 1 << 20
SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 1 << 21


def deduplicated_words(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Remove previously seen word windows, and return each document's counts and a digest of the remaining text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_words(documents, window).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256")
    )


def deduplicated_bytes(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove byte windows found in an earlier document, and return counts and a digest of the remaining bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_bytes(documents, window).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_words(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier, ordered by ``doc_id`` and then position.

    Each window is an edge in a de Bruijn graph, from the node for its first ``window - 1`` words to the node
    for its last, and a candidate span is a walk. A walk cannot branch between two junctions, so those edges
    are compacted into one path, which repeats either in full or not at all. Paths are then compared
    by the words at their source positions, so a node hash collision never causes a false removal.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word
    offsets, and the space-joined ``kept_words``. A null or empty text has no words, and a text shorter than
    the window is kept in full. Null and duplicate ids are handled by `deduplicate_by_id`; other columns
    are ignored. Empty input returns no rows. Long texts are searched in full, so a task needs memory of
    tens of times the text size.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    spark = documents.sparkSession
    scratch_dir = new_scratch_path(spark, "repeated_words")
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    ngram_size = window - window // 3

    def find_word_minimizers(batch: pa.Array) -> HashedSpans:
        words = split_words(*text_bytes(batch))
        return _minimizer_spans(
            window_hashes(words.hashes(), ngram_size), words.bounds, ngram_size, window
        )

    def extract_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(*text_bytes(batch["text"]))
            nodes = window_hashes(words.hashes(), window - 1).view(np.int64)
            rows = pc.list_parent_indices(batch["spans"]).to_numpy()
            spans = batch["spans"].flatten()
            starts = spans.field("start").to_numpy()
            stops = spans.field("stop").to_numpy()
            offsets = words.bounds[rows] + starts
            n_edges = stops - starts
            word_strings = words.vocabulary.cast(pa.string()).take(words.codes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "nodes": _slices_to_list_array(
                        pa.array(nodes), offsets, n_edges + 1
                    ),
                    "words": _slices_to_list_array(
                        word_strings, offsets, n_edges + window - 1
                    ),
                }
            )

    with early_shuffle_cleanup(spark):
        doc_metadata = _flag_exact_duplicates(texts).checkpoint()
        bytes_per_span = BYTES_PER_WORD * (window - ngram_size + 2) // 2
        candidates = _find_candidate_spans(
            texts,
            doc_metadata,
            find_word_minimizers,
            bytes_per_span,
            within_documents=True,
        )
        walks = candidates.mapInArrow(
            extract_walks,
            "doc_id long, start int, nodes array<long>, words array<string>",
        )
        walks.write.parquet(f"{scratch_dir}/walks", compression="zstd")
        walks = spark.read.parquet(f"{scratch_dir}/walks")

        # A junction is a node visited more than once where walks branch, merge, start or end.
        step = F.col("step")
        prev_node = F.get("nodes", step - 1)
        next_node = F.get("nodes", step + 1)
        (
            walks.select("nodes", F.posexplode("nodes").alias("step", "node"))
            .groupBy("node")
            .agg(
                F.count("*").alias("n_visits"),
                (
                    F.min(F.xxhash64(prev_node, next_node))
                    != F.max(F.xxhash64(prev_node, next_node))
                ).alias("branches"),
                F.bool_or(prev_node.isNull() | next_node.isNull()).alias("ends_a_walk"),
            )
            .filter(
                (F.col("n_visits") > 1) & (F.col("branches") | F.col("ends_a_walk"))
            )
            .select("node")
            .write.parquet(f"{scratch_dir}/junctions")
        )

        # Split each walk at its junctions, and hash the source words of each path between consecutive junctions.
        visits = walks.select(
            "doc_id", "start", F.posexplode("nodes").alias("step", "node")
        )
        junctions = spark.read.parquet(f"{scratch_dir}/junctions")
        (
            lookup_join(visits, junctions, ["node"], "left_semi", n_bytes=np.inf)
            .groupBy("doc_id", "start")
            .agg(F.sort_array(F.collect_list("step")).alias("cuts"))
            .write.parquet(f"{scratch_dir}/cuts")
        )
        n_path_words = F.get("cuts", F.col("number") + 1) - step + window - 1
        (
            walks.join(spark.read.parquet(f"{scratch_dir}/cuts"), ["doc_id", "start"])
            .select(
                "*",
                F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias(
                    "number", "step"
                ),
            )
            .select(
                F.unhex(
                    F.sha2(
                        F.array_join(F.slice("words", step + 1, n_path_words), " "), 256
                    )
                ).alias("path"),
                "doc_id",
                (F.col("start") + step).alias("start"),
                (F.col("start") + step + n_path_words).alias("stop"),
            )
            .write.parquet(f"{scratch_dir}/paths", compression="zstd")
        )

        paths = spark.read.parquet(f"{scratch_dir}/paths")
        source = F.struct("doc_id", "start")
        repeated_paths = (
            paths.groupBy("path")
            .agg(F.min(source).alias("first_source"), F.count("*").alias("n_sources"))
            .filter(F.col("n_sources") > 1)
        )
        duplicates = lookup_join(
            paths, repeated_paths, ["path"], n_bytes=np.inf
        ).filter(source != F.col("first_source"))
        spans_to_remove = _merge_spans(duplicates).checkpoint()
    Location(spark, scratch_dir).erase()

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = []
            for document in batch.to_pylist():
                words = document["text"].split()
                spans, segments = _remove_spans(
                    words,
                    document["spans"],
                    document["is_copy"] and len(words) >= window,
                )
                n_removed = len(words) - sum(map(len, segments))
                deduped_text = b" ".join(map(b" ".join, segments))
                rows.append(
                    (document["doc_id"], len(words), n_removed, spans, deduped_text)
                )
            yield _build_result_batch(rows, batch["spans"].type)

    return (
        texts.join(doc_metadata, "doc_id")
        .join(spans_to_remove, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
            "spans",
            "is_copy",
        )
        .mapInArrow(remove_duplicate_spans, RESULT_SCHEMA)
        .select(
            "doc_id",
            F.col("size").alias("n_words"),
            "n_removed",
            "spans",
            F.col("kept").cast("string"),
        )
        .withColumnRenamed("kept", "kept_words")
    )


def remove_repeated_bytes(
    documents: DataFrame, window: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs in a document with a smaller id.

    The suffixes of all candidate spans are sorted by prefix doubling. Given the rank of the next h bytes at
    each position, that rank paired with the rank h bytes later orders the next 2h bytes. Each iteration
    range-partitions these rank pairs and reranks them within each range. Prefixes found to be unique are
    not sorted again. The last iteration reaches ``window`` bytes, where suffixes of equal rank are matches, and
    returns the minimum ``doc_id`` among them. Each block emits only its distinct pairs, so a passage that
    occurs in every document does not cause partition skew.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, and the
    ``kept`` bytes. With ``whole_characters``, a character that would be only partly removed is kept, so
    that the output is valid UTF-8. A null text is treated as empty, and a text shorter than the window is
    kept in full. Null and duplicate ids are handled by `deduplicate_by_id`; other columns are ignored. Empty input
    returns no rows. Long texts are searched in full, so a task needs memory of tens of times the text size.
    The result reads from a compressed copy of the texts, which remains in the shared scratch directory.
    """
    if window < 8:
        raise ValueError("a window needs at least eight bytes")
    spark = documents.sparkSession
    scratch_dir = new_scratch_path(spark, "repeated_bytes")
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ngram_size = 8 * max(window // 12, 1)

    def find_byte_minimizers(batch: pa.Array) -> HashedSpans:
        results, row_offset = [], 0
        # Hashes take eight bytes per byte of text, so use small chunks to keep them in the CPU cache.
        for chunk in slice_batches([pa.record_batch({"text": batch})], 64 << 10):
            data, bounds = text_bytes(chunk["text"])
            base_hashes = _eight_byte_sort_keys(data) * HASH_MULTIPLIER
            base_hashes ^= base_hashes >> 32
            hashes = base_hashes.copy()
            for offset in range(8, ngram_size, 8):
                hashes *= HASH_MULTIPLIER
                hashes[:-offset] += base_hashes[offset:]
            spans = _minimizer_spans(hashes, bounds, ngram_size, window)
            results.append(spans._replace(row=spans.row + row_offset))
            row_offset += len(chunk)
        return HashedSpans(*map(np.concatenate, zip(*results, strict=True)))

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, bounds = text_bytes(batch["text"])
            spans = batch["spans"].flatten()
            starts = spans.field("start").to_numpy()
            stops = spans.field("stop").to_numpy()
            span_indices, piece_indices = _expand_counts(
                -(-(stops - starts) // PIECE_WINDOWS)
            )
            rows = pc.list_parent_indices(batch["spans"]).to_numpy()[span_indices]
            starts = starts[span_indices] + piece_indices * PIECE_WINDOWS
            sizes = np.minimum(stops[span_indices] - starts, PIECE_WINDOWS) + window - 1
            pieces = zip((bounds[rows] + starts).tolist(), sizes.tolist(), strict=True)
            yield pa.record_batch(
                {
                    "likeness": spans.field("likeness").take(span_indices),
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts.astype(np.int32),
                    "bytes": pa.array(
                        [
                            data[start : start + size].tobytes()
                            for start, size in pieces
                        ],
                        pa.binary(),
                    ),
                }
            )

    with early_shuffle_cleanup(spark):
        doc_metadata = _flag_exact_duplicates(texts).checkpoint()
        # Bucket the texts for three joins on doc_id. Duplicates have no recorded size, so assume the average.
        n_text_bytes = int(
            doc_metadata.agg(F.avg("n_bytes") * F.count("*")).first()[0] or 0
        )
        texts = _write_bucketed(
            texts, "doc_id", n_text_bytes, new_scratch_path(spark, "texts")
        )
        candidates = _find_candidate_spans(
            texts, doc_metadata, find_byte_minimizers, (window - ngram_size + 2) // 2
        )
        pieces = candidates.mapInArrow(
            split_into_pieces, "likeness int, doc_id long, start int, bytes binary"
        )
        size_observation = Observation()
        pieces = pieces.observe(
            size_observation,
            F.zeroifnull(F.sum(F.octet_length("bytes"))).alias("n_bytes"),
        )
        pieces.write.parquet(f"{scratch_dir}/pieces", compression="zstd")

        # Co-locate similar pieces in the same block, so that equal prefixes are deduplicated before the shuffle.
        pieces_per_block = BLOCK_BYTES // (PIECE_WINDOWS + window)
        blocks = (
            spark.read.parquet(f"{scratch_dir}/pieces")
            .orderBy("likeness", "doc_id", "start")
            .select(
                F.monotonically_increasing_id().alias("number"),
                "doc_id",
                "start",
                "bytes",
            )
            .select(
                (F.col("number") - F.col("number") % pieces_per_block).alias("block"),
                "doc_id",
                "start",
                "bytes",
            )
        )
        # Bucket the blocks so that each cogroup shuffles only the responses, at most one long per byte.
        blocks = _write_bucketed(
            blocks,
            "block",
            8 * size_observation.get["n_bytes"],
            f"{scratch_dir}/blocks",
        )
        Location(spark, f"{scratch_dir}/pieces").erase()
        range_boundaries = spark.sparkContext.broadcast(
            _sample_range_boundaries(blocks, window, n_partitions)
        )

        depths = [SEED_BYTES]
        responses = blocks.select(
            "block", F.lit(0).alias("range"), F.col("bytes").alias("answer")
        ).limit(0)
        while depths[-1] < window:
            depths = [*depths, min(2 * depths[-1], window)]
            is_last = depths[-1] == window
            (
                blocks.groupBy("block")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(
                    _make_rank_pair_emitter(depths, range_boundaries, is_last),
                    PAIRS_SCHEMA,
                )
                .repartitionById(
                    max(n_partitions, len(range_boundaries.value) // BUCKETS_PER_TASK),
                    "range",
                )
                .groupBy("range")
                .applyInArrow(
                    _min_doc_id_per_pair if is_last else _rerank,
                    "block long, range int, answer binary",
                )
                .write.parquet(f"{scratch_dir}/depth_{depths[-1]}", compression="zstd")
            )
            responses = spark.read.parquet(f"{scratch_dir}/depth_{depths[-1]}")
            if depths[-2] > SEED_BYTES:
                Location(spark, f"{scratch_dir}/depth_{depths[-2]}").erase()

        duplicates = (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(
                lambda block, min_doc_ids: _find_duplicate_spans(
                    block, min_doc_ids, depths
                ),
                "doc_id long, start int, stop int",
            )
        )
        spans_to_remove = _merge_spans(duplicates).checkpoint()
    Location(spark, scratch_dir).erase()

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = []
            for document in batch.to_pylist():
                text, spans = document["text"], document["spans"]
                if whole_characters and spans:
                    spans = list(_align_to_utf8_boundaries(text, spans))
                spans, segments = _remove_spans(
                    text, spans, document["is_copy"] and len(text) >= window
                )
                rows.append(
                    (
                        document["doc_id"],
                        len(text),
                        len(text) - sum(map(len, segments)),
                        spans,
                        b"".join(segments),
                    )
                )
            yield _build_result_batch(rows, batch["spans"].type)

    return (
        texts.join(doc_metadata, "doc_id")
        .join(spans_to_remove, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
            "spans",
            "is_copy",
        )
        .mapInArrow(remove_duplicate_spans, RESULT_SCHEMA)
        .withColumnRenamed("size", "n_bytes")
    )


# Candidate span selection and span removal.

RESULT_SCHEMA = "doc_id long, size long, n_removed long, spans array<struct<start: int, stop: int>>, kept binary"


def _write_bucketed(
    df: DataFrame, key: str, n_bytes: int, output_dir: str
) -> DataFrame:
    """Write ``df`` to a new ``output_dir`` bucketed by ``key``, and return the bucketed DataFrame.

    Later joins and aggregations on ``key`` do not shuffle it again. Uses one bucket per shuffle partition,
    or more if sorting ``n_bytes`` requires more tasks.
    """
    spark = df.sparkSession
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_sort_tasks(n_bytes),
    )
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Bucketing metadata requires a catalog table. The table is external, so its data stays readable after the drop.
    with Namespace.temporary(spark, "buckets") as namespace:
        table = f"{namespace.name}.stored"
        path = Location(spark, output_dir).uri()
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        try:
            writer.saveAsTable(table, format="parquet", path=path, compression="zstd")
            return spark.table(table)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``is_copy``, which is true if a smaller id has the same text."""
    digests = texts.select(
        "doc_id",
        F.octet_length("text").alias("n_bytes"),
        F.sha2("text", 256).alias("digest"),
    )
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_bytes").alias("n_bytes")
    )
    return (
        texts.select("doc_id")
        .join(originals.withColumn("is_copy", F.lit(False)), "doc_id", "left")
        .select(
            "doc_id", "n_bytes", F.coalesce("is_copy", F.lit(True)).alias("is_copy")
        )
    )


def _minimizer_spans(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int, window: int
) -> HashedSpans:
    """Return spans of consecutive windows that share a minimizer, given the n-gram ``hashes`` at each position.

    A span in which the minimizer recurs may contain an internal repeat, so it is emitted twice.
    """
    minimizers = hashes
    n_covered = 1
    n_ngrams = window - ngram_size + 1
    while n_covered < n_ngrams:
        shift = min(n_covered, n_ngrams - n_covered)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        n_covered = n_covered + shift
    stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_start = np.zeros(bounds[-1] + 1, bool)
    is_start[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_start[bounds] = is_start[stops] = is_start[::MAX_WINDOWS_PER_SPAN] = True
    span_bounds = np.flatnonzero(is_start)
    rows = run_indices(np.searchsorted(span_bounds, bounds))
    has_repeat = np.zeros(len(rows), bool)
    has_repeat[
        np.searchsorted(
            span_bounds,
            np.flatnonzero(
                (hashes[n_ngrams - 1 :] == minimizers) & ~is_start[: len(minimizers)]
            ),
        )
        - 1
    ] = True
    span_indices = np.repeat(
        np.arange(len(rows)), (span_bounds[:-1] < stops[rows]) * (1 + has_repeat)
    )
    rows = rows[span_indices]
    starts = span_bounds[span_indices]
    return HashedSpans(
        rows,
        starts - bounds[rows],
        span_bounds[span_indices + 1] - starts,
        minimizers[starts],
    )


def _find_candidate_spans(
    texts: DataFrame,
    doc_metadata: DataFrame,
    find_minimizers: Callable[[pa.Array], HashedSpans],
    bytes_per_span: int,
    within_documents: bool = False,
) -> DataFrame:
    """Return the texts that may contain repeats, with the ``spans`` of positions where a repeated window can start."""
    originals = doc_metadata.filter(~F.col("is_copy"))
    n_spans = (originals.agg(F.sum("n_bytes")).first()[0] or 0) // bytes_per_span
    spans = find_repeated_spans(
        texts.join(originals, "doc_id", "left_semi"),
        find_minimizers,
        n_spans,
        within_documents,
    )
    return texts.join(spans.checkpoint(), "doc_id")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (start, stop) intervals into a sorted ``spans`` array per ``doc_id``."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn(
            "n_gaps",
            F.count_if("after_gap").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc_id", "n_gaps")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, n) with ``0 <= n < counts[i]`` as two parallel arrays."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def _slices_to_list_array(
    values: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build a list array with one list per slice of ``values``. Slices may overlap."""
    index, offset = _expand_counts(lengths)
    return pa.ListArray.from_arrays(
        run_bounds(index), values.take(starts[index] + offset)
    )


def _remove_spans[Items: (bytes, list)](
    items: Items, spans: list[dict] | None, remove_all: bool
) -> tuple[list, list[Items]]:
    """Return the removed spans and the remaining segments. With ``remove_all``, one span covers all ``items``."""
    spans = [{"start": 0, "stop": len(items)}] if remove_all else spans or []
    bounds = [
        0,
        *(span[key] for span in spans for key in ("start", "stop")),
        len(items),
    ]
    return spans, [
        items[start:stop]
        for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        if start < stop
    ]


def _align_to_utf8_boundaries(text: bytes, spans: list[dict]) -> Iterator[dict]:
    """Shrink ``spans`` so that neither end splits a UTF-8 character."""
    for span in spans:
        start, stop = span["start"], span["stop"]
        while start < stop and text[start] & 0xC0 == 0x80:
            start += 1
        while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop -= 1
        yield {"start": start, "stop": stop}


def _build_result_batch(rows: list[tuple], spans_type: pa.DataType) -> pa.RecordBatch:
    types = dict.fromkeys(("doc_id", "size", "n_removed"), pa.int64()) | {
        "spans": spans_type,
        "kept": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


# Prefix doubling.

PAIRS_SCHEMA = "block long, range int, head binary, tail binary, evidence binary"


class SortedPrefixes(NamedTuple):
    """A block's suffixes, sorted by a prefix of a given length (the *depth*). Equal prefixes share one *slot*.

    ``positions`` holds the suffix offsets in ``data``, and ``slot_bounds`` groups them into slots.
    ``heads`` and ``tails`` identify the two halves of each slot's prefix by their slots at the previous depth.
    """

    data: np.ndarray
    piece_bounds: np.ndarray
    positions: np.ndarray
    slot_bounds: np.ndarray
    heads: np.ndarray
    tails: np.ndarray


def _eight_byte_sort_keys(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _sort_block(pieces: pa.Table, depths: list[int]) -> SortedPrefixes:
    """Sort and group a block's prefixes. Recomputing this each iteration is cheaper than storing it per position."""
    data, bounds = text_bytes(pieces["bytes"].combine_chunks())
    bytes_left = remaining_in_run(bounds).astype(np.int32)
    bits = len(data).bit_length()
    positions = np.arange(len(data))
    # A block is small enough to pack a position with either five bytes or two slot indices into one sort key.
    keys = np.sort(
        (_eight_byte_sort_keys(data) >> 24).view(np.int64) << bits | positions
    )
    slots = np.zeros(len(data), np.int32)
    for prev_depth, depth in pairwise([5, *depths]):
        slots[keys & (1 << bits) - 1] = np.cumsum(
            np.append(False, keys[1:] ^ keys[:-1] >= 1 << bits), dtype=np.int32
        )
        keys = np.left_shift(slots, bits, dtype=np.int64)
        keys[: prev_depth - depth] |= slots[depth - prev_depth :]
        keys <<= bits
        keys |= positions
        keys = keys[bytes_left >= depth]
        keys.sort()
    slot_bounds = run_bounds(keys >> bits)
    pairs = keys[slot_bounds[:-1]] >> bits
    mask = (1 << bits) - 1
    return SortedPrefixes(
        data, bounds, keys & mask, slot_bounds, pairs >> bits, pairs & mask
    )


def _sort_by_source_position(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _align_responses_to_slots(responses: pa.Table) -> np.ndarray:
    """Return the responses to a block's latest rank pairs in slot order, which is the same as range order."""
    return unpack_runs(responses.sort_by("range")["answer"], np.int64)


def _sample_range_boundaries(
    blocks: DataFrame, window: int, n_partitions: int
) -> np.ndarray:
    """Return sorted boundaries that partition the suffixes into roughly equal ranges, using a bounded sample."""
    n_pieces, n_bytes = blocks.agg(F.count("*"), F.sum(F.octet_length("bytes"))).first()
    n_ranges = max(n_partitions, (n_bytes or 0) // SUFFIXES_PER_RANGE)
    n_samples = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
    offset = F.pmod(F.hash("doc_id", "start"), F.octet_length("bytes") - window + 1)
    sampled_pieces = blocks.sample(min(1.0, n_samples / max(n_pieces, 1)), seed=0)
    sample = (
        sampled_pieces.select(F.substring("bytes", offset + 1, window))
        .limit(2 * n_samples)
        .toArrow()
    )
    windows = np.sort(unpack_runs(sample[0], np.dtype(f"S{window}")))
    return np.unique(windows[:: max(len(windows) // n_ranges, 1)][1:])


def _make_rank_pair_emitter(
    depths: list[int], range_boundaries: Broadcast, is_last: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that maps a block and its current ranks to one sorted run of rank pairs per range.

    ``evidence`` flags pairs that occur more than once in the block. In the last iteration, it holds each
    pair's minimum ``doc_id`` instead.
    """

    def emit_rank_pairs(pieces: pa.Table, responses: pa.Table) -> pa.Table:
        pieces = _sort_by_source_position(pieces)
        block = _sort_block(pieces, depths)
        slot_starts = block.slot_bounds[:-1]
        if responses.num_rows:
            ranks = _align_responses_to_slots(responses)
            heads = ranks[block.heads]
            tails = ranks[block.tails]
        else:
            ranks = (_eight_byte_sort_keys(block.data) >> 8 * (8 - SEED_BYTES)).view(
                np.int64
            )
            heads = ranks[block.positions[slot_starts]]
            tails = ranks[block.positions[slot_starts] + depths[-1] - SEED_BYTES]
        is_unique = (heads == UNIQUE) | (tails == UNIQUE)
        heads[is_unique] = tails[is_unique] = UNIQUE

        prefixes = np.ndarray(
            len(block.data) - depths[-1] + 1, f"S{depths[-1]}", block.data, strides=(1,)
        )
        splits = np.searchsorted(
            prefixes[block.positions[slot_starts]],
            range_boundaries.value.astype(prefixes.dtype),
        )
        splits = np.concatenate([[0], splits, [len(slot_starts)]])
        range_ids = np.flatnonzero(np.diff(splits))
        bounds = np.unique(splits)

        if is_last:
            # Pieces are sorted by doc_id and positions ascend within a slot, so the first has the minimum doc_id.
            doc_ids = np.repeat(
                pieces["doc_id"].to_numpy(), np.diff(block.piece_bounds)
            )
            payload = np.where(is_unique, 0, doc_ids[block.positions[slot_starts]])
        else:
            payload = np.diff(block.slot_bounds) > 1
        return pa.table(
            {
                "block": pa.repeat(pieces["block"][0], len(range_ids)),
                "range": range_ids.astype(np.int32),
                "head": pack_runs(heads, bounds),
                "tail": pack_runs(tails, bounds),
                "evidence": pack_runs(payload, bounds),
            }
        )

    return emit_rank_pairs


def _sort_pairs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices of a range's pairs, skipping `UNIQUE` ones, and the bounds of groups of equal pairs."""
    heads = unpack_runs(runs["head"], np.int64)
    tails = unpack_runs(runs["tail"], np.int64)
    pairs = pa.record_batch({"head": heads, "tail": tails})
    order = (
        pc.sort_indices(pairs, [("head", "ascending"), ("tail", "ascending")])
        .to_numpy()
        .view(np.int64)
    )
    order = order[np.count_nonzero(heads == UNIQUE) :]
    return order, run_bounds(heads[order], tails[order])


def _build_responses(
    runs: pa.Table, order: np.ndarray, values: np.ndarray, fill_value: int
) -> pa.Table:
    """Scatter ``values`` from sorted ``order`` back to their source runs. All other pairs get ``fill_value``."""
    bounds = bounds_from_lengths(pc.binary_length(runs["head"]).to_numpy() // 8)
    responses = np.full(bounds[-1], fill_value, np.int64)
    responses[order] = values
    return runs.select(["block", "range"]).append_column(
        "answer", pack_runs(responses, bounds)
    )


def _rerank(runs: pa.Table) -> pa.Table:
    """Assign each pair in a range its global rank, or `UNIQUE` if it occurs at only one position."""
    order, bounds = _sort_pairs(runs)
    sizes = np.diff(bounds)
    is_repeated = (sizes > 1) | unpack_runs(runs["evidence"], np.bool_)[
        order[bounds[:-1]]
    ]
    ranks = np.where(
        is_repeated, runs["range"][0].as_py() << 32 | np.arange(len(sizes)), UNIQUE
    )
    return _build_responses(runs, order, np.repeat(ranks, sizes), UNIQUE)


def _min_doc_id_per_pair(runs: pa.Table) -> pa.Table:
    """Return the minimum ``doc_id`` for each pair in a range. `UNIQUE` pairs get the int64 maximum, so never match."""
    order, bounds = _sort_pairs(runs)
    min_doc_ids = np.minimum.reduceat(
        unpack_runs(runs["evidence"], np.int64)[order], bounds[:-1]
    )
    return _build_responses(
        runs, order, np.repeat(min_doc_ids, np.diff(bounds)), np.iinfo(np.int64).max
    )


def _find_duplicate_spans(
    pieces: pa.Table, responses: pa.Table, depths: list[int]
) -> pa.Table:
    """Return the byte spans of consecutive windows in a block that also occur in an earlier document."""
    pieces = _sort_by_source_position(pieces)
    block = _sort_block(pieces, depths)
    doc_ids = pieces["doc_id"].to_numpy()
    piece_indices = run_indices(block.piece_bounds)
    is_duplicate = np.zeros(len(block.data), bool)
    is_duplicate[block.positions] = (
        _align_responses_to_slots(responses)[run_indices(block.slot_bounds)]
        < doc_ids[piece_indices[block.positions]]
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    shift = (pieces["start"].to_numpy() - block.piece_bounds[:-1])[
        piece_indices[starts]
    ]
    return pa.table(
        {
            "doc_id": doc_ids[piece_indices[starts]],
            "start": (starts + shift).astype(np.int32),
            "stop": (stops + shift + depths[-1] - 1).astype(np.int32),
        }
    )
