"""Apply and invert the fill-in-the-middle (FIM) training transformation (Bavarian et al., 2022).

Each text is split at two token boundaries sampled from a hash of its id. A batch's boundaries are stored in one
Roaring-style bitmap (Lemire et al., 2016): two rank queries count a text's tokens, and two select queries give its
split points. Python returns only those numbers. Spark splits the text, and no shuffle is needed.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.texts import bounds_from_lengths, slice_batches, text_bytes

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Each container holds the members that differ only in their low 16 bits.
CONTAINER_SPAN = 1 << 16


class Sentinels(NamedTuple):
    """Sentinel tags that mark the start of the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


SENTINELS = Sentinels()


def infill_round_trip(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Apply and invert fill-in-the-middle on each document, and return its segment lengths and digests."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return restore_texts(fill_in_middle(documents, seed)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = SENTINELS,
) -> DataFrame:
    """Move a middle segment of ``text`` to the end, for ``percent`` percent of the rows.

    A token is a run of ASCII letters, or any other single code point. Adds the token count ``n``, the ``form``
    (plain, psm or spm), ``prefix_chars`` and ``middle_chars`` (in code points, null if plain), and the transformed
    ``output``. Existing columns with those names are overwritten, and all others are preserved.

    All sampling is derived from the SHA-256 of ``seed`` and ``doc_id``, so task retries and duplicate rows give the
    same result. Use a different seed for each epoch. Equal split points give an empty middle. A text stays plain if
    it contains a sentinel, is empty or null (the output is then empty), or has a null id. Empty input returns no
    rows. Texts are never truncated; a task needs memory of about ten times the text's size.
    """
    if len(set(sentinels)) < 3 or not all(
        re.fullmatch("<[^<>]+>", tag) for tag in sentinels
    ):
        raise ValueError(
            "sentinels must be three different tags in angle brackets, so that no seam can spell one"
        )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = [
        F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]
    text = F.coalesce("text", F.lit(""))
    use_fim = (text != "") & (draws[2] % 100 < percent)
    for tag in sentinels:
        use_fim &= ~text.contains(tag)
    order = F.when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(
        PREFIX_FIRST
    )

    split_udf = F.arrow_udf(_find_cuts, "n long, prefix_chars long, middle_chars long")
    splits, form = F.col("n"), F.col("form")
    prefix = F.lit(sentinels.prefix), F.left(text, splits.prefix_chars)
    middle = F.lit(sentinels.middle), F.substr(
        text, splits.prefix_chars + 1, splits.middle_chars
    )
    suffix = F.lit(sentinels.suffix), F.substr(
        text, splits.prefix_chars + splits.middle_chars + 1
    )
    output = (
        F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    lengths = {
        name: F.when(form != PLAIN, splits[name])
        for name in ("prefix_chars", "middle_chars")
    }
    # Store the UDF result temporarily in ``n``, so it is computed once and overwrites no other column.
    sampled = documents.withColumns(
        {
            "n": split_udf(text, *draws[:2]),
            "form": F.when(use_fim, order).otherwise(PLAIN),
        }
    )
    return sampled.withColumns({"n": splits.n, **lengths, "output": output})


def restore_texts(
    transformed: DataFrame, sentinels: Sentinels = SENTINELS
) -> DataFrame:
    """Add or overwrite ``restored``, the text reconstructed from only each row's ``output`` and ``form``."""

    def extract(tag: str, next_tag: str | None = None) -> Column:
        after_tag = F.substring_index("output", tag, -1)
        return F.substring_index(after_tag, next_tag, 1) if next_tag else after_tag

    prefix, suffix, middle = sentinels
    restored = (
        F.when(
            F.col("form") == PREFIX_FIRST,
            F.concat(extract(prefix, suffix), extract(middle), extract(suffix, middle)),
        )
        .when(
            F.col("form") == SUFFIX_FIRST,
            F.concat(extract(prefix, middle), extract(middle), extract(suffix, prefix)),
        )
        .otherwise(F.col("output"))
    )
    return transformed.withColumn("restored", restored)


def _find_cuts(
    texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
) -> pa.Array:
    results = []
    for batch in slice_batches(
        [pa.record_batch({"text": texts, "first": first_draws, "second": second_draws})]
    ):
        boundaries, bounds = token_boundaries(batch["text"])
        ranks = boundaries.rank(bounds)
        n_tokens = np.diff(ranks)
        splits = np.sort(
            [
                batch[col].fill_null(0).to_numpy() % (n_tokens + 1)
                for col in ("first", "second")
            ],
            axis=0,
        )
        start, end = boundaries.select(ranks[:-1] + splits) - bounds[:-1]
        results.append(
            pa.record_batch(
                {"n": n_tokens, "prefix_chars": start, "middle_chars": end - start}
            )
        )
    return pa.concat_batches(results).to_struct_array()


def token_boundaries(texts: pa.Array) -> tuple["BoundarySet", np.ndarray]:
    """Return the token boundaries of all ``texts`` and the bounds of each text, both as code point offsets."""
    data, byte_bounds = text_bytes(texts)
    is_continuation = (data & 0xC0) == 0x80
    bounds = byte_bounds - np.searchsorted(np.flatnonzero(is_continuation), byte_bounds)
    lowercased = data[~is_continuation] | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.ones(len(lowercased) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    is_boundary[bounds] = True
    return BoundarySet(is_boundary), bounds


class ArrayContainer:
    """Sparse container that stores its members as a sorted array."""

    def __init__(self, is_member: np.ndarray):
        self._members = np.flatnonzero(is_member).astype(np.uint16)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks]


class BitmapContainer:
    """Dense container that stores one bit per position and the cumulative cardinality before each 64-bit word."""

    def __init__(self, is_member: np.ndarray):
        self._words = np.packbits(is_member, bitorder="little").view("<u8")
        self._before = bounds_from_lengths(np.bitwise_count(self._words))[:-1].astype(
            np.uint16
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(positions, 64)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & ((1 << bit_idx.astype(np.uint64)) - 1)
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        bits = np.unpackbits(
            self._words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word_idx + (
            bits.cumsum(axis=1) > (ranks - self._before[word_idx])[:, None]
        ).argmax(axis=1)


class RunContainer:
    """Run-length encoded container that stores each run's start and the cumulative cardinality before it."""

    def __init__(self, is_member: np.ndarray):
        edges = np.flatnonzero(np.diff(is_member, prepend=False, append=False))
        self._starts = edges[::2].astype(np.uint16)
        self._before = bounds_from_lengths(edges[1::2] - edges[::2]).astype(np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self._starts[1:], positions, "right")
        return (self._before[run_idx] + positions - self._starts[run_idx]).clip(
            0, self._before[run_idx + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self._before, ranks, "right") - 1
        return self._starts[run_idx] + ranks - self._before[run_idx]


class BoundarySet:
    """Compressed set of the positions where ``is_member`` is true. Each span uses the most compact container type."""

    def __init__(self, is_member: np.ndarray):
        spans = np.pad(is_member, (0, -len(is_member) % CONTAINER_SPAN)).reshape(
            -1, CONTAINER_SPAN
        )
        self.containers, cardinalities = [], []
        for span in spans:
            n_members = np.count_nonzero(span)
            n_runs = np.count_nonzero(span[1:] > span[:-1]) + span[0]
            n_bytes = {
                ArrayContainer: 2 * n_members,
                RunContainer: 6 * n_runs,
                BitmapContainer: 10 * len(span) // 64,
            }
            self.containers.append(min(n_bytes, key=n_bytes.get)(span))
            cardinalities.append(n_members)
        self._before = bounds_from_lengths(cardinalities)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of members less than each position."""
        keys, low_bits = np.divmod(positions, CONTAINER_SPAN)
        ranks = self._before[keys]
        for key in np.unique(keys):
            ranks[keys == key] += self.containers[key].rank(low_bits[keys == key])
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each rank: find its container by cumulative cardinality, then select within it."""
        keys = np.searchsorted(self._before, ranks, "right") - 1
        members = keys * CONTAINER_SPAN
        for key in np.unique(keys):
            members[keys == key] += self.containers[key].select(
                ranks[keys == key] - self._before[key]
            )
        return members
