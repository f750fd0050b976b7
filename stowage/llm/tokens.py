"""Encode documents to token ids and decode them back.

Ids are packed into binary values as little-endian unsigned 32-bit integers, the format a trainer reads.
Vocabulary files are read on the driver and broadcast, so executors do not need a local copy.
"""

import base64
import heapq
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stowage.llm.texts import to_binary_array, pack_runs, slice_batches, text_bytes

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern: splits a text into the pieces that byte-level BPE encodes independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Base-case sizes for recursive encoding and decoding.
LEAF_BYTES, LEAF_IDS = 6, 1024

# Per-worker cache limits: the number and length of cached byte strings, and the total size of cached words.
CACHE_ENTRIES, CACHED_LENGTH = 1 << 18, 48
WORD_CACHE_BYTES = 24 << 20

# The upper- and lower-case letters of Latin-1, none of which combines with an adjacent character when normalized.
LETTERS = "".join(
    letter for letter in map(chr, range(256)) if letter.lower() != letter.upper()
)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the ids and the decoded bytes."""
    ranks_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    decoded = decode_documents(encode_documents(documents, ranks_path), ranks_path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


class WordCache:
    """Encodes texts by calling ``encode_word`` once per distinct word and caching the results.

    Texts are split only at boundaries that no token can span and no split pattern looks across: before
    ASCII whitespace that follows non-whitespace, between a letter and common punctuation, and between
    a single newline and a letter. Words therefore include their leading whitespace. For a tokenizer with
    other rules, pass ``find_word_bounds``, which maps the bytes and bounds of texts to their word bounds.
    """

    def __init__(
        self,
        encode_word: Callable[[str], Sequence[int]],
        find_word_bounds: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ):
        self._encode_word, self._find_cuts = encode_word, find_word_bounds or self._cuts
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their bounds."""
        data, bounds = text_bytes(texts)
        splits = self._find_cuts(data, bounds)
        words = to_binary_array(data, splits).dictionary_encode()
        if self._words.nbytes > WORD_CACHE_BYTES:
            self._forget()

        # Look up the cached words in the batch's dictionary, since that side builds the smaller hash table.
        batch_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids, new_bounds = [], [0]
        for word in new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            new_ids += self._encode_word(word)
            new_bounds.append(len(new_ids))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.ListArray.from_arrays(new_bounds, np.array(new_ids, ID_TYPE)),
            ]
        )

        ids = self._ids.take(cache_indices).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(splits, bounds)
        ].astype(np.int64)

    @staticmethod
    def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
        may_end_space = is_space.copy()
        may_end_space[1:] |= data[:-1] == 0xC2
        may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~may_end_space[:-1]
        is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
        is_boundary[1:-1] |= (
            is_letter[:-1] & (data[1:] >= ord("!")) & (data[1:] <= ord("/"))
        )
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


class BytePairCodec:
    """Byte-level BPE implemented as a tree reduction.

    Encodings form a monoid: `join` combines the encodings of two byte strings into that of their concatenation.
    This relies on one invariant: a token sequence is the encoding of its bytes if and only if every adjacent
    pair is stable (re-encodes to itself), because the first merge across a token boundary in the full sequence
    would also occur in that pair. So a join re-encodes only a window around the boundary and checks both its ends.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merge_short = lru_cache(CACHE_ENTRIES)(self.merge)
        self._words = WordCache(self._encode_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their bounds."""
        return self._words.encode(texts)

    def _encode_word(self, word: str) -> list[int]:
        """Encode each match of the split pattern and concatenate the ids, since no token spans two matches."""
        ids = []
        for piece in map(str.encode, self._split(word)):
            # A piece in the vocabulary maps directly to its token, even if BPE merges would not produce it.
            ids += (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
        return ids

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode ``ids`` to bytes by recursively decoding each half and concatenating the results."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self._spellings.__getitem__, ids))
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def reduce(self, data: bytes) -> tuple[int, ...]:
        """Recursively encode each half of ``data`` and join the results."""
        if len(data) <= LEAF_BYTES:
            return self._merge_short(data)
        return self.join(
            self.reduce(data[: len(data) // 2]), self.reduce(data[len(data) // 2 :])
        )

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Join two encodings by re-encoding a window around their boundary, doubling it on each unstable side."""
        if not left or not right or self._stand(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            prefix, suffix = left[:-n_left], right[n_right:]
            data = self.decode(left[-n_left:] + right[:n_right])
            window = (
                self._merge_short(data)
                if len(data) <= CACHED_LENGTH
                else self.merge(data)
            )
            left_stable = (
                not prefix
                or window[0] == left[-n_left]
                or self._stand(prefix[-1], window[0])
            )
            right_stable = (
                not suffix
                or window[-1] == right[n_right - 1]
                or self._stand(window[-1], suffix[0])
            )
            if left_stable and right_stable:
                return prefix + window + suffix
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _stand(self, left_id: int, right_id: int) -> bool:
        return self._merge_short(
            self._spellings[left_id] + self._spellings[right_id]
        ) == (left_id, right_id)

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Run standard BPE on a leaf or window: repeatedly merge the lowest-rank adjacent pair, leftmost first."""
        ranks, size = self._ranks, len(data)
        # The token starting at byte i ends at stops[i] (0 if there is none); its predecessor starts at prev_starts[i].
        stops = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (ranks[pair], i, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = stops[start]
            if not 0 < middle < stop or stops[middle] != stop:
                continue
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            if start > 0 and (pair := data[prev_starts[start] : stop]) in ranks:
                heapq.heappush(heap, (ranks[pair], prev_starts[start], stop))
            if stop < size and (pair := data[start : stops[stop]]) in ranks:
                heapq.heappush(heap, (ranks[pair], start, stops[stop]))
        return tuple(
            [ranks[data[start:stop]] for start, stop in enumerate(stops) if stop]
        )


@lru_cache(1)
def load_codec(rank_file: bytes) -> BytePairCodec:
    """Load a codec from a file of "base64-token rank" lines. Each worker reuses it, and its caches, across tasks."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_documents(documents: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Encode each row's ``text`` into an ``ids`` column, replacing any existing column of that name.

    A null or empty text produces no ids. Special tokens are treated as ordinary text. Rows are encoded
    independently, so duplicates are preserved, empty input returns no rows, and there is no shuffle.
    Equal-rank pairs merge leftmost first. A text is never truncated and uses tens of times its size in memory.
    """
    rank_file = documents.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = load_codec(rank_file.value)
        encoded = (
            codec.encode(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})], 4 << 20)
        )
        return pa.concat_arrays([pack_runs(ids, bounds) for ids, bounds in encoded])

    return documents.withColumn("ids", encode("text"))


def decode_documents(encoded: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    Null ids decode to empty bytes, and unknown ids raise. Duplicates are preserved, and empty input returns no rows.
    """
    rank_file = encoded.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        codec = load_codec(rank_file.value)
        ids = (
            np.frombuffer(value.as_py() or b"", ID_TYPE).tolist()
            for value in packed_ids
        )
        return pa.array(map(codec.decode, ids), pa.binary(), size=len(packed_ids))

    return encoded.withColumn("decoded", decode("ids"))


@lru_cache(1)
def load_word_encoder(definition: str) -> WordCache:
    """Load an encoder from a word-level tokenizer's JSON. Each worker reuses it, and its cache, across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    char_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(letter))[0][0]
        for letter in LETTERS
    }
    char_map[ord(" ")] = ""
    is_latin1_word = re.compile(f" ?[{LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        # Fast path: normalization and pre-tokenization dominate runtime, but are a table lookup for Latin-1 letters.
        if is_latin1_word(word):
            return [token.id for token in tokenize(word.translate(char_map))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    encoder = WordCache(encode_word)
    sample = f"A probe, with {LETTERS}.\nIt's  42 words..."
    if (
        encoder.encode(pa.array([sample]))[0].tolist()
        != tokenizer.encode(sample, add_special_tokens=False).ids
    ):
        raise ValueError(
            "packing needs a tokenizer that drops white space and splits punctuation from words"
        )
    return encoder
