"""Encode documents to token ids with a SentencePiece BPE model, and decode the ids back to text.

A text starts as one symbol per character. A priority queue holds the adjacent symbol pairs that form a piece,
and the pair with the highest score merges first. Every Arrow batch is then validated against the
sentencepiece library. Ids are serialized and the model is broadcast as in `stowage.llm.tokens`.
"""

import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stowage.llm.texts import to_binary_array, pack_runs, slice_batches, text_bytes
from stowage.llm.tokens import ID_TYPE, WordCache

# The character that represents a space in a piece.
SPACE_MARKER = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
SPELLING, SCORE, KIND = 1, 2, 3
MODEL_TYPE, BLANK_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_BLANKS, MARK_BLANKS = 2, 3, 4, 5

# Protobuf enum values for the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
BPE_MODEL_TYPE = 2


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of the ids and the decoded text."""
    model_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_pieces(documents, model_path, and_decode=True).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_pieces(
    documents: DataFrame,
    model_path: str | Path,
    check_every: int = 16,
    and_decode: bool = False,
) -> DataFrame:
    """Encode ``text`` into an ``ids`` column, including BOS and EOS ids, replacing any column of that name.

    Every word, and one in every ``check_every`` full texts, is validated against the sentencepiece library. A
    mismatch fails the job. Validating every full text makes it three times as slow. ``and_decode`` also adds
    the output of `decode_pieces` within the same UDF call.

    A null or empty text encodes to just BOS and EOS, and control piece strings are treated as ordinary text.
    Score ties are broken by merging the leftmost pair first. Duplicate rows are preserved, empty input returns no
    rows, and there is no shuffle. Texts are never truncated, so a task needs memory of tens of times the text size.
    """
    model = _broadcast_model(documents.sparkSession, model_path)
    output_fields = (
        {"ids": "binary", "decoded": "string"} if and_decode else {"ids": "binary"}
    )

    @F.arrow_udf(f"struct<{', '.join(map(' '.join, output_fields.items()))}>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, results = load_piece_codec(model.value), []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            ids, bounds = codec.encode(batch["text"])
            codec.check(batch["text"], ids, bounds, check_every)
            result = pa.record_batch({"ids": pack_runs(ids, bounds)})
            results.append(
                result.append_column("decoded", codec.decode(ids, bounds))
                if and_decode
                else result
            )
        return pa.concat_batches(results).to_struct_array()

    return documents.withColumn("ids", encode("text")).withColumns(
        {name: F.col("ids")[name] for name in output_fields}
    )


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any column of that name.

    Null ids and control ids produce no text, and an out-of-vocabulary id raises an error. Each invalid UTF-8
    byte becomes U+FFFD. Decoding restores the original text, except that `SPACE_MARKER` becomes a space.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        codec = load_piece_codec(model.value)
        chunks = (
            text_bytes(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": packed_ids})])
        )
        return pa.concat_arrays(
            [
                codec.decode(data.view(ID_TYPE), bounds // ID_TYPE.itemsize)
                for data, bounds in chunks
            ]
        )

    return encoded.withColumn("decoded", decode("ids"))


class SentencePieceCodec:
    """Encoder and decoder for a serialized SentencePiece model.

    Supports BPE models with byte fallback and no input normalization, and rejects all others.
    """

    def __init__(self, model: bytes):
        fields = list(_iter_protobuf_fields(model))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_id, value in fields
            if field_id == PIECES
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value for field_id, value in fields if field_id == spec_field_id
                    )
                )
            )
            for spec_field_id in (TRAINER, NORMALIZER)
        )
        self._kinds = np.array([piece.get(KIND, NORMAL) for piece in pieces], np.uint8)
        self._library = SentencePieceProcessor(
            model_proto=model, add_bos=True, add_eos=True
        )
        unsupported = {
            "is not of the merge type": trainer.get(MODEL_TYPE) != BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(BYTE_FALLBACK),
            "has no begin or no end id": min(
                self._library.bos_id(), self._library.eos_id()
            )
            < 0,
            "has user-defined or unused pieces": np.isin(
                self._kinds, [USER_DEFINED, UNUSED]
            ).any(),
            "normalizes its input": normalizer.get(CHARACTER_MAP)
            or normalizer.get(SQUEEZE_BLANKS, True),
            "does not mark blanks before words": trainer.get(BLANK_AS_SUFFIX)
            or not normalizer.get(MARK_BLANKS, True),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"the model {' and '.join(reasons)}")

        self._prefix = " " if normalizer.get(DUMMY_PREFIX, True) else ""
        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        surfaces = [b""] * len(pieces)
        for piece_id, (piece, piece_type) in enumerate(
            zip(pieces, self._kinds.tolist(), strict=True)
        ):
            text = piece[SPELLING].decode().replace(SPACE_MARKER, " ")
            if piece_type == NORMAL:
                [score] = struct.unpack("<f", piece.get(SCORE, bytes(4)))
                self._ids[text], self._costs[text], surfaces[piece_id] = (
                    piece_id,
                    -score,
                    text.encode(),
                )
            elif piece_type == BYTE:
                byte = int(text.strip("<>"), 16)
                self._byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
            elif piece_type == UNKNOWN:
                surfaces[piece_id] = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = (self._kinds == NORMAL) & [
            surface.startswith(b" ") for surface in surfaces
        ]

        # Lookup table of byte pairs that must not be split: those within a UTF-8 character or adjacent in any piece.
        self._stick = np.zeros((256, 256), bool)
        self._stick[:, 0x80:0xC0] = True
        data, bounds = text_bytes(self._surfaces.filter(self._kinds == NORMAL))
        inner_offsets = np.delete(np.arange(len(data)), bounds[:-1])
        self._stick[data[inner_offsets - 1], data[inner_offsets]] = True

        self._words = WordCache(self._merge_new_word, self._cuts)
        self._unchecked = {}
        # Words from within a text must not get the dummy prefix. Fields appended to a protobuf override earlier ones.
        no_prefix_override = bytes([NORMALIZER << 3 | 2, 2, DUMMY_PREFIX << 3, False])
        self._word_library = SentencePieceProcessor(
            model_proto=model + no_prefix_override
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts``, and the bounds of each text's ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        ids, bounds = self._words.encode(
            pc.binary_join_element_wise(prefixes, texts, "")
        )
        bos_eos_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        return np.insert(
            ids, bounds.repeat(2)[1:-1], bos_eos_ids
        ), bounds + 2 * np.arange(len(bounds))

    def check(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray, every: int = 1
    ) -> None:
        """Raise unless ids match sentencepiece for words merged since the last check and one in ``every`` texts."""
        expected_word_ids = self._word_library.encode(
            list(self._unchecked), num_threads=1
        )
        expected_text_ids = self._library.encode(
            texts[::every].fill_null("").to_pylist(), num_threads=1
        )
        actual_text_ids = [
            ids[bounds[row] : bounds[row + 1]].tolist()
            for row in range(0, len(texts), every)
        ]
        if (
            expected_word_ids != list(self._unchecked.values())
            or expected_text_ids != actual_text_ids
        ):
            raise RuntimeError(
                "the sentencepiece library encodes this batch differently"
            )
        self._unchecked.clear()

    def _merge_new_word(self, word: str) -> list[int]:
        return self._unchecked.setdefault(word, self.merge(word))

    def merge(self, word: str) -> list[int]:
        """Apply BPE merges to one word and return its ids. Out-of-vocabulary symbols fall back to byte pieces."""
        costs, size = self._costs, len(word)
        # Linked list: the symbol at i ends at stops[i] (0 if merged away), and its predecessor starts at previous[i].
        stops = list(range(1, size + 1))
        previous = list(range(-1, size))
        heap = [
            (costs[pair], pos, pos + 2)
            for pos in range(size - 1)
            if (pair := word[pos : pos + 2]) in costs
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            right_start = stops[start]
            # Skip stale entries, where either symbol has been merged since the pair was queued.
            if not 0 < right_start < stop or stops[right_start] != stop:
                continue
            stops[start], stops[right_start], previous[stop] = stop, 0, start
            if start and (pair := word[previous[start] : stop]) in costs:
                heapq.heappush(heap, (costs[pair], previous[start], stop))
            if stop < size and (pair := word[start : stops[stop]]) in costs:
                heapq.heappush(heap, (costs[pair], start, stops[stop]))

        ids, start = [], 0
        while start < size:
            symbol = word[start : stops[start]]
            start = stops[start]
            ids += (
                (self._ids[symbol],)
                if symbol in self._ids
                else map(self._byte_ids.get, symbol.encode())
            )
        return ids

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no merge can cross, so the words between them can be encoded independently."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._stick.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each sequence of ``ids`` delimited by ``bounds`` into a string."""
        data, starts = text_bytes(self._surfaces.take(ids))
        piece_types = self._kinds[ids]
        byte_bounds = starts[bounds]
        if self._prefix:
            # Strip the dummy prefix added during encoding from the first non-empty piece of each text.
            text_starts = byte_bounds[:-1][np.diff(byte_bounds) > 0]
            prefix_pos = text_starts[
                self._opens_word[ids[np.searchsorted(starts, text_starts, "right") - 1]]
            ]
            data = np.delete(data, prefix_pos)
            byte_bounds = byte_bounds - np.searchsorted(prefix_pos, byte_bounds)
        try:
            texts = to_binary_array(data, byte_bounds).cast(pa.string())
        except pa.ArrowInvalid:
            texts = None
        # Model-generated ids can contain invalid UTF-8 bytes, or a control id in the middle of a character.
        control_pos = np.flatnonzero(
            (piece_types[:-1] == CONTROL) & (piece_types[1:] == BYTE)
        )
        if (
            texts is None
            or (
                text_bytes(self._surfaces.take(ids[control_pos + 1]))[0] >> 6 == 2
            ).any()
        ):
            return pa.array(
                map(self._decode_with_stray_bytes, np.split(ids, bounds[1:-1])),
                pa.string(),
            )
        return texts

    def _decode_with_stray_bytes(self, ids: np.ndarray) -> str:
        runs = (
            text_bytes(self._surfaces.take([*run]))[0]
            for _, run in groupby(ids.tolist(), self._kinds.item)
        )
        text = "".join(run.tobytes().decode(errors="surrogateescape") for run in runs)
        has_prefix = self._opens_word[ids[self._kinds[ids] != CONTROL][:1]].any()
        return re.sub(
            "[\udc80-\udcff]",
            "�",
            text.removeprefix(self._prefix) if has_prefix else text,
        )


@lru_cache(1)
def load_piece_codec(model: bytes) -> SentencePieceCodec:
    """Return the codec for a serialized model. Each worker reuses it, including its word cache, across tasks."""
    return SentencePieceCodec(model)


def _broadcast_model(spark: SparkSession, model_path: str | Path):
    """Validate and broadcast a model, so that an unsupported one fails on the driver before any task starts."""
    model = Path(model_path).read_bytes()
    load_piece_codec(model)
    return spark.sparkContext.broadcast(model)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message. Non-varint values are left as raw bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_id, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_id, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_id, message[offset - size : offset]
