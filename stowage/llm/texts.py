"""Vectorized NumPy helpers for batches of texts, so that tasks process millions of words without a Python loop.

Ragged data is stored as a flat array plus offsets. ``bounds`` has one more entry than there are texts,
and text ``i`` covers the items from ``bounds[i]`` up to, but not including, ``bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A batch's intermediate arrays are tens of times the size of its text.
BATCH_BYTES = 2 << 20

# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch: each word's index in ``vocabulary`` and its starting byte offset."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of their ``text`` column. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // target_bytes)
        ):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool wraps the C allocator, which NumPy also uses.
    pa.system_memory_pool().release_unused()


def release_memory_after(result: pa.Table) -> pa.Table:
    """Release unused memory after a memory-intensive step and return its ``result`` unchanged."""
    release_memory()
    return result


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and their bounds. Inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into one binary value, which is much cheaper for Spark to transfer than an array."""
    return to_binary_array(values, bounds * values.itemsize).cast(pa.binary())


def unpack_runs(runs: pa.ChunkedArray, dtype: type | np.dtype) -> np.ndarray:
    """Unpack ``runs`` produced by `pack_runs` into a single flat array."""
    return text_bytes(runs.combine_chunks())[0].view(dtype)


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split texts on ASCII whitespace: space, and the control characters from tab to carriage return."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        data[in_word], bounds_from_lengths(ends + 1 - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        starts,
        np.searchsorted(starts, bounds),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` items starting at each position. Use `remaining_in_run` to find valid windows."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= HASH_MULTIPLIER
        combined[:-offset] += hashes[offset:]
    return combined


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so that any subset of their bits can serve as a hash."""
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    values = (values ^ (values >> 29)) * HASH_MULTIPLIER
    return values ^ (values >> 32)


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs with the given ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def remaining_in_run(bounds: np.ndarray) -> np.ndarray:
    """Count the items from each position (inclusive) to the end of its run: the widest window that fits there."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
