"""Brute-force reference implementations of the corpus operators, for texts and vectors keyed by ID."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, window_size: int) -> list:
    return [
        items[start : start + window_size]
        for start in range(len(items) - window_size + 1)
    ]


def base_measurements(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines, and words covered by repeated 5-grams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 5))
    covered = {
        start + offset
        for start, ngram in enumerate(sliding_windows(words, 5))
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def remove_repeated_words(
    texts: dict, window_size: int
) -> dict[int, tuple[int, int, str]]:
    """Remove repeated word n-grams. Return (word count, removed word count, remaining text) per document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed = tuple(split_words(texts[doc_id])), set()
        for start, ngram in enumerate(sliding_windows(words, window_size)):
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            " ".join(word for i, word in enumerate(words) if i not in removed),
        )
    return results


def remove_repeated_bytes(
    texts: dict, window_size: int
) -> dict[int, tuple[int, int, int, bytes]]:
    """Return (byte count, removed byte count, removed span count, remaining bytes) per document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        ngrams, removed = sliding_windows(data, window_size), [False] * len(data)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removed[start : start + window_size] = [True] * window_size
        seen.update(ngrams)
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed),
            sum(is_removed for is_removed, _ in groupby(removed)),
            remaining,
        )
    return results


def connected_components(node_ids, edges) -> dict[int, tuple[int, int]]:
    """Return (smallest ID in the component, degree) per node ID."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (root, len(neighbours[node])) for node, root in roots.items()}


def jaccard_groups(
    texts: dict, shingle_size: int = 5, threshold_pct: int = 75
) -> dict[int, tuple[int, int, int]]:
    """Cluster by Jaccard similarity. Return (shingle count, component ID, degree) per document ID."""
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(split_words((text or "").translate(ASCII_LOWER)))
        shingles[doc_id] = {
            " ".join(window)
            for window in sliding_windows(words, shingle_size) or [words]
            if window
        }

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        n_common = len(left & right)
        return 100 * n_common >= threshold_pct * (len(left) + len(right) - n_common)

    components = connected_components(
        texts,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return {doc_id: (len(shingles[doc_id]), *components[doc_id]) for doc_id in texts}


def cosine_groups(vectors: dict, threshold: float = 0.95) -> dict[int, tuple[int, int]]:
    """Cluster by cosine similarity. Return (component ID, degree) per vector ID."""
    ids_by_dimension, edges = defaultdict(list), []
    for vec_id, vector in vectors.items():
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            ids_by_dimension[len(vector)].append(vec_id)
    for ids in ids_by_dimension.values():
        unit_vectors = np.array(
            [np.divide(vectors[vec_id], math.hypot(*vectors[vec_id])) for vec_id in ids]
        )
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        edges += [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    return connected_components(vectors, edges)
