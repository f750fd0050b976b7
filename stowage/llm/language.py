"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language sample. The sample of the
text's own language gives the longest matches, and therefore the fewest phrases. A suffix automaton built
from the sample extends a match with one transition per byte.
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.texts import (
    bounds_from_lengths,
    run_indices,
    slice_batches,
    text_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 128

# Texts are split into fixed-size lanes that are parsed in lockstep. A warm-up pass predicts each lane's start state.
LANE_BYTES, RUN_UP_BYTES = 512, 96

# The state with no match to extend: at the start of a text, and after a byte that is not in the sample.
NO_MATCH = 0

# Letters and non-ASCII bytes map to themselves, and all other bytes map to a space. That frees 0 for lane padding,
# and 1 for marking unused automaton slots.
BLANK, PADDING, UNUSED = 0x20, 0, 1
BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else BLANK for byte in range(256)],
    np.uint8,
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% of the documents and holding out the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    samples = build_language_samples(documents.filter(~held_out))
    return identify_languages(documents, samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mean_match_bytes"
    )


def build_language_samples(
    labelled: DataFrame, max_documents: int = 400, max_passages: int = 512
) -> dict[str, str]:
    """Build a sample text for each language in ``labelled`` (doc_id, text, lang).

    Samples up to ``max_documents`` documents per language, splits them into passages, and keeps up to
    ``max_passages`` distinct passages, so that long or heavily duplicated texts do not dominate. Only those
    passages are collected to the driver. Rows with no label or no letters are ignored. Raises ``ValueError``
    if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return {}

    # Pre-sample to limit skew: only about 2 * max_documents rows are shuffled per language, however common it is.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 48)) / (1 << 48)
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts
            for item in (lang, 2 * max_documents / count)
        )
    )
    document_window = Window.partitionBy("lang").orderBy(sample_key, "text")
    passage_window = Window.partitionBy("lang").orderBy(
        F.xxhash64("passage"), "passage"
    )
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    samples = (
        labelled.filter(sample_key < fractions[F.col("lang")])
        .select("lang", "text", F.row_number().over(document_window).alias("draw"))
        .filter(F.col("draw") <= max_documents)
        .select("lang", F.explode(passages).alias("passage"))
        .distinct()
        .withColumn("draw", F.row_number().over(passage_window))
        .filter(F.col("draw") <= max_passages)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("passage")).alias("passages"))
        .collect()
    )
    return _filter_mislabelled_passages(dict(sorted(samples)))


def _filter_mislabelled_passages(
    passages_by_lang: Mapping[str, list[str]],
) -> dict[str, str]:
    """Concatenate each language's passages, excluding those from mislabelled documents or shared boilerplate.

    Uses two-fold cross-validation: each fold is classified with samples built from the other fold. If all of
    a language's passages would be dropped, they are all kept instead.
    """
    valid = {language: [] for language in passages_by_lang}
    for fold in (0, 1):
        parsers = [
            build_parser(" ".join(passages[1 - fold :: 2]))
            for passages in passages_by_lang.values()
        ]
        for lang_idx, (language, passages) in enumerate(passages_by_lang.items()):
            phrase_counts = count_phrases(
                *normalize_texts(pa.array(passages[fold::2], pa.string())), parsers
            )
            valid[language] += compress(
                passages[fold::2], phrase_counts[lang_idx] == phrase_counts.min(axis=0)
            )
    build_parser.cache_clear()
    return {
        language: " ".join(valid[language] or passages)
        for language, passages in passages_by_lang.items()
    }


def identify_languages(documents: DataFrame, samples: Mapping[str, str]) -> DataFrame:
    """Predict each row's language, and return ``doc_id``, ``lang_pred``, ``score`` and ``mean_match_bytes``.

    Each phrase costs log2(sample length) bits, so longer samples have no advantage. The language with the lowest
    cost is predicted, and ties go to the first in sort order. ``score`` is its softmax probability, with costs
    first divided by the square root of the phrase count, since random variation grows at that rate.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if there are no samples.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows. Neither texts nor
    matches are truncated; a task needs memory of tens of times the text's size.
    """
    languages = sorted(samples)
    broadcast_samples = documents.sparkSession.sparkContext.broadcast(
        [samples[language] for language in languages]
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = [build_parser(sample) for sample in broadcast_samples.value or [""]]
        bits_per_phrase = np.array([[parser.bits_per_phrase] for parser in parsers])
        labels = np.array(languages or [UNDETERMINED], object)
        for batch in slice_batches(batches):
            data, bounds = normalize_texts(batch["text"])
            phrase_counts = count_phrases(data, bounds, parsers)
            costs = phrase_counts * bits_per_phrase
            best_idx = costs.argmin(axis=0)
            n_phrases = phrase_counts[best_idx, np.arange(len(best_idx))].clip(1)
            is_classifiable = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
                languages
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(
                        np.where(is_classifiable, labels[best_idx], UNDETERMINED),
                        pa.string(),
                    ),
                    "score": is_classifiable
                    / np.exp2((costs.min(axis=0) - costs) / np.sqrt(n_phrases)).sum(
                        axis=0
                    ),
                    "mean_match_bytes": is_classifiable * np.diff(bounds) / n_phrases,
                }
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(
        F.col("doc_id").cast("long"), "text", has_letter.alias("has_letter")
    ).mapInArrow(
        predict_batches,
        "doc_id long, lang_pred string, score double, mean_match_bytes double",
    )


class PhraseParser(NamedTuple):
    """A suffix automaton whose sparse transition table is compressed by row displacement (Tarjan and Yao, 1979).

    A state is the offset of its row. It has a transition on a byte if ``symbols[state + byte] == byte``, and
    ``targets[state + byte]`` is then the next state. The `NO_MATCH` row holds the transitions that start a phrase.
    """

    symbols: np.ndarray
    targets: np.ndarray
    bits_per_phrase: float

    def run_lanes(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane (column) through all ``steps``, and return the end states and counts of phrases started."""
        n_extended = np.zeros(len(states), np.int16)
        for step in steps:
            has_transition = self.symbols.take(states + step) == step
            n_extended += has_transition
            states = self.targets.take(states * has_transition + step)
        return states, len(steps) - n_extended

    def run_lane(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        """Scalar version of `run_lanes`, since a plain loop is faster for a single lane."""
        symbols = memoryview(self.symbols)
        targets = memoryview(self.targets)
        n_phrases = 0
        for byte in lane.tolist():
            if symbols[state + byte] != byte:
                state, n_phrases = NO_MATCH, n_phrases + 1
            state = targets[state + byte]
        return state, n_phrases


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ``texts``, and collapse each run of ASCII digits, punctuation and whitespace to a single space."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    data = BYTE_NORMALIZATION_TABLE[data]
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == BLANK) & (data[:-1] == BLANK)
    is_extra_space[bounds] = False
    return data[~is_extra_space[:-1]], bounds - np.searchsorted(
        np.flatnonzero(is_extra_space), bounds
    )


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton. Paths from state 0 are the substrings of ``symbols``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        # The target state also represents longer strings that do not end here, so clone it for the shorter ones.
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions


@lru_cache(MAX_LANGUAGES)
def build_parser(sample: str) -> PhraseParser:
    """Compile a sample into a parser. Built once per worker, as the automaton is tens of times larger than the text."""
    data, _ = normalize_texts(pa.array([sample]))
    transitions = build_suffix_automaton(data.tolist())
    # ``occupied_mask`` has one bit per slot, starting at the current offset. Every row gets a unique offset.
    offsets = [NO_MATCH]
    offset = 256
    occupied_mask = 0
    for row in transitions[1:]:
        row_mask = sum(1 << byte for byte in row)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= row_mask
        offsets.append(offset)

    symbols = np.full(offset + 256, UNUSED, np.uint8)
    targets = np.full(offset + 256, NO_MATCH, np.int32)
    for offset, row in zip(offsets, transitions, strict=True):
        for byte, target in row.items():
            symbols[offset + byte], targets[offset + byte] = byte, offsets[target]
    symbols[:256] = UNUSED
    return PhraseParser(symbols, targets, float(np.log2(len(data) + 256)))


def count_phrases(
    data: np.ndarray, bounds: np.ndarray, parsers: list[PhraseParser]
) -> np.ndarray:
    """Count the longest-match phrases that each parser (row) needs to cover each normalized text (column).

    Each lane must start in the previous lane's end state. Parses from different start states converge quickly,
    so a warm-up pass over the end of the previous lane almost always predicts that state. Lanes with a
    mispredicted start state are parsed again.
    """
    lengths = np.diff(bounds)
    lane_bounds = bounds_from_lengths(-(-lengths // LANE_BYTES))
    lanes = np.full((lane_bounds[-1], LANE_BYTES), PADDING, np.uint8)
    lanes.ravel()[
        np.arange(len(data))
        + np.repeat(lane_bounds[:-1] * LANE_BYTES - bounds[:-1], lengths)
    ] = data
    steps = np.ascontiguousarray(lanes.T)
    is_continuation = np.ones(len(lanes) + 1, bool)
    is_continuation[lane_bounds] = False

    counts = []
    for parser in parsers:
        predicted_states, _ = parser.run_lanes(
            steps[-RUN_UP_BYTES:], np.full(len(lanes), NO_MATCH, np.int32)
        )
        start_states = np.where(
            is_continuation[:-1], np.roll(predicted_states, 1), NO_MATCH
        )
        end_states, phrases_per_lane = parser.run_lanes(steps, start_states)
        for lane in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrases_per_lane[lane] = parser.run_lane(
                    lanes[lane], int(start_states[lane])
                )
                lane += 1
        # Subtract the padding, since each padding byte was counted as a new phrase.
        counts.append(
            np.bincount(run_indices(lane_bounds), phrases_per_lane, len(lengths))
            - (-lengths % LANE_BYTES)
        )
    return np.array(counts, float)
