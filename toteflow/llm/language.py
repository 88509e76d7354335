"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into *phrases*, each the longest substring that also occurs in a language's
reference text. The closer the language, the fewer phrases are needed. A longer reference has longer
matches by chance, so the phrase count is weighted by the log of the reference length. Dividing by
the text length in bytes gives an estimate of the cross entropy.
"""

import pickle
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from toteflow.llm.frames import use_small_batches, expand_struct
from toteflow.llm.suffix_automaton import build_automaton
from toteflow.llm.words import counts_to_offsets, counts_to_run_ids, to_utf8_buffers

UNDETERMINED = "und"

# Segment size for vectorized parsing, which handles thousands of segments at once. Phrases can span segments.
_SEGMENT_BYTES = 256
# Number of warm-up bytes parsed before a segment to predict its start state.
_RUN_UP = 96
# Never occurs in UTF-8. Pads the last segment of a text and separates the passages of a reference.
_PADDING_BYTE = 0xFF


def train_language_models(
    docs: DataFrame,
    max_passages: int = 128,
    passage_chars: int = 512,
    max_languages: int = 200,
) -> dict[str, bytes]:
    """Build a pickled suffix automaton for each non-null ``lang`` from a bounded sample of its texts.

    Texts are split into passages, and up to ``max_passages`` distinct passages containing a letter are
    sampled per language by hash, so duplicates count once. With the defaults an automaton is about 1.3 MB.
    Raises ``ValueError`` for more than ``max_languages`` languages, since all automata are broadcast.
    """
    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{passage_chars}}}+"), 0)
    passages = docs.where("lang IS NOT NULL").select(
        "lang", explode(passage_array).alias("passage")
    )
    sampled = (
        passages.where(col("passage").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("passage"))
        .groupBy("lang", pmod("draw", lit(max_passages)).alias("slot"))
        .agg(min_by("passage", "draw").alias("passage"))
    )

    def build_model(sample: pa.Table) -> pa.Table:
        data, offsets = _letters(sample.sort_by("slot")["passage"])
        automaton = _build_compact_automaton(
            np.insert(data, offsets[1:], _PADDING_BYTE)
        )
        return pa.table(
            {"lang": sample["lang"][:1], "automaton": [pickle.dumps(automaton)]}
        )

    models = sampled.groupBy("lang").applyInArrow(
        build_model, "lang string, automaton binary"
    )
    automata = dict(models.take(max_languages + 1))
    if len(automata) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    return automata


def identify_languages(docs: DataFrame, automata: Mapping[str, bytes]) -> DataFrame:
    """Add or replace ``lang_pred``, its ``entropy`` in bits per byte, and a confidence ``score`` from 0 to 1.

    The full text is parsed, ignoring case and non-letter ASCII. The score is the predicted language's
    probability, assuming each extra phrase halves a language's odds. Ties are broken alphabetically.
    If the text is null or has no letters, or ``automata`` is empty, the prediction is ``und`` with score 0
    and null entropy. Only ``text`` is read, duplicate rows are allowed, and empty input gives empty output.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    languages = sorted(automata)
    broadcast_automata = spark.sparkContext.broadcast(
        [pickle.loads(automata[language]) for language in languages]
    )

    @arrow_udf("lang_pred string, entropy double, score double")
    def identify(texts: pa.Array) -> pa.Array:
        is_valid = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_valid = is_valid & bool(languages)
        lang_idx = np.full(len(texts), len(languages))
        entropy = np.zeros(len(texts))
        score = np.zeros(len(texts))
        if is_valid.any():
            lang_idx[is_valid], entropy[is_valid], score[is_valid] = _predict_languages(
                texts.filter(is_valid), broadcast_automata.value
            )
        columns = [
            pa.array([*languages, UNDETERMINED]).take(lang_idx),
            pa.array(entropy, mask=~is_valid),
            pa.array(score),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "entropy", "score"])

    return expand_struct(docs, identify("text"))


def _predict_languages(
    texts: pa.Array, automata: list[dict]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index of the best-matching automaton, the cross entropy and the confidence for each text."""
    data, offsets = _letters(texts)
    phrase_bits = np.array([[automaton["phrase_bits"]] for automaton in automata])
    bits = phrase_bits * _count_phrases(data, offsets, automata)
    odds = np.exp2((bits.min(axis=0) - bits) / phrase_bits.mean())
    return (
        bits.argmin(axis=0),
        bits.min(axis=0) / np.diff(offsets),
        1 / odds.sum(axis=0),
    )


def _count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[dict]
) -> list[np.ndarray]:
    """Count the phrases in each text, returning one array per automaton."""
    sizes = np.diff(offsets)
    segment_counts = sizes // _SEGMENT_BYTES + 1
    padded = np.full(segment_counts.sum() * _SEGMENT_BYTES, _PADDING_BYTE, np.uint8)
    text_idx = counts_to_run_ids(segment_counts)
    for target, start, size in zip(
        counts_to_offsets(segment_counts) * _SEGMENT_BYTES, offsets, sizes
    ):
        padded[target : target + size] = data[start : start + size]
    segments = np.ascontiguousarray(padded.reshape(-1, _SEGMENT_BYTES).T)
    is_continuation = np.diff(text_idx, prepend=-1) == 0
    return [
        np.bincount(text_idx, _parse_segments(segments, is_continuation, automaton))
        for automaton in automata
    ]


def _parse_segments(
    segments: np.ndarray, is_continuation: np.ndarray, automaton: dict
) -> np.ndarray:
    """Count the phrases that start in each segment, given one segment per column of ``segments``.

    ``is_continuation`` marks segments that continue the previous one. Parses from different positions
    almost always converge quickly, so all segments are parsed speculatively at once, each from a start
    state predicted by a short warm-up. If the previous segment ends in a different state, the segment
    is reparsed from that state, which makes the counts exact.
    """
    width = automaton["width"]
    columns = automaton["columns"]
    table = np.tile(np.arange(width, dtype=np.int32) * width, automaton["rows"])
    table[width - 1 :: width] = root_state = width * width
    table[automaton["cells"]] = automaton["targets"]

    def run_automaton(
        states: np.ndarray, byte_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int32)
        for row in byte_rows:
            states = table.take(states + columns.take(row))
            phrase_counts += states < root_state
        return states, phrase_counts

    predicted_states = (
        np.roll(
            run_automaton(
                np.zeros(len(is_continuation), np.int32), segments[-_RUN_UP:]
            )[0],
            1,
        )
        * is_continuation
    )
    end_states, phrase_counts = run_automaton(predicted_states, segments)
    predicted_states = predicted_states.tolist()
    end_states = end_states.tolist()
    transitions = memoryview(table)
    for segment in np.flatnonzero(is_continuation).tolist():
        if (state := end_states[segment - 1]) != predicted_states[segment]:
            num_phrases = 0
            for column in columns[segments[:, segment]].tolist():
                state = transitions[state + column]
                num_phrases += state < root_state
            end_states[segment], phrase_counts[segment] = state, num_phrases
    return phrase_counts


def _build_compact_automaton(reference: np.ndarray) -> dict:
    """Build the reference's suffix automaton as a sparse transition table with one column per distinct byte.

    Column 0 is for bytes missing from the reference, and the last column is for padding. An empty cell
    ends the phrase and transitions to one of the first rows, which represent a new phrase starting with
    that column's byte. The automaton's own states follow those rows. Targets are flat table indices.
    """
    alphabet = np.unique(reference)
    width = len(alphabet) + 1
    columns = np.zeros(256, np.int64)
    columns[alphabet] = np.arange(1, width)
    transitions = build_automaton(columns[reference].tolist())[0]
    rows = [
        {},
        *[transitions[transitions[0][column]] for column in range(1, width)],
        *transitions,
    ]
    entries = [
        (row_idx * width + column, (width + state) * width)
        for row_idx, row in enumerate(rows)
        for column, state in row.items()
        if column < width - 1
    ]
    cells, targets = np.array(entries, np.int32).T
    layout = {
        "width": width,
        "rows": len(rows),
        "columns": columns,
        "cells": cells,
        "targets": targets,
    }
    return {**layout, "phrase_bits": np.log2(len(reference))}


def _letters(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffers``, but lowercase the texts and collapse each run of non-letter ASCII to one space."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data - ord("a") < 26)
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    drop_mask = ~(is_letter | follows_letter[:-1])
    return np.where(is_letter, data, ord(" "))[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )
