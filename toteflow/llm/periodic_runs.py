"""Detection of consecutive repetitions in text, such as those from looping generators and broken scrapers.

A *run* is a maximal repetition: a span of words that cannot be extended in either direction with the
same smallest period. All runs can be found from two candidates per word (Bannai et al., 2017):

1. Under either the word ordering or its inverse, one rotation of a run's period is the longest Lyndon
   word at its position, called its *Lyndon root*. It ends where the next smaller suffix starts.
2. Each candidate root is extended to the right using the text's suffix tree. If it can still reach the
   minimum length, it is extended to the left using the reversed text's tree. Both take constant time.

The cost per text is therefore near-linear regardless of its periods, and no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from toteflow.llm.frames import use_small_batches, expand_struct
from toteflow.llm.suffix_tree import SuffixForest, iter_sparse_table_rows
from toteflow.llm.words import (
    Words,
    to_binary_array,
    counts_to_offsets,
    counts_to_run_ids,
)

_RESULT_SCHEMA = "text string, n_words long, runs array<struct<start: long, length: long, period: long>>"
_END_SENTINEL = -1


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse each run of at least ``min_repeats`` periods and ``min_words`` words to its first period.

    Adds or replaces ``text`` (collapsed, with the remaining whitespace preserved), ``n_words`` (the original
    word count) and ``runs``. Each run has a zero-based ``start``, a ``length`` and a ``period`` in words,
    and runs are sorted by start, then period. Runs can overlap and nest; a word is removed if it falls
    after the first period of any run.

    Words are compared exactly, for texts of any length; a task needs about 300 bytes per word of its
    longest text. Null texts stay null and, like empty texts, have no words or runs. Only ``text`` is
    read, so duplicate rows and nulls in other columns have no effect. Empty input gives empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice.")
    use_small_batches(docs.sparkSession)

    @arrow_udf(_RESULT_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        text_idx, start, length, period = find_runs(
            words.numbered[0], words.counts, min_repeats, min_words
        )
        runs = pa.StructArray.from_arrays(
            [start, length, period], ["start", "length", "period"]
        )
        first_word = words.first[text_idx] + start
        collapsed = _remove_word_ranges(
            words, first_word + period, first_word + length
        ).cast(texts.type)
        fields = {
            "text": pc.if_else(texts.is_valid(), collapsed, None),
            "n_words": pa.array(words.counts),
            "runs": pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(texts) + 1)), runs
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # Mark the UDF nondeterministic so Spark doesn't duplicate the call in each filter on its result.
    return expand_struct(docs, collapse.asNondeterministic()("text"))


def find_runs(
    symbols: np.ndarray, counts: np.ndarray, min_repeats: int, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the sequence index, start, length and period of every run, sorted by sequence, start and period.

    ``symbols`` holds concatenated sequences of non-negative integers, and ``counts`` gives their lengths.
    """
    terminated = np.insert(symbols, np.cumsum(counts), _END_SENTINEL)
    offsets = counts_to_offsets(counts + 1)
    seq_idx_by_pos = counts_to_run_ids(counts + 1)
    forest = SuffixForest(terminated, offsets)

    max_period = int(counts.max(initial=0)) // min_repeats
    end = np.concatenate(
        [
            _find_next_smaller(order, max_period)
            for order in (forest.visits, -forest.visits)
        ]
    )
    root = np.tile(np.arange(len(terminated)), 2)
    in_bounds = (end - root <= max_period) & (end < offsets[seq_idx_by_pos[root] + 1])
    root, period = root[in_bounds], (end - root)[in_bounds]

    # A run has a Lyndon root in every period. Only the first is reported, so its left extension is under one period.
    length, required_length = period + forest.common_lengths(
        root, root + period
    ), np.maximum(min_length, min_repeats * period)
    root, period, length, required_length = [
        values[length + period > required_length]
        for values in (root, period, length, required_length)
    ]
    seq_idx = seq_idx_by_pos[root]
    left_extension = _common_suffix_lengths(
        terminated, offsets, seq_idx, root, root + period
    )
    start, length = root - left_extension - offsets[seq_idx], length + left_extension

    run_idx = np.flatnonzero((left_extension < period) & (length >= required_length))
    run_idx = run_idx[np.lexsort([period[run_idx], start[run_idx], seq_idx[run_idx]])]
    return seq_idx[run_idx], start[run_idx], length[run_idx], period[run_idx]


def _common_suffix_lengths(
    terminated: np.ndarray,
    offsets: np.ndarray,
    seq_idx: np.ndarray,
    pos_a: np.ndarray,
    pos_b: np.ndarray,
) -> np.ndarray:
    """Return the longest common suffix length before each pair of positions, using reversed-sequence suffix trees."""
    unique_seq_idx, inverse = np.unique(seq_idx, return_inverse=True)
    sizes = np.diff(offsets)[unique_seq_idx]
    sentinel_pos = offsets[unique_seq_idx + 1] - 1
    starts = counts_to_offsets(sizes)
    # Position ``p`` of the reversed sequences holds the symbol before original position ``reverse_base - p``.
    reverse_base = starts[:-1] + sentinel_pos
    reversed_symbols = terminated[
        np.repeat(reverse_base, sizes) - np.arange(starts[-1]) - 1
    ]
    return SuffixForest(reversed_symbols, starts).common_lengths(
        reverse_base[inverse] - pos_a, reverse_base[inverse] - pos_b
    )


def _find_next_smaller(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the index of each element's next smaller value, or an index past ``max_distance`` if none is in range."""
    padded = np.append(values, np.iinfo(values.dtype).min).astype(values.dtype)
    next_idx = np.arange(1, len(padded))
    for level, minima in reversed(
        list(enumerate(iter_sparse_table_rows(padded, max_distance.bit_length())))
    ):
        next_idx += (minima[next_idx] > values) << level
    return next_idx


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given word ranges from the texts, along with the whitespace preceding each range."""
    size = len(words.ends) + 1
    word_drop_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )
    byte_drop_mask = np.repeat(
        word_drop_mask, np.diff(words.ends, prepend=0, append=len(words.data))
    )
    return to_binary_array(
        words.data[~byte_drop_mask],
        words.offsets - np.searchsorted(np.flatnonzero(byte_drop_mask), words.offsets),
    )
