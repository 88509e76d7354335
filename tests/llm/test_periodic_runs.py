"""Test periodic run detection against a brute-force search over all periods."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpora import (
    corpus,
    to_sorted_tuples,
    make_random_text,
    add_colliding_columns,
    split_words,
)
from toteflow.llm import queries
from toteflow.llm.periodic_runs import collapse_runs, find_runs
from toteflow.llm.suffix_tree import SuffixForest
from toteflow.llm.tables import read_table


def brute_force_runs(words, min_repeats=4, min_length=6):
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_report(doc_id, words):
    runs = brute_force_runs(words)
    longest = min(runs, key=lambda run: -run[1], default=None)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        w for i, w in enumerate(words) if i not in dropped
    )
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *[sha256(text.encode()).hexdigest() for text in texts],
    )


def fibonacci_word(steps):
    previous, word = [1], [0]
    for _ in range(steps):
        previous, word = word, word + previous
    return word


def test_suffix_forest_sorts_suffixes_and_computes_common_prefix_lengths():
    text = [*fibonacci_word(7), 2, 0, 0, 0, 1, -1]
    forest = SuffixForest(np.array([5, -1, *text]), np.array([0, 2, 2 + len(text)]))
    assert np.argsort(forest.visits[2:]).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    left, right = np.nonzero(~np.eye(len(text), dtype=bool))
    expected = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(left, right)
    ]
    assert forest.common_lengths(left + 2, right + 2).tolist() == expected


@pytest.mark.parametrize("limits", [(2, 2), (3, 7), (4, 6)])
def test_finds_all_runs_in_highly_repetitive_sequences(limits):
    rng = random.Random(1)

    def make_nested(depth):
        parts = (
            [make_nested(depth - 1) for _ in range(rng.randint(1, 2))]
            if depth
            else [[rng.randrange(3)]]
        )
        return sum(parts, []) * rng.randint(1, 5)

    sequences = [rng.choices(range(1 + n % 3), k=n % 41) for n in range(600)] + [
        make_nested(2) for _ in range(200)
    ]
    sequences.append(fibonacci_word(14))
    actual = find_runs(
        np.array(sum(sequences, [])), np.array(list(map(len, sequences))), *limits
    )
    expected = [
        (n, *run)
        for n, sequence in enumerate(sequences)
        for run in brute_force_runs(sequence, *limits)
    ]
    assert list(zip(*actual)) == expected


def test_run_report_matches_brute_force(spark, small_dir):
    rows = [
        (
            n,
            " ".join(
                make_random_text(n, n % 7)
                + make_random_text(-n, 1 + n % 9, 2) * (n % 8)
                + make_random_text(n, n % 3)
            ),
        )
        for n in range(200)
    ]
    docs = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .union(corpus(spark, [*rows, (0, None)]))
    )
    expected = [
        reference_run_report(doc_id, split_words(text))
        for doc_id, text in docs.collect()
    ]
    assert sum(row[1] > 1 for row in expected) > 3
    assert to_sorted_tuples(
        queries.build_run_report(add_colliding_columns(docs, "longest")).collect()
    ) == to_sorted_tuples(expected)


def test_collapse_preserves_whitespace_and_columns_on_edge_cases(spark):
    line = " ".join(make_random_text(1, 30_000))
    expected_by_text = {
        " Héad\n\nla  la\tla la la la\n tail ": (" Héad\n\nla\n tail ", 8, [(1, 6, 1)]),
        "a b a b a b a b a": ("a b", 9, [(0, 9, 2)]),
        "no no no no no No": ("no no no no no No", 6, []),
        "\n".join([line] * 4): (line, 120_000, [(0, 120_000, 30_000)]),
        "a " * 50_000
        + "b " * 50_000: ("a b ", 100_000, [(0, 50_000, 1), (50_000, 50_000, 1)]),
        " \n": (" \n", 0, []),
        "": ("", 0, []),
        None: (None, 0, []),
    }
    docs = add_colliding_columns(
        corpus(spark, [(None, text) for text in expected_by_text] * 2), "runs", "a.b"
    )
    result = collapse_runs(docs)
    assert result.columns == [*docs.columns, "n_words"]
    rows = result.collect()
    assert [
        (row.text, row.n_words, list(map(tuple, row.runs))) for row in rows
    ] == list(expected_by_text.values()) * 2
    assert {row.record for row in rows} == {"record"}


def test_empty_input_and_null_text(spark):
    assert collapse_runs(corpus(spark, [])).collect() == []
    assert collapse_runs(corpus(spark, [(1, None)])).collect() == [(1, None, 0, [])]
