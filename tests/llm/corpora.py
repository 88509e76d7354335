"""Helpers for building small synthetic corpora."""

import random
import re

# Column names that the operators use internally or in their output.
COLLIDING_COLUMN_NAMES = [
    "id",
    "version",
    "root",
    "record",
    "found",
    "outline",
    "rare",
    "position",
    "row",
    "score",
    "kept",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, length, vocabulary=5000):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def corpus(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs. Each text may be a string or a list of words."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def add_colliding_columns(df, *extra_names):
    """Add columns whose names collide with the operators' columns. Each holds its own name as a literal."""
    return df.selectExpr(
        "*",
        *[f"'{name}' AS `{name}`" for name in [*COLLIDING_COLUMN_NAMES, *extra_names]],
    )


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
