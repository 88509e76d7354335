"""Grouping of rare spelling variants under a frequent canonical form at edit distance 1.

Each word is represented by a vector of letter counts. A deletion decrements one count, and a
substitution also increments another, so neighbors lie within an L1 distance of two:

1. The vectors for each word length form a k-d tree. Its top levels partition them into *cells*, and
   each word is routed to the cells within its search range, for its own length and one letter shorter.
2. A task builds the rest of a cell's tree and runs the range queries for the words routed there.
3. The difference of two vectors in range identifies the deletion or substitution. That edit is applied
   at each occurrence of the letter and looked up, which avoids pairwise comparison of anagrams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from toteflow.llm.frames import map_batches, staging
from toteflow.llm.kd_tree import KdTree
from toteflow.llm.words import mix64, concat_ranges
from toteflow.operators.skew import join_lookup
from toteflow.session import materialize, get_shuffle_partitions

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_SEARCH_BATCH_SIZE = 1 << 13
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


@dataclass(frozen=True)
class CellConfig:
    """Size limits, in letters, that bound task memory and broadcast size. They do not affect results."""

    letters: int = 400_000
    """Target cell size. An oversized cell, such as one with many anagrams, is split across several tasks."""
    visiting_letters: int = 1_000_000
    """Target total size of the query words per task."""
    sample_letters: int = 1_000_000
    """Approximate size of the sample used to build the top levels of the trees, which are broadcast."""


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 7, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letters`` is the body of a regex character class. Null and empty texts yield no rows, texts may
    have any length, and duplicate rows each count. Ids may be null, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    word = translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", word
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    config: CellConfig = CellConfig(),
) -> DataFrame:
    """Return the count ``n`` and canonical form of each distinct ``word`` meeting ``min_length`` and ``min_count``.

    ``n_near`` counts its neighbors: the other such words that differ by one inserted, deleted or
    substituted code point. The most frequent neighbor, with ties broken by code point order, is its
    ``form`` if that neighbor's count, ``form_n``, is at least ``min_ratio`` times ``n``; otherwise
    both are null. ``root`` is the word reached by following ``form`` transitively.

    Each input row is one occurrence, so duplicate rows add to the count. Null words and other
    columns are ignored, words may have any length, and empty input gives an empty result.
    """
    if min_ratio < 2:
        raise ValueError("A form must be used at least twice as often as its variants.")
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    with staging(occurrences.sparkSession) as persist_result:
        # A single condition checks length once per distinct word. A separate length predicate would be
        # pushed down below the aggregation and recompute the word for every occurrence.
        words = materialize(
            word_counts.where(
                when(F.length("word") >= min_length, col("n")) >= min_count
            )
        )
        symmetric_pairs_sql = """stack(2, word, named_struct('rank', -other_n, 'word', other),
                                other, named_struct('rank', -n, 'word', word)) AS (word, near)"""
        neighbors = (
            find_near_word_pairs(words, config)
            .selectExpr(symmetric_pairs_sql)
            .unionByName(words, allowMissingColumns=True)
        )
        top_neighbors = (
            neighbors.groupBy("word")
            .agg(F.max("n"), count("near"), F.min("near"))
            .toDF("word", "n", "n_near", "best")
        )
        forms = top_neighbors.withColumn(
            "best", when(-col("best.rank") >= min_ratio * col("n"), col("best"))
        )
        forms = materialize(
            forms.selectExpr(
                "word", "best.word AS form", "n", "n_near", "-best.rank AS form_n"
            )
        )
        with_roots = join_lookup(forms, _resolve_roots(forms, min_ratio), ["word"])
        return persist_result(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def find_near_word_pairs(
    words: DataFrame, config: CellConfig = CellConfig()
) -> DataFrame:
    """Return each pair of the distinct, non-empty ``word`` values at edit distance 1, once, with both counts."""
    cell_keys = ["length", "cell"]
    routed = materialize(
        _partition_into_cells(words.select("word", "n").where("word != ''"), config)
    )
    salt_counts = routed.groupBy(cell_keys).agg(
        expr(
            f"least(count_if(NOT visits), ceil(sum(if(visits, 0, length)) / {2 * config.letters})) AS slices"
        ),
        expr(
            f"least(count_if(visits), ceil(sum(if(visits, length, 0)) / {config.visiting_letters})) AS shifts"
        ),
    )

    def salt_or_replicate(n_salts_col: str, salt_condition: str):
        return expr(
            f"explode(if({salt_condition}, array(pmod(xxhash64(word), {n_salts_col})), sequence(0, {n_salts_col} - 1)))"
        )

    tile_keys = [*cell_keys, "slice", "shift"]
    return (
        join_lookup(routed, salt_counts.where("slices > 0"), cell_keys, "inner")
        .withColumn("slice", salt_or_replicate("slices", "NOT visits"))
        .withColumn("shift", salt_or_replicate("shifts", "visits"))
        .select(*tile_keys, "visits", "word", "n")
        .repartition(get_shuffle_partitions(words.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(_search_cell, _PAIRS_SCHEMA)
    )


def _partition_into_cells(words: DataFrame, config: CellConfig) -> DataFrame:
    """Route each word to the (``length``, ``cell``) that indexes it and, with ``visits`` set, to each one it queries."""
    fraction = min(
        1.0,
        config.sample_letters / (words.agg(F.sum(F.length("word"))).first()[0] or 1),
    )
    sample = (
        words.where(pmod(xxhash64("word", "n"), lit(1 << 40)) < fraction * (1 << 40))
        .select("word")
        .toArrow()
    )
    routing_trees = {}
    for length, sample_rows in _group_by_length(sample):
        code_points = _to_code_points(sample_rows["word"], length)
        alphabet = np.unique(code_points)
        routing_trees[length] = alphabet, KdTree(
            _count_letters(code_points, alphabet), fraction * config.letters / length
        )
    routing_trees = words.sparkSession.sparkContext.broadcast(routing_trees)
    single_cell_fallback = np.zeros(1), KdTree(np.zeros((0, 1)))

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        routed = []
        for word_length, rows in _group_by_length(batch):
            code_points = _to_code_points(rows["word"], word_length)
            for length, surplus, shortfall in [
                (word_length, 0, 0),
                (word_length, 1, 1),
                (word_length - 1, 1, 0),
            ]:
                alphabet, tree = routing_trees.value.get(length, single_cell_fallback)
                row_idx, cell_ids = tree.leaves_near(
                    _count_letters(code_points, alphabet), surplus, shortfall
                )
                routing_cols = [
                    np.full(len(row_idx), length, np.int32),
                    cell_ids,
                    np.full(len(row_idx), surplus > 0),
                ]
                routed.append(
                    pa.record_batch(
                        [*rows.take(row_idx), *routing_cols],
                        ["word", "n", "length", "cell", "visits"],
                    )
                )
        return pa.concat_batches(routed)

    return map_batches(
        words, route_batch, "word string, n long, length int, cell int, visits boolean"
    )


def _search_cell(tile: pa.Table) -> pa.Table:
    """Return the tile's (query word, indexed word) pairs at edit distance 1."""
    indexed = tile.filter(pc.invert(tile["visits"])).select(["word", "n"])
    pairs = [pa.table([*indexed[:0], *indexed[:0]], ["word", "n", "other", "other_n"])]
    if not len(indexed):
        return pairs[0]
    index = _CellIndex(
        _to_code_points(indexed["word"], tile["length"][0].as_py()),
        np.unique(_to_code_points(tile["word"], 1)),
    )
    for length, queries in _group_by_length(
        tile.filter(tile["visits"]).select(["word", "n"])
    ):
        for batch in queries.to_batches(math.ceil(_SEARCH_BATCH_SIZE / length)):
            query_idx, word_idx = index.one_edit_from(
                _to_code_points(batch["word"], length)
            )
            pairs.append(
                pa.table(
                    [*batch.take(query_idx), *indexed.take(word_idx)],
                    pairs[0].column_names,
                )
            )
    return pa.concat_tables(pairs).combine_chunks()


class _CellIndex:
    """A k-d tree index of equal-length words, given as rows of code points, with one count vector per leaf."""

    def __init__(self, letters: np.ndarray, alphabet: np.ndarray):
        self._letters, self._alphabet = letters, alphabet
        vectors = _count_letters(letters, alphabet)
        self._tree = KdTree(vectors)
        word_idx, leaf_idx = self._tree.leaves_near(vectors)
        self._vector_at = np.zeros((leaf_idx.max() + 1, len(alphabet)), vectors.dtype)
        self._vector_at[leaf_idx] = vectors[word_idx]
        # Checksums are position-weighted sums, so they can be updated for an edit without copying the word.
        self._weights = mix64(np.arange(1, letters.shape[1] + 1, dtype=np.uint64)).view(
            np.int64
        )
        checksums = letters @ self._weights
        self._by_checksum = np.argsort(checksums)
        self._checksums = np.sort(checksums)

    def one_edit_from(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of (query word, indexed word) pairs at edit distance 1.

        Query words must be as long as the indexed words or one letter longer. Equal-length words
        match in one direction only: the query must have the lower code point at the edit position.
        """
        is_substitution = queries.shape[1] == self._letters.shape[1]
        vectors = _count_letters(queries, self._alphabet)
        query_idx, leaf_idx = self._tree.leaves_near(
            vectors, surplus=1, shortfall=int(is_substitution)
        )
        delta = self._vector_at[leaf_idx] - vectors[query_idx]
        removed = self._alphabet[delta.argmin(axis=1)]
        added = self._alphabet[delta.argmax(axis=1)]
        in_range = np.flatnonzero(
            (np.abs(delta).sum(axis=1) == 1 + is_substitution)
            & ((removed < added) | (not is_substitution))
        )

        edit_idx, position = np.nonzero(
            queries[query_idx[in_range]] == removed[in_range, None]
        )
        query_idx = query_idx[in_range[edit_idx]]
        code_point_delta = (added - removed)[in_range[edit_idx]]
        if is_substitution:
            edited_checksums = (queries @ self._weights)[
                query_idx
            ] + code_point_delta * self._weights[position]
        else:
            prefix_correction = np.cumsum(
                np.diff(queries, prepend=queries[:, :1]) * np.append(0, self._weights),
                axis=1,
            )
            edited_checksums = (queries[:, 1:] @ self._weights)[
                query_idx
            ] - prefix_correction[query_idx, position]
        start, end = [
            np.searchsorted(self._checksums, edited_checksums, side)
            for side in ("left", "right")
        ]
        query_idx = np.repeat(query_idx, end - start).astype(np.int64)
        word_idx = self._by_checksum[concat_ranges(start, end - start)]
        query_idx, word_idx = np.divmod(
            np.unique(query_idx * len(self._letters) + word_idx), len(self._letters)
        )
        is_match = _is_one_edit_apart(queries[query_idx], self._letters[word_idx])
        return query_idx[is_match], word_idx[is_match]


def _is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check that each pair differs and its common prefix and suffix cover all but one letter of ``longer``."""
    length = shorter.shape[1]
    prefix_length = np.logical_and.accumulate(
        longer[:, :length] == shorter, axis=1
    ).sum(axis=1)
    suffix_length = np.logical_and.accumulate(
        (longer[:, -length:] == shorter)[:, ::-1], axis=1
    ).sum(axis=1)
    return (prefix_length + suffix_length >= longer.shape[1] - 1) & (
        prefix_length < longer.shape[1]
    )


def _resolve_roots(forms: DataFrame, min_ratio: int) -> DataFrame:
    """Resolve the ``root`` of each word that has a canonical form, using pointer jumping.

    Counts grow by a factor of at least ``min_ratio`` per hop, which bounds the chain length. Each
    self-join doubles the number of hops covered.
    """
    variants = forms.where("form IS NOT NULL")
    max_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    hops = 1
    roots = variants.selectExpr("word", "form AS root")
    while min_ratio ** (hops + 1) <= max_ratio:
        joined = join_lookup(roots, roots.toDF("root", "further"), ["root"])
        roots = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
        hops = 2 * hops
    return roots


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = np.asarray(pc.utf8_length(rows["word"]))
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _to_code_points(words: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    joined = "".join(words.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<i4").reshape(-1, length)


def _count_letters(code_points: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Return a letter count vector per row of code points, ignoring letters outside the sorted ``alphabet``."""
    flat_idx = (
        np.searchsorted(alphabet, code_points)
        + len(alphabet) * np.arange(len(code_points))[:, None]
    )
    counts = np.bincount(
        flat_idx[np.isin(code_points, alphabet)],
        minlength=len(code_points) * len(alphabet),
    )
    return counts.reshape(-1, len(alphabet)).astype(
        np.min_scalar_type(-code_points.shape[1] - 1)
    )
