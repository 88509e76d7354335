"""Document fingerprints based on bottom-k sketches of shingle hashes, using only built-in Spark functions.

A sketch is the sorted array of a set's ``k`` smallest hashes, which is a uniform sample of the set
(Broder, 1997). Sketches can be merged to obtain the sketch of a union. A sketch with fewer than ``k``
hashes contains the whole set, so estimates from such sketches are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from toteflow.functions import ColumnOrName, as_column
from toteflow.llm.frames import unique_column_name, split_words

_HASH_DIGITS = 12
_HASH_RANGE = 16**_HASH_DIGITS


@dataclass(frozen=True)
class BottomKSketcher:
    """Column expressions to build, merge and compare sketches. Estimation error scales as ``1 / sqrt(size)``."""

    size: int = 128
    shingle_words: int = 5
    part_shingles: int = 512
    """Number of shingles processed per chunk, to avoid sorting large arrays. Does not affect the result."""

    def sketch(self, text: ColumnOrName) -> Column:
        """Sketch a text's word shingles. Text under ``shingle_words`` words is one shingle; null or blank has none."""

        def sketch_words(words: Column) -> Column:
            last = greatest(F.size(words) - self.shingle_words, lit(0))

            def hash_shingle(start: Column) -> Column:
                shingle = [
                    get(words, start + offset) for offset in range(self.shingle_words)
                ]
                return xxhash64(*shingle).bitwiseAND(_HASH_RANGE - 1)

            def merge_chunk(acc: Column, start: Column) -> Column:
                hashes = transform(
                    sequence(start, least(start + (self.part_shingles - 1), last)),
                    hash_shingle,
                )
                return self.merge(acc, self._up_to(hashes, self._horizon(acc)))

            empty = array().cast("array<long>")
            chunk_starts = sequence(lit(0), last, lit(self.part_shingles))
            return when(
                F.size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
            ).otherwise(empty)

        return _evaluate_once(split_words(as_column(text)), sketch_words)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of their sets' union."""
        return F.slice(sort_array(array_distinct(concat(*sketches))), 1, self.size)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        union = self._up_to(
            array_union(left, right), least(self._horizon(left), self._horizon(right))
        )
        return coalesce(
            try_divide(F.size(array_intersect(left, right)), F.size(union)), lit(1.0)
        )

    def containment(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of the left set that is contained in the right set.

        Returns null if the left set is empty, or too small to have any hash in the right sketch's range.
        """
        return try_divide(
            F.size(array_intersect(left, right)),
            F.size(self._up_to(left, self._horizon(right))),
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the set's cardinality with the k-minimum values (KMV) estimator."""
        estimate = float(self.size - 1) * _HASH_RANGE / (self._horizon(sketch) + 1)
        return when(
            F.size(sketch) < self.size, F.size(sketch).cast("double")
        ).otherwise(estimate)

    def _horizon(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch contains every hash in its set."""
        return coalesce(get(sketch, self.size - 1), lit(_HASH_RANGE))

    @staticmethod
    def _up_to(hashes: Column, threshold: Column) -> Column:
        return _evaluate_once(
            threshold, lambda limit: F.filter(hashes, lambda value: value <= limit)
        )


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch to a string of twelve hexadecimal digits per hash."""
    return array_join(
        transform(sketch, lambda value: lpad(F.hex(value), _HASH_DIGITS, "0")), ""
    )


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse a string produced by ``serialize_sketch`` back into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HASH_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Add each text's ``sketch``, its serialized ``fingerprint``, and its estimated ``distinct_shingles``.

    Texts with the same word sequence have the same fingerprint, and null or blank text has an empty
    one. Text is never truncated, and only the ``text`` column is read. Existing columns with the output
    names are replaced, duplicate rows are allowed, and empty input returns an empty DataFrame.
    No shuffle is required.
    """
    sketch = col("sketch")
    derived_columns = {
        "fingerprint": serialize_sketch(sketch),
        "distinct_shingles": sketcher.distinct_shingles(sketch),
    }
    return docs.withColumn("sketch", sketcher.sketch("text")).withColumns(
        derived_columns
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Merge sketches into one ``sketch`` per group, such as a book's chapters or a source's documents.

    Each task emits only its smallest hashes per group, so skewed groups are not a bottleneck. Null keys
    form their own group, and a group with only null or empty sketches yields an empty sketch.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "rank")
    hashes = df.select(*keys, explode_outer("sketch").alias(hash_col)).distinct()
    ranked = hashes.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))),
    )
    bottom_k = ranked.where(col(rank_col) <= sketcher.size)
    return bottom_k.groupBy(*keys).agg(
        sort_array(collect_list(hash_col)).alias("sketch")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]
