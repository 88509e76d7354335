"""Sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from toteflow.session import materialize


def is_held_out() -> Column:
    """Flag a deterministic third of the document ids as the holdout set for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


@dataclass(frozen=True)
class LabelledSample:
    rows: DataFrame
    """The ``text`` and ``label`` of the sampled documents."""
    totals: tuple[int, int]
    """Document counts for labels 0 and 1 before sampling."""


def sample_by_label(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_label: int
) -> LabelledSample:
    """Draw a stratified sample of up to ``max_per_label`` documents for each of labels 0 and 1, by id hash.

    Labels other than 0 and 1 are ignored, as are labels whose id is null or missing from ``docs``. An id
    with both labels gets label 1, and an id with multiple texts uses the lexicographically greatest.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.where(label.isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    deduped = materialize(
        valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
    )
    label_counts = dict(deduped.groupBy("label").count().collect())
    neg, pos = [
        deduped.where(col("label") == n)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for n in (0, 1)
    ]
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(neg.union(pos)), "doc_id"
    )
    sample_df = (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
    return LabelledSample(sample_df, (label_counts.get(0, 0), label_counts.get(1, 0)))
