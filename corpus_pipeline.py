"""Five-stage pipeline that converts raw documents into the token ids of a training mixture.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage
except the last returns only the ``documents`` columns. Inputs may contain nulls, duplicate rows and texts of
any length; each stage documents how it handles them. Empty input produces empty output.

Usage: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, when

from toteflow.llm import bpe, minhash, mixing, production, substrings, toxicity
from toteflow.llm.frames import staging
from toteflow.llm.tables import read_table
from toteflow.session import build_session, repartition_if_small

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    lexicon = toxicity.learn_lexicon(
        docs, production.load_training_labels(spark, sf_dir)
    )
    scored_df = toxicity.score_toxicity(docs.select(DOCUMENT_COLUMNS), lexicon)
    return scored_df.where(col("score") < toxicity.TOXICITY_THRESHOLD).drop("score")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: its first document. Documents with no words or a null id are kept."""
    return minhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed for shortened documents. All other documents, including empty ones, are unchanged.
    """
    cleaned = substrings.remove_repeated_spans(docs.select(DOCUMENT_COLUMNS))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return (
        cleaned.where("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target domain, language and source weights, with one row per document per epoch used.

    A null language or source is treated as a regular value, and a null or empty text counts as zero tokens.
    Documents are ordered within each source by a seeded hash; duplicate rows tie and are sampled equally often.
    """
    docs = production.with_domain(docs.select(DOCUMENT_COLUMNS))
    return mixing.mix_sources(docs, production.MIXTURE_CONFIG).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``, flagged ``lossless`` if they decode back to it. Null text counts as empty."""
    vocabulary = production.vocabulary()
    docs = docs.select(
        *DOCUMENT_COLUMNS, sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    return bpe.encode(docs, vocabulary, decoded=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "CAST(size(ids) AS LONG) AS n_tokens",
        "ids AS token_ids",
        "sha2(decoded, 256) = text_sha256 AS lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixture", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        with staging(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
