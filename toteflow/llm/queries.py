"""Predefined queries that each apply one operator, with production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from toteflow.llm import (
    bpe,
    embeddings,
    language,
    minhash,
    mixing,
    periodic_runs,
    production,
    quality,
    sequence_packing,
    substrings,
    toxicity,
)
from toteflow.llm.chat_layouts import normalize_turns
from toteflow.llm.chat_template import format_chats, parse_formatted_chats
from toteflow.llm.fingerprints import BottomKSketcher, fingerprint_documents
from toteflow.llm.frames import split_words
from toteflow.llm.html_text import extract_visible_text
from toteflow.llm.labels import is_held_out
from toteflow.llm.tables import read_table
from toteflow.session import repartition_if_small


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% similarity of 4-word shingles and flag the one to keep per group."""
    return minhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), minhash.MinHashConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    docs = _read_documents(spark, data_dir)
    lexicon = toxicity.learn_lexicon(
        docs, production.load_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, group and keep flag within its label, at cosine similarity 0.98."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture manifest, with one row for each time a document is sampled."""
    mixed = mixing.mix_sources(
        production.with_domain(read_table(spark, data_dir, "documents")),
        production.MIXTURE_CONFIG,
    )
    return mixed.select(
        "doc_id", *production.MIXTURE_CONFIG.levels, "epoch", "draw", "n_tokens"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 50-word spans and return each document's removed word count and a digest of the rest."""
    cleaned = substrings.remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_sha256().alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode(docs, production.vocabulary(tokenizer_dir), decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.train_language_models(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "entropy"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    docs = _read_documents(spark, data_dir)
    classifier = quality.train_classifier(
        docs, production.load_training_labels(spark, data_dir)
    )
    scored = quality.score_quality(
        docs, classifier, host=col("source"), path=col("lang")
    )
    return scored.withColumns({"held_out": is_held_out(), "kept": col("score") >= 0.5})


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score web page quality using the classifier trained on documents and each URL's host and path."""
    labels = production.load_training_labels(spark, data_dir)
    classifier = quality.train_classifier(_read_documents(spark, data_dir), labels)
    text = extract_visible_text(col("html"))
    pages = read_table(spark, data_dir, "pages").select(
        col("page_id").alias("doc_id"), "url", text.alias("text")
    )
    scored = quality.score_quality(
        pages, classifier, *quality.parse_host_and_path(col("url"))
    )
    return scored.withColumnRenamed("doc_id", "page_id").withColumn(
        "kept", col("score") >= 0.5
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each tokenized document piece in 2,048-token training sequences, with a checksum."""
    docs = _read_documents(spark, data_dir)
    pieces = sequence_packing.split_into_pieces(
        docs, production.vocabulary(tokenizer_dir)
    )
    return sequence_packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids")
    )


def build_edit_report(
    edits: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Report the similarity of each fingerprinted document (struct ``own``) to its edited ``text`` and to ``next``."""
    return fingerprint_documents(edits, sketcher).select(
        "own.doc_id",
        length("own.text").cast("long").alias("n_chars"),
        sha2("text", 256).alias("edited_sha256"),
        "own.fingerprint",
        col("fingerprint").alias("edited_fingerprint"),
        sketcher.resemblance(col("own.sketch"), col("sketch")).alias("near_edited"),
        sketcher.resemblance(col("own.sketch"), col("next.sketch")).alias("near_next"),
        sketcher.containment(col("own.sketch"), col("sketch")).alias(
            "contained_in_edited"
        ),
        "own.distinct_shingles",
    )


def build_chat_report(records: DataFrame) -> DataFrame:
    """Format each chat ``record``, parse it back, and report digests of its turns and the text in its loss spans."""
    formatted = format_chats(normalize_turns(records)).select(
        "conv_id", "layout", "formatted", "loss_spans"
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_formatted_chats(formatted).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )


def build_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length AS rank, run))).run AS longest"
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        periodic_runs.collapse_runs(docs.select("doc_id", "text"))
        .selectExpr("*", longest_run_sql)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period AS exponent_milli"),
            sha2(array_join(expr(run_lines_sql), ""), 256).alias("runs_sha256"),
            _words_sha256().alias("collapsed_sha256"),
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _words_sha256() -> Column:
    """Return the SHA-256 of the words of ``text``, joined by single spaces."""
    return sha2(array_join(split_words(col("text")), " "), 256)
