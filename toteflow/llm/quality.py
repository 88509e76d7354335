"""Document quality scores that combine a text classifier with a site-level prior.

A classifier maps each text's words and statistics to a log-likelihood ratio, ``evidence``. Its predicted
probabilities are aggregated into a rate of good documents per host, shrunk towards the corpus rate, and
per path, shrunk towards the host rate. The shrinkage is estimated from the variance between hosts and
between paths (empirical Bayes). A document's path rate is the prior that its evidence updates.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    when,
    zeroifnull,
)

from toteflow.llm.frames import map_batches, staging, use_small_batches
from toteflow.llm.labels import sample_by_label
from toteflow.llm.words import Shingles, Words, counts_to_run_ids
from toteflow.operators.skew import join_lookup
from toteflow.session import materialize

_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,",
    "\n",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_SHORT_WORD_BYTES = 3
_NUM_WORD_BUCKETS = 1 << 16
_THRESHOLDS_PER_FEATURE = 24
_NEWTON_STEPS = 25
_L2_PENALTY = 0.5
_MAX_PRIOR_STRENGTH = 1e9
# SQL expressions summed over the documents of each site, keyed by output column.
_SUM_EXPRESSIONS = {"n": "1", "good": "verdict", "squares": "verdict * verdict"}


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on text features, including mean word weight, binarized at each threshold in ``cuts``."""

    cuts: np.ndarray
    weights: np.ndarray
    word_weights: np.ndarray
    """The log-likelihood ratio (good vs. bad) of each word hash bucket."""
    base_rate: float
    """The fraction of labelled documents that are good."""

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio (good vs. bad) of each text."""
        return (
            _build_design_matrix(
                extract_text_features(texts, self.word_weights), self.cuts
            )
            @ self.weights
        )


def extract_text_features(texts: pa.Array, word_weights: np.ndarray) -> np.ndarray:
    """Return one feature row per text, without truncating it.

    Features cover word count, word lengths, lexical diversity, mean word weight and character class ratios.
    """
    words = Words(texts)
    n_distinct, buckets = _hash_words_to_buckets(words, len(word_weights))
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    text_idx = counts_to_run_ids(words.counts)
    features = [
        words.counts,
        np.bincount(text_idx, word_lengths, len(texts)) / n_words,
        np.bincount(text_idx, word_lengths <= _SHORT_WORD_BYTES, len(texts)) / n_words,
        n_distinct / n_words,
        Shingles(words, 3).sizes / np.maximum(n_words - 2, 1),
        np.bincount(counts_to_run_ids(n_distinct), word_weights[buckets], len(texts))
        / np.maximum(n_distinct, 1),
    ]
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[words.data]
    text_sizes = np.maximum(np.diff(words.offsets), 1)
    for class_id in range(1, len(_CHARACTER_CLASSES) + 1):
        features.append(
            np.diff(
                np.searchsorted(np.flatnonzero(byte_classes == class_id), words.offsets)
            )
            / text_sizes
        )
    return np.column_stack(features)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 6_000
) -> TextClassifier:
    """Fit the classifier to the ``quality`` column of ``labels``, on at most ``max_per_label`` documents per label.

    Word weights are cross-fitted on two folds, so the regression trains on out-of-fold features and
    relies on the weights only as far as they generalize. If either class has no examples, the
    classifier returns zero evidence for every text.
    """
    with staging(docs.sparkSession):
        sample = sample_by_label(docs, labels, "quality", max_per_label)
        base_rate = (sample.totals[1] + 1) / (sum(sample.totals) + 2)
        if not all(sample.totals):
            return TextClassifier(np.empty((0, 1)), np.zeros(1), np.zeros(1), base_rate)
        with_folds = materialize(
            sample.rows.withColumn("half", pmod(F.hash("text"), lit(2)))
        )
        fold_weights = _fit_word_weights(with_folds)

        def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            folds = [
                batch.filter(batch["half"].to_numpy() == fold_id) for fold_id in (0, 1)
            ]
            features = np.vstack(
                [
                    extract_text_features(fold["text"], oof_weights)
                    for fold, oof_weights in zip(folds, fold_weights[::-1])
                ]
            )
            return pa.record_batch(
                {
                    "label": pa.concat_batches(folds)["label"],
                    "statistics": features.tolist(),
                }
            )

        examples = map_batches(
            with_folds, featurize_batch, "label int, statistics array<double>"
        ).toArrow()

    targets = examples["label"].to_numpy()
    features = np.array(examples["statistics"].to_pylist())
    thresholds = np.quantile(
        features,
        np.arange(1, _THRESHOLDS_PER_FEATURE) / _THRESHOLDS_PER_FEATURE,
        axis=0,
    )
    design = _build_design_matrix(features, thresholds)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - _L2_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    # Subtract the sample's prior log-odds from the intercept to get a log-likelihood ratio.
    weights[0] -= math.log(targets.mean() / (1 - targets.mean()))
    return TextClassifier(thresholds, weights, fold_weights.mean(axis=0), base_rate)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host, without ``www.``, and its top-level directory, or nulls for an invalid URL."""
    host, path = [try_parse_url(url, lit(part)) for part in ("HOST", "PATH")]
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^(/[^/]*)/", 1
    )


def score_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, ``evidence``, ``host_rate``, ``path_rate`` and ``score`` per input row.

    The score is the probability that the document is good. Rates are leave-one-out estimates, so a
    site's only document falls back to the corpus rate, as does one with a null host. Null paths
    form their own group. A null or blank text scores 0 and has null evidence; other texts are never
    truncated. Ids may be null, duplicate rows each count and get the same score, other columns are
    ignored, and empty input gives an empty result.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf("double")
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.evidence(texts))

    evidence = when(col("text").rlike(r"[^\t-\r ]"), compute_evidence("text"))
    scored = materialize(
        docs.select(
            "doc_id", host.alias("host"), path.alias("path"), evidence.alias("evidence")
        )
    )
    scored = scored.withColumn("verdict", _compute_posterior(lit(classifier.base_rate)))
    path_aggs = [
        F.expr(f"sum({expr}) AS {name}") for name, expr in _SUM_EXPRESSIONS.items()
    ]
    path_stats = materialize(scored.groupBy("host", "path").agg(*path_aggs))
    rollup_aggs = [F.sum(name).alias(name) for name in _SUM_EXPRESSIONS]
    n_docs, n_good, _ = path_stats.agg(*rollup_aggs).first()
    corpus_rate = ((n_good or 0) + classifier.base_rate) / ((n_docs or 0) + 1)

    host_stats = path_stats.where("host IS NOT NULL").groupBy("host").agg(*rollup_aggs)
    site_stats = materialize(
        join_lookup(
            path_stats,
            host_stats.selectExpr("host", "n AS host_n", "good AS host_good"),
            ["host"],
            "inner",
        )
    )
    host_strength = _estimate_prior_strength(
        host_stats, lit(n_docs or 1), lit(n_good or 0), corpus_rate
    )
    path_strength = _estimate_prior_strength(
        site_stats, col("host_n"), col("host_good"), corpus_rate
    )

    def shrink_rate(
        count_col: str, good_col: str, prior: Column, strength: float
    ) -> Column:
        return coalesce(
            (col(good_col) - col("verdict") + strength * prior)
            / (col(count_col) - 1 + strength),
            prior,
        )

    return (
        join_lookup(scored, site_stats, ["host", "path"], nulls_match=True)
        .withColumn(
            "host_rate",
            shrink_rate("host_n", "host_good", lit(corpus_rate), host_strength),
        )
        .withColumn(
            "path_rate", shrink_rate("n", "good", col("host_rate"), path_strength)
        )
        .withColumn("score", _compute_posterior(col("path_rate")))
        .select("doc_id", "host", "path", "evidence", "host_rate", "path_rate", "score")
    )


def _hash_words_to_buckets(
    words: Words, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and a flat array of those words' hash buckets."""
    unigrams = Shingles(words, 1)
    return unigrams.sizes, (unigrams.hashes() % n_buckets).astype(np.int64)


def _fit_word_weights(with_folds: DataFrame) -> np.ndarray:
    """Fit naive Bayes weights for the word buckets on each fold. Unseen buckets get zero weight."""

    def count_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_distinct, buckets = _hash_words_to_buckets(
            Words(batch["text"]), _NUM_WORD_BUCKETS
        )
        group_ids = np.repeat(
            2 * batch["label"].to_numpy() + batch["half"].to_numpy(), n_distinct
        )
        return pa.record_batch(
            list(
                np.unique(group_ids * _NUM_WORD_BUCKETS + buckets, return_counts=True)
            ),
            ["cell", "uses"],
        )

    flat_idx, sums = (
        map_batches(with_folds, count_buckets, "cell long, uses long")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.bincount(flat_idx, sums, 4 * _NUM_WORD_BUCKETS).reshape(
        2, 2, _NUM_WORD_BUCKETS
    )
    bad_freq, good_freq = (
        counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
        + 1 / _NUM_WORD_BUCKETS
    )
    return np.log(good_freq / bad_freq)


def _estimate_prior_strength(
    group_stats: DataFrame, parent_n: Column, parent_good: Column, rate: float
) -> float:
    """Estimate the weight of the parent rate as a pseudo-count. More similar sibling groups give a stronger prior.

    ANOVA estimates the variance of the true group rates, net of sampling noise. The strength is the
    concentration of the beta distribution with that variance.
    """
    n, good = col("n"), col("good")
    within_variance = try_divide(F.sum(col("squares") - good * good / n), F.sum(n - 1))
    ss_between = F.sum(n * (good / n - parent_good / parent_n) ** 2)
    variance_expr = try_divide(
        ss_between - within_variance * F.sum(1 - n / parent_n),
        F.sum(n * (1 - n / parent_n)),
    )
    variance = group_stats.agg(variance_expr).first()[0] or 0
    return (
        min(max(rate * (1 - rate) / variance - 1, 1.0), _MAX_PRIOR_STRENGTH)
        if variance > 0
        else _MAX_PRIOR_STRENGTH
    )


def _compute_posterior(prior: Column) -> Column:
    """Return the posterior probability that a document is good, or 0 if its ``evidence`` is null."""
    return zeroifnull(try_divide(prior, prior + (1 - prior) * exp(-col("evidence"))))


def _build_design_matrix(features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(features)), *[features > threshold for threshold in thresholds]]
    )
