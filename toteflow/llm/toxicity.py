"""Toxicity scoring with a weighted lexicon.

Each text is normalized, and a single Aho-Corasick pass finds all terms and exception phrases. The
evidence is the total weight of the matches outside exceptions, divided by a power of the text length.
The score is ``1 - exp(-evidence)``: the probability that at least one match is actually abusive.

The lexicon is learned from labelled texts. The term selection threshold, regularization and length
normalization are tuned by cross-validation on the same texts.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrow_udf, explode, expr, lit, pmod

from toteflow.llm.folding import fold
from toteflow.llm.frames import map_batches, staging, use_small_batches
from toteflow.llm.labels import sample_by_label
from toteflow.session import materialize, get_shuffle_partitions

TOXICITY_THRESHOLD = 0.7

_LENGTH_UNIT = 100
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_RATE_RATIO = 4
_MIN_EXCEPTION_COUNT = 5
_FIT_STEPS = 40
# Number of cross-validation folds. Used as a holdout fold index, this value means that no fold is held out.
_NUM_FOLDS = 3


class _Hyperparameters(NamedTuple):
    length_power: float
    least_surprise: float
    """Minimum log-likelihood ratio (LLR) for a term to be selected."""
    prior_weight: float
    prior_exposure: float
    """Strength of the prior weight, as a pseudo-count of matches."""


_PARAM_GRID = _Hyperparameters(
    (0.25, 0.5, 0.75, 1.0),
    (6, 9, 14, 21),
    (0.25, 0.5, 1.0, 2.0),
    (0.01, 0.03, 0.1, 0.3),
)


@dataclass(frozen=True)
class Lexicon:
    """Terms with non-negative weights. A term is a word or phrase; ``*`` at either end matches the rest of a word."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    """Allowlisted phrases. Matches contained in one of them are ignored."""
    length_power: float = 0.5
    """Evidence is divided by ``(1 + words / 100)`` to this power."""


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full text as ``output_col``, replacing any column of that name.

    Null texts, empty texts and texts without a match score 0. Only ``text`` is read, so nulls in other
    columns, ties and duplicate rows have no effect. Empty input produces an empty result.
    """
    use_small_batches(docs.sparkSession)
    weights = {
        _term_to_pattern(term): weight
        for term, weight in sorted(lexicon.weights.items(), key=lambda item: item[1])
    }
    exceptions = [_term_to_pattern(phrase) for phrase in lexicon.exceptions]
    power = lexicon.length_power

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        matcher = _PatternMatcher(weights, exceptions)
        scores = []
        for text in map(fold, texts.to_pylist()):
            evidence = sum(weights[pattern] for _, _, pattern in matcher.matches(text))
            scores.append(1 - math.exp(-evidence / _relative_length(text) ** power))
        return pa.array(scores, pa.float64())

    return docs.withColumn(output_col, score_texts("text"))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, per_label: int = 6_000
) -> Lexicon:
    """Learn terms, weights, exceptions and length normalization from the ``toxic`` column of ``labels``.

    Trains on the full, deduplicated text of at most ``per_label`` documents per class. All words and
    word prefixes strongly associated with the toxic class are fitted jointly, so a benign word that
    merely co-occurs with toxic terms gets little weight. The number of terms is limited only by the
    sample. Returns an empty lexicon if either class has no examples.
    """
    spark = docs.sparkSession
    with staging(spark):
        sample = sample_by_label(docs, labels, "toxic", per_label)
        normalized = map_batches(
            sample.rows.repartition(get_shuffle_partitions(spark)),
            _fold_batch,
            "text string, label int",
        )
        examples = materialize(
            normalized.groupBy("text").agg(F.max("label").alias("label"))
        )
        examples = examples.withColumn("part", pmod(F.hash("text"), lit(_NUM_FOLDS)))
        example_counts = np.zeros((2, _NUM_FOLDS), np.int64)
        for label, fold_id, count in (
            examples.groupBy("label", "part").count().collect()
        ):
            example_counts[label, fold_id] = count
        llr_scores = (
            _find_toxic_patterns(examples, example_counts)
            if example_counts.any(axis=1).all()
            else {}
        )
        if not (patterns := list(llr_scores)):
            return Lexicon({})
        exceptions = _find_exception_bigrams(examples, patterns)
        matches = _count_matches(examples, patterns, exceptions).toArrow()

    clean_weight, toxic_weight = sample.totals / example_counts.sum(axis=1)
    model = _NoisyOrModel(
        matches, np.array(list(llr_scores.values())), clean_weight / toxic_weight
    )
    params = model.best_setting()
    weights = {
        pattern: weight
        for pattern, weight in zip(patterns, model.fit(params)[0].round(4).tolist())
        if weight
    }
    return Lexicon(
        {
            pattern.strip() + "*" * (not pattern.endswith(" ")): weight
            for pattern, weight in weights.items()
        },
        tuple(
            phrase.strip()
            for phrase in exceptions
            if any(pattern in phrase for pattern in weights)
        ),
        params.length_power,
    )


class _PatternMatcher:
    """Finds patterns in normalized texts, excluding matches contained in an exception phrase."""

    def __init__(self, patterns: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for is_exception, phrases in ((False, patterns), (True, exceptions)):
            for phrase in filter(str.strip, phrases):
                self._automaton.add_word(phrase, (phrase, is_exception))
        self._automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, str]]:
        """Return ``(start, end, pattern)`` for each match."""
        term_hits, exception_hits = [], []
        for last, (phrase, is_exception) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            (exception_hits if is_exception else term_hits).append(
                (last + 1 - len(phrase), last + 1, phrase)
            )
        if not exception_hits:
            return term_hits
        ends = [end for _, end, _ in exception_hits]
        earliest_start = np.minimum.accumulate(
            [len(text), *[start for start, _, _ in reversed(exception_hits)]]
        )[::-1]
        return [
            (start, end, phrase)
            for start, end, phrase in term_hits
            if start < earliest_start[bisect_left(ends, end)]
        ]


def _term_to_pattern(term: str) -> str:
    """Convert a term to its search pattern in normalized text, where spaces mark word boundaries."""
    pattern = fold(term)
    return pattern[term.startswith("*") : len(pattern) - term.endswith("*")]


def _relative_length(normalized_text: str) -> float:
    return 1 + (normalized_text.count(" ") - 1) / _LENGTH_UNIT


def _fold_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.set_column(
        0, "text", pa.array(map(fold, batch["text"].to_pylist()), pa.string())
    )


def _find_toxic_patterns(
    examples: DataFrame, example_counts: np.ndarray
) -> dict[str, list[float]]:
    """Find words and word prefixes that are far more frequent in toxic texts, given ``example_counts`` by label and fold.

    Maps each pattern to its log-likelihood ratios: one with each fold held out, then one over all examples.
    """
    count_cols = [
        f"{class_name}_{fold_id}"
        for class_name in ("clean", "toxic")
        for fold_id in range(_NUM_FOLDS)
    ]

    def count_patterns(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_freqs = [Counter() for _ in count_cols]
        for text, label, fold_id in zip(
            *[batch[name].to_pylist() for name in ("text", "label", "part")]
        ):
            words = {f" {word} " for word in set(text.split())}
            doc_freqs[label * _NUM_FOLDS + fold_id].update(
                words | {word[: 1 + size] for size in _STEM_LENGTHS for word in words}
            )
        columns = {
            "pattern": pa.array(
                [pattern for counts in doc_freqs for pattern in counts], pa.string()
            ),
            "cell": np.repeat(np.arange(len(doc_freqs)), list(map(len, doc_freqs))),
            "uses": pa.array(
                [count for counts in doc_freqs for count in counts.values()], pa.int64()
            ),
        }
        return pa.record_batch(columns)

    def build_llr_expr(holdout_fold: int) -> str:
        train_folds = [
            fold_id for fold_id in range(_NUM_FOLDS) if fold_id != holdout_fold
        ]
        clean, toxic = [
            "(" + " + ".join(f"{label}_{fold_id}" for fold_id in train_folds) + ")"
            for label in ("clean", "toxic")
        ]
        n_clean, n_toxic = np.maximum(
            example_counts[:, train_folds].sum(axis=1), 1
        ).tolist()
        terms = [
            f"zeroifnull({observed} * ln({observed} / ({clean} + {toxic}) * {(n_clean + n_toxic) / class_total}D))"
            for observed, class_total in [(clean, n_clean), (toxic, n_toxic)]
        ]
        is_candidate = f"{toxic} >= 2 AND {toxic} * {n_clean} >= {_MIN_RATE_RATIO * n_toxic} * {clean}"
        return f"if({is_candidate}, {' + '.join(terms)}, 0)"

    toxic_patterns = (
        map_batches(examples, count_patterns, "pattern string, cell long, uses long")
        .groupBy("pattern")
        .agg(
            *[
                expr(f"sum(if(cell = {cell}, uses, 0)) AS {name}")
                for cell, name in enumerate(count_cols)
            ]
        )
        .selectExpr(
            "pattern",
            f"array({', '.join(map(build_llr_expr, range(_NUM_FOLDS + 1)))}) AS surprises",
        )
        .where(array_max("surprises") >= min(_PARAM_GRID.least_surprise))
    )
    return dict(sorted(toxic_patterns.collect()))


def _find_exception_bigrams(examples: DataFrame, patterns: list[str]) -> list[str]:
    """Find bigrams containing a matched word that occur in several clean texts and in no toxic text."""

    @arrow_udf("array<string>")
    def extract_bigrams(texts: pa.Array) -> pa.Array:
        matcher = _PatternMatcher(patterns)
        bigrams_per_text = []
        for text in texts.to_pylist():
            phrases = set()
            for start, end, _ in matcher.matches(text):
                end = text.index(" ", end - 1) + 1
                phrases.add(text[text.rfind(" ", 0, start) : end] if start else "")
                phrases.add(text[start : text.find(" ", end) + 1])
            bigrams_per_text.append(list(phrases - {""}))
        return pa.array(bigrams_per_text, pa.list_(pa.string()))

    by_phrase = examples.select(
        "label", explode(extract_bigrams("text")).alias("phrase")
    ).groupBy("phrase")
    exceptions = by_phrase.agg(
        F.count("*").alias("uses"), F.max("label").alias("label")
    )
    exceptions = exceptions.where(f"label = 0 AND uses >= {_MIN_EXCEPTION_COUNT}")
    return sorted(row.phrase for row in exceptions.collect())


def _count_matches(
    examples: DataFrame, patterns: list[str], exceptions: list[str]
) -> DataFrame:
    """Return each example's label, fold, relative length and sparse pattern match counts."""
    pattern_ids = {pattern: index for index, pattern in enumerate(patterns)}

    def count_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
        matcher = _PatternMatcher(patterns, exceptions)
        texts = batch["text"].to_pylist()
        match_counts = [
            Counter(pattern_ids[pattern] for _, _, pattern in matcher.matches(text))
            for text in texts
        ]
        return pa.record_batch(
            {
                "label": batch["label"],
                "part": batch["part"],
                "length": [_relative_length(text) for text in texts],
                "patterns": pa.array(
                    [list(counts) for counts in match_counts], pa.list_(pa.int32())
                ),
                "counts": pa.array(
                    [list(counts.values()) for counts in match_counts],
                    pa.list_(pa.int32()),
                ),
            }
        )

    schema = (
        "label int, part int, length double, patterns array<int>, counts array<int>"
    )
    return map_batches(examples, count_matches, schema)


class _NoisyOrModel:
    """Noisy-OR model over the examples' match counts: any match, or a background leak term, can make a text toxic."""

    def __init__(self, matches: pa.Table, llr_scores: np.ndarray, clean_weight: float):
        self._surprises = llr_scores
        self._toxic = matches["label"].to_numpy() == 1
        self._part = matches["part"].to_numpy()
        self._length = matches["length"].to_numpy()
        self._represents = np.where(self._toxic, 1.0, clean_weight)
        pattern_lists = matches["patterns"].combine_chunks()
        counts = matches["counts"].combine_chunks().flatten()
        self._matches = np.array(
            [pattern_lists.value_parent_indices(), pattern_lists.flatten(), counts],
            np.int64,
        )

    def fit(
        self, params: _Hyperparameters, holdout_fold: int = _NUM_FOLDS
    ) -> tuple[np.ndarray, float]:
        """Fit pattern weights by expectation-maximization and return them with the log-likelihood of ``holdout_fold``.

        The E-step splits the responsibility for each toxic text among its matches and the leak term.
        The M-step sets each pattern's weight to its total responsibility divided by its exposure
        across all training texts.
        """
        is_selected = self._surprises[:, holdout_fold] >= params.least_surprise
        text_indices, pattern_ids, counts = self._matches[
            :, is_selected[self._matches[1]]
        ]
        scaled_counts = counts / self._length[text_indices] ** params.length_power
        is_train = self._part != holdout_fold
        sample_weights = self._represents * is_train
        exposure = (
            np.bincount(
                pattern_ids,
                scaled_counts * sample_weights[text_indices],
                len(is_selected),
            )
            + params.prior_exposure
        )

        weights, leak = is_selected * 1.0, 0.01
        for _ in range(_FIT_STEPS):
            evidence = leak + np.bincount(
                text_indices, scaled_counts * weights[pattern_ids], len(is_train)
            )
            posterior_scale = (self._toxic & is_train) / -np.expm1(-evidence)
            responsibility = weights * np.bincount(
                pattern_ids,
                scaled_counts * posterior_scale[text_indices],
                len(is_selected),
            )
            weights = (
                is_selected
                * (responsibility + params.prior_weight * params.prior_exposure)
                / exposure
            )
            leak = (leak * posterior_scale.sum() + 0.5) / (sample_weights.sum() + 1)
        log_likelihood = np.where(self._toxic, np.log(-np.expm1(-evidence)), -evidence)
        return weights, float(log_likelihood @ (self._represents * ~is_train))

    def best_setting(self) -> _Hyperparameters:
        """Tune each hyperparameter in turn to maximize cross-validated log-likelihood, starting from the grid midpoints."""
        cv_score = cache(
            lambda params: sum(
                self.fit(params, fold_id)[1] for fold_id in range(_NUM_FOLDS)
            )
        )
        best_params = _Hyperparameters(
            *[values[len(values) // 2] for values in _PARAM_GRID]
        )
        for name, values in _PARAM_GRID._asdict().items():
            best_params = max(
                [best_params._replace(**{name: value}) for value in values],
                key=cv_score,
            )
        return best_params
