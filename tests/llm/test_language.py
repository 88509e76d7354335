"""Tests for language identification against a brute-force substring parser and on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import corpus, add_colliding_columns
from toteflow.llm import language, queries
from toteflow.llm.language import identify_languages, train_language_models
from toteflow.llm.tables import read_table
from toteflow.llm.words import to_utf8_buffers


def brute_force_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("run_up", [1, 96], ids=["wrong guesses", "right guesses"])
def test_automaton_finds_longest_matches_across_segments(monkeypatch, run_up):
    monkeypatch.setattr(language, "_RUN_UP", run_up)
    rng = random.Random(1)
    reference = b"".join(bytes(rng.choices(b"abc", k=900)) + b"\xff" for _ in range(3))
    texts = [
        bytes(rng.choices(b"abcd", [9, 9, 9, 1], k=size))
        for size in [*range(65), 255, 256, 257, 512, 9000]
    ]
    texts += [reference[910:1790], reference[5:700] * 6, b"a" * 5000, b"ab" * 2500]
    automaton = language._build_compact_automaton(np.frombuffer(reference, np.uint8))
    (phrase_counts,) = language._count_phrases(
        *to_utf8_buffers(pa.array(texts)), [automaton]
    )
    assert phrase_counts.tolist() == [
        brute_force_phrase_count(text, reference) for text in texts
    ]


def test_predictions_and_entropies_match_brute_force(spark):
    """One reference contains the first text intact; the other contains it with its halves swapped."""
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefgh", k=512))
    references = {"halves": text[256:] + text[:256], "whole": text}
    automata = train_language_models(
        spark.createDataFrame(references.items(), "lang string, text string")
    )
    texts = [
        text,
        references["halves"] * 9,
        *["".join(rng.choices("abcdefghi", k=3000)) for _ in range(6)],
    ]
    actual = identify_languages(corpus(spark, enumerate(texts)), automata).collect()
    assert actual[0].lang_pred == "whole"
    for row in actual:
        n_phrases, best_lang = min(
            (brute_force_phrase_count(row.text, reference), lang)
            for lang, reference in references.items()
        )
        assert (row.lang_pred, row.entropy) == (
            best_lang,
            pytest.approx(n_phrases * np.log2(513) / len(row.text)),
        )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions_df = queries.language_id(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = (
        predictions_df.where("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    assert all(0 < row.score <= 1 for row in rows)


def test_handles_edge_case_texts_ties_and_labels(spark):
    training_rows = [
        ("kala maja kalamaja", "aa"),
        ("kala maja kalamaja", "ab"),
        ("ลังเล็ก ลังใหญ่", "th"),
    ] * 2
    training_rows += [("zzz", None), (None, "no"), ("123", "no")]
    automata = train_language_models(
        spark.createDataFrame(training_rows, "text string, lang string")
    )
    assert sorted(automata) == ["aa", "ab", "th"]
    expected = {
        "MAJA, kala!": "aa",
        "ลังใหญ่": "th",
        "kala " * 20_000 + "ลังเล็ก " * 60_000: "th",
    }
    expected |= {None: "und", "": "und", "12 € —": "und"}
    actual = identify_languages(
        add_colliding_columns(corpus(spark, [(None, text) for text in expected] * 2)),
        automata,
    ).collect()
    assert [row.lang_pred for row in actual] == list(expected.values()) * 2
    assert actual[0].score == pytest.approx(0.5, abs=0.01)
    assert (actual[3].score, actual[3].entropy, actual[3].record) == (0, None, "record")


def test_handles_empty_training_set_and_empty_input(spark):
    automata = train_language_models(
        spark.createDataFrame([], "text string, lang string")
    )
    assert identify_languages(corpus(spark, []), automata).collect() == []
    assert (
        identify_languages(corpus(spark, [(1, "word")]), automata).first().lang_pred
        == "und"
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_models(
            spark.range(3).selectExpr("'word' AS text", "string(id) AS lang"),
            max_languages=2,
        )
