"""Test text normalization, lexicon matching and lexicon learning. All insults here are made up for the tests."""

import math
from itertools import product

import pytest

from tests.llm.corpora import corpus, make_random_text, add_colliding_columns
from toteflow.llm import production, queries
from toteflow.llm.folding import fold
from toteflow.llm.tables import read_table
from toteflow.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

WEIGHTS = {"snollygoster": 2.0, "blather*": 1.0, "*wump": 0.5, "dim bulb": 3.0}
LEXICON = Lexicon(WEIGHTS, exceptions=("a dim bulb in the lamp",), length_power=1.0)


@pytest.mark.parametrize(
    "disguise",
    [
        "SNOLLYGOSTER!!",
        "5n0llyg0$73r",
        "$nollygoster$$$",
        "sn\N{CYRILLIC SMALL LETTER O}llyg\N{GREEK CAPITAL LETTER OMICRON}ster",
        "snolly\N{ZERO WIDTH SPACE}göster",
        "\N{FULLWIDTH LATIN SMALL LETTER S}\N{MATHEMATICAL BOLD SMALL N}ollygoster",
    ],
)
def test_obfuscated_spellings_normalize_to_canonical_form(disguise):
    assert (
        fold(f"({disguise}), 1405!")
        == fold("snollygoster") + "1405 "
        == " snoiiygoster 1405 "
    )


def test_matches_greek_homoglyphs_and_leetspeak(spark):
    variants = {
        "ΗΑΤΕ": "hate",
        "ΜΟRΟΝ": "moron",
        "UGLΥ": "ugly",
        "1oser": "loser",
        "ki11": "kill",
        "kIl!er": "killer",
    }
    assert list(map(fold, variants)) == list(map(fold, variants.values()))
    scored = score_toxicity(
        corpus(spark, enumerate(variants)),
        Lexicon(dict.fromkeys(variants.values(), 2.0)),
    )
    assert all(row.score > 0.7 for row in scored.collect())


def test_query_scores_match_naive_matcher(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    lexicon = learn_lexicon(docs, production.load_training_labels(spark, medium_dir))
    allowlist = {tuple(phrase.split()) for phrase in lexicon.exceptions}

    def reference_score(text):
        words = fold(text).split()
        total_weight = sum(
            lexicon.weights.get(term, 0)
            for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""])
            if not allowlist & {(prev_word, word), (word, next_word)}
            for term in [word, *[f"{word[:size]}*" for size in range(1, len(word) + 1)]]
        )
        return 1 - math.exp(
            -total_weight / (1 + len(words) / 100) ** lexicon.length_power
        )

    actual = queries.toxicity_scores(spark, medium_dir).collect()
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        {d.doc_id: reference_score(d.text) for d in docs.collect()}
    )
    assert (
        sum(row.predicted for row in actual)
        == sum(row.score >= 0.7 for row in actual)
        > 20
    )


def test_lexicon_retains_all_significant_terms(spark):
    toxic_terms = [
        "".join(letters) for letters in product("bcdfghkmnpqrstvw", repeat=3)
    ]
    docs = corpus(
        spark,
        [(n, make_random_text(n, 20) + toxic_terms * (n < 40)) for n in range(120)],
    )
    labels = spark.range(120).selectExpr("id AS doc_id", "int(id < 40) AS toxic")
    assert len(toxic_terms) > 4000 and learn_lexicon(
        docs, labels
    ).weights.keys() >= set(toxic_terms)


def test_scores_respect_weights_word_boundaries_exceptions_and_length(spark):
    raw_scores = {
        "Sn0llygoster, snollygoster": 4 / 1.02,
        "snollygosters unblathering wumps": 0,
        "blathering mugwump": 1.5 / 1.02,
        "a dim\nbulb in the lamp": 0,
        "a dim bulb in the lamp, you dim bulb": 3 / 1.09,
        "word " * 199_999 + "snollygoster": 2 / 2001,
        "": 0,
        None: 0,
    }
    docs = add_colliding_columns(
        corpus(spark, [(None, text) for text in raw_scores] * 2)
    )
    scored = score_toxicity(docs, LEXICON)
    assert scored.columns == docs.columns
    assert [row.score for row in scored.collect()] == pytest.approx(
        [1 - math.exp(-x) for x in raw_scores.values()] * 2
    )


def test_learns_words_stems_and_exceptions(spark):
    toxic_terms = [["grobble"], ["skrunkish", "skrunked"], ["skrunker"]]
    rows = [
        (
            n,
            make_random_text(n, 20, 50)
            + toxic_terms[n % 3]
            + make_random_text(-n, 20, 50),
        )
        for n in range(90)
    ]
    rows += [
        (n, make_random_text(n, 40, 50) + ["grobble", "soup"] * (n < 100))
        for n in range(90, 300)
    ]
    rows += [(None, "x"), (300, None)]
    labels = [(n, int(n < 90)) for n in range(301)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = learn_lexicon(
        corpus(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        per_label=200,
    )
    assert lexicon.exceptions == (fold("grobble soup").strip(),)
    unseen = corpus(
        spark,
        enumerate(
            ["you gr0bble", "skrunking", "grobble soup", make_random_text(1000, 30, 50)]
        ),
    )
    assert [row.score >= 0.7 for row in score_toxicity(unseen, lexicon).collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    rates = dict(scored.where("held_out").groupBy("toxic").avg("predicted").collect())
    assert rates[1] > 0.85 and rates[0] < 0.005, rates


def test_empty_input(spark):
    lexicon = learn_lexicon(
        corpus(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(corpus(spark, []), lexicon).collect() == []
    assert score_toxicity(corpus(spark, [(1, "anything")]), lexicon).first().score == 0
