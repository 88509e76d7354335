"""Test the quality classifier on held-out documents, and the partial pooling of host and path rates."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import corpus, make_random_text, add_colliding_columns
from toteflow.llm import queries
from toteflow.llm.html_text import extract_visible_text
from toteflow.llm.quality import (
    TextClassifier,
    train_classifier,
    score_quality,
    parse_host_and_path,
)
from toteflow.llm.tables import read_table

SCHEMA = "doc_id long, text string, url string"
BAD, UNCLEAR, GOOD = "w", "w w", "w w w"


@pytest.fixture
def by_length():
    """Return a classifier whose log-odds evidence is -4 for one word, 0 for two, and 4 for more."""
    bin_edges = np.full((2, 12), np.inf)
    weights = np.zeros(25)
    bin_edges[:, 0], weights[[0, 1, 13]] = [1, 2], [-4, 4, 4]
    return TextClassifier(bin_edges, weights, word_weights=np.zeros(1), base_rate=0.5)


def collect_quality_scores(spark, rows, classifier):
    docs = add_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), "host", "evidence", "n"
    )
    return score_quality(docs, classifier, *parse_host_and_path(col("url"))).collect()


def test_ambiguous_text_follows_site_prior_weighted_by_sample_size(spark, by_length):
    """The URLs are made up."""
    sites = {
        "fine/a": [GOOD] * 60,
        "junk/a": [BAD] * 60,
        "mixed/wiki": [GOOD] * 30,
        "mixed/tags": [BAD] * 30,
    }
    sites |= {"sparse/a": [GOOD], "poor/a": [BAD], "new/a": []}
    rows = [
        (
            int(text == UNCLEAR),
            text,
            "https://WWW." + site.replace("/", ".example.org/") + "/1.html?x=1",
        )
        for site, texts in sites.items()
        for text in [*texts, UNCLEAR]
    ]
    scores = {
        row.host.split(".")[0] + row.path: row.score
        for row in collect_quality_scores(spark, rows, by_length)
        if row.doc_id
    }
    assert scores["new/a"] == pytest.approx(0.5)
    assert (
        scores["fine/a"]
        > 0.95
        > scores["sparse/a"]
        > 0.5
        > scores["poor/a"]
        > 0.05
        > scores["junk/a"]
    )
    assert scores["mixed/wiki"] > 0.9 and scores["mixed/tags"] < 0.1


def test_sites_that_differ_only_by_chance_are_pooled(spark, by_length):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([GOOD, BAD]), f"http://h{n % 100}.example.org/{n % 3}/x")
        for n in range(1500)
    ]
    assert (
        np.std(
            [row.path_rate for row in collect_quality_scores(spark, rows, by_length)]
        )
        < 0.05
    )


def test_rates_and_scores_match_reference_model_on_heterogeneous_sites(
    spark, by_length
):
    rng, docs = random.Random(3), []
    for host in range(25):
        host_rate = rng.betavariate(2, 2)
        for path in range(rng.randint(1, 4)):
            rate = rng.betavariate(4 * host_rate, 4 - 4 * host_rate)
            texts = rng.choices(
                [GOOD, UNCLEAR, BAD], [rate, 0.1, 1 - rate], k=rng.randint(1, 25)
            )
            docs += [((host, path), text) for text in texts]
    odds = {BAD: math.exp(-4), UNCLEAR: 1, GOOD: math.exp(4)}
    probs_by_site = defaultdict(list)
    for site, text in docs:
        for depth in range(3):
            probs_by_site[site[:depth]].append(odds[text] / (1 + odds[text]))
    corpus_rate = (sum(probs_by_site[()]) + 0.5) / (len(docs) + 1)

    def estimate_prior_strength(depth):
        groups = [
            (probs, probs_by_site[site[:-1]])
            for site, probs in probs_by_site.items()
            if len(site) == depth
        ]
        within_var = sum(np.var(probs) * len(probs) for probs, _ in groups) / (
            len(docs) - len(groups)
        )
        between_ss = sum(
            len(probs) * (np.mean(probs) - np.mean(parent)) ** 2
            for probs, parent in groups
        )
        corrections = [
            (len(probs), 1 - len(probs) / len(parent)) for probs, parent in groups
        ]
        between_var = (between_ss - within_var * sum(c for _, c in corrections)) / sum(
            n * c for n, c in corrections
        )
        return corpus_rate * (1 - corpus_rate) / between_var - 1

    prior_strengths = {depth: estimate_prior_strength(depth) for depth in (1, 2)}
    assert all(1 < strength < 20 for strength in prior_strengths.values())
    rows = [
        (n, text, "http://h%d.example.org/%d/x" % site)
        for n, (site, text) in enumerate(docs)
    ]
    for row, (site, text) in zip(
        sorted(collect_quality_scores(spark, rows, by_length)), docs, strict=True
    ):
        rates = [corpus_rate]
        doc_prob = odds[text] / (1 + odds[text])
        for depth, strength in prior_strengths.items():
            site_probs = probs_by_site[site[:depth]]
            rates.append(
                (sum(site_probs) - doc_prob + strength * rates[-1])
                / (len(site_probs) - 1 + strength)
            )
        score = rates[2] * odds[text] / (rates[2] * odds[text] + 1 - rates[2])
        assert (row.host_rate, row.path_rate, row.score) == pytest.approx(
            (*rates[1:], score)
        )


def test_classifier_separates_texts_by_vocabulary_alone(spark):
    docs = corpus(
        spark,
        [
            (
                n,
                [
                    word.replace("w", "vw"[n % 2])
                    for word in make_random_text(n, 40, 300)
                ],
            )
            for n in range(300)
        ],
    )
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    scored = score_quality(
        docs.where("doc_id >= 200"),
        train_classifier(docs, labels),
        lit("one"),
        lit("/"),
    )
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored.collect())


def test_extracts_visible_text_from_edge_case_html(spark):
    expected_by_html = {
        "<html><head><title>T</title><style>p {}</style><body><p>one</p><p>two</p>": "one\ntwo",
        "<nav-bar>menu</nav-bar> <header>top</header><nav><a>skip</a></nav>text": "menu\ntop\ntext",
        "<p>caf&eacute; &amp; t<b>e</b>a&#33;<script>if (a<b) x = '</p>'</script><!-- note -->": "café & tea!",
        "<div><nav>skip</div><p>kept<footer>legal</footer>": "kept",
        "<nav>never closed<p>kept": "never closed\nkept",
        "1 < 2 <![odd]> &nosuch; <b": "1 < 2 &nosuch;",
        "<p>" + "long " * 300_000: "long " * 299_999 + "long",
        "": "",
        None: "",
    }
    actual = (
        corpus(spark, enumerate(expected_by_html))
        .select(extract_visible_text(col("text")))
        .collect()
    )
    assert [text for (text,) in actual] == list(expected_by_html.values())


def test_scores_edge_case_rows(spark, by_length):
    url = "http://a.example.org"
    rows = [
        (1, None, url),
        (2, " ", url),
        (3, UNCLEAR, None),
        (4, UNCLEAR, "not a url"),
        (5, "w " * 300_000, url),
    ]
    scored = collect_quality_scores(spark, rows + [(None, BAD, url)] * 2, by_length)
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == 7 and len(set(scored)) == 6
    assert [(by_id[n].score, by_id[n].evidence) for n in (1, 2)] == [(0, None)] * 2
    assert by_id[3].score == by_id[4].score == pytest.approx(by_id[3].host_rate)
    assert by_id[5].score > 0.5 > by_id[None].score


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scored = queries.document_quality(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        scored.where("held_out")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15, keep_rates


def test_every_page_gets_a_host_and_valid_score(spark, medium_dir):
    scored = queries.page_quality(spark, medium_dir).collect()
    assert len(scored) == read_table(spark, medium_dir, "pages").count()
    assert all(row.host and 0 <= row.score <= 1 for row in scored)
    assert 0.5 < np.mean([row.kept for row in scored]) < 0.97


def test_empty_input(spark):
    classifier = train_classifier(
        corpus(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_quality_scores(spark, [], classifier) == []
    assert collect_quality_scores(spark, [(1, GOOD, None)], classifier)[0].score == 0.5
