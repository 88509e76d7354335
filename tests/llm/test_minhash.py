"""Tests for MinHash near-deduplication, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    corpus,
    to_sorted_tuples,
    make_random_text,
    add_colliding_columns,
    split_words,
)
from toteflow.llm import minhash, queries
from toteflow.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from toteflow.llm.tables import read_table
from toteflow.llm.words import Shingles, Words


def brute_force_duplicate_groups(rows, width):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    roots = {doc_id: doc_id for doc_id in shingles}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and roots[a] != roots[b]
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return to_sorted_tuples(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    actual_df = queries.minhash_near_dedup(spark, medium_dir)
    assert (
        actual_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_sorted_tuples(actual_df.collect()) == brute_force_duplicate_groups(
        rows, 4
    )


def test_handles_thresholds_transitive_matches_case_folding_and_edge_case_texts(spark):
    base = make_random_text(1, 104)
    chain_text = make_random_text(2, 600)
    long_text = make_random_text(3, 150_000)
    rows = [
        (1, base),
        (2, base[:84]),
        (3, base[21:]),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, ""),
        (-8, "Two\tWORDS "),
    ]
    rows += [
        (9, "two words"),
        (10, "É"),
        (11, "é"),
        (12, "two words"),
        (13, long_text),
        (2**62, long_text[9:]),
    ]
    rows += [
        (100 - step, chain_text[15 * step : 15 * step + 200]) for step in range(20)
    ]
    docs = corpus(spark, rows)
    actual = to_sorted_tuples(
        find_near_duplicate_groups(
            add_colliding_columns(docs, "n_shingles", "digest")
        ).collect()
    )
    assert actual == brute_force_duplicate_groups(docs.collect(), 5)
    assert {
        (2, 80, 1, False),
        (3, 79, 3, True),
        (9, 1, -8, False),
        (100, 196, 81, False),
    } <= set(actual)


def test_links_bucket_members_that_do_not_match_the_hub(spark, monkeypatch):
    """Force all documents into one LSH bucket whose hub matches none of the others, with a few documents per tile."""
    monkeypatch.setattr(
        minhash,
        "_shared_buckets",
        lambda sets_df: sets_df.selectExpr(
            "original AS id", "0L AS bucket", "0L AS hub"
        ),
    )
    boilerplate = make_random_text(0, 60)
    rows = [(0, make_random_text(99, 80))] + [
        (1 + n, boilerplate + make_random_text(n, 40)) for n in range(1, 6)
    ]
    rows += [
        (10 + n, make_random_text(10 + n % 3, 100) + [f"tail{n}"]) for n in range(12)
    ]
    rows += [(30, make_random_text(10, 100)[:75]), (31, make_random_text(10, 100)[:62])]
    docs = corpus(spark, rows)
    actual_df = find_near_duplicate_groups(docs, MinHashConfig(tile_bytes=5000))
    assert to_sorted_tuples(actual_df.collect()) == brute_force_duplicate_groups(
        docs.collect(), 5
    )


def test_candidate_filters_keep_matches_near_the_threshold(spark):
    rng = random.Random(1)
    source = make_random_text(1, 400)
    starts = enumerate([rng.randrange(330) for _ in range(150)])
    docs = corpus(
        spark,
        [
            (
                n,
                source[start : start + rng.randint(25, 70)]
                + make_random_text(-n, n % 4),
            )
            for n, start in starts
        ],
    )
    expected = brute_force_duplicate_groups(docs.collect(), 5)
    assert 20 < sum(row[3] for row in expected) < 130
    assert (
        to_sorted_tuples(
            find_near_duplicate_groups(docs, MinHashConfig(tile_bytes=30_000)).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "excerpts", [0, 2], ids=["alone", "with excerpts of the template"]
)
def test_skips_pairwise_comparison_of_templated_texts(spark, monkeypatch, excerpts):
    """Any two pages are 75% similar. Comparing all block pairs would replicate each page into about 60 tiles."""
    row_counts = [0]
    original_fn = minhash._links_within_tiles
    monkeypatch.setattr(
        minhash,
        "_links_within_tiles",
        lambda *args: row_counts.append(args[0].count()) or original_fn(*args),
    )
    template = make_random_text(0, 175)
    rows = [(n, template + [f"own{n}-{i}" for i in range(28)]) for n in range(2000)]
    rows += [(-1, template[:150]), (-2, template[25:])][:excerpts]
    assert (
        find_near_duplicate_groups(
            corpus(spark, rows), MinHashConfig(tile_bytes=50_000)
        )
        .where("NOT kept")
        .isEmpty()
    )
    assert row_counts[-1] <= (1.1 * len(rows) if excerpts else 0)


def test_hash_collisions_do_not_create_false_matches_or_shrink_shingle_sets(
    spark, monkeypatch, colliding_words
):
    monkeypatch.setattr(minhash, "Words", colliding_words)
    words_a, words_b = [[f"{letter}{n:02}" for n in range(50)] for letter in "ab"]
    docs = corpus(
        spark,
        [
            (1, words_a),
            (2, words_b),
            (3, words_b[2:]),
            (4, words_a[:30] + words_b[30:]),
        ],
    )
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs).collect()
    ) == brute_force_duplicate_groups(docs.collect(), 5)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(1, 50)
    other_text = make_random_text(2, 50)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (3, other_text),
        (None, text),
        (None, text),
        (4, None),
    ]
    docs = add_colliding_columns(corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = Counter((row.doc_id, row.kept) for row in deduplicated_df.collect())
    assert actual == {(1, "kept"): 1, (None, "kept"): 2, (4, "kept"): 1}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(size):
    estimates = []
    for seed in range(40):
        words = [f"{seed}-{n}" for n in range(size)]
        texts = pa.array(
            [" ".join(words[: size * 5 // 6]), " ".join(words[size // 6 :])]
        )
        signature_a, signature_b = minhash.compute_signatures(
            *Shingles(Words(texts), 1).sorted_hashes(), bins=160
        )
        assert signature_a.all() and signature_b.all()
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(2 / 3, abs=0.025)
