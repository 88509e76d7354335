"""Test substring deduplication against a brute-force lookup of every sliding window."""

from hashlib import sha256

import pytest

from tests.llm.corpora import (
    corpus,
    to_sorted_tuples,
    make_random_text,
    add_colliding_columns,
    split_words,
)
from toteflow.llm import queries, substrings
from toteflow.llm.substrings import ShardingConfig, remove_repeated_spans
from toteflow.llm.tables import read_table
from toteflow.session import materialize


def reference_substring_dedup(rows, window_size):
    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for i in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(" ".join(words[i : i + window_size]), doc_id)
    for doc_id, words in docs:
        removed = set()
        for i in range(len(words) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[" ".join(words[i : i + window_size])] < doc_id
            ):
                removed.update(range(i, i + window_size))
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_query_matches_reference_dedup(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in reference_substring_dedup(rows, 50)
    ]
    assert sum(row[2] > 0 for row in expected) > 50
    assert to_sorted_tuples(
        queries.substring_dedup(spark, medium_dir).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(7, 150, broadcast_words=500, slice_pieces=20),
        ShardingConfig(30, 900, broadcast_words=0),
    ],
    ids=["some shards broadcast", "none broadcast"],
)
def test_deduplicates_highly_repetitive_text_across_small_shards(spark, sharding):
    rows = [
        (
            n // 2 * 7 % 31 - 5 if n % 9 else None,
            make_random_text(n, n * 2, vocabulary=3),
        )
        for n in range(60)
    ]
    docs = corpus(
        spark, rows + rows[40:44] + [(99, rows[50][1]), (98, ["w0"] * 40), (97, None)]
    )
    deduped = remove_repeated_spans(docs, min_words=8, sharding=sharding).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduped
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_substring_dedup(docs.collect(), 8)
    )


def test_preserves_whitespace_and_input_columns(spark):
    passage = make_random_text(1, 50)
    long_text = make_random_text(2, 120_000)
    rows = [
        (1, passage + passage),
        (2, "Héad\n\n" + "\t".join(passage) + "\n tail  end "),
        (3, "only\nhead " + " ".join(passage) + "\n"),
        (4, [" ", *passage]),
        (5, passage[1:]),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, ["new", *long_text[5:], "too"]),
    ]
    docs = add_colliding_columns(corpus(spark, rows), "n_words")
    deduped = remove_repeated_spans(docs)
    assert deduped.columns == [*docs.columns, "n_removed", "removed_spans"]
    by_id = {row.doc_id: row for row in deduped.collect()}
    shortened = {doc_id: row.text for doc_id, row in by_id.items() if row.n_removed}
    assert shortened == {2: "Héad\n\ntail  end ", 3: "only\nhead", 4: "", 9: "new too"}
    assert [tuple(span) for span in by_id[9].removed_spans] == [(1, 119_996)]
    assert (
        by_id[6].text,
        by_id[6].n_words,
        by_id[6].removed_spans,
        by_id[6].found,
    ) == (None, 0, [], "found")


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch, colliding_words):
    monkeypatch.setattr(substrings, "Words", colliding_words)
    words_a, words_b = [[f"{letter}{n:02}" for n in range(60)] for letter in "ab"]
    deduped = remove_repeated_spans(
        corpus(spark, [(1, words_a), (2, words_b), (3, words_b[:9] + words_a[5:])])
    ).collect()
    assert {row.doc_id: row.n_removed for row in deduped} == {1: 0, 2: 0, 3: 55}


def test_small_intermediate_tables_write_few_files_with_many_shuffle_partitions(
    spark, configure, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    file_counts = {}
    configure(
        {
            "spark.sql.shuffle.partitions": 2 * cores + 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )

    def materialize_and_count_files(df):
        materialized = materialize(df)
        file_counts[tuple(df.columns)] = len(materialized.inputFiles())
        return materialized

    monkeypatch.setattr(substrings, "materialize", materialize_and_count_files)
    docs = corpus(
        spark, [(n, make_random_text(n, 60, vocabulary=3)) for n in range(100)]
    )
    actual = (
        remove_repeated_spans(docs, min_words=8)
        .select("doc_id", "n_words", "n_removed")
        .collect()
    )
    assert sorted(actual) == sorted(
        row[:3] for row in reference_substring_dedup(docs.collect(), 8)
    )
    assert (
        max(count for columns, count in file_counts.items() if "text" not in columns)
        <= cores
    )


def test_empty_input(spark):
    assert remove_repeated_spans(corpus(spark, [])).collect() == []
