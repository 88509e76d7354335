"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
import struct
from hashlib import sha256

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tests.llm.corpora import (
    corpus,
    to_sorted_tuples,
    make_random_text,
    add_colliding_columns,
)
from toteflow.llm import bpe, production, queries
from toteflow.llm.tables import read_table

# Synthetic fragments: contractions, full and partial special tokens, unusual whitespace, and recent Unicode letters.
FRAGMENTS = [
    *[
        "a",
        "Word",
        "it's",
        "'ll",
        "'LL",
        "'",
        "12",
        "٣",
        "½",
        "!",
        "?!",
        "é",
        "e\u0301",
        "ลังเล็ก",
        "漢字",
        "😀",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
        "\u180e",
        "\u200b",
        "\x1c",
        "\x00",
        "\ufeff",
    ],
    *[
        "<|endoftext|>",
        "<|endoftext|",
        "<",
        "\U00011f04",
        "\U0001e4f0",
        "\U00031350",
        "\U00010d4a",
        "\u0378",
    ],
]


@pytest.fixture(scope="module")
def vocabulary():
    return production.vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def test_query_matches_reference_ids_and_round_trips_text(spark, small_dir, library):
    expected = []
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        id_bytes = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc.doc_id,
                len(ids),
                sha256(id_bytes).hexdigest(),
                sha256(doc.text.encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("broadcast_words", [0, 300, 100_000])
def test_edge_case_texts_and_ids_round_trip_with_any_join_strategy(
    spark, vocabulary, library, broadcast_words
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        None,
        "",
        " " * 20_000,
        "x" * 20_000,
        "!😀" * 10_000,
        " ".join(make_random_text(1, 40_000, vocabulary=10**6)),
    ]
    rows = [(n // 2 if n % 5 else None, text) for n, text in enumerate(texts)]
    docs = add_colliding_columns(
        corpus(spark, rows + rows[:40]), "ids", "number", "a.b"
    ).selectExpr("*", "text AS original")
    encoded_df = bpe.encode(docs, vocabulary, broadcast_words, decoded=True).selectExpr(
        "*", "ids AS tokens"
    )
    actual = bpe.decode(encoded_df, vocabulary).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.original) for row in actual
    ) == to_sorted_tuples(rows + rows[:40])
    for row in actual:
        assert (
            row.tokens
            == library.encode(row.original or "", add_special_tokens=False).ids
        ), repr(row.original)
        assert (row.text, row.rare, row.row, row["a.b"]) == (
            row.original or "",
            "rare",
            "row",
            "a.b",
        )
        assert row.decoded == row.text


def test_query_splits_text_twice_with_at_most_one_python_operator_per_plan(
    spark, small_dir, monkeypatch, capsys
):
    plans, write = [], DataFrameWriter.parquet

    def record_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_plan(writer._df) or write(writer, path),
    )
    record_plan(queries.bpe_round_trip(spark, small_dir))
    assert sum(plan.count("regexp_extract_all(") for plan in plans) == 2
    assert (
        max(plan.count("ArrowEvalPython") + plan.count("MapInArrow") for plan in plans)
        == 1
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(limit) for _ in range(20)]
        for limit in (256, 60_000)
        for _ in range(100)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], None, [64, None, 50256]]], "ids array<int>"
    )
    expected = [
        library.decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, [], [], [64, 50256]]
    ]
    assert [row.text for row in bpe.decode(ids_df, vocabulary).collect()] == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(corpus(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
