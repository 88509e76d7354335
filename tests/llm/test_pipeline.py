"""End-to-end tests for the corpus pipeline. The toxic term used here is made up."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import make_random_text, add_colliding_columns
from toteflow.llm import production
from toteflow.llm.tables import SCHEMAS
from toteflow.session import materialize


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def texts():
    texts = {
        n: make_random_text(n, 120, 300) + ["grobble"] * 3 * (n < 15) for n in range(60)
    }
    texts |= {
        60: texts[20],
        61: texts[21][1:],
        62: make_random_text(62, 70) + texts[22][:60],
        63: texts[23][:55],
    }
    texts |= {64: [], 65: make_random_text(65, 30_000), None: texts[24]}
    return {doc_id: " ".join(words) for doc_id, words in texts.items()} | {66: None}


def test_each_stage_processes_previous_stage_output(spark, tmp_path, texts):
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(n, 1, int(n < 15)) for n in range(60)]
    data_dir = write_tables(
        spark, tmp_path, documents=rows + rows[30:32], labels=labels
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == spark.createDataFrame([], SCHEMAS["documents"]).schema
        docs = materialize(
            stage(
                spark,
                add_colliding_columns(docs, "domain", "ids", "n_removed"),
                data_dir,
            )
        )
        results.append(docs.collect())
    non_toxic, deduped, span_deduped, mixed, tokenized = results

    assert {row.doc_id for row in non_toxic} == texts.keys() - set(range(15))
    assert {row.doc_id for row in deduped} == {row.doc_id for row in non_toxic} - {
        60,
        61,
    }
    assert len(deduped) == len(set(deduped))
    shortened = " ".join(make_random_text(62, 70))
    assert set(span_deduped) - set(deduped) == {
        (62, shortened, None, None, len(shortened))
    }
    assert {row.doc_id for row in set(deduped) - set(span_deduped)} == {62, 63}
    assert set(mixed) == set(span_deduped)
    decode = Tokenizer.from_str(production.vocabulary().definition).decode
    assert {row.doc_id: decode(row.token_ids) for row in tokenized} == {
        row.doc_id: row.text or "" for row in mixed
    }
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in tokenized)


def test_pipeline_upsamples_small_sources_and_downsamples_large_ones(spark, small_dir):
    doc_counts = (
        corpus_pipeline.run(spark, small_dir)
        .where("lossless")
        .groupBy("doc_id")
        .count()
        .collect()
    )
    assert {row["count"] for row in doc_counts} == {1, 2} and 80 < len(doc_counts) < 180


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )
