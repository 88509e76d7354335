"""Test token budgets against hand-computed values, and sampling against a full sort of each leaf group."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import to_sorted_tuples, add_colliding_columns, split_words
from toteflow.llm import production, queries
from toteflow.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from toteflow.llm.tables import read_table

SCHEMA = "doc_id long, text string, domain string, lang string, source string"


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    """Books are 20 tokens short, which only web can cover. Within web, source a is 100 short, covered by b alone."""
    supplies_and_budgets = {
        ("web", "en", "a"): (10, 20),
        ("web", "en", "b"): (1000, 220),
        ("web", "de", "a"): (1000, 40),
        ("web", "de", None): (1000, 40),
        ("web", "xx", "a"): (1000, 0),
        ("books", "en", "a"): (100, 200),
        ("books", "de", "a"): (40, 80),
        ("books", "de", "b"): (0, 0),
    }
    docs = spark.createDataFrame(
        [(1, "w " * n, *leaf) for leaf, (n, _) in supplies_and_budgets.items()], SCHEMA
    )
    plan = plan_mixture(
        docs, MixtureConfig({"lang": {"en": 3, "xx": 0}}, tokens=600, max_epochs=2)
    )
    assert {
        tuple(row[:3]): (row.supply, row.budget) for row in plan.collect()
    } == supplies_and_budgets


def test_each_leaf_selects_epoch_prefix_closest_to_budget(spark):
    rows = [
        (n, "w " * (n % 23), "web", None, "hot" if n % 9 else "small")
        for n in range(400)
    ]
    rows += [(None, "twice the same", "web", None, "hot")] * 2 + [
        (500, None, None, None, None)
    ]
    rows += [(501, "w " * 100_000, "web", None, "long")]
    docs = add_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), "epoch", "leaf", "tokens", "level_0"
    )
    config = MixtureConfig(tokens=3_500, seed=7)
    budgets = {row.source: row.budget for row in plan_mixture(docs, config).collect()}
    assert sum(budgets.values()) == 3_500

    rows_by_sort_key = defaultdict(list)
    for row in mix_sources(docs, replace(config, tokens=10**12)).drop("text").collect():
        rows_by_sort_key[row.source, row.epoch, row.draw].append(row)
    expected, cumulative_tokens = [], Counter()
    for (source, _, _), tied_rows in sorted(rows_by_sort_key.items()):
        size = sum(row.n_tokens for row in tied_rows)
        if cumulative_tokens[source] + size / 2 <= budgets[source]:
            expected += tied_rows
        cumulative_tokens[source] += size
    assert cumulative_tokens["hot"] == 3 * sum(
        len((row[1] or "").split()) for row in rows if row[4] == "hot"
    )

    mixed = (
        mix_sources(docs.repartition(5), config)
        .where("n_tokens > 0")
        .drop("text")
        .collect()
    )
    assert to_sorted_tuples(mixed) == to_sorted_tuples(
        row for row in expected if row.n_tokens
    )
    assert {row.epoch for row in mixed if row.source == "small"} == {0, 1, 2}
    assert {row.leaf for row in mixed} == {"leaf"}


def test_query_matches_domain_weights_without_python_udfs_or_hash_shuffle(
    spark, large_dir
):
    mixed = queries.source_mixture(spark, large_dir)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ["Python", "Arrow", "hashpartitioning"]
    )
    tokens = dict(mixed.groupBy("domain").agg(F.sum("n_tokens")).collect())
    shares = {
        domain: 100 * count / sum(tokens.values()) for domain, count in tokens.items()
    }
    assert shares == pytest.approx(production.MIXTURE_CONFIG.weights["domain"], abs=0.5)


def test_empty_input(spark):
    assert (
        mix_sources(spark.createDataFrame([], SCHEMA), MixtureConfig()).collect() == []
    )


@pytest.mark.parametrize(
    "wrong",
    [{"weights": {"lang": {"en": -1}}}, {"weights": {"colour": {}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)


def spark_xxhash64(*values):
    """Compute Spark's ``xxhash64`` over byte-encoded values."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def reference_mixture(docs, levels, budget, config):
    """Yield the sampled ``(doc_id, epoch)`` pairs, splitting the budget among siblings by water-filling.

    Each leaf takes documents in hash order for as long as that brings its token count closer to its budget.
    """
    if not levels:
        for epoch in range(config.max_epochs):
            hash_prefix = config.seed.to_bytes(4, "little"), epoch.to_bytes(8, "little")
            for doc in sorted(
                docs, key=lambda doc: spark_xxhash64(*hash_prefix, doc["identity"])
            ):
                if doc["size"] / 2 > round(budget):
                    return
                budget -= doc["size"]
                yield doc["doc_id"], epoch
        return
    children, capped = defaultdict(list), {}
    for doc in docs:
        children[doc[levels[0]]].append(doc)
    capacity = {
        name: config.max_epochs * sum(doc["size"] for doc in group)
        for name, group in children.items()
    }
    for _ in children:
        weights = {
            name: config.weights[levels[0]].get(name, 1)
            for name in children.keys() - capped.keys()
        }
        shares = {
            name: (budget - sum(capped.values())) * w / sum(weights.values())
            for name, w in weights.items()
        }
        capped |= {
            name: capacity[name]
            for name, share in shares.items()
            if share > capacity[name]
        }
    for name, share in (shares | capped).items():
        yield from reference_mixture(children[name], levels[1:], share, config)


def test_query_matches_reference_mixture(spark, medium_dir):
    docs = [
        row.asDict() for row in read_table(spark, medium_dir, "documents").collect()
    ]
    domain_by_source = {
        source: domain
        for domain, sources in production.DOMAIN_SOURCES.items()
        for source in sources
    }
    for doc in docs:
        doc_hash = spark_xxhash64(
            doc["doc_id"].to_bytes(8, "little"), doc["text"].encode()
        ).to_bytes(8, "little")
        doc.update(
            domain=domain_by_source.get(doc["source"], "web"),
            size=len(split_words(doc["text"])),
            identity=doc_hash,
        )
    expected = reference_mixture(
        docs,
        production.MIXTURE_CONFIG.levels,
        sum(doc["size"] for doc in docs),
        production.MIXTURE_CONFIG,
    )
    assert sorted(
        queries.source_mixture(spark, medium_dir).select("doc_id", "epoch").collect()
    ) == sorted(expected)
