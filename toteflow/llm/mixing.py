"""Weighted sampling of sources into a target mixture, using only built-in Spark functions.

Documents are grouped into a hierarchy, by default domain, language and source. The token budget is
allocated top-down, with each node splitting its budget among its children by weight. If a child cannot
fill its share, the shortfall is redistributed to its siblings, and reaches the parent's siblings only
when the parent's whole subtree is exhausted. Each leaf then samples its documents over successive
epochs, each in a seeded pseudorandom order, until its budget is used up.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from toteflow.llm.frames import attach, unique_column_name, staging, split_words
from toteflow.operators.skew import join_lookup
from toteflow.session import materialize

_DRAW_BITS = 62


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights, token budget and sampling settings for a mixture."""

    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    """Per level, the weight of each value relative to its siblings. A weight of 0 excludes the branch."""
    default_weight: float = 1.0
    """Weight for values not listed in ``weights``."""
    levels: tuple[str, ...] = ("domain", "lang", "source")
    tokens: int | None = None
    """Total token budget. Defaults to the size of the corpus."""
    max_epochs: int = 3
    """Maximum number of times a document can be sampled."""
    seed: int = 0

    def __post_init__(self):
        weights = [
            self.default_weight,
            *[weight for level in self.weights.values() for weight in level.values()],
        ]
        if min(weights) < 0 or self.max_epochs < 1 or (self.tokens or 0) < 0:
            raise ValueError(
                "Weights and tokens must not be negative, and there must be an epoch."
            )
        if not self.levels or self.weights.keys() - set(self.levels):
            raise ValueError(
                "The tree needs a level, and weights are for its levels only."
            )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's level columns, ``documents`` count, available tokens (``supply``) and ``budget``."""
    return _allocate_budget(_compute_doc_sizes(docs, config, tokens), config).toDF(
        *config.levels, "documents", "supply", "budget"
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per document and zero-based ``epoch``, with ``n_tokens`` and ``draw``.

    ``tokens`` gives the document size and defaults to the word count. ``draw`` is the sort key within
    an epoch. Documents are never split, so a leaf's last epoch is truncated to the prefix closest to
    its budget. If all leaves are exhausted, the mixture is smaller than requested.

    Null is treated as a regular value in level columns and ids. Null or negative sizes and blank texts
    count as zero tokens, and a leaf with no tokens yields no rows. Rows with the same id and text get the
    same draw and are included or excluded together. Existing columns with the output names are replaced,
    and empty input gives empty output. The result depends on the seed but not on input partitioning.
    """
    keys = _level_columns(config)
    with staging(docs.sparkSession) as persist_result:
        sizes = materialize(_compute_doc_sizes(docs, config, tokens))
        quotas = _allocate_budget(sizes, config).where("budget > 0")
        quotas = materialize(
            quotas.selectExpr(
                "*", "budget div supply AS full_epochs", "budget % supply AS rest"
            )
        )
        cutoffs = join_lookup(
            quotas,
            _find_partial_epoch_cutoffs(sizes, quotas, config),
            keys,
            nulls_match=True,
        )
        leaves = persist_result(
            cutoffs.select(*keys, "full_epochs", zeroifnull("stop").alias("stop"))
        )

    leaf_col_name = unique_column_name(docs, "leaf")
    leaf = col(leaf_col_name)
    in_partial_epoch = (
        _sampling_hash(config, leaf["full_epochs"], _document_hash()) < leaf["stop"]
    )
    num_epochs = leaf["full_epochs"] + in_partial_epoch.cast("long")
    return (
        attach(docs, [col(level) for level in config.levels], leaves, leaf_col_name)
        .where(num_epochs > 0)
        .withColumn("n_tokens", _size(tokens))
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn("draw", _sampling_hash(config, col("epoch"), _document_hash()))
        .drop(leaf_col_name)
    )


def _compute_doc_sizes(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    return docs.select(*config.levels, _size(tokens), _document_hash()).toDF(
        *_level_columns(config), "tokens", "identity"
    )


def _allocate_budget(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget top-down, one level at a time."""
    keys = _level_columns(config)
    weights = [
        _lookup_weight(config, level, col(key))
        for level, key in zip(config.levels, keys)
    ]
    leaves = materialize(
        sizes.groupBy(keys).agg(
            count("*").alias("documents"), F.sum("tokens").alias("supply")
        )
    )
    eligible_leaves = leaves.where(array_min(array(*weights)) > 0)
    total_budget = (
        config.tokens
        if config.tokens is not None
        else leaves.agg(F.sum("supply")).first()[0] or 0
    )

    budgets = None
    for depth, weight in enumerate(weights):
        parent_keys = keys[:depth]
        node_keys = keys[: depth + 1]
        nodes = eligible_leaves.groupBy(node_keys).agg(
            (F.sum("supply") * config.max_epochs).alias("capacity")
        )
        nodes = (
            join_lookup(nodes, budgets, parent_keys, nulls_match=True)
            if parent_keys
            else nodes.withColumn("budget", lit(total_budget))
        )
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("weight", weight), parent_keys, keys[depth]
        )
    leaf_budgets = join_lookup(leaves, budgets, keys, nulls_match=True)
    return leaf_budgets.withColumn("budget", zeroifnull("budget"))


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_keys: list[str], key: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children, rounding to whole tokens while preserving the total.

    Uses weighted max-min fairness (water-filling): every sibling gets the same tokens per unit of weight,
    up to its capacity. With siblings sorted by capacity per weight, that rate is the maximum ratio of
    remaining budget to remaining weight.
    """
    sibling_window = Window.partitionBy(*parent_keys).orderBy(
        col("capacity") / col("weight"), key
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_weight = greatest(
        F.sum("weight").over(full_window) - _exclusive_cumsum("weight", sibling_window),
        "weight",
    )
    return (
        nodes.withColumn(
            "left",
            (col("budget") - _exclusive_cumsum("capacity", sibling_window))
            / remaining_weight,
        )
        .withColumn(
            "share",
            least(
                col("capacity").cast("double"),
                F.max("left").over(full_window) * col("weight"),
            ),
        )
        .withColumn("before", _exclusive_cumsum("share", sibling_window))
        .select(
            *parent_keys,
            key,
            expr(
                "least(capacity, CAST(round(before + share) - round(before) AS LONG)) AS budget"
            ),
        )
    )


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, quotas: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the exclusive upper bound on ``draw`` for each leaf whose last epoch is partial.

    To avoid sorting a whole leaf, its n documents are bucketed into sqrt(n) ranges of ``draw`` and tokens
    are summed per range. Only the range in which the budget runs out is sorted.
    """
    keys = _level_columns(config)
    bucketed = (
        join_lookup(sizes, quotas.where("rest > 0"), keys, "inner", nulls_match=True)
        .withColumn("draw", _sampling_hash(config, col("full_epochs"), col("identity")))
        .withColumn(
            "range", expr(f"draw div ({2**_DRAW_BITS} div ceil(sqrt(documents)))")
        )
    )
    cutoff_ranges = (
        bucketed.groupBy(*keys, "rest", "range")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "room",
            col("rest")
            - _exclusive_cumsum("tokens", Window.partitionBy(*keys).orderBy("range")),
        )
        .where("room > 0 AND room <= tokens")
        .select(*keys, "range", "room")
    )
    midpoint = (
        _exclusive_cumsum("tokens", Window.partitionBy(*keys).orderBy("draw"))
        + col("tokens") / 2
    )
    return (
        join_lookup(
            bucketed,
            materialize(cutoff_ranges),
            [*keys, "range"],
            "inner",
            nulls_match=True,
        )
        .groupBy(*keys, "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("beyond", midpoint > col("room"))
        .groupBy(keys)
        .agg(expr("coalesce(min(if(beyond, draw, NULL)), max(draw) + 1) AS stop"))
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _level_columns(config: MixtureConfig) -> list[str]:
    return [f"level_{depth}" for depth in range(len(config.levels))]


def _lookup_weight(config: MixtureConfig, level: str, value: Column) -> Column:
    cases = [
        when(value.eqNullSafe(name), float(weight))
        for name, weight in config.weights.get(level, {}).items()
    ]
    return coalesce(*cases, lit(float(config.default_weight)))


def _size(tokens: Column | None) -> Column:
    return greatest(
        (size(split_words(col("text"))) if tokens is None else tokens).cast("long"),
        lit(0),
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _sampling_hash(config: MixtureConfig, epoch: Column, doc_hash: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(config.seed), epoch.cast("long"), doc_hash), 64 - _DRAW_BITS
    )
