"""Product affinity analysis based on co-occurrence in totes."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from toteflow.analytics.components import connected_components
from toteflow.operators.skew import OrderedGroups, join_lookup, position
from toteflow.session import materialize, get_shuffle_partitions

_TOTE_KEYS = ["work_date", "tote_id"]
_PAIR_KEYS = ["product_code", "partner_code"]
_TILE_KEYS = ["row_block", "column_block", "shard"]
_CELL_SCHEMA = "row long, column long, shared_totes long"


class ToteContents:
    """The distinct products in each tote, prepared for exact pairwise co-occurrence counts.

    Only totes with up to ``narrow`` products are exploded into pairs, which keeps the row count
    proportional to the picks, and the pairs are pre-aggregated before the shuffle. Wider totes are
    added as submatrices to ``tile_size`` square tiles of the co-occurrence matrix, and each task emits
    only the cells it cannot prune. Above ``totes_per_task`` wide totes, tiles are sharded across tasks.
    """

    def __init__(
        self,
        picks: DataFrame,
        narrow: int = 64,
        tile_size: int = 512,
        totes_per_task: int = 1_000_000,
    ):
        self.narrow = narrow
        self.tile_size = tile_size
        self.totes_per_task = totes_per_task
        self.members = materialize(picks.select(*_TOTE_KEYS, "product_code").distinct())
        # narrow + 1 products are enough to detect a wide tote; Spark drops the rest before the shuffle.
        row_num = row_number().over(
            Window.partitionBy(_TOTE_KEYS).orderBy("product_code")
        )
        capped_members = self.members.withColumn("place", row_num).where(
            col("place") <= narrow + 1
        )
        self.totes = materialize(
            capped_members.groupBy(_TOTE_KEYS).agg(
                collect_list("product_code").alias("products")
            )
        )

    def product_totes(self) -> DataFrame:
        """Return the number of ``totes`` that contain each product."""
        return self.members.groupBy("product_code").agg(count("*").alias("totes"))

    def shared_totes(self, min_totes: int, best: int | None = None) -> DataFrame:
        """Return product pairs, in both directions, with ``shared_totes`` and each product's tote count.

        If ``best`` is set, pairs that cannot rank in a product's top ``best`` partners may be pruned.
        """
        is_wide = size("products") > self.narrow
        canonical_pairs = (
            self.totes.where(~is_wide)
            .select("products", explode("products").alias("product_code"))
            .select("product_code", explode("products").alias("partner_code"))
            .where("product_code < partner_code")
            .groupBy(_PAIR_KEYS)
            .agg(count("*").alias("shared_totes"))
        )
        pairs = canonical_pairs.selectExpr(
            "stack(2, product_code, partner_code, partner_code, product_code) AS (product_code, partner_code)",
            "shared_totes",
        )
        wide_totes = self.totes.where(is_wide).select(_TOTE_KEYS)
        if wide_count := wide_totes.count():
            pairs = self._add_wide_totes(
                pairs,
                wide_totes,
                math.ceil(wide_count / self.totes_per_task),
                min_totes,
                best,
            )

        tote_counts = self.product_totes()
        pairs = join_lookup(
            pairs.where(col("shared_totes") >= min_totes), tote_counts, ["product_code"]
        )
        return join_lookup(
            pairs, tote_counts.toDF("partner_code", "partner_totes"), ["partner_code"]
        )

    def _add_wide_totes(
        self,
        pairs: DataFrame,
        wide_totes: DataFrame,
        num_shards: int,
        min_totes: int,
        best: int | None,
    ) -> DataFrame:
        tile_size = self.tile_size
        wide_members = join_lookup(self.members, wide_totes, _TOTE_KEYS, "left_semi")
        ordered_codes = OrderedGroups(
            materialize(wide_members.select("product_code").distinct()),
            [],
            ["product_code"],
        )
        row_index = materialize(ordered_codes.annotate(row=position()))
        column_index = row_index.toDF("partner_code", "column")

        row_blocks = (
            join_lookup(wide_members, row_index, ["product_code"])
            .groupBy(*_TOTE_KEYS, expr(f"row div {tile_size} AS row_block"))
            .agg(expr(f"collect_list(row % {tile_size}) AS rows"))
        )
        wide_submatrices = row_blocks.join(
            row_blocks.toDF(*_TOTE_KEYS, "column_block", "columns"), _TOTE_KEYS
        ).withColumns(
            {
                "shard": pmod(xxhash64(*_TOTE_KEYS), lit(num_shards)),
                "counts": expr("array(1L)"),
            }
        )
        indexed_pairs = materialize(
            join_lookup(
                join_lookup(pairs, row_index, ["product_code"]),
                column_index,
                ["partner_code"],
            )
        )
        narrow_submatrices = (
            indexed_pairs.where("row IS NOT NULL AND column IS NOT NULL")
            .groupBy("row", expr(f"column div {tile_size} AS column_block"))
            .agg(
                expr(
                    f"collect_list(struct(column % {tile_size} AS column, shared_totes)) AS cells"
                )
            )
            .selectExpr(
                f"row div {tile_size} AS row_block",
                "column_block",
                "0L AS shard",
                f"array(row % {tile_size}) AS rows",
                "cells.column AS columns",
                "cells.shared_totes AS counts",
            )
        )
        # With multiple shards, a task sees only partial counts for a tile, so it cannot prune cells.
        pruning_args = (min_totes, best) if num_shards == 1 else (1, None)
        cells = (
            narrow_submatrices.unionByName(wide_submatrices.drop(*_TOTE_KEYS))
            .repartition(get_shuffle_partitions(pairs.sparkSession), *_TILE_KEYS)
            .sortWithinPartitions(_TILE_KEYS)
            .mapInArrow(
                lambda batches: _sum_tiles(batches, tile_size, *pruning_args),
                _CELL_SCHEMA,
            )
        )
        if num_shards > 1:
            cells = cells.groupBy("row", "column").agg(
                F.sum("shared_totes").alias("shared_totes")
            )
        tiled_pairs = join_lookup(
            join_lookup(cells, row_index, ["row"]), column_index, ["column"]
        )
        return tiled_pairs.unionByName(
            indexed_pairs.where("row IS NULL OR column IS NULL")
        ).select(*_PAIR_KEYS, "shared_totes")


def _sum_tiles(
    batches: Iterable[pa.RecordBatch], tile_size: int, min_totes: int, best: int | None
) -> Iterator[pa.RecordBatch]:
    """Sum submatrices into tiles, keeping one tile in memory at a time. Input must be sorted by tile."""

    def iter_submatrices() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )

    for (row_block, column_block, _), submatrices in groupby(
        iter_submatrices(), key=lambda submatrix: submatrix[:3]
    ):
        tile = np.zeros((tile_size, tile_size), np.int64)
        for *_, rows, columns, counts in submatrices:
            tile[rows[:, None], columns] += counts
        if row_block == column_block:
            np.fill_diagonal(tile, 0)
        if best is not None:
            # Columns are ordered by product code, so a stable sort breaks ties the same way as the final ranking.
            np.put_along_axis(
                tile, np.argsort(-tile, axis=1, kind="stable")[:, best:], 0, axis=1
            )
        rows, columns = np.nonzero(tile >= min_totes)
        cells = [
            rows + row_block * tile_size,
            columns + column_block * tile_size,
            tile[rows, columns],
        ]
        yield pa.record_batch(cells, names=["row", "column", "shared_totes"])


def find_top_copacked_products(
    contents: ToteContents, top_n: int = 5, min_totes: int = 3
) -> DataFrame:
    """Return each product's ``top_n`` most frequently co-packed products, with the lift of each pair."""
    rank = row_number().over(
        Window.partitionBy("product_code").orderBy(desc("shared_totes"), "partner_code")
    )
    ranked_pairs = contents.shared_totes(min_totes, best=top_n).withColumn(
        "partner_rank", rank
    )
    lift = expr("shared_totes / totes / partner_totes") * contents.totes.count()
    return ranked_pairs.where(col("partner_rank") <= top_n).select(
        *_PAIR_KEYS, "partner_rank", "shared_totes", lift.alias("lift")
    )


def build_slotting_groups(
    contents: ToteContents, min_totes: int = 3, min_percent: int = 5
) -> DataFrame:
    """Group products into connected components, each identified by its smallest product code.

    An edge requires at least ``min_totes`` shared totes and a Jaccard similarity of at least ``min_percent`` percent.
    """
    union_size = expr("totes + partner_totes - shared_totes")
    similar_pairs = contents.shared_totes(min_totes).where(
        col("shared_totes") * 100 >= union_size * min_percent
    )
    edges = materialize(similar_pairs.select(_PAIR_KEYS))
    product_groups = (
        contents.product_totes()
        .join(
            connected_components(edges).toDF("product_code", "root"),
            "product_code",
            "left",
        )
        .join(edges.groupBy("product_code").count(), "product_code", "left")
        .selectExpr(
            "product_code",
            "coalesce(root, product_code) AS group_code",
            "coalesce(count, 0) AS links",
        )
    )
    group_sizes = product_groups.groupBy("group_code").agg(
        count("*").alias("group_size")
    )
    return join_lookup(product_groups, group_sizes, ["group_code"]).select(
        "product_code", "group_code", "group_size", "links"
    )
