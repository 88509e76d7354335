"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each text in a single pass, using one-permutation hashing with optimal
   densification (Shrivastava, 2017). Texts with identical word sequences are represented by their minimum id.
2. Split signatures into bands. Texts that match in a band share a bucket, and each bucket yields a
   star graph: one candidate edge from each member to the *hub*, the bucket's minimum id.
3. Verify each candidate edge on the full shingle sets, comparing words rather than hashes.
4. Star edges miss pairs that are similar to each other but not to the hub, so buckets that still span
   multiple components are resolved exactly. Two linear-cost filters prune texts that share only
   boilerplate or a template. The rest are compared pairwise in tiles, which emit only the new edges.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    octet_length,
    struct,
)

from toteflow.llm.frames import map_batches, staging
from toteflow.llm.graph import find_component_roots
from toteflow.llm.words import (
    Shingles,
    Words,
    mix64,
    counts_to_run_ids,
    find_run_starts,
)
from toteflow.operators.skew import join_lookup
from toteflow.session import materialize, get_shuffle_partitions

# Each text counts as at least this many bytes when sizing tiles, which also bounds the texts per tile.
_MIN_TEXT_BYTES = 1_500


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with similarity ``s`` share no bucket with probability ``(1 - s ** band_rows) ** bands``. With
    the defaults this false negative rate is 3 in a million at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    tile_bytes: int = 1_000_000
    """Approximate bytes of text on each side of a tile. Bounds task memory without affecting results."""

    def reaches(self, part, whole):
        """Check ``part / whole >= threshold`` using exact arithmetic on integers, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return part * ratio.denominator >= whole * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter
    text has one shingle. Documents are linked if the Jaccard similarity of their shingle sets is at least
    the threshold. ``component_id`` is the minimum id in the connected component, and that document is
    marked ``kept``. Links are verified on the actual words, for texts of any length.

    Null or blank texts have no shingles or links. Rows sharing an id are treated as one document with
    the links of all their texts. Rows with a null id are never linked and are kept with a null component.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    with staging(docs.sparkSession) as persist_result:
        hashed_docs = materialize(_compute_lsh_buckets(texts, method))
        valid_docs = hashed_docs.where("id IS NOT NULL AND n_shingles > 0")
        unique_docs = valid_docs.groupBy("digest").agg(
            F.min("id").alias("original"), first("buckets").alias("buckets")
        )
        unique_docs = materialize(unique_docs)
        members = materialize(_shared_buckets(unique_docs))
        candidates = materialize(
            join_lookup(texts, members.select("id").distinct(), ["id"], "inner")
        )

        exact_match_edges = join_lookup(
            valid_docs, unique_docs, ["digest"], "inner"
        ).select("id", "original")
        roots = find_component_roots(
            exact_match_edges.union(_verify_star_edges(members, candidates, method))
        )
        roots = _merge_missed_links(members, candidates, roots, method)

        component_id = coalesce("root", "id")
        return persist_result(
            join_lookup(hashed_docs, roots.toDF("id", "root"), ["id"]).select(
                col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                isnull("root").alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, method).where("doc_id IS NOT NULL")
    # Only rows with a repeated id need to be compared with each other.
    flagged_ids = materialize(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    join_condition = docs["doc_id"] == flagged_ids["doc_id"]
    repeated_ids = flagged_ids.where("kept")
    unique_docs = docs.join(flagged_ids, join_condition, "left_anti")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Compute a MinHash signature of ``bins`` values for each sorted set of hashes; empty sets get zeros.

    The hash range is split into bins, each holding its minimum hash. An empty bin is densified by
    copying the first non-empty bin in its probe sequence, which is per bin and the same for all sets.
    """
    sizes = np.diff(offsets)
    set_idx = counts_to_run_ids(sizes)
    bin_idx = ((hashes >> 32) * bins >> 32).astype(np.int64)
    min_idx = find_run_starts(set_idx, bin_idx)
    signatures = np.zeros((len(sizes), bins), np.uint64)
    is_filled = np.zeros((len(sizes), bins), bool)
    signatures[set_idx[min_idx], bin_idx[min_idx]] = hashes[min_idx]
    is_filled[set_idx[min_idx], bin_idx[min_idx]] = True

    rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for attempt in count(1):
        if not len(rows):
            return signatures
        probe_bins = (
            mix64(np.arange(bins, dtype=np.uint64) + attempt * bins) % bins
        ).astype(np.int64)[empty_bins]
        found = is_filled[rows, probe_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probe_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


def _compute_lsh_buckets(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Compute each text's shingle count, the SHA-256 of its normalized words, and its LSH bucket per band."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _build_shingles(batch["text"], method)
        normalized = [
            b" ".join(text.lower().split())
            for text in batch["text"].cast("binary").fill_null(b"").to_pylist()
        ]
        signatures = compute_signatures(
            *shingles.sorted_hashes(), method.bands * method.band_rows
        )
        buckets = np.arange(method.bands, dtype=np.uint64)
        for band_row in np.split(signatures, method.band_rows, axis=1):
            buckets = mix64(buckets ^ band_row)
        bucket_offsets = np.arange(len(batch) + 1, dtype=np.int32) * method.bands
        return pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": shingles.sizes,
                "digest": [sha256(words).digest() for words in normalized],
                "buckets": pa.ListArray.from_arrays(
                    bucket_offsets, buckets.ravel().view(np.int64)
                ),
            }
        )

    return map_batches(
        texts,
        hash_batch,
        "id long, n_shingles long, digest binary, buckets array<long>",
    )


def _shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the member ``id`` values of each ``bucket`` with multiple members, along with its ``hub``."""
    members = unique_docs.select(
        col("original").alias("id"), explode("buckets").alias("bucket")
    )
    return join_lookup(
        members,
        _min_per_multivalued_key(members, "bucket", "id").toDF("bucket", "hub"),
        ["bucket"],
        "inner",
    )


def _verify_star_edges(
    members: DataFrame, texts: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return the member-to-hub edges whose exact Jaccard similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            [batch["text"], batch["hub_text"]]
        ).dictionary_encode()
        shingles = _build_shingles(encoded.dictionary, method)
        sets = np.split(shingles.numbers, shingles.offsets[1:-1])
        sizes = shingles.sizes
        member_idx, hub_idx = np.split(encoded.indices.to_numpy(), 2)
        overlap = np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(member_idx, hub_idx)
            ]
        )
        is_similar = (overlap > 0) & method.reaches(
            overlap, sizes[member_idx] + sizes[hub_idx] - overlap
        )
        return batch.select(["id", "hub"]).filter(is_similar)

    edges = members.where("id != hub").select("id", "hub").distinct()
    with_hub_text = join_lookup(edges, texts.toDF("hub", "hub_text"), ["hub"], "inner")
    return map_batches(
        join_lookup(with_hub_text, texts, ["id"], "inner"),
        verify_batch,
        "id long, hub long",
    )


def _merge_missed_links(
    members: DataFrame, texts: DataFrame, roots: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return the component roots after adding the within-bucket links that the star edges missed."""
    non_hub_members = join_lookup(
        members.where("id != hub"), roots.toDF("id", "root"), ["id"]
    )
    unresolved = _filter_multi_component_buckets(
        non_hub_members.select("bucket", "id", coalesce("root", "id").alias("root"))
    )
    if unresolved.isEmpty():
        return roots
    texts = materialize(
        join_lookup(texts, unresolved.select("id", "root").distinct(), ["id"], "inner")
    )
    unresolved = _filter_multi_component_buckets(
        join_lookup(
            unresolved.drop("lowest"),
            _find_candidate_components(texts, method),
            ["root"],
            "inner",
        )
    )
    if unresolved.isEmpty():
        return roots
    texts = join_lookup(texts, unresolved.select("id").distinct(), ["id"], "inner")
    unresolved = _filter_multi_component_buckets(_build_prefix_buckets(texts, method))
    if unresolved.isEmpty():
        return roots
    component_groups = find_component_roots(
        unresolved.select("root", "lowest").distinct()
    ).toDF("root", "family")
    texts = join_lookup(
        texts,
        unresolved.groupBy("id").agg(F.max("leads").alias("leads")),
        ["id"],
        "inner",
    )
    texts = join_lookup(texts, component_groups, ["root"]).withColumn(
        "family", coalesce("family", "root")
    )
    return find_component_roots(
        roots.union(_links_within_tiles(_assign_tiles(texts, method), method))
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's minimum root as ``lowest``."""
    return materialize(
        join_lookup(
            members,
            _min_per_multivalued_key(members, "bucket", "root"),
            ["bucket"],
            "inner",
        )
    )


def _find_candidate_components(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the roots of components that share enough shingles with other components to possibly link to one.

    Runs in linear time and prunes the many texts that share a bucket only because of boilerplate.
    """

    def extract_component_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _build_shingles(batch["text"], method)
        roots = np.repeat(batch["root"].to_numpy(), shingles.sizes)
        sizes = np.repeat(shingles.sizes, shingles.sizes)
        order = np.lexsort([sizes, shingles.numbers, roots])
        rows = order[find_run_starts(roots[order], shingles.numbers[order])]
        hashes = shingles.hashes().view(np.int64)
        return pa.record_batch(
            {"root": roots[rows], "shingle": hashes[rows], "size": sizes[rows]}
        )

    shingles = map_batches(
        texts.sortWithinPartitions("root"),
        extract_component_shingles,
        "root long, shingle long, size long",
    )
    shared_shingles = join_lookup(
        shingles,
        _min_per_multivalued_key(shingles, "shingle", "root"),
        ["shingle"],
        "inner",
    )
    candidate_flags = shared_shingles.groupBy("root").agg(
        method.reaches(F.count("*"), F.min("size")).alias("contends")
    )
    return materialize(candidate_flags.where("contends").select("root"))


def _build_prefix_buckets(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Bucket texts by prefix filtering, so every similar pair from different components shares a bucket.

    With shingles ordered from rarest to most frequent, the overlap of two texts is at most the number
    of shingles remaining (``rest``) in either from their first common shingle on. That shingle must
    therefore be in a short prefix of both texts, and in the even shorter indexing prefix of the smaller
    one (Xiao et al., 2008). ``leads`` marks the indexing prefix, so it is true for at least one of the pair.
    Texts generated from one template have only their own shingles in that prefix, so are never paired.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _build_shingles(batch["text"], method)
        with_size = batch.select(["id", "root"]).append_column(
            "size", pa.array(shingles.sizes)
        )
        return with_size.take(counts_to_run_ids(shingles.sizes)).append_column(
            "bucket", pa.array(shingles.hashes().view(np.int64))
        )

    shingles = materialize(
        map_batches(
            texts, explode_shingles, "id long, root long, size long, bucket long"
        )
    )
    frequencies = shingles.groupBy("bucket").agg(
        F.count("*").alias("uses"), expr("min(root) < max(root) AS is_shared")
    )
    frequency_window = Window.partitionBy("id", "size").orderBy(desc("uses"), "bucket")
    remaining, size = col("rest"), col("size")
    prefixes = materialize(
        join_lookup(shingles, frequencies.where("is_shared"), ["bucket"], "inner")
        .select(
            "bucket",
            "id",
            "root",
            "size",
            F.count("*").over(frequency_window).alias("rest"),
        )
        .where(method.reaches(remaining, size))
        .withColumn("leads", method.reaches(remaining, 2 * size - remaining))
    )
    min_indexed_sizes = (
        prefixes.where("leads").groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    candidates = join_lookup(prefixes, min_indexed_sizes, ["bucket"], "inner")
    return candidates.where(
        (size >= col("smallest"))
        & method.reaches(remaining, size + col("smallest") - remaining)
    )


def _assign_tiles(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    """Hash-partition each component group (``family``) into blocks and replicate them to tiles (block pairs).

    Texts in the same component don't need to be compared with each other, nor do texts whose ``leads`` is
    false. To keep the cost low, the largest such set gets the last blocks, which are never paired together.
    """
    texts = materialize(texts)
    size = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES))
    block_counts = (
        texts.select(
            "family",
            size.alias("size"),
            expr("explode(if(leads, array(root), array(root, NULL))) AS root"),
        )
        .groupBy("family", "root")
        .agg(F.sum("size").alias("size"))
        .groupBy("family")
        .agg(
            F.max(struct("size", "root"))["root"].alias("largest"),
            ceil(F.max("size") / method.tile_bytes).alias("own_blocks"),
            ceil(
                expr("sum(if(root IS NULL, 0, size)) - max(size)") / method.tile_bytes
            ).alias("other_blocks"),
        )
    )
    block_expr = "if(is_last, other_blocks + pmod(xxhash64(id), own_blocks), pmod(xxhash64(id), other_blocks))"
    return (
        join_lookup(texts, block_counts, ["family"])
        .withColumn("is_last", expr("coalesce(root = largest, NOT leads)"))
        .withColumn("block", expr(block_expr))
        .withColumn(
            "facing",
            explode(expr("sequence(0, other_blocks - 1 + if(is_last, 0, own_blocks))")),
        )
        .selectExpr(
            "family",
            "least(block, facing) AS low",
            "greatest(block, facing) AS high",
            "block",
            "root",
            "text",
        )
    )


def _links_within_tiles(tiles: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return root-to-root edges that connect the components with similar texts in each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles = _build_shingles(tile["text"], method)
        shingle_ids = shingles.numbers
        sizes = shingles.sizes
        doc_freq = np.bincount(shingles.numbers)
        text_idx = counts_to_run_ids(sizes)[doc_freq[shingle_ids] > 1]
        shingle_ids = shingle_ids[doc_freq[shingle_ids] > 1]
        offsets = np.searchsorted(text_idx, np.arange(len(tile) + 1))
        original_roots = tile["root"].to_numpy()
        roots = original_roots.copy()
        for i in np.flatnonzero(tile["block"].to_numpy() == tile["low"].to_numpy()):
            in_text = np.zeros(len(doc_freq), bool)
            in_text[shingle_ids[offsets[i] : offsets[i + 1]]] = True
            overlap = np.bincount(text_idx[in_text[shingle_ids]], minlength=len(tile))
            is_similar = (overlap > 0) & method.reaches(
                overlap, sizes + sizes[i] - overlap
            )
            roots_to_merge = np.append(roots[is_similar], roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return (
            pa.table({"node": original_roots, "root": roots})
            .group_by(["node", "root"], use_threads=False)
            .aggregate([])
        )

    keys = ["family", "low", "high"]
    repartitioned = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *keys)
    return repartitioned.groupBy(keys).applyInArrow(
        compare_tile, "node long, root long"
    )


def _min_per_multivalued_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return each key that has multiple distinct values, with its minimum value as ``lowest``."""
    bounds = rows.groupBy(key).agg(
        F.min(value).alias("lowest"), F.max(value).alias("highest")
    )
    return bounds.where("lowest < highest").drop("highest")


def _build_shingles(texts: pa.Array, method: MinHashConfig) -> Shingles:
    return Shingles(Words(texts, lower_ascii=True), method.shingle_words)
