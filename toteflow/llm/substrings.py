"""Exact substring deduplication: remove long passages that occur in an earlier document.

The corpus is matched against itself. Streaming every document through automata of the whole corpus
would take quadratic time, so candidates are first narrowed down by hash, with no false negatives:

1. Every window of words has an *anchor* (minimizer), the smallest hash among its shorter n-grams. A
   window whose anchor occurs in no other document cannot be a duplicate. The remaining candidate
   ranges are split into *pieces*.
2. The pieces containing the first occurrence of a duplicated window form the reference set, which is
   partitioned into *shards* of bounded size. Each piece is routed to the shards that may match it.
3. A suffix automaton is built for each shard. Pieces are streamed through it to compute matching
   statistics, and the maximal matches that reach the length threshold are the spans to remove.

The most frequently probed automata are broadcast, up to a fixed total size. The other shards are
cogrouped with their probe pieces in a shuffle, where hot shards are salted: the probe pieces are
split into slices and the shard is replicated for each slice.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    desc,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from toteflow.llm.frames import (
    attach,
    unique_column_name,
    frees_memory,
    coalesce_for_write,
    map_batches,
    staging,
    expand_struct,
)
from toteflow.llm.suffix_automaton import build_automaton
from toteflow.llm.words import Words, find_run_starts
from toteflow.operators.skew import join_lookup
from toteflow.session import materialize, get_shuffle_partitions

# When sizing a shard, text with long words counts as one word per this many bytes.
_BYTES_PER_WORD = 16
_SPAN_DDL = "id long, version long, start long, end long"
_SPAN_SCHEMA = pa.schema(dict.fromkeys(["id", "version", "start", "end"], pa.int64()))
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on per-task memory and broadcast size. These do not affect the results."""

    piece_windows: int = 2_000
    shard_words: int = 50_000
    broadcast_words: int = 500_000
    """Maximum number of reference words to broadcast. The automata take about 30 bytes per word."""
    slice_pieces: int = 1_000


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are compared byte for byte without normalization, ignoring the whitespace between them.
    Spans are matched against the original input, so a passage is kept only in the first document that
    contains it, including any repeats within that document. Each row is returned with its remaining
    ``text`` (whitespace preserved), ``n_words`` (before removal), ``n_removed`` and ``removed_spans``:
    maximal, zero-based, half-open ranges of word indices. Existing columns with those names are replaced.

    A null text stays null and has no words. Texts may have any length. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Empty input
    produces an empty result.
    """
    join_keys = [col("doc_id").cast("long"), xxhash64("text")]
    texts = (
        docs.select(*join_keys, "text")
        .toDF("id", "version", "text")
        .where("id IS NOT NULL")
    )
    with staging(docs.sparkSession) as materialize_result:
        candidate_ranges = materialize(_find_candidate_ranges(texts, min_words))
        pieces = materialize(
            _split_into_pieces(
                join_lookup(texts, candidate_ranges, ["id"], "inner"),
                min_words,
                sharding,
            )
        )
        matches = _match_in_shards(
            pieces, _route_pieces(pieces, min_words), min_words, sharding
        )
        spans = matches.groupBy("id", "version").agg(
            collect_set(array("start", "end")).alias("spans")
        )
        spans = materialize_result(coalesce_for_write(spans, pieces))

    match_col = unique_column_name(docs, "found")
    remove_udf = arrow_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()
    return expand_struct(
        attach(docs, join_keys, spans, match_col),
        remove_udf("text", col(match_col)["spans"]),
    ).drop(match_col)


def _find_candidate_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, per document, the ranges of window indices whose anchors also occur in another document."""
    anchor_words = max(1, min_words * 2 // 5)

    def compute_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        text_indices, window_starts = words.windows(min_words)
        ngram_hashes = words.run_hashes(
            np.arange(len(words.starts) - anchor_words + 1), anchor_words
        )
        window_anchors = _sliding_minimum(ngram_hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        run_starts = find_run_starts(text_indices, window_anchors)
        starts = window_starts[run_starts] - words.first[text_indices[run_starts]]
        return pa.record_batch(
            {
                "anchor": window_anchors[run_starts].view(np.int64),
                "id": batch["id"].take(text_indices[run_starts]),
                "start": starts.astype(np.int32),
                "size": np.diff(run_starts, append=len(window_anchors)).astype(
                    np.int32
                ),
            }
        )

    anchors = materialize(
        map_batches(
            texts.drop("version"),
            compute_anchors,
            "anchor long, id long, start int, size int",
        )
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(expr("min(id) < max(id) AS shared"))
        .where("shared")
    )
    candidates = join_lookup(anchors, shared_anchors, ["anchor"], "inner")
    candidate_ranges = candidates.groupBy("id").agg(
        expr("collect_set(array(start, start + size)) AS stretches")
    )
    return coalesce_for_write(candidate_ranges, anchors)


def _split_into_pieces(
    texts: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Split the text of the candidate ranges into overlapping pieces, so each window is fully contained in one."""
    schema = pa.schema(
        [
            *[(name, pa.int64()) for name in ("id", "version", "start", "words")],
            ("text", pa.binary()),
        ]
    )

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, pieces = Words(batch["text"]), []
        for row, first, count in zip(
            batch.drop_columns("text").to_pylist(), words.first, words.counts
        ):
            for range_start, range_end in _merge_spans(row.pop("stretches")):
                range_end = min(range_end, count - min_words + 1)
                for start in range(range_start, range_end, sharding.piece_windows):
                    end = min(start + sharding.piece_windows, range_end) + min_words - 1
                    text = words.data[
                        words.starts[first + start] : words.ends[first + end - 1]
                    ].tobytes()
                    size = max(end - start, len(text) // _BYTES_PER_WORD)
                    pieces.append({**row, "start": start, "words": size, "text": text})
        return pa.RecordBatch.from_pylist(pieces, schema)

    pieces = map_batches(
        texts, split_batch, "id long, version long, start long, words long, text binary"
    )
    return pieces.withColumn("piece", monotonically_increasing_id())


def _route_pieces(pieces: DataFrame, min_words: int) -> DataFrame:
    """Pair each ``piece`` with the ``source`` pieces of earlier documents in which its windows first occur."""

    def hash_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        text_indices, window_starts = words.windows(min_words)
        keys = pa.array(words.run_hashes(window_starts, min_words).view(np.int64))
        return (
            batch.select(["id", "piece"]).take(text_indices).append_column("key", keys)
        )

    def route_to_first_occurrence(keyed_pieces: DataFrame) -> DataFrame:
        key_stats = keyed_pieces.groupBy("key").agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            min_by("piece", "id").alias("source"),
        )
        # min_by can tie between pieces of one document. Materialize so the choice is stable across task retries.
        duplicate_keys = materialize(
            coalesce_for_write(
                key_stats.where("first_id < last_id").drop("last_id"), pieces
            )
        )
        later_occurrences = join_lookup(
            keyed_pieces, duplicate_keys, ["key"], "inner"
        ).where("id > first_id")
        return materialize(
            coalesce_for_write(
                later_occurrences.select("piece", "source").distinct(), pieces
            )
        )

    # An exact duplicate of a piece needs only that source, which avoids enumerating the windows of large duplicate groups.
    exact_routes = route_to_first_occurrence(
        pieces.select("id", "piece", unhex(sha2("text", 256)).alias("key"))
    )
    remaining = pieces.join(exact_routes, "piece", "left_anti").select(
        "id", "piece", "text"
    )
    remaining = remaining.repartition(
        get_shuffle_partitions(pieces.sparkSession), "piece"
    )
    return exact_routes.union(
        route_to_first_occurrence(
            map_batches(remaining, hash_windows, "id long, piece long, key long")
        )
    )


def _match_in_shards(
    pieces: DataFrame, routes: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Find the word spans that each piece shares with earlier documents in the shards it is routed to."""
    reference = materialize(
        coalesce_for_write(
            pieces.join(routes.selectExpr("source AS piece").distinct(), "piece"),
            pieces,
        )
    )
    shard_count = math.ceil(
        (reference.agg(F.sum("words")).first()[0] or 1) / sharding.shard_words
    )
    reference = reference.withColumn("shard", pmod(xxhash64("piece"), lit(shard_count)))
    shard_routes = routes.select(
        "piece", pmod(xxhash64("source"), lit(shard_count)).alias("shard")
    ).distinct()
    shard_sizes = reference.groupBy("shard").agg(F.sum("words").alias("size"))
    shard_stats = shard_sizes.join(
        shard_routes.groupBy("shard").agg(F.count("*").alias("readers")), "shard"
    )
    shard_stats = materialize(coalesce_for_write(shard_stats, routes))

    broadcast_shards = []
    remaining_budget = sharding.broadcast_words
    for shard in shard_stats.orderBy(desc("readers")).take(
        math.ceil(remaining_budget / sharding.shard_words)
    ):
        if shard["size"] <= remaining_budget:
            broadcast_shards.append(shard["shard"])
            remaining_budget -= shard["size"]

    probes = shard_routes.join(pieces, "piece")
    is_broadcast = col("shard").isin(broadcast_shards)
    spans = _match_by_broadcast(
        reference.where(is_broadcast), probes.where(is_broadcast), min_words
    )
    if len(broadcast_shards) == shard_count:
        return spans
    slice_counts = shard_stats.where(~is_broadcast).selectExpr(
        "shard", f"ceil(readers / {sharding.slice_pieces}) AS slices"
    )
    return spans.union(_match_by_shuffle(reference, probes, slice_counts, min_words))


def _match_by_broadcast(
    reference: DataFrame, probes: DataFrame, min_words: int
) -> DataFrame:
    spark = reference.sparkSession

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(_build_shard_automaton(shard))],
            }
        )

    by_shard = reference.repartition(get_shuffle_partitions(spark), "shard").groupBy(
        "shard"
    )
    serialized_automata = by_shard.applyInArrow(
        build_serialized_automaton, "shard long, automaton binary"
    )
    broadcast_automata = spark.sparkContext.broadcast(
        dict(serialized_automata.collect())
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard = automaton = None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for shard in np.unique(shards):
                if shard != loaded_shard:
                    loaded_shard = shard
                    automaton = pickle.loads(broadcast_automata.value[shard])
                yield _find_matching_spans(
                    automaton, batch.filter(shards == shard), min_words
                )

    repartitioned = probes.repartition(get_shuffle_partitions(spark), "piece")
    return repartitioned.sortWithinPartitions("shard").mapInArrow(
        frees_memory(match_batches), _SPAN_DDL
    )


def _match_by_shuffle(
    reference: DataFrame, probes: DataFrame, slice_counts: DataFrame, min_words: int
) -> DataFrame:
    def group_by_slice(pieces: DataFrame, slice_expr: str):
        salted = join_lookup(pieces, slice_counts, ["shard"], "inner").selectExpr(
            "shard AS of_shard",
            f"{slice_expr} AS slice",
            "struct(id, version, start, text) AS piece",
        )
        keys = ["of_shard", "slice"]
        return (
            salted.select(*keys, "piece.*")
            .repartition(get_shuffle_partitions(pieces.sparkSession), *keys)
            .groupBy(keys)
        )

    def build_and_match(shard: pa.Table, pieces: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_find_matching_spans(_build_shard_automaton(shard), pieces, min_words)]
        )

    replicated_shards = group_by_slice(reference, "explode(sequence(0L, slices - 1))")
    cogrouped = replicated_shards.cogroup(
        group_by_slice(probes, "pmod(xxhash64(piece, shard), slices)")
    )
    return cogrouped.applyInArrow(build_and_match, _SPAN_DDL)


def _build_shard_automaton(shard: pa.Table) -> tuple:
    """Build a shard's suffix automaton, recording for each state the smallest document id containing its substrings."""
    shard = shard.sort_by("id")
    words = Words(shard["text"])
    # A null separator prevents matches from crossing piece boundaries.
    symbols = np.insert(_words_to_bytes(words), words.first, None)
    transitions, suffix_links, max_lengths, first_ends = build_automaton(
        symbols.tolist()
    )
    doc_ids = np.repeat(shard["id"].to_numpy(), words.counts + 1)
    return transitions, suffix_links, max_lengths, doc_ids[first_ends].tolist()


def _find_matching_spans(
    automaton: tuple, pieces: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    words, spans = Words(pieces["text"]), []
    word_bytes = _words_to_bytes(words)
    for piece, first, count in zip(
        pieces.select(["id", "version", "start"]).to_pylist(), words.first, words.counts
    ):
        lengths = np.array(
            _matching_statistics(
                automaton, word_bytes[first : first + count].tolist(), piece["id"]
            )
        )
        is_maximal = (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
        for last in np.flatnonzero(is_maximal):
            end = piece["start"] + last + 1
            spans.append({**piece, "start": end - lengths[last], "end": end})
    return pa.RecordBatch.from_pylist(spans, _SPAN_SCHEMA)


def _words_to_bytes(words: Words) -> np.ndarray:
    """Return each word's bytes. Using these as automaton symbols rules out false matches from hash collisions."""
    word_ids, vocabulary = words.numbered
    return vocabulary.to_numpy(zero_copy_only=False)[word_ids]


def _matching_statistics(
    automaton: tuple, words: list[bytes], doc_id: int
) -> list[int]:
    """Return, for each word, the length of the longest span ending there that occurs in a document before ``doc_id``."""
    transitions, suffix_links, max_lengths, first_doc_ids = automaton
    state = length = 0
    lengths = []
    for word in words:
        while True:
            next_state = transitions[state].get(word)
            if next_state and first_doc_ids[next_state] < doc_id:
                state, length = next_state, length + 1
                break
            if not state:
                break
            state = suffix_links[state]
            length = max_lengths[state]
        lengths.append(length)
    return lengths


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span with its trailing whitespace, or with its leading whitespace if it ends the text."""
    words = Words(texts)
    removed_spans = [_merge_spans(row_spans or []) for row_spans in spans.to_pylist()]
    deduped_texts = []
    for row in np.flatnonzero(spans.is_valid()):
        first = words.first[row]
        position = words.offsets[row]
        parts = []
        for start, end in removed_spans[row]:
            if end < words.counts[row]:
                parts.append(words.data[position : words.starts[first + start]])
                position = words.starts[first + end]
            else:
                parts.append(
                    words.data[
                        position : words.ends[first + start - 1] if start else position
                    ]
                )
                position = words.offsets[row + 1]
        deduped_texts.append(
            b"".join([*parts, words.data[position : words.offsets[row + 1]]]).decode(
                errors="replace"
            )
        )
    fields = {
        "text": pc.replace_with_mask(
            texts, spans.is_valid(), pa.array(deduped_texts, texts.type)
        ),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            [sum(end - start for start, end in row) for row in removed_spans],
            pa.int64(),
        ),
        "removed_spans": pa.array(removed_spans, _SPAN_LIST_TYPE),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
