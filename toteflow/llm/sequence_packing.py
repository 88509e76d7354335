"""Bin packing of tokenized documents into training sequences, splitting only those that exceed the capacity.

*Best-two-fit* (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces
that fit. It then swaps the sequence's shortest piece for the best-fitting pair of unpacked pieces,
if that leaves less unused space.

The algorithm depends only on the piece count per length. It therefore runs once for the whole
corpus, on a histogram no larger than the capacity, with no loss at shard boundaries. It yields
repeating *patterns* of lengths. Spark ranks the pieces of each length, and a piece's rank
determines its sequence.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from toteflow.llm.bpe import Vocabulary
from toteflow.llm.chunk_encoder import ID_BYTES, ChunkEncoder
from toteflow.llm.frames import use_small_batches
from toteflow.llm.words import (
    to_binary_array,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from toteflow.session import materialize, get_shuffle_partitions

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, packed_ids binary"
_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first", "end", "copies", "first_sequence", "first_offset"],
        pa.int64(),
    )
)


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences with ``sequence_id``, ``n_tokens``, ``packed_ids`` and ordered ``pieces``.

    Each piece has an ``offset``, ``length``, ``doc_id`` and ``start``, from which attention masks
    can be derived. Edge cases are handled as in ``split_into_pieces``.
    """
    assigned = assign_pieces_to_sequences(
        split_into_pieces(docs, vocabulary, capacity, eos_id), capacity
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "packed_ids"))
    )
    return assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(
            sorted_pieces["packed_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("packed_ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("packed_ids")).alias(
            "pieces"
        ),
    )


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of ``capacity`` tokens. The first may be shorter.

    A piece has a ``doc_id``, a zero-based ``piece`` index, a ``start`` and ``length`` in tokens, and
    ``packed_ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing
    only the EOS token, and texts are never truncated. Ids may be null, duplicate rows each yield
    their own pieces, other columns are ignored, and empty input gives an empty result.
    """
    use_small_batches(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(Vocabulary(**broadcast_vocab.value))
        for batch in batches:
            ids, offsets = encoder.packed_ids(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_idx = counts_to_run_ids(piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                token_counts[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "packed_ids": to_binary_array(
                        ids.view(np.uint8), counts_to_offsets(length) * ID_BYTES
                    ),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_and_split, _PIECES_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset`` within the sequence, both contiguous from 0.

    Packing depends only on ``length``; a value that is null, below 1 or above ``capacity`` raises
    ``ValueError``. Pieces of equal length are assigned by a hash of ``doc_id`` and ``piece``, which
    may be null or duplicated. Every row is returned once with all its columns, and empty input
    gives an empty result.
    """
    spark = pieces.sparkSession
    row_id = monotonically_increasing_id()
    piece_hash = xxhash64(coalesce("doc_id", row_id), "piece")
    staged = materialize(
        pieces.drop("sequence_id", "offset")
        .select(struct("*"), col("length").cast("long"), piece_hash, row_id)
        .toDF("piece", "length", "draw", "row")
    )
    # Lengths may be skewed, so rank pieces within salt buckets and offset each bucket by the preceding counts.
    staged = staged.withColumn("lot", pmod("draw", lit(get_shuffle_partitions(spark))))
    bucket_counts = materialize(staged.groupBy("length", "lot").count())
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(bucket_counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces don't have 1 to {capacity} tokens.")

    bucket_offsets = bucket_counts.selectExpr(
        "length",
        "lot",
        "sum(count) OVER (PARTITION BY length ORDER BY lot) - count AS earlier",
    )
    ranked = staged.withColumn(
        "place",
        expr("row_number() OVER (PARTITION BY length, lot ORDER BY draw, row) - 1"),
    )
    slots = broadcast(spark.createDataFrame(_build_slot_table(histogram, capacity)))
    return (
        ranked.join(bucket_offsets.hint("shuffle_hash"), ["length", "lot"])
        .join(slots, "length")
        .withColumn("turn", expr("earlier + place - first"))
        .where("turn >= 0 AND turn < end - first")
        .selectExpr(
            "piece.*",
            "first_sequence + turn div copies AS sequence_id",
            "first_offset + turn % copies * length AS offset",
        )
    )


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of piece lengths, yielding each pattern (also a histogram) and its repeat count.

    The result is identical to packing one sequence at a time, since a pattern repeats only while all
    pieces that produced it are available. That exhausts or nearly exhausts a length, so there are at
    most a few patterns per length, regardless of the number of pieces.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        pattern, free_space = Counter(), capacity
        while len(candidates := np.flatnonzero(unpacked[: free_space + 1])):
            shortest = int(candidates[-1])
            pattern[shortest] = min(int(unpacked[shortest]), free_space // shortest)
            unpacked[shortest] -= pattern[shortest]
            free_space -= shortest * pattern[shortest]

        pair = (
            _find_best_fit_pair(unpacked, free_space + shortest)
            if free_space and pattern.total() > 1
            else []
        )
        should_swap = sum(pair) > shortest
        if should_swap:
            np.subtract.at(unpacked, pair, 1)
            pattern = pattern + Counter(pair) - Counter([shortest])
        lengths = list(pattern)
        copies = np.array(list(pattern.values()))
        extra_repeats = int((unpacked[lengths] // copies).min())
        unpacked[lengths] -= extra_repeats * copies
        unpacked[shortest] += should_swap
        yield pattern, 1 + extra_repeats


def _find_best_fit_pair(unpacked: np.ndarray, free_space: int) -> list[int]:
    """Return the lengths of the two pieces that best fill ``free_space``, or an empty list if no pair fits.

    Ties go to the most balanced pair, to keep very short pieces available.
    """
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    pairs = np.column_stack([longer, shorter])[
        (longer > shorter) | (unpacked[shorter] > 1)
    ]
    return pairs[pairs.sum(axis=1).argmax()].tolist() if len(pairs) else []


def _build_slot_table(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, mapping a range of piece ranks to its first sequence and offset."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            slot = (
                length,
                next_rank[length],
                next_rank[length] + copies * repeats,
                copies,
                next_sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOTS_SCHEMA.names, slot)))
            next_rank[length] += copies * repeats
            offset += copies * length
        next_sequence_id += repeats
    return pa.Table.from_pylist(slots, _SLOTS_SCHEMA)
