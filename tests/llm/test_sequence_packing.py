"""Test sequence packing against a piece-by-piece reference implementation and the tokenizers library."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    corpus,
    to_sorted_tuples,
    make_random_text,
    add_colliding_columns,
)
from tests.llm.test_bpe import FRAGMENTS
from toteflow.llm import production, queries
from toteflow.llm.chunk_encoder import ChunkEncoder
from toteflow.llm.sequence_packing import (
    best_two_fit,
    pack_sequences,
    assign_pieces_to_sequences,
)
from toteflow.llm.tables import read_table

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(production.vocabulary().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_space = capacity - sum(sequence[:-1])
        swap_candidates = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_space
        ]
        if swap_candidates and len(sequence) > 1:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        yield sorted(sequence)


def expand_packing_patterns(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def test_patterns_match_reference_packing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(5, 60)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 9)),
            k=rng.randrange(70),
        )
        assert expand_packing_patterns(lengths, capacity) == list(
            reference_packing(lengths, capacity)
        )


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_patterns([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


def test_pattern_count_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**9 + length**3 for length in range(1, 1025)}
    patterns = list(best_two_fit(histogram, 2048))
    packed = Counter()
    for pattern, repeats in patterns:
        packed.update({length: copies * repeats for length, copies in pattern.items()})
    assert packed == histogram and len(patterns) < 3 * len(histogram)


def test_query_chunks_match_reference_tokenizer_with_minimal_padding(
    spark, medium_dir, ids_of
):
    expected = []
    for doc in read_table(spark, medium_dir, "documents").collect():
        ids = ids_of(doc.text)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            piece_ids = ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    end - len(piece_ids),
                    len(piece_ids),
                    checksum,
                )
            )
    actual = queries.packed_pieces(spark, medium_dir).collect()
    sequences = defaultdict(list)
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    lengths = [row.length for row in actual]
    assert [
        sorted(sequences[i]) for i in range(len(sequences))
    ] == expand_packing_patterns(lengths, 2048)
    assert len(sequences) < 1.005 * sum(lengths) / 2048


def test_edge_case_texts_round_trip_through_packing(spark, ids_of):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*FRAGMENTS, *" " * 9], k=rng.randrange(14)))
        for _ in range(1500)
    ]
    texts += [
        None,
        "",
        " " * 5000,
        "a" + " a" * 14,
        "a" + " a" * 15,
        " ".join(make_random_text(1, 20_000)),
    ]
    docs = add_colliding_columns(
        corpus(spark, [*enumerate(texts), (None, "a"), (None, "a")]), "length", "piece"
    )
    tokens = defaultdict(list)
    for row in pack_sequences(docs, production.vocabulary(), capacity=16).collect():
        ids = struct.unpack(f"<{row.n_tokens}I", row.packed_ids)
        assert [piece.offset for piece in row.pieces] + [len(ids)] == [
            0,
            *accumulate(p.length for p in row.pieces),
        ]
        assert len(ids) <= 16
        for offset, length, doc_id, start in row.pieces:
            tokens[doc_id] += enumerate(ids[offset : offset + length], start)
    assert sorted(tokens.pop(None)) == sorted(list(enumerate(ids_of("a"))) * 2)
    assert [sorted(tokens[n]) for n in range(len(texts))] == [
        list(enumerate(ids_of(text))) for text in texts
    ]


def test_encoder_fast_path_matches_reference_tokenizer_on_all_supported_characters(
    ids_of, monkeypatch
):
    monkeypatch.setattr("toteflow.llm.chunk_encoder._MEMORY_BYTES", 1000)
    encoder = ChunkEncoder(production.vocabulary())
    for template in ("{0}'s a{0}'t 1{0}'d", " {0}{0}  .{0} \n\n{0}"):
        texts = [template.format(chr(code_point)) for code_point in range(0x800)]
        ids, offsets = encoder.packed_ids(pa.array(texts))
        assert [
            [*ids[start:end].tolist(), 0] for start, end in pairwise(offsets)
        ] == list(map(ids_of, texts))
    assert "_quick" in vars(encoder) and "_general" not in vars(encoder)


def test_duplicate_rows_get_distinct_positions_and_keep_their_columns(spark):
    pieces = add_colliding_columns(
        spark.createDataFrame([(1, None, 3)] * 5, PIECES_SCHEMA),
        "lot",
        "first",
        "offset",
        "a.b",
    )
    assigned = assign_pieces_to_sequences(pieces, capacity=7).collect()
    assert to_sorted_tuples((row.sequence_id, row.offset) for row in assigned) == [
        (0, 0),
        (0, 3),
        (1, 0),
        (1, 3),
        (2, 0),
    ]
    assert {(row.lot, row.row, row["a.b"]) for row in assigned} == {
        ("lot", "row", "a.b")
    }


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_pieces_to_sequences(
            spark.createDataFrame(
                [(1, 0, length) for length in (None, 0, 7, 8)], PIECES_SCHEMA
            ),
            capacity=7,
        )


def test_empty_input(spark):
    assert pack_sequences(corpus(spark, []), production.vocabulary()).collect() == []
