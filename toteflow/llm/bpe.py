"""Byte-level BPE encoding and decoding using a lookup table of distinct words.

Merges never cross word boundaries, and a corpus has far fewer distinct words than total words. Spark
therefore splits the texts and counts the words, each distinct word is encoded once, and its ids are joined back:

- A bounded number of the most frequent words is broadcast. This covers every hot key.
- Rare words go through a shuffle join and are restored to their documents by position. In between, a document
  is stored as a *rank sequence*: one to three bytes per word, holding a frequent word's rank or a placeholder.

Decoding looks up the byte piece for each id and concatenates the pieces.

Each Python operator in a task needs its own worker process, so no stage here has more than one.
"""

import json
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
)
from tokenizers import Tokenizer, pre_tokenizers

from toteflow.llm.frames import (
    attach,
    unique_column_name,
    frees_memory,
    staging,
    use_small_batches,
    expand_struct,
)
from toteflow.llm.words import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    to_utf8_buffers,
)
from toteflow.operators.skew import join_lookup
from toteflow.session import materialize, with_setting

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = (
    r"\t-\r \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# English contraction suffixes that the byte-level pre-tokenizer treats as separate words.
_CONTRACTIONS = "'(?:s|t|re|ve|m|ll|d)"
_MAX_FREQUENT_WORD_LENGTH = 64
_RANK_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, as saved by the ``tokenizers`` library."""

    definition: str
    pieces: dict[int, bytes]
    special_tokens: tuple[str, ...]
    merges_by_id: bool
    """Whether token ids follow merge order, as assigned during training."""

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Raise ``ValueError`` if it uses unsupported normalization or pre-tokenization."""
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        is_supported = (
            spec["model"]["type"] == "BPE"
            and not (spec["normalizer"] or spec["model"].get("dropout"))
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                token["content"][0] in string.punctuation
                and " " not in token["content"]
                for token in added_tokens
            )
            and not any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        )
        if not is_supported:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        # The vocabulary stores printable bytes as is and maps the rest to code points starting at 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        pieces = {
            id_: piece.translate(codepoint_to_byte).encode("latin-1")
            for piece, id_ in spec["model"]["vocab"].items()
        }
        pieces |= {token["id"]: token["content"].encode() for token in added_tokens}
        merged_ids = [
            spec["model"]["vocab"]["".join(pair).replace(" ", "")]
            for pair in spec["model"]["merges"]
        ]
        merges_by_id = merged_ids == sorted(set(merged_ids)) and len(
            pieces
        ) == 256 + len(merged_ids) + len(added_tokens)
        return cls(
            definition,
            pieces,
            tuple(token["content"] for token in added_tokens),
            merges_by_id,
        )

    def piece_table(self) -> pa.Array:
        """Return an array of token bytes indexed by token id, with nulls for unused ids."""
        return pa.array(map(self.pieces.get, range(max(self.pieces) + 1)), pa.binary())

    def words(self, text: Column) -> Column:
        """Pre-tokenize text into special tokens and words that concatenate back to the original text."""
        letter, number = _get_letter_and_number_classes()
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        special_pattern = (
            "|".join("".join(map(_escape_regex_char, token)) for token in longest_first)
            or "(?!)"
        )
        patterns = [
            f" ?+[{letter}]+",
            special_pattern,
            _CONTRACTIONS,
            f" ?+[{number}]+",
            f" ?+(?:(?!{special_pattern})[^{_WHITESPACE_CHARS}{letter}{number}])++",
            rf"[{_WHITESPACE_CHARS}]+(?=[{_WHITESPACE_CHARS}]|\z|{special_pattern})",
            f"[{_WHITESPACE_CHARS}]+",
        ]
        return regexp_extract_all(coalesce(text, lit("")), lit("|".join(patterns)), 0)


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the texts with its frequency (``uses``) and token ``ids``.

    ``short_ids`` holds the ids as varints followed by a terminator, so values for several words can be concatenated.
    """
    use_small_batches(docs.sparkSession)
    definition_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)

    @frees_memory
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition_bc.value)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            ids = [
                tokenizer.encode(word, add_special_tokens=False).ids
                for word in batch["word"].to_pylist()
            ]
            ids = pa.array(ids, pa.list_(pa.int32()))
            yield batch.append_column("ids", ids).append_column(
                "short_ids", _compress_ids(ids)
            )

    words = docs.select(explode(vocabulary.words(col("text"))).alias("word"))
    word_counts = words.groupBy("word").agg(count("*").alias("uses"))
    return word_counts.mapInArrow(
        encode_words, "word string, uses long, ids array<int>, short_ids binary"
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    broadcast_words: int = 200_000,
    decoded: bool = False,
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and ``packed_ids``, the same ids as little-endian 32-bit integers.

    The ids match the ``tokenizers`` library with no special tokens added, truncation or padding; a special
    token that appears in a text is encoded as its id. At most ``broadcast_words`` words of up to 64 bytes
    are broadcast, which does not affect the result. If ``decoded`` is true, a ``decoded`` column holds the
    output of ``decode``, avoiding the second Python worker that a separate call would need.

    Null or empty text produces no ids, and texts of any length are encoded in full. No other column is
    read, and each input row produces one output row, including duplicates. Existing columns with the
    output names are overwritten, and empty input produces an empty result.
    """
    spark, row_id_col, ranked_col, rare_col = docs.sparkSession, *[
        unique_column_name(docs, name) for name in ("number", "outline", "rare")
    ]
    with staging(spark) as stage, with_setting(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ):
        word_table = materialize(build_word_table(docs, vocabulary).drop("ids"))
        is_frequent = _is_frequent(word_table, broadcast_words)
        frequent_words = (
            word_table.where(is_frequent).toArrow().sort_by([("uses", "descending")])
        )
        encode_ranks = _make_rank_encoder(
            spark.sparkContext.broadcast(frequent_words["word"].combine_chunks())
        )
        columns = {
            row_id_col: monotonically_increasing_id(),
            ranked_col: encode_ranks(vocabulary.words(col("text"))),
        }
        ranked_docs = stage(docs.withColumns(columns).drop("text"))

        rare_words = ranked_docs.select(
            row_id_col, posexplode(f"{ranked_col}.rare")
        ).toDF("number", "position", "word")
        rare_word_ids = join_lookup(
            rare_words, word_table.where(~is_frequent), ["word"], "inner"
        ).select("number", "position", "short_ids")
        rare_word_ids = materialize(
            rare_word_ids.sortWithinPartitions("number", "position")
        )
        sorted_ids_expr = (
            "sort_array(collect_list(struct(position, string(short_ids) AS ids))).ids"
        )
        rare_ids_by_doc = stage(
            rare_word_ids.groupBy("number").agg(
                expr(f"binary(array_join({sorted_ids_expr}, '')) AS short_ids")
            )
        )

    lookup_tables_bc = spark.sparkContext.broadcast(
        (_decompress_ids(frequent_words["short_ids"]), vocabulary.piece_table())
    )

    @arrow_udf("ids array<int>, packed_ids binary" + ", decoded string" * decoded)
    @frees_memory
    def assemble_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        frequent_ids, pieces = lookup_tables_bc.value
        for packed_ranks, short_ids in batches:
            # A rank sequence grows tenfold when expanded to ids and pieces, so process each batch in chunks.
            for start, end in pairwise(
                [
                    *find_run_starts(
                        to_utf8_buffers(packed_ranks)[1][:-1] // _RANK_BATCH_BYTES
                    ),
                    len(packed_ranks),
                ]
            ):
                fields = _assemble_token_ids(
                    packed_ranks[start:end],
                    frequent_ids,
                    _decompress_ids(short_ids[start:end]),
                )
                if decoded:
                    fields["decoded"] = _join_pieces(fields["ids"], pieces)
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    joined = attach(
        ranked_docs.withColumn(ranked_col, col(f"{ranked_col}.ranks")),
        [col(row_id_col)],
        rare_ids_by_doc,
        rare_col,
    )
    return expand_struct(
        joined, assemble_ids(ranked_col, f"{rare_col}.short_ids")
    ).drop(row_id_col, ranked_col, rare_col)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's token ``ids`` with the decoded ``text``, including special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. Each input row produces one output row, including duplicates; ``text`` is overwritten.

    The piece table is bounded by the vocabulary size, so it is broadcast, and each task looks up a
    whole batch of ids at once. This keeps a row's pieces together and in order without a shuffle.
    """
    use_small_batches(df.sparkSession)
    pieces_bc = df.sparkSession.sparkContext.broadcast(vocabulary.piece_table())

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _join_pieces(ids, pieces_bc.value)

    return df.withColumn("text", decode_ids("ids")).drop("ids")


def _is_frequent(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` of the most frequent short words."""
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    histogram = (
        word_table.where(is_short)
        .groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(limit)
        .toArrow()
    )
    top_frequencies = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return (
        is_short & (col("uses") >= int(top_frequencies[-1]))
        if len(top_frequencies)
        else lit(False)
    )


def _make_rank_encoder(frequent_words_bc: Broadcast) -> Callable[[Column], Column]:
    """Build a UDF that maps a text's words to their frequency ``ranks`` (0 if rare) and a list of its ``rare`` words."""

    @arrow_udf("ranks binary, rare array<string>")
    @frees_memory
    def encode_ranks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_to_rank = {
            word: rank
            for rank, word in enumerate(
                frequent_words_bc.value.to_numpy(zero_copy_only=False), 1
            )
        }
        for word_lists in batches:
            words = word_lists.flatten().dictionary_encode()
            offsets = _list_offsets(word_lists)
            dictionary_ranks = map(
                word_to_rank.get,
                words.dictionary.to_numpy(zero_copy_only=False),
                repeat(0),
            )
            ranks = np.fromiter(dictionary_ranks, np.int32)[words.indices.to_numpy()]
            rare_indices = np.flatnonzero(ranks == 0)
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets),
                word_lists.flatten().take(rare_indices),
            )
            yield pa.StructArray.from_arrays(
                [_encode_varints(ranks, offsets), rare_words], ["ranks", "rare"]
            )

    return encode_ranks


def _join_pieces(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """Decode each list of ids to text. Ids index directly into ``pieces``, so no hash table is needed."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    data, offsets = to_utf8_buffers(
        pieces.take(pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(pieces))))
    )
    texts = to_binary_array(data, offsets[_list_offsets(ids)]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _compress_ids(ids: pa.Array) -> pa.Array:
    """Encode each word's ids as varints of ``id + 1``, followed by a 0 terminator."""
    offsets = _list_offsets(ids)
    return _encode_varints(
        np.insert(ids.flatten().to_numpy() + 1, offsets[1:], 0),
        offsets + np.arange(len(offsets)),
    )


def _decompress_ids(short_ids: pa.Array) -> pa.Array:
    """Decode a batch of concatenated ``_compress_ids`` values into one list of ids per word."""
    values, _ = _decode_varints(short_ids)
    terminator_indices = np.flatnonzero(values == 0)
    return pa.ListArray.from_arrays(
        np.append(0, terminator_indices - np.arange(len(terminator_indices))),
        values[values > 0] - 1,
    )


def _assemble_token_ids(
    packed_ranks: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array
) -> dict[str, pa.Array]:
    """Expand rank sequences to token ids. ``rare_ids`` holds the ids of every rare word in the batch, in order."""
    ranks, word_offsets = _decode_varints(packed_ranks)
    lookup_indices = ranks - 1
    lookup_indices[ranks == 0] = len(frequent_ids) + np.arange(len(rare_ids))
    ids_by_word = pa.concat_arrays([frequent_ids.cast(rare_ids.type), rare_ids]).take(
        lookup_indices
    )
    ids = ids_by_word.flatten()
    offsets = _list_offsets(ids_by_word)[word_offsets]
    packed_ids = to_binary_array(
        ids.to_numpy().astype("<i4", copy=False).view(np.uint8), offsets * 4
    )
    return {
        "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
        "packed_ids": packed_ids,
    }


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of values as little-endian base-128 varints. The high bit marks a value's last byte."""
    byte_counts = 1 + sum(values >= 1 << bits for bits in (7, 14, 21, 28))
    data = (
        np.repeat(values, byte_counts)
        >> 7 * concat_ranges(np.zeros_like(byte_counts), byte_counts)
        & 0x7F
    ).astype(np.uint8)
    byte_offsets = counts_to_offsets(byte_counts)
    data[byte_offsets[1:] - 1] |= 0x80
    return to_binary_array(data, byte_offsets[offsets])


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(packed)
    last_byte_indices = np.flatnonzero(data >= 0x80)
    byte_counts = np.diff(last_byte_indices, prepend=-1)
    values = (data[last_byte_indices] & 0x7F).astype(np.int32)
    for bytes_read in range(1, byte_counts.max(initial=1)):
        incomplete = np.flatnonzero(byte_counts > bytes_read)
        values[incomplete] = (
            values[incomplete] << 7 | data[last_byte_indices[incomplete] - bytes_read]
        )
    return values, np.searchsorted(last_byte_indices, offsets)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


@cache
def _get_letter_and_number_classes() -> tuple[str, str]:
    """Return the bodies of the Java regex character classes for the tokenizer's letters and numbers.

    The JVM may use an older Unicode version, so code points that it treats as unassigned are
    classified by probing the tokenizer. All letters and numbers lie in the first four planes.
    """
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    characters = "".join(map(chr, chain(range(0x100, 0xD800), range(0xE000, 0x40000))))
    char_ranges = [
        (characters[start], characters[end - 1])
        for _, (start, end) in pre_tokenize(characters)
    ]

    def build_char_class(sample_char: str, base_class: str) -> str:
        matching_ranges = "".join(
            f"{_escape_regex_char(low)}-{_escape_regex_char(high)}"
            for low, high in char_ranges
            if len(pre_tokenize(sample_char + low)) == 1
        )
        return rf"{base_class}[\p{{Cn}}&&[{matching_ranges}]]"

    return build_char_class("a", r"\p{L}"), build_char_class("1", r"\p{N}")


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):X}}}"
