"""Batch tokenization with a per-task cache of recently encoded text chunks."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from toteflow.llm.bpe import Vocabulary
from toteflow.llm.words import to_binary_array, counts_to_offsets, to_utf8_buffers

ID_BYTES = 4

# Pre-tokenization regex used by byte-level tokenizers.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CHUNKS_PER_CALL = 256
_MAX_FAST_PATH_LENGTH = 16_384
_MEMORY_BYTES = 64 << 20
# Python object overhead per cache entry, excluding the chunk's bytes and token ids.
_CACHE_ENTRY_BYTES = 110


class ChunkEncoder:
    """Caching encoder that matches ``tokenizers`` output without added special tokens, truncation or padding.

    No token crosses the boundary between a non-whitespace character and a following space. Texts are
    split into *chunks* at these boundaries, and each chunk's token ids are stored in a bounded cache.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        pieces = vocabulary.pieces
        self._token_bytes = np.bincount(
            list(pieces), list(map(len, pieces.values()))
        ).astype(np.int64)
        self._known, self._room = {}, _MEMORY_BYTES

    def packed_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian 32-bit integers, and the per-text offsets."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = _find_chunk_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._room < 0:
            self._known, self._room = {}, _MEMORY_BYTES
        self._learn([chunk for chunk in distinct if chunk not in self._known])
        ids, starts = to_utf8_buffers(
            pa.array(list(map(self._known.get, distinct)), pa.binary()).take(
                chunks.indices
            )
        )
        return ids.view("<u4"), starts[np.searchsorted(boundaries, offsets)] // ID_BYTES

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode and cache chunks in batches, concatenating them only where tokenization is unaffected."""
        data, offsets = to_utf8_buffers(pa.array(chunks, pa.binary()))
        is_split = ~_find_chunk_boundaries(data)[offsets]
        is_split[::_CHUNKS_PER_CALL] = True
        encoded_batches = [
            self._encode(data[start:end])
            for start, end in pairwise(offsets[is_split].tolist())
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *encoded_batches])
        starts = (
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            * ID_BYTES
        )
        packed = ids.tobytes()
        self._known.update(
            zip(chunks, (packed[start:end] for start, end in pairwise(starts.tolist())))
        )
        self._room -= len(data) + len(packed) + _CACHE_ENTRY_BYTES * len(chunks)

    def _encode(self, data: np.ndarray) -> np.ndarray:
        """Encode with ``tiktoken`` when it is guaranteed to match ``tokenizers``, otherwise fall back.

        ``tiktoken`` is several times faster, but it applies merges in token id order, has no special
        tokens configured here, and is slow on very long words. It may also use a different Unicode
        version, which can only affect characters of three or more bytes.
        """
        text = str(data, "utf-8")
        vocabulary = self._vocabulary
        is_eligible = len(data) <= _MAX_FAST_PATH_LENGTH and data.max() < 0xE0
        if (
            vocabulary.merges_by_id
            and is_eligible
            and not any(token in text for token in vocabulary.special_tokens)
        ):
            return np.array(self._quick.encode_ordinary(text), "<u4")
        return np.array(
            self._general.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        ranks = {piece: token_id for token_id, piece in self._vocabulary.pieces.items()}
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that follow a known non-whitespace character."""
    is_non_whitespace = data > 0x20
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= data[:-2] - 0xE1 > 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (data[1:] == 0x20)
    return is_boundary
