"""Vectorized tokenization of text batches, with dictionary encoding and hashing of words and n-grams.

Dictionary *ids* are exact, but only valid within their batch. *Hashes* are stable across batches
but may collide, so they are used to find candidate matches and never to test words for equality.
"""

from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def to_utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. The inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Words:
    """The whitespace-delimited words of a batch of texts, indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has ``counts[t]`` words starting at index ``first[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False):
        self.data, self.offsets = to_utf8_buffers(texts)
        if lower_ascii:
            self.data = self.data | (self.data - ord("A") < 26) * np.uint8(0x20)
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 0x20) & (self.data - 0x09 > 4)
        same_text = np.ones(len(self.data) + 1, bool)
        same_text[self.offsets] = False
        inside_word = is_word_byte[:-1] & is_word_byte[1:] & same_text
        self.starts = np.flatnonzero(is_word_byte[1:] ^ inside_word)
        self.ends = np.flatnonzero(is_word_byte[:-1] ^ inside_word)
        bounds = np.searchsorted(self.starts, self.offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)

    @cached_property
    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary encoding of the words, as ``(word_ids, vocabulary)``. Equal ids mean equal words."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        encoded = (
            to_binary_array(self.data, boundaries)
            .take(np.arange(0, len(boundaries) - 1, 2))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit BLAKE2b hash of every word, computed once per distinct word."""
        word_ids, vocabulary = self.numbered
        digests = [
            blake2b(word, digest_size=8).digest()
            for word in vocabulary.to_numpy(zero_copy_only=False)
        ]
        return np.frombuffer(b"".join(digests), "<u8")[word_ids]

    def run_hashes(
        self, ngram_starts: np.ndarray, width: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``width`` words at each word index in ``ngram_starts``, in O(1) each."""
        n_words = len(self.starts)
        powers = np.cumprod(np.full(n_words, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(n_words, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes() * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[ngram_starts + width] - prefix_sums[ngram_starts])
            * inverse_powers[ngram_starts]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_run_ids(counts), concat_ranges(self.first, counts)


class Shingles:
    """Each text's set of distinct ``width``-word n-grams. A shorter text has one shingle, or none if it has no words.

    Text ``t`` has ``sizes[t]`` shingles, whose exact ids are ``numbers[offsets[t]:offsets[t + 1]]``, in ascending order.
    """

    def __init__(self, words: Words, width: int):
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        self._words = words
        self._first = concat_ranges(words.first, counts)
        self._widths = np.repeat(widths, counts)

        padded_ids = np.append(words.numbered[0], np.zeros(width, np.int32))
        ngrams = np.lib.stride_tricks.sliding_window_view(padded_ids, width)[
            self._first
        ]
        is_short = self._widths < width
        ngrams[is_short] = np.where(
            np.arange(width) < self._widths[is_short, None], ngrams[is_short], -1
        )
        packed_ngrams = pa.Array.from_buffers(
            pa.binary(4 * width), len(ngrams), [None, pa.py_buffer(ngrams.ravel())]
        )
        self._number_at = packed_ngrams.dictionary_encode().indices.to_numpy()

        pairs = np.sort(counts_to_run_ids(counts) << 32 | self._number_at)
        pairs = pairs[find_run_starts(pairs)]
        self.numbers = pairs & 0xFFFFFFFF
        self.sizes = np.bincount(pairs >> 32, minlength=len(counts))
        self.offsets = counts_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return the hash of each shingle in ``numbers``. Shingles with colliding hashes remain separate entries."""
        hash_by_id = np.empty(len(self._first), np.uint64)
        hash_by_id[self._number_at] = self._words.run_hashes(self._first, self._widths)
        return hash_by_id[self.numbers]

    def sorted_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes in ascending order within each text, and the per-text offsets."""
        hashes = self.hashes()
        for start, end in pairwise(self.offsets.tolist()):
            hashes[start:end].sort()
        return hashes, self.offsets
