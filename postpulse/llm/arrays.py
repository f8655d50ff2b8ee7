"""NumPy utilities for ragged arrays, word tokenization and shingling.

A ragged array is a flat array of values with `offsets`: row i is `values[offsets[i]:offsets[i+1]]`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lookup tables of word bytes: all except ASCII whitespace, or all except ASCII non-alphanumerics.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def equi_join_indices(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `probes` and `sorted_keys` of every matching pair."""
    starts = np.searchsorted(sorted_keys, probes)
    counts = np.searchsorted(sorted_keys, probes, "right") - starts
    return np.repeat(np.arange(len(probes)), counts), concat_ranges(starts, counts)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_string_array(
    offsets: np.ndarray, data: np.ndarray, binary: bool = False
) -> pa.Array:
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(
        pa.binary() if binary else pa.string(), len(offsets) - 1, buffers
    )


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of an Arrow string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class WordSpans(NamedTuple):
    """The words in a batch of texts, as byte ranges of `data` grouped into texts by `offsets`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray) -> WordSpans:
        """Tokenize texts into maximal runs of the bytes marked in the `word_bytes` lookup table."""
        text_offsets, data = get_string_buffers(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        offsets = np.searchsorted(starts, text_offsets)
        return cls(data[in_word], lengths_to_offsets(lengths)[:-1], lengths, offsets)

    def strings(self) -> pa.Array:
        return to_string_array(lengths_to_offsets(self.lengths), self.data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(heads + self.lengths.astype(np.uint64) * ODD_MULTIPLIER)
        long_idx = np.flatnonzero(self.lengths > 8)
        if len(long_idx):
            counts = (self.lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, counts)
            byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
            block_sizes = np.minimum(self.lengths[word_idx] - byte_offsets, 8)
            tails = (
                blocks[self.starts[word_idx] + byte_offsets]
                & _LOW_BYTE_MASKS[block_sizes]
            )
            tails = mix64(mix64(tails) + byte_offsets.astype(np.uint64))
            hashes[long_idx] = mix64(
                hashes[long_idx]
                + np.add.reduceat(tails, lengths_to_offsets(counts)[:-1])
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hashes of each text's `width`-word shingles, in order with duplicates.

        A text with fewer words yields one shingle of all its words; one with no words yields none.
        """
        offsets, get_terms = self._shingle_terms(self.hashes(), width)
        hashes = get_terms(0)
        for position in range(1, width):
            hashes *= ODD_MULTIPLIER
            hashes += get_terms(position)
        return offsets, mix64(hashes)

    def shingle_lengths(self, width: int) -> np.ndarray:
        """Return the total byte length of the words in each shingle produced by `shingles`."""
        _, get_terms = self._shingle_terms(self.lengths, width)
        return sum(get_terms(position) for position in range(width))

    def _shingle_terms(self, values: np.ndarray, width: int) -> tuple:
        """Return shingle offsets and a function that gets the value of each shingle's n-th word."""
        word_counts = np.diff(self.offsets)
        padded_starts = self.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
        padded = np.zeros(len(values) + (width - 1) * len(word_counts), values.dtype)
        padded[concat_ranges(padded_starts, word_counts)] = values
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(padded_starts, shingle_counts)
        return lengths_to_offsets(shingle_counts), lambda position: padded[
            position:
        ].take(starts)
