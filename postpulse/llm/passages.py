"""Extract a fixed-length, language-agnostic feature vector for each passage of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from postpulse.llm.arrays import (
    NON_SPACE,
    ODD_MULTIPLIER,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

PASSAGE_WORDS = 64

# Each ASCII byte has its own class. Other bytes are classed as UTF-8 continuation bytes or as lead
# bytes of 2-, 3- or 4-byte characters.
_BYTE_CLASS = np.concatenate(
    [np.arange(128), np.repeat([128, 129, 130, 131], [64, 32, 16, 16])]
)
_BYTE_CLASSES = 132
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_SCALARS = 6
NUM_FEATURES = _BYTE_CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + _SCALARS


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's passage offsets and a vector of `NUM_FEATURES` values per passage.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words. A text with no words
    produces one empty passage. The features are the square roots of the normalized histograms of
    byte classes, word lengths and word hash buckets, followed by repetition rates within the
    passage and its text, and the log-scaled word counts of both.
    """
    words = WordSpans.of(texts, NON_SPACE)
    words_per_text = np.diff(words.offsets)
    passages_per_text = np.maximum(1, -(-words_per_text // PASSAGE_WORDS))
    offsets = lengths_to_offsets(passages_per_text)
    text_ids = offsets_to_row_indices(words.offsets)
    positions = concat_ranges(np.zeros_like(words_per_text), words_per_text)
    passage_ids = (
        offsets[text_ids]
        + positions * passages_per_text[text_ids] // words_per_text[text_ids]
    )
    num_passages = offsets[-1]
    words_per_passage = np.bincount(passage_ids, minlength=num_passages)

    def compute_sqrt_histogram(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, mask, num_passages) / np.maximum(
            1, words_per_passage
        )

    hashes = words.hashes()
    lag1_hashes = np.where(positions > 0, np.roll(hashes, 1), 0)
    lag2_hashes = np.where(positions > 1, np.roll(hashes, 2), 0)
    trigram_hashes = (
        lag2_hashes * ODD_MULTIPLIER + lag1_hashes
    ) * ODD_MULTIPLIER + hashes
    features = [
        compute_sqrt_histogram(
            np.repeat(passage_ids, words.lengths),
            _BYTE_CLASS[words.data],
            _BYTE_CLASSES,
        ),
        compute_sqrt_histogram(
            passage_ids, np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        compute_sqrt_histogram(
            passage_ids, hashes.view(np.int64) & _WORD_BUCKETS - 1, _WORD_BUCKETS
        ),
        compute_word_fraction(hashes == lag1_hashes),
        compute_word_fraction(_is_duplicate_in_scope(hashes, passage_ids)),
        compute_word_fraction(_is_duplicate_in_scope(trigram_hashes, passage_ids)),
        compute_word_fraction(_is_duplicate_in_scope(trigram_hashes, text_ids)),
        np.log1p(words_per_passage) / np.log1p(PASSAGE_WORDS),
        np.repeat(np.log1p(words_per_text), passages_per_text) / 10,
    ]
    return offsets, np.column_stack(features)


def _is_duplicate_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their scope."""
    keys = hashes + scope_ids.astype(np.uint64) * ODD_MULTIPLIER
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
