"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Texts are lower-cased and split into alphanumeric tokens, so matching ignores case, whitespace and
ASCII punctuation. A shingle is a word n-gram, weighted by its byte length times its frequency,
which downweights sequences of short function words. For each distinct item length, a window of
that length slides over the document one word at a time:

1. A window is pruned if too little of its weight comes from shingles in items of that length. It
   could not pass step 3, so recall is unaffected, and most clean text is never fingerprinted.
2. Its 64-bit SimHash is looked up by multi-index hashing (Norouzi, Punjani and Fleet, 2012).
   Fingerprints within Hamming distance r differ by at most r // m bits in one of m blocks, so
   probing those variants of each block finds every item within the radius.
3. Candidates are verified by the exact weighted Jaccard similarity of their shingles.

The corpus is never shuffled. The items are indexed in shards of bounded size, each of which is
broadcast for one scan.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    ALPHANUMERIC,
    WordSpans,
    equi_join_indices,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from postpulse.llm.blocks import select_id_and_text, map_blocks, broadcast_value
from postpulse.llm.joins import without_ids
from postpulse.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Fingerprints of texts with similarity 0.8 differ by 9.7 bits on average (standard deviation 2.9).
HAMMING_RADIUS = 20
SHARD_BYTES = 32 << 20

_HAMMING_BLOCKS = 7
_SHINGLES_PER_BATCH = 1 << 15
_CANDIDATES_PER_BATCH = 1 << 21


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int = HAMMING_RADIUS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    Each row has the document id, `item_id`, and the best window's `similarity`, Hamming `distance`,
    `start_word` and `end_word` (zero-based, end exclusive). Ties go to the earliest window. Clean
    documents produce no rows.

    A document shorter than an item is compared in full, and an item shorter than a shingle must
    appear in full. Null texts and texts without tokens never match. Ids are only passed through, so
    they may be null. Duplicate documents produce duplicate rows, while items are deduplicated.
    Either input may be empty.
    """
    corpus = select_id_and_text(docs, id_column, text_column).select("text", "id")
    unique_items = select_id_and_text(items, "item_id", "text").distinct()
    total_bytes = unique_items.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + 64))
    ).first()[0]
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    schema = (
        f"id {corpus.schema['id'].dataType.simpleString()}, "
        f"item_id {unique_items.schema['id'].dataType.simpleString()}, "
        "similarity DOUBLE, distance BIGINT, start_word BIGINT, end_word BIGINT"
    )

    def search_shard(shard: int) -> DataFrame:
        shard_items = unique_items.filter(
            F.pmod(F.xxhash64("id", "text"), num_shards) == shard
        ).toArrow()
        indexes = _build_indexes_by_width(shard_items, shingle_words, threshold, radius)
        get_indexes = broadcast_value(docs.sparkSession, indexes)

        def search_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                words = _tokenize(block["text"])
                for index in get_indexes():
                    yield from index.search(words, block["id"])

        return map_blocks(corpus, search_blocks, schema)

    matches = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    return matches.withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows containing a benchmark item and any rows with the same id, keeping all columns."""
    matches = find_benchmark_items(
        select_id_and_text(docs, id_column, text_column), items, "id"
    )
    return without_ids(docs, id_column, materialize(matches.select("id").distinct()))


class Shingles(NamedTuple):
    """Ordered shingle hashes and weights for a batch of texts."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: WordSpans, width: int) -> Shingles:
        return cls(*words.shingles(width), words.shingle_lengths(width))

    def simhash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash fingerprint. `starts` and `ends` must be non-decreasing.

        Overlapping windows reuse a prefix sum of the shingles' weighted votes for each bit.
        """
        fingerprints = np.zeros(len(starts), np.uint64)
        splits = np.flatnonzero(
            np.diff(np.cumsum(ends - starts) // _SHINGLES_PER_BATCH, prepend=-1)
        )
        for batch in starmap(slice, pairwise([*splits, len(starts)])):
            positions = _union_ranges(starts[batch], ends[batch])
            bits = np.unpackbits(self.hashes[positions].view(np.uint8)).reshape(-1, 64)
            prefix_sums = np.zeros((len(positions) + 1, 64), np.int64)
            votes = (2 * bits.view(np.int8) - 1) * self.weights[positions, None]
            np.cumsum(votes, axis=0, out=prefix_sums[1:])
            low, high = (
                np.searchsorted(positions, bounds[batch]) for bounds in (starts, ends)
            )
            fingerprints[batch] = np.packbits(
                prefix_sums[high] > prefix_sums[low]
            ).view(np.uint64)
        return fingerprints

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        hashes = self.hashes[start:end]
        weights = self.weights[start:end]
        for shingle, weight in zip(hashes.tolist(), weights.tolist(), strict=True):
            bag[shingle] += weight
        return bag


class HammingIndex:
    """Multi-index hash table for Hamming radius queries over 64-bit fingerprints."""

    def __init__(
        self, fingerprints: np.ndarray, radius: int, blocks: int = _HAMMING_BLOCKS
    ):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = []
        for low, high in pairwise(np.linspace(0, 64, blocks + 1, dtype=int).tolist()):
            mask = np.uint64((1 << high) - (1 << low))
            flips = [
                sum(1 << bit for bit in bits)
                for count in range(radius // blocks + 1)
                for bits in combinations(range(low, high), count)
            ]
            order = np.argsort(fingerprints & mask)
            keys = fingerprints[order] & mask
            self._blocks.append((mask, np.array(flips, np.uint64), keys, order))

    def within_radius(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (query index, fingerprint index, distance) for each pair within the radius."""
        num_fingerprints = len(self._fingerprints)
        batch_size = max(
            1, _CANDIDATES_PER_BATCH // (num_fingerprints + len(self._blocks[-1][1]))
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            matches = set()
            for mask, flips, keys, order in self._blocks:
                probe, entry = equi_join_indices(
                    keys, ((batch & mask)[:, None] ^ flips).ravel()
                )
                query, entry = probe // len(flips), order[entry]
                distance = np.bitwise_count(batch[query] ^ self._fingerprints[entry])
                hits = np.column_stack([start + query, entry, distance])[
                    distance <= self._radius
                ]
                matches.update(map(tuple, hits.tolist()))
            yield from sorted(matches)


class _ItemIndex:
    """Index of benchmark items with the same shingle width, grouped by shingle count."""

    def __init__(self, items: pa.Table, width: int, threshold: float, radius: int):
        self._ids = items["id"].combine_chunks()
        self._width = width
        self._threshold = threshold
        self._items = Shingles.of(_tokenize(items["text"].combine_chunks()), width)
        offsets, hashes, _ = self._items
        sizes = np.diff(offsets)
        fingerprints = self._items.simhash(offsets[:-1], offsets[1:])
        by_size = {
            size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()
        }
        self._by_size = {
            n: (idx, HammingIndex(fingerprints[idx], radius))
            for n, idx in by_size.items()
        }

        lookup = pa.table(
            {"hash": hashes, "size": sizes[offsets_to_row_indices(offsets)]}
        )
        lookup = lookup.group_by(["hash", "size"]).aggregate([]).sort_by("hash")
        self._known_hashes, self._known_sizes = (
            column.to_numpy() for column in lookup.columns
        )
        # A hash-prefix filter rejects most corpus shingles without searching the lookup table.
        self._shift = 64 - min(26, len(hashes).bit_length() + 6)
        self._may_be_known = np.zeros(1 << 64 - self._shift, bool)
        self._may_be_known[hashes >> self._shift] = True

    def search(self, words: WordSpans, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield a batch with the best verified window per (document, item) pair, if any match."""
        shingles = Shingles.of(words, self._width)
        best = {}
        for size, starts, ends in self._promising_windows(shingles):
            item_indices, index = self._by_size[size]
            doc_indices = np.searchsorted(shingles.offsets, starts, "right") - 1
            for window, entry, distance in index.within_radius(
                shingles.simhash(starts, ends)
            ):
                doc = doc_indices[window]
                item = item_indices[entry]
                window_bag = shingles.bag(starts[window], ends[window])
                item_bag = self._items.bag(*self._items.offsets[item : item + 2])
                overlap = (window_bag & item_bag).total()
                similarity = overlap / (window_bag.total() + item_bag.total() - overlap)
                if (
                    similarity >= self._threshold
                    and similarity > best.get((doc, item), [0])[0]
                ):
                    start = starts[window] - shingles.offsets[doc]
                    end = ends[window] - shingles.offsets[doc] + self._width - 1
                    best[doc, item] = (similarity, distance, start, end)
        if best:
            doc, item = np.array(list(best)).T
            columns = [
                ids.take(doc),
                self._ids.take(item),
                *map(pa.array, zip(*best.values())),
            ]
            names = [
                "id",
                "item_id",
                "similarity",
                "distance",
                "start_word",
                "end_word",
            ]
            yield pa.record_batch(columns, names=names)

    def _promising_windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each item size, yield windows with enough weighted overlap with those items."""
        candidates = np.flatnonzero(
            self._may_be_known[(shingles.hashes >> self._shift).view(np.int64)]
        )
        probe, entry = equi_join_indices(
            self._known_hashes, shingles.hashes[candidates]
        )
        all_hits = candidates[probe]
        sizes = self._known_sizes[entry]
        cum_weights = lengths_to_offsets(shingles.weights)
        for size in np.unique(sizes).tolist():
            hits = all_hits[sizes == size]
            next_doc = np.searchsorted(shingles.offsets, hits, "right")
            min_start = shingles.offsets[next_doc - 1]
            max_start = np.maximum(min_start, shingles.offsets[next_doc] - size)
            starts = _union_ranges(
                np.maximum(hits - size + 1, min_start), np.minimum(hits, max_start) + 1
            )
            doc_ends = shingles.offsets[
                np.searchsorted(shingles.offsets, starts, "right")
            ]
            ends = np.minimum(starts + size, doc_ends)
            low, high = lengths_to_offsets(shingles.weights[hits])[
                np.searchsorted(hits, [starts, ends])
            ]
            mask = (high - low) / (
                cum_weights[ends] - cum_weights[starts]
            ) >= self._threshold
            if mask.any():
                yield size, starts[mask], ends[mask]


def _build_indexes_by_width(
    items: pa.Table, shingle_words: int, threshold: float, radius: int
) -> list[_ItemIndex]:
    """Build one index for items of at least `shingle_words` words and one per shorter length."""
    widths = np.minimum(
        np.diff(_tokenize(items["text"].combine_chunks()).offsets), shingle_words
    )
    return [
        _ItemIndex(items.filter(widths == width), width, threshold, radius)
        for width in np.unique(widths[widths > 0]).tolist()
    ]


def _tokenize(texts: pa.Array) -> WordSpans:
    return WordSpans.of(pc.utf8_lower(texts), ALPHANUMERIC)


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct positions in the ranges. `starts` and `ends` must be non-decreasing."""
    clipped_starts = np.maximum(starts, np.append(0, ends[:-1]))
    return concat_ranges(clipped_starts, np.maximum(ends - clipped_starts, 0))
