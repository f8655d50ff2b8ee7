"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions, most significant bit first. Each of the 255 possible
bit prefixes has its own tree, in which a node at depth d represents the preceding d bytes. A
node's weighted probability is the mean of its Krichevsky-Trofimov (KT) probability and the product
of its children's weighted probabilities, so the root is a mixture over all prunings of the tree.
These depend only on counts, so the trees can be built from an n-gram table rather than by scanning
texts sequentially.

An n-gram is packed into an integer: the target byte in the highest position, followed by its
context, most recent byte first. Subtrees rooted at depth 2 are independent and are weighted on the
executors. Depths 0 and 1 have at most 255 * 257 nodes regardless of corpus size, and are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import get_string_buffers, sliding_uint64, lengths_to_offsets
from postpulse.llm.blocks import broadcast_value

DEPTHS = range(2, 7)

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
BOUNDARY = 0xFF

_NGRAMS_PER_TASK = 250_000
_MIN_GROUPS = 64
_LOG_HALF = math.log(0.5)


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, pa.Array]:
    """Return per-text offsets and packed n-grams, one per byte plus one per end-of-text marker."""
    offsets, data = get_string_buffers(texts)
    pad_positions = np.repeat(offsets, depth)
    padded = np.insert(data, pad_positions, BOUNDARY)
    is_target = np.ones(len(padded), bool)
    is_target[
        (pad_positions + np.arange(len(pad_positions))).reshape(-1, depth)[:, 1:]
    ] = False
    ngrams = sliding_uint64(padded)[:-depth][is_target[depth:]].view(np.int64)
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return lengths_to_offsets(np.diff(offsets) + 1), pa.array(ngrams)


def compute_code_lengths(counts_df: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's code length in `bits` under context trees fitted to the counts.

    `counts_df` is a materialized table of `term`, `uses` and `count`. An n-gram with a count of 0
    is scored without contributing to the model. Each task processes complete subtrees. Subtree
    size is bounded by the alphabet, at 256 ** (depth - 1) distinct n-grams, regardless of how
    often its context occurs.
    """
    num_groups = max(_MIN_GROUPS, counts_df.count() // _NGRAMS_PER_TASK)
    last_two_bytes = F.shiftright("term", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    subtrees = counts_df.withColumn(
        "part", F.pmod(F.hash(last_two_bytes), num_groups)
    ).groupBy("part")

    def summarize_subtrees(ngrams: pa.Table) -> pa.Table:
        roots = (levels[-1] for _, _, levels in _iter_lower_levels(ngrams, depth))
        return pa.concat_tables(root.for_parent() for root in roots)

    sum_cols = ("zeros", "ones", "log_children")
    summary_df = (
        subtrees.applyInArrow(
            summarize_subtrees,
            "keys BIGINT, " + ", ".join(f"{n} DOUBLE" for n in sum_cols),
        )
        .groupBy("keys")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    first_level = _TreeLevel.of(summary_df.toArrow())
    upper_levels = broadcast_value(
        counts_df.sparkSession, [first_level, _TreeLevel.of(first_level.for_parent())]
    )

    def score_ngrams(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(len(ngrams))
        for keys, outcomes, levels in _iter_lower_levels(ngrams, depth):
            probability = 0.0
            for height, level in enumerate([*levels, *upper_levels()]):
                probability = level.predict(keys >> 8 * height, outcomes, probability)
            bits -= np.log2(probability)
        return ngrams.select(["term", "uses"]).append_column("bits", pa.array(bits))

    return subtrees.applyInArrow(score_ngrams, "term BIGINT, uses BIGINT, bits DOUBLE")


class _TreeLevel(NamedTuple):
    """The nodes at one depth, sorted by key. A key is the byte's bit prefix, then its context."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of(cls, parts: pa.Table) -> _TreeLevel:
        """Build a level by summing `zeros`, `ones` and, if not leaves, `log_children` by `keys`."""
        keys, node_idx = np.unique(parts["keys"].to_numpy(), return_inverse=True)
        zeros, ones = (
            np.bincount(node_idx, parts[name].to_numpy()) for name in ("zeros", "ones")
        )
        log_kt_prob = _log_kt(zeros, ones)
        if "log_children" not in parts.column_names:
            return cls(keys, zeros, ones, log_kt_prob, np.ones(len(keys)))
        log_total = np.logaddexp(
            log_kt_prob, np.bincount(node_idx, parts["log_children"].to_numpy())
        )
        return cls(
            keys, zeros, ones, log_total + _LOG_HALF, np.exp(log_kt_prob - log_total)
        )

    def for_parent(self) -> pa.Table:
        counts = {"keys": self.keys >> 8, "zeros": self.zeros, "ones": self.ones}
        return pa.table({**counts, "log_children": self.log_weighted})

    def predict(
        self, keys: np.ndarray, outcomes: np.ndarray, child_prob: np.ndarray
    ) -> np.ndarray:
        """Return the weighted average of each node's KT estimate and its child's prediction."""
        node_idx = np.searchsorted(self.keys, keys)
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        kt_weight = self.own_share[node_idx]
        kt_estimate = (np.where(outcomes, ones, zeros) + 0.5) / (zeros + ones + 1)
        return kt_weight * kt_estimate + (1 - kt_weight) * child_prob


def _iter_lower_levels(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """Yield leaf keys, outcomes and tree levels (leaves up to depth 2) for each of the 8 bits."""
    terms = ngrams["term"].to_numpy()
    counts = ngrams["count"].to_numpy()
    contexts = terms & (1 << 8 * depth) - 1
    marked_bytes = terms >> 8 * depth | 0x100
    for bit in reversed(range(8)):
        keys = marked_bytes >> bit + 1 << 8 * depth | contexts
        outcomes = marked_bytes >> bit & 1
        ones = counts * outcomes
        levels = [
            _TreeLevel.of(
                pa.table({"keys": keys, "zeros": counts - ones, "ones": ones})
            )
        ]
        for _ in range(depth - 2):
            levels.append(_TreeLevel.of(levels[-1].for_parent()))
        yield keys, outcomes, levels


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a single binary sequence with the given counts."""
    log_numerator = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - 2 * math.lgamma(0.5)
    )
    return log_numerator - _log_gamma(zeros + ones + 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse_idx = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[inverse_idx]
