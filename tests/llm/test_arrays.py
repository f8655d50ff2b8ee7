"""Test the vectorized helpers against plain Python implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import golomb
from postpulse.llm.arrays import NON_SPACE, WordSpans
from postpulse.llm.blocks import split_by_bytes, rebatch_by_rows
from postpulse.llm.components import find_min_reachable

TEXTS = st.lists(
    st.lists(st.sampled_from([*"ab \n\x00é", "a" * 8, "b" * 8])).map("".join)
)
no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    spans = WordSpans.of(pa.array(["skipped", *texts], pa.string())[1:], NON_SPACE)
    word_lists = [text.encode().split() for text in texts]
    shingle_lists = [
        [w[n : n + width] for n in range(max(1, len(w) - width + 1)) if w]
        for w in word_lists
    ]
    expected = [tuple(shingle) for shingles in shingle_lists for shingle in shingles]
    offsets, hashes = spans.shingles(width)
    assert spans.strings().to_pylist() == [
        word.decode() for words in word_lists for word in words
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingle_lists))
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )
    assert spans.shingle_lengths(width).tolist() == [
        sum(map(len, shingle)) for shingle in expected
    ]


@no_deadline
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9), min_size=1).map(sorted))
def test_golomb_coding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(values))).tolist() == values


def test_golomb_coding_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_find_min_reachable_returns_smallest_node_in_component(edges):
    expected = list(range(20))
    for _ in expected:
        for left, right in edges:
            expected[left] = expected[right] = min(expected[left], expected[right])
    assert (
        find_min_reachable(20, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_splitting_and_rebatching_preserve_rows_and_order():
    texts = ["", "a" * 5_000, *["b" * 200] * 30]
    full_batch = pa.record_batch({"text": texts})
    batches = [full_batch[start:end] for start, end in pairwise([0, 0, 1, 20, 32])]
    blocks = list(split_by_bytes(batches, 1_000))
    chunks = list(rebatch_by_rows(batches, 10))
    assert pa.concat_batches(blocks) == pa.concat_batches(chunks) == full_batch
    assert all(sum(map(len, block["text"][1:].to_pylist())) < 1_000 for block in blocks)
    assert list(map(len, chunks)) == [10, 10, 10, 2]
