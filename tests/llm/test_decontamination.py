"""Test benchmark contamination detection against a brute-force sliding-window search."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import queries
from postpulse.llm.arrays import NON_SPACE, WordSpans
from postpulse.llm.decontamination import HammingIndex, Shingles, find_benchmark_items
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    generate_text,
    read_texts_by_id,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text):
    return re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", (text or "").lower())


def bag(words, width):
    counts = Counter(tuple(words[n : n + width]) for n in range(len(words) - width + 1))
    return Counter(
        {
            shingle: count * len("".join(shingle).encode())
            for shingle, count in counts.items()
        }
    )


def find_best_window(text, item):
    doc_words = tokenize(text)
    item_words = tokenize(item)
    width, best = min(5, len(item_words)), (0, None)
    item_bag = bag(item_words, width)
    for start in range(
        max(1, len(doc_words) - len(item_words) + 1) if item_words else 0
    ):
        window_bag = bag(doc_words[start : start + len(item_words)], width)
        similarity = (window_bag & item_bag).total() / (window_bag | item_bag).total()
        best = max(best, (similarity, start), key=lambda candidate: candidate[0])
    return best


@pytest.mark.parametrize("radius", [0, 6, 7, 20])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 60, np.uint64)
    masks = [
        sum(1 << int(b) for b in rng.permutation(64)[: radius + n % 2])
        for n in range(600)
    ]
    probes = np.repeat(fingerprints, 10) ^ np.array(masks, np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    expected = [(i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)]
    assert list(HammingIndex(fingerprints, radius).within_radius(probes)) == expected


def test_sliding_simhash_matches_per_window_simhash():
    shingles = Shingles.of(
        WordSpans.of(pa.array([generate_text(Random(1), 3_000)]), NON_SPACE), 5
    )
    starts = np.array([*range(2_000), 2_500, 2_900])
    fingerprints = shingles.simhash(starts, starts + 30)
    for index in (0, 1, 1_092, 1_093, 2_000, 2_001):
        weighted_hashes = shingles.bag(starts[index], starts[index] + 30).items()
        bit_sums = (
            sum(w if h >> bit & 1 else -w for h, w in weighted_hashes)
            for bit in range(64)
        )
        assert fingerprints[index] == sum(
            (total > 0) << bit for bit, total in enumerate(bit_sums)
        )


@pytest.mark.parametrize("shard_bytes", [1_000, 10**6], ids=["shards", "one shard"])
def test_find_benchmark_items_matches_brute_force(spark, shard_bytes):
    rng = Random(2)
    items = [generate_text(rng, size) for size in (15, 15, 40, 90)]
    texts = [
        f"{generate_text(rng, n % 9)} {apply_random_edits(rng, items[n % 4], n % 3)} {generate_text(rng, n % 7)}"
        for n in range(36)
    ]
    texts += [
        items[2].upper().replace(" ", " -\n"),
        items[3].split(" ", 4)[4],
        items[0] + " ",
    ]
    texts += [
        " ".join(items),
        f"{items[0]} {items[0]}",
        "Who, me?",
        "who",
        "la " * 30,
        *EDGE_CASE_TEXTS,
    ]
    items += [items[0], "who me", "la " * 9, "?!", "", None]
    docs = [*enumerate(texts), (None, items[1]), (0, texts[0])]
    matches_df = find_benchmark_items(
        make_docs_df(spark, docs),
        make_docs_df(spark, [*enumerate(items), (0, items[0])], ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    best_windows = (
        (d, n, *find_best_window(text, item))
        for d, text in docs
        for n, item in enumerate(items)
    )
    expected = Counter(row for row in best_windows if row[2] >= 0.8)
    assert (
        Counter(
            collect_rows(matches_df, "doc_id", "item_id", "similarity", "start_word")
        )
        == expected
    )
    assert sum(row[2] < 1 for row in expected) > 5


def test_finds_item_at_end_of_long_document(spark):
    item = generate_text(Random(3), 20)
    docs_df = make_docs_df(spark, [(1, "filler " * 400_000 + item)])
    matches_df = find_benchmark_items(
        docs_df, make_docs_df(spark, [(None, item)], ITEMS_SCHEMA)
    )
    assert collect_rows(matches_df) == [(1, None, 1.0, 0, 400_000, 400_020)]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_returns_no_matches_when_either_input_is_empty(spark, docs, items):
    matches_df = find_benchmark_items(
        make_docs_df(spark, docs), make_docs_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_rows(matches_df) == []


def test_benchmark_leaks_query_finds_verbatim_items_without_false_positives(
    spark, small_data
):
    texts = read_texts_by_id(small_data)
    items = read_texts_by_id(small_data, "benchmark")
    matches = set(
        collect_rows(queries.benchmark_leaks(spark, small_data), "doc_id", "item_id")
    )
    verbatim = {
        (d, n) for d, text in texts.items() for n, item in items.items() if item in text
    }
    assert verbatim and verbatim <= matches
    assert all(
        find_best_window(texts[d], items[n])[0] >= 0.8 for d, n in matches - verbatim
    )
