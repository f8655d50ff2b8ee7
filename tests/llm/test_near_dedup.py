"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest

from postpulse.llm import crowds, queries, queries_sql
from postpulse.llm.components import find_components
from postpulse.llm.near_dedup import mark_near_duplicates, find_candidate_pairs
from postpulse.operators.joins import join_evenly
from postpulse.scratch import Scratch
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    apply_random_edits,
    generate_text,
)


def shingles(text, width):
    words = ascii_lower(text).encode().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(1, len(words) - width + 1))
        if words
    }


def cluster_by_brute_force(shingle_sets, threshold):
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_dense_regions_are_split_on_longer_prefixes_and_flagged():
    # Positions 1-3 share a prefix in a sparse region; 4-8 form a dense region with two subtrees.
    left, right = find_candidate_pairs(
        np.array([0, 4, 6, 0, 9, 4, 7, 8, 0]), region_size=3
    )
    pairs = set(zip(left.tolist(), right.tolist(), strict=True))
    assert {a for a, b in pairs if a == b} == {0, 4, 5, 6, 7, 8, 9}
    expected_candidates = {(1, 2), (1, 3), (2, 3), (4, 5), (6, 7), (6, 8), (7, 8)}
    assert {(a, b) for a, b in pairs if a != b} == expected_candidates


def test_clusters_match_brute_force_for_dense_regions_chains_and_boilerplate(spark):
    rng = Random(8)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, original, rng.randrange(7)) for _ in range(250)
    ] + chain
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(3, 20))}" for _ in range(100)
    ]
    texts += [" ".join(map(str, range(size))) for size in (22, 19, 16)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A  b", "a\nB", "b a"]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, 3) for text in texts]
    expected = cluster_by_brute_force(shingle_sets, Fraction(85, 100))
    docs_df = make_docs_df(spark, enumerate(texts))
    assert collect_rows(
        mark_near_duplicates(docs_df, shingle_words=3, threshold=0.85)
    ) == [
        (n, len(shingle_sets[n]), cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(expected)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1_000], ids=["sharded", "broadcast"])
def test_exact_similarity_join_finds_all_edges_across_tiles(
    spark, monkeypatch, broadcast_rows
):
    join_fn = partial(join_evenly, broadcast_rows=broadcast_rows, rows_per_shard=20)
    monkeypatch.setattr(crowds, "join_evenly", join_fn)
    rng = Random(9)
    shingle_sets = [
        {*rng.sample(range(24), rng.randint(12, 18)), 100 + n} for n in range(150)
    ]
    shingles_df = make_df(
        spark, "id BIGINT, shingles ARRAY<BIGINT>", enumerate(map(sorted, shingle_sets))
    )
    empty_components_df = make_df(spark, "node BIGINT, component BIGINT", [])
    with Scratch() as scratch:
        merged_df = crowds.merge_groups(
            empty_components_df,
            shingles_df,
            Fraction(7, 10),
            scratch,
            tile_shingles=500,
        )
    actual = dict(collect_rows(merged_df))
    expected = cluster_by_brute_force(shingle_sets, Fraction(7, 10))
    assert [actual.get(n, n) for n in range(len(shingle_sets))] == expected
    assert 10 < len(set(expected)) < 140


def test_connected_components_merge_across_tasks(spark):
    nodes = Random(10).sample(range(60), 60)
    edges_df = make_df(
        spark, "source INT, target INT", [*zip(nodes, nodes[1:]), (70, 70)]
    )
    expected = [(node, 0) for node in range(60)] + [(70, 70)]
    assert collect_rows(find_components(edges_df, edges_per_task=25)) == expected


def test_null_ids_are_not_clustered_and_rows_with_same_id_share_a_cluster(spark):
    long_text = generate_text(Random(11), 150_000)
    rows = [(None, "a"), (None, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b")]
    marked_df = mark_near_duplicates(
        make_docs_df(spark, [*rows, (5, long_text), (4, long_text + " more")])
    )
    assert Counter(collect_rows(marked_df, "doc_id", "component_id", "kept")) == {
        (None, None, True): 2,
        (1, 1, True): 1,
        (2, 1, False): 2,
        (3, 1, False): 2,
        (4, 4, True): 1,
        (5, 4, False): 1,
    }


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(mark_near_duplicates(make_docs_df(spark, []))) == []


def test_near_copies_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.near_copies(spark, small_data), small_data, queries_sql.NEAR_DUPLICATES
    )
