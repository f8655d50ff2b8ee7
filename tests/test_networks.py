"""Test the graph algorithms against reference solutions on small graphs."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from postpulse.graph import algorithms, mentions
from postpulse.graph.communities import detect_hashtag_communities
from postpulse.graph.polarity import propagate_polarity
from postpulse.operators.pairs import extract_tag_lists
from postpulse.plans import hashtags, inputs, networks
from postpulse.plans.shared_sql import DEDUPLICATED_POSTS
from postpulse.plans.vocabulary_sql import PROPAGATED_POLARITY
from postpulse.sources.tables import read_table
from tests.builders import make_df, make_post, make_posts_df, write_tables
from tests.comparison import assert_matches_sql, collect_rows, fetch_sql_rows

EDGES_SCHEMA = "source BIGINT, target BIGINT"
MENTION_WEIGHTS_SQL = f"WITH {DEDUPLICATED_POSTS} SELECT author, account_id, count(*) FROM mentions GROUP BY ALL"
TAG_WEIGHTS_SQL = f"""
WITH {DEDUPLICATED_POSTS}
SELECT a.tag, b.tag, count(*) FROM tags a JOIN tags b ON a.id = b.id AND a.tag <> b.tag GROUP BY ALL
"""
parametrize_datasets = pytest.mark.parametrize("tables", ["small_data", "awkward_data"])


def reference_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, ranks, strict=True))


def reference_core_numbers(edges):
    neighbours = defaultdict(set)
    for a, b, *_ in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    remaining = set(neighbours)
    core_number = 0
    result = []
    while remaining:
        node = min(
            remaining, key=lambda candidate: len(neighbours[candidate] & remaining)
        )
        core_number = max(core_number, len(neighbours[node] & remaining))
        result.append((node, len(neighbours[node]), core_number))
        remaining.remove(node)
    return sorted(result)


@parametrize_datasets
def test_mention_influence_matches_reference_page_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = fetch_sql_rows(data_dir, MENTION_WEIGHTS_SQL)
    rows = collect_rows(networks.mention_influence(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == pytest.approx(
        reference_page_rank(edges), rel=1e-3
    )
    assert sum(row[1] for row in rows) == pytest.approx(1)
    for account, _, in_degree, total_weight in rows:
        weights = [weight for _, target, weight in edges if target == account]
        assert (in_degree, total_weight) == (len(weights), sum(weights))


def test_page_rank_converges_on_cycles_chains_sinks_and_a_sharded_hub(spark):
    cycle = [(n, (n + 1) % 7, 1) for n in range(7)]
    chain = [(n, n + 1, 2) for n in range(10, 45)]
    edges = [
        *cycle,
        *chain,
        *((n, 0, 3) for n in range(50, 70)),
        (80, 81, 1),
        (81, 80, 9),
    ]
    edges += [(30, n, 1) for n in range(100, 120)]
    edges_df = make_df(spark, f"{EDGES_SCHEMA}, weight BIGINT", edges)
    ranks = algorithms.page_rank(edges_df, edges_per_shard=4)
    assert dict(collect_rows(ranks)) == pytest.approx(
        reference_page_rank(edges), rel=1e-3
    )


@parametrize_datasets
def test_mention_cores_match_reference_core_numbers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_core_numbers(fetch_sql_rows(data_dir, MENTION_WEIGHTS_SQL))
    assert collect_rows(networks.mention_cores(spark, data_dir)) == expected


@pytest.mark.parametrize("small_graph_edges", [0, 1_000], ids=["as large", "as small"])
def test_core_numbers_of_clique_with_attached_path(spark, small_graph_edges):
    rng = Random(6)
    random_edges = [tuple(rng.sample(range(20, 45), 2)) for _ in range(55)]
    edges = [
        *combinations(range(5), 2),
        *pairwise(range(4, 14)),
        *random_edges,
        (0, 20),
    ]
    cores = algorithms.compute_core_numbers(
        make_df(spark, EDGES_SCHEMA, edges), small_graph_edges
    )
    assert collect_rows(cores) == reference_core_numbers(edges)


def test_connected_components_of_long_chains(spark):
    shuffled = Random(7).sample(range(1_000, 1_300), 300)
    edges = [*pairwise(range(600)), *pairwise(shuffled)]
    assert collect_rows(
        algorithms.connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ) == [
        *((node, 0) for node in range(600)),
        *((node, 1_000) for node in range(1_000, 1_300)),
    ]


def test_nearest_seeds_have_no_hop_limit_and_break_ties_by_smallest_seed(spark):
    edges = make_df(spark, EDGES_SCHEMA, [*pairwise(range(51)), (90, 91)])
    seeds = make_df(spark, "seed BIGINT", [(0,), (50,), (50,), (999,)])
    assert collect_rows(algorithms.find_nearest_seeds(edges, seeds)) == [
        *((node, node, 0) for node in range(26)),
        *((node, 50 - node, 50) for node in range(26, 51)),
        (90, None, None),
        (91, None, None),
    ]


def test_hashtag_cascades_have_no_depth_limit(spark):
    rows = [
        make_post(n, author=n, tags=["Tag"], mentions=[n + 1, 0]) for n in range(200)
    ]
    assert collect_rows(
        mentions.build_hashtag_cascades(make_posts_df(spark, rows))
    ) == [("tag", n, n, n - 1 if n else None, 0, n, 200) for n in range(200)]


def test_detects_synthetic_communities_regardless_of_partitioning(spark):
    communities = [[f"{letter}{n}" for n in range(5)] for letter in "abc"] + [
        ["x0", "x1"]
    ]
    tag_sets = [*communities, *communities, ["a4", "b4"], ["b3", "c3"], ["alone"]]
    posts = make_posts_df(
        spark, [make_post(n, tags=tags) for n, tags in enumerate(tag_sets)]
    )
    for partitioned_df in (posts.coalesce(1), posts.repartition(5)):
        assert collect_rows(
            detect_hashtag_communities(extract_tag_lists(partitioned_df)),
            "tag",
            "community",
        ) == [(tag, community[0]) for community in communities for tag in community]


def test_hashtag_communities_have_high_modularity(spark, small_data):
    rows = collect_rows(networks.hashtag_communities(spark, small_data))
    community_by_tag = {tag: label for tag, _, label in rows}
    strengths = Counter()
    volumes = Counter()
    internal_weight = 0
    for a, b, weight in fetch_sql_rows(small_data, TAG_WEIGHTS_SQL):
        strengths[a] += weight
        volumes[community_by_tag[a]] += weight
        internal_weight += weight * (community_by_tag[a] == community_by_tag[b])
    total_weight = strengths.total()
    assert {tag: strength for tag, strength, _ in rows} == strengths
    assert all(
        community_by_tag[label] == label <= tag
        for tag, label in community_by_tag.items()
    )
    assert (
        internal_weight / total_weight
        - sum((volume / total_weight) ** 2 for volume in volumes.values())
        > 0.55
    )


def test_hashtag_pairs_do_not_truncate_posts_with_thousands_of_tags(spark, tmp_path):
    shared_tags = [f"shared{n}" for n in range(70)]
    spam_posts = [
        make_post(n, tags=[*shared_tags, *(f"once{n}x{k}" for k in range(5_000))])
        for n in range(2)
    ]
    rows = [
        *spam_posts,
        {**spam_posts[0], "id": 2},
        make_post(3, tags=shared_tags[:2]),
        make_post(4, tags=shared_tags),
    ]
    data_dir = write_tables(tmp_path, posts=rows)
    pairs = collect_rows(
        hashtags.hashtag_pairs(spark, data_dir), "tag_a", "tag_b", "posts"
    )
    assert pairs == [
        (a, b, 4 + ([a, b] == shared_tags[:2]))
        for a, b in combinations(sorted(shared_tags), 2)
    ]


def test_polarity_propagation_matches_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, small_data
):
    posts = read_table(spark, small_data, "posts")
    dictionary = inputs.dictionary(spark, small_data)
    polarity_df = propagate_polarity(posts, dictionary, max_broadcast_words=1_000)
    assert_matches_sql(polarity_df, small_data, PROPAGATED_POLARITY)
