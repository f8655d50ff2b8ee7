"""Test the physical plan properties that the jobs rely on at scale."""

import re
from itertools import combinations

import pytest

from postpulse import scratch
from postpulse.graph import algorithms
from postpulse.operators.messages import parse_messages, extract_statuses
from postpulse.operators.pairs import count_tag_pairs
from postpulse.operators.words import annotate_words
from postpulse.plans import (
    hashtags,
    inputs,
    sentiment,
    sentiment_sql,
    upkeep,
    vocabulary,
)
from postpulse.sources.tables import read_table
from tests import builders
from tests.comparison import assert_matches_sql, collect_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def stored_plans(monkeypatch, plan_of):
    """Record the physical plan of each intermediate table as it is written."""
    plans = []
    original_write = scratch._write_and_read

    def record_and_write(df, path):
        plans.append(plan_of(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", record_and_write)
    return plans


def extract_shuffle_keys(plan):
    return re.findall(r"Arguments: hashpartitioning\((\w+)#", plan)


def test_annotation_avoids_shuffles_and_python_udfs(spark, small_data, plan_of):
    clippings = read_table(spark, small_data, "clippings")
    plan = plan_of(
        annotate_words(clippings, "title", inputs.load_lookups(spark, small_data))
    )
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 3
    assert not extract_shuffle_keys(plan) and "Python" not in plan


def test_scoring_shuffles_posts_once_and_reads_four_columns(spark, small_data, plan_of):
    plan = plan_of(sentiment.post_sentiment(spark, small_data))
    assert sorted(extract_shuffle_keys(plan)) == ["id", "palavra"]
    assert "partial_min_by" in plan and "SortMergeJoin" not in plan
    assert (
        "ReadSchema: struct<id:bigint,user_id:bigint,received_at:timestamp,text:string>"
        in plan
    )


def test_scores_match_sql_when_lexicons_exceed_broadcast_threshold(spark, awkward_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    scores = sentiment.post_sentiment(session, awkward_data)
    assert_matches_sql(scores, awkward_data, sentiment_sql.POST_SCORES)


def test_filters_do_not_duplicate_json_parsing(spark, small_data, plan_of):
    posts = extract_statuses(
        parse_messages(read_table(spark, small_data, "raw_messages"))
    )
    plan = plan_of(posts.filter("lang = 'pt' AND user.id > 0"))
    # `fault` is null except for the few lines that failed the first parse.
    assert re.findall(r"from_json\(.*?(payload#|\.fault)", plan) == [
        "payload#",
        ".fault",
    ]


def test_unused_nested_fields_are_pruned(spark, small_data, plan_of):
    plan = plan_of(hashtags.trending_hashtags(spark, small_data))
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "hashtags" in schema and "user_mentions" not in schema


def test_rank_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(hashtags.trending_hashtags(spark, small_data))
    assert "row_number(), 10, Partial" in plan


def test_long_tag_list_is_repartitioned_before_slicing(spark, plan_of):
    tag_sets = spark.range(1).selectExpr(
        "CAST(sequence(id, 5000) AS ARRAY<STRING>) tags", "1 posts"
    )
    plan = plan_of(count_tag_pairs(tag_sets))
    assert plan.index("Arguments: RoundRobinPartitioning") < plan.index("slice(")


def test_only_tables_with_few_files_are_repartitioned(
    spark, small_data, large_data, plan_of
):
    assert "RoundRobin" not in plan_of(upkeep.feed_health(spark, small_data))
    assert "RoundRobin" in plan_of(upkeep.feed_health(spark, large_data))


@pytest.mark.parametrize(
    "sizes",
    [{}, {"small_graph_edges": 0}, {"small_graph_edges": 0, "edges_per_shard": 2}],
    ids=["as small", "as large", "in shards"],
)
def test_core_number_iterations_do_not_broadcast(spark, stored_plans, sizes):
    edges = [*combinations(range(4), 2), *((0, leaf) for leaf in range(4, 10))]
    edges_df = builders.make_df(spark, "source BIGINT, target BIGINT", edges)
    assert collect_rows(algorithms.compute_core_numbers(edges_df, **sizes)) == [
        (0, 9, 3),
        *((node, 3, 3) for node in range(1, 4)),
        *((leaf, 1, 1) for leaf in range(4, 10)),
    ]
    assert stored_plans and not any("Broadcast" in plan for plan in stored_plans)


@pytest.mark.parametrize("edges_per_shard", [100, 2], ids=["as small", "in shards"])
def test_page_rank_iterations_do_not_broadcast(spark, stored_plans, edges_per_shard):
    edges = [(0, leaf, 1) for leaf in range(1, 6)]
    edges_df = builders.make_df(
        spark, "source BIGINT, target BIGINT, weight BIGINT", edges
    )
    ranks = collect_rows(
        algorithms.page_rank(edges_df, edges_per_shard=edges_per_shard)
    )
    assert dict(ranks) == pytest.approx(
        {0: 1 / 6.85} | dict.fromkeys(range(1, 6), 1.17 / 6.85)
    )
    assert stored_plans and not any("Broadcast" in plan for plan in stored_plans)


def test_word_and_bigram_counts_avoid_per_post_aggregation(
    spark, tmp_path, plan_of, stored_plans
):
    # Synthetic data: some texts repeat a bigram and others contain none.
    texts = ["bom que dia bom dia"] * 5 + ["muito ruim"] * 5 + ["sol", "que", "", None]
    posts = [builders.make_post(n, text) for n, text in enumerate(texts)]
    lookup_tables = {
        "stop_words": [("que",)],
        "polarity_lexicon": [("bom", 0, 1), ("ruim", 1, 0)],
    }
    data_dir = builders.write_tables(tmp_path, posts=posts * 2, **lookup_tables)
    assert collect_rows(vocabulary.word_collocations(spark, data_dir)) == [
        ("bom", "dia", 10, 5, 2.0),
        ("dia", "bom", 5, 5, 4.0),
        ("muito", "ruim", 5, 5, 4.0),
    ]
    top_words = vocabulary.top_sentiment_words(spark, data_dir)
    assert collect_rows(top_words, "palavra", "occurrences", "posts") == [
        ("bom", 10, 5),
        ("ruim", 5, 5),
    ]
    for plan in (stored_plans[0], plan_of(top_words)):
        groupings = re.findall(r"Keys \[\d+\]: \[(.*)\]", plan)
        grouping_keys = {
            tuple(re.findall(r"(\w+)#", grouping)) for grouping in groupings
        }
        assert {key for key in grouping_keys if "id" in key} == {("id",)}
