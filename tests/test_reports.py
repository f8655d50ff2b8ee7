"""Test reports against hand-computed results on small examples."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.analytics import authors, labels, sentiment, tracking, vocabulary
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.words import build_dictionary
from tests.builders import (
    timestamp_at,
    make_df,
    make_message,
    make_post,
    make_posts_df,
    make_small_lookups,
    make_user,
)
from tests.comparison import collect_rows

DAY = 86_400
TUESDAY = date(2024, 2, 27)


@pytest.fixture
def dictionary(spark):
    return build_dictionary(*make_small_lookups(spark))


def test_deduplication_drops_post_when_first_delivery_fails_filter(spark):
    rows = [
        make_post(1, lang="en"),
        make_post(1, received=5),
        make_post(2),
        make_post(2, lang="en", received=5),
    ]
    deduplicated_df = deduplicate_posts(
        make_posts_df(spark, rows), "lang", only=F.col("lang") == "pt"
    )
    assert collect_rows(deduplicated_df) == [(2, "pt")]


def test_post_score_is_positive_minus_negative_word_count(spark, dictionary):
    posts = make_posts_df(
        spark, [make_post(1, "Ótimo, que BOM! die casa"), make_post(2, None)]
    )
    assert collect_rows(sentiment.score_posts(posts, dictionary)) == [
        (1, 1, 4, 2, 1, 1, (7.5 + 2.0) / 2, (4.25 + 6.5) / 2),
        (2, 1, 0, 0, 0, 0, None, None),
    ]


def test_negation_scope_is_three_words(spark, dictionary):
    posts = make_posts_df(spark, [make_post(1, "não que seja bom, ruim")])
    assert collect_rows(sentiment.score_posts_with_negation(posts, dictionary)) == [
        (1, 0, 1, -2)
    ]


def test_word_shifts_sum_to_change_in_mean_score(spark, dictionary):
    rows = [
        make_post(1, "bom ruim ruim"),
        make_post(2, None),
        make_post(3, "otimo otimo", posted=DAY),
        make_post(4, "ruim", posted=3 * DAY),
    ]
    assert collect_rows(
        vocabulary.compute_word_shifts(make_posts_df(spark, rows), dictionary)
    ) == [
        (TUESDAY, 1, "otimo", 2, 0, 2.0, 2.5),
        (TUESDAY, 2, "ruim", 0, 2, 1.0, 2.5),
        (TUESDAY, 3, "bom", 0, 1, -0.5, 2.5),
    ]


def test_term_yield_counts_exclusive_matches(spark):
    rows = [
        make_post(1, "brasil"),
        make_post(2, "brasil governo"),
        make_post(3, user=make_user(1, lang="en")),
    ]
    terms = make_df(spark, "term STRING", [("brasil",), ("governo",), ("portal",)])
    assert collect_rows(
        tracking.compute_term_yield(make_posts_df(spark, rows), terms)
    ) == [
        ("brasil", 3, 2, 1, timestamp_at(0)),
        ("governo", 1, 1, 0, timestamp_at(0)),
        ("portal", 0, 0, 0, None),
    ]


def test_schema_drift_reports_undeclared_and_mistyped_fields_with_first_seen_time(
    spark,
):
    drifted_payload = {
        "id": 2,
        "text": "",
        "lang": None,
        "edited": True,
        "user": {"friends_count": "20"},
    }
    messages = [
        make_message(1, '{"id":1,"text":""}'),
        make_message(2, json.dumps(drifted_payload)),
    ]
    drift = tracking.detect_schema_drift(make_df(spark, schemas.RAW_MESSAGES, messages))
    assert collect_rows(drift, "member", "json_type", "finding", "first_seen") == [
        ("edited", "boolean", "undeclared", timestamp_at(2)),
        ("id", "number", "expected", timestamp_at(1)),
        ("text", "string", "expected", timestamp_at(1)),
        ("user", "object", "expected", timestamp_at(2)),
        ("user.friends_count", "string", "mistyped", timestamp_at(2)),
    ]


def test_repost_reach_counts_followers_once_per_reposter(spark):
    repost = "RT @user_1: bom dia"
    rows = [
        make_post(1, "bom dia"),
        make_post(2, "bom dia", author=2),
        *(
            make_post(3 + n, repost, author, posted=10 + n)
            for n, author in enumerate([5, 5, 6])
        ),
        make_post(9, "RT @user_1: never collected", author=5),
    ]
    reach = authors.compute_repost_reach(make_posts_df(spark, rows))
    assert collect_rows(reach) == [
        (1, 1, timestamp_at(0), 3, 2, 20, timestamp_at(10), timestamp_at(12))
    ]


def test_constant_label_annotator_has_chance_level_agreement(spark):
    true_labels = ["positive", "negative"]
    annotations = {
        "ana": true_labels,
        "bia": true_labels,
        "caio": ["positive", "positive"],
    }
    rows = [
        (n, annotator, label)
        for annotator in annotations
        for n, label in enumerate(annotations[annotator])
    ]
    assert collect_rows(
        labels.compute_annotator_agreement(make_df(spark, schemas.POST_LABELS, rows))
    ) == [
        ("ana", 2, 4, 0.75, 0.5),
        ("bia", 2, 4, 0.75, 0.5),
        ("caio", 2, 4, 0.5, 0.0),
    ]
