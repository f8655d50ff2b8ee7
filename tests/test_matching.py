"""Tests for term matching, timestamps and raw message parsing. Malformed lines are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.functions import times
from postpulse.functions.terms import matches_any
from postpulse.operators.matching import Subscription, match_terms
from postpulse.operators.messages import NOTICE_KINDS, deliveries, parse_messages
from postpulse.sources.lookups import read_term_list
from tests.awkward import OTHER_LINES
from tests.builders import (
    as_line,
    make_df,
    make_message,
    make_post,
    make_posts_df,
    make_user,
)
from tests.comparison import collect_rows

TEXTS = [
    "#Brasil!",
    "@brasil",
    "brasileiro",
    "o BRASIL na fila",
    "Brasíl",
    "x#eleicao",
    "",
    None,
]
EXPECTED_MATCHES = {
    "brasil": {"#Brasil!", "@brasil", "o BRASIL na fila"},
    "#brasil": {"#Brasil!"},
    " Fila, brasil ": {"o BRASIL na fila"},
    "BRASÍL": {"Brasíl"},
    "#eleicao": {"x#eleicao"},
    "???": set(),
}


@pytest.mark.parametrize("term", EXPECTED_MATCHES)
def test_term_filter_and_join_return_same_matches(spark, term):
    df = make_df(spark, "text STRING", [(text,) for text in TEXTS]).withColumn(
        "own", F.col("text")
    )
    filtered_df = df.filter(matches_any("text", [term]))
    joined_df = match_terms(df, make_df(spark, "term STRING", [(term,)]))
    assert (
        collect_rows(filtered_df, "own")
        == collect_rows(joined_df, "own")
        == sorted(zip(EXPECTED_MATCHES[term]))
    )


def test_matches_phrase_among_many_terms_sharing_a_word(spark):
    terms = [f"governo n{i}" for i in range(50_000)]
    df = make_df(spark, "text STRING", zip(["n49999, #Governo", "governo", "n7 n8"]))
    assert collect_rows(df.filter(matches_any("text", terms))) == [
        ("n49999, #Governo",)
    ]


def test_read_term_list_concatenates_lines(spark, tmp_path):
    (tmp_path / "terms.txt").write_bytes(b"a,b\r\nc, d,,a,")
    assert read_term_list(spark, str(tmp_path / "terms.txt")) == [" d", "a", "bc"]


def test_subscription_ignores_empty_filters(spark):
    rows = [
        make_post(1, "brasil"),
        make_post(2, "outro", author=7),
        make_post(3, "brasil", lang="en"),
    ]

    def get_matching_ids(subscription):
        matched_df = make_posts_df(spark, rows).filter(subscription.takes())
        return [post_id for (post_id,) in collect_rows(matched_df, "id")]

    assert get_matching_ids(Subscription()) == [1, 2, 3]
    assert get_matching_ids(Subscription(track=["brasil"])) == [1, 3]
    assert get_matching_ids(
        Subscription(track=["brasil"], follow=[7], languages=["pt"])
    ) == [1, 2]


def test_timestamps_use_utc_during_session_timezone_dst_gap(spark):
    timestamp = times.parse_wire_time(F.lit("Sat Mar 09 23:30:07 -0300 2024"))
    formatted_df = spark.range(1).select(
        timestamp,
        times.format_time(timestamp),
        times.format_time(timestamp, "yyyy.MM.dd HH:mm:ss", "America/Sao_Paulo"),
        times.format_weekday_first(timestamp),
        times.utc_hour(timestamp),
    )
    assert collect_rows(formatted_df) == [
        (
            datetime(2024, 3, 10, 2, 30, 7),
            "10/03/2024 02:30:07",
            "2024.03.09 23:30:07",
            "Sun Mar 10 02:30:07 UTC 2024",
            2,
        )
    ]


def classify_with_strict_parser(line):
    try:
        parsed = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    has_id = type(parsed.get("id")) is int and -(2**63) <= parsed["id"] < 2**63
    if has_id and isinstance(parsed.get("text"), str):
        return "status"
    return next(
        (kind for kind in NOTICE_KINDS if isinstance(parsed.get(kind), dict)), "unknown"
    )


def test_fuzzed_message_classification_matches_strict_parser(spark):
    rng = Random(3)
    point = {"type": "Point", "coordinates": [1.5, 2.5]}
    valid_line = as_line(
        make_post(5, 'a "b" é', tags=["x", "y"], mentions=[2], coordinates=point)
    )

    def mutate(line):
        position = rng.randrange(len(line) + 1)
        inserted = rng.choice(["", "", *"{}[]\",:\\x0.-' \t", "null", '"id":7,', '"x"'])
        return line[:position] + inserted + line[position + rng.choice([0, 1, 1, 3]) :]

    seed_lines = [valid_line] * 30 + [line for line in OTHER_LINES if line]
    lines = [mutate(rng.choice(seed_lines)) for _ in range(6_000)]
    lines += [mutate(line) for line in lines]
    lines.append('{"id":1,"text":"a","x":1,"x":2,"user":{"id":"mistyped"}}')
    lines.append('{"id":1,"text":"brasil"},{"_end":true}]} junk')
    lines.append('{}],"objects":[{"id":1,"text":"brasil"}')
    raw_df = make_df(
        spark,
        schemas.RAW_MESSAGES,
        [make_message(*indexed_line) for indexed_line in enumerate(lines)],
    )
    classified_rows = collect_rows(parse_messages(raw_df), "payload", "kind")
    assert [
        (line, kind)
        for line, kind in classified_rows
        if kind != classify_with_strict_parser(line)
    ] == []


def test_integer_overflow_nulls_only_affected_field(spark):
    message = make_message(
        1, make_post(1, user=make_user(5, listed_count=2**31, statuses_count=3))
    )
    posts_df = deliveries(make_df(spark, schemas.RAW_MESSAGES, [message]))
    assert (
        posts_df.schema["user"].dataType
        == StructType.fromDDL(schemas.POSTS)["user"].dataType
    )
    assert collect_rows(
        posts_df, "user_id", "user.listed_count", "user.statuses_count"
    ) == [(5, None, 3)]


def test_type_mismatch_does_not_affect_other_array_elements(spark):
    entities = {
        "hashtags": [{"text": "a"}, 5, {"text": "b"}],
        "user_mentions": [[], {"id": 2**60 + 1}, {"id": "3", "name": "Ana"}],
    }
    raw_df = make_df(
        spark, schemas.RAW_MESSAGES, [make_message(1, make_post(1, entities=entities))]
    )
    field_paths = (
        "entities.hashtags.text",
        "entities.user_mentions.id",
        "entities.user_mentions.name",
    )
    assert collect_rows(deliveries(raw_df), *field_paths) == [
        (["a", None, "b"], [None, 2**60 + 1, None], [None, None, "Ana"])
    ]
