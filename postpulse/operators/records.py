"""Conversions to the compact, flat and summary schemas used to store and publish posts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import latitude, longitude, posted_at
from postpulse.functions.text import clean
from postpulse.functions.times import (
    DAY_FIRST_FORMAT,
    parse_wire_time,
    format_time,
    format_weekday_first,
)
from postpulse.operators.columns import with_column_once
from postpulse.schemas import FLAT_RECORD

FLAT_COLUMNS = tuple(field["name"] for field in FLAT_RECORD["fields"])
MISSING_COUNT = -1

SUMMARY_POST_FIELDS = ("id", "id_str", "created_at", "timestamp_ms", "lang", "text")
SUMMARY_USER_FIELDS = (
    "id",
    "id_str",
    "name",
    "screen_name",
    "location",
    "url",
    "description",
    "followers_count",
    "friends_count",
)
_OPTIONAL_USER_FIELDS = ("location", "url", "description")
_MENTION_FIELDS = ("id", "id_str", "screen_name", "name")


def to_compact_posts(
    posts: DataFrame,
    *extra_cols: Column | str,
    zone: str = "UTC",
    date_pattern: str = DAY_FIRST_FORMAT,
) -> DataFrame:
    """Select the ID, formatted time, screen name (`nome`), coordinates and cleaned text (`descricao`).

    Null coordinates default to 0.0. Any `extra_cols` are appended.
    """
    return posts.select(
        "id",
        format_time(posted_at(), date_pattern, zone).alias("createAt"),
        F.col("user.screen_name").alias("nome"),
        _zero_if_null(latitude()).alias("latitude"),
        _zero_if_null(longitude()).alias("longitude"),
        clean(F.col("text")).alias("descricao"),
        *extra_cols,
    )


def to_flat_records(posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols`, the 22 flat record fields and a `faults` column.

    `faults` lists the fields that fail schema validation: null required fields and counts that
    overflow 32 bits. Split the result with `filter_valid_records` and `filter_invalid_records`.
    """
    derived_cols = {
        "created_at": format_weekday_first(posted_at()),
        "coordenada_latitude": _zero_if_null(latitude()),
        "coordenada_longitude": _zero_if_null(longitude()),
        "user_created_at": format_weekday_first(parse_wire_time("user.created_at")),
        # Despite the field name, downstream consumers expect the non-HTTPS URL.
        "user_profile_image_url_https": F.col("user.profile_image_url"),
    }
    columns, error_conditions = [], {}
    for field in FLAT_RECORD["fields"]:
        name, field_type = field["name"], field["type"]
        column = derived_cols.get(name, F.col(name.replace("user_", "user.", 1)))
        if field_type == "int":
            column = F.coalesce(column, F.lit(MISSING_COUNT)).try_cast("int")
        if isinstance(field_type, str):
            error_conditions[name] = F.isnull(name)
        columns.append(column.alias(name))
    return _with_validation_errors(
        posts.select(*passthrough_cols, *columns), error_conditions
    )


def to_flat_json() -> Column:
    """Serialize a flat record as single-line JSON, including null fields.

    JSON cannot represent non-finite numbers, so such coordinates are written as the strings
    `NaN`, `Infinity` and `-Infinity`.
    """
    return F.to_json(F.struct(*FLAT_COLUMNS), {"ignoreNullFields": "false"})


def to_summary_records(posts: DataFrame) -> DataFrame:
    """Select six scalar fields, `user` and two entity arrays, listing invalid fields in `faults`.

    Null arrays become empty arrays. Only the user's location, url and description are nullable.
    """
    entity_arrays = [
        F.coalesce(f"entities.{name}", F.array()).alias(name)
        for name in ("hashtags", "user_mentions")
    ]
    summaries = posts.select(
        *SUMMARY_POST_FIELDS,
        F.struct(*(f"user.{name}" for name in SUMMARY_USER_FIELDS)).alias("user"),
        F.struct(*entity_arrays).alias("entities"),
    )
    required_user_fields = [
        f"user.{name}"
        for name in SUMMARY_USER_FIELDS
        if name not in _OPTIONAL_USER_FIELDS
    ]
    error_conditions = {
        name: F.isnull(name) for name in (*SUMMARY_POST_FIELDS, *required_user_fields)
    }
    error_conditions["entities.hashtags"] = F.exists(
        "entities.hashtags", lambda tag: tag["text"].isNull()
    )
    error_conditions["entities.user_mentions"] = F.exists(
        "entities.user_mentions",
        lambda mention: reduce(
            or_, (mention[name].isNull() for name in _MENTION_FIELDS)
        ),
    )
    return _with_validation_errors(summaries, error_conditions)


def flatten_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten summaries for tools that only read scalars. Arrays become comma-separated strings."""
    mentions = F.transform(
        "entities.user_mentions",
        lambda mention: F.concat_ws(":", *(mention[name] for name in _MENTION_FIELDS)),
    )
    return summaries.select(
        *SUMMARY_POST_FIELDS,
        *(F.col(f"user.{name}").alias(f"user_{name}") for name in SUMMARY_USER_FIELDS),
        F.array_join("entities.hashtags.text", ",").alias("hashtags"),
        F.array_join(mentions, ",").alias("mentions"),
    )


def explode_hashtags(posts: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return one row per hashtag entity, including duplicates, with its `pos` and raw text."""
    return posts.select(
        *passthrough_cols,
        F.posexplode("entities.hashtags.text").alias("pos", "hashtag"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("faults") == "").drop("faults")


def filter_invalid_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("faults") != "")


def _with_validation_errors(
    records: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    invalid_fields = F.concat_ws(
        ",",
        *(F.when(is_invalid, name) for name, is_invalid in error_conditions.items()),
    )
    return with_column_once(records, "faults", invalid_fields)


def _zero_if_null(coordinate: Column) -> Column:
    return F.coalesce(coordinate, F.lit(0.0))
