"""Data quality reports: delivery validation, feed health and language filter coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.posts import latitude, longitude, fill_missing_label, posted_at
from postpulse.functions.text import strip_tags
from postpulse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
    utc_date,
)
from postpulse.operators.columns import with_column_once
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.joins import with_join_hint
from postpulse.operators.messages import parse_messages
from postpulse.schemas import MAX_COUNT
from postpulse.scratch import materialize

LATE_THRESHOLD_SECONDS = 10 * MINUTE
REDELIVERED = "redelivered"
ALL = "(all)"


def build_row_checks() -> dict[str, Column]:
    """Return row-level checks on a delivery and its `posted_at`. Each is true when it fails."""
    delay_micros = micros_between("posted_at", "received_at")
    is_valid_point = (
        (F.array_size("coordinates.coordinates") == 2)
        & longitude().between(-180, 180)
        & latitude().between(-90, 90)
    )
    return {
        "no_text": F.isnull("text") | (F.trim("text") == ""),
        "no_author": F.isnull("user.id"),
        "bad_date": F.isnull("posted_at"),
        "late": delay_micros > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND,
        "early": delay_micros < 0,
        "bad_point": F.isnotnull("coordinates") & ~is_valid_point.eqNullSafe(True),
        "bad_followers": ~F.col("user.followers_count").between(0, MAX_COUNT),
    }


def find_invalid_deliveries(posts: DataFrame) -> DataFrame:
    """Return deliveries that fail validation, with the failed `rules` and the number of `copies`.

    Every delivery of a post after the first is flagged as `redelivered`. Exact duplicates of the
    first are indistinguishable, so they are reported as one row for the original and one for all
    the duplicates. Every row retains its full payload.
    """
    checks = (F.when(condition, rule) for rule, condition in build_row_checks().items())
    timestamped_posts = posts.withColumn("posted_at", posted_at())
    rules = F.col("rules")
    payload = F.struct(*posts.drop("id", "received_at").columns)
    duplicate_ids = materialize(
        posts.groupBy("id")
        .agg(F.min("received_at").alias("first_at"), F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
        .drop("deliveries")
    )
    candidates = materialize(
        with_column_once(timestamped_posts, "rules", F.array_compact(F.array(*checks)))
        .select("id", "received_at", payload.alias("contents"), rules)
        .join(with_join_hint(duplicate_ids), "id", "left")
        .filter((F.size(rules) > 0) | F.isnotnull("first_at"))
    )
    row = F.struct("id", "received_at", "contents", rules).alias("row")
    is_earliest_duplicate = F.col("received_at").eqNullSafe(F.col("first_at"))
    individual_deliveries = candidates.filter(~is_earliest_duplicate).select(
        row, F.isnotnull("first_at").alias("is_repeat"), F.lit(1).alias("copies")
    )
    original_and_duplicates = F.stack(
        F.lit(2), F.lit(False), F.expr("1L"), F.lit(True), F.col("n") - 1
    )
    grouped_deliveries = (
        candidates.filter(is_earliest_duplicate)
        .groupBy("id")
        .agg(F.any_value(row).alias("row"), F.count("*").alias("n"))
        .select("row", original_and_duplicates.alias("is_repeat", "copies"))
    )
    failed_rules = F.when(
        F.col("is_repeat"), F.array_append(rules, REDELIVERED)
    ).otherwise(rules)
    return (
        individual_deliveries.union(grouped_deliveries)
        .select("row.*", "is_repeat", "copies")
        .select(
            "id", "received_at", "contents.*", failed_rules.alias("rules"), "copies"
        )
        .filter((F.size(rules) > 0) & (F.col("copies") > 0))
    )


def build_validation_report(
    posts: DataFrame, invalid_deliveries: DataFrame
) -> DataFrame:
    """Count checked and failed deliveries per arrival date and rule, even with zero failures."""
    received_date = utc_date("received_at").alias("dt")
    failure_counts = (
        invalid_deliveries.select(
            received_date, F.explode("rules").alias("rule"), "copies"
        )
        .groupBy("dt", "rule")
        .agg(F.sum("copies").alias("failed"))
    )
    return (
        posts.groupBy(received_date)
        .agg(F.count("*").alias("checked"))
        .withColumn("rule", F.explode(F.lit([*build_row_checks(), REDELIVERED])))
        .join(failure_counts, ["dt", "rule"], "left")
        .select("dt", "rule", "checked", F.zeroifnull("failed").alias("failed"))
    )


def compute_feed_health(raw_messages: DataFrame) -> DataFrame:
    """Compute message counts by type and the share of posts delivered, per connection and hour.

    Limit notices carry a cumulative total and may arrive out of order, so the number of posts
    withheld in an hour is the increase in the running maximum of that total.
    """
    kind = F.col("kind")
    cumulative_withheld = F.greatest(
        F.when(kind == "limit", F.col("message.limit.track")), F.lit(0)
    )
    hourly = (
        parse_messages(raw_messages, post_fields=())
        .groupBy("connection_id", period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(kind == "status").alias("statuses"),
            F.count_if(kind == "malformed").alias("malformed"),
            F.count_if(kind == "warning").alias("warnings"),
            F.count_if(kind == "disconnect").alias("disconnects"),
            F.max(cumulative_withheld).alias("total"),
        )
    )
    hourly_window = Window.partitionBy("connection_id").orderBy("hour_start")
    previous_max = F.max("total").over(
        hourly_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    withheld = F.greatest(F.col("total") - F.zeroifnull(previous_max), F.lit(0))
    total_posts = F.col("statuses").cast("double") + F.col("withheld")
    return (
        hourly.withColumn("withheld", withheld)
        .withColumn("delivered_share", F.try_divide("statuses", total_posts))
        .drop("total")
    )


def build_client_language_cube(posts: DataFrame) -> DataFrame:
    """Build a cube of post and author counts by client, post language and author language."""
    source_cols = {
        "client": strip_tags(F.col("source")),
        "post_lang": F.col("lang"),
        "author_lang": F.col("user.lang"),
    }
    dimensions = {
        name: fill_missing_label(F.nullif(value, F.lit("")))
        for name, value in source_cols.items()
    }
    # Pre-aggregate by author, because the cube expands each input row into eight grouping sets.
    per_author = (
        deduplicate_posts(posts, "user_id", **dimensions)
        .groupBy(*dimensions, "user_id")
        .count()
    )
    cube = materialize(
        per_author.cube(*dimensions).agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
        )
    )
    return cube.select(
        "rolled_up",
        *(F.coalesce(name, F.lit(ALL)).alias(name) for name in dimensions),
        "posts",
        "authors",
        (F.col("posts") / cube.agg(F.max("posts")).scalar()).alias("share"),
    )
