"""Hourly post volume forecasts for each tracked term."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.times import HOUR, start_of_day, utc_date, utc_hour
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.matching import match_terms
from postpulse.scratch import materialize

# Half-life of the exponential decay applied to each historical day's weight.
HALF_LIFE_DAYS = 14
# Daily post volume at which a term's own seasonality and the global one have equal weight.
SEASONALITY_PRIOR_WEIGHT = 300

# Percentile weights must be integers. This is the latest day's weight; the minimum is 1.
_WEIGHT_SCALE = 1_000_000


def forecast_volume(posts: DataFrame, terms: DataFrame, day: date) -> DataFrame:
    """Return the forecast and actual post count for each term and hour of `day`.

    The forecast is the term's typical daily volume, distributed across hours by its intraday
    seasonality. Most terms are too sparse to estimate their own seasonality, so it is shrunk toward
    the global profile of all terms. Volume and seasonality are medians across days, since past
    spikes do not predict future ones. Every earlier day with at least one tracked post is included,
    and recent days are weighted more heavily.
    """
    posts_to_date = posts.filter(F.col("received_at") < start_of_day(day, days_later=1))
    age = F.date_diff(F.lit(day), utc_date("received_at"))
    unique_posts = deduplicate_posts(
        posts_to_date, "text", age=age, hour=utc_hour("received_at")
    )
    counts = materialize(
        match_terms(unique_posts, terms).groupBy("term", "age", "hour").count()
    )
    is_past = F.col("age") > 0
    volumes = {
        "own": F.col("count"),
        "common": F.sum("count").over(Window.partitionBy("age", "hour")),
        "daily": F.sum("count").over(Window.partitionBy("term", "age")),
    }
    ages = counts.filter(is_past).agg(F.array_append(F.collect_set("age"), 0)).scalar()
    relative_age = F.col("age") - counts.filter(is_past).agg(F.min("age")).scalar()
    weight = F.when(
        is_past, F.floor(_WEIGHT_SCALE * F.pow(0.5, relative_age / HALF_LIFE_DAYS)) + 1
    )
    medians = (
        counts.filter(is_past)
        .select("term")
        .distinct()
        .withColumn("age", F.explode(ages))
        .withColumn("weight", weight)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(counts, ["term", "age", "hour"], "left")
        .fillna(0)
        .withColumns(volumes)
        .groupBy("term", "hour")
        .agg(
            F.sum(F.when(~is_past, F.col("count"))).alias("actual"),
            *(F.percentile(name, 0.5, F.col("weight")).alias(name) for name in volumes),
        )
    )
    hour_start = F.timestamp_seconds(
        F.unix_seconds(start_of_day(day)) + F.col("hour") * HOUR
    )
    forecast = (F.col("daily") * _hourly_share()).alias("forecast")
    return medians.select("term", hour_start.alias("hour_start"), "actual", forecast)


def _hourly_share() -> Column:
    term_window = Window.partitionBy("term")
    global_share = F.coalesce(
        F.try_divide("common", F.sum("common").over(term_window)), F.lit(1 / 24)
    )
    smoothed_count = F.col("own") + SEASONALITY_PRIOR_WEIGHT * global_share
    return smoothed_count / (F.sum("own").over(term_window) + SEASONALITY_PRIOR_WEIGHT)
