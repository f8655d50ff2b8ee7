"""Press analytics: article sentiment and lagged correlation with social post volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import to_decimal
from postpulse.functions.posts import fill_missing_label
from postpulse.functions.text import clean_words
from postpulse.functions.times import HOUR, period_index, utc_date
from postpulse.operators.deliveries import deduplicate_dated_posts
from postpulse.operators.matching import match_terms
from postpulse.operators.words import look_up, score_texts, filter_stop_words
from postpulse.scratch import materialize


def compute_outlet_sentiment(clippings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute net sentiment per 1,000 words and the most negative article by outlet and day."""
    articles = clippings.filter(F.isnotnull("published_at")).select(
        "clipping_id",
        fill_missing_label("outlet").alias("outlet"),
        utc_date("published_at").alias("dt"),
        "body",
    )
    return (
        score_texts(articles, dictionary, "body", decode_entities=True)
        .groupBy("outlet", "dt")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(F.col("score") < 0).alias("negative_articles"),
            F.sum("words").alias("words"),
            F.try_divide(1000 * F.sum("score"), F.sum("words")).alias("tone"),
            F.avg("valence").alias("mean_valence"),
            F.min(F.struct("score", "clipping_id"))["clipping_id"].alias(
                "worst_clipping_id"
            ),
        )
    )


def extract_subject_contexts(
    clippings: DataFrame,
    dictionary: DataFrame,
    subjects: Sequence[str],
    context_size: int = 5,
) -> DataFrame:
    """Return each subject mention with `context_size` words on either side and their net polarity.

    Long articles cover many topics, so local context is more informative than the overall score.
    """

    def extract_mention(word: Column, pos: Column) -> Column:
        left_size = F.least(pos, F.lit(context_size))
        context = F.slice("words", pos - left_size + 1, left_size + 1 + context_size)
        mention = F.struct(
            pos.alias("pos"), word.alias("subject"), context.alias("nearby")
        )
        return F.when(word.isin(*subjects), mention)

    stop_words = dictionary.filter("stop").select(F.col("palavra").alias("word"))
    body_words = clean_words(F.col("body"), decode_entities=True).alias("words")
    word_rows = (
        filter_stop_words(
            clippings.select("clipping_id", body_words), "words", stop_words
        )
        .select(
            "clipping_id",
            F.inline(F.array_compact(F.transform("words", extract_mention))),
        )
        .select("*", F.posexplode("nearby").alias("place", "palavra"))
    )
    is_subject = F.col("place") == F.least("pos", F.lit(context_size))
    return (
        look_up(word_rows, dictionary)
        .groupBy(
            "clipping_id",
            "pos",
            "subject",
            F.array_join("nearby", " ").alias("context"),
        )
        .agg(
            F.sum(F.when(is_subject, 0).otherwise(F.col("polarity")))
            .cast("int")
            .alias("score")
        )
    )


def compute_lag_correlations(
    posts: DataFrame, clippings: DataFrame, terms: DataFrame, max_lag_hours: int = 12
) -> DataFrame:
    """Correlate hourly post counts with headline counts `lag_hours` later, per term and lag.

    The time range runs from the hour of the first post to that of the last. Empty hours count as
    zeros but contribute nothing to the correlation sums, so no rows are generated for them.
    """
    hour = F.col("hour")
    lag = F.col("lag_hours")
    is_press = F.col("is_press")
    hourly_counts = materialize(_count_hourly_matches(posts, clippings, terms))
    bounds = (
        hourly_counts.filter(F.isnull("term")).agg(F.min(hour), F.max(hour)).first()
    )
    first_hour, last_hour = (F.lit(bound).cast("bigint") for bound in bounds)
    aligned = (
        hourly_counts.filter(F.isnotnull("term") & hour.between(first_hour, last_hour))
        .withColumn(
            "lag_hours",
            F.explode(F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours))),
        )
        .groupBy(
            "term", lag, F.when(is_press, hour - lag).otherwise(hour).alias("hour")
        )
        .agg(
            F.sum(F.when(~is_press, F.col("count"))).alias("social"),
            F.sum(F.when(is_press, F.col("count"))).alias("press"),
        )
    )
    both_in_range = hour.between(first_hour, last_hour) & (hour + lag).between(
        first_hour, last_hour
    )
    x, y = (
        F.zeroifnull(F.when(both_in_range, F.col(source)))
        for source in ("social", "press")
    )
    overlap_hours = F.greatest(last_hour - first_hour + 1 - F.abs(lag), F.lit(0))
    return (
        aligned.groupBy("term", lag)
        .agg(
            overlap_hours.alias("hours"),
            _pearson_correlation(x, y, overlap_hours).alias("correlation"),
            (F.least(F.count("social"), F.count("press")) > 0).alias("in_both"),
        )
        .filter("in_both")
        .drop("in_both")
    )


def _count_hourly_matches(
    posts: DataFrame, clippings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count posts and headlines per term and hour. Rows with a null term count all posts."""
    social = deduplicate_dated_posts(posts, "text").select(
        period_index("posted_at", HOUR).alias("hour"),
        F.lit(False).alias("is_press"),
        "text",
    )
    press = clippings.select(period_index("published_at", HOUR), F.lit(True), "title")
    matches = match_terms(social.union(press), terms)
    combined = matches.unionByName(social.drop("text"), allowMissingColumns=True)
    return combined.groupBy("term", "hour", "is_press").count()


def _pearson_correlation(x: Column, y: Column, n: Column) -> Column:
    """Compute the Pearson correlation over `n` pairs of counts, treating missing rows as zeros.

    The sums are exact, so a constant series has exactly zero variance and returns null.
    """

    def scaled_cov(a: Column, b: Column) -> Column:
        return (
            n * F.sum(to_decimal(a) * to_decimal(b))
            - to_decimal(F.sum(a)) * to_decimal(F.sum(b))
        ).cast("double")

    return F.try_divide(scaled_cov(x, y), F.sqrt(scaled_cov(x, x) * scaled_cov(y, y)))
