"""Post sentiment scores, and aggregates by period, term, hashtag, account and location.

`posts` is always the delivery-level archive, which is deduplicated so each post counts once.
`dictionary` comes from `postpulse.operators.words.build_dictionary`.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numbers import to_decimal
from postpulse.functions.posts import (
    is_located,
    latitude,
    longitude,
    mentioned_accounts,
)
from postpulse.functions.text import clean_words
from postpulse.functions.times import HOUR, period_index, utc_date, utc_hour
from postpulse.operators.deliveries import deduplicate_dated_posts, deduplicate_posts
from postpulse.operators.matching import match_terms
from postpulse.operators.pairs import extract_tag_lists
from postpulse.operators.words import look_up, explode_rated_words, score_texts

NEGATORS = ("nao", "nunca", "nem", "sem")
NEUTRAL_RATING = 5


def score_posts(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute word counts, sentiment score, valence and arousal for every post."""
    return score_texts(deduplicate_posts(posts, "user_id", "text"), dictionary)


def score_posts_with_negation(
    posts: DataFrame,
    dictionary: DataFrame,
    negators: Sequence[str] = NEGATORS,
    negation_scope: int = 3,
) -> DataFrame:
    """Compute each post's sentiment score with and without negation handling.

    Polarity is inverted for the `negation_scope` words after a negator. Stop words score zero but
    keep their positions, since most negators are stop words.
    """

    def flag_negation(word: Column, pos: Column) -> Column:
        negator_checks = (
            F.get("tokens", pos - offset).isin(*negators)
            for offset in range(1, negation_scope + 1)
        )
        return F.struct(
            word.alias("palavra"), reduce(or_, negator_checks).alias("negated")
        )

    word_rows = (
        deduplicate_posts(posts, "text")
        .select("id", clean_words(F.col("text")).alias("tokens"))
        .select("id", F.inline_outer(F.transform("tokens", flag_negation)))
    )
    polarity = F.col("polarity")
    is_negated = F.col("negated")
    return (
        look_up(word_rows, dictionary)
        .groupBy("id")
        .agg(
            F.sum(polarity).alias("plain_score"),
            F.count_if(is_negated & (polarity != 0)).alias("negated_words"),
            F.sum(F.when(is_negated, -polarity).otherwise(polarity)).alias(
                "adjusted_score"
            ),
        )
    )


def aggregate_by_period(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Roll up post volume, author counts and sentiment by posting hour, by day and overall."""
    scored = score_texts(deduplicate_dated_posts(posts, "user_id", "text"), dictionary)
    periods = scored.withColumns(
        {"day": utc_date("posted_at"), "hour": utc_hour("posted_at")}
    )
    totals = periods.rollup("day", "hour").agg(
        F.count("*").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        *_sentiment_counts(),
        F.avg("score").alias("mean_score"),
        F.avg("valence").alias("mean_valence"),
    )
    level = (
        F.when(F.isnull("day"), "all").when(F.isnull("hour"), "day").otherwise("hour")
    )
    day = F.coalesce(F.col("day").cast("string"), F.lit("all"))
    period = F.concat_ws(" ", day, F.lpad(F.col("hour").cast("string"), 2, "0"))
    return totals.select(level.alias("level"), period.alias("period"), "*").drop(
        "day", "hour"
    )


def aggregate_by_term_and_day(
    posts: DataFrame, dictionary: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute each term's daily volume, share of voice, sentiment and day-over-day change."""
    matches = _score_term_matches(
        deduplicate_dated_posts(posts, "user_id", "text"), dictionary, terms
    )
    daily = matches.groupBy("term", utc_date("posted_at").alias("dt")).agg(
        F.count("*").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.count_if(F.col("nth_term") == 0).alias("posts_counted_once"),
        F.count_if(F.col("score") < 0).alias("negative_posts"),
        F.avg("score").alias("mean_score"),
    )
    daily_matched_posts = F.sum("posts_counted_once").over(Window.partitionBy("dt"))
    previous_day_window = (
        Window.partitionBy("term").orderBy(F.unix_date("dt")).rangeBetween(-1, -1)
    )
    return daily.select(
        "term",
        "dt",
        "posts",
        "authors",
        (F.col("posts") / daily_matched_posts).alias("share_of_voice"),
        "negative_posts",
        "mean_score",
        (F.col("posts") - F.zeroifnull(F.sum("posts").over(previous_day_window))).alias(
            "posts_change"
        ),
    )


def detect_sentiment_shifts(
    posts: DataFrame,
    dictionary: DataFrame,
    terms: DataFrame,
    baseline_hours: int = 24,
    min_posts: int = 5,
    min_baseline_posts: int = 10,
    min_increase: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Find hours when a term's negative share is at least `min_increase` above its baseline.

    The baseline is the share of negative posts over the preceding `baseline_hours` hours.
    """
    matches = _score_term_matches(
        deduplicate_dated_posts(posts, "text"), dictionary, terms
    )
    hourly = matches.groupBy("term", period_index("posted_at", HOUR).alias("hour")).agg(
        F.count("*").alias("posts"), F.count_if(F.col("score") < 0).alias("negative")
    )
    baseline_window = (
        Window.partitionBy("term").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly.withColumns(
        {
            "base_posts": F.sum("posts").over(baseline_window),
            "base_negative": F.sum("negative").over(baseline_window),
        }
    )
    # Keep the increase as a ratio of integers, so an increase of exactly `min_increase` qualifies.
    numerator = to_decimal("negative") * to_decimal("base_posts") - to_decimal(
        "base_negative"
    ) * to_decimal("posts")
    denominator = to_decimal("posts") * to_decimal("base_posts")
    return with_baseline.filter(
        (F.col("posts") >= min_posts)
        & (F.col("base_posts") >= min_baseline_posts)
        & (numerator * min_increase.denominator >= denominator * min_increase.numerator)
    ).select(
        "term",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "posts",
        (F.col("negative") / F.col("posts")).alias("negative_share"),
        "base_posts",
        (F.col("base_negative") / F.col("base_posts")).alias("base_share"),
    )


def aggregate_by_hashtag(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute each hashtag's mean score, follower-weighted mean score and polarization."""
    followers = F.greatest("user.followers_count", F.lit(0)).cast("double")
    totals = (
        score_texts(extract_tag_lists(posts, "text", audience=followers), dictionary)
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(
            F.count("*").alias("posts"),
            *_sentiment_counts(),
            F.avg("score").alias("mean_score"),
            F.try_divide(
                F.sum(F.col("score") * F.col("audience")), F.sum("audience")
            ).alias("weighted_score"),
        )
    )
    polarity_counts = F.col("positive_posts"), F.col("negative_posts")
    return totals.withColumn(
        "division",
        F.try_divide(
            2 * F.least(*polarity_counts), polarity_counts[0] + polarity_counts[1]
        ),
    )


def aggregate_by_account(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the sentiment of each account's own posts and of others' posts that mention it."""
    authored_posts = deduplicate_posts(
        posts, "text", author=F.col("user.id"), mentioned=mentioned_accounts()
    ).filter(F.isnotnull("author"))
    account_ids = F.array_append(F.coalesce("mentioned", F.array()), F.col("author"))
    is_author = F.col("account_id") == F.col("author")
    score = F.col("score")
    return (
        score_texts(authored_posts, dictionary)
        .withColumn("account_id", F.explode(account_ids))
        .groupBy("account_id")
        .agg(
            F.count_if(is_author).alias("written_posts"),
            F.avg(F.when(is_author, score)).alias("written_score"),
            F.count_if(~is_author).alias("mention_posts"),
            F.avg(F.when(~is_author, score)).alias("mention_score"),
            F.count_distinct(F.when(~is_author & (score < 0), F.col("author"))).alias(
                "critics"
            ),
        )
    )


def aggregate_by_grid_cell(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Aggregate sentiment per one-degree grid cell and over each cell's 3x3 neighbourhood."""
    cell_coords = {
        "lat": F.floor(latitude()).cast("int"),
        "lon": F.floor(longitude()).cast("int"),
    }
    lat, lon = map(F.col, cell_coords)
    geotagged_posts = deduplicate_posts(
        posts, "user_id", "text", only=is_located(), **cell_coords
    )
    cells = (
        score_texts(geotagged_posts, dictionary)
        .groupBy(lat, lon)
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
            F.sum("score").alias("score"),
        )
    )
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    exploded_cells = cells.withColumn("north", F.explode(offsets)).withColumn(
        "east", F.explode(offsets)
    )
    is_centre = (F.col("north") == 0) & (F.col("east") == 0)
    neighbourhoods = exploded_cells.groupBy(
        (lat + F.col("north")).alias("cell_lat"),
        (lon + F.col("east")).alias("cell_lon"),
    ).agg(
        F.max(F.when(is_centre, F.col("posts"))).alias("posts"),
        F.max(F.when(is_centre, F.col("authors"))).alias("authors"),
        F.max(F.when(is_centre, F.col("score") / F.col("posts"))).alias("mean_score"),
        F.sum("posts").alias("area_posts"),
        (F.sum("score") / F.sum("posts")).alias("area_score"),
    )
    return neighbourhoods.filter(F.isnotnull("posts"))


def aggregate_affect_by_local_hour(
    posts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compute mean valence, mean arousal and word counts per quadrant by author's local hour."""
    utc_offset = F.col("user.utc_offset")
    posts_with_offset = deduplicate_dated_posts(
        posts, "text", only=utc_offset.isNotNull(), offset=utc_offset
    )
    local_time = F.timestamp_seconds(F.unix_seconds("posted_at") + F.col("offset"))
    texts = posts_with_offset.select(utc_hour(local_time).alias("local_hour"), "text")
    high_valence = F.col("valence") >= NEUTRAL_RATING
    high_arousal = F.col("arousal") >= NEUTRAL_RATING
    return (
        explode_rated_words(texts, dictionary)
        .filter(F.isnotnull("valence") & F.isnotnull("arousal"))
        .groupBy("local_hour")
        .agg(
            F.count("*").alias("rated_words"),
            F.avg("valence").alias("valence"),
            F.avg("arousal").alias("arousal"),
            F.count_if(high_valence & high_arousal).alias("excited"),
            F.count_if(high_valence & ~high_arousal).alias("calm"),
            F.count_if(~high_valence & high_arousal).alias("angry"),
            F.count_if(~high_valence & ~high_arousal).alias("sad"),
        )
    )


def _score_term_matches(
    deduped_posts: DataFrame, dictionary: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return one row per post and matching term, with the post's score and the match index.

    Grouping the matches reuses the existing partitioning of `deduped_posts` by id, and only
    matching posts are scored, so the posts are scanned once with no additional shuffle.
    """
    matches = match_terms(
        deduped_posts.withColumn("searched", F.col("text")), terms, "searched"
    )
    matched_posts = matches.groupBy(deduped_posts.columns).agg(
        F.collect_list("term").alias("terms")
    )
    scored = score_texts(matched_posts, dictionary)
    return scored.select("*", F.posexplode("terms").alias("nth_term", "term"))


def _sentiment_counts() -> tuple[Column, Column]:
    return (
        F.count_if(F.col("score") > 0).alias("positive_posts"),
        F.count_if(F.col("score") < 0).alias("negative_posts"),
    )
