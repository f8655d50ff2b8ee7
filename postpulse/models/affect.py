"""Affect lexicon expansion: predict a word's ratings from the words it co-occurs with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.analytics.sentiment import NEUTRAL_RATING
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.words import AFFECT_SCORES, explode_rated_words
from postpulse.scratch import materialize

FOLDS = 5
LOWEST_RATING, HIGHEST_RATING = 1.0, 9.0

_SCALES = ("valence", "arousal")
# Pseudocount of neutral neighbours added to every word to stabilize estimates for rare words.
_NEUTRAL_PRIOR_WEIGHT = 10


def predict_ratings(
    posts: DataFrame, lexicon: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Predict valence and arousal for every word that appears in at least `min_posts` posts.

    A word's context feature is the mean rating of the words it co-occurs with, and a linear
    regression maps that feature to a rating. Words are hashed into cross-validation folds, and each
    fold's features and regression use only the other folds. No prediction depends on the word's own
    rating, so accuracy can be measured on the rated words without target leakage.
    """
    totals = materialize(
        _neighbour_totals(posts, lexicon).filter(F.col("posts") >= min_posts)
    )
    features = totals.withColumn(
        "held_out", F.explode(F.lit(list(range(FOLDS))))
    ).withColumns({scale: _context_feature(scale) for scale in _SCALES})
    is_held_out = F.col("held_out") == _fold()
    coefficients = (
        features.filter(~is_held_out)
        .groupBy("held_out")
        .agg(*map(_fit_linear_regression, _SCALES))
    )
    return (
        features.filter(is_held_out)
        .join(F.broadcast(coefficients), "held_out", "left")  # One row per fold.
        .select(
            "palavra",
            "posts",
            "known_valence",
            "known_arousal",
            *map(_predict_rating, _SCALES),
        )
    )


def predictions_as_lexicon(predictions: DataFrame) -> DataFrame:
    """Return the predictions for unrated words in the affect lexicon's schema."""
    unrated = predictions.filter(F.isnull("known_valence") & F.isnull("known_arousal"))
    return unrated.select("palavra", *_SCALES).toDF("palavra", *AFFECT_SCORES)


def _neighbour_totals(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sum and count the rating deviations from neutral in each word's posts, by scale and fold."""
    post_window = Window.partitionBy("id")
    per_post = {}
    for scale in _SCALES:
        for fold in range(FOLDS):
            deviation = F.when(F.col("fold") == fold, F.col(scale) - NEUTRAL_RATING)
            per_post[f"{scale}_sum_{fold}"] = F.sum(deviation).over(post_window)
            per_post[f"{scale}_count_{fold}"] = F.count(deviation).over(post_window)
    return (
        explode_rated_words(deduplicate_posts(posts, "text"), lexicon, distinct=True)
        .withColumn("fold", _fold())
        .withColumns(per_post)
        .groupBy("palavra")
        .agg(
            F.count("*").alias("posts"),
            *(F.max(scale).alias(f"known_{scale}") for scale in _SCALES),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in per_post),
        )
    )


def _fold() -> Column:
    return F.pmod(F.xxhash64("palavra"), FOLDS)


def _context_feature(scale: str) -> Column:
    """Return the smoothed mean deviation from neutral of co-occurring words.

    Excludes the word's own fold and the held-out fold.
    """

    def sum_other_folds(metric: str) -> Column:
        return sum(
            F.when(F.lit(fold).isin(_fold(), F.col("held_out")), 0).otherwise(
                F.col(f"{scale}_{metric}_{fold}")
            )
            for fold in range(FOLDS)
        )

    return sum_other_folds("sum") / (sum_other_folds("count") + _NEUTRAL_PRIOR_WEIGHT)


def _fit_linear_regression(scale: str) -> Column:
    slope, intercept = (
        fit(f"known_{scale}", scale) for fit in (F.regr_slope, F.regr_intercept)
    )
    return F.struct(slope.alias("slope"), intercept.alias("intercept")).alias(
        f"{scale}_line"
    )


def _predict_rating(scale: str) -> Column:
    coefficients = F.col(f"{scale}_line")
    context = F.col(scale)
    rating = F.coalesce(
        coefficients["intercept"] + coefficients["slope"] * context,
        NEUTRAL_RATING + context,
    )
    return F.least(
        F.greatest(rating, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    ).alias(scale)
