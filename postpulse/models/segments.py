"""Segmentation of active authors by posting behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.words import score_texts
from postpulse.scratch import materialize

_SHARE_FEATURES = ("tag_share", "mention_share", "negative_share")


def segment_authors(
    posts: DataFrame,
    lexicon: DataFrame,
    num_segments: int = 5,
    min_posts: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Cluster authors with k-means on log post count and hashtag, mention and negative post shares.

    Features are standardized first so that they have equal weight.
    """
    authors = materialize(
        build_author_features(posts, lexicon).filter(F.col("posts") >= min_posts)
    )
    features = [F.ln("posts"), *map(F.col, _SHARE_FEATURES)]
    feature_stats = authors.agg(*map(_mean_and_stddev, features)).first()
    if not any(stddev for _, stddev in feature_stats):
        return authors.withColumn("segment", F.lit(0))
    standardized = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    )
    features_df = authors.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def build_author_features(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each author's post count and the shares with hashtags, mentions and a negative score."""
    authored_posts = deduplicate_posts(
        posts,
        "user_id",
        "text",
        tagged=F.array_size("entities.hashtags") > 0,
        addressed=F.array_size("entities.user_mentions.id") > 0,
    ).filter(F.isnotnull("user_id"))
    conditions = F.col("tagged"), F.col("addressed"), F.col("score") < 0
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(_SHARE_FEATURES, conditions, strict=True)
    )
    scored_posts = score_texts(authored_posts, lexicon)
    return scored_posts.groupBy("user_id").agg(F.count("*").alias("posts"), *shares)


def _mean_and_stddev(feature: Column) -> Column:
    has_variance = F.min(feature) < F.max(feature)
    return F.struct(F.avg(feature), F.when(has_variance, F.stddev_pop(feature)))
