"""Queries that train and apply machine learning models on the stored posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs.curation import write_predicted_ratings
from postpulse.models.classifier import train_and_predict
from postpulse.models.forecast import forecast_volume
from postpulse.models.recommendations import recommend_tags
from postpulse.models.segments import segment_authors
from postpulse.models.suggestions import suggest_terms
from postpulse.models.topics import daily_topics
from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.sources.tables import read_table

TRAINING_CUTOFF = date(2024, 3, 2)
FORECAST_DAY = date(2024, 3, 3)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, as_of: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a sentiment classifier on human labels and score posts received on or after `as_of`."""
    return train_and_predict(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "post_labels"),
        read_table(spark, data_dir, "stop_words"),
        as_of,
        new_scratch_path(spark, "classifier"),
    )


def predict_word_affect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict valence and arousal for each frequent word from its usage in posts."""
    return write_predicted_ratings(
        read_table(spark, data_dir, "posts"),
        inputs.dictionary(spark, data_dir, polarity=False, affect=True),
        new_scratch_path(spark, "ratings"),
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active authors into five segments by posting behavior."""
    posts = read_table(spark, data_dir, "posts")
    return segment_authors(posts, inputs.dictionary(spark, data_dir))


def recommend_hashtags(
    spark: SparkSession, data_dir: str, as_of: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which hashtags each author will start using on or after `as_of`."""
    return recommend_tags(read_table(spark, data_dir, "posts"), as_of)


def forecast_term_volume(
    spark: SparkSession, data_dir: str, as_of: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each tracked term's hourly incoming post volume for the `as_of` date."""
    posts = read_table(spark, data_dir, "posts")
    return forecast_volume(posts, inputs.terms(spark, data_dir), as_of)


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's top words, daily volume and sentiment."""
    posts = read_table(spark, data_dir, "posts")
    return daily_topics(posts, inputs.dictionary(spark, data_dir))


def suggest_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words and hashtags that appear in similar contexts to the tracked terms."""
    return suggest_terms(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "stop_words"),
        inputs.terms(spark, data_dir),
    )
