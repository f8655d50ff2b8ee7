"""Propose and publish lexicon edits, and update stored scores to match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.analytics.vocabulary import propose_polarities, proposals_to_lexicon
from postpulse.functions.text import clean_words
from postpulse.models.affect import predict_ratings, predictions_as_lexicon
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.lexicons import apply_edits, is_valid_edit
from postpulse.operators.words import Lookups, score_texts
from postpulse.scratch import Scratch, materialize
from postpulse.sinks.tables import VersionedTable
from postpulse.sources.lookups import LookupReleases


def publish_edits(lookups: Lookups, edits: DataFrame, releases: LookupReleases) -> None:
    """Publish the lookups with valid edits applied, storing invalid edits alongside the release."""
    releases.publish(
        apply_edits(lookups, edits), invalid_edits=edits.filter(~is_valid_edit())
    )


def store_scores(
    posts: DataFrame, dictionary: DataFrame, scores: VersionedTable
) -> None:
    """Score every post and overwrite the `scores` table."""
    scores.replace(
        score_texts(deduplicate_posts(posts, "text"), dictionary).select("id", "score")
    )


def rescore(
    posts: DataFrame,
    old_dictionary: DataFrame,
    new_dictionary: DataFrame,
    scores: VersionedTable,
) -> DataFrame:
    """Merge the scores affected by a dictionary change into `scores`, and return the changes.

    Only posts containing a word whose effective polarity changed are compared with the table. Their
    scores are recomputed in full rather than adjusted by a delta, so the job is idempotent.
    """

    def select_polarities(dictionary: DataFrame, name: str) -> DataFrame:
        scored_words = dictionary.filter(~F.col("stop") & (F.col("polarity") != 0))
        return scored_words.select("palavra", F.col("polarity").alias(name))

    polarities = (
        select_polarities(old_dictionary, "old")
        .unionByName(select_polarities(new_dictionary, "new"), allowMissingColumns=True)
        .groupBy("palavra")
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in ("old", "new")))
    )
    is_edited = F.col("old") != F.col("new")
    with Scratch() as scratch:
        changes = materialize(
            deduplicate_posts(posts, "text")
            .select("id", F.explode(clean_words(F.col("text"))).alias("palavra"))
            .join(scratch.materialize(polarities), "palavra")
            .groupBy("id")
            .agg(F.sum("new").alias("new_score"), F.bool_or(is_edited).alias("hit"))
            .filter("hit")
            .join(scores.read(), "id")
            .filter(F.col("score") != F.col("new_score"))
            .select("id", F.col("score").alias("old_score"), "new_score")
        )
    merged = scores.read().join(changes, "id", "left")
    scores.replace(merged.select("id", F.coalesce("new_score", "score").alias("score")))
    return changes.withColumn("flipped", F.signum("old_score") != F.signum("new_score"))


def write_polarity_proposals(
    posts: DataFrame, dictionary: DataFrame, output: str
) -> DataFrame:
    """Write proposed polarity entries for curator review, and return their supporting evidence."""
    proposals = propose_polarities(posts, dictionary)
    proposals_to_lexicon(proposals).write.parquet(output)
    return proposals


def write_predicted_ratings(
    posts: DataFrame, dictionary: DataFrame, output: str
) -> DataFrame:
    """Write predicted affect entries for unrated words, and return predictions for all words."""
    predictions = predict_ratings(posts, dictionary)
    predictions_as_lexicon(predictions).write.parquet(output)
    return predictions
