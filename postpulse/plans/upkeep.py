"""Table and lexicon maintenance, plus data quality checks on their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics import quality, tracking
from postpulse.jobs import compliance, curation
from postpulse.jobs.exports import validate_posts
from postpulse.jobs.geocoding import geocode
from postpulse.jobs.profiles import ProfileTable
from postpulse.jobs.unification import unify_feeds
from postpulse.jobs.word_tables import backfill_words
from postpulse.operators.lexicons import apply_edits, union_lexicons, audit_lexicons
from postpulse.operators.words import build_dictionary
from postpulse.plans import inputs
from postpulse.scratch import new_scratch_path
from postpulse.sinks.tables import VersionedTable
from postpulse.sources.lookups import LookupReleases
from postpulse.sources.tables import read_table


def sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the word-level sentiment table from the archive, partitioned by post date."""
    posts = read_table(spark, data_dir, "posts")
    return backfill_words(
        posts, inputs.load_lookups(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def apply_compliance_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive, then apply post deletion and location scrub notices."""
    archive = VersionedTable(spark, new_scratch_path(spark, "archive"))
    compliance.store_archive(read_table(spark, data_dir, "posts"), archive)
    compliance.apply_notices(archive, read_table(spark, data_dir, "notices"))
    return archive.read().drop("dt")


def unify_post_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive, the raw capture and the Avro topic into one table of posts."""
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("posts", "raw_messages", "topic_records")
    )
    return unify_feeds(*feeds, new_scratch_path(spark, "unified"))


def geocode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from geotagged posts with the same profile location."""
    places_table = VersionedTable(spark, new_scratch_path(spark, "places"))
    return geocode(read_table(spark, data_dir, "posts"), places_table)


def upsert_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest profile from posts, one ingestion date at a time."""
    profiles_table = ProfileTable(spark, new_scratch_path(spark, "profiles"))
    profiles_table.load_by_day(read_table(spark, data_dir, "posts"))
    return profiles_table.read()


def merge_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stop words and lexicons with curator edits applied."""
    releases = LookupReleases(spark, new_scratch_path(spark, "lists"))
    edits = read_table(spark, data_dir, "lexicon_edits")
    curation.publish_edits(inputs.load_lookups(spark, data_dir), edits, releases)
    return union_lexicons(releases.read(spark))


def rescore_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store post scores, rescore with curator edits applied, and return the changed scores."""
    posts = read_table(spark, data_dir, "posts")
    edits = read_table(spark, data_dir, "lexicon_edits")
    edited_lookups = apply_edits(inputs.load_lookups(spark, data_dir), edits)
    old_dictionary = inputs.dictionary(spark, data_dir)
    new_dictionary = build_dictionary(
        edited_lookups.stop_words, edited_lookups.polarity
    )
    scores_table = VersionedTable(spark, new_scratch_path(spark, "scores"))
    curation.store_scores(posts, old_dictionary, scores_table)
    return curation.rescore(posts, old_dictionary, new_dictionary, scores_table)


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lexicon entries that are unmatchable, cause join fan-out or have missing scores."""
    return audit_lexicons(inputs.load_lookups(spark, data_dir))


def post_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by rule and ingestion date."""
    posts = read_table(spark, data_dir, "posts")
    return validate_posts(posts, new_scratch_path(spark, "failing"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, rate-limited and malformed messages per connection and hour."""
    return quality.compute_feed_health(
        read_table(spark, data_dir, "raw_messages", spread=True)
    )


def client_language_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of post counts by client application, post language and author language."""
    return quality.build_client_language_cube(read_table(spark, data_dir, "posts"))


def tracked_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tracked term's matches and the collected posts that only it matches."""
    return tracking.compute_term_yield(
        read_table(spark, data_dir, "posts"), inputs.terms(spark, data_dir)
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the fields in raw post payloads and the declared schema."""
    return tracking.detect_schema_drift(
        read_table(spark, data_dir, "raw_messages", spread=True)
    )
