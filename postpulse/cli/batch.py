"""Subcommands that run a batch job or a predefined query."""

from __future__ import annotations

import inspect
import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.cli.options import (
    TIME_OPTIONS,
    LANGUAGE_OPTION,
    LOOKUP_OPTIONS,
    command,
    resolve_lookup_source,
    optional_option,
    required_option,
)
from postpulse.jobs import compliance, curation, dumps, unification, word_tables
from postpulse.jobs.profiles import ProfileTable
from postpulse.operators.lexicons import apply_edits
from postpulse.operators.words import build_dictionary
from postpulse.plans.catalog import all_queries
from postpulse.sinks.tables import VersionedTable
from postpulse.sources.lookups import LookupReleases

_POSTS_OPTION = required_option("--posts", "Parquet table of post deliveries")
_EDITS_OPTION = required_option("--edits", "Parquet log of edits to the lists")
_TABLE_OPTION = required_option("--table", "folder of the versioned table")
_OUTPUT_OPTION = required_option("--output", "folder for the job's versioned tables")

log = logging.getLogger(__name__)


@command(
    (
        "name",
        {"choices": list(all_queries()), "metavar": "NAME", "help": "see list-queries"},
    ),
    required_option(
        "--data", "folder with a <name>.parquet for each table that the query reads"
    ),
    optional_option(
        "--output",
        "new Parquet folder for the result; without it, the first rows are shown",
    ),
    optional_option(
        "--as-of",
        "first date that a model must not learn from",
        type=date.fromisoformat,
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    query_fn = all_queries()[args.name]
    if args.as_of and "as_of" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{args.name} takes no --as-of.")
    result = (
        query_fn(spark, args.data, args.as_of)
        if args.as_of
        else query_fn(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


@command()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries and what each is for."""
    for name, query_fn in all_queries().items():
        print(f"{name:28}{query_fn.__doc__}")


@command(
    required_option("--input", "any Parquet table"),
    required_option("--text-column", "the column to annotate"),
    required_option("--output", "folder to write under, by date and hour of the run"),
    *LOOKUP_OPTIONS,
)
def annotate(spark: SparkSession, args: Namespace) -> None:
    """Annotate the words of a text column with polarity, valence and arousal."""
    df = spark.read.parquet(args.input)
    lookups = resolve_lookup_source(spark, args).read(spark)
    word_tables.annotate_table(df, args.text_column, lookups, args.output)


@command(
    _POSTS_OPTION,
    required_option("--output", "folder of the word table"),
    *LOOKUP_OPTIONS,
    LANGUAGE_OPTION,
    optional_option(
        "--first-date", "first posting date to rebuild", type=date.fromisoformat
    ),
    optional_option(
        "--last-date", "last posting date to rebuild", type=date.fromisoformat
    ),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the word-level sentiment table for some or all posting dates."""
    word_tables.backfill_words(
        _posts(spark, args),
        resolve_lookup_source(spark, args).read(spark),
        args.output,
        args.first_date,
        args.last_date,
        args.language,
    )


@command(
    required_option("--store", "the collector's words folder"),
    _TABLE_OPTION,
    optional_option(
        "--dates",
        "the dates to compact, if not all",
        nargs="+",
        type=date.fromisoformat,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the collector's batch folders as one partition of large files per date."""
    word_tables.compact_batches(
        spark, args.store, VersionedTable(spark, args.table), args.dates
    )


@command(
    required_option("--store", "a collector's folder of date/hour/batch folders"),
    *TIME_OPTIONS,
    _TABLE_OPTION,
)
def migrate_words(spark: SparkSession, args: Namespace) -> None:
    """Migrate a word store written in local time to a table with UTC timestamps."""
    table = VersionedTable(spark, args.table)
    word_tables.migrate_word_store(
        spark, args.store, args.zone, args.date_pattern, table
    )


@command(
    required_option("--dumps", "folder of text files with one stream line per line"),
    _OUTPUT_OPTION,
)
def load_dumps(spark: SparkSession, args: Namespace) -> None:
    """Index plain-text dumps of the stream, store their posts and quarantine malformed lines."""
    dumps.load_dumps(spark, args.dumps, args.output)


@command(
    _POSTS_OPTION,
    required_option("--messages", "Parquet table of raw stream lines"),
    required_option("--records", "Parquet table of the Avro topic's records"),
    _OUTPUT_OPTION,
)
def unify_feeds(spark: SparkSession, args: Namespace) -> None:
    """Merge the archive, the raw capture and the Avro topic into one table of posts."""
    raw_messages = spark.read.schema(schemas.RAW_MESSAGES).parquet(args.messages)
    records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(args.records)
    unification.unify_feeds(_posts(spark, args), raw_messages, records, args.output)


@command(_POSTS_OPTION, _TABLE_OPTION)
def store_archive(spark: SparkSession, args: Namespace) -> None:
    """Add posts to an archive that compliance notices can be applied to."""
    compliance.store_archive(_posts(spark, args), VersionedTable(spark, args.table))


@command(
    required_option("--notices", "Parquet table of compliance notices"), _TABLE_OPTION
)
def apply_notices(spark: SparkSession, args: Namespace) -> None:
    """Remove deleted posts and scrubbed locations from the archive."""
    notices = spark.read.schema(schemas.NOTICES).parquet(args.notices)
    log.info(
        "rewrote %s",
        compliance.apply_notices(VersionedTable(spark, args.table), notices),
    )


@command(
    _POSTS_OPTION,
    _TABLE_OPTION,
    optional_option("--export", "new folder for a plain Parquet copy of the table"),
)
def load_profiles(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest author profiles from a batch of posts."""
    profiles = ProfileTable(spark, args.table)
    profiles.load(_posts(spark, args))
    if args.export:
        profiles.read().write.parquet(args.export)


@command(
    _EDITS_OPTION,
    *LOOKUP_OPTIONS,
    required_option("--output", "folder of releases to add to"),
)
def release_edits(spark: SparkSession, args: Namespace) -> None:
    """Publish the word lists with curators' edits applied."""
    lookups = resolve_lookup_source(spark, args).read(spark)
    edits = spark.read.parquet(args.edits)
    curation.publish_edits(lookups, edits, LookupReleases(spark, args.output))


@command(
    _POSTS_OPTION,
    _EDITS_OPTION,
    *LOOKUP_OPTIONS,
    _TABLE_OPTION,
    required_option("--output", "new folder for the changes"),
)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Update post scores after word list edits, creating the score table if needed."""
    posts = _posts(spark, args)
    lookups = resolve_lookup_source(spark, args).read(spark)
    old_dictionary = build_dictionary(*lookups)
    new_dictionary = build_dictionary(
        *apply_edits(lookups, spark.read.parquet(args.edits))
    )
    scores = VersionedTable(spark, args.table)
    if not scores.exists():
        curation.store_scores(posts, old_dictionary, scores)
    curation.rescore(posts, old_dictionary, new_dictionary, scores).write.parquet(
        args.output
    )


@command(_TABLE_OPTION)
def list_current(spark: SparkSession, args: Namespace) -> None:
    """List the folders in a versioned table's current snapshot, for use with any Parquet reader."""
    for folder in VersionedTable(spark, args.table).current_folders():
        print(folder)


@command(_TABLE_OPTION)
def list_retired(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a versioned table no longer uses."""
    for folder in VersionedTable(spark, args.table).retired_folders():
        print(folder)


def _posts(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.POSTS).parquet(args.posts)


COMMANDS = (
    query,
    list_queries,
    annotate,
    backfill,
    compact,
    migrate_words,
    load_dumps,
    unify_feeds,
    store_archive,
    apply_notices,
    load_profiles,
    release_edits,
    rescore,
    list_current,
    list_retired,
)
