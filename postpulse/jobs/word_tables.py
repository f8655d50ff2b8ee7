"""Build, compact and migrate the tables that hold one row per word."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.files import HadoopPath
from postpulse.functions.posts import posted_at
from postpulse.functions.times import parse_time, utc_date
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.joins import build_key_filter
from postpulse.operators.matching import DEFAULT_LANGUAGE, author_language_is
from postpulse.operators.records import to_compact_posts
from postpulse.operators.words import Lookups, annotate_words
from postpulse.scratch import materialize
from postpulse.sinks.folders import empty_dataframe, write_new_folder
from postpulse.sinks.tables import VersionedTable

# Matches a file's date, hour and batch directories, each named `key=value` or just `value`.
_DATE_HOUR_PATTERN = r"[/=](\d{4}-\d\d-\d\d)/(?:[^/=]*=)?(\d\d?)/[^/]+/[^/]+$"


def annotate_table(
    df: DataFrame, text_column: str, lookups: Lookups, output: str
) -> DataFrame:
    """Annotate the words in `text_column`, and write them partitioned by run date and hour.

    Returns the rows written by this run. Nothing is written if the input has no words.
    """
    annotated = annotate_words(df, text_column, lookups)
    if annotated.isEmpty():
        return empty_dataframe(df.sparkSession, annotated.schema)
    millis = time.time_ns() // 1_000_000
    now = datetime.fromtimestamp(millis // 1000, UTC)
    return write_new_folder(
        annotated, f"{output}/run_date={now.date()}/run_hour={now.hour}/run={millis}"
    )


def backfill_words(
    posts: DataFrame,
    lookups: Lookups,
    output: str,
    first_date: date | None = None,
    last_date: date | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Backfill the `words` table for a range of posting dates, and return the whole table.

    A run atomically overwrites every `dt` partition in the range, including those that are now
    empty, and leaves the others untouched. Deliveries with an unparseable date go to the
    `quarantine` table, partitioned by arrival date. Posts may arrive on any day, so a date-bounded
    run first scans a few narrow columns for the matching post ids, then filters to those posts.
    """
    start = first_date or date.min
    end = last_date or date.max

    def overwrite_range(name: str, df: DataFrame) -> VersionedTable:
        table = VersionedTable(posts.sparkSession, f"{output}/{name}")
        dates_in_range = [
            day for day in table.partitions() if str(start) <= day <= str(end)
        ]
        table.replace_partitions(df, F.col("dt"), dates_in_range)
        return table

    in_scope = author_language_is(language) & F.col("dt").between(str(start), str(end))
    by_arrival_date = posts.withColumn("dt", utc_date("received_at"))
    unparseable = by_arrival_date.filter(in_scope & posted_at().isNull())
    quarantined = unparseable.select("id", "received_at", "created_at", "text", "dt")
    overwrite_range("quarantine", quarantined.hint("rebalance", "dt"))

    by_post_date = posts.withColumn("dt", utc_date(posted_at()))
    if first_date or last_date:
        candidate_ids = materialize(by_post_date.filter(in_scope).select("id"))
        by_post_date = build_key_filter(candidate_ids, "id")(by_post_date)
    columns = "dt", "created_at", "text", "coordinates"
    deduplicated = deduplicate_posts(
        by_post_date, *columns, only=in_scope, user=F.struct("user.screen_name")
    )
    # Range-partition posts by date before exploding them into words, to limit the file count. A
    # high-volume date spans several partitions.
    compact_posts = to_compact_posts(deduplicated.repartitionByRange("dt", "id"), "dt")
    words = annotate_words(compact_posts, "descricao", lookups)
    return overwrite_range(
        "words", words.select(*words.drop("dt").columns, "dt")
    ).read()


def compact_batches(
    spark: SparkSession,
    source_path: str,
    table: VersionedTable,
    dates: list[date] | None = None,
) -> None:
    """Compact a `dt=/hour=/batch_id=` dataset into one partition of large files per date.

    The new files become visible to readers of `table` only after their row counts per date and hour
    match the source. The source is never modified, so a run is safe to retry or interrupt.
    """
    root = HadoopPath(spark, source_path)
    targets = None if dates is None else {f"dt={day}" for day in dates}
    days = [
        n
        for n in root.names()
        if n.startswith("dt=") and (targets is None or n in targets)
    ]
    if not days:
        return
    reader = spark.read.option("basePath", str(root))
    source_df = reader.parquet(*(f"{root}/{day}" for day in days)).drop("batch_id")

    def verify_counts(compacted_df: DataFrame) -> None:
        before, after = (
            df.select("dt", "hour", F.lit(sign).alias("rows"))
            for df, sign in ((source_df, 1), (compacted_df, -1))
        )
        count_diffs = (
            before.union(after).groupBy("dt", "hour").agg(F.sum("rows").alias("lost"))
        )
        mismatch = count_diffs.filter(F.col("lost") != 0).first()
        if mismatch:
            raise RuntimeError(
                f"Compaction would change the row count: {mismatch.asDict()}"
            )

    table.replace_partitions(
        source_df.hint("rebalance", "dt"), F.col("dt"), verify=verify_counts
    )


def migrate_word_store(
    spark: SparkSession,
    source_path: str,
    time_zone: str,
    date_pattern: str,
    table: VersionedTable,
) -> DataFrame:
    """Migrate a dataset written in a collector's local time to a table with UTC timestamps.

    All rows are preserved. Each gains `local_dt` and `local_hour` from its file path, `posted_at`
    parsed from `createAt`, and the partition column `dt`, the UTC date of `posted_at`. Ambiguous
    local times (DST overlaps) resolve to the earlier instant, and null or unparseable times yield
    nulls. The whole table is replaced atomically once its row count matches the source, so a run
    is safe to retry.
    """
    reader = spark.read.schema(f"{schemas.COMPACT_POSTS}, {schemas.WORD_SCORES}")
    source_df = reader.parquet(source_path, recursiveFileLookup=True)
    day, hour = (
        F.regexp_extract("_metadata.file_path", _DATE_HOUR_PATTERN, n) for n in (1, 2)
    )
    df = source_df.select(
        "*",
        day.try_cast("date").alias("local_dt"),
        hour.try_cast("int").alias("local_hour"),
        parse_time("createAt", date_pattern, time_zone).alias("posted_at"),
    ).withColumn("dt", utc_date("posted_at"))

    def verify_counts(migrated_df: DataFrame) -> None:
        before = source_df.count()
        after = migrated_df.count()
        if before != after:
            raise RuntimeError(
                f"Migration would change the row count from {before} to {after}."
            )

    table.replace_partitions(
        df.hint("rebalance", "dt"), F.col("dt"), table.partitions(), verify_counts
    )
    return table.read()
