"""Adapters that expose stored tables to jobs as dictionaries, lookup files or streaming feeds."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.matching import term_file_content, terms_from_lines
from postpulse.operators.words import Lookups, build_dictionary
from postpulse.scratch import new_scratch_path, temporary_folder
from postpulse.sources import feeds
from postpulse.sources.lookups import LookupFiles
from postpulse.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_table,
    table_location,
)
from postpulse.streaming.base import StreamJob

# Approximate input bytes per cluster core in each micro-batch of a replayed table.
REPLAY_BYTES_PER_CORE = 256 << 20


def load_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    load_table = partial(read_table, spark, data_dir)
    return Lookups(
        load_table("stop_words"),
        load_table("polarity_lexicon"),
        load_table("affect_lexicon"),
    )


def dictionary(
    spark: SparkSession, data_dir: str, polarity: bool = True, affect: bool = False
) -> DataFrame:
    """Build the word dictionary from the stop words and the selected lexicons."""
    load_table = partial(read_table, spark, data_dir)
    return build_dictionary(
        load_table("stop_words"),
        load_table("polarity_lexicon") if polarity else None,
        load_table("affect_lexicon") if affect else None,
    )


def terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms_from_lines(read_table(spark, data_dir, "term_lines"))


def prepare_lookup_files(spark: SparkSession, data_dir: str) -> LookupFiles:
    """Write the stop words one per line, and return that path with the existing lexicon paths."""
    stop_words_path = new_scratch_path(spark, "stop-words")
    # Skip entries with line breaks: they match no word, but could once split into separate lines.
    is_single_line = ~F.col("word").rlike(r"[\r\n]")
    read_table(spark, data_dir, "stop_words").filter(is_single_line).write.text(
        stop_words_path
    )
    return LookupFiles(
        stop_words_path,
        f"{data_dir}/polarity_lexicon.parquet",
        f"{data_dir}/affect_lexicon.parquet",
    )


def write_term_file(spark: SparkSession, data_dir: str) -> str:
    """Write the tracked terms to a comma-separated file and return its path."""
    path = new_scratch_path(spark, "terms")
    term_file_content(read_table(spark, data_dir, "term_lines")).write.text(path)
    return path


def replay_into(
    job: StreamJob,
    data_dir: str,
    *tables: str,
    combine: Callable[..., DataFrame] = lambda stream: stream,
    parts: int | None = None,
) -> None:
    """Replay stored tables through `job` in micro-batches sized for the cluster.

    Files are streamed in place, with no guarantee of arrival order. If the job requires that order
    and the data exceeds one batch, rows are instead staged in a landing feed, one arrival time
    range at a time, until the job finishes. `parts` overrides the number of ranges.
    """
    spark = job.spark
    batch_bytes = REPLAY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if parts is None and job.needs_arrival_order:
        total_bytes = sum(
            table_location(spark, data_dir, name).size() for name in tables
        )
        parts = 1 + total_bytes // batch_bytes
    if parts in (None, 1):
        streams = (stream_table(spark, data_dir, name, batch_bytes) for name in tables)
        job.catch_up(combine(*streams))
        return
    with temporary_folder(spark, "landing") as landing_dir:
        archives_by_feed = {
            _feed(landing_dir, name): read_table(spark, data_dir, name)
            for name in tables
        }
        stream = combine(*(feed.stream(spark) for feed in archives_by_feed))
        with closing(feeds.replay(archives_by_feed, parts)) as replay_steps:
            for _ in replay_steps:
                job.catch_up(stream)
                if job.is_finished():
                    return


def _feed(landing_dir: str, table: str) -> feeds.Feed:
    arrival_col = "appended_at" if table == "topic_records" else "received_at"
    return feeds.Feed(
        f"{landing_dir}/{table}", "parquet", TABLE_SCHEMAS[table], arrival_col
    )
