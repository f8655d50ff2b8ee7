"""Streaming jobs that score words against lexicons that can be edited at runtime."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.terms import matches_any
from postpulse.functions.text import clean_words
from postpulse.functions.times import (
    DAY_FIRST_FORMAT,
    MINUTE,
    period_start,
    to_local_timestamp,
)
from postpulse.operators.lexicons import annotate_as_of, build_entry_history
from postpulse.operators.matching import DEFAULT_LANGUAGE, author_language_is
from postpulse.operators.messages import parse_messages, extract_statuses
from postpulse.operators.records import to_compact_posts
from postpulse.operators.words import Lookups, annotate_words, build_dictionary, look_up
from postpulse.scratch import Scratch, cached
from postpulse.sinks.folders import read_folder, write_batch
from postpulse.sinks.tables import sum_by_key
from postpulse.streaming.base import StreamJob

PREVIEW_ROWS = 100

LookupReader = Callable[[SparkSession], Lookups]

log = logging.getLogger(__name__)


class SentimentCollector(StreamJob):
    """Scores every word of the tracked posts in a raw message stream.

    The terms are fixed for the lifetime of the job. `read_lookups` is called for every batch, so
    lexicon and stop word edits apply without a restart. Output is partitioned by arrival time
    under `words/dt=/hour=/batch_id=`, and the first `preview_rows` rows of each batch are logged.
    Partition values and the posting time, formatted with `date_pattern`, use time zone `zone`.
    """

    # Each post explodes into many rows, so even a small partition is worth a separate task.
    batch_settings = StreamJob.batch_settings | {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        terms: Sequence[str],
        read_lookups: LookupReader,
        language: str = DEFAULT_LANGUAGE,
        preview_rows: int = PREVIEW_ROWS,
        zone: str = "UTC",
        date_pattern: str = DAY_FIRST_FORMAT,
    ):
        super().__init__(spark, folder)
        self._terms = terms
        self._read_lookups = read_lookups
        self._language = language
        self._preview_rows = preview_rows
        self._zone = zone
        self._date_pattern = date_pattern

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_tracked = author_language_is(self._language) & matches_any(
            "text", self._terms
        )
        fields = "created_at", "coordinates", "user.screen_name", "user.lang"
        posts = extract_statuses(parse_messages(stream, fields)).filter(is_tracked)
        local_time = to_local_timestamp(F.col("received_at"), self._zone)
        partition_cols = local_time.cast("date").alias("dt"), F.hour(local_time).alias(
            "hour"
        )
        return to_compact_posts(
            posts, *partition_cols, zone=self._zone, date_pattern=self._date_pattern
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lookups = self._read_lookups(batch.sparkSession)
        with cached(batch) as posts:
            preview = annotate_words(posts, "descricao", lookups)
            first_rows = preview.take(max(self._preview_rows, 1))
            for row in first_rows[: self._preview_rows]:
                log.info("batch %d: %s", batch_id, row.asDict())
            if first_rows:
                # Rebalance by hour before exploding posts into words to avoid many small
                # files. Adaptive query execution splits a skewed hour across several tasks.
                words = annotate_words(
                    posts.hint("rebalance", "dt", "hour"), "descricao", lookups
                )
                write_batch(words, f"{self.folder}/words", batch_id, ["dt", "hour"])

    def words(self) -> DataFrame:
        schema = f"{schemas.COMPACT_POSTS}, {schemas.WORD_SCORES}, dt DATE, hour INT"
        return read_folder(self.spark, f"{self.folder}/words", schema)


class PointInTimeCollector(StreamJob):
    """Scores a post stream against the lookup tables as of each post's arrival minute.

    The lookup tables and their edit log are reloaded for every batch. Edits are timestamped, so
    a backfill produces the same scores as live processing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_lookups: LookupReader,
        read_edits: Callable[[SparkSession], DataFrame],
        language: str = DEFAULT_LANGUAGE,
    ):
        super().__init__(spark, folder)
        self._read_lookups = read_lookups
        self._read_edits = read_edits
        self._language = language

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(author_language_is(self._language)).select(
            "id",
            period_start("received_at", MINUTE).alias("batch_minute"),
            F.explode(clean_words(F.col("text"))).alias("palavra"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history = build_entry_history(
            self._read_lookups(spark), self._read_edits(spark)
        )
        with Scratch() as scratch:
            scored = annotate_as_of(batch, "batch_minute", scratch.materialize(history))
            write_batch(scored, f"{self.folder}/words", batch_id)

    def words(self) -> DataFrame:
        schema = f"id BIGINT, batch_minute TIMESTAMP, {schemas.WORD_SCORES}"
        return read_folder(self.spark, f"{self.folder}/words", schema)


class MinuteCountLogger(StreamJob):
    """Logs the post count and the collector's expected word row count for each arrival minute."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_lookups: LookupReader,
        language: str = DEFAULT_LANGUAGE,
    ):
        super().__init__(spark, folder)
        self._read_lookups = read_lookups
        self._language = language
        self._log = self.table(
            "log",
            "batch_minute TIMESTAMP, received BIGINT, kept BIGINT, word_rows BIGINT",
            merge=sum_by_key("batch_minute"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        matches_lang = author_language_is(self._language)
        return stream.select(
            period_start("received_at", MINUTE).alias("batch_minute"),
            matches_lang.alias("is_kept"),
            F.posexplode_outer(clean_words(F.when(matches_lang, F.col("text")))).alias(
                "pos", "palavra"
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dictionary = build_dictionary(*self._read_lookups(batch.sparkSession))
        is_first_post_row = F.zeroifnull("pos") == 0
        fanout = F.greatest("polarity_entries", F.lit(1)) * F.greatest(
            "affect_entries", F.lit(1)
        )
        counts = look_up(batch, dictionary).select(
            "batch_minute",
            is_first_post_row.cast("bigint").alias("received"),
            (is_first_post_row & F.col("is_kept")).cast("bigint").alias("kept"),
            F.when(F.col("counted"), fanout).otherwise(0).alias("word_rows"),
        )
        self._log.upsert(counts, batch_id)

    def entries(self) -> DataFrame:
        """Return one row per minute; `written` is true if the collector has rows to write."""
        return self._log.read().withColumn("written", F.col("word_rows") > 0)
