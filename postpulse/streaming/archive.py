"""Jobs that ingest streams into cleaned tables with one row per post, record or notice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.functions import avro
from postpulse.functions.posts import latitude, longitude, posted_at
from postpulse.functions.times import DAY, MICROS_PER_SECOND, MINUTE, parse_wire_time
from postpulse.operators import messages
from postpulse.operators.joins import build_key_filter
from postpulse.operators.ordering import with_next_event
from postpulse.scratch import Scratch, cached
from postpulse.sinks.folders import read_folder, write_batch
from postpulse.streaming.base import MaxArrivalTracker, StreamJob


class StreamAppender(StreamJob):
    """Applies a row-level `transform` to a stream and appends the result to `rows/`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder)
        self._step = transform

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._step(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{self.folder}/rows", batch_id)

    def rows(self, schema: str | StructType) -> DataFrame:
        return read_folder(self.spark, f"{self.folder}/rows", schema)


class PostIngest(StreamJob):
    """Parses a raw message stream into an archive with one row per post.

    Each row holds the post's latest values and its delivery count. Control notices are written to
    `notices/`, and unknown or malformed lines to `quarantine/`, both with their raw payload.
    """

    _COLUMNS = """id BIGINT, deliveries BIGINT, first_received TIMESTAMP, last_received TIMESTAMP,
        last_message_id BIGINT, posted_at TIMESTAMP, account_created TIMESTAMP, lang STRING,
        text STRING, user_id BIGINT, screen_name STRING, followers_count BIGINT,
        friends_count BIGINT, latitude DOUBLE, longitude DOUBLE, hashtags INT, mentions INT"""
    _FIELDS = (
        "created_at",
        "lang",
        "coordinates",
        "entities",
        "user.id",
        "user.created_at",
        "user.screen_name",
        "user.followers_count",
        "user.friends_count",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._posts = self.table("posts", self._COLUMNS, merge=self._merge)

    def prepare(self, stream: DataFrame) -> DataFrame:
        post = F.struct(
            "id",
            F.lit(1).cast("bigint").alias("deliveries"),
            F.col("received_at").alias("first_received"),
            F.col("received_at").alias("last_received"),
            F.col("message_id").alias("last_message_id"),
            posted_at().alias("posted_at"),
            parse_wire_time("user.created_at").alias("account_created"),
            "lang",
            "text",
            F.col("user.id").alias("user_id"),
            "user.screen_name",
            "user.followers_count",
            "user.friends_count",
            latitude().alias("latitude"),
            longitude().alias("longitude"),
            F.zeroifnull(F.array_size("entities.hashtags")).alias("hashtags"),
            F.zeroifnull(F.array_size("entities.user_mentions")).alias("mentions"),
        )
        # Keep only the fields each row's sink needs, since the batch is cached for three writes.
        is_post = F.col("kind") == "status"
        parsed = messages.parse_messages(stream, self._FIELDS)
        return parsed.select(*stream.columns, "kind", "message.*").select(
            "kind",
            F.when(is_post, post).alias("post"),
            F.when(~is_post, F.struct(*stream.columns)).alias("line"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        side_outputs = {
            "notices": messages.NOTICE_KINDS,
            "quarantine": messages.INVALID_KINDS,
        }
        with cached(batch) as df:
            self._posts.upsert(
                df.filter(F.col("kind") == "status").select("post.*"), batch_id
            )
            for name, kinds in side_outputs.items():
                lines = df.filter(F.col("kind").isin(*kinds)).select("line.*", "kind")
                write_batch(lines, f"{self.folder}/{name}", batch_id)

    def posts(self) -> DataFrame:
        return self._posts.read().drop("last_message_id")

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        post_fields = F.struct(*df.drop("id", "deliveries", "first_received").columns)
        merged = df.groupBy("id").agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_received").alias("first_received"),
            F.max_by(post_fields, F.struct("last_received", "last_message_id")).alias(
                "last"
            ),
        )
        return merged.select("id", "deliveries", "first_received", "last.*")


class AvroConsumer(StreamJob):
    """Decodes a topic of flat Avro records into `records/`, routing failures to `quarantine/`."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = stream.withColumn(
            "record", avro.decode(F.col("datum"), schemas.FLAT_RECORD)
        )
        return decoded.withColumn("datum", F.when(F.isnull("record"), F.col("datum")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as decoded:
            valid_df = decoded.filter(F.isnotnull("record")).select(
                "record_id", "record.*"
            )
            write_batch(valid_df, f"{self.folder}/records", batch_id)
            invalid_df = decoded.filter(F.isnull("record")).drop("record")
            write_batch(invalid_df, f"{self.folder}/quarantine", batch_id)

    def records(self) -> DataFrame:
        schema = f"record_id BIGINT, {avro.schema_to_ddl(schemas.FLAT_RECORD)}"
        return read_folder(self.spark, f"{self.folder}/records", schema)

    def quarantined(self) -> DataFrame:
        return read_folder(
            self.spark, f"{self.folder}/quarantine", schemas.TOPIC_RECORDS
        )


class DuplicateFilter(StreamJob):
    """Drops a delivery if the same post was delivered in the preceding `window_seconds`.

    Dropped duplicates also extend the window, so a continually redelivered post stays suppressed,
    whereas `dropDuplicatesWithinWatermark` would expire its state. Arrival times are bucketed into
    periods of the window's length. Only a period's first delivery can be emitted, and only the
    previous period's last delivery can suppress it, so state is two timestamps per post and period.

    A connection may lag the latest arrival by up to `lateness_seconds`. Its deliveries are
    deduplicated as usual, and also against later deliveries that were processed first. Beyond that
    threshold the required state expires, so deliveries go to `late/` without deduplication.
    """

    needs_arrival_order = True

    _COLUMNS = "id BIGINT, received_at TIMESTAMP, user_id BIGINT, text STRING"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = DAY,
        lateness_seconds: int = DAY,
    ):
        super().__init__(spark, folder)
        self._memory = window_seconds * MICROS_PER_SECOND
        self._lateness = lateness_seconds * MICROS_PER_SECOND
        self._clock = MaxArrivalTracker(spark, f"{folder}/clock")
        state_schema = "id BIGINT, period BIGINT, first BIGINT, last BIGINT"
        self._sightings = self.table(
            "sightings", state_schema, self._widest, self._still_needed
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.select("id", "received_at", "user_id", "text")
        return deliveries.withColumn("micros", F.unix_micros("received_at"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._clock.has_recorded(batch_id):
            return
        is_late = F.col("micros") < self._clock.before(batch_id) - self._lateness
        max_arrival, has_late_rows = batch.agg(
            F.max("micros"), F.bool_or(is_late)
        ).first()
        if has_late_rows:
            write_batch(
                batch.filter(is_late).drop("micros"), f"{self.folder}/late", batch_id
            )
        if not self._sightings.includes(batch_id):
            period = (F.col("micros") - F.pmod("micros", F.lit(self._memory))).alias(
                "period"
            )
            by_period = batch.filter(~is_late).groupBy("id", period)
            arrival_ranges = by_period.agg(
                F.min("micros").alias("first"),
                F.max("micros").alias("last"),
                F.min_by(F.struct("received_at", "user_id", "text"), "micros").alias(
                    "row"
                ),
            )
            with cached(arrival_ranges) as updates:
                write_batch(self._passing(updates), f"{self.folder}/passed", batch_id)
                self._sightings.upsert(updates.drop("row"), batch_id)
        self._clock.advance(batch_id, max_arrival)

    def _passing(self, updates: DataFrame) -> DataFrame:
        """Return new rows with no earlier delivery, or stored later delivery, within the window."""
        state = self._sightings.read(build_key_filter(updates, "id"))
        first_arrival = F.col("first")
        is_new = F.isnotnull("row")
        window_spec = Window.partitionBy("id").orderBy(first_arrival, is_new)
        prev_arrival = F.max("last").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        next_stored_arrival = F.min(F.when(~is_new, first_arrival)).over(
            window_spec.rowsBetween(1, Window.unboundedFollowing)
        )
        min_gap = F.least(
            first_arrival - prev_arrival, next_stored_arrival - first_arrival
        )
        gaps_df = updates.unionByName(state, allowMissingColumns=True).withColumn(
            "gap", min_gap
        )
        is_duplicate = (F.col("gap") <= self._memory).eqNullSafe(True)
        return gaps_df.filter(is_new & ~is_duplicate).select("id", "row.*")

    @staticmethod
    def _widest(state: DataFrame) -> DataFrame:
        by_period = state.groupBy("id", "period")
        return by_period.agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def _still_needed(self, state: DataFrame) -> DataFrame:
        retention_cutoff = self._clock.latest() - self._lateness - self._memory
        return state.filter(F.col("last") >= retention_cutoff)

    def late(self) -> DataFrame:
        return read_folder(self.spark, f"{self.folder}/late", self._COLUMNS)

    def passed(self) -> DataFrame:
        return read_folder(self.spark, f"{self.folder}/passed", self._COLUMNS)


class DeletionMatcher(StreamJob):
    """Matches each deletion notice to its post's earliest delivery in a window around the notice.

    The input is `DeletionMatcher.events(posts, notices)`. A notice is stored immediately, matched
    or not, and updated if a qualifying delivery arrives later, so either stream may lag. A
    stream-stream join would instead delay unmatched notices, and would join every duplicate of
    a notice with every duplicate of its post.

    Each batch reads state only for its own ids. An event expires once both streams are more than
    `lateness_seconds` past its match window. Events that exceed the allowed lateness are matched
    against the remaining state, and also written to `late/`.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds_before: int = DAY,
        seconds_after: int = 10 * MINUTE,
        lateness_seconds: int = 7 * DAY,
    ):
        super().__init__(spark, folder)
        self._before = seconds_before * MICROS_PER_SECOND
        self._after = seconds_after * MICROS_PER_SECOND
        self._reach = self._before + self._after
        self._lateness = lateness_seconds * MICROS_PER_SECOND
        self._clocks = [
            MaxArrivalTracker(spark, f"{folder}/clock/{s}")
            for s in ("posts", "notices")
        ]
        self._events = self.table(
            "events",
            "status_id BIGINT, micros BIGINT, user_id BIGINT, lang STRING, notice_id BIGINT",
            retained=self._still_needed,
        )
        self._matches = self.table(
            "matches",
            """notice_id BIGINT, status_id BIGINT, matched BOOLEAN,
            user_id BIGINT, lang STRING, lifetime_micros BIGINT""",
            merge=self._keep_earliest_match,
        )

    @staticmethod
    def events(posts: DataFrame, notices: DataFrame) -> DataFrame:
        """Union deliveries and deletion notices into one stream; only notices have `notice_id`."""
        arrival = F.unix_micros("received_at").alias("micros")
        deliveries = posts.select(
            F.col("id").alias("status_id"), arrival, "user_id", "lang"
        )
        deletions = notices.filter(F.col("kind") == "delete")
        return deliveries.unionByName(
            deletions.select("status_id", arrival, "notice_id"),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_notice = F.isnotnull("notice_id")
        micros = F.col("micros")
        is_late = (
            micros
            < min(tracker.before(batch_id) for tracker in self._clocks) - self._lateness
        )
        with Scratch() as scratch:
            new_events = scratch.materialize(batch)
            min_post_ts, max_post_ts, max_notice_ts, has_late_rows = new_events.agg(
                F.min(F.when(~is_notice, micros)),
                F.max(F.when(~is_notice, micros)),
                F.max(F.when(is_notice, micros)),
                F.bool_or(is_late),
            ).first()
            if has_late_rows:
                write_batch(new_events.filter(is_late), f"{self.folder}/late", batch_id)
            notices = new_events.filter(is_notice)
            deliveries = new_events.filter(~is_notice)
            # Stored notices were already checked against stored deliveries; new notices were not.
            in_range = (micros + self._after >= min_post_ts) & (
                micros - self._before <= max_post_ts
            )
            stored_events = self._events.read(build_key_filter(deliveries, "status_id"))
            stored_notices = stored_events.filter(is_notice & in_range)
            stored_posts = self._events.read(
                build_key_filter(notices, "status_id")
            ).filter(~is_notice)
            matches = self._match(
                notices.union(stored_notices), deliveries.union(stored_posts), scratch
            )
            self._matches.upsert(matches, batch_id)
            self._events.upsert(new_events, batch_id)
        for tracker, max_arrival in zip(
            self._clocks, (max_post_ts, max_notice_ts), strict=True
        ):
            tracker.advance(batch_id, max_arrival)

    def matches(self) -> DataFrame:
        """Return one row per notice. `lifetime_micros` is negative if it preceded its post."""
        return self._matches.read()

    def _still_needed(self, events: DataFrame) -> DataFrame:
        slowest_stream_ts = min(tracker.latest() for tracker in self._clocks)
        return events.filter(
            F.col("micros") >= slowest_stream_ts - self._lateness - self._reach
        )

    def _match(
        self, notices: DataFrame, deliveries: DataFrame, scratch: Scratch
    ) -> DataFrame:
        probes = notices.select(
            "status_id",
            (F.col("micros") - self._before).alias("at"),
            F.col("notice_id").alias("serial"),
            "micros",
        )
        deleted_ids = scratch.materialize(notices.select("status_id").distinct())
        candidates = deliveries.join(deleted_ids, "status_id", "left_semi").select(
            "status_id",
            F.col("micros").alias("at"),
            F.lit(0).cast("bigint").alias("serial"),
            F.struct("micros", "user_id", "lang").alias("event"),
        )
        events = scratch.materialize(candidates.distinct())
        joined = with_next_event(
            probes, events, ["status_id"], self._reach, scratch.materialize
        )
        return joined.select(
            F.col("serial").alias("notice_id"),
            "status_id",
            F.isnotnull("event").alias("matched"),
            "event.user_id",
            "event.lang",
            (F.col("micros") - F.col("event.micros")).alias("lifetime_micros"),
        )

    @staticmethod
    def _keep_earliest_match(df: DataFrame) -> DataFrame:
        best_match = F.max(
            F.struct("matched", "lifetime_micros", "user_id", "lang")
        ).alias("best")
        merged = df.groupBy("notice_id", "status_id").agg(best_match)
        return merged.select("notice_id", "status_id", "best.*").select(*df.columns)
