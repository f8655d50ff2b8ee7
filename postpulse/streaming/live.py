"""Streaming aggregations over posts, stored in tables that a dashboard can read at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.posts import fill_missing_label, posted_at, tags
from postpulse.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
)
from postpulse.operators.columns import with_column_once
from postpulse.operators.joins import build_key_filter, join_evenly
from postpulse.operators.messages import parse_messages, extract_statuses
from postpulse.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    top_per_group,
    with_run_start,
)
from postpulse.operators.words import score_texts
from postpulse.scratch import Scratch, cached
from postpulse.sinks.folders import write_batch
from postpulse.sinks.tables import sum_by_key
from postpulse.streaming.base import SeenPostStore, StreamJob


class SentimentWindows(StreamJob):
    """Aggregates sentiment per language over sliding event-time windows.

    A delivery is counted only if it arrives within `tolerance_seconds` of its posting time; the
    rest are written to `untimely/`. The check uses each row's timestamps rather than a watermark,
    so the results do not depend on batch boundaries.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: DataFrame,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
        tolerance_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder)
        self._dictionary = dictionary
        self._window = F.window("posted_at", window_duration, slide_duration)
        self._timely = _received_within(tolerance_seconds, tolerance_seconds)
        self._seen = SeenPostStore(self)
        self._totals = self.table(
            "windows",
            """window_start TIMESTAMP, lang STRING, posts BIGINT,
            positive_posts BIGINT, negative_posts BIGINT, score BIGINT""",
            merge=sum_by_key("window_start", "lang"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = stream.select(
            "id", "user_id", "received_at", "created_at", "lang", "text"
        )
        return posts.withColumn("posted_at", posted_at())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as deliveries:
            write_batch(
                deliveries.filter(~self._timely), f"{self.folder}/untimely", batch_id
            )
            on_time_deliveries = deliveries.filter(self._timely).drop(
                "user_id", "created_at"
            )
            with self._seen.new_posts(on_time_deliveries, batch_id) as posts:
                increments = score_texts(posts, self._dictionary).select(
                    self._window["start"].alias("window_start"),
                    fill_missing_label("lang").alias("lang"),
                    F.lit(1).alias("posts"),
                    (F.col("score") > 0).cast("int").alias("positive_posts"),
                    (F.col("score") < 0).cast("int").alias("negative_posts"),
                    "score",
                )
                self._totals.upsert(increments, batch_id)

    def windows(self) -> DataFrame:
        totals = self._totals.read()
        return totals.withColumn("mean_score", F.col("score") / F.col("posts")).drop(
            "score"
        )


class HashtagLeaderboard(StreamJob):
    """Ranks the top hashtags in a raw message stream by post count for each arrival hour.

    The job deduplicates on (id, hour, tag), looking up only the current batch's ids in its state.
    There is no watermark, so late files are always counted in their original arrival hour.
    """

    _COLUMNS = "hour BIGINT, tag STRING, posts BIGINT"

    def __init__(self, spark: SparkSession, folder: str, size: int = 10):
        super().__init__(spark, folder)
        self._size = size
        self._seen = self.table("seen", "id BIGINT, hour BIGINT, tag STRING")
        self._counts = self.table(
            "counts", self._COLUMNS, merge=sum_by_key("hour", "tag")
        )
        self._leaders = self.table("leaders", self._COLUMNS, merge=self._merge)

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = extract_statuses(parse_messages(stream, ["entities.hashtags"]))
        hour = period_index("received_at", HOUR).alias("hour")
        return posts.select("id", hour, F.explode(tags()).alias("tag"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as post_tags, Scratch() as scratch:
            seen = self._seen.read(build_key_filter(post_tags, "id"))
            unseen = scratch.materialize(
                post_tags.join(seen, post_tags.columns, "left_anti")
            )
            self._counts.upsert(
                unseen.select("hour", "tag", F.lit(1).alias("posts")), batch_id
            )
            self._leaders.upsert(
                self._counts.read(build_key_filter(unseen, "hour", "tag")), batch_id
            )
            self._seen.upsert(unseen, batch_id)

    def leaderboard(self) -> DataFrame:
        hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
        return self._ranked(self._leaders.read()).select(
            hour_start, "rank", "tag", "posts"
        )

    def _merge(self, counts: DataFrame) -> DataFrame:
        """Keep the top tags per hour. Counts only increase, so the maximum is the latest."""
        latest_counts = counts.groupBy("hour", "tag").agg(F.max("posts").alias("posts"))
        return self._ranked(latest_counts).drop("rank")

    def _ranked(self, counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["hour"], [F.desc("posts"), "tag"], self._size)


class AuthorSessions(StreamJob):
    """Sessionizes posts by author, splitting on gaps over `gap_seconds`. Includes open sessions.

    A late post may extend a session or merge two. Merging intervals gives the same sessions
    regardless of how they are grouped, so each batch writes only the intervals for its own posts,
    and the table's merge function combines them with overlapping or adjacent sessions.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 30 * MINUTE,
        early_seconds: int = 10 * MINUTE,
        late_seconds: int = DAY,
    ):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._timely = _received_within(early_seconds, late_seconds)
        self._seen = SeenPostStore(self)
        self._sessions = self.table(
            "sessions",
            """user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP,
            posts BIGINT, first_post_id BIGINT""",
            merge=self._chain,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = with_column_once(
            stream.filter(F.isnotnull("user_id")), "posted_at", posted_at()
        )
        return posts.filter(self._timely).select(
            "id", "user_id", "received_at", "posted_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self._seen.new_posts(batch, batch_id) as posts:
            self._sessions.upsert(self._slots(posts), batch_id)

    def sessions(self) -> DataFrame:
        return self._sessions.read()

    def _chain(self, intervals: DataFrame) -> DataFrame:
        return self._join_spans(
            with_run_start(intervals, ["user_id"], self._gap_seconds), "run_start"
        )

    def _slots(self, posts: DataFrame) -> DataFrame:
        """Pre-aggregate each author's posts into one interval per `gap_seconds` time bucket.

        This is safe because posts in the same bucket always belong to the same session.
        """
        post_intervals = posts.select(
            "user_id",
            F.col("posted_at").alias("started_at"),
            F.col("posted_at").alias("ended_at"),
            F.lit(1).alias("posts"),
            F.col("id").alias("first_post_id"),
            period_index("posted_at", self._gap_seconds).alias("slot"),
        )
        return self._join_spans(post_intervals, "slot")

    @staticmethod
    def _join_spans(intervals: DataFrame, group_col: str) -> DataFrame:
        merged = intervals.groupBy("user_id", group_col).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("posts").alias("posts"),
            F.min("first_post_id").alias("first_post_id"),
        )
        return merged.drop(group_col)


class AuthorMood(StreamJob):
    """Tracks each author's exponential moving average score and negative streaks in arrival order.

    Each post updates the mood to `inertia * mood + (1 - inertia) * score`. The update is linear and
    streaks can be merged at their boundaries, so any segment of posts reduces to a small partial
    aggregate. A high-volume author's posts are therefore aggregated in parallel blocks, and only
    the partial aggregates are merged into the stored state. Each batch upserts the changed authors.

    A later batch may contain a post with the same arrival time as an author's latest post but a
    smaller id. Posts at that timestamp therefore stay `open`: when the author next posts, they are
    reapplied on top of `settled`, the state that preceded them.
    """

    needs_arrival_order = True

    _STATE = """posts BIGINT, mood DOUBLE,
        current_streak BIGINT, longest_streak BIGINT, last_post_id BIGINT"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: DataFrame,
        inertia: float = 0.75,
    ):
        super().__init__(spark, folder)
        self._dictionary = dictionary
        self._inertia = inertia
        self._seen = SeenPostStore(self)
        schema = f"user_id BIGINT, {self._STATE}, settled STRUCT<{self._STATE}>"
        self._moods = self.table("moods", schema, merge=self._keep_newest)
        self._open = self.table(
            "open",
            "user_id BIGINT, received_at TIMESTAMP, id BIGINT, score BIGINT",
            merge=lambda df: df.join(
                _get_latest_arrival_times(df), ["user_id", "received_at"]
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", "user_id", "received_at", "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self._seen.new_posts(batch, batch_id) as posts, Scratch() as scratch:
            scored = score_texts(posts.filter(F.isnotnull("user_id")), self._dictionary)
            scores = scratch.materialize(
                scored.select("user_id", "received_at", "id", "score")
            )
            author_filter = build_key_filter(scores, "user_id")
            pending = scores.unionByName(self._open.read(author_filter))
            blocks = assign_range_blocks(
                pending, ["user_id", "received_at", "id"], scratch.materialize
            )
            latest_arrivals = scratch.materialize(
                _get_latest_arrival_times(blocks).toDF("user_id", "newest")
            )
            is_open = F.col("received_at") == F.col("newest")
            flagged = join_evenly(blocks, latest_arrivals, ["user_id"]).withColumn(
                "open", is_open
            )
            prior_states = self._moods.read(author_filter).select("user_id", "settled")
            new_states = self._fold(
                self._stretches(flagged).join(prior_states, "user_id", "left")
            )
            # Upsert moods first, so a replay that recomputes them sees the open posts unchanged.
            self._moods.upsert(new_states, batch_id)
            self._open.upsert(scores, batch_id)

    def moods(self) -> DataFrame:
        return self._moods.read().drop("settled")

    def _fold(self, authors: DataFrame) -> DataFrame:
        """Compute each author's state from all segments, and `settled` from closed ones only."""
        empty_state = F.struct(*map(F.lit, (0, None, 0, 0, None))).cast(
            f"STRUCT<{self._STATE}>"
        )
        initial_state = F.coalesce("settled", empty_state)
        closed_segments = F.filter("stretches", lambda segment: ~segment["open"])
        states = {
            "state": F.aggregate("stretches", initial_state, self._advance),
            "settled": F.aggregate(closed_segments, initial_state, self._advance),
        }
        return authors.withColumns(states).select("user_id", "state.*", "settled")

    def _stretches(self, blocks: DataFrame) -> DataFrame:
        """Return each author's partial aggregates in order, at most two segments per block."""
        window = Window.partitionBy("user_id", BLOCK_COLUMN, "open").orderBy(
            "received_at", "id"
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        score, row_num, size, streak = map(F.col, ("score", "place", "size", "streak"))
        numbered = blocks.withColumns(
            {
                "place": F.row_number().over(window),
                "size": F.count("*").over(full_window),
            }
        )
        last_non_negative_row_num = F.zeroifnull(
            F.max(F.when(score >= 0, row_num)).over(window)
        )
        summary = F.struct(
            BLOCK_COLUMN,
            "open",
            F.count("*").alias("posts"),
            F.min_by(score, row_num).alias("first_score"),
            F.sum(
                score * (1 - self._inertia) * F.pow(self._inertia, size - row_num)
            ).alias("pull"),
            F.count_if(streak == row_num).alias("opening_streak"),
            F.max_by(streak, row_num).alias("closing_streak"),
            F.max(streak).alias("longest_streak"),
            F.max_by("id", row_num).alias("last_post_id"),
        )
        return (
            numbered.withColumn("streak", row_num - last_non_negative_row_num)
            .groupBy("user_id", BLOCK_COLUMN, "open")
            .agg(summary.alias("stretch"))
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list("stretch")).alias("stretches"))
        )

    def _advance(self, state: Column, segment: Column) -> Column:
        mood = F.coalesce(state["mood"], segment["first_score"])
        merged_streak = state["current_streak"] + segment["opening_streak"]
        is_all_negative = segment["opening_streak"] == segment["posts"]
        current_streak = F.when(is_all_negative, merged_streak).otherwise(
            segment["closing_streak"]
        )
        max_streak = F.greatest(
            state["longest_streak"], merged_streak, segment["longest_streak"]
        )
        return F.struct(
            (state["posts"] + segment["posts"]).alias("posts"),
            (mood * F.pow(self._inertia, segment["posts"]) + segment["pull"]).alias(
                "mood"
            ),
            current_streak.alias("current_streak"),
            max_streak.alias("longest_streak"),
            segment["last_post_id"].alias("last_post_id"),
        )

    @staticmethod
    def _keep_newest(states: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*states.drop("user_id").columns), "posts")
        return (
            states.groupBy("user_id")
            .agg(latest.alias("state"))
            .select("user_id", "state.*")
        )


def _get_latest_arrival_times(posts: DataFrame) -> DataFrame:
    return posts.groupBy("user_id").agg(F.max("received_at").alias("received_at"))


def _received_within(early_seconds: int, late_seconds: int) -> Column:
    """Return whether `received_at` is within tolerance of `posted_at`; false if either is null."""
    delay = micros_between("posted_at", "received_at")
    is_on_time = delay.between(
        -early_seconds * MICROS_PER_SECOND, late_seconds * MICROS_PER_SECOND
    )
    return is_on_time.eqNullSafe(True)
