"""Shared base class and state stores for checkpointed streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.files import CommitLog, HadoopPath
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.joins import build_key_filter
from postpulse.scratch import cached
from postpulse.session import BATCH_SETTINGS
from postpulse.sinks.tables import Transform, UpsertTable, unchanged

DEFAULT_INTERVAL = "1 minute"

_POLL_SECONDS = 1
# Sentinel earlier than any arrival time, with headroom so that subtraction does not overflow.
_MIN_TIMESTAMP_MICROS = -(2**62)


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to tables with `foreachBatch`.

    The checkpoint is stored in `folder` with the job's tables because they share batch ids. Spark
    may replay a batch after a failure, so `process` must be idempotent for a given batch id.

    Batches only append to the job's tables. Compaction happens in `maintain`, which `run` and
    `catch_up` call from the thread awaiting the query, so it never blocks a batch.
    """

    # Whether the result depends on batches being ordered by arrival time.
    needs_arrival_order = False
    batch_settings = BATCH_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[tuple[UpsertTable, Transform]] = []

    def table(
        self,
        name: str,
        schema: str,
        merge: Transform = unchanged,
        retained: Transform = unchanged,
    ) -> UpsertTable:
        """Register a table in the job's folder. `retained` filters its rows during compaction."""
        table = UpsertTable(self.spark, f"{self.folder}/{name}", schema, merge)
        self._tables.append((table, retained))
        return table

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its batches reach `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    def is_finished(self) -> bool:
        """Return whether the job can stop because further input cannot change the result."""
        return False

    def maintain(self) -> None:
        """Compact any tables that are due. Safe to run concurrently with batches."""
        for table, retention_filter in self._tables:
            table.compact(retention_filter)

    def start(
        self, stream: DataFrame, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a query triggered every `interval`. Callers should run `maintain` periodically."""
        return self._writer(stream).trigger(processingTime=interval).start()

    def run(self, stream: DataFrame, interval: str = DEFAULT_INTERVAL) -> None:
        """Start the query and block until the job ends."""
        self._wait_for(self.start(stream, interval))

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._wait_for(self._writer(stream).trigger(availableNow=True).start())

    def _wait_for(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(_POLL_SECONDS) and not self.is_finished():
                self.maintain()
        finally:
            query.stop()
        self.maintain()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        for key, default in self.batch_settings.items():
            conf.set(key, conf.get(key, default))
        self.process(batch, batch_id)


class BatchCounter:
    """A running total persisted across restarts. A replayed batch gets the same starting value."""

    def __init__(self, spark: SparkSession, folder: str, start: int = 0):
        self._totals = CommitLog(HadoopPath(spark, folder))
        self._start = start

    def before(self, batch_id: int) -> int:
        """Return the total before `batch_id`. All earlier batches must have been recorded."""
        return self._totals.read(batch_id) if batch_id else self._start

    def has_recorded(self, batch_id: int) -> bool:
        return self._totals.newest() > batch_id

    def record(self, batch_id: int, total: int) -> None:
        self._totals.write(batch_id + 1, total)

    def latest(self) -> int:
        return self.before(self._totals.newest())


class MaxArrivalTracker(BatchCounter):
    """Tracks the maximum arrival time seen in a stream, in microseconds."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, start=_MIN_TIMESTAMP_MICROS)

    def advance(self, batch_id: int, batch_max_micros: int | None) -> None:
        if not self.has_recorded(batch_id):
            arrival_micros = (
                _MIN_TIMESTAMP_MICROS if batch_max_micros is None else batch_max_micros
            )
            self.record(batch_id, max(self.before(batch_id), arrival_micros))


class SeenPostStore:
    """Stores processed post ids to deduplicate across batches, however late a duplicate arrives.

    Ids increase over time, so a batch reads only a few narrow id ranges and Parquet statistics
    prune the rest of the table.
    """

    def __init__(self, job: StreamJob):
        self._ids = job.table("seen", "id BIGINT")

    @contextmanager
    def new_posts(self, deliveries: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the first delivery of each post not seen in an earlier batch.

        Ids are recorded only after the `with` block has written its results, so a batch that
        fails partway gets the same posts on replay.
        """
        with cached(
            deduplicate_posts(deliveries, *deliveries.drop("id").columns)
        ) as posts:
            unseen = posts.join(
                self._ids.read(build_key_filter(posts, "id")), "id", "left_anti"
            )
            yield unseen
            self._ids.upsert(unseen.select("id"), batch_id)
