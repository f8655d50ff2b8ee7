"""Ingest a topic's backlog into hourly partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import utc_date, utc_hour
from postpulse.scratch import cached
from postpulse.sinks.folders import read_folder, write_batch
from postpulse.sources.topics import to_messages
from postpulse.streaming.base import StreamJob


class TopicLanding(StreamJob):
    """Writes each topic message exactly once, unchanged, to `messages/dt=/hour=/batch_id=`.

    Set a limit on the stream (`Topic.stream`) to bound the batch size for large backlogs. After
    each batch, every topic partition's last stored offset and lag are written to `progress/`. Lag
    is the number of messages left to consume before `end_offsets`.
    """

    def __init__(self, spark: SparkSession, folder: str, end_offsets: DataFrame):
        super().__init__(spark, folder)
        self._ends = end_offsets.toDF("connection_id", "end_offset")
        schema = "connection_id BIGINT, topic_offset BIGINT"
        self._positions = self.table("positions", schema, merge=self._furthest)

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = to_messages(stream, "offset").withColumnRenamed(
            "offset", "topic_offset"
        )
        return messages.withColumns(
            {"dt": utc_date("received_at"), "hour": utc_hour("received_at")}
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as messages:
            rebalanced = messages.hint("rebalance", "dt", "hour")
            write_batch(rebalanced, f"{self.folder}/messages", batch_id, ["dt", "hour"])
            self._positions.upsert(
                messages.select("connection_id", "topic_offset"), batch_id
            )
        lag = F.greatest(
            F.col("end_offset") - F.zeroifnull(F.col("topic_offset") + 1), F.lit(0)
        )
        progress = self._ends.join(
            self._positions.read(), "connection_id", "full"
        ).select(
            "connection_id",
            F.col("topic_offset").alias("last_offset"),
            lag.alias("lag"),
        )
        write_batch(progress, f"{self.folder}/progress", batch_id)

    def messages(self) -> DataFrame:
        schema = """message_id BIGINT, connection_id BIGINT, topic_offset BIGINT,
            dt DATE, hour INT, payload STRING, batch_id BIGINT"""
        return read_folder(self.spark, f"{self.folder}/messages", schema)

    def progress(self) -> DataFrame:
        schema = "batch_id BIGINT, connection_id BIGINT, last_offset BIGINT, lag BIGINT"
        return read_folder(self.spark, f"{self.folder}/progress", schema)

    @staticmethod
    def _furthest(offsets: DataFrame) -> DataFrame:
        return offsets.groupBy("connection_id").agg(
            F.max("topic_offset").alias("topic_offset")
        )
