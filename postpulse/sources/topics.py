"""Read a topic as a stream of `record_id`, `appended_at`, `datum`, `partition` and `offset`.

A location is either `kafka://host:port` or a Parquet folder used in place of a broker.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.scratch import materialize, temporary_folder
from postpulse.sinks.topics import KAFKA_SCHEME

# A record id packs the partition number into the high bits and the offset into this many low bits.
_OFFSET_BITS = 47
_FOLDER_COLUMNS = """topic STRING, value BINARY, message_id BIGINT,
    partition BIGINT, offset BIGINT, timestamp TIMESTAMP"""


@dataclass(frozen=True)
class Topic:
    """`client` holds further Kafka client settings, such as `security.protocol`."""

    location: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict)

    def kafka_options(self, max_messages: int | None = None) -> dict[str, str]:
        settings = {
            "bootstrap.servers": self.location.removeprefix(KAFKA_SCHEME),
            **self.client,
        }
        rate_limit = (
            {} if max_messages is None else {"maxOffsetsPerTrigger": str(max_messages)}
        )
        client_opts = {f"kafka.{name}": value for name, value in settings.items()}
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
            **client_opts,
        }

    def stream(
        self,
        spark: SparkSession,
        max_messages: int | None = None,
        max_files: int | None = None,
    ) -> DataFrame:
        """Stream from the earliest offset, reading at most `max_messages` per micro-batch.

        Folder sources read whole files, oldest first, optionally capped by `max_files`. For these,
        `max_messages` is converted to a file limit using the largest per-file row count at startup.
        """
        if self.location.startswith(KAFKA_SCHEME):
            reader = spark.readStream.format("kafka").options(
                **self.kafka_options(max_messages)
            )
            return kafka_records(reader.load())
        reader = spark.readStream.schema(_FOLDER_COLUMNS)
        if max_messages is not None:
            file_limit = self._files_within(spark, max_messages)
            max_files = min(file_limit, max_files or file_limit)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        messages = reader.parquet(self.location, recursiveFileLookup=True)
        return messages.filter(F.col("topic") == self.name).select(
            F.col("message_id").alias("record_id"),
            F.coalesce("timestamp", "_metadata.file_modification_time").alias(
                "appended_at"
            ),
            F.col("value").alias("datum"),
            "partition",
            "offset",
        )

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Return each `partition` with its `end_offset`, the offset of the next message."""
        if not self.location.startswith(KAFKA_SCHEME):
            grouped = (
                self._files(spark)
                .filter(F.col("topic") == self.name)
                .groupBy("partition")
            )
            return materialize(grouped.agg((F.max("offset") + 1).alias("end_offset")))
        # A stream started at the latest offsets reads no data but reports them in its progress.
        options = self.kafka_options() | {"startingOffsets": "latest"}
        writer = spark.readStream.format("kafka").options(**options).load().writeStream
        with temporary_folder(spark, "offsets") as folder:
            query = writer.trigger(availableNow=True).start(
                format="noop", checkpointLocation=folder
            )
            query.awaitTermination()
        offsets = json.loads(query.lastProgress.json)["sources"][0]["endOffset"][
            self.name
        ]
        columns = {
            "partition": list(map(int, offsets)),
            "end_offset": list(offsets.values()),
        }
        return spark.createDataFrame(pa.table(columns))

    def _files(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_FOLDER_COLUMNS).parquet(
            self.location, recursiveFileLookup=True
        )

    def _files_within(self, spark: SparkSession, max_messages: int) -> int:
        row_counts = (
            self._files(spark)
            .select("_metadata.file_path")
            .groupBy("file_path")
            .count()
        )
        (max_rows,) = row_counts.agg(F.coalesce(F.max("count"), F.lit(1))).first()
        if max_rows > max_messages:
            raise ValueError(
                f"A file of {self.location} has {max_rows} messages; allow that many."
            )
        return max_messages // max_rows


def kafka_records(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    partition = F.col("partition").cast("bigint")
    return df.select(
        (F.shiftleft(partition, _OFFSET_BITS) + F.col("offset")).alias("record_id"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("datum"),
        partition.alias("partition"),
        "offset",
    )


def to_messages(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert topic records, each containing one raw line, to the message feed schema."""
    return records.select(
        F.col("record_id").alias("message_id"),
        F.zeroifnull("partition").alias("connection_id"),
        F.col("appended_at").alias("received_at"),
        F.col("datum").cast("string").alias("payload"),
        *passthrough_cols,
    )
