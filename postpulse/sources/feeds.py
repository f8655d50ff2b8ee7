"""Streaming file sources that read landing folders, where a receiver writes complete files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postpulse import schemas
from postpulse.files import HadoopPath
from postpulse.functions.expressions import array_literal
from postpulse.scratch import temporary_folder
from postpulse.sources.lines import read_lines

_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Feed:
    """A landing folder with its file format, schema and arrival timestamp column."""

    folder: str
    file_format: str
    schema: str
    arrival: str = "received_at"

    def stream(
        self, spark: SparkSession, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the feed as a stream, which can start before the first file arrives."""
        location = HadoopPath(spark, self.folder)
        if not location.exists():
            location.make_folder()
        reader = _stream_reader(spark, max_files_per_batch).option(
            "recursiveFileLookup", True
        )
        return reader.format(self.file_format).schema(self.schema).load(self.folder)

    def land(self, df: DataFrame) -> None:
        """Append `df` to the feed as new files."""
        writer = df.write.format(self.file_format).option(
            "timestampFormat", _JSON_TIMESTAMP_FORMAT
        )
        writer.mode("append").save(self.folder)


def message_feed(folder: str) -> Feed:
    """Return a JSON Lines feed of raw payloads with their id, connection and arrival time."""
    return Feed(folder, "json", schemas.RAW_MESSAGES)


def post_feed(folder: str) -> Feed:
    return Feed(folder, "parquet", schemas.POSTS)


def notice_feed(folder: str) -> Feed:
    return Feed(folder, "parquet", schemas.NOTICES)


def record_feed(folder: str) -> Feed:
    """Return a feed of binary topic messages, each with its id and append timestamp."""
    return Feed(folder, "parquet", schemas.TOPIC_RECORDS, arrival="appended_at")


def read_raw_line_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files of raw lines (no envelope) using the message feed schema.

    The arrival time is the file's modification time. The message id is the sum of a file path
    hash, the split's start offset and the line's index within the split. Ids therefore preserve
    line order within a file, while files of any size can still be read in parallel.
    """
    # A split contains the lines that start after its first byte, up to the next split's first byte.
    position = F.col("part") + F.sign("part").cast("bigint") + F.col("lines_before")
    return read_lines(_stream_reader(spark, max_files_per_batch), folder).select(
        (F.shiftright(F.xxhash64("file"), 1) + position).alias("message_id"),
        F.lit(0).cast("bigint").alias("connection_id"),
        F.col("written_at").alias("received_at"),
        "payload",
    )


def replay(archives: Mapping[Feed, DataFrame], parts: int) -> Iterator[int]:
    """Replay archived rows into their feeds in `parts` arrival-time buckets of similar row count.

    Yields after each non-empty bucket so the caller can let a streaming job catch up, which is
    how new jobs are backfilled. Regardless of the bucket count, each archive is scanned twice: for
    arrival-time quantiles and for a partitioned write. Publishing a bucket only moves its folder.
    """
    arrivals = [df.select(F.unix_micros(feed.arrival)) for feed, df in archives.items()]
    quantiles = F.percentile_approx(
        "at", [(bucket + 1) / parts for bucket in range(parts)]
    )
    (bounds,) = reduce(DataFrame.union, arrivals).toDF("at").agg(quantiles).first()
    if bounds is None:
        return
    spark = arrivals[0].sparkSession
    with temporary_folder(spark, "spans") as folder:
        staged = {
            feed: HadoopPath(spark, f"{folder}/{i}") for i, feed in enumerate(archives)
        }
        for feed, df in archives.items():
            bucketed = df.withColumn(
                "span", _arrival_bucket(F.unix_micros(feed.arrival), bounds[:-1])
            )
            writer = bucketed.hint("rebalance", "span").write.partitionBy("span")
            writer.option("timestampFormat", _JSON_TIMESTAMP_FORMAT).save(
                str(staged[feed]), feed.file_format
            )
            HadoopPath(spark, feed.folder).make_folder()
        for bucket in range(parts):
            bucket_paths = {
                feed: root / f"span={bucket}" for feed, root in staged.items()
            }
            pending_paths = {
                feed: path for feed, path in bucket_paths.items() if path.exists()
            }
            for feed, path in pending_paths.items():
                path.move_to(HadoopPath(spark, feed.folder) / f"span-{bucket}")
            if pending_paths:
                yield bucket


def _arrival_bucket(micros: Column, bounds: list[int]) -> Column:
    return F.size(
        F.filter(array_literal(bounds, "ARRAY<BIGINT>"), lambda bound: bound < micros)
    )


def _stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    if max_files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
