"""Readers for a folder of `<name>.parquet` tables, each with an explicit schema."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.files import HadoopPath

TABLE_SCHEMAS = {
    "posts": schemas.POSTS,
    "raw_messages": schemas.RAW_MESSAGES,
    "topic_records": schemas.TOPIC_RECORDS,
    "notices": schemas.NOTICES,
    "post_links": schemas.POST_LINKS,
    "post_labels": schemas.POST_LABELS,
    "clippings": schemas.CLIPPINGS,
    "documents": schemas.DOCUMENTS,
    "polarity_lexicon": schemas.POLARITY_LEXICON,
    "affect_lexicon": schemas.AFFECT_LEXICON,
    "stop_words": schemas.STOP_WORDS,
    "term_lines": schemas.TERM_LINES,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "lexicon_edits": schemas.LEXICON_EDITS,
}

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the named table from `folder`.

    Set `spread` before expensive per-row work. A scan has at most one task per row group, so a
    table with a few small files would leave most cores idle and is repartitioned to increase
    parallelism. A table that is already large enough to use every core is never shuffled.
    """
    location = table_location(spark, folder, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(str(location))
    return _repartition_by_size(df, location) if spread else df


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read the named table as a file stream, repartitioned as in `read_table` with `spread`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # File streams treat a plain path as a directory. A glob can also match a single file.
    stream = reader.parquet(f"{folder}/{{{name}.parquet}}")
    return _repartition_by_size(stream, table_location(spark, folder, name))


def table_location(spark: SparkSession, folder: str, name: str) -> HadoopPath:
    return HadoopPath(spark, f"{folder}/{name}.parquet")


def _repartition_by_size(df: DataFrame, location: HadoopPath) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = list(islice(location.data_file_sizes(), parallelism))
    scan_tasks = sum(1 + size // _ROW_GROUP_BYTES for size in file_sizes)
    target_partitions = min(parallelism, sum(file_sizes) // _MIN_TASK_BYTES)
    if target_partitions < 2 * max(scan_tasks, 1):
        return df
    return df.repartition(target_partitions)
