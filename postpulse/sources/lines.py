"""Line reader for text files of any size that tracks each line's position in its file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read LF- or CRLF-terminated lines from the files under `folder` without a shuffle.

    Spark divides large files into splits. Each row has the `file`, its `file_size` and
    `written_at`, the split's start offset (`part`), the `payload` without its line terminator, its
    `size` in bytes with the terminator, and its line and byte offsets within the split
    (`lines_before` and `bytes_before`).
    """
    line_bytes = F.col("value").cast("binary")
    payload = F.substring(
        line_bytes, 1, F.length(line_bytes) - F.col("value").endswith("\r").cast("int")
    )
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("_metadata.file_block_start").alias("part"),
        payload.cast("string").alias("payload"),
        (F.length(line_bytes) + 1).cast("bigint").alias("size"),
    )

    def add_split_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Append line and byte offsets, relying on each task reading its splits sequentially.

        Streaming DataFrames have no built-in row numbering.
        """
        split_totals: dict[int, tuple[int, int]] = {}
        for batch in batches:
            splits = np.unique(
                batch["part_key"].to_numpy(), return_index=True, return_counts=True
            )
            for key, start, count in zip(*splits, strict=True):
                chunk = batch.slice(start, count).drop_columns("part_key")
                lines_read, bytes_read = split_totals.get(key, (0, 0))
                offsets = np.cumsum(np.append(bytes_read, chunk["size"]))
                split_totals[key] = lines_read + count, offsets[-1]
                chunk = chunk.append_column(
                    "lines_before", pa.array(lines_read + np.arange(count))
                )
                yield chunk.append_column("bytes_before", pa.array(offsets[:-1]))

    schema = f"{lines.schema.toDDL()}, lines_before BIGINT, bytes_before BIGINT"
    keyed_lines = lines.withColumn("part_key", F.xxhash64("file", "part"))
    return keyed_lines.mapInArrow(add_split_offsets, schema)
