"""Load plain-text stream dumps of any file size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.joins import with_join_hint
from postpulse.operators.messages import NOTICE_KINDS, to_archive_schema, parse_messages
from postpulse.scratch import Scratch
from postpulse.sinks.tables import VersionedTable
from postpulse.sources.lines import read_lines

_LAST_DATE_PATTERN = r".*(\d{4}-\d\d-\d\d)"
_BYTE_ORDER_MARK_SIZE = 3


def load_dumps(spark: SparkSession, dumps_path: str, output: str) -> DataFrame:
    """Write the `index`, `statuses` and `quarantine` tables under `output`, and return the index.

    The index has one row per line: `file`, `dt` (the last date in the file path), `line_no`
    (1-based), `byte_offset`, `byte_length` (excluding the line terminator), `kind` and, for
    statuses, `post_id`. Trailing data after a file's last line terminator is not indexed; it is
    quarantined with the malformed lines. Each run overwrites all three tables.

    Files are split across tasks, and each line is read and parsed once. Tasks compute positions
    relative to their split, and a table with one row per split converts them to file positions.
    """
    kind, is_line = F.col("kind"), F.col("is_line")
    with Scratch() as scratch:
        parsed = parse_messages(read_lines(spark.read, dumps_path)).withColumns(
            {
                "byte_length": F.octet_length("payload").cast("bigint"),
                "message": F.when(
                    kind == "status", F.col("message").dropFields(*NOTICE_KINDS)
                ),
            }
        )
        lines = _add_line_positions(scratch.materialize(parsed), scratch)
        keys = "file", "dt", "line_no"
        posts = lines.filter(is_line & (kind == "status")).select(*keys, "message.*")
        tables = {
            "statuses": to_archive_schema(posts),
            "quarantine": lines.filter(~is_line | (kind == "malformed")).select(
                *keys, "payload"
            ),
            "index": lines.filter(is_line).select(
                *keys,
                "byte_offset",
                "byte_length",
                kind,
                F.col("message.id").alias("post_id"),
            ),
        }
        for name, df in tables.items():
            VersionedTable(spark, f"{output}/{name}").replace(df)
    return VersionedTable(spark, f"{output}/index").read()


def _add_line_positions(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `dt`, `line_no`, `byte_offset` and `is_line` (whether the row has a line terminator)."""
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("part")
    # The reader silently skips a byte order mark, so a file with one is larger than its lines.
    has_bom = F.col("file_size") > F.sum("bytes").over(file_window)
    bom_size = F.when(has_bom, _BYTE_ORDER_MARK_SIZE).otherwise(0)
    splits = (
        lines.groupBy("file", "file_size", "part")
        .agg(F.count("*").alias("lines"), F.sum("size").alias("bytes"))
        .select(
            "file",
            "part",
            F.regexp_extract("file", _LAST_DATE_PATTERN, 1)
            .try_cast("date")
            .alias("dt"),
            (F.sum("lines").over(running_window) - F.col("lines") + 1).alias(
                "first_line"
            ),
            (F.sum("bytes").over(running_window) - F.col("bytes") + bom_size).alias(
                "first_byte"
            ),
        )
    )
    offset = F.col("first_byte") + F.col("bytes_before")
    return lines.join(
        with_join_hint(scratch.materialize(splits)), ["file", "part"]
    ).withColumns(
        {
            "line_no": F.col("first_line") + F.col("lines_before"),
            "byte_offset": offset,
            "is_line": offset + F.col("size") != F.col("file_size") + 1,
        }
    )
