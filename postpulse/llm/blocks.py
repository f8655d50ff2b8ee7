"""Utilities for applying a vectorised kernel to a text column in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.operators.columns import quoted

# A kernel's working set is tens of times larger than its input and should roughly fit in CPU cache.
BLOCK_BYTES = 1 << 20

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2 << 20


def sanitize_text_column(name: str) -> Column:
    """Return the column as `text`, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    valid_utf8 = F.make_valid_utf8(F.col(quoted(name)).cast("string"))
    return F.coalesce(valid_utf8, F.lit("")).alias("text")


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only `id`, `text` and `extra_columns` to avoid column name collisions."""
    return docs.select(
        F.col(quoted(id_column)).alias("id"),
        sanitize_text_column(text_column),
        *extra_columns,
    )


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a getter that deserialises it once per task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> T:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_value


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into blocks of about `block_bytes`. The first column must be text."""
    for batch in filter(len, batches):
        # Add a per-row overhead, since empty rows also use memory.
        ends = np.cumsum(
            pc.binary_length(batch.column(0)).to_numpy() + 64, dtype=np.int64
        )
        num_blocks = max(1, round(ends[-1] / block_bytes))
        block_starts = np.flatnonzero(
            np.diff((ends - 1) * num_blocks // ends[-1], prepend=-1)
        )
        for start, end in pairwise([*block_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly `batch_size` rows; the last batch may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = batch_size
        buffer.append(batch)
        remaining -= batch.num_rows
    if remaining < batch_size:
        yield pa.concat_batches(buffer)


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to size-bounded blocks with `mapInArrow`. The first column must be text.

    Spark's default batches hold up to 64 MB, and several copies are held off-heap at once. This
    function therefore lowers the session's batch size limit unless it was set explicitly.
    """
    conf = df.sparkSession.conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(split_by_bytes(batches, block_bytes))
        # Release unused Arrow memory, since the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Callable[..., Sequence],
    added_schema: str,
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Append the columns in `added_schema` without a shuffle, returning one row per input row.

    `kernel` receives one Arrow array per column in `inputs`, the first of which must be text, and
    returns one array per added column. `keep` lists the columns to pass through (all by default).
    An existing column with the same name as an added column is replaced.
    """
    new_fields = StructType.fromDDL(added_schema)
    passthrough = get_passthrough_columns(df, keep, new_fields.names)
    types = to_arrow_schema(new_fields).types
    input_count = len(inputs)

    def append_columns(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            results = kernel(*block.columns[:input_count])
            arrays = [
                pa.array(data).cast(dtype)
                for data, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch(
                [*block.columns[input_count:], *arrays], names=schema.names
            )

    schema = StructType([*df.select(passthrough).schema, *new_fields])
    aliased = (
        column.alias(f"c{n}") for n, column in enumerate([*inputs, *passthrough])
    )
    return map_blocks(df.select(*aliased), append_columns, schema, block_bytes)


def get_passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, replaced: Sequence[str]
) -> list[Column]:
    """Return the columns in `keep` (all if None), excluding `replaced` case-insensitively."""
    excluded = {name.lower() for name in replaced}
    names = df.columns if keep is None else keep
    return [F.col(quoted(name)) for name in names if name.lower() not in excluded]
