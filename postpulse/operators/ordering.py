"""Order-dependent operations that stay parallel under key skew.

A window partitioned by author sorts all of a high-volume author's rows in one task. Here the rows
are range-partitioned by key and sort order into evenly sized blocks, so a hot key spans several
blocks. Each operation runs within the blocks, and a summary table of about one row per block
carries state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postpulse.operators.joins import join_evenly
from postpulse.scratch import materialize

BLOCK_COLUMN = "_block"

Materializer = Callable[[DataFrame], DataFrame]


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[str], store: Materializer = materialize
) -> DataFrame:
    """Range-partition the rows and add a block ID that is non-decreasing in `order_by` order.

    Range boundaries are sampled, so the result is materialized to ensure that later scans and
    retried tasks see the same blocks.
    """
    return store(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 0,
    store: Materializer = materialize,
) -> DataFrame:
    """Assign consecutive row numbers from `start` in the given order, using a single shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # These IDs are consecutive within a block, but have gaps between blocks.
    blocks = store(
        sorted_df.withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    sizes = blocks.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.min(name).alias("first_id")
    )
    rows_before = F.sum("size").over(Window.orderBy(BLOCK_COLUMN)) - F.col("size")
    block_offsets = sizes.select(
        BLOCK_COLUMN, (rows_before - F.col("first_id")).alias("_shift")
    )
    return (
        blocks.join(F.broadcast(block_offsets), BLOCK_COLUMN)
        .withColumn(name, F.col(name) + F.col("_shift") + start)
        .drop(BLOCK_COLUMN, "_shift")
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key and range-partitioned into blocks.

    No state is carried across blocks for rows with a null key.
    """

    blocks: DataFrame
    keys: list[str]
    order: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        store: Materializer = materialize,
    ) -> Timeline:
        """Build a timeline. `order_by` should be unique per key, since tied rows share a block."""
        return cls(
            assign_range_blocks(df, [*keys, *order_by], store),
            list(keys),
            list(order_by),
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK_COLUMN)

    def with_previous(self, name: str, value: Column) -> Timeline:
        """Add the last non-null `value` from the key's preceding rows."""

        def last_non_null(column: Column) -> Column:
            return F.last(column, ignorenulls=True)

        last_in_block = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        preceding_rows = self._within_block().rowsBetween(Window.unboundedPreceding, -1)
        previous = F.coalesce(last_non_null(value).over(preceding_rows), "_carry")
        return self._with_carry(name, previous, last_in_block, last_non_null)

    def with_running_sum(self, name: str, value: Column) -> Timeline:
        """Add the running sum of `value` per key, including the current row."""
        window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.sum(value).over(window) + F.zeroifnull("_carry")
        return self._with_carry(name, total, F.sum(value), F.sum)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def _with_carry(
        self,
        name: str,
        result: Column,
        block_agg: Column,
        combine: Callable[[Column], Column],
    ) -> Timeline:
        """Add `result`, which may use `_carry`, the combined aggregate of the key's earlier blocks.

        Only the first key in a block can have earlier blocks, so both broadcast tables have at
        most two rows per block.
        """
        first_keys = self.blocks.groupBy(BLOCK_COLUMN).agg(
            F.min(F.struct(*self.keys)).alias("key")
        )
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_values = (
            self.blocks.join(
                F.broadcast(first_keys.select("key.*")), self.keys, "left_semi"
            )
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(block_agg.alias("_carry"))
            .withColumn("_carry", combine(F.col("_carry")).over(preceding_blocks))
        )
        joined = self.blocks.join(
            F.broadcast(carry_values), [*self.keys, BLOCK_COLUMN], "left"
        )
        return replace(self, blocks=joined.withColumn(name, result).drop("_carry"))


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    within: int,
    store: Materializer = materialize,
) -> DataFrame:
    """Forward as-of join each probe row to the first `event` with the same key at or after it.

    Both sides need the `keys`, an integer time `at` and an integer tiebreaker `serial`. `event` is
    null if there is no match inside the `within` tolerance. The two sides are unioned into one
    timeline, so the cost is one sort, however many probes and events share a key.
    """
    timed_events = events.withColumn("event", F.struct("at", "event"))
    merged = probes.unionByName(timed_events, allowMissingColumns=True)
    reverse_order = {
        "_at": F.bitwise_not("at"),
        "_is_probe": F.isnull("event"),
        "_serial": F.bitwise_not("serial"),
    }
    timeline = Timeline.of(
        merged.withColumns(reverse_order), keys, list(reverse_order), store
    )
    with_next = timeline.with_previous("_next", F.col("event")).rows.filter("_is_probe")
    in_tolerance = F.col("_next.at") - F.col("at") <= within
    return with_next.select(
        *probes.columns, F.when(in_tolerance, F.col("_next.event")).alias("event")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based `rank`.

    Spark trims every group to `limit` rows in each task before the shuffle, so large groups do
    not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def exact_medians(
    df: DataFrame, keys: Sequence[str], store: Materializer = materialize
) -> DataFrame:
    """Compute the exact median `value` per group, averaging the middle two for even-sized groups.

    Unlike the built-in median, this never holds a group's values in one task. No key may be null.
    """
    freq = F.col("_times")
    cum_freq = F.col("_reached")
    size = F.col("_size")
    value_counts = df.groupBy(*keys, "value").agg(F.count("*").alias("_times"))
    timeline = Timeline.of(value_counts, keys, ["value"], store)
    group_sizes = store(timeline.rows.groupBy(*keys).agg(F.sum(freq).alias("_size")))
    cumulative = join_evenly(
        timeline.with_running_sum("_reached", freq).rows, group_sizes, keys
    )
    middle_values = cumulative.filter(
        (2 * cum_freq >= size) & (2 * (cum_freq - freq) <= size)
    )
    return middle_values.groupBy(*keys).agg(F.avg("value").alias("value"))


def with_run_start(
    intervals: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Sessionize each key's intervals (`started_at`, `ended_at`), adding `run_start`.

    A gap longer than `max_gap_seconds` starts a new run. This sorts a key's intervals in one task,
    so pre-aggregate events to one interval per `max_gap_seconds` bucket. The row count then
    depends on the time range rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_run = (
        F.unix_seconds("started_at") - F.unix_seconds(previous_end) <= max_gap_seconds
    )
    new_run_start = F.when(is_same_run, None).otherwise(F.col("started_at"))
    with_boundaries = intervals.withColumn("run_start", new_run_start)
    return with_boundaries.withColumn("run_start", F.max("run_start").over(window))
