"""Join strategies that avoid shuffling a large table, or salt its skewed keys when they must."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.scratch import materialize

# With a few numeric columns, this many rows make a hash table of about 64 MB.
BROADCAST_ROWS = 1_000_000
ROWS_PER_SHARD = 1_000_000

_KEY_BUCKETS = 4_096
_KEY_RANGES = 32

# A Bloom filter block is eight 64-bit words. At 32 keys per block, the false positive rate is 0.1%.
_BLOCK_WORDS, _KEYS_PER_BLOCK = 8, 32

KeyFilter = Callable[[DataFrame], DataFrame]


def with_join_hint(
    stored: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit.

    Larger tables use a shuffle hash join, which gives the same result and sorts neither side.
    """
    return stored.hint(
        "broadcast" if stored.count() <= broadcast_rows else "shuffle_hash"
    )


def look_up(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left join wide rows to a narrow, materialized lookup table using null-safe equality.

    If the table is too large to broadcast, a bounded-size Bloom filter is broadcast instead. The
    rows are then scanned twice, but only those that pass the filter are shuffled.
    """
    row_count = stored.count()
    aliases = {key: f"_stored_{key}" for key in keys}
    lookup = stored.withColumnsRenamed(aliases)
    condition = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in aliases.items()
    ]
    if row_count <= broadcast_rows:
        return rows.join(F.broadcast(lookup), condition, "left").drop(*aliases.values())
    candidates, unmatched = split_by_bloom_filter(rows, stored.select(*keys), row_count)
    joined = candidates.join(lookup.hint("shuffle_hash"), condition, "left").drop(
        *aliases.values()
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on the columns of `keys`.

    The keys are broadcast as a split-block Bloom filter (Putze, Sanders and Singler, 2007): each
    sets one bit in every word of its block. There are at most `BROADCAST_ROWS` blocks, so the false
    positive rate is about 1% at 50 million keys, 17% at 100 million and 70% at 200 million.
    """
    num_blocks = min(num_keys // _KEYS_PER_BLOCK + 1, BROADCAST_ROWS)
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys.columns)
    )
    block = F.pmod(key_hash, num_blocks)
    one = F.lit(1).cast("long")
    bits = [
        F.shiftright(F.xxhash64(key_hash), 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOCK_WORDS)
    ]
    words = F.array(*(F.bit_or(F.call_function("shiftleft", one, bit)) for bit in bits))
    bloom = keys.groupBy(block.alias("_block")).agg(words.alias("_words"))
    joined = rows.join(F.broadcast(bloom), block == F.col("_block"), "left")
    all_set = F.least(
        *(F.getbit(F.col("_words")[word], bit) for word, bit in enumerate(bits))
    )
    may_match = all_set.eqNullSafe(1)
    return tuple(
        joined.filter(cond).drop(*bloom.columns) for cond in (may_match, ~may_match)
    )


def join_evenly(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner or left join rows with potentially skewed keys to a narrow, materialized table.

    If the table is too large to broadcast, a salted join is used. Each hot key's rows are hashed
    into shards of about `rows_per_shard` rows, and its table rows are replicated to every shard.
    """
    keys = list(keys)
    if stored.count() <= broadcast_rows:
        return rows.join(F.broadcast(stored), keys, how)
    shards_needed = F.ceil(F.count("*") / rows_per_shard).alias("_shards")
    skewed = with_join_hint(
        materialize(rows.groupBy(keys).agg(shards_needed).filter("_shards > 1"))
    )
    shards = F.coalesce("_shards", F.lit(1))
    salted = rows.join(skewed, keys, "left").withColumn(
        "_shards", F.pmod(F.xxhash64("*"), shards)
    )
    salts = F.explode(F.sequence(F.lit(0), shards - 1))
    replicated = stored.join(skewed, keys, "left").withColumn("_shards", salts)
    return salted.join(replicated, [*keys, "_shards"], how).drop("_shards")


def build_key_filter(batch: DataFrame, *keys: str) -> KeyFilter:
    """Return a function that filters a stored table to the keys in `batch`, which should be cached.

    The first key must be an integer. A few range predicates covering its values are pushed down to
    the Parquet scan, and an outlier gets its own range instead of widening another. Scanned rows
    are not shuffled unless the batch is too large to broadcast. Nothing is computed until the
    returned function is called.
    """

    @cache
    def get_count_and_ranges() -> tuple[int, list[tuple[int, int]]]:
        key = F.col(keys[0])
        row_count, min_key, max_key = batch.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        if min_key is None:
            return row_count, []
        bucket = F.shiftright(key, ((max_key - min_key) // _KEY_BUCKETS).bit_length())
        bucket_bounds = batch.groupBy(bucket).agg(F.min(key), F.max(key))
        ranges = sorted(row[1:] for row in bucket_bounds.dropna().collect())
        by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        splits = [0, *sorted(by_gap[: _KEY_RANGES - 1]), len(ranges)]
        return row_count, [
            (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(splits)
        ]

    def filter_by_keys(stored: DataFrame) -> DataFrame:
        row_count, ranges = get_count_and_ranges()
        in_range = reduce(
            or_, (F.col(keys[0]).between(*bounds) for bounds in ranges), F.lit(False)
        )
        batch_keys = batch.select(*keys)
        batch_keys = (
            F.broadcast(batch_keys)
            if row_count <= BROADCAST_ROWS
            else batch_keys.distinct()
        )
        return (
            stored.filter(in_range)
            .join(batch_keys, list(keys), "left_semi")
            .select(stored.columns)
        )

    return filter_by_keys
