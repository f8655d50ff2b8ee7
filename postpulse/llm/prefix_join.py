"""A sort-merge range join of keys with the prefixes that they start with, in built-in functions.

All keys with a given prefix form one interval of the sorted order, and two such intervals are
either nested or apart. Keys and interval ends are sorted together, and one sweep keeps the stack
of open intervals: a start pushes, an end pops, and a key reads the stack. Nested prefixes differ in
length, so the stack is held as a set of bits, one per length, and both a push and a pop flip a bit.
The sweep is then a running XOR.

The sorted rows are range-partitioned into blocks of even size, so a key that holds most of the
rows just spans several. Each block starts from the stack that the blocks before it leave, which is
one small row per block. Neither side is collected or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import array_literal
from postpulse.operators.ordering import BLOCK_COLUMN, assign_range_blocks

_PUSH, _READ, _POP = range(3)
# No UTF-8 text holds this byte, so it sorts after every continuation of a prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def add_matching_prefixes(
    rows: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Add `enclosing`: those of the one-column `prefixes` that `key` starts with, shortest first.

    Every row stays, repeated ones too. A null key or prefix matches nothing.
    """
    listed = prefixes.toDF("prefix").filter("prefix IS NOT NULL").distinct()
    start = F.col("prefix").cast("binary")
    size = F.length("prefix")
    # There are fewer distinct lengths than the longest prefix has characters.
    lengths = sorted(row[0] for row in listed.select(size).distinct().collect())
    all_lengths = array_literal(lengths, "ARRAY<INT>")
    words = [f"stack_{number}" for number in range(len(lengths) // 64 + 1)]

    bit = (F.array_position(all_lengths, size) - 1).cast("int")
    flip = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    flips = [
        F.when(F.shiftright(bit, 6) == n, flip).alias(word)
        for n, word in enumerate(words)
    ]
    ends = (
        F.lit(_PUSH),
        start,
        F.lit(_POP),
        F.concat(start, F.lit(_UPPER_BOUND_SENTINEL)),
    )
    borders = listed.select(F.stack(F.lit(2), *ends).alias("step", "position"), *flips)
    reads = rows.select(
        F.lit(_READ).alias("step"),
        key.cast("binary").alias("position"),
        F.struct("*").alias("row"),
    )
    events = borders.unionByName(reads, allowMissingColumns=True)
    blocks = assign_range_blocks(
        events.withColumn("tie", F.xxhash64("row")), ["position", "step", "tie"]
    )

    earlier = Window.orderBy(BLOCK_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    inherited = (
        blocks.groupBy(BLOCK_COLUMN)
        .agg(*(F.bit_xor(word).alias(word) for word in words))
        .select(
            BLOCK_COLUMN,
            *(F.bit_xor(word).over(earlier).alias(f"old_{word}") for word in words),
        )
    )
    so_far = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy("position", "step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stack = [
        F.zeroifnull(F.bit_xor(word).over(so_far)).bitwiseXOR(
            F.zeroifnull(f"old_{word}")
        )
        for word in words
    ]
    swept = blocks.join(F.broadcast(inherited), BLOCK_COLUMN).withColumn(
        "stack", F.array(*stack)
    )

    def is_open(_: Column, place: Column) -> Column:
        return F.getbit(F.col("stack")[F.shiftright(place, 6)], place % 64) == 1

    text = F.col("position").cast("string")
    enclosing = F.transform(
        F.filter(all_lengths, is_open), lambda length: F.left(text, length)
    )
    return swept.filter(F.col("step") == _READ).select(
        "row.*", enclosing.alias("enclosing")
    )
