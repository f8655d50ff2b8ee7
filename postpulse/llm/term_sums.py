"""Corpus term counts and per-document sums of values from a term lookup table.

A term is whatever the tokenizer emits, such as a word or a byte with its context. The vocabulary
is unbounded, so the full term table is never collected to the driver. Only the most frequent terms,
up to a fixed limit, are broadcast. This resolves most occurrences map-side and keeps hot keys out
of the shuffle. The remaining occurrences are joined with the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import to_list_array, offsets_to_row_indices
from postpulse.llm.blocks import map_blocks, map_texts, broadcast_value
from postpulse.scratch import materialize

# Maps a batch of texts to per-text offsets and a flat array of terms.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, pa.Array]]

COMMON_TERMS = 1 << 18
_COMMON_TERM_BYTES = 64
_MAX_BUFFERED_ROWS = 1 << 19
_BLOCK_BYTES = 2 << 20


def count_terms(docs: DataFrame, tokenizer: Tokenizer, term_type: str) -> DataFrame:
    """Count each `term` in `text` over all rows (`uses`) and rows with `learn` set (`count`)."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for block in blocks:
            for is_training in (True, False):
                _, terms = tokenizer(
                    block["text"].filter(pc.equal(block["learn"], is_training))
                )
                term, occurrences = pc.value_counts(terms).flatten()
                train_count = pc.multiply(occurrences, int(is_training))
                buffer.append(
                    pa.table({"term": term, "uses": occurrences, "count": train_count})
                )
            if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_ROWS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_ROWS:
                    yield from buffer.pop().to_batches(1 << 16)
        if buffer:
            yield from _merge_counts(buffer).to_batches(1 << 16)

    schema = f"term {term_type}, uses BIGINT, count BIGINT"
    partial_counts = map_blocks(
        docs.select("text", "learn"), count_partition, schema, _BLOCK_BYTES
    )
    # Tasks have already pre-aggregated their rows, so Spark's map-side aggregation is unnecessary.
    by_term = partial_counts.repartition("term").groupBy("term")
    return by_term.agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))


def sum_term_values(
    docs: DataFrame,
    tokenizer: Tokenizer,
    term_table: DataFrame,
    value_columns: Sequence[str],
    max_broadcast_terms: int = COMMON_TERMS,
) -> DataFrame:
    """Return the number of `terms` per `id` and the sum of each value column over those terms.

    `term_table` must be materialized and have a row with `term` and `uses` for every term in
    `docs`. `max_broadcast_terms` limits the broadcast size and does not affect the result.
    """
    get_common_terms = broadcast_value(
        docs.sparkSession,
        _most_frequent_terms(term_table, value_columns, max_broadcast_terms),
    )

    def sum_common_terms(texts: pa.Array) -> list:
        offsets, terms = tokenizer(texts)
        lookup = get_common_terms()
        term_indices = (
            pc.index_in(terms, lookup["term"]).fill_null(len(lookup)).to_numpy()
        )
        row_indices = offsets_to_row_indices(offsets)
        sums = [
            np.bincount(
                row_indices, np.append(lookup[name], 0.0)[term_indices], len(texts)
            )
            for name in value_columns
        ]
        rare_indices = np.flatnonzero(term_indices == len(lookup))
        return [
            to_list_array(
                np.searchsorted(rare_indices, offsets), terms.take(rare_indices)
            ),
            np.diff(offsets),
            *sums,
        ]

    term_type = term_table.schema["term"].dataType.simpleString()
    added_schema = f"rare ARRAY<{term_type}>, terms BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in value_columns
    )
    common_sums = materialize(
        map_texts(
            docs, [F.col("text")], sum_common_terms, added_schema, ["id"], _BLOCK_BYTES
        )
    )
    rare_values = common_sums.select("id", F.explode("rare").alias("term")).join(
        term_table, "term"
    )
    partial_sums = common_sums.drop("rare").union(
        rare_values.select("id", F.lit(0), *value_columns)
    )
    return partial_sums.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in ("terms", *value_columns))
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    by_term = pa.concat_tables(partial_counts).group_by("term", use_threads=False)
    sums = by_term.aggregate([("uses", "sum"), ("count", "sum")])
    return sums.rename_columns({"uses_sum": "uses", "count_sum": "count"})


def _most_frequent_terms(
    term_table: DataFrame, value_columns: Sequence[str], limit: int
) -> pa.Table:
    """Collect up to `limit` frequent short terms, using a histogram of a few hundred buckets."""
    short_terms = term_table.filter(
        F.octet_length(F.col("term").cast("string")) <= _COMMON_TERM_BYTES
    )
    frequency_bucket = F.floor(8 * F.log2("uses"))
    min_bucket = float("inf")
    for bucket, size in sorted(
        short_terms.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= size
        if limit < 0:
            break
        min_bucket = bucket
    return (
        short_terms.filter(frequency_bucket >= min_bucket)
        .select("term", *value_columns)
        .toArrow()
        .combine_chunks()
    )
