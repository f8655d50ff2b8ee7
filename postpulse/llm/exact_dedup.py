"""Exact deduplication using Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each block of rows sorts its distinct text fingerprints, range-partitions them among owners,
   and sends each owner a Golomb-coded message. Even a text with a billion duplicates contributes
   only one fingerprint per block.
2. Each owner replies to every message with a bitmap of the fingerprints also sent by another block.
3. Rows flagged by a bitmap, or repeated within their block, are duplicate candidates. Only their
   texts are grouped and compared byte for byte, so a fingerprint collision adds work but never
   drops a document. Map-side aggregation means each task shuffles each distinct text once.
4. The group results are joined back to the rows without the texts. Rows in large groups are spread
   across several tasks to avoid join skew.

Texts are duplicates if they are identical, by default after ASCII lowercasing. Null text is treated
as empty. Each duplicate group keeps its largest id, with null ids ordered lowest. Empty input
returns no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm import golomb
from postpulse.llm.arrays import (
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from postpulse.llm.blocks import select_id_and_text, rebatch_by_rows, map_texts
from postpulse.llm.joins import with_ids, without_ids
from postpulse.operators.joins import join_evenly
from postpulse.scratch import Scratch, materialize

# About one in 2 ** EXTRA_FINGERPRINT_BITS unique texts becomes a false-positive candidate.
EXTRA_FINGERPRINT_BITS = 10
ROWS_PER_TASK = 500_000


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignore_case: bool = True,
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    `kept` is true if the row has its group's retained id. Two rows with the same id and text both
    count toward `group_size` and get the same `kept` value. A SHA-256 collision between different
    texts raises `ValueError`, so they are never treated as duplicates.
    """
    rows = select_id_and_text(docs, id_column, text_column)
    digests = materialize(_compute_digests(rows, ignore_case))
    candidate_ids = find_duplicate_candidates(digests, spare_bits, rows_per_task)
    candidates = _add_dedup_keys(with_ids(rows, "id", candidate_ids), ignore_case, "id")
    agg_exprs = F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    groups = materialize(
        candidates.groupBy("digest", "bytes").agg(*agg_exprs).drop("bytes")
    )
    if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
        raise ValueError("Two different texts have the same SHA-256.")
    dup_groups = groups.filter("group_size > 1")
    keep_id = F.when(F.isnull("group_size"), F.col("id")).otherwise(F.col("keep_id"))
    return join_evenly(
        digests, dup_groups, ["digest"], "left", rows_per_task, rows_per_task
    ).select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignore_case: bool = True,
) -> DataFrame:
    """Return exactly one full row per distinct text, even when duplicate rows share an id."""
    with Scratch() as scratch:
        digests = _compute_digests(
            select_id_and_text(docs, id_column, text_column), ignore_case
        )
        candidate_ids = find_duplicate_candidates(scratch.materialize(digests))
    candidates = with_ids(docs, id_column, candidate_ids)
    packed = select_id_and_text(
        candidates, id_column, text_column, F.struct("*").alias("row")
    )
    # A struct is never null, and the hash breaks ties between different rows with the same id.
    sort_key = F.struct("id", F.xxhash64(F.col("row").cast("string")))
    deduplicated = (
        _add_dedup_keys(packed, ignore_case, "id", "row")
        .groupBy("digest", "bytes")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return without_ids(docs, id_column, candidate_ids).union(
        deduplicated.select("row.*")
    )


def find_duplicate_candidates(
    digests: DataFrame,
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return a materialized DataFrame of the distinct ids whose `digest` may be duplicated.

    Each sender and owner handles at most roughly `rows_per_task` fingerprints. Messages are
    materialized before the shuffle, so a retried task reads the same message that its bitmap was
    computed from.
    """
    row_count = digests.count()
    owners = max(
        digests.sparkSession.sparkContext.defaultParallelism, row_count // rows_per_task
    )
    range_per_owner = (row_count // owners + 1) << spare_bits
    build_messages = partial(
        _build_fingerprint_messages,
        owners=owners,
        span=range_per_owner,
        block_rows=rows_per_task,
    )
    id_type = digests.schema["id"].dataType.simpleString()
    schema = (
        "owner BIGINT, payload BINARY, "
        f"rows ARRAY<STRUCT<id: {id_type}, slot: BIGINT, repeated: BOOLEAN>>"
    )
    with Scratch() as scratch:
        encoded = digests.select("id", F.substring("digest", 1, 8)).mapInArrow(
            build_messages, schema
        )
        messages = scratch.materialize(
            encoded.withColumn("serial", F.monotonically_increasing_id())
        )
        bitmaps = (
            messages.select("owner", "serial", "payload")
            .groupBy("owner")
            .applyInArrow(
                _build_collision_bitmaps, "serial BIGINT, bitmap ARRAY<BIGINT>"
            )
        )
        joined = messages.join(bitmaps, "serial").select("bitmap", F.inline("rows"))
        bitmap_word = F.col("bitmap")[F.shiftright("slot", 6).cast("int")]
        has_collision = F.getbit(bitmap_word, (F.col("slot") % 64).cast("int")) == 1
        return materialize(
            joined.filter(F.col("repeated") | has_collision).select("id").distinct()
        )


def _build_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], owners: int, span: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield Golomb-coded fingerprints per block and owner, with each row's slot in the payload."""
    for block in rebatch_by_rows(batches, block_rows):
        hashes = np.frombuffer(
            get_string_buffers(block.column(1))[1].tobytes(), np.uint64
        )
        fingerprints = (hashes % np.uint64(owners * span)).astype(np.int64)
        order = np.argsort(fingerprints)
        distinct, counts = np.unique(fingerprints, return_counts=True)
        owner_ids, sizes = np.unique(distinct // span, return_counts=True)
        owner_offsets = lengths_to_offsets(sizes)
        payloads = [
            golomb.encode(distinct[a:b] % span) for a, b in pairwise(owner_offsets)
        ]
        slots = concat_ranges(np.zeros_like(sizes), sizes)
        fields = (
            block["id"].take(order),
            np.repeat(slots, counts),
            np.repeat(counts > 1, counts),
        )
        rows = pc.make_struct(*fields, field_names=["id", "slot", "repeated"])
        row_lists = to_list_array(lengths_to_offsets(counts)[owner_offsets], rows)
        yield pa.record_batch(
            {"owner": owner_ids, "payload": payloads, "rows": row_lists}
        )


def _build_collision_bitmaps(messages: pa.Table) -> pa.Table:
    """For each of an owner's messages, build a bitmap of fingerprints found in other messages."""
    decoded = [golomb.decode(payload) for payload in messages["payload"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, lengths_to_offsets([len(arr) for arr in decoded])[1:-1]
    )
    bitmaps = [
        np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little").view("<i8")
        for mask in masks
    ]
    return pa.table({"serial": messages["serial"], "bitmap": bitmaps})


def _compute_digests(rows: DataFrame, ignore_case: bool) -> DataFrame:
    def hash_texts(texts: pa.Array) -> list:
        return [_sha256(_normalize_texts(texts, ignore_case))]

    return map_texts(rows, [F.col("text")], hash_texts, "digest BINARY", ["id"])


def _add_dedup_keys(
    rows: DataFrame, ignore_case: bool, *keep_columns: str
) -> DataFrame:
    """Add the normalized `bytes` used for equality, preceded by a `digest` for cheap sorting."""

    def build_keys(texts: pa.Array) -> list:
        normalized = _normalize_texts(texts, ignore_case)
        return [_sha256(normalized), normalized]

    return map_texts(
        rows, [F.col("text")], build_keys, "digest BINARY, bytes BINARY", keep_columns
    )


def _normalize_texts(texts: pa.Array, ignore_case: bool) -> pa.Array:
    return (pc.ascii_lower(texts) if ignore_case else texts).cast(pa.binary())


def _sha256(texts: pa.Array) -> list[bytes]:
    offsets, data = get_string_buffers(texts)
    return [
        hashlib.sha256(data[start:end]).digest()
        for start, end in pairwise(offsets.tolist())
    ]
