"""Exact similarity join for documents that the LSH forest could not compare exhaustively.

Only edges between different groups matter, so candidates that already form a single group take
linear time, however many there are. Shingles are sorted by ascending frequency. Two similar sets
must share a shingle early enough in both to reach the required overlap (prefix and positional
filtering), which prunes documents that only share boilerplate. The remaining candidates form
neighbourhoods of borderline near-duplicates. Within each neighbourhood, documents outside the
largest group are compared with all members. Comparisons run in tiles of bounded size, each of
which returns spanning edges rather than all matching pairs.

Shingle, neighbourhood and group keys can be heavily skewed, so joins on them are sharded.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import find_components, find_min_reachable
from postpulse.operators.joins import join_evenly
from postpulse.scratch import Scratch

# Target number of shingles per tile side. Each document counts as at least 1/1000 of this.
TILE_SHINGLES = 500_000
_COLUMNS_PER_PRODUCT = 2048


def meets_threshold[T: (Column, np.ndarray)](
    overlap: T, total_size: T, threshold: Fraction
) -> T:
    """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


def merge_groups(
    groups: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Merge all similar `shingle_sets` (`id`, `shingles`) into `groups` (`node`, `component`)."""
    members = scratch.materialize(
        shingle_sets.join(groups.toDF("id", "component"), "id", "left").select(
            F.monotonically_increasing_id().alias("member"),
            F.coalesce("component", "id").alias("group"),
            F.size("shingles").cast("long").alias("size"),
            "shingles",
        )
    )
    candidate_edges = scratch.materialize(
        _find_candidate_edges(members, threshold, scratch)
    )
    if candidate_edges.isEmpty():
        return groups
    candidates = members.join(
        find_components(candidate_edges).toDF("member", "neighbourhood"), "member"
    )
    tiles = _assign_tiles(scratch.materialize(candidates), tile_shingles, scratch)
    id_type = shingle_sets.schema["id"].dataType.simpleString()
    edges = tiles.groupBy("neighbourhood", "row", "column").applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold),
        f"source {id_type}, target {id_type}",
    )
    merged = find_components(edges)
    joined = join_evenly(
        groups, merged.toDF("component", "merged"), ["component"], "left"
    )
    relabelled = joined.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabelled.union(merged.join(groups, "node", "left_anti"))


def _find_candidate_edges(
    members: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return edges connecting all cross-group pairs that pass the prefix and positional filters.

    The overlap of two sets cannot exceed either set's suffix length (`rest`) from their first
    common shingle. This bounds the size of a matching set (`room`). Within a shingle's bucket, a
    member is a candidate only if the other groups contain both a set within the member's size
    bound and a set whose own bound admits the member.
    """
    materialize = scratch.materialize
    size = F.col("size")
    suffix_len = F.col("rest")
    postings = members.select(
        "member", "group", "size", F.explode("shingles").alias("shingle")
    )
    repeated_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    ordered = (
        join_evenly(postings, repeated_shingles, ["shingle"])
        .groupBy("member", "group", "size")
        .agg(rarest_first.alias("shared"))
        .select("*", F.posexplode("shared").alias("place", "shingle"))
        .withColumn("rest", F.size("shared").cast("long") - F.col("place"))
    )
    numer, denom = threshold.as_integer_ratio()
    prefixes = materialize(
        ordered.filter(denom * suffix_len >= numer * size).select(
            "member",
            "group",
            "size",
            "shingle",
            ((numer + denom) * suffix_len / numer - size).alias("room"),
        )
    )
    size_bounds = F.min("size").alias("size"), F.max("room").alias("room")
    group_stats = prefixes.groupBy("shingle", "group").agg(
        *size_bounds, F.count("*").alias("count"), F.min("member").alias("member")
    )
    group_stats = materialize(group_stats)
    buckets = group_stats.groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("main_group"),
        F.struct(*size_bounds).alias("anyone"),
    )
    # Filtering out the main group leaves only buckets that contain at least two groups.
    multi_group_buckets = materialize(
        join_evenly(group_stats, materialize(buckets), ["shingle"])
        .filter(F.col("group") != F.col("main_group"))
        .groupBy("shingle", "main_group", "anyone")
        .agg(F.struct(*size_bounds).alias("outsider"), F.min("member").alias("target"))
    )
    in_main_group = F.col("group") == F.col("main_group")
    match_bounds = F.when(in_main_group, F.col("outsider")).otherwise(F.col("anyone"))
    return (
        join_evenly(prefixes, multi_group_buckets, ["shingle"])
        .filter(
            (match_bounds["size"] <= F.col("room")) & (size <= match_bounds["room"])
        )
        .select(F.col("member").alias("source"), "target")
    )


def _assign_tiles(
    members: DataFrame, tile_shingles: int, scratch: Scratch
) -> DataFrame:
    """Replicate each member to every tile in which it is compared.

    Within a neighbourhood, members of the minor groups (all but the largest) are hashed into blocks
    0, 1, ..., and the largest group into subsequent blocks. A tile pairs a minor block (`row`) with
    itself or any later block (`column`).
    """
    weight = F.greatest("size", F.lit(tile_shingles // 1000))
    minor_weight = F.sum("weight") - F.max("weight")
    layouts = scratch.materialize(
        members.groupBy("neighbourhood", "group")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("neighbourhood")
        .agg(
            F.max_by("group", F.struct("weight", "group")).alias("main_group"),
            F.ceil(minor_weight / tile_shingles).alias("loose_blocks"),
            F.ceil(F.max("weight") / tile_shingles).alias("main_blocks"),
        )
        .filter("loose_blocks > 0")
    )
    is_minor = F.col("group") != F.col("main_group")
    member_hash = F.xxhash64("member")
    minor_blocks = F.col("loose_blocks")
    main_blocks = F.col("main_blocks")
    main_block_id = minor_blocks + F.pmod(member_hash, main_blocks)
    block_id = F.when(is_minor, F.pmod(member_hash, minor_blocks)).otherwise(
        main_block_id
    )
    num_tiles = F.when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks)
    return (
        join_evenly(members, layouts, ["neighbourhood"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            "neighbourhood",
            F.least(block_id, "partner").alias("row"),
            F.greatest(block_id, "partner").alias("column"),
            block_id.alias("block"),
            "group",
            "shingles",
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a minimal edge set connecting the groups that match across the tile's two blocks."""
    sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[s])) for s in ("row", "column")
    )
    overlap = _compute_intersection_sizes(sets.take(left), sets.take(right))
    rows, columns = np.nonzero(
        meets_threshold(overlap, sizes[left, None] + sizes[right], threshold)
    )
    encoded_groups = tile["group"].combine_chunks().dictionary_encode()
    group_ids = encoded_groups.dictionary
    group_idx = encoded_groups.indices.to_numpy()
    roots = find_min_reachable(
        len(group_ids), group_idx[left[rows]], group_idx[right[columns]]
    )
    merged = np.flatnonzero(roots != np.arange(len(group_ids)))
    return pa.table(
        {"source": group_ids.take(merged), "target": group_ids.take(roots[merged])}
    )


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute exact pairwise set intersection sizes by multiplying incidence matrices."""
    common = pa.array(np.intersect1d(left.flatten(), right.flatten()))
    sides = [
        (
            len(sets),
            pc.list_parent_indices(sets).to_numpy(),
            pc.index_in(sets.flatten(), common).fill_null(-1).to_numpy(),
        )
        for sets in (left, right)
    ]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(common) - start)
        matrices = []
        for height, rows, columns in sides:
            in_chunk = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap
