"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each document is represented by the set of 64-bit hashes of its ASCII-lowercased word shingles. Two
documents share an edge if the Jaccard similarity of their full sets meets the threshold. Duplicate
groups are the connected components of that graph.

1. Documents with identical sets are connected up front and reduced to one representative.
2. Each tree sorts the documents by a label of twelve MinHash values. A document's region is the
   shallowest node, at depth 4 or more, with at most `region_size` documents, so dense parts of a
   tree are split deeper than sparse ones. Its candidates are the other members of that region and
   the neighbor with the longest common prefix. Trees are range-partitioned, so a region does not
   have to fit in one task.
3. Candidate pairs are verified against their full shingle sets.
4. Splitting dense nodes skips some pairs. Affected documents that are not already in the same
   component go through the exact similarity join in `crowds`.

An edge is therefore missed only if its endpoints share no depth-4 prefix in any tree, or their
signatures differ far more than expected. The number of trees is chosen so that the false negative
rate is about `miss_rate` for a pair exactly at the threshold, regardless of local density.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import crowds
from postpulse.llm.arrays import (
    NON_SPACE,
    WordSpans,
    to_list_array,
    mix64,
    lengths_to_offsets,
)
from postpulse.llm.blocks import select_id_and_text, rebatch_by_rows, map_texts
from postpulse.llm.components import find_components
from postpulse.llm.joins import with_ids, without_ids
from postpulse.operators.joins import join_evenly
from postpulse.scratch import Scratch, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
FALSE_NEGATIVE_RATE = 1e-5
REGION_SIZE = 6

# A label is two 64-bit integers: a prefix (trunk) of four 16-bit values and a suffix (branch) of
# eight 8-bit values.
_TRUNK_DEPTH, _BRANCH_DEPTH = 4, 8
_LABEL_DEPTH = _TRUNK_DEPTH + _BRANCH_DEPTH
_ENTRIES_PER_CHUNK = 500_000


def mark_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    miss_rate: float = FALSE_NEGATIVE_RATE,
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's duplicate group, which is the id that is kept. A
    text shorter than `shingle_words` produces a single shingle. Rows with a null id, null text or
    no words are never matched and are kept. Rows with the same id are treated as one document,
    which can match on any of its texts. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    collision_probability = min(threshold**_TRUNK_DEPTH, 0.99)
    trees = math.ceil(math.log(miss_rate) / math.log(1 - collision_probability))
    rows = select_id_and_text(docs, id_column, text_column)
    sketch_texts = partial(_compute_sketches, width=shingle_words, trees=trees)
    sketch_schema = (
        "n_shingles BIGINT, digest BINARY, trunks ARRAY<BIGINT>, branches ARRAY<BIGINT>"
    )
    sketches = materialize(
        map_texts(rows, [F.col("text")], sketch_texts, sketch_schema, ["id"])
    )
    components = _find_duplicate_components(
        rows, sketches, shingle_words, threshold, trees, region_size
    )
    component_id = F.coalesce("component", "id")
    return sketches.join(components.toDF("id", "component"), "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the full rows whose id is marked as kept by `mark_near_duplicates`."""
    rows = select_id_and_text(docs, id_column, text_column)
    marked = mark_near_duplicates(rows, "id", "text", shingle_words, threshold)
    duplicate_ids = materialize(marked.filter("NOT kept").select("id").distinct())
    return without_ids(docs, id_column, duplicate_ids)


def _find_duplicate_components(
    rows: DataFrame,
    sketches: DataFrame,
    width: int,
    threshold: float,
    trees: int,
    region_size: int,
) -> DataFrame:
    """Return the connected `component` of each `node` with at least one edge."""
    exact_threshold = Fraction(str(threshold))
    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    with Scratch() as scratch:
        persist = scratch.materialize
        by_digest = eligible.groupBy("digest").agg(
            F.min("id").alias("first"), F.count("*").alias("n")
        )
        representatives = persist(by_digest.filter("n > 1").drop("n"))
        members = persist(join_evenly(eligible, representatives, ["digest"], "left"))
        exact_edges = (
            members.filter("id != first").select("id", "first").toDF("source", "target")
        )
        unique_sketches = members.filter("first IS NULL OR id = first")

        pairs = persist(_search_forest(unique_sketches, region_size))
        dense_ids = pairs.filter("source = target").select("source")
        candidates = persist(
            _prefilter_pairs(
                pairs.filter("source != target"), unique_sketches, threshold, trees
            )
        )
        candidate_ids = candidates.select(F.explode(F.array("source", "target")))
        shingle_sets = persist(
            _build_shingle_sets(
                with_ids(
                    rows, "id", persist(dense_ids.union(candidate_ids).distinct())
                ),
                width,
            )
        )

        components = find_components(
            exact_edges.union(_verify_pairs(candidates, shingle_sets, exact_threshold))
        )
        return crowds.merge_groups(
            components,
            with_ids(shingle_sets, "id", dense_ids),
            exact_threshold,
            scratch,
        )


def _search_forest(sketches: DataFrame, region_size: int) -> DataFrame:
    """Return distinct candidate pairs. A self-pair flags a document in a dense node."""
    labels = F.posexplode(F.arrays_zip("trunks", "branches")).alias("tree", "label")
    entries = sketches.select("id", labels).select("label.*", "tree", "id")
    sort_keys = ["trunks", "tree", "branches", "id"]
    id_type = sketches.schema["id"].dataType.simpleString()

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_rows(batches, _ENTRIES_PER_CHUNK):
            prefix_lengths = _common_prefix_lengths(
                *(chunk[name].to_numpy() for name in sort_keys[:3])
            )
            left, right = map(
                chunk["id"].take, find_candidate_pairs(prefix_lengths, region_size)
            )
            ordered = [
                pc.min_element_wise(left, right),
                pc.max_element_wise(left, right),
            ]
            yield pa.record_batch(ordered, names=["source", "target"])

    forest = entries.repartitionByRange(*sort_keys).sortWithinPartitions(sort_keys)
    return forest.mapInArrow(
        generate_pairs, f"source {id_type}, target {id_type}"
    ).distinct()


def _common_prefix_lengths(
    trunks: np.ndarray, trees: np.ndarray, branches: np.ndarray
) -> np.ndarray:
    """Return common prefix lengths of adjacent sorted labels, or 0 if the trunk or tree differs."""
    differences = (branches[1:] ^ branches[:-1]).view(np.uint64)
    equal_bytes = sum(
        differences >> 8 * byte_shift == 0 for byte_shift in range(_BRANCH_DEPTH)
    )
    same_trunk = (trunks[1:] == trunks[:-1]) & (trees[1:] == trees[:-1])
    return np.where(same_trunk, _TRUNK_DEPTH + equal_bytes, 0)


def find_candidate_pairs(
    prefix_lengths: np.ndarray, region_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate index pairs for a chunk of sorted labels, given their `prefix_lengths`.

    An entry is paired with itself if its trunk has more than `region_size` entries, or touches a
    chunk boundary and so may continue in another task.
    """
    num_entries = len(prefix_lengths) + 1
    depths = np.full(num_entries, _TRUNK_DEPTH)
    for depth in range(_TRUNK_DEPTH, _LABEL_DEPTH + 1):
        node_ids = lengths_to_offsets(prefix_lengths < depth)
        depths += np.bincount(node_ids)[node_ids] > region_size
    trunk_ids = lengths_to_offsets(prefix_lengths == 0)
    dense_indices = np.flatnonzero(
        (depths > _TRUNK_DEPTH) | (trunk_ids == 0) | (trunk_ids == trunk_ids[-1])
    )

    padded = np.pad(prefix_lengths, 1)
    nearest = np.flatnonzero(
        (prefix_lengths > 0) & (prefix_lengths >= np.minimum(padded[:-2], padded[2:]))
    )
    left_indices = [dense_indices, nearest]
    right_indices = [dense_indices, nearest + 1]
    region_ids = lengths_to_offsets(prefix_lengths < depths[1:])
    for step in range(1, region_size):
        same_region = np.flatnonzero(region_ids[step:] == region_ids[:-step])
        left_indices.append(same_region)
        right_indices.append(same_region + step)
    return np.concatenate(left_indices), np.concatenate(right_indices)


def _prefilter_pairs(
    pairs: DataFrame, sketches: DataFrame, threshold: float, trees: int
) -> DataFrame:
    """Drop pairs whose branch match rate is over five standard deviations below the threshold."""
    num_hashes = trees * _BRANCH_DEPTH
    max_mismatches = (
        num_hashes * (1 - threshold)
        + 5 * math.sqrt(num_hashes * threshold * (1 - threshold))
        + 1
    )
    joined = _join_pair_values(pairs, sketches.select("id", "branches"))
    mismatches_per_tree = F.zip_with("of_source", "of_target", _count_unequal_bytes)
    mismatches = F.aggregate(
        mismatches_per_tree, F.lit(0), lambda total, count: total + count
    )
    return joined.filter(mismatches <= max_mismatches).select("source", "target")


def _count_unequal_bytes(left: Column, right: Column) -> Column:
    diff_bits = left.bitwiseXOR(right)
    for shift in (4, 2, 1):
        diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
    return F.bit_count(diff_bits.bitwiseAND(0x0101010101010101))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    joined = _join_pair_values(pairs, shingle_sets.select("id", "shingles"))
    overlap = F.size(F.array_intersect("of_source", "of_target")).cast("long")
    total_size = F.size("of_source").cast("long") + F.size("of_target")
    return joined.filter(crowds.meets_threshold(overlap, total_size, threshold)).select(
        "source", "target"
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add `of_source` and `of_target` from a two-column DataFrame of ids and values."""
    for join_key in ("source", "target"):
        pairs = pairs.join(values.toDF(join_key, f"of_{join_key}"), join_key)
    return pairs


def _build_shingle_sets(rows: DataFrame, width: int) -> DataFrame:
    def extract_shingles(texts: pa.Array) -> list:
        return [to_list_array(*_hash_shingles(texts, width))]

    shingle_sets = map_texts(
        rows, [F.col("text")], extract_shingles, "shingles ARRAY<BIGINT>", ["id"]
    )
    return shingle_sets.filter(F.size("shingles") > 0)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct shingle hashes of each text."""
    offsets, hashes = WordSpans.of(pc.ascii_lower(texts), NON_SPACE).shingles(width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return lengths_to_offsets(is_first)[offsets], hashes[is_first[:-1]].view(np.int64)


def _compute_sketches(texts: pa.Array, width: int, trees: int) -> list:
    """Return each text's distinct shingle count, shingle set digest and MinHash label per tree."""
    offsets, shingles = _hash_shingles(texts, width)
    sizes = np.diff(offsets)
    digests = [
        hashlib.sha256(shingles[a:b]).digest()[:16]
        for a, b in pairwise(offsets.tolist())
    ]

    # The hashes are already well mixed, so an odd multiplier is sufficient as a permutation.
    seeds = mix64(np.arange(1, trees * _LABEL_DEPTH + 1, dtype=np.uint64))
    hashes32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    permuted = np.empty_like(hashes32)
    min_hashes = np.empty((len(seeds), len(starts)), np.uint32)
    for multiplier, row in zip(seeds.astype(np.uint32) | 1, min_hashes, strict=True):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(texts), len(seeds)), np.uint64)
    signatures[sizes > 0] = mix64(min_hashes.T.astype(np.uint64))

    labels = signatures.reshape(-1, _LABEL_DEPTH)
    trunks = labels[:, :_TRUNK_DEPTH].astype(np.uint16).view(np.int64).ravel()
    branches = labels[:, _TRUNK_DEPTH:].astype(np.uint8).view(np.int64).ravel()
    label_offsets = trees * np.arange(len(texts) + 1)
    return [
        sizes,
        digests,
        to_list_array(label_offsets, trunks),
        to_list_array(label_offsets, branches),
    ]
