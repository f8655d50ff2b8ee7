"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each text is a blob identified by its SHA-256, regardless of path or version. The ledger is an
append-only Parquet directory. Each row records which rule versions were run on a blob and their
findings, stored as offsets only so the ledger never contains a secret. A scan looks up every blob,
runs only the missing (blob, rule version) pairs, appends the results, and joins the findings back
to all paths.

Ledger rows are self-contained. A failed run loses only its unwritten rows, and duplicate rows
written by two runs are merged on read.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.files import HadoopPath
from postpulse.functions.expressions import array_literal, digest
from postpulse.llm.blocks import map_texts, sanitize_text_column
from postpulse.llm.secret_rules import RULES, SecretRule
from postpulse.operators.columns import quoted
from postpulse.operators.joins import join_evenly, look_up
from postpulse.scratch import Scratch, materialize

_FINDINGS_SCHEMA = "findings ARRAY<STRUCT<rule: STRING, start: BIGINT, end: BIGINT>>"
LEDGER_SCHEMA = f"blob BINARY, rules ARRAY<STRING>, {_FINDINGS_SCHEMA}"


def scan_history(
    versions: DataFrame,
    ledger_path: str,
    location_columns: Sequence[str] = ("path", "version"),
    text_column: str = "text",
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger from `versions` and return the findings for each input row.

    Returns the `location_columns`, the `blob` hash and `findings`: the `kind`, `start` and `end` of
    each secret in code points (end exclusive), sorted by start and then by position in `rules`.
    Only the given rule versions are reported. Null text is treated as the empty blob. Location
    columns are passed through, so they may be null or duplicated. Empty input returns no rows and
    appends none to the ledger.
    """
    spark = versions.sparkSession
    location = F.struct(*map(quoted, location_columns)).alias("place")
    texts = versions.select(location, sanitize_text_column(text_column)).withColumns(
        {"blob": digest(F.col("text")), "spot": F.xxhash64("place")}
    )
    blob_locations = materialize(texts.drop("text"))
    active_versions = array_literal([rule.version for rule in rules], "ARRAY<STRING>")

    with Scratch() as scratch:
        pending = _find_pending_rules(
            blob_locations, read_ledger(spark, ledger_path), active_versions, scratch
        )
        results = _scan(_join_pending_rules(texts, pending, scratch), rules)
        # Rows with the same blob and location are indistinguishable, so each one was scanned.
        results.dropDuplicates(["blob"]).write.mode("append").parquet(ledger_path)

    findings = materialize(
        _get_active_findings(read_ledger(spark, ledger_path), rules, active_versions)
    )
    # The join key may be skewed: one blob can appear at most paths, with any number of findings.
    return join_evenly(
        blob_locations, findings, ["blob"], "left", broadcast_rows=0
    ).select(
        "place.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, returning an empty DataFrame if it has not been written yet."""
    HadoopPath(spark, ledger_path).make_folder()
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _find_pending_rules(
    blob_locations: DataFrame,
    ledger: DataFrame,
    active_versions: Column,
    scratch: Scratch,
) -> DataFrame:
    """Return the `rules` to run for each blob and location hash (`spot`).

    A blob's missing rules are assigned to one of its locations. The others get an empty array.
    """
    requested = blob_locations.select(
        "blob", "spot", F.array().cast("ARRAY<STRING>").alias("rules")
    )
    recorded = ledger.select("blob", F.lit(None), "rules")
    missing = F.array_except(active_versions, F.flatten(F.collect_set("rules")))
    per_blob = scratch.materialize(
        requested.union(recorded)
        .groupBy("blob")
        .agg(F.min("spot").alias("spot"), missing.alias("rules"))
        .filter("spot IS NOT NULL AND size(rules) > 0")
    )
    per_location = (
        blob_locations.select("blob", "spot")
        .distinct()
        .join(per_blob, ["blob", "spot"], "left")
    )
    return scratch.materialize(
        per_location.withColumn("rules", F.coalesce("rules", F.array()))
    )


def _join_pending_rules(
    texts: DataFrame, pending: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the texts that need scanning, with their pending `rules`.

    Most rows share the same pending rules: all of them on the first scan, none on a rerun, and one
    after a rule is edited. Only the exceptions are looked up, to avoid shuffling the other texts.
    """
    most_common = (
        pending.groupBy("rules").count().orderBy(F.desc("count"), "rules").first()
    )
    default_rules = array_literal(
        most_common["rules"] if most_common else [], "ARRAY<STRING>"
    )
    overrides = scratch.materialize(pending.filter(F.col("rules") != default_rules))
    joined = look_up(texts, overrides, ["blob", "spot"])
    return joined.withColumn("rules", F.coalesce("rules", default_rules)).filter(
        F.size("rules") > 0
    )


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    def scan_block(block: pa.Array, pending_rules: pa.ListArray) -> list:
        findings = [[] for _ in range(len(block))]
        row_indices = pc.list_parent_indices(pending_rules)
        pending_versions = pending_rules.flatten()
        for rule in rules:
            version = rule.version
            rows = row_indices.filter(pc.equal(pending_versions, version))
            # Prefilter to the few matching texts with RE2, which runs in linear time outside Python.
            candidates = rows.filter(
                pc.match_substring_regex(block.take(rows), rule.pattern)
            )
            for row in np.asarray(candidates):
                spans = rule.spans(block[row].as_py())
                findings[row] += [
                    {"rule": version, "start": start, "end": end}
                    for start, end in spans
                ]
        return [findings]

    return map_texts(
        texts,
        [F.col("text"), F.col("rules")],
        scan_block,
        _FINDINGS_SCHEMA,
        ["blob", "rules"],
    )


def _get_active_findings(
    ledger: DataFrame, rules: Sequence[SecretRule], active_versions: Column
) -> DataFrame:
    """Return the sorted `findings` of each `blob` that has any for the active rule versions."""
    kinds = array_literal([rule.kind for rule in rules], "ARRAY<STRING>")

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["number"]).alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "number", "end")))
    return (
        ledger.select("blob", F.inline("findings"))
        .withColumn(
            "number", F.array_position(active_versions, F.col("rule")).cast("int")
        )
        .filter("number > 0")
        .groupBy("blob")
        .agg(F.transform(sorted_findings, resolve_kind).alias("findings"))
    )
