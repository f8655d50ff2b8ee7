"""Apply curator edits to the stop-word list and lexicons, and audit lexicon quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import MIN_WORD_LENGTH, WORD_CHARACTER
from postpulse.functions.times import MINUTE, period_start
from postpulse.operators.words import (
    AFFECT_SCORES,
    POLARITY_SCORES,
    Lookups,
    normalize_stop_words,
)

SCORES_BY_TARGET = {"polarity": POLARITY_SCORES, "affect": AFFECT_SCORES, "stop": ()}
EDIT_OPERATIONS = ("put", "remove")

_ENTRY_KEY = ["target", "palavra"]
_SCORES = (*POLARITY_SCORES, *AFFECT_SCORES)


def is_valid_edit() -> Column:
    """Check that an edit has a known target, a known operation and a non-null word."""
    is_known = F.col("target").isin(*SCORES_BY_TARGET) & F.col("verb").isin(
        *EDIT_OPERATIONS
    )
    return is_known.eqNullSafe(True) & F.col("palavra").isNotNull()


def union_lexicons(lookups: Lookups) -> DataFrame:
    """Union the three lookup tables into rows of `target`, `palavra` and the four scores."""
    polarity = lookups.polarity.select(F.lit("polarity").alias("target"), "*")
    affect = lookups.affect.withColumn("target", F.lit("affect"))
    stop = lookups.stop_words.select(
        F.lit("stop").alias("target"), F.col("word").alias("palavra")
    )
    return (
        polarity.unionByName(affect, allowMissingColumns=True)
        .unionByName(stop, allowMissingColumns=True)
        .select(*_ENTRY_KEY, *_SCORES)
    )


def apply_edits(lookups: Lookups, edits: DataFrame) -> Lookups:
    """Apply each word's latest valid edit: `put` upserts a single entry, `remove` deletes all."""
    latest = _latest_edits(edits)
    unedited = union_lexicons(lookups).join(latest, _ENTRY_KEY, "left_anti")
    merged = unedited.unionByName(latest.filter(F.col("verb") == "put").drop("verb"))
    return Lookups(
        _entries_for_target(merged, "stop").toDF("word"),
        _entries_for_target(merged, "polarity"),
        _entries_for_target(merged, "affect"),
    )


def build_entry_history(lookups: Lookups, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of all lookup entries, with `valid_from` and `valid_to`.

    An edit takes effect at the start of the minute in which it is made. `valid_to` is exclusive,
    and a null bound means unbounded.
    """
    by_minute = edits.withColumn("valid_from", period_start("edited_at", MINUTE))
    changes = _latest_edits(by_minute, "valid_from")
    entry_window = Window.partitionBy(*_ENTRY_KEY).orderBy("valid_from")
    versions = changes.withColumn("valid_to", F.lead("valid_from").over(entry_window))
    first_changes = changes.groupBy(*_ENTRY_KEY).agg(
        F.min("valid_from").alias("valid_to")
    )
    originals = union_lexicons(lookups).join(first_changes, _ENTRY_KEY, "left")
    upserts = versions.filter(F.col("verb") == "put").drop("verb")
    return originals.unionByName(upserts, allowMissingColumns=True)


def annotate_as_of(
    word_rows: DataFrame, minute_column: str, history: DataFrame
) -> DataFrame:
    """Drop stop words and add lexicon scores, using point-in-time joins on `minute_column`."""
    as_of_condition = (
        (F.col("palavra") == F.col("entry"))
        & F.coalesce(F.col("valid_from") <= F.col(minute_column), F.lit(True))
        & F.coalesce(F.col(minute_column) < F.col("valid_to"), F.lit(True))
    )

    def get_versions(target: str) -> DataFrame:
        entries = _entries_for_target(history, target, "valid_from", "valid_to")
        return entries.withColumnRenamed("palavra", "entry")

    stop_words = get_versions("stop").withColumn("entry", F.lower("entry"))
    annotated = word_rows.join(stop_words, as_of_condition, "left_anti")
    for lexicon in ("polarity", "affect"):
        joined = annotated.join(get_versions(lexicon), as_of_condition, "left")
        annotated = joined.drop("entry", "valid_from", "valid_to")
    return annotated


def audit_lexicons(lookups: Lookups) -> DataFrame:
    """Return one row per lexicon word and data quality issue.

    Flags words that can never match, have duplicate entries that fan out joins, or lack a score.
    """

    def profile_lexicon(name: str, lexicon: DataFrame) -> DataFrame:
        first_score, second_score = SCORES_BY_TARGET[name]
        word = F.coalesce("palavra", F.lit("")).alias("palavra")
        return lexicon.groupBy(F.lit(name).alias("lexicon"), word).agg(
            F.count("*").alias("entries"),
            F.count_distinct(F.struct(first_score, second_score)).alias("score_pairs"),
            F.bool_or(F.isnull(first_score) | F.isnull(second_score)).alias(
                "lacks_score"
            ),
        )

    is_matchable = F.col("palavra").rlike(
        rf"\A{WORD_CHARACTER}{{{MIN_WORD_LENGTH},}}\z"
    )
    checks = {
        "unmatchable": ~is_matchable,
        "stop_word": F.col("stop"),
        "repeated": F.col("entries") > 1,
        "conflicting": F.col("score_pairs") > 1,
        "missing_score": F.col("lacks_score"),
    }
    issues = F.array_compact(
        F.array(*(F.when(cond, issue) for issue, cond in checks.items()))
    )
    stop_words = (
        normalize_stop_words(lookups.stop_words)
        .distinct()
        .withColumn("stop", F.lit(True))
    )
    return (
        profile_lexicon("polarity", lookups.polarity)
        .union(profile_lexicon("affect", lookups.affect))
        .join(stop_words, "palavra", "left")
        .select("lexicon", "palavra", F.explode(issues).alias("issue"), "entries")
    )


def _latest_edits(edits: DataFrame, *extra_keys: str) -> DataFrame:
    last = F.max_by(F.struct("verb", *_SCORES), F.struct("edited_at", "edit_id"))
    per_key = (
        edits.filter(is_valid_edit())
        .groupBy(*_ENTRY_KEY, *extra_keys)
        .agg(last.alias("last"))
    )
    return per_key.select(*_ENTRY_KEY, *extra_keys, "last.*")


def _entries_for_target(
    entries: DataFrame, target: str, *extra_columns: str
) -> DataFrame:
    target_entries = entries.filter(F.col("target") == target)
    return target_entries.select("palavra", *SCORES_BY_TARGET[target], *extra_columns)
