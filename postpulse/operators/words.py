"""Text tokenization and lexicon-based scoring.

Lexicons and stop words are joined without a broadcast hint. Spark broadcasts them when their files
are under `spark.sql.autoBroadcastJoinThreshold` and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import digest
from postpulse.functions.numbers import finite_or_null
from postpulse.functions.text import clean_words, words
from postpulse.operators.columns import quoted

POLARITY_SCORES = ("negativo", "positivo")
AFFECT_SCORES = ("valencia_media", "alerta_media")
ANNOTATION_COLUMNS = ("palavra", *POLARITY_SCORES, *AFFECT_SCORES)
MAX_INLINE_STOP_WORDS = 10_000


class Lookups(NamedTuple):
    """Raw lookup tables: stop words (`word`) and two lexicons (`palavra` plus score columns)."""

    stop_words: DataFrame
    polarity: DataFrame
    affect: DataFrame


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Lowercase stop words for matching. Whitespace is not trimmed."""
    return stop_words.select(F.lower("word").alias("palavra"))


def explode_words(
    df: DataFrame, word_array: Column, stop_words: DataFrame
) -> DataFrame:
    """Explode `word_array` into a `palavra` column, one row per occurrence, excluding stop words."""
    occurrences = df.withColumn("palavra", F.explode(word_array))
    filtered_df = occurrences.join(
        normalize_stop_words(stop_words), "palavra", "left_anti"
    )
    return filtered_df.select(*map(quoted, occurrences.columns))


def explode_with_duplicate_flag(
    df: DataFrame, values: Column, output_col: str
) -> DataFrame:
    """Explode `values`, an array without nulls, into `output_col` and flag duplicates.

    `repeat` is true for all but one occurrence of each value in an array. Sorting makes duplicates
    adjacent, so detecting them needs no memory beyond the row itself.
    """
    next_values = F.slice("_sorted", 2, F.size("_sorted"))
    adjacent_pairs = F.arrays_zip(
        F.col("_sorted").alias("value"), next_values.alias("next")
    )
    value = F.col("_neighbours.value")
    next_value = F.col("_neighbours.next")
    return (
        df.withColumn("_sorted", F.sort_array(values))
        .withColumn("_neighbours", F.explode(adjacent_pairs))
        .withColumns({output_col: value, "repeat": value.eqNullSafe(next_value)})
        .drop("_sorted", "_neighbours")
    )


def join_lexicon(
    words_df: DataFrame, lexicon: DataFrame, score_cols: tuple[str, ...]
) -> DataFrame:
    """Left join lexicon scores. Unmatched words get nulls; duplicate entries yield a row each."""
    joined_df = words_df.join(lexicon.select("palavra", *score_cols), "palavra", "left")
    return joined_df.select(*map(quoted, words_df.columns), *score_cols)


def annotate_words(df: DataFrame, text_col: str, lookups: Lookups) -> DataFrame:
    """Explode `text_col` into non-stop words and join both lexicons, keeping all input columns.

    The text is not cleaned here. A word with m polarity and n affect entries produces
    max(m, 1) * max(n, 1) rows, and a text with no words produces none. No step shuffles, so the
    input may be a streaming DataFrame.
    """
    conflicting_cols = [
        name for name in df.columns if name.lower() in ANNOTATION_COLUMNS
    ]
    if conflicting_cols:
        raise ValueError(
            f"The input already has columns that annotation adds: {conflicting_cols}"
        )
    words_df = explode_words(df, words(F.col(quoted(text_col))), lookups.stop_words)
    with_polarity = join_lexicon(words_df, lookups.polarity, POLARITY_SCORES)
    return join_lexicon(with_polarity, lookups.affect, AFFECT_SCORES)


def build_dictionary(
    stop_words: DataFrame,
    polarity: DataFrame | None = None,
    affect: DataFrame | None = None,
) -> DataFrame:
    """Merge stop words and lexicons into one row per `palavra`, so scoring needs a single join.

    `stop` flags stop words, and `polarity_entries` and `affect_entries` count lexicon rows.
    `polarity` is the sign (1, -1 or 0) of the word's positive minus negative votes. `valence` and
    `arousal` are the means of its finite ratings.
    """

    def to_common_schema(
        lookup_df: DataFrame, source_name: str, *values: Column
    ) -> DataFrame:
        entries = lookup_df.select(
            "palavra", F.lit(source_name), *(value.cast("double") for value in values)
        )
        return entries.toDF("palavra", "list", "vote", "valence", "arousal")

    null_col = F.lit(None)
    lookup_dfs = [
        to_common_schema(
            normalize_stop_words(stop_words), "stop", null_col, null_col, null_col
        )
    ]
    if polarity is not None:
        net_vote = F.zeroifnull("positivo").cast("double") - F.zeroifnull("negativo")
        lookup_dfs.append(
            to_common_schema(polarity, "polarity", net_vote, null_col, null_col)
        )
    if affect is not None:
        lookup_dfs.append(
            to_common_schema(affect, "affect", null_col, *map(F.col, AFFECT_SCORES))
        )
    return (
        reduce(DataFrame.union, lookup_dfs)
        .groupBy("palavra")
        .agg(
            F.bool_or(F.col("list") == "stop").alias("stop"),
            F.count_if(F.col("list") == "polarity").alias("polarity_entries"),
            F.count_if(F.col("list") == "affect").alias("affect_entries"),
            F.signum(F.zeroifnull(F.sum("vote"))).cast("int").alias("polarity"),
            F.avg(finite_or_null(F.col("valence"))).alias("valence"),
            F.avg(finite_or_null(F.col("arousal"))).alias("arousal"),
        )
    )


def look_up(words_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left join the dictionary on `palavra`.

    `counted` is false for stop words and null words. These, like words missing from the dictionary,
    get zero entry counts, polarity 0 and null ratings.
    """
    is_non_stop_entry = ~F.col("stop")
    zero_default_cols = ("polarity_entries", "affect_entries", "polarity")
    return (
        words_df.join(dictionary, "palavra", "left")
        .withColumns(
            {
                "counted": F.coalesce(is_non_stop_entry, F.col("palavra").isNotNull()),
                **{
                    name: F.when(is_non_stop_entry, F.col(name)).otherwise(0)
                    for name in zero_default_cols
                },
                **{
                    name: F.when(is_non_stop_entry, F.col(name))
                    for name in ("valence", "arousal")
                },
            }
        )
        .drop("stop")
    )


def explode_rated_words(
    df: DataFrame,
    dictionary: DataFrame,
    distinct: bool = False,
    mark_repeats: bool = False,
) -> DataFrame:
    """Return one row per non-stop word in the cleaned `text`, with its dictionary columns.

    With `distinct`, words are deduplicated within each text. With `mark_repeats`, `repeat` is true
    for all but one occurrence of a word in a text.
    """
    word_array = clean_words(F.col("text"))
    occurrences = F.array_distinct(word_array) if distinct else word_array
    if mark_repeats:
        words_df = explode_with_duplicate_flag(df, occurrences, "palavra")
    else:
        words_df = df.withColumn("palavra", F.explode(occurrences))
    return look_up(words_df.drop("text"), dictionary).filter("counted").drop("counted")


def score_texts(
    df: DataFrame,
    dictionary: DataFrame,
    text_col: str = "text",
    decode_entities: bool = False,
) -> DataFrame:
    """Replace `text_col` with its word counts, `score`, mean `valence` and mean `arousal`.

    The remaining columns must form a unique key. `score` is the positive minus the negative word
    count; a text with no words scores 0 and has null means.
    """
    word_array = clean_words(F.col(text_col), decode_entities)
    words_df = df.withColumn("palavra", F.explode_outer(word_array)).drop(text_col)
    return (
        look_up(words_df, dictionary)
        .groupBy(*(name for name in df.columns if name != text_col))
        .agg(
            F.count_if("counted").alias("words"),
            F.count_if(F.col("polarity") > 0).alias("positive_words"),
            F.count_if(F.col("polarity") < 0).alias("negative_words"),
            F.sum("polarity").alias("score"),
            F.avg("valence").alias("valence"),
            F.avg("arousal").alias("arousal"),
        )
    )


def filter_stop_words(
    df: DataFrame,
    array_col: str,
    stop_words: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from `array_col`, keeping order and duplicates; null arrays become empty.

    All rows are kept, including duplicates. Up to `max_inline` stop words are inlined in an `isin`
    filter. Larger lists use an equivalent anti join, with words regrouped per distinct array.
    """
    normalized_stop_words = normalize_stop_words(stop_words)
    word_array = F.array_compact(quoted(array_col))
    collected_words = [
        row.palavra for row in normalized_stop_words.take(max_inline + 1)
    ]
    if len(collected_words) <= max_inline:
        inline_stop_words = sorted(
            {word for word in collected_words if word is not None}
        )
        filtered_words = F.filter(
            word_array, lambda word: ~word.isin(inline_stop_words)
        )
        return df.withColumn(array_col, F.coalesce(filtered_words, F.array()))
    keyed_df = df.withColumn("_list", digest(F.to_json(word_array)))
    filtered_arrays_df = (
        keyed_df.select("_list", F.posexplode(word_array).alias("place", "palavra"))
        .join(normalized_stop_words, "palavra", "left_anti")
        .groupBy("_list")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "palavra")))["palavra"].alias(
                "_kept"
            )
        )
    )
    joined_df = keyed_df.join(filtered_arrays_df, "_list", "left")
    return joined_df.withColumn(array_col, F.coalesce("_kept", F.array())).drop(
        "_list", "_kept"
    )
