"""Word usage reports, mainly for lexicon curation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import append_null
from postpulse.functions.numbers import to_decimal, sentiment_label
from postpulse.functions.posts import fill_missing_label
from postpulse.functions.text import clean_words
from postpulse.functions.times import utc_date
from postpulse.operators.deliveries import deduplicate_dated_posts, deduplicate_posts
from postpulse.operators.matching import DEFAULT_LANGUAGE
from postpulse.operators.ordering import top_per_group
from postpulse.operators.words import (
    explode_with_duplicate_flag,
    look_up,
    explode_rated_words,
    filter_stop_words,
)
from postpulse.scratch import materialize


def get_top_words(
    posts: DataFrame, dictionary: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` most frequent positive and negative words per date and polarity."""
    texts = deduplicate_dated_posts(posts, "text").select(
        utc_date("posted_at").alias("dt"), "text"
    )
    word_rows = (
        explode_rated_words(texts, dictionary, mark_repeats=True)
        .filter(F.col("polarity") != 0)
        .withColumn("polarity", sentiment_label(F.col("polarity")))
    )
    counts = _count_occurrences_and_posts(word_rows, "dt", "polarity", "palavra")
    ranked = top_per_group(
        counts, ["dt", "polarity"], [F.desc("occurrences"), "palavra"], top_n
    )
    return ranked.select("dt", "polarity", "rank", "palavra", "occurrences", "posts")


def compute_word_shifts(
    posts: DataFrame, dictionary: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the words that contribute most to the day-over-day change in mean post score.

    A word's `shift` is the change in its net polarity per post, so a negative word that becomes
    less frequent has a positive shift. The shifts of all words sum to the day's `score_change`.
    """
    # Append a null sentinel word to each post, so that its count is the day's post count.
    words_with_sentinel = append_null(clean_words(F.col("text")))
    word_rows = deduplicate_dated_posts(posts, "text").select(
        utc_date("posted_at").alias("dt"),
        F.explode(words_with_sentinel).alias("palavra"),
    )
    is_total = F.isnull("palavra")
    count = F.col("count")
    stacked_counts = F.stack(
        F.lit(2), "dt", count, count * 0, F.date_add("dt", 1), count * 0, count
    )
    daily_counts = materialize(
        look_up(word_rows, dictionary)
        .filter(is_total | (F.col("polarity") != 0))
        .groupBy("dt", "palavra", "polarity")
        .count()
        .select("palavra", "polarity", stacked_counts.alias("dt", "today", "before"))
        .groupBy("dt", "palavra", "polarity")
        .agg(
            F.sum("today").alias("occurrences"),
            F.sum("before").alias("occurrences_before"),
        )
    )
    curr_count = F.col("occurrences").cast("double")
    prev_count = F.col("occurrences_before").cast("double")
    daily_totals = daily_counts.groupBy("dt").agg(
        F.sum(F.when(is_total, curr_count)).alias("posts"),
        F.sum(F.when(is_total, prev_count)).alias("posts_before"),
        F.sum(F.col("polarity") * curr_count).alias("score"),
        F.sum(F.col("polarity") * prev_count).alias("score_before"),
    )

    def change_per_post(curr: Column, prev: Column) -> Column:
        # Divide only once so equal changes tie exactly. Returns null unless both days have posts.
        curr_posts = F.col("posts")
        prev_posts = F.col("posts_before")
        return F.try_divide(
            curr * prev_posts - prev * curr_posts, curr_posts * prev_posts
        )

    shifts = daily_counts.join(daily_totals, "dt").withColumns(
        {
            "shift": F.col("polarity") * change_per_post(curr_count, prev_count),
            "score_change": change_per_post(F.col("score"), F.col("score_before")),
        }
    )
    sort_order = [F.abs("shift").desc(), "palavra"]
    return top_per_group(
        shifts.filter(F.col("shift") != 0), ["dt"], sort_order, top_n
    ).select(
        "dt",
        "rank",
        "palavra",
        "occurrences",
        "occurrences_before",
        "shift",
        "score_change",
    )


def compute_lexicon_coverage(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the posts, word occurrences and distinct words the lexicons cover, per language."""
    word_rows = deduplicate_posts(
        posts, "text", lang=fill_missing_label("lang")
    ).select("id", "lang", F.explode_outer(clean_words(F.col("text"))).alias("palavra"))
    # Grouping sets produce one row per post and one row per distinct word in a single pass.
    counts = (
        look_up(word_rows, dictionary)
        .groupingSets([["lang", "id"], ["lang", "palavra"]], "lang", "id", "palavra")
        .agg(
            F.count_if("counted").alias("words"),
            F.count_if(F.col("polarity_entries") > 0).alias("polarity_words"),
            F.count_if(F.col("affect_entries") > 0).alias("affect_words"),
        )
    )
    is_post = F.isnotnull("id")
    is_word = ~is_post & (F.col("words") > 0)
    is_covered = F.col("polarity_words") + F.col("affect_words") > 0
    count_cols = ("words", "polarity_words", "affect_words")
    return counts.groupBy("lang").agg(
        F.count_if(is_post).alias("posts"),
        F.count_if(is_post & is_covered).alias("covered_posts"),
        *(F.sum(F.when(is_post, F.col(name))).alias(name) for name in count_cols),
        F.count_if(is_word).alias("vocabulary"),
        F.count_if(is_word & is_covered).alias("covered_vocabulary"),
    )


def find_oov_words(
    posts: DataFrame,
    dictionary: DataFrame,
    language: str = DEFAULT_LANGUAGE,
    top_n: int = 500,
) -> DataFrame:
    """Return the top out-of-vocabulary words by distinct author count.

    `near_entry` is a lexicon entry at edit distance 1, or null if there is none.
    """
    texts = deduplicate_posts(posts, "user_id", "text", only=F.col("lang") == language)
    entry_count = F.col("polarity_entries") + F.col("affect_entries")
    sort_order = F.desc("authors"), F.desc("occurrences"), "palavra"
    top_oov_words = (
        explode_rated_words(texts, dictionary)
        .filter(entry_count == 0)
        .groupBy("palavra")
        .agg(
            F.count_distinct("user_id").alias("authors"),
            F.count("*").alias("occurrences"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_order)))
    )
    entries = dictionary.filter(entry_count > 0).select(
        F.col("palavra").alias("entry"),
        F.explode(_deletion_hashes("palavra")).alias("key"),
    )
    fuzzy_match = F.when(F.levenshtein("palavra", "entry", 1) == 1, F.col("entry"))
    return (
        top_oov_words.withColumn("key", F.explode(_deletion_hashes("palavra")))
        .join(entries, "key", "left")
        .groupBy("rank", "palavra", "authors", "occurrences")
        .agg(F.min(fuzzy_match).alias("near_entry"))
    )


def propose_polarities(
    posts: DataFrame, dictionary: DataFrame, min_posts: int = 10, min_odds: int = 2
) -> DataFrame:
    """Propose a polarity for each word missing from the polarity lexicon.

    Proposals use the word's smoothed odds of appearing in positive versus negative posts.
    """
    word_rows = explode_rated_words(deduplicate_posts(posts, "text"), dictionary)
    oov_word = F.when(F.col("polarity_entries") == 0, F.col("palavra"))
    scored_posts = word_rows.groupBy("id").agg(
        F.sum("polarity").alias("score"), F.collect_set(oov_word).alias("unlisted")
    )
    # Append a null sentinel word to each post, so that its row holds the total post counts.
    counts = materialize(
        scored_posts.filter(F.col("score") != 0)
        .withColumn("palavra", F.explode(append_null(F.col("unlisted"))))
        .groupBy("palavra")
        .agg(
            F.count_if(F.col("score") > 0).alias("positive_posts"),
            F.count_if(F.col("score") < 0).alias("negative_posts"),
        )
        .filter(F.col("positive_posts") + F.col("negative_posts") >= min_posts)
    )
    totals = counts.filter(F.isnull("palavra")).select(
        F.struct("positive_posts", "negative_posts")
    )
    word_counts = counts.filter(F.isnotnull("palavra")).withColumn(
        "all", totals.scalar()
    )
    positive_weight = to_decimal(F.col("positive_posts") + 1) * to_decimal(
        F.col("all.negative_posts") + 2
    )
    negative_weight = to_decimal(F.col("negative_posts") + 1) * to_decimal(
        F.col("all.positive_posts") + 2
    )
    proposal = (
        F.when(positive_weight >= negative_weight * min_odds, "positive")
        .when(positive_weight * min_odds <= negative_weight, "negative")
        .otherwise("neutral")
    )
    odds = positive_weight.cast("double") / negative_weight.cast("double")
    return word_counts.withColumns({"odds": odds, "proposal": proposal}).drop("all")


def proposals_to_lexicon(proposals: DataFrame) -> DataFrame:
    return proposals.select(
        "palavra",
        (F.col("proposal") == "negative").cast("int").alias("negativo"),
        (F.col("proposal") == "positive").cast("int").alias("positivo"),
    )


def find_collocations(
    posts: DataFrame, stop_words: DataFrame, min_posts: int = 5, min_lift: int = 2
) -> DataFrame:
    """Find bigrams that occur at least `min_lift` times as often as expected by chance."""
    tokenized = deduplicate_posts(posts, "text").select(
        clean_words(F.col("text")).alias("words")
    )
    filtered = filter_stop_words(tokenized, "words", stop_words)
    num_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice("words", 1, num_bigrams).alias("first_word"),
        F.slice("words", 2, num_bigrams).alias("second_word"),
    )
    bigram_rows = explode_with_duplicate_flag(filtered, bigrams, "pair").select(
        "pair.*", "repeat"
    )
    bigram_counts = materialize(
        _count_occurrences_and_posts(bigram_rows, "first_word", "second_word")
    )

    def compute_marginal_counts(word_col: str, output_col: str) -> DataFrame:
        return materialize(
            bigram_counts.groupBy(word_col).agg(F.sum("occurrences").alias(output_col))
        )

    observed = to_decimal("occurrences") * to_decimal(
        bigram_counts.agg(F.sum("occurrences")).scalar()
    )
    expected = to_decimal("starting") * to_decimal("ending")
    lift = observed.cast("double") / expected.cast("double")
    return (
        bigram_counts.filter(F.col("posts") >= min_posts)
        .join(compute_marginal_counts("first_word", "starting"), "first_word")
        .join(compute_marginal_counts("second_word", "ending"), "second_word")
        .filter(observed >= expected * min_lift)
        .select("first_word", "second_word", "occurrences", "posts", lift.alias("lift"))
    )


def _count_occurrences_and_posts(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows and distinct posts per key, using the `repeat` flag for duplicates within a post.

    Grouping by post instead would make each task hold aggregation state for nearly every input row.
    """
    return df.groupBy(*keys).agg(
        F.count("*").alias("occurrences"), F.count_if(~F.col("repeat")).alias("posts")
    )


def _deletion_hashes(word_col: str) -> Column:
    """Hash a word and its single-character deletions. Words at edit distance 1 share a hash."""

    def hash_deletion(index: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(word_col, index), F.substr(word_col, index + 2))
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(word_col)), hash_deletion)
    )
