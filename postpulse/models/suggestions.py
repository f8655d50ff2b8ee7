"""Suggest words and hashtags to track, based on distributional similarity.

Each token is represented by a vector of its positive pointwise mutual information (PPMI) with
nearby tokens (Levy, Goldberg and Dagan, 2015). The vectors are stored as DataFrame rows, so the
vocabulary never has to fit on one machine, as it would for a neural embedding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.terms import tokens
from postpulse.functions.text import fold_ascii
from postpulse.operators.deliveries import deduplicate_posts
from postpulse.operators.joins import join_evenly
from postpulse.operators.ordering import top_per_group
from postpulse.operators.words import normalize_stop_words
from postpulse.scratch import Scratch, materialize

# URLs, HTML tags and entity-encoded words would tokenize into fragments that cannot be tracked.
_URL_AND_MARKUP_PATTERN = r"https?://\S+|<[^<>]*>|\b\w*(?:&#?\w+;\w*)+|&#?\w+;\w*"
# Smoothing the context distribution reduces PMI's bias towards rare contexts.
_CONTEXT_SMOOTHING = 0.75


def suggest_terms(
    posts: DataFrame,
    stop_words: DataFrame,
    terms: DataFrame,
    count: int = 5,
    min_posts: int = 5,
    window_size: int = 5,
) -> DataFrame:
    """Return the `count` most similar untracked words and hashtags for each tracked term.

    Suggestions keep their accents and `#`, so they can be added to the term list unchanged. The
    `posts` column counts the posts containing a suggestion, and `similarity` is its cosine
    similarity to the term. All tokens contribute to the vectors, but only those that appear in at
    least `min_posts` posts are suggested.
    """
    term_tokens = terms.withColumn("tokens", F.array_distinct(tokens("term")))
    with Scratch() as scratch:
        occurrences = scratch.materialize(_token_occurrences(posts, stop_words))
        vectors = scratch.materialize(
            _build_context_vectors(occurrences, window_size, scratch)
        )
        vocabulary = occurrences.groupBy("token").agg(
            F.count_distinct("id").alias("posts")
        )
        is_eligible = (F.col("posts") >= min_posts) & ~F.col("token").startswith("@")
        term_variants = scratch.materialize(_expand_token_variants(term_tokens))
        term_vectors = _l2_normalize(
            join_evenly(vectors, term_variants, ["token"])
            .groupBy("term", "context")
            .agg(F.sum("weight").alias("weight")),
            "term",
            scratch,
        )
        term_vectors = scratch.materialize(
            term_vectors.withColumnRenamed("weight", "term_weight")
        )
        already_tracked = _expand_token_variants(
            term_tokens.filter(F.size("tokens") == 1)
        )
        kind = F.when(F.col("token").startswith("#"), "hashtag").otherwise("word")
        candidates = (
            join_evenly(vectors, term_vectors, ["context"])
            .groupBy("term", "token")
            .agg(
                F.round(F.sum(F.col("weight") * F.col("term_weight")), 9).alias(
                    "similarity"
                )
            )
            .join(already_tracked, "token", "left_anti")
            .join(term_variants, ["term", "token"], "left_anti")
            .join(vocabulary.filter(is_eligible), "token")
            .withColumns({"kind": kind, "suggestion": F.col("token")})
        )
        top = top_per_group(
            candidates, ["term", "kind"], [F.desc("similarity"), "token"], count
        )
        return materialize(
            top.select("term", "kind", "rank", "suggestion", "similarity", "posts")
        )


def _token_occurrences(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per token occurrence, with its position before filtering as `place`.

    Stop words and tokens without three consecutive letters are excluded.
    """
    cleaned_text = F.regexp_replace("text", _URL_AND_MARKUP_PATTERN, " ")
    return (
        deduplicate_posts(posts, "text")
        .select("id", F.posexplode(tokens(cleaned_text)).alias("place", "token"))
        .filter(F.col("token").rlike(r"\p{L}{3}"))
        .withColumn("palavra", fold_ascii(F.col("token")))
        .join(normalize_stop_words(stop_words), "palavra", "left_anti")
        .drop("palavra")
    )


def _build_context_vectors(
    occurrences: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Build each token's L2-normalized PPMI vector, as rows of `token`, `context` and `weight`."""
    lookahead = Window.partitionBy("id").orderBy("place").rangeBetween(1, window_size)
    neighbours = occurrences.withColumn(
        "next", F.collect_list("token").over(lookahead)
    ).select("token", F.explode("next").alias("context"))
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "token", "context"
    )
    pair_counts = scratch.materialize(
        neighbours.groupBy(
            F.least("token", "context").alias("low"),
            F.greatest("token", "context").alias("high"),
        )
        .count()
        .select(symmetric_pairs, "count")
    )
    marginals = scratch.materialize(
        pair_counts.groupBy("token").agg(F.sum("count").alias("total"))
    )
    smoothed = marginals.select("token", F.pow("total", _CONTEXT_SMOOTHING)).toDF(
        "context", "mass"
    )
    expected = F.col("total") * F.col("mass") / smoothed.agg(F.sum("mass")).scalar()
    # Discount infrequent pairs, which may co-occur by chance (Pantel and Lin, 2002).
    freq = F.col("count")
    ppmi = (
        join_evenly(
            join_evenly(pair_counts, marginals, ["token"]), smoothed, ["context"]
        )
        .select(
            "token",
            "context",
            (F.ln(freq / expected) * freq / (freq + 2)).alias("weight"),
        )
        .filter(F.col("weight") > 0)
    )
    return _l2_normalize(ppmi, "token", scratch)


def _l2_normalize(vectors: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    materialized = scratch.materialize(vectors)
    norms = materialized.groupBy(key).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    with_norms = join_evenly(materialized, scratch.materialize(norms), [key])
    return with_norms.select(
        key, "context", (F.col("weight") / F.col("length")).alias("weight")
    )


def _expand_token_variants(term_tokens: DataFrame) -> DataFrame:
    """Expand each term's tokens into one `token` row per plain, hashtag and mention variant."""
    exploded = term_tokens.select("term", F.explode("tokens").alias("own"))
    variants = F.array("own", F.concat(F.lit("#"), "own"), F.concat(F.lit("@"), "own"))
    return exploded.select("term", F.explode(variants).alias("token"))
