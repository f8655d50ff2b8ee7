"""Filter and route posts by tracked terms, followed accounts and languages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.terms import matches_any, extract_match_tokens, tokens

DEFAULT_LANGUAGE = "pt"

# Routing keys used alongside a post's tokens. Each contains a space, so no token collides with it.
_AUTHOR_KEY = "by "
_MATCH_ALL_KEY = "every post"


@dataclass(frozen=True)
class Subscription:
    """A job's post filter: (tracked terms OR followed accounts) AND post languages.

    Empty lists are omitted from the predicate.
    """

    track: Sequence[str] = ()
    follow: Sequence[int] = ()
    languages: Sequence[str] = ()

    def takes(self) -> Column:
        """Build the filter predicate. Cheap checks come first to short-circuit tokenization."""
        conditions = []
        if self.follow:
            conditions.append(F.col("user.id").isin(*self.follow))
        if self.track:
            conditions.append(matches_any("text", self.track))
        is_match = reduce(or_, conditions) if conditions else F.lit(True)
        return (
            F.col("lang").isin(*self.languages) & is_match
            if self.languages
            else is_match
        )


def author_language_is(language: str = DEFAULT_LANGUAGE) -> Column:
    """Check the author's profile language for an exact match: `pt-BR` and `PT` are not `pt`."""
    return F.col("user.lang").eqNullSafe(language)


def split_terms(df: DataFrame, terms_csv: Column) -> DataFrame:
    """Split comma-separated text into distinct, non-empty `term` rows, without trimming."""
    terms = df.select(F.explode(F.split(terms_csv, ",")).alias("term"))
    return terms.filter(F.col("term") != "").distinct()


def term_file_content(term_lines: DataFrame, line_break: str = "\n") -> DataFrame:
    """Concatenate the numbered lines of a tracked-term file into a single `content` row."""
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return term_lines.agg(F.array_join(ordered["line"], line_break).alias("content"))


def terms_from_lines(term_lines: DataFrame) -> DataFrame:
    """Parse terms from the numbered lines of a tracked-term file. A term may span lines."""
    return split_terms(term_file_content(term_lines, line_break=""), F.col("content"))


def match_terms(df: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """Return one row per input row and matching `term`, without the text column.

    One token of each term is used as the join key, and the rest are checked within the joined row.
    The cost therefore does not grow with the number of terms, and no re-aggregation is needed.
    """
    index = terms.select("term", tokens("term").alias("wanted")).withColumn(
        "key", _lookup_token()
    )
    tokenized = df.withColumn(
        "offered", F.array_distinct(extract_match_tokens(text))
    ).drop(text)
    candidates = tokenized.withColumn("key", F.explode_outer("offered")).join(
        index, "key"
    )
    return candidates.filter(_has_required_tokens()).drop("key", "offered", "wanted")


def route_posts(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription and matching post, flagging term and account matches.

    `posts` has one row per `id`, with `text`, `lang` and `author_id`. Each post is exploded into
    routing keys (its tokens, its author and a catch-all), and subscriptions are indexed by the
    same keys, so one equi-join serves any number of subscriptions.
    """
    extra_keys = F.array(
        F.concat(F.lit(_AUTHOR_KEY), "author_id"), F.lit(_MATCH_ALL_KEY)
    )
    routing_keys = F.array_union(
        F.coalesce(extract_match_tokens("text"), F.array()), extra_keys
    )
    keyed_posts = posts.select("id", "lang", routing_keys.alias("offered"))
    matches_language = _is_null_or_empty("languages") | F.array_contains(
        "languages", F.col("lang")
    )
    return (
        keyed_posts.withColumn("key", F.explode_outer("offered"))
        .join(_routes(subscriptions), "key")
        .filter(matches_language & _has_required_tokens())
        .groupBy("subscription_id", "id", "topic")
        .agg(
            F.bool_or(F.col("way") == "track").alias("by_track"),
            F.bool_or(F.col("way") == "follow").alias("by_follow"),
        )
    )


def _routes(subscriptions: DataFrame) -> DataFrame:
    def build_routes(kind: str, entries: Column, keys: Column) -> DataFrame:
        return subscriptions.withColumn("entry", F.explode(entries)).select(
            "subscription_id",
            "topic",
            "languages",
            F.lit(kind).alias("way"),
            keys.alias("wanted"),
        )

    match_all = F.when(
        _is_null_or_empty("track") & _is_null_or_empty("follow"),
        F.array(F.lit(_MATCH_ALL_KEY)),
    )
    return (
        build_routes("track", F.col("track"), tokens("entry"))
        .union(
            build_routes(
                "follow",
                F.col("follow"),
                F.array(F.concat(F.lit(_AUTHOR_KEY), "entry")),
            )
        )
        .union(build_routes("open", match_all, F.array("entry")))
        .withColumn("key", _lookup_token())
    )


def _lookup_token() -> Column:
    """Pick the longest required token as the join key, since it is likely the most selective."""
    by_length = F.transform(
        "wanted", lambda token: F.struct(F.length(token), token.alias("token"))
    )
    return F.array_max(by_length)["token"]


def _has_required_tokens() -> Column:
    return (F.size("wanted") == 1) | (F.size(F.array_except("wanted", "offered")) == 0)


def _is_null_or_empty(array_column: str) -> Column:
    return F.coalesce(F.array_size(array_column), F.lit(0)) == 0
