"""Tokenize text and match it against tracked terms.

Terms and texts are lowercased and split into tokens of letters, digits and underscores, each with
an optional `#` or `@` prefix. Matching is accent-sensitive. `brasil` matches `brasil`, `#brasil`
and `@brasil`, but not `brasileiro`; `#brasil` matches only itself. A multi-token term requires all
of its tokens, in any order, and a term without tokens matches nothing.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import evaluate_once, array_literal

# Equivalent to `[#@]?[\p{L}\p{N}_]+`. Java matches the enumerated class in the middle much faster.
_TOKEN_PATTERN = (
    rf"[#@]?[\p{{L}}\p{{N}}_][{ascii_lowercase}áàâãçéêíóôõú]*[\p{{L}}\p{{N}}_]*"
)
_PYTHON_TOKEN_PATTERN = re.compile(r"[#@]?\w+")


def tokens(text: Column | str) -> Column:
    """Return the tokens of a term or text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def extract_match_tokens(text: Column | str) -> Column:
    """Return all term tokens that `text` matches, with duplicates: `#a b` yields `#a`, `a`, `b`."""
    # Consuming only the `#` or `@` prefix lets the next match find the unprefixed token.
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"(?=({_TOKEN_PATTERN}))(?:[#@]|\1)"), 1
    )


def matches_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether `text` matches any of a job's configured terms; false for null text.

    This needs no join, so it can filter a stream row by row. Each term is indexed by a hash of its
    rarest token, so the cost does not grow with the number of terms. To match against a table of
    terms, use `postpulse.operators.matching.match_terms`.
    """
    token_lists = sorted(
        {tuple(_PYTHON_TOKEN_PATTERN.findall(term.lower())) for term in terms} - {()}
    )
    token_counts = Counter(
        token for term_tokens in token_lists for token in term_tokens
    )
    buckets = [[] for _ in range(2 * len(token_lists) + 61)]
    for term_tokens in token_lists:
        rarest_token = min(
            term_tokens, key=lambda token: (token_counts[token], -len(token))
        )
        buckets[zlib.crc32(rarest_token.encode()) % len(buckets)].append(term_tokens)
    index = array_literal(buckets, "ARRAY<ARRAY<ARRAY<STRING>>>")

    def contains_any_term(text_tokens: Column) -> Column:
        def contains_all_tokens(term_tokens: Column) -> Column:
            return F.forall(
                term_tokens, lambda token: F.array_contains(text_tokens, token)
            )

        def bucket_has_match(token: Column) -> Column:
            bucket = F.crc32(token.cast("binary")) % len(buckets)
            return F.exists(index[bucket.cast("int")], contains_all_tokens)

        return F.exists(text_tokens, bucket_has_match)

    return F.coalesce(
        evaluate_once(extract_match_tokens(text), contains_any_term), F.lit(False)
    )
