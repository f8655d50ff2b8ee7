"""URL classification against any number of allow and block rules, using only built-in functions.

A host's key is its labels in reverse order, each followed by a dot: `www.example.org` becomes
`org.example.www.`. A domain's key is therefore a prefix of its subdomains' keys and no others. One
range join (`prefix_join`) finds the rule domains matching each host, and a second finds the
longest matching path prefix within each of those domains.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.prefix_join import add_matching_prefixes
from postpulse.operators.columns import quoted
from postpulse.operators.joins import join_evenly
from postpulse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_AND_ROOT_DOT = r"(?s)^.*@|\.?(:[0-9]*)?\z"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
) -> DataFrame:
    """Return the ID, `host`, `path`, best matching `rule` and `verdict` for each input row.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence. Ties go to the longer host, then to
    `block` over `allow`. If no rule matches, `rule` is null and the verdict is `default`.

    The host is parsed after the first `://` and lowercased (ASCII only). With `bare_hosts`, user
    info, port and trailing dot are stripped so they cannot be used to bypass a rule. A null URL, or
    one without `://`, has an empty host and path. IDs are passed through, so they may be null or
    duplicated. A rule with a null path matches all paths. Rules with a missing host or an invalid
    verdict are ignored. Either DataFrame may be empty.
    """
    host, path = (
        F.coalesce(
            F.regexp_extract(F.col(quoted(url_column)), _HOST_AND_PATH, group),
            F.lit(""),
        )
        for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(host, _USER_PORT_AND_ROOT_DOT, "")
    urls = pages.select(
        F.col(quoted(id_column)).alias("id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    # Materialize the generated row IDs so they are stable across task retries.
    urls = materialize(urls.withColumn("serial", F.monotonically_increasing_id()))
    normalized_rules = materialize(_normalize_rules(rules))

    by_domain = add_matching_prefixes(
        urls, _host_key(F.col("host")), normalized_rules.select("domain")
    )
    url_domains = by_domain.select(
        *urls.columns, F.explode_outer("enclosing").alias("domain")
    )
    by_path = add_matching_prefixes(
        materialize(url_domains),
        _rule_key(F.col("domain"), F.col("path")),
        normalized_rules.select("key"),
    )
    longest_prefix = F.try_element_at("enclosing", F.lit(-1))
    precedence = F.struct(F.length(longest_prefix), F.length("domain"))
    best_matches = materialize(
        by_path.groupBy(urls.columns).agg(
            F.max_by(longest_prefix, precedence).alias("key")
        )
    )
    return join_evenly(best_matches, normalized_rules, ["key"], "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, deduplicated, with their `domain` and `key` join keys."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    keyed_rules = valid_rules.select(
        _host_key(host).alias("domain"),
        _rule_key(_host_key(host), path).alias("key"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )
    return keyed_rules.groupBy("domain", "key", "rule").agg(
        F.max("verdict").alias("verdict")
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rule_key(domain: Column, path: Column) -> Column:
    """Build a `domain#path` key. Hosts never contain `#`, so prefixes cannot match across domains."""
    return F.concat(domain, F.lit("#"), path)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
