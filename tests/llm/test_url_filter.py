"""Test URL classification against brute-force rule matching. All URLs are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from postpulse.llm import queries, queries_sql
from postpulse.llm.prefix_join import add_matching_prefixes
from postpulse.llm.url_filter import classify_urls
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpus import make_docs_df, read_texts_by_id, write_table

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.EXAMPLE.NET/EN/",
    "http://Éxample.net/en/#/de/",
    "http://notexample.net/en/a",
    "http://example.net.evil.com/en/",
    "http://example.net:8080/en/",
    "http://ana@example.net/en/",
    "a?b://.net/\n://example.com/de/",
    "http://example.com/de",
    "http://example.com/de/" + "x" * 100_000,
]


def test_prefix_join_returns_all_matches_at_any_depth(spark):
    prefixes = ["a" * length for length in range(140)] + [
        "ab",
        "b",
        "b\U0010ffff",
        "é",
        None,
        "b",
    ]
    keys = [
        "a" * length + suffix
        for length in (0, 1, 63, 64, 65, 200)
        for suffix in ("", "b", "éé")
    ]
    keys += ["b\U0010ffff\U0010ffff", None] + ["aaa"] * 300
    keys_df = make_df(spark, "n INT, key STRING", enumerate(keys))
    prefix_rows = zip(prefixes)
    joined_df = add_matching_prefixes(
        keys_df, F.col("key"), make_df(spark, "p STRING", prefix_rows)
    )
    assert collect_rows(joined_df) == [
        (
            n,
            key,
            sorted({p for p in prefixes if None not in (p, key) and key.startswith(p)}),
        )
        for n, key in enumerate(keys)
    ]


def test_verdicts_match_brute_force_reference(spark):
    rng = Random(13)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    pages = [(rng.choice([n, None]), *generate_host_and_path()) for n in range(600)] + [
        (1, "a", "/x")
    ] * 300
    expected = Counter()
    for page_id, host, path in pages:
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected[
            page_id, host, path, *max(matching_rules, default=(None, "unlisted"))[-2:]
        ] += 1
    pages_df = make_docs_df(
        spark, [(n, f"https://{h}{p}?q=/x") for n, h, p in pages], PAGES_SCHEMA
    )
    verdicts_df = classify_urls(
        pages_df, make_docs_df(spark, rules, RULES_SCHEMA), default="unlisted"
    )
    assert Counter(collect_rows(verdicts_df)) == expected


def test_normalizes_hosts_and_ignores_invalid_rules(spark):
    urls = [
        "http://a.test:80",
        "http://b.test@a.test/",
        "http://A.test./",
        "http://a.test@b.test/",
    ]
    rules = [
        ("A.Test", None, "block"),
        (None, "/", "block"),
        ("test", "/", "?"),
        ("", "", "block"),
    ]
    verdicts_df = classify_urls(
        make_docs_df(spark, enumerate(urls), PAGES_SCHEMA),
        make_df(spark, RULES_SCHEMA, rules),
    )
    assert collect_rows(verdicts_df, "host", "rule", "verdict") == [
        *[("a.test", "a.test", "block")] * 3,
        ("b.test", None, "allow"),
    ]


def test_handles_empty_pages_or_rules(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "x://a/")])
    rules_df = make_df(spark, RULES_SCHEMA, [("a", "/", "block")])
    assert collect_rows(classify_urls(pages_df, rules_df.limit(0))) == [
        (1, "a", "/", None, "allow")
    ]
    assert collect_rows(classify_urls(pages_df.limit(0), rules_df)) == []


def test_verdicts_match_sql_for_sample_and_edge_case_urls(spark, small_data, tmp_path):
    urls = [*read_texts_by_id(small_data, "pages").values(), *EDGE_CASE_URLS]
    write_table(tmp_path, "pages", PAGES_SCHEMA, enumerate(urls))
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_matches_sql(verdicts_df, str(tmp_path), queries_sql.URL_VERDICTS)
