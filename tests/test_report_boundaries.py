"""Test reports against hand-computed results for inputs at and just beyond each threshold."""

from itertools import count

import pytest

from postpulse.plans import authors, hashtags, networks, sentiment, text, upkeep
from tests.builders import (
    timestamp_at,
    make_message,
    make_post,
    make_user,
    write_tables,
)
from tests.comparison import collect_rows

HOUR = 3_600
LOOKUP_TABLES = {
    "term_lines": [(1, "brasil")],
    "polarity_lexicon": [("bom", 0, 1), ("ruim", 1, 0)],
}


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: collect_rows(
        query(spark, write_tables(tmp_path, **LOOKUP_TABLES | tables))
    )


def test_shift_alert_requires_min_posts_baseline_size_and_negative_share_increase(
    report,
):
    # Per term: (baseline hour, baseline posts, baseline negative posts, hour 25 posts, hour 25 negative posts).
    cases = {
        "exact": (1, 20, 3, 5, 2),
        "small": (24, 10, 0, 5, 5),
        "flat": (1, 19, 3, 5, 2),
        "few": (1, 10, 0, 4, 4),
        "thin": (1, 9, 0, 5, 5),
        "stale": (0, 10, 0, 5, 5),
    }
    ids = count()
    posts = [
        make_post(
            next(ids),
            f"{term} ruim" if n < negative_count else term,
            posted=hour * HOUR,
        )
        for term, (baseline_hour, *counts) in cases.items()
        for hour, post_count, negative_count in (
            (baseline_hour, *counts[:2]),
            (25, *counts[2:]),
        )
        for n in range(post_count)
    ]
    terms = [(1, ",".join(cases))]
    assert report(sentiment.sentiment_shift_alerts, posts=posts, term_lines=terms) == [
        ("exact", timestamp_at(25 * HOUR), 5, 0.4, 20, 0.15),
        ("small", timestamp_at(25 * HOUR), 5, 1, 10, 0),
    ]


def test_trending_hashtags_require_three_authors_and_use_24_hour_lookback(report):
    tag_usage = [
        ("a", 0, [1]),
        ("b", 1, [1, 2]),
        ("a", 25, [1, 2, 3]),
        ("b", 25, [1, 2, 3]),
    ]
    tag_usage += [("c", 25, [1, 2, 3, 3]), ("d", 25, [1, 1, 2, None])]
    ids = count()
    posts = [
        make_post(next(ids), author=author, posted=hour * HOUR, tags=[tag])
        for tag, hour, author_ids in tag_usage
        for author in author_ids
    ]
    assert report(hashtags.trending_hashtags, posts=posts) == [
        (timestamp_at(25 * HOUR), 1, "a", 3, 0, 3),
        (timestamp_at(25 * HOUR), 2, "c", 3, 0, 3),
        (
            timestamp_at(25 * HOUR),
            3,
            "b",
            3,
            pytest.approx(1 / 12),
            pytest.approx(36 / 13),
        ),
    ]


def test_hashtag_lifecycle_reports_earliest_peak_and_longest_streak(report):
    times = [HOUR - 1, HOUR - 1, 2 * HOUR, 3 * HOUR + 5, 3 * HOUR + 9, 5 * HOUR - 1]
    posts = [
        make_post(n, author=n or None, posted=t, tags=["A", "a"])
        for n, t in enumerate(times)
    ]
    assert report(hashtags.hashtag_lifecycle, posts=posts) == [
        (
            "a",
            6,
            timestamp_at(HOUR - 1),
            timestamp_at(5 * HOUR - 1),
            None,
            timestamp_at(2 * HOUR),
            timestamp_at(0),
            2,
            3,
        )
    ]


def test_press_social_correlation_peaks_at_one_hour_lag(report):
    # Over four hours, the hourly counts are 1, 2, 0, 1 for posts and 0, 1, 2, 0 for articles.
    posts = [make_post(n, posted=hour * HOUR) for n, hour in enumerate([0, 1, 1, 3])]
    clippings = [
        (n, "Folha", timestamp_at(hour * HOUR), "Brasil", "")
        for n, hour in enumerate([1, 2, 2, 4])
    ]
    rows = report(text.press_social_lag, posts=posts, clippings=clippings)
    lags = {row[1]: row[2:] for row in rows}
    assert list(lags) == list(range(-12, 13))
    assert lags[1] == (3, pytest.approx(1)) and lags[2] == (2, pytest.approx(-1))
    assert lags[0] == (4, pytest.approx(-1 / 5.5**0.5))
    assert lags[3] == lags[-3] == (1, None) and lags[4] == (0, None)


def test_coordinated_burst_allows_ten_minute_gaps_and_requires_three_authors_and_twenty_chars(
    report,
):
    slogan = "vote na chapa unida!"
    post_specs = [
        (slogan.upper(), 1, 0),
        (f" {slogan}  http://a.example", 2, 600),
        (slogan, 3, 1_200),
    ]
    post_specs += [(slogan, 4, 1_801), (slogan, 5, 1_802), (slogan, 5, 1_803)]
    post_specs += [
        (variant, author, 0)
        for variant in (slogan[:19], f"RT @a {slogan}")
        for author in (1, 2, 3)
    ]
    posts = [make_post(n, *fields) for n, fields in enumerate(post_specs)]
    assert report(authors.coordinated_posting, posts=posts) == [
        (0, slogan, timestamp_at(0), timestamp_at(1_200), 3, 3)
    ]


def test_automation_signals_count_zero_gaps_and_require_five_posts(report):
    post_specs = [
        ("a", 0),
        ("a", 0),
        (None, 10),
        ("http://a", 20),
        ("HTTP://a", 25 * HOUR),
    ]
    posts = [
        make_post(n, post_text, 1, time)
        for n, (post_text, time) in enumerate(post_specs)
    ]
    posts += [make_post(10 + n, author=2) for n in range(4)]
    assert report(authors.automation_signals, posts=posts) == [
        (1, 5, 10, 0.5, 2, 3, 0.2)
    ]


def test_withheld_post_counts_use_running_max_of_limit_totals(report):
    def make_limit_notice(total):
        return f'{{"limit":{{"track":{total}}}}}'

    lines = [
        (make_post(1), 0),
        (make_limit_notice(3), 1),
        (make_limit_notice(2), HOUR - 1),
        (make_limit_notice(1), HOUR),
        (None, HOUR),
    ]
    lines += [
        (make_limit_notice(5), 2 * HOUR),
        (make_limit_notice(-9), 2 * HOUR),
        ('{"warning":{}}', 2 * HOUR),
    ]
    raw_messages = [make_message(n, *line) for n, line in enumerate(lines)]
    assert report(upkeep.feed_health, raw_messages=raw_messages) == [
        (1, timestamp_at(0), 3, 1, 0, 0, 0, 3, 0.25),
        (1, timestamp_at(HOUR), 2, 0, 1, 0, 0, 0, None),
        (1, timestamp_at(2 * HOUR), 3, 0, 0, 1, 0, 2, 0),
    ]


def test_threads_are_ordered_depth_first_and_ignore_non_reply_links(report):
    texts = {
        1: "bom",
        2: "ruim",
        3: None,
        4: "ruim ruim",
        5: "bom",
        6: "bom",
        7: "bom",
        9: "bom",
    }
    links = [(2, 1, "reply"), (3, 1, "reply"), (4, 2, "reply"), (1, 4, "reply")]
    links += [
        (5, 5, "reply"),
        (6, 1, "REPLY"),
        (7, 1, "repost"),
        (8, 1, "reply"),
        (9, 8, "reply"),
    ]
    posts = [make_post(*fields) for fields in texts.items()]
    assert report(networks.conversation_threads, posts=posts, post_links=links) == [
        (1, 1, None, 0, 0, 3, 1, -1.0),
        (2, 1, 1, 1, 1, 1, -1, -2.0),
        (3, 1, 1, 1, 3, 0, 0, None),
        (4, 1, 2, 2, 2, 0, -2, None),
    ]


def test_geocoding_uses_median_of_author_medians_and_requires_three_authors(report):
    post_specs = [(1, "São Bento, Brasil", [n, 1]) for n in (1, 2, 4, 90)]
    post_specs += [
        (2, " sao bento ", [1, 5]),
        (3, "SAO BENTO", [9, 7]),
        (None, "sao bento", [9, 9]),
    ]
    post_specs += [(1, "Vila", [1, 1]), (2, "Vila", [1, 1])]
    post_specs += [
        (4, "sao bento", [0, 0]),
        (3, "Vila", [181, 1]),
        (5, ", Brasil", None),
    ]
    posts = [
        make_post(
            n,
            author=author,
            user=make_user(author, location=location),
            coordinates={"coordinates": point},
        )
        for n, (author, location, point) in enumerate(post_specs)
    ]
    assert report(upkeep.geocode_posts, posts=posts)[-4:] == [
        (8, "vila", "point", 1, 1),
        (9, "sao bento", "profile", 5, 3),
        (10, "vila", "none", None, None),
        (11, None, "none", None, None),
    ]
