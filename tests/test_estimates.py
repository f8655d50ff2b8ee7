"""Compare sketch estimates with exact results, using inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random
from string import ascii_lowercase

import pytest

from postpulse.plans import estimates
from postpulse.plans import shared_sql as sql
from tests.builders import make_post, write_tables
from tests.comparison import collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory):
    rng = Random(8)
    rare_words = ["".join(letters) for letters in product(ascii_lowercase, repeat=4)]
    # Produce relative word frequencies well above, just above and just below the reporting thresholds.
    word_probabilities = {"brasil": 0.9, "governo": 0.6, "above": 0.026, "below": 0.015}
    posts = []
    for i in range(90_000):
        common_words = [
            word
            for word, probability in word_probabilities.items()
            if rng.random() < probability
        ]
        text = " ".join(common_words + rng.choices(rare_words, k=3))
        received = i + rng.expovariate(0.01) - 5
        posts.append(
            make_post(i, text, rng.randrange(70_000), i, received, tags=["big"])
        )
    terms = [(1, "brasil,governo,above,unused term")]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), posts=posts, term_lines=terms
    )


@pytest.fixture(params=["small_data", "awkward_data", "crowded_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_hashtag_reach_is_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""WITH {sql.DEDUPLICATED_POSTS}
        SELECT tag, coalesce(dt::VARCHAR, 'all'), count(*), count(DISTINCT user_id)
        FROM dated JOIN tags USING (id) WHERE user_id IS NOT NULL GROUP BY tag, ROLLUP (dt)""",
    )
    rows = collect_rows(estimates.approx_hashtag_reach(spark, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=1
    )


def test_approx_frequent_words_are_within_tolerance(spark, data_dir):
    words_sql = sql.select_words("deliveries")
    query = (
        f"WITH {sql.DELIVERIES} SELECT received_at::DATE, palavra FROM ({words_sql})"
    )
    exact_counts = Counter(fetch_sql_rows(data_dir, query))
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    rows = collect_rows(estimates.approx_frequent_words(spark, data_dir))
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * daily_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for day, word, total, estimate in rows:
        assert total == daily_totals[day]
        assert exact_counts[day, word] >= 0.004 * total
        assert abs(estimate - exact_counts[day, word]) <= 0.001 * total


def test_approx_delivery_delays_are_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    query = f"""WITH {sql.DELIVERIES}
        SELECT epoch_us(received_at) - epoch_us(posted_at), received_at::DATE::VARCHAR
        FROM deliveries WHERE posted_at IS NOT NULL"""
    for delay_micros, day in fetch_sql_rows(data_dir, query):
        for period in (day, "all"):
            delays[period].append(delay_micros // 1_000)
    rows = collect_rows(estimates.approx_delivery_delays(spark, data_dir))
    assert [row[:4] for row in rows] == [
        (period, len(values), values[0], values[-1])
        for period, values in sorted(delays.items())
    ]
    for period, count, _, _, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays[period], value) + 1
            max_rank = bisect_right(delays[period], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_audience_overlap_is_within_tolerance(spark, data_dir):
    audiences = defaultdict(set)
    query = f"""WITH {sql.DEDUPLICATED_POSTS}, {sql.TERM_MATCHES}
        SELECT term, user_id FROM term_matches JOIN firsts USING (id) WHERE user_id IS NOT NULL"""
    for term, user_id in fetch_sql_rows(data_dir, query):
        audiences[term].add(user_id)
    rows = collect_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for term_a, term_b, union_size, intersection_size in rows:
        exact = len(audiences[term_a] | audiences[term_b]), len(
            audiences[term_a] & audiences[term_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        )
        assert 0 <= intersection_size <= union_size
