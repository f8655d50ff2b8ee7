"""Test the models against held-out data, simple baselines and synthetic data with known structure."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.jobs.curation import write_predicted_ratings
from postpulse.models.classifier import train_and_predict
from postpulse.models.forecast import forecast_volume
from postpulse.models.recommendations import recommend_tags
from postpulse.models.segments import segment_authors
from postpulse.models.suggestions import suggest_terms
from postpulse.models.topics import daily_topics
from postpulse.operators.words import build_dictionary
from postpulse.plans import inputs, learning
from postpulse.plans import shared_sql as sql
from postpulse.plans.vocabulary_sql import GOLD_LABELS
from postpulse.sources.tables import read_table
from tests.builders import make_df, make_post, make_posts_df, make_small_lookups
from tests.comparison import collect_rows, fetch_sql_rows

DAY = 86_400
TUESDAY = date(2024, 2, 27)
TOPIC_VOCABULARIES = [
    "praia onda areia verao surfe quiosque #litoral".split(),
    "juros banco bolsa credito poupanca imposto #economia".split(),
    "jogo bola campo torcida goleiro apito #futebol".split(),
]


@pytest.fixture
def dictionary(spark):
    return build_dictionary(*make_small_lookups(spark))


def make_topic_posts(count):
    rng = Random(9)
    return [
        make_post(n, " ".join(["que", *rng.sample(TOPIC_VOCABULARIES[n % 3], 4)]))
        for n in range(count)
    ]


def test_classifier_outperforms_majority_class_baseline(spark, large_data):
    posts = fetch_sql_rows(
        large_data,
        f"""WITH {sql.DEDUPLICATED_POSTS} SELECT id, gold, received_at >= '2024-03-02'
        FROM firsts LEFT JOIN ({GOLD_LABELS}) USING (id)""",
    )
    rows = collect_rows(learning.sentiment_classifier(spark, large_data))
    assert [row[:2] for row in rows] == [row[:2] for row in posts if row[2]]
    assert all(0 <= row[3] <= 1 for row in rows)
    ((majority_label, _),) = Counter(
        gold for _, gold, is_holdout in posts if gold and not is_holdout
    ).most_common(1)
    gains = [
        (gold == predicted) - (gold == majority_label)
        for _, gold, predicted, _ in rows
        if gold
    ]
    assert np.mean(gains) > 0.25


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], ["neutral", "neutral"]),
        ([(1, "a", "negative")], ["negative", "negative"]),
        ([(2, "a", "positive")], ["positive", "positive"]),
        ([(1, "a", "negative"), (2, "a", "positive")], ["negative", "positive"]),
    ],
    ids=["untrained", "first class only", "last class only", "two classes"],
)
def test_classifier_trains_only_on_labels_before_cutoff(
    spark, tmp_path, labels, expected
):
    texts = {1: "ruim", 2: "bom", 3: "ruim", 4: "bom", 5: None}
    posts = make_posts_df(
        spark, [make_post(n, text, received=DAY * (n > 2)) for n, text in texts.items()]
    )
    flipped_labels = [(3, "a", "positive"), (4, "a", "negative")]
    labels_df = make_df(spark, schemas.POST_LABELS, labels + flipped_labels)
    stop_words = make_small_lookups(spark).stop_words
    rows = collect_rows(
        train_and_predict(posts, labels_df, stop_words, TUESDAY, str(tmp_path))
    )
    assert [row[0] for row in rows] == [3, 4, 5]
    assert [row[2] for row in rows[:2]] == expected
    assert all(0 <= row[3] <= 1 for row in rows)
    assert spark.read.parquet(str(tmp_path / "accuracy")).first().labelled_posts == 2


def test_predicted_ratings_correlate_with_held_out_ratings(spark, large_data):
    rows = collect_rows(learning.predict_word_affect(spark, large_data))
    assert [row[:2] for row in rows] == fetch_sql_rows(
        large_data,
        f"""WITH {sql.SCORES}
        SELECT palavra, count(DISTINCT id) AS n FROM word_rows GROUP BY ALL HAVING n >= 5""",
    )
    assert all(1 <= rating <= 9 for row in rows for rating in row[4:])
    correlations = np.corrcoef(
        np.array([r[2:] for r in rows if r[1] >= 20 and None not in r]).T
    )
    assert correlations[0, 2] > 0.65 and correlations[1, 3] > 0.65


def test_word_rating_does_not_leak_into_own_prediction(spark, awkward_data, tmp_path):
    posts = read_table(spark, awkward_data, "posts")
    lookups = inputs.load_lookups(spark, awkward_data)

    def collect_predictions(affect, name):
        dictionary = build_dictionary(lookups.stop_words, affect=affect)
        predicted = write_predicted_ratings(posts, dictionary, str(tmp_path / name))
        return {row[0]: row[4:] for row in collect_rows(predicted)}

    rated = collect_predictions(lookups.affect, "rated")
    unrated = collect_predictions(
        lookups.affect.filter(F.col("palavra") != "otimo"), "unrated"
    )
    assert (
        rated["otimo"] == pytest.approx(unrated["otimo"], rel=1e-12)
        and rated != unrated
    )
    additions = {
        name: spark.read.parquet(str(tmp_path / name)) for name in ("rated", "unrated")
    }
    assert additions["rated"].columns == lookups.affect.columns
    assert additions["unrated"].count() == additions["rated"].count() + 1


def test_segments_are_compact_and_non_empty(spark, small_data):
    rows = collect_rows(learning.author_segments(spark, small_data))
    assert [row[:5] for row in rows] == fetch_sql_rows(
        small_data,
        f"""WITH {sql.SCORES}
        SELECT user_id, count(*) AS n, count(*) FILTER (len(entities.hashtags) > 0) / n,
            count(*) FILTER (len(entities.user_mentions) > 0) / n, count(*) FILTER (score < 0) / n
        FROM firsts JOIN scores USING (id) WHERE user_id IS NOT NULL
        GROUP BY user_id HAVING n >= 3""",
    )
    features = np.array([(np.log(row[1]), *row[2:5]) for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[5] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((scaled - centroids[segments]) ** 2).sum() <= 0.65 * (scaled**2).sum()


@pytest.mark.parametrize(
    "texts", [["bom"], ["bom", "ruim"]], ids=["all alike", "two kinds"]
)
def test_authors_with_identical_features_share_a_segment(spark, dictionary, texts):
    rows = [make_post(n, texts[n % len(texts)], author=n % 4) for n in range(12)]
    segments = segment_authors(make_posts_df(spark, rows), dictionary)
    assert len(set(collect_rows(segments, "negative_share", "segment"))) == len(texts)
    assert len(set(collect_rows(segments, "segment"))) == len(texts)


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    recommended = defaultdict(list)
    query = f"""WITH {sql.DEDUPLICATED_POSTS} SELECT user_id, tag, received_at < '2024-03-02'
        FROM firsts JOIN tags USING (id) WHERE user_id IS NOT NULL"""
    for author, tag, is_train in fetch_sql_rows(large_data, query):
        (train_tags if is_train else holdout_tags)[author].add(tag)
    author_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(author_counts, key=lambda tag: (-author_counts[tag], tag))
    for author, rank, tag in collect_rows(
        learning.recommend_hashtags(spark, large_data)
    ):
        recommended[author].append(tag)
        assert (
            rank == len(recommended[author])
            and tag in author_counts
            and tag not in train_tags[author]
        )
    assert {
        author: len(set(tags)) for author, tags in recommended.items()
    } == dict.fromkeys(train_tags, 5)

    def count_hits(recommend):
        return sum(
            not holdout_tags[author].isdisjoint(recommend(author))
            for author in train_tags
        )

    baseline_hits = count_hits(
        lambda author: [tag for tag in popular_tags if tag not in train_tags[author]][
            :5
        ]
    )
    assert count_hits(recommended.get) > 1.1 * baseline_hits


def test_recommends_all_unused_tags_when_few_remain(spark):
    rows = [
        make_post(1, author=1, tags=["a", "b"]),
        make_post(2, author=2, tags=["c"]),
        *(make_post(3 + n, author=3, tags=[tag]) for n, tag in enumerate("ABC")),
        make_post(7, author=None, tags=["unowned"]),
        make_post(8, author=4, tags=["later"], received=DAY),
    ]
    recommended = recommend_tags(make_posts_df(spark, rows), TUESDAY)
    assert collect_rows(recommended, "user_id", "tag") == [(1, "c"), (2, "a"), (2, "b")]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_data):
    query = f"""WITH {sql.DEDUPLICATED_POSTS}, {sql.TERM_MATCHES}
        SELECT term, date_trunc('hour', received_at) FROM firsts JOIN term_matches USING (id)"""
    counts = Counter(fetch_sql_rows(large_data, query))
    rows = collect_rows(learning.forecast_term_volume(spark, large_data))
    assert len(rows) == 24 * len(
        {t for t, hour in counts if hour.date() < learning.FORECAST_DAY}
    )
    assert all(
        actual == counts[term, hour] and value >= 0
        for term, hour, actual, value in rows
    )
    model_error = sum(abs(actual - value) for _, _, actual, value in rows)
    baseline_error = sum(
        abs(actual - counts[term, hour - timedelta(1)])
        for term, hour, actual, _ in rows
    )
    assert model_error < 0.9 * baseline_error


def test_forecast_day_data_does_not_leak_into_forecast(spark):
    terms = make_df(spark, "term STRING", [("brasil",), ("novo",)])
    history = [
        make_post(1, received=10),
        make_post(2, received=7_200),
        make_post(2, received=DAY),
    ]
    forecast_day_posts = [
        make_post(n, "brasil novo", received=DAY + 4_000) for n in range(3, 9)
    ]
    without_actuals, with_actuals = (
        collect_rows(forecast_volume(make_posts_df(spark, rows), terms, TUESDAY))
        for rows in (history, history + forecast_day_posts)
    )
    assert (
        [row[3] for row in without_actuals]
        == [row[3] for row in with_actuals]
        == [1, 0, 1] + [0] * 21
    )
    assert [row[2] for row in with_actuals] == [0, 6] + [0] * 22


def test_forecast_is_robust_to_early_timestamp_outlier(spark):
    terms = make_df(spark, "term STRING", [("brasil",)])
    rows = [
        make_post(0, received=-300 * DAY),
        *(make_post(n, received=60) for n in range(1, 101)),
    ]
    forecasts = collect_rows(
        forecast_volume(make_posts_df(spark, rows), terms, TUESDAY), "forecast"
    )
    assert sum(value for (value,) in forecasts) == pytest.approx(100, rel=0.01)


@pytest.mark.parametrize(("days", "burst"), [(3, 100), (6, 400)])
def test_forecast_ignores_one_off_burst(spark, days, burst):
    terms = make_df(spark, "term STRING", [("brasil",)])
    arrival_times = [-age * DAY for age in range(days)] * 20 + [7_200] * burst
    rows = [make_post(n, received=received) for n, received in enumerate(arrival_times)]
    forecasts = collect_rows(
        forecast_volume(make_posts_df(spark, rows), terms, TUESDAY)
    )
    assert [row[3] for row in forecasts] == [20] + [0] * 23


def test_topic_model_recovers_synthetic_topics(spark, dictionary):
    rows = [*make_topic_posts(90), make_post(101, None)]
    topics = daily_topics(make_posts_df(spark, rows), dictionary, topics=3)
    actual = collect_rows(topics, "typical_words", "posts")
    assert {(frozenset(words.split()), post_count) for words, post_count in actual} == {
        (frozenset(word.lstrip("#") for word in topic_words), 30)
        for topic_words in TOPIC_VOCABULARIES
    }


def test_topic_model_finds_topic_outside_top_60k_words(spark, dictionary):
    frequent_text = " ".join(islice(map("".join, product("kqwxyz", repeat=7)), 60_000))
    topic_words = TOPIC_VOCABULARIES[0][:6]
    rows = [
        make_post(n, frequent_text if n < 8 else " ".join(topic_words))
        for n in range(14)
    ]
    topics = daily_topics(make_posts_df(spark, rows), dictionary, topics=4)
    assert (" ".join(sorted(topic_words)), 6) in collect_rows(
        topics, "typical_words", "posts"
    )


def test_topic_counts_include_every_post_with_words(spark, small_data):
    topics = learning.discover_topics(spark, small_data)
    totals = topics.dropna().groupBy("dt").agg(F.sum("posts"), F.sum("negative_posts"))
    assert collect_rows(totals) == fetch_sql_rows(
        small_data,
        f"""WITH {sql.SCORES} SELECT dt, count(*), count(*) FILTER (score < 0)
        FROM dated JOIN scores USING (id) WHERE words > 0 GROUP BY dt""",
    )


def test_suggestions_match_term_topic_and_exclude_tracked_words(spark):
    posts = make_posts_df(spark, [*make_topic_posts(150), make_post(200, None)])
    terms = make_df(
        spark, "term STRING", [("Praia",), ("futebol",), ("juros banco",), ("???",)]
    )
    suggested = defaultdict(set)
    suggestions_df = suggest_terms(
        posts, make_small_lookups(spark).stop_words, terms, count=10
    )
    for term, suggestion in collect_rows(suggestions_df, "term", "suggestion"):
        suggested[term].add(suggestion)
    assert suggested == {
        "Praia": set(TOPIC_VOCABULARIES[0]) - {"praia"},
        "juros banco": set(TOPIC_VOCABULARIES[1]) - {"juros", "banco"},
        "futebol": set(TOPIC_VOCABULARIES[2]) - {"#futebol"},
    }


def test_suggestions_respect_context_window_and_count_single_occurrences(spark):
    texts = [
        "praia onda",
        "litoral onda",
        "banco " + "juros " * 5 + "onda",
        "jogo bola campo",
    ]
    posts = make_posts_df(spark, [make_post(*fields) for fields in enumerate(texts)])
    terms = make_df(spark, "term STRING", [("praia",)])
    suggestions_df = suggest_terms(
        posts, make_small_lookups(spark).stop_words, terms, min_posts=1
    )
    similarities = dict(collect_rows(suggestions_df, "suggestion", "similarity"))
    assert similarities["litoral"] == 1 and "banco" not in similarities
