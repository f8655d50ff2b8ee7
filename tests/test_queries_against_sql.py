"""Compare every query expressible in SQL with its reference SQL, on the supplied and edge-case datasets."""

import pytest

from postpulse.plans import (
    authors,
    authors_sql,
    collection,
    collection_sql,
    hashtags,
    hashtags_sql,
    live,
    live_sql,
    networks,
    networks_sql,
    records,
    records_sql,
    sentiment,
    sentiment_sql,
    steps,
    steps_sql,
    text,
    text_sql,
    upkeep,
    upkeep_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.comparison import assert_matches_sql
from tests.concurrency import run_checks_concurrently

SQL_BY_QUERY = {
    collection.sentiment_collector: collection_sql.COLLECTED_WORDS,
    collection.collector_lookup_refresh: collection_sql.WORDS_ANNOTATED_AS_OF,
    collection.minute_batch_log: collection_sql.MINUTE_LOG,
    collection.hashtag_relay: collection_sql.RELAYED_HASHTAGS,
    collection.raw_capture: collection_sql.CAPTURED_LINES,
    collection.ingest_post_archive: collection_sql.POST_ARCHIVE,
    live.stream_first_deliveries: live_sql.DEDUPLICATED_DELIVERIES,
    live.stream_sentiment_windows: live_sql.SENTIMENT_WINDOWS,
    live.stream_top_hashtags: live_sql.HOURLY_TOP_HASHTAGS,
    live.stream_author_sessions: live_sql.AUTHOR_SESSIONS,
    live.stream_author_mood: live_sql.AUTHOR_MOODS,
    live.stream_deletion_matches: live_sql.DELETION_MATCHES,
    records.route_message_kinds: records_sql.MESSAGE_KINDS,
    records.control_notices: records_sql.CONTROL_NOTICES,
    records.flatten_posts: records_sql.FLAT_POSTS,
    records.post_summaries: records_sql.POST_SUMMARIES,
    records.match_tracked_terms: records_sql.TERM_MATCHES,
    records.route_subscriptions: records_sql.ROUTED_POSTS,
    text.clean_text: text_sql.CLEANED_BODIES,
    text.clean_text_decoded: text_sql.DECODED_BODIES,
    text.token_lists: text_sql.TOKEN_LISTS,
    text.annotate_table_words: text_sql.ANNOTATED_TITLES,
    text.outlet_sentiment: text_sql.OUTLET_TONE,
    text.term_context_sentiment: text_sql.SUBJECT_CONTEXTS,
    text.press_social_lag: text_sql.PRESS_LAGS,
    upkeep.sentiment_backfill: upkeep_sql.BACKFILLED_WORDS,
    upkeep.apply_compliance_notices: upkeep_sql.COMPLIANT_ARCHIVE,
    upkeep.upsert_author_profiles: upkeep_sql.LATEST_PROFILES,
    upkeep.merge_lexicon_edits: upkeep_sql.EDITED_LEXICONS,
    upkeep.rescore_after_edits: upkeep_sql.CHANGED_SCORES,
    upkeep.geocode_posts: upkeep_sql.GEOCODED_POSTS,
    upkeep.lexicon_audit: upkeep_sql.LEXICON_ISSUES,
    upkeep.post_validation_report: upkeep_sql.FAILED_CHECKS,
    upkeep.feed_health: upkeep_sql.FEED_HEALTH,
    upkeep.client_language_cube: upkeep_sql.CLIENT_LANGUAGE_CUBE,
    upkeep.tracked_term_yield: upkeep_sql.TERM_YIELD,
    upkeep.message_schema_drift: upkeep_sql.SCHEMA_DRIFT_FINDINGS,
    sentiment.post_sentiment: sentiment_sql.POST_SCORES,
    sentiment.negation_aware_sentiment: sentiment_sql.NEGATION_AWARE_SCORES,
    sentiment.sentiment_rollup: sentiment_sql.SENTIMENT_BY_PERIOD,
    sentiment.term_sentiment_daily: sentiment_sql.SENTIMENT_BY_TERM_AND_DAY,
    sentiment.sentiment_shift_alerts: sentiment_sql.SHIFT_ALERTS,
    sentiment.hashtag_sentiment: sentiment_sql.SENTIMENT_BY_HASHTAG,
    sentiment.account_sentiment: sentiment_sql.SENTIMENT_BY_ACCOUNT,
    sentiment.geo_sentiment_grid: sentiment_sql.SENTIMENT_BY_GRID_CELL,
    sentiment.affect_by_local_hour: sentiment_sql.AFFECT_BY_LOCAL_HOUR,
    vocabulary.top_sentiment_words: vocabulary_sql.TOP_WORDS,
    vocabulary.sentiment_word_shifts: vocabulary_sql.WORD_SHIFTS,
    vocabulary.lexicon_coverage: vocabulary_sql.COVERAGE,
    vocabulary.missing_lexicon_words: vocabulary_sql.MISSING_WORDS,
    vocabulary.expand_polarity_lexicon: vocabulary_sql.POLARITY_PROPOSALS,
    vocabulary.lexicon_label_agreement: vocabulary_sql.LABEL_AGREEMENT,
    vocabulary.reader_agreement: vocabulary_sql.READER_AGREEMENT,
    vocabulary.word_collocations: vocabulary_sql.COLLOCATIONS,
    vocabulary.propagate_word_polarity: vocabulary_sql.PROPAGATED_POLARITY,
    hashtags.trending_hashtags: hashtags_sql.TRENDING,
    hashtags.hashtag_pairs: hashtags_sql.PAIRS,
    hashtags.hashtag_keywords: hashtags_sql.KEYWORDS,
    hashtags.hashtag_lifecycle: hashtags_sql.LIFECYCLES,
    authors.author_profile_history: authors_sql.PROFILE_HISTORY,
    authors.follower_growth: authors_sql.FOLLOWER_GROWTH,
    authors.coordinated_posting: authors_sql.COORDINATED_BURSTS,
    authors.repost_reach: authors_sql.REPOST_REACH,
    authors.automation_signals: authors_sql.AUTOMATION_SIGNALS,
    authors.author_retention: authors_sql.RETENTION,
    authors.mention_response_times: authors_sql.RESPONSE_TIMES,
    networks.mention_components: networks_sql.COMPONENTS,
    networks.mention_distances: networks_sql.DISTANCES,
    networks.hashtag_cascades: networks_sql.CASCADES,
    networks.conversation_threads: networks_sql.THREADS,
    steps.streamed_lines: steps_sql.STREAMED_LINES,
    steps.streamed_posts: steps_sql.STREAMED_POSTS,
    steps.tracked_posts: steps_sql.TRACKED_POSTS,
    steps.followed_posts: steps_sql.FOLLOWED_POSTS,
    steps.posts_in_language: steps_sql.POSTS_IN_LANGUAGE,
    steps.subscribed_posts: steps_sql.SUBSCRIBED_POSTS,
    steps.posts_by_author_language: steps_sql.POSTS_BY_AUTHOR_LANGUAGE,
    steps.compact_records: steps_sql.COMPACT_RECORDS,
    steps.points_or_zero: steps_sql.POINTS_OR_ZERO,
    steps.word_occurrences: steps_sql.WORD_OCCURRENCES,
    steps.words_with_polarity: steps_sql.WORDS_WITH_POLARITY,
    steps.words_with_affect: steps_sql.WORDS_WITH_AFFECT,
    steps.word_preview: steps_sql.WORD_PREVIEW,
    steps.hashtag_occurrences: steps_sql.HASHTAG_OCCURRENCES,
    steps.numbered_hashtags: steps_sql.NUMBERED_HASHTAGS,
    steps.bodies_without_entities: steps_sql.BODIES_WITHOUT_ENTITIES,
    steps.bodies_without_controls: steps_sql.BODIES_WITHOUT_CONTROLS,
    steps.bodies_without_links: steps_sql.BODIES_WITHOUT_LINKS,
    steps.bodies_without_tags: steps_sql.BODIES_WITHOUT_TAGS,
    steps.bodies_in_ascii: steps_sql.BODIES_IN_ASCII,
    steps.raw_words: steps_sql.RAW_WORDS,
    steps.titles_without_stop_words: steps_sql.TITLES_WITHOUT_STOP_WORDS,
    steps.parsed_times: steps_sql.PARSED_TIMES,
    steps.day_first_times: steps_sql.DAY_FIRST_TIMES,
    steps.weekday_first_times: steps_sql.WEEKDAY_FIRST_TIMES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, awkward_data):
    data_dirs = {"small_data": small_data, "awkward_data": awkward_data}

    def compare(query, tables):
        assert_matches_sql(
            query(spark, data_dirs[tables]), data_dirs[tables], SQL_BY_QUERY[query]
        )

    return run_checks_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
