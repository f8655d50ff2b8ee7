"""DuckDB reference queries for `postpulse.plans.steps`."""

from postpulse.plans import shared_sql as sql
from postpulse.plans.collection import PUBLISH_SUBSCRIPTION

_DELIVERIES = "SELECT id, received_at, text FROM posts"
_WORDS = f"SELECT id, palavra FROM ({sql.select_words('posts')})"
_POSTED_AT = sql.parse_timestamp("created_at")


def _select_bodies(body_expr: str) -> str:
    return f"SELECT clipping_id, {body_expr} AS body FROM clippings"


STREAMED_LINES = (
    "SELECT message_id, connection_id, received_at, payload FROM raw_messages"
)

STREAMED_POSTS = f"""
WITH {sql.MESSAGES}
SELECT message_id, id, created_at, lang, text, "user".screen_name FROM statuses
"""

TRACKED_POSTS = f"""
WITH {sql.TERMS}
SELECT id, received_at, text FROM (SELECT *, {sql.tokens("text")} AS offered FROM posts)
SEMI JOIN terms ON {sql.matches("offered", "wanted")}
"""

FOLLOWED_POSTS = f'{_DELIVERIES} WHERE "user".id = 7'

POSTS_IN_LANGUAGE = f"{_DELIVERIES} WHERE lang = 'pt'"

SUBSCRIBED_POSTS = f"""
{_DELIVERIES} WHERE lang = 'pt' AND ("user".id = 7 OR {sql.matches_any("text", PUBLISH_SUBSCRIPTION.track)})
"""

POSTS_BY_AUTHOR_LANGUAGE = f"""{_DELIVERIES} WHERE "user".lang = 'pt'"""

COMPACT_RECORDS = sql.compact("posts")

POINTS_OR_ZERO = f"SELECT id, latitude, longitude FROM ({COMPACT_RECORDS})"

WORD_OCCURRENCES = _WORDS

WORDS_WITH_POLARITY = (
    f"SELECT * FROM ({_WORDS}) LEFT JOIN polarity_lexicon USING (palavra)"
)

WORDS_WITH_AFFECT = f"SELECT * FROM ({_WORDS}) LEFT JOIN affect_lexicon USING (palavra)"

WORD_PREVIEW = f"""
{WORDS_WITH_POLARITY} LEFT JOIN affect_lexicon USING (palavra) ORDER BY ALL NULLS FIRST LIMIT 100
"""

HASHTAG_OCCURRENCES = """
SELECT id, text, generate_subscripts(entities.hashtags, 1)::INT - 1 AS pos,
    unnest(entities.hashtags).text AS hashtag
FROM posts
"""

NUMBERED_HASHTAGS = f"""
WITH {sql.MESSAGES}
SELECT *, row_number() OVER (ORDER BY received_at, message_id, pos) - 1 AS number
FROM (
    SELECT message_id, received_at, generate_subscripts(hashtags, 1)::INT - 1 AS pos,
        unnest(hashtags) ->> '$.text' AS hashtag
    FROM statuses)
"""

BODIES_WITHOUT_ENTITIES = _select_bodies(sql.replace_entities("body"))

BODIES_WITHOUT_CONTROLS = _select_bodies(sql.remove_patterns("body", r"\p{C}"))

BODIES_WITHOUT_LINKS = _select_bodies(sql.remove_patterns("body", "<a [^>]+>[^<]*</a>"))

BODIES_WITHOUT_TAGS = _select_bodies(sql.remove_patterns("body", "<[^>]*>"))

BODIES_IN_ASCII = _select_bodies(sql.fold_to_ascii("body"))

RAW_WORDS = (
    f"SELECT id, array_to_string({sql.extract_words('text')}, ' ') AS words FROM posts"
)

TITLES_WITHOUT_STOP_WORDS = f"""
SELECT clipping_id, coalesce(string_agg(palavra, ' ' ORDER BY place), '') AS words
FROM clippings LEFT JOIN ({sql.select_words("clippings", "title")}) USING (clipping_id) GROUP BY ALL
"""

PARSED_TIMES = f"""
SELECT id, {_POSTED_AT} AS posted_at, {sql.parse_timestamp('"user".created_at')} AS account_created
FROM posts
"""

DAY_FIRST_TIMES = (
    f"SELECT id, strftime({_POSTED_AT}, '%d/%m/%Y %H:%M:%S') AS printed FROM posts"
)

WEEKDAY_FIRST_TIMES = f"""
SELECT id, strftime({_POSTED_AT}, '%a %b %d %H:%M:%S UTC %Y') AS printed FROM posts
"""
