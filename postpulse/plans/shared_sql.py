"""Shared DuckDB SQL fragments that reimplement the library's logic as a reference for tests.

The queries expect each table as a view of the same name. They favor readability over performance.
"""

from __future__ import annotations

from html.entities import codepoint2name

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ACCENTED_VOWELS = [
    vowel + accent
    for vowel in "AEIOUaeiou"
    for accent in ("acute", "circ", "grave", "uml")
]
_OTHER_LETTERS = (
    "Aring aring Atilde atilde Otilde otilde Ntilde ntilde Oslash oslash Ccedil ccedil "
    "AElig aeli ETH eth"
).split()
_MARKUP = [("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"), ("&quot;", "")]

# HTML entities and their replacements for each cleaning mode, in the order they are applied.
ERASED_ENTITIES = [
    ("&Aacute", _REPLACEMENT_CHAR),
    *(
        (f"&{name};", " " + _REPLACEMENT_CHAR)
        for name in ("oacute", "Ograve", "Uacute", "ugrave")
    ),
    ("&Ugrave;", "  " + _REPLACEMENT_CHAR),
    ("&Ouml;", "o"),
    *(
        (f"&{name};", _REPLACEMENT_CHAR)
        for name in _ACCENTED_VOWELS + _OTHER_LETTERS
        if name != "ocirc"
    ),
    *_MARKUP,
    *(
        (f"&{name};", _REPLACEMENT_CHAR)
        for name in "reg copy Yacute yacute THORN thorn szlig".split()
    ),
    ("&nbsp;", " "),
]
DECODED_ENTITIES = [
    *(
        (f"&{codepoint2name[cp]};", chr(cp))
        for cp in range(0xC0, 0x100)
        if chr(cp).isalpha()
    ),
    *_MARKUP,
    ("&reg;", ""),
    ("&copy;", ""),
    ("&nbsp;", " "),
]


def replace_entities(text: str, decode: bool = False) -> str:
    for entity, replacement in DECODED_ENTITIES if decode else ERASED_ENTITIES:
        text = f"replace({text}, '{entity}', '{replacement}')"
    return text


def remove_patterns(text: str, *patterns: str) -> str:
    for pattern in patterns:
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
    return text


def fold_to_ascii(text: str) -> str:
    return "lower(" + remove_patterns(f"strip_accents({text})", r"[^\x00-\x7f]") + ")"


def clean_text(text: str, decode: bool = False) -> str:
    patterns = r"\p{C}", "<a [^>]+>[^<]*</a>", "<[^>]*>"
    return fold_to_ascii(remove_patterns(replace_entities(text, decode), *patterns))


def extract_words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z'']{{3,}}')"


def select_words(table: str, text: str = clean_text("text")) -> str:
    """Build a query with one row per word (`palavra`) and position (`place`), minus stop words."""
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE (list), unnest(list) AS palavra, generate_subscripts(list, 1) AS place
        FROM (SELECT *, {extract_words(text)} AS list FROM {table})
    ) WHERE palavra NOT IN (SELECT lower(word) FROM stop_words)"""


def select_annotated_words(table: str, text: str) -> str:
    """Build a query that left-joins the table's words to the polarity and affect lexicons."""
    return f"""
    SELECT * EXCLUDE (place) FROM ({select_words(table, text)})
    LEFT JOIN polarity_lexicon USING (palavra) LEFT JOIN affect_lexicon USING (palavra)"""


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[#@]?[\p{{L}}\p{{N}}_]+')"


def matches(text_tokens: str, term_tokens: str) -> str:
    return f"""coalesce(len({term_tokens}) > 0 AND list_bool_and(list_transform({term_tokens},
        lambda t: list_has_any({text_tokens}, [t, '#' || t, '@' || t]))), false)"""


def matches_any(text: str, terms: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(matches(tokens(text), tokens(f"'{term}'")) for term in terms)
        + ")"
    )


def parse_timestamp(created_at: str) -> str:
    return f"timezone('UTC', try_strptime(substr({created_at}, 5), '%b %d %H:%M:%S %z %Y'))"


def json_integer(path: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"


def json_number(path: str) -> str:
    is_number = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (doc ->> '$.{path}')::DOUBLE END"


def compact(table: str, extra_columns: str = "") -> str:
    return f"""
    SELECT id, strftime({parse_timestamp("created_at")}, '%d/%m/%Y %H:%M:%S') AS createAt,
        "user".screen_name AS nome, coalesce(coordinates.coordinates[2], 0) AS latitude,
        coalesce(coordinates.coordinates[1], 0) AS longitude,
        {clean_text("text")} AS descricao, {extra_columns}
    FROM {table}"""


def select_flat_records(table: str, extra_columns: str = "") -> str:
    """Build a query that projects the 22-column flat record schema and drops invalid rows."""
    timestamp_format = "'%a %b %d %H:%M:%S UTC %Y'"

    def user_int_column(field: str) -> str:
        return f'try_cast(coalesce("user".{field}, -1) AS INT) AS user_{field}'

    return f"""
    SELECT * FROM (
        SELECT id, strftime({parse_timestamp("created_at")}, {timestamp_format}) AS created_at, source,
            coalesce(coordinates.coordinates[2], 0) AS coordenada_latitude,
            coalesce(coordinates.coordinates[1], 0) AS coordenada_longitude, text,
            "user".id AS user_id, "user".name AS user_name, "user".location AS user_location,
            "user".url AS user_url, "user".description AS user_description,
            {user_int_column("followers_count")}, {user_int_column("friends_count")}, {user_int_column("listed_count")},
            {user_int_column("favourites_count")}, {user_int_column("statuses_count")},
            strftime({parse_timestamp('"user".created_at')}, {timestamp_format}) AS user_created_at,
            {user_int_column("utc_offset")}, "user".time_zone AS user_time_zone, "user".lang AS user_lang,
            "user".profile_image_url AS user_profile_image_url_https,
            "user".screen_name AS user_screen_name, {extra_columns}
        FROM {table}
    )
    WHERE COLUMNS(* EXCLUDE (user_location, user_url, user_description, user_time_zone))
        IS NOT NULL"""


DELIVERIES = f"""
deliveries AS (
    SELECT * REPLACE (timezone('UTC', received_at) AS received_at),
        {parse_timestamp("created_at")} AS posted_at, "user".id AS author
    FROM posts)"""

DEDUPLICATED_POSTS = f"""{DELIVERIES},
firsts AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1),
dated AS (
    SELECT *, posted_at::DATE AS dt, date_trunc('hour', posted_at) AS hour_start
    FROM firsts WHERE posted_at IS NOT NULL),
tags AS (
    SELECT DISTINCT id, lower(hashtag.text) AS tag
    FROM (SELECT id, unnest(entities.hashtags) AS hashtag FROM firsts) WHERE hashtag.text <> ''),
mentions AS (
    SELECT DISTINCT id, author, mention.id AS account_id
    FROM (SELECT id, author, unnest(entities.user_mentions) AS mention FROM firsts)
    WHERE mention.id <> author)"""

RATINGS = """
polarities AS (
    SELECT palavra, sign(sum(coalesce(positivo, 0) - coalesce(negativo, 0))) AS worth
    FROM polarity_lexicon GROUP BY ALL),
ratings AS (
    SELECT palavra, avg(valencia_media) FILTER (isfinite(valencia_media)) AS valence,
        avg(alerta_media) FILTER (isfinite(alerta_media)) AS arousal
    FROM affect_lexicon GROUP BY ALL)"""


def score_ctes(table: str, text: str = clean_text("text")) -> str:
    """Build the `word_rows` and `scores` CTEs for a table with one row per `id`."""
    return f"""{RATINGS},
word_rows AS (
    SELECT id, place, palavra, worth, valence, arousal FROM ({select_words(table, text)})
    LEFT JOIN polarities USING (palavra) LEFT JOIN ratings USING (palavra)),
scores AS (
    SELECT id, count(palavra) AS words, count(*) FILTER (worth > 0) AS positive_words,
        count(*) FILTER (worth < 0) AS negative_words, positive_words - negative_words AS score,
        avg(valence) AS valence, avg(arousal) AS arousal
    FROM {table} LEFT JOIN word_rows USING (id) GROUP BY id)"""


SCORES = f"{DEDUPLICATED_POSTS}, {score_ctes('firsts')}"

TERMS = f"""
terms AS (
    SELECT DISTINCT term, {tokens("term")} AS wanted
    FROM (SELECT unnest(split(string_agg(line, '' ORDER BY line_no), ',')) AS term FROM term_lines)
    WHERE term <> '')"""

TERM_MATCHES = f"""{TERMS},
term_matches AS (
    SELECT id, term FROM (SELECT id, {tokens("text")} AS offered FROM firsts)
    JOIN terms ON {matches("offered", "wanted")})"""

_USER_STRING_FIELDS = "name screen_name location url description created_at time_zone lang profile_image_url"

MESSAGES = f"""
messages AS (
    SELECT * REPLACE (timezone('UTC', received_at) AS received_at),
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN {json_integer("id")} IS NOT NULL AND json_type(doc, '$.text') = 'VARCHAR'
                THEN 'status'
            WHEN json_type(doc, '$.delete') = 'OBJECT' THEN 'delete'
            WHEN json_type(doc, '$.limit') = 'OBJECT' THEN 'limit'
            WHEN json_type(doc, '$.scrub_geo') = 'OBJECT' THEN 'scrub_geo'
            WHEN json_type(doc, '$.warning') = 'OBJECT' THEN 'warning'
            WHEN json_type(doc, '$.disconnect') = 'OBJECT' THEN 'disconnect'
            ELSE 'unknown'
        END AS kind
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM raw_messages)),
statuses AS (
    SELECT message_id, received_at, {json_integer("id")} AS id, doc ->> '$.text' AS text,
        doc ->> '$.created_at' AS created_at, doc ->> '$.lang' AS lang,
        doc ->> '$.source' AS source,
        struct_pack(coordinates := [
            {json_number("coordinates.coordinates[0]")}, {json_number("coordinates.coordinates[1]")}
        ]) AS coordinates,
        struct_pack(
            id := {json_integer("user.id")},
            followers_count := {json_integer("user.followers_count")},
            friends_count := {json_integer("user.friends_count")},
            listed_count := {json_integer("user.listed_count")},
            favourites_count := {json_integer("user.favourites_count")},
            statuses_count := {json_integer("user.statuses_count")},
            utc_offset := {json_integer("user.utc_offset")},
            {", ".join(f"{name} := doc ->> '$.user.{name}'" for name in _USER_STRING_FIELDS.split())}
        ) AS "user",
        json_extract(doc, '$.entities.hashtags[*]') AS hashtags,
        json_extract(doc, '$.entities.user_mentions[*]') AS user_mentions
    FROM messages WHERE kind = 'status')"""
