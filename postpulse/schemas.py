"""Explicit schemas as DDL strings. Schema inference is never used for external data."""

USER = """STRUCT<
    id: BIGINT, id_str: STRING, name: STRING, screen_name: STRING,
    location: STRING, url: STRING, description: STRING,
    followers_count: BIGINT, friends_count: BIGINT, listed_count: INT,
    favourites_count: INT, statuses_count: INT, created_at: STRING,
    utc_offset: INT, time_zone: STRING, lang: STRING,
    profile_image_url: STRING, profile_image_url_https: STRING>"""

ENTITIES = """STRUCT<
    hashtags: ARRAY<STRUCT<text: STRING>>,
    user_mentions: ARRAY<STRUCT<id: BIGINT, id_str: STRING, screen_name: STRING, name: STRING>>>"""

# Coordinates are ordered [longitude, latitude].
POINT = "STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>"

# Fields of a raw post payload, excluding id.
POST_FIELDS = {
    "id_str": "STRING",
    "created_at": "STRING",
    "timestamp_ms": "STRING",
    "lang": "STRING",
    "text": "STRING",
    "source": "STRING",
    "coordinates": POINT,
    "user": USER,
    "entities": ENTITIES,
}

# Control notice payloads by kind. Order sets the precedence when classifying a message.
NOTICE_FIELDS = {
    "delete": "STRUCT<status: STRUCT<id: BIGINT, user_id: BIGINT>>",
    "limit": "STRUCT<track: BIGINT>",
    "scrub_geo": "STRUCT<user_id: BIGINT, up_to_status_id: BIGINT>",
    "warning": "STRUCT<code: STRING, message: STRING, percent_full: INT>",
    "disconnect": "STRUCT<code: INT, reason: STRING>",
}

# Avro schema of the published flat record, with fields in serialization order.
FLAT_RECORD = {
    "type": "record",
    "name": "post",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "created_at", "type": "string"},
        {"name": "source", "type": "string"},
        {"name": "coordenada_latitude", "type": "double"},
        {"name": "coordenada_longitude", "type": "double"},
        {"name": "text", "type": "string"},
        {"name": "user_id", "type": "long"},
        {"name": "user_name", "type": "string"},
        {"name": "user_location", "type": ["string", "null"]},
        {"name": "user_url", "type": ["string", "null"]},
        {"name": "user_description", "type": ["string", "null"]},
        {"name": "user_followers_count", "type": "int"},
        {"name": "user_friends_count", "type": "int"},
        {"name": "user_listed_count", "type": "int"},
        {"name": "user_favourites_count", "type": "int"},
        {"name": "user_statuses_count", "type": "int"},
        {"name": "user_created_at", "type": "string"},
        {"name": "user_utc_offset", "type": "int"},
        {"name": "user_time_zone", "type": ["string", "null"]},
        {"name": "user_lang", "type": "string"},
        {"name": "user_profile_image_url_https", "type": "string"},
        {"name": "user_screen_name", "type": "string"},
    ],
}

# Maximum value of the flat record's count fields (Avro int).
MAX_COUNT = 2**31 - 1

POSTS = "id BIGINT, user_id BIGINT, received_at TIMESTAMP, " + ", ".join(
    f"`{name}` {data_type}" for name, data_type in POST_FIELDS.items()
)
RAW_MESSAGES = (
    "message_id BIGINT, connection_id BIGINT, received_at TIMESTAMP, payload STRING"
)
TOPIC_RECORDS = "record_id BIGINT, appended_at TIMESTAMP, datum BINARY"
NOTICES = "notice_id BIGINT, received_at TIMESTAMP, kind STRING, user_id BIGINT, status_id BIGINT"
POST_LINKS = "post_id BIGINT, target_id BIGINT, kind STRING"
POST_LABELS = "post_id BIGINT, annotator STRING, label STRING"
CLIPPINGS = "clipping_id BIGINT, outlet STRING, published_at TIMESTAMP, title STRING, body STRING"
DOCUMENTS = "doc_id BIGINT, text STRING"

# Lexicon column names are Portuguese for word, negative, positive, mean valence and mean arousal.
POLARITY_LEXICON = "palavra STRING, negativo INT, positivo INT"
AFFECT_LEXICON = "palavra STRING, valencia_media DOUBLE, alerta_media DOUBLE"
STOP_WORDS = "word STRING"
TERM_LINES = "line_no BIGINT, line STRING"
SUBSCRIPTIONS = """subscription_id BIGINT, topic STRING,
    track ARRAY<STRING>, follow ARRAY<BIGINT>, languages ARRAY<STRING>"""
LEXICON_EDITS = """edit_id BIGINT, edited_at TIMESTAMP, target STRING, verb STRING, palavra STRING,
    negativo INT, positivo INT, valencia_media DOUBLE, alerta_media DOUBLE"""

COMPACT_POSTS = """id BIGINT, createAt STRING, nome STRING,
    latitude DOUBLE, longitude DOUBLE, descricao STRING"""
WORD_SCORES = """palavra STRING, negativo INT, positivo INT,
    valencia_media DOUBLE, alerta_media DOUBLE"""
