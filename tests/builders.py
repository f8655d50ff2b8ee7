"""Builders for small test inputs. All accounts, posts and scores are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.operators.words import Lookups
from postpulse.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 2, 26)


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after the start of the test week."""
    return START + timedelta(seconds=seconds)


def format_created_at(seconds: float) -> str:
    return timestamp_at(seconds).strftime("%a %b %d %H:%M:%S +0000 %Y")


def make_user(user_id: int | None, **overrides: object) -> dict:
    return {
        "id": user_id,
        "id_str": str(user_id),
        "name": f"User {user_id}",
        "screen_name": f"user_{user_id}",
        "followers_count": 10,
        "friends_count": 20,
        "created_at": "Thu Jan 01 00:00:00 +0000 2015",
        "lang": "pt",
        "profile_image_url": "http://example.org/a.png",
        "profile_image_url_https": "https://example.org/a.png",
        **overrides,
    }


def make_post(
    post_id: int,
    text: str | None = "brasil",
    author: int | None = 1,
    posted: float = 0,
    received: float | None = None,
    tags: Sequence[str | None] = (),
    mentions: Sequence[int | None] = (),
    **overrides: object,
) -> dict:
    user_mentions = [
        {
            "id": user_id,
            "id_str": str(user_id),
            "screen_name": f"user_{user_id}",
            "name": "User",
        }
        for user_id in mentions
    ]
    return {
        "id": post_id,
        "user_id": author,
        "received_at": timestamp_at(posted if received is None else received),
        "id_str": str(post_id),
        "created_at": format_created_at(posted),
        "timestamp_ms": str(
            int(timestamp_at(posted).replace(tzinfo=UTC).timestamp() * 1000)
        ),
        "lang": "pt",
        "text": text,
        "source": "web",
        "user": make_user(author),
        "entities": {
            "hashtags": [{"text": tag} for tag in tags],
            "user_mentions": user_mentions,
        },
        **overrides,
    }


def as_line(row: dict) -> str:
    """Serialize a post as a JSON line in the format delivered by the stream."""
    return json.dumps(
        {k: v for k, v in row.items() if k not in ("user_id", "received_at")}
    )


def make_message(
    message_id: int, payload: str | dict | None, received: float | None = None
) -> dict:
    return {
        "message_id": message_id,
        "connection_id": 1,
        "received_at": timestamp_at(message_id if received is None else received),
        "payload": as_line(payload) if isinstance(payload, dict) else payload,
    }


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_posts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.POSTS, rows)


def make_small_lookups(spark: SparkSession) -> Lookups:
    polarity_rows = [
        ("bom", 0, 1),
        ("otimo", 0, 1),
        ("ruim", 1, 0),
        ("die", 1, 0),
        ("die", 0, 0),
    ]
    return Lookups(
        make_df(spark, schemas.STOP_WORDS, [("que",), ("NAO",)]),
        make_df(spark, schemas.POLARITY_LEXICON, polarity_rows),
        make_df(spark, schemas.AFFECT_LEXICON, [("bom", 7.5, 4.25), ("die", 2.0, 6.5)]),
    )


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
