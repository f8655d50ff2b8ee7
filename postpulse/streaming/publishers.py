"""Streaming jobs that publish from a raw message stream to a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import avro
from postpulse.functions.terms import matches_any
from postpulse.operators import records
from postpulse.operators.matching import Subscription
from postpulse.operators.messages import (
    extract_control_notices,
    parse_messages,
    extract_statuses,
)
from postpulse.operators.ordering import number_rows
from postpulse.schemas import FLAT_RECORD
from postpulse.scratch import Scratch, cached
from postpulse.sinks.folders import write_batch
from postpulse.sinks.topics import Destination
from postpulse.streaming.base import BatchCounter, StreamJob

CAPTURE_LIMIT = 1_000

_ARRIVAL_ORDER = ("received_at", "message_id")


class AvroPublisher(StreamJob):
    """Publishes each post matching the subscription as a flat Avro record with no key.

    Posts that fail schema validation are written to `rejects/`. Every published record is also
    written to `echo/` as a JSON line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: Destination,
        topic: str,
        subscription: Subscription,
    ):
        super().__init__(spark, folder)
        self._destination = destination
        self._topic = topic
        self._subscription = subscription

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = extract_statuses(parse_messages(stream)).filter(
            self._subscription.takes()
        )
        return records.to_flat_records(posts, "message_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as flat_records:
            valid_records = records.filter_valid_records(flat_records)
            payload = avro.encode(F.struct(*records.FLAT_COLUMNS), FLAT_RECORD)
            messages = valid_records.select(
                *_build_message_columns(self._topic, payload), "message_id"
            )
            self._destination.publish(messages, batch_id)
            json_lines = valid_records.select(records.to_flat_json())
            write_batch(json_lines, f"{self.folder}/echo", batch_id, file_format="text")
            write_batch(
                records.filter_invalid_records(flat_records),
                f"{self.folder}/rejects",
                batch_id,
            )


class HashtagRelay(StreamJob):
    """Publishes each matching post's text once per hashtag, with sequential keys in arrival order.

    Keys start at 0 and continue across restarts. A replayed batch gets the same keys, so consumers
    can deduplicate by key. Control notices are written to `notices/` but never applied.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: Destination,
        topic: str,
        subscription: Subscription,
    ):
        super().__init__(spark, folder)
        self._destination = destination
        self._topic = topic
        self._subscription = subscription
        self._sent = BatchCounter(spark, f"{folder}/counter")

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_messages(stream, ["lang", "user.id", "entities.hashtags"]).drop(
            "payload"
        )
        should_relay = (
            F.array_size("entities.hashtags") > 0
        ) & self._subscription.takes()
        filtered = parsed.select("*", "message.*").filter(
            (F.col("kind") != "status") | should_relay
        )
        return filtered.select(parsed.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._sent.has_recorded(batch_id):
            return
        first_key = self._sent.before(batch_id)
        with cached(batch) as parsed, Scratch() as scratch:
            post_tags = records.explode_hashtags(
                extract_statuses(parsed), *_ARRIVAL_ORDER, "text"
            )
            keyed = number_rows(
                post_tags, [*_ARRIVAL_ORDER, "pos"], "n", first_key, scratch.materialize
            )
            message_cols = _build_message_columns(
                self._topic, F.col("text"), key=F.col("n")
            )
            messages = keyed.select(*message_cols, "message_id", "pos", "hashtag")
            self._destination.publish(messages, batch_id)
            write_batch(
                extract_control_notices(parsed), f"{self.folder}/notices", batch_id
            )
            self._sent.record(batch_id, first_key + post_tags.count())


class RawCapture(StreamJob):
    """Publishes the first `limit` messages of a filtered stream, unchanged, as a sample.

    Posts must match a term; notices and malformed messages are always included. The limit applies
    across batches and restarts, and `run` and `catch_up` return once it is reached.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: Destination,
        topic: str,
        terms: Sequence[str],
        limit: int = CAPTURE_LIMIT,
    ):
        super().__init__(spark, folder)
        self._destination = destination
        self._topic = topic
        self._terms = terms
        self._limit = limit
        self._sent = BatchCounter(spark, f"{folder}/counter")

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_messages(
            stream.filter(F.col("payload").isNotNull()), post_fields=()
        )
        should_capture = (F.col("kind") != "status") | matches_any(
            "message.text", self._terms
        )
        return parsed.filter(should_capture).select(*_ARRIVAL_ORDER, "payload")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._sent.has_recorded(batch_id):
            return
        sent_count = self._sent.before(batch_id)
        if sent_count < self._limit:
            with cached(
                batch.orderBy(*_ARRIVAL_ORDER).limit(self._limit - sent_count)
            ) as sample:
                messages = sample.select(
                    *_build_message_columns(self._topic, F.col("payload")), "message_id"
                )
                self._destination.publish(messages, batch_id)
                sent_count += sample.count()
        self._sent.record(batch_id, sent_count)

    def is_finished(self) -> bool:
        return self._sent.latest() >= self._limit


def _build_message_columns(
    topic: str, value: Column, key: Column | None = None
) -> list[Column]:
    string_key = F.lit(key).cast("string")
    return [F.lit(topic).alias("topic"), string_key.alias("key"), value.alias("value")]
