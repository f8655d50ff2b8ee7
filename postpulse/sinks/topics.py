"""Destinations for messages with `topic`, `key` and `value` columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from postpulse.sinks.folders import write_batch

KAFKA_SCHEME = "kafka://"


class Destination(Protocol):
    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch of messages."""


@dataclass(frozen=True)
class KafkaDestination:
    """Writes to a Kafka cluster through Spark's Kafka connector, with at-least-once delivery.

    `producer` holds additional client settings, such as `linger.ms` or `security.protocol`.
    """

    servers: str
    acks: str = "all"
    producer: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        settings = {
            "bootstrap.servers": self.servers,
            "acks": self.acks,
            **self.producer,
        }
        return {f"kafka.{name}": value for name, value in settings.items()}

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        records = messages.select("topic", "key", "value")
        records.write.format("kafka").options(**self.options()).save()


@dataclass(frozen=True)
class FolderDestination:
    """Writes to a Parquet folder instead of a broker.

    Each batch is written exactly once, including the messages' lineage columns.
    """

    folder: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        write_batch(messages, self.folder, batch_id)


def open_destination(
    location: str, acks: str = "all", producer_config: Mapping[str, str] | None = None
) -> Destination:
    """Return a Kafka destination for `kafka://host:port[,host:port]`, else a folder destination."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaDestination(
            location.removeprefix(KAFKA_SCHEME), acks, producer_config or {}
        )
    return FolderDestination(location)
