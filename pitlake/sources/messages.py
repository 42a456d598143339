"""Streaming message sources, normalized to ``MESSAGE_SCHEMA``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitlake.sources.files import read_file_stream

MESSAGE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, sent_at timestamp, msg_key string, payload binary"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each payload to a ``raw_json`` string, keeping the topic, partition, offset and timestamp."""
    return messages.selectExpr(
        "topic",
        "msg_partition",
        "msg_offset",
        "CAST(payload AS string) AS raw_json",
        "sent_at",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.selectExpr(
        "topic",
        "`partition` AS msg_partition",
        "`offset` AS msg_offset",
        "`timestamp` AS sent_at",
        "CAST(key AS string) AS msg_key",
        "value AS payload",
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka-compatible broker, read from the earliest offset. Requires Spark's Kafka connector."""

    servers: str
    topics: Sequence[str]
    max_messages_per_batch: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )


@dataclass(frozen=True)
class MessageFolder:
    """A message log captured as Parquet files."""

    folder: str
    max_files_per_batch: int = 1_000

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_file_stream(
            spark,
            self.folder,
            "parquet",
            MESSAGE_SCHEMA,
            maxFilesPerTrigger=self.max_files_per_batch,
        )


type MessageSource = KafkaTopics | MessageFolder
