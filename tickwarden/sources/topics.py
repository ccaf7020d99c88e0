"""A common interface for Kafka-backed and file-backed topics.

Jobs publish rows with `topic`, `record_key` and `record_value`, ordered by `record_offset`, `partition_no`
and `record_rank`. The first two give the position of the source record, and the rank orders the records
derived from it. Reads return the `RECORD_SCHEMA` columns plus `topic`.
"""

import functools
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when

from tickwarden import settings
from tickwarden.sources.tables import stream_files
from tickwarden.storage.tables import AppendTable

RAW_TOPIC = "raw_tickers"
NARROW_TOPIC = "anomaly_tickers"
# The two alert topics differ only in timestamp format: epoch seconds or an ISO string.
EPOCH_ALERT_TOPIC = "kafka_anomaly"
ISO_ALERT_TOPIC = "spark_anomaly"
ALERT_TOPICS = (EPOCH_ALERT_TOPIC, ISO_ALERT_TOPIC)

RECORD_SCHEMA = "partition_no int, record_offset bigint, record_ts timestamp, record_key binary, record_value binary"
RECORD_ORDER = ("record_offset", "partition_no")
_SEND_ORDER = (*RECORD_ORDER, "record_rank")
_KAFKA_SCHEME = "kafka://"


class Topics(Protocol):
    """Interface for publishing and reading records. A streaming job publishes at most once per `interval`."""

    interval: str

    def publish(
        self, records: DataFrame, batch_id: int, *, keys_together: bool = False
    ) -> bool:
        """Publish a batch, preserving per-key order. Return False if it is known to be published already.

        Set `keys_together` if the records are already partitioned by key, to avoid a shuffle.
        """

    def publish_unordered(self, records: DataFrame, batch_id: int) -> bool:
        """Like `publish`, but without per-key ordering: each task sends its own records, regardless of key skew."""

    def stream(self, *topics: str) -> DataFrame:
        """Read the topics as a single stream from the earliest offsets, in micro-batches of bounded size."""

    def read(self, *topics: str) -> DataFrame:
        """Batch-read all records currently in the topics."""


@dataclass(frozen=True)
class FolderTopics:
    """Parquet-backed topics for a single producer job. Each batch is published exactly once."""

    spark: SparkSession
    path: str
    # Each batch creates a directory that consumers have to list.
    interval: str = "5 seconds"

    def publish(
        self, records: DataFrame, batch_id: int, *, keys_together: bool = False
    ) -> bool:
        if not keys_together:
            # Partition by offset range rather than by key, to spread a hot code across tasks.
            records = records.repartitionByRange(*_SEND_ORDER)
        return self._append(
            records.sortWithinPartitions("topic", *_SEND_ORDER), batch_id, ordered=True
        )

    def publish_unordered(self, records: DataFrame, batch_id: int) -> bool:
        return self._append(records, batch_id, ordered=False)

    def _append(self, records: DataFrame, batch_id: int, ordered: bool) -> bool:
        output_df = records.select(
            "topic",
            *_SEND_ORDER,
            current_timestamp().alias("record_ts"),
            col("record_key").cast("binary"),
            col("record_value").cast("binary"),
        )
        return AppendTable(self.spark, self.path, partition_by="topic").append(
            output_df, batch_id, ordered=ordered
        )

    def stream(self, *topics: str) -> DataFrame:
        def stream_topic(topic: str) -> DataFrame:
            path_glob = f"{self.path}/{AppendTable.label}=*/topic={topic}"
            return stream_files(self.spark, path_glob, RECORD_SCHEMA).withColumn(
                "topic", lit(topic)
            )

        return functools.reduce(
            lambda acc, df: acc.unionByName(df), map(stream_topic, topics)
        )

    def read(self, *topics: str) -> DataFrame:
        records = AppendTable(self.spark, self.path).read(
            if_new=f"{RECORD_SCHEMA}, topic string"
        )
        return records.filter(col("topic").isin(*topics))


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics, accessed through Spark's Kafka connector. Each batch is published at least once.

    `options` are passed to the connector unchanged, for example `kafka.compression.type`.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    interval: str = "0 seconds"

    def publish(
        self, records: DataFrame, batch_id: int, *, keys_together: bool = False
    ) -> bool:
        if not keys_together:
            # Kafka only guarantees order per producer, so one task must send all of a key's records in a batch.
            records = records.repartition("topic", "record_key")
        return self.publish_unordered(records, batch_id)

    def publish_unordered(self, records: DataFrame, batch_id: int) -> bool:
        to_kafka_rows(records).write.format("kafka").options(
            **self.connection_options()
        ).save()
        return True

    def stream(self, *topics: str) -> DataFrame:
        return from_kafka_rows(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(*topics))
            .load()
        )

    def read(self, *topics: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            subscribe=",".join(topics), **self.connection_options()
        )
        return from_kafka_rows(reader.load())

    def newest_offsets(self, topic: str) -> dict[int, int]:
        """Return each partition's end offset (the next to be written), using the connector's JVM Kafka client."""
        jvm = self.spark._jvm
        options = self.connection_options()
        config = {
            name.removeprefix("kafka."): value
            for name, value in options.items()
            if name.startswith("kafka.")
        }
        deserializer = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            jvm.org.apache.kafka.clients.consumer.KafkaConsumer(
                config, deserializer, deserializer
            )
        ) as consumer:
            partition_ids = [
                partition.partition() for partition in consumer.partitionsFor(topic)
            ]
            offsets = consumer.endOffsets(
                [
                    jvm.org.apache.kafka.common.TopicPartition(topic, n)
                    for n in partition_ids
                ]
            )
            return {
                partition.partition(): offset for partition, offset in offsets.items()
            }

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by all reads and writes."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def stream_options(self, *topics: str) -> dict[str, str]:
        """Return the streaming read options. Topics have few partitions, so `minPartitions` splits them further."""
        read_options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(settings.micro_batch_rows(self.spark)),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return read_options | self.connection_options()


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. Only narrow ticks set a partition; the rest are partitioned by key."""
    return records.sortWithinPartitions(*_SEND_ORDER).select(
        "topic",
        when(col("topic") == NARROW_TOPIC, col("partition_no")).alias("partition"),
        col("record_key").alias("key"),
        col("record_value").alias("value"),
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""
    return kafka_df.select(
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_ts"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        "topic",
    )


def open_topics(
    spark: SparkSession, address: str, kafka_options: Mapping[str, str] | None = None
) -> Topics:
    """Return Kafka topics for a `kafka://host:port[,host:port...]` address, or file-backed topics for a path."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(
            spark, address.removeprefix(_KAFKA_SCHEME), kafka_options or {}
        )
    return FolderTopics(spark, address)
