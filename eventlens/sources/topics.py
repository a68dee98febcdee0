"""Message topics: Kafka sources and sinks, Avro-encoded values.

Topic rows carry ``kafka_offset`` (partition in the bits above 2^40, position
below, as in the shop's exported topics), ``kafka_ts`` and the message
``value`` as text, which is the shape every decoder in :mod:`eventlens.sources`
expects.  Spark's Kafka source ships as a separate package
(``spark-sql-kafka-0-10``).
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import ship_library

PARTITION_SHIFT = 40


def _topic_rows(raw: DataFrame) -> DataFrame:
    offset = F.shiftleft(F.col("partition").cast("long"), PARTITION_SHIFT) + F.col("offset")
    return raw.select(offset.alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               stream: bool = True) -> DataFrame:
    """Rows of a Kafka topic from ``starting`` offsets ('earliest' or 'latest'), as a stream or a batch."""
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return _topic_rows(raw)


def start_upsert_topic(records: DataFrame, servers: str, topic: str, checkpoint: str):
    """Write ``key``/``value`` records (see ``changelog.upsert_records``) to a Kafka topic.

    A null value is a tombstone.  Kafka's sink is at least once; consumers read
    the topic back as a table with ``changelog.latest_by_key``.
    """
    return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).outputMode("update").start())


def _number(data: bytes, at: int) -> tuple[int, int]:
    """The Avro integer at ``at`` and the place after it."""
    value = shift = 0
    while shift < 70:
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return (value >> 1) ^ -(value & 1), at
    raise ValueError("integer too long")


def _text(data: bytes, at: int) -> tuple[str, int]:
    size, at = _number(data, at)
    if not 0 <= size <= len(data) - at:
        raise ValueError("text longer than the record")
    return data[at:at + size].decode(), at + size


def _price_message(key: bytes | None, value: bytes | None) -> tuple[str, float | None]:
    """Product id and price of a message; raises for bytes that are not exactly one record each."""
    key = key or b""
    product, end = _text(key, 0)
    if end != len(key):
        raise ValueError("not one key record")
    if value is None:
        return product, None
    _, at = _text(value, 0)
    kind, at = _number(value, at)
    if kind == 0 and at == len(value):
        return product, None
    if kind == 1 and at + 8 == len(value):
        return product, struct.unpack_from("<d", value, at)[0]
    raise ValueError("not one price record")


def avro_prices(topic: DataFrame) -> DataFrame:
    """Decode price messages whose key and value are plain Avro records without a header.

    The key record is {id string}, the value record {id string, total_price null or double}.  Adds
    to kafka_offset, key and value: readable, id (from the key), total_price and deleted (the value is
    null, a tombstone; a record without a price is none).  A message is readable only if both parts
    are exactly one record with valid UTF-8 text.  Works on batches and streams.
    """
    ship_library(topic.sparkSession)

    def decode(batches):
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                try:
                    rows.append((True, *_price_message(key, value), value is None))
                except (ValueError, IndexError):
                    rows.append((False, None, None, None))
            columns = list(zip(*rows)) if rows else [()] * 4
            types = (pa.bool_(), pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns, types)],
                                             names=[*batch.schema.names, "readable", "id", "total_price", "deleted"])

    return topic.select("kafka_offset", "key", "value").mapInArrow(
        decode, "kafka_offset long, key binary, value binary, readable boolean, id string, total_price double, "
                "deleted boolean")
