"""Message sources and sinks: a Kafka topic, or an offline copy of one as Parquet files.

Both carry the broker's columns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), so everything downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def read_message_stream(spark: SparkSession, source: str = "kafka", *, topic: str | None = None,
                        bootstrap_servers: str | None = None, path: str | None = None,
                        files_per_trigger: int = 1, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest offset.

    ``source="kafka"`` reads a broker (``bootstrap_servers``, ``topic``). ``source="files"``
    reads Parquet message files under ``path`` in arrival order, ``files_per_trigger`` per
    micro-batch, with the same columns.
    """
    if source == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if source == "files":
        return (spark.readStream.schema(MESSAGE_SCHEMA)
                .option("maxFilesPerTrigger", files_per_trigger)
                .parquet(path))
    raise ValueError(f"unknown message source {source!r}")


def publish_messages(messages: DataFrame, sink: str = "kafka", *, topic: str | None = None,
                     bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Publish ``key``/``value`` rows in bulk: to a Kafka topic, or appended as Parquet
    message files under ``path`` (an offline topic)."""
    if sink == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    elif sink == "files":
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown message sink {sink!r}")


def as_binary(c) -> F.Column:
    return F.encode(c, "UTF-8")
