"""The sales topic: read messages, publish messages.

A message is ``(msg_partition, msg_offset, value, published_at)``.  Three transports share
that shape:

* ``kafka``: Spark's Kafka source and sink (needs the connector on the classpath; this
  repository's tests cannot run it).  The source subscribes to one topic, starts at the
  configured offsets and tolerates lost offsets, like the stream it replaces.
* ``text``: a folder of JSON-lines files, one message per line; no topic position.
* ``parquet``: a replay of a captured topic with all four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.schemas import KEYED_MESSAGE, MESSAGE
from saleslake.sources.tables import stream_path


def _from_kafka(df: DataFrame, keyed: bool = False) -> DataFrame:
    key = [F.col("key").cast("string").alias("message_key")] if keyed else []
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("published_at"),
        *key,
    )


def _from_text(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.col("value"),
        F.lit(None).cast("timestamp").alias("published_at"),
    )


def read_messages(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                  streaming: bool = False, servers: str | None = None,
                  topic: str | None = None, starting_offsets: str = "latest",
                  keyed: bool = False, **options: str) -> DataFrame:
    """Messages as a batch or streaming DataFrame with the four message columns.

    ``starting_offsets`` applies to Kafka only; a file stream always starts with the files
    already present.  Extra ``options`` (rate limits such as ``maxFilesPerTrigger`` or
    ``maxOffsetsPerTrigger``) are passed to the source.  With ``keyed`` the producer's key comes
    along as ``message_key``; text folders hold no keys and are refused.
    """
    if keyed and fmt == "text":
        raise ValueError("a text folder holds no message keys")
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("failOnDataLoss", "false")
                  .option("startingOffsets", starting_offsets))
        return _from_kafka(reader.options(**options).load(), keyed)
    location = stream_path(path) if streaming else path
    if fmt == "text":
        return _from_text(reader.options(**options).text(location))
    return reader.format(fmt).schema(KEYED_MESSAGE if keyed else MESSAGE).options(**options).load(location)


def publish(messages: DataFrame, path: str | None = None, fmt: str = "text",
            servers: str | None = None, topic: str | None = None) -> None:
    """Publish a batch of ``value`` messages to a topic or a folder of text files."""
    values = messages.select("value")
    if fmt == "kafka":
        (values.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    values.write.mode("append").format(fmt).save(path)


def publish_stream(messages: DataFrame, checkpoint: str, path: str | None = None,
                   fmt: str = "text", servers: str | None = None, topic: str | None = None,
                   trigger: dict | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Start a query that publishes each micro-batch; the checkpoint prevents republishing."""
    writer = (messages.select("value").writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint))
    if fmt == "kafka":
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic))
    else:
        writer = writer.format(fmt).option("path", path)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
