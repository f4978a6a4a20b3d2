"""A partitioned message log, as Spark's Kafka source exposes it.

A message log is any DataFrame with the columns ``key`` and ``value`` (binary),
``topic``, ``partition``, ``offset`` and ``timestamp``.  In production it comes from
``format("kafka")``; a Parquet copy of the same columns serves for replays and tests.
Predicates on topic, partition and offset are plain column comparisons, so a Parquet
copy prunes row groups and a Kafka read can be bounded by offsets.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def utf8(col: str | Column) -> Column:
    """Binary as UTF-8 text; invalid bytes become the replacement character, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def read_message_log(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of a message log: ``fmt='kafka'`` with broker options, or a stored copy."""
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return df.select(*MESSAGE_COLUMNS)


def kafka_offsets_options(topic: str, partition: int, start: int | None, end: int | None
                          ) -> dict[str, str]:
    """Options that bound a Kafka batch read of one topic partition to ``[start, end)``."""
    starting = "earliest" if start is None else json.dumps({topic: {str(partition): start}})
    ending = "latest" if end is None else json.dumps({topic: {str(partition): end}})
    return {"assign": json.dumps({topic: [partition]}), "startingOffsets": starting,
            "endingOffsets": ending}


def topic_range(log: DataFrame, topic: str, partition: int, start_offset: int | None = None,
                end_offset: int | None = None) -> DataFrame:
    """Messages of one topic partition with ``start_offset <= offset < end_offset``.

    A missing start means the earliest offset and a missing end the latest.
    """
    cond = (F.col("topic") == topic) & (F.col("partition") == partition)
    if start_offset is not None:
        cond = cond & (F.col("offset") >= start_offset)
    if end_offset is not None:
        cond = cond & (F.col("offset") < end_offset)
    return log.where(cond).select("offset", utf8("value").alias("text"))


def messages_of(log: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic with the value decoded as text."""
    return log.where(F.col("topic") == topic).withColumn("text", utf8("value"))
