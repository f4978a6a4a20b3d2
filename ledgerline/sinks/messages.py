"""Publishing rows to a message log: Kafka in production, a Parquet log copy otherwise."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def comma_joined(*cols: str | Column) -> Column:
    """Fields as text joined with ',', a null field written as the empty string."""
    return F.concat_ws(",", *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
                              for c in cols])


def _next_offset(spark: SparkSession, fmt: str, path: str) -> int:
    """The first offset that no message of a stored log has; 0 where there is no log yet."""
    try:
        log = spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return 0
        raise
    last = log.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish_messages(df: DataFrame, topic: str, key: Column | None, value: Column,
                     fmt: str = "parquet", path: str | None = None,
                     options: dict[str, str] | None = None, partitions: int = 10) -> None:
    """Write one message per row.

    With ``fmt='kafka'`` Spark's Kafka sink assigns partitions and offsets.  A Parquet
    log copy gets a partition from a hash of the key (round robin by row when the key
    is null) and the publish time as timestamp.  Its offsets begin after the largest one
    that the log holds; they are unique and, as in a compacted topic, may have gaps.
    """
    key_col = (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key")
    messages = df.select(key_col, value.cast("binary").alias("value"))
    if fmt == "kafka":
        messages.withColumn("topic", F.lit(topic)).write.format("kafka").options(**(options or {})).save()
        return
    part = F.when(F.col("key").isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(partitions)))
    part = part.otherwise(F.pmod(F.hash("key"), F.lit(partitions)))
    offset = F.monotonically_increasing_id() + F.lit(_next_offset(df.sparkSession, fmt, path))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    (messages.select("key", "value", F.lit(topic).alias("topic"), part.cast("int").alias("partition"),
                     offset.alias("offset"), F.lit(now).cast("timestamp").alias("timestamp"))
     .write.mode("append").format(fmt).save(path))
