"""Avro container files.

Spark ships the Avro format as a module that is not always registered under its short
name; the fully qualified file-format class is tried when ``avro`` is not found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

AVRO_SHORT_NAME = "avro"
AVRO_CLASS_NAME = "org.apache.spark.sql.avro.AvroFileFormat"


def _avro_format(spark: SparkSession) -> str:
    try:
        spark.read.format(AVRO_SHORT_NAME).schema("x int").load()
        return AVRO_SHORT_NAME
    except AnalysisException as exc:
        if "avro" in str(exc).lower() and "data source" in str(exc).lower():
            return AVRO_CLASS_NAME
        return AVRO_SHORT_NAME
    except Exception:
        return AVRO_CLASS_NAME


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro container files under ``path``."""
    df.write.format(_avro_format(df.sparkSession)).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Read Avro files under ``path``; ``names`` renames the columns by position."""
    df = spark.read.format(_avro_format(spark)).load(path)
    return df.toDF(*names) if names else df
