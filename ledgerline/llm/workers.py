"""Running functions of this package in Spark's Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROOT = str(Path(__file__).resolve().parents[2])


def share_package(spark: SparkSession) -> None:
    """Put the folder this package was imported from on the workers' import path.

    Workers started from a checkout then find it like the calling program does.  Executors
    without that folder get the package by ``--py-files`` or an installation.
    """
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if ROOT not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, ROOT]))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def type_name(df: DataFrame, column: str) -> str:
    """The type of a column as schema text."""
    return df.schema[column].dataType.simpleString()
