"""JSON-lines readers: inferred or declared schemas, and a gate for corrupt records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..jobs.catalog import session_setting
from ..jobs.requests import is_json_object
from .csv import read_lines


def infer_json_schema(spark: SparkSession, path: str | Sequence[str], sampling_ratio: float = 1.0
                      ) -> tuple[StructType, list[str]]:
    """Infer a JSON-lines schema case-sensitively; also return usable column names.

    Keys that differ only in case (``requestId`` and ``requestid``) are kept apart: a
    later spelling is named ``<name>_2``, ``<name>_3``, ... so the columns stay usable in a
    case-insensitive session.
    """
    paths = [path] if isinstance(path, str) else list(path)
    with session_setting(spark, "spark.sql.caseSensitive", "true"):
        schema = spark.read.option("samplingRatio", sampling_ratio).json(paths).schema
    names, seen = [], {}
    for field in schema.fields:
        k = field.name.lower()
        seen[k] = seen.get(k, 0) + 1
        names.append(field.name if seen[k] == 1 else f"{field.name}_{seen[k]}")
    return schema, names


def parse_json_column(df: DataFrame, text: str, schema: StructType, names: Sequence[str],
                      keep: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON text column into top-level columns named ``names``, beside ``keep``."""
    parsed = df.select(*keep, F.from_json(text, schema).alias("_ll_r"))
    return parsed.select(*keep, "_ll_r.*").toDF(*keep, *names)


def scan_json(spark: SparkSession, path: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines with a nested schema inferred from the data (costs one extra scan).

    Case-colliding keys are kept apart as in :func:`infer_json_schema`.
    """
    paths = [path] if isinstance(path, str) else list(path)
    schema, names = infer_json_schema(spark, paths, sampling_ratio)
    if names == schema.fieldNames():
        return spark.read.schema(schema).json(paths)
    return parse_json_column(read_lines(spark, paths), "line", schema, names)


def scan_json_typed(spark: SparkSession, path: str | Sequence[str], schema: str) -> DataFrame:
    """JSON lines with a declared schema (no inference scan).

    A field that is missing or does not fit its type is null and its line stays; a line that is not
    one JSON object is left out.
    """
    return json_corrupt_gate(spark, path, schema)[0]


def json_corrupt_gate(spark: SparkSession, path: str | Sequence[str], schema: str
                      ) -> tuple[DataFrame, DataFrame]:
    """Split JSON lines into parsed good records and bad raw lines.

    Lines are read as text and parsed with ``from_json``, so the bad-line test does not
    depend on which columns a caller later selects.
    """
    lines = read_lines(spark, path).withColumn("_ll_ok", is_json_object("line"))
    good = lines.where("_ll_ok").select(F.from_json("line", schema).alias("_ll_r")).select("_ll_r.*")
    bad = lines.where(~F.col("_ll_ok")).select("line")
    return good, bad
