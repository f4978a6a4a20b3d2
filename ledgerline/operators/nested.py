"""Nested records: flattening, in-place retyping, lifting fields and membership flags."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn every struct leaf into a top-level column named by its path joined with ``sep``.

    Arrays stay whole.  Two leaves mapping to one name raise ``ValueError``.
    """
    cols: list[Column] = []
    names: set[str] = set()

    def walk(dtype, path: list[str]):
        if isinstance(dtype, StructType):
            for field in dtype.fields:
                walk(field.dataType, [*path, field.name])
            return
        name = sep.join(path)
        if name in names:
            raise ValueError(f"flattened column name collision: {name}")
        names.add(name)
        col = F.col(path[0])
        for part in path[1:]:
            col = col.getField(part)
        cols.append(col.alias(name))

    for field in df.schema.fields:
        walk(field.dataType, [field.name])
    return df.select(*cols)


def retype_array_fields(col: str | Column, changes: Mapping[str, Callable[[Column], Column]]) -> Column:
    """Rewrite fields of every struct element of an array in place, keeping siblings."""
    c = F.col(col) if isinstance(col, str) else col

    def each(x: Column) -> Column:
        for name, fn in changes.items():
            x = x.withField(name, fn(x.getField(name)))
        return x

    return F.transform(c, each)


def extract_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add columns lifted from struct fields at any depth (``{"name": "a.b.c"}``)."""
    return df.withColumns({name: F.col(path) for name, path in paths.items()})


def membership_flags(col: str | Column, members: Mapping[str, str], yes: str = "Y",
                     no: str = "") -> dict[str, Column]:
    """One column per member name: ``yes`` when the array holds it, otherwise ``no``."""
    c = F.col(col) if isinstance(col, str) else col
    return {name: F.when(F.array_contains(c, member), yes).otherwise(no)
            for name, member in members.items()}
