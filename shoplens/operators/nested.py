"""Nested records to flat columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(field_type: T.DataType, path: list[str]) -> list[tuple[list[str], T.DataType]]:
    if isinstance(field_type, T.StructType):
        out: list[tuple[list[str], T.DataType]] = []
        for child in field_type.fields:
            out.extend(_leaves(child.dataType, path + [child.name]))
        return out
    return [(path, field_type)]


def flatten_columns(df: DataFrame, separator: str = "_") -> list[Column]:
    """One column per leaf of every struct, named by its path joined with ``_``.

    Maps and arrays are leaves and stay as they are; a NULL record gives NULL
    in all its leaf columns.
    """
    columns = []
    for field in df.schema.fields:
        for path, _ in _leaves(field.dataType, [field.name]):
            ref = F.col("`" + path[0] + "`")
            for name in path[1:]:
                ref = ref.getField(name)
            columns.append(ref.alias(separator.join(path)))
    return columns


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """``df`` with every nested record expanded into leaf columns."""
    return df.select(*flatten_columns(df, separator))
