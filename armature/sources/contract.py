"""Column contracts checked at every operator input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """A table lacks columns an operator needs."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case; two names equal ignoring case are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"columns collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def require_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Fail naming every required column that ``df`` lacks; return ``df`` unchanged."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Bind ``df`` to ``schema`` by column name: check, order and cast the declared columns.

    Extra columns are dropped; a declared column that is absent is an error.
    """
    require_columns(df, schema.fieldNames(), table)
    return df.select(
        [
            F.col(f"`{f.name}`") if df.schema[f.name].dataType == f.dataType
            else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def lowercase_and_require(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Lower-case the column names first, then require ``required``."""
    return require_columns(lowercase_columns(df), required, table)
