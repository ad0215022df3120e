"""Readers for a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from armature.sources import schemas
from armature.sources.contract import conform
from armature.sources.csv import read_csv_typed


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema=None, table: str | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, bind and check its columns by name."""
    found = spark.read.parquet(path)
    return found if schema is None else conform(found, schema, table or path)


def read_extract(spark: SparkSession, path: str, name: str, file_format: str = "parquet") -> DataFrame:
    """The raw extract ``name`` stored at ``path`` as Parquet or header CSV, with its declared schema.

    Any text of a CSV file may hold line breaks, so each file is one task's
    work.  The format ``csv_lines`` is for CSV whose rows are one line each:
    its files are split among tasks.
    """
    if file_format in ("csv", "csv_lines"):
        return read_csv_typed(spark, path, schemas.RAW_TABLES[name], name, multiline=file_format == "csv")
    if file_format != "parquet":
        raise ValueError(f"unknown file format: {file_format}")
    return read_parquet_table(spark, path, schemas.RAW_TABLES[name], name)


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw shop extract (``shop_orders``, ``order_payments``, ...) with its declared schema."""
    return read_parquet_table(spark, table_path(tables_dir, name), schemas.RAW_TABLES[name], name)


@dataclass(frozen=True)
class ShopTables:
    """The raw inputs of an experiment, as lazily read DataFrames."""

    orders: DataFrame
    payments: DataFrame
    customers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ShopTables":
        return cls(
            orders=read_raw(spark, tables_dir, "shop_orders"),
            payments=read_raw(spark, tables_dir, "order_payments"),
            customers=read_raw(spark, tables_dir, "shop_customers"),
        )

    @classmethod
    def from_paths(
        cls, spark: SparkSession, orders: str, payments: str, customers: str, file_format: str = "parquet"
    ) -> "ShopTables":
        return cls(
            orders=read_extract(spark, orders, "shop_orders", file_format),
            payments=read_extract(spark, payments, "order_payments", file_format),
            customers=read_extract(spark, customers, "shop_customers", file_format),
        )
