"""Header CSV: typed and text-exact scans, and single-file exports for BI tools.

Columns bind by header name, never by position: every field is read as text
and then cast by name to its declared type, so column order in the file does
not matter and a missing declared column is an error.  Quotes inside text
are doubled (``escape='"'``); an empty field is NULL and two quotes are an
empty text; surrounding spaces, line breaks inside quotes and fractions of a
second are kept on both read and write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.sources import store
from armature.sources.contract import require_columns

# Text form of timestamps (a fraction of a second may follow) and dates in CSV files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"
# What an empty field stands for while it is read: a code point that no text can hold,
# so that two quotes can mean an empty text.
NO_VALUE = "\uffff"

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NO_VALUE,
    "emptyValue": "",
    # Files whose header differs from the first one's are an error, never bound by position.
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": DATE_FORMAT,
}


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every column as text, exactly as written (empty field -> NULL).

    Quoted text may hold line breaks, so each file is read by one task; many
    files are read side by side.  Large files known to have no line breaks
    inside quotes can be split among tasks with ``multiline=False``.  Where a
    file's lines end in CR LF, one inside a text reads as LF.
    """
    return spark.read.options(**_READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the data.

    Inference costs an extra pass over the files; prefer ``read_csv_typed``
    with a declared schema for anything large or recurring.
    """
    return spark.read.options(**{**_READ_OPTIONS, "inferSchema": "true", "multiLine": "true"}).csv(path)


def _parse(col: str, dtype: T.DataType):
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT))
    if isinstance(dtype, T.DateType):
        return F.to_date(c, DATE_FORMAT)
    return c.cast(dtype)


def read_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, table: str = "csv", multiline: bool = True
) -> DataFrame:
    """Read header CSV and bind the declared schema by column name.

    Fails naming every declared column the header lacks.  Values that do not
    parse under ANSI casts raise instead of turning into NULL.
    """
    text = read_csv_text(spark, path, multiline)
    require_columns(text, schema.fieldNames(), table)
    return text.select([_parse(f.name, f.dataType).alias(f.name) for f in schema.fields])


def write_csv_dir(df: DataFrame, path: str) -> None:
    """Write header CSV part files into a new folder; times have as many digits as they need."""
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    text = df.select([F.col(f"`{c}`").cast("string").alias(c) if c in times else F.col(f"`{c}`") for c in df.columns])
    text.write.options(**_WRITE_OPTIONS).csv(path)


def export_single_csv(df: DataFrame, folder: str, file_name: str, sort_keys: Sequence[str]) -> str:
    """Write a small result as one header CSV file ``folder/file_name`` sorted by ``sort_keys``.

    Only for aggregates bounded by their keys (arms, dates, segments): the
    rows are brought into one partition so the file comes out whole and in
    order.  Money stays decimal, so it is written as plain text.
    """
    spark = df.sparkSession
    staging = f"{folder}/_staging-{file_name}"
    write_csv_dir(df.repartition(1).sortWithinPartitions(*sort_keys), staging)
    parts = [p for p, _, _ in store.list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = f"{folder}/{file_name}"
    if not store.rename(spark, parts[0], target):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    store.delete_own(spark, staging)
    return target
