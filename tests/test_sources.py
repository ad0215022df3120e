"""CSV scans bind by name and keep text exactly; the store hides uncommitted versions."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from armature.sources import schemas
from armature.sources.contract import MissingColumnsError, lowercase_and_require
from armature.sources.csv import read_csv_text, read_csv_typed, write_csv_dir
from armature.sources.store import BatchLog, TableStore

# Made-up customer rows with awkward text.
CUSTOMERS = [
    ("c1", "u1", "01001", "São Paulo", "SP"),
    ("c2", "u2", "00420", "  niterói  ", "RJ"),
    ("c3", "u3", "09999", 'say "hi", then go', None),
    ("c4", "u4", "12345", None, "MG"),
    ("c4", "u4", "12345", None, "MG"),
    ("c5", "u5", "54321", "", "SP"),
    ("c6", "u6", "00000", "São\nPaulo\r\n\r", " "),
    ("c7", "u7", '"', ',"\n",', '""'),
]


def test_text_survives_a_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(CUSTOMERS, schemas.SHOP_CUSTOMERS)
    write_csv_dir(df, f"{scratch}/customers")
    back = read_csv_typed(spark, f"{scratch}/customers", schemas.SHOP_CUSTOMERS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(CUSTOMERS, key=str)


def test_files_from_other_writers(spark, scratch):
    """Times have up to six more digits; two quotes are an empty text and an empty field is NULL."""
    header = "order_id,n,at,day\r\n"
    with open(f"{scratch}/other.csv", "w", encoding="utf-8", newline="") as f:
        f.write(header + 'a,1,2017-08-01 10:00:00.123,2017-08-01\r\n"",,2017-08-01 10:00:00.100000,\r\n"b\nc",-2,2017-08-01 10:00:00,\r\n,,,\r\n')
    schema = schemas.schema_of(("at", schemas.TS), ("order_id", schemas.T.StringType()), ("n", schemas.T.LongType()))
    at = lambda micro: dt.datetime(2017, 8, 1, 10, 0, 0, micro)
    got = [tuple(r) for r in read_csv_typed(spark, f"{scratch}/other.csv", schema).collect()]
    assert got == [(at(123_000), "a", 1), (at(100_000), "", None), (at(0), "b\nc", -2), (None, None, None)]


def test_files_with_columns_in_another_order_are_an_error(spark, scratch):
    for name, text in (("a", "x,y\n1,2\n"), ("b", "y,x\n2,1\n")):
        (Path(scratch) / f"{name}.csv").write_text(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, scratch).collect()


def test_columns_bind_by_name_and_timestamps_parse(spark, scratch):
    rows = [("o1", "c1", "Delivered ", dt.datetime(2017, 8, 1, 10, 0, 0, 250), None, None, None,
             dt.datetime(2017, 8, 20), dt.datetime(2017, 9, 1, 12, 30, 5))]
    df = spark.createDataFrame(rows, schemas.SHOP_ORDERS)
    write_csv_dir(df.select(*reversed(df.columns)), f"{scratch}/orders")
    header = open([p for p in (f"{scratch}/orders/{n}" for n in __import__("os").listdir(f"{scratch}/orders"))
                   if p.endswith(".csv")][0], encoding="utf-8").readline().strip()
    assert header.split(",")[0] == "extracted_at"
    back = read_csv_typed(spark, f"{scratch}/orders", schemas.SHOP_ORDERS)
    assert back.columns == schemas.SHOP_ORDERS.fieldNames()
    assert back.collect() == df.collect()


def test_missing_declared_column_fails(spark, scratch):
    df = spark.createDataFrame(CUSTOMERS, schemas.SHOP_CUSTOMERS).drop("customer_state", "customer_city")
    write_csv_dir(df, f"{scratch}/short")
    with pytest.raises(MissingColumnsError, match="customer_city, customer_state"):
        read_csv_typed(spark, f"{scratch}/short", schemas.SHOP_CUSTOMERS)
    assert read_csv_text(spark, f"{scratch}/short").count() == len(CUSTOMERS)


def test_lowercase_then_require(spark):
    df = spark.createDataFrame([("A", 1)], "GROUP string, Visitors long")
    assert lowercase_and_require(df, ["group", "visitors"]).columns == ["group", "visitors"]
    with pytest.raises(MissingColumnsError, match="cr"):
        lowercase_and_require(df, ["group", "cr"])


def test_store_serves_only_committed_versions(spark, scratch):
    st = TableStore(spark, scratch)
    assert st.latest("t") is None
    first = st.write(spark.range(3), "t", {"n": 3})
    partial = st.new_version_path("t")
    spark.range(10).write.parquet(partial)
    assert st.latest("t")[0] == first
    assert st.read("t").count() == 3
    second = st.write(spark.range(5), "t", {"n": 5})
    assert st.latest("t") == (second, {"n": 5})


def test_batch_log_appends_each_batch_once(spark, scratch):
    log = BatchLog(spark, scratch, "log")
    assert log.append(spark.range(2), 0)
    assert not log.append(spark.range(7), 0)
    assert log.append(spark.range(3), 1)
    assert log.read(spark.range(1).schema).count() == 5
    log.compact(spark.range(1).schema, lambda rows: spark.range(4))
    assert log.append(spark.range(1), 2)
    assert log.read(spark.range(1).schema).count() == 5


def test_inferred_scan_types_numbers(spark, scratch):
    from armature.sources.csv import read_csv_inferred

    df = spark.createDataFrame([("A", 3, 1.5), ("B", 4, None)], "group string, visitors long, cr double")
    write_csv_dir(df, f"{scratch}/inferred")
    back = read_csv_inferred(spark, f"{scratch}/inferred")
    types = dict((f.name, f.dataType.simpleString()) for f in back.schema)
    assert types == {"group": "string", "visitors": "int", "cr": "double"}
    assert sorted(tuple(r) for r in back.collect()) == [("A", 3, 1.5), ("B", 4, None)]

