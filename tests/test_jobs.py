"""Stored jobs: declared-schema reads, commits, resume after a stop, exports and the report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from armature.plans import analysis, jobs
from armature.sources.contract import MissingColumnsError
from armature.sources.csv import write_csv_dir
from armature.sources.store import COMMIT_MARKER, TableStore
from armature.sources.tables import read_raw
from helpers import assert_same_rows, spark_rows


def test_ingest_fails_naming_missing_column(spark, sf0001, scratch):
    broken = f"{scratch}/orders_without_status"
    read_raw(spark, sf0001, "shop_orders").drop("order_status").write.parquet(broken)
    inputs = jobs.InputPaths(broken, f"{sf0001}/order_payments.parquet", f"{sf0001}/shop_customers.parquet")
    with pytest.raises(MissingColumnsError, match="order_status"):
        jobs.ingest_job(spark, inputs, TableStore(spark, f"{scratch}/out"))


def test_rerun_skips_unchanged_stages_and_ignores_partial_output(spark, sf0001, scratch):
    out = f"{scratch}/run"
    inputs = jobs.InputPaths.from_folder(sf0001)
    first = jobs.run_experiment(spark, inputs, out, stop_after="ingest")
    assert not first.stages["ingest"].skipped
    # An interrupted build left part files but never committed them.
    partial = f"{out}/{jobs.EXPERIMENT}/v0000000000001-deadbeef"
    read_raw(spark, sf0001, "shop_customers").limit(5).write.parquet(partial)
    assert not os.path.exists(f"{partial}/{COMMIT_MARKER}")
    second = jobs.run_experiment(spark, inputs, out)
    assert second.stages["ingest"].skipped
    assert not second.stages["build"].skipped
    assert second.stages["build"].path != partial
    want = spark_rows(analysis.arm_intervals(spark, sf0001))
    assert_same_rows(spark_rows(second.intervals), want)
    third = jobs.run_experiment(spark, inputs, out)
    assert all(s.skipped for s in third.stages.values())
    assert_same_rows(spark_rows(third.intervals), want)
    manifest = second.stages["build"].manifest
    rows = jobs.read_experiment(spark, TableStore(spark, out))
    assert manifest["rows"] == rows.count()
    assert manifest["converters"] == rows.agg(F.sum("converted")).first()[0]


def test_exports_are_single_sorted_files_with_plain_money(spark, sf0001, scratch):
    out = f"{scratch}/exports"
    result = jobs.run_experiment(spark, jobs.InputPaths.from_folder(sf0001), out)
    folder = result.stages["analyse"].path
    names = sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))
    assert names == ["daily.csv", "groups.csv", "segments.csv"]
    with open(f"{folder}/groups.csv", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "group,visitors,conversions,revenue,cr,rpv,cr_low,cr_high"
    assert [line.split(",")[0] for line in lines[1:]] == sorted(line.split(",")[0] for line in lines[1:])
    assert all("E" not in line.split(",")[3] for line in lines[1:])
    with open(f"{folder}/daily.csv", encoding="utf-8") as fh:
        keys = [tuple(line.split(",")[:2]) for line in fh.read().splitlines()[1:]]
    assert keys == sorted(keys)
    manifest = result.stages["analyse"].manifest
    test = analysis.conversion_ztest(spark, sf0001).first()
    assert manifest["lift_cr"] == pytest.approx(test.lift_cr)


def test_report_reads_mixed_case_headers_and_names_missing(spark, sf0001, scratch):
    out = f"{scratch}/report"
    result = jobs.run_experiment(spark, jobs.InputPaths.from_folder(sf0001), out)
    folder = result.stages["analyse"].path
    groups, daily, segments = jobs.load_exports(spark, folder)
    assert groups.columns[:5] == ["group", "visitors", "conversions", "revenue", "cr"]
    _, head = jobs.report_job(spark, TableStore(spark, out))
    assert sorted(r.label for r in head.collect()) == ["A", "B", "lift"]
    # A copy of the export with upper-case headers and one column removed, made for this test.
    bad = f"{scratch}/bad_exports"
    os.makedirs(bad)
    for name in jobs.EXPORT_FILES:
        with open(f"{folder}/{name}", encoding="utf-8") as src, open(f"{bad}/{name}", "w", encoding="utf-8") as dst:
            text = src.read()
            if name == "groups.csv":
                header, rest = text.split("\n", 1)
                cols = header.upper().split(",")
                keep = [i for i, c in enumerate(cols) if c != "RPV"]
                text = "\n".join(",".join(line.split(",")[i] for i in keep) for line in [",".join(cols)] + rest.splitlines())
            dst.write(text)
    with pytest.raises(MissingColumnsError, match="rpv"):
        jobs.load_exports(spark, bad)
    os.remove(f"{bad}/daily.csv")
    with pytest.raises(FileNotFoundError, match="daily.csv"):
        jobs.load_exports(spark, bad)


def test_upsert_is_idempotent_and_newest_wins(spark, sf0001, scratch):
    orders = read_raw(spark, sf0001, "shop_orders")
    payments = read_raw(spark, sf0001, "order_payments")
    customers = read_raw(spark, sf0001, "shop_customers")
    cutoff = F.lit("2018-01-01 00:00:00").cast("timestamp_ntz")
    root = f"{scratch}/upsert"
    jobs.upsert_orders(spark, root, orders.where(F.col("extracted_at") < cutoff), payments, customers, 0)
    increment = orders.where(F.col("extracted_at") >= cutoff)
    once = spark_rows(jobs.upsert_orders(spark, root, increment, payments, customers, 1))
    jobs.upsert_orders(spark, root, increment, payments, customers, 1)
    twice = jobs.upsert_orders(spark, root, increment, payments, customers, 2)
    assert spark_rows(twice) == once
    assert twice.count() == twice.select("order_id").distinct().count()
    from armature.plans import orders as order_queries

    assert_same_rows(once, spark_rows(order_queries.orders_enriched(spark, sf0001)))


def test_the_first_load_is_stored_once(spark, sf0001, scratch):
    raw = [read_raw(spark, sf0001, name) for name in ("shop_orders", "order_payments", "shop_customers")]
    stored = jobs.upsert_orders(spark, scratch, *raw, 0)
    folders = [p for p in os.listdir(f"{scratch}/enriched_snapshots") if not p.startswith(".")]
    assert len(folders) == 1 and folders[0].startswith("base")
    assert stored.count() == raw[0].select("order_id").distinct().count()


def test_upsert_of_mixed_older_and_newer_snapshots(spark, sf0001, scratch):
    from armature.plans import orders as order_queries

    orders, payments, customers = (read_raw(spark, sf0001, name) for name in ("shop_orders", "order_payments", "shop_customers"))
    part = F.pmod(F.xxhash64("order_id", "extracted_at"), F.lit(3))
    for batch in range(3):
        merged = jobs.upsert_orders(spark, scratch, orders.where(part == batch), payments, customers, batch)
    assert_same_rows(spark_rows(merged), spark_rows(order_queries.orders_enriched(spark, sf0001)))


def test_bi_export_roundtrip_keeps_values_and_types(spark, sf0001):
    back = jobs.bi_export_roundtrip(spark, sf0001)
    want = analysis.arm_intervals(spark, sf0001)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in want.schema]
    assert_same_rows(spark_rows(back), spark_rows(want), rel=1e-12)


def test_quarantine_job_splits_and_counts(spark, scratch):
    from conftest import data_root

    tables = f"{data_root()}/odd"
    st = TableStore(spark, f"{scratch}/q")
    stored = jobs.quarantine_job(spark, f"{tables}/shop_orders.parquet", st)
    current = read_raw(spark, tables, "shop_orders").select("order_id").distinct().count()
    kept, held = jobs.stored_valid_orders(st), jobs.stored_quarantine(st)
    assert (stored.manifest["valid_orders"], stored.manifest["quarantined_orders"]) == (kept.count(), held.count())
    assert kept.count() + held.count() == current
    assert kept.columns == read_raw(spark, tables, "shop_orders").columns
    assert kept.where(F.col("order_purchase_timestamp").isNull()).count() == 0
    assert {r.reason for r in held.collect()} <= {"missing_purchase_time", "unknown_status"}
    assert jobs.quarantine_job(spark, f"{tables}/shop_orders.parquet", st).skipped


def test_command_line_run(spark, sf0001, scratch):
    from armature.cli import main

    out = f"{scratch}/cli"
    args = [
        "run", "--orders", f"{sf0001}/shop_orders.parquet", "--payments", f"{sf0001}/order_payments.parquet",
        "--customers", f"{sf0001}/shop_customers.parquet", "--out", out, "--report",
    ]
    assert main(args) == 0
    st = TableStore(spark, out)
    assert_same_rows(spark_rows(jobs.arm_intervals_of(jobs.read_experiment(spark, st))),
                     spark_rows(analysis.arm_intervals(spark, sf0001)))
    assert st.latest(jobs.REPORT) is not None
    assert main(args) == 0


def test_stored_run_takes_csv_and_recorded_arms(spark, sf0001, scratch):
    from armature.sources.csv import write_csv_dir

    paths = {}
    for name in ("shop_orders", "order_payments", "shop_customers", "arm_assignments"):
        paths[name] = f"{scratch}/{name}.csv"
        table = read_raw(spark, sf0001, name)
        if name == "shop_customers":  # a made-up line break inside every city
            table = table.withColumn("customer_city", F.concat("customer_city", F.lit("\ncentro")))
        write_csv_dir(table, paths[name])
    inputs = jobs.InputPaths(*paths.values(), file_format="csv")
    result = jobs.run_experiment(spark, inputs, f"{scratch}/csv")
    assert_same_rows(spark_rows(result.intervals), spark_rows(analysis.given_arm_kpis(spark, sf0001)))
    cities = TableStore(spark, f"{scratch}/csv").read(jobs.ENRICHED).where("customer_city IS NOT NULL")
    assert cities.count() > 0 and cities.where(~F.col("customer_city").endswith("\ncentro")).count() == 0
    # The same folder without the log is built anew, with hashed arms.
    hashed = jobs.run_experiment(spark, jobs.InputPaths(*list(paths.values())[:3], file_format="csv"), f"{scratch}/csv")
    assert hashed.stages["ingest"].skipped and not hashed.stages["build"].skipped
    assert_same_rows(spark_rows(hashed.intervals), spark_rows(analysis.arm_intervals(spark, sf0001)))


def test_a_run_from_csv_equals_one_from_the_tables(spark, sf0001, scratch):
    """Cities get made-up line breaks, quotes and empty texts, and purchases fractions of a second."""
    awkward = F.when(F.crc32("customer_id") % 3 == 0, F.concat("customer_city", F.lit('\n"x", \r\n'))).when(F.crc32("customer_id") % 3 == 1, "").otherwise(F.col("customer_city"))
    changed = {
        "shop_orders": read_raw(spark, sf0001, "shop_orders").withColumn("order_purchase_timestamp", F.col("order_purchase_timestamp") + F.expr("INTERVAL 0.000125 SECOND")),
        "order_payments": read_raw(spark, sf0001, "order_payments"),
        "shop_customers": read_raw(spark, sf0001, "shop_customers").withColumn("customer_city", awkward),
    }
    results = {}
    for file_format in ("parquet", "csv"):
        paths = [f"{scratch}/{file_format}/{name}" for name in changed]
        for path, table in zip(paths, changed.values()):
            table.write.parquet(path) if file_format == "parquet" else write_csv_dir(table, path)
        out = f"{scratch}/{file_format}-run"
        run = jobs.run_experiment(spark, jobs.InputPaths(*paths, file_format=file_format), out)
        st = TableStore(spark, out)
        results[file_format] = [spark_rows(x) for x in (run.intervals, st.read(jobs.ENRICHED), st.read(jobs.EXPERIMENT))]
    assert results["csv"] == results["parquet"]
    assert any("\r\n" in str(row[6]) for row in results["csv"][1]) and any(row[6] == "" for row in results["csv"][1])
    with pytest.raises(Exception, match="no-such-file.csv"):
        jobs.run_experiment(spark, jobs.InputPaths(f"{scratch}/no-such-file.csv", *paths[1:], file_format="csv"), f"{scratch}/none")
