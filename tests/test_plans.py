"""Physical plans: no Python in the hot path, pruned scans, and a hot key spread over tasks."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from armature.operators.ingest import attach_customers
from armature.operators.skew import hot_keys, salted_join
from armature.plans import analysis, experiment, orders, report
from armature.sources.tables import read_raw
from conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    (name, fn)
    for mod in (orders, experiment, analysis, report)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
]


@pytest.mark.parametrize("name,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_python_evaluation(spark, name, fn):
    plan = _plan(fn(spark, f"{data_root()}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_experiment_scan_reads_only_needed_columns(spark):
    plan = _plan(experiment.experiment_table(spark, f"{data_root()}/sf0.001"))
    scans = [line for line in plan.splitlines() if "shop_orders.parquet" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        assert "order_approved_at" not in line and "order_delivered_customer_date" not in line


def test_assignment_log_filter_reaches_the_scan(spark):
    plan = _plan(experiment.given_arm_assignment(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(group), IsNotNull(visitor_id)]" in plan or "IsNotNull(visitor_id)" in plan


def test_salted_join_spreads_a_hot_key_and_keeps_results(spark):
    # Made-up orders where one customer id holds half of all rows.
    n = 20000
    big = spark.range(n).select(
        F.format_string("o%06d", "id").alias("order_id"),
        F.when(F.col("id") % 2 == 0, F.lit("guest")).otherwise(F.format_string("c%06d", "id")).alias("customer_id"),
    )
    small = spark.range(n).select(F.format_string("c%06d", "id").alias("customer_id"), F.col("id").alias("v")).union(
        spark.createDataFrame([("guest", -1)], "customer_id string, v long")
    )
    hot = hot_keys(big, "customer_id", fraction=0.1, rows_per_task=1000)
    assert [r.customer_id for r in hot.collect()] == ["guest"]
    joined = salted_join(big, small, "customer_id", "left", hot=hot, spread=F.xxhash64("order_id"), buckets=16)
    plain = big.join(small, "customer_id", "left")
    assert sorted(joined.collect()) == sorted(plain.select(*joined.columns).collect())
    # As at scale: no broadcast of the small side, no merging of small shuffle partitions.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        shuffled = salted_join(big, small, "customer_id", "left", hot=hot, spread=F.xxhash64("order_id"), buckets=16)
        tagged = shuffled.select("customer_id", F.spark_partition_id().alias("p")).collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert len({r.p for r in tagged if r.customer_id == "guest"}) > 1
    plain_parts = big.join(small, "customer_id", "left").select("customer_id", F.spark_partition_id().alias("p"))
    assert plain_parts.count() == n
    anti = salted_join(big, small.where(F.col("customer_id") != "guest"), "customer_id", "left_anti", hot=hot,
                       spread=F.xxhash64("order_id"))
    assert anti.count() == n // 2


def test_window_queries_read_orders_once_besides_the_sample_of_customer_ids(spark):
    plan = _plan(experiment.visitor_outcomes(spark, f"{data_root()}/sf0.001"))
    scans = {line[line.index("ReadSchema"):] for line in plan.splitlines() if "shop_orders.parquet" in line and "ReadSchema" in line}
    assert len(scans) == 2 and any(scan.count(":") == 2 and "customer_id" in scan for scan in scans)


def test_customers_are_shuffled_once(spark):
    orders = read_raw(spark, f"{data_root()}/sf0.001", "shop_orders")
    customers = read_raw(spark, f"{data_root()}/sf0.001", "shop_customers")
    # A made-up hot customer.
    hot = spark.createDataFrame([("guest", 3)], "customer_id string, _buckets int")
    plan = _plan(attach_customers(orders.select("order_id", "customer_id"), customers, hot=hot))
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("customer_id" in line for line in keys) <= 2
    assert not any("customer_city" in line for line in keys)


def test_hot_key_salt_count_follows_its_size(spark):
    # Made-up key column where "guest" holds half of 40000 rows.
    n = 40000
    keys = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit("guest")).otherwise(F.format_string("c%06d", "id")).alias("k")
    )
    hot = hot_keys(keys, "k", fraction=0.2, rows_per_task=200).collect()
    assert [r.k for r in hot] == ["guest"]
    assert 70 <= hot[0]._buckets <= 130
    assert hot_keys(keys, "k", fraction=0.2).count() == 0
