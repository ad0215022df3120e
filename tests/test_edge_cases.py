"""A hand-built experiment with every tricky row, checked against hand-worked results.

All rows are made up for this test: window 2017-08-01 to 2017-08-31 (inclusive
instants), arms given, so nothing depends on the hash.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from armature.operators import experiment as xp
from armature.operators import metrics
from armature.operators.ingest import enrich_orders
from armature.settings import ExperimentSettings
from armature.sources import schemas

TS = dt.datetime
EXTRACTED = TS(2018, 6, 1)

# order_id, customer_id, status, purchase time; the note explains each row.
ORDERS = [
    ("o1", "c1", "delivered", TS(2017, 8, 1, 0, 0, 0)),    # on the start bound, two payments
    ("o2", "c2", "delivered", TS(2017, 8, 10, 12, 0, 0)),  # repeat order of u1
    ("o3", "c3", "delivered", TS(2017, 8, 10, 9, 0, 0)),   # person seen in two states
    ("o4", "c4", "delivered", TS(2017, 7, 31, 23, 59, 59)),  # one second early
    ("o5", "c5", "canceled", TS(2017, 8, 31, 0, 0, 0)),    # on the end bound, unpaid, converts
    ("o6", "c6", "delivered", TS(2017, 8, 15, 8, 0, 0)),   # NULL state, NULL payment
    ("o7", "c7", "delivered", TS(2017, 8, 31, 0, 0, 1)),   # one second late
    ("o8", "c8", "delivered", TS(2018, 1, 5, 10, 0, 0)),   # first seen after the window
    ("o9", "cX", "delivered", TS(2017, 8, 20, 10, 0, 0)),  # unknown customer
]
PAYMENTS = [
    ("o1", 1, "10.00"), ("o1", 2, "5.50"), ("o2", 1, "20.00"), ("o3", 1, "40.00"), ("o4", 1, "7.00"),
    ("o6", 1, None), ("o7", 1, "99.00"), ("o8", 1, "12.00"), ("o9", 1, "30.00"), ("oZ", 1, "1.00"),
]
CUSTOMERS = [
    ("c1", "u1", "santos", "SP"), ("c2", "u1", "santos", "SP"), ("c3", "u2", "santos", "SP"),
    ("c4", "u2", "niteroi", "RJ"), ("c5", "u3", "niteroi", "RJ"), ("c6", "u4", None, None),
    ("c7", "u5", "santos", "SP"), ("c8", "u6", "niteroi", "RJ"), ("c9", "u7", "santos", "SP"),
]
ARMS = [("u1", "A"), ("u2", "B"), ("u3", "A"), ("u4", "B"), ("u5", "A"), ("u6", "B")]
SETTINGS = ExperimentSettings()


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(
        [(o, c, s, t, None, None, None, TS(2017, 9, 1), EXTRACTED) for o, c, s, t in ORDERS], schemas.SHOP_ORDERS
    )
    payments = spark.createDataFrame(
        [(o, q, "credit_card", 1, None if v is None else Decimal(v)) for o, q, v in PAYMENTS], schemas.ORDER_PAYMENTS
    )
    customers = spark.createDataFrame([(c, u, "01000", city, st) for c, u, city, st in CUSTOMERS], schemas.SHOP_CUSTOMERS)
    arms = spark.createDataFrame(ARMS, "visitor_id string, group string")
    enriched = enrich_orders(orders, payments, customers)
    ab = xp.experiment_table(enriched, SETTINGS, arms=arms)
    return enriched, ab, arms


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_enriched_orders(tables):
    enriched, _, _ = tables
    got = {r.order_id: r for r in enriched.collect()}
    assert len(got) == 9
    assert got["o1"].order_revenue == Decimal("15.50")
    assert got["o5"].order_revenue is None
    assert got["o6"].order_revenue == Decimal("0.00")
    assert got["o9"].customer_unique_id is None and got["o9"].customer_state is None


def test_experiment_rows(tables):
    _, ab, _ = tables
    assert ab.columns == ["visitor_id", "group", "segment", "exposed_at", "converted", "converted_at", "revenue"]
    want = [
        ("u1", "A", "SP", 1, TS(2017, 8, 1), Decimal("35.50")),
        ("u2", "B", "RJ", 1, TS(2017, 8, 10, 9), Decimal("40.00")),
        ("u2", "B", "SP", 1, TS(2017, 8, 10, 9), Decimal("40.00")),
        ("u3", "A", "RJ", 1, TS(2017, 8, 31), Decimal("0.00")),
        ("u4", "B", None, 1, TS(2017, 8, 15, 8), Decimal("0.00")),
        ("u5", "A", "SP", 0, None, Decimal("0.00")),
        ("u6", "B", "RJ", 0, None, Decimal("0.00")),
    ]
    got = sorted(
        (r.visitor_id, r.group, r.segment, r.converted, r.converted_at, r.revenue) for r in ab.collect()
    )
    assert got == sorted(want, key=lambda r: (r[0], r[2] or ""))
    assert {r.exposed_at for r in ab.collect()} == {TS(2017, 8, 1)}


def test_arm_daily_and_segment_tables(tables):
    _, ab, _ = tables
    summary = metrics.kpis(ab)
    assert rows(summary, "group", "visitors", "conversions", "revenue") == [
        ("A", 3, 2, Decimal("35.50")),
        ("B", 3, 3, Decimal("80.00")),
    ]
    daily = metrics.daily_kpis(ab)
    assert rows(daily, "date", "group", "conversions", "revenue", "visitors") == [
        (dt.date(2017, 8, 1), "A", 1, Decimal("35.50"), 3),
        (dt.date(2017, 8, 10), "B", 2, Decimal("80.00"), 3),
        (dt.date(2017, 8, 15), "B", 1, Decimal("0.00"), 3),
        (dt.date(2017, 8, 31), "A", 1, Decimal("0.00"), 3),
    ]
    segments = metrics.kpis(ab, ("segment", "group"))
    assert rows(segments, "segment", "group", "visitors", "conversions", "revenue") == [
        ("RJ", "A", 1, 1, Decimal("0.00")),
        ("RJ", "B", 2, 1, Decimal("40.00")),
        ("SP", "A", 2, 1, Decimal("35.50")),
        ("SP", "B", 1, 1, Decimal("40.00")),
    ]


def test_one_segment_removes_double_count(tables, spark):
    enriched, _, arms = tables
    ab = xp.experiment_table(enriched, SETTINGS, one_segment=True, arms=arms)
    b = [r for r in metrics.kpis(ab).collect() if r.group == "B"][0]
    assert (b.visitors, b.conversions, b.revenue) == (3, 2, Decimal("40.00"))
    seg = {r.visitor_id: r.segment for r in xp.visitor_population_one_segment(enriched).collect()}
    assert seg["u2"] == "RJ" and seg["u4"] is None


def test_status_filter_changes_conversions_only(tables):
    enriched, _, arms = tables
    settings = ExperimentSettings(statuses=("delivered", "shipped", "invoiced", "approved"))
    ab = xp.experiment_table(enriched, settings, arms=arms)
    a = [r for r in metrics.kpis(ab).collect() if r.group == "A"][0]
    assert (a.visitors, a.conversions) == (3, 1)


def test_window_orders_and_outcomes(tables):
    enriched, _, _ = tables
    win = xp.window_orders(enriched, SETTINGS)
    assert sorted(r.order_id for r in win.collect()) == ["o1", "o2", "o3", "o5", "o6"]
    out = {r.visitor_id: r for r in xp.converter_outcomes(enriched, SETTINGS).collect()}
    assert out["u1"].conversions == 2 and out["u1"].revenue == Decimal("35.50")
    assert out["u3"].revenue == Decimal("0.00")


def test_daily_rates_sum_to_arm_rate_without_double_counting(tables):
    enriched, _, arms = tables
    ab = xp.experiment_table(enriched, SETTINGS, one_segment=True, arms=arms)
    summary = metrics.kpis(ab)
    daily = metrics.daily_kpis(ab)
    per_arm = {r.group: r.s for r in daily.groupBy("group").agg(F.sum("cr_day").alias("s")).collect()}
    for r in summary.collect():
        assert per_arm.get(r.group, 0.0) == pytest.approx(r.cr)


def test_window_orders_follow_the_newest_snapshot(spark):
    # Made-up snapshots: o1 leaves the window in its newer snapshot, o2 enters it, o3 never is in it.
    snaps = [
        ("o1", "c1", "delivered", TS(2017, 8, 5), TS(2017, 8, 6)),
        ("o1", "c1", "delivered", TS(2017, 9, 5), TS(2017, 9, 6)),
        ("o2", "c1", "delivered", TS(2017, 7, 5), TS(2017, 7, 6)),
        ("o2", "c1", "delivered", TS(2017, 8, 7), TS(2017, 8, 9)),
        ("o3", "c1", "delivered", TS(2017, 6, 1), TS(2017, 6, 2)),
    ]
    orders = spark.createDataFrame(
        [(o, c, s, p, None, None, None, TS(2017, 9, 30), x) for o, c, s, p, x in snaps], schemas.SHOP_ORDERS
    )
    payments = spark.createDataFrame([], schemas.ORDER_PAYMENTS)
    customers = spark.createDataFrame([("c1", "u1", "01000", "santos", "SP")], schemas.SHOP_CUSTOMERS)
    found = xp.window_orders(enrich_orders(orders, payments, customers), SETTINGS)
    assert [r.order_id for r in found.collect()] == ["o2"]


def test_orders_of_a_hot_customer_are_enriched_once_each(spark, monkeypatch):
    from armature.operators import ingest

    # Made-up orders: ten of a guest record whose rows are dealt to three salt values, one unknown, one without customer.
    owners = ["guest"] * 10 + ["c1", "nobody", None]
    orders = spark.createDataFrame(
        [(f"o{i:02d}", c, "delivered", TS(2017, 8, 5), None, None, None, TS(2017, 9, 30), TS(2017, 8, 6)) for i, c in enumerate(owners)],
        schemas.SHOP_ORDERS,
    )
    customers = spark.createDataFrame(
        [("guest", "g", "01000", "santos", "SP"), ("c1", "u1", "02000", "niteroi", "RJ")], schemas.SHOP_CUSTOMERS)
    monkeypatch.setattr(ingest, "hot_customer_ids", lambda _: spark.createDataFrame([("guest", 3)], "customer_id string, _buckets int"))
    got = ingest.enrich_orders(orders, spark.createDataFrame([], schemas.ORDER_PAYMENTS), customers)
    people = [(r.order_id, r.customer_unique_id, r.customer_state) for r in got.orderBy("order_id").collect()]
    assert people == [(f"o{i:02d}", "g", "SP") for i in range(10)] + [("o10", "u1", "RJ"), ("o11", None, None), ("o12", None, None)]
