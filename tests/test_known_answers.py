"""Operators against answers worked out by hand, over small rows made up here."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from armature.operators import experiment as xp
from armature.operators import inference, metrics, quality
from armature.operators.ingest import current_orders
from armature.sources import schemas

AUG = lambda day: datetime(2017, 8, day)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("o1", "c1", "processing", AUG(1), AUG(2)),
        ("o1", "c1", "delivered", AUG(1), AUG(9)),
        ("o2", "c2", "delivered", AUG(3), AUG(4)),
        ("o2", "c2", "delivered", AUG(3), AUG(4)),
        ("o3", "nobody", "shipped", None, AUG(5)),
    ]
    return spark.createDataFrame([(o, c, s, p, None, None, None, AUG(30), x) for o, c, s, p, x in rows], schemas.SHOP_ORDERS)


@pytest.fixture(scope="module")
def payments(spark):
    # o1 has only a payment without value; the one of o9, which no snapshot names, was sent twice.
    rows = [("o1", 1, "voucher", 1, None), ("o9", 1, "boleto", 1, None), ("o9", 1, "boleto", 1, None)]
    return spark.createDataFrame(rows, schemas.ORDER_PAYMENTS)


@pytest.fixture(scope="module")
def customers(spark):
    rows = [("c1", "u1", "01000", "santos", "SP"), ("c2", "u2", "02000", None, None), ("c2", "u2", "02000", None, None)]
    return spark.createDataFrame(rows, schemas.SHOP_CUSTOMERS)


def test_latest_snapshot_of_each_order(orders):
    assert sorted((r.order_id, r.order_status) for r in current_orders(orders).collect()) == [
        ("o1", "delivered"), ("o2", "delivered"), ("o3", "shipped")]


def test_orders_and_payments_without_a_partner(orders, payments, customers):
    assert sorted(r.order_id for r in quality.unpaid_orders(orders, payments).collect()) == ["o2", "o3"]
    assert [(r.order_id, r.payment_type) for r in quality.orphan_payments(orders, payments).collect()] == [("o9", "boleto")]
    assert [r.order_id for r in quality.unknown_customer_orders(orders, customers).collect()] == ["o3"]


def test_ingest_summary_counts(orders, payments, customers):
    assert quality.ingest_summary(orders, payments, customers).first().asDict() == {
        "order_rows": 5, "current_orders": 3, "unpaid_orders": 2, "unknown_customer_orders": 1,
        "missing_purchase_time": 1, "payment_rows": 3, "orphan_payment_orders": 1, "enriched_rows": 3,
    }


def test_repeated_rows_with_nulls_are_equal(customers):
    assert tuple(quality.duplicate_rows(customers, "shop_customers").first()) == ("shop_customers", 3, 2, 1)


def test_recorded_arms_take_the_latest_usable_label(spark):
    log = [("v1", " a", AUG(1)), ("v1", "B", AUG(2)), ("v1", None, AUG(3)), ("v2", "b ", AUG(1)), ("v2", " ", AUG(2)), ("v3", None, AUG(1))]
    assignments = spark.createDataFrame(log, schemas.ARM_ASSIGNMENTS)
    assert sorted((r.visitor_id, r.group) for r in xp.given_arms(assignments).collect()) == [("v1", "B"), ("v2", "B")]
    several = quality.visitors_in_several_arms(assignments).collect()
    assert [(r.visitor_id, r.n_arms, list(r.arms)) for r in several] == [("v1", 2, ["A", "B"])]


def test_holm_adjustment_with_equal_p_values(spark):
    tests = spark.createDataFrame([("a", 0.03), ("b", 0.01), ("c", 0.04), ("d", 0.03), ("e", None)], "segment string, p_value double")
    found = {r.segment: r.p_holm for r in inference.holm_adjust(tests).collect()}
    assert found.pop("e") is None
    assert found == pytest.approx({"b": 0.04, "a": 0.09, "d": 0.09, "c": 0.09})


def test_people_seen_in_several_states(spark):
    seen = [("u1", "SP"), ("u1", "RJ"), ("u1", None), ("u2", "SP"), ("u2", "SP"), (None, "SP"), (None, "RJ")]
    found = quality.multi_state_visitors(spark.createDataFrame(seen, "customer_unique_id string, customer_state string")).collect()
    assert [(r.visitor_id, r.n_states, list(r.states)) for r in found] == [("u1", 2, ["RJ", "SP"])]


def arms(spark, *rows):
    """An arm summary of (group, visitors, conversions)."""
    made = [(g, n, k, k / n, 0.0) for g, n, k in rows]
    return spark.createDataFrame(made, "group string, visitors long, conversions long, cr double, rpv double")


def test_uneven_arm_sizes(spark):
    # 40 and 60 visitors are 10 off an even split: (100 + 100) / 50.
    found = inference.sample_ratio(arms(spark, ("A", 40, 1), ("B", 60, 1))).first()
    assert tuple(found) == pytest.approx((40, 60, 4.0, 0.0455003), abs=1e-6)


def test_a_third_arm_voids_the_two_arm_test(spark):
    two = (("A", 10, 3), ("B", 4, 1))
    assert tuple(inference.proportion_test(arms(spark, *two)).first()) == pytest.approx((0.187083, 0.851596, -0.05), abs=1e-5)
    assert tuple(inference.proportion_test(arms(spark, *two, ("C", 5, 1))).first()) == (None, None, None)


def test_revenue_test_counts_each_visitor_once(spark):
    # Means 1 and 5, variances 2 and 4; visitor a2 has rows of two segments.
    rows = [("a1", "A", 0), ("a2", "A", 2), ("a2", "A", 2), ("b1", "B", 3), ("b2", "B", 5), ("b3", "B", 7), ("c1", "C", 99)]
    ab = spark.createDataFrame([(v, g, int(x > 0), x) for v, g, x in rows], "visitor_id string, group string, converted int, revenue long")
    found = inference.welch_rpv_test(ab).first()
    assert tuple(found) == pytest.approx((1.0, 5.0, 4.0, 2.618615, 0.008829), abs=1e-5)


def test_running_results_by_date(spark):
    days = [(date(2017, 8, 3), "A", 2, 3, 10), (date(2017, 8, 1), "A", 1, 2, 10), (date(2017, 8, 2), "B", 1, 5, 4)]
    daily = spark.createDataFrame(days, "date date, group string, conversions long, revenue long, visitors long")
    running = metrics.cumulative_daily(daily).orderBy("date").collect()
    assert [(r.date.day, r.group, r.cum_conversions, int(r.cum_revenue), r.cum_cr) for r in running] == [
        (1, "A", 1, 2, 0.1), (2, "B", 1, 5, 0.25), (3, "A", 3, 5, 0.3)]
    tests = inference.cumulative_test(daily, arms(spark, ("A", 10, 3), ("B", 4, 1))).orderBy("date").collect()
    assert [x for r in tests for x in (r.z, r.lift_cr)] == pytest.approx([0.656330, -0.1, -0.724569, 0.15, 0.187083, -0.05], abs=1e-5)
