"""Click-stream operators against brute force over made-up visitors, with ties, copies and events out of order."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from armature.functions.assignment import hashed_arm
from armature.operators import clicks as ops
from armature.operators.experiment import exposure_curve
from armature.operators.inference import adjusted_rpv_test
from armature.operators.restatement import results_as_known
from armature.operators import experiment as xp
from armature.operators import metrics
from armature.operators.ingest import enrich_orders
from armature.settings import DEFAULT_SETTINGS
from armature.sources import schemas
from helpers import assert_same_rows, spark_rows

START = dt.datetime(2017, 8, 1)


@pytest.fixture(scope="module")
def clicks(spark):
    """Made-up events: one visitor has half of them, many at the same minute and on both sides of a span's end."""
    r = random.Random(5)
    rows = []
    for _ in range(3000):
        visitor = r.choice(["guest", f"v{r.randrange(700)}"])
        at = START + dt.timedelta(minutes=r.choice([r.randrange(60), r.randrange(40_000)]), microseconds=r.choice([0, 0, 1]))
        event = r.choice(["view", "View ", "cart", "checkout", " purchase", "other"])
        ad = r.choice([None, None, "Spring ", "spring", "autumn", "", " "])
        rows.append((visitor, at, event, f"o{r.randrange(300)}" if "purchase" in event else None, ad, r.choice([None, Decimal("0.50")])))
    # Rows of one visitor and instant are copies.
    rows = list({row[:2]: row for row in rows}.values())
    return rows + rows[:200]


@pytest.fixture(scope="module")
def click_table(spark, clicks):
    return spark.createDataFrame(clicks, schemas.SHOP_CLICKS).repartition(7).cache()


@pytest.fixture(scope="module")
def arm_of(spark, clicks):
    people = spark.createDataFrame([(v,) for v in {c[0] for c in clicks}], "v string")
    return {r.v: r.arm for r in people.select("v", hashed_arm("v").alias("arm")).collect()}


def by_visitor(clicks):
    out = defaultdict(list)
    for visitor, at, event, *_ in set(clicks):
        if START <= at <= dt.datetime(2017, 8, 31):
            out[visitor].append((at, event.strip().lower()))
    return {v: sorted(events) for v, events in out.items()}


def test_latest_mark_at_or_before(spark):
    r = random.Random(3)
    at = lambda: START + dt.timedelta(minutes=r.choice([r.randrange(25), r.randrange(5000)]))
    marks = list({(r.choice("abc"), at()): None for _ in range(60)})
    marks = [(k, t, f"m{i}") for i, (k, t) in enumerate(marks)]
    facts = [(i, r.choice("abcd"), r.choice(marks)[1] if r.random() < 0.4 else at()) for i in range(400)]
    facts += facts[:20]
    got = ops.with_latest(
        spark.createDataFrame(facts, "id long, k string, t timestamp_ntz"), spark.createDataFrame(marks, "k string, t timestamp_ntz, name string"), "k", "t", "name")
    want = [(*f, max(((t, n) for k, t, n in marks if k == f[1] and t <= f[2]), default=(None, None))[1]) for f in facts]
    assert sorted(map(tuple, got.collect())) == sorted(want, key=lambda x: x[:3])


def test_funnel_steps_in_order(click_table, clicks, arm_of):
    reached = {}
    for visitor, events in by_visitor(clicks).items():
        since, n = dt.datetime.min, 0
        for step in ops.FUNNEL:
            since = min((t for t, e in events if e == step and t >= since), default=None)
            if since is None:
                break
            n += 1
        reached[visitor] = n
    got = {r.visitor_id: r.reached for r in ops.steps_reached(ops.clean_clicks(click_table, DEFAULT_SETTINGS)).collect()}
    assert got == reached and set(got.values()) == {0, 1, 2, 3, 4}
    for r in ops.funnel(click_table, DEFAULT_SETTINGS).collect():
        assert r.visitors == sum(n > ops.FUNNEL.index(r.step) for v, n in reached.items() if arm_of[v] == r.group)


def test_steps_at_the_same_instant_follow_one_another(spark):
    later = START + dt.timedelta(hours=1)
    rows = [("a", START, e) for e in ("purchase", "checkout", "cart", "view")] + [("b", later, "view"), ("b", START, "cart")]
    got = ops.steps_reached(spark.createDataFrame(rows, "visitor_id string, clicked_at timestamp_ntz, event_type string"))
    assert {tuple(r) for r in got.collect()} == {("a", 4), ("b", 1)}


def test_visits_end_after_half_an_hour_without_events(spark, click_table, clicks):
    want = []
    for visitor, events in by_visitor(clicks).items():
        for at, event in events:
            if not want or want[-1][0] != visitor or at - want[-1][2] > dt.timedelta(minutes=30):
                want.append([visitor, at, at, False])
            want[-1][2] = at
            want[-1][3] |= event == "purchase"
    got = ops.visits(ops.clean_clicks(click_table, DEFAULT_SETTINGS))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))
    border = [("x", START + dt.timedelta(minutes=m), "view") for m in (0, 30, 61)]
    got = ops.visits(spark.createDataFrame(border, "visitor_id string, clicked_at timestamp_ntz, event_type string"))
    assert got.count() == 2


def test_visit_test_without_spread_or_with_one_arm(spark, arm_of):
    rows = [(v, START + dt.timedelta(hours=h), "purchase" if h else "view", None, None, None) for v in arm_of for h in (0, 1)]
    row = ops.visit_test(spark.createDataFrame(rows, schemas.SHOP_CLICKS), DEFAULT_SETTINGS).first()
    assert (row.cr_a, row.cr_b, row.lift_cr, row.t, row.p_value) == (0.5, 0.5, 0.0, None, None)
    one = [x for x in rows if arm_of[x[0]] == "A"]
    row = ops.visit_test(spark.createDataFrame(one, schemas.SHOP_CLICKS), DEFAULT_SETTINGS).first()
    assert tuple(row) == (len(one), 0, None, None, None, None, None)
    assert tuple(ops.visit_test(spark.createDataFrame([], schemas.SHOP_CLICKS), DEFAULT_SETTINGS).first()) == (0, 0) + (None,) * 5


def test_exposure_curve_counts_full_days(spark):
    hours = lambda h: START + dt.timedelta(hours=h)
    arms = spark.createDataFrame([("a", "A", START), ("b", "A", START), ("c", "B", START)], "visitor_id string, group string, assigned_at timestamp_ntz")
    orders = [("1", "a", hours(-5)), ("2", "a", hours(47)), ("3", "a", hours(30)), ("4", "b", START), ("5", "c", None), ("6", "d", START), ("7", "c", hours(24 * 31))]
    got = exposure_curve(spark.createDataFrame(orders, "order_id string, visitor_id string, order_purchase_timestamp timestamp_ntz"), arms).collect()
    assert {(r.group, r.day): (r.visitors, r.conversions, r.cr) for r in got} == {
        (g, d): (2, 1 + (d > 0), (1 + (d > 0)) / 2) if g == "A" else (1, 0, 0.0) for g in "AB" for d in range(31)}


def test_adjusted_test_hand_worked(spark):
    schema = "visitor_id string, group string, revenue decimal(38,2), before decimal(38,2)"
    rows = [("1", "A", 1, 0), ("2", "A", 3, 2), ("3", "B", 2, 0), ("4", "B", 8, 2), ("5", "C", 99, 7)]
    money = lambda rows: [(v, g, Decimal(y), Decimal(x)) for v, g, y, x in rows]
    row = adjusted_rpv_test(spark.createDataFrame(money(rows), schema)).first()
    # Both arms: mean of before 1, variance 1, covariance with revenue 2.  Adjusted: 3, 1 and 4, 6.
    assert tuple(row)[:4] == (2.0, 2.0, 5.0, 3.0) and row.t == pytest.approx(3 / 2**0.5)
    flat = adjusted_rpv_test(spark.createDataFrame(money([(v, g, y, 4) for v, g, y, _ in rows]), schema)).first()
    assert tuple(flat)[:4] == (0.0, 2.0, 5.0, 3.0) and flat.t == pytest.approx(3 / 10**0.5)
    assert tuple(adjusted_rpv_test(spark.createDataFrame(money(rows[:2]), schema)).first()) == (None,) * 6
    lone = adjusted_rpv_test(spark.createDataFrame(money(rows[1:3]), schema)).first()
    assert lone.lift_rpv is not None and lone.t is None and lone.p_value is None


def test_results_as_known_equal_a_run_on_each_day(spark):
    """Made-up snapshots whose later ones change an order's customer, time or state of existence."""
    r = random.Random(9)
    customers = [(f"c{i}", f"u{i % 7}", "01000", None, r.choice(["SP", "RJ", None])) for i in range(14)]
    payments = [(f"o{i}", 1, "card", 1, Decimal(i)) for i in range(0, 40, 2)]
    day = lambda low, high: dt.datetime(2017, 7, 1) + dt.timedelta(days=r.randrange(low, high), hours=r.randrange(24))
    snaps = list({(o := f"o{r.randrange(40)}", at := day(20, 60)): (o, f"c{r.randrange(16)}", "shipped", r.choice([None, day(25, 65)]), None, None, None, at, at) for _ in range(150)}.values())
    orders = spark.createDataFrame(snaps + snaps[:9], schemas.SHOP_ORDERS)
    people, paid = spark.createDataFrame(customers, schemas.SHOP_CUSTOMERS), spark.createDataFrame(payments, schemas.ORDER_PAYMENTS)
    got = {(x.known_on, x.group): tuple(x)[2:] for x in results_as_known(orders, paid, people, DEFAULT_SETTINGS).collect()}
    days = sorted({s[-1].date() for s in snaps if s[-1] >= START})
    assert {d for d, _ in got} == set(days)
    for known_on in days[::6] + days[-1:]:
        known = spark.createDataFrame([s for s in snaps if s[-1].date() <= known_on], schemas.SHOP_ORDERS)
        run = metrics.kpis(xp.experiment_table(enrich_orders(known, paid, people), DEFAULT_SETTINGS))
        assert_same_rows(sorted((g, *map(float, v)) for (d, g), v in got.items() if d == known_on), [tuple(float(v) if i else v for i, v in enumerate(x)) for x in spark_rows(run)])
