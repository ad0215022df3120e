"""Invariants that must hold for any input: order independence, totals that add up, interval sanity."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armature.functions import pooled_z, two_sided_p, wilson_bounds
from armature.operators import experiment as xp
from armature.operators import metrics
from armature.operators.ingest import enrich_orders
from armature.settings import ExperimentSettings
from armature.sources.tables import read_raw
from conftest import data_root

SETTINGS = ExperimentSettings()


@pytest.fixture(scope="module")
def raw(spark):
    tables = f"{data_root()}/sf0.01"
    return tuple(read_raw(spark, tables, n) for n in ("shop_orders", "order_payments", "shop_customers"))


def _arms(df):
    return {r.visitor_id: r.group for r in df.select("visitor_id", "group").distinct().collect()}


def test_results_ignore_input_order_and_partitioning(spark, raw):
    orders, payments, customers = raw
    base = xp.experiment_table(enrich_orders(orders, payments, customers), SETTINGS)
    shuffled = xp.experiment_table(
        enrich_orders(orders.orderBy(F.rand(11)).repartition(5), payments.repartition(3), customers.orderBy(F.rand(5))),
        SETTINGS,
    )
    assert sorted(map(tuple, metrics.kpis(base).collect())) == sorted(map(tuple, metrics.kpis(shuffled).collect()))
    assert _arms(base) == _arms(shuffled)


def test_appended_orders_do_not_move_existing_visitors(spark, raw):
    orders, payments, customers = raw
    cutoff = F.lit("2018-01-01 00:00:00").cast("timestamp_ntz")
    early = orders.where(F.col("order_purchase_timestamp") < cutoff)
    before = _arms(xp.experiment_table(enrich_orders(early, payments, customers), SETTINGS))
    after = _arms(xp.experiment_table(enrich_orders(orders, payments, customers), SETTINGS))
    assert before and all(after[v] == g for v, g in before.items())


def test_daily_and_segment_totals_add_up(spark, raw):
    orders, payments, customers = raw
    ab = xp.experiment_table(enrich_orders(orders, payments, customers), SETTINGS, one_segment=True)
    arms = {r.group: r for r in metrics.kpis(ab).collect()}
    daily = {
        r.group: r
        for r in metrics.daily_kpis(ab).groupBy("group").agg(
            F.sum("conversions").alias("c"), F.sum("revenue").alias("rev"), F.sum("cr_day").alias("cr")
        ).collect()
    }
    segs = {
        r.group: r
        for r in ab.where(F.col("segment").isNotNull()).groupBy("group").agg(F.sum("converted").alias("c")).collect()
    }
    nulls = {r.group: r.c for r in ab.where(F.col("segment").isNull()).groupBy("group").agg(F.sum("converted").alias("c")).collect()}
    for g, r in arms.items():
        assert daily[g].c == r.conversions
        assert daily[g].rev == r.revenue
        assert daily[g].cr == pytest.approx(r.cr)
        assert segs[g].c + nulls.get(g, 0) == r.conversions


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=60))
def test_interval_contains_rate_and_stays_in_unit_range(spark, pairs):
    rows = [(min(k, n), n) for k, n in pairs]
    df = spark.createDataFrame(rows, "k long, n long")
    lo, hi = wilson_bounds("k", "n")
    for r in df.select("k", "n", lo.alias("lo"), hi.alias("hi")).collect():
        if r.n == 0:
            assert r.lo is None and r.hi is None
        else:
            assert 0.0 <= r.lo <= r.k / r.n <= r.hi <= 1.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 900), st.integers(1, 900), st.integers(0, 900), st.integers(1, 900)),
                min_size=1, max_size=40))
def test_swapping_arms_negates_z(spark, cases):
    rows = [(min(ka, na), na, min(kb, nb), nb) for ka, na, kb, nb in cases]
    df = spark.createDataFrame(rows, "ka long, na long, kb long, nb long")
    ab = pooled_z(F.col("ka"), F.col("na"), F.col("kb"), F.col("nb"))
    ba = pooled_z(F.col("kb"), F.col("nb"), F.col("ka"), F.col("na"))
    out = df.select("*", ab.alias("ab"), ba.alias("ba"), two_sided_p(ab).alias("p"), two_sided_p(ba).alias("q"))
    for r in out.collect():
        q = (r.ka + r.kb) / (r.na + r.nb)
        if not 0 < q < 1:
            assert r.ab is None and r.ba is None
            continue
        want = (r.ka / r.na - r.kb / r.nb) / math.sqrt(q * (1 - q) * (1 / r.na + 1 / r.nb))
        assert r.ab == pytest.approx(want, rel=1e-12, abs=1e-12)
        assert r.ba == pytest.approx(-r.ab, rel=1e-12, abs=1e-12)
        assert r.p == pytest.approx(r.q, rel=1e-12)
        assert r.p == pytest.approx(math.erfc(abs(want) / math.sqrt(2)), rel=1e-9, abs=1e-300)
