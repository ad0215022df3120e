"""Column functions against independent values: math.erfc, published report figures, hand-worked cases."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from armature.functions import (
    critical_value,
    erfc,
    hashed_arm,
    money_text,
    normalised_label,
    normalised_status,
    percent_text,
    pooled_z,
    two_sided_p,
    wilson_bounds,
)


def test_critical_value_matches_standard_library():
    assert critical_value(0.05) == pytest.approx(1.959963984540054, abs=1e-15)
    assert critical_value(0.1) == NormalDist().inv_cdf(0.95)


def test_erfc_against_math_erfc(spark):
    xs = [i / 100.0 for i in range(0, 2601, 7)] + [1.999999, 2.0, 2.000001, 26.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r.x: r.e for r in df.select("x", erfc(F.col("x")).alias("e")).collect()}
    for x in xs:
        want = math.erfc(x)
        assert got[x] == pytest.approx(want, rel=1e-12, abs=1e-300), x


def test_erfc_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(erfc(F.col("x")).alias("e")).first().e is None


# Wilson bounds worked with Python's standard library from the published formula.
WILSON_CASES = [
    (2025, 47896, 0.0405134032, 0.0441182226),
    (2078, 48220, 0.0413177542, 0.0449433427),
    (0, 10, 0.0, 0.2775327999),
    (10, 10, 0.7224672001, 1.0),
]


@pytest.mark.parametrize("k,n,low,high", WILSON_CASES)
def test_wilson_interval(spark, k, n, low, high):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    lo, hi = wilson_bounds("k", "n")
    r = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert r.lo == pytest.approx(low, abs=1e-9)
    assert r.hi == pytest.approx(high, abs=1e-9)
    assert r.lo <= k / n <= r.hi


@pytest.mark.parametrize("k,n", [(0, 0), (3, 2), (-1, 5)])
def test_wilson_degenerate_is_null(spark, k, n):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    lo, hi = wilson_bounds("k", "n")
    r = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert r.lo is None and r.hi is None


ZTEST_CASES = [
    (2025, 47896, 2078, 48220, -0.6249832967, 0.5319820209),
    (3, 4, 2, 4, 0.7302967433, 0.4652088185),
]


@pytest.mark.parametrize("ka,na,kb,nb,z,p", ZTEST_CASES)
def test_pooled_z_and_p(spark, ka, na, kb, nb, z, p):
    df = spark.createDataFrame([(ka, na, kb, nb)], "ka long, na long, kb long, nb long")
    zc = pooled_z(F.col("ka"), F.col("na"), F.col("kb"), F.col("nb"))
    r = df.select(zc.alias("z")).select("z", two_sided_p(F.col("z")).alias("p")).first()
    assert r.z == pytest.approx(z, abs=1e-9)
    assert r.p == pytest.approx(p, abs=1e-9)
    assert r.p == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)), rel=1e-12)


def test_pooled_z_null_when_nobody_converts(spark):
    df = spark.createDataFrame([(0, 10, 0, 10)], "ka long, na long, kb long, nb long")
    assert df.select(pooled_z(F.col("ka"), F.col("na"), F.col("kb"), F.col("nb")).alias("z")).first().z is None


def test_swapping_arms_negates_z_keeps_p(spark):
    df = spark.createDataFrame([(37, 900, 52, 880)], "ka long, na long, kb long, nb long")
    ab = pooled_z(F.col("ka"), F.col("na"), F.col("kb"), F.col("nb"))
    ba = pooled_z(F.col("kb"), F.col("nb"), F.col("ka"), F.col("na"))
    r = df.select(ab.alias("ab"), ba.alias("ba")).select(
        "ab", "ba", two_sided_p(F.col("ab")).alias("pab"), two_sided_p(F.col("ba")).alias("pba")
    ).first()
    assert r.ab == pytest.approx(-r.ba, rel=1e-15)
    assert r.pab == pytest.approx(r.pba, rel=1e-15)


# Display texts of the published report, from its counts.
DISPLAY_CASES = [
    (2025 / 47896, "4.23%"),
    (2078 / 48220, "4.31%"),
    (2078 / 48220 - 2025 / 47896, "0.08%"),
    (90 / 47896, "0.19%"),
    (284 / 6257, "4.54%"),
    (0.00125, "0.12%"),
    (None, "—"),
]


@pytest.mark.parametrize("x,text", DISPLAY_CASES)
def test_percent_text(spark, x, text):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(percent_text("x").alias("t")).first().t == text


@pytest.mark.parametrize(
    "x,text",
    [(48973.2 / 6257, "£7.83"), (-0.3, "£-0.30"), (1234567.125, "£1,234,567.12"), (2.675, "£2.67"), (None, "—")],
)
def test_money_text(spark, x, text):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(money_text("x").alias("t")).first().t == text


def test_python_formatting_agrees_with_spark(spark):
    values = [0.125, 2.675, 1.005, 0.045, 123.455, -0.001, 1e-9, 99.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.x: r.t for r in df.select("x", money_text("x", "").alias("t")).collect()}
    for v in values:
        assert got[v] == f"{v:,.2f}"


def test_hashed_arm_is_reproducible_and_order_free(spark):
    ids = [f"{i:032x}" for i in range(2000)]
    df = spark.createDataFrame([(i,) for i in ids], "visitor_id string")
    a = {r.visitor_id: r.g for r in df.select("visitor_id", hashed_arm("visitor_id").alias("g")).collect()}
    b = {
        r.visitor_id: r.g
        for r in df.repartition(7).orderBy(F.rand(3)).select("visitor_id", hashed_arm("visitor_id").alias("g")).collect()
    }
    assert a == b
    import hashlib

    for i in ids[:50]:
        bucket = int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16)
        assert a[i] == ("A" if bucket < 2**31 else "B")
    share = sum(1 for g in a.values() if g == "A") / len(a)
    assert 0.45 < share < 0.55


def test_weighted_arm_boundaries(spark):
    import hashlib

    ids = [f"v{i}" for i in range(3000)]
    df = spark.createDataFrame([(i,) for i in ids], "visitor_id string")
    got = {
        r.visitor_id: r.g
        for r in df.select("visitor_id", hashed_arm("visitor_id", 7, ("A", "B", "C"), (0.2, 0.3, 0.5)).alias("g")).collect()
    }
    for i in ids:
        u = int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[i] == ("A" if u < 0.2 else "B" if u < 0.5 else "C")


def test_null_visitor_gets_no_arm(spark):
    df = spark.createDataFrame([(None,)], "visitor_id string")
    assert df.select(hashed_arm("visitor_id").alias("g")).first().g is None


def test_weights_must_sum_to_one():
    with pytest.raises(ValueError):
        hashed_arm("visitor_id", 7, ("A", "B"), (0.5, 0.6))


def test_label_and_status_normalisation(spark):
    df = spark.createDataFrame([(" b ", "Delivered "), ("", "shipped"), (None, None)], "g string, s string")
    rows = df.select(normalised_label("g").alias("g"), normalised_status("s").alias("s")).collect()
    assert [(r.g, r.s) for r in rows] == [("B", "delivered"), (None, "shipped"), (None, None)]


def test_erfc_sql_form_equals_column_form(spark):
    xs = [i / 50.0 for i in range(0, 400)] + [None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", erfc("x").alias("a"), erfc(F.col("x")).alias("b"),
                     two_sided_p("x").alias("p"), two_sided_p(F.col("x")).alias("q")).collect()
    for r in rows:
        assert r.a == r.b and r.p == r.q


def test_newcombe_interval_against_worked_values(spark):
    from armature.operators.inference import lift_interval_columns

    # Newcombe (1998), method 10, from the Wilson bounds of each arm, computed here in Python.
    def wilson(k, n, c=1.959963984540054):
        r = k / n
        center = r + c * c / (2 * n)
        half = c * math.sqrt(r * (1 - r) / n + c * c / (4 * n * n))
        d = 1 + c * c / n
        return max(0.0, min(r, (center - half) / d)), min(1.0, max(r, (center + half) / d))

    cases = [(56, 70, 48, 80), (9, 10, 3, 10), (0, 10, 2, 12)]
    df = spark.createDataFrame(cases, "ka long, na long, kb long, nb long")
    cols = lift_interval_columns("ka", "na", "kb", "nb")
    got = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    for (ka, na, kb, nb), r in zip(cases, got):
        pa, pb = ka / na, kb / nb
        la, ua = wilson(ka, na)
        lb, ub = wilson(kb, nb)
        assert r.lift_cr == pytest.approx(pb - pa)
        assert r.lift_low == pytest.approx(pb - pa - math.sqrt((pb - lb) ** 2 + (ua - pa) ** 2))
        assert r.lift_high == pytest.approx(pb - pa + math.sqrt((ub - pb) ** 2 + (pa - la) ** 2))
        assert r.lift_low <= r.lift_cr <= r.lift_high
