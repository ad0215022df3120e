"""Queries without DuckDB SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import math

import pytest

from armature.operators import experiment as xp
from armature.operators import metrics
from armature.plans import analysis, common, report
from armature.settings import ExperimentSettings


@pytest.fixture(scope="module")
def ab_rows(spark):
    from conftest import data_root

    tables = f"{data_root()}/sf0.01"
    return tables, common.experiment_rows(spark, tables).collect()


def test_monthly_windows_equal_single_window_runs(spark, ab_rows):
    tables, _ = ab_rows
    monthly = {(r.month.isoformat(), r.group): r for r in analysis.monthly_window_kpis(spark, tables).collect()}
    assert len({m for m, _ in monthly}) == 25
    enriched = common.enriched(spark, tables)
    for start, end in [("2017-11-01", "2017-11-30"), ("2016-09-01", "2016-09-30"), ("2018-02-01", "2018-02-28")]:
        settings = ExperimentSettings(start=f"{start} 00:00:00", end=f"{end} 00:00:00")
        for r in metrics.kpis(xp.experiment_table(enriched, settings)).collect():
            m = monthly[(start, r.group)]
            assert (m.visitors, m.conversions, m.revenue) == (r.visitors, r.conversions, r.revenue)
            assert m.cr == pytest.approx(r.cr) and m.rpv == pytest.approx(r.rpv)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approximate_visitors_within_five_percent(spark, folder):
    from conftest import data_root

    tables = f"{data_root()}/{folder}"
    rows = common.experiment_rows(spark, tables)
    for query, by in ((analysis.approx_arm_visitors, ["group"]), (analysis.approx_segment_visitors, ["segment", "group"])):
        exact = {tuple(r[c] for c in by): r for r in metrics.kpis(rows, by).collect()}
        got = query(spark, tables).collect()
        assert {tuple(r[c] for c in by) for r in got} == set(exact)
        for r in got:
            cell = exact[tuple(r[c] for c in by)]
            assert abs(r.visitors_est - cell.visitors) <= 0.05 * cell.visitors and r.conversions == cell.conversions


def test_revenue_quantiles_rank_within_one_percent(spark, ab_rows):
    tables, rows = ab_rows
    values = {}
    for r in {(x.visitor_id, x.group, x.revenue) for x in rows if x.converted == 1}:
        values.setdefault(r[1], []).append(float(r[2]))
    for r in analysis.revenue_quantiles_by_arm(spark, tables).collect():
        vals = sorted(values[r.group])
        n = len(vals)
        assert r.converters == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{got} is not an observed value"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_bootstrap_interval_brackets_point_estimate(spark, ab_rows):
    tables, rows = ab_rows
    got = {r.label: r for r in analysis.bootstrap_rpv_interval(spark, tables).collect()}
    assert set(got) == {"A", "B", "lift"}
    for arm in ("A", "B"):
        arm_rows = [r for r in rows if r.group == arm]
        rpv = sum(float(r.revenue) for r in arm_rows) / len({r.visitor_id for r in arm_rows})
        assert got[arm].rpv == pytest.approx(rpv, rel=1e-9)
        assert got[arm].rpv_low < rpv < got[arm].rpv_high
        assert got[arm].replicates == 200
    assert got["lift"].rpv == pytest.approx(got["B"].rpv - got["A"].rpv)
    assert got["lift"].rpv_low < got["lift"].rpv < got["lift"].rpv_high
    again = {r.label: r for r in analysis.bootstrap_rpv_interval(spark, tables).collect()}
    assert again["lift"].rpv_low == pytest.approx(got["lift"].rpv_low)


def _pct(x):
    return "—" if x is None else f"{100.0 * x:.2f}%"


def _money(x):
    return "—" if x is None else f"£{x:,.2f}"


def test_display_tables_match_python_formatting(spark, ab_rows):
    tables, _ = ab_rows
    summary = {r.group: r for r in analysis.arm_kpis(spark, tables).collect()}
    for r in report.groups_display(spark, tables).collect():
        assert (r.cr, r.rpv) == (_pct(summary[r.group].cr), _money(summary[r.group].rpv))
    head = {r.label: r for r in report.headline(spark, tables).collect()}
    a, b = summary["A"], summary["B"]
    assert head["A"].text == f"Visitors {a.visitors:,}, CR {_pct(a.cr)}, RPV {_money(a.rpv)}"
    assert head["lift"].text == f"CR {_pct(b.cr - a.cr)} | RPV {_money(b.rpv - a.rpv)}"
    daily = {(r.date, r.group): r for r in analysis.daily_kpis(spark, tables).collect()}
    shown = report.daily_display(spark, tables).collect()
    assert len({r.date for r in shown}) == min(14, len({d for d, _ in daily}))
    for r in shown:
        assert r.cr_day == _pct(daily[(r.date, r.group)].cr_day)
    segs = report.segments_display(spark, tables).collect()
    top = {r.rank: r for r in report.top_segments(spark, tables).collect()}
    assert [r.rank for r in segs] == sorted(top)
    for r in segs:
        assert (r.cr, r.rpv) == (_pct(top[r.rank].cr), _money(top[r.rank].rpv))


def test_aa_seed_seven_equals_the_experiment_test(spark, ab_rows):
    tables, _ = ab_rows
    seven = [r for r in analysis.aa_false_positive_rate(spark, tables).collect() if r.seed == 7][0]
    test = analysis.conversion_ztest(spark, tables).first()
    assert seven.z == pytest.approx(test.z, rel=1e-12)
    assert seven.p_value == pytest.approx(test.p_value, rel=1e-12)
