"""Inference over arm summaries: intervals, tests, lifts and split health.

Every test here works on tables with one row per arm, per segment or per
date (their size is bounded by those dimensions, not by visitors), except
the seeded A/A rerun and the Poisson bootstrap, which fan each visitor out
to one row per seed or replicate inside a partial aggregation, so only
per-task totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.assignment import hashed_arm
from armature.functions.stats import (
    chi_square_tail_1df,
    critical_value,
    pooled_z,
    ratio,
    two_sided_p,
    welch_t,
    wilson_bounds,
)
from armature.operators.metrics import per_visitor
from armature.sources.contract import require_columns


def with_wilson(summary: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add the Wilson score interval of the conversion rate (``cr_low``, ``cr_high``)."""
    require_columns(summary, ["conversions", "visitors"], "arm summary")
    low, high = wilson_bounds("conversions", "visitors", alpha)
    return summary.withColumns({"cr_low": low, "cr_high": high})


def _arm(group: str, col: str) -> Column:
    return F.max(F.when(F.col("group") == F.lit(group), F.col(col)))


def arm_pivot(summary: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Control and treatment side by side in one row (suffixes _a and _b); absent arms give NULL.

    Also carries ``arms``, the sorted labels of every arm, for the guards.
    """
    cols = []
    for arm, suffix in ((control, "a"), (treatment, "b")):
        for c in ("visitors", "conversions", "cr", "rpv"):
            cols.append(_arm(arm, c).alias(f"{c}_{suffix}"))
    return summary.agg(*cols, F.sort_array(F.collect_set("group")).alias("arms"))


def _exactly(arms: Column, control: str, treatment: str) -> Column:
    expected = F.array(*[F.lit(a) for a in sorted({control, treatment})])
    return F.coalesce(arms == expected, F.lit(False)) & F.lit(control != treatment)


def _both(arms: Column, control: str, treatment: str) -> Column:
    return F.coalesce(F.array_contains(arms, control) & F.array_contains(arms, treatment), F.lit(False))


def proportion_test(summary: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Pooled two-proportion z-test (control minus treatment) and CR lift (treatment minus control).

    All NULL unless the arms are exactly the two named; z and p are NULL
    unless the pooled rate lies strictly between 0 and 1.
    """
    p = arm_pivot(summary, control, treatment)
    ok = _exactly(F.col("arms"), control, treatment)
    z = F.when(ok, pooled_z(F.col("conversions_a"), F.col("visitors_a"), F.col("conversions_b"), F.col("visitors_b")))
    return p.select(
        z.alias("z"),
        F.when(ok, F.col("cr_b") - F.col("cr_a")).alias("lift_cr"),
    ).select("z", two_sided_p("z").alias("p_value"), "lift_cr")


def lift(summary: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Lifts of treatment over control in CR and RPV; NULL unless both arms exist."""
    p = arm_pivot(summary, control, treatment)
    ok = _both(F.col("arms"), control, treatment)
    return p.select(
        F.when(ok, F.col("cr_b") - F.col("cr_a")).alias("lift_cr"),
        F.when(ok, F.col("rpv_b") - F.col("rpv_a")).alias("lift_rpv"),
    )


def holm_adjust(tests: DataFrame, p_col: str = "p_value", order_key: str = "segment") -> DataFrame:
    """Holm (1979) step-down adjusted p-values as ``p_holm``.

    The tests table has one row per hypothesis, so the global ordering runs
    over a table bounded by the number of tests.
    """
    p = F.col(p_col)
    m = F.count(p).over(Window.partitionBy(F.lit(1)))
    ordered = Window.partitionBy(F.lit(1)).orderBy(p.asc_nulls_last(), F.col(order_key))
    i = F.row_number().over(ordered)
    step = tests.withColumn("_m", m).withColumn("_i", i).withColumn(
        "_adj", F.least(F.lit(1.0), (F.col("_m") - F.col("_i") + 1).cast("double") * p)
    )
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return step.withColumn("p_holm", F.when(p.isNotNull(), F.max("_adj").over(running))).drop("_m", "_i", "_adj")


def segment_tests(segments: DataFrame, control: str = "A", treatment: str = "B", alpha: float = 0.05) -> DataFrame:
    """Per-segment z-tests of control versus treatment with Holm correction across segments."""
    require_columns(segments, ["segment", "group", "visitors", "conversions", "cr"], "segment summary")
    per_seg = (
        segments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            _arm(control, "visitors").alias("n_a"),
            _arm(control, "conversions").alias("k_a"),
            _arm(control, "cr").alias("cr_a"),
            _arm(treatment, "visitors").alias("n_b"),
            _arm(treatment, "conversions").alias("k_b"),
            _arm(treatment, "cr").alias("cr_b"),
        )
        .where(F.col("n_a").isNotNull() & F.col("n_b").isNotNull())
    )
    tests = per_seg.select(
        "segment",
        pooled_z(F.col("k_a"), F.col("n_a"), F.col("k_b"), F.col("n_b")).alias("z"),
        (F.col("cr_b") - F.col("cr_a")).alias("lift_cr"),
    ).withColumn("p_value", two_sided_p("z"))
    return holm_adjust(tests).select(
        "segment",
        "z",
        "p_value",
        "lift_cr",
        "p_holm",
        F.when(F.col("p_holm").isNotNull(), F.col("p_holm") < F.lit(alpha)).alias("significant"),
    )


def welch_rpv_test(ab: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Large-sample test of the RPV difference, one revenue value per distinct visitor."""
    pv = per_visitor(ab).where(F.col("group").isin(control, treatment))
    stats = pv.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("revenue").cast("double")).alias("mean"),
        F.var_samp(F.col("revenue").cast("double")).alias("var"),
    )
    one = stats.agg(
        *[_arm(a, c).alias(f"{c}_{s}") for a, s in ((control, "a"), (treatment, "b")) for c in ("n", "mean", "var")],
        F.collect_set("group").alias("arms"),
    )
    ok = F.coalesce(F.size("arms") == 2, F.lit(False))
    t = F.when(ok, welch_t(F.col("mean_a"), F.col("var_a"), F.col("n_a"), F.col("mean_b"), F.col("var_b"), F.col("n_b")))
    return one.select(
        F.when(ok, F.col("mean_a")).alias("mean_a"),
        F.when(ok, F.col("mean_b")).alias("mean_b"),
        F.when(ok, F.col("mean_b") - F.col("mean_a")).alias("lift_rpv"),
        t.alias("t"),
    ).withColumn("p_value", two_sided_p("t"))


def adjusted_rpv_test(visitors: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Test of the RPV difference, adjusted for what each visitor spent before (CUPED; Deng et al., 2013).

    ``visitors`` has one row per visitor with group, revenue and ``before``.
    Earlier spending explains part of the revenue and can't depend on the arm,
    so taking that part off narrows the error and leaves the lift.  All comes
    from the moments of both columns per arm, in one pass.
    """
    y, x = F.col("revenue").cast("double"), F.col("before").cast("double")
    arms = {"a": control, "b": treatment}
    in_arm = lambda s, c: F.when(F.col("group") == arms[s], c)
    moments = visitors.where(F.col("group").isin(control, treatment)).agg(
        F.covar_pop(x, y).alias("xy"), F.var_pop(x).alias("xx"), F.avg(x).alias("x"),
        *(m.alias(f"{name}_{s}") for s in arms for name, m in {
            "n": F.count(in_arm(s, y)), "y": F.avg(in_arm(s, y)), "x": F.avg(in_arm(s, x)), "yy": F.var_samp(in_arm(s, y)),
            "xx": F.var_samp(in_arm(s, x)), "xy": F.covar_samp(in_arm(s, x), in_arm(s, y))}.items()))
    theta = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).otherwise(0.0))
    mean = lambda s: F.col(f"y_{s}") - F.col("theta") * (F.col(f"x_{s}") - F.col("x"))
    var = lambda s: F.col(f"yy_{s}") - 2 * F.col("theta") * F.col(f"xy_{s}") + F.col("theta") * F.col("theta") * F.col(f"xx_{s}")
    adjusted = moments.withColumn("theta", theta).withColumns({f"{k}_{s}": f(s) for s in arms for k, f in (("mean", mean), ("var", var))})
    t = welch_t(F.col("mean_a"), F.col("var_a"), F.col("n_a"), F.col("mean_b"), F.col("var_b"), F.col("n_b"))
    return adjusted.select(
        "theta", "mean_a", "mean_b", (F.col("mean_b") - F.col("mean_a")).alias("lift_rpv"), t.alias("t")
    ).withColumn("p_value", two_sided_p("t"))


def sample_ratio(summary: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Chi-square test of the two arms' sizes against an even split."""
    p = arm_pivot(summary, control, treatment)
    va = F.coalesce(F.col("visitors_a"), F.lit(0)).cast("bigint")
    vb = F.coalesce(F.col("visitors_b"), F.lit(0)).cast("bigint")
    out = p.select(va.alias("visitors_a"), vb.alias("visitors_b"))
    e = (F.col("visitors_a") + F.col("visitors_b")).cast("double") / 2.0
    chi = F.when(
        e > 0,
        (F.pow(F.col("visitors_a") - e, 2) + F.pow(F.col("visitors_b") - e, 2)) / e,
    )
    return out.withColumn("chi_square", chi).withColumn("p_value", chi_square_tail_1df("chi_square"))


def cumulative_test(daily: DataFrame, summary: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """The control-versus-treatment z-test as of each conversion date.

    Arm sizes and the exact-two-arms guard come from the one-row pivot of
    the arm summary as scalar subqueries; the running sums run over one row
    per date.
    """
    p = arm_pivot(summary, control, treatment)
    n_a = p.select("visitors_a").scalar()
    n_b = p.select("visitors_b").scalar()
    ok = p.select(_exactly(F.col("arms"), control, treatment)).scalar()
    per_date = daily.groupBy("date").agg(
        F.sum(F.when(F.col("group") == control, F.col("conversions"))).alias("d_a"),
        F.sum(F.when(F.col("group") == treatment, F.col("conversions"))).alias("d_b"),
    )
    w = Window.partitionBy(F.lit(1)).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = per_date.select(
        "date",
        F.sum(F.coalesce(F.col("d_a"), F.lit(0))).over(w).alias("k_a"),
        F.sum(F.coalesce(F.col("d_b"), F.lit(0))).over(w).alias("k_b"),
    )
    z = F.when(ok, pooled_z(F.col("k_a"), n_a, F.col("k_b"), n_b))
    lift_cr = F.when(ok, ratio(F.col("k_b"), n_b) - ratio(F.col("k_a"), n_a))
    return run.select("date", z.alias("z"), lift_cr.alias("lift_cr")).select(
        "date", "z", two_sided_p("z").alias("p_value"), "lift_cr"
    )


def _spread_visitors(outcomes: DataFrame) -> DataFrame:
    """Visitors dealt evenly to all shuffle partitions.

    A fan-out costs many hashes per visitor, which few bytes don't show;
    an explicit number of partitions keeps Spark from merging them by size.
    """
    parts = int(outcomes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return outcomes.repartition(parts, "visitor_id")


def seeded_aa_tests(
    outcomes: DataFrame,
    seeds: Sequence[int] = tuple(range(1, 101)),
    control: str = "A",
    treatment: str = "B",
) -> DataFrame:
    """Re-split the population under each seed and run the conversion z-test.

    ``outcomes`` has one row per visitor with ``conversions`` and
    ``n_rows`` (see ``visitor_outcomes``).  Each visitor fans out to one
    row per seed inside the partial aggregation; only (seed, arm) totals are
    shuffled.
    """
    seeds = list(seeds)
    rows = _spread_visitors(outcomes).select(
        "visitor_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("conversions") > 0).cast("long").alias("converted"),
        F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"),
    )
    arm = hashed_arm(F.col("visitor_id"), F.col("seed"), (control, treatment), (0.5, 0.5))
    per_arm = rows.withColumn("group", arm).groupBy("seed", "group").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum(F.col("converted") * F.col("n_rows")).alias("conversions"),
    )
    per_seed = per_arm.groupBy("seed").agg(
        F.coalesce(_arm(control, "visitors"), F.lit(0)).cast("bigint").alias("visitors_a"),
        F.coalesce(_arm(treatment, "visitors"), F.lit(0)).cast("bigint").alias("visitors_b"),
        F.coalesce(_arm(control, "conversions"), F.lit(0)).cast("bigint").alias("conversions_a"),
        F.coalesce(_arm(treatment, "conversions"), F.lit(0)).cast("bigint").alias("conversions_b"),
    )
    z = pooled_z(F.col("conversions_a"), F.col("visitors_a"), F.col("conversions_b"), F.col("visitors_b"))
    return per_seed.select(
        F.col("seed").cast("int").alias("seed"),
        "visitors_a",
        "visitors_b",
        "conversions_a",
        "conversions_b",
        z.alias("z"),
    ).withColumn("p_value", two_sided_p("z"))


def _poisson_one_weight(u: Column, max_k: int = 16) -> Column:
    """Poisson(1) draw from a uniform ``u`` by inverting the CDF."""
    cdf, term, total = [], math.exp(-1.0), 0.0
    for k in range(max_k):
        total += term
        cdf.append(total)
        term /= k + 1
    return sum((u > F.lit(c)).cast("long") for c in cdf)


def poisson_bootstrap_rpv(
    outcomes: DataFrame,
    replicates: int = 200,
    seed: int = 7,
    alpha: float = 0.05,
    control: str = "A",
    treatment: str = "B",
) -> DataFrame:
    """Percentile bootstrap interval of RPV per arm and of the RPV lift.

    Poisson bootstrap: in each replicate every visitor gets an independent
    Poisson(1) weight drawn from a hash of (seed, replicate, visitor), so the
    resampling is reproducible and shuffles each visitor once at most.
    ``outcomes`` has one row per visitor with ``group``, ``revenue`` and
    ``n_rows``.  Rows: label (control, treatment, ``lift``), the point
    estimate, interval bounds and the number of replicates.
    """
    base = outcomes.where(F.col("group").isin(control, treatment)).select(
        "visitor_id",
        "group",
        (F.col("revenue").cast("double") * F.col("n_rows").cast("double")).alias("row_revenue"),
    )
    point = base.groupBy("group").agg((F.sum("row_revenue") / F.count(F.lit(1))).alias("rpv"))
    fan = _spread_visitors(base).select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("rep"))
    u = F.shiftrightunsigned(F.xxhash64("visitor_id", F.lit(seed), "rep"), 32) / F.lit(float(1 << 32))
    weighted = fan.withColumn("w", _poisson_one_weight(u))
    per_rep = weighted.groupBy("rep", "group").agg(
        (F.sum(F.col("w") * F.col("row_revenue")) / F.sum("w").cast("double")).alias("rpv")
    )
    lift_rep = per_rep.groupBy("rep").agg(
        (_arm(treatment, "rpv") - _arm(control, "rpv")).alias("rpv")
    ).withColumn("group", F.lit("lift"))
    lo, hi = alpha / 2.0, 1.0 - alpha / 2.0
    bounds = (
        per_rep.unionByName(lift_rep.select("rep", "group", "rpv"))
        .groupBy("group")
        .agg(
            F.percentile("rpv", F.array(F.lit(lo), F.lit(hi))).alias("_b"),
            F.count("rpv").alias("replicates"),
        )
    )
    point_lift = point.agg(
        (_arm(treatment, "rpv") - _arm(control, "rpv")).alias("rpv")
    ).withColumn("group", F.lit("lift"))
    points = point.unionByName(point_lift.select("group", "rpv"))
    return points.join(bounds, "group", "left").select(
        F.col("group").alias("label"),
        F.col("rpv").alias("rpv"),
        F.col("_b")[0].alias("rpv_low"),
        F.col("_b")[1].alias("rpv_high"),
        F.coalesce(F.col("replicates"), F.lit(0)).cast("bigint").alias("replicates"),
    )


def segment_sample_ratio(segments: DataFrame, control: str = "A", treatment: str = "B") -> DataFrame:
    """Per-segment chi-square of the two arms' visitor counts against an even split.

    A skewed segment points at assignment or logging problems local to it.
    One row per non-NULL segment; an arm absent from a segment counts 0.
    """
    per_seg = (
        segments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.coalesce(_arm(control, "visitors"), F.lit(0)).cast("bigint").alias("visitors_a"),
            F.coalesce(_arm(treatment, "visitors"), F.lit(0)).cast("bigint").alias("visitors_b"),
        )
    )
    e = (F.col("visitors_a") + F.col("visitors_b")).cast("double") / 2.0
    chi = F.when(e > 0, (F.pow(F.col("visitors_a") - e, 2) + F.pow(F.col("visitors_b") - e, 2)) / e)
    return per_seg.withColumn("chi_square", chi).withColumn("p_value", chi_square_tail_1df("chi_square"))


def cumulative_intervals(cumulative: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Running conversion rate per arm with its Wilson interval as of each date."""
    low, high = wilson_bounds("cum_conversions", "visitors", alpha)
    return cumulative.select(
        "date", "group", "cum_conversions", "visitors", "cum_cr", low.alias("cum_cr_low"), high.alias("cum_cr_high")
    )


def segment_welch_tests(ab: DataFrame, control: str = "A", treatment: str = "B", alpha: float = 0.05) -> DataFrame:
    """Per-segment large-sample test of the RPV difference, Holm-corrected across segments.

    Each visitor contributes its revenue once per segment row it has.
    """
    pv = (
        ab.where(F.col("segment").isNotNull() & F.col("group").isin(control, treatment))
        .groupBy("segment", "group", "visitor_id")
        .agg(F.max(F.col("revenue").cast("double")).alias("revenue"))
    )
    stats = pv.groupBy("segment", "group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("revenue").alias("mean"),
        F.var_samp("revenue").alias("var"),
    )
    per_seg = stats.groupBy("segment").agg(
        *[_arm(a, c).alias(f"{c}_{s}") for a, s in ((control, "a"), (treatment, "b")) for c in ("n", "mean", "var")]
    ).where(F.col("n_a").isNotNull() & F.col("n_b").isNotNull())
    t = welch_t(F.col("mean_a"), F.col("var_a"), F.col("n_a"), F.col("mean_b"), F.col("var_b"), F.col("n_b"))
    tests = per_seg.select(
        "segment",
        "mean_a",
        "mean_b",
        (F.col("mean_b") - F.col("mean_a")).alias("lift_rpv"),
        t.alias("t"),
    ).withColumn("p_value", two_sided_p("t"))
    return holm_adjust(tests).withColumn(
        "significant", F.when(F.col("p_holm").isNotNull(), F.col("p_holm") < F.lit(alpha))
    )


def lift_interval_columns(k_a: str, n_a: str, k_b: str, n_b: str, alpha: float = 0.05) -> dict[str, Column]:
    """CR lift (treatment minus control) and its Newcombe (1998) hybrid score interval.

    Built from each arm's Wilson bounds (l, u) around its rate p:
    ``lift - sqrt((p_b - l_b)^2 + (u_a - p_a)^2)`` to
    ``lift + sqrt((u_b - p_b)^2 + (p_a - l_a)^2)``.  NULL when either arm's
    interval is undefined.
    """
    la, ua = wilson_bounds(k_a, n_a, alpha)
    lb, ub = wilson_bounds(k_b, n_b, alpha)
    pa, pb = ratio(k_a, n_a), ratio(k_b, n_b)
    lift_cr = pb - pa
    low = lift_cr - F.sqrt(F.pow(pb - lb, 2) + F.pow(ua - pa, 2))
    high = lift_cr + F.sqrt(F.pow(ub - pb, 2) + F.pow(pa - la, 2))
    return {"lift_cr": lift_cr, "lift_low": low, "lift_high": high}


def segment_lift_intervals(segments: DataFrame, control: str = "A", treatment: str = "B",
                           alpha: float = 0.05) -> DataFrame:
    """Per segment with both arms: CR of each arm, the lift and its Newcombe interval."""
    per_seg = (
        segments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            _arm(control, "conversions").alias("k_a"),
            _arm(control, "visitors").alias("n_a"),
            _arm(treatment, "conversions").alias("k_b"),
            _arm(treatment, "visitors").alias("n_b"),
        )
        .where(F.col("n_a").isNotNull() & F.col("n_b").isNotNull())
    )
    cols = lift_interval_columns("k_a", "n_a", "k_b", "n_b", alpha)
    return per_seg.select(
        "segment",
        ratio("k_a", "n_a").alias("cr_a"),
        ratio("k_b", "n_b").alias("cr_b"),
        cols["lift_cr"].alias("lift_cr"),
        cols["lift_low"].alias("lift_low"),
        cols["lift_high"].alias("lift_high"),
    )


def lift_interval(summary: DataFrame, control: str = "A", treatment: str = "B", alpha: float = 0.05) -> DataFrame:
    """One row: the CR lift of treatment over control and its Newcombe interval; NULL unless both arms exist."""
    p = arm_pivot(summary, control, treatment)
    ok = _both(F.col("arms"), control, treatment)
    cols = lift_interval_columns("conversions_a", "visitors_a", "conversions_b", "visitors_b", alpha)
    return p.select(*[F.when(ok, c).alias(n) for n, c in cols.items()])


def rpv_lift_interval(ab: DataFrame, control: str = "A", treatment: str = "B", alpha: float = 0.05) -> DataFrame:
    """One row: the RPV lift of treatment over control with its large-sample interval.

    ``lift +/- c * sqrt(var_a/n_a + var_b/n_b)`` over one revenue value per
    distinct visitor (the Welch statistic's standard error); NULL unless
    both arms exist, bounds NULL when the error is undefined.
    """
    c = critical_value(alpha)
    pv = per_visitor(ab).where(F.col("group").isin(control, treatment))
    stats = pv.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("revenue").cast("double")).alias("mean"),
        F.var_samp(F.col("revenue").cast("double")).alias("var"),
    )
    one = stats.agg(
        *[_arm(a, col).alias(f"{col}_{sfx}") for a, sfx in ((control, "a"), (treatment, "b"))
          for col in ("n", "mean", "var")],
        F.collect_set("group").alias("arms"),
    )
    ok = F.coalesce(F.size("arms") == 2, F.lit(False))
    se = F.sqrt(F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b"))
    lift_rpv = F.col("mean_b") - F.col("mean_a")
    return one.select(
        F.when(ok, lift_rpv).alias("lift_rpv"),
        F.when(ok, lift_rpv - F.lit(c) * se).alias("lift_low"),
        F.when(ok, lift_rpv + F.lit(c) * se).alias("lift_high"),
    )


def cumulative_lift_intervals(daily: DataFrame, summary: DataFrame, control: str = "A", treatment: str = "B",
                              alpha: float = 0.05) -> DataFrame:
    """The CR lift as of each conversion date with its Newcombe interval.

    Conversions accumulate over dates; denominators are the arms' whole
    populations (scalar subqueries of the one-row arm pivot).  All NULL
    unless both arms exist.
    """
    p = arm_pivot(summary, control, treatment)
    ok = p.select(_both(F.col("arms"), control, treatment)).scalar()
    per_date = daily.groupBy("date").agg(
        F.sum(F.when(F.col("group") == control, F.col("conversions"))).alias("d_a"),
        F.sum(F.when(F.col("group") == treatment, F.col("conversions"))).alias("d_b"),
    )
    w = Window.partitionBy(F.lit(1)).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = per_date.select(
        "date",
        F.sum(F.coalesce(F.col("d_a"), F.lit(0))).over(w).alias("k_a"),
        F.sum(F.coalesce(F.col("d_b"), F.lit(0))).over(w).alias("k_b"),
        p.select("visitors_a").scalar().alias("n_a"),
        p.select("visitors_b").scalar().alias("n_b"),
    )
    cols = lift_interval_columns("k_a", "n_a", "k_b", "n_b", alpha)
    return run.select("date", *[F.when(ok, c).alias(n) for n, c in cols.items()])
