"""Analysis queries: arm, segment and daily KPIs, intervals, tests and split health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions.text import FULFILLED_STATUSES
from armature.operators import experiment as xp
from armature.operators import inference, metrics
from armature.plans.common import (
    ARM_KPIS_CTES,
    EXPERIMENT_CTES,
    arm_summary,
    enriched,
    erfc_sql,
    experiment_rows,
    kpis_select_sql,
    p_value_sql,
    pooled_z_sql,
    wilson_sql,
)
from armature.plans.experiment import GIVEN_ARMS_CTE, THREE_ARMS
from armature.settings import DEFAULT_SETTINGS, ExperimentSettings


def arm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, conversions, revenue, conversion rate and revenue per visitor per arm."""
    return arm_summary(spark, tables_dir)


ARM_KPIS_SQL = ARM_KPIS_CTES + "\nSELECT * FROM arm_kpis"


def arm_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm summary with the 95% Wilson interval of the conversion rate."""
    return inference.with_wilson(arm_summary(spark, tables_dir), DEFAULT_SETTINGS.alpha)


_LOW, _HIGH = wilson_sql("conversions", "visitors")
ARM_INTERVALS_SELECT = f"SELECT *, {_LOW} AS cr_low, {_HIGH} AS cr_high FROM arm_kpis"
ARM_INTERVALS_SQL = ARM_KPIS_CTES + "\n" + ARM_INTERVALS_SELECT


def segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm KPIs per state and arm; rows with a NULL state are left out."""
    return metrics.kpis(experiment_rows(spark, tables_dir), ("segment", "group"))


SEGMENT_KPIS_SQL = EXPERIMENT_CTES + "\n" + kpis_select_sql("ab", 'segment, "group"')


def conversion_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-proportion z-test of A versus B with the CR lift of B over A."""
    return inference.proportion_test(arm_summary(spark, tables_dir))


def _ztest_sql(kpi_cte_sql: str) -> str:
    z = pooled_z_sql("ka", "na", "kb", "nb")
    return (
        kpi_cte_sql
        + f""",
arm_side AS (
    SELECT max(CASE WHEN "group" = 'A' THEN conversions END) AS ka, max(CASE WHEN "group" = 'A' THEN visitors END) AS na,
           max(CASE WHEN "group" = 'B' THEN conversions END) AS kb, max(CASE WHEN "group" = 'B' THEN visitors END) AS nb,
           max(CASE WHEN "group" = 'A' THEN cr END) AS cra, max(CASE WHEN "group" = 'B' THEN cr END) AS crb,
           list_sort(list(DISTINCT "group")) = ['A', 'B'] AS ok
    FROM arm_kpis
),
tested AS (SELECT CASE WHEN ok THEN {z} END AS z, CASE WHEN ok THEN crb - cra END AS lift_cr FROM arm_side)
SELECT z, {p_value_sql('z')} AS p_value, lift_cr FROM tested"""
    )


CONVERSION_ZTEST_SQL = _ztest_sql(ARM_KPIS_CTES)


def ztest_three_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z-test guard: with a third arm (A, B, C at 0.2, 0.3, 0.5) nothing is computed."""
    return inference.proportion_test(arm_summary(spark, tables_dir, THREE_ARMS))


ZTEST_THREE_ARMS_SQL = "SELECT NULL::DOUBLE AS z, NULL::DOUBLE AS p_value, NULL::DOUBLE AS lift_cr"


def arm_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifts of B over A in conversion rate and revenue per visitor."""
    return inference.lift(arm_summary(spark, tables_dir))


ARM_LIFT_SQL = (
    ARM_KPIS_CTES
    + """
SELECT CASE WHEN ok THEN crb - cra END AS lift_cr, CASE WHEN ok THEN rpvb - rpva END AS lift_rpv FROM (
    SELECT max(CASE WHEN "group" = 'A' THEN cr END) AS cra, max(CASE WHEN "group" = 'B' THEN cr END) AS crb,
           max(CASE WHEN "group" = 'A' THEN rpv END) AS rpva, max(CASE WHEN "group" = 'B' THEN rpv END) AS rpvb,
           bool_or("group" = 'A') AND bool_or("group" = 'B') AS ok
    FROM arm_kpis)"""
)


def arm_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arms A and B side by side in one row."""
    return inference.arm_pivot(arm_summary(spark, tables_dir)).drop("arms")


ARM_PIVOT_SQL = (
    ARM_KPIS_CTES
    + "\nSELECT "
    + ", ".join(
        f"max(CASE WHEN \"group\" = '{g}' THEN {c} END) AS {c}_{s}"
        for g, s in (("A", "a"), ("B", "b"))
        for c in ("visitors", "conversions", "cr", "rpv")
    )
    + " FROM arm_kpis"
)


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions and revenue per first-conversion date and arm, over the arm's population."""
    ab = experiment_rows(spark, tables_dir)
    return metrics.daily_kpis(ab)


DAILY_KPIS_CTES = (
    ARM_KPIS_CTES
    + """,
daily AS (
    SELECT d.date, d."group", d.conversions, d.revenue, k.visitors, d.conversions::DOUBLE / nullif(k.visitors, 0) AS cr_day
    FROM (SELECT CAST(converted_at AS DATE) AS date, "group", sum(converted)::BIGINT AS conversions,
                 CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
          FROM ab WHERE converted_at IS NOT NULL GROUP BY 1, 2) d
    LEFT JOIN arm_kpis k ON d."group" = k."group"
)"""
)
DAILY_KPIS_SQL = DAILY_KPIS_CTES + "\nSELECT * FROM daily"


def experiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, converters and the mean conversion flag of the experiment table."""
    return metrics.totals(experiment_rows(spark, tables_dir))


EXPERIMENT_TOTALS_SQL = (
    EXPERIMENT_CTES
    + """
SELECT count(*)::BIGINT AS n_rows, coalesce(sum(converted), 0)::BIGINT AS converters,
       avg(converted::DOUBLE) AS conversion_share FROM ab"""
)


def given_arm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm summary and Wilson intervals for the arms recorded in the assignment log."""
    return inference.with_wilson(metrics.kpis(experiment_rows(spark, tables_dir, given=True)))


GIVEN_ARM_KPIS_SQL = (
    EXPERIMENT_CTES
    + ","
    + GIVEN_ARMS_CTE
    + """,
ab_given AS (
    SELECT ab.visitor_id, g."group", ab.segment, ab.converted, ab.revenue
    FROM ab JOIN given_arms g ON ab.visitor_id = g.visitor_id
),
arm_kpis AS ("""
    + kpis_select_sql("ab_given", '"group"')
    + ")\n"
    + ARM_INTERVALS_SELECT
)


def one_segment_arm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm and segment KPIs with one segment per person, plus arm totals (segment NULL)."""
    ab = experiment_rows(spark, tables_dir, one_segment=True)
    cells = metrics.kpis(ab, ("segment", "group"))
    arms = metrics.kpis(ab).withColumn("segment", F.lit(None).cast("string"))
    return cells.unionByName(arms)


ONE_SEGMENT_ARM_KPIS_SQL = (
    EXPERIMENT_CTES
    + """,
first_state AS (
    SELECT customer_unique_id AS visitor_id,
           arg_min_null(customer_state, (order_purchase_timestamp IS NULL, order_purchase_timestamp, order_id)) AS segment
    FROM known GROUP BY customer_unique_id
),
ab1 AS (
    SELECT DISTINCT ab.visitor_id, ab."group", f.segment, ab.converted, ab.revenue
    FROM ab JOIN first_state f ON ab.visitor_id = f.visitor_id
)"""
    + "\n"
    + kpis_select_sql("ab1", 'segment, "group"')
    + "\nUNION ALL\nSELECT NULL AS segment, * FROM ("
    + kpis_select_sql("ab1", '"group"')
    + ")"
)


def status_filtered_arm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm KPIs when only fulfilled orders count as conversions."""
    settings = ExperimentSettings(statuses=FULFILLED_STATUSES)
    return metrics.kpis(experiment_rows(spark, tables_dir, settings))


STATUS_FILTERED_ARM_KPIS_SQL = (
    EXPERIMENT_CTES.replace(
        "WHERE order_purchase_timestamp BETWEEN",
        "WHERE lower(trim(order_status)) IN ('delivered', 'shipped', 'invoiced', 'approved')\n"
        "      AND order_purchase_timestamp BETWEEN",
    )
    + "\n"
    + kpis_select_sql("ab", '"group"')
)


def segment_ztests_holm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state z-tests of A versus B with Holm correction across states."""
    return inference.segment_tests(segment_kpis(spark, tables_dir))


SEGMENT_ZTESTS_HOLM_SQL = (
    EXPERIMENT_CTES
    + ",\nseg AS ("
    + kpis_select_sql("ab", 'segment, "group"')
    + f"""),
per AS (
    SELECT segment,
           max(CASE WHEN "group" = 'A' THEN conversions END) AS ka, max(CASE WHEN "group" = 'A' THEN visitors END) AS na,
           max(CASE WHEN "group" = 'B' THEN conversions END) AS kb, max(CASE WHEN "group" = 'B' THEN visitors END) AS nb,
           max(CASE WHEN "group" = 'A' THEN cr END) AS cra, max(CASE WHEN "group" = 'B' THEN cr END) AS crb
    FROM seg GROUP BY segment
),
tests AS (
    SELECT segment, {pooled_z_sql('ka', 'na', 'kb', 'nb')} AS z, crb - cra AS lift_cr
    FROM per WHERE na IS NOT NULL AND nb IS NOT NULL
),
p AS (SELECT *, {p_value_sql('z')} AS p_value FROM tests),
ranked AS (
    SELECT *, count(p_value) OVER () AS m,
           row_number() OVER (ORDER BY p_value ASC NULLS LAST, segment) AS i
    FROM p
),
adj AS (
    SELECT *, CASE WHEN p_value IS NOT NULL THEN
        max(least(1.0, (m - i + 1) * p_value)) OVER (ORDER BY p_value ASC NULLS LAST, segment
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS p_holm
    FROM ranked
)
SELECT segment, z, p_value, lift_cr, p_holm, CASE WHEN p_holm IS NOT NULL THEN p_holm < 0.05 END AS significant
FROM adj"""
)


def rpv_welch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large-sample test of the revenue-per-visitor difference between A and B."""
    return inference.welch_rpv_test(experiment_rows(spark, tables_dir))


RPV_WELCH_TEST_SQL = (
    EXPERIMENT_CTES
    + f""",
pv AS (SELECT DISTINCT visitor_id, "group", revenue::DOUBLE AS revenue FROM ab WHERE "group" IN ('A', 'B')),
st AS (SELECT "group", count(*) AS n, avg(revenue) AS mean, var_samp(revenue) AS var FROM pv GROUP BY "group"),
one AS (
    SELECT max(CASE WHEN "group" = 'A' THEN n END) AS na, max(CASE WHEN "group" = 'A' THEN mean END) AS ma,
           max(CASE WHEN "group" = 'A' THEN var END) AS va,
           max(CASE WHEN "group" = 'B' THEN n END) AS nb, max(CASE WHEN "group" = 'B' THEN mean END) AS mb,
           max(CASE WHEN "group" = 'B' THEN var END) AS vb, count(*) = 2 AS ok
    FROM st
),
t AS (
    SELECT CASE WHEN ok THEN ma END AS mean_a, CASE WHEN ok THEN mb END AS mean_b,
           CASE WHEN ok THEN mb - ma END AS lift_rpv,
           CASE WHEN ok AND va / na + vb / nb > 0 THEN (mb - ma) / sqrt(va / na + vb / nb) END AS t
    FROM one
)
SELECT mean_a, mean_b, lift_rpv, t, {p_value_sql('t')} AS p_value FROM t"""
)


def sample_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of the A and B arm sizes against the intended 50/50 split."""
    return inference.sample_ratio(arm_summary(spark, tables_dir))


SAMPLE_RATIO_CHECK_SQL = (
    ARM_KPIS_CTES
    + """,
v AS (
    SELECT coalesce(max(CASE WHEN "group" = 'A' THEN visitors END), 0)::BIGINT AS visitors_a,
           coalesce(max(CASE WHEN "group" = 'B' THEN visitors END), 0)::BIGINT AS visitors_b
    FROM arm_kpis
),
c AS (
    SELECT visitors_a, visitors_b, (visitors_a + visitors_b)::DOUBLE / 2.0 AS e FROM v
),
chi AS (
    SELECT visitors_a, visitors_b,
           CASE WHEN e > 0 THEN (pow(visitors_a - e, 2) + pow(visitors_b - e, 2)) / e END AS chi_square FROM c
)
SELECT visitors_a, visitors_b, chi_square, """
    + erfc_sql("sqrt(chi_square / 2.0)")
    + " AS p_value FROM chi"
)


def cumulative_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running conversions, revenue and rate per arm by conversion date."""
    return metrics.cumulative_daily(daily_kpis(spark, tables_dir))


CUMULATIVE_DAILY_KPIS_SQL = (
    DAILY_KPIS_CTES
    + """
SELECT date, "group",
       sum(conversions) OVER w::BIGINT AS cum_conversions,
       CAST(sum(revenue) OVER w AS DECIMAL(38, 2)) AS cum_revenue,
       visitors,
       (sum(conversions) OVER w)::DOUBLE / nullif(visitors, 0) AS cum_cr
FROM daily
WINDOW w AS (PARTITION BY "group" ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)


def cumulative_daily_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The A versus B conversion z-test as of each conversion date."""
    ab = experiment_rows(spark, tables_dir)
    summary = metrics.kpis(ab)
    return inference.cumulative_test(metrics.daily_kpis(ab), summary)


CUMULATIVE_DAILY_ZTEST_SQL = (
    DAILY_KPIS_CTES
    + f""",
sizes AS (
    SELECT max(CASE WHEN "group" = 'A' THEN visitors END) AS na, max(CASE WHEN "group" = 'B' THEN visitors END) AS nb,
           list_sort(list(DISTINCT "group")) = ['A', 'B'] AS ok
    FROM arm_kpis
),
per_date AS (
    SELECT date, sum(CASE WHEN "group" = 'A' THEN conversions END) AS da,
           sum(CASE WHEN "group" = 'B' THEN conversions END) AS db
    FROM daily GROUP BY date
),
run AS (
    SELECT date,
           sum(coalesce(da, 0)) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ka,
           sum(coalesce(db, 0)) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kb
    FROM per_date
),
z AS (
    SELECT date, CASE WHEN ok THEN {pooled_z_sql('ka', 'na', 'kb', 'nb')} END AS z,
           CASE WHEN ok THEN kb::DOUBLE / nullif(nb, 0) - ka::DOUBLE / nullif(na, 0) END AS lift_cr
    FROM run, sizes
)
SELECT date, z, {p_value_sql('z')} AS p_value, lift_cr FROM z"""
)


def monthly_window_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm KPIs with the test window moved to each calendar month, 2016-09 to 2018-09."""
    return xp.monthly_window_kpis(enriched(spark, tables_dir), DEFAULT_SETTINGS)


def aa_false_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/A check: the conversion z-test under 100 re-seeded 50/50 splits."""
    outcomes = xp.visitor_outcomes(enriched(spark, tables_dir), DEFAULT_SETTINGS)
    return inference.seeded_aa_tests(outcomes, range(1, 101))


AA_FALSE_POSITIVE_RATE_SQL = (
    EXPERIMENT_CTES
    + f""",
pv AS (SELECT visitor_id, count(*) AS n_rows, max(converted) AS converted FROM ab GROUP BY visitor_id),
fan AS (SELECT pv.*, s.seed FROM pv, range(1, 101) s(seed)),
armed AS (SELECT *, {"CASE WHEN " + "(('0x' || substr(md5(CAST(seed AS VARCHAR) || ':' || visitor_id), 1, 8))::BIGINT / 4294967296.0)" + " < 0.5 THEN 'A' ELSE 'B' END"} AS "group" FROM fan),
per_seed AS (
    SELECT seed,
           count(*) FILTER (WHERE "group" = 'A')::BIGINT AS visitors_a,
           count(*) FILTER (WHERE "group" = 'B')::BIGINT AS visitors_b,
           coalesce(sum(converted * n_rows) FILTER (WHERE "group" = 'A'), 0)::BIGINT AS conversions_a,
           coalesce(sum(converted * n_rows) FILTER (WHERE "group" = 'B'), 0)::BIGINT AS conversions_b
    FROM armed GROUP BY seed
),
z AS (SELECT *, {pooled_z_sql('conversions_a', 'visitors_a', 'conversions_b', 'visitors_b')} AS z FROM per_seed)
SELECT seed::INTEGER AS seed, visitors_a, visitors_b, conversions_a, conversions_b, z, {p_value_sql('z')} AS p_value
FROM z"""
)


def approx_arm_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per arm (within a few percent) with exact conversions."""
    return metrics.approx_visitors(experiment_rows(spark, tables_dir), ("group",))


def approx_segment_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per state and arm with exact conversions."""
    return metrics.approx_visitors(experiment_rows(spark, tables_dir), ("segment", "group"))


def revenue_quantiles_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of converters' window revenue per arm."""
    return metrics.revenue_quantiles(experiment_rows(spark, tables_dir))


def bootstrap_rpv_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson-bootstrap 95% intervals of RPV per arm and of the RPV lift of B over A."""
    outcomes = xp.assign_hashed(xp.visitor_outcomes(enriched(spark, tables_dir), DEFAULT_SETTINGS), DEFAULT_SETTINGS)
    return inference.poisson_bootstrap_rpv(outcomes, replicates=200, seed=DEFAULT_SETTINGS.seed)


def arm_balance_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split health per state: chi-square of A and B visitor counts against 50/50."""
    return inference.segment_sample_ratio(segment_kpis(spark, tables_dir))


ARM_BALANCE_BY_SEGMENT_SQL = (
    EXPERIMENT_CTES
    + ",\nseg AS ("
    + kpis_select_sql("ab", 'segment, "group"')
    + """),
v AS (
    SELECT segment,
           coalesce(max(CASE WHEN "group" = 'A' THEN visitors END), 0)::BIGINT AS visitors_a,
           coalesce(max(CASE WHEN "group" = 'B' THEN visitors END), 0)::BIGINT AS visitors_b
    FROM seg GROUP BY segment
),
chi AS (
    SELECT segment, visitors_a, visitors_b,
           CASE WHEN (visitors_a + visitors_b)::DOUBLE / 2.0 > 0 THEN
             (pow(visitors_a - (visitors_a + visitors_b)::DOUBLE / 2.0, 2)
              + pow(visitors_b - (visitors_a + visitors_b)::DOUBLE / 2.0, 2)) / ((visitors_a + visitors_b)::DOUBLE / 2.0)
           END AS chi_square
    FROM v
)
SELECT segment, visitors_a, visitors_b, chi_square, """
    + erfc_sql("sqrt(chi_square / 2.0)")
    + " AS p_value FROM chi"
)


def cumulative_daily_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running conversion rate per arm by conversion date with its 95% Wilson interval."""
    return inference.cumulative_intervals(cumulative_daily_kpis(spark, tables_dir))


_CUM_LOW, _CUM_HIGH = wilson_sql("cum_conversions", "visitors")
CUMULATIVE_DAILY_INTERVALS_SQL = (
    DAILY_KPIS_CTES
    + """,
cum AS (
    SELECT date, "group",
           (sum(conversions) OVER w)::BIGINT AS cum_conversions, visitors,
           (sum(conversions) OVER w)::DOUBLE / nullif(visitors, 0) AS cum_cr
    FROM daily
    WINDOW w AS (PARTITION BY "group" ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, "group", cum_conversions, visitors, cum_cr, """
    + _CUM_LOW
    + " AS cum_cr_low, "
    + _CUM_HIGH
    + " AS cum_cr_high FROM cum"
)


def segment_rpv_welch_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state RPV difference tests between A and B with Holm correction across states."""
    return inference.segment_welch_tests(experiment_rows(spark, tables_dir))


SEGMENT_RPV_WELCH_TESTS_SQL = (
    EXPERIMENT_CTES
    + f""",
pv AS (
    SELECT segment, "group", visitor_id, max(revenue::DOUBLE) AS revenue FROM ab
    WHERE segment IS NOT NULL AND "group" IN ('A', 'B') GROUP BY segment, "group", visitor_id
),
st AS (SELECT segment, "group", count(*) AS n, avg(revenue) AS mean, var_samp(revenue) AS var
       FROM pv GROUP BY segment, "group"),
per AS (
    SELECT segment,
           max(CASE WHEN "group" = 'A' THEN n END) AS na, max(CASE WHEN "group" = 'A' THEN mean END) AS ma,
           max(CASE WHEN "group" = 'A' THEN var END) AS va,
           max(CASE WHEN "group" = 'B' THEN n END) AS nb, max(CASE WHEN "group" = 'B' THEN mean END) AS mb,
           max(CASE WHEN "group" = 'B' THEN var END) AS vb
    FROM st GROUP BY segment
),
tests AS (
    SELECT segment, ma AS mean_a, mb AS mean_b, mb - ma AS lift_rpv,
           CASE WHEN va / na + vb / nb > 0 THEN (mb - ma) / sqrt(va / na + vb / nb) END AS t
    FROM per WHERE na IS NOT NULL AND nb IS NOT NULL
),
p AS (SELECT *, {p_value_sql('t')} AS p_value FROM tests),
ranked AS (
    SELECT *, count(p_value) OVER () AS m, row_number() OVER (ORDER BY p_value ASC NULLS LAST, segment) AS i FROM p
),
adj AS (
    SELECT *, CASE WHEN p_value IS NOT NULL THEN
        max(least(1.0, (m - i + 1) * p_value)) OVER (ORDER BY p_value ASC NULLS LAST, segment
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS p_holm
    FROM ranked
)
SELECT segment, mean_a, mean_b, lift_rpv, t, p_value, p_holm,
       CASE WHEN p_holm IS NOT NULL THEN p_holm < 0.05 END AS significant
FROM adj"""
)


def segment_lift_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: CR of A and B, the lift of B over A and its 95% Newcombe interval."""
    return inference.segment_lift_intervals(segment_kpis(spark, tables_dir))


_LA, _UA = wilson_sql("ka", "na")
_LB, _UB = wilson_sql("kb", "nb")
SEGMENT_LIFT_INTERVALS_SQL = (
    EXPERIMENT_CTES
    + ",\nseg AS ("
    + kpis_select_sql("ab", 'segment, "group"')
    + f"""),
per AS (
    SELECT segment,
           max(CASE WHEN "group" = 'A' THEN conversions END) AS ka, max(CASE WHEN "group" = 'A' THEN visitors END) AS na,
           max(CASE WHEN "group" = 'B' THEN conversions END) AS kb, max(CASE WHEN "group" = 'B' THEN visitors END) AS nb
    FROM seg GROUP BY segment
),
b AS (
    SELECT segment, ka::DOUBLE / nullif(na, 0) AS pa, kb::DOUBLE / nullif(nb, 0) AS pb,
           {_LA} AS la, {_UA} AS ua, {_LB} AS lb, {_UB} AS ub
    FROM per WHERE na IS NOT NULL AND nb IS NOT NULL
)
SELECT segment, pa AS cr_a, pb AS cr_b, pb - pa AS lift_cr,
       (pb - pa) - sqrt(pow(pb - lb, 2) + pow(ua - pa, 2)) AS lift_low,
       (pb - pa) + sqrt(pow(ub - pb, 2) + pow(pa - la, 2)) AS lift_high
FROM b"""
)


def arm_lift_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CR lift of B over A with its 95% Newcombe interval, as one row."""
    return inference.lift_interval(arm_summary(spark, tables_dir))


ARM_LIFT_INTERVAL_SQL = (
    ARM_KPIS_CTES
    + f""",
per AS (
    SELECT max(CASE WHEN "group" = 'A' THEN conversions END) AS ka, max(CASE WHEN "group" = 'A' THEN visitors END) AS na,
           max(CASE WHEN "group" = 'B' THEN conversions END) AS kb, max(CASE WHEN "group" = 'B' THEN visitors END) AS nb,
           bool_or("group" = 'A') AND bool_or("group" = 'B') AS ok
    FROM arm_kpis
),
b AS (
    SELECT ok, ka::DOUBLE / nullif(na, 0) AS pa, kb::DOUBLE / nullif(nb, 0) AS pb,
           {_LA} AS la, {_UA} AS ua, {_LB} AS lb, {_UB} AS ub
    FROM per
)
SELECT CASE WHEN ok THEN pb - pa END AS lift_cr,
       CASE WHEN ok THEN (pb - pa) - sqrt(pow(pb - lb, 2) + pow(ua - pa, 2)) END AS lift_low,
       CASE WHEN ok THEN (pb - pa) + sqrt(pow(ub - pb, 2) + pow(pa - la, 2)) END AS lift_high
FROM b"""
)


def rpv_lift_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RPV lift of B over A with its 95% large-sample interval, as one row."""
    return inference.rpv_lift_interval(experiment_rows(spark, tables_dir))


RPV_LIFT_INTERVAL_SQL = (
    EXPERIMENT_CTES
    + """,
pv AS (SELECT DISTINCT visitor_id, "group", revenue::DOUBLE AS revenue FROM ab WHERE "group" IN ('A', 'B')),
st AS (SELECT "group", count(*) AS n, avg(revenue) AS mean, var_samp(revenue) AS var FROM pv GROUP BY "group"),
one AS (
    SELECT max(CASE WHEN "group" = 'A' THEN n END) AS na, max(CASE WHEN "group" = 'A' THEN mean END) AS ma,
           max(CASE WHEN "group" = 'A' THEN var END) AS va,
           max(CASE WHEN "group" = 'B' THEN n END) AS nb, max(CASE WHEN "group" = 'B' THEN mean END) AS mb,
           max(CASE WHEN "group" = 'B' THEN var END) AS vb, count(*) = 2 AS ok
    FROM st
)
SELECT CASE WHEN ok THEN mb - ma END AS lift_rpv,
       CASE WHEN ok THEN (mb - ma) - 1.959963984540054 * sqrt(va / na + vb / nb) END AS lift_low,
       CASE WHEN ok THEN (mb - ma) + 1.959963984540054 * sqrt(va / na + vb / nb) END AS lift_high
FROM one"""
)


def daily_lift_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CR lift of B over A as of each conversion date with its 95% Newcombe interval."""
    ab = experiment_rows(spark, tables_dir)
    summary = metrics.kpis(ab)
    return inference.cumulative_lift_intervals(metrics.daily_kpis(ab), summary)


_CLA, _CUA = wilson_sql("ka", "na")
_CLB, _CUB = wilson_sql("kb", "nb")
DAILY_LIFT_INTERVALS_SQL = (
    DAILY_KPIS_CTES
    + f""",
sizes AS (
    SELECT max(CASE WHEN "group" = 'A' THEN visitors END) AS na, max(CASE WHEN "group" = 'B' THEN visitors END) AS nb,
           bool_or("group" = 'A') AND bool_or("group" = 'B') AS ok
    FROM arm_kpis
),
per_date AS (
    SELECT date, sum(CASE WHEN "group" = 'A' THEN conversions END) AS da,
           sum(CASE WHEN "group" = 'B' THEN conversions END) AS db
    FROM daily GROUP BY date
),
run AS (
    SELECT date,
           sum(coalesce(da, 0)) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ka,
           sum(coalesce(db, 0)) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kb
    FROM per_date
),
b AS (
    SELECT date, ok, ka::DOUBLE / nullif(na, 0) AS pa, kb::DOUBLE / nullif(nb, 0) AS pb,
           {_CLA} AS la, {_CUA} AS ua, {_CLB} AS lb, {_CUB} AS ub
    FROM run, sizes
)
SELECT date,
       CASE WHEN ok THEN pb - pa END AS lift_cr,
       CASE WHEN ok THEN (pb - pa) - sqrt(pow(pb - lb, 2) + pow(ua - pa, 2)) END AS lift_low,
       CASE WHEN ok THEN (pb - pa) + sqrt(pow(ub - pb, 2) + pow(pa - la, 2)) END AS lift_high
FROM b"""
)
