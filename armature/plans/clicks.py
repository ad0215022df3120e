"""Queries over the click stream and over how results grow with time since exposure or extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.operators import clicks as ops
from armature.operators import experiment as xp
from armature.operators import inference
from armature.operators.ingest import attach_customers, current_orders, hot_customer_ids, order_revenue
from armature.operators.restatement import results_as_known
from armature.plans.common import (
    CURRENT_ORDERS_CTE,
    CUSTOMERS_CTE,
    ENRICHED_CTES,
    EXPERIMENT_CTES,
    REVENUE_CTE,
    WINDOW_END_SQL,
    WINDOW_ORDERS_CTE,
    WINDOW_START_SQL,
    enriched,
    hashed_ab_sql,
    p_value_sql,
    shop,
)
from armature.plans.experiment import GIVEN_ARMS_CTE
from armature.settings import DEFAULT_SETTINGS
from armature.sources.tables import read_raw

CLICKS_CTE = f"""
clicks AS (
    SELECT DISTINCT visitor_id, clicked_at, lower(trim(event_type)) AS event_type, order_id,
           nullif(lower(trim(campaign)), '') AS campaign, click_cost, {hashed_ab_sql('visitor_id')} AS "group"
    FROM shop_clicks
),
window_clicks AS (SELECT * FROM clicks WHERE clicked_at BETWEEN {WINDOW_START_SQL} AND {WINDOW_END_SQL})"""


def ad_return_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on ad spend: each order in the test credited to the ad click before it, per campaign and arm."""
    sales = xp.window_orders(enriched(spark, tables_dir), DEFAULT_SETTINGS)
    return ops.ad_returns(read_raw(spark, tables_dir, "shop_clicks"), sales, DEFAULT_SETTINGS)


AD_RETURN_BY_CAMPAIGN_SQL = ENRICHED_CTES + "," + WINDOW_ORDERS_CTE + "," + CLICKS_CTE + """,
ads AS (SELECT * FROM window_clicks WHERE campaign IS NOT NULL),
credited AS (
    SELECT a.campaign, a."group", count(*) AS orders, sum(coalesce(o.revenue, 0)) AS revenue
    FROM window_orders o ASOF JOIN ads a ON o.visitor_id = a.visitor_id AND o.converted_at >= a.clicked_at
    GROUP BY ALL
),
spent AS (SELECT campaign, "group", count(*) AS clicks, sum(coalesce(click_cost, 0)) AS cost FROM ads GROUP BY ALL)
SELECT campaign, "group", clicks, cost, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0)::DOUBLE / nullif(cost, 0) AS roas
FROM spent LEFT JOIN credited USING (campaign, "group")"""


def shop_funnel_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each arm loses its visitors between product view, cart, checkout and purchase."""
    return ops.funnel(read_raw(spark, tables_dir, "shop_clicks"), DEFAULT_SETTINGS)


def _step_cte(name: str, before: str, event: str) -> str:
    return f"""
{name} AS (
    SELECT c.visitor_id, c."group", min(clicked_at) AS at
    FROM window_clicks c JOIN {before} b ON c.visitor_id = b.visitor_id AND c.clicked_at >= b.at
    WHERE event_type = '{event}' GROUP BY ALL
)"""


SHOP_FUNNEL_BY_ARM_SQL = "WITH " + CLICKS_CTE + """,
step_0 AS (SELECT visitor_id, "group", min(clicked_at) AS at FROM window_clicks GROUP BY ALL),""" + ",".join(
    _step_cte(f"step_{i + 1}", f"step_{i}", event) for i, event in enumerate(ops.FUNNEL)) + """,
counts AS (
    SELECT "group", count(*) AS n0, count(s1.at) AS n1, count(s2.at) AS n2, count(s3.at) AS n3, count(s4.at) AS n4
    FROM step_0 LEFT JOIN step_1 s1 USING (visitor_id, "group") LEFT JOIN step_2 s2 USING (visitor_id, "group")
    LEFT JOIN step_3 s3 USING (visitor_id, "group") LEFT JOIN step_4 s4 USING (visitor_id, "group") GROUP BY "group"
)
SELECT "group", 'view' AS step, n1 AS visitors, NULL::DOUBLE AS step_rate FROM counts
UNION ALL SELECT "group", 'cart', n2, n2::DOUBLE / nullif(n1, 0) FROM counts
UNION ALL SELECT "group", 'checkout', n3, n3::DOUBLE / nullif(n2, 0) FROM counts
UNION ALL SELECT "group", 'purchase', n4, n4::DOUBLE / nullif(n3, 0) FROM counts"""


def visit_conversion_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a visit to the shop ends in a purchase more often in arm B, allowing for visitors who come often."""
    return ops.visit_test(read_raw(spark, tables_dir, "shop_clicks"), DEFAULT_SETTINGS)


VISIT_CONVERSION_TEST_SQL = "WITH " + CLICKS_CTE + """,
started AS (
    SELECT *, coalesce(clicked_at - lag(clicked_at) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts
    FROM window_clicks WINDOW w AS (PARTITION BY visitor_id ORDER BY clicked_at)
),
visits AS (
    SELECT visitor_id, "group", visit, bool_or(event_type = 'purchase') AS converted
    FROM (SELECT *, sum(starts) OVER (PARTITION BY visitor_id ORDER BY clicked_at) AS visit FROM started) GROUP BY ALL
),
visitors AS (SELECT visitor_id, "group", count(*) AS v, count_if(converted) AS c FROM visits GROUP BY ALL),
rates AS (SELECT "group", sum(v)::DOUBLE AS visits, sum(c) / sum(v) AS cr FROM visitors GROUP BY ALL),
arms AS (
    SELECT "group", visits, cr, count(*) * CASE WHEN count(*) > 1 THEN var_samp(c - cr * v) END / visits ** 2 AS var
    FROM visitors JOIN rates USING ("group") GROUP BY "group", visits, cr
),
pair AS (
    SELECT coalesce(max(visits) FILTER ("group" = 'A'), 0)::BIGINT AS visits_a, coalesce(max(visits) FILTER ("group" = 'B'), 0)::BIGINT AS visits_b,
           max(cr) FILTER ("group" = 'A') AS a, max(cr) FILTER ("group" = 'B') AS b,
           max(var) FILTER ("group" = 'A') + max(var) FILTER ("group" = 'B') AS var FROM arms
),
tested AS (
    SELECT visits_a, visits_b, CASE WHEN b IS NOT NULL THEN a END AS cr_a, CASE WHEN a IS NOT NULL THEN b END AS cr_b, b - a AS lift_cr,
           CASE WHEN var > 0 THEN (b - a) / sqrt(var) END AS t FROM pair
)
SELECT *, """ + p_value_sql("t") + " AS p_value FROM tested"


def exposure_conversion_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each arm converts: share of assigned visitors who ordered within so many days of their own exposure."""
    t = shop(spark, tables_dir)
    orders = current_orders(t.orders).select("order_id", "customer_id", "order_purchase_timestamp")
    known = attach_customers(orders, t.customers, how="inner", hot=hot_customer_ids(t.orders))
    purchases = known.select("order_id", "order_purchase_timestamp", known["customer_unique_id"].alias("visitor_id"))
    return xp.exposure_curve(purchases, xp.given_arms(read_raw(spark, tables_dir, "arm_assignments")))


EXPOSURE_CONVERSION_CURVE_SQL = "WITH " + CURRENT_ORDERS_CTE + "," + CUSTOMERS_CTE + "," + GIVEN_ARMS_CTE + """,
first_orders AS (
    SELECT g.visitor_id, floor(epoch(min(o.order_purchase_timestamp) - any_value(g.assigned_at)) / 86400) AS day
    FROM current_orders o JOIN customers c ON o.customer_id = c.customer_id
    JOIN given_arms g ON g.visitor_id = c.customer_unique_id AND o.order_purchase_timestamp >= g.assigned_at
    GROUP BY g.visitor_id
)
SELECT "group", d.day::INT AS day, count(*) AS visitors, count_if(f.day <= d.day) AS conversions, count_if(f.day <= d.day)::DOUBLE / count(*) AS cr
FROM given_arms LEFT JOIN first_orders f USING (visitor_id), range(31) d(day) GROUP BY "group", d.day"""


def cuped_rpv_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue-per-visitor test adjusted for what each visitor spent before the test, so that smaller lifts show."""
    visitors = xp.spending_before(enriched(spark, tables_dir), DEFAULT_SETTINGS)
    return inference.adjusted_rpv_test(visitors, DEFAULT_SETTINGS.control, DEFAULT_SETTINGS.treatment)


CUPED_RPV_TEST_SQL = EXPERIMENT_CTES + f""",
spent AS (
    SELECT customer_unique_id AS visitor_id, sum(order_revenue) AS x FROM known WHERE order_purchase_timestamp < {WINDOW_START_SQL} GROUP BY ALL
),
people AS (
    SELECT DISTINCT visitor_id, "group", revenue::DOUBLE AS y, coalesce(x, 0)::DOUBLE AS x FROM ab LEFT JOIN spent USING (visitor_id)
),
slope AS (SELECT coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta, avg(x) AS mean_x FROM people),
adjusted AS (SELECT "group", theta, y - theta * (x - mean_x) AS v FROM people, slope),
pair AS (
    SELECT any_value(theta) AS theta, avg(v) FILTER ("group" = 'A') AS mean_a, avg(v) FILTER ("group" = 'B') AS mean_b,
           var_samp(v) FILTER ("group" = 'A') / count(*) FILTER ("group" = 'A') + var_samp(v) FILTER ("group" = 'B') / count(*) FILTER ("group" = 'B') AS e
    FROM adjusted
),
tested AS (SELECT theta, mean_a, mean_b, mean_b - mean_a AS lift_rpv, CASE WHEN e > 0 THEN (mean_b - mean_a) / sqrt(e) END AS t FROM pair)
SELECT *, """ + p_value_sql("t") + " AS p_value FROM tested"


def results_as_known_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restatement history: the arm results as they stood on each day, before late and corrected orders came in."""
    t = shop(spark, tables_dir)
    return results_as_known(t.orders, t.payments, t.customers, DEFAULT_SETTINGS)


RESULTS_AS_KNOWN_BY_DAY_SQL = "WITH " + REVENUE_CTE + "," + CUSTOMERS_CTE + f""",
days AS (SELECT DISTINCT extracted_at::DATE AS known_on FROM shop_orders WHERE extracted_at >= {WINDOW_START_SQL}),
known_then AS (
    SELECT known_on, o.* FROM days JOIN shop_orders o ON o.extracted_at::DATE <= known_on
    QUALIFY row_number() OVER (PARTITION BY known_on, order_id ORDER BY extracted_at DESC) = 1
),
rows_then AS (
    SELECT k.known_on, c.customer_unique_id AS visitor_id, c.customer_state AS segment, r.order_revenue AS revenue,
           coalesce(order_purchase_timestamp BETWEEN {WINDOW_START_SQL} AND {WINDOW_END_SQL}, false) AS sold
    FROM known_then k JOIN customers c USING (customer_id) LEFT JOIN revenue r USING (order_id)
),
people AS (
    SELECT known_on, visitor_id, {hashed_ab_sql('visitor_id')} AS "group", count(DISTINCT coalesce(segment, '-')) AS states,
           bool_or(sold) AS converted, coalesce(sum(revenue) FILTER (sold), 0) AS revenue
    FROM rows_then GROUP BY known_on, visitor_id
)
SELECT known_on, "group", count(*) AS visitors, (coalesce(sum(states) FILTER (converted), 0))::BIGINT AS conversions,
       sum(states * revenue) AS revenue, coalesce(sum(states) FILTER (converted), 0)::DOUBLE / count(*) AS cr, sum(states * revenue)::DOUBLE / count(*) AS rpv
FROM people GROUP BY known_on, "group\""""


def plan_test_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the next test: how many visitors one to eight weeks of traffic bring, and the smallest lifts that they can show."""
    t = shop(spark, tables_dir)
    return ops.test_length_plan(read_raw(spark, tables_dir, "shop_clicks"), t.orders, order_revenue(t.payments))


PLAN_TEST_LENGTH_SQL = "WITH " + REVENUE_CTE + "," + CLICKS_CTE + """,
lengths AS (SELECT unnest(range(1, 9))::INT AS weeks),
seen AS (
    SELECT weeks, c.* FROM lengths JOIN clicks c
    ON clicked_at >= TIMESTAMP '2017-07-17' AND clicked_at < TIMESTAMP '2017-07-17' + weeks * INTERVAL 7 DAY
),
sold AS (
    SELECT DISTINCT weeks, visitor_id, order_id FROM seen WHERE event_type = 'purchase' AND order_id IN (SELECT order_id FROM shop_orders)
),
bought AS (SELECT weeks, visitor_id, sum(coalesce(order_revenue, 0))::DOUBLE AS revenue FROM sold LEFT JOIN revenue USING (order_id) GROUP BY ALL),
people AS (
    SELECT weeks, visitor_id, (b.revenue IS NOT NULL)::INT AS converted, coalesce(b.revenue, 0) AS revenue
    FROM (SELECT DISTINCT weeks, visitor_id FROM seen) LEFT JOIN bought b USING (weeks, visitor_id)
),
sums AS (SELECT weeks, count(visitor_id) AS n, avg(converted) AS cr, avg(revenue) AS rpv, var_samp(revenue) AS v FROM lengths LEFT JOIN people USING (weeks) GROUP BY weeks)
SELECT weeks, n AS visitors, cr, rpv, 2.801585218112968 * sqrt(4 * cr * (1 - cr) / nullif(n, 0)) AS min_lift_cr,
       2.801585218112968 * sqrt(4 * v / nullif(n, 0)) AS min_lift_rpv FROM sums"""
