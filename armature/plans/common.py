"""Shared building blocks of the named queries, and the SQL that states them.

Each query in ``armature.plans`` takes ``(spark, tables_dir)``: a session
and a folder holding one ``<name>.parquet`` per table.  The SQL constants
restate what a query returns in DuckDB's dialect over the same tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.operators import experiment as xp
from armature.operators import ingest
from armature.operators import metrics
from armature.settings import DEFAULT_SETTINGS, ExperimentSettings
from armature.sources.tables import ShopTables, read_raw

# The raw shop extracts every experiment query starts from.
SHOP_TABLES = ("shop_orders", "order_payments", "shop_customers")


def shop(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables.load(spark, tables_dir)


def enriched(spark: SparkSession, tables_dir: str, statuses=None) -> DataFrame:
    t = shop(spark, tables_dir)
    return ingest.enrich_orders(t.orders, t.payments, t.customers, statuses)


def experiment_rows(
    spark: SparkSession,
    tables_dir: str,
    settings: ExperimentSettings = DEFAULT_SETTINGS,
    one_segment: bool = False,
    given: bool = False,
) -> DataFrame:
    arms = xp.given_arms(read_raw(spark, tables_dir, "arm_assignments")) if given else None
    return xp.experiment_table(enriched(spark, tables_dir), settings, one_segment, arms)


def arm_summary(spark: SparkSession, tables_dir: str, settings: ExperimentSettings = DEFAULT_SETTINGS) -> DataFrame:
    return metrics.kpis(experiment_rows(spark, tables_dir, settings))


# ---------------------------------------------------------------------------
# SQL fragments (DuckDB).  Window 2017-08-01 00:00:00 to 2017-08-31 00:00:00,
# seed 7, arms A and B at 0.5 each.
# ---------------------------------------------------------------------------

WINDOW_START_SQL = "TIMESTAMP '2017-08-01 00:00:00'"
WINDOW_END_SQL = "TIMESTAMP '2017-08-31 00:00:00'"


def hashed_unit_sql(id_sql: str, seed_sql: str = "'7'") -> str:
    """u in [0, 1) from the first 8 hex digits of md5('<seed>:<id>')."""
    return f"(('0x' || substr(md5({seed_sql} || ':' || {id_sql}), 1, 8))::BIGINT / 4294967296.0)"


def hashed_ab_sql(id_sql: str, seed_sql: str = "'7'") -> str:
    return f"CASE WHEN {hashed_unit_sql(id_sql, seed_sql)} < 0.5 THEN 'A' ELSE 'B' END"


def erfc_sql(x: str) -> str:
    """erfc of a non-negative double expression (series below 2, continued fraction above)."""
    series = f"list_reduce(range(60, 0, -1), lambda a, k: 1.0 + a * (2.0 * ({x} * {x})) / (2.0 * k + 1.0), 1.0::DOUBLE)"
    fraction = f"list_reduce(range(60, 0, -1), lambda a, k: {x} + (k / 2.0) / a, {x})"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 2.0 "
        f"THEN 1.0 - 2.0 * {x} * exp(-({x} * {x})) * {series} / sqrt(pi()) "
        f"ELSE exp(-({x} * {x})) / ({fraction} * sqrt(pi())) END"
    )


def p_value_sql(z: str) -> str:
    return erfc_sql(f"(abs({z}) / sqrt(2.0))")


def pooled_z_sql(ka: str, na: str, kb: str, nb: str) -> str:
    q = f"(({ka} + {kb})::DOUBLE / nullif({na} + {nb}, 0))"
    return (
        f"CASE WHEN {q} > 0 AND {q} < 1 AND {na} > 0 AND {nb} > 0 THEN "
        f"({ka}::DOUBLE / {na} - {kb}::DOUBLE / {nb}) / sqrt({q} * (1.0 - {q}) * (1.0 / {na} + 1.0 / {nb})) END"
    )


CURRENT_ORDERS_CTE = """
current_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
        FROM shop_orders
    ) WHERE rn = 1
)"""

REVENUE_CTE = """
revenue AS (
    SELECT order_id, CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(38, 2)) AS order_revenue
    FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments)
    GROUP BY order_id
)"""

CUSTOMERS_CTE = """
customers AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM shop_customers
)"""

ENRICHED_CTES = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + ","
    + REVENUE_CTE
    + ","
    + CUSTOMERS_CTE
    + """,
enriched AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, r.order_revenue,
           c.customer_unique_id, c.customer_city, c.customer_state
    FROM current_orders o
    LEFT JOIN revenue r ON o.order_id = r.order_id
    LEFT JOIN customers c ON o.customer_id = c.customer_id
),
known AS (SELECT * FROM enriched WHERE customer_unique_id IS NOT NULL)"""
)

POPULATION_CTE = """
population AS (
    SELECT DISTINCT customer_unique_id AS visitor_id, customer_state AS segment FROM known
)"""

WINDOW_ORDERS_CTE = f"""
window_orders AS (
    SELECT order_id, customer_unique_id AS visitor_id, order_purchase_timestamp AS converted_at,
           order_revenue AS revenue
    FROM known
    WHERE order_purchase_timestamp BETWEEN {WINDOW_START_SQL} AND {WINDOW_END_SQL}
)"""

OUTCOMES_CTE = """
outcomes AS (
    SELECT visitor_id, count(*)::BIGINT AS conversions, min(converted_at) AS first_conv_at,
           CAST(sum(coalesce(revenue, 0)) AS DECIMAL(38, 2)) AS revenue
    FROM window_orders GROUP BY visitor_id
)"""

EXPERIMENT_CTES = (
    ENRICHED_CTES
    + ","
    + POPULATION_CTE
    + ","
    + WINDOW_ORDERS_CTE
    + ","
    + OUTCOMES_CTE
    + f""",
ab AS (
    SELECT p.visitor_id, {hashed_ab_sql('p.visitor_id')} AS "group", p.segment,
           {WINDOW_START_SQL} AS exposed_at,
           (CASE WHEN coalesce(o.conversions, 0) > 0 THEN 1 ELSE 0 END)::INTEGER AS converted,
           o.first_conv_at AS converted_at,
           CAST(coalesce(o.revenue, 0) AS DECIMAL(38, 2)) AS revenue
    FROM population p LEFT JOIN outcomes o ON p.visitor_id = o.visitor_id
)"""
)


def kpis_select_sql(source: str, by: str) -> str:
    """Distinct visitors, summed conversions and revenue, cr and rpv per ``by`` over ``source``."""
    keys = ", ".join(by.split(","))
    nonnull = " AND ".join(f"{k.strip()} IS NOT NULL" for k in by.split(","))
    return f"""
    SELECT {keys}, count(DISTINCT visitor_id)::BIGINT AS visitors, sum(converted)::BIGINT AS conversions,
           CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
           sum(converted)::DOUBLE / nullif(count(DISTINCT visitor_id), 0) AS cr,
           sum(revenue)::DOUBLE / nullif(count(DISTINCT visitor_id), 0) AS rpv
    FROM {source} WHERE {nonnull} GROUP BY {keys}"""


ARM_KPIS_CTES = EXPERIMENT_CTES + ",\narm_kpis AS (" + kpis_select_sql("ab", '"group"') + "\n)"


def wilson_sql(k: str, n: str) -> tuple[str, str]:
    c = 1.959963984540054
    c2 = c * c
    r = f"({k}::DOUBLE / {n})"
    center = f"({r} + {c2!r} / (2.0 * {n}))"
    half = f"({c!r} * sqrt({r} * (1.0 - {r}) / {n} + {c2!r} / (4.0 * {n} * {n})))"
    denom = f"(1.0 + {c2!r} / {n})"
    valid = f"{n} > 0 AND {k} >= 0 AND {k} <= {n}"
    low = f"CASE WHEN {valid} THEN greatest(0.0, least({r}, ({center} - {half}) / {denom})) END"
    high = f"CASE WHEN {valid} THEN least(1.0, greatest({r}, ({center} + {half}) / {denom})) END"
    return low, high
