"""Queries over the raw order extracts: current state, revenue, enrichment and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.functions.text import FULFILLED_STATUSES
from armature.operators import ingest, quality
from armature.plans.common import CURRENT_ORDERS_CTE, ENRICHED_CTES, REVENUE_CTE, enriched, shop
from armature.sources.tables import read_raw


def latest_order_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order: the latest extracted snapshot per order id."""
    return ingest.current_orders(shop(spark, tables_dir).orders)


LATEST_ORDER_SNAPSHOT_SQL = "WITH " + CURRENT_ORDERS_CTE + "\nSELECT * FROM current_orders"


def order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order id in payments: distinct payment rows summed, NULL as 0."""
    return ingest.order_revenue(shop(spark, tables_dir).payments)


ORDER_REVENUE_SQL = "WITH " + REVENUE_CTE + "\nSELECT order_id, order_revenue FROM revenue"


def orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order with its revenue and its customer's person, city and state."""
    return enriched(spark, tables_dir)


ORDERS_ENRICHED_SQL = ENRICHED_CTES + "\nSELECT * FROM enriched"


def orders_status_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders whose status is a fulfilled one (compared trimmed and lower-cased)."""
    return enriched(spark, tables_dir, statuses=FULFILLED_STATUSES)


ORDERS_STATUS_FILTERED_SQL = (
    ENRICHED_CTES
    + "\nSELECT * FROM enriched WHERE lower(trim(order_status)) IN ('delivered', 'shipped', 'invoiced', 'approved')"
)


def quarantine_invalid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders that cannot enter the experiment, with the reason."""
    return quality.quarantined(quality.with_validation(shop(spark, tables_dir).orders))


QUARANTINE_INVALID_ORDERS_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + """
SELECT order_id, order_status,
       CASE WHEN order_purchase_timestamp IS NULL THEN 'missing_purchase_time'
            ELSE 'unknown_status' END AS reason
FROM current_orders
WHERE order_purchase_timestamp IS NULL
   OR coalesce(lower(trim(order_status)) NOT IN
      ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'), TRUE)"""
)


def ingest_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of ingest health counts."""
    t = shop(spark, tables_dir)
    return quality.ingest_summary(t.orders, t.payments, t.customers)


INGEST_QUALITY_SUMMARY_SQL = (
    ENRICHED_CTES
    + """
SELECT
    (SELECT count(*) FROM shop_orders)::BIGINT AS order_rows,
    (SELECT count(*) FROM current_orders)::BIGINT AS current_orders,
    (SELECT count(*) FROM current_orders o WHERE NOT EXISTS
        (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id))::BIGINT AS unpaid_orders,
    (SELECT count(*) FROM current_orders o WHERE NOT EXISTS
        (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id))::BIGINT AS unknown_customer_orders,
    (SELECT count(*) FROM current_orders WHERE order_purchase_timestamp IS NULL)::BIGINT AS missing_purchase_time,
    (SELECT count(*) FROM order_payments)::BIGINT AS payment_rows,
    (SELECT count(DISTINCT order_id) FROM order_payments p WHERE NOT EXISTS
        (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id))::BIGINT AS orphan_payment_orders,
    (SELECT count(*) FROM enriched)::BIGINT AS enriched_rows"""
)


def duplicate_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct rows and repeated rows of each raw extract."""
    names = ("shop_orders", "order_payments", "shop_customers", "arm_assignments")
    return quality.duplicate_rows_audit({n: read_raw(spark, tables_dir, n) for n in names})


DUPLICATE_ROWS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows"""
    for t in ("shop_orders", "order_payments", "shop_customers", "arm_assignments")
)


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders that have no payment row at all."""
    t = shop(spark, tables_dir)
    return quality.unpaid_orders(t.orders, t.payments)


UNPAID_ORDERS_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + """
SELECT order_id, order_status, order_purchase_timestamp FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)"""
)


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments naming an order that never appears in the order extract."""
    t = shop(spark, tables_dir)
    return quality.orphan_payments(t.orders, t.payments)


ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)"""


def unknown_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose customer id has no customer record."""
    t = shop(spark, tables_dir)
    return quality.unknown_customer_orders(t.orders, t.customers)


UNKNOWN_CUSTOMER_ORDERS_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + """
SELECT order_id, customer_id, order_purchase_timestamp FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)"""
)


def multi_state_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People seen in more than one state."""
    return quality.multi_state_visitors(enriched(spark, tables_dir))


MULTI_STATE_VISITORS_SQL = (
    ENRICHED_CTES
    + """
SELECT customer_unique_id AS visitor_id, count(DISTINCT customer_state)::INTEGER AS n_states,
       list_sort(list(DISTINCT customer_state) FILTER (WHERE customer_state IS NOT NULL)) AS states
FROM known GROUP BY customer_unique_id HAVING count(DISTINCT customer_state) >= 2"""
)
