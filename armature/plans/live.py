"""Live queries: the streaming merge of order snapshots and click-stream results.

Each query runs its stream over the folder's table with an available-now
trigger (every file present is processed, then the stream stops), keeping
progress in a checkpoint under a fresh folder of the shared scratch root,
and returns the live table as it stands after the last micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.plans.analysis import ARM_KPIS_SQL, DAILY_KPIS_SQL
from armature.plans.clicks import CLICKS_CTE
from armature.plans.common import REVENUE_CTE, shop
from armature.plans.experiment import VISITOR_OUTCOMES_SQL
from armature.plans.orders import ORDERS_ENRICHED_SQL
from armature.sources import schemas
from armature.sources.store import new_run_folder
from armature.sources.tables import read_raw, table_path
from armature.streaming.clicks import LiveClickResults
from armature.streaming.live import LiveEvents, LiveOrders, file_stream


def run_live_orders(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> LiveOrders:
    """Merge the folder's order snapshots as a stream; returns the live tables' owner."""
    root = new_run_folder(spark, "live-orders")
    t = shop(spark, tables_dir)
    live = LiveOrders(spark, root, t.payments, t.customers)
    stream = file_stream(spark, table_path(tables_dir, "shop_orders"), schemas.SHOP_ORDERS, max_files_per_trigger)
    live.start(stream, f"{root}/_checkpoint").awaitTermination()
    return live


def streaming_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of enriched orders, into which each arriving snapshot is merged (newest wins)."""
    live = run_live_orders(spark, tables_dir)
    live.compact()
    return live.stored_orders()


def live_arm_kpis_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm KPIs kept up to date as order snapshots arrive."""
    return run_live_orders(spark, tables_dir).arm_kpis()


def live_visitor_outcomes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-visitor window outcomes kept up to date as order snapshots arrive."""
    return run_live_orders(spark, tables_dir).visitor_outcomes()


def streaming_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily conversions per arm kept up to date as order snapshots arrive."""
    return run_live_orders(spark, tables_dir).daily_kpis()


def events_live_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live arm results from the click-stream events: users, purchasers, purchase value."""
    root = new_run_folder(spark, "live-events")
    live = LiveEvents(spark, root)
    stream = file_stream(spark, table_path(tables_dir, "events"), schemas.EVENTS)
    live.start(stream, f"{root}/_checkpoint").awaitTermination()
    return live.arm_kpis()


def live_click_results_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live experiment results over shop traffic: the click stream joined to the orders it led to."""
    live = LiveClickResults(spark, new_run_folder(spark, "live-clicks"), read_raw(spark, tables_dir, "order_payments"))
    streams = [file_stream(spark, table_path(tables_dir, name), schemas.RAW_TABLES[name]) for name in ("shop_clicks", "shop_orders")]
    for query in live.start(*streams):
        query.awaitTermination()
    return live.arm_kpis()


# What the live tables equal once the stream has caught up, in DuckDB SQL.
STREAMING_ENRICHED_ORDERS_SQL = ORDERS_ENRICHED_SQL
LIVE_ARM_KPIS_STREAM_SQL = ARM_KPIS_SQL
LIVE_VISITOR_OUTCOMES_STREAM_SQL = VISITOR_OUTCOMES_SQL
STREAMING_DAILY_KPIS_SQL = DAILY_KPIS_SQL
LIVE_CLICK_RESULTS_STREAM_SQL = "WITH " + REVENUE_CTE + "," + CLICKS_CTE + """,
sales AS (
    SELECT "group", visitor_id, order_id FROM window_clicks WHERE event_type = 'purchase' AND order_id IN (SELECT order_id FROM shop_orders)
),
sold AS (
    SELECT "group", sum(order_revenue) AS revenue FROM (SELECT DISTINCT "group", order_id FROM sales) JOIN revenue USING (order_id) GROUP BY ALL
),
buyers AS (SELECT "group", count(DISTINCT visitor_id) AS conversions FROM sales GROUP BY ALL),
visitors AS (SELECT "group", count(DISTINCT visitor_id) AS visitors FROM window_clicks GROUP BY ALL)
SELECT "group", visitors, coalesce(conversions, 0) AS conversions, coalesce(revenue, 0) AS revenue,
       coalesce(conversions, 0) / visitors AS cr, coalesce(revenue, 0)::DOUBLE / visitors AS rpv
FROM visitors LEFT JOIN buyers USING ("group") LEFT JOIN sold USING ("group")"""
