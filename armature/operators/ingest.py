"""Ingest: raw order snapshots, payments and customers to tidy enriched orders.

* ``current_orders``  the latest extracted snapshot of every order.
* ``order_revenue``   payments summed per order, re-sent copies counted once.
* ``customer_lookup`` one row per customer record.
* ``enrich_orders``   current orders with revenue and the customer's person,
  city and state; no order is dropped for status, date or missing payment.
* ``enrich_snapshots`` the same for one batch of snapshots, which reads only
  that batch's payments and customers into its joins.

Shuffle plan: current orders and revenue both come out hash-partitioned on
``order_id`` with the session's partition count, so the revenue join reuses
both partitionings.  The customer join runs as a salted join because one
guest-checkout ``customer_id`` can hold a large share of all orders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.text import normalised_status
from armature.operators.skew import hot_keys, salted_join
from armature.sources.contract import require_columns
from armature.sources.schemas import MONEY_SUM

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_city", "customer_state"]
#: Snapshots of a batch whose ids every task may hold.
SMALL_BATCH = 100_000
ENRICHED_COLUMNS = ORDER_COLUMNS + ["order_revenue", "customer_unique_id", "customer_city", "customer_state"]


def latest_per_key(df: DataFrame, key: str | list[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so superseded snapshots are dropped map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_orders(orders: DataFrame) -> DataFrame:
    """Current state of every order: its snapshot with the latest ``extracted_at``.

    Snapshots tied on ``extracted_at`` are copies, so any of them will do.
    Status text and NULL timestamps are kept as written.
    """
    require_columns(orders, ["order_id", "extracted_at"], "orders")
    return latest_per_key(orders, "order_id", "extracted_at")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential): re-sent copies collapsed.

    Copies are equal in those two columns, so the hash aggregation keeps any
    of them; its map-side partial step collapses copies before the shuffle,
    so even a key whose copies hold a large share of all rows stays cheap.
    """
    require_columns(payments, ["order_id", "payment_sequential", "payment_value"], "payments")
    return payments.groupBy("order_id", "payment_sequential").agg(F.max("payment_value").alias("payment_value"))


def order_revenue(payments: DataFrame) -> DataFrame:
    """Revenue per order id found in payments: distinct payments summed, NULL values as 0.

    Two hash aggregations, each with a map-side partial step: copies first
    collapse per (order, sequence), then payments sum per order.
    """
    return (
        distinct_payments(payments)
        .groupBy("order_id")
        .agg(F.sum(F.coalesce(F.col("payment_value"), F.lit(0))).cast(MONEY_SUM).alias("order_revenue"))
    )


def customer_lookup(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``: rows per id are copies, so a hash-based ``distinct`` suffices."""
    require_columns(customers, CUSTOMER_COLUMNS, "customers")
    return customers.select(*CUSTOMER_COLUMNS).distinct()


def hot_customer_ids(orders: DataFrame) -> DataFrame:
    """Customer ids with more order rows than one task should join, from a sample of the id column."""
    return hot_keys(orders.select("customer_id"), "customer_id")


def attach_customers(
    orders: DataFrame, customers: DataFrame, how: str = "left", hot: DataFrame | None = None
) -> DataFrame:
    """Orders with person, city and state of their customer record.

    A salted join on ``customer_id`` spreads a hot guest record's orders over
    many tasks; ``order_id`` is the spreading column.  Rows per ``customer_id``
    are copies, so the join itself collapses them and customers move once.
    """
    require_columns(customers, CUSTOMER_COLUMNS, "customers")
    records = customers.select(*CUSTOMER_COLUMNS)
    return salted_join(orders, records, "customer_id", how, hot=hot, spread=F.xxhash64("order_id"), copies=True)


def enrich_orders(
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    statuses: Iterable[str] | None = None,
) -> DataFrame:
    """Tidy order table: each current order with revenue and customer fields.

    ``order_revenue`` is NULL for an order without payment rows; customer
    fields are NULL for an unknown ``customer_id``.  ``statuses`` optionally
    keeps only orders whose trimmed, lower-cased status is listed; the status
    is still returned as written.
    """
    current = current_orders(orders).select(*ORDER_COLUMNS)
    if statuses is not None:
        wanted = [s.strip().lower() for s in statuses]
        current = current.where(normalised_status("order_status").isin(wanted))
    with_revenue = current.join(order_revenue(payments), "order_id", "left")
    hot = hot_customer_ids(orders)
    return attach_customers(with_revenue, customers, hot=hot).select(*ENRICHED_COLUMNS)


def later_snapshots(snapshots: DataFrame, known: DataFrame | None) -> DataFrame:
    """The newest of these snapshots per order, unless ``known`` (order_id, extracted_at) has one as late."""
    newest = current_orders(snapshots).select(*ORDER_COLUMNS, "extracted_at")
    if known is None:
        return newest
    before = known.select(F.col("order_id").alias("_id"), F.col("extracted_at").alias("_at"))
    return newest.join(before, (F.col("order_id") == F.col("_id")) & (F.col("extracted_at") <= F.col("_at")), "left_anti")


def extracted_after(snapshots: DataFrame, known: DataFrame) -> bool:
    """Whether every one of these snapshots was extracted after all that are known."""
    first = snapshots.agg(F.min("extracted_at")).first()[0]
    last = known.agg(F.max("extracted_at")).first()[0]
    return first is not None and last is not None and first > last


def replace_orders(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """The stored orders with those that ``changed`` holds, one row each, replaced or added."""
    ids = changed.select(F.col("order_id").alias("_id"))
    return stored.join(ids, F.col("order_id").eqNullSafe(F.col("_id")), "left_anti").unionByName(changed)


def enrich_snapshots(snapshots: DataFrame, payments: DataFrame, customers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The newest of these snapshots per order, enriched like ``enrich_orders``, and its ``extracted_at``.

    Orders of which ``known`` has a snapshot as late are left out.  Beside a batch of up to SMALL_BATCH rows, payments and customers of other
    orders leave at their scans.  A larger batch needs a good part of them, so
    they go straight into the joins.
    """
    newest = later_snapshots(snapshots, known)
    if snapshots.limit(SMALL_BATCH + 1).count() <= SMALL_BATCH:
        payments = payments.join(F.broadcast(snapshots.select("order_id")), "order_id", "left_semi")
        customers = customers.join(F.broadcast(snapshots.select("customer_id")), "customer_id", "left_semi")
    with_revenue = newest.join(order_revenue(payments), "order_id", "left")
    return attach_customers(with_revenue, customers, hot=hot_customer_ids(snapshots)).select(*ENRICHED_COLUMNS, "extracted_at")


def enrich_tpch_orders(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Enriched orders from a TPC-H style star schema.

    The order key is the order, line items are its payments (extended price
    as money, every line counted), the customer key is both the customer
    record and the person, the nation name is the segment and the market
    segment stands in for the city.
    """
    revenue = (
        lineitem.groupBy(F.col("l_orderkey").alias("_ok"))
        .agg(F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).cast(MONEY_SUM).alias("order_revenue"))
    )
    people = customer.join(nation, customer["c_nationkey"] == nation["n_nationkey"], "left").select(
        F.col("c_custkey").alias("_ck"),
        F.col("c_custkey").cast("string").alias("customer_unique_id"),
        F.col("c_mktsegment").alias("customer_city"),
        F.col("n_name").alias("customer_state"),
    )
    base = orders.select(
        F.col("o_orderkey").alias("_ok"),
        F.col("o_orderkey").cast("string").alias("order_id"),
        F.col("o_custkey").alias("_ck"),
        F.col("o_custkey").cast("string").alias("customer_id"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("order_purchase_timestamp"),
    )
    hot = hot_keys(orders.select(F.col("o_custkey").alias("_ck")), "_ck")
    with_revenue = base.join(revenue, "_ok", "left")
    return salted_join(with_revenue, people, "_ck", "left", hot=hot, spread=F.xxhash64("order_id")).select(*ENRICHED_COLUMNS)
