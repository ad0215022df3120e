"""Ingest health: quarantine, audits and lists of rows that cannot join.

Each check is a join or a grouping over the raw extracts; none collects
rows to the driver.  Joins on ``customer_id`` use the salted join because a
guest-checkout record can hold a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.text import KNOWN_STATUSES, normalised_label, normalised_status
from armature.operators.ingest import current_orders, customer_lookup, hot_customer_ids
from armature.operators.skew import salted_join


def invalid_reason():
    """Why a current order cannot enter the experiment; NULL when it can."""
    status = normalised_status("order_status")
    return (
        F.when(F.col("order_purchase_timestamp").isNull(), F.lit("missing_purchase_time"))
        .when(~F.coalesce(status.isin(list(KNOWN_STATUSES)), F.lit(False)), F.lit("unknown_status"))
    )


def with_validation(orders: DataFrame) -> DataFrame:
    """Current orders with a ``reason`` column (NULL for valid orders)."""
    return current_orders(orders).withColumn("reason", invalid_reason())


def quarantined(validated: DataFrame) -> DataFrame:
    """Invalid current orders with their status as written and the reason."""
    return validated.where(F.col("reason").isNotNull()).select("order_id", "order_status", "reason")


def valid_orders(validated: DataFrame) -> DataFrame:
    """Valid current orders, all snapshot columns."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def payment_order_ids(payments: DataFrame) -> DataFrame:
    return payments.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Current orders with no payment row at all (NULL or zero payments still count as paid)."""
    return (
        current_orders(orders)
        .select("order_id", "order_status", "order_purchase_timestamp")
        .join(payment_order_ids(payments), "order_id", "left_anti")
    )


def orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct payments whose order id appears in no order snapshot."""
    seen = orders.select("order_id").distinct()
    return (
        payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
        .dropDuplicates(["order_id", "payment_sequential"])
        .join(seen, "order_id", "left_anti")
    )


def unknown_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose customer id has no customer record."""
    cur = current_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp")
    known = customer_lookup(customers).select("customer_id")
    hot = hot_customer_ids(orders)
    return salted_join(cur, known, "customer_id", "left_anti", hot=hot, spread=F.xxhash64("order_id")).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )


def ingest_summary(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of ingest health counts.

    Orders and payments are each reduced to one row per order id, with
    map-side partial steps, and meet in one full join; customers follow with
    the number of distinct records per id.  So each table is read once, and
    the enriched row count (which exceeds the orders where a customer id has
    conflicting records) needs no enrichment.
    """
    newest = F.max(F.struct("extracted_at", "customer_id", "order_purchase_timestamp"))
    per_order = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_snapshots"), newest.alias("_newest"))
    per_payment = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_payments"))
    records = customer_lookup(customers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_records"))
    both = per_order.join(per_payment, "order_id", "full").select("*", F.col("_newest.customer_id").alias("customer_id"))
    rows = salted_join(both, records, "customer_id", "left", hot=hot_customer_ids(orders), spread=F.xxhash64("order_id"))
    ordered = F.col("_snapshots").isNotNull()
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return rows.agg(
        total("_snapshots").alias("order_rows"),
        F.count_if(ordered & F.col("order_id").isNotNull()).alias("current_orders"),
        F.count_if(ordered & F.col("_payments").isNull()).alias("unpaid_orders"),
        F.count_if(ordered & F.col("_records").isNull()).alias("unknown_customer_orders"),
        F.count_if(ordered & F.col("_newest.order_purchase_timestamp").isNull()).alias("missing_purchase_time"),
        total("_payments").alias("payment_rows"),
        F.count_if(~ordered & F.col("order_id").isNotNull()).alias("orphan_payment_orders"),
        total(F.when(ordered, F.coalesce("_records", F.lit(1)))).alias("enriched_rows"),
    )


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct whole rows (NULLs equal) and repeated rows of one table."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("n_rows") - F.col("distinct_rows"))


def duplicate_rows_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_rows`` for each named table, one row per table."""
    out = None
    for name, df in tables.items():
        part = duplicate_rows(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def multi_state_visitors(enriched: DataFrame) -> DataFrame:
    """People whose orders show two or more distinct non-NULL states."""
    pairs = (
        enriched.where(F.col("customer_unique_id").isNotNull() & F.col("customer_state").isNotNull())
        .select(F.col("customer_unique_id").alias("visitor_id"), F.col("customer_state").alias("state"))
        .distinct()
    )
    return _several(pairs, "state", "n_states", "states")


def _several(pairs: DataFrame, value: str, count_name: str, list_name: str) -> DataFrame:
    """Visitors with two or more distinct values among de-duplicated (visitor, value) pairs.

    The pairs come from a hash aggregation (map-side combined), so the list
    is collected only over distinct pairs, a handful per visitor.
    """
    return (
        pairs.groupBy("visitor_id")
        .agg(F.count(F.lit(1)).cast("int").alias(count_name), F.array_sort(F.collect_list(value)).alias(list_name))
        .where(F.col(count_name) >= 2)
    )


def visitors_in_several_arms(assignments: DataFrame) -> DataFrame:
    """Visitors the assignment log places in two or more distinct arms."""
    pairs = (
        assignments.select("visitor_id", normalised_label("group").alias("arm"))
        .where(F.col("arm").isNotNull() & F.col("visitor_id").isNotNull())
        .distinct()
    )
    return _several(pairs, "arm", "n_arms", "arms")
