"""Declared schemas of the raw shop extracts and of the stored tables.

Raw tables are bound by column name, never by position, so extra columns and
any column order are accepted while a missing column is an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
# Sums of money are widened to the largest decimal so no total overflows.
MONEY_SUM = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def schema_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = schema_of(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
    ("extracted_at", TS),
)

ORDER_PAYMENTS = schema_of(
    ("order_id", T.StringType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", MONEY),
)

SHOP_CUSTOMERS = schema_of(
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

ARM_ASSIGNMENTS = schema_of(
    ("visitor_id", T.StringType()),
    ("group", T.StringType()),
    ("assigned_at", TS),
)

SHOP_CLICKS = schema_of(
    ("visitor_id", T.StringType()),
    ("clicked_at", TS),
    ("event_type", T.StringType()),
    ("order_id", T.StringType()),
    ("campaign", T.StringType()),
    ("click_cost", MONEY),
)

ORDERS_ENRICHED = schema_of(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_revenue", MONEY_SUM),
    ("customer_unique_id", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

# Current orders with the reason why one is invalid, stored apart by ``valid``.
VALIDATED_ORDERS = T.StructType(
    [*SHOP_ORDERS, T.StructField("reason", T.StringType()), T.StructField("valid", T.BooleanType())])

# Orders of a test window, stored apart by whether the click stream has their purchase.
CHECKED_SALES = schema_of(
    ("order_id", T.StringType()),
    ("visitor_id", T.StringType()),
    ("converted_at", TS),
    ("revenue", MONEY_SUM),
    ("tracked", T.BooleanType()),
)

# Enriched orders as live tables keep them, with the time that decides which snapshot of an order is newer.
ENRICHED_SNAPSHOTS = T.StructType([*ORDERS_ENRICHED, T.StructField("extracted_at", TS)])

EXPERIMENT_TABLE = schema_of(
    ("visitor_id", T.StringType()),
    ("group", T.StringType()),
    ("segment", T.StringType()),
    ("exposed_at", TS),
    ("converted", T.IntegerType()),
    ("converted_at", TS),
    ("revenue", MONEY_SUM),
)

ARM_INTERVALS = schema_of(
    ("group", T.StringType()),
    ("visitors", T.LongType()),
    ("conversions", T.LongType()),
    ("revenue", MONEY_SUM),
    ("cr", T.DoubleType()),
    ("rpv", T.DoubleType()),
    ("cr_low", T.DoubleType()),
    ("cr_high", T.DoubleType()),
)

DAILY_KPIS = schema_of(
    ("date", T.DateType()),
    ("group", T.StringType()),
    ("conversions", T.LongType()),
    ("revenue", MONEY_SUM),
    ("visitors", T.LongType()),
    ("cr_day", T.DoubleType()),
)

SEGMENT_KPIS = schema_of(
    ("segment", T.StringType()),
    ("group", T.StringType()),
    ("visitors", T.LongType()),
    ("conversions", T.LongType()),
    ("revenue", MONEY_SUM),
    ("cr", T.DoubleType()),
    ("rpv", T.DoubleType()),
)

EVENTS = schema_of(
    ("event_id", T.LongType()),
    ("ts", TS),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
    ("value", T.DoubleType()),
    ("props", T.StringType()),
)

# Raw extracts by the file name they are stored under.
RAW_TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_payments": ORDER_PAYMENTS,
    "shop_customers": SHOP_CUSTOMERS,
    "arm_assignments": ARM_ASSIGNMENTS,
    "shop_clicks": SHOP_CLICKS,
}
