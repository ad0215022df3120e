"""Arm results as they stood on each past day, before late and corrected orders came in.

Recomputing the experiment for every day would read all orders once per day.
Here each order snapshot is a change on the day it came and is taken back on
the day its successor came.  Changes add up: first per visitor and state, then
per visitor, then per arm.  So all days together cost about one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.stats import ratio
from armature.operators.experiment import assign_hashed, window_condition
from armature.operators.ingest import attach_customers, hot_customer_ids, latest_per_key, order_revenue
from armature.settings import ExperimentSettings
from armature.sources.schemas import MONEY_SUM


def _running(*by: str):
    return Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def order_changes(orders: DataFrame, payments: DataFrame, customers: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Per visitor, state and day: by how much orders, orders in the window and their revenue changed.

    What came before the first day of the window counts as that day's change.
    """
    first = F.to_date(settings.start_ts())
    dated = orders.withColumn("day", F.greatest(F.to_date("extracted_at"), first))
    newest = latest_per_key(dated, ["order_id", "day"], "extracted_at")
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    spans = newest.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "day", until.alias("until"))
    paid = spans.join(order_revenue(payments), "order_id", "left")
    known = attach_customers(paid, customers, how="inner", hot=hot_customer_ids(orders)).where(F.col("customer_unique_id").isNotNull())
    counts = window_condition(settings)
    both = F.array(F.struct(F.col("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    changes = known.select(
        F.col("customer_unique_id").alias("visitor_id"), F.col("customer_state").alias("segment"), counts.cast("int").alias("sold"),
        F.when(counts, F.col("order_revenue")).alias("revenue"), F.inline(both)).where(F.col("day").isNotNull())
    return changes.groupBy("visitor_id", "segment", "day").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("sold")).alias("sold"),
        F.sum(F.col("sign") * F.coalesce("revenue", F.lit(0))).cast(MONEY_SUM).alias("revenue"))


def results_as_known(orders: DataFrame, payments: DataFrame, customers: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Arm KPIs for each day on which orders were extracted, from what was known by its end.

    Days begin with the test window; an arm without visitors has no row.
    """
    cells = order_changes(orders, payments, customers, settings)
    # A visitor has one experiment row per state with any order, so states come and go as well.
    had = F.sum("orders").over(_running("visitor_id", "segment"))
    states = (had > 0).cast("int") - (had - F.col("orders") > 0).cast("int")
    steps = cells.withColumn("states", states).groupBy("visitor_id", "day").agg(*(F.sum(c).alias(c) for c in ("states", "sold", "revenue")))
    now = {f"{c}_now": F.sum(c).over(_running("visitor_id")) for c in ("states", "sold", "revenue")}
    steps = steps.withColumns(now)

    def change(value) -> Column:
        after = [F.col(f"{c}_now") for c in ("states", "sold", "revenue")]
        before = [F.col(f"{c}_now") - F.col(c) for c in ("states", "sold", "revenue")]
        return value(*after) - value(*before)

    figures = {
        "visitors": change(lambda states, sold, revenue: (states > 0).cast("long")),
        "conversions": change(lambda states, sold, revenue: F.when(sold > 0, states).otherwise(0)),
        "revenue": change(lambda states, sold, revenue: (states * revenue).cast(MONEY_SUM)),
    }
    daily = assign_hashed(steps.select("visitor_id", "day", *(c.alias(n) for n, c in figures.items())), settings)
    per_arm = daily.groupBy("group", "day").agg(*(F.sum(c).alias(c) for c in figures))
    days = orders.select(F.to_date("extracted_at").alias("day")).distinct().where(F.col("day") >= F.to_date(settings.start_ts()))
    grid = days.select("day", F.explode(F.array(*map(F.lit, settings.arms))).alias("group"), F.lit(True).alias("_shown"))
    so_far = _running("group")
    return grid.join(per_arm, ["group", "day"], "full").select(
        F.col("day").alias("known_on"), "group", "_shown", F.sum("visitors").over(so_far).cast("long").alias("visitors"),
        F.sum("conversions").over(so_far).cast("long").alias("conversions"), F.sum("revenue").over(so_far).cast(MONEY_SUM).alias("revenue"),
    ).where(F.col("_shown") & (F.col("visitors") > 0)).drop("_shown").withColumns(
        {"cr": ratio("conversions", "visitors"), "rpv": ratio("revenue", "visitors")})
