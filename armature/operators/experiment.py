"""Experiment build: enriched orders to per-visitor outcomes and arms.

The visitor is the person (``customer_unique_id``) and the segment is the
customer's state.  Every person with a current order of any date and a known
customer record is in the population, once per state seen.  Conversion and
revenue come from the orders inside the test window, and are repeated on
each of a person's segment rows.

Shuffle plan: population and outcomes come out of one hash aggregation keyed
by (visitor, segment), with the window applied as conditional aggregates; its
map-side step collapses a hot guest person to one row per task and segment
before the shuffle.  The visitor's totals then come from a window over those
few rows per visitor, so experiment rows need no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.assignment import hashed_arm
from armature.functions.stats import ratio
from armature.functions.text import normalised_label, normalised_status
from armature.operators.ingest import latest_per_key
from armature.operators.skew import salted_join
from armature.settings import ExperimentSettings
from armature.sources.contract import require_columns
from armature.sources.schemas import MONEY_SUM

EXPERIMENT_COLUMNS = ["visitor_id", "group", "segment", "exposed_at", "converted", "converted_at", "revenue"]
_ENRICHED_NEEDED = ["order_id", "order_status", "order_purchase_timestamp", "order_revenue",
                    "customer_unique_id", "customer_state"]


def known_orders(enriched: DataFrame) -> DataFrame:
    """Enriched orders whose customer record exists (the person is known)."""
    require_columns(enriched, _ENRICHED_NEEDED, "orders_enriched")
    return enriched.where(F.col("customer_unique_id").isNotNull())


def in_window(ts: Column, start: Column, end: Column) -> Column:
    """Inclusive window test; a NULL time is outside."""
    return F.coalesce(ts.between(start, end), F.lit(False))


def window_condition(settings: ExperimentSettings) -> Column:
    cond = in_window(F.col("order_purchase_timestamp"), settings.start_ts(), settings.end_ts())
    if settings.statuses is not None:
        wanted = [s.strip().lower() for s in settings.statuses]
        cond = cond & F.coalesce(normalised_status("order_status").isin(wanted), F.lit(False))
    return cond


def window_orders(enriched: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Current orders with known customer purchased inside the window."""
    return known_orders(enriched).where(window_condition(settings)).select(
        "order_id",
        F.col("customer_unique_id").alias("visitor_id"),
        F.col("order_purchase_timestamp").alias("converted_at"),
        F.col("order_revenue").alias("revenue"),
    )


def visitor_population(enriched: DataFrame) -> DataFrame:
    """Distinct (visitor, segment) pairs over all current orders; NULL state is its own segment."""
    return (
        known_orders(enriched)
        .select(F.col("customer_unique_id").alias("visitor_id"), F.col("customer_state").alias("segment"))
        .distinct()
    )


def earliest_order_key() -> Column:
    """Rank of an order for 'earliest': purchase time (NULL last), then order id."""
    ts = F.col("order_purchase_timestamp")
    return F.struct(ts.isNull().alias("no_ts"), ts.alias("ts"), F.col("order_id").alias("oid"))


def visitor_population_one_segment(enriched: DataFrame) -> DataFrame:
    """One row per person; segment is the state of the person's earliest order."""
    return (
        known_orders(enriched)
        .groupBy(F.col("customer_unique_id").alias("visitor_id"))
        .agg(F.min_by("customer_state", earliest_order_key()).alias("segment"))
    )


def visitor_cells(enriched: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Window outcome per (person, state) cell: order count, first purchase and revenue.

    One row per distinct (visitor, segment) pair over all current orders
    with a known customer (a NULL state is a segment of its own).  The keys
    and fixed-width buffers keep this a hash aggregation whose map-side step
    collapses a hot guest person to one row per task and segment.
    """
    win = window_condition(settings)
    return (
        known_orders(enriched)
        .groupBy(F.col("customer_unique_id").alias("visitor_id"), F.col("customer_state").alias("segment"))
        .agg(
            F.count(F.when(win, F.lit(1))).alias("cell_conversions"),
            F.min(F.when(win, F.col("order_purchase_timestamp"))).alias("cell_first"),
            F.sum(F.when(win, F.coalesce(F.col("order_revenue"), F.lit(0)))).alias("cell_revenue"),
        )
    )


def _first_order_cells(enriched: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Cells with only the state of each person's earliest order, carrying all its window outcome."""
    win = window_condition(settings)
    return (
        known_orders(enriched)
        .groupBy(F.col("customer_unique_id").alias("visitor_id"))
        .agg(
            F.min_by("customer_state", earliest_order_key()).alias("segment"),
            F.count(F.when(win, F.lit(1))).alias("cell_conversions"),
            F.min(F.when(win, F.col("order_purchase_timestamp"))).alias("cell_first"),
            F.sum(F.when(win, F.coalesce(F.col("order_revenue"), F.lit(0)))).alias("cell_revenue"),
        )
    )


def cells(enriched: DataFrame, settings: ExperimentSettings, one_segment: bool = False) -> DataFrame:
    return _first_order_cells(enriched, settings) if one_segment else visitor_cells(enriched, settings)


def visitor_outcomes(enriched: DataFrame, settings: ExperimentSettings, one_segment: bool = False) -> DataFrame:
    """Per person: experiment row count, window order count, first window purchase and revenue.

    One row per person in the population; ``n_rows`` is the number of the
    person's segment rows (one with ``one_segment``).  A hash aggregation of
    the cells, which hold at most a few rows per person.
    """
    return (
        cells(enriched, settings, one_segment)
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("cell_conversions").alias("conversions"),
            F.min("cell_first").alias("first_conv_at"),
            F.coalesce(F.sum("cell_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
    )


def spending_before(enriched: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Per person: arm, revenue in the window (``revenue``) and from orders before it (``before``)."""
    spent = lambda when: F.coalesce(F.sum(F.when(when, F.col("order_revenue"))), F.lit(0)).cast(MONEY_SUM)
    before = F.col("order_purchase_timestamp") < settings.start_ts()
    people = known_orders(enriched).groupBy(F.col("customer_unique_id").alias("visitor_id")).agg(
        spent(window_condition(settings)).alias("revenue"), spent(before).alias("before"))
    return assign_hashed(people, settings)


def converter_outcomes(enriched: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Visitors with at least one window order: conversions, first_conv_at, revenue."""
    return (
        window_orders(enriched, settings)
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            F.min("converted_at").alias("first_conv_at"),
            F.coalesce(F.sum(F.coalesce(F.col("revenue"), F.lit(0))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
    )


def assign_hashed(df: DataFrame, settings: ExperimentSettings, id_col: str = "visitor_id") -> DataFrame:
    """Add ``group`` from the seeded hash of the visitor id."""
    return df.withColumn("group", hashed_arm(id_col, settings.seed, settings.arms, settings.weights))


def given_arms(assignments: DataFrame) -> DataFrame:
    """Per visitor, the arm of the latest assignment with a usable label.

    Labels are trimmed and upper-cased; NULL and empty labels are ignored.
    """
    require_columns(assignments, ["visitor_id", "group", "assigned_at"], "arm_assignments")
    clean = assignments.select(
        "visitor_id", normalised_label("group").alias("group"), "assigned_at"
    ).where(F.col("group").isNotNull() & F.col("visitor_id").isNotNull())
    return latest_per_key(clean, "visitor_id", "assigned_at")


def experiment_table(
    enriched: DataFrame,
    settings: ExperimentSettings,
    one_segment: bool = False,
    arms: DataFrame | None = None,
) -> DataFrame:
    """Per-visitor experiment outcomes keyed by (visitor_id, segment).

    The visitor's totals over all its cells are a window aggregate
    partitioned by visitor, so they repeat on each segment row without a
    join.  Arms come from the seeded hash unless ``arms`` (visitor_id,
    group) is given, in which case visitors without an arm are left out.
    """
    per_visitor = Window.partitionBy("visitor_id")
    rows = cells(enriched, settings, one_segment).select(
        "visitor_id",
        "segment",
        F.sum("cell_conversions").over(per_visitor).alias("conversions"),
        F.min("cell_first").over(per_visitor).alias("converted_at"),
        F.sum("cell_revenue").over(per_visitor).alias("window_revenue"),
    )
    if arms is None:
        rows = assign_hashed(rows, settings)
    else:
        rows = rows.join(arms.select("visitor_id", "group"), "visitor_id", "inner")
    return rows.select(
        "visitor_id",
        "group",
        "segment",
        settings.start_ts().alias("exposed_at"),
        (F.col("conversions") > 0).cast("int").alias("converted"),
        "converted_at",
        F.coalesce(F.col("window_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def exposure_curve(orders: DataFrame, arms: DataFrame, days: int = 30) -> DataFrame:
    """Share of each arm's visitors who ordered within so many days of their own exposure.

    ``orders`` has visitor_id, order_id and order_purchase_timestamp; ``arms``
    has one row per visitor with group and assigned_at.  Only the first order
    at or after the exposure counts; a day is a full 24 hours.  Every arm has a
    row for each day from 0 to ``days``.
    """
    purchases = orders.where(F.col("order_purchase_timestamp").isNotNull())
    exposed = salted_join(purchases, arms.select("visitor_id", "group", "assigned_at"), "visitor_id", "inner", spread=F.xxhash64("order_id"))
    since = F.col("order_purchase_timestamp") - F.col("assigned_at")
    first = exposed.where(F.col("order_purchase_timestamp") >= F.col("assigned_at")).groupBy("visitor_id", "group").agg(
        F.date_part(F.lit("DAY"), F.min(since)).alias("day"))
    ordered = first.where(F.col("day") <= days).groupBy("group", "day").agg(F.count(F.lit(1)).alias("n"))
    sizes = arms.groupBy("group").agg(F.count(F.lit(1)).alias("visitors"))
    grid = sizes.select("group", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day"), "visitors")
    so_far = Window.partitionBy("group").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(ordered, ["group", "day"], "left").select(
        "group", "day", "visitors", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("long").alias("conversions"),
    ).withColumn("cr", ratio("conversions", "visitors"))


def monthly_window_kpis(
    enriched: DataFrame,
    settings: ExperimentSettings,
    first_month: str = "2016-09-01",
    last_month: str = "2018-09-01",
) -> DataFrame:
    """Arm KPIs with the test window moved to each calendar month.

    The window of month M runs from its first day at 00:00:00 to its last day
    at 00:00:00, both inclusive, so the windows never overlap and each order
    falls in at most one.  A visitor with several segment rows counts once in
    ``visitors`` and once per row in the sums.

    Orders are summed once per visitor, state and month; what follows sorts
    these few rows per visitor, with no join and no second reading of orders.
    """
    ts = F.col("order_purchase_timestamp")
    month = F.trunc(ts, "month")
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    inside = (ts <= F.last_day(ts).cast("timestamp_ntz")) & month.between(first, last)
    cells = (
        known_orders(enriched)
        .groupBy(F.col("customer_unique_id").alias("visitor_id"), F.col("customer_state").alias("segment"), F.when(inside, month).alias("month"))
        .agg(F.sum(F.coalesce(F.col("order_revenue"), F.lit(0))).alias("revenue"))
    )
    by_segment = Window.partitionBy("visitor_id").orderBy("segment")
    by_month = Window.partitionBy("visitor_id").orderBy("month")
    rank = F.dense_rank().over(by_segment)
    ranked = cells.withColumn("n_rows", rank).withColumn("n_rows", F.max("n_rows").over(Window.partitionBy("visitor_id")))
    # The first row of each visitor's month, and of each visitor, stands for it in the counts.
    new_visitor = F.row_number().over(by_month) == 1
    new_month = new_visitor | ~F.lag("month").over(by_month).eqNullSafe(F.col("month"))
    rows = ranked.withColumns({"_new_month": new_month, "_new_visitor": new_visitor})
    sums = assign_hashed(rows, settings).groupBy("month", "group").agg(
        F.count_if("_new_visitor").alias("visitors"),
        F.sum(F.when(F.col("_new_month"), F.col("n_rows")).otherwise(0)).cast("bigint").alias("conversions"),
        F.sum(F.col("revenue") * F.col("n_rows")).cast(MONEY_SUM).alias("revenue"),
    )
    # A visitor was counted in one month only, or in none, so these counts add up to the arm.
    sizes = sums.groupBy("group").agg(
        F.sum("visitors").cast("bigint").alias("visitors"), F.collect_list(F.struct("month", "conversions", "revenue")).alias("_found"))
    months = sizes.select("group", "visitors", "_found", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    found = F.get(F.filter("_found", lambda m: m["month"] == F.col("month")), F.lit(0))
    return months.withColumn("_found", found).select(
        "month", "group", "visitors",
        F.coalesce("_found.conversions", F.lit(0)).cast("bigint").alias("conversions"),
        F.coalesce("_found.revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    ).withColumns({"cr": ratio("conversions", "visitors"), "rpv": ratio("revenue", "visitors")})
