"""Operators over a shop's click stream: ad attribution, funnels and visits.

A shared guest account can hold a tenth of all clicks, so no operator sorts a
whole visitor in one task.  Each cuts a visitor's events into spans of a few
minutes, works on every span by itself, and then carries what matters from
span to span: the last ad click, the funnel step reached, or an open visit.
A visitor has at most as many spans as the period has, however many clicks.

Rows of one visitor and instant are copies, sent again by the collector.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.stats import ratio, two_sided_p
from armature.functions.text import normalised_status
from armature.operators.experiment import assign_hashed, in_window
from armature.settings import ExperimentSettings
from armature.sources.contract import require_columns
from armature.sources.schemas import MONEY_SUM

SPAN_MINUTES = 10
FUNNEL = ("view", "cart", "checkout", "purchase")
#: Minutes without an event after which a visitor's next event starts a new visit.
VISIT_GAP_MINUTES = 30


def span_of(at: Column) -> Column:
    """Number of the span of SPAN_MINUTES in which a wall-clock time lies."""
    minutes = F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(at) * 60 + F.minute(at)
    return F.floor(minutes / SPAN_MINUTES)


def clean_clicks(clicks: DataFrame, settings: ExperimentSettings | None = None) -> DataFrame:
    """Each click once, with event type and campaign trimmed and lower-cased; with settings, those of the test window.

    An empty campaign is none.
    """
    require_columns(clicks, ["visitor_id", "clicked_at", "event_type", "order_id", "campaign", "click_cost"], "shop_clicks")
    if settings is not None:
        clicks = clicks.where(in_window(F.col("clicked_at"), settings.start_ts(), settings.end_ts()))
    return clicks.select(
        "visitor_id", "clicked_at", normalised_status("event_type").alias("event_type"), "order_id",
        F.nullif(normalised_status("campaign"), F.lit("")).alias("campaign"), "click_cost",
    ).distinct()


def with_latest(facts: DataFrame, marks: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Every fact with the ``value`` of its key's latest mark at or before its time ``at``; NULL if there is none.

    ``marks`` has the columns ``key``, ``at`` and ``value``.  Facts keep all
    their columns, and each stays one row.  Both sides are sorted together
    within spans; only each span's last mark goes on to later spans.
    """
    fact = F.struct(*(F.col(f"`{c}`") for c in facts.columns))
    mark = F.struct(F.col(at).alias("at"), F.col(value).alias("value"))
    rows = facts.select(F.col(key).alias("_key"), F.col(at).alias("_at"), fact.alias("_fact")).unionByName(
        marks.select(F.col(key).alias("_key"), F.col(at).alias("_at"), mark.alias("_mark")), allowMissingColumns=True
    ).withColumn("_span", span_of(F.col("_at")))
    # At equal times marks come first.
    order = [F.col("_at"), F.col("_fact").isNotNull()]
    so_far = Window.partitionBy("_key", "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_mark", F.last("_mark", ignorenulls=True).over(so_far)).where(F.col("_fact").isNotNull())
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("_key", "_span").agg(F.max("_mark").alias("_last"))
    carried = spans.withColumn("_last", F.last("_last", ignorenulls=True).over(earlier)).where(F.col("_last").isNotNull())
    joined = found.join(carried, ["_key", "_span"], "left")
    return joined.select("_fact.*", F.coalesce("_mark.value", "_last.value").alias(value))


def ad_returns(clicks: DataFrame, sales: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Clicks, cost, credited orders and revenue, and their ratio, per campaign and arm of the visitor.

    ``sales`` has visitor_id, converted_at and revenue.  Each sale is credited
    to its visitor's latest ad click in the test window at or before it.
    """
    ads = assign_hashed(clean_clicks(clicks, settings).where(F.col("campaign").isNotNull()), settings)
    spent = ads.groupBy("campaign", "group").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum(F.coalesce("click_cost", F.lit(0))).cast(MONEY_SUM).alias("cost"))
    marks = ads.select("visitor_id", F.col("clicked_at").alias("converted_at"), "campaign")
    credited = with_latest(sales.select("visitor_id", "converted_at", "revenue"), marks, "visitor_id", "converted_at", "campaign")
    earned = assign_hashed(credited.where(F.col("campaign").isNotNull()), settings).groupBy("campaign", "group").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("revenue", F.lit(0))).cast(MONEY_SUM).alias("revenue"))
    return spent.join(earned, ["campaign", "group"], "left").select(
        "campaign", "group", "clicks", "cost", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    ).withColumn("roas", ratio("revenue", "cost"))


def steps_reached(events: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """How many of the ``steps`` each visitor reached in order; other events may lie between.

    A step is reached at its first event at or after the moment of the step
    before.  Each span gives, for every number of steps reached before it, the
    number reached after it; a visitor's spans then follow one another.
    """
    n = len(steps)
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type"))
    rows = events.select("visitor_id", F.col("clicked_at").alias("_at"), span_of(F.col("clicked_at")).alias("_span"), step.alias("_step"))
    span = Window.partitionBy("visitor_id", "_span")
    for more in range(1, n + 1):
        # When the step is reached that comes ``more`` after the ``had`` steps of before the span.
        rows = rows.withColumns({
            f"_{had}_{more}": F.min(F.when(
                (F.col("_step") == had + more) & (F.col("_at") >= F.col(f"_{had}_{more - 1}") if more > 1 else F.lit(True)), F.col("_at"))).over(span)
            for had in range(n + 1 - more)})
    after = [F.lit(had) + sum((F.col(f"_{had}_{m}").isNotNull().cast("int") for m in range(1, n + 1 - had)), F.lit(0)) for had in range(n + 1)]
    moves = rows.groupBy("visitor_id", "_span").agg(F.max(F.array(*after)).alias("_after"))
    spans = F.array_sort(F.collect_list(F.struct("_span", "_after")))
    return moves.groupBy("visitor_id").agg(F.aggregate(spans, F.lit(0), lambda had, s: F.get(s["_after"], had)).alias("reached"))


def funnel(clicks: DataFrame, settings: ExperimentSettings, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Visitors who reached each step, and their share of those of the step before, per arm."""
    reached = assign_hashed(steps_reached(clean_clicks(clicks, settings), steps), settings)
    counts = reached.groupBy("group").agg(*(F.count_if(F.col("reached") > i).alias(f"_{i}") for i in range(len(steps))))
    rows = [
        F.struct(F.lit(s).alias("step"), F.col(f"_{i}").alias("visitors"),
                 (ratio(f"_{i}", f"_{i - 1}") if i else F.lit(None).cast("double")).alias("step_rate"))
        for i, s in enumerate(steps)
    ]
    return counts.select("group", F.inline(F.array(*rows)))


def visits(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits (visitor_id, started_at, ended_at, converted): a visitor's events with no more than the gap between them.

    Spans are first cut into parts of visits by themselves.  The gap is longer
    than a span, so each span has one part at most, and joining the parts of a
    visitor costs no more than the number of spans.
    """
    if gap_minutes < SPAN_MINUTES:
        raise ValueError(f"the gap must be at least {SPAN_MINUTES} minutes")
    parts = events.groupBy("visitor_id", span_of(F.col("clicked_at")).alias("_span")).agg(
        F.min("clicked_at").alias("_from"), F.max("clicked_at").alias("_to"),
        F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("converted"))
    in_order = Window.partitionBy("visitor_id").orderBy("_span")
    apart = F.col("_from") - F.lag("_to").over(in_order) > F.expr(f"INTERVAL '{gap_minutes}' MINUTE")
    starts = F.coalesce(apart, F.lit(True)).cast("int")
    numbered = parts.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(in_order))
    return numbered.groupBy("visitor_id", "_visit").agg(
        F.min("_from").alias("started_at"), F.max("_to").alias("ended_at"), F.max("converted").alias("converted")).drop("_visit")


def visit_test(clicks: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Large-sample test of the share of visits that convert, treatment minus control.

    The unit of assignment is the visitor, not the visit, so the variance of
    the rate comes from its spread over visitors (the delta method).
    """
    per_visitor = visits(clean_clicks(clicks, settings)).groupBy("visitor_id").agg(
        F.count(F.lit(1)).cast("double").alias("v"), F.count_if("converted").cast("double").alias("c"))
    v, c = F.col("v"), F.col("c")
    arms = assign_hashed(per_visitor, settings).groupBy("group").agg(
        F.sum(v).alias("v"), F.sum(c).alias("c"), F.count(v).alias("n"), F.sum(v * v).alias("vv"), F.sum(c * c).alias("cc"), F.sum(c * v).alias("cv"))
    # Sums of whole numbers: where every visitor converts at the same rate, their difference is exactly 0.
    squares = v * v * F.col("cc") - 2 * v * c * F.col("cv") + c * c * F.col("vv")
    var = ratio(F.col("n") * F.greatest(squares, F.lit(0.0)), F.pow(v, 4) * (F.col("n") - 1))
    of = lambda label, value: F.max(F.when(F.col("group") == label, value))
    row = arms.agg(*(
        value.alias(f"{name}_{arm}") for arm, label in (("a", settings.control), ("b", settings.treatment)) for name, value in {
            "visits": F.coalesce(of(label, v), F.lit(0)).cast("long"), "cr": of(label, c / v), "var": of(label, var)}.items()))
    both = F.col("cr_a").isNotNull() & F.col("cr_b").isNotNull()
    error, lift = F.sqrt(F.col("var_a") + F.col("var_b")), F.col("cr_b") - F.col("cr_a")
    return row.select(
        "visits_a", "visits_b", F.when(both, F.col("cr_a")).alias("cr_a"), F.when(both, F.col("cr_b")).alias("cr_b"),
        lift.alias("lift_cr"), F.when(error > 0, lift / error).alias("t"),
    ).withColumn("p_value", two_sided_p("t"))


def test_length_plan(
    clicks: DataFrame, orders: DataFrame, revenue: DataFrame, first_day: str = "2017-07-17", most_weeks: int = 8, alpha: float = 0.05, power: float = 0.8,
) -> DataFrame:
    """Visitors that so many weeks of traffic bring, and the smallest lifts that an even split of them can show.

    A sale is a purchase event whose order the shop knows; each order counts
    once per visitor, in the week of its first event.  ``revenue`` has
    order_id and order_revenue.
    """
    start = F.lit(first_day).cast("date")
    week = F.floor(F.datediff(F.to_date("clicked_at"), start) / 7).cast("int")
    events = clean_clicks(clicks).withColumn("week", week).where(F.col("week").between(0, most_weeks - 1))
    sold = events.where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull()).groupBy("order_id", "visitor_id").agg(F.min("week").alias("week"))
    known = sold.join(orders.select("order_id"), "order_id", "left_semi").join(revenue, "order_id", "left")
    rows = events.groupBy("visitor_id").agg(F.min("week").alias("week")).unionByName(
        known.select("visitor_id", "week", F.lit(1).alias("sale"), F.coalesce(F.col("order_revenue").cast("double"), F.lit(0.0)).alias("revenue")),
        allowMissingColumns=True)
    weeks = range(1, most_weeks + 1)
    by = lambda w, c: F.when(F.col("week") < w, c)
    # One row per visitor, with sums by the end of each week; the first is NULL for who came later.
    visitors = rows.groupBy("visitor_id").agg(*(
        c for w in weeks for c in (F.sum(by(w, F.coalesce("revenue", F.lit(0.0)))).alias(f"r{w}"), F.count(by(w, F.col("sale"))).alias(f"s{w}"))))
    seen = lambda w, c: F.when(F.col(f"r{w}").isNotNull(), c)
    sums = visitors.agg(*(c for w in weeks for c in (
        F.count(f"r{w}").alias(f"n{w}"), F.avg(seen(w, (F.col(f"s{w}") > 0).cast("double"))).alias(f"cr{w}"),
        F.avg(f"r{w}").alias(f"rpv{w}"), F.var_samp(f"r{w}").alias(f"v{w}"))))
    c = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    least = lambda w, variance: F.lit(c) * F.sqrt(ratio(4 * variance, f"n{w}"))
    return sums.select(F.inline(F.array(*(F.struct(
        F.lit(w).alias("weeks"), F.col(f"n{w}").alias("visitors"), F.col(f"cr{w}").alias("cr"), F.col(f"rpv{w}").alias("rpv"),
        least(w, F.col(f"cr{w}") * (1 - F.col(f"cr{w}"))).alias("min_lift_cr"), least(w, F.col(f"v{w}")).alias("min_lift_rpv")) for w in weeks))))


def checked_against_clicks(sales: DataFrame, clicks: DataFrame) -> DataFrame:
    """Sales (order_id and more) with ``tracked``: whether any purchase event names the order."""
    named = clean_clicks(clicks).where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull()).select("order_id").distinct()
    return sales.join(named.withColumn("tracked", F.lit(True)), "order_id", "left").withColumn("tracked", F.coalesce("tracked", F.lit(False)))


def unknown_purchases(clicks: DataFrame, orders: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Purchase events in the test window (visitor_id, clicked_at, order_id) without an order, or with one that the shop never had."""
    bought = clean_clicks(clicks, settings).where("event_type = 'purchase'").select("visitor_id", "clicked_at", "order_id")
    named = bought.where(F.col("order_id").isNotNull())
    return named.join(orders.select("order_id"), "order_id", "left_anti").select(*bought.columns).unionByName(bought.where(F.col("order_id").isNull()))


def reconciliation(checked: DataFrame, unknown: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Per date and arm: orders and revenue, those that the click stream missed, and purchases that the shop doesn't know."""
    money = lambda when: F.coalesce(F.sum(F.when(when, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM)
    rows = checked.select("visitor_id", F.to_date("converted_at").alias("date"), "revenue", "tracked").unionByName(
        unknown.select("visitor_id", F.to_date("clicked_at").alias("date")), allowMissingColumns=True)
    missed = ~F.col("tracked")
    return assign_hashed(rows, settings).groupBy("date", "group").agg(
        F.count("tracked").alias("orders"), money(F.lit(True)).alias("revenue"), F.count_if(missed).alias("untracked_orders"),
        money(missed).alias("untracked_revenue"), F.count_if(F.col("tracked").isNull()).alias("unknown_purchases"))
