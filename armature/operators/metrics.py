"""KPIs over experiment rows: arm, segment, daily, running and approximate summaries.

Conventions follow the experiment table's grain: a visitor with two segment
rows counts once in ``visitors`` (distinct) but twice in ``conversions`` and
``revenue`` (summed over rows).  Rows with a NULL grouping key are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.stats import ratio
from armature.sources.contract import require_columns
from armature.sources.schemas import MONEY_SUM

_AB_NEEDED = ["visitor_id", "group", "converted", "revenue"]


def kpis(ab: DataFrame, by: Sequence[str] = ("group",)) -> DataFrame:
    """Visitors, conversions, revenue, cr and rpv per ``by`` cell.

    ``countDistinct`` stays exact: an approximate count's error would exceed
    the gap between arms that an experiment is meant to detect.
    """
    by = list(by)
    require_columns(ab, _AB_NEEDED + by, "experiment rows")
    rows = ab.where(_all_present(by)) if by else ab
    return rows.groupBy(*by).agg(
        F.countDistinct("visitor_id").alias("visitors"),
        F.sum("converted").cast("bigint").alias("conversions"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    ).withColumns({"cr": ratio("conversions", "visitors"), "rpv": ratio("revenue", "visitors")})


def _all_present(cols: Sequence[str]):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def daily_kpis(ab: DataFrame) -> DataFrame:
    """Conversions and revenue by first-conversion date and arm.

    All of a visitor's window revenue lands on the first-conversion day.  The
    denominator of ``cr_day`` is the arm's whole population.  A visitor has one
    conversion date or none, so the visitors of all dates, and of none, add up
    to it, in the same pass over the experiment rows.
    """
    require_columns(ab, _AB_NEEDED + ["converted_at"], "experiment rows")
    dated = ab.where(F.col("group").isNotNull()).groupBy(F.to_date("converted_at").alias("date"), "group").agg(
        F.countDistinct("visitor_id").alias("visitors"),
        F.sum("converted").cast("bigint").alias("conversions"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    population = F.sum("visitors").over(Window.partitionBy("group"))
    return dated.withColumn("visitors", population).where(F.col("date").isNotNull()).select(
        "date", "group", "conversions", "revenue", "visitors", ratio("conversions", "visitors").alias("cr_day")
    )


def totals(ab: DataFrame) -> DataFrame:
    """Rows, converters and the mean flag, counted over rows (not distinct visitors)."""
    return ab.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("converters"),
        F.avg(F.col("converted").cast("double")).alias("conversion_share"),
    )


def cumulative_daily(daily: DataFrame) -> DataFrame:
    """Running conversions, revenue and rate per arm by date.

    One window partition per arm; each holds one row per conversion date.
    """
    w = Window.partitionBy("group").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date",
        "group",
        F.sum("conversions").over(w).cast("bigint").alias("cum_conversions"),
        F.sum("revenue").over(w).cast(MONEY_SUM).alias("cum_revenue"),
        "visitors",
    ).withColumn("cum_cr", ratio("cum_conversions", "visitors"))


def approx_visitors(ab: DataFrame, by: Sequence[str] = ("group",), registers_log2: int = 14) -> DataFrame:
    """Estimate of distinct visitors per cell by a HyperLogLog sketch, with exact conversions.

    A sketch keeps its first values as they are, so small cells are all but
    exact; with 2**14 registers a 5% error of a large one is a six-sigma event.
    """
    by = list(by)
    rows = ab.where(_all_present(by)) if by else ab
    return rows.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", registers_log2)).cast("double").alias("visitors_est"),
        F.sum("converted").cast("bigint").alias("conversions"),
    )


def per_visitor(ab: DataFrame) -> DataFrame:
    """One row per (visitor, arm) with the visitor's outcome (equal on all its rows)."""
    return ab.groupBy("visitor_id", "group").agg(
        F.max("converted").alias("converted"),
        F.max("revenue").alias("revenue"),
    )


def revenue_quantiles(ab: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Converters per arm and approximate p50, p90, p99 of their window revenue.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``1 / accuracy`` of the count.
    """
    conv = per_visitor(ab).where(F.col("converted") == 1)
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        conv.groupBy("group")
        .agg(F.count(F.lit(1)).alias("converters"), q.alias("_q"))
        .select(
            "group",
            "converters",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
