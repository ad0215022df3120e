"""Report queries: recent days, top segments, best arm, headline and display copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armature.operators import inference, metrics, report
from armature.plans.analysis import ARM_INTERVALS_SELECT, DAILY_KPIS_CTES, SEGMENT_KPIS_SQL
from armature.plans.common import ARM_KPIS_CTES, EXPERIMENT_CTES, arm_summary, experiment_rows, kpis_select_sql


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ab = experiment_rows(spark, tables_dir)
    return metrics.daily_kpis(ab)


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpis(experiment_rows(spark, tables_dir), ("segment", "group"))


def recent_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 14 conversion dates present in the daily table."""
    return report.recent_dates(_daily(spark, tables_dir))


RECENT_DATES_SQL = DAILY_KPIS_CTES + "\nSELECT DISTINCT date FROM daily ORDER BY date DESC LIMIT 14"


def recent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows of the last 14 dates present."""
    return report.recent_daily(_daily(spark, tables_dir))


RECENT_DAILY_SQL = (
    DAILY_KPIS_CTES
    + "\nSELECT * FROM daily WHERE date IN (SELECT DISTINCT date FROM daily ORDER BY date DESC LIMIT 14)"
)


def top_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (state, arm) cells with most visitors, ranked."""
    return report.top_segments(_segments(spark, tables_dir))


TOP_SEGMENTS_CTES = (
    EXPERIMENT_CTES
    + ",\nseg AS ("
    + kpis_select_sql("ab", 'segment, "group"')
    + """),
top AS (
    SELECT row_number() OVER (ORDER BY visitors DESC, segment ASC, "group" ASC)::INTEGER AS rank, *
    FROM seg QUALIFY rank <= 10
)"""
)
TOP_SEGMENTS_SQL = TOP_SEGMENTS_CTES + "\nSELECT rank, segment, \"group\", visitors, conversions, revenue, cr, rpv FROM top"


def best_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arm with the highest conversion rate."""
    return report.best_arm(arm_summary(spark, tables_dir))


BEST_ARM_SQL = (
    ARM_KPIS_CTES + '\nSELECT "group", cr, rpv FROM arm_kpis WHERE cr IS NOT NULL ORDER BY cr DESC, "group" LIMIT 1'
)


def headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executive headline rows A, B and lift with display text."""
    return report.headline(arm_summary(spark, tables_dir))


def groups_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm summary with CR and RPV as display texts."""
    return report.groups_display(arm_summary(spark, tables_dir))


def daily_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent daily rows with the daily rate as percent text."""
    return report.daily_display(_daily(spark, tables_dir))


def segments_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten segment cells with CR and RPV as display texts."""
    return report.segments_display(_segments(spark, tables_dir))


def interval_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate and Wilson whiskers per arm, ordered by arm."""
    return report.interval_series(inference.with_wilson(arm_summary(spark, tables_dir)))


INTERVAL_SERIES_SQL = (
    ARM_KPIS_CTES
    + ",\nintervals AS ("
    + ARM_INTERVALS_SELECT
    + ')\nSELECT "group", cr, cr_low, cr_high FROM intervals ORDER BY "group"'
)

__all__ = [
    "SEGMENT_KPIS_SQL",
    "best_arm",
    "daily_display",
    "groups_display",
    "headline",
    "interval_series",
    "recent_daily",
    "recent_dates",
    "segments_display",
    "top_segments",
]
