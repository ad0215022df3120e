"""Queries that build the experiment: population, arms, window orders and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import experiment as xp
from armature.operators import ingest, metrics, quality
from armature.plans.common import (
    ENRICHED_CTES,
    EXPERIMENT_CTES,
    OUTCOMES_CTE,
    POPULATION_CTE,
    WINDOW_ORDERS_CTE,
    enriched,
    experiment_rows,
    hashed_ab_sql,
    hashed_unit_sql,
)
from armature.settings import DEFAULT_SETTINGS, ExperimentSettings
from armature.sources.tables import read_parquet_table, read_raw, table_path

THREE_ARMS = ExperimentSettings(arms=("A", "B", "C"), weights=(0.2, 0.3, 0.5))


def visitor_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (person, state) pairs over every current order with a known customer."""
    return xp.visitor_population(enriched(spark, tables_dir))


VISITOR_POPULATION_SQL = ENRICHED_CTES + "," + POPULATION_CTE + "\nSELECT visitor_id, segment FROM population"


def visitor_population_one_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person; the segment is the state of the person's earliest order."""
    return xp.visitor_population_one_segment(enriched(spark, tables_dir))


VISITOR_POPULATION_ONE_SEGMENT_SQL = (
    ENRICHED_CTES
    + """
SELECT customer_unique_id AS visitor_id,
       arg_min_null(customer_state, (order_purchase_timestamp IS NULL, order_purchase_timestamp, order_id)) AS segment
FROM known GROUP BY customer_unique_id"""
)


def _visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xp.known_orders(enriched(spark, tables_dir)).select(
        F.col("customer_unique_id").alias("visitor_id")
    ).distinct()


def arm_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 50/50 split of every visitor into A or B from md5 of '7:' and the id."""
    return xp.assign_hashed(_visitors(spark, tables_dir), DEFAULT_SETTINGS)


ARM_ASSIGNMENT_SQL = (
    ENRICHED_CTES
    + f"""
SELECT visitor_id, {hashed_ab_sql('visitor_id')} AS "group"
FROM (SELECT DISTINCT customer_unique_id AS visitor_id FROM known)"""
)


def weighted_arm_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split of every visitor into A, B, C with weights 0.2, 0.3, 0.5 from the same hash."""
    return xp.assign_hashed(_visitors(spark, tables_dir), THREE_ARMS)


WEIGHTED_ARM_ASSIGNMENT_SQL = (
    ENRICHED_CTES
    + f"""
SELECT visitor_id,
       CASE WHEN {hashed_unit_sql('visitor_id')} < 0.2 THEN 'A'
            WHEN {hashed_unit_sql('visitor_id')} < 0.5 THEN 'B' ELSE 'C' END AS "group"
FROM (SELECT DISTINCT customer_unique_id AS visitor_id FROM known)"""
)


def given_arm_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor, the latest arm in the assignment log with a usable label."""
    return xp.given_arms(read_raw(spark, tables_dir, "arm_assignments"))


GIVEN_ARMS_CTE = """
given_arms AS (
    SELECT visitor_id, "group", assigned_at FROM (
        SELECT visitor_id, upper(trim("group")) AS "group", assigned_at,
               row_number() OVER (PARTITION BY visitor_id ORDER BY assigned_at DESC) AS rn
        FROM arm_assignments
        WHERE "group" IS NOT NULL AND upper(trim("group")) <> '' AND visitor_id IS NOT NULL
    ) WHERE rn = 1
)"""

GIVEN_ARM_ASSIGNMENT_SQL = "WITH " + GIVEN_ARMS_CTE + "\nSELECT * FROM given_arms"


def window_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with a known customer purchased inside the test window."""
    return xp.window_orders(enriched(spark, tables_dir), DEFAULT_SETTINGS)


WINDOW_ORDERS_SQL = ENRICHED_CTES + "," + WINDOW_ORDERS_CTE + "\nSELECT * FROM window_orders"


def visitor_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per converting visitor: window order count, first purchase time and revenue."""
    return xp.converter_outcomes(enriched(spark, tables_dir), DEFAULT_SETTINGS)


VISITOR_OUTCOMES_SQL = ENRICHED_CTES + "," + WINDOW_ORDERS_CTE + "," + OUTCOMES_CTE + "\nSELECT * FROM outcomes"


def repeat_converters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors with two or more orders in the test window."""
    return visitor_outcomes(spark, tables_dir).where(F.col("conversions") >= 2)


REPEAT_CONVERTERS_SQL = (
    ENRICHED_CTES + "," + WINDOW_ORDERS_CTE + "," + OUTCOMES_CTE + "\nSELECT * FROM outcomes WHERE conversions >= 2"
)


def experiment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (visitor, segment): arm, conversion flag, first conversion time and window revenue."""
    return experiment_rows(spark, tables_dir)


EXPERIMENT_TABLE_SQL = EXPERIMENT_CTES + "\nSELECT * FROM ab"


def experiment_table_given_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment rows with arms from the assignment log; unassigned visitors left out."""
    return experiment_rows(spark, tables_dir, given=True)


EXPERIMENT_TABLE_GIVEN_ARMS_SQL = (
    EXPERIMENT_CTES
    + ","
    + GIVEN_ARMS_CTE
    + """
SELECT ab.visitor_id, g."group", ab.segment, ab.exposed_at, ab.converted, ab.converted_at, ab.revenue
FROM ab JOIN given_arms g ON ab.visitor_id = g.visitor_id"""
)


def visitors_in_several_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors the assignment log places in more than one arm."""
    return quality.visitors_in_several_arms(read_raw(spark, tables_dir, "arm_assignments"))


VISITORS_IN_SEVERAL_ARMS_SQL = """
SELECT visitor_id, count(DISTINCT arm)::INTEGER AS n_arms, list_sort(list(DISTINCT arm)) AS arms
FROM (SELECT visitor_id, upper(trim("group")) AS arm FROM arm_assignments
      WHERE "group" IS NOT NULL AND upper(trim("group")) <> '' AND visitor_id IS NOT NULL)
GROUP BY visitor_id HAVING count(DISTINCT arm) >= 2"""


TPCH_SETTINGS = ExperimentSettings(start="1997-08-01 00:00:00", end="1997-08-31 00:00:00")


def tpch_experiment_arm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experiment on the shared order tables, August 1997: arm totals."""

    def read(name: str) -> DataFrame:
        return read_parquet_table(spark, table_path(tables_dir, name))

    rows = xp.experiment_table(
        ingest.enrich_tpch_orders(read("orders"), read("lineitem"), read("customer"), read("nation")),
        TPCH_SETTINGS,
    )
    return metrics.kpis(rows).select("group", "visitors", "conversions", "revenue")


TPCH_EXPERIMENT_ARM_KPIS_SQL = f"""
WITH rev AS (
    SELECT l_orderkey, sum(CAST(l_extendedprice AS DECIMAL(18, 2))) AS order_revenue FROM lineitem GROUP BY l_orderkey
),
known AS (
    SELECT CAST(c.c_custkey AS VARCHAR) AS visitor_id, n.n_name AS segment, o.o_orderdate AS ts, r.order_revenue
    FROM orders o
    JOIN customer c ON o.o_custkey = c.c_custkey
    LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
    LEFT JOIN rev r ON r.l_orderkey = o.o_orderkey
),
population AS (SELECT DISTINCT visitor_id, segment FROM known),
outcomes AS (
    SELECT visitor_id, count(*) AS conversions, sum(coalesce(order_revenue, 0)) AS revenue FROM known
    WHERE ts BETWEEN TIMESTAMP '1997-08-01 00:00:00' AND TIMESTAMP '1997-08-31 00:00:00' GROUP BY visitor_id
),
ab AS (
    SELECT p.visitor_id, {hashed_ab_sql('p.visitor_id')} AS "group",
           CASE WHEN coalesce(o.conversions, 0) > 0 THEN 1 ELSE 0 END AS converted,
           coalesce(o.revenue, 0) AS revenue
    FROM population p LEFT JOIN outcomes o ON p.visitor_id = o.visitor_id
)
SELECT "group", count(DISTINCT visitor_id)::BIGINT AS visitors, sum(converted)::BIGINT AS conversions,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM ab GROUP BY "group"
"""
