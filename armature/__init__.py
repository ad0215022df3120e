"""armature: A/B experiment analytics on Spark DataFrames.

The library turns raw shop extracts (order snapshots, payments, customer
records and an optional arm-assignment log) into per-visitor experiment
outcomes, then into arm, daily and segment KPIs with Wilson intervals,
two-proportion z-tests, lifts and report-ready display tables.

Sub-packages:

* ``functions``  column expressions: hash assignment, statistics, display text
* ``sources``    declared schemas, table readers, CSV scans and the table store
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named queries over a folder of tables, and the batch jobs
* ``streaming``  live versions of the ingest and KPI tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
