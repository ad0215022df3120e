"""Batch jobs that store their results: ingest, build, analyse, report and a full run.

Each stage writes a new committed version of its table (see
``armature.sources.store``) and records in the manifest a fingerprint of
what it was built from: the input files (path, size, modification time) or
the upstream version, plus the settings.  A rerun with the same inputs
finds a committed version with the same fingerprint and skips the stage;
anything an interrupted attempt left behind was never committed, so it is
ignored, and nothing is ever overwritten in place.

Counts reported by a stage are gathered with ``DataFrame.observe`` during
the write itself, so reporting costs no extra pass over the data.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armature.operators import clicks as click_ops
from armature.operators import experiment as xp
from armature.operators import inference, metrics, quality, report
from armature.operators.ingest import enrich_orders
from armature.plans.analysis import ARM_INTERVALS_SQL, GIVEN_ARM_KPIS_SQL
from armature.plans.clicks import CLICKS_CTE
from armature.plans.common import ENRICHED_CTES, WINDOW_ORDERS_CTE, arm_summary, hashed_ab_sql
from armature.plans.experiment import EXPERIMENT_TABLE_SQL
from armature.plans.orders import ORDERS_ENRICHED_SQL
from armature.plans.orders import QUARANTINE_INVALID_ORDERS_SQL as ORDERS_QUARANTINE_SQL
from armature.settings import DEFAULT_SETTINGS, ExperimentSettings
from armature.sources import schemas, store
from armature.sources.contract import lowercase_columns, require_columns
from armature.sources.csv import export_single_csv, read_csv_text, read_csv_typed
from armature.sources.store import TableStore
from armature.sources.tables import ShopTables, read_extract, read_parquet_table, table_path
from armature.streaming.live import LiveOrders

ENRICHED = "orders_enriched"
EXPERIMENT = "experiment_table"
EXPORTS = "exports"
REPORT = "report"
STAGES = ("ingest", "build", "analyse", "report")
EXPORT_FILES = ("groups.csv", "daily.csv", "segments.csv")


@dataclass(frozen=True)
class InputPaths:
    """Locations of the raw extracts, all of one ``file_format``: parquet, csv or csv_lines (see ``read_extract``).

    ``assignments``, where given, is the log of the arms that visitors were
    assigned to; without it, arms come from the seeded hash.
    """

    orders: str
    payments: str
    customers: str
    assignments: str | None = None
    file_format: str = "parquet"

    @classmethod
    def from_folder(cls, tables_dir: str) -> "InputPaths":
        return cls(
            table_path(tables_dir, "shop_orders"),
            table_path(tables_dir, "order_payments"),
            table_path(tables_dir, "shop_customers"),
        )


@dataclass
class StageResult:
    name: str
    path: str
    manifest: dict
    skipped: bool


@dataclass
class RunResult:
    stages: dict[str, StageResult] = field(default_factory=dict)
    intervals: DataFrame | None = None


def _fingerprint(payload: dict) -> str:
    return hashlib.sha256(json.dumps(payload, sort_keys=True, default=str).encode("utf-8")).hexdigest()


def _reusable(st: TableStore, name: str, fingerprint: str) -> StageResult | None:
    found = st.latest(name)
    if found is not None and found[1].get("fingerprint") == fingerprint:
        return StageResult(name, found[0], found[1], skipped=True)
    return None


def _write_observed(
    st: TableStore, name: str, df: DataFrame, fingerprint: str, *metrics_cols: Column, partition_by: Sequence[str] = ()
) -> StageResult:
    obs = Observation(name)
    observed = df.observe(obs, *metrics_cols)
    path = st.new_version_path(name)
    observed.write.parquet(path, partitionBy=list(partition_by) or None)
    manifest = {"fingerprint": fingerprint, **{k: v for k, v in obs.get.items()}}
    st.commit(path, manifest)
    return StageResult(name, path, manifest, skipped=False)


def ingest_job(spark: SparkSession, inputs: InputPaths, st: TableStore) -> StageResult:
    """Raw orders, payments and customers to the stored enriched-orders table.

    Inputs are read with declared schemas bound by name (a missing column is
    an error).  Reports the number of rows written.
    """
    fingerprint = _fingerprint(
        {
            "stage": "ingest",
            "inputs": [store.files_digest(spark, p) for p in (inputs.orders, inputs.payments, inputs.customers)],
            "format": inputs.file_format,
        }
    )
    reused = _reusable(st, ENRICHED, fingerprint)
    if reused is not None:
        return reused
    t = ShopTables.from_paths(spark, inputs.orders, inputs.payments, inputs.customers, inputs.file_format)
    enriched = enrich_orders(t.orders, t.payments, t.customers)
    return _write_observed(st, ENRICHED, enriched, fingerprint, F.count(F.lit(1)).alias("rows"))


VALIDATED = "validated_orders"


def quarantine_job(spark: SparkSession, orders_path: str, st: TableStore) -> StageResult:
    """Validate current orders and store them in one pass, valid ones apart from invalid ones.

    An order is invalid without a purchase time or with a status outside the
    known ones.  The table is partitioned by ``valid``, so that
    ``stored_valid_orders`` and ``stored_quarantine`` each read only their
    part.  Reports the counts of valid and quarantined orders, gathered while
    writing.
    """
    fingerprint = _fingerprint({"stage": "quarantine", "inputs": store.files_digest(spark, orders_path)})
    reused = _reusable(st, VALIDATED, fingerprint)
    if reused is not None:
        return reused
    orders = read_parquet_table(spark, orders_path, schemas.SHOP_ORDERS, "shop_orders")
    valid = F.col("reason").isNull()
    return _write_observed(
        st, VALIDATED, quality.with_validation(orders).withColumn("valid", valid), fingerprint,
        F.count_if(valid).alias("valid_orders"), F.count_if(~valid).alias("quarantined_orders"), partition_by=["valid"],
    )


def stored_valid_orders(st: TableStore) -> DataFrame:
    """Valid current orders, all snapshot columns."""
    return quality.valid_orders(st.read(VALIDATED, schema=schemas.VALIDATED_ORDERS).where("valid").drop("valid"))


def stored_quarantine(st: TableStore) -> DataFrame:
    """Invalid current orders with their status as written and the reason."""
    return quality.quarantined(st.read(VALIDATED, schema=schemas.VALIDATED_ORDERS).where("NOT valid"))


def build_job(
    spark: SparkSession,
    st: TableStore,
    settings: ExperimentSettings = DEFAULT_SETTINGS,
    assignments: str | None = None,
    file_format: str = "parquet",
) -> StageResult:
    """Stored enriched orders to the stored per-visitor experiment table.

    With an assignment log, visitors have their latest recorded arm, and
    those without one are left out; else arms come from the seeded hash.
    Reports rows, converters and their share over rows.
    """
    source = st.latest(ENRICHED)
    if source is None:
        raise FileNotFoundError(f"no committed {ENRICHED} under {st.root}")
    log = None if assignments is None else [file_format, *store.files_digest(spark, assignments)]
    fingerprint = _fingerprint({"stage": "build", "source": source[0], "settings": settings.as_dict(), "assignments": log})
    reused = _reusable(st, EXPERIMENT, fingerprint)
    if reused is not None:
        return reused
    enriched = spark.read.schema(schemas.ORDERS_ENRICHED).parquet(source[0])
    arms = None
    if assignments is not None:
        arms = xp.given_arms(read_extract(spark, assignments, "arm_assignments", file_format))
    ab = xp.experiment_table(enriched, settings, arms=arms)
    return _write_observed(
        st,
        EXPERIMENT,
        ab,
        fingerprint,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("converters"),
        F.avg(F.col("converted").cast("double")).alias("conversion_share"),
    )


def read_experiment(spark: SparkSession, st: TableStore) -> DataFrame:
    return st.read(EXPERIMENT, schema=schemas.EXPERIMENT_TABLE)


def arm_intervals_of(ab: DataFrame, settings: ExperimentSettings = DEFAULT_SETTINGS) -> DataFrame:
    return inference.with_wilson(metrics.kpis(ab), settings.alpha)


def analyse_job(spark: SparkSession, st: TableStore, settings: ExperimentSettings = DEFAULT_SETTINGS) -> StageResult:
    """Experiment table to the groups, daily and segments CSV exports plus the z-test.

    Exports are aggregates (one row per arm, per date and arm, per segment
    and arm), each written as one header CSV sorted by its key.  The z-test,
    p-value and CR lift go into the export manifest.
    """
    source = st.latest(EXPERIMENT)
    if source is None:
        raise FileNotFoundError(f"no committed {EXPERIMENT} under {st.root}")
    fingerprint = _fingerprint({"stage": "analyse", "source": source[0], "settings": settings.as_dict()})
    reused = _reusable(st, EXPORTS, fingerprint)
    if reused is not None:
        return reused
    ab = spark.read.schema(schemas.EXPERIMENT_TABLE).parquet(source[0])
    summary = metrics.kpis(ab)
    intervals = inference.with_wilson(summary, settings.alpha)
    daily = metrics.daily_kpis(ab)
    segments = metrics.kpis(ab, ("segment", "group"))
    folder = st.new_version_path(EXPORTS)
    # The three exports and the test are independent small jobs: submit them together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        pending = [
            pool.submit(export_single_csv, intervals, folder, "groups.csv", ["group"]),
            pool.submit(export_single_csv, daily, folder, "daily.csv", ["date", "group"]),
            pool.submit(export_single_csv, segments, folder, "segments.csv", ["segment", "group"]),
        ]
        tested = pool.submit(lambda: inference.proportion_test(summary, settings.control, settings.treatment).first())
        for job in pending:
            job.result()
        test = tested.result()
    manifest = {"fingerprint": fingerprint, "z": test["z"], "p_value": test["p_value"], "lift_cr": test["lift_cr"]}
    st.commit(folder, manifest)
    return StageResult(EXPORTS, folder, manifest, skipped=False)


def load_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reload the three exports with column names lower-cased and checked.

    Fails naming the file when an export is missing, and naming each
    required arm-summary column that is absent.
    """
    for name in EXPORT_FILES:
        if not store.path_exists(spark, f"{folder}/{name}"):
            raise FileNotFoundError(f"missing expected export: {folder}/{name}")

    def typed(name: str, schema) -> DataFrame:
        df = lowercase_columns(read_csv_text(spark, f"{folder}/{name}"))
        wanted = {f.name: f.dataType for f in schema.fields}
        return df.select(
            [F.col(f"`{c}`").cast(wanted[c]).alias(c) if c in wanted else F.col(f"`{c}`") for c in df.columns]
        )

    groups = typed("groups.csv", schemas.ARM_INTERVALS)
    require_columns(groups, report.GROUPS_REQUIRED, "groups.csv")
    return groups, typed("daily.csv", schemas.DAILY_KPIS), typed("segments.csv", schemas.SEGMENT_KPIS)


def headline_or_fallback(groups: DataFrame, settings: ExperimentSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Headline rows when both arms exist, otherwise the best arm labelled ``top``."""
    both = groups.agg(
        F.coalesce(
            F.bool_or(F.col("group") == settings.control) & F.bool_or(F.col("group") == settings.treatment),
            F.lit(False),
        )
    ).scalar()
    head = report.headline(groups, settings.control, settings.treatment)
    fallback = report.headline_fallback(groups).where(~both).select("label", "visitors", "cr", "rpv", "text")
    return head.unionByName(fallback)


def report_job(
    spark: SparkSession, st: TableStore, settings: ExperimentSettings = DEFAULT_SETTINGS
) -> tuple[StageResult, DataFrame]:
    """Reload the exports, check them and write the headline and display tables."""
    source = st.latest(EXPORTS)
    if source is None:
        raise FileNotFoundError(f"no committed {EXPORTS} under {st.root}")
    groups, daily, segments = load_exports(spark, source[0])
    fingerprint = _fingerprint({"stage": "report", "source": source[0], "settings": settings.as_dict()})
    reused = _reusable(st, REPORT, fingerprint)
    if reused is not None:
        return reused, spark.read.parquet(f"{reused.path}/headline")
    folder = st.new_version_path(REPORT)
    tables = {
        "headline": headline_or_fallback(groups, settings),
        "groups_display": report.groups_display(groups),
        "daily_display": report.daily_display(daily),
        "segments_display": report.segments_display(segments),
    }
    # Four small independent jobs: submit them together.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for job in [pool.submit(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()]:
            job.result()
    st.commit(folder, {"fingerprint": fingerprint})
    return StageResult(REPORT, folder, {"fingerprint": fingerprint}, False), spark.read.parquet(f"{folder}/headline")


def run_experiment(
    spark: SparkSession,
    inputs: InputPaths,
    out_root: str,
    settings: ExperimentSettings = DEFAULT_SETTINGS,
    stop_after: str | None = None,
) -> RunResult:
    """One run from raw tables to enriched orders, experiment table and KPI exports.

    ``stop_after`` names the last stage to run (ingest, build or analyse).
    Results do not depend on input file order, partitioning or cluster size:
    arms come from a hash, money is summed as decimal and every aggregate is
    order-independent.  Returns the stage results and the arm intervals.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}")
    st = TableStore(spark, out_root)
    result = RunResult()
    result.stages["ingest"] = ingest_job(spark, inputs, st)
    if stop_after == "ingest":
        return result
    result.stages["build"] = build_job(spark, st, settings, inputs.assignments, inputs.file_format)
    if stop_after == "build":
        return result
    result.stages["analyse"] = analyse_job(spark, st, settings)
    result.intervals = arm_intervals_of(read_experiment(spark, st), settings)
    return result


# ---------------------------------------------------------------------------
# Named queries over a folder of tables; each run writes under a fresh folder
# of the session's shared scratch root.
# ---------------------------------------------------------------------------


def quarantine_invalid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine job over the folder's orders; returns the stored quarantine table."""
    st = TableStore(spark, store.new_run_folder(spark, "quarantine"))
    quarantine_job(spark, table_path(tables_dir, "shop_orders"), st)
    return stored_quarantine(st)


def ingest_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest job over the folder's raw extracts; returns the stored enriched orders."""
    st = TableStore(spark, store.new_run_folder(spark, "ingest"))
    ingest_job(spark, InputPaths.from_folder(tables_dir), st)
    return st.read(ENRICHED, schema=schemas.ORDERS_ENRICHED)


def build_experiment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest then build; returns the stored experiment table."""
    st = TableStore(spark, store.new_run_folder(spark, "build"))
    ingest_job(spark, InputPaths.from_folder(tables_dir), st)
    build_job(spark, st)
    return read_experiment(spark, st)


def analyse_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, build and analyse; returns the arm intervals of the stored experiment table."""
    result = run_experiment(spark, InputPaths.from_folder(tables_dir), store.new_run_folder(spark, "analyse"))
    return result.intervals


def make_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run then the report stage; returns the headline rows."""
    out = store.new_run_folder(spark, "report")
    run_experiment(spark, InputPaths.from_folder(tables_dir), out)
    _, head = report_job(spark, TableStore(spark, out))
    return head


def run_experiment_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parameterised run with the default settings; returns the arm intervals."""
    return run_experiment(spark, InputPaths.from_folder(tables_dir), store.new_run_folder(spark, "run")).intervals


def resume_experiment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after ingest, then restarted with the same settings; returns the arm intervals.

    The restart reuses the committed enriched orders (same input
    fingerprint) and builds every later stage anew.
    """
    out = store.new_run_folder(spark, "resume")
    inputs = InputPaths.from_folder(tables_dir)
    run_experiment(spark, inputs, out, stop_after="ingest")
    return run_experiment(spark, inputs, out).intervals


def bi_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm intervals written as one header CSV sorted by arm, then read back with declared types."""
    folder = store.new_run_folder(spark, "bi-export")
    intervals = inference.with_wilson(arm_summary(spark, tables_dir))
    path = export_single_csv(intervals, folder, "groups.csv", ["group"])
    return read_csv_typed(spark, path, schemas.ARM_INTERVALS, "groups.csv")


def run_recorded_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored run with the arms recorded in the assignment log; returns the arm intervals."""
    inputs = replace(InputPaths.from_folder(tables_dir), assignments=table_path(tables_dir, "arm_assignments"))
    return run_experiment(spark, inputs, store.new_run_folder(spark, "recorded")).intervals


CHECKED_SALES = "checked_sales"
UNKNOWN_PURCHASES = "unknown_purchases"


def reconcile_job(
    spark: SparkSession, inputs: InputPaths, clicks_path: str, st: TableStore, settings: ExperimentSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the window's orders with the click stream's purchases; returns the counts per date and arm.

    Stores every order of the window apart by whether the click stream tracked
    it (``stored_untracked`` reads those that it missed), and the purchases
    that the shop doesn't know, one row each.
    """
    clicks = read_extract(spark, clicks_path, "shop_clicks", inputs.file_format)
    t = ShopTables.from_paths(spark, inputs.orders, inputs.payments, inputs.customers, inputs.file_format)
    sales = xp.window_orders(enrich_orders(t.orders, t.payments, t.customers), settings)
    path = st.new_version_path(CHECKED_SALES)
    click_ops.checked_against_clicks(sales, clicks).write.parquet(path, partitionBy="tracked")
    st.commit(path, {})
    st.write(click_ops.unknown_purchases(clicks, t.orders, settings), UNKNOWN_PURCHASES)
    return click_ops.reconciliation(st.read(CHECKED_SALES, schema=schemas.CHECKED_SALES), st.read(UNKNOWN_PURCHASES), settings)


def stored_untracked(st: TableStore) -> DataFrame:
    """Orders of the window that no purchase event names."""
    return st.read(CHECKED_SALES, schema=schemas.CHECKED_SALES).where("NOT tracked").drop("tracked")


def reconcile_clicks_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and arm: orders that the click stream missed, and purchases that the shop doesn't know."""
    st = TableStore(spark, store.new_run_folder(spark, "reconcile"))
    return reconcile_job(spark, InputPaths.from_folder(tables_dir), table_path(tables_dir, "shop_clicks"), st)


def upsert_orders(
    spark: SparkSession,
    root: str,
    snapshots: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Merge a batch of order snapshots into the stored enriched-orders table; returns that table.

    Only orders that the batch adds or changes are joined with payments and
    customers.  The first batch becomes the table; later ones are stored under
    ``batch_id`` (a batch id already committed is not written again, and one
    that comes with other rows is an error) and folded into the table: per ``order_id`` the row of the latest ``extracted_at``.  Merging the
    same snapshots again changes nothing, and no ``order_id`` appears twice.
    """
    live = LiveOrders(spark, root, payments, customers)
    live.merge(snapshots, batch_id)
    return live.stored_orders()


# What the job queries return, stated in DuckDB SQL over the raw tables.

INGEST_ENRICHED_ORDERS_SQL = ORDERS_ENRICHED_SQL
QUARANTINE_INVALID_ORDERS_SQL = ORDERS_QUARANTINE_SQL
BUILD_EXPERIMENT_TABLE_SQL = EXPERIMENT_TABLE_SQL
ANALYSE_EXPERIMENT_SQL = ARM_INTERVALS_SQL
RUN_EXPERIMENT_END_TO_END_SQL = ARM_INTERVALS_SQL
RESUME_EXPERIMENT_RUN_SQL = ARM_INTERVALS_SQL
RUN_RECORDED_EXPERIMENT_SQL = GIVEN_ARM_KPIS_SQL
RECONCILE_CLICKS_WITH_ORDERS_SQL = ENRICHED_CTES + "," + WINDOW_ORDERS_CTE + "," + CLICKS_CTE + f""",
named AS (SELECT DISTINCT order_id FROM clicks WHERE event_type = 'purchase'),
both_sides AS (
    SELECT converted_at::DATE AS date, {hashed_ab_sql('visitor_id')} AS "group", revenue, order_id IN (SELECT order_id FROM named WHERE order_id IS NOT NULL) AS tracked
    FROM window_orders
    UNION ALL
    SELECT clicked_at::DATE, "group", NULL, NULL FROM window_clicks
    WHERE event_type = 'purchase' AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders))
)
SELECT date, "group", count(tracked) AS orders, coalesce(sum(revenue), 0) AS revenue, count_if(NOT tracked) AS untracked_orders,
       coalesce(sum(revenue) FILTER (NOT tracked), 0) AS untracked_revenue, count_if(tracked IS NULL) AS unknown_purchases
FROM both_sides GROUP BY date, "group\""""
BI_EXPORT_ROUNDTRIP_SQL = ARM_INTERVALS_SQL
