"""Live experiment tables on Structured Streaming.

Order snapshots arrive as a file stream in arrival order; late snapshots of
an order may come long after its first one.  Each micro-batch is handled in
``foreachBatch``:

1. snapshots within the batch are reduced to the newest per ``order_id`` and
   joined with the payments and customers of just these orders;
2. the enriched rows are appended to a ``BatchLog`` under the batch's stream and number, which
   makes a replayed batch (after a restart from the checkpoint) a no-op, so no order
   is lost or counted twice;
3. optionally, derived tables (enriched orders, arm KPIs, daily KPIs,
   visitor outcomes) are recomputed from the log and published as new
   committed versions for dashboards.

The current state of an order is its newest snapshot across the whole log
(``latest_per_key`` over the batches), so a late snapshot still replaces
the earlier one, and a snapshot that moves an order out of the test window
removes it from every live KPI.  Appends cost only the batch; ``compact``
folds the log into a base with one row per order, so reads stay short and
join nothing.  An order keeps the payments and the customer that were known when
its newest snapshot arrived.

Click-stream events are append-only facts: every row counts, and micro-batches
are stored as per-user partial aggregates that simply add up on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from armature.functions.assignment import hashed_arm
from armature.functions.stats import ratio
from armature.operators import experiment as xp
from armature.operators import metrics
from armature.operators.ingest import (
    ENRICHED_COLUMNS, enrich_snapshots, extracted_after, later_snapshots, latest_per_key, replace_orders)
from armature.settings import DEFAULT_SETTINGS, ExperimentSettings
from armature.sources import schemas
from armature.sources.store import BatchLog, TableStore, is_file, stream_name

SNAPSHOTS = "enriched_snapshots"
PUBLISHABLE = ("orders_enriched", "arm_kpis", "daily_kpis", "visitor_outcomes")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving under ``path`` (oldest files first).

    ``path`` may also name a single file, which then forms the whole stream.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if is_file(spark, path):
        # A non-glob source path becomes the partition base path, which must be
        # a folder; a one-character class turns the file name into a glob that
        # matches only that file.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    return latest_per_key(snapshots, "order_id", "extracted_at")


class LiveOrders:
    """Stored, continuously merged enriched orders and the live tables derived from them.

    ``publish`` names derived tables to store as a new committed version after
    every micro-batch; ``compact_every`` folds the log into a base every that
    many batches, so reads scan one base plus a few recent batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        payments: DataFrame,
        customers: DataFrame,
        settings: ExperimentSettings = DEFAULT_SETTINGS,
        publish: Sequence[str] = (),
        compact_every: int | None = None,
    ):
        unknown = set(publish) - set(PUBLISHABLE)
        if unknown:
            raise ValueError(f"cannot publish {sorted(unknown)}; choose from {PUBLISHABLE}")
        self.spark = spark
        self.log = BatchLog(spark, root, SNAPSHOTS)
        self.store = TableStore(spark, root)
        self.payments = payments
        self.customers = customers
        self.settings = settings
        self.publish = tuple(publish)
        self.compact_every = compact_every

    # -- merge ---------------------------------------------------------------
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Fold into the stored table those snapshots of a batch that are later than its rows.

        The first batch becomes the table as it is.  A batch without such
        snapshots is recorded, but joins and rewrites nothing.
        """
        snapshots = batch.select(*schemas.SHOP_ORDERS.fieldNames())
        base, through = self.log.base()
        if base is None and not self.log.batches():
            self.log.store_base(enrich_snapshots(snapshots, self.payments, self.customers), {"": batch_id})
            return
        stored = self.spark.read.schema(schemas.ENRICHED_SNAPSHOTS).parquet(base) if base else None
        # Snapshots that are all later than the table need no comparison order by order.
        known = None if base is None or extracted_after(snapshots, stored) else stored
        if known is not None and later_snapshots(snapshots, known).isEmpty():
            later = self.spark.createDataFrame([], schemas.ENRICHED_SNAPSHOTS)
        else:
            later = enrich_snapshots(snapshots, self.payments, self.customers, known)
        written = self.log.append(later, batch_id, source=snapshots)
        changed = self.log.rows_after(through, schemas.ENRICHED_SNAPSHOTS)
        if base and changed.isEmpty():
            return
        if base and written and list(self.log.batches(through)) == [("", batch_id)]:
            self.log.store_base(replace_orders(stored, changed), through | {"": batch_id})
        else:
            self.compact()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: append the batch's newest snapshots, enriched, then publish."""
        snapshots = batch.select(*schemas.SHOP_ORDERS.fieldNames())
        stream = stream_name(self.spark)
        # A caller's own batch numbers have no checkpoint behind them.
        source = None if stream else snapshots
        self.log.append(enrich_snapshots(snapshots, self.payments, self.customers), batch_id, stream, source)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()
        for name in self.publish:
            self.store.write(self.table(name), name, {"batch_id": batch_id})

    def start(self, snapshots: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run the merge over a stream of snapshots, keeping progress in ``checkpoint``."""
        writer = snapshots.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def compact(self) -> str | None:
        """Store one row per order, that of its newest snapshot, as the log's new base; returns its path."""
        return self.log.compact(schemas.ENRICHED_SNAPSHOTS, newest_snapshots)

    # -- derived tables --------------------------------------------------------
    def enriched(self) -> DataFrame:
        return newest_snapshots(self.log.read(schemas.ENRICHED_SNAPSHOTS)).select(*ENRICHED_COLUMNS)

    def stored_orders(self) -> DataFrame:
        """The stored table of enriched orders, one row each, as of the last ``compact``."""
        base, _ = self.log.base()
        if base is None:
            return self.spark.createDataFrame([], schemas.ORDERS_ENRICHED)
        return self.spark.read.schema(schemas.ORDERS_ENRICHED).parquet(base)

    def experiment(self) -> DataFrame:
        return xp.experiment_table(self.enriched(), self.settings)

    def arm_kpis(self) -> DataFrame:
        return metrics.kpis(self.experiment())

    def daily_kpis(self) -> DataFrame:
        ab = self.experiment()
        return metrics.daily_kpis(ab)

    def visitor_outcomes(self) -> DataFrame:
        return xp.converter_outcomes(self.enriched(), self.settings)

    def table(self, name: str) -> DataFrame:
        return {
            "orders_enriched": self.enriched,
            "arm_kpis": self.arm_kpis,
            "daily_kpis": self.daily_kpis,
            "visitor_outcomes": self.visitor_outcomes,
        }[name]()


# ---------------------------------------------------------------------------
# Click-stream events
# ---------------------------------------------------------------------------

USER_PARTIALS = schemas.schema_of(
    ("user_id", T.LongType()),
    ("events", T.LongType()),
    ("purchases", T.LongType()),
    ("revenue", T.DoubleType()),
    ("first_purchase_at", T.TimestampNTZType()),
)


def user_partials(events: DataFrame, conversion_event: str = "purchase") -> DataFrame:
    """Per-user event count, purchases, purchase value and first purchase time."""
    is_conv = F.col("event_type") == F.lit(conversion_event)
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_conv).alias("purchases"),
        F.sum(F.when(is_conv, F.col("value"))).alias("revenue"),
        F.min(F.when(is_conv, F.col("ts"))).alias("first_purchase_at"),
    )


def summed_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.min("first_purchase_at").alias("first_purchase_at"),
    )


class LiveEvents:
    """Live arm results from a click stream: visitors are users, a purchase is a conversion."""

    def __init__(self, spark: SparkSession, root: str, settings: ExperimentSettings = DEFAULT_SETTINGS,
                 conversion_event: str = "purchase"):
        self.spark = spark
        self.log = BatchLog(spark, root, "user_partials")
        self.settings = settings
        self.conversion_event = conversion_event

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(user_partials(batch, self.conversion_event), batch_id, stream_name(self.spark))

    def start(self, events: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run the stream over all available events; every row counts, however late it arrives."""
        return (
            events.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def events_seen(self) -> DataFrame:
        """One row: the number of events folded into the live tables."""
        return self.log.read(USER_PARTIALS).agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events"))

    def users(self) -> DataFrame:
        """Partials summed per user, with the user's hashed arm."""
        arm = hashed_arm(F.col("user_id").cast("string"), self.settings.seed, self.settings.arms, self.settings.weights)
        return summed_partials(self.log.read(USER_PARTIALS)).withColumn("group", arm)

    def arm_kpis(self) -> DataFrame:
        """Per arm: users seen, converted users, purchase revenue, cr and rpv."""
        return (
            self.users()
            .groupBy("group")
            .agg(
                F.count(F.lit(1)).alias("visitors"),
                F.count_if(F.col("purchases") > 0).alias("conversions"),
                F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            )
            .withColumn("cr", ratio("conversions", "visitors"))
            .withColumn("rpv", ratio("revenue", "visitors"))
        )

    def compact(self) -> str | None:
        return self.log.compact(USER_PARTIALS, summed_partials)
