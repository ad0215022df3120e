"""Live experiment results over shop traffic: two streams, clicks and orders, matched as they arrive.

A purchase click and its order may come in any order and months apart, so the
streams are joined without a watermark: Spark keeps both sides' order ids as
state until the other side shows up, and each batch costs only its own rows.
Only ids are kept, and a purchase has few events, but the state does grow with
the shop; on a cluster, keep it on disk with Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

Matches and visitors are appended to batch logs, which ignore replayed
batches.  Rows sent again repeat a match or a visitor, and these are counted
once when results are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armature.functions.stats import ratio
from armature.functions.text import normalised_status
from armature.operators.experiment import assign_hashed, in_window
from armature.operators.ingest import order_revenue
from armature.settings import DEFAULT_SETTINGS, ExperimentSettings
from armature.sources import schemas
from armature.sources.store import BatchLog, stream_name

VISITORS = schemas.schema_of(("visitor_id", schemas.T.StringType()))
SALES = schemas.schema_of(("visitor_id", schemas.T.StringType()), ("order_id", schemas.T.StringType()))


class LiveClickResults:
    """Arm results of a click stream whose purchases count once the shop knows the order."""

    def __init__(self, spark: SparkSession, root: str, payments: DataFrame, settings: ExperimentSettings = DEFAULT_SETTINGS):
        self.root = root
        self.payments = payments
        self.settings = settings
        self.visitors = BatchLog(spark, root, "click_visitors")
        self.sales = BatchLog(spark, root, "click_sales")

    def start(self, clicks: DataFrame, orders: DataFrame) -> list[StreamingQuery]:
        """Handle all that has arrived on both streams; progress is kept under the root, so a later start goes on from there."""
        s = self.settings
        seen = clicks.where(in_window(F.col("clicked_at"), s.start_ts(), s.end_ts()))
        bought = seen.where((normalised_status("event_type") == "purchase") & F.col("order_id").isNotNull())
        matched = bought.select("visitor_id", "order_id").join(orders.select("order_id"), "order_id").select("visitor_id", "order_id")
        return [self._follow(seen.select("visitor_id"), self.visitors, "visitors"), self._follow(matched, self.sales, "sales")]

    def _follow(self, rows: DataFrame, log: BatchLog, name: str) -> StreamingQuery:
        def append(batch: DataFrame, batch_id: int) -> None:
            log.append(batch.distinct(), batch_id, stream_name(batch.sparkSession))

        writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", f"{self.root}/_checkpoint_{name}")
        return writer.trigger(availableNow=True).start()

    def compact(self) -> None:
        """Fold the batches so far, so that reading results opens few files."""
        self.visitors.compact(VISITORS, DataFrame.distinct)
        self.sales.compact(SALES, DataFrame.distinct)

    def arm_kpis(self) -> DataFrame:
        """Per arm: visitors seen, those with a sale, revenue of the orders sold, cr and rpv."""
        sales = self.sales.read(SALES)
        people = self.visitors.read(VISITORS).unionByName(sales.select("visitor_id", F.lit(1).alias("sold")), allowMissingColumns=True)
        visitors = people.groupBy("visitor_id").agg(F.max("sold").alias("sold"))
        counts = assign_hashed(visitors, self.settings).groupBy("group").agg(
            F.count(F.lit(1)).alias("visitors"), F.count("sold").alias("conversions"))
        sold = assign_hashed(sales, self.settings).select("group", "order_id").distinct()
        revenue = sold.join(order_revenue(self.payments), "order_id").groupBy("group").agg(F.sum("order_revenue").alias("revenue"))
        return counts.join(revenue, "group", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(schemas.MONEY_SUM)).withColumns(
            {"cr": ratio("conversions", "visitors"), "rpv": ratio("revenue", "visitors")})
