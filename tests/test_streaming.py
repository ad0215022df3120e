"""Live tables: snapshots arriving over several files and restarts, compared with the batch tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from armature.plans import analysis, experiment, live as live_plans, orders
from armature.sources import schemas
from armature.sources.tables import read_raw
from armature.sources.store import BatchLog
from armature.streaming.clicks import LiveClickResults
from armature.streaming.live import LiveEvents, LiveOrders, file_stream
from helpers import assert_same_rows, duck, duck_rows, spark_rows


def _arrival_files(spark, tables, folder, parts, first=None):
    """Order snapshots split into files by arrival (extracted_at), oldest file first."""
    snaps = read_raw(spark, tables, "shop_orders")
    ranked = snaps.withColumn("_part", F.ntile(parts).over(Window.orderBy("extracted_at", "order_id")))
    for p in range(1, parts + 1) if first is None else first:
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


@pytest.fixture(scope="module")
def live_run(spark, tmp_path_factory):
    from conftest import data_root

    tables = f"{data_root()}/sf0.001"
    base = str(tmp_path_factory.mktemp("live"))
    source = f"{base}/source"
    payments = read_raw(spark, tables, "order_payments")
    customers = read_raw(spark, tables, "shop_customers")
    # First attempt sees the first two arrival files, then stops.
    _arrival_files(spark, tables, source, 4, first=[1, 2])
    live = LiveOrders(spark, f"{base}/store", payments, customers, publish=("arm_kpis",))
    stream = file_stream(spark, f"{source}/*", schemas.SHOP_ORDERS, max_files_per_trigger=1)
    live.start(stream, f"{base}/checkpoint").awaitTermination()
    after_first = len(live.log.batches())
    # More files arrive (late snapshots last); a new run resumes from the checkpoint.
    _arrival_files(spark, tables, source, 4, first=[3, 4])
    live2 = LiveOrders(spark, f"{base}/store", payments, customers)
    stream2 = file_stream(spark, f"{source}/*", schemas.SHOP_ORDERS, max_files_per_trigger=1)
    live2.start(stream2, f"{base}/checkpoint").awaitTermination()
    return tables, live2, after_first


def test_resume_processes_each_file_once(live_run):
    _, live, after_first = live_run
    assert after_first == 2
    assert [number for _, number in sorted(live.log.batches())] == [0, 1, 2, 3]


def test_live_tables_equal_batch_tables(spark, live_run):
    tables, live, _ = live_run
    assert_same_rows(spark_rows(live.enriched()), spark_rows(orders.orders_enriched(spark, tables)))
    assert_same_rows(spark_rows(live.arm_kpis()), spark_rows(analysis.arm_kpis(spark, tables)))
    assert_same_rows(spark_rows(live.daily_kpis()), spark_rows(analysis.daily_kpis(spark, tables)))
    assert_same_rows(spark_rows(live.visitor_outcomes()), spark_rows(experiment.visitor_outcomes(spark, tables)))


def test_replayed_batch_changes_nothing(spark, live_run):
    tables, live, _ = live_run
    before = spark_rows(live.enriched())
    live.process_batch(read_raw(spark, tables, "shop_orders").limit(50), 2)
    assert spark_rows(live.enriched()) == before


def test_compaction_keeps_the_view(spark, live_run):
    tables, live, _ = live_run
    before = spark_rows(live.arm_kpis())
    assert live.compact() is not None
    assert spark_rows(live.arm_kpis()) == before
    assert_same_rows(spark_rows(live.stored_orders()), spark_rows(orders.orders_enriched(spark, tables)))


def test_an_older_snapshot_that_comes_late_changes_nothing(spark, live_run):
    tables, live, _ = live_run
    live.compact()
    before = spark_rows(live.stored_orders())
    snaps = read_raw(spark, tables, "shop_orders")
    newest = F.max("extracted_at").over(Window.partitionBy("order_id"))
    older = snaps.withColumn("_newest", newest).where(F.col("extracted_at") < F.col("_newest")).drop("_newest")
    assert older.count() > 0
    live.process_batch(older, 77)
    live.compact()
    assert spark_rows(live.stored_orders()) == before


def test_late_snapshot_moving_order_out_of_window_removes_it(spark, tmp_path):
    # Two made-up snapshots of one order: the later one moves it out of the window.
    rows = [
        ("o1", "c1", "delivered", "2017-08-05 10:00:00", "2017-08-06 00:00:00"),
        ("o1", "c1", "delivered", "2017-09-05 10:00:00", "2017-10-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, p string, x string")
    snaps = df.select(
        "order_id", "customer_id", "order_status",
        F.col("p").cast("timestamp_ntz").alias("order_purchase_timestamp"),
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in
          ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")],
        F.lit("2017-09-30 00:00:00").cast("timestamp_ntz").alias("order_estimated_delivery_date"),
        F.col("x").cast("timestamp_ntz").alias("extracted_at"),
    )
    payments = spark.createDataFrame([], schemas.ORDER_PAYMENTS)
    customers = spark.createDataFrame([("c1", "u1", "01000", "santos", "SP")], schemas.SHOP_CUSTOMERS)
    live = LiveOrders(spark, str(tmp_path), payments, customers)
    live.process_batch(snaps.where(F.col("x") < "2017-09-01"), 0)
    assert live.visitor_outcomes().count() == 1
    live.process_batch(snaps.where(F.col("x") > "2017-09-01"), 1)
    assert live.visitor_outcomes().count() == 0
    assert live.daily_kpis().count() == 0


def test_events_stream_matches_batch_counts(spark, tmp_path):
    from conftest import data_root

    tables = f"{data_root()}/sf0.001"
    live = LiveEvents(spark, f"{tmp_path}/store")
    stream = file_stream(spark, f"{tables}/events.parquet", schemas.EVENTS)
    live.start(stream, f"{tmp_path}/checkpoint").awaitTermination()
    got = {r.group: r for r in live.arm_kpis().collect()}
    events = spark.read.parquet(f"{tables}/events.parquet").toPandas()
    import hashlib

    events["arm"] = [
        "A" if int(hashlib.md5(f"7:{u}".encode()).hexdigest()[:8], 16) < 2**31 else "B" for u in events.user_id
    ]
    for arm, part in events.groupby("arm"):
        buyers = part[part.event_type == "purchase"]
        assert got[arm].visitors == part.user_id.nunique()
        assert got[arm].conversions == buyers.user_id.nunique()
        assert got[arm].revenue == pytest.approx(buyers.value.sum(), rel=1e-9)


def test_periodic_compaction_keeps_results(spark, tmp_path):
    from conftest import data_root

    tables = f"{data_root()}/sf0.001"
    snaps = read_raw(spark, tables, "shop_orders")
    payments = read_raw(spark, tables, "order_payments")
    customers = read_raw(spark, tables, "shop_customers")
    live = LiveOrders(spark, str(tmp_path), payments, customers, compact_every=2)
    parts = snaps.withColumn("_p", F.ntile(5).over(Window.orderBy("extracted_at", "order_id")))
    for b in range(5):
        live.process_batch(parts.where(F.col("_p") == b + 1).drop("_p"), b)
    assert live.log.base()[1] == {"": 3}
    assert_same_rows(spark_rows(live.arm_kpis()), spark_rows(analysis.arm_kpis(spark, tables)))


def test_every_event_counts_however_late(spark, tmp_path):
    from conftest import data_root

    events = spark.read.parquet(f"{data_root()}/sf0.001/events.parquet")
    # Newest first: each file holds events older than all before it.
    files = events.withColumn("part", F.ntile(4).over(Window.orderBy(F.desc("ts"))))
    for part in range(1, 5):
        files.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{tmp_path}/in/{part}")
        live = LiveEvents(spark, f"{tmp_path}/store")
        stream = file_stream(spark, f"{tmp_path}/in/*", schemas.EVENTS)
        live.start(stream, f"{tmp_path}/checkpoint").awaitTermination()
    assert live.events_seen().first().events == events.where(F.col("user_id").isNotNull()).count()


def test_a_second_stream_adds_its_orders(spark, tmp_path):
    from conftest import data_root

    tables = f"{data_root()}/sf0.001"
    snaps = read_raw(spark, tables, "shop_orders")
    half = F.pmod(F.xxhash64("order_id"), F.lit(2))
    live = LiveOrders(spark, f"{tmp_path}/store", read_raw(spark, tables, "order_payments"), read_raw(spark, tables, "shop_customers"))
    for part in (0, 1, 1):
        if not (tmp_path / f"in{part}").exists():
            snaps.where(half == part).write.parquet(f"{tmp_path}/in{part}")
        stream = file_stream(spark, f"{tmp_path}/in{part}", schemas.SHOP_ORDERS)
        live.start(stream, f"{tmp_path}/checkpoint{part}").awaitTermination()
    assert live.enriched().count() == snaps.select("order_id").distinct().count()


def test_a_batch_number_reused_for_other_rows_is_an_error(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "log")
    assert log.append(spark.range(3), 0, source=spark.range(3))
    assert not log.append(spark.range(3), 0, source=spark.range(3))
    with pytest.raises(ValueError, match="other rows"):
        log.append(spark.range(4), 0, source=spark.range(4))


def test_a_batch_committed_during_compaction_is_kept(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "log")
    log.append(spark.range(3), 0)

    def fold(rows):
        log.append(spark.range(3, 6), 1)
        return rows

    log.compact(spark.range(1).schema, fold)
    assert sorted(r.id for r in log.read(spark.range(1).schema).collect()) == list(range(6))


@pytest.mark.parametrize("first", ["shop_clicks", "shop_orders"])
def test_clicks_and_orders_match_whichever_comes_first(spark, tmp_path, first):
    from conftest import data_root

    tables = f"{data_root()}/sf0.001"
    second = {"shop_clicks": "shop_orders", "shop_orders": "shop_clicks"}[first]
    halves = {name: read_raw(spark, tables, name).randomSplit([0.5, 0.5], seed=3) for name in (first, second)}
    for name in halves:
        (tmp_path / name).mkdir()

    def arrive(name, half):
        halves[name][half].coalesce(1).write.parquet(f"{tmp_path}/{name}/part{half}")

    def catch_up():
        live = LiveClickResults(spark, f"{tmp_path}/store", read_raw(spark, tables, "order_payments"))
        streams = [file_stream(spark, f"{tmp_path}/{name}/*", schemas.RAW_TABLES[name]) for name in ("shop_clicks", "shop_orders")]
        for query in live.start(*streams):
            query.awaitTermination()
        return live

    arrive(first, 1)
    arrive(first, 0)
    arrive(second, 1)
    catch_up()
    arrive(second, 0)
    live = catch_up()
    want = duck_rows(duck(tables), live_plans.LIVE_CLICK_RESULTS_STREAM_SQL)
    assert_same_rows(spark_rows(live.arm_kpis()), want)
    # Every row arrives again.
    halves[first][0].write.parquet(f"{tmp_path}/{first}/again")
    live = catch_up()
    live.compact()
    assert_same_rows(spark_rows(live.arm_kpis()), want)
