import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from routeflow.functions import telemetry as T
from routeflow.operators import fleet
from routeflow.plans import fleet_queries
from routeflow.schemas import CAR_FEED, DRIVER_STATE

T0 = dt.datetime(2026, 3, 2, 0, 0)


def stage(spark, folder, name, rows):
    """Write one envelope file of made-up report lines into a topic folder."""
    env = [
        (t, 0, off, bytearray(str(off).encode()), None if v is None else bytearray(v.encode()), T0 + dt.timedelta(seconds=off))
        for t, off, v in rows
    ]
    spark.createDataFrame(env, CAR_FEED).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def state_table(spark):
    rows = [(1, 5, 0.0, 0.0, "old", 0, dt.datetime(2026, 2, 24)), (9, 1, 0.0, 0.0, "kept", 0, dt.datetime(2026, 2, 24))]
    return spark.createDataFrame(rows, DRIVER_STATE)


def test_stream_queries_on_tables(spark):
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    feed_rows = spark.read.parquet(f"{d}/car_feed.parquet").count()
    assert fleet_queries.tap_stream(spark, d).count() == feed_rows
    assert fleet_queries.read_topic(spark, d).count() == feed_rows
    counts = fleet_queries.batch_counts(spark, d)
    assert counts.agg(F.sum("records")).first()[0] == feed_rows
    log_rows = spark.read.parquet(f"{d}/car_log.parquet").count()
    assert fleet_queries.read_log(spark, d).count() == log_rows
    relayed = fleet_queries.relay_to_log(spark, d)
    valid = fleet_queries.dedup_feed(spark, d)
    assert relayed.count() == fleet.valid_reports(valid).count()


def test_read_topic_subscribes_to_named_topics(spark):
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    feed = spark.read.parquet(f"{d}/car_feed.parquet")
    topics = sorted(r.topic for r in feed.select("topic").distinct().collect())
    one = fleet_queries.read_topic(spark, d, topics=[topics[-1]])
    assert one.count() == feed.where(F.col("topic") == topics[-1]).count()
    assert {r.topic for r in one.select("topic").distinct().collect()} == {topics[-1]}


def made_up_records(spark, ids):
    rows = [(i, bytearray(str(i).encode()), bytearray(b"v"), 0, T0) for i in ids]
    return spark.createDataFrame(rows, "driverId long, key binary, value binary, shard int, ingest_ts timestamp")


def cached_tables(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_shared_log_keeps_every_record(spark):
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    found = fleet_queries.shared_log(spark, d).collect()
    kinds = [r.origin.split("/")[0] for r in found]
    old = spark.read.parquet(f"{d}/car_log.parquet").select("shard", "seq").distinct()
    assert kinds.count("log") == old.count()
    assert kinds.count("table") == spark.read.parquet(f"{d}/driver_state.parquet").select("driverId").distinct().count()
    assert kinds.count("topic") == fleet.valid_reports(spark.read.parquet(f"{d}/car_feed.parquet")).count()
    assert len({r.origin for r in found}) == len({(r.shard, r.seq) for r in found}) == len(found)


def test_compacted_ingest_equals_plain_ingest(spark):
    from tests.conftest import data_dir

    for name in ("sf0.001", "odd"):
        d = data_dir(name)
        compacted = fleet_queries.ingest_with_compaction(spark, d)
        rows = sorted(map(repr, compacted.select(*T.REPORT_FIELDS).collect()))
        assert rows == sorted(map(repr, fleet_queries.ingest_to_table(spark, d).collect()))
        latest = {r.driverId: r.topic for r in compacted.collect()}
        assert {i for i, t in latest.items() if t} == {r.driverId for r in fleet_queries.latest_by_key(spark, d).collect()}
