"""Batch operators over position reports and the keyed driver table.

Topic records may be delivered more than once; a record is identified by
``(topic, partition, offset)`` and its copies are identical, so "once per
record" is a ``distinct`` over the (narrow) parsed columns. Arrival order is
``(kafka_ts, topic, partition, offset)``.

Per-driver results are aggregations with map-side combining, so a driver that
sends a large share of all records is pre-reduced in every task before the
shuffle instead of landing in one task whole.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeflow.functions import telemetry as T
from routeflow.operators.periods import periods, with_previous
from routeflow.sources import keyed_table, log

RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL = ["kafka_ts", "topic", "partition", "offset"]
EARTH_RADIUS_KM = 6371.0
STATE_ORDER = ["written_at", "batch_id"]


# --- topic records -----------------------------------------------------------

def parse_telemetry(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Every record typed into a report, or flagged with the failing check.

    With ``strict`` a line that fails parsing fails the job instead.
    """
    parsed = T.with_report(feed.select(*RECORD_ID, "value"))
    out = parsed.select(*RECORD_ID, *T.REPORT_FIELDS, "error")
    if strict:
        failure = F.raise_error(F.concat(F.lit("unparseable report line: "), F.col("error")))
        out = out.withColumn("error", F.when(F.col("error").isNotNull(), failure).cast("string"))
    return out


def valid_reports(
    feed: DataFrame,
    extra: Sequence[str] = ("kafka_ts",),
    once: bool = True,
    fields: Sequence[str] = tuple(T.REPORT_FIELDS),
) -> DataFrame:
    """Valid reports: ``RECORD_ID + extra + fields`` of the report.

    With ``once`` each record appears once; name only the fields needed, since
    all of them are shuffled for it. Results that a repeated delivery
    cannot change (a maximum, a latest row) pass ``once=False`` and save the
    deduplication shuffle.
    """
    cols = list(dict.fromkeys(RECORD_ID + list(extra)))
    parsed = T.with_report(feed.select(*cols, "value"))
    valid = parsed.where(F.col("error").isNull()).select(*cols, *fields)
    return valid.distinct() if once else valid


def quarantine_bad_reports(feed: DataFrame) -> DataFrame:
    """Records whose line fails parsing, once each, with the raw bytes."""
    parsed = T.with_report(feed.select(*RECORD_ID, "kafka_ts", "key", "value"))
    return parsed.where(F.col("error").isNotNull()).select(
        *RECORD_ID, "kafka_ts", "key", "value", "error"
    ).distinct()


def dedup_feed(feed: DataFrame) -> DataFrame:
    """Each record once. Copies of a record are identical in every column."""
    return feed.select(*RECORD_ID, "key", "value", "kafka_ts").distinct()


def tap_lines(feed: DataFrame) -> DataFrame:
    """Every record echoed as ``msg is <value>``."""
    return feed.select(*RECORD_ID, F.concat(F.lit("msg is "), T.as_text(F.col("value"))).alias("msg"))


def latest_by_key(valid: DataFrame) -> DataFrame:
    """Each driver's latest report in arrival order (a late one still wins)."""
    return keyed_table.latest_per_key(
        valid.select("driverId", *ARRIVAL, *T.REPORT_FIELDS[1:]), ["driverId"], ARRIVAL
    ).select(*T.REPORT_FIELDS)


def latest_by_event_time(valid: DataFrame) -> DataFrame:
    """Each driver's report with the greatest event time; ties by arrival."""
    order = ["timeStamp"] + ARRIVAL
    return keyed_table.latest_per_key(
        valid.select("driverId", *order, *T.REPORT_FIELDS[2:]), ["driverId"], order
    ).select(*T.REPORT_FIELDS)


def late_reports(valid: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Reports that arrive after a newer report of the same driver.

    ``newer_ts`` is the greatest event time among the driver's earlier
    arrivals. This is a per-driver running maximum; to keep a hot driver from
    landing in one task it runs as a two-level scan: arrivals are cut into
    ``bucket_seconds`` time buckets, the running maximum is taken inside each
    (driver, bucket), and the maxima of earlier buckets come from a second,
    much smaller scan over one row per (driver, bucket). The large side is
    partitioned once, by (driver, bucket), and checkpointed after its window
    so that the per-bucket branch does not parse the feed again.

    Repeated deliveries may be passed in: a copy has the same event time as
    the record, so it never makes the record late; the output is made
    distinct at the end.
    """
    bucket = F.floor(F.unix_micros("kafka_ts") / (bucket_seconds * 1_000_000)).cast("long")
    rows = valid.select(*RECORD_ID, "kafka_ts", "driverId", "timeStamp").withColumn("_bucket", bucket)
    cell = Window.partitionBy("driverId", "_bucket")
    inside = cell.orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.max("timeStamp").over(inside).alias("_prev_in_bucket"),
        F.max("timeStamp").over(cell).alias("_bucket_max"),
    )
    # Both branches below read these narrow rows: materialize them once
    # instead of scanning and parsing the feed twice.
    rows = rows.checkpoint(eager=True)
    per_bucket = rows.select("driverId", "_bucket", "_bucket_max").distinct()
    before = Window.partitionBy("driverId").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        "driverId", "_bucket", F.max("_bucket_max").over(before).alias("_prev_buckets")
    )
    joined = rows.join(per_bucket, ["driverId", "_bucket"])
    newer = F.greatest("_prev_in_bucket", "_prev_buckets")
    return (
        joined.withColumn("newer_ts", newer)
        .where(F.col("newer_ts") > F.col("timeStamp"))
        .select(
            *RECORD_ID,
            "driverId",
            "timeStamp",
            "newer_ts",
            (F.col("newer_ts") - F.col("timeStamp")).alias("lag_ms"),
        )
        .distinct()
    )


def driver_status_periods(valid: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Periods in which a driver kept one status, from valid reports, once each.

    A driver's reports go by event time, then by arrival. A period ends with the first
    report of another status; the last one is open. Its place is that of its first report.
    """
    order = ["timeStamp", *ARRIVAL]
    bucket = F.floor(F.col("timeStamp") / bucket_ms)
    found = periods(valid, ["driverId"], order, "status", bucket, ["longitude", "latitude"])
    return found.select(
        "driverId", "status",
        F.col("first.timeStamp").alias("started_at"), F.col("next.timeStamp").alias("ended_at"), F.col("rows").alias("reports"),
        *[F.col(f"{end}.{c}").alias(f"{name}_{c}") for end, name in (("first", "start"), ("last", "end")) for c in ("longitude", "latitude")],
        *[F.col(f"first.{c}").alias(c) for c in RECORD_ID],
    )


def great_circle_km(longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column) -> Column:
    """Distance of two places in degrees on a sphere of the earth's mean radius."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(latitude_a, latitude_b) + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * half(longitude_a, longitude_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def driver_mileage(valid: DataFrame) -> DataFrame:
    """Per driver and UTC day of event time: reports, and the distance from each report's predecessor.

    Reports without a place on earth are left out. A driver's first report adds no distance;
    the first one of a later day adds that from the last report before it.
    """
    day = F.expr("timeStamp div 86400000 - IF(timeStamp % 86400000 < 0, 1, 0)")
    placed = valid.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)).withColumn("day", day)
    hour = F.floor(F.col("timeStamp") / 3_600_000)
    rows = with_previous(placed, ["driverId"], ["timeStamp", *ARRIVAL], hour, ["longitude", "latitude"])
    step = great_circle_km(F.col("previous.longitude"), F.col("previous.latitude"), F.col("longitude"), F.col("latitude"))
    return rows.groupBy("driverId", "day").agg(
        F.count(F.lit(1)).alias("reports"), F.sum(F.when(F.col("previous").isNotNull(), step).otherwise(0.0)).alias("distance_km")
    )


def key_value_mismatch(valid_with_key: DataFrame) -> DataFrame:
    """Valid reports whose record key is missing or names another driver."""
    key_text = F.col("key").cast("string")
    key_id = F.when(key_text.rlike(r"^[+-]?[0-9]+\z"), key_text.try_cast("long"))
    problem = F.when(F.col("key").isNull(), F.lit("missing_key")).when(
        key_id.isNull() | (key_id != F.col("driverId")), F.lit("different_key")
    )
    return valid_with_key.select(
        *RECORD_ID, "driverId", key_text.alias("key_text"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def driver_report_counts(valid: DataFrame) -> DataFrame:
    """Per driver: valid reports, first and last arrival, latest event time."""
    return valid.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
        F.max("timeStamp").alias("max_event_ts"),
    )


def approx_active_drivers(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per UTC hour of arrival (HyperLogLog++).

    Repeated deliveries cannot change a distinct-count sketch, so no
    deduplication shuffle is needed.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / 3600) * 3600).alias("hour")
    return valid.groupBy(hour).agg(F.approx_count_distinct("driverId", rsd).alias("drivers"))


def status_by_hour(valid: DataFrame) -> DataFrame:
    """Per UTC hour of arrival and exact status: valid reports and distinct drivers."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / 3600) * 3600).alias("hour")
    return valid.groupBy(hour, "status").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("driverId").alias("drivers")
    )


def report_delay_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact report count and approximate delay percentiles.

    delay_ms = arrival time in epoch milliseconds minus event time.
    """
    delay = F.try_subtract(F.unix_millis("kafka_ts"), F.col("timeStamp"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = valid.groupBy("topic").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
    return agg.select(
        "topic",
        "reports",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# --- the keyed driver table as stored ---------------------------------------

def current_driver_rows(driver_state: DataFrame) -> DataFrame:
    """One row per driver: the write with the greatest ``(written_at, batch_id)``."""
    return keyed_table.latest_per_key(driver_state, ["driverId"], STATE_ORDER)


def read_keyed_table(driver_state: DataFrame, view_name: str | None = None) -> DataFrame:
    """Current report per driver, last write winning; optionally named for SQL."""
    out = current_driver_rows(driver_state).select(*T.REPORT_FIELDS)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def driver_state_as_of(driver_state: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """The keyed table as it stood at ``as_of``: later writes are ignored."""
    before = driver_state.where(F.col("written_at") <= F.lit(as_of).cast("timestamp"))
    return current_driver_rows(before).select(*T.REPORT_FIELDS, "written_at")


def preview_table(driver_state: DataFrame, n: int = 10) -> DataFrame:
    """Current rows of the ``n`` smallest driver ids, in id order."""
    return read_keyed_table(driver_state).orderBy("driverId").limit(n)


def compact_driver_state(driver_state: DataFrame) -> DataFrame:
    """One row per driver with its winning write's ``batch_id`` and ``written_at``."""
    return current_driver_rows(driver_state).select(*T.REPORT_FIELDS, "batch_id", "written_at")


def fleet_status_counts(table: DataFrame) -> DataFrame:
    """Drivers per exact status value (NULL is its own group)."""
    return table.groupBy("status").agg(F.count(F.lit(1)).alias("drivers"))


# --- encodings ---------------------------------------------------------------

def encode_telemetry(reports: DataFrame) -> DataFrame:
    """Log records: 8-byte big-endian key and a ``", "``-joined payload."""
    return reports.select(
        "driverId",
        T.long_key(F.col("driverId")).alias("key"),
        T.report_bytes(T.LOG_SEPARATOR).alias("value"),
    )


def topic_records(reports: DataFrame) -> DataFrame:
    """Topic records: decimal text key and a ``,``-joined payload."""
    return reports.select(
        "driverId",
        T.text_key(F.col("driverId")).alias("key"),
        T.report_bytes(T.FIELD_SEPARATOR).alias("value"),
    )


def log_records(
    reports: DataFrame, ingest_time: _dt.datetime | str, shards: int = log.DEFAULT_SHARDS
) -> DataFrame:
    """Log records of the reports, with their shard and time of appending."""
    enc = encode_telemetry(reports)
    return enc.select(
        "driverId",
        "key",
        "value",
        log.shard_of(F.col("key"), shards).alias("shard"),
        F.lit(ingest_time).cast("timestamp").alias("ingest_ts"),
    )


def decode_telemetry(car_log: DataFrame) -> DataFrame:
    """Log records, once per ``(shard, seq)``, typed back into reports."""
    rows = car_log.select("shard", "seq", "ingest_ts", "key", "value").distinct()
    parsed = T.with_report(rows)
    return parsed.select(
        "shard",
        "seq",
        "ingest_ts",
        T.long_from_key(F.col("key")).alias("key_driver"),
        *T.REPORT_FIELDS,
        "error",
    )
