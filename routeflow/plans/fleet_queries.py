"""Fleet telemetry queries over a folder of input tables.

Batch reports read the tables directly. Streaming jobs read the topic or log
as a stream, run until the available input is processed, and return what
they stored; their state and outputs go to fresh folders under the shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.functions import telemetry as T
from routeflow.operators import fleet
from routeflow.sources import log, topic
from routeflow.sources.tables import read_table, stream_glob
from routeflow.schemas import CAR_LOG, SCORE_UPDATES
from routeflow.session import scratch_dir
from routeflow.streaming import jobs
from routeflow.streaming import reroute as stream_reroute

DEFAULT_LOG_TIME = "2026-03-09 00:00:00"
DEFAULT_RETAIN_AS_OF = "2026-03-08 12:00:00"
DEFAULT_STATE_AS_OF = "2026-02-27 00:00:00"


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "car_feed")


def _feed_stream(spark, data_dir, topics: Sequence[str] | None = None):
    return topic.read_topic_stream(spark, stream_glob(data_dir, "car_feed"), topics)


# --- batch reports --------------------------------------------------------------

def parse_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.parse_telemetry(_feed(spark, data_dir))


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the records that fail parsing in their own folder and read them back."""
    out = scratch_dir(spark, "quarantine")
    fleet.quarantine_bad_reports(_feed(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.dedup_feed(_feed(spark, data_dir))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.latest_by_key(fleet.valid_reports(_feed(spark, data_dir), once=False))


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.latest_by_event_time(fleet.valid_reports(_feed(spark, data_dir), once=False))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.late_reports(fleet.valid_reports(_feed(spark, data_dir), once=False))


def driver_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_status_periods(fleet.valid_reports(_feed(spark, data_dir)))


def driver_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_mileage(fleet.valid_reports(_feed(spark, data_dir), fields=["driverId", "timeStamp", "longitude", "latitude"]))


def key_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.key_value_mismatch(fleet.valid_reports(_feed(spark, data_dir), extra=("key",), fields=["driverId"]))


def driver_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_report_counts(fleet.valid_reports(_feed(spark, data_dir), fields=["driverId", "timeStamp"]))


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = T.with_report(_feed(spark, data_dir).select("kafka_ts", "value"))
    return fleet.approx_active_drivers(parsed.where(F.col("error").isNull()))


def status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.status_by_hour(fleet.valid_reports(_feed(spark, data_dir), fields=["driverId", "status"]))


def report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.report_delay_quantiles(fleet.valid_reports(_feed(spark, data_dir), fields=["timeStamp"]))


def read_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.read_keyed_table(read_table(spark, data_dir, "driver_state"), "driver_table")


def preview_table(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return fleet.preview_table(read_table(spark, data_dir, "driver_state"), n)


def driver_state_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_STATE_AS_OF) -> DataFrame:
    return fleet.driver_state_as_of(read_table(spark, data_dir, "driver_state"), as_of)


def compact_driver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted table to a new folder and read it back."""
    out = scratch_dir(spark, "driver-state-compacted")
    fleet.compact_driver_state(read_table(spark, data_dir, "driver_state")).write.parquet(out)
    return spark.read.parquet(out)


def encode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.encode_telemetry(fleet.read_keyed_table(read_table(spark, data_dir, "driver_state")))


def publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each driver's current position to an envelope folder."""
    records = fleet.topic_records(fleet.read_keyed_table(read_table(spark, data_dir, "driver_state")))
    out = scratch_dir(spark, "published-topic")
    topic.publish(records.select("key", "value"), out, "fleet-positions")
    return records


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.decode_telemetry(read_table(spark, data_dir, "car_log"))


def append_log(
    spark: SparkSession, data_dir: str, shards: int = log.DEFAULT_SHARDS, t: str = DEFAULT_LOG_TIME
) -> DataFrame:
    """Append each driver's current report to a new sharded log and read it back."""
    records = fleet.log_records(
        fleet.read_keyed_table(read_table(spark, data_dir, "driver_state")), t, shards
    )
    out = scratch_dir(spark, "log")
    log.append(records, out, ["driverId"])
    return log.read_log(spark, out).select("driverId", "key", "value", "shard", "ingest_hour")


def retain_log(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_RETAIN_AS_OF) -> DataFrame:
    """Write the records inside the retention period to a new folder."""
    kept = log.retain(read_table(spark, data_dir, "car_log"), as_of)
    out = scratch_dir(spark, "log-retained")
    kept.write.parquet(out)
    return spark.read.schema(CAR_LOG).parquet(out)


def upsert_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid reports of the log into the driver table."""
    table = scratch_dir(spark, "driver-table")
    jobs.seed_driver_table(read_table(spark, data_dir, "driver_state"), table)
    jobs.upsert_log_batch(read_table(spark, data_dir, "car_log"), table, 1)
    return jobs.read_driver_table(spark, table)


def fleet_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fleet_status_counts(ingest_to_table(spark, data_dir))


# --- streaming jobs --------------------------------------------------------------

def ingest_to_table(spark: SparkSession, data_dir: str, ordering: str = "arrival") -> DataFrame:
    run = scratch_dir(spark, "ingest")
    q = jobs.ingest_to_table(
        spark,
        _feed_stream(spark, data_dir),
        read_table(spark, data_dir, "driver_state"),
        f"{run}/table",
        f"{run}/quarantine",
        f"{run}/counts",
        f"{run}/checkpoint",
        ordering=ordering,
    )
    jobs.wait(q)
    return jobs.read_driver_table(spark, f"{run}/table")


def ingest_event_time_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_to_table(spark, data_dir, ordering="event_time")


def ingest_with_compaction(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Ingest the topic in several steps, compacting the driver table on the way and at the end.

    Returns the rows as stored, one per driver.
    """
    run = scratch_dir(spark, "ingest-compacted")
    topic.stage(_feed(spark, data_dir), f"{run}/topic", files)
    stream = topic.read_topic_stream(spark, f"{run}/topic", options={"maxFilesPerTrigger": str(max(1, files // 4))})
    state = read_table(spark, data_dir, "driver_state")
    outputs = [f"{run}/{name}" for name in ("table", "quarantine", "counts", "checkpoint")]
    jobs.wait(jobs.ingest_to_table(spark, stream, state, *outputs, compact_every=2))
    jobs.compact_driver_table(spark, f"{run}/table")
    return jobs.read_stored_reports(spark, f"{run}/table")


def relay_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "relay")
    jobs.wait(jobs.relay_to_log(spark, _feed_stream(spark, data_dir), f"{run}/log", f"{run}/quarantine", f"{run}/checkpoint"))
    return log.read_log(spark, f"{run}/log").select(*jobs.SOURCE_ID, "key", "value", "shard")


def monitor_several_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay each topic to a log of its own, then count these and the stored log in one stream."""
    run = scratch_dir(spark, "logs")
    topics = [row.topic for row in _feed(spark, data_dir).select("topic").distinct().orderBy("topic").collect()]
    relayed = {name: f"{run}/topic-{number}" for number, name in enumerate(topics)}
    jobs.wait(jobs.relay_topics(spark, _feed_stream(spark, data_dir), relayed, f"{run}/bad", f"{run}/relay-checkpoint"))
    logs = {"car_log": stream_glob(data_dir, "car_log"), **{f"topic/{name}": f"{out}/*/*/*" for name, out in relayed.items()}}
    jobs.wait(jobs.count_logs(log.read_logs_stream(spark, logs), f"{run}/counts", f"{run}/checkpoint"))
    return jobs.read_log_totals(spark, f"{run}/counts")


def shared_log(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Relay the topics into the stored log while a second writer appends each driver's current report.

    The topics are replayed in two steps, and the second writer appends between them.
    """
    run = scratch_dir(spark, "shared-log")
    topic.stage(_feed(spark, data_dir), f"{run}/topic", files)
    log.load(read_table(spark, data_dir, "car_log"), f"{run}/log")
    table = fleet.read_keyed_table(read_table(spark, data_dir, "driver_state"))
    written = []

    def second_writer(batch_id: int) -> None:
        if not written:
            written.append(batch_id)
            log.append(fleet.log_records(table, DEFAULT_LOG_TIME), f"{run}/log", ["driverId"])

    stream = topic.read_topic_stream(spark, f"{run}/topic", options={"maxFilesPerTrigger": str(max(1, files // 2))})
    jobs.wait(jobs.relay_to_log(spark, stream, f"{run}/log", f"{run}/quarantine", f"{run}/checkpoint", after_batch=second_writer))
    stored = log.read_log(spark, f"{run}/log")
    origin = (
        F.when(F.col("src_topic").isNotNull(), F.concat_ws("/", F.lit("topic"), *jobs.SOURCE_ID))
        .when(F.col("driverId").isNotNull(), F.concat_ws("/", F.lit("table"), "driverId"))
        .otherwise(F.concat_ws("/", F.lit("log"), "shard", "seq"))
    )
    return stored.select(origin.alias("origin"), "shard", "seq", "key", "value")


def batch_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "topic-counts")
    jobs.wait(jobs.count_batches(_feed_stream(spark, data_dir), f"{run}/counts", f"{run}/checkpoint", by=("topic",)))
    return jobs.read_counts(spark, f"{run}/counts", by=("topic",))


def monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "monitor")
    stream = log.read_log_stream(spark, stream_glob(data_dir, "car_log"))
    jobs.wait(jobs.monitor_log(stream, f"{run}/counts", f"{run}/checkpoint"))
    return jobs.read_shard_totals(spark, f"{run}/counts")


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "batch-counts")
    jobs.wait(jobs.count_batches(_feed_stream(spark, data_dir), f"{run}/counts", f"{run}/checkpoint"))
    return jobs.read_counts(spark, f"{run}/counts")


def tap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "tap")
    lines = fleet.tap_lines(_feed_stream(spark, data_dir))
    jobs.wait(jobs.to_files(lines, f"{run}/lines", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/lines")


def read_topic(spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    run = scratch_dir(spark, "topic")
    records = topic.as_text_records(_feed_stream(spark, data_dir, topics))
    jobs.wait(jobs.to_files(records, f"{run}/records", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/records")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "log-text")
    stream = log.read_log_stream(spark, stream_glob(data_dir, "car_log"))
    text = stream.select("shard", "seq", "ingest_ts", T.as_text(F.col("value")).alias("payload"))
    jobs.wait(jobs.to_files(text, f"{run}/records", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/records")


def streaming_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_dir(spark, "stream-reroute")
    updates = spark.readStream.schema(SCORE_UPDATES).parquet(stream_glob(data_dir, "score_updates"))
    q = stream_reroute.streaming_reroute(
        spark,
        updates,
        read_table(spark, data_dir, "link_scores"),
        f"{run}/scores",
        f"{run}/routes",
        f"{run}/alternates",
        f"{run}/checkpoint",
    )
    jobs.wait(q)
    return stream_reroute.read_newest(spark, f"{run}/alternates").drop("alt_hops", "alt_links", "alt_routers")
