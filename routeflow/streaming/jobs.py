"""Streaming jobs over the position topic, the sharded log and score writes.

Every job declares its input schema, keeps its progress in a checkpoint
folder and writes idempotently: ``foreachBatch`` sinks overwrite a folder
named after the batch id, and file sinks commit through their own metadata
log. A job restarted from its checkpoint therefore neither loses nor
double-applies a batch.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes
what is available and stops, which is how a scheduled run or a test uses it.
Pass ``{"processingTime": "5 seconds"}`` for a long-running job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeflow.functions import telemetry as T
from routeflow.operators import fleet
from routeflow.sources import keyed_table, log
from routeflow.session import path_exists

AVAILABLE_NOW = {"availableNow": True}
SOURCE_ID = log.SOURCE_ID


def wait(query: StreamingQuery) -> StreamingQuery:
    """Block until a run that processes the available input has finished."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_query(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


# --- record counts -------------------------------------------------------------

def count_batches(
    stream: DataFrame, counts_dir: str, checkpoint: str, trigger: dict | None = None, by: tuple[str, ...] = ()
) -> StreamingQuery:
    """Record ``(batch_id, *by, records)`` for every micro-batch that runs.

    Counts are taken on the raw input, before any parsing or key collapse.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*by).agg(F.count(F.lit(1)).alias("records")).write.mode("overwrite").parquet(
            _batch_dir(counts_dir, batch_id)
        )

    return start_query(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)


def read_counts(spark: SparkSession, counts_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    return spark.read.parquet(counts_dir).select(F.col("batch_id").cast("long"), *by, F.col("records").cast("long"))


# --- topic -> keyed driver table ---------------------------------------------

# Write order of the driver table in arrival order: stored rows first, then
# feed reports by (kafka_ts, topic, partition, offset).
def _arrival_order(tier: int, ts, topic, partition, offset):
    return F.struct(
        F.lit(tier).alias("tier"),
        ts.alias("ts"),
        topic.alias("topic"),
        partition.cast("int").alias("partition"),
        offset.cast("long").alias("offset"),
    )


# Event-time order: the greatest event time wins; ties go to a feed report
# over a stored row, then to the later arrival.
def _event_order(tier: int, ts, topic, partition, offset):
    return F.struct(
        F.col("timeStamp").alias("event"),
        F.lit(tier).alias("tier"),
        ts.alias("ts"),
        topic.alias("topic"),
        partition.cast("int").alias("partition"),
        offset.cast("long").alias("offset"),
    )


ORDERINGS: dict[str, Callable] = {"arrival": _arrival_order, "event_time": _event_order}


def seed_driver_table(driver_state: DataFrame, table_dir: str, ordering: str = "arrival") -> None:
    """Write the stored driver rows as write 0 of the table (first use only)."""
    order = ORDERINGS[ordering]
    current = fleet.current_driver_rows(driver_state)
    rows = current.select(
        *T.REPORT_FIELDS,
        order(0, F.col("written_at"), F.lit(""), F.lit(0), F.col("batch_id")).alias("_order"),
    )
    keyed_table.write_batch(rows, table_dir, 0)


def ingest_to_table(
    spark: SparkSession,
    stream: DataFrame,
    driver_state: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    counts_dir: str,
    checkpoint: str,
    ordering: str = "arrival",
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep each driver's latest report in a keyed table, from a topic stream.

    Each micro-batch is parsed once (and cached for its three outputs):
    invalid records go to ``quarantine_dir`` with their reason, the input
    record count to ``counts_dir``, and each driver's winning report of the
    batch, with its ordering columns, to write ``batch_id + 1`` of the table.
    ``ordering="arrival"`` lets the latest arrival win; ``"event_time"`` lets
    the greatest event time win, so late reports never overwrite newer ones.
    After every ``compact_every`` batches the table is compacted, so that readers and
    later compactions need not go through all batches since its start.
    """
    order = ORDERINGS[ordering]
    if not path_exists(spark, f"{table_dir}/write_id=0/_SUCCESS"):
        seed_driver_table(driver_state, table_dir, ordering)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = T.with_report(batch.select(*fleet.RECORD_ID, "kafka_ts", "key", "value")).persist()
        try:
            parsed.agg(F.count(F.lit(1)).alias("records")).write.mode("overwrite").parquet(
                _batch_dir(counts_dir, batch_id)
            )
            parsed.where(F.col("error").isNotNull()).select(
                *fleet.RECORD_ID, "kafka_ts", "key", "value", "error"
            ).write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id))
            valid = parsed.where(F.col("error").isNull()).select(
                *T.REPORT_FIELDS,
                order(1, F.col("kafka_ts"), F.col("topic"), F.col("partition"), F.col("offset")).alias("_order"),
            )
            winners = keyed_table.latest_per_key(valid, ["driverId"], ["_order"])
            keyed_table.write_batch(winners, table_dir, batch_id + 1)
        finally:
            parsed.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_driver_table(spark, table_dir)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start_query(writer, trigger)


def compact_driver_table(spark: SparkSession, table_dir: str) -> None:
    """Store one row per driver in place of all write batches so far."""
    keyed_table.compact(spark, table_dir, ["driverId"], ["_order"])


def read_stored_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows as stored, each with the topic record that wrote it (NULL for a seeded row)."""
    from_topic = lambda name: F.when(F.col("_order.tier") == 1, F.col(f"_order.{name}")).alias(name)
    return keyed_table.read_rows(spark, table_dir).select(*T.REPORT_FIELDS, *[from_topic(c) for c in fleet.RECORD_ID])


def read_driver_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current report per driver of a table written by :func:`ingest_to_table`."""
    current = keyed_table.read_current(spark, table_dir, ["driverId"], ["_order"])
    return current.select(*T.REPORT_FIELDS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).drop("batch_id").distinct()


# --- log -> keyed driver table ---------------------------------------------------

def upsert_log_batch(log_rows: DataFrame, table_dir: str, write_id: int) -> None:
    """Upsert the valid reports decoded from log records as one table write.

    Within the batch a driver's record with the greatest
    ``(ingest_ts, shard, seq)`` wins; the batch wins over earlier writes.
    Replaying the same ``write_id`` replaces the same folder.
    """
    decoded = fleet.decode_telemetry(log_rows).where(F.col("error").isNull())
    rows = decoded.select(
        *T.REPORT_FIELDS,
        _arrival_order(1, F.col("ingest_ts"), F.lit(""), F.col("shard"), F.col("seq")).alias("_order"),
    )
    keyed_table.write_batch(keyed_table.latest_per_key(rows, ["driverId"], ["_order"]), table_dir, write_id)


# --- topic -> sharded log ------------------------------------------------------

def relay_to_log(
    spark: SparkSession,
    stream: DataFrame,
    log_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    shards: int = log.DEFAULT_SHARDS,
    trigger: dict | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Parse the topic, re-encode valid reports and append them to the log.

    A record is appended once, however late or often it is delivered: each
    batch leaves out the record ids that earlier batches have stored. Invalid lines go to
    ``quarantine_dir``. A failed write fails the batch, which then runs again
    and replaces what it had written. Others may append to the same log meanwhile.
    ``after_batch`` is called with the id of every batch once it is stored.
    """
    return relay_topics(spark, stream, {None: log_dir}, quarantine_dir, checkpoint, shards, trigger, after_batch)


def _once_each(parsed: DataFrame) -> DataFrame:
    """Parsed records, the valid ones once each and the invalid ones as often as they were delivered.

    The raw key and value stay with invalid records only; of valid ones the report is enough.
    """
    invalid = F.col("error").isNotNull()
    raw = {c: F.when(invalid, F.col(c)) for c in ("key", "value")}
    delivery = F.when(invalid, F.monotonically_increasing_id())
    return parsed.withColumns({**raw, "_delivery": delivery}).dropDuplicates([*fleet.RECORD_ID, "_delivery"]).drop("_delivery")


def relay_topics(
    spark: SparkSession,
    stream: DataFrame,
    logs: dict[str | None, str],
    quarantine_dir: str,
    checkpoint: str,
    shards: int = log.DEFAULT_SHARDS,
    trigger: dict | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Relay each topic to the log that ``logs`` names for it, in one stream; None stands for all topics."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        key, now = T.long_key(F.col("driverId")), F.lit(dt.datetime.now(dt.timezone.utc))
        record = {"key": key, "value": T.report_bytes(T.LOG_SEPARATOR), "ingest_ts": now, "shard": log.shard_of(key, shards)}
        encode = lambda reports: reports.withColumns(record).drop(*T.REPORT_FIELDS)
        parsed = _once_each(T.with_report(batch.select(*fleet.RECORD_ID, "kafka_ts", "key", "value"))).persist()
        try:
            bad = parsed.where(F.col("error").isNotNull())
            bad.write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id))
            reports = parsed.where(F.col("error").isNull()).select(
                F.col("topic").alias("src_topic"),
                F.col("partition").alias("src_partition"),
                F.col("offset").alias("src_offset"),
                "kafka_ts",
                *T.REPORT_FIELDS,
            )
            offsets = log.offset_ranges(reports)
            for topic, log_dir in logs.items():
                chosen = reports if topic is None else reports.where(F.col("src_topic") == topic)
                held = [r for r in offsets if topic in (None, r["topic"])]
                new = log.without_stored(chosen, log_dir, checkpoint, batch_id, held)
                log.append(new, log_dir, ["kafka_ts", *SOURCE_ID], checkpoint, batch_id, held if new is chosen else None, encode)
        finally:
            parsed.unpersist()
        if after_batch:
            after_batch(batch_id)

    return start_query(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)


# --- log monitor ----------------------------------------------------------------

def monitor_log(
    stream: DataFrame, counts_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count delivered log records and payload bytes per shard, per batch.

    Every delivery counts, including repeats and malformed records.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("shard").agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("payload_bytes"),
        ).write.mode("overwrite").parquet(_batch_dir(counts_dir, batch_id))

    return start_query(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)


def count_logs(stream: DataFrame, counts_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count what each of several logs delivers, per batch and record key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("log", "key").agg(F.count(F.lit(1)).alias("records"))
        counts.write.mode("overwrite").parquet(_batch_dir(counts_dir, batch_id))

    return start_query(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)


def read_log_totals(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Records and distinct keys of each log."""
    per_key = spark.read.parquet(counts_dir).groupBy("log", "key").agg(F.sum("records").alias("records"))
    return per_key.groupBy("log").agg(F.sum("records").alias("records"), F.count("key").alias("drivers"))


def read_shard_totals(spark: SparkSession, counts_dir: str) -> DataFrame:
    per_batch = spark.read.parquet(counts_dir)
    return per_batch.groupBy("shard").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("payload_bytes").cast("long").alias("payload_bytes"),
    )


# --- pass-through sinks --------------------------------------------------------

def to_files(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder as it arrives."""
    return start_query(
        stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint),
        trigger,
    )


def to_console(stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
    """Print a stream as it arrives (the ``msg is`` tap of a topic)."""
    return start_query(stream.writeStream.format("console").option("truncate", "false"), trigger)
