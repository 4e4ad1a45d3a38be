"""Declared schemas of the input tables and of the main outputs.

Inputs are always read with these schemas, never inferred, so a changed file
fails fast instead of silently retyping a column.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Kafka-shaped record envelope of the position topic.
CAR_FEED = _s(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("kafka_ts", TimestampType()),
)

# Sharded log of re-encoded reports.
CAR_LOG = _s(
    ("shard", IntegerType()),
    ("seq", LongType()),
    ("ingest_ts", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

# The log as its writers store it: records, their topic position if they came
# from one, and the folder columns.
LOG_TABLE = StructType(
    [
        *CAR_LOG.fields,
        *_s(
            ("driverId", LongType()),
            ("src_topic", StringType()),
            ("src_partition", IntegerType()),
            ("src_offset", LongType()),
            ("batch_id", LongType()),
            ("ingest_hour", LongType()),
        ).fields,
    ]
)

# Keyed table of each driver's latest report, one write batch per batch_id.
DRIVER_STATE = _s(
    ("driverId", LongType()),
    ("timeStamp", LongType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("status", StringType()),
    ("batch_id", LongType()),
    ("written_at", TimestampType()),
)

# Network monitor scores, one row per link endpoint.
LINK_SCORES = _s(
    ("linkid", StringType()),
    ("pe_name", StringType()),
    ("link_status_score", IntegerType()),
    ("total_score", IntegerType()),
    ("cost", IntegerType()),
)

SCORE_UPDATES = _s(
    ("updated_at", TimestampType()),
    ("linkid", StringType()),
    ("pe_name", StringType()),
    ("link_status_score", IntegerType()),
    ("total_score", IntegerType()),
    ("cost", IntegerType()),
)

ROUTE_REQUESTS = _s(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("src", StringType()),
    ("dst", StringType()),
)

MAINTENANCE = _s(
    ("ticket_id", LongType()),
    ("linkid", StringType()),
    ("pe_name", StringType()),
    ("starts_at", TimestampType()),
    ("ends_at", TimestampType()),
    ("note", StringType()),
)

ADJACENCY = _s(
    ("graph_id", LongType()),
    ("vertex", IntegerType()),
    ("weights", ArrayType(IntegerType())),
)

# Typed position report.
TELEMETRY = _s(
    ("driverId", LongType()),
    ("timeStamp", LongType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("status", StringType()),
)

ROUTES = _s(
    ("source", StringType()),
    ("dest", StringType()),
    ("cost", LongType()),
    ("hops", IntegerType()),
    ("path", ArrayType(StringType())),
    ("links", ArrayType(StringType())),
)

ALTERNATE_ROUTE_TABLE = _s(
    ("id", StringType()),
    ("date", LongType()),
    ("sourceRouter", StringType()),
    ("destRouter", StringType()),
    ("originalPath", StringType()),
    ("alternatePath", StringType()),
    ("latencyCriteria", BooleanType()),
    ("bwCriteria", BooleanType()),
    ("pktRateCriteria", BooleanType()),
    ("isFeasible", BooleanType()),
    ("linkid", StringType()),
    ("linkSrc", StringType()),
    ("linkDst", StringType()),
)

# Measured figures of link endpoints, in the direction that leaves them.
LINK_METRICS = _s(
    ("linkid", StringType()),
    ("pe_name", StringType()),
    ("latency_ms", IntegerType()),
    ("bandwidth_mbps", IntegerType()),
    ("packet_rate", IntegerType()),
)

TABLES = {
    "car_feed": CAR_FEED,
    "car_log": CAR_LOG,
    "driver_state": DRIVER_STATE,
    "link_scores": LINK_SCORES,
    "score_updates": SCORE_UPDATES,
    "route_requests": ROUTE_REQUESTS,
    "maintenance": MAINTENANCE,
    "adjacency": ADJACENCY,
    "link_metrics": LINK_METRICS,
}
