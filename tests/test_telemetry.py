import datetime as dt

from pyspark.sql import functions as F

from routeflow.functions import telemetry as T
from routeflow.operators import fleet
from routeflow.schemas import CAR_FEED, DRIVER_STATE

T0 = dt.datetime(2026, 3, 2, 0, 0)


def feed(spark, lines, topic="t"):
    """Envelope rows for report lines, one partition, offsets in order.

    The lines are made up for the test.
    """
    rows = []
    for i, line in enumerate(lines):
        value = None if line is None else bytearray(line if isinstance(line, bytes) else line.encode())
        rows.append((topic, 0, i, bytearray(b"7"), value, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, CAR_FEED)


def test_parse_lines(spark):
    lines = [
        "7,1000,-0.1195,51.5033,busy",
        "7, 1000, -0.1195, 51.5033, busy",
        "7,1000,0.1,51.5,busy,extra",
        "7,1000,1e-4,NaN,busy",
        '7,1000,0.1,51.5,"a,b"',
        "7,1000,0.1,51.5,",
        "7,1000,0.1,51.5,,x",
        "7,1000,0.1",
        "",
        None,
        "x,1000,0.1,51.5,busy",
        "7.5,1000,0.1,51.5,busy",
        "7,2026-03-02T00:00:00,0.1,51.5,busy",
        "7,1,N/A,1,busy",
        b"7,1,1,1,\xff",
        "7,1,1,1,busy ",
        "99999999999999999999,1,1,1,busy",
    ]
    got = [
        (r.driverId, r.timeStamp, r.longitude, r.latitude, r.status, r.error)
        for r in fleet.parse_telemetry(feed(spark, lines)).orderBy("offset").collect()
    ]
    ok = (7, 1000, -0.1195, 51.5033, "busy", None)
    assert got[0] == ok and got[1] == ok
    assert got[2] == (7, 1000, 0.1, 51.5, "busy", None)
    assert got[3][2] == 0.0001 and got[3][3] != got[3][3]
    assert got[4][4] == '"a' and got[4][5] is None
    assert [g[5] for g in got[5:]] == [
        "empty_status", "empty_status", "missing_fields", "missing_fields", "missing_fields",
        "bad_id", "bad_id", "bad_timestamp", "bad_coordinate", "bad_encoding", None, "bad_id",
    ]
    assert got[15][4] == "busy "


def test_key_encoding_round_trip(spark):
    reports = spark.createDataFrame(
        [(258, 1000, 0.0001, float("nan"), None), (-1, 5, -0.0, 1e20, " Busy")],
        "driverId long, timeStamp long, longitude double, latitude double, status string",
    )
    enc = fleet.encode_telemetry(reports)
    keys = {r.driverId: bytes(r.key).hex().upper() for r in enc.collect()}
    assert keys == {258: "0000000000000102", -1: "FFFFFFFFFFFFFFFF"}
    back = enc.select(
        T.long_from_key(F.col("key")).alias("k"), F.col("driverId").alias("id"), "value"
    )
    parsed = T.with_report(back).collect()
    for r in parsed:
        assert r.k == r.id
        assert r.error is not None or r.driverId == r.id
    by_id = {r.driverId: r for r in parsed if r.error is None}
    assert by_id[-1].status == "Busy" and by_id[-1].latitude == 1e20
    # A NULL status is written as an empty field, which parses as flagged.
    assert [r.error for r in parsed if r.error] == ["empty_status"]


def test_topic_records_read_back(spark):
    reports = spark.createDataFrame(
        [(5, 1000, 1.5, -2.25, "busy"), (6, 1, 0.0001, 3.0, None)],
        "driverId long, timeStamp long, longitude double, latitude double, status string",
    )
    recs = fleet.topic_records(reports)
    rows = {r.driverId: (bytes(r.key).decode(), bytes(r.value).decode()) for r in recs.collect()}
    assert rows[5] == ("5", "5,1000,1.5,-2.25,busy")
    assert rows[6][1].endswith(",")
    parsed = (
        T.with_report(recs.select("value")).where("error IS NULL")
        .select("driverId", "longitude", "latitude").collect()
    )
    assert [(r.driverId, r.longitude, r.latitude) for r in parsed] == [(5, 1.5, -2.25)]


def test_late_reports_and_latest(spark):
    lines = ["1,20,0,0,a", "2,5,0,0,a", "1,10,0,0,b", "1,10,0,0,b", "1,30,0,0,c", "1,25,0,0,d"]
    rows = feed(spark, lines)
    # The fourth line is a second delivery of the third record.
    rows = rows.withColumn("offset", F.when(F.col("offset") == 3, F.lit(2)).otherwise(F.col("offset")))
    rows = rows.withColumn(
        "kafka_ts", F.when(F.col("offset") == 2, F.lit(T0 + dt.timedelta(seconds=2))).otherwise(F.col("kafka_ts"))
    )
    valid = fleet.valid_reports(rows)
    assert valid.count() == 5
    late = {(r.offset, r.newer_ts, r.lag_ms) for r in fleet.late_reports(valid, bucket_seconds=2).collect()}
    assert late == {(2, 20, 10), (5, 30, 5)}
    by_arrival = {r.driverId: r.timeStamp for r in fleet.latest_by_key(valid).collect()}
    by_event = {r.driverId: r.timeStamp for r in fleet.latest_by_event_time(valid).collect()}
    assert by_arrival == {1: 25, 2: 5} and by_event == {1: 30, 2: 5}


def test_keyed_table_reads(spark):
    w = [dt.datetime(2026, 2, 24), dt.datetime(2026, 2, 25)]
    rows = [
        (1, 20, 0.0, 0.0, "a", 0, w[0]),
        (1, 10, 0.0, float("nan"), None, 1, w[1]),
        (1, 10, 0.0, float("nan"), None, 1, w[1]),
        (2, 5, 0.0, 0.0, " Busy", 0, w[0]),
    ]
    state = spark.createDataFrame(rows, DRIVER_STATE)
    cur = {r.driverId: (r.timeStamp, r.status) for r in fleet.read_keyed_table(state, "state_view").collect()}
    assert cur == {1: (10, None), 2: (5, " Busy")}
    assert spark.sql("SELECT count(*) AS n FROM state_view").first().n == 2
    before = {r.driverId: r.timeStamp for r in fleet.driver_state_as_of(state, "2026-02-24 12:00:00").collect()}
    assert before == {1: 20, 2: 5}
    assert [r.driverId for r in fleet.preview_table(state, 1).collect()] == [1]
    compact = fleet.compact_driver_state(state)
    again = fleet.read_keyed_table(compact)
    # NaN != NaN, so compare the rows as text.
    assert sorted(map(repr, again.collect())) == sorted(map(repr, fleet.read_keyed_table(state).collect()))


def test_strict_parse_fails_on_bad_line(spark):
    import pytest

    good = fleet.parse_telemetry(feed(spark, ["7,1,1,1,a"]), strict=True)
    assert good.first().error is None
    with pytest.raises(Exception, match="unparseable report line"):
        fleet.parse_telemetry(feed(spark, ["7,1,1,1,a", "7,1"]), strict=True).collect()


def test_parse_runs_once_per_row_and_prunes_columns(spark, tmp_dir):
    path = f"{tmp_dir}/feed"
    feed(spark, ["7,1,1,1,a", "bad"]).write.parquet(path)
    from routeflow.schemas import CAR_FEED

    rows = spark.read.schema(CAR_FEED).parquet(path)
    valid = fleet.valid_reports(rows, once=False)
    plan = valid._jdf.queryExecution().executedPlan().toString()
    # The line is split in one place only, and the scan reads no key column.
    assert plan.count("split(") == 1
    assert "key:binary" not in plan


def test_random_reports_round_trip(spark):
    import random

    rnd = random.Random(7)
    statuses = ["busy", "Busy", "available", "beschäftigt", "off-duty", "a b", "x "]
    rows = []
    for i in range(300):
        lon = rnd.choice([rnd.uniform(-180, 180), 0.0001, -0.0, 1e20, float("nan")])
        rows.append((rnd.randint(-2**63, 2**63 - 1), rnd.randint(0, 2**41), lon, rnd.uniform(-90, 90), rnd.choice(statuses)))
    reports = spark.createDataFrame(rows, "driverId long, timeStamp long, longitude double, latitude double, status string")
    for encode in (fleet.encode_telemetry, fleet.topic_records):
        parsed = T.with_report(encode(reports).select(F.col("driverId").alias("id"), "value"))
        bad = parsed.where(
            F.col("error").isNotNull() | (F.col("driverId") != F.col("id"))
        ).count()
        assert bad == 0
        back = parsed.select("driverId", "timeStamp", "longitude", "latitude", "status")
        assert sorted(map(repr, back.collect())) == sorted(map(repr, reports.collect()))


def test_line_breaks_inside_fields_are_errors(spark):
    # Made-up lines: a number followed by a line break is not a number.
    lines = ["17\n,1000,1.0,2.0,ok", "17,1000\n,1.0,2.0,ok", "17,1000,1.0\n,2.0,ok", "17,1000,1.0,2.0\n,ok"]
    rows = spark.createDataFrame([(i, bytearray(x.encode())) for i, x in enumerate(lines)], "i int, value binary")
    errors = [r.error for r in T.with_report(rows).orderBy("i").collect()]
    assert errors == ["bad_id", "bad_timestamp", "bad_coordinate", "bad_coordinate"]
