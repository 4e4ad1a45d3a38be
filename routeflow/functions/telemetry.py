"""Position report text, as column expressions.

A report line is ``driverid,timestamp,longitude,latitude,status``: UTF-8 text
split on ``,`` with no quoting, each field trimmed of U+0020 spaces at both
ends (other white space, such as U+00A0, is kept) and fields after the fifth
ignored. A line that fails a check gets the first failing reason in ``error``
and NULL typed fields; a valid line gets ``error`` NULL.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a line fails to parse, in the order they are checked.
ERRORS = [
    "bad_encoding",
    "missing_fields",
    "bad_id",
    "bad_timestamp",
    "bad_coordinate",
    "empty_status",
]

FIELD_SEPARATOR = ","
# ``\z`` is the very end of a field; ``$`` would also match before a last line break.
# Separator of the re-encoded log payload.
LOG_SEPARATOR = ", "

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?NaN\z"

REPORT_FIELDS = ["driverId", "timeStamp", "longitude", "latitude", "status"]


def with_report(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``df`` plus the typed report columns and ``error``.

    The line is split once, each field trimmed and typed once, and the
    checks read those columns: the steps are separate projections so that no
    intermediate value is recomputed for every output column.
    """
    keep = [F.col(c) for c in df.columns]
    value = F.col(value_col)
    text = value.cast("string")
    step1 = df.select(
        *keep,
        F.split(text, FIELD_SEPARATOR, -1).alias("_parts"),
        F.is_valid_utf8(text).alias("_utf8"),
    )
    step2 = step1.select(
        *keep,
        "_utf8",
        F.size("_parts").alias("_n"),
        *[F.trim(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(5)],
    )
    f = [F.col(f"_f{i}") for i in range(5)]
    step3 = step2.select(
        *keep,
        "_utf8",
        "_n",
        F.col("_f4").alias("_status"),
        f[0].try_cast("long").alias("_id"),
        f[1].try_cast("long").alias("_ts"),
        f[2].try_cast("double").alias("_lon"),
        f[3].try_cast("double").alias("_lat"),
        f[0].rlike(_INTEGER).alias("_id_ok"),
        f[1].rlike(_INTEGER).alias("_ts_ok"),
        (f[2].rlike(_NUMBER) & f[3].rlike(_NUMBER)).alias("_xy_ok"),
    )
    error = (
        F.when(value.isNull(), F.lit("missing_fields"))
        .when(~F.col("_utf8"), F.lit("bad_encoding"))
        .when(F.col("_n") < 5, F.lit("missing_fields"))
        .when(~F.col("_id_ok") | F.col("_id").isNull(), F.lit("bad_id"))
        .when(~F.col("_ts_ok") | F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(~F.col("_xy_ok") | F.col("_lon").isNull() | F.col("_lat").isNull(), F.lit("bad_coordinate"))
        .when(F.length("_status") == 0, F.lit("empty_status"))
    )
    step4 = step3.select("*", error.alias("error"))
    ok = F.col("error").isNull()
    report = F.struct(
        F.when(ok, F.col("_id")).alias("driverId"),
        F.when(ok, F.col("_ts")).alias("timeStamp"),
        F.when(ok, F.col("_lon")).alias("longitude"),
        F.when(ok, F.col("_lat")).alias("latitude"),
        F.when(ok, F.col("_status")).alias("status"),
        F.col("error"),
    )
    # Emitting the fields through a one-row generator keeps later filters on
    # them (``error IS NULL``) above the parse: pushed below it, the optimizer
    # would inline the whole parse into the filter and run it again.
    return step4.select(*keep, F.inline(F.array(report)))


def report_text(sep: str) -> Column:
    """The report columns as a line joined by ``sep``.

    Numbers are written in decimal text that reads back to the same value
    (NaN as ``NaN``); a NULL status becomes an empty last field, so the line
    always has five fields.
    """
    return F.concat_ws(
        sep,
        F.col("driverId").cast("string"),
        F.col("timeStamp").cast("string"),
        F.col("longitude").cast("string"),
        F.col("latitude").cast("string"),
        F.coalesce(F.col("status"), F.lit("")),
    )


def report_bytes(sep: str) -> Column:
    return F.encode(report_text(sep), "UTF-8")


def long_key(driver_id: Column) -> Column:
    """A 64-bit id as 8 big-endian bytes in two's complement."""
    return F.unhex(F.lpad(F.hex(driver_id), 16, "0"))


def long_from_key(key: Column) -> Column:
    """Read 8 big-endian bytes as a signed 64-bit id; NULL unless 8 bytes."""
    return F.when(
        F.octet_length(key) == 8, F.conv(F.hex(key), 16, -10).cast("long")
    )


def text_key(driver_id: Column) -> Column:
    """A 64-bit id as UTF-8 decimal text, the topic's record key."""
    return F.encode(driver_id.cast("string"), "UTF-8")


def as_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8 text; NULL stays NULL."""
    return raw.cast("string")
