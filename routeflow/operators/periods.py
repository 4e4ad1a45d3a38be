"""Periods: longest runs of consecutive rows of a key that share a state.

A key's rows are cut into time buckets, and runs are found within each (key, bucket).
Only the first and last run of a bucket can go on in another one, so a second,
much smaller pass over at most two runs per bucket joins them. A key that holds
a large share of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def periods(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], state: str, bucket: Column, values: Sequence[str] = ()
) -> DataFrame:
    """``keys, state, first, last, next, rows``: one row per run.

    ``order`` columns order the rows of a key without ties; ``bucket`` must rise with
    them and may be any value that can be ordered. ``first`` and ``last`` hold the ``order`` and
    ``values`` columns of the run's first and last row, ``next`` the ``order``
    columns of the first row after it, NULL if there is none.
    """
    keys, order = list(keys), list(order)
    cell = [*keys, "_bucket"]
    at = F.struct(*order)
    rows = df.select(*keys, F.col(state).alias("_state"), at.alias("_at"), F.struct(*order, *values).alias("_row"), bucket.alias("_bucket"))
    inside = Window.partitionBy(*cell).orderBy("_at")
    starts = F.coalesce((~F.lag("_state").over(inside).eqNullSafe(F.col("_state"))).cast("int"), F.lit(1))
    rows = rows.withColumn("_starts", starts)
    rows = rows.withColumn("_run", F.sum("_starts").over(inside))
    runs = rows.groupBy(*cell, "_run").agg(
        F.first("_state").alias("_state"), F.min("_row").alias("first"), F.max("_row").alias("last"), F.count(F.lit(1)).alias("rows")
    )
    by_run = Window.partitionBy(*cell).orderBy("_run")
    runs = runs.select(
        "*", F.lead("first").over(by_run).alias("_next"), (F.col("_run") == 1).alias("_opens"), F.lead("_run").over(by_run).isNull().alias("_closes")
    )
    next_at = F.when(F.col("_next").isNotNull(), F.struct(*[F.col(f"_next.{c}").alias(c) for c in order]))
    runs = runs.select(*cell, "_run", "_state", "first", "last", next_at.alias("next"), "rows", "_opens", "_closes")
    # Both branches read these rows, so they are stored once.
    runs = runs.checkpoint(eager=True)
    whole = runs.where(~F.col("_opens") & ~F.col("_closes"))

    along = Window.partitionBy(*keys).orderBy("_bucket", "_run")
    goes_on = F.lag("_closes").over(along) & F.col("_opens") & F.lag("_state").over(along).eqNullSafe(F.col("_state"))
    border = runs.where(F.col("_opens") | F.col("_closes")).withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    after = F.lead("first").over(along)
    border = border.withColumn("_group", F.sum("_starts").over(along)).withColumn(
        "next", F.coalesce("next", F.when(after.isNotNull(), F.struct(*[after[c].alias(c) for c in order])))
    )
    joined = border.groupBy(*keys, "_group").agg(
        F.first("_state").alias("_state"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.max_by("next", F.struct("_bucket", "_run")).alias("next"), F.sum("rows").alias("rows"),
    )
    columns = [*keys, F.col("_state").alias(state), "first", "last", "next", "rows"]
    return whole.select(*columns).unionByName(joined.select(*columns))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, values: Sequence[str]) -> DataFrame:
    """``df`` with ``previous``, the ``values`` of the row before each row of its key, NULL for the first.

    Only the first row of a (key, bucket) looks beyond it, at the last rows of the
    buckets before.
    """
    keys, cell = list(keys), [*keys, "_bucket"]
    inside = Window.partitionBy(*cell).orderBy(*order)
    rows = df.withColumn("_bucket", bucket)
    rows = rows.withColumn("previous", F.lag(F.struct(*values)).over(inside)).withColumn("_first", F.row_number().over(inside) == 1)
    # Three branches read these rows, so they are stored once.
    rows = rows.checkpoint(eager=True)
    last = rows.groupBy(*cell).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    carried = last.select(*cell, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("previous"))
    firsts = rows.where("_first").drop("previous").join(carried, cell)
    return rows.where("NOT _first").unionByName(firsts).drop("_bucket", "_first")
