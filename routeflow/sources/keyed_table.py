"""A keyed table on plain Parquet: upsert by appending write batches.

Parquet has no ``MERGE``, so a keyed table is a folder of write batches,
``<table>/write_id=<n>/``. Each batch holds at most one row per key plus the
ordering columns that decide which write wins. Reading resolves every key to
its winning row with one aggregation (map-side combined, so a hot key does
not pile up in one task).

Writing a batch overwrites only its own ``write_id`` folder, so replaying a
batch (after a restart from a streaming checkpoint) changes nothing.

Compaction resolves the table into ``<table>/_compacted/<n>/``, one row per key, which
stands for all writes up to ``n``. Readers use the newest compaction that is
finished, which its ``_SUCCESS`` file shows, and the writes after it. That file appears
at once, so a compaction that was stopped is as if it had never begun. Batches
may be written meanwhile. Folders that a compaction replaces stay for readers that still use
them; :func:`replaced_folders` lists what may go later.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.session import CODEC, folder_names, path_exists

WRITE_ID = "write_id"
COMPACTED = "_compacted"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns.

    Rows that tie on every order column must be identical.
    """
    keys, order = list(keys), list(order)
    values = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in order + values]
    )


def write_batch(df: DataFrame, table_dir: str, write_id: int) -> None:
    """Write one batch of rows; a replay of the same ``write_id`` replaces it."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{WRITE_ID}={int(write_id)}", compression=CODEC)


def write_ids(spark: SparkSession, table_dir: str) -> list[int]:
    """The ids of all write folders, in order; none if there is no table."""
    names = folder_names(spark, table_dir) if path_exists(spark, table_dir) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{WRITE_ID}="))


def compacted_through(spark: SparkSession, table_dir: str) -> int | None:
    """The last write that the newest finished compaction stands for."""
    root = f"{table_dir}/{COMPACTED}"
    names = folder_names(spark, root) if path_exists(spark, root) else []
    return max((int(n) for n in names if path_exists(spark, f"{root}/{n}/_SUCCESS")), default=None)


def read_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stored rows that count: the newest compaction and the writes after it, with their ``write_id``."""
    through = compacted_through(spark, table_dir)
    if through is None:
        return spark.read.parquet(table_dir)
    base = spark.read.parquet(f"{table_dir}/{COMPACTED}/{through}")
    later = [f"{table_dir}/{WRITE_ID}={n}" for n in write_ids(spark, table_dir) if n > through]
    if not later:
        return base
    return base.unionByName(spark.read.option("basePath", table_dir).parquet(*later))


def read_current(
    spark: SparkSession, table_dir: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The current row of every key. ``order`` decides the winner.

    Include ``write_id`` in ``order`` for plain last-write-wins.
    """
    return latest_per_key(read_rows(spark, table_dir), keys, order)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], order: Sequence[str], through: int | None = None) -> None:
    """Store one row per key in place of all writes up to ``through``.

    By default these are the finished ones before any that is still being written.
    Later writes stay as they are. Repeating a finished compaction does nothing;
    one that was stopped starts afresh.
    """
    done = compacted_through(spark, table_dir)
    if through is None:
        open_writes = (n for n in write_ids(spark, table_dir) if done is None or n > done)
        finished = list(takewhile(lambda n: path_exists(spark, f"{table_dir}/{WRITE_ID}={n}/_SUCCESS"), open_writes))
        through = finished[-1] if finished else done
    if through is None or (done is not None and done >= through):
        return
    rows = read_rows(spark, table_dir).where(F.col(WRITE_ID) <= through)
    latest_per_key(rows, keys, order).write.mode("overwrite").parquet(f"{table_dir}/{COMPACTED}/{int(through)}")


def replaced_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders that no new reader needs: writes and compactions older than the newest finished one."""
    through = compacted_through(spark, table_dir)
    if through is None:
        return []
    old = [f"{table_dir}/{WRITE_ID}={n}" for n in write_ids(spark, table_dir) if n <= through]
    return old + [f"{table_dir}/{COMPACTED}/{n}" for n in folder_names(spark, f"{table_dir}/{COMPACTED}") if int(n) < through]
