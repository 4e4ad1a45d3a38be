"""Scratch storage for jobs that cut lineage or keep state between runs.

Iterative jobs (route relaxation) and streaming jobs write intermediate tables.
They go under the folder the cluster names in ``spark.checkpoint.dir``: a
shared file system that survives the loss of any executor. Machine-local
temporary folders are never used.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Stored tables repeat names and paths, of which this codec leaves less than the default one.
CODEC = "zstd"

# Scratch folders handed out by this process and not deleted yet. Nothing else is ever deleted.
_made: set[str] = set()
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session's settings."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root (not created yet)."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    if (inside := _temporary.get()) is not None:
        inside.append(path)
    return path


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`scratch_dir` that nothing reads any more; other folders stay."""
    if path in _made:
        _made.remove(path)
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what was stored in scratch folders made inside the block.

    For steps that write their result elsewhere: no table from inside can be read afterwards.
    """
    paths: list[str] = []
    token = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in paths:
            delete_scratch(spark, path)


def _freeing(spark: SparkSession, write: Callable[[], None]) -> None:
    """Write a new table and delete the shuffle files of its job at once.

    Nothing reads them once the table is stored, but they would stay on disk until the
    driver happens to collect its garbage.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        write()
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)


def write_freeing(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write a new table, in folders ``by`` column if given, that leaves no shuffle files of its job behind."""
    _freeing(df.sparkSession, lambda: df.write.parquet(path, compression=CODEC, partitionBy=list(by) or None))


def in_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` in one partition; those that lie so already are not moved."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def stored_in_partitions(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Rows that lie :func:`in_partitions` by ``keys``, written to a new folder and read back the same way.

    Only a named table remembers its buckets. The name goes at once; the files stay.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.format("parquet").option("compression", CODEC).option("path", path).bucketBy(buckets, *keys)
    _freeing(spark, lambda: writer.saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def stored(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """The rows written to a new scratch folder and read back, which cuts the lineage."""
    path = scratch_dir(df.sparkSession, label)
    write_freeing(df, path, by)
    # No rows leave no file in folders by column, so the schema is given.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under a folder; none if there is no such folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isFile()] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; False if ``path`` exists already."""
    jvm = spark.sparkContext._jvm
    target, draft = (jvm.org.apache.hadoop.fs.Path(x) for x in (path, f"{path}.{uuid.uuid4().hex}.draft"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False
