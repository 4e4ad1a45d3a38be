"""Scratch tables and what their jobs leave on disk."""

import os
import time

from pyspark.sql import functions as F

from routeflow.operators import paths
from routeflow.session import FREE_SHUFFLES, delete_scratch, path_exists, stored, temporary_tables, work_root, write_freeing


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = blocks.getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {n for n in names if n.startswith("shuffle_")}


def test_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES, None)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert sorted(r["count"] for r in counts.collect()) == [142] + [143] * 6
    assert spark.conf.get(FREE_SHUFFLES, None) == setting


def scratch_folders(spark) -> set[str]:
    root = work_root(spark).removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_temporary_tables_go_and_others_stay(spark, tmp_dir):
    kept, before = stored(spark.range(5), "kept"), scratch_folders(spark)
    with temporary_tables(spark):
        assert stored(spark.range(7), "gone").count() == 7
        assert len(scratch_folders(spark) - before) == 1
    assert scratch_folders(spark) == before and kept.count() == 5
    foreign = os.path.join(tmp_dir, "foreign")
    write_freeing(spark.range(3), foreign)
    delete_scratch(spark, foreign)
    assert path_exists(spark, foreign)


def test_route_rounds_keep_only_their_last_store(spark):
    names = [f"R{i:02d}" for i in range(20)]
    edges = spark.createDataFrame([(a, b, a + b, 1) for a, b in zip(names, names[1:])], "src string, dst string, linkid string, cost long")
    before = scratch_folders(spark)
    routes = paths.routes_from(spark.createDataFrame([(n,) for n in names], "router string"), edges)
    assert len([n for n in scratch_folders(spark) - before if n.startswith("routes-")]) == 1
    assert routes.count() == 190
