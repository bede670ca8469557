"""Intermediate tables leave nothing behind but themselves."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tillscope.llm.storage import REMOVE_SHUFFLE_FILES, store


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffle_files_go_once_a_table_is_stored(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(REMOVE_SHUFFLE_FILES)
    stored = store(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    for _ in range(20):  # they are removed in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.5)
    assert not left
    assert stored.count() == 100
    assert spark.conf.get(REMOVE_SHUFFLE_FILES) == setting
