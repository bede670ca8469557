"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.session import scratch_path

#: Has Spark remove the shuffle files of a query when it ends, not when the driver next collects garbage.
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    Cuts lineage, survives lost executors, and gives the planner the table's
    real size, so that later joins broadcast it only when it is small.
    """
    return store_at(df, scratch_path(df.sparkSession, name))


def store_at(df: DataFrame, path: str) -> DataFrame:
    """As ``store``, at a path the caller made with ``scratch_path``.

    The shuffle files behind the table go once it is written, so that a job of
    many steps takes the disk of its largest step, not that of all together.
    """
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLE_FILES, None)
    conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(REMOVE_SHUFFLE_FILES) if before is None else conf.set(REMOVE_SHUFFLE_FILES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that this run wrote and nothing reads any more."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
