"""Reading and writing stage tables.

A stage table is a folder with one subfolder for each version of the table. A
version counts once the Spark job that writes it has committed (its ``_SUCCESS``
marker is present), and readers take the latest one that counts. So they see the
old table or the new one, whole, also while it is being replaced, and nothing is
ever moved. A table without such a version counts as missing, which is how an
interrupted run knows where to resume.

Older versions are not deleted, so that running readers can finish; they are left
to the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
VERSION = "version-"
#: Rows of a CSV file at most. Quoted text may hold line ends, so one task has to read a file as a whole.
CSV_FILE_ROWS = 250_000


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path``, which may exist."""
    fs, p = _filesystem(spark, path)
    fs.mkdirs(p)


def content_version(spark: SparkSession, path: str) -> str:
    """A text that changes when the files of the table at ``path`` do: their number, size and last change."""
    fs, p = _filesystem(spark, path)
    summary = fs.getContentSummary(p)
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a finished job wrote ``folder``."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders of the table at ``path``, latest first, finished or not."""
    return sorted((name for name in list_dirs(spark, path) if name.startswith(VERSION)), reverse=True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest finished version of the table at ``path``."""
    folders = (f"{path.rstrip('/')}/{name}" for name in _versions(spark, path))
    return next((folder for folder in folders if is_committed(spark, folder)), None)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` has a finished version."""
    return current_version(spark, path) is not None


def write_stage_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``, whole or not at all; return the written table.

    ``fmt`` is ``parquet`` or ``csv`` (headed). The returned DataFrame reads
    the files of this version, so later steps do not recompute ``df``.
    """
    spark = df.sparkSession
    latest = next(iter(_versions(spark, path)), f"{VERSION}0")
    number = int(latest.removeprefix(VERSION).split("-")[0]) + 1
    version = f"{path.rstrip('/')}/{VERSION}{number:09d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(version)
    elif fmt == "csv":
        (
            writer.option("header", True)
            .option("maxRecordsPerFile", CSV_FILE_ROWS)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(version)
        )
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return _read(spark, version, df.schema, fmt)


def read_stage_table(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the latest finished version of a stage table; fails when there is none."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"stage table {path} is missing or incomplete")
    return _read(spark, version, schema, fmt)


def _read(spark: SparkSession, version: str, schema: StructType | None, fmt: str) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(version)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(version)
        )
    raise ValueError(f"unsupported format: {fmt}")
