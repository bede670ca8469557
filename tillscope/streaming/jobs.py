"""Structured Streaming jobs that keep the stage tables current as lines land.

Lines arrive as Parquet files in a landing folder, in arrival order. Every
job reads them with ``readStream`` (explicit schema), types and filters them
with the same expressions as the batch jobs, and keeps a keyed partial
aggregate in Spark's checkpointed state store (``outputMode("update")``), on
disk unless the session names another store.
Each micro-batch's changed keys are appended to a state log under
``state_dir``, one partition per micro-batch id, written with dynamic
partition overwrite: a micro-batch replayed after a restart rewrites its own
partition, so nothing is lost or counted twice.

The served tables are small batch reads of that log: the latest row of
each key. ``KeyedStateJob.compact`` writes that state as a snapshot, and
later reads start from the newest snapshot and prune the log partitions it
covers, so reads stay proportional to the state, not to the stream's age. Cleaning has a rule that only the final state can decide — a
country is rare while it has fewer than ten lines, and a later line can
change that — so every state keeps the country in its key and the served
tables drop rare countries on read. Nothing is dropped for lateness: a late
line simply updates its own key.

Every job either catches up on what has landed and stops (the default,
``availableNow``) or, given ``every``, keeps running on a processing-time
trigger and returns the ``StreamingQuery``.

``hourly_revenue_watermarked`` is the one windowed job: event-time windows
with a three-day watermark in append mode, closing each hour once event
time passes it by three days; later lines for a closed hour are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F

from tillscope.functions.money import exact
from tillscope.functions.timestamps import month_start, month_text, months_apart, whole_days
from tillscope.operators.cleaning import MIN_COUNTRY_LINES, passes_first_rules
from tillscope.operators.cohorts import with_every_month
from tillscope.operators.rfm import ts_literal
from tillscope.schema import RAW_INVOICE_LINES, TRANSACTION_COLUMNS
from tillscope.sources.invoice_lines import load_transactions
from tillscope.sources.stage_tables import is_committed, list_dirs, path_exists, write_stage_table

BATCH_COL = "_batch"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Open hours are a few thousand keys at any number of lines, and each partition of a state costs every micro-batch time.
HOURLY_STATE_PARTITIONS = 4


def line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw invoice lines as a stream of landed Parquet files, oldest first.

    A micro-batch takes all files that have landed, or ``files_per_trigger`` at most.
    """
    reader = spark.readStream.schema(RAW_INVOICE_LINES).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def candidate_lines(raw: DataFrame) -> DataFrame:
    """Typed lines that pass the row rules (customer, quantity, price), with line totals."""
    return (
        load_transactions(raw)
        .filter(passes_first_rules())
        .withColumn("total_price", (F.col("quantity") * F.col("unit_price")).cast("double"))
    )


def _append_batch(path: str):
    """foreachBatch sink: write the micro-batch under its id, replacing a replayed id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(path)
        )

    return write


def _start(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query that keeps its state on disk, where it may outgrow the executors' memory.

    With ``state_partitions`` the state is small at any input size: it is held in memory,
    in that many partitions at most. A query takes its settings over when it starts, so the
    session's own stay as they are. A session that names a state store keeps it, and so does
    a restarted query, with its number of partitions.
    """
    conf = spark.conf
    store, partitions = conf.get(STATE_STORE_SETTING, None), conf.get(PARTITIONS_SETTING)
    if store is None:
        conf.set(STATE_STORE_SETTING, DISK_STATE_STORE if state_partitions is None else MEMORY_STATE_STORE)
    if state_partitions is not None:
        conf.set(PARTITIONS_SETTING, str(min(state_partitions, int(partitions))))
    try:
        return writer.start()
    finally:
        if store is None:
            conf.unset(STATE_STORE_SETTING)
        if state_partitions is not None:
            conf.set(PARTITIONS_SETTING, partitions)


def _run(
    stream_df: DataFrame, sink, checkpoint: str, output_mode: str, name: str, every: str | None = None
) -> StreamingQuery | None:
    """Start the query. With ``every`` unset, process everything landed so far and stop;
    otherwise run continuously with that processing-time trigger and return the running query."""
    writer = (
        stream_df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if every is not None:
        return _start(stream_df.sparkSession, writer.trigger(processingTime=every))
    query = _start(stream_df.sparkSession, writer.trigger(availableNow=True))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent row of each key in an update log."""
    value_cols = [c for c in log.columns if c not in set(keys) | {BATCH_COL}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, "_v.*")


class KeyedStateJob:
    """A streaming partial aggregate whose changed keys go to an update log."""

    def __init__(self, name: str, keys: Sequence[Column], aggs: Sequence[Column], key_names: Sequence[str]):
        self.name = name
        self.keys = list(keys)
        self.aggs = list(aggs)
        self.key_names = list(key_names)

    def run(self, raw_stream: DataFrame, state_dir: str, every: str | None = None) -> StreamingQuery | None:
        """Process all landed files not yet processed, then stop; or, with ``every``
        (e.g. ``"1 minute"``), keep running and return the query."""
        base = state_dir.rstrip("/")
        updates = candidate_lines(raw_stream).groupBy(*self.keys).agg(*self.aggs)
        return _run(updates, _append_batch(f"{base}/log"), f"{base}/checkpoint", "update", self.name, every)

    def _latest_snapshot(self, spark: SparkSession, state_dir: str) -> int | None:
        """Micro-batch id covered by the newest complete snapshot, if any."""
        base = f"{state_dir.rstrip('/')}/snapshots"
        done = [
            int(name.split("=", 1)[1])
            for name in list_dirs(spark, base)
            if name.startswith("upto=") and is_committed(spark, f"{base}/{name}")
        ]
        return max(done) if done else None

    def state(self, spark: SparkSession, state_dir: str, through: int | None = None) -> DataFrame:
        """Value of every key after micro-batch ``through`` (default: the latest).

        Reads the newest complete snapshot and the log after it; the log is
        partitioned by micro-batch id, so the partitions a snapshot already
        covers are pruned from the read.
        """
        base = state_dir.rstrip("/")
        log = spark.read.parquet(f"{base}/log")
        if through is not None:
            log = log.filter(F.col(BATCH_COL) <= through)
        upto = self._latest_snapshot(spark, state_dir)
        if upto is None or (through is not None and upto > through):
            return latest_per_key(log, self.key_names)
        snapshot = spark.read.parquet(f"{base}/snapshots/upto={upto}").withColumn(BATCH_COL, F.lit(upto).cast("bigint"))
        return latest_per_key(snapshot.unionByName(log.filter(F.col(BATCH_COL) > upto)), self.key_names)

    def compact(self, spark: SparkSession, state_dir: str) -> int | None:
        """Write the state after the last logged micro-batch as a snapshot.

        Later reads start from the snapshot; the log itself is left in place
        for the storage's retention rules. Returns the covered batch id.
        """
        base = state_dir.rstrip("/")
        upto = spark.read.parquet(f"{base}/log").agg(F.max(BATCH_COL)).first()[0]
        if upto is None or upto == self._latest_snapshot(spark, state_dir):
            return upto
        self.state(spark, state_dir, through=int(upto)).write.mode("error").parquet(
            f"{base}/snapshots/upto={int(upto)}"
        )
        return int(upto)


def _common_countries(state: DataFrame, min_lines: int) -> DataFrame:
    """Rows of a state whose country is not rare (null countries are never rare)."""
    rare = (
        state.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("lines").alias("country_lines"))
        .filter(F.col("country_lines") < min_lines)
        .select("country")
    )
    return state.join(rare, "country", "left_anti")


# ---------------------------------------------------------------- cleaning


class StreamingCleaner:
    """Keeps the transactions table current: rule-passing lines plus country counts.

    Passing lines are appended per micro-batch; each micro-batch also appends
    its per-country line counts. The transactions table is the passing lines
    of countries whose summed count reaches the minimum.
    """

    def __init__(self, state_dir: str, min_lines: int = MIN_COUNTRY_LINES):
        self.state_dir = state_dir.rstrip("/")
        self.min_lines = min_lines

    def run(self, raw_stream: DataFrame, every: str | None = None) -> StreamingQuery | None:
        """Process landed files as in ``KeyedStateJob.run``."""
        lines_path = f"{self.state_dir}/lines"
        counts_path = f"{self.state_dir}/country_counts"

        def write(batch: DataFrame, batch_id: int) -> None:
            passing = batch.persist()
            _append_batch(lines_path)(passing.select(*TRANSACTION_COLUMNS), batch_id)
            counts = passing.filter(F.col("country").isNotNull()).groupBy("country").agg(
                F.count(F.lit(1)).alias("lines")
            )
            _append_batch(counts_path)(counts, batch_id)
            passing.unpersist()

        return _run(
            candidate_lines(raw_stream).select(*TRANSACTION_COLUMNS),
            write,
            f"{self.state_dir}/checkpoint",
            "append",
            "clean",
            every,
        )

    def transactions(self, spark: SparkSession) -> DataFrame:
        lines_path = f"{self.state_dir}/lines"
        if not path_exists(spark, lines_path):
            return spark.createDataFrame([], load_transactions_schema())
        lines = spark.read.parquet(lines_path)
        counts = spark.read.parquet(f"{self.state_dir}/country_counts")
        rare = (
            counts.groupBy("country").agg(F.sum("lines").alias("n")).filter(F.col("n") < self.min_lines).select("country")
        )
        return lines.join(rare, "country", "left_anti").select(*TRANSACTION_COLUMNS)

    def publish(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the current transactions table as a stage table (replaced whole) and return it."""
        return write_stage_table(self.transactions(spark), path)


def load_transactions_schema() -> str:
    return (
        "invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz, "
        "unit_price double, customer_id bigint, country string, ingest_ts timestamp_ntz, total_price double"
    )


# --------------------------------------------------------- monthly revenue

def monthly_revenue_job() -> KeyedStateJob:
    """Revenue and lines per (month, country)."""
    return KeyedStateJob(
        "monthly_revenue",
        keys=[month_start(F.col("invoice_ts")).alias("month"), F.col("country")],
        aggs=[F.sum(exact(F.col("total_price"))).alias("revenue"), F.count(F.lit(1)).alias("lines")],
        key_names=["month", "country"],
    )


def monthly_revenue_from_state(state: DataFrame, min_lines: int = MIN_COUNTRY_LINES) -> DataFrame:
    """Monthly revenue of non-rare countries over the dated range, gaps as zero."""
    kept = _common_countries(state, min_lines).filter(F.col("month").isNotNull())
    per_month = kept.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    return with_every_month(per_month).select(
        "month", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue")
    )


# ------------------------------------------------------------ customer RFM

def customer_invoices_job() -> KeyedStateJob:
    """Latest time, spend and lines per (customer, invoice, country)."""
    return KeyedStateJob(
        "customer_rfm",
        keys=[F.col("customer_id"), F.col("invoice_no"), F.col("country")],
        aggs=[
            F.max("invoice_ts").alias("last_ts"),
            F.sum(exact(F.col("total_price"))).alias("spend"),
            F.count(F.lit(1)).alias("lines"),
        ],
        key_names=["customer_id", "invoice_no", "country"],
    )


def customer_rfm_from_state(state: DataFrame, min_lines: int = MIN_COUNTRY_LINES) -> DataFrame:
    """Per-customer recency, frequency and spend from (customer, invoice, country) state."""
    kept = _common_countries(state, min_lines)
    customers = kept.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
    )
    snapshot = customers.agg(F.max("last_ts").alias("m")).first()["m"]
    snap = ts_literal(snapshot) + F.expr("INTERVAL 1 DAY")
    return customers.filter(F.col("last_ts").isNotNull()).select(
        "customer_id", whole_days(F.col("last_ts"), snap).cast("bigint").alias("recency"), "frequency", "monetary"
    )


# ----------------------------------------------------------- cohort counts

def customer_months_job() -> KeyedStateJob:
    """Lines per (customer, month, country)."""
    return KeyedStateJob(
        "cohort_counts",
        keys=[F.col("customer_id"), month_start(F.col("invoice_ts")).alias("month"), F.col("country")],
        aggs=[F.count(F.lit(1)).alias("lines")],
        key_names=["customer_id", "month", "country"],
    )


def cohort_counts_from_state(state: DataFrame, min_lines: int = MIN_COUNTRY_LINES) -> DataFrame:
    """Active customers per cohort and period; a late earlier line moves the whole customer."""
    months = (
        _common_countries(state, min_lines)
        .filter(F.col("month").isNotNull())
        .select("customer_id", "month")
        .distinct()
    )
    with_cohort = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    return (
        with_cohort.groupBy("cohort", months_apart(F.col("cohort"), F.col("month")).alias("period"))
        .agg(F.count(F.lit(1)).alias("active"))
        .select(month_text(F.col("cohort")).alias("cohort_month"), "period", "active")
    )


# ------------------------------------------------ watermarked hourly windows


def hourly_revenue_watermarked(
    raw_stream: DataFrame, out_dir: str, lateness: str = "3 days", every: str | None = None
) -> StreamingQuery | None:
    """Closed hourly revenue windows, appended to Parquet under ``out_dir``.

    Lines passing the row rules with an invoice time are windowed by hour of
    invoice time. A window is emitted once the watermark (latest event time
    seen minus ``lateness``) passes its end; lines that arrive later for a
    closed window are dropped.
    """
    base = out_dir.rstrip("/")
    windows = (
        candidate_lines(raw_stream)
        .filter(F.col("invoice_ts").isNotNull())
        .withColumn("event_ts", F.col("invoice_ts").cast("timestamp"))
        .withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 hour").alias("w"))
        .agg(F.sum(exact(F.col("total_price"))).cast("double").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "revenue",
            "lines",
        )
    )
    writer = (
        windows.writeStream.queryName("hourly_revenue")
        .outputMode("append")
        .format("parquet")
        .option("path", f"{base}/windows")
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    if every is not None:
        return _start(windows.sparkSession, writer.trigger(processingTime=every), HOURLY_STATE_PARTITIONS)
    query = _start(windows.sparkSession, writer.trigger(availableNow=True), HOURLY_STATE_PARTITIONS)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed hourly windows written so far."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/windows")

