"""Streaming ingestion of arriving extract files and running aggregates.

Sources are folders that receive Parquet files with a table's schema.  Each
query keeps its progress and state in a checkpoint folder, so stopping and
restarting it resumes where it stopped: committed files are not re-read and
state (seen lines, running sums) is restored.

No watermark is used.  Lines may arrive months late and out of order, and
the jobs must neither drop them nor close a month early, so de-duplication
state is kept for every distinct line.  It lives in the RocksDB state store, on
local disk with incremental checkpoints, and not on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortlens.functions import month_start_utc
from cohortlens.session import DEFAULT_CONF
from cohortlens.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def line_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(spark: SparkSession, writer: DataStreamWriter, processing_time: str | None) -> StreamingQuery:
    """Start a query with its state on local disk, whatever store the session prefers for others.

    A query keeps the settings it was started with.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    preferred = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        return writer.trigger(**trigger).start()
    finally:
        spark.conf.set(STATE_STORE, preferred)


def ingest_distinct_lines(spark: SparkSession, source_dir: str, table: str, target_dir: str,
                          checkpoint_location: str, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every distinct line (equal in all columns, NULLs equal) once.

    Exact repeats are dropped whether they arrive in one batch or many, before
    or after a restart; lines differing in any column, arrival time included,
    are kept.  The Parquet sink commits each batch atomically in its metadata
    log, so readers of ``target_dir`` never see a batch twice.
    """
    columns = list(SCHEMAS[table].names)
    stream = line_stream(spark, source_dir, table, max_files_per_trigger).dropDuplicates(columns)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", target_dir).option("checkpointLocation", checkpoint_location))
    return _start(spark, writer, processing_time)


def physician_totals(lines: DataFrame) -> DataFrame:
    """Running per-npi totals over distinct lines: line count, services,
    patients (NULLs ignored, 0 if none) and the latest arrival."""
    columns = list(SCHEMAS["provider_procedures"].names)
    return lines.dropDuplicates(columns).groupBy("npi").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_srvc_cnt").alias("services"),
        F.coalesce(F.sum("bene_unique_cnt"), F.lit(0.0)).alias("patients"),
        F.max("received_at").alias("last_received_at"))


def code_usage_monthly(lines: DataFrame) -> DataFrame:
    """Running per (code, UTC arrival month): lines, distinct physicians, services.

    Streaming aggregations cannot count distinct values, so a second branch
    de-duplicates (code, month, npi) and contributes 1 for each physician's
    first line in a cell; both branches feed one aggregation.
    """
    with_month = lines.withColumn("month", month_start_utc("received_at"))
    volume = with_month.select("hcpcs_code", "month", F.lit(1).alias("_line"),
                               F.col("line_srvc_cnt").alias("_services"), F.lit(0).alias("_new"))
    first_seen = (with_month.dropDuplicates(["hcpcs_code", "month", "npi"])
                  .select("hcpcs_code", "month", F.lit(0).alias("_line"),
                          F.lit(0.0).alias("_services"), F.lit(1).alias("_new")))
    return (volume.unionByName(first_seen).groupBy("hcpcs_code", "month")
            .agg(F.sum("_line").cast("long").alias("lines"),
                 F.sum("_new").cast("long").alias("physicians"),
                 F.sum("_services").alias("services")))


def start_state_updates(aggregated: DataFrame, target_dir: str, checkpoint_location: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending changed rows.

    Each micro-batch appends the rows it changed, tagged with its batch id,
    to ``target_dir``; nothing is rewritten or deleted.  A batch replayed
    after a failure appends identical rows again, which ``current_state``
    collapses, so results stay exact.
    """
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(target_dir)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(append_batch)
              .option("checkpointLocation", checkpoint_location))
    return _start(aggregated.sparkSession, writer, processing_time)


def current_state(spark: SparkSession, target_dir: str, keys: list[str]) -> DataFrame:
    """Latest row per key from an update log written by ``start_state_updates``."""
    log = spark.read.parquet(target_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (log.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
            .select(*keys, *values))
