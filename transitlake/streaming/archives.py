"""Ingest feed archives continuously as they arrive.

Archives arrive as rows of a streaming DataFrame (for instance a folder of
Parquet files of ``archive_id, path, received_at, content`` read with
``readStream``). Each micro-batch lands its archives, parses them into the
RAW tables (replacing only those archives' partitions) and writes its report
rows into its own ``batch_id=N`` partition. The stream's checkpoint records
which input was committed, and every write of a batch is an idempotent
overwrite of that batch's own output, so a stop and restart at any point ends
with every archive reported exactly once. Late archives (``received_at``
before ones already processed) are ordinary rows and are processed alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.archives import land_feed_archives
from transitlake.sources.feed_csv import ingest_landed


def _process(root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        land_feed_archives(spark, batch, f"{root}/landing", batch=batch_id)
        report = ingest_landed(spark, f"{root}/landing", f"{root}/raw", batch_id)
        (report.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/report"))
    return process


def run_archive_ingest(archives: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Run (or resume) the archive ingestion stream."""
    w = archives.writeStream.foreachBatch(_process(root)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    query = w.start()
    if available_now:
        query.awaitTermination()
    return query


def archive_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """The ingestion report so far: one row per readable archive and feed file
    (the latest batch that processed the archive wins)."""
    log = spark.read.parquet(f"{root}/report")
    latest = log.groupBy("archive_id", "table_name").agg(F.max_by(F.struct("rows", "status"), "batch_id").alias("r"))
    return latest.select("archive_id", "table_name", F.col("r.rows").alias("rows"), F.col("r.status").alias("status"))
