"""Streams converge to the batch answers, across a stop and a restart."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import data_dir, normalised
from transitlake.plans.calls import timed_calls
from transitlake.streaming import archives as stream_archives
from transitlake import jobs


def _chunks(spark, df, folder, parts):
    """Write ``df`` as numbered chunk files in table order."""
    ordered = df.withColumn("__n", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1)
    total = ordered.count()
    size = total // parts + 1
    for i in range(parts):
        (ordered.filter((F.col("__n") >= i * size) & (F.col("__n") < (i + 1) * size)).drop("__n")
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk={i:03d}"))


def _source(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_archive_stream_matches_batch_ingest(spark, tmp_root):
    archives = spark.read.parquet(f"{data_dir('sf0.1')}/feed_archives.parquet")
    _chunks(spark, archives.orderBy("received_at"), f"{tmp_root}/in", 3)
    root, ckpt = f"{tmp_root}/out", f"{tmp_root}/ckpt"
    stream_archives.run_archive_ingest(_source(spark, f"{tmp_root}/in", archives.schema), root, ckpt)
    stream_archives.run_archive_ingest(_source(spark, f"{tmp_root}/in", archives.schema), root, ckpt)
    got = stream_archives.archive_ingest_report(spark, root)
    want = jobs.ingest_feed_raw(spark, data_dir("sf0.1"))
    assert normalised(map(tuple, got.collect())) == normalised(map(tuple, want.collect()))
