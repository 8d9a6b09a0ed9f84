"""Feed archives: land ZIP members and spot repeated deliveries.

Archives are rows of a DataFrame (``archive_id, path, received_at, content``).
A ZIP cannot be split, so the work scales by the number of archives: each
Spark task unpacks the archives of its partition with ``zipfile`` inside
``mapInPandas`` and writes members straight to the shared landing folder
through Arrow's file-system layer (local disk, HDFS or object stores alike).
The landing report keeps each file's header line, so ingestion knows every
file's columns before Spark's CSV reader opens it.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.specs import FEED_TABLES
from transitlake.sources.tables import qualified

# The functions below run on executors; ship them by value so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED_SCHEMA = "archive_id bigint, member string, bytes bigint, header array<string>"


def _filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root.removeprefix("file:")


def is_landable(member: str) -> bool:
    """A top-level text member: ends in '.txt' in any case, no path separator."""
    return member.lower().endswith(".txt") and "/" not in member and "\\" not in member


def _header(payload: bytes) -> list[str] | None:
    """The column names in a CSV file's first record; an unnamed column is named by its position."""
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(io.BytesIO(payload), "utf-8-sig", errors="replace", newline="")
    first = next((record for record in csv.reader(lines) if record), None)
    return first and [name or f"_c{i}" for i, name in enumerate(first)]


def _land_partition(dest: str):
    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(dest)
        for pdf in batches:
            out = []
            for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                    members = [i for i in zf.infolist() if is_landable(i.filename)]
                    data = [(i.filename, zf.read(i)) for i in members]
                except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError):
                    continue
                folder = f"{base}/{int(archive_id)}"
                fs.create_dir(folder, recursive=True)
                for name, payload in data:
                    tmp = f"{folder}/.{name}.part"
                    with fs.open_output_stream(tmp) as f:
                        f.write(payload)
                    fs.move(tmp, f"{folder}/{name}")
                    out.append((int(archive_id), name, len(payload), _header(payload)))
                out.append((int(archive_id), None, None, None))
            yield pd.DataFrame(out, columns=["archive_id", "member", "bytes", "header"]).astype(
                {"archive_id": "int64", "bytes": "Int64"}
            )
    return land


def land_archives(archives: DataFrame, dest: str) -> DataFrame:
    """Unpack every archive into ``<dest>/<archive_id>/<member>``.

    Lazy: rows of ``(archive_id, member, bytes, header)`` for each landed member
    (``header``: the names in its first line) plus one row with NULL member per readable archive. Unreadable archives (not a
    ZIP, truncated) give no row and do not fail the job. Run it once and keep
    the result (``land_feed_archives`` does).
    """
    return archives.select("archive_id", "content").mapInPandas(
        _land_partition(qualified(archives.sparkSession, dest)), LANDED_SCHEMA)


def land_feed_archives(spark: SparkSession, archives: DataFrame, dest: str, batch: int = 0) -> DataFrame:
    """Land every archive under ``dest`` and return the landed members.

    The landing runs exactly once: its report is stored under
    ``<dest>/_landed/batch=<batch>`` (a folder Spark's listing of members
    skips) and read back. Landing the same batch again replaces its report.
    """
    report = f"{dest}/_landed/batch={batch}"
    land_archives(archives, dest).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report).filter(F.col("member").isNotNull()).select("archive_id", "member", "bytes")


def readable_archives(spark: SparkSession, dest: str, batch: int = 0) -> DataFrame:
    """Ids of the archives of one landing batch that were readable."""
    return spark.read.parquet(f"{dest}/_landed/batch={batch}").select("archive_id").distinct()


def landed_feed_files(spark: SparkSession, dest: str, batch: int = 0) -> DataFrame:
    """The feed tables' files of one landing batch: ``(archive_id, table_name, member, header)``.

    Member names match a feed table ignoring case (``STOPS.TXT`` is stops). A
    file without a header line is not a feed file.
    """
    table = F.regexp_extract(F.lower("member"), r"^(.*)\.txt$", 1)
    return spark.read.parquet(f"{dest}/_landed/batch={batch}").select(
        "archive_id", table.alias("table_name"), "member", "header"
    ).filter(F.col("table_name").isin(*FEED_TABLES) & F.col("header").isNotNull())


def duplicate_archive_deliveries(archives: DataFrame) -> DataFrame:
    """Archives whose bytes repeat an earlier delivery.

    Content is grouped by its SHA-256 and length; the first archive of a
    group has the earliest ``received_at`` (then the smallest id). The first
    of each group is found by an aggregation that combines map-side, so a
    file delivered a million times costs one partial row per task, and every
    other archive of the group is reported against it.
    """
    keyed = archives.select(
        "archive_id", "received_at", F.sha2("content", 256).alias("h"), F.length("content").alias("n")
    )
    first = keyed.groupBy("h", "n").agg(F.min(F.struct("received_at", "archive_id")).alias("first"))
    return keyed.join(first, ["h", "n"], "inner").filter(
        F.col("archive_id") != F.col("first.archive_id")
    ).select("archive_id", F.col("first.archive_id").alias("first_archive_id"), "received_at")
