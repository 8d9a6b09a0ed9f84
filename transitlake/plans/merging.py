"""Merge the feeds of many deliveries into one network.

Ids are unique only within a delivery, so every id and every reference to one gets
the archive's id in front. Rows of one archive then only ever meet each other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.refresh import clean_archives
from transitlake.plans.specs import FEED_TABLES, SPECS
from transitlake.session import lists_many_folders
from transitlake.sources.archives import duplicate_archive_deliveries, land_feed_archives
from transitlake.sources.feed_csv import ingest_landed
from transitlake.sources.tables import has_archives, write_table

#: Columns that hold an agency, route, trip, service, stop, zone, block or shape id.
ID_COLUMNS = {
    "agency_id", "route_id", "trip_id", "service_id", "stop_id", "zone_id", "block_id", "shape_id", "parent_station",
    "from_stop_id", "to_stop_id", "from_route_id", "to_route_id", "from_trip_id", "to_trip_id",
}
#: Tables whose translations name a row by one of these ids.
TRANSLATED_BY_ID = ("agency", "routes", "trips", "stops", "stop_times")


def _of_archive(column: str) -> Column:
    return F.concat(F.col("archive_id").cast("string"), F.lit(":"), F.col(column).cast("string"))


def with_archive_ids(clean: DataFrame, table: str) -> DataFrame:
    """A cleaned table of many archives whose ids, as text, start with their archive's id; NULL stays NULL."""
    columns = []
    for c in clean.columns:
        if c in ID_COLUMNS:
            columns.append(_of_archive(c).alias(c))
        elif table == "translations" and c == "record_id":
            by_id = F.lower(F.trim("table_name")).isin(*TRANSLATED_BY_ID)
            columns.append(F.when(by_id, _of_archive(c)).otherwise(F.col(c)).alias(c))
        elif c != "archive_id":
            columns.append(F.col(c))
    return clean.select(*columns)


@lists_many_folders
def merge_archives(spark: SparkSession, archives: DataFrame, root: str) -> dict[str, DataFrame]:
    """Land, ingest and clean complete archives, and write their merged tables under ``<root>/merged``.

    Of archives with the same content only the first delivered one counts.
    """
    land_feed_archives(spark, archives, f"{root}/landing")
    report = ingest_landed(spark, f"{root}/landing", f"{root}/raw").filter(F.col("status") == "ok")
    first = report.select("archive_id").distinct().join(duplicate_archive_deliveries(archives), "archive_id", "left_anti")
    first.write.parquet(f"{root}/first_deliveries")
    clean_archives(spark, f"{root}/raw", f"{root}/clean", spark.read.schema("archive_id bigint").parquet(f"{root}/first_deliveries"))

    def merge(table: str) -> DataFrame:
        if has_archives(spark, f"{root}/clean/{table}"):
            clean = spark.read.parquet(f"{root}/clean/{table}")
        else:
            clean = spark.createDataFrame([], "archive_id bigint, " + ", ".join(f"{c} {t}" for c, t in SPECS[table].columns))
        write_table(with_archive_ids(clean, table), f"{root}/merged/{table}")
        return spark.read.parquet(f"{root}/merged/{table}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(FEED_TABLES, pool.map(merge, FEED_TABLES)))


def calls_with_names(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Every call with its trip's route and its stop's name, NULL where there is no such trip or stop."""
    return (
        stop_times.join(trips.select("trip_id", "route_id"), "trip_id", "left")
        .join(stops.select("stop_id", "stop_name"), "stop_id", "left")
        .select("trip_id", "stop_sequence", "route_id", "stop_id", "stop_name", "arrival_time", "departure_time")
    )
