"""Split a feed into complete feeds, one per operator.

An operator's feed holds its lines and everything that these refer to, so rows
that several operators use are in each of their feeds. All operators are split
in one set of joins; every table carries the operator's id in front.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.feed import Feed
from transitlake.plans.specs import FEED_TABLES
from transitlake.session import LoopState
from transitlake.sources.tables import move_into, partition_folders, write_table

#: The column that names the operator whose feed a row is in.
OPERATOR = "operator_id"
FEED_CSV = {"header": True, "escape": '"', "nullValue": "", "emptyValue": "", "dateFormat": "yyyyMMdd",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "compression": "gzip"}


def _with_parents(named: DataFrame, stops: DataFrame) -> DataFrame:
    """Stops by operator, and all stops reached from them through ``parent_station``."""
    parents = stops.filter(F.col("parent_station").isNotNull()).select("stop_id", "parent_station")
    loop = LoopState(stops.sparkSession, "parents")
    level = 0
    reached, added = loop.keep(named.distinct().withColumn("level", F.lit(0)), F.count(F.lit(1)))
    while added:
        level += 1
        above = (
            reached.filter(F.col("level") == level - 1).join(parents, "stop_id")
            .select(OPERATOR, F.col("parent_station").alias("stop_id")).distinct()
            .join(reached, [OPERATOR, "stop_id"], "left_anti").withColumn("level", F.lit(level))
        )
        reached, added = loop.keep(reached.unionByName(above), F.count_if(F.col("level") == level))
    return reached.drop("level")


def _none_or_in(rows: DataFrame, column: str, members: DataFrame, key: str) -> DataFrame:
    """Rows whose id in ``column`` is NULL or one of the same operator's ``members``."""
    known = members.select(OPERATOR, F.col(key).alias(column), F.lit(True).alias("known"))
    return rows.join(known, [OPERATOR, column], "left").filter(F.col(column).isNull() | F.col("known")).drop("known")


def split_tables(feed: Feed, root: str) -> dict[str, DataFrame]:
    """The cleaned tables of every operator's feed, stored under ``root``.

    What belongs to all operators, such as the feed's publisher, is repeated for
    each; their ids pass through the driver, which also names their folders.
    """
    spark = feed.agency.sparkSession

    def keep(table: str, rows: DataFrame) -> DataFrame:
        columns = [c for c in feed[table].columns if c != OPERATOR]
        write_table(rows.select(OPERATOR, *columns), f"{root}/{table}")
        return spark.read.parquet(f"{root}/{table}")

    out = {"agency": keep("agency", feed.agency.filter(F.col("agency_id").isNotNull()).withColumn(OPERATOR, F.col("agency_id")))}
    operators = [r[OPERATOR] for r in out["agency"].select(OPERATOR).toLocalIterator()]
    for_each = F.explode(F.array(*map(F.lit, operators)).cast("array<string>")).alias(OPERATOR)

    own = out["agency"].select(OPERATOR)
    out["routes"] = keep("routes", feed.routes.withColumn(OPERATOR, F.col("agency_id")).join(own, OPERATOR, "left_semi"))
    out["trips"] = keep("trips", feed.trips.join(out["routes"].select(OPERATOR, "route_id"), "route_id"))
    of_trip = out["trips"].select(OPERATOR, "trip_id")
    for table in ("stop_times", "stop_time_overrides"):
        out[table] = keep(table, feed[table].join(of_trip, "trip_id"))

    services = out["trips"].select(OPERATOR, "service_id").union(out["stop_time_overrides"].select(OPERATOR, "service_id")).distinct()
    for table in ("calendar", "calendar_dates"):
        out[table] = keep(table, feed[table].join(services, "service_id"))

    named = out["stop_times"].select(OPERATOR, "stop_id").union(
        out["stop_time_overrides"].select(OPERATOR, "stop_id").filter(F.col("stop_id").isNotNull()))
    out["stops"] = keep("stops", feed.stops.join(_with_parents(named, feed.stops), "stop_id"))

    stops = out["stops"].select(OPERATOR, "stop_id")
    transfers = feed.transfers.withColumns({f"{end}_stop": F.col(f"{end}_stop_id").cast("string") for end in ("from", "to")})
    transfers = transfers.join(stops.withColumnRenamed("stop_id", "from_stop"), "from_stop").join(
        stops.withColumnRenamed("stop_id", "to_stop"), [OPERATOR, "to_stop"], "left_semi")
    for end in ("from", "to"):
        transfers = _none_or_in(transfers, f"{end}_route_id", out["routes"], "route_id")
        transfers = _none_or_in(transfers, f"{end}_trip_id", out["trips"], "trip_id")
    out["transfers"] = keep("transfers", transfers)

    of_stop = F.coalesce((F.col("table_name") == "stops") & F.col("record_id").isNotNull(), F.lit(False))
    out["translations"] = keep("translations", feed.translations.filter(~of_stop).select("*", for_each).unionByName(
        feed.translations.filter(of_stop).join(stops.withColumnRenamed("stop_id", "record_id"), "record_id")))
    out["feed_info"] = keep("feed_info", feed.feed_info.select("*", for_each))
    return out


def split_feed(spark: SparkSession, feed: Feed, root: str) -> DataFrame:
    """Write every operator's feed to ``<root>/feeds/<operator>/<table>.txt``, each a folder of compressed CSV part files.

    Returns ``(agency_id, table_name, rows)``, also for tables without rows,
    whose files hold only the header. Characters that a folder's name can't hold
    are escaped as in Spark's partition folders.
    """
    tables = split_tables(feed, f"{root}/tables")
    folders: list[str] = []
    for table in FEED_TABLES:
        parts = f"{root}/parts/{table}"
        tables[table].write.partitionBy(OPERATOR).options(**FEED_CSV).csv(parts)
        written = partition_folders(spark, parts, OPERATOR)
        folders = folders or list(written)  # The first table holds the operators themselves.
        for folder in folders:
            target = f"{root}/feeds/{folder}/{table}.txt"
            if folder in written:
                move_into(spark, written[folder], target)
            else:
                tables[table].drop(OPERATOR).limit(0).write.options(**FEED_CSV).csv(target)
    counts = reduce(DataFrame.union, [
        df.groupBy(OPERATOR).agg(F.count(F.lit(1)).alias("rows")).select(OPERATOR, F.lit(t).alias("table_name"), "rows")
        for t, df in tables.items()])
    every = tables["agency"].select(OPERATOR, F.explode(F.array(*map(F.lit, FEED_TABLES))).alias("table_name"))
    return every.join(counts, [OPERATOR, "table_name"], "left").select(
        F.col(OPERATOR).alias("agency_id"), "table_name", F.coalesce("rows", F.lit(0)).alias("rows"))
