"""Data-quality reports over a cleaned feed.

* ``document_ids``: the deterministic id of every cleaned row, and how many
  rows share it (more than one means the publication collapses rows);
* ``contract_violations``: fields of the five published record contracts that
  are missing or do not fit their type;
* ``validate_feed_references``: references between tables that point at no
  cleaned row.

Reference checks count rows per referenced value before the anti join, so a
value used by millions of rows (the central station) reaches the join as one
row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.contracts import CONTRACTS, contract_violations as audit
from transitlake.operators.core import add_id, require_not_null
from transitlake.plans.feed import Feed
from transitlake.plans.specs import FEED_TABLES, SPECS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def document_ids(feed: Feed, tables=FEED_TABLES) -> DataFrame:
    """Per table and document id: the number of cleaned rows with that id."""
    # Ids are counted as bytes, half as long as their text.
    return _union([
        add_id(feed[t], SPECS[t].id_key).groupBy(F.unhex("_id").alias("hash")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.lower(F.hex("hash")).alias("_id"), "rows")
        for t in tables
    ])


# Which cleaned table each published contract describes.
CONTRACT_TABLES = {"Route": "routes", "Trip": "trips", "Stop": "stops", "StopTime": "stop_times",
                   "Transfer": "transfers"}


def contract_violations(feed: Feed) -> DataFrame:
    """Every missing or uncoercible field of every cleaned row, per contract."""
    parts = []
    for name, table in CONTRACT_TABLES.items():
        with_id = add_id(feed[table], SPECS[table].id_key, name="id")
        parts.append(audit(with_id, CONTRACTS[name]))
    return _union(parts)


def _unmatched(refs: DataFrame, checks: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """References of one table that are not among their targets, counted per value.

    ``checks`` maps a check's name to the referring column and a DataFrame whose
    first column holds the valid values. All checks share one pass over ``refs``.
    """
    pairs = F.array(*[F.struct(F.lit(check).alias("check"), F.col(column).cast("string").alias("value"))
                      for check, (column, _) in checks.items()])
    counted = refs.select(F.inline(pairs)).filter(F.col("value").isNotNull()).groupBy("check", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    valid = _union([target.select(F.lit(check).alias("check"), F.col(target.columns[0]).cast("string").alias("value"))
                    for check, (_, target) in checks.items()])
    return counted.join(valid, ["check", "value"], "left_anti").select("check", "value", "rows")


def validate_feed_references(feed: Feed) -> DataFrame:
    """References that point at no cleaned row: ``(check, value, rows)``."""
    services = feed.calendar.select("service_id").unionByName(feed.calendar_dates.select("service_id"))
    stop_ids, trip_ids = feed.stops.select("stop_id"), feed.trips.select("trip_id")
    call = ["trip_id", "stop_sequence"]
    lost_overrides = require_not_null(feed.stop_time_overrides, call).join(feed.stop_times.select(*call), call, "left_anti")
    return _union([
        _unmatched(feed.routes, {"route_agency": ("agency_id", feed.agency.select("agency_id"))}),
        _unmatched(feed.trips, {"trip_route": ("route_id", feed.routes.select("route_id")),
                                "trip_service": ("service_id", services)}),
        _unmatched(feed.stop_times, {"call_trip": ("trip_id", trip_ids), "call_stop": ("stop_id", stop_ids)}),
        _unmatched(feed.transfers, {"transfer_from": ("from_stop_id", stop_ids), "transfer_to": ("to_stop_id", stop_ids)}),
        lost_overrides.groupBy(*call).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("override_call").alias("check"),
            F.concat_ws(":", "trip_id", F.col("stop_sequence").cast("string")).alias("value"), "rows"),
    ])
