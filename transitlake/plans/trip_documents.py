"""One document per trip with everything that a trip page shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.core import add_id
from transitlake.plans.specs import SPECS

CALL = "struct<stop_sequence:int,arrival_time:string,departure_time:string,stop_id:string,stop_name:string>"
TRIP_DOCUMENT = (
    "_id string, trip_id string, route_id bigint, service_id bigint, trip_headsign string, route_short_name string, "
    f"calls array<{CALL}>"
)


def trip_documents(trips: DataFrame, routes: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Cleaned trips with their route's short name and their calls in order of sequence.

    Calls at unknown stops are left out; a trip without calls has an empty list.
    A list holds the calls of one trip, so its size is bounded by the trip's.
    """
    calls = stop_times.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("stop_sequence", "arrival_time", "departure_time", "stop_id"))).alias("calls"))
    # Names travel to their trips on their own, so that whole calls needn't be dealt out by stop and back.
    names = (
        stop_times.select("trip_id", "stop_id").distinct().join(stops.select("stop_id", "stop_name"), "stop_id")
        .groupBy("trip_id").agg(F.map_from_entries(F.collect_list(F.struct("stop_id", "stop_name"))).alias("names"))
    )
    known = F.filter("calls", lambda c: F.map_contains_key("names", c["stop_id"]))
    calls = calls.join(names, "trip_id").select("trip_id", F.transform(known, lambda c: F.struct(
        *[c[x].alias(x) for x in ("stop_sequence", "arrival_time", "departure_time", "stop_id")],
        F.element_at("names", c["stop_id"]).alias("stop_name"))).alias("calls"))
    named = trips.join(routes.select("route_id", "route_short_name"), "route_id", "left").join(calls, "trip_id", "left")
    return add_id(named, SPECS["trips"].id_key).select(
        "_id", "trip_id", "route_id", "service_id", "trip_headsign", "route_short_name",
        F.coalesce("calls", F.array().cast(f"array<{CALL}>")).alias("calls"))
