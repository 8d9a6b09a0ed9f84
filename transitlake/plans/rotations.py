"""Link the trips of one date into vehicle rotations.

Vehicles leave a stop in the order in which they arrived there. So the trips
that depart from a stop with a waiting vehicle take the arrivals one after
another, and the n-th of them continues with the vehicle of the n-th arrival.
How many departures have found a vehicle by any second follows from running
counts: all departures so far, less the largest shortage of arrivals met on
the way. No queue has to be walked through trip by trip, and a window over a
stop holds at most one row per second of the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.plans.calls import timed_calls
from transitlake.plans.network import stored
from transitlake.session import LoopState


def _timed_trips(trips: DataFrame, routes: DataFrame, stop_times: DataFrame, services: DataFrame) -> DataFrame:
    """Running trips that end after they start: when, and which pool of vehicles they leave and join."""
    starts, ends = F.coalesce("dep_s", "arr_s"), F.coalesce("arr_s", "dep_s")
    # The first call with a time starts a trip, the last one ends it.
    times = timed_calls(stop_times).filter(starts.isNotNull()).groupBy("trip_id").agg(
        F.min(F.struct("stop_sequence", starts.alias("t"), "stop_id")).alias("first"),
        F.max(F.struct("stop_sequence", ends.alias("t"), "stop_id")).alias("last"))
    # Vehicles wait by stop, operator and type. Fields of a struct are equal when both are NULL.
    pool = lambda end: F.struct(F.col(f"{end}.stop_id").alias("stop_id"), "agency_id", "route_type")
    return (
        trips.join(services, "service_id", "left_semi").join(times, "trip_id")
        .filter(F.col("last.t") > F.col("first.t"))
        .join(routes.select("route_id", "agency_id", "route_type"), "route_id", "left")
        .select("trip_id", F.col("first.t").alias("starts"), F.col("last.t").alias("ends"),
                pool("first").alias("leaves"), pool("last").alias("joins"))
    )


def _vehicles_passed_on(runs: DataFrame) -> DataFrame:
    """``(trip_id, previous_trip_id)`` for trips that take over a waiting vehicle."""
    leaving = runs.select("trip_id", F.col("leaves").alias("pool"), F.col("starts").alias("t"))
    joining = runs.select("trip_id", F.col("joins").alias("pool"), F.col("ends").alias("t"))
    seconds = leaving.select("pool", "t", F.lit(1).alias("out"), F.lit(0).alias("in")).union(
        joining.select("pool", "t", F.lit(0), F.lit(1))).groupBy("pool", "t").agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
    so_far = Window.partitionBy("pool").orderBy("t")
    counted = seconds.withColumns({"departed": F.sum("out").over(so_far), "arrived": F.sum("in").over(so_far)})
    shortage = F.least(F.lit(0), F.min(F.col("arrived") - F.col("departed")).over(so_far))
    counted = counted.withColumn("served", F.col("departed") + shortage).select(
        "pool", "t", "served", F.coalesce(F.lag("served").over(so_far), F.lit(0)).alias("served_before"),
        (F.col("arrived") - F.col("in")).alias("arrived_before"))
    within = F.row_number().over(Window.partitionBy("pool", "t").orderBy("trip_id"))
    taken = leaving.withColumn("n", within).join(counted, ["pool", "t"]).withColumn("n", F.col("n") + F.col("served_before"))
    waiting = joining.withColumn("n", within).join(counted, ["pool", "t"]).withColumn("n", F.col("n") + F.col("arrived_before"))
    none = F.lit(None).cast("string")
    return taken.filter(F.col("n") <= F.col("served")).select("pool", "n", "trip_id", none.alias("previous_trip_id")).union(
        waiting.select("pool", "n", none, "trip_id")
    ).groupBy("pool", "n").agg(F.max("trip_id").alias("trip_id"), F.max("previous_trip_id").alias("previous_trip_id")).filter(
        F.col("trip_id").isNotNull()).select("trip_id", "previous_trip_id")


def vehicle_rotations(trips: DataFrame, routes: DataFrame, stop_times: DataFrame, services: DataFrame) -> DataFrame:
    """Per trip of the running ``services``: the vehicle's trip before, its first trip, and the trip's position.

    In order of start, each trip takes the vehicle that has waited longest at its
    first stop after a trip of the same operator and type, or else a new one.
    Positions of 1 count the vehicles. Trips without a duration are left out.
    """
    runs = stored(_timed_trips(trips, routes, stop_times, services), "runs")
    linked = runs.select("trip_id").join(_vehicles_passed_on(runs), "trip_id", "left").select(
        "trip_id", "previous_trip_id", F.coalesce("previous_trip_id", "trip_id").alias("first_trip_id"),
        (F.col("previous_trip_id").isNotNull().cast("int") + 1).alias("position"))
    loop = LoopState(trips.sparkSession, "rotations")
    state, moved = loop.keep(linked), 1
    while moved:
        # Each round doubles how far back a trip knows its vehicle.
        further = state.select(F.col("trip_id").alias("known"), F.col("first_trip_id").alias("earlier"), (F.col("position") - 1).alias("more"))
        state, moved = loop.keep(
            state.join(further, F.col("first_trip_id") == F.col("known")).select(
                "trip_id", "previous_trip_id", F.col("earlier").alias("first_trip_id"), (F.col("position") + F.col("more")).alias("position"), "more"),
            F.sum("more"), ["trip_id", "previous_trip_id", "first_trip_id", "position"])
    return state
