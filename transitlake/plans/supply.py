"""Planning reports: the service supplied, and platforms planned for several trips at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.plans.calls import timed_calls


def service_supply_report(trips: DataFrame, routes: DataFrame, durations: DataFrame, dates: DataFrame) -> DataFrame:
    """Runs, running seconds and distinct routes per month, agency and vehicle type, with subtotals.

    A run is a trip on one date of its service. ``level`` 0 groups by month,
    agency and type, 1 by month and agency, 2 by month, 3 takes all runs. A NULL
    agency or type is a group of its own on the levels that group by it.
    """
    # Trips and dates are counted per service before they meet, so runs are never listed one by one.
    months = dates.groupBy("service_id", F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("days"))
    lengths = trips.join(durations.select("trip_id", "duration_seconds"), "trip_id", "left")
    per_service = lengths.groupBy("service_id", "route_id").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("duration_seconds"), F.lit(0)).alias("seconds"))
    per_route = per_service.join(months, "service_id").groupBy("month", "route_id").agg(
        F.sum(F.col("trips") * F.col("days")).alias("runs"), F.sum(F.col("seconds") * F.col("days")).alias("running_seconds"))
    known = per_route.join(routes.select("route_id", "agency_id", "route_type"), "route_id", "left")
    totals = known.rollup("month", "agency_id", "route_type").agg(
        F.grouping_id().alias("grouped"), F.sum("runs").alias("runs"), F.sum("running_seconds").alias("running_seconds"),
        F.count_distinct("route_id").alias("routes"))
    # One bit of the grouping id is set for every column left out.
    level = F.bit_count("grouped").cast("int").alias("level")
    return totals.filter(F.col("runs") > 0).select(level, "month", "agency_id", "route_type", "runs", "running_seconds", "routes")


def platform_conflicts(timetable: DataFrame) -> DataFrame:
    """Stops where two or more calls of one date's ``timetable`` stand in the same second.

    A call occupies its stop from arrival to departure, both included, or only the
    second of the one time it has. ``peak_second`` is the earliest of the busiest
    seconds. Calls without times, or departing before they arrive, don't count.
    """
    times = timed_calls(timetable).select(
        "stop_id", F.coalesce("arr_s", "dep_s").alias("begin"), F.coalesce("dep_s", "arr_s").alias("end"))
    times = times.filter(F.col("stop_id").isNotNull() & (F.col("begin") <= F.col("end")))
    events = times.select("stop_id", F.explode(F.array(
        F.struct(F.col("begin").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("end") + 1).alias("second"), F.lit(-1).alias("change")))).alias("event"))
    # Summed per second first, so a stop's window holds at most one row per second, however many trips call there.
    steps = events.groupBy("stop_id", F.col("event.second").cast("bigint").alias("second")).agg(F.sum("event.change").alias("change"))
    order = Window.partitionBy("stop_id").orderBy("second")
    standing = steps.select(
        "stop_id", "second", F.sum("change").over(order).alias("calls"), (F.lead("second").over(order) - F.col("second")).alias("seconds"))
    peak = F.max(F.struct("calls", (-F.col("second")).alias("earliest")))
    return standing.filter(F.col("calls") >= 2).groupBy("stop_id").agg(peak.alias("peak"), F.sum("seconds").alias("conflict_seconds")).select(
        "stop_id", F.col("peak.calls").alias("peak_calls"), (-F.col("peak.earliest")).alias("peak_second"), "conflict_seconds")
