"""Service calendars: which services run on which dates, and date timetables.

``service_dates`` brings each service's weekly patterns and one-day exceptions
together and only then expands them into dates, so no shuffle, sort or hash
table ever holds a row per service and date. Date-wide questions never multiply calls by dates
directly: calls are first reduced per service, then joined to the service's
dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import clock_seconds
from transitlake.plans.calls import timed_calls

# Weekday flag columns in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_FLAGS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _weekday_flag(date_col) -> F.Column:
    return F.element_at(F.array(*[F.col(c) for c in WEEKDAY_FLAGS]), F.dayofweek(date_col))


def _on_pattern() -> F.Column:
    """Whether ``date`` is a running day of the joined calendar row; false without one."""
    in_range = (F.col("date") >= F.col("start_date")) & (F.col("date") <= F.col("end_date"))
    return F.coalesce(in_range & (_weekday_flag("date") == 1), F.lit(False))


def _running_days(pattern: Column) -> Column:
    """The dates on which one weekly pattern runs."""
    days = F.filter(F.sequence(pattern["first"], pattern["last"]), lambda d: F.element_at(pattern["flags"], F.dayofweek(d)) == 1)
    return F.coalesce(days, F.array().cast("array<date>"))


def service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Every (service_id, date) on which a service runs.

    A calendar row runs on each date of its range whose weekday flag is 1;
    an exception of type 1 adds a date, type 2 removes it, and removal wins.
    """
    flags = F.array(*[F.col(c) for c in WEEKDAY_FLAGS])
    patterns = calendar.select(
        "service_id", F.struct(F.col("start_date").alias("first"), F.col("end_date").alias("last"), flags.alias("flags")).alias("pattern"))
    exceptions = calendar_dates.select(
        "service_id", F.when(F.col("exception_type") == 1, F.col("date")).alias("added"),
        F.when(F.col("exception_type") == 2, F.col("date")).alias("removed"))
    services = patterns.unionByName(exceptions, allowMissingColumns=True).groupBy("service_id").agg(
        F.collect_set("pattern").alias("patterns"), F.collect_set("added").alias("added"), F.collect_set("removed").alias("removed"))
    weekly = F.flatten(F.transform("patterns", _running_days))
    return services.select("service_id", F.explode(F.array_except(F.array_union(weekly, "added"), "removed")).alias("date"))


def services_on(calendar: DataFrame, calendar_dates: DataFrame, date) -> DataFrame:
    """The service ids running on one date, without expanding any range."""
    d = F.lit(_as_date(date))
    pattern = calendar.filter((F.col("start_date") <= d) & (F.col("end_date") >= d) & (_weekday_flag(d) == 1))
    added = calendar_dates.filter((F.col("date") == d) & (F.col("exception_type") == 1))
    removed = calendar_dates.filter((F.col("date") == d) & (F.col("exception_type") == 2))
    return (
        pattern.select("service_id").unionByName(added.select("service_id")).distinct()
        .join(removed.select("service_id"), "service_id", "left_anti")
    )


def service_span(dates: DataFrame) -> DataFrame:
    """Per service: first and last running date and number of running days."""
    return dates.groupBy("service_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days")
    )


def service_calendar_anomalies(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """One-day exceptions without effect on the weekly pattern: days added on
    which the service runs anyway, and days removed on which it doesn't run."""
    needless = F.when(F.col("exception_type") == 1, _on_pattern()).otherwise(~_on_pattern())
    return calendar_dates.join(calendar, "service_id").filter(needless).select("service_id", "date", "exception_type")


def trips_without_service_days(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Cleaned trips whose service never runs on any date."""
    return trips.join(dates.select("service_id").distinct(), "service_id", "left_anti").select(
        "trip_id", "route_id", "service_id"
    )


def spread_over_service_dates(per_service: DataFrame, keys: list[str], values: list[str],
                              calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Sum per-service values over the dates each service runs, per key and date.

    Equivalent to joining ``per_service`` with every (service, date) of
    ``service_dates`` and summing per (keys, date), but without materialising
    that join, whose size is pairs times running days. The weekly pattern is
    handled as a difference array: each service's range adds its values at
    the range start and subtracts them after its end, per key and weekday; a
    running sum gives constant segments, and only segments with a non-zero
    sum are expanded into their dates (one row per output row). One-day
    exceptions then add or subtract the values on their dates, as far as they
    change whether the service runs.
    """
    flags = F.array(*[F.struct(F.lit(i + 1).alias("dow"), F.col(c).alias("flag")) for i, c in enumerate(WEEKDAY_FLAGS)])
    weekly = calendar.select("service_id", "start_date", "end_date", F.explode(flags).alias("w")).filter(
        F.col("w.flag") == 1
    ).select("service_id", "start_date", "end_date", F.col("w.dow").alias("dow"))
    joined = per_service.join(weekly, "service_id")
    # Each range gives two events: its values at the start, their negatives after the end.
    ends = F.array(F.struct(F.col("start_date").alias("d"), F.lit(1).alias("sign")),
                   F.struct(F.date_add("end_date", 1).alias("d"), F.lit(-1).alias("sign")))
    events = joined.select(*keys, "dow", *values, F.inline(ends)).select(
        *keys, "dow", "d", *[(F.col(v) * F.col("sign")).alias(v) for v in values])
    steps = events.groupBy(*keys, "dow", "d").agg(*[F.sum(v).alias(v) for v in values])
    w = Window.partitionBy(*keys, "dow").orderBy("d")
    running = steps.select(
        *keys, "dow", "d", F.lead("d").over(w).alias("next"),
        *[F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(v) for v in values],
    )
    nonzero = F.lit(False)
    for v in values:
        nonzero = nonzero | (F.col(v) != 0)
    running = running.filter(F.col("next").isNotNull() & nonzero)
    # First date on or after d that falls on the segment's weekday.
    first = F.date_add("d", F.pmod(F.col("dow") - F.dayofweek("d"), F.lit(7)))
    last = F.date_sub("next", 1)
    dates = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>")
    )
    pattern = running.select(*keys, F.explode(dates).alias("date"), *values)

    exc = calendar_dates.groupBy("service_id", "date").agg(
        F.max(F.col("exception_type") == 1).alias("added"), F.max(F.col("exception_type") == 2).alias("removed")
    )
    on_pattern = _on_pattern()
    delta = (
        exc.join(calendar, "service_id", "left")
        .select("service_id", "date",
                ((~F.col("removed") & (on_pattern | F.col("added"))).cast("int") - on_pattern.cast("int")).alias("delta"))
        .filter(F.col("delta") != 0)
    )
    adjust = per_service.join(delta, "service_id").select(
        *keys, "date", *[(F.col(v) * F.col("delta")).alias(v) for v in values]
    )
    return pattern.unionByName(adjust).groupBy(*keys, "date").agg(*[F.sum(v).alias(v) for v in values])


def daily_route_service(trips: DataFrame, durations: DataFrame, calendar: DataFrame,
                        calendar_dates: DataFrame) -> DataFrame:
    """Per route and date: running trips and their total running seconds.

    Trips are first summed per (route, service); the sums are then spread
    over the services' running dates without a pairs-times-days join.
    """
    per_service = (
        trips.select("trip_id", "route_id", "service_id")
        .join(durations.select("trip_id", "duration_seconds"), "trip_id", "left")
        .groupBy("route_id", "service_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("duration_seconds"), F.lit(0)).alias("secs"))
    )
    spread = spread_over_service_dates(per_service, ["route_id"], ["trips", "secs"], calendar, calendar_dates)
    return spread.filter(F.col("trips") > 0).select(
        "route_id", "date", F.col("trips").cast("bigint").alias("trips"),
        F.col("secs").cast("bigint").alias("service_seconds"),
    )


def stop_daily_calls(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                     calendar_dates: DataFrame) -> DataFrame:
    """Per stop and date: calls of trips that run that day.

    Calls are first counted per (stop, service); the counts are then spread
    over the services' running dates without a pairs-times-days join.
    """
    per_service = (
        stop_times.groupBy("trip_id", "stop_id").agg(F.count(F.lit(1)).alias("n"))
        .join(trips.select("trip_id", "service_id"), "trip_id", "inner")
        .groupBy("stop_id", "service_id").agg(F.sum("n").alias("n"))
    )
    spread = spread_over_service_dates(per_service, ["stop_id"], ["n"], calendar, calendar_dates)
    return spread.filter(F.col("n") > 0).select("stop_id", "date", F.col("n").cast("bigint").alias("calls"))


def running_calls(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                  calendar_dates: DataFrame, date) -> DataFrame:
    """Calls of cleaned trips whose service runs on ``date``, with trip columns."""
    running_trips = trips.join(services_on(calendar, calendar_dates, date), "service_id", "left_semi")
    return stop_times.join(
        running_trips.select("trip_id", "route_id", "service_id", "trip_headsign"), "trip_id", "inner"
    )


def departures_on_date(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                       calendar_dates: DataFrame, date) -> DataFrame:
    """Every running departure of the date at every stop, with clock seconds."""
    return (
        running_calls(stop_times, trips, calendar, calendar_dates, date)
        .filter(F.col("departure_time").isNotNull())
        .withColumn("departure_seconds", clock_seconds("departure_time"))
    )


def stop_departures_on_date(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                            calendar_dates: DataFrame, stop_id: str, date) -> DataFrame:
    """One stop's departure board for one date, in clock order then trip id."""
    calls = stop_times.filter(F.col("stop_id") == F.lit(str(stop_id)))
    return departures_on_date(calls, trips, calendar, calendar_dates, date).select(
        "trip_id", "stop_sequence", "route_id", "trip_headsign", "departure_time", "departure_seconds"
    ).orderBy("departure_seconds", "trip_id")


def stop_headways_on_date(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame,
                          calendar_dates: DataFrame, date) -> DataFrame:
    """Per stop: departures on the date and the min, max and mean gap between
    consecutive departures (stops with at least two).

    Departures are first counted per stop and second, so the window over a stop
    holds at most one row per second of the day, however busy the stop is.
    Departures that share a second have a gap of zero.
    """
    deps = departures_on_date(stop_times, trips, calendar, calendar_dates, date).groupBy(
        "stop_id", "departure_seconds").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("stop_id").orderBy("departure_seconds")
    gaps = deps.withColumn("gap", F.col("departure_seconds") - F.lag("departure_seconds").over(w))
    return (
        gaps.groupBy("stop_id").agg(
            F.sum("n").alias("departures"),
            F.when(F.max("n") > 1, F.lit(0)).otherwise(F.min("gap")).cast("bigint").alias("min_gap_seconds"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("max_gap_seconds"),
            F.min("departure_seconds").alias("first"),
            F.max("departure_seconds").alias("last"),
        )
        .filter(F.col("departures") >= 2)
        .select(
            "stop_id", "departures", "min_gap_seconds", "max_gap_seconds",
            ((F.col("last") - F.col("first")) / (F.col("departures") - 1)).alias("avg_gap_seconds"),
        )
    )


def timetable_on_date(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame,
                      overrides: DataFrame, date) -> DataFrame:
    """The full timetable of one date with call overrides applied.

    An override with a stop id applies when its own service runs on the date;
    with several, the smallest stop id wins.
    """
    running = services_on(calendar, calendar_dates, date)
    calls = running_calls(stop_times, trips, calendar, calendar_dates, date)
    active = (
        overrides.filter(F.col("stop_id").isNotNull())
        .join(running, "service_id", "left_semi")
        .groupBy("trip_id", "stop_sequence").agg(F.min("stop_id").alias("override_stop_id"))
    )
    return calls.join(active, ["trip_id", "stop_sequence"], "left").select(
        "trip_id", "stop_sequence",
        F.coalesce("override_stop_id", "stop_id").alias("stop_id"),
        F.col("stop_id").alias("original_stop_id"),
        "arrival_time", "departure_time",
        F.col("override_stop_id").isNotNull().alias("overridden"),
    )


def _first_boardings(departures: DataFrame) -> DataFrame:
    """Per stop and second ``t``: ``first``, the departing trip with the smallest
    id, and ``other``, the earliest departure from then on by any other trip.

    Two trips per second are enough to answer for any arriving trip, so the
    windows over a stop stay bounded by the seconds of a day.
    """
    second = Window.partitionBy("stop_id", "t").orderBy("trip_id")
    two = departures.withColumn("place", F.dense_rank().over(second)).filter(F.col("place") <= 2).distinct()
    forwards = Window.partitionBy("stop_id").orderBy("t", "trip_id")
    backwards = Window.partitionBy("stop_id").orderBy(F.col("t").desc(), F.col("trip_id").desc())
    boarding = F.struct("t", "trip_id")
    changes = F.coalesce(F.lag("trip_id").over(forwards) != F.col("trip_id"), F.lit(True))
    return two.withColumn("changes", changes).select(
        "stop_id", "t", "place", boarding.alias("first"),
        # The next row whose trip differs from the row before it differs from this row's trip too.
        F.last(F.when(F.col("changes"), boarding), ignorenulls=True)
        .over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("other"),
    ).filter(F.col("place") == 1).drop("place")


def transfer_connections_on_date(transfers: DataFrame, stop_times: DataFrame, trips: DataFrame,
                                 calendar: DataFrame, calendar_dates: DataFrame, date) -> DataFrame:
    """For every arrival at a transfer's origin on the date, the earliest
    departure from its destination by another trip, at or after the arrival plus
    the minimum transfer time (ties: smallest trip id).

    What can be boarded depends only on the destination and the second at which
    the passenger is ready. It is found once for each such pair by a window over
    the destination's distinct seconds, then joined to all arrivals.
    """
    calls = timed_calls(running_calls(stop_times, trips, calendar, calendar_dates, date))
    links = transfers.filter(F.col("transfer_type").isin(0, 1, 2)).select(
        "from_stop_id", "to_stop_id", F.col("from_stop_id").cast("string").alias("origin"),
        F.col("to_stop_id").cast("string").alias("stop_id"),
        F.coalesce(F.col("min_transfer_time"), F.lit(0)).cast("bigint").alias("walk"),
    )
    arrivals = calls.select(
        F.col("stop_id").alias("origin"), F.col("trip_id").alias("arr_trip_id"),
        F.col("stop_sequence").alias("arr_stop_sequence"), F.coalesce("arr_s", "dep_s").alias("arr_seconds"),
    ).filter(F.col("arr_seconds").isNotNull())
    ready = F.col("arr_seconds") + F.col("walk")

    boardings = _first_boardings(
        calls.filter(F.col("dep_s").isNotNull()).select("stop_id", F.col("dep_s").alias("t"), "trip_id")
        .join(links.select("stop_id"), "stop_id", "left_semi"))
    asked = arrivals.select("origin", "arr_seconds").distinct().join(links, "origin").select(
        "stop_id", ready.alias("t")).distinct()
    # A frame growing from the latest second backwards is evaluated in one pass.
    onwards = Window.partitionBy("stop_id").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = boardings.withColumn("pick", F.struct("first", "other")).join(asked.withColumn("asked", F.lit(True)),
                                                                        ["stop_id", "t"], "full").select(
        "stop_id", F.col("t").alias("ready"), "asked", F.last("pick", ignorenulls=True).over(onwards).alias("pick")
    ).filter("asked").drop("asked")

    boarded = F.when(F.col("pick.first.trip_id") != F.col("arr_trip_id"), F.col("pick.first")).otherwise(F.col("pick.other"))
    return arrivals.join(links, "origin").withColumn("ready", ready).join(found, ["stop_id", "ready"], "left").withColumn(
        "boarded", boarded
    ).select(
        "from_stop_id", "to_stop_id", "arr_trip_id", "arr_stop_sequence", "arr_seconds",
        F.col("boarded.trip_id").alias("dep_trip_id"), F.col("boarded.t").alias("dep_seconds"),
        (F.col("boarded.t") - F.col("arr_seconds")).alias("wait_seconds"),
    )


def vehicle_block_chains(trips: DataFrame, durations: DataFrame) -> DataFrame:
    """The trips of each vehicle block in start order, with the layover between
    consecutive trips (negative means overlap)."""
    t = trips.filter(F.col("block_id").isNotNull()).select("block_id", "trip_id").join(
        durations.select("trip_id", "start_seconds", "end_seconds"), "trip_id", "left"
    )
    w = Window.partitionBy("block_id").orderBy(F.col("start_seconds").asc_nulls_last(), "trip_id")
    return t.select(
        "block_id", "trip_id",
        F.row_number().over(w).cast("int").alias("position"),
        "start_seconds", "end_seconds",
        (F.col("start_seconds") - F.lag("end_seconds").over(w)).alias("layover_seconds"),
    )
