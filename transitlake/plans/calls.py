"""Analytics over cleaned calls: hops, dwell, trip durations, patterns, rollups.

Every query here is one declarative plan. Per-trip steps use windows
partitioned by ``trip_id`` (a trip has a bounded number of calls); per-stop and
per-pair summaries are grouped aggregations, which Spark pre-aggregates on the
map side, so the busiest stop or stop pair is reduced to one partial row per
task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import clock_seconds


def _trip_order() -> Window:
    return Window.partitionBy("trip_id").orderBy("stop_sequence")


def timed_calls(stop_times: DataFrame) -> DataFrame:
    """Calls with arrival and departure converted to seconds (``arr_s``, ``dep_s``)."""
    return stop_times.withColumns({
        "arr_s": clock_seconds("arrival_time"),
        "dep_s": clock_seconds("departure_time"),
    })


def hops(stop_times: DataFrame, with_times: bool = True) -> DataFrame:
    """Consecutive calls of each trip by stop sequence.

    Columns: ``trip_id, from_sequence, from_stop_id, to_stop_id`` and, with
    ``with_times``, ``seconds`` = the next call's arrival (its departure if NULL)
    minus this call's departure (its arrival if NULL); NULL when a side is NULL.
    """
    w = _trip_order()
    calls = timed_calls(stop_times) if with_times else stop_times
    nxt = calls.withColumns({
        "to_stop_id": F.lead("stop_id").over(w),
        "__to_seq": F.lead("stop_sequence").over(w),
        **({"__to_time": F.lead(F.coalesce("arr_s", "dep_s")).over(w)} if with_times else {}),
    }).filter(F.col("__to_seq").isNotNull())
    cols = [
        "trip_id",
        F.col("stop_sequence").alias("from_sequence"),
        F.col("stop_id").alias("from_stop_id"),
        "to_stop_id",
    ]
    if with_times:
        cols.append((F.col("__to_time") - F.coalesce("dep_s", "arr_s")).alias("seconds"))
    return nxt.select(*cols)


def segment_run_times(stop_times: DataFrame) -> DataFrame:
    """Per ordered stop pair: number of timed hops and their min, max and mean seconds."""
    return (
        hops(stop_times).filter(F.col("seconds").isNotNull())
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.count(F.lit(1)).alias("hops"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.avg("seconds").alias("avg_seconds"),
        )
    )


def pair_lower_medians(timed_hops: DataFrame) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest) of hop seconds per stop pair.

    Hops are first counted per (pair, seconds) value, which collapses a busy
    pair to its handful of distinct running times before any window runs; the
    median is then found by a running count over those distinct values.
    """
    pair = ["from_stop_id", "to_stop_id"]
    per_value = timed_hops.groupBy(*pair, "seconds").agg(F.count(F.lit(1)).alias("n_value"))
    w_all = Window.partitionBy(*pair)
    w_run = w_all.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumns({
        "n": F.sum("n_value").over(w_all),
        "running": F.sum("n_value").over(w_run),
    })
    return (
        ranked.filter(F.col("running") >= F.ceil(F.col("n") / 2))
        .groupBy(*pair)
        .agg(F.min("seconds").alias("median_seconds"), F.first("n").alias("pair_hops"))
    )


def hop_time_outliers(stop_times: DataFrame, factor: float = 3.0, min_hops: int = 5) -> DataFrame:
    """Hops running backwards (negative seconds) or more than ``factor`` times
    the lower median of their stop pair, for pairs with at least ``min_hops``."""
    timed = hops(stop_times).filter(F.col("seconds").isNotNull())
    medians = pair_lower_medians(timed)
    flagged = timed.join(medians, ["from_stop_id", "to_stop_id"], "inner").filter(
        (F.col("seconds") < 0)
        | ((F.col("pair_hops") >= min_hops) & (F.col("seconds") > factor * F.col("median_seconds")))
    )
    return flagged.select("trip_id", "from_sequence", "from_stop_id", "to_stop_id", "seconds", "median_seconds")


def dwell_seconds(stop_times: DataFrame) -> DataFrame:
    """Calls with both times, with ``dwell`` = departure minus arrival in seconds."""
    return (
        timed_calls(stop_times)
        .filter(F.col("arr_s").isNotNull() & F.col("dep_s").isNotNull())
        .withColumn("dwell", F.col("dep_s") - F.col("arr_s"))
    )


def dwell_time_stats(stop_times: DataFrame) -> DataFrame:
    """Per stop: timed calls, mean and max dwell, and dwells below zero."""
    return dwell_seconds(stop_times).groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("timed_calls"),
        F.avg("dwell").alias("avg_dwell_seconds"),
        F.max("dwell").alias("max_dwell_seconds"),
        F.count_if(F.col("dwell") < 0).alias("negative_dwells"),
    )


def approx_dwell_quantiles(stop_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stop: exact timed-call count and approximate p50, p90 and p99 dwell.

    ``percentile_approx`` keeps a bounded quantile summary per stop and merges
    partial summaries across tasks, so a busy stop never gathers its values in
    one place; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    q = F.percentile_approx("dwell", [0.5, 0.9, 0.99], accuracy)
    return (
        dwell_seconds(stop_times).groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("timed_calls"), q.alias("q"))
        .select(
            "stop_id", "timed_calls",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_trips_per_stop(stop_times: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per stop: HyperLogLog estimate of distinct calling trips (relative sd at most ``rsd``).

    A sketch starts as a short list and only grows with its stop's trips, so
    many quiet stops take little memory.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return stop_times.groupBy("stop_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", registers)).cast("double").alias("trips_estimate")
    )


def stop_call_counts(stop_times: DataFrame) -> DataFrame:
    """Calls per stop, pre-aggregated on the map side."""
    return stop_times.groupBy("stop_id").agg(F.count(F.lit(1)).alias("calls"))


def approx_heavy_hitter_stops(stop_times: DataFrame, share: float = 0.01) -> DataFrame:
    """Stops carrying at least ``share`` of all calls, with their call counts.

    The per-stop counts are exact (one partial count per stop per task, then one
    small shuffle); the grand total is one scalar aggregate.
    """
    counts = stop_call_counts(stop_times)
    total = counts.agg(F.sum("calls")).first()[0] or 0
    return counts.filter(F.col("calls") >= F.lit(share * total)).select(
        "stop_id", F.col("calls").alias("estimated_calls")
    )


def busiest_stops_top_k(stop_times: DataFrame, stops: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stops with most calls (ties by stop id), ranked, with their names.

    Planned as a per-partition top-k merged on one task, so only ``k`` rows per
    task move; the name lookup joins those ``k`` rows only.
    """
    top = stop_call_counts(stop_times).orderBy(F.col("calls").desc(), F.col("stop_id").asc()).limit(k)
    named = top.join(stops.select("stop_id", "stop_name"), "stop_id", "left")
    w = Window.orderBy(F.col("calls").desc(), F.col("stop_id").asc())
    return named.select(
        F.row_number().over(w).cast("int").alias("rank"), "stop_id", "stop_name", "calls"
    )


def trip_durations(stop_times: DataFrame) -> DataFrame:
    """Per trip: calls, start and end seconds and running time.

    Start is the departure (else arrival) of the lowest-sequence call having a
    time; end the arrival (else departure) of the highest-sequence one.
    """
    calls = timed_calls(stop_times).withColumns({
        "__start": F.coalesce("dep_s", "arr_s"),
        "__end": F.coalesce("arr_s", "dep_s"),
    })
    agg = calls.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min_by("__start", F.when(F.col("__start").isNotNull(), F.col("stop_sequence"))).alias("start_seconds"),
        F.max_by("__end", F.when(F.col("__end").isNotNull(), F.col("stop_sequence"))).alias("end_seconds"),
    )
    return agg.withColumn("duration_seconds", F.col("end_seconds") - F.col("start_seconds"))


def timetable_order_violations(stop_times: DataFrame) -> DataFrame:
    """Calls whose clock runs backwards: within the call ('dwell') or against
    the previous call of the trip ('backwards'), with the negative difference."""
    w = _trip_order()
    calls = timed_calls(stop_times).withColumn(
        "__prev", F.lag(F.coalesce("dep_s", "arr_s")).over(w)
    )
    dwell = calls.filter(F.col("dep_s") < F.col("arr_s")).select(
        "trip_id", "stop_sequence", F.lit("dwell").alias("kind"),
        (F.col("dep_s") - F.col("arr_s")).alias("seconds"),
    )
    back = calls.withColumn("__d", F.coalesce("arr_s", "dep_s") - F.col("__prev")).filter(
        F.col("__d") < 0
    ).select("trip_id", "stop_sequence", F.lit("backwards").alias("kind"), F.col("__d").alias("seconds"))
    return dwell.unionByName(back)


def fill_missing_call_times(stop_times: DataFrame) -> DataFrame:
    """Each call with a missing clock time taken from its other time."""
    return stop_times.withColumns({
        "arrival_time": F.coalesce("arrival_time", "departure_time"),
        "departure_time": F.coalesce("departure_time", "arrival_time"),
    })


def stop_routes(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Per stop: distinct routes and trips calling there, and calls.

    Calls are first counted per (stop, trip), so the distinct counts run over
    one row per stop and trip instead of one per call.
    """
    per_trip = (
        stop_times.groupBy("stop_id", "trip_id").agg(F.count(F.lit(1)).alias("n"))
        .join(trips.select("trip_id", "route_id"), "trip_id", "inner")
    )
    return per_trip.groupBy("stop_id").agg(
        F.countDistinct("route_id").alias("routes"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("n").alias("calls"),
    )


def station_rollup(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls rolled up from platforms to parent stations (a stop without a
    parent is its own station): platforms with calls, calls and distinct trips."""
    per_stop_trip = stop_times.groupBy("stop_id", "trip_id").agg(F.count(F.lit(1)).alias("n"))
    located = per_stop_trip.join(
        stops.select("stop_id", F.coalesce("parent_station", "stop_id").alias("station_id")), "stop_id", "inner"
    )
    return located.groupBy("station_id").agg(
        F.countDistinct("stop_id").alias("platforms"),
        F.sum("n").alias("calls"),
        F.countDistinct("trip_id").alias("trips"),
    )


def unserved_stops(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Cleaned stops no call uses, directly or through a child platform."""
    direct = stops.join(stop_times.select("stop_id"), "stop_id", "left_semi")
    parents = direct.select(F.col("parent_station").alias("stop_id")).filter(F.col("stop_id").isNotNull())
    served = direct.select("stop_id").unionByName(parents)
    return stops.join(served, "stop_id", "left_anti").select("stop_id", "stop_name", "location_type")


def trip_stop_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route: the distinct stop sequences its trips call at, with trip counts.

    A trip's pattern is its stop ids in sequence order joined by '>'.
    """
    calls = stop_times.join(trips.select("trip_id"), "trip_id", "left_semi")
    per_trip = calls.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id"))).alias("calls")
    ).select(
        "trip_id",
        F.concat_ws(">", F.transform("calls", lambda c: c["stop_id"])).alias("pattern"),
        F.size("calls").cast("int").alias("stops"),
    )
    return (
        per_trip.join(trips.select("trip_id", "route_id"), "trip_id", "inner")
        .groupBy("route_id", "pattern", "stops")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("route_id", "pattern", "stops", "trips")
    )


def translated_stop_names(stops: DataFrame, translations: DataFrame) -> DataFrame:
    """Each stop's name per language: a translation naming the stop by id wins
    over one matching its name; remaining ties take the smallest translation."""
    tr = translations.filter(
        (F.col("table_name") == "stops") & (F.col("field_name") == "stop_name") & F.col("translation").isNotNull()
    ).select(
        F.lower(F.trim(F.col("language"), F.lit(" "))).alias("language"),
        "translation", "record_id", "field_value",
    )
    by_id = tr.filter(F.col("record_id").isNotNull()).join(
        stops.select(F.col("stop_id").alias("record_id")), "record_id", "inner"
    ).select(F.col("record_id").alias("stop_id"), "language", "translation", F.lit(0).alias("prio"))
    by_name = tr.filter(F.col("record_id").isNull()).select(
        F.upper("field_value").alias("stop_name"), "language", "translation"
    ).join(stops.select("stop_id", "stop_name").filter(F.col("stop_name").isNotNull()), "stop_name", "inner").select(
        "stop_id", "language", "translation", F.lit(1).alias("prio")
    )
    both = by_id.unionByName(by_name)
    best = both.groupBy("stop_id", "language").agg(F.min(F.struct("prio", "translation")).alias("b"))
    return best.select("stop_id", "language", F.col("b.translation").alias("translation"))
