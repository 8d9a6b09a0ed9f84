"""Headways and transfer connections when one stop holds most calls, against brute force."""

import datetime as dt
import random

import pytest

from transitlake.plans.calendar import stop_headways_on_date, transfer_connections_on_date

DATE = dt.date(2027, 3, 15)


@pytest.fixture(scope="module")
def calls():
    """Calls (trip, sequence, second, stop) of a made-up day: most at stop 1, many in the same second."""
    rng = random.Random(4)
    return [(f"T{rng.randrange(4)}", n, 36000 + rng.randrange(40), rng.choice("11123")) for n in range(150)]


@pytest.fixture()
def tables(spark, calls):
    clock = [(t, n, str(dt.timedelta(seconds=s)), str(dt.timedelta(seconds=s)), stop) for t, n, s, stop in calls]
    stop_times = spark.createDataFrame(
        clock, "trip_id string, stop_sequence int, arrival_time string, departure_time string, stop_id string")
    trips = spark.createDataFrame([(f"T{i}", 1, 1, "x") for i in range(4)],
                                  "trip_id string, route_id bigint, service_id bigint, trip_headsign string")
    days = ", ".join(f"{d} int" for d in "monday tuesday wednesday thursday friday saturday sunday".split())
    weeks = spark.createDataFrame([(1, *[1] * 7, DATE, DATE)], f"service_id bigint, {days}, start_date date, end_date date")
    exceptions = spark.createDataFrame([], "service_id bigint, date date, exception_type int")
    return stop_times, trips, weeks, exceptions


def test_headways(tables, calls):
    expected = {}
    for stop in "123":
        seconds = sorted(s for _, _, s, at in calls if at == stop)
        gaps = [b - a for a, b in zip(seconds, seconds[1:])]
        expected[stop] = (len(seconds), min(gaps), max(gaps), pytest.approx(sum(gaps) / len(gaps)))
    got = {r[0]: tuple(r[1:]) for r in stop_headways_on_date(*tables, DATE).collect()}
    assert got == expected


def test_connections(spark, tables, calls):
    links = [(1, 2, 0, 5), (2, 1, 2, None), (1, 1, 0, 0), (3, 9, 0, 0), (3, 1, 3, 0)]
    transfers = spark.createDataFrame(
        links, "from_stop_id bigint, to_stop_id bigint, transfer_type int, min_transfer_time int")
    expected = []
    for origin, target, kind, walk in links:
        for trip, n, second, stop in calls:
            if stop == str(origin) and kind != 3:
                later = [(s, t) for t, _, s, at in calls if at == str(target) and t != trip and s >= second + (walk or 0)]
                s, t = min(later, default=(None, None))
                expected.append((origin, target, trip, n, second, t, s, None if s is None else s - second))
    got = [tuple(r) for r in transfer_connections_on_date(transfers, *tables, DATE).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
