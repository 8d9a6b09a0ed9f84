"""Vehicle rotations equal those of a dispatcher who handles the trips one by one."""

from __future__ import annotations

import random

from transitlake.plans.rotations import vehicle_rotations


def _dispatch(runs):
    """``(trip, start, start stop, end, end stop, kind)`` -> trip: (previous, first, position)."""
    waiting, out = [], {}
    for trip, start, leaves, end, joins, kind in sorted(runs, key=lambda r: (r[1], r[0])):
        free = sorted(w for w in waiting if w[2:] == (leaves, kind) and w[0] <= start)
        if free:
            waiting.remove(free[0])
            before = free[0][1]
            out[trip] = (before, out[before][1], out[before][2] + 1)
        else:
            out[trip] = (None, trip, 1)
        waiting.append((end, trip, joins, kind))
    return out


def _clock(t):
    return f"{t // 3600:02}:{t % 3600 // 60:02}:{t % 60:02}"


def test_rotations_match_a_dispatcher(spark):
    rng = random.Random(5)
    routes = [(1, "A", 3), (2, "A", 3), (3, None, 3), (4, None, None)]  # Lines 1 and 2 share vehicles; line 5 is unknown.
    kinds = {r: (a, t) for r, a, t in routes} | {5: (None, None)}
    trips, calls, runs = [], [], []
    for i in range(400):
        trip, route, start = f"t{rng.randrange(10**6):06}-{i}", rng.randint(1, 5), rng.randrange(0, 3000, 60)
        end, a, b = start + rng.choice([-60, 0, 60, 120, 600]), rng.choice("xy"), rng.choice("xyz")
        trips.append((trip, route, 1 + (i % 10 == 0)))
        calls += [(trip, 1, a, None, _clock(start + 60)), (trip, 2, "m", None, None), (trip, 3, b, _clock(end + 60), None), (trip, 4, "n", None, None)]
        if end > start and i % 10:
            runs.append((trip, start, a, end, b, kinds[route]))
    got = vehicle_rotations(
        spark.createDataFrame(trips, "trip_id string, route_id long, service_id long"), spark.createDataFrame(routes, "route_id long, agency_id string, route_type int"),
        spark.createDataFrame(calls, "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"),
        spark.createDataFrame([(1,)], "service_id long"))
    rows = got.collect()
    found = {r.trip_id: (r.previous_trip_id, r.first_trip_id, r.position) for r in rows}
    expected = _dispatch(runs)
    assert len(rows) == len(expected) and found == expected
    assert max(p for _, _, p in expected.values()) > 8


def test_no_trips_need_no_vehicles(spark):
    none = lambda schema: spark.createDataFrame([], schema)
    assert vehicle_rotations(
        none("trip_id string, route_id long, service_id long"), none("route_id long, agency_id string, route_type int"),
        none("trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"), none("service_id long")).count() == 0
