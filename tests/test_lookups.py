"""Order, strictness and key handling of the timetable lookups."""

from __future__ import annotations

import pytest

from tests.support import data_dir
from transitlake import jobs
from transitlake.plans.feed import Feed

STOPS = ("stop_id string, stop_code string, stop_name string, stop_desc string, stop_lat string, stop_lon string, "
         "zone_id string, stop_url string, location_type int, parent_station string, platform_code string")
CALLS = ("trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string, "
         "stop_headsign string, pickup_type int, drop_off_type int, shape_dist_traveled double")


@pytest.fixture(scope="module")
def feed(spark):
    return Feed.read_raw(spark, data_dir("sf0.001")).cleaned()


def test_timetables_are_ordered(spark, feed):
    rows = jobs.trip_timetable(spark, data_dir("sf0.001")).collect()
    seqs = [r.stop_sequence for r in rows]
    assert seqs == sorted(seqs) and len(set(r.trip_id for r in rows)) == 1
    board = jobs.stop_timetable(spark, data_dir("sf0.001")).collect()
    keys = [(r.stop_sequence, r.trip_id) for r in board]
    assert keys == sorted(keys)
    all_rows = jobs.all_trip_itineraries(spark, data_dir("sf0.001")).collect()
    keys = [(r.trip_id, r.stop_sequence) for r in all_rows]
    assert keys == sorted(keys)
