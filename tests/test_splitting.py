"""Each operator's feed is complete: it can be refreshed alone and refers to nothing outside."""

from __future__ import annotations

from pathlib import Path

import pytest
from transitlake.plans.feed import Feed
from transitlake.plans.quality import validate_feed_references
from transitlake.plans.specs import FEED_TABLES, SPECS
from transitlake.plans.splitting import split_feed


def _feed(spark, **rows):
    def table(name):
        columns = dict(SPECS[name].columns)
        data = [tuple(r.get(c) for c in columns) for r in rows.get(name, [])]
        return spark.createDataFrame(data, ", ".join(f"{c} {t}" for c, t in columns.items()))
    return Feed.of({t: table(t) for t in FEED_TABLES}, is_clean=True)


def test_what_an_operator_gets(spark, tmp_root):
    feed = _feed(
        spark, agency=[{"agency_id": "A"}, {"agency_id": "B/1"}, {"agency_id": None}],
        routes=[{"route_id": 1, "agency_id": "A"}, {"route_id": 2, "agency_id": "B/1"}, {"route_id": 3}],
        trips=[{"trip_id": "a", "route_id": 1, "service_id": 1}, {"trip_id": "b", "route_id": 2, "service_id": 1}, {"trip_id": "c", "route_id": 3, "service_id": 9}],
        stop_times=[{"trip_id": "a", "stop_id": "10", "stop_sequence": 1}, {"trip_id": "b", "stop_id": "10", "stop_sequence": 1}, {"trip_id": "b", "stop_id": "404", "stop_sequence": 2}],
        stop_time_overrides=[{"trip_id": "a", "stop_sequence": 1, "stop_id": "11", "service_id": 2}, {"trip_id": "b", "stop_sequence": 1}],
        calendar=[{"service_id": s} for s in (1, 2, 9)], calendar_dates=[{"service_id": 2, "exception_type": 1}],
        # 10 stands in station 20, which is part of 30; 40 and 41 name each other.
        stops=[{"stop_id": "10", "parent_station": "20"}, {"stop_id": "20", "parent_station": "30"}, {"stop_id": "30"}, {"stop_id": "11", "parent_station": "40"},
               {"stop_id": "40", "parent_station": "41"}, {"stop_id": "41", "parent_station": "40"}, {"stop_id": "50"}],
        transfers=[{"from_stop_id": 10, "to_stop_id": 30}, {"from_stop_id": 10, "to_stop_id": 11, "from_route_id": 1}, {"from_stop_id": 10, "to_stop_id": 20, "to_trip_id": "b"},
                   {"from_stop_id": 10, "to_stop_id": 50}, {"from_stop_id": 404, "to_stop_id": 10}],
        translations=[{"table_name": "stops", "record_id": "11"}, {"table_name": "stops", "field_value": "X"}, {"table_name": "routes", "record_id": "2"}, {}],
        feed_info=[{"feed_publisher_name": "P"}],
    )
    got = {(r.agency_id, r.table_name): r.rows for r in split_feed(spark, feed, tmp_root).collect()}
    expected = {"agency": (1, 1), "routes": (1, 1), "trips": (1, 1), "stop_times": (1, 2), "stop_time_overrides": (1, 1), "calendar": (2, 1),
                "calendar_dates": (1, 0), "stops": (6, 3), "transfers": (2, 2), "translations": (4, 3), "feed_info": (1, 1)}
    assert got == {(a, t): n[i] for t, n in expected.items() for i, a in enumerate(("A", "B/1"))}
    assert list(Path(tmp_root).glob("feeds/A/routes.txt/*.csv.gz"))


def test_no_operators_no_feeds(spark, tmp_root):
    assert split_feed(spark, _feed(spark, routes=[{"route_id": 1}], feed_info=[{}]), tmp_root).count() == 0
