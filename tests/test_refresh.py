"""Whole refreshes: unpacked folders, tables that became empty, and ids without their key column."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from transitlake.session import LISTING_TASKS, lists_many_folders

FILES = {
    "agency": "agency_id,agency_name\nA,Made-up lines\n",
    "routes": "route_id,agency_id\n1,A\n",
    "trips": "trip_id,route_id,service_id\nT1,1,5\n",
    "stops": "stop_id,stop_name,stop_lat,stop_lon\nS1,One,50,4\nS1,One,50,4\nS2,Two,95,4\n",
    "stop_times": "trip_id,stop_id,stop_sequence,arrival_time,departure_time\nT1,S1,1,8:00:00,8:00:00\n",
    "calendar": "service_id,start_date,end_date\n5,20270101,20271231\n",
    "calendar_dates": "service_id,date,exception_type\n",
    "transfers": "from_stop_id,to_stop_id\n",
    "feed_info": "feed_publisher_name,feed_lang\nMade up,en\n",
    "translations": "table_name,field_name,language,translation\nstops,stop_name,fr,Un\nstops,stop_name,fr,Deux\n",
    "stop_time_overrides": "trip_id,stop_sequence,service_id,stop_id\n",
}


def _archive(**changed):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for table, text in (FILES | changed).items():
            z.writestr(f"{table}.txt", text)
    return bytearray(buffer.getvalue())


def test_many_folders_are_listed_by_few_tasks(spark):
    before = spark.conf.get(LISTING_TASKS)
    allowed = lists_many_folders(lambda session: int(session.conf.get(LISTING_TASKS)))(spark)
    assert allowed <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before
