"""Call analytics: approximate answers within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from transitlake.plans import calls
from transitlake.plans.feed import Feed


@pytest.fixture(scope="module")
def stop_times(spark):
    return Feed.read_raw(spark, data_dir("sf0.01")).cleaned().stop_times.cache()


def test_distinct_trips_within_five_percent(spark, stop_times):
    est = {r.stop_id: r.trips_estimate for r in calls.approx_distinct_trips_per_stop(stop_times).collect()}
    exact = {r.stop_id: r.n for r in stop_times.groupBy("stop_id").agg(F.countDistinct("trip_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_dwell_quantiles_within_rank_error(spark, stop_times):
    got = {r.stop_id: r for r in calls.approx_dwell_quantiles(stop_times).collect()}
    dwells: dict[str, list[int]] = {}
    for r in calls.dwell_seconds(stop_times).select("stop_id", "dwell").collect():
        dwells.setdefault(r.stop_id, []).append(r.dwell)
    assert got.keys() == dwells.keys()
    for stop, values in dwells.items():
        values.sort()
        n = len(values)
        assert got[stop].timed_calls == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[stop][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_threshold(spark, stop_times):
    total = stop_times.count()
    exact = {r.stop_id: r.n for r in stop_times.groupBy("stop_id").agg(F.count("*").alias("n")).collect()}
    got = {r.stop_id: r.estimated_calls for r in calls.approx_heavy_hitter_stops(stop_times).collect()}
    for s, n in exact.items():
        if n >= 0.01 * total:
            assert s in got
        if s in got:
            assert n >= 0.009 * total and abs(got[s] - n) <= 0.001 * total


def test_lower_median_per_pair(spark):
    hops = spark.createDataFrame(
        [("a", "b", s) for s in (5, 1, 3, 2)] + [("c", "d", 7)],
        "from_stop_id string, to_stop_id string, seconds bigint",
    )
    med = {(r.from_stop_id, r.to_stop_id): (r.median_seconds, r.pair_hops) for r in calls.pair_lower_medians(hops).collect()}
    assert med == {("a", "b"): (2, 4), ("c", "d"): (7, 1)}
