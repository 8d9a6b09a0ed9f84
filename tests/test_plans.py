"""Physical plans: one shuffle per cleaner, no Python in the cleaning path."""

from __future__ import annotations

import pytest

from tests.support import data_dir
from transitlake.plans.calls import approx_distinct_trips_per_stop
from transitlake.plans.cleaning import clean_table
from transitlake.plans.specs import SPECS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", sorted(SPECS))
def test_cleaner_has_one_exchange_and_no_python(spark, table):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(clean_table(raw, table))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_trip_estimates_keep_a_growing_sketch_per_stop(spark):
    """A counter of full size from the start takes 13 kB for each of very many stops."""
    clean = spark.createDataFrame([("T1", "S1"), ("T2", "S1"), ("T1", "S2")], "trip_id string, stop_id string")
    estimates = approx_distinct_trips_per_stop(clean)
    assert "hll_sketch_agg" in _plan(estimates) and {tuple(r) for r in estimates.collect()} == {("S1", 2.0), ("S2", 1.0)}
