"""The generic operators on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitlake.operators import core


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, 10.0, "2027-01-01", "2027-01-02"), (None, 95.0, "2027-01-03", "2027-01-01"),
         (3, float("nan"), None, "2027-01-01"), (2, -90.0, "2027-01-05", "2027-01-05")],
        "k int, lat double, lo string, hi string",
    ).withColumns({"lo": F.to_date("lo"), "hi": F.to_date("hi")})
    assert core.require_not_null(df, ["k"]).count() == 3
    assert sorted(r.k for r in core.keep_in_domain(df, "k", [1, 2]).collect()) == [1, 2]
    assert sorted(r.k for r in core.keep_in_range(df, {"lat": (-90, 90)}).collect()) == [1, 2]
    assert sorted(r.k for r in core.keep_ordered_pair(df, "lo", "hi").collect()) == [1, 2]
    assert core.drop_columns(df, ["lat", "absent"]).columns == ["k", "lo", "hi"]


def test_joins_keep_fact_order_and_repeats(spark):
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (9, "z")], "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    joined = core.sort_by_sequence(core.lookup_join(facts, dim, ["k"]), "k", ["v"]).collect()
    assert [(r.k, r.v, r.name) for r in joined] == [(1, "a", "one"), (1, "b", "one"), (2, "c", "two")]
    kept = core.where_key_in(facts, dim.union(dim), ["k"]).collect()
    assert sorted(r.v for r in kept) == ["a", "b", "c"]


def test_counts_distinct_and_limits(spark):
    a = spark.createDataFrame([(1,), (1,), (None,), (None,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    counts = {r.table_name: r.rows for r in core.row_counts({"a": a, "b": b}).collect()}
    assert counts == {"a": 4, "b": 1}
    assert core.distinct_rows(a).count() == 2
    seq = spark.createDataFrame([(10,), (2,), (1,)], "s int")
    assert [r.s for r in core.take_rows(seq, 2, ["s"]).collect()] == [1, 2]
    assert [r.s for r in core.first_match(seq, "s", "10", ["s"]).collect()] == [10]


def test_ids_and_collapse(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", None)], "k string, v int")
    with_id = core.add_id(df, ["k"])
    collapsed = core.collapse_by_id(with_id).collect()
    assert sorted((r.k, r.v) for r in collapsed) == [("a", 1), ("b", None)]
    whole = core.add_id(df, ["absent"]).select("_id").collect()
    assert len({r._id for r in whole}) == 3
    exposed = core.expose_id(with_id)
    assert exposed.columns[0] == "id" and "_id" not in exposed.columns
