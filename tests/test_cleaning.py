"""Cleaning rules on small tables built here, including awkward rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from transitlake.plans.cleaning import clean_table, rejected_rows
from transitlake.plans.specs import SPECS

STOP_COLS = ("stop_id string, stop_code string, stop_name string, stop_desc string, stop_lat string, "
             "stop_lon string, zone_id string, stop_url string, location_type int, parent_station string, "
             "platform_code string")


def _stop(stop_id, name, lat, lon="4.0"):
    return (stop_id, None, name, None, lat, lon, None, None, 0, None, None)


def test_valid_row_wins_and_smallest_kept(spark):
    df = spark.createDataFrame(
        [_stop("1", "a", "91"), _stop("1", "c", "50"), _stop("1", "b", "50")], STOP_COLS
    )
    for parts in (1, 3, 8):
        rows = clean_table(df.repartition(parts), "stops").collect()
        assert [(r.stop_id, r.stop_name) for r in rows] == [("1", "B")]


def test_coordinate_bounds(spark):
    df = spark.createDataFrame(
        [_stop("a", "x", "90", "180"), _stop("b", "x", "-90", "-180"), _stop("c", "x", "90.01", "0"),
         _stop("d", "x", None, "0"), _stop("e", "x", "NaN", "0"), _stop("f", "x", "50,5", "4")],
        STOP_COLS,
    )
    assert sorted(r.stop_id for r in clean_table(df, "stops").collect()) == ["a", "b"]
    reasons = {r.stop_id: r.reason for r in rejected_rows(df, "stops").collect()}
    assert reasons == {"c": "bad_coordinate", "d": "bad_coordinate", "e": "bad_coordinate", "f": "bad_coordinate"}


CALL_COLS = ("trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string, "
             "stop_headsign string, pickup_type int, drop_off_type int, shape_dist_traveled double")


def test_stop_times_rules(spark):
    rows = [
        ("T", None, "08:00:00", "S1", "1", None, 0, 0, 0.0),       # null arrival kept
        ("T", "08:05:00", "08:06:00", "S2", " 2", None, 0, 0, 1.0),  # padded sequence
        ("T", "08:10:00", "08:11:00", "S3", "3.0", None, 0, 0, 2.0),
        ("T", "noon", "08:20:00", "S4", "4", None, 0, 0, 3.0),     # bad time
        ("T", "08:30:00", "08:31:00", "S5", "x", None, 0, 0, 4.0),  # bad sequence
        ("T", "25:10:00", "25:11:00", "S6", "6", None, 0, 0, 5.0),  # past midnight
        ("U", "07:00:00", "07:01:00", "S1", "1", None, 0, 0, 0.0),
        ("U", "07:00:00", "07:01:00", "S1", "1", None, 0, 0, 0.0),  # exact repeat
        ("U", "06:00:00", "06:01:00", "S9", "1", None, 0, 0, 0.0),  # conflicting repeat, smaller
    ]
    df = spark.createDataFrame(rows, CALL_COLS)
    got = sorted((r.trip_id, r.stop_sequence, r.stop_id) for r in clean_table(df, "stop_times").collect())
    assert got == [("T", 1, "S1"), ("T", 2, "S2"), ("T", 3, "S3"), ("T", 6, "S6"), ("U", 1, "S9")]
    reasons = sorted((r.stop_id, r.reason) for r in rejected_rows(df, "stop_times").collect())
    assert reasons == [("S4", "bad_time"), ("S5", "null_key")]


def test_calendar_dates_keep_both_types(spark):
    df = spark.createDataFrame(
        [(1, "20270101", 1), (1, "20270101", 2), (1, "20270101", 2), (1, "20270230", 1), (2, "20270101", 3),
         (None, "20270101", 1)],
        "service_id bigint, date string, exception_type int",
    )
    got = sorted((r.service_id, str(r.date), r.exception_type) for r in clean_table(df, "calendar_dates").collect())
    assert got == [(1, "2027-01-01", 1), (1, "2027-01-01", 2)]


def test_agency_null_ids_collapse(spark):
    df = spark.createDataFrame(
        [(None, " X ", None, "tz", "FR", "1"), (None, "A", None, "tz", " fr", "2"), ("B", "  B", None, "tz", "NL", None)],
        "agency_id string, agency_name string, agency_url string, agency_timezone string, agency_lang string, "
        "agency_phone string",
    )
    rows = sorted(clean_table(df, "agency").collect(), key=lambda r: str(r.agency_id))
    assert [(r.agency_id, r.agency_name, r.agency_lang) for r in rows] == [("B", "B", "nl"), (None, "A", " fr")]
    assert "agency_phone" not in clean_table(df, "agency").columns


def test_absent_optional_column_is_typed_null(spark):
    df = spark.createDataFrame([(1, 2, "T")], "route_id bigint, service_id bigint, trip_id string")
    out = clean_table(df, "trips")
    assert dict(out.dtypes)["direction_id"] == "int"
    assert out.collect()[0].direction_id is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", None]),
                          st.sampled_from(["1", "2", "bad", None])), min_size=1, max_size=25),
       st.integers(min_value=1, max_value=6), st.randoms())
def test_dedup_independent_of_order_and_partitions(spark, rows, parts, rnd):
    cols = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string"
    data = [(t, None, None, s, q) for t, s, q in rows]
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = clean_table(spark.createDataFrame(data, cols), "stop_times").collect()
    b = clean_table(spark.createDataFrame(shuffled, cols).repartition(parts), "stop_times").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    keys = [(r.trip_id, r.stop_sequence) for r in a]
    assert len(keys) == len(set(keys))


def test_specs_cover_eleven_tables():
    assert len(SPECS) == 11


def test_cleaned_calls_are_grouped_by_trip_without_another_shuffle(spark):
    call = ("T", "8:00:00", "8:00:00", "S", "1", None, 0, 0, None)
    clean = clean_table(spark.createDataFrame([call, call, call[:4] + ("2",) + call[5:]], CALL_COLS), "stop_times")
    counts = clean.groupBy("trip_id").count()
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in counts.collect()] == [("T", 2)]
