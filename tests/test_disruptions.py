"""Call versions, broken connections and XML messages of timed changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.support import data_dir, normalised
from transitlake import jobs
from transitlake.plans.specs import STOP_TIMES
from transitlake.sources.change_messages import ingest_change_messages

CLEAN_CALL = ", ".join(f"{c} {t}" for c, t in STOP_TIMES.columns)


def test_the_last_versions_are_the_current_calls(spark):
    folder = data_dir("sf0.001")
    last = jobs.call_history(spark, folder).filter("valid_to IS NULL").select(*STOP_TIMES.names)
    current = jobs.current_calls_stream(spark, folder).select(*STOP_TIMES.names)
    assert normalised(map(tuple, last.collect())) == normalised(map(tuple, current.collect()))


def _call(trip, sequence, stop, arrives, departs):
    return trip, arrives, departs, stop, sequence, None, None, None, None


def test_changes_from_xml_files(spark, tmp_root):
    one = "<change><change_id>7</change_id><issued_at>2027-03-01T08:00:00.000001Z</issued_at><action>set</action><trip_id>a &amp;&#10; b</trip_id><stop_id></stop_id><pickup_type>x</pickup_type></change>"
    texts = {"a.xml": f"<changes>{one}{one}</changes>", "cut.xml": f"<changes>{one}<change>", "none.xml": "<changes/>", "empty.xml": "", "bare.xml": " ", "notes.txt": "<"}
    spark.range(1).write.parquet(f"{tmp_root}/in/skipped")
    for name, text in texts.items():
        with open(f"{tmp_root}/in/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    for _ in range(2):
        rows = ingest_change_messages(spark, f"{tmp_root}/in", f"{tmp_root}/lake").collect()
        assert len(rows) == 2 and rows[0] == rows[1]
        r = rows[0]
        assert (r.change_id, r.action, r.trip_id, r.stop_id, r.stop_headsign, r.pickup_type) == (7, "set", "a &\n b", "", None, None)
        assert r.issued_at.astimezone(dt.timezone.utc) == dt.datetime(2027, 3, 1, 8, 0, 0, 1, dt.timezone.utc)
        bad = spark.read.parquet(f"{tmp_root}/lake/malformed_files").select(F.element_at(F.split("file", "/"), -1)).collect()
        assert sorted(b[0] for b in bad) == ["bare.xml", "cut.xml"]


def test_missed_connections_clean_the_calls_once(spark):
    folder = data_dir("sf0.001")
    files = jobs.missed_connections_on_date(spark, folder).inputFiles()
    assert files and not [f for f in files if "/stop_times.parquet" in f]
