"""Landing and ingesting feed archives built here, including broken ones."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from tests.support import data_dir
from transitlake import jobs
from transitlake.plans.specs import FEED_TABLES
from transitlake.sources.archives import duplicate_archive_deliveries, land_feed_archives

ARCHIVES = "archive_id bigint, path string, received_at timestamp, content binary"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _feed(extra: dict[str, bytes] | None = None, drop: str | None = None) -> dict[str, bytes]:
    files = {f"{t}.txt": b"a,b\r\n1,2\r\n" for t in FEED_TABLES}
    files["stops.txt"] = (
        b'\xef\xbb\xbfstop_id,stop_name,stop_lat,stop_lon\r\n'
        b'1,"Liege ""Oud"", perron",50.1,4.2\r\n'
        b'2,short\r\n'
        b'3,x,1,2,extra\r\n'
        b'4,,50.0,4.0\n'
    )
    if drop:
        files.pop(f"{drop}.txt")
    files.update(extra or {})
    return files


def _archives(spark, rows):
    t = dt.datetime(2027, 1, 1)
    return spark.createDataFrame([(i, f"landing/{i}.zip", t, c) for i, c in rows], ARCHIVES)


def test_landing_skips_nested_and_unreadable(spark, tmp_root):
    good = _zip({"stops.txt": b"x", "X.TXT": b"yy", "notes.md": b"z", "sub/a.txt": b"q", "../b.txt": b"r"})
    broken = good[: len(good) // 2]
    landed = land_feed_archives(spark, _archives(spark, [(1, good), (2, broken), (3, good)]), tmp_root)
    got = sorted((r.archive_id, r.member, r.bytes) for r in landed.collect())
    assert got == [(1, "X.TXT", 2), (1, "stops.txt", 1), (3, "X.TXT", 2), (3, "stops.txt", 1)]
    with open(f"{tmp_root}/1/X.TXT", "rb") as f:
        assert f.read() == b"yy"


def test_duplicate_deliveries(spark):
    a, b = _zip({"stops.txt": b"1"}), _zip({"stops.txt": b"2"})
    t0 = dt.datetime(2027, 1, 1)
    rows = [(1, "p1", t0 + dt.timedelta(days=2), a), (2, "p2", t0, a), (3, "p3", t0, b), (4, "p4", t0, a),
            (5, "p5", t0, b"truncated")]
    df = spark.createDataFrame(rows, ARCHIVES)
    got = sorted((r.archive_id, r.first_archive_id) for r in duplicate_archive_deliveries(df).collect())
    assert got == [(1, 2), (4, 2)]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_refresh_counts_are_consistent(spark, scale):
    ingest = {(r.archive_id, r.table_name): r for r in jobs.ingest_feed_raw(spark, data_dir(scale)).collect()}
    refresh = jobs.refresh_feed(spark, data_dir(scale)).collect()
    assert refresh
    for r in refresh:
        assert ingest[(r.archive_id, r.table_name)].status == "ok"
        assert r.raw_rows == ingest[(r.archive_id, r.table_name)].rows
        assert 0 <= r.documents <= r.clean_rows <= r.raw_rows
