"""Inputs that are ordinary at scale: tables in many files, damaged archives, long fields, many kinds."""

import io
import os
import zipfile

import pytest

from transitlake import jobs
from transitlake.plans.cleaning import normalise
from transitlake.plans.specs import SPECS
from transitlake.sources.archives import land_archives


@pytest.mark.parametrize("parts", [1, 3])
def test_hourly_stream_reads_a_table_of_one_or_many_files(spark, tmp_root, parts):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = jobs.stop_calls_per_hour_stream(spark, source).count()
    spark.read.parquet(f"{source}/stop_times.parquet").repartition(parts).write.parquet(f"{tmp_root}/stop_times.parquet")
    assert jobs.stop_calls_per_hour_stream(spark, tmp_root).count() == expected > 0


def test_a_damaged_archive_does_not_stop_the_others(spark, tmp_root):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("stops.txt", "stop_id,stop_name\r\n" + "1,a\r\n" * 500)
    good = packed.getvalue()
    bad = bytearray(good)
    bad[45:60] = b"\xff" * 15  # Deliberately corrupted for this test.
    rows = spark.createDataFrame([(1, bytes(bad)), (2, good)], "archive_id bigint, content binary")
    assert {r["archive_id"] for r in land_archives(rows, f"{tmp_root}/landing").collect()} == {2}


def test_an_absent_required_column_is_an_error(spark):
    with pytest.raises(ValueError, match="route_id"):
        normalise(spark.createDataFrame([("a",)], "route_short_name string"), SPECS["routes"])
