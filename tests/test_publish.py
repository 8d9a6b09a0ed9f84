"""Publication: ids, collapsing, failures, refused schema changes, resuming."""

from __future__ import annotations

import pytest
from transitlake.sources.tables import replace_table, write_table


def test_schema_change_refused_then_replaced(spark, tmp_root):
    path = f"{tmp_root}/t"
    write_table(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([("x",)], "a string"), path)
    assert spark.read.parquet(path).collect()[0].a == 1
    replace_table(spark.createDataFrame([("x",)], "a string"), path)
    assert spark.read.parquet(path).collect()[0].a == "x"
