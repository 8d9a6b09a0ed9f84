"""Run a function over whole texts in Arrow batches, one output row per input row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.session import new_run_dir


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list], dict]], fields: str, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row, followed by columns computed from its text.

    ``make`` is called once per task and returns a function from a list of
    texts (None where null) to a dict of equally long columns, in the order of
    the DDL string ``fields``. No row moves between partitions.
    """
    added = StructType.fromDDL(fields)
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("__text"))
    schema = StructType([f for f in chosen.schema.fields if f.name != "__text"] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            # Small slices keep few decoded texts in a worker's memory at once.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = compute(part.column(len(keep)).to_pylist())
                columns = part.columns[: len(keep)] + [pa.array(made[f.name], type=t) for f, t in zip(added.fields, types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return chosen.mapInArrow(run, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result under the shared working folder and read it back, so that a lost executor costs no recomputation."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
