"""Read timetable changes delivered as XML files.

A file holds one ``changes`` element with a ``change`` element per message and a
child per column. Files are parsed in parallel, each in one task and element by
element. Whether a file is complete is only known at its end, so a file is read
through once before any of its messages counts.
"""

from __future__ import annotations

import io
import sys
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import write_table

# Executors need not have this package: the parser travels with its task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = {
    "change_id": "bigint", "issued_at": "timestamp", "received_at": "timestamp", "action": "string", "trip_id": "string",
    "arrival_time": "string", "departure_time": "string", "stop_id": "string", "stop_sequence": "string",
    "stop_headsign": "string", "pickup_type": "int", "drop_off_type": "int", "shape_dist_traveled": "double",
}
ROWS = 10_000


def _messages(content: bytes):
    """The children of each ``change`` element as text; raises ``ParseError`` where the file is malformed."""
    parser = ElementTree.iterparse(io.BytesIO(content), events=("start", "end"))
    _, root = next(parser)
    for event, element in parser:
        if event == "end" and element.tag == "change":
            yield {child.tag: child.text or "" for child in element}
            root.clear()


def _parsed(batches):
    schema = pa.schema([(c, pa.string()) for c in ("file", "error", *COLUMNS)])
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
            try:
                for _ in _messages(content):
                    pass
            except ElementTree.ParseError as e:
                yield pa.RecordBatch.from_pylist([{"file": path, "error": str(e)}], schema)
                continue
            rows = ({"file": path, **message} for message in _messages(content))
            while some := list(islice(rows, ROWS)):
                yield pa.RecordBatch.from_pylist(some, schema)


def ingest_change_messages(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Replace ``<root>/stop_time_changes`` with the messages of all well-formed files in ``folder``.

    A malformed file gives no rows; ``<root>/malformed_files`` lists it with the
    parser's error. Files without a single byte are passed over. A column without an element, or with text that doesn't fit its
    type, is NULL. Repeated messages are kept. Returns the stored table.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").load(folder).select("path", "content")
    text = ", ".join(f"{c} string" for c in ("file", "error", *COLUMNS))
    write_table(files.mapInArrow(_parsed, text), f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    write_table(parsed.filter(F.col("error").isNotNull()).select("file", "error"), f"{root}/malformed_files")
    messages = parsed.filter(F.col("error").isNull()).select(*[F.col(c).try_cast(t).alias(c) for c, t in COLUMNS.items()])
    write_table(messages, f"{root}/stop_time_changes")
    return spark.read.parquet(f"{root}/stop_time_changes")
