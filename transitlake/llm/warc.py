"""Web archives that are read through an index.

Writing gives every record a place in the index: its file, offset, length, URL
and payload digest. Reading selects records in the index, sorts them by place,
and fetches neighbours with one read each.
"""

from __future__ import annotations

import base64
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: A file is closed beyond this size; ranges are joined across gaps up to GAP into reads up to SPAN.
FILE_BYTES, GAP, SPAN = 256 << 20, 64 << 10, 4 << 20
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _open(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _record(page_id, url, payload: bytes, digest: str, refers_to, captured: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.0", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as compressed WARC files under ``folder`` and return their stored index.

    Of equal payloads of at least ``least_revisit`` bytes, that of the smallest
    page_id is a response and the others refer to it. A null html is an empty
    payload. ``folder`` must be reachable from all executors. A task that is run
    again writes a new file; the index only names files of tasks that ended well.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", html.alias("payload")).withColumn("sha1", F.sha1("payload"))
    repeated = records.where(F.octet_length("payload") >= least_revisit).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    ready = records.join(repeated, "sha1", "left").select("page_id", "url", "payload", "sha1", F.when(F.col("page_id").eqNullSafe(F.col("first_id")), None).otherwise(F.col("first_id")).alias("refers_to"))
    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def run(batches):
        store, root = _open(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        out = None
        for batch in batches:
            index = []
            for page_id, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at > FILE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{root}/archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = packer.compress(_record(page_id, url, payload, digest, refers_to, captured)) + packer.flush()
                out.write(data)
                index.append((page_id, url, digest, name, at, len(data)))
                at += len(data)
            yield _batch(index, schema)
        if out:
            out.close()

    ready.mapInArrow(run, StructType.fromDDL(INDEX)).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def spans(places: list[tuple[str, int, int]]) -> list[tuple[str, int, int, int]]:
    """Join sorted (file, offset, length) into reads (file, offset, length, number of records)."""
    out: list[list] = []
    for file, offset, length in places:
        last = out[-1] if out else None
        if last and last[0] == file and 0 <= offset - last[1] - last[2] <= GAP and offset + length - last[1] <= SPAN:
            last[2], last[3] = offset + length - last[1], last[3] + 1
        else:
            out.append([file, offset, length, 1])
    return [tuple(s) for s in out]


def _parse(data: bytes) -> tuple:
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    page, refers = (fields.get(n, "")[10:-1] for n in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = fields["WARC-Type"]
    target = fields.get("WARC-Target-URI")
    body = payload if kind == "response" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return int(page) if page else None, target, body, size, digest, kind, int(refers) if refers else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all or part of an archive's index) names; the payload of a revisit is null."""
    places = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def run(batches):
        store, _ = _open(folder)
        for batch in batches:
            ordered = list(zip(*(c.to_pylist() for c in batch.columns)))
            done = 0
            for file, offset, length, n in spans(ordered):
                with store.open_input_file(file) as f:
                    data = f.read_at(length, offset)
                part = ordered[done : done + n]
                done += n
                yield _batch([_parse(data[o - offset : o - offset + size]) for _, o, size in part], schema)

    return places.mapInArrow(run, StructType.fromDDL(RECORD))
