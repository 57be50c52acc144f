"""Web archives (WARC) with one gzip member for each record, and an index of where each lies.

Archives often come as one gzip stream for the whole file, in which no record
can be read without inflating all before it. ``normalise_archives`` inflates
such a stream once, writes every record again as a member of its own, and
writes beside the archives an index with each record's offset and length, from
which any record can be read alone.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.session import fresh_dir

LEAST_BYTES = 1000  # shorter payloads are stored again each time
INDEX = "archive string, offset long, length long, record_type string, record_id string"
RECORDS = "record_type string, record_id string, refers_to string, target_uri string, payload binary, payload_bytes long, payload_digest string"
_LINE_END, _RECORD_END = "\r\n", "\r\n\r\n"


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _headers(first: str, fields: dict[str, Column]) -> Column:
    """A block of header lines; a field without a value is left out."""
    return F.concat(F.lit(first + _LINE_END), *[F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit(_LINE_END)), F.lit("")) for k, v in fields.items()], F.lit(_LINE_END))


def warc_records(pages: DataFrame, captured: dt.datetime) -> DataFrame:
    """One column ``record``: the WARC record of each row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``LEAST_BYTES``, the one with the
    largest page_id becomes a response; the others become revisits of it,
    which hold the payload's HTTP headers only. A null html is an empty
    payload. Repeated rows each give a record. A page without page_id gives a
    response that nothing refers to. Other columns are not read.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html, 256).alias("content"))
    # One small row for each payload that repeats, so the pages are joined to few.
    repeated = rows.where(F.col("size") >= LEAST_BYTES).groupBy("content").agg(F.max("page_id").alias("first"), F.count("page_id").alias("pages")).where("pages > 1")
    rows = rows.join(repeated.select("content", "first"), "content", "left")
    revisit = F.col("first") > F.col("page_id")  # null where either is
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.col("size").cast("string")})
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = _headers("WARC/1.1", {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(_page_urn(F.col("page_id")), F.concat(F.lit("<urn:sha256:"), "content", F.lit(">"))),
        "WARC-Date": F.lit(captured.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("html")),
        "WARC-Refers-To": F.when(revisit, _page_urn(F.col("first"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    })
    return rows.withColumn("block", block).select(F.concat(head, "block").alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write ``records`` as gzip files, each one stream, to ``folder``, which must be new."""
    records.write.option("lineSep", _RECORD_END).option("compression", "gzip").text(folder)


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next header block, as it is and as fields by lower-case name; None at the end."""
    lines = []
    while line := stream.readline():
        lines.append(line)
        if not line.strip():
            if len(lines) > 1:
                break
            lines.clear()  # blank lines before a record
    if not lines:
        return None
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def archive_records(stream: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Header bytes, header fields and block of each record of an inflated archive."""
    while head := read_header(stream):
        raw, fields = head
        if not raw.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"not a WARC record: {raw[:80]!r}")
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        yield raw, fields, block


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite every gzip archive in ``source`` with one member a record, into ``target``, which must be new.

    The archives lie in ``target/archives`` and their index, a table of
    ``INDEX`` columns, in ``target/index``. A task that runs again writes
    another file; only files of finished tasks are in the index. Each stream
    is read piece by piece, so memory holds one record, not a file.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = posixpath.basename(path).partition(".")[0]
                yield from _rewrite(path, f"{target}/archives/{name}-{uuid.uuid4().hex[:8]}.warc.gz")

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(rewrite, INDEX).write.parquet(f"{target}/index")


def _rewrite(path: str, archive: str) -> Iterator[pa.RecordBatch]:
    (system, place), (out_system, out_place) = FileSystem.from_uri(path), FileSystem.from_uri(archive)
    out_system.create_dir(posixpath.dirname(out_place))
    names, rows, offset = [c.split()[0] for c in INDEX.split(", ")], [], 0
    with system.open_input_stream(place, compression=None) as packed, gzip.open(packed) as stream, out_system.open_output_stream(out_place, compression=None) as out:
        for raw, fields, block in archive_records(stream):
            member = gzip.compress(raw + block + _RECORD_END.encode(), 6, mtime=0)
            out.write(member)
            rows.append((archive, offset, len(member), fields.get("warc-type"), fields.get("warc-record-id")))
            offset += len(member)
            if len(rows) == 10_000:
                yield _table(rows, names)
                rows = []
    if rows:
        yield _table(rows, names)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema([(n, pa.int64() if n in ("offset", "length") else pa.string()) for n in names]))


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` point to, with ``RECORDS`` columns.

    Only the members of those records are read. ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hex) of a response come from the payload read;
    a revisit has none, so they come from its headers. Without ``payloads``
    the column stays null.
    """
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in (c.split()[0] for c in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if archive != opened:
                    if stream:
                        stream.close()
                    system, place = FileSystem.from_uri(archive)
                    opened, stream = archive, system.open_input_file(place)
                stream.seek(offset)
                row = _record(gzip.decompress(stream.read(length)))
                if not payloads:
                    row["payload"] = None
                rows.append(row)
                held += len(row["payload"] or b"")
                if held > 16_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)
        if stream:
            stream.close()

    return index.select("archive", "offset", "length").mapInArrow(read, RECORDS)


def _record(member: bytes) -> dict:
    _, fields, block = next(archive_records(io.BytesIO(member)))
    rest, http = io.BytesIO(block), {}
    if fields.get("content-type", "").startswith("application/http"):
        http = (read_header(rest) or (b"", http))[1]
    row = {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri")}
    if row["record_type"] == "revisit":
        return row | {"payload": None, "payload_bytes": int(http.get("content-length", 0)), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
    payload = rest.read()
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, normalise these, and read from them each page's record type, size and digest."""
    folder, pages = fresh_dir(spark, "web-archives"), spark.read.parquet(f"{tables_dir}/pages.parquet")
    write_archives(warc_records(pages, dt.datetime.now(dt.timezone.utc)), f"{folder}/streams")
    normalise_archives(spark, f"{folder}/streams", f"{folder}/normal")
    records = read_archives(spark.read.schema(INDEX).parquet(f"{folder}/normal/index"), payloads=False)
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
