"""WARC archives of pages, and their records as a table of chunks.

Archives are gzip files with one member per record. Writing and reading pass a payload on in
chunks of `CHUNK_BYTES`, with running lengths and SHA-1 digests, so that no step holds a
second copy of an oversized record.
"""

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import shared_folder, written

CHUNK_BYTES = 1 << 20
#: An archive is closed, and the next one begun, beyond this size.
ARCHIVE_BYTES = 1 << 30

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(state) -> str:
    return b32encode(state.digest()).decode()


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add `refers_to`: the smallest page_id with the same payload, or NULL where that is the row's own.

    Payloads below `min_bytes` never refer to another page. A NULL page_id comes after all
    others; rows that repeat the smallest page_id all stay responses.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("payload_sha1", F.sha1("html"))
    repeated = (
        pages.where(F.octet_length("html") >= min_bytes)
        .groupBy("payload_sha1")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    # Written first, so that the join can split the rows of a very common payload over tasks.
    joined = pages.join(written(repeated, "repeated-payloads"), "payload_sha1", "left")
    other = ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return joined.select("page_id", "url", "html", F.when(other, F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, captured_at: datetime | None = None) -> DataFrame:
    """Write a record for each row of `mark_revisits` and return the archives: path, records.

    A revisit keeps the digest and length of its payload, not the payload. Each attempt of a
    task writes files of its own, and only those of the successful attempt are returned.
    Control characters and spaces in a url are percent-encoded; a NULL url is left out.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, records = None, "", 0
        for batch in batches:
            columns = (batch.column(x) for x in ("page_id", "url", "html", "refers_to"))
            for page_id, url, html, refers_to in zip(*columns):
                if out is None:
                    name = f"{root}/pages-{uuid4().hex}.warc.gz"
                    out, records = system.open_output_stream(name, compression=None), 0
                payload = memoryview(html.as_buffer() or b"")
                for part in _record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date):
                    out.write(part)
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield _archive_row(name, records)
        if out is not None:
            out.close()
            yield _archive_row(name, records)

    return written(pages.mapInArrow(run, "path string, records bigint"), "archives")


def _archive_row(name: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["path", "records"])


def _record(page_id: int | None, url: str | None, payload: memoryview, refers_to: int | None, date: str) -> Iterator[bytes]:
    """One gzip member, in parts."""
    chunks = range(0, len(payload), CHUNK_BYTES)
    state = sha1()
    for at in chunks:
        state.update(payload[at : at + CHUNK_BYTES])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(state)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _IDENTICAL}
    member = zlib.compressobj(1, wbits=31)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    yield member.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http)
    for at in () if revisit else chunks:
        yield member.compress(payload[at : at + CHUNK_BYTES])
    yield member.compress(b"\r\n\r\n") + member.flush()


CHUNK_SCHEMA = (
    "archive string, record_no bigint, page_id bigint, url string, record_type string, refers_to bigint, "
    "declared_digest string, chunk_no int, is_last boolean, payload_bytes bigint, payload_digest string, content binary"
)


def read_chunks(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """The records of the archives as rows of at most `CHUNK_BYTES` of payload each.

    (archive, record_no) names a record, chunk_no its chunk from 0. payload_bytes and
    payload_digest (bare base32 SHA-1) cover the payload up to and with the chunk; the row
    with is_last covers it all. A revisit has one chunk, without content, and the digest and length
    of the payload that it repeats. An empty payload has one empty chunk. A record that ends early, or whose
    payload differs from its declared digest, raises an error.
    """

    schema = pa.schema(
        [("archive", pa.string()), ("record_no", pa.int64()), ("page_id", pa.int64()), ("url", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("declared_digest", pa.string())]
        + [("chunk_no", pa.int32()), ("is_last", pa.bool_()), ("payload_bytes", pa.int64())]
        + [("payload_digest", pa.string()), ("content", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in _archive_chunks(path, folder_of(path), with_content):
                    rows.append(row)
                    held += 200 + len(row[-1] or b"")
                    if held >= 8 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    def folder_of(path: str) -> pyarrow.fs.FileSystem:
        return _file_system(path)[0]

    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(run, CHUNK_SCHEMA)


def _page_id(urn: str | None) -> int | None:
    found = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(found) if found else None


def _fields(file: gzip.GzipFile) -> dict[str, str]:
    """Header lines up to the empty one."""
    found = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name] = value.strip()
    return found


def _archive_chunks(path: str, system: pyarrow.fs.FileSystem, with_content: bool) -> Iterator[tuple]:
    with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
        record_no = 0
        while file.readline():  # the version line
            fields = _fields(file)
            file.readline()  # the HTTP status
            http = _fields(file)
            declared = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            about = (path, record_no, _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"))
            about += (fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")), declared)
            size = int(http["Content-Length"])
            if fields["WARC-Type"] == "revisit":
                yield (*about, 0, True, size, declared, None)
            else:
                state, done, chunk_no = sha1(), 0, 0
                while done < size or not chunk_no:
                    chunk = file.read(min(CHUNK_BYTES, size - done))
                    state.update(chunk)
                    done += len(chunk)
                    if not chunk and size or done == size and _digest(state) != declared:
                        raise ValueError(f"record {record_no} of {path} is damaged")
                    yield (*about, chunk_no, done == size, done, _digest(state), chunk if with_content else None)
                    chunk_no += 1
            file.read(4)
            record_no += 1


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to archives, read them back and describe each page's record.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to, url. `folder`
    defaults to a new one on shared storage.
    """
    folder = folder or shared_folder(pages.sparkSession, "warc")
    chunks = read_chunks(write_archives(mark_revisits(pages), folder), with_content=False)
    return chunks.where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
