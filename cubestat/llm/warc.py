"""Write web pages to dictionary-compressed WARC archives and read them back.

Each task writes its pages to one ``.warc.zst`` file in a shared folder: a
Zstandard dictionary built from the task's first records stands in a leading
skippable frame, and every record is a frame of its own, so any record can be
read by its offset.  A page whose payload was archived before is written as a
short ``revisit`` record that refers to the first one.

A task writes under a name of its own and reports it only when the file is
complete, so a task that is repeated after the loss of an executor leaves at
most an unlisted file.
"""

from __future__ import annotations

import datetime
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.operators.relational import join_frequent
from cubestat.session import new_run_dir

#: Payloads of at least this many bytes are archived once.
SHORTEST_SHARED = 100
DICTIONARY_BYTES = 64 << 10
#: Raw bytes of records held back to build the dictionary.
SAMPLE_BYTES = 4 << 20
#: The frame type that WARC readers expect in front, for a dictionary.
SKIPPABLE_MAGIC = 0x184D2A5D
_LEVEL = 3
_READ_BYTES = 1 << 20

INDEX = pa.schema({"file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "page_id": pa.int64()})
RECORDS = pa.schema({
    "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})


def _uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page(uri: str | None) -> int | None:
    return int(uri.rpartition(":")[2]) if uri and not uri.endswith(":") else None


def make_record(page: dict, date: str) -> bytes:
    """One WARC record: headers, then the HTTP headers and, in a response, the payload."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if revisit else http + payload
    # A line break would end the header early.
    url = "".join((page["url"] or "").splitlines())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{_uri(page['page_id'])}>", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {url}"] if page["url"] is not None else []
    head += [f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{_uri(page['refers_to'])}>"]
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS``.  A response's payload is measured and hashed
    anew; a revisit has the length and digest that its headers give."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    out = {"page_id": _page(fields["WARC-Record-ID"].strip("<>")), "url": fields.get("WARC-Target-URI"),
           "record_type": fields["WARC-Type"]}
    if out["record_type"] == "revisit":
        length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
        return out | {"refers_to": _page(fields["WARC-Refers-To"].strip("<>")), "payload_bytes": int(length),
                      "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2]}
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``records``; too few or too small ones serve as
    its raw content instead."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        content = b"".join(records)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if ":/" not in folder:
        return pyarrow.fs.LocalFileSystem(), folder
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _archiver(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((page["page_id"], make_record(page, date)) for batch in batches
                   for part in range(0, len(batch), 100) for page in batch.slice(part, 100).to_pylist())
        held, size = [], 0
        for record in records:
            held.append(record)
            size += len(record[1])
            if size >= SAMPLE_BYTES:
                break
        if not held:
            return
        dictionary = build_dictionary([record for _, record in held])
        content = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_content_size=True)
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        index = []
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(content)) + content)
            for some in (held, records):
                for page_id, record in some:
                    frame = compressor.compress(record)
                    index.append((name, out.tell(), len(frame), page_id))
                    out.write(frame)
                held = []
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index), INDEX)], schema=INDEX)
    return write


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, size = [], 0
                for record in read_archive(system.open_input_stream(f"{path}/{name}", buffer_size=_READ_BYTES)):
                    rows.append(parse_record(record))
                    size += rows[-1]["payload_bytes"]
                    if size > _READ_BYTES or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
    return read


def read_archive(stream: io.IOBase) -> Iterator[bytes]:
    """The records of one archive, with its own dictionary, one at a time."""
    magic, length = struct.unpack("<II", stream.read(8))
    if magic != SKIPPABLE_MAGIC:
        raise ValueError("the archive has no leading dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(stream.read(length)))
    frame, left, parts = decompressor.decompressobj(), b"", []
    while left or (left := stream.read(_READ_BYTES)):
        parts.append(frame.decompress(left))
        left = b""
        if frame.eof:
            yield b"".join(parts)
            frame, left, parts = decompressor.decompressobj(), frame.unused_data, []
    if parts:
        raise ValueError("the archive ends inside a record")


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)


def write_archives(pages: DataFrame, folder: str | None = None) -> tuple[DataFrame, str]:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the index of
    all records (``file``, ``offset``, ``length``, ``page_id``) and the folder,
    by default a new one in the shared storage.

    The payload is the html in UTF-8, nothing where it is null.  Of pages with
    equal payloads of at least ``SHORTEST_SHARED`` bytes, the one with the
    smallest ``page_id`` holds the payload; the others refer to it.  Null ids
    never hold a shared payload unless no other page has it, and rows that
    repeat the smallest id hold it again."""
    spark = pages.sparkSession
    folder = folder or new_run_dir(spark, "warc")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    shared = rows.filter(F.col("size") >= SHORTEST_SHARED).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null")
    marked = join_frequent(rows, shared, "digest", "n", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))) \
        .select("page_id", "url", "html", "digest", "refers_to")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = marked.mapInArrow(_archiver(f"{folder}/archives", date), from_arrow_schema(INDEX))
    written.write.parquet(f"{folder}/index")
    return spark.read.schema(written.schema).parquet(f"{folder}/index"), f"{folder}/archives"


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives that ``index`` lists: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (hex
    SHA-256) and the ``payload``, null in a revisit.  Each archive is read by a
    task of its own."""
    files = index.select("file").distinct()
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(_reader(folder), from_arrow_schema(RECORDS))
