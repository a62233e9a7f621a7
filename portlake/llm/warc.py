"""Web archives (WARC files): writing pages to them, and a data source that reads them.

Spark builds the records.  Pages with equal payloads are stored once; the others are
``revisit`` records.  Tasks write the files, and a Python data source reads them.

Each record is a gzip member by itself, which any gzip tool reads.  Its header also tells
its length.  The reader decompresses a record's own headers first, and if a filter on them
rules the record out, it goes on behind the member and never decompresses the payload.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull
from pyspark.sql.types import StructType

from portlake.storage import ship_package

#: Columns of the source that come from record headers, and those headers.
HEADERS = {"record_id": b"warc-record-id", "record_type": b"warc-type", "url": b"warc-target-uri",
           "refers_to": b"warc-refers-to", "payload_digest": b"warc-payload-digest"}
#: ``payload_length`` is the length that the page had, also where a revisit leaves it out.
#: ``problem`` says why a record could not be read, and is NULL for all others.
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length bigint, payload binary, problem string"
_ARROW = pa.schema([(name, pa.string()) for name in HEADERS]
                   + [("payload_length", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
_END = "\r\n"
_ID_PREFIX = "<urn:page:"
#: Bytes of payload after which the reader hands its rows on.
_BATCH_BYTES = 8 << 20
#: Start of a gzip member with an extra field "sl": its length and that of its content.
_MEMBER = "<4s6xH2sHII"
_MEMBER_SIZE = struct.calcsize(_MEMBER)
_MEMBER_START, _LENGTHS = b"\x1f\x8b\x08\x04", b"sl"
_BROKEN = (EOFError, zlib.error, gzip.BadGzipFile)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in base32, the usual form in web archives."""
    digest = F.sha1(data)
    # ten hexadecimal digits are 40 bits, which are eight base32 digits
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html, digest, refers_to) as whole records, without the line breaks after them."""
    is_revisit = F.col("refers_to").isNotNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("html"), F.lit(_END * 2), F.when(is_revisit, "").otherwise(F.col("html")))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit(_ID_PREFIX), "page_id", F.lit(">")),
        "WARC-Date": now,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.concat(F.lit(_ID_PREFIX), "refers_to", F.lit(">")),
        "WARC-Profile": F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]  # concat_ws leaves NULLs out
    return (pages.withColumn("block", block)
            .select(F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(_END * 2), "block").alias("value")))


def write_archives(pages: DataFrame, path: str, shared_from: int = 0,
                   compression: str = "gzip") -> None:
    """Adds archives to the folder ``path``, with a record for each row of ``pages`` (page_id, url, html).

    Of pages with equal html of at least ``shared_from`` bytes, the one with the
    smallest page_id holds it and the others refer to that one.  Pages with a
    shorter html all hold theirs.  A NULL html counts as empty, a NULL url leaves
    the header out.  A repeated row is a further record of the same kind.  A row
    without page_id has no identifier in its record.  Other columns are ignored.
    ``compression`` is ``gzip`` or ``none``.  Executors write the files themselves, so
    ``path`` is on a store that pyarrow reaches.
    """
    pages = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("digest", base32_sha1(F.col("html"))))
    # html itself moves once, by page_id, so that a payload of many pages stays spread out
    digests = pages.filter(F.octet_length("html") >= shared_from).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = (digests.join(first, "digest").filter("page_id > refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    ship_package(pages.sparkSession)
    files = _Files(_uri(path), compression == "gzip")
    records = _records(pages.join(revisits, ["page_id", "digest"], "left"))
    try:
        files.publish([row["file"] for row in records.mapInArrow(files.write, "file string").collect()])
    finally:
        files.clear()


def _packed(record: bytes | pa.Buffer) -> bytes:
    """``record`` as a gzip member that tells its length."""
    data, size = zlib.compress(record, wbits=-zlib.MAX_WBITS), len(record)
    start = struct.pack(_MEMBER, _MEMBER_START, 12, _LENGTHS, 8, _MEMBER_SIZE + len(data) + 8, size)
    return start + data + struct.pack("<II", zlib.crc32(record), size)


def _packed_length(file: io.BufferedReader) -> int:
    """The length of the gzip member that starts here, 0 if it does not tell or there is none."""
    at = file.tell()
    start = file.read(_MEMBER_SIZE)
    file.seek(at)
    if len(start) < _MEMBER_SIZE:
        return 0
    magic, _, field, _, length, _ = struct.unpack(_MEMBER, start)
    return length if (magic, field) == (_MEMBER_START, _LENGTHS) else 0


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


class _Files:
    """Archives of one run, one per task.

    They stay in a folder of this run, which readers ignore, until all tasks are done.
    So what a lost or repeated task leaves behind never counts.
    """

    def __init__(self, path: str, gzipped: bool):
        self.path, self.gzipped = path, gzipped
        self.pending = f"_pending-{uuid.uuid4().hex}"

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/{self.pending}", recursive=True)
        return store, folder, f"{folder}/{self.pending}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes a column of records to a file and returns its name."""
        store, _, pending = self._folders()
        name = f"part-{uuid.uuid4().hex}.warc{'.gz' if self.gzipped else ''}"
        with store.open_output_stream(f"{pending}/{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in batches:
                for value in batch.column(0):
                    record = value.as_buffer().to_pybytes() + 2 * _END.encode()
                    out.write(_packed(record) if self.gzipped else record)
        yield pa.RecordBatch.from_pydict({"file": [name]})

    def publish(self, names: list[str]) -> None:
        store, folder, pending = self._folders()
        for name in names:
            store.move(f"{pending}/{name}", f"{folder}/{name}")

    def clear(self) -> None:
        store, _, pending = self._folders()
        store.delete_dir(pending)


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Reads all archives below a folder, or one archive."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, set | None] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0]
            if name not in HEADERS or len(f.attribute) > 1 or not isinstance(f, EqualTo | In | IsNotNull):
                yield f
                continue
            values = None if isinstance(f, IsNotNull) else {f.value} if isinstance(f, EqualTo) else set(f.value)
            known = self.wanted.get(name)
            self.wanted[name] = values if known is None else known if values is None else known & values

    def partitions(self) -> list[_File]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(path)
        if found.type == fs.FileType.Directory:
            files = store.get_file_info(fs.FileSelector(path, recursive=True))
        else:
            files = [found]
        return [_File(f.path) for f in files if f.type == fs.FileType.File and f.size
                and not any(part.startswith(("_", ".")) for part in f.path[len(path):].split("/"))]

    def _fits(self, row: dict[str, str | None]) -> bool:
        return all(row[name] is not None and (values is None or row[name] in values)
                   for name, values in self.wanted.items())

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            for row in filter(None, self._rows(io.BufferedReader(raw, 1 << 20))):
                rows.append(row)
                size += len(row.get("payload") or b"") + 500
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _problem(self, what: object) -> dict | None:
        # Spark leaves pushed filters to this reader, and a row without headers fits none
        return None if self.wanted else {"problem": str(what)}

    def _rows(self, file: io.BufferedReader) -> Iterator[dict | None]:
        """The records of a file; None for those not wanted."""
        while length := _packed_length(file):
            end = file.tell() + length
            try:
                # no more than the first record is asked for, so an unwanted payload stays packed
                yield next(self._records(gzip.GzipFile(fileobj=_Part(file, length))), None)
            except _BROKEN as error:
                yield self._problem(error)
            file.seek(end)
        try:
            yield from self._records(gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file)
        except _BROKEN as error:
            yield self._problem(error)

    def _records(self, file: BinaryIO) -> Iterator[dict | None]:
        lost = False  # after a bad record, up to the next line that starts one
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                if line.strip() and not lost:
                    lost = True
                    yield self._problem(f"no record starts at this line: {line[:80]!r}")
                continue
            headers = _headers(file)
            row = {name: headers[key].decode(errors="replace") if key in headers else None
                   for name, key in HEADERS.items()}
            length = _number(headers.get(b"content-length"))
            lost = length is None
            if lost:
                row["problem"] = "no valid length"
                yield row if self._fits(row) else None
                continue
            end = file.tell() + length
            if self._fits(row):
                self._read_block(file, headers, row, end)
                yield row
            else:
                yield None
            file.seek(end)

    def _read_block(self, file: BinaryIO, headers: dict[bytes, bytes], row: dict, end: int) -> None:
        """Adds to ``row`` what the block up to ``end`` holds."""
        length = None
        if headers.get(b"content-type", b"").startswith(b"application/http"):
            file.readline()
            length = _number(_headers(file).get(b"content-length"))
        here = max(end - file.tell(), 0)
        row["payload_length"] = here if length is None else length
        if self.with_payload and row["record_type"] != "revisit":
            row["payload"] = file.read(here)
            if len(row["payload"]) < here:
                row["problem"] = "cut off"


class _Part(io.RawIOBase):
    """The next ``length`` bytes of ``file``."""

    def __init__(self, file: BinaryIO, length: int):
        self.file, self.left = file, length

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        data = self.file.read(self.left if size < 0 else min(size, self.left))
        self.left -= len(data)
        return data


def _number(value: bytes | None) -> int | None:
    return int(value) if value and value.isdigit() else None


def _headers(file: BinaryIO) -> dict[bytes, bytes]:
    """Header lines up to an empty one, by lower-case name."""
    found = {}
    while line := file.readline().strip():
        name, _, value = line.partition(b":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payload`` false leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(_uri(self.options["path"]), self.options.get("payload", "true").lower() == "true")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``, plain or gzipped, as rows of ``SCHEMA``.

    Filters by equality or ``isin`` on header columns are applied before a block is
    read.  ``payload`` is NULL for revisits, and for all if it is not asked for.  Missing
    headers are NULL.  Records that can't be read are rows with a ``problem``, and reading
    goes on at the next record.  Executors open the files themselves, so ``path`` is on a
    store that pyarrow reaches (shared folder, HDFS, S3, GCS).
    """
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_id(record_id: str) -> Column:
    """The page_id in a column of record identifiers that :func:`write_archives` made."""
    return F.regexp_extract(record_id, f"^{_ID_PREFIX}(.*)>$", 1)
