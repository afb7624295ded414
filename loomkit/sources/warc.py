"""Gzipped WARC archives as a Spark data source: one row per record, one input partition per file.

``spark.read.format("warc").load(path)`` (after ``register_warc_source``) reads every ``*.warc.gz``
or ``*.warc`` file under ``path``; ``archive`` is the file's place below it. Each task streams one archive through a gzip decoder (members
are concatenated, as WARC writers produce them) and frames records by their ``Content-Length``,
so a record never has to be held with its neighbours and a whole archive never sits in one row.

A record is valid when it starts with a ``WARC/`` version line, has a ``Content-Length`` and a
complete block. Text before a version line is skipped up to the next one; a truncated record
ends the file, keeping the records before it. An HTTP block (one starting with a status or request
line) is split into ``http_head`` (status line and header lines, each ending in CRLF) and
``body``; any other block is all ``body``. Bodies decode with the charset their HTTP head
declares, else as UTF-8, with undecodable bytes replaced.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
import sys
import zlib
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Ship this module's code with the reader, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WARC_SCHEMA = (
    "archive string, offset bigint, record_id string, warc_type string, target_uri string, "
    "warc_date timestamp, http_head string, body string"
)
ARCHIVE_SUFFIXES = (".warc.gz", ".warc")
_HTTP_FIRST_LINE = re.compile(rb"(HTTP/\d+(\.\d+)? \d{3}|\S+ \S+ HTTP/\d+(\.\d+)?\r?$)")
_CHARSET = re.compile(rb"charset=[\"']?([A-Za-z0-9._:-]+)", re.IGNORECASE)


def filesystem_of(path: str):
    """The Arrow file system of a path as Spark writes it (``/x``, ``file:/x``, ``hdfs://host/x``), and the path on it."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path)


def list_archives(path: str) -> list[str]:
    """Archive files at ``path`` (a file or a folder searched recursively), in name order."""
    from pyarrow import fs

    filesystem, root = filesystem_of(path)
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.File:
        return [path]
    selector = fs.FileSelector(root, recursive=True)
    names = [f.path for f in filesystem.get_file_info(selector) if f.type == fs.FileType.File]
    prefix = path[: len(path) - len(root)] if path.endswith(root) else ""
    return sorted(prefix + n for n in names if n.endswith(ARCHIVE_SUFFIXES))


def _parse_date(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    try:
        stamp = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    return stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)


def _decode_body(data: bytes, head: bytes | None) -> str:
    charset = "utf-8"
    if head:
        for line in head.split(b"\r\n"):
            if line.lower().startswith(b"content-type:"):
                found = _CHARSET.search(line)
                if found:
                    charset = found.group(1).decode("ascii")
    try:
        return data.decode(charset, errors="replace")
    except LookupError:
        return data.decode("utf-8", errors="replace")


def split_block(block: bytes) -> tuple[bytes | None, bytes]:
    """Split an HTTP block at the blank line after its head; a non-HTTP block has no head."""
    if not _HTTP_FIRST_LINE.match(block.split(b"\n", 1)[0]):
        return None, block
    end = block.find(b"\r\n\r\n")
    if end < 0:
        return block, b""
    return block[: end + 2], block[end + 4 :]


def read_records(stream, archive: str) -> Iterator[tuple]:
    """Rows of one archive's decompressed byte stream, in file order."""
    offset = 0
    while True:
        line = stream.readline()
        if not line:
            return
        start = offset
        offset += len(line)
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        while True:
            hline = stream.readline()
            if not hline:
                return
            offset += len(hline)
            if hline in (b"\r\n", b"\n"):
                break
            name, sep, value = hline.decode("utf-8", errors="replace").partition(":")
            if sep:
                headers[name.strip().lower()] = value.strip()
        try:
            length = int(headers.get("content-length", ""))
        except ValueError:
            continue
        if length < 0:
            continue
        block = stream.read(length)
        offset += len(block)
        if len(block) < length:
            return
        head, body = split_block(block)
        warc_type = headers.get("warc-type")
        yield (
            archive,
            start,
            headers.get("warc-record-id"),
            warc_type,
            headers.get("warc-target-uri"),
            _parse_date(headers.get("warc-date")),
            head.decode("utf-8", errors="replace") if head is not None else None,
            _decode_body(body, head) if body or warc_type not in ("request", "revisit") else None,
        )


class _ArchivePartition(InputPartition):
    def __init__(self, path: str, name: str):
        super().__init__(path)
        self.path = path
        self.name = name


class _WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        root = self.path.rstrip("/")
        return [_ArchivePartition(p, p.removeprefix(root).lstrip("/") or p.rpartition("/")[2]) for p in list_archives(root)]

    def read(self, partition):
        if partition is None:  # a folder without archives
            return
        filesystem, local = filesystem_of(partition.path)
        with filesystem.open_input_stream(local, compression=None) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            try:
                yield from read_records(stream, partition.name)
            except (EOFError, gzip.BadGzipFile, zlib.error):
                # A cut-off gzip member ends the archive; the complete records before it stay.
                return


class WarcDataSource(DataSource):
    """``format("warc")``: records of gzipped WARC archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return WARC_SCHEMA

    def reader(self, schema):
        return _WarcReader(self.options["path"])


def register_warc_source(spark: SparkSession) -> None:
    spark.dataSource.register(WarcDataSource)


def read_warc(spark: SparkSession, path: str):
    """Records of the WARC archives at ``path``, one input partition per archive file."""
    register_warc_source(spark)
    return spark.read.format("warc").load(path)
