"""An index of crawl archives: who was captured when, in which file, and where it repeats.

Writing an archive is Spark's own text writer with one record per row, so it reaches every file
system that Spark does and survives lost executors. Reading streams each archive once and keeps a
small entry per record; payloads are hashed in pieces and never held whole.

The entries of one archive, sorted, are a run. Runs are merged outside memory: their entries are
dealt into key ranges of bounded size, and a loser tree merges the slices of all runs that fall in
a range. The ranges follow each other, so the result is one history ordered by URL key and capture
time. A range is bounded by the whole order, ties included, so even one URL with most of the
captures is spread over many ranges.

Defined cases: a NULL page body is an empty payload; a NULL URL has an empty key and sorts first; a
NULL id leaves the record without one; captures that share an id and payload are all responses; empty
tables give empty archives and an empty index; other columns are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import scratch_path, stage_table
from loomkit.sources.warc import filesystem_of

ENTRY = "record_id string, url string, url_key string, captured_at string, payload_bytes long, payload_digest string, archive string, offset long"
ORDER = ("url_key", "captured_at", "record_id", "archive", "offset")
ROWS_PER_RANGE = 100_000
PIECE = 1 << 20


def write_archives(spark: SparkSession, pages: DataFrame, record_id: Column, url: Column, html: Column, path: str | None = None) -> str:
    """Write one response record per row of ``pages`` as gzipped WARC archives; returns the folder."""
    path = path or scratch_path(spark, "archives")
    one_line = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    payload = F.coalesce(html, F.lit(""))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload), F.lit("\r\n\r\n"))
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1\r\nWARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), one_line),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(head) + F.octet_length(payload)),
    )
    record = F.concat(fields, F.lit("\r\n\r\n"), head, payload)
    # Two line ends close a record, which makes them the separator of rows.
    pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    return path


def url_key(url: str | None) -> str:
    """Sort-friendly form: host labels reversed, lower case, without scheme, port or 'www'."""
    rest = (url or "").partition("://")[2] or (url or "")
    cut = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    labels = rest[:cut].rpartition("@")[2].partition(":")[0].lower().split(".")
    return ",".join(reversed(labels[labels[0] == "www" :])) + ")" + rest[cut:].partition("#")[0] if rest else ""


def read_entries(stream, archive: str) -> Iterator[tuple]:
    """An ``ENTRY`` for each response of one archive; a cut-off record ends it."""
    offset = 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            offset += len(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        offset += len(line)
        length = fields.get("content-length", "")
        if not length.isdigit():
            continue
        left, kind = int(length), fields.get("content-type", "")
        offset += left
        while kind.startswith("application/http") and left > 0 and (line := stream.readline(left)):
            left -= len(line)
            if not line.strip():
                break
        size, digest = left, hashlib.sha1()
        while left > 0 and (piece := stream.read(min(left, PIECE))):
            digest.update(piece)
            left -= len(piece)
        if left > 0:
            return
        if fields.get("warc-type") == "response":
            url, name = fields.get("warc-target-uri"), fields.get("warc-record-id")
            sha1 = base64.b32encode(digest.digest()).decode()
            yield name and name.strip("<>"), url, url_key(url), fields.get("warc-date", ""), size, sha1, archive, start


def whole_entries(stream, archive: str) -> Iterator[tuple]:
    """The entries of an archive up to where its compressed data is cut off or damaged."""
    try:
        yield from read_entries(stream, archive)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The entries of all archives below ``path``, sorted within each archive: one run per archive."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["path"]:
                files, local = filesystem_of(archive)
                with files.open_input_stream(local, compression=None) as raw:
                    rows = list(whole_entries(gzip.GzipFile(fileobj=raw) if archive.endswith(".gz") else raw, archive))
                yield pd.DataFrame(rows, columns=[part.split()[0] for part in ENTRY.split(", ")])

    return files.mapInPandas(entries, ENTRY).sortWithinPartitions("archive", *ORDER)


def mark_revisits(runs: DataFrame, number: Column, least_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``refers_to`` to ``runs``.

    Of the captures with one payload of at least ``least_bytes``, the one with the smallest
    ``number`` is the response and the others revisit it; smaller payloads are all responses.
    """
    numbered = stage_table(runs.withColumn("number", number), "capture-runs")
    large = numbered.where(F.col("payload_bytes") >= least_bytes)
    first = stage_table(large.groupBy("payload_digest").agg(F.min("number").alias("first")), "first-captures")
    again = (F.col("payload_bytes") >= least_bytes) & ~F.col("number").eqNullSafe(F.col("first")) & F.col("first").isNotNull()
    return numbered.join(first, "payload_digest", "left").select(
        *runs.columns, F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to")
    )


def loser_tree_merge(runs: list[list]) -> Iterator:
    """Merge sorted lists. Inner nodes hold the loser of their match, so each step replays one path."""
    count = len(runs)
    if not count:
        return
    heads = [iter(run) for run in runs]
    done = object()
    front = [next(head, done) for head in heads]

    def beats(a: int, b: int) -> bool:
        return front[b] is done or front[a] is not done and front[a] <= front[b]

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    while front[winner] is not done:
        yield front[winner]
        front[winner] = next(heads[winner], done)
        node = (winner + count) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def sorted_runs(entries: DataFrame) -> DataFrame:
    """``entries`` with those of each archive together and in order: the runs to merge."""
    return entries.repartition("archive").sortWithinPartitions("archive", *ORDER)


def merge_runs(runs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """All entries of ``runs`` in one order by URL key and capture time."""
    runs = stage_table(sorted_runs(runs), "marked-runs")
    ranges = max(runs.sparkSession.sparkContext.defaultParallelism, math.ceil(runs.count() / rows_per_range))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, slices, last, seen = [], [], {}, 0
        for batch in batches:
            held.append(batch)
            for key in zip(*[[value or "" if name != "offset" else value for value in batch[name].to_pylist()] for name in ORDER], strict=True):
                # An archive's entries arrive in ascending stretches; each one is a run to merge.
                own = last.get(key[3])
                if own is None or own[-1][0] > key:
                    own = last[key[3]] = []
                    slices.append(own)
                own.append((key, seen))
                seen += 1
        if held:
            yield from pa.Table.from_batches(held).take([at for _, at in loser_tree_merge(slices)]).to_batches()

    return runs.repartitionByRange(ranges, *ORDER).mapInArrow(merge, runs.schema)
