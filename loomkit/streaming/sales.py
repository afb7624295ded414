"""Structured Streaming jobs over the sale feed.

Every job reads lines as an unbounded stream, writes to a sink that batch queries can read, and
keeps its progress in a checkpoint folder, so a stopped job resumes where it left off with no
lost or repeated rows. The parsers and the alert join are the batch operators of
``operators.sales``, applied unchanged to the stream.

- ``capture_sales``: parsed sales appended to a Parquet table (file sink, exactly once).
- ``land_raw_feed``: raw lines appended to a table partitioned by UTC receive date.
- ``watch_bargains``: live listings checked per micro-batch against a frozen baseline; alerts
  are written per batch, replacing that batch's output if it is replayed.
- ``quarantine_lines``: lines that are no sale messages, appended unchanged to a table of their own.
- ``keep_batches``: raw lines kept batch by batch, so a batch that is delivered again is kept once.
- ``append_rows`` and ``reduce_batches``: rows of any stream, or what a function makes of each batch.
- ``price_candles``: hourly prices per combination, by SQL over the named stream of sales.
- ``running_baseline``: per-combination counts and price sums kept in the state store, every
  changed group written per batch; ``latest_baseline`` reads the current state back.

``stop_after`` runs any of them for a given time or until it is interrupted.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loomkit.functions.sales import utc_date
from loomkit.operators import sales as ops
from loomkit.operators.tabular import register_views

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def feed_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The feed as an unbounded stream of rows.

    ``fmt`` is a file format (Parquet by default, new files in ``path`` are picked up as they
    land) or ``socket``/``text``, which give a single ``value`` column of lines.
    """
    reader = spark.readStream.format(fmt)
    if fmt not in ("socket", "text", "rate"):
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if fmt != "socket" else reader.load()


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_bounded(query: StreamingQuery, duration_s: float | None = None) -> StreamingQuery:
    """Wait for the query to finish, or stop it after ``duration_s`` seconds; re-raise failures."""
    if duration_s is None:
        query.awaitTermination()
    else:
        if not query.awaitTermination(duration_s):
            query.stop()
    failure = query.exception()
    if failure is not None:
        raise failure
    return query


def stop_after(queries: Sequence[StreamingQuery], seconds: float | None = None) -> None:
    """Run ``queries`` until they finish, ``seconds`` are over or the process is interrupted; re-raise failures."""
    end = None if seconds is None else time.monotonic() + seconds
    try:
        for query in queries:
            run_bounded(query, None if end is None else max(0.1, end - time.monotonic()))
    except KeyboardInterrupt:
        pass
    finally:
        for query in queries:
            query.stop()


def capture_sales(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append parsed sales ``(msg_id, received_at, material, item, price)`` to a Parquet table."""
    parsed = ops.parse_sales(stream, keep=("msg_id", "received_at"))
    writer = parsed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", sink), available_now, processing_time)


def land_raw_feed(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append raw lines, unchanged, to a Parquet table partitioned by ``received_date`` (UTC)."""
    rows = stream.select("msg_id", "feed", "received_at", "value", utc_date(F.col("received_at")).alias("received_date"))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("received_date")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return _start(writer, available_now, processing_time)


def quarantine_lines(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the lines that are not well-formed sale messages, unchanged, to a Parquet table."""
    rows = ops.unparsed(stream.select("msg_id", "feed", "received_at", "value"))
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", sink), available_now, processing_time)


def _write_batches(sink: str) -> Callable[[DataFrame, int], None]:
    """A batch writer with one folder per batch, which a repeated delivery replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def keep_batches(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    kept: Callable[[DataFrame, int], None],
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep every batch of ``stream`` once; ``kept`` is called after each delivery has been written.

    A batch counts as done only after ``kept`` returns. If it fails, a restart from the same
    checkpoint delivers the batch again with the same number and rows.
    """
    write = _write_batches(sink)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        kept(batch, batch_id)

    return _start(stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint), available_now, processing_time)


def append_rows(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append the rows of a stream to a Parquet table, each exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", sink), available_now, processing_time)


def reduce_batches(
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Store what ``reduce`` makes of every batch; a batch that is delivered again replaces its own rows."""
    write = _write_batches(sink)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write(reduce(batch), batch_id))
    return _start(writer.option("checkpointLocation", checkpoint), available_now, processing_time)


@dataclass
class BargainWatch:
    """Handle of a running alert stream: its failure, if any, and a way to stop it."""

    query: StreamingQuery
    sink: str

    def failure(self):
        return self.query.exception()

    def stop(self) -> None:
        self.query.stop()


def watch_bargains(
    live_stream: DataFrame,
    baseline: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> BargainWatch:
    """Check each micro-batch of live lines against a frozen baseline and write its alerts.

    ``baseline`` must already be materialized (see ``session.stage_table``): it is read as it is
    when each batch runs and never recomputed from the feed. Each batch's alerts go to their
    own folder, written with overwrite, so a batch replayed after a restart replaces its earlier
    output instead of adding to it.
    """
    listings = ops.parse_listings(live_stream, keep=("msg_id", "received_at"))
    write = _write_batches(sink)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write(ops.below_baseline(batch, baseline, keep=("msg_id", "received_at")), batch_id)

    writer = listings.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    return BargainWatch(_start(writer, available_now, processing_time), sink)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("item", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("average", T.IntegerType()),
        T.StructField("profit", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts written so far by ``watch_bargains``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(sink).drop("batch_id")


def running_baseline(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per (material, item) row counts and price sums up to date as lines arrive.

    The sums live in the state store, checkpointed with the stream, so a restart neither loses
    nor double counts a line. Each batch writes the groups it changed, tagged with its batch id
    and replacing any earlier output of the same batch.
    """
    parts = ops.baseline_parts(ops.parse_sales(stream, keep=()))
    writer = parts.writeStream.outputMode("update").foreachBatch(_write_batches(sink)).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


def newest_rows(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each value of ``keys``, picked in every task before the shuffle."""
    rest = [c for c in updates.columns if c not in (*keys, "batch_id")]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def latest_baseline(spark: SparkSession, sink: str) -> DataFrame:
    """The current baseline from the updates written by ``running_baseline``.

    Each combination's newest update holds its running totals; the baseline row follows from
    them exactly as in the batch ``price_baseline``.
    """
    rows = ops.finish_baseline(newest_rows(spark.read.parquet(sink), ("material", "item")))
    return rows.orderBy(F.desc_nulls_last("_mean"), F.asc("item")).drop("_mean")


SALES_VIEW = "captured_sales_stream"
# Windows of an hour begin on the hour in UTC. Without a watermark, late sales still count.
CANDLES_SQL = f"""
SELECT material, item, window.start AS hour_start, COUNT(*) AS n,
       MIN_BY(price, STRUCT(received_at, msg_id)) AS open_price,
       MAX(price) AS high_price, MIN(price) AS low_price,
       MAX_BY(price, STRUCT(received_at, msg_id)) AS close_price,
       SUM(price) AS turnover
FROM {SALES_VIEW} WHERE price IS NOT NULL
GROUP BY material, item, window(received_at, '1 hour')
"""


def price_candles(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep opening, highest, lowest and closing prices per material, item and hour.

    The stream of sales is registered as a view and asked in SQL. State and updates are kept as in
    ``running_baseline``; ``latest_candles`` reads the current ones.
    """
    spark = stream.sparkSession
    register_views(spark, {SALES_VIEW: ops.parse_sales(stream, keep=("msg_id", "received_at"))})
    writer = spark.sql(CANDLES_SQL).writeStream.outputMode("update").foreachBatch(_write_batches(sink))
    return _start(writer.option("checkpointLocation", checkpoint), available_now, processing_time)


def latest_candles(spark: SparkSession, sink: str) -> DataFrame:
    """The current candles from the updates written by ``price_candles``."""
    return newest_rows(spark.read.parquet(sink), ("material", "item", "hour_start"))
