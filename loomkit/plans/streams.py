"""Streaming jobs over the ``trade_messages`` table of a data folder, run to completion.

Each function streams the table through its job with an available-now trigger (every row that
is there when the job starts, in as many micro-batches as the source gives), waits for the job
to finish, and returns the batch view of the sink. Sinks and checkpoints are new folders under
the session's scratch root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import sales as sales_ops
from loomkit.plans.sales import CUTOFF, FEED, frozen_baseline
from loomkit.session import scratch_path
from loomkit.sources.tables import stream_location, table_path
from loomkit.streaming import market
from loomkit.streaming import sales as jobs


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, options = stream_location(spark, table_path(data_dir, FEED))
    return jobs.feed_stream(spark, folder, options=options)


def sales_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = scratch_path(spark, "sales"), scratch_path(spark, "sales-checkpoint")
    jobs.run_bounded(jobs.capture_sales(_feed(spark, data_dir), sink, checkpoint, available_now=True))
    return spark.read.parquet(sink).select("msg_id", "received_at", "material", "item", "price")


def feed_raw_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = scratch_path(spark, "feed"), scratch_path(spark, "feed-checkpoint")
    jobs.run_bounded(jobs.land_raw_feed(_feed(spark, data_dir), sink, checkpoint, available_now=True))
    landed = spark.read.schema("msg_id long, feed string, received_at timestamp, value string, received_date date")
    return landed.parquet(sink)


def bargain_alert_stream_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    baseline = frozen_baseline(spark, data_dir, cutoff)
    live = sales_ops.live(_feed(spark, data_dir), cutoff)
    sink, checkpoint = scratch_path(spark, "alerts"), scratch_path(spark, "alerts-checkpoint")
    watch = jobs.watch_bargains(live, baseline, sink, checkpoint, available_now=True)
    jobs.run_bounded(watch.query)
    return jobs.read_alerts(spark, sink).drop("received_at")


def running_price_baseline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = scratch_path(spark, "baseline"), scratch_path(spark, "baseline-checkpoint")
    jobs.run_bounded(jobs.running_baseline(_feed(spark, data_dir), sink, checkpoint, available_now=True))
    return jobs.latest_baseline(spark, sink).select("item", "amount", F.col("average"))


def price_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = scratch_path(spark, "candles"), scratch_path(spark, "candles-checkpoint")
    jobs.run_bounded(jobs.price_candles(_feed(spark, data_dir), sink, checkpoint, available_now=True))
    return jobs.latest_candles(spark, sink)


def market_watch_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Capture the whole feed, then check its live part, then report."""
    folder = scratch_path(spark, "market")
    jobs.stop_after(market.start_capture(_feed(spark, data_dir), folder, available_now=True))
    jobs.stop_after([market.start_alerts(_feed(spark, data_dir), folder, cutoff, available_now=True).query])
    return market.daily_report(spark, folder)


def _with_listings(spark: SparkSession, data_dir: str, cutoff: dt.datetime) -> str:
    """The folder of a sales watch that has captured the feed and then its live listings."""
    folder = scratch_path(spark, "market")
    jobs.stop_after(market.start_capture(_feed(spark, data_dir), folder, available_now=True))
    jobs.stop_after([market.start_listings(_feed(spark, data_dir), folder, cutoff, available_now=True)])
    return folder


def bargain_resale_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """The written report on what bargains earned when sold at the next listing of their item."""
    folder = _with_listings(spark, data_dir, cutoff)
    market.resales(spark, folder).write.parquet(f"{folder}/resales")
    return spark.read.parquet(f"{folder}/resales")


def price_alarms_stream(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Price alarms of the live feed, as of its latest line."""
    return market.alarms(spark, _with_listings(spark, data_dir, cutoff))


def moving_average_alerts_stream(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """The written alerts on live listings below the average of all earlier sales of their item."""
    folder = _with_listings(spark, data_dir, cutoff)
    market.trend_alerts(spark, folder).write.parquet(f"{folder}/trend-alerts")
    return spark.read.parquet(f"{folder}/trend-alerts")


def trading_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading sessions of every feed, material and item."""
    folder = scratch_path(spark, "sessions")
    jobs.stop_after([market.start_sessions(_feed(spark, data_dir), folder, available_now=True)])
    return market.trading_sessions(spark, folder)


def stream_lines(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Every line of the feed with its batch, after a run that is broken off once and restarted.

    The feed is stored in several files and read in about ``batches`` batches. The first run fails
    when its second batch (or the only one) has been written but is not yet recorded as done.
    ``deliveries`` counts how often a batch was delivered over both runs.
    """
    lines = spark.read.schema("msg_id long, value string").parquet(table_path(data_dir, FEED))
    feed, sink, log, checkpoint = (scratch_path(spark, name) for name in ("lines", "kept-lines", "deliveries", "lines-checkpoint"))
    lines.write.option("maxRecordsPerFile", max(1, -(-lines.count() // batches))).parquet(feed)
    files = len(spark.read.schema(lines.schema).parquet(feed).inputFiles())
    per_batch = max(1, files // batches)
    breaks = {0 if files <= per_batch else 1}

    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(log)
        if batch_id in breaks:
            breaks.remove(batch_id)
            raise InterruptedError(f"broken off after batch {batch_id}")

    def run() -> None:
        stream = jobs.feed_stream(spark, feed, schema=lines.schema, max_files_per_trigger=per_batch)
        jobs.run_bounded(jobs.keep_batches(stream, sink, checkpoint, kept, available_now=True))

    try:
        run()
    except StreamingQueryException:
        if breaks:
            raise
    run()
    counts = spark.read.parquet(log).groupBy("batch_id").agg(F.count("*").cast("int").alias("deliveries"))
    landed = spark.read.schema("msg_id long, value string, batch_id long").parquet(sink)
    return landed.join(counts, "batch_id").select("msg_id", "value", "batch_id", "deliveries")
