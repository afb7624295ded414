"""The sales watch: capture, quarantine, alerts and reports, all in one folder.

    python -m loomkit.streaming.market land     <feed> <folder> [--seconds N]
    python -m loomkit.streaming.market capture  <feed> <folder> [--seconds N]
    python -m loomkit.streaming.market alerts   <feed> <folder> [--seconds N]
    python -m loomkit.streaming.market listings <feed> <folder> [--seconds N]
    python -m loomkit.streaming.market sessions <feed> <folder> [--seconds N]
    python -m loomkit.streaming.market report   <folder> <output> [--kind KIND]

Streams run until their time is over or they are interrupted, and resume from the folder's
checkpoints. ``capture`` stores sales and sets all other lines apart. The first ``alerts`` freezes the
average prices of the sales captured before the cutoff, so let a capture read all history first;
later runs use the same averages.

A line may arrive hours late and change what was right before: who bought first, whether an alarm was
over, which average held. So the streams only take lines in, each exactly once, and the reports work
out the present state from what they stored: ``daily`` figures, ``resales`` of bargains, price ``alarms``,
``trend`` alerts on prices below all earlier sales, and trading ``sessions``. All but ``sessions``, which
needs its own stream, need a capture; ``resales``, ``alarms`` and ``trend`` need ``listings`` as well.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomkit.functions.sales import utc_date
from loomkit.operators import sales as ops
from loomkit.operators import timeline
from loomkit.session import build_session
from loomkit.sources.tables import path_exists, stream_location
from loomkit.streaming import sales as jobs

SALES_SCHEMA = "msg_id long, received_at timestamp, material string, item string, price int"
LISTINGS_SCHEMA = "msg_id long, received_at timestamp, item string, price int"
BASELINE_SCHEMA = "item string, amount long, average int"
PARTS_SCHEMA = "feed string, material string, item string, started long, ended long, n long, turnover long"


def start_capture(stream: DataFrame, folder: str, **trigger) -> list[StreamingQuery]:
    """Start storing well-formed sales in ``sales`` and all other lines, unchanged, in ``quarantine``."""
    sales = jobs.capture_sales(ops.well_formed(stream), f"{folder}/sales", f"{folder}/checkpoints/sales", **trigger)
    return [sales, jobs.quarantine_lines(stream, f"{folder}/quarantine", f"{folder}/checkpoints/quarantine", **trigger)]


def frozen_averages(spark: SparkSession, folder: str, cutoff: dt.datetime) -> DataFrame:
    """Average prices of the sales captured before ``cutoff``, computed by the first call only."""
    path = f"{folder}/baseline"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        ops.price_baseline(ops.history(_sales(spark, folder), cutoff)).write.mode("overwrite").parquet(path)
    return _averages(spark, folder)


def start_alerts(stream: DataFrame, folder: str, cutoff: dt.datetime = ops.DEFAULT_CUTOFF, **trigger) -> jobs.BargainWatch:
    """Start checking the lines received from ``cutoff`` on against the frozen averages."""
    averages = frozen_averages(stream.sparkSession, folder, cutoff)
    return jobs.watch_bargains(ops.live(stream, cutoff), averages, f"{folder}/alerts", f"{folder}/checkpoints/alerts", **trigger)


def start_listings(stream: DataFrame, folder: str, cutoff: dt.datetime = ops.DEFAULT_CUTOFF, **trigger) -> StreamingQuery:
    """Start storing the listings with a price that arrive from ``cutoff`` on, after freezing the averages."""
    frozen_averages(stream.sparkSession, folder, cutoff)
    priced = ops.parse_listings(ops.live(stream, cutoff), keep=("msg_id", "received_at")).where(F.col("price").isNotNull())
    return jobs.append_rows(priced, f"{folder}/listings", f"{folder}/checkpoints/listings", **trigger)


def start_sessions(stream: DataFrame, folder: str, **trigger) -> StreamingQuery:
    """Start summing up the sales of every batch between quiet periods; a repeated batch replaces itself."""
    sales = ops.parse_sales(stream, keep=("feed", "received_at"))
    return jobs.reduce_batches(sales, timeline.session_parts, f"{folder}/session-parts", f"{folder}/checkpoints/sessions", **trigger)


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The trading sessions of all sales that ``start_sessions`` has taken in."""
    return timeline.merge_sessions(spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/session-parts"))


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SALES_SCHEMA).parquet(f"{folder}/sales")


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LISTINGS_SCHEMA).parquet(f"{folder}/listings")


def _averages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BASELINE_SCHEMA).parquet(f"{folder}/baseline")


def resales(spark: SparkSession, folder: str) -> DataFrame:
    """What each bargain earned at the next listing of its item."""
    return timeline.resale_report(_listings(spark, folder), _averages(spark, folder))


def alarms(spark: SparkSession, folder: str) -> DataFrame:
    """All price alarms, closed and open, as of the latest line of the capture."""
    bad = spark.read.schema(jobs.FEED_SCHEMA).parquet(f"{folder}/quarantine")
    latest = _sales(spark, folder).select("received_at").union(bad.select("received_at")).agg(F.max("received_at").alias("at"))
    return timeline.price_alarms(_listings(spark, folder), _averages(spark, folder), latest.scalar())


def trend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings priced below the average of all earlier sales of their item."""
    return timeline.below_moving_average(_sales(spark, folder), _listings(spark, folder))


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day with lines: how many there were, how many were sales, and what the alerts promise."""
    sales = _sales(spark, folder).select("received_at", F.lit("sale").alias("kind"))
    bad = spark.read.schema(jobs.FEED_SCHEMA).parquet(f"{folder}/quarantine").select("received_at", F.lit("bad").alias("kind"))
    alerts = jobs.read_alerts(spark, f"{folder}/alerts").select("received_at", F.lit("alert").alias("kind"), "profit")
    rows = sales.union(bad).unionByName(alerts, allowMissingColumns=True)
    return rows.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count_if(F.col("kind") != "alert").alias("n_lines"),
        F.count_if(F.col("kind") == "sale").alias("n_sales"),
        F.count_if(F.col("kind") == "bad").alias("n_quarantined"),
        F.count_if(F.col("kind") == "alert").alias("n_alerts"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("long").alias("profit"),
    )


REPORTS = {"daily": daily_report, "resales": resales, "alarms": alarms, "trend": trend_alerts, "sessions": trading_sessions}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loomkit-market", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("land", "capture", "alerts", "listings", "sessions"):
        p = sub.add_parser(name)
        p.add_argument("feed")
        p.add_argument("folder")
        p.add_argument("--seconds", type=float)
    report = sub.add_parser("report")
    report.add_argument("folder")
    report.add_argument("output")
    report.add_argument("--kind", choices=REPORTS, default="daily")
    args = parser.parse_args(argv)
    spark = build_session(f"loomkit-market-{args.job}")
    if args.job == "report":
        REPORTS[args.kind](spark, args.folder).write.mode("overwrite").parquet(args.output)
        return 0
    path, options = stream_location(spark, args.feed)
    stream = jobs.feed_stream(spark, path, options=options)
    if args.job == "land":
        queries = [jobs.land_raw_feed(stream, f"{args.folder}/raw", f"{args.folder}/checkpoints/raw")]
    elif args.job == "capture":
        queries = start_capture(stream, args.folder)
    elif args.job == "listings":
        queries = [start_listings(stream, args.folder)]
    elif args.job == "sessions":
        queries = [start_sessions(stream, args.folder)]
    else:
        queries = [start_alerts(stream, args.folder).query]
    jobs.stop_after(queries, args.seconds)
    return 0


if __name__ == "__main__":
    sys.exit(main())
