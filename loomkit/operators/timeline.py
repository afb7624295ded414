"""What comes before and after each message of a feed: earlier sales, the next listing, price alarms, sessions.

One item may carry a large share of all messages, so its time is cut into slots of an hour (see ``slots``) and
no task sorts its whole history. Messages count by ``received_at``, so their order of arrival never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.slots import slots_before, slots_of, with_neighbours

HOUR = 3_600_000_000


def in_slots(rows: DataFrame) -> DataFrame:
    """Add ``at``, the time in microseconds, and ``slot``, its hour."""
    return rows.withColumn("at", F.unix_micros("received_at")).withColumn("slot", F.floor(F.col("at") / HOUR))


def below_moving_average(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings priced below the truncated mean of all earlier sales of their item.

    ``sales`` has ``received_at``, ``material``, ``item`` and ``price``, ``listings`` has ``msg_id``, ``received_at``,
    ``item`` and ``price``; rows without a price take no part. Sales at the very time of a listing are not earlier.
    """
    none = F.lit(None)
    sold = sales.where("price IS NOT NULL").select(
        "received_at", F.concat_ws(" ", "material", "item").alias("item"), F.col("price").cast("long").alias("paid"), none.cast("long").alias("msg_id"), none.cast("int").alias("price")
    )
    offered = listings.where("price IS NOT NULL").select("received_at", "item", none.cast("long").alias("paid"), "msg_id", "price")
    sums = {"n": F.count("paid"), "total": F.sum("paid")}
    rows = with_neighbours(in_slots(sold.union(offered)), ["item"], sums, {f"{name}_before": F.sum(name).over(slots_before("item")) for name in sums})
    earlier = Window.partitionBy("item", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    amount = F.coalesce("n_before", zero) + F.coalesce(F.count("paid").over(earlier), zero)
    total = F.coalesce("total_before", zero) + F.coalesce(F.sum("paid").over(earlier), zero)
    known = rows.select("msg_id", "item", "price", amount.alias("amount"), total.alias("total")).where("price IS NOT NULL AND amount > 0")
    averaged = known.withColumn("average", F.expr("CAST(total div amount AS INT)")).where("price < average")
    return averaged.select("msg_id", "item", "price", "amount", "average", (F.col("average") - F.col("price")).alias("profit"))


def priced_once(listings: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Listings with a price, copies of a message once; with ``baseline``, its ``average`` too (NULL if unknown)."""
    once = listings.where("price IS NOT NULL").select("msg_id", "received_at", "item", "price").dropDuplicates(["msg_id"])
    return once if baseline is None else once.join(baseline.where("average IS NOT NULL").select("item", "average"), "item", "left")


def resale_report(listings: DataFrame, baseline: DataFrame, hold_hours: float = 24) -> DataFrame:
    """Every bargain with what it earned when sold at the next listing of its item.

    A listing priced below its item's ``baseline`` average is bought, and sold at the price of the first one
    received later, by ``hold_hours`` at most. Purchases that expire unsold have NULL in the last three columns.
    """
    rows = in_slots(priced_once(listings, baseline))
    offer = F.struct("at", "msg_id", "price")
    following = F.first("first").over(slots_of("item").rowsBetween(1, 1))
    rows = with_neighbours(rows, ["item"], {"first": F.min(offer)}, {"next_slot": following})
    # Backwards in time, so that the frame only ever grows.
    later = Window.partitionBy("item", "slot").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    sold = rows.withColumn("next", F.coalesce(F.min(offer).over(later), "next_slot")).where("price < average")
    in_time = F.col("next.at") - F.col("at") <= int(hold_hours * HOUR)
    resale = F.when(in_time, F.col("next"))
    return sold.select(
        "msg_id", "item", "price", (F.col("average") - F.col("price")).alias("expected"),
        resale["msg_id"].alias("resale_id"), resale["price"].alias("resale_price"), (resale["price"] - F.col("price")).alias("earned"),
    )


def price_alarms(listings: DataFrame, baseline: DataFrame, latest: Column | None = None, percent: int = 90, silence_hours: float = 6) -> DataFrame:
    """Alarms that open when an item is listed below ``percent`` of its average.

    An alarm closes at the first later listing at or above the average, or ``silence_hours`` after a listing that
    no other follows in that time. ``latest`` is the time up to which the feed is known, at least that of the last
    listing; an alarm whose silence is not over by then is still open.

    Listings at or above the average, and silences, cut an item's listings into stretches with one alarm at most.
    """
    silence = int(silence_hours * HOUR)
    rows = in_slots(priced_once(listings, baseline).where("average IS NOT NULL"))
    in_order = Window.partitionBy("item", "slot").orderBy("at", "msg_id")
    rows = with_neighbours(rows, ["item"], {"last": F.max("at")}, {"slot_before": F.lag("last").over(slots_of("item"))})
    before = F.coalesce(F.lag("at").over(in_order), "slot_before")
    rows = rows.withColumn("breaks", (F.col("at") - before > silence).cast("long")).fillna(0, ["breaks"])
    rows = rows.withColumn("recovers", (F.col("price") >= F.col("average")).cast("long"))
    rows = with_neighbours(rows, ["item"], {"cuts": F.sum(F.col("breaks") + F.col("recovers"))}, {"cuts_before": F.sum("cuts").over(slots_before("item"))})
    # A silence cuts before its next listing, a recovery after itself.
    own = F.sum(F.col("breaks") + F.col("recovers")).over(in_order) - F.col("recovers")
    stretch = rows.withColumn("stretch", F.coalesce("cuts_before", F.lit(0)) + own).groupBy("item", "stretch")
    cheap = F.col("price") * F.lit(100).cast("long") < F.col("average") * F.lit(percent).cast("long")
    alarms = stretch.agg(
        F.min(F.when(cheap, F.struct("at", "msg_id"))).alias("opening"),
        F.min("price").alias("lowest"),
        F.max("at").alias("last"),
        F.min(F.when(F.col("recovers") == 1, F.col("at"))).alias("recovered"),
    ).where("opening IS NOT NULL")
    over = F.lit(False) if latest is None else F.unix_micros(latest) > F.col("last") + silence
    closed = F.coalesce("recovered", F.when(over, F.col("last") + silence))
    reason = F.when(F.col("recovered").isNotNull(), "recovered").when(over, "silent")
    return alarms.select(
        F.col("opening.msg_id").alias("msg_id"), "item", F.timestamp_micros("opening.at").alias("opened_at"), "lowest",
        F.timestamp_micros(closed).alias("closed_at"), reason.alias("reason"),
    )


SESSION_KEYS = ["feed", "material", "item"]


def session_parts(sales: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Sales of ``SESSION_KEYS`` summed up between quiet periods, within each hour.

    Parts of any batches can be put together by ``merge_sessions``, which gives the sessions of all their sales.
    """
    rows = in_slots(sales.where("price IS NOT NULL").select(*SESSION_KEYS, "received_at", "price"))
    in_order = Window.partitionBy(*SESSION_KEYS, "slot").orderBy("at")
    rows = rows.withColumn("new", (F.col("at") - F.lag("at").over(in_order) > int(gap_minutes * HOUR / 60)).cast("int")).fillna(0, ["new"])
    parts = rows.withColumn("part", F.sum("new").over(in_order)).groupBy(*SESSION_KEYS, "slot", "part")
    return parts.agg(F.min("at").alias("started"), F.max("at").alias("ended"), F.count("*").alias("n"), F.sum("price").alias("turnover")).drop("slot", "part")


def merge_sessions(parts: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Sessions from ``session_parts``: parts that no quiet period of more than ``gap_minutes`` separates are one."""
    # Batches may each have parts of the same hour: first one row per start, so that none is met twice.
    parts = parts.groupBy(*SESSION_KEYS, "started").agg(F.max("ended").alias("ended"), F.sum("n").alias("n"), F.sum("turnover").alias("turnover"))
    in_order = Window.partitionBy(*SESSION_KEYS).orderBy("started")
    reached = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", (F.col("started") - reached > int(gap_minutes * HOUR / 60)).cast("int")).fillna(0, ["new"])
    sessions = parts.withColumn("session", F.sum("new").over(in_order)).groupBy(*SESSION_KEYS, "session")
    return sessions.agg(
        F.timestamp_micros(F.min("started")).alias("started_at"), F.timestamp_micros(F.max("ended")).alias("ended_at"),
        F.sum("n").alias("n"), F.sum("turnover").alias("turnover"),
    ).drop("session")
