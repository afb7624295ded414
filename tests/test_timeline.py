"""Resales, price alarms, moving averages and trading sessions against plain Python. All sale lines are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loomkit.operators import timeline
from loomkit.plans import streams
from loomkit.streaming import market
from loomkit.streaming import sales as jobs

UTC = dt.timezone.utc
START = dt.datetime(2027, 2, 15, tzinfo=UTC)
HOURS = dt.timedelta(hours=1)
ITEMS = ["Tin Ring", "Jade Ring", "Jade Bow"]
AVERAGE = {"Tin Ring": 100, "Jade Ring": 70}


@pytest.fixture(scope="module")
def listings():
    """Listings of three items over ten days, some at one time, some after long silences, some twice."""
    rng = random.Random(5)
    rows, at = [], START
    for n in range(500):
        at += rng.choice([0 * HOURS, HOURS / 60, HOURS / 2, HOURS, 0 * HOURS, 7 * HOURS if n % 9 == 0 else HOURS / 7])
        rows.append((n, at, rng.choice(ITEMS), rng.choice([60, 89, 90, 95, 100, 130, None])))
    rows += [(600, START + 3000 * HOURS, "Jade Bow", 5), rows[3], rows[40]]
    rng.shuffle(rows)
    return rows


def as_table(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, received_at timestamp, item string, price int")


def averages(spark):
    rows = [(item, 1, average) for item, average in AVERAGE.items()] + [("Jade Bow", 1, None)]
    return spark.createDataFrame(rows, "item string, amount long, average int")


def by_item(rows):
    own = defaultdict(list)
    for n, at, item, price in sorted(set(rows), key=lambda r: (r[1], r[0])):
        if price is not None:
            own[item].append((n, at, price))
    return own


def micros(rows):
    return {tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in row) for row in rows}


def test_resales(spark, listings):
    expected = set()
    for item, own in by_item(listings).items():
        for n, at, price in own:
            if item in AVERAGE and price < AVERAGE[item]:
                later = [(when, other, paid) for other, when, paid in own if at < when <= at + 24 * HOURS]
                _, other, paid = min(later, default=(None, None, None))
                expected.add((n, item, price, AVERAGE[item] - price, other, paid, None if paid is None else paid - price))
    found = timeline.resale_report(as_table(spark, listings), averages(spark)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


@pytest.mark.parametrize("known_hours", [3, 3000])
def test_price_alarms(spark, listings, known_hours):
    last = max(at for _, at, item, _ in listings if item != "Jade Bow")
    latest, expected = last + known_hours * HOURS, set()
    for item, own in by_item(listings).items():
        alarm, before = None, None
        for n, at, price in own if item in AVERAGE else ():
            if alarm and at - before > 6 * HOURS:
                expected.add((*alarm, before + 6 * HOURS, "silent"))
                alarm = None
            if alarm and price >= AVERAGE[item]:
                expected.add((*alarm, at, "recovered"))
                alarm = None
            elif alarm:
                alarm = (*alarm[:3], min(alarm[3], price))
            elif price * 10 < AVERAGE[item] * 9:
                alarm = (n, item, at, price)
            before = at
        if alarm:
            over = latest > before + 6 * HOURS
            expected.add((*alarm, before + 6 * HOURS if over else None, "silent" if over else None))
    found = timeline.price_alarms(as_table(spark, listings), averages(spark), F.lit(latest)).collect()
    assert micros(found) == expected and len(found) == len(expected) > 20
    assert {r["reason"] for r in found} >= {"recovered", "silent"}


def test_moving_average(spark, listings):
    sales = [(at, *item.split(), price) for _, at, item, price in listings]
    table = spark.createDataFrame(sales, "received_at timestamp, material string, item string, price int")
    expected = []
    for n, at, item, price in listings:
        earlier = [p for when, material, thing, p in sales if when < at and f"{material} {thing}" == item and p is not None]
        if price is not None and earlier and price < sum(earlier) // len(earlier):
            average = sum(earlier) // len(earlier)
            expected.append((n, item, price, len(earlier), average, average - price))
    found = timeline.below_moving_average(table, as_table(spark, listings)).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100


def plain_sessions(rows):
    own, sessions = defaultdict(list), set()
    for feed, at, item, price in rows:
        if price is not None:
            own[(feed, *item.split())].append((at, price))
    for key, sales in own.items():
        sales.sort()
        session = [sales[0]]
        for sale in [*sales[1:], None]:
            if sale is None or sale[0] - session[-1][0] > HOURS / 2:
                sessions.add((*key, session[0][0], session[-1][0], len(session), sum(price for _, price in session)))
                session = []
            session.append(sale)
    return sessions


@pytest.mark.parametrize("batches", [1, 7])
def test_sessions_do_not_depend_on_batches(spark, listings, batches):
    rows = [("f" + str(n % 2), at, item, price) for n, at, item, price in listings]
    sales = [(feed, at, *item.split(), price) for feed, at, item, price in rows]
    tables = [spark.createDataFrame(sales[n::batches], "feed string, received_at timestamp, material string, item string, price int") for n in range(batches)]
    parts = timeline.session_parts(tables[0])
    for table in tables[1:]:
        parts = parts.union(timeline.session_parts(table))
    found = timeline.merge_sessions(parts).collect()
    assert micros(found) == plain_sessions(rows) and len(found) == len(plain_sessions(rows)) > 50


def test_sessions_resume_without_counting_twice(spark, tmp_path):
    def feed(n, minutes):
        value = f"Tin Ring was sold for {n}gp"
        spark.createDataFrame([(n, "f", START + HOURS * minutes / 60, value)], jobs.FEED_SCHEMA).write.mode("append").parquet(str(tmp_path / "feed"))

    def run():
        stream = jobs.feed_stream(spark, str(tmp_path / "feed"))
        jobs.stop_after([market.start_sessions(stream, str(tmp_path / "watch"), available_now=True)])
        return [(r["n"], r["turnover"]) for r in market.trading_sessions(spark, str(tmp_path / "watch")).orderBy("started_at").collect()]

    feed(1, 0)
    feed(2, 60)
    assert run() == [(1, 1), (1, 2)]
    # A late sale joins two sessions into one.
    feed(4, 30)
    assert run() == run() == [(3, 7)]


def test_reports_on_a_folder(spark, data_root):
    """The streamed reports agree with the operators on the whole feed, odd rows included."""
    folder = f"{data_root}/odd"
    feed = spark.read.parquet(f"{folder}/trade_messages.parquet")
    sessions = streams.trading_sessions_stream(spark, folder)
    priced = sessions.agg(F.sum("n")).first()[0]
    assert priced == jobs.ops.parse_sales(feed).where("price IS NOT NULL").count()
    resold = streams.bargain_resale_job(spark, folder)
    from loomkit.plans.sales import below_baseline

    assert {r[0] for r in resold.select("msg_id").collect()} == {r[0] for r in below_baseline(spark, folder).select("msg_id").collect()}
    assert resold.count() == resold.select("msg_id").distinct().count()
    assert streams.price_alarms_stream(spark, folder).where("lowest IS NULL").count() == 0
    assert streams.moving_average_alerts_stream(spark, folder).where("profit <= 0 OR amount < 1").count() == 0
