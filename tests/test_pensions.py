"""Pension series on hand-worked worksheets and the bucketed scan against one window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from moneyloom.operators import pensions as P
from moneyloom.operators import timeseries as T

SHEET_SCHEMA = (
    "holder_id bigint, sheet_version string, row_no bigint, landed_at timestamp_ntz, entry_time string, "
    "platform string, entry_value string, token_amount string, notes string"
)
LANDED = dt.datetime(2024, 2, 11)

# Invented valuations: an anchor before the first contribution, a missing value, an untracked
# platform with an unreadable date, and an older landing that must be ignored.
SNAPSHOTS = [
    ("22/12/2023", "Wahed", "£800.00", None),
    ("11/01/2024", "Wahed", "£1,100.00", None),
    ("31/01/2024", "Wahed", "£1,900.00", None),
    ("11/01/2024", "Standard Life", "£210.00", None),
    ("21/01/2024", "Standard Life", "n/a", None),
    ("31/01/2024", "Standard Life", "£30.00", None),
    ("tbc", "Crypto Wallet", "£5,000.00", "0.1"),
]
# Invented contributions: tied flows, flows before the first and after the last valuation,
# a bad value and a withdrawal to zero on a valuation date.
CASHFLOWS = [
    ("01/01/2024", "Wahed", "£1,000.00"),
    ("16/01/2024", "Wahed", "£300.00"),
    ("16/01/2024", "Wahed", "£200.00"),
    ("10/02/2024", "Wahed", "£500.00"),
    ("01/01/2024", "Standard Life", "£200.00"),
    ("26/01/2024", "Standard Life", "tbc"),
    ("31/01/2024", "Standard Life", "-£200.00"),
]


def sheets(spark):
    snaps = [(1, "20240211_000000", i + 2, LANDED, t, p, v, tok, None) for i, (t, p, v, tok) in enumerate(SNAPSHOTS)]
    snaps.append((1, "20240101_000000", 2, LANDED, "bad date", "Wahed", "£1.00", None, None))
    flows = [(1, "20240211_000000", i + 2, LANDED, t, p, v, None, None) for i, (t, p, v) in enumerate(CASHFLOWS)]
    s = spark.createDataFrame(snaps, SHEET_SCHEMA)
    c = spark.createDataFrame(flows, SHEET_SCHEMA).drop("token_amount")
    return s, c


def cleansed(spark):
    s, c = sheets(spark)
    return P.cleanse_worksheets(P.current_landings(s, c), P.DEFAULT_TRACKED_PLATFORMS)


def test_cleanse_counts(spark):
    rows = cleansed(spark).groupBy("sheet").count().collect()
    assert {r.sheet: r["count"] for r in rows} == {"snapshots": 6, "cashflows": 7}


def test_performance_fixture(spark):
    got = {
        (r.platform, r.timestamp.date().isoformat()): tuple(r)[3:]
        for r in P.performance_series(cleansed(spark)).collect()
    }
    want = {
        ("Standard Life", "2024-01-01"): (200.0, None, 200.0, None, None, 0.0, 0.0),
        ("Standard Life", "2024-01-11"): (200.0, 210.0, 210.0, 10.0, 5.0, 10.0, 5.0),
        ("Standard Life", "2024-01-21"): (200.0, None, 120.0, None, None, -80.0, -40.0),
        ("Standard Life", "2024-01-26"): (200.0, None, 75.0, None, None, -125.0, -62.5),
        ("Standard Life", "2024-01-31"): (0.0, 30.0, 30.0, 30.0, None, 30.0, None),
        ("Wahed", "2024-01-01"): (1000.0, None, 950.0, None, None, -50.0, -5.0),
        ("Wahed", "2024-01-11"): (1000.0, 1100.0, 1100.0, 100.0, 10.0, 100.0, 10.0),
        ("Wahed", "2024-01-16"): (1500.0, None, 1300.0, None, None, -200.0, -13.33),
        ("Wahed", "2024-01-31"): (1500.0, 1900.0, 1900.0, 400.0, 26.67, 400.0, 26.67),
        ("Wahed", "2024-02-10"): (2000.0, None, 1900.0, None, None, -100.0, -5.0),
    }
    assert got == want


def test_latest_figures_fixture(spark):
    latest = {r.platform: r for r in P.latest_figures(P.performance_series(cleansed(spark))).collect()}
    sl, wahed = latest["Standard Life"], latest["Wahed"]
    assert (sl.pension_value, sl.cash_invested, sl.gain_loss_absolute, sl.gain_loss_percentage) == (30.0, 0.0, 30.0, None)
    assert sl.value_label == "£30.00" and sl.percentage_label is None
    assert (wahed.pension_value, wahed.cash_invested, wahed.gain_label) == (None, 2000.0, None)


def test_key_with_only_one_sheet_gives_no_series(spark):
    s, c = sheets(spark)
    only_snaps = P.cleanse_worksheets(P.current_landings(s, c.where("platform <> 'Wahed'")), P.DEFAULT_TRACKED_PLATFORMS)
    platforms = {r.platform for r in P.performance_series(only_snaps).collect()}
    assert platforms == {"Standard Life"}


def test_valuations_sharing_a_timestamp_keep_the_last_row(spark):
    rows = [(1, "v", 2, "snapshots", "Wahed", dt.datetime(2024, 1, 1), 10), (1, "v", 3, "snapshots", "Wahed", dt.datetime(2024, 1, 1), 20),
            (1, "v", 4, "snapshots", "Wahed", dt.datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "holder_id bigint, sheet_version string, row_no bigint, sheet string, platform string, timestamp timestamp_ntz, value int").withColumn(
        "value", F.col("value").cast("decimal(18,4)"))
    assert T.collapse_events(df).first().snapshot_value == 20


def test_bucketed_scan_equals_single_window(spark):
    rnd = random.Random(5)
    data = []
    for key in range(3):
        for i in range(300):
            ts = dt.datetime(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 1500), seconds=i)
            v = rnd.choice([None, None, round(rnd.uniform(0, 100), 2)])
            data.append((key, "p", ts, v))
    df = spark.createDataFrame(data, "holder_id bigint, platform string, timestamp timestamp_ntz, x double")
    point = F.when(F.col("x").isNotNull(), F.struct(F.col("timestamp").alias("t"), F.col("x").alias("v")))
    got = T.bucketed_scan(df, T.PENSION_KEYS, "timestamp", [
        T.Scan("s", "sum", F.col("x")), T.Scan("l", "last", point), T.Scan("p", "prev", point), T.Scan("n", "next", point),
    ]).select("holder_id", "timestamp", "s", "l", "p", "n")
    asc = Window.partitionBy("holder_id", "platform").orderBy("timestamp")
    run = asc.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "holder_id", "timestamp", F.sum("x").over(run).alias("s"),
        F.last(point, True).over(run).alias("l"),
        F.last(point, True).over(asc.rowsBetween(Window.unboundedPreceding, -1)).alias("p"),
        F.first(point, True).over(asc.rowsBetween(0, Window.unboundedFollowing)).alias("n"),
    )

    def norm(rows):
        return sorted((r.holder_id, r.timestamp, None if r.s is None else round(r.s, 6), r.l, r.p, r.n) for r in rows)

    assert norm(got.collect()) == norm(want.collect())


def test_time_weighted_return_neutralises_flows(spark):
    rows = [
        (1, "p", dt.datetime(2024, 1, 1), 100.0, None),
        (1, "p", dt.datetime(2024, 2, 1), None, 50.0),
        (1, "p", dt.datetime(2024, 3, 1), 165.0, None),
        (1, "p", dt.datetime(2024, 4, 1), 181.5, None),
    ]
    ev = spark.createDataFrame(rows, "holder_id bigint, platform string, timestamp timestamp_ntz, snapshot_value double, flow_total double")
    r = P.time_weighted_return(ev).first()
    assert r.periods == 2 and abs(r.twr - (1.15 * 1.1 - 1)) < 1e-12


def test_money_weighted_return_known_rates(spark):
    from moneyloom.operators.returns import money_weighted_return

    t0 = dt.datetime(2023, 1, 1)
    rows = [
        # 100 in, worth 110 a year later: 10%.
        (1, "a", t0, None, 100.0), (1, "a", t0 + dt.timedelta(days=365), 110.0, None),
        # Valued at 200 before any flow, then 100 more half a year later, worth 330.75 after a year.
        (2, "b", t0, 200.0, None), (2, "b", t0 + dt.timedelta(days=182.5), None, 100.0),
        (2, "b", t0 + dt.timedelta(days=365), 330.75, None),
        # No valuation at all: no rate.
        (3, "c", t0, None, 50.0),
        # A valuation but no flows after the opening one: rate from the valuations alone.
        (4, "d", t0, 100.0, None), (4, "d", t0 + dt.timedelta(days=730), 121.0, None),
    ]
    ev = spark.createDataFrame(rows, "holder_id bigint, platform string, timestamp timestamp_ntz, snapshot_value double, flow_total double")
    got = {r.holder_id: (r.flow_count, r.irr) for r in money_weighted_return(ev, ["holder_id", "platform"]).collect()}
    assert got[1][0] == 1 and abs(got[1][1] - 0.10) < 1e-9
    r2 = got[2][1]
    assert got[2][0] == 2 and abs(200 * (1 + r2) + 100 * (1 + r2) ** 0.5 - 330.75) < 1e-6
    assert got[3] == (0, None)
    assert got[4][0] == 1 and abs(got[4][1] - 0.10) < 1e-9


def test_money_weighted_return_takes_the_root_nearest_zero(spark):
    from moneyloom.operators.returns import money_weighted_return

    t0 = dt.datetime(2023, 1, 1)
    # 100 in, 230 out after a year, a final value of -132 after two years:
    # 100(1+r)^2 - 230(1+r) = -132 has roots r = 0.1 and r = 0.2; the nearest to zero is 0.1.
    rows = [
        (1, "a", t0, None, 100.0),
        (1, "a", t0 + dt.timedelta(days=365), None, -230.0),
        (1, "a", t0 + dt.timedelta(days=730), -132.0, None),
    ]
    ev = spark.createDataFrame(rows, "holder_id bigint, platform string, timestamp timestamp_ntz, snapshot_value double, flow_total double")
    got = money_weighted_return(ev, ["holder_id", "platform"]).first()
    assert abs(got.irr - 0.1) < 1e-7


def test_money_weighted_return_tells_close_roots_apart(spark):
    from moneyloom.operators.returns import money_weighted_return

    t0 = dt.datetime(2023, 1, 1)
    # 100(1+r)^2 - 221(1+r) = -122.1 has roots r = 0.10 and r = 0.11.
    rows = [(1, "a", t0, None, 100.0), (1, "a", t0 + dt.timedelta(days=365), None, -221.0), (1, "a", t0 + dt.timedelta(days=730), -122.1, None)]
    ev = spark.createDataFrame(rows, "holder_id bigint, platform string, timestamp timestamp_ntz, snapshot_value double, flow_total double")
    assert abs(money_weighted_return(ev, ["holder_id", "platform"]).first().irr - 0.1) < 1e-6
