"""Small hand-made inputs with ties, exact boundaries, nulls and late rows."""

import datetime as dt

from pyspark.sql import functions as F

from candlekit.operators import candles as C
from candlekit.operators import catalog as K

BASE = dt.datetime(2024, 1, 1)


def at(ms):
    return BASE + dt.timedelta(milliseconds=ms)


def starts(df, isin="A"):
    rows = df.filter(F.col("isin") == isin).orderBy("window_start").collect()
    return [int((r["window_start"] - BASE).total_seconds() * 1000) for r in rows], rows


def test_sliding_windows_with_tie_and_boundary(spark):
    quotes = spark.createDataFrame(
        [("A", at(0), 1, 10.0), ("A", at(20000), 2, 12.0), ("A", at(20000), 3, 9.0),
         ("B", at(30000), 4, 100.0), ("A", at(60000), 5, 11.0), ("A", at(200000), 6, 15.0)],
        "isin string, ts timestamp, seq long, price double",
    )
    got, rows = starts(C.sliding_ohlc(quotes, 60000))
    assert got == [-60000, -40000, 0, 1, 20001, 140000]
    ohlc = [(r["open"], r["high"], r["low"], r["close"], r["n"]) for r in rows]
    assert ohlc == [(10, 10, 10, 10, 1), (10, 12, 9, 9, 3), (10, 12, 9, 11, 4),
                    (12, 12, 9, 11, 3), (11, 11, 11, 11, 1), (15, 15, 15, 15, 1)]
    assert starts(C.sliding_ohlc(quotes, 60000), "B")[0] == [-30000]


def test_late_quote_creates_no_window(spark):
    quotes = spark.createDataFrame(
        [("A", at(100000), 1, 10.0, 0), ("A", at(200000), 2, 20.0, 0),
         ("A", at(170000), 3, 5.0, 0), ("A", at(110000), 4, 99.0, 0)],
        "isin string, ts timestamp, seq long, price double, log_partition int",
    )
    got, rows = starts(C.drop_late(quotes, 60000, ["log_partition"]))
    assert got == [40000, 140000, 170001]
    assert [(r["open"], r["high"], r["low"], r["close"], r["n"]) for r in rows] == [
        (10, 10, 10, 10, 1), (20, 20, 5, 5, 2), (20, 20, 20, 20, 1)]
    late = C.late_quotes(quotes, 60000, ["log_partition"]).orderBy("seq").collect()
    assert [(r["seq"], r["lateness_ms"], r["counted"]) for r in late] == [(3, 30000, True), (4, 90000, False)]


def test_late_quotes_of_two_partitions_both_count(spark):
    quotes = spark.createDataFrame(
        [("A", at(t), seq, 10.0, partition) for partition in (0, 1) for seq, t in ((1, 200000), (2, 170000))],
        "isin string, ts timestamp, seq long, price double, log_partition int",
    )
    got, rows = starts(C.drop_late(quotes, 60000, ["log_partition"]))
    assert dict(zip(got, (r["n"] for r in rows))) == {140000: 4, 170001: 2}


def test_catalog_latest_event_decides(spark):
    events = spark.createDataFrame(
        [("A", at(-1000), 1, "ADD", "alpha"), ("B", at(-1000), 2, "ADD", "beta"),
         ("A", at(60000), 3, "DELETE", "alpha"), ("C", at(70000), 4, "DELETE", "gamma"),
         ("A", at(100000), 5, "ADD", "alpha 2"), ("B", at(150000), 6, "DELETE", "beta")],
        "isin string, ts timestamp, seq long, type string, description string",
    )
    rows = K.current(events).collect()
    assert [(r["isin"], r["description"], r["added_at"]) for r in rows] == [("A", "alpha 2", at(100000))]
    periods = sorted((r["isin"], r["listed_from"], r["listed_until"], r["adds"]) for r in K.lifecycle(events).collect())
    assert periods == [("A", at(-1000), at(60000), 1), ("A", at(100000), None, 1), ("B", at(-1000), at(150000), 1)]
