"""Reports on small tables built here, with hand-made results."""

import math
from datetime import datetime, timedelta, timezone

import pytest

from candlekit.operators import reports

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
RECORDS = "isin string, window_start timestamp, window_end timestamp, open double, high double, low double, close double, ts timestamp, seq long, log_partition int"


def at(**shift):
    return NOON + timedelta(**shift)


def record(isin, start, delay_us, seq, partition=0, close=1.0, end=60):
    return isin, start, start + timedelta(seconds=end), 1.0, 2.0, 0.5, close, start + timedelta(seconds=60, microseconds=delay_us), seq, partition


def test_delays_are_ones_that_occur(spark):
    """Ties, negative delays, replays, and an end exactly on the hour."""
    delays = [-1, 999, 1000, 1000, 5000, 2_000_000]
    rows = [record("A", at(minutes=i), d, i) for i, d in enumerate(delays)]
    rows += [record("A", at(minutes=0), 9_000_000, 50), record("A", at(minutes=1), 0, 1, partition=1), record("B", at(minutes=59), 7000, 3)]
    found = reports.release_delays(spark.createDataFrame(rows, RECORDS)).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in found] == [(6, 1, 2000, 2000), (1, 7, 7, 7)]
    assert found[1].hour - found[0].hour == timedelta(hours=1)


def test_audit_names_each_kind_of_disagreement(spark):
    logged = spark.createDataFrame(
        [
            record("same", NOON, 0, 1, close=9.0), record("same", NOON, 0, 2),
            record("price", NOON, 0, 1), record("price", NOON, 0, 1, partition=1, close=None),
            record("end", NOON, 0, 1, end=61), record("extra", NOON, 0, 1), record("Missing", NOON, 0, 1),
        ],
        RECORDS,
    )
    own = [record(x, NOON, 0, 0) for x in ("same", "price", "end", "missing")]
    expected = spark.createDataFrame(own, RECORDS).drop("ts", "seq", "log_partition")
    found = {r.isin: (r.status, r.expected_close, r.logged_close, r.records) for r in reports.audit_candle_log(expected, logged).collect()}
    assert found == {
        "price": ("different", 1.0, None, 2), "end": ("different", 1.0, 1.0, 1), "extra": ("unexpected", None, 1.0, 1),
        "Missing": ("unexpected", None, 1.0, 1), "missing": ("missing", 1.0, None, 0),
    }


def test_closing_report_over_gaps_and_unquoted_instruments(spark):
    days = [("A", 0, 10.0), ("A", 4, 12.0), ("B", 1, 0.0), ("B", 4, 3.0), ("gone", 0, 1.0), ("unlisted", 1, 5.0)]
    candles = spark.createDataFrame(
        [(i, at(days=d), c, c, c, c, 1) for i, d, c in days], "isin string, window_start timestamp, open double, high double, low double, close double, n long"
    )
    events = [("A", -3, 1, "ADD", "a"), ("A", 4, 5, "ADD", "new a"), ("B", 1, 2, "ADD", "b"), ("gone", -3, 3, "ADD", "g"), ("gone", 1, 4, "DELETE", "g"), ("quiet", 0, 6, "ADD", "q"), ("late", 9, 7, "ADD", "l")]
    events = spark.createDataFrame([(i, at(days=d), s, t, x) for i, d, s, t, x in events], "isin string, ts timestamp, seq long, type string, description string")
    found = {((r.day - NOON.date()).days, r.isin): (r.description, r.close, r.n, r.previous_close, r.change) for r in reports.end_of_day(candles, events).collect()}
    assert found == {
        (0, "A"): ("a", 10.0, 1, None, None), (0, "gone"): ("g", 1.0, 1, None, None), (0, "quiet"): ("q", None, 0, None, None),
        (1, "A"): ("a", None, 0, 10.0, None), (1, "B"): ("b", 0.0, 1, None, None), (1, "quiet"): ("q", None, 0, None, None),
        (4, "A"): ("new a", 12.0, 1, 10.0, pytest.approx(0.2)), (4, "B"): ("b", 3.0, 1, 0.0, None), (4, "quiet"): ("q", None, 0, None, None),
    }


def test_returns_stop_at_midnight_and_at_prices_without_logarithm(spark):
    closes = [("A", 0, 1.0), ("A", 5, 2.0), ("A", 6, 0.0), ("A", 7, 4.0), ("A", 8, 2.0), ("A", 720, 8.0), ("B", 0, 3.0), ("B", 1, -3.0), ("C", 0, 1.0)]
    minutes = spark.createDataFrame([(i, at(minutes=m), c) for i, m, c in closes], "isin string, window_start timestamp, close double")
    found = reports.realised_volatility(minutes).collect()
    assert [(r.isin, r.day, r.returns) for r in found] == [("A", NOON.date(), 2)]
    assert found[0].volatility == pytest.approx(math.sqrt(2) * math.log(2))
