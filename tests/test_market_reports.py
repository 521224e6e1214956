"""Indicators, index, correlations, misprints, outages and alerts."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from candlekit import jobs
from candlekit.operators import indicators, misprints, outages
from candlekit.streaming import alerts
from tests.compare import assert_same
from tests.test_streaming import same_rows, split_table

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
CLOSES = "isin string, window_start timestamp, close double"
QUOTES = "isin string, ts timestamp, seq long, log_partition int, price double"

CASES = [
    ("technical_indicators", ["isin", "window_start"]),
    ("market_index", ["window_start"]),
    ("instrument_correlations", ["isin_a", "isin_b"]),
    ("candle_corrections", ["isin", "window_start"]),
    ("feed_outages", ["silent_from"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_job_matches_sql(spark, sf001, name, key):
    assert assert_same(getattr(jobs, name)(spark, sf001), sf001, name, key, tolerance=1e-9) > 0


def at(**shift):
    return NOON + timedelta(**shift)


def test_smoothing_goes_on_over_small_batches(spark):
    rows = [(isin, at(minutes=3 * i), float((i * 7) % 11 + 1)) for isin in "AB" for i in range(60)]
    rows += [("flat", at(minutes=i), 5.0) for i in range(30)]
    candles = spark.createDataFrame(rows, CLOSES)
    whole = indicators.technical_indicators(candles).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        parts = indicators.technical_indicators(candles).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    order = lambda r: (r.isin, r.window_start)
    for a, b in zip(sorted(whole, key=order), sorted(parts, key=order), strict=True):
        assert a.ema_20 == pytest.approx(b.ema_20) and a.rsi_14 == (b.rsi_14 if b.rsi_14 is None else pytest.approx(b.rsi_14))
    flat = [r for r in whole if r.isin == "flat"]
    assert {r.rsi_14 for r in flat} == {None} and sum(r.sma_20 is None for r in flat) == 19


def test_a_new_instrument_does_not_move_the_index(spark):
    rows = [("A", 0, 10.0), ("A", 1, 20.0), ("B", 1, 500.0), ("C", 1, 0.0), ("B", 5, 250.0), ("A", 6, 30.0), ("B", 6, 500.0)]
    index = indicators.market_index(spark.createDataFrame([(i, at(minutes=m), c) for i, m, c in rows], CLOSES))
    found = [tuple(r)[1:] for r in index.orderBy("window_start").collect()]
    # Relatives: A 1, 2, 2, 3 and B -, 1, 0.5, 1.
    assert found == [(100, 1, 1), (200, 2, 2), (pytest.approx(200 * 2.5 / 3), 2, 1), (pytest.approx(200 * 4 / 3), 2, 2)]


def test_correlations_do_not_depend_on_tiles(spark):
    """1100 hours reach over two tiles; "flat" always grows by the same factor."""
    series = {"A": lambda h: 2.0 + h % 5, "B": lambda h: 9.0 - h % 5, "b": lambda h: 3.0 + h % 7, "flat": lambda h: 2.0 ** (h % 900)}
    rows = [(i, at(hours=h), f(h)) for i, f in series.items() for h in range(1100 if i != "flat" else 40)]
    candles = spark.createDataFrame(rows, CLOSES)
    collect = lambda **sizes: {(r.isin_a, r.isin_b): (r.hours, r.correlation) for r in indicators.correlations(candles, **sizes).collect()}
    one, many = collect(), collect(group_size=1)
    assert one.keys() == many.keys() and len(one) == 6
    for pair, (hours, correlation) in one.items():
        assert hours == many[pair][0] == (39 if "flat" in pair else 1099)
        assert (correlation is None) == (many[pair][1] is None) == ("flat" in pair)
        assert correlation is None or correlation == pytest.approx(many[pair][1], abs=1e-12)
    assert one["A", "B"][1] < -0.9


def test_instruments_with_too_few_returns_are_not_paired(spark):
    rows = [(isin, at(hours=h), 2.0 + h % 3) for isin, n in (("A", 21), ("B", 22), ("few", 20)) for h in range(n)]
    returns = indicators.hourly_returns(spark.createDataFrame(rows, CLOSES), 20)
    assert {(r.isin, r["count"]) for r in returns.groupBy("isin").count().collect()} == {("A", 20), ("B", 21)}


@pytest.mark.parametrize("rows_per_block", [1, 2, 3, 100])
def test_misprints_are_found_whatever_the_blocks(spark, tmp_path, rows_per_block):
    prices = [900, 10, 10, 100, 100, 100, 10, 11, 5, 11, 11, 14, 12, 0, 12, 70]
    quotes = spark.createDataFrame([("A", at(seconds=9 * i), i, i % 2, float(p)) for i, p in enumerate(prices)], QUOTES)
    marked = misprints.mark_misprints(quotes, str(tmp_path), rows_per_block=rows_per_block)
    assert sorted(r.seq for r in marked.where("misprint").collect()) == [1, 2, 3, 4, 5, 8, 13]
    found = misprints.corrected_candles(marked).orderBy("window_start").collect()
    assert [tuple(r)[2:] for r in found] == [(900, 900, 10, 10, 2, 5, 900, 10), (11, 14, 11, 12, 5, 2, 14, 0)]


def test_no_quotes_give_no_misprints(spark, tmp_path):
    marked = misprints.mark_misprints(spark.createDataFrame([], QUOTES), str(tmp_path))
    assert misprints.corrected_candles(marked).isEmpty()


def test_outages_are_longer_than_the_reconnect_delay(spark):
    seconds = [0, 5, 10.000001, 10.000001, 11, 3600 * 30, 3600 * 30 + 4, None]
    frames = spark.createDataFrame([(None if s is None else at(seconds=s),) for s in seconds], "ts timestamp")
    received = [(1, 5), (2, 7), (2, 7), (3, 7), (4, 11), (5, 12), (6, 3600 * 29), (7, 3600 * 30)]
    requests = spark.createDataFrame([(i, at(seconds=s), None) for i, s in received], "request_id long, received_at timestamp, isin string")
    found = outages.feed_outages(frames, requests).orderBy("silent_from").collect()
    assert [tuple(r)[2:] for r in found] == [(5000, 2), ((3600 * 30 - 11) * 1000, 2)]


def expected_alerts(quotes):
    """Every rule applied to the whole history of each instrument and partition."""
    histories, found = {}, set()
    for q in sorted(quotes, key=lambda q: q.seq):
        kept = histories.setdefault((q.log_partition, q.isin), [])
        if q.price <= 0 or (kept and q.ts < kept[-1].ts):
            continue
        kept.append(q)
        base = next(b for b in kept if b.ts >= q.ts - timedelta(minutes=30))
        if abs(q.price / base.price - 1) >= 0.05:
            found.add((q.log_partition, q.seq, q.isin, q.price, base.ts, base.price))
            kept[:] = [q]
    return found


def test_alerts_are_the_same_over_batches_and_restarts(spark, sf001, tmp_path):
    whole = jobs.price_alerts_streaming(spark, sf001, str(tmp_path / "whole"))
    expected = expected_alerts(jobs._log_quotes(spark, sf001).collect())
    assert {tuple(r) for r in whole.drop("ts", "change").collect()} == expected and expected

    landed, out = tmp_path / "landed", str(tmp_path / "out")
    landed.mkdir()
    split_table(spark, sf001, "quote_log", "log_offset", 3, str(landed))
    last = landed / "quote_log_002.parquet"
    last.rename(landed / "later.tmp")
    alerts.price_alerts(spark, str(landed), out, files_per_batch=1)
    (landed / "later.tmp").rename(last)
    for _ in range(2):
        alerts.price_alerts(spark, str(landed), out, files_per_batch=1)
    assert same_rows(alerts.read_alerts(spark, out), whole)
    # Only the quotes of the last half hour are carried from batch to batch.
    watched = spark.read.parquet(os.path.join(out, "watched")).groupBy("slot", "log_partition", "isin")
    assert watched.agg((F.max("ts") - F.min("ts")).alias("span")).where("span > 1800000000").isEmpty()
