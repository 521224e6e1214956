import random
from datetime import datetime, timedelta, timezone

from candlekit import jobs
from candlekit.operators import candles
from tests.compare import assert_same


def test_read_quote_log_matches_sql(spark, sf001):
    assert_same(jobs.read_quote_log(spark, sf001), sf001, "read_quote_log", ["log_partition", "seq"])


def test_long_windows_over_many_stretches_of_one_instrument(spark):
    """Invented quotes of one instrument, against each window by itself."""
    rng = random.Random(6)
    start = datetime(2024, 3, 4, 11, 30, tzinfo=timezone.utc)
    quotes = [("A", start + timedelta(milliseconds=rng.randrange(5_400_000)), i, float(rng.randrange(1000))) for i in range(600)]
    table = spark.createDataFrame(quotes, "isin string, ts timestamp, seq long, price double")
    hour, step = timedelta(hours=1), timedelta(milliseconds=1)
    want = {}
    for begin in {t - hour for _, t, *_ in quotes} | {t + step for _, t, *_ in quotes}:
        held = [(seq, price) for _, t, seq, price in quotes if begin <= t <= begin + hour]
        if held:
            prices = [p for _, p in held]
            want[begin] = (min(held)[1], max(prices), min(prices), max(held)[1], len(held))
    found = candles.sliding_ohlc(table, 3_600_000)
    assert {r.window_start.replace(tzinfo=timezone.utc): (r.open, r.high, r.low, r.close, r.n) for r in found.collect()} == want


def exchanges(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_windows_are_not_dealt_out_again(spark, tmp_path):
    """Quotes go to their tasks once; after that only totals of stretches move."""
    timed = spark.createDataFrame([("A", datetime(2024, 3, 4), 1, 1.0, datetime(2024, 3, 4))], "isin string, ts timestamp, seq long, price double, stream_time timestamp")
    timed.write.parquet(str(tmp_path / "timed"))
    timed = spark.read.parquet(str(tmp_path / "timed"))
    assert exchanges(candles.open_windows(timed, 60_000)) == 1
    assert exchanges(candles.sliding_ohlc(timed, 60_000)) == 1
    assert exchanges(candles.sliding_ohlc(timed, 3_600_000)) <= 4


def test_prices_nobody_reads_are_not_worked_out(spark):
    timed = spark.createDataFrame([("A", datetime(2024, 3, 4), 1, 1.0, datetime(2024, 3, 4))], "isin string, ts timestamp, seq long, price double, stream_time timestamp")
    windows = candles.open_windows(timed, 60_000)
    plan = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" in plan(windows)
    assert "max_by" not in plan(windows.select("isin", "window_start"))


def test_windows_with_late_quotes_are_merged_without_sorting(spark):
    timed = spark.createDataFrame([("A", datetime(2024, 3, 4), 1, 1.0, datetime(2024, 3, 4))], "isin string, ts timestamp, seq long, price double, stream_time timestamp")
    assert "SortAggregate" not in candles.open_windows(timed, 60_000)._jdf.queryExecution().executedPlan().toString()


def test_late_windows_need_two_sorts_and_are_not_gathered(spark):
    timed = spark.createDataFrame([("A", datetime(2024, 3, 4), 1, 1.0, datetime(2024, 3, 4))], "isin string, ts timestamp, seq long, price double, stream_time timestamp")
    plan = candles.open_windows(timed, 60_000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2 and "Aggregate" not in plan


def test_late_quotes_count_in_each_window_still_open(spark):
    """Invented quotes, some late, repeated or without an instrument, against each window by itself."""
    rng = random.Random(7)
    start, step, minute = datetime(2024, 3, 4, 11, 30, tzinfo=timezone.utc), timedelta(milliseconds=1), timedelta(minutes=1)
    quotes = []
    for i in range(300):
        t = start + step * rng.randrange(200_000)
        quotes.append((rng.choice(["A", "B", None]), t, i, float(rng.randrange(1000)), t + step * rng.choice([0, 0, 1, rng.randrange(60_000), 60_001, 70_000])))
    quotes += quotes[:20]
    want = {}
    for isin in ("A", "B", None):
        own = [q for q in quotes if q[0] == isin]
        starts = {t - minute for _, t, _, _, clock in own if t >= clock} | {t + step for _, t, _, _, clock in own if t + step + minute >= clock}
        for begin in starts:
            held = [(seq, price) for _, t, seq, price, clock in own if clock - minute <= begin <= t]
            if held:
                prices = [p for _, p in held]
                want[isin, begin] = (min(held)[1], max(prices), min(prices), max(held)[1], len(held))
    timed = spark.createDataFrame(quotes, "isin string, ts timestamp, seq long, price double, stream_time timestamp")
    found = candles.open_windows(timed, 60_000).collect()
    assert {(r.isin, r.window_start.replace(tzinfo=timezone.utc)): (r.open, r.high, r.low, r.close, r.n) for r in found} == want
    assert len(found) == len(want)
    assert candles.open_windows(timed.limit(0), 60_000).count() == 0


def test_late_quotes_are_dropped_from_quotes_written_once(spark, monkeypatch):
    quotes = spark.createDataFrame([("A", datetime(2024, 3, 4), 1, 1.0, 0)], "isin string, ts timestamp, seq long, price double, log_partition int")
    written = []
    monkeypatch.setattr(candles, "stage", lambda spark, rows, folder: written.append(folder) or rows)
    assert candles.drop_late(quotes).count() == candles.release(quotes).count() == 1
    assert len(written) == 2


def test_windows_of_a_step_are_worked_out_once(spark):
    """One window has passed, one ends exactly at stream time."""
    at = [datetime(2024, 3, 4, 12, minute) for minute in (0, 1, 5)]
    timed = spark.createDataFrame([("A", t, i, 1.0, t) for i, t in enumerate(at)], "isin string, ts timestamp, seq long, price double, stream_time timestamp")
    passed = spark.createDataFrame([(None, at[-1])], "before timestamp, after timestamp")
    settled, due, kept = candles.release_next(timed, passed, 60_000, [])
    assert exchanges(settled) == exchanges(due) == 0
    assert [r.window_end for r in due.collect()] == at[-1:] and kept.count() == 1
    assert settled.count() == 3
