"""Logs keep every record, and decoders refuse what is not one JSON object."""

import os

from pyspark.sql import functions as F

from candlekit import jobs
from candlekit.plans import candle_job, store
from candlekit.sources import candle_log, quote_log


def log(spark, payloads):
    rows = [("A", p, "t", 0, i) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_key string, payload string, topic string, log_partition int, log_offset long")
    return df.withColumn("log_time", F.timestamp_seconds(F.lit(1_700_000_000)))


def test_inputs_of_one_day_both_stay_and_a_rerun_adds_nothing(spark, tmp_path):
    path = os.path.join(tmp_path, "log")
    quotes = spark.createDataFrame([("A", i, float(i)) for i in range(4)], "isin string, seq long, price double")
    quotes = quotes.withColumn("ts", F.timestamp_seconds(F.lit(1_700_000_000)))
    for source, rows in (("one", quotes.where("seq < 2")), ("two", quotes.where("seq >= 2")), ("one", quotes.where("seq < 2"))):
        candle_job.publish_quotes(rows, path, source)
    assert sorted(r.seq for r in store.read_table(spark, path).collect()) == [0, 1, 2, 3]


def test_candles_get_their_offsets_before_their_payload(spark):
    """Two instruments and one window end; the text is not sorted or sent around."""
    at, prices = F.timestamp_seconds(F.lit(1_700_000_000)), {c: F.lit(1.0) for c in ("open", "high", "low", "close")}
    candles = spark.createDataFrame([("B",), ("A",)], "isin string").withColumns({c: at for c in ("window_end", "open_ts", "close_ts")} | prices)
    placed = candle_job._with_offsets(candles)
    assert "payload" not in placed.columns
    assert {r.isin: r.log_offset - 1_700_000_000_000 * 1_000_000 for r in placed.collect()} == {"A": 1, "B": 2}


def test_records_are_sorted_before_their_text_is_made(spark, tmp_path, monkeypatch):
    at, prices = F.timestamp_seconds(F.lit(1_700_000_000)), {c: F.lit(1.0) for c in ("open", "high", "low", "close")}
    candles = spark.createDataFrame([("B",), (None,), ("A",)], "isin string").withColumns({c: at for c in ("window_end", "open_ts", "close_ts")} | prices)
    received, records = [], candle_job._as_records
    monkeypatch.setattr(candle_job, "_as_records", lambda rows: received.append(rows._jdf.queryExecution().analyzed().nodeName()) or records(rows))
    path = os.path.join(tmp_path, "log")
    candle_job.publish_candles(candles, path, "one")
    assert received == ["Sort"]
    assert [r.msg_key for r in store.read_table(spark, path).collect()] == [None, "A", "B"]


def test_text_behind_the_object_is_malformed(spark):
    good = ['{"price":1.5}', ' {"price":"2", "x":[1,"]"]} \n']
    bad = ['{"price":1}{"price":2}', '{"price":1} x }', '{"price":1},{"price":2}', '{"price":1}],[{"price":2}', "[1]", '{"price":1']
    quotes, rejects = quote_log.read_quotes(log(spark, good + bad))
    assert sorted(r.price for r in quotes.collect()) == [1.5, 2.0]
    assert {r.reason for r in rejects.collect()} == {"malformed"} and rejects.count() == len(bad)
    _, rejects = quote_log.read_quotes(log(spark, ['{"price":"1.5\\n"}']))
    assert [r.reason for r in rejects.collect()] == ["bad_price"]


def test_times_that_are_no_timestamps_leave_no_window(spark):
    rows = ['{"openTimestamp":%s,"closeTimestamp":1700000000.5,"openPrice":1}' % x for x in ('"soon"', "1e300", '"1"', "1.7e9")]
    candles, rejects = candle_log.read_candles(log(spark, rows))
    assert candles.count() == 1 and [r.reason for r in rejects.collect()] == ["no_window"] * 3


def test_an_empty_range_of_days_gives_no_rows(spark, sf0001):
    assert jobs.backfill_candle_days(spark, sf0001, "1999-01-01", "1999-01-02").isEmpty()


def test_a_cutoff_before_all_events_merges_them_all(spark, sf0001):
    merged = jobs.instrument_catalog_merge(spark, sf0001, cutoff=-1)
    assert merged.count() == jobs.instrument_catalog(spark, sf0001).count() > 0


def exchanges(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_candles_are_dealt_out_once_for_offsets_and_files(spark):
    at, prices = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id")), {c: F.lit(1.0) for c in ("open", "high", "low", "close")}
    candles = spark.range(9).withColumns({c: at for c in ("window_end", "open_ts", "close_ts")} | prices)
    candles = candles.select("*", F.lit("A").alias("isin"), F.floor(F.col("id") / 3).alias("slot"))
    assert exchanges(candle_job._with_offsets(candles.repartition("slot"))) == 1


def test_a_log_that_has_each_record_once_is_not_searched_for_copies(spark):
    rows = log(spark, ['{"openTimestamp":1,"closeTimestamp":61,"closingPrice":2}', "[1]"])
    candles, rejects = candle_log.read_candles(rows, repeated=False)
    assert exchanges(candles) == 0
    assert [r.close for r in candles.collect()] == [2.0]
    assert [r.reason for r in rejects.union(rejects).distinct().collect()] == ["malformed"]


def test_copies_of_a_rejected_record_are_one_reject(spark):
    rows = log(spark, ["[1]", '{"price":1}'])
    quotes, rejects = quote_log.read_quotes(rows.union(rows))
    assert quotes.count() == rejects.count() == 1


def test_days_of_a_log_are_found_without_looking_for_copies(spark, sf0001):
    days = jobs._quoted_days(spark, sf0001)
    quotes = jobs._log_quotes(spark, sf0001)
    assert exchanges(days) == 0
    assert tuple(days.first()) == tuple(quotes.agg(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).first())
