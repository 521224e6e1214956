"""JSON answers and exports against the candles that SQL finds, and the minutes
that a stream has completed against those of the batch job."""

import json
import os
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from candlekit import jobs
from candlekit import sql as reference_sql
from tests.compare import duckdb_frame

PRICES = {"openPrice": "open", "highPrice": "high", "lowPrice": "low", "closingPrice": "close"}
TIMES = {"openTimestamp": "open_ts", "closeTimestamp": "close_ts"}


def expected(folder, name, key):
    """The candles of a statement as the service writes them, by ``key``."""
    out = defaultdict(list)
    for row in duckdb_frame(folder, reference_sql.load(name)).sort_values("window_start").to_dict("records"):
        times = {k: None if pd.isna(row[c]) else Decimal(row[c].value // 1000).scaleb(-6) for k, c in TIMES.items()}
        out[key(row)].append(times | {k: None if pd.isna(row[c]) else row[c] for k, c in PRICES.items()})
    return out


def parsed(text):
    """The candles of a JSON array, with times as exact decimals of nine digits."""
    candles = json.loads(text, parse_float=Decimal)
    for candle in candles:
        assert list(candle) == ["openTimestamp", "closeTimestamp", "openPrice", "highPrice", "lowPrice", "closingPrice"]
        assert all(candle[k] is None or candle[k].as_tuple().exponent == -9 for k in TIMES)
        candle.update({k: None if candle[k] is None else float(candle[k]) for k in PRICES})
    return candles


def test_lookup_answers_as_json(spark, sf0001):
    want = expected(sf0001, "serve_lookups", lambda row: row["request_id"])
    requests = spark.read.parquet(os.path.join(sf0001, "lookup_requests.parquet")).where("isin is not null").distinct()
    got = jobs.lookup_responses_json(spark, sf0001).collect()
    assert sorted((r.request_id, r.isin) for r in got) == sorted((r.request_id, r.isin) for r in requests.collect())
    assert any(r.json == "[]" for r in got) and any(r.candles for r in got)
    for row in got:
        assert parsed(row.json) == want.get(row.request_id, []) and row.candles == len(want.get(row.request_id, []))


def test_export_of_the_store_as_json(spark, sf0001, tmp_path):
    want = expected(sf0001, "candle_stage2", lambda row: (row["isin"], row["window_start"].date()))
    got = jobs.candles_to_json(spark, sf0001, str(tmp_path)).collect()
    assert {(r.isin, r.day): parsed(r.json) for r in got} == want and len(got) == len(want)
    assert all(r.candles == len(want[r.isin, r.day]) for r in got)
    assert {p.name for p in (tmp_path / "export").glob("day=*")} == {f"day={day}" for _, day in want}


def test_minutes_of_a_stream_are_those_of_the_batch_job_once_complete(spark, sf0001):
    batch = jobs.minute_ohlc(spark, sf0001)
    last = jobs.read_quote_log(spark, sf0001).agg(F.max("ts")).first()[0]
    complete = batch.where(F.col("window_end") <= F.lit(last - timedelta(minutes=10)))
    streamed = jobs.minute_ohlc_streaming(spark, sf0001)
    assert 0 < complete.count() == streamed.count() and streamed.exceptAll(complete).isEmpty()
