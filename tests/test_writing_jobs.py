import json

import pytest

from candlekit import jobs
from tests.compare import duckdb_frame
from candlekit import sql as oracle

CASES = [
    ("candle_store_merge", ["isin", "window_start"]),
    ("instrument_catalog_merge", ["isin"]),
    ("backfill_candle_days", ["isin", "window_start"]),
]


def test_publish_quote_log_round_trip(spark, sf001):
    records = jobs.publish_quote_log(spark, sf001).toPandas()
    quotes = duckdb_frame(sf001, oracle.load("ingest_quote_feed"))
    assert len(records) == len(quotes)
    parsed = records["payload"].map(json.loads)
    assert all(set(p) == {"isin", "price"} for p in parsed)
    got = {(int(s), k, p["isin"], p["price"]) for s, k, p in zip(records["seq"], records["msg_key"], parsed)}
    want = {(int(s), i, i, float(p)) for s, i, p in zip(quotes["seq"], quotes["isin"], quotes["price"])}
    assert got == want
