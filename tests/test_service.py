"""Lookups as of their arrival, against a replay of each one by itself."""

import os
import shutil
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from candlekit import jobs
from tests.test_streaming import same_rows, split_table

MINUTE, LOOKBACK, MS = timedelta(minutes=1), timedelta(minutes=30), timedelta(milliseconds=1)
PRICES = ("open", "high", "low", "close")


def requests_of(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "lookup_requests.parquet")).distinct().where("isin is not null")
    return rows.orderBy("request_id").collect()


def test_answers_are_those_of_the_moment(spark, sf0001, tmp_path):
    landed = tmp_path / "landed"
    landed.mkdir()
    split_table(spark, sf0001, "quote_frames", "seq", 2, str(landed))
    split_table(spark, sf0001, "lookup_requests", "request_id", 2, str(landed))
    aside = tmp_path / "aside"
    aside.mkdir()
    later = ["quote_frames_001.parquet", "lookup_requests_000.parquet"]
    for name in later:
        shutil.move(landed / name, aside / name)
    out = str(tmp_path / "out")
    jobs.lookup_service_streaming(spark, str(landed), out).count()
    for name in later:
        shutil.move(aside / name, landed / name)
    found = jobs.lookup_service_streaming(spark, str(landed), out)
    assert same_rows(found, jobs.lookup_service_streaming(spark, sf0001))
    errors = spark.read.parquet(os.path.join(out, "request_errors"))
    assert errors.count() == spark.read.parquet(os.path.join(sf0001, "lookup_requests.parquet")).where("isin is null").distinct().count()

    quotes = jobs.ingest_quote_feed(spark, sf0001).orderBy("seq").collect()
    highs, high = [], None
    for q in quotes:
        high = q.ts if high is None else max(high, q.ts)
        highs.append(high)
    own = defaultdict(list)
    stage_one = tmp_path / "out" / "stage_one"
    candles = spark.read.parquet(str(stage_one / "released")).drop("batch").unionByName(spark.read.parquet(str(stage_one / "due_candles")))
    for c in candles.collect():
        own[c.isin].append(c)
    want = set()
    for r in requests_of(spark, sf0001):
        clock = max((t for t in highs if t <= r.received_at), default=None)
        known = [c for c in own[r.isin] if clock and r.received_at - LOOKBACK - MINUTE <= c.window_end <= clock]
        starts = {c.window_end - MINUTE for c in known} | {c.window_end + MS for c in known}
        for start in starts:
            held = [c for c in known if start <= c.window_end <= start + MINUTE]
            if held and r.received_at - LOOKBACK <= start <= r.received_at:
                last = max(held, key=lambda c: c.window_end)
                want.add((r.request_id, r.isin, start, start + MINUTE, last.window_start, last.window_end, *(last[p] for p in PRICES), len(held)))
    rows = found.collect()
    assert len(rows) == len(want) > 0 and {tuple(r) for r in rows} == want


def test_open_and_released_windows_are_counted_per_lookup(spark, sf0001):
    quotes = jobs.read_quote_log(spark, sf0001).orderBy("log_partition", "seq").collect()
    heard, by_isin = {}, defaultdict(list)
    partition_times = defaultdict(list)
    for q in quotes:
        heard[q.log_partition] = max(q.ts, heard.get(q.log_partition, q.ts))
        by_isin[q.isin].append((q.ts, heard[q.log_partition], q.log_partition))
        partition_times[q.log_partition].append(heard[q.log_partition])
    want = defaultdict(Counter)
    for r in requests_of(spark, sf0001):
        known = [(t, st, p) for t, st, p in by_isin[r.isin] if st <= r.received_at]
        clock = max((st for p in {p for *_, p in known} for st in partition_times[p] if st <= r.received_at), default=None)
        starts = {t - MINUTE for t, st, _ in known if t >= st} | {t + MS for t, st, _ in known if t + MS + MINUTE >= st}
        starts = {s for s in starts if r.received_at - LOOKBACK <= s <= r.received_at}
        windows = [s for s in starts if any(s <= t <= s + MINUTE and s + MINUTE >= st for t, st, _ in known)]
        was_open, released = any(s + MINUTE > clock for s in windows), any(s + MINUTE <= clock for s in windows)
        want[r.isin].update(lookups=1, open_hits=was_open, released_hits=released, no_hits=not windows)
    found = {r.isin: r.asDict() for r in jobs.lookup_latency_report(spark, sf0001).collect()}
    assert found == {isin: {"isin": isin, **{k: c[k] for k in ("lookups", "open_hits", "released_hits", "no_hits")}} for isin, c in want.items()}
    assert sum(c["open_hits"] for c in want.values()) > 0
