"""Lookups that read the candle store, and the tables that jobs leave behind."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from candlekit import jobs
from candlekit.plans import candle_job, store


@pytest.fixture(scope="module")
def built_store(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    jobs.candle_stage2(spark, sf001, folder)
    return folder


def test_one_instrument_from_the_store(spark, sf001, built_store, capsys):
    rows = jobs.candle_stage2(spark, sf001).toPandas()
    isin = rows["isin"].value_counts().index[0]
    own = sorted(rows[rows["isin"] == isin]["window_start"])
    as_of = own[len(own) // 2].to_pydatetime()
    want = [t for t in own if as_of - timedelta(minutes=30) <= t <= as_of]
    found = jobs.recent_candles(spark, sf001, isin, as_of, built_store)
    assert [r["window_start"] for r in found.collect()] == [t.to_pydatetime() for t in want]
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(day" in plan and "EqualTo(isin" in plan

    # Both ends of the range are inclusive.
    ends = [as_of, as_of + timedelta(minutes=30)]
    assert all(as_of in [r["window_start"] for r in jobs.recent_candles(spark, sf001, isin, t, built_store).collect()] for t in ends)
    late = jobs.recent_candles(spark, sf001, isin, ends[1] + timedelta(milliseconds=1), built_store)
    assert as_of not in [r["window_start"] for r in late.collect()]


def test_unknown_and_missing_instrument(spark, sf001, built_store):
    assert jobs.recent_candles(spark, sf001, "no such", "2024-03-05 12:00:00", built_store).isEmpty()
    assert jobs.recent_candles(spark, sf001, "no such", None, built_store).isEmpty()
    with pytest.raises(ValueError):
        jobs.recent_candles(spark, sf001, None, "2024-03-05 12:00:00", built_store)


def test_requests_without_instrument_are_reported(spark, sf001, tmp_path):
    jobs.serve_lookups(spark, sf001, str(tmp_path))
    errors = store.read_table(spark, os.path.join(str(tmp_path), "request_errors"))
    requests = spark.read.parquet(os.path.join(sf001, "lookup_requests.parquet"))
    assert errors.count() == requests.where("isin is null").distinct().count()


def test_expired_days_free_their_storage(spark, tmp_path):
    """Two instruments in partitions of their own: one stopped days ago and keeps
    its last half hour, of the other only the last day is left."""
    end = datetime(2024, 3, 8, 0, 10, tzinfo=timezone.utc)
    ends = [("old", end - timedelta(days=3), 0), ("new", end - timedelta(days=2), 1), ("new", end - timedelta(minutes=20), 1), ("new", end, 1)]
    rows = [(i, t - timedelta(minutes=1), t, 1.0, 2.0, 0.5, 1.5, t, n, p) for n, (i, t, p) in enumerate(ends)]
    schema = "isin string, window_start timestamp, window_end timestamp, open double, high double, low double, close double, ts timestamp, seq long, log_partition int"
    path = str(tmp_path / "store")
    kept = candle_job.build_retained_store(spark, spark.createDataFrame(rows, schema), path, str(tmp_path / "run"))
    assert sorted(p.name for p in (tmp_path / "store").glob("day=*")) == ["day=2024-03-05", "day=2024-03-07", "day=2024-03-08"]
    assert sorted((r.isin, r.window_end.replace(tzinfo=timezone.utc)) for r in kept.collect()) == [("new", ends[2][1]), ("new", end), ("old", ends[0][1])]
