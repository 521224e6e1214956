"""Streams over input split into several files end with the batch result."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlekit import jobs
from candlekit.streaming import jobs as ST


def split_table(spark, source_dir, table, order, parts, target):
    df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.filter(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            piece = piece.filter(F.col(order) <= edges[i + 1])
        pdf = piece.toPandas()
        for c in pdf.columns:
            if str(pdf[c].dtype).startswith("datetime64"):
                pdf[c] = pdf[c].dt.tz_localize("UTC")
        pdf.to_parquet(os.path.join(target, f"{table}_{i:03d}.parquet"), coerce_timestamps="us")


def test_stage_two_stream_in_batches_equals_batch(spark, sf001):
    landed = tempfile.mkdtemp(prefix="candlekit-landed-")
    out = tempfile.mkdtemp(prefix="candlekit-stream-")
    split_table(spark, sf001, "candle_log", "log_offset", 3, landed)
    ST.candle_stage2(spark, landed, out, files_per_batch=1)
    streamed = ST.read_store(spark, out)
    batch = jobs._stage2(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_catalog_stream_in_batches_equals_batch(spark, sf001):
    landed = tempfile.mkdtemp(prefix="candlekit-landed-")
    out = tempfile.mkdtemp(prefix="candlekit-stream-")
    split_table(spark, sf001, "instrument_frames", "seq", 3, landed)
    ST.instrument_catalog(spark, landed, out, files_per_batch=1)
    streamed = ST.read_catalog(spark, out)
    from candlekit.operators import catalog as K

    batch = K.current(jobs._events(spark, sf001))
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_ingest_stream_resumes_after_stop(spark, sf001):
    landed = tempfile.mkdtemp(prefix="candlekit-landed-")
    out = tempfile.mkdtemp(prefix="candlekit-stream-")
    split_table(spark, sf001, "quote_frames", "seq", 2, landed)
    # First run sees one file; a later run with the same checkpoint takes the rest.
    os.rename(os.path.join(landed, "quote_frames_001.parquet"), os.path.join(landed, "later.tmp"))
    ST.ingest_quote_feed(spark, landed, out, files_per_batch=1)
    os.rename(os.path.join(landed, "later.tmp"), os.path.join(landed, "quote_frames_001.parquet"))
    ST.ingest_quote_feed(spark, landed, out, files_per_batch=1)
    streamed = ST.read_quote_table(spark, out)
    batch = jobs.ingest_quote_feed(spark, sf001, out_dir=tempfile.mkdtemp(prefix="candlekit-batch-"))
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stage_one_stream_in_batches_equals_batch(spark, sf001, tmp_path):
    landed, out = tmp_path / "landed", str(tmp_path / "out")
    landed.mkdir()
    split_table(spark, sf001, "quote_log", "log_offset", 3, str(landed))
    # The last file comes after a stop.
    last = landed / "quote_log_002.parquet"
    last.rename(landed / "later.tmp")
    ST.candle_stage1(spark, str(landed), out, files_per_batch=1)
    early = spark.createDataFrame(ST.read_released(spark, out).where("batch is not null").collect(), ST.RELEASED)
    (landed / "later.tmp").rename(last)
    for _ in range(2):
        ST.candle_stage1(spark, str(landed), out, files_per_batch=1)
    streamed = ST.read_released(spark, out)
    assert same_rows(streamed.drop("batch"), jobs.candle_stage1(spark, sf001))
    assert early.exceptAll(streamed).isEmpty() and not early.isEmpty()
    logged = spark.read.parquet(os.path.join(out, "candle_log"))
    assert logged.count() == logged.select("log_partition", "log_offset").distinct().count() == streamed.where("batch is not null").count()
    # Only the quotes of the last minute of each partition are kept.
    kept = spark.read.parquet(os.path.join(out, "kept_quotes"))
    assert kept.count() < spark.read.parquet(os.path.join(sf001, "quote_log.parquet")).count() / 10


def frames(spark, folder, name, quotes):
    start = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
    rows = [(seq, start + timedelta(seconds=s), json.dumps({"data": {"isin": isin, "price": price}})) for seq, isin, s, price in quotes]
    table = pa.table({"seq": [r[0] for r in rows], "ts": pa.array([r[1] for r in rows], pa.timestamp("us", "UTC")), "payload": [r[2] for r in rows]})
    pq.write_table(table, os.path.join(folder, f"quote_frames{name}.parquet"))


def test_a_quote_at_the_very_end_of_a_window_counts_after_a_restart(spark, tmp_path):
    """The first run stops at the exact end of a window, in which the second
    still has a quote."""
    first = [(1, "A", 0, 10.0), (2, "A", 60, 20.0), (3, "B", 60, 7.0)]
    second = [(3, "B", 60, 7.0), (4, "A", 60, 99.0), (5, "B", 70, 8.0), (6, "A", 1, 1.0), (7, "A", 300, 5.0)]
    whole, landed = tmp_path / "whole", tmp_path / "landed"
    for folder in (whole, landed):
        folder.mkdir()
    frames(spark, whole, "", first + second[1:])
    frames(spark, landed, "_1", first)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")

    def run():
        ST.candle_stage1(spark, str(landed), one, table="quote_frames")
        ST.candle_stage2(spark, os.path.join(one, "candle_log"), two, own_folder=True, due_path=os.path.join(one, "due"))
        return ST.read_store(spark, two)

    assert run().where("isin = 'A'").orderBy("window_end").collect()[0]["close"] == 10.0
    frames(spark, landed, "_2", second)
    assert same_rows(run(), jobs.candle_job(spark, str(whole)))
    assert same_rows(run(), jobs.candle_job(spark, str(whole)))


FOLDER_STREAMS = [
    ("candle_stage2_streaming", ["candle_log"]),
    ("candle_stage1_streaming", ["quote_log"]),
    ("ingest_quote_feed_streaming", ["quote_frames"]),
    ("instrument_catalog_streaming", ["instrument_frames"]),
    ("lookup_service_streaming", ["quote_frames", "lookup_requests"]),
    ("minute_ohlc_streaming", ["quote_log"]),
    ("price_alerts_streaming", ["quote_log"]),
]


def as_folders(spark, source_dir, tables, target):
    """Tables as folders of several files, as other jobs write them."""
    for table in tables:
        spark.read.parquet(os.path.join(source_dir, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(target, f"{table}.parquet"))
    return str(target)


def test_candle_job_stream_reads_a_table_that_is_a_folder(spark, sf0001, tmp_path):
    landed = as_folders(spark, sf0001, ["quote_frames"], tmp_path)
    assert same_rows(jobs.candle_job_streaming(spark, landed), jobs.candle_job_streaming(spark, sf0001))


@pytest.mark.parametrize("name,tables", FOLDER_STREAMS)
def test_stream_finds_tables_that_are_folders(spark, sf0001, tmp_path, name, tables):
    assert not getattr(jobs, name)(spark, as_folders(spark, sf0001, tables, tmp_path)).isEmpty()
