"""Runnable jobs: each takes a Spark session and the folder holding the landed
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

The functions here only wire inputs to operators; the data work lives in
``candlekit.operators``, ``candlekit.sources`` and ``candlekit.plans``. Jobs
whose duty includes writing tables (ingest, publish, store) do so under a
fresh folder inside the session's shared ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit import session as S
from candlekit.functions.times import MS_PER_HOUR
from candlekit.operators import candles as C
from candlekit.operators import catalog as K
from candlekit.operators import indicators as I
from candlekit.operators import lookup as L
from candlekit.operators import misprints as M
from candlekit.operators import outages as O
from candlekit.operators import quality as Q
from candlekit.operators import reports as P
from candlekit.operators import restage as R
from candlekit.operators import service as V
from candlekit.plans import candle_job as J
from candlekit.plans import store
from candlekit.sources import candle_log as CL
from candlekit.streaming import alerts
from candlekit.streaming import jobs as ST
from candlekit.streaming import service
from candlekit.sources import instrument_feed as IF
from candlekit.sources import quote_feed as QF
from candlekit.sources import quote_log as QL
from candlekit.tables import CANDLE_COLUMNS, CANDLES, read_landed

WINDOW_MS = 60_000


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or S.run_folder(spark, job)


def _stored_by_day(candles: DataFrame, path: str) -> DataFrame:
    """Write candles partitioned by UTC date of window_start and read them back."""
    rows = store.with_day(candles, "window_start")
    store.overwrite_partitions(rows, path, ["day"], ["isin", "window_start"])
    return store.read_table(candles.sparkSession, path, rows.schema).select(*candles.columns)


def _log_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    S.prepare(spark)
    quotes, _ = QL.read_quotes(read_landed(spark, data_dir, "quote_log"))
    return quotes


# -- quote log --------------------------------------------------------------


def _quarantined_quotes(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Quotes of the quote log, with its rejected records written to ``out``."""
    S.prepare(spark)
    quotes, rejects = QL.read_quotes(read_landed(spark, data_dir, "quote_log"))
    store.write_table(rejects, os.path.join(out, "quote_log_rejects"))
    return quotes


def read_quote_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed quotes of the quote log: key as instrument, offset as order.
    Rejected records are quarantined with their reason."""
    return _quarantined_quotes(spark, data_dir, _out(spark, "read_quote_log", out_dir))


def quote_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote log records that cannot become quotes, with the first reason."""
    S.prepare(spark)
    _, rejects = QL.read_quotes(read_landed(spark, data_dir, "quote_log"))
    return rejects


# -- stage-one candles -----------------------------------------------------


def sliding_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """60 s data-anchored sliding candles over every quote of the quote log."""
    return C.sliding_ohlc(_log_quotes(spark, data_dir), WINDOW_MS)


def sliding_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same sliding candles with a one-hour window."""
    return C.sliding_ohlc(_log_quotes(spark, data_dir), MS_PER_HOUR)


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 60 s candles under the late-data rule of the quote log."""
    return C.drop_late(_log_quotes(spark, data_dir), WINDOW_MS, ["log_partition"])


def late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes behind stream time, their lateness, and whether a window took them."""
    return C.late_quotes(_log_quotes(spark, data_dir), WINDOW_MS, ["log_partition"])


def lateness_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition, how far quotes ran behind and how many were lost."""
    quotes = _log_quotes(spark, data_dir)
    late = C.late_quotes(quotes, WINDOW_MS, ["log_partition"])
    return C.lateness_by_partition(quotes, late, ["log_partition"])


def final_candles(spark: SparkSession, data_dir: str, stream_time=None) -> DataFrame:
    """Sliding candles whose window closed by ``stream_time`` (default: the
    largest quote time, which holds back only windows ending after every
    quote)."""
    quotes = _log_quotes(spark, data_dir)
    candles = C.sliding_ohlc(quotes, WINDOW_MS)
    if stream_time is not None:
        return C.final_candles(candles, stream_time)
    last = quotes.agg(F.max("ts").alias("__t"))
    return (
        candles.crossJoin(F.broadcast(last))
        .filter(F.col("window_end") <= F.col("__t"))
        .drop("__t")
    )


def candle_stage1(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage one: final 60 s candles, late quotes dropped, closed windows only.

    Writes rejected records, the candles as a table partitioned by UTC date of
    window_start, and the same candles as records of a candle log."""
    out = _out(spark, "candle_stage1", out_dir)
    released = C.release(_quarantined_quotes(spark, data_dir, out), WINDOW_MS, ["log_partition"])
    candles = _stored_by_day(released, os.path.join(out, "candles"))
    J.publish_candles(candles, os.path.join(out, "candle_log"), store.source_name(data_dir))
    return candles


def ohlc_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candle per instrument over its whole history."""
    return C.whole_history_ohlc(_log_quotes(spark, data_dir))


def last_quote_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-price snapshot: the last quote to arrive per instrument."""
    return C.last_quote(_log_quotes(spark, data_dir))


def minute_ohlc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candles on clock-aligned UTC minutes, written as a table partitioned by
    UTC date of window_start."""
    out = _out(spark, "minute_ohlc", out_dir)
    return _stored_by_day(C.clock_ohlc(_log_quotes(spark, data_dir), "minute"), os.path.join(out, "candles"))


def hourly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles on clock-aligned UTC hours."""
    return C.clock_ohlc(_log_quotes(spark, data_dir), "hour")


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles on UTC calendar days."""
    return C.clock_ohlc(_log_quotes(spark, data_dir), "day")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute candles with missing minutes filled from the previous candle."""
    return C.fill_gaps(C.clock_ohlc(_log_quotes(spark, data_dir), "minute"))


# -- feeds ---------------------------------------------------------------


def ingest_quote_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode quote frames, quarantine rejects, write quotes partitioned by
    UTC date of ts, and return the quote table."""
    S.prepare(spark)
    out = _out(spark, "ingest_quote_feed", out_dir)
    quotes, rejects = QF.decode(read_landed(spark, data_dir, "quote_frames"))
    store.write_table(rejects, os.path.join(out, "quote_rejects"))
    store.overwrite_partitions(store.with_day(quotes, "ts"), os.path.join(out, "quotes"), ["day"], ["isin", "seq"])
    return store.read_table(spark, os.path.join(out, "quotes")).select("isin", "ts", "seq", "price")


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote frames that cannot become quotes, with the first reason."""
    S.prepare(spark)
    return QF.decode(read_landed(spark, data_dir, "quote_frames"))[1]


def ingest_instrument_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode instrument frames into ADD/DELETE events, quarantine the rest,
    write the events and return them."""
    S.prepare(spark)
    out = _out(spark, "ingest_instrument_feed", out_dir)
    events, rejects = IF.decode(read_landed(spark, data_dir, "instrument_frames"))
    store.write_table(rejects, os.path.join(out, "instrument_rejects"))
    store.write_table(events, os.path.join(out, "instrument_events"))
    return store.read_table(spark, os.path.join(out, "instrument_events"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    S.prepare(spark)
    return IF.decode(read_landed(spark, data_dir, "instrument_frames"))[0]


def instrument_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument frames that cannot become events, with the first reason."""
    S.prepare(spark)
    return IF.decode(read_landed(spark, data_dir, "instrument_frames"))[1]


# -- candle log ------------------------------------------------------------


def _log_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    S.prepare(spark)
    return CL.read_candles(read_landed(spark, data_dir, "candle_log"))[0]


def read_candle_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed candles of the candle log. Rejected records are quarantined with
    their reason."""
    S.prepare(spark)
    candles, rejects = CL.read_candles(read_landed(spark, data_dir, "candle_log"))
    store.write_table(rejects, os.path.join(_out(spark, "read_candle_log", out_dir), "candle_log_rejects"))
    return candles


def candle_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle log records that cannot become candles, with the first reason."""
    S.prepare(spark)
    return CL.read_candles(read_landed(spark, data_dir, "candle_log"))[1]


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of one candle window merged: latest wins, gaps carried."""
    return R.carry_forward(_log_candles(spark, data_dir))


def carry_forward_fill_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """As carry_forward, with a missing close carried forward too."""
    return R.carry_forward(_log_candles(spark, data_dir), fill_close=True)


def _stage2(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rewindow(_log_candles(spark, data_dir), WINDOW_MS)


def candle_stage2(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage two: candle log re-windowed into 60 s sliding windows, written
    as a store partitioned by UTC date of window_start."""
    S.prepare(spark)
    out = _out(spark, "candle_stage2", out_dir)
    log = read_landed(spark, data_dir, "candle_log")
    candles, rejects = CL.read_candles(log)
    store.write_table(rejects, os.path.join(out, "candle_log_rejects"))
    return _stored_by_day(R.rewindow(candles, WINDOW_MS), os.path.join(out, "store"))


def retain_candles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stage-two store without windows older than 30 minutes behind the
    stream time of their log partition. Days on which every window has expired
    are removed from it."""
    out = _out(spark, "retain_candles", out_dir)
    return J.build_retained_store(spark, _log_candles(spark, data_dir), os.path.join(out, "store"), out, WINDOW_MS)


def candle_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle records that repeat an earlier record of the same window."""
    return Q.candle_replays(_log_candles(spark, data_dir))


def candle_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle records whose prices or times contradict each other."""
    return Q.candle_problems(_log_candles(spark, data_dir))


def resent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote frames received again after a reconnect."""
    S.prepare(spark)
    return Q.resent_frames(read_landed(spark, data_dir, "quote_frames"))


def quote_log_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote log records written again by producer retries."""
    S.prepare(spark)
    return Q.log_retries(read_landed(spark, data_dir, "quote_log"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected input of every feed and log, counted by reason."""
    S.prepare(spark)
    requests = read_landed(spark, data_dir, "lookup_requests")
    return Q.reject_counts(
        {
            "quote_frames": QF.decode(read_landed(spark, data_dir, "quote_frames"))[1],
            "quote_log": QL.read_quotes(read_landed(spark, data_dir, "quote_log"))[1],
            "candle_log": CL.read_candles(read_landed(spark, data_dir, "candle_log"))[1],
            "instrument_frames": IF.decode(read_landed(spark, data_dir, "instrument_frames"))[1],
            "lookup_requests": L.request_errors(requests).withColumnRenamed("error", "reason"),
        }
    )


# -- catalog -----------------------------------------------------------------


def instrument_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current catalog, written as a table replaced by each run."""
    out = _out(spark, "instrument_catalog", out_dir)
    path = os.path.join(out, "catalog")
    store.write_table(K.current(_events(spark, data_dir)), path)
    return store.read_table(spark, path)


def instrument_catalog_as_of(spark: SparkSession, data_dir: str, moment=None) -> DataFrame:
    """The catalog as it stood at ``moment`` (default: the end of the first
    UTC day with instrument events)."""
    events = _events(spark, data_dir)
    if moment is not None:
        return K.as_of(events, moment)
    first_day_end = events.agg(
        (F.to_timestamp(F.date_add(F.to_date(F.min("ts")), 1)) - F.expr("INTERVAL 1 MICROSECOND")).alias("__t")
    )
    bounded = events.crossJoin(F.broadcast(first_day_end)).filter(F.col("ts") <= F.col("__t")).drop("__t")
    return K.current(bounded)


def instrument_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing periods of every instrument."""
    return K.lifecycle(_events(spark, data_dir))


def daily_catalog_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog at the end of each day, written partitioned by day."""
    out = _out(spark, "daily_catalog_snapshot", out_dir)
    path = os.path.join(out, "snapshots")
    store.overwrite_partitions(K.daily_snapshots(_events(spark, data_dir)), path, ["day"], ["isin"])
    return store.read_table(spark, path).select("day", "isin", "description", "added_at")


def uncatalogued_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted instruments absent from the current catalog."""
    return K.uncatalogued(_log_quotes(spark, data_dir), K.current(_events(spark, data_dir)))


def quotes_while_unlisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes outside every listing period of their instrument."""
    return K.unlisted_quotes(_log_quotes(spark, data_dir), K.lifecycle(_events(spark, data_dir)))


# -- lookups -----------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    S.prepare(spark)
    return read_landed(spark, data_dir, "lookup_requests")


def _store(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    """The stage-two store in ``store_dir``, or a new one built from the log."""
    if store_dir is None:
        store_dir = S.run_folder(spark, "candle_store")
        candle_stage2(spark, data_dir, store_dir)
    return store.read_table(spark, os.path.join(store_dir, "store"), f"{CANDLES}, day date")


def recent_candles(
    spark: SparkSession, data_dir: str, isin: str | None = None, as_of=None, store_dir: str | None = None
) -> DataFrame:
    """One instrument's stage-two candles over the 30 minutes up to ``as_of``,
    read from the store that ``candle_stage2`` wrote to ``store_dir``.

    Without a store, one is built first. Without ``isin`` and ``as_of``, the job
    reports on the instrument with the most windows, up to its latest one; a
    lookup for ``as_of`` alone is an error."""
    S.prepare(spark)
    rows = _store(spark, data_dir, store_dir)
    if as_of is None:
        known = rows if isin is None else rows.filter(F.col("isin") == isin)
        windows = known.groupBy("isin").agg(F.count(F.lit(1)).alias("c"), F.max("window_start").alias("last"))
        pick = windows.orderBy(F.desc("c"), "isin").first()
        if pick is None:
            return rows.select(*CANDLE_COLUMNS).limit(0)
        isin, as_of = pick["isin"], pick["last"]
    return L.recent_candles(rows, isin, as_of).select(*CANDLE_COLUMNS)


def recent_candles_all(spark: SparkSession, data_dir: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Every instrument's candles over the 30 minutes up to ``as_of``
    (default: the latest window start), read from the store."""
    S.prepare(spark)
    rows = _store(spark, data_dir, store_dir)
    as_of = rows.agg(F.max("window_start")).first()[0] if as_of is None else as_of
    return L.recent_candles_all(rows, as_of).select(*CANDLE_COLUMNS)


def _reported_requests(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The logged lookups, with those that name no instrument written to ``out``."""
    requests = _requests(spark, data_dir)
    store.write_table(L.request_errors(requests), os.path.join(out, "request_errors"))
    return requests


def serve_lookups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every logged lookup answered from the stage-two candles. Requests without
    an instrument are written as errors."""
    requests = _reported_requests(spark, data_dir, _out(spark, "serve_lookups", out_dir))
    return L.serve(requests, _stage2(spark, data_dir))


def lookup_responses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup's JSON response body."""
    return L.responses_json(L.serve(_requests(spark, data_dir), _stage2(spark, data_dir), whole=True))


def lookups_without_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that returned nothing, and why."""
    requests = _requests(spark, data_dir)
    rows = _stage2(spark, data_dir)
    return L.unanswered(requests, L.serve(requests, rows), rows)


def lookup_from_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lookups answered from stage-one candles computed from the quote log.
    Requests without an instrument are written as errors."""
    requests = _reported_requests(spark, data_dir, _out(spark, "lookup_from_quotes", out_dir))
    stage1 = C.release(_log_quotes(spark, data_dir), WINDOW_MS, ["log_partition"])
    return L.serve(requests, stage1, extra=["n"])


def candles_to_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk export of the stage-two candles: one JSON array per instrument and
    day, written one folder per day."""
    out = _out(spark, "candles_to_json", out_dir)
    path = os.path.join(out, "export")
    store.overwrite_partitions(L.export_days(_stage2(spark, data_dir)), path, ["day"], ["isin"])
    return store.read_table(spark, path).select("isin", "day", "candles", "json")


# -- reports -----------------------------------------------------------------


def lookup_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument, how many lookups met windows still open, and released ones."""
    timed = C.with_stream_time(_log_quotes(spark, data_dir), ["log_partition"])
    return V.hits(_requests(spark, data_dir), timed, C.open_windows(timed, WINDOW_MS), ["log_partition"], WINDOW_MS)


def candle_release_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long finished candles take to reach the candle log, hour by hour."""
    return P.release_delays(_log_candles(spark, data_dir))


def candle_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in which the candle log disagrees with stage one over the quotes."""
    expected = C.release(_log_quotes(spark, data_dir), WINDOW_MS, ["log_partition"])
    return P.audit_candle_log(expected, _log_candles(spark, data_dir))


def end_of_day_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prices and change of every listed instrument on each trading day, written
    partitioned by day."""
    report = P.end_of_day(C.clock_ohlc(_log_quotes(spark, data_dir), "day"), _events(spark, data_dir))
    path = os.path.join(_out(spark, "end_of_day_report", out_dir), "report")
    store.overwrite_partitions(report, path, ["day"], ["isin"])
    return store.read_table(spark, path, report.schema).select(*report.columns)


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each instrument moved on each day, from minute candles."""
    return P.realised_volatility(C.clock_ohlc(_log_quotes(spark, data_dir), "minute"))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages and relative strength for every minute candle."""
    return I.technical_indicators(C.clock_ohlc(_log_quotes(spark, data_dir), "minute"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index for the whole market, minute by minute."""
    return I.market_index(C.clock_ohlc(_log_quotes(spark, data_dir), "minute"))


def instrument_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which instruments move together, from the returns of hourly candles."""
    return I.correlations(C.clock_ohlc(_log_quotes(spark, data_dir), "hour"))


def candle_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Minute candles that evidently wrong prices distorted, built without them.
    The misprinted quotes are written to ``misprints``."""
    out = _out(spark, "candle_corrections", out_dir)
    marked = store.stage(spark, M.mark_misprints(_log_quotes(spark, data_dir), out), out)
    store.write_table(marked.where("misprint").drop("misprint"), os.path.join(out, "misprints"))
    return M.corrected_candles(marked)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the quote feed fell silent, for how long, and the lookups meanwhile."""
    requests = _requests(spark, data_dir)
    return O.feed_outages(read_landed(spark, data_dir, "quote_frames"), requests)


# -- publishing, the whole job, and table maintenance ------------------------


def publish_quote_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted feed quotes appended to a keyed quote log folder."""
    S.prepare(spark)
    out = _out(spark, "publish_quote_log", out_dir)
    quotes, _ = QF.decode(read_landed(spark, data_dir, "quote_frames"))
    path = os.path.join(out, "quote_log")
    J.publish_quotes(quotes, path, store.source_name(data_dir))
    return store.read_table(spark, path, J.LOGGED_QUOTES).select("msg_key", "payload", "log_time", "seq")


def publish_candle_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final stage-one candles appended to a keyed candle log folder."""
    out = _out(spark, "publish_candle_log", out_dir)
    released = C.release(_log_quotes(spark, data_dir), WINDOW_MS, ["log_partition"])
    path = os.path.join(out, "candle_log")
    J.publish_candles(released, path, store.source_name(data_dir))
    return store.read_table(spark, path, J.LOGGED_CANDLES).select("msg_key", "payload", "log_time")


def candle_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole candle job in batch, from quote frames to the stage-two store."""
    S.prepare(spark)
    out = _out(spark, "candle_job", out_dir)
    return J.run_candle_job(spark, read_landed(spark, data_dir, "quote_frames"), out, store.source_name(data_dir), WINDOW_MS)


def _quoted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last UTC day of the quote log. Copies do not change them."""
    quotes = QL.classify(read_landed(spark, data_dir, "quote_log")).filter(F.col("reason").isNull())
    return quotes.agg(F.to_date(F.min("log_time")).alias("a"), F.to_date(F.max("log_time")).alias("b"))


def backfill_candle_days(
    spark: SparkSession, data_dir: str, first_day=None, last_day=None, out_dir: str | None = None
) -> DataFrame:
    """Recompute the stage-one table for a range of UTC days (default: every
    day of the quote log), replacing only those day partitions."""
    out = _out(spark, "backfill_candle_days", out_dir)
    quotes = _log_quotes(spark, data_dir)
    if first_day is None or last_day is None:
        span = _quoted_days(spark, data_dir).first()
        first_day = span["a"] if first_day is None else first_day
        last_day = span["b"] if last_day is None else last_day
    table = os.path.join(out, "stage_one")
    return J.backfill_stage_one(spark, quotes, table, first_day, last_day, WINDOW_MS)


def _median_seq(df: DataFrame) -> int:
    return df.agg(F.percentile_approx("seq", 0.5).alias("m")).collect()[0]["m"]


def instrument_catalog_merge(
    spark: SparkSession, data_dir: str, cutoff: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Catalog built from events up to ``cutoff`` (default: the median seq),
    then brought up to date by merging the later events in place."""
    out = _out(spark, "instrument_catalog_merge", out_dir)
    events = _events(spark, data_dir)
    cutoff = _median_seq(events) if cutoff is None else cutoff
    path = os.path.join(out, "catalog_state")
    J.build_catalog_state(events.filter(F.col("seq") <= cutoff), path)
    return J.merge_catalog(spark, events.filter(F.col("seq") > cutoff), path, out)


def candle_store_merge(
    spark: SparkSession, data_dir: str, cutoff: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Stage-two store built from candles up to ``cutoff`` (default: the
    median offset), then merged with the later candles, rewriting only the
    days they touch."""
    out = _out(spark, "candle_store_merge", out_dir)
    candles = _log_candles(spark, data_dir)
    cutoff = _median_seq(candles) if cutoff is None else cutoff
    path = os.path.join(out, "store")
    J.build_candle_store(candles.filter(F.col("seq") <= cutoff), path, WINDOW_MS)
    return J.merge_candle_store(spark, candles, candles.filter(F.col("seq") > cutoff), path, out, WINDOW_MS)


# -- streaming -----------------------------------------------------------


def ingest_quote_feed_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quote feed decoded as a stream (runs until the landed input is
    processed); returns the quote table."""
    S.prepare(spark)
    out = _out(spark, "ingest_quote_feed_streaming", out_dir)
    ST.ingest_quote_feed(spark, data_dir, out)
    return ST.read_quote_table(spark, out)


def instrument_catalog_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog kept current from the instrument feed as a stream."""
    S.prepare(spark)
    out = _out(spark, "instrument_catalog_streaming", out_dir)
    ST.instrument_catalog(spark, data_dir, out)
    return ST.read_catalog(spark, out)


def candle_stage2_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stage-two store kept current from the candle log as a stream."""
    S.prepare(spark)
    out = _out(spark, "candle_stage2_streaming", out_dir)
    ST.candle_stage2(spark, data_dir, out)
    return ST.read_store(spark, out)


def candle_stage1_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage one over the quote log as a stream; returns the released candles."""
    S.prepare(spark)
    out = _out(spark, "candle_stage1_streaming", out_dir)
    ST.candle_stage1(spark, data_dir, out)
    return ST.read_released(spark, out).select(*CANDLE_COLUMNS)


def candle_job_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The candle job as two chained streams through the candle log."""
    S.prepare(spark)
    out = _out(spark, "candle_job_streaming", out_dir)
    stage_one, stage_two = os.path.join(out, "stage_one"), os.path.join(out, "stage_two")
    ST.candle_stage1(spark, data_dir, stage_one, table="quote_frames")
    ST.candle_stage2(spark, os.path.join(stage_one, "candle_log"), stage_two, own_folder=True, due_path=os.path.join(stage_one, "due"))
    return ST.read_store(spark, stage_two)


def minute_ohlc_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-minute candles as a stream over the quote log, written once each
    minute is complete (10 minutes of allowed lateness)."""
    S.prepare(spark)
    out = _out(spark, "minute_ohlc_streaming", out_dir)
    ST.minute_ohlc(spark, data_dir, out)
    return store.read_table(spark, os.path.join(out, "minute_bars")).select(
        "isin", "window_start", "window_end", "open", "high", "low", "close", "n"
    )


def lookup_service_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The candle job and its lookups as streams: every lookup answered from the
    store as it stood when the request arrived."""
    S.prepare(spark)
    return service.run(spark, data_dir, _out(spark, "lookup_service_streaming", out_dir))


def price_alerts_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts on prices that moved by 5 % within 30 minutes, as a stream over the quote log."""
    S.prepare(spark)
    out = _out(spark, "price_alerts_streaming", out_dir)
    alerts.price_alerts(spark, data_dir, out)
    return alerts.read_alerts(spark, out)
