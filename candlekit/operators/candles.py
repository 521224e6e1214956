"""Stage-one candles: open, high, low, close over data-anchored windows.

``sliding_ohlc`` takes every quote; ``drop_late`` applies the late-data rule
(a quote arriving after its windows closed neither creates nor changes any);
``final_candles`` and ``release`` hold back windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions.ohlc import ohlc_aggregates, quote_parts
from candlekit.functions.times import floor_div, to_ms
from candlekit.operators import lateness, sliding
from candlekit.plans.store import stage
from candlekit.session import run_folder

DEFAULT_WINDOW_MS = 60_000


def sliding_ohlc(quotes: DataFrame, duration_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Candles per instrument over every data-anchored window of the quotes.

    Each distinct quote time ``t`` defines ``[t - D, t]`` and, when a quote
    lies in it, ``[t + 1, t + 1 + D]``. Open and close follow arrival order
    (``seq``), not time.
    """
    quotes = quotes.select("isin", "ts", "seq", "price")
    if sliding.has_stretches(duration_ms):
        # Read several times, so the log is decoded once and written.
        quotes = stage(quotes.sparkSession, quotes, run_folder(quotes.sparkSession, "sliding_quotes"))
    items = sliding.quote_items(quotes, duration_ms)
    windows = sliding.sliding_aggregate(
        items, ["isin"], duration_ms, quote_parts(), payload=["price", "seq"]
    )
    return sliding.to_candles(windows, duration_ms, ["isin"])


def _decoded(quotes: DataFrame, scope: list[str]) -> DataFrame:
    """The quotes written to the shared folder, so that several passes decode the log once."""
    spark = quotes.sparkSession
    return stage(spark, quotes.select("isin", "ts", "seq", "price", *scope), run_folder(spark, "decoded_quotes"))


def with_stream_time(quotes: DataFrame, scope: list[str]) -> DataFrame:
    """The quotes with their stream time, written once to the shared folder:
    the passes that follow then neither decode the log nor order it again."""
    spark = quotes.sparkSession
    return stage(spark, lateness.stream_time(_decoded(quotes, scope), scope=scope), run_folder(spark, "stream_time"))


def drop_late(
    quotes: DataFrame,
    duration_ms: int = DEFAULT_WINDOW_MS,
    scope: list[str] | None = None,
) -> DataFrame:
    """Sliding candles where quotes behind stream time count only in windows
    still open when they arrive. ``scope`` names the columns that make up a
    log partition (stream time is kept per partition); empty means one feed.
    """
    scope = ["log_partition"] if scope is None else scope
    return open_windows(lateness.stream_time(_decoded(quotes, scope), scope=scope), duration_ms)


def open_windows(timed: DataFrame, duration_ms: int, keys: tuple[str, ...] = ("isin",)) -> DataFrame:
    """``drop_late`` for quotes that already have their stream time."""
    items = lateness.late_items(timed, duration_ms)
    windows = sliding.sliding_aggregate(
        items, list(keys), duration_ms, quote_parts(), payload=["price", "seq"], late_items=True
    )
    return sliding.to_candles(windows, duration_ms, list(keys))


def final_candles(candles: DataFrame, stream_time) -> DataFrame:
    """Candles whose window has closed by ``stream_time`` (end inclusive)."""
    return candles.filter(F.col("window_end") <= F.lit(stream_time).cast("timestamp"))


def final_stream_times(quotes: DataFrame, scope: list[str]) -> DataFrame:
    """Per instrument, the final stream time of its log partition: the largest
    quote time in the partition (the largest over partitions if several)."""
    if not scope:
        last = quotes.agg(F.max("ts").alias("final_time"))
        return quotes.select("isin").distinct().crossJoin(F.broadcast(last))
    per_partition = quotes.groupBy(*scope).agg(F.max("ts").alias("final_time"))
    return (
        quotes.select("isin", *scope)
        .distinct()
        .join(F.broadcast(per_partition), on=scope)
        .groupBy("isin")
        .agg(F.max("final_time").alias("final_time"))
    )


def release(
    quotes: DataFrame,
    duration_ms: int = DEFAULT_WINDOW_MS,
    scope: list[str] | None = None,
) -> DataFrame:
    """Stage one: late quotes dropped, and only windows that have closed by
    the final stream time of the instrument's partition."""
    scope = ["log_partition"] if scope is None else scope
    quotes = _decoded(quotes, scope)
    candles = open_windows(lateness.stream_time(quotes, scope=scope), duration_ms)
    finals = final_stream_times(quotes, scope)
    # One row for each instrument.
    return candles.join(F.broadcast(finals), on="isin").filter(F.col("window_end") <= F.col("final_time")).drop("final_time")


def release_next(timed: DataFrame, passed: DataFrame, duration_ms: int, scope: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One step of stage one over a log that arrives in parts.

    ``timed`` holds the new quotes and those kept by the step before, with their
    stream times; ``passed`` has the stream time before and after the step of each
    log partition (``before``, ``after``). An instrument's records are expected in
    one partition, as a keyed log has them.

    Returns the candles released by this step; those that end exactly at stream
    time, which a further quote of that millisecond could still change; and the
    quotes to keep, which can count in a window that is not released yet: those of
    the last window length.
    """
    # One row for each log partition, a number fixed by the log's configuration.
    passed = F.broadcast(passed)
    join = lambda rows: rows.join(passed, on=scope) if scope else rows.crossJoin(passed)
    open_before = F.col("before").isNull() | (F.col("window_end") >= F.col("before"))
    candles = join(open_windows(timed, duration_ms, (*scope, "isin"))).filter(open_before & (F.col("window_end") <= F.col("after")))
    # Read several times, so the windows are worked out once and written.
    candles = stage(timed.sparkSession, candles, run_folder(timed.sparkSession, "next_candles"))
    settled = candles.filter(F.col("window_end") < F.col("after")).drop("before", "after")
    due = candles.filter(F.col("window_end") == F.col("after")).drop("before", "after")
    kept = join(timed).filter(to_ms(F.col("ts")) >= to_ms(F.col("after")) - F.lit(duration_ms + 1)).drop("before", "after")
    return settled, due, kept


def clock_ohlc(quotes: DataFrame, unit: str) -> DataFrame:
    """Candles on clock-aligned UTC windows ``[start, start + 1 unit)``.

    ``unit`` is ``minute``, ``hour`` or ``day``. One hash aggregate with
    map-side partials; a hot instrument spreads over its windows.
    """
    start = F.date_trunc(unit, F.col("ts"))
    step = {"minute": "INTERVAL 1 MINUTE", "hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}[unit]
    return (
        quotes.groupBy("isin", start.alias("window_start"))
        .agg(*ohlc_aggregates())
        .select(
            "isin",
            "window_start",
            (F.col("window_start") + F.expr(step)).alias("window_end"),
            "open",
            "high",
            "low",
            "close",
            "n",
        )
    )


def whole_history_ohlc(quotes: DataFrame) -> DataFrame:
    """One candle per instrument over all of its quotes."""
    return quotes.groupBy("isin").agg(
        *ohlc_aggregates(),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def last_quote(quotes: DataFrame) -> DataFrame:
    """The latest quote to arrive per instrument (highest ``seq``)."""
    return quotes.groupBy("isin").agg(
        F.max_by("ts", "seq").alias("ts"), F.max("seq").alias("seq"), F.max_by("price", "seq").alias("price")
    )


def late_quotes(quotes: DataFrame, duration_ms: int = DEFAULT_WINDOW_MS, scope=None) -> DataFrame:
    """Quotes behind stream time, how late, and whether any window took them.

    A late quote counts when some candidate window start of its instrument
    lies in ``[stream_time - D, t]``. That holds when the next start from the
    lower end on is not behind ``t``. Time is cut into blocks of a window length,
    so a quote asks for the next start in at most two blocks.
    """
    scope = ["log_partition"] if scope is None else scope
    timed = with_stream_time(quotes, scope)
    items = lateness.late_items(timed, duration_ms)
    t, st = to_ms(F.col("ts")), to_ms(F.col("stream_time"))
    length = duration_ms + 1
    second_block = floor_div(F.col("hi"), length) * F.lit(length)
    asked = F.when(st > t, F.array(F.col("lo"), F.when(F.col("lo") < second_block, second_block)))
    kept = F.struct(*scope, "seq", "ts", "stream_time", "hi")
    point = lambda at, quote: F.when(at.isNotNull(), F.struct(at.alias("at"), quote.alias("quote")))
    no_quote = F.when(F.lit(False), kept)
    points = F.concat(
        F.array(point(F.col("start_left"), no_quote), point(F.col("start_right"), no_quote)),
        F.coalesce(F.transform(asked, lambda at: point(at, kept)), F.array()),
    )
    rows = items.select("isin", F.inline(F.array_compact(points))).withColumn("block", floor_div(F.col("at"), length))
    is_start = F.col("quote").isNull()
    onwards = (
        Window.partitionBy("isin", "block")
        .orderBy(F.desc("at"), is_start.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    following = rows.withColumn("next_start", F.min(F.when(is_start, F.col("at"))).over(onwards)).filter(~is_start)
    counted = F.coalesce(F.col("next_start") <= F.col("quote.hi"), F.lit(False))
    return (
        following.select("isin", "quote.*", counted.alias("counted"))
        .groupBy(*scope, "seq", "isin", "ts", "stream_time")
        .agg(F.max("counted").alias("counted"))
        .select(*scope, "seq", "isin", "ts", "stream_time", (st - t).alias("lateness_ms"), "counted")
    )


def lateness_by_partition(quotes: DataFrame, late: DataFrame, scope=None) -> DataFrame:
    """Per log partition: quotes, late ones, late ones no window took, the
    largest lateness and the final stream time."""
    scope = ["log_partition"] if scope is None else scope
    totals = quotes.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("quotes"), F.max("ts").alias("stream_time")
    )
    per_late = late.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("late"),
        F.count(F.when(~F.col("counted"), F.lit(1))).alias("uncounted"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )
    return totals.join(per_late, on=scope, how="left").select(
        *scope,
        "quotes",
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
        F.coalesce(F.col("uncounted"), F.lit(0)).cast("long").alias("uncounted"),
        F.coalesce(F.col("max_lateness_ms"), F.lit(0)).cast("long").alias("max_lateness_ms"),
        "stream_time",
    )


def fill_gaps(bars: DataFrame, step: str = "INTERVAL 1 MINUTE") -> DataFrame:
    """Every minute from an instrument's first candle through the last minute
    of the data; a minute without a candle repeats the previous candle's
    prices with ``n = 0`` and ``filled = true``.

    The per-instrument ordering is over minute candles, so its size is bounded
    by the time span, not by the number of quotes.
    """
    until = bars.agg(F.max("window_start").alias("until"))
    nxt = F.lead("window_start").over(Window.partitionBy("isin").orderBy("window_start"))
    last_minute = F.coalesce(F.col("next_start") - F.expr(step), F.col("until"))
    spread = (
        bars.withColumn("next_start", nxt)
        .crossJoin(F.broadcast(until))
        .withColumn("minute", F.explode(F.sequence("window_start", last_minute, F.expr(step))))
    )
    filled = F.col("minute") != F.col("window_start")
    return spread.select(
        "isin",
        F.col("minute").alias("window_start"),
        (F.col("minute") + F.expr(step)).alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        F.when(filled, F.lit(0)).otherwise(F.col("n")).cast("long").alias("n"),
        filled.alias("filled"),
    )
