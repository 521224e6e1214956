"""Reports over quotes, candles and the instrument catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions.times import floor_div
from candlekit.operators import catalog

PRICES = ["open", "high", "low", "close"]


def release_delays(candles: DataFrame) -> DataFrame:
    """How long candles take to reach the candle log, for each hour of their end.

    Only the first record of a window counts. Returns ``hour, candles, median_ms,
    p99_ms, max_ms``; each figure is the least delay that the given share of the
    hour's delays does not exceed, so it is one that occurs.

    Delays are counted by value first. The running sum that finds the percentiles
    then goes over an hour's distinct delays, not over its candles.
    """
    first = F.min(F.struct("seq", "log_partition", "window_end", "ts")).alias("first")
    firsts = candles.groupBy("isin", "window_start").agg(first).select("first.*")
    delay = floor_div(F.unix_micros("ts") - F.unix_micros("window_end"), 1000)
    values = firsts.groupBy(F.date_trunc("hour", "window_end").alias("hour"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    hours = Window.partitionBy("hour")
    up_to = hours.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.select("hour", "delay", "n", F.sum("n").over(up_to).alias("reached"), F.sum("n").over(hours).alias("candles"))
    least = lambda percent: F.min(F.when(F.col("reached") * 100 >= F.col("candles") * percent, F.col("delay")))
    return ranked.groupBy("hour").agg(
        F.sum("n").alias("candles"), least(50).alias("median_ms"), least(99).alias("p99_ms"), F.max("delay").alias("max_ms")
    )


def audit_candle_log(expected: DataFrame, logged: DataFrame) -> DataFrame:
    """Windows in which the candle log disagrees with recomputed candles.

    ``logged`` holds all records of the log; the latest of a window counts.
    ``status`` is ``missing`` (only expected), ``unexpected`` (only logged) or
    ``different`` (another end or price; null differs from any number).
    """
    fields = ["window_end", *PRICES]
    latest = F.max_by(F.struct(*fields), F.struct("seq", "log_partition")).alias("logged")
    records = logged.groupBy("isin", "window_start").agg(latest, F.count(F.lit(1)).alias("records"))
    both = expected.select("isin", "window_start", F.struct(*fields).alias("expected")).join(records, ["isin", "window_start"], "full")
    same = reduce(lambda a, b: a & b, [F.col(f"expected.{c}").eqNullSafe(F.col(f"logged.{c}")) for c in fields])
    status = F.when(F.col("logged").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").when(~same, "different")
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "isin",
        "window_start",
        "status",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("expected", "logged") for c in PRICES],
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )


def end_of_day(days: DataFrame, events: DataFrame) -> DataFrame:
    """The closing report of each day on which any instrument was quoted.

    ``days`` holds the daily candles. One row for each day and each instrument that
    is listed at its end, with the day's prices, if any, and the change since the
    close of the last earlier day that has one, however long ago.
    """
    candles = days.select("isin", F.to_date("window_start").alias("day"), *PRICES, "n")
    listed = catalog.listed_on(events, candles.select("day").distinct()).select("isin", "day", "description", F.lit(True).alias("listed"))
    # Days with a candle stay until the close before each row is known.
    rows = listed.join(candles, ["isin", "day"], "full")
    before = Window.partitionBy("isin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("previous_close", F.last("close", ignorenulls=True).over(before)).where("listed")
    change = F.when(F.col("previous_close") != 0, F.col("close") / F.col("previous_close") - 1)
    return rows.select("day", "isin", "description", *PRICES, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "previous_close", change.alias("change"))


def realised_volatility(minutes: DataFrame) -> DataFrame:
    """Root of the sum of squared returns between neighbouring minute candles of
    one instrument and UTC day, with their number.

    A return is the logarithm of the later close over the earlier. A close of zero
    or less ends one run of returns and no return bridges it. Instruments and days
    without a return have no row.
    """
    rows = minutes.select("isin", F.to_date("window_start").alias("day"), "window_start", "close")
    earlier = F.lag("close").over(Window.partitionBy("isin", "day").orderBy("window_start"))
    rows = rows.withColumn("earlier", earlier).where("close > 0 AND earlier > 0")
    move = F.log(F.col("close") / F.col("earlier"))
    return rows.groupBy("isin", "day").agg(F.count(F.lit(1)).alias("returns"), F.sqrt(F.sum(move * move)).alias("volatility"))
