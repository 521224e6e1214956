"""Chart indicators, a market index and correlations, from clock-aligned candles.

Windows over one instrument here go over its candles, so their size is bounded by the
time span of the data, not by the number of quotes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The weight of the newest value in each exponentially smoothed column.
WEIGHTS = {"ema_20": 2 / 21, "gain": 1 / 14, "loss": 1 / 14}


def _smooth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smooth the columns of ``WEIGHTS`` along each instrument, whose rows come in
    order. The last values go on into the next batch, so no instrument is held whole."""
    last_isin, last = None, None
    for rows in batches:
        for isin, part in rows.groupby("isin", sort=False):
            values = part[list(WEIGHTS)]
            if isin == last_isin:
                values = pd.concat([last, values])
            smoothed = pd.DataFrame({c: values[c].ewm(alpha=w, adjust=False).mean() for c, w in WEIGHTS.items()})
            last_isin, last = isin, smoothed.tail(1)
            yield part.assign(**{c: smoothed[c].to_numpy()[-len(part):] for c in WEIGHTS})


def technical_indicators(minutes: DataFrame) -> DataFrame:
    """Moving average of 20 candles, exponential moving average of 20 and relative
    strength of 14, for each candle. Minutes without a candle are skipped.

    The relative strength starts from the means of the first 14 gains and losses. It
    is null before, and where there is neither gain nor loss.
    """
    candles = Window.partitionBy("isin").orderBy("window_start")
    mean = lambda column, n: F.avg(column).over(candles.rowsBetween(1 - n, Window.currentRow))
    move = F.col("close") - F.lag("close").over(candles)
    rows = minutes.select("isin", "window_start", "close", F.row_number().over(candles).alias("k"), move.alias("move"))
    rows = rows.withColumns({"gain": F.greatest("move", F.lit(0.0)), "loss": F.greatest(-F.col("move"), F.lit(0.0))})
    from_first_mean = lambda c: F.when(F.col("k") == 15, mean(c, 14)).when(F.col("k") > 15, F.col(c)).alias(c)
    sma = F.when(F.col("k") >= 20, mean("close", 20)).alias("sma_20")
    rows = rows.select("isin", "window_start", "close", sma, F.col("close").alias("ema_20"), from_first_mean("gain"), from_first_mean("loss"))
    rows = rows.repartition("isin").sortWithinPartitions("isin", "window_start")
    smoothed = rows.mapInPandas(_smooth, rows.schema)
    moved = F.col("gain") + F.col("loss")
    return smoothed.select("isin", "window_start", "close", "sma_20", "ema_20", F.when(moved > 0, 100 * F.col("gain") / moved).alias("rsi_14"))


def market_index(minutes: DataFrame) -> DataFrame:
    """One level for the market in each minute with a candle, from 100 on.

    Every instrument counts by its price relative to its first one. The level moves
    with the sum of these over the instruments that had started before, so a new one
    does not move it. Candles that close at zero or less are ignored.

    The last step orders one row for each minute of the market.
    """
    own = Window.partitionBy("isin").orderBy("window_start")
    rows = minutes.where("close > 0").withColumn("relative", F.col("close") / F.first("close").over(own))
    rows = rows.withColumn("earlier", F.lag("relative").over(own))
    market = rows.groupBy("window_start").agg(
        F.coalesce(F.sum(F.col("relative") - F.col("earlier")), F.lit(0.0)).alias("moved"),
        F.count_if(F.col("earlier").isNull()).alias("started"),
        F.count(F.lit(1)).alias("traded"),
    )
    up_to = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    growth = F.coalesce(1 + F.col("moved") / F.sum(F.col("moved") + F.col("started")).over(before), F.lit(1.0))
    return market.withColumn("growth", growth).select(
        "window_start", (100 * F.product("growth").over(up_to)).alias("level"), F.sum("started").over(up_to).alias("instruments"), "traded"
    )


PAIR_SUMS = "isin_a string, isin_b string, hours long, x double, y double, xx double, yy double, xy double, x_low double, x_high double, y_low double, y_high double"


def _pair_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For all pairs between two groups of instruments: sums of the returns in shared
    hours, sums of the squares and products of their distances from the mean, and extremes."""
    _, group_a, group_b = key
    table = rows.pivot(index="hour", columns="isin", values="move")
    groups = rows.drop_duplicates("isin").set_index("isin")["own"].reindex(table.columns).to_numpy()
    names, moves = table.columns.to_numpy(), table.to_numpy()
    columns = [field.split()[0] for field in PAIR_SUMS.split(", ")]
    found = [pd.DataFrame(columns=columns)]
    for i in np.flatnonzero(groups == group_a):
        partners = (groups == group_b) & ((names > names[i]) | (group_a != group_b))
        here = ~np.isnan(moves[:, i])
        y = moves[here][:, partners]
        shared = ~np.isnan(y)
        hours = shared.sum(axis=0)
        y, shared, partners, hours = y[:, hours > 0], shared[:, hours > 0], names[partners][hours > 0], hours[hours > 0]
        if not len(hours):
            continue
        x = np.broadcast_to(moves[here, i][:, None], y.shape)
        total_x, total_y = x.sum(axis=0, where=shared), y.sum(axis=0, where=shared)
        from_x, from_y = np.where(shared, x - total_x / hours, 0.0), np.where(shared, y - total_y / hours, 0.0)
        extremes = [f(axis=0, where=shared, initial=start) for v in (x, y) for f, start in ((v.min, np.inf), (v.max, -np.inf))]
        sums = [(from_x**2).sum(axis=0), (from_y**2).sum(axis=0), (from_x * from_y).sum(axis=0)]
        found.append(pd.DataFrame(dict(zip(columns, [names[i], partners, hours, total_x, total_y, *sums, *extremes]))))
    return pd.concat(found[1:] or found)


def hourly_returns(hours: DataFrame, least_hours: int) -> DataFrame:
    """Returns of the instruments that have at least ``least_hours`` of them; no other
    can share so many with another."""
    own = Window.partitionBy("isin").orderBy("window_start")
    hour = (F.unix_seconds("window_start") / 3600).cast("long")
    rows = hours.where("close > 0").select("isin", hour.alias("hour"), "close", F.lag("close").over(own).alias("earlier"), F.lag(hour).over(own).alias("hour_before"))
    moves = rows.where("hour_before = hour - 1").select("isin", "hour", F.log(F.col("close") / F.col("earlier")).alias("move"))
    return moves.withColumn("returns", F.count(F.lit(1)).over(Window.partitionBy("isin"))).where(F.col("returns") >= least_hours).drop("returns")


def correlations(hours: DataFrame, least_hours: int = 20, group_size: int = 200) -> DataFrame:
    """Correlation of hourly returns for each pair of instruments that share at least
    ``least_hours`` of them; null where either's shared returns are all equal.

    A return needs a close above zero in the hour and in the one just before.

    This is a product of the table of returns with itself, so it is worked out in
    tiles: two groups of about ``group_size`` instruments over 1000 hours make one
    task's matrix, and the sums of a pair's tiles are added up.
    """
    moves = hourly_returns(hours, least_hours)
    groups = moves.agg(F.ceil(F.count_distinct("isin") / group_size).cast("int").alias("groups"))
    moves = moves.crossJoin(F.broadcast(groups)).withColumn("own", F.pmod(F.xxhash64("isin"), F.col("groups")).cast("int"))
    moves = moves.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    tile = [F.floor(F.col("hour") / 1000).alias("span"), F.least("own", "other").alias("group_a"), F.greatest("own", "other").alias("group_b")]
    sums = moves.select("isin", "hour", "move", "own", *tile).groupBy("span", "group_a", "group_b").applyInPandas(_pair_sums, PAIR_SUMS)

    # Distances from each tile's mean become distances from the mean over all tiles.
    def about_mean(product: str, one: str, other: str):
        return F.sum(F.col(product) + F.col(one) * F.col(other) / F.col("hours")) - F.sum(one) * F.sum(other) / F.sum("hours")

    # Pairs between two groups come in either order of their names.
    pairs = sums.groupBy(F.least("isin_a", "isin_b").alias("a"), F.greatest("isin_a", "isin_b").alias("b")).agg(
        F.sum("hours").alias("hours"),
        about_mean("xx", "x", "x").alias("xx"),
        about_mean("yy", "y", "y").alias("yy"),
        about_mean("xy", "x", "y").alias("xy"),
        ((F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))).alias("varied"),
    )
    correlation = F.when(F.col("varied"), F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")))
    return pairs.where(F.col("hours") >= least_hours).select(
        F.col("a").alias("isin_a"), F.col("b").alias("isin_b"), "hours", correlation.alias("correlation")
    )
