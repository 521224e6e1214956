"""The instrument catalog, its history and its listing periods.

Per instrument the event with the highest ``seq`` (arrival order) decides:
an ADD lists the instrument with its description, a DELETE removes it. All
per-instrument work is over instrument events, whose number per instrument
is small whatever the quote volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _latest():
    return F.max_by(F.struct("type", "description", "ts", "seq"), F.col("seq"))


def latest_events(events: DataFrame) -> DataFrame:
    """Per isin the deciding event (highest seq): isin, type, description, ts, seq."""
    return events.groupBy("isin").agg(_latest().alias("e")).select(
        "isin", "e.type", "e.description", "e.ts", "e.seq"
    )


def listed(latest: DataFrame) -> DataFrame:
    """Catalog rows from deciding events: those that are an ADD."""
    return latest.filter(F.col("type") == "ADD").select(
        "isin", "description", F.col("ts").alias("added_at")
    )


def current(events: DataFrame) -> DataFrame:
    """The current catalog: isin, description, added_at."""
    return listed(latest_events(events))


def as_of(events: DataFrame, moment) -> DataFrame:
    """The catalog as it stood at ``moment``: only events with ts <= moment."""
    moment = F.lit(moment).cast("timestamp") if not hasattr(moment, "alias") else moment
    return current(events.filter(F.col("ts") <= moment))


def merge(state: DataFrame, events: DataFrame) -> DataFrame:
    """Fold newly arrived events into a state of deciding events.

    An event never overrides one with a higher seq, so merging the same
    events twice changes nothing.
    """
    incoming = latest_events(events)
    return latest_events(state.unionByName(incoming))


def lifecycle(events: DataFrame) -> DataFrame:
    """Listing periods: an ADD while unlisted opens one, the next DELETE
    closes it; ADDs inside a period only change the description."""
    by_seq = Window.partitionBy("isin").orderBy("seq")
    running = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("type").over(by_seq)
    opens = (F.col("type") == "ADD") & (prev.isNull() | (prev == "DELETE"))
    marked = events.withColumn("opens", opens).withColumn(
        "period", F.sum(F.col("opens").cast("int")).over(running)
    )
    is_add = F.col("type") == "ADD"
    return (
        marked.filter(F.col("period") > 0)
        .groupBy("isin", "period")
        .agg(
            F.min_by("ts", F.when(F.col("opens"), F.col("seq"))).alias("listed_from"),
            F.min_by("ts", F.when(F.col("type") == "DELETE", F.col("seq"))).alias("listed_until"),
            F.max_by("description", F.when(is_add, F.col("seq"))).alias("description"),
            F.count(F.when(is_add, F.lit(1))).alias("adds"),
        )
        .drop("period")
    )


def daily_snapshots(events: DataFrame) -> DataFrame:
    """The catalog at the end of every UTC day from the first event's day to
    the last one's: day, isin, description, added_at."""
    return _listed_daily(events, events.agg(F.to_date(F.max("ts")).alias("last_day")))


def listed_on(events: DataFrame, days: DataFrame) -> DataFrame:
    """The catalog at the end of each of the distinct UTC dates ``days.day``."""
    # One row for each day, whatever the number of quotes and instruments.
    until = days.agg(F.max("day").alias("last_day"))
    return _listed_daily(events, until).join(F.broadcast(days), on="day", how="left_semi")


def _listed_daily(events: DataFrame, span: DataFrame) -> DataFrame:
    """Catalog rows at the end of each day, up to the one ``last_day`` of ``span``.

    Per instrument, the deciding event at the end of day d is the highest seq
    among events of days <= d: a running max_by over the instrument's days,
    spread over the days until its next day with events.
    """
    per_day = events.groupBy("isin", F.to_date("ts").alias("day")).agg(_latest().alias("e"))
    by_day = Window.partitionBy("isin").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    decided = per_day.select(
        "isin",
        "day",
        F.max_by("e", F.col("e.seq")).over(upto).alias("e"),
        F.lead("day").over(by_day).alias("next_day"),
    ).select(
        "isin",
        "day",
        "next_day",
        F.col("e.type").alias("type"),
        F.col("e.description").alias("description"),
        F.col("e.ts").alias("added_at"),
    )
    spread = decided.crossJoin(F.broadcast(span)).filter(F.col("day") <= F.col("last_day")).withColumn(
        "d",
        F.explode(
            F.sequence(
                F.col("day"),
                F.least(F.date_sub(F.col("next_day"), 1), F.col("last_day")),
            )
        ),
    )
    return spread.filter(F.col("type") == "ADD").select(
        F.col("d").alias("day"), "isin", "description", "added_at"
    )


def uncatalogued(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quoted instruments absent from the catalog, with quote count and span."""
    stats = quotes.groupBy("isin").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return stats.join(catalog.select("isin"), on="isin", how="left_anti")


def unlisted_quotes(quotes: DataFrame, periods: DataFrame) -> DataFrame:
    """Quotes whose time lies in no listing period of their instrument."""
    p = periods.select(
        F.col("isin").alias("p_isin"), "listed_from", "listed_until"
    )
    inside = (
        (F.col("isin") == F.col("p_isin"))
        & (F.col("listed_from") <= F.col("ts"))
        & (F.col("listed_until").isNull() | (F.col("ts") < F.col("listed_until")))
    )
    return quotes.join(p, on=inside, how="left_anti").select(
        "log_partition", "seq", "isin", "ts", "price"
    )
