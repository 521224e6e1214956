"""Evidently wrong prices, and the minute candles without them.

Neighbouring quotes of one instrument at the same price form a run. A run is a
misprint if its price lies outside those of the runs before and after it, and more
than a given share away from both.

An instrument's quotes are cut into blocks by arrival order, so a busy one is shared
among tasks. Within a block, running windows find the prices beside each run. The runs
at a block's edges get theirs from a small table of edge prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.plans.store import stage

ORDER = ["seq", "log_partition"]
ROWS_PER_BLOCK = 1_000_000


def _beside_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``before`` and ``after``: the nearest other price on each side of a row."""
    for name, order in (("before", [F.asc(c) for c in ORDER]), ("after", [F.desc(c) for c in ORDER])):
        so_far = Window.partitionBy(*keys).orderBy(*order)
        rows = rows.withColumn("neighbour", F.lag("price").over(so_far))
        changed = F.when(F.col("neighbour") != F.col("price"), F.col("neighbour"))
        frame = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumn(name, F.last(changed, ignorenulls=True).over(frame)).drop("neighbour")
    return rows


def _with_block(quotes: DataFrame, rows_per_block: int) -> DataFrame:
    """Cut the span of ``seq`` evenly into blocks of about ``rows_per_block`` quotes."""
    seq = lambda c: F.col(c).cast("decimal(38,0)")
    span = quotes.agg(F.min("seq").alias("lowest"), F.max("seq").alias("highest"), F.count(F.lit(1)).alias("quotes"))
    width = F.ceil((seq("highest") - seq("lowest") + 1) * rows_per_block / F.col("quotes")).cast("decimal(38,0)")
    span = span.select("lowest", width.alias("width"))
    block = F.floor((seq("seq") - F.col("lowest")) / F.col("width")).cast("long")
    return quotes.crossJoin(F.broadcast(span)).withColumn("block", block).drop("lowest", "width")


def mark_misprints(quotes: DataFrame, folder: str, share: float = 0.2, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The quotes with ``misprint``. An instrument's first and last runs are none.

    ``folder`` takes an intermediate table.
    """
    spark = quotes.sparkSession
    typed = stage(spark, quotes.select("isin", "ts", *ORDER, "price"), folder)
    inside = stage(spark, _beside_runs(_with_block(typed, rows_per_block), ["isin", "block"]), folder)

    # The first and last two prices of each block are all that other blocks need.
    place = F.struct(*ORDER)
    edges = inside.groupBy("isin", "block").agg(
        F.min_by(F.struct("price", "after"), place).alias("first"), F.max_by(F.struct("price", "before"), place).alias("last")
    )
    prices = F.posexplode(F.array("first.price", "first.after", "last.before", "last.price")).alias("log_partition", "price")
    points = edges.select("isin", F.col("block").alias("seq"), prices).where("price IS NOT NULL")
    outside = _beside_runs(points, ["isin"]).groupBy("isin", F.col("seq").alias("block")).agg(
        F.min_by("before", "log_partition").alias("block_before"), F.max_by("after", "log_partition").alias("block_after")
    )

    price = F.col("price")
    before, after = F.coalesce("before", "block_before"), F.coalesce("after", "block_after")
    outlying = ((price > before) & (price > after)) | ((price < before) & (price < after))
    far = lambda other: F.abs(price - other) > share * F.abs(other)
    misprint = F.coalesce(outlying & far(before) & far(after), F.lit(False))
    return inside.join(outside, ["isin", "block"]).select(*typed.columns, misprint.alias("misprint"))


def corrected_candles(marked: DataFrame) -> DataFrame:
    """The minute candles that hold misprints, built from their other quotes.

    Prices are null where a minute has no other quote. ``recorded_high`` and
    ``recorded_low`` are those of all its quotes.
    """
    right = ~F.col("misprint")
    seq, price = F.when(right, F.col("seq")), F.when(right, F.col("price"))
    minutes = marked.groupBy("isin", F.date_trunc("minute", "ts").alias("window_start")).agg(
        F.min_by("price", seq).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by("price", seq).alias("close"),
        F.count(seq).alias("n"),
        F.count_if("misprint").alias("misprints"),
        F.max("price").alias("recorded_high"),
        F.min("price").alias("recorded_low"),
    )
    return minutes.where("misprints > 0")
