"""Times in which the whole quote feed was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions.times import MS_PER_MINUTE, floor_div

RECONNECT_MS = 5_000


def feed_outages(frames: DataFrame, requests: DataFrame, longest_ms: int = RECONNECT_MS) -> DataFrame:
    """Silences of the feed of more than ``longest_ms``, with the lookups received in
    between. Any frame with a time ends a silence, decodable or not.

    Frame times are first reduced to the earliest and latest of each cell of
    ``longest_ms``, as no outage fits between two times of one cell. Cells are then
    compared within groups of 720 (an hour at 5 s), and the groups with each other:
    one row for each such group is all that a single task sorts.
    """
    longest = longest_ms * 1000
    time = F.unix_micros("ts")
    ends = [F.min("since").alias("since"), F.max("until").alias("until")]
    heard = frames.where("ts IS NOT NULL").select(time.alias("since"), time.alias("until"))
    cells = heard.groupBy(floor_div(F.col("since"), longest).alias("cell")).agg(*ends)
    cells = cells.withColumn("span", floor_div(F.col("cell"), 720))
    spans = cells.groupBy("span").agg(*ends)

    def silences(rows: DataFrame, order) -> DataFrame:
        pairs = rows.select(F.col("until").alias("silent_from"), F.lead("since").over(order).alias("silent_until"))
        return pairs.where(F.col("silent_until") - F.col("silent_from") > longest)

    within = silences(cells, Window.partitionBy("span").orderBy("cell"))
    outages = within.unionByName(silences(spans, Window.orderBy("span")))

    # Lookups meet outages by the ten minutes in which they fall.
    slot = lambda c: floor_div(F.col(c), 10 * MS_PER_MINUTE * 1000)
    received = requests.distinct().groupBy(F.unix_micros("received_at").alias("received")).agg(F.count(F.lit(1)).alias("n"))
    slots = F.explode(F.sequence(slot("silent_from"), slot("silent_until"))).alias("slot")
    met = outages.select("*", slots).join(received.withColumn("slot", slot("received")), "slot")
    met = met.where("silent_from < received AND received < silent_until").groupBy("silent_from").agg(F.sum("n").alias("lookups"))
    return outages.join(met, "silent_from", "left").select(
        F.timestamp_micros("silent_from").alias("silent_from"),
        F.timestamp_micros("silent_until").alias("silent_until"),
        floor_div(F.col("silent_until") - F.col("silent_from"), 1000).alias("duration_ms"),
        F.coalesce("lookups", F.lit(0)).cast("long").alias("lookups"),
    )
