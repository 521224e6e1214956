"""The candle job and the table maintenance around it.

``run_candle_job`` chains the whole job in batch: quote frames are decoded
(rejects quarantined), appended to a quote log, turned into stage-one candles
under the late-data rule, released to a candle log once their window closed,
and re-windowed into the stage-two store that lookups read. Every output is a
folder under ``out_dir`` written by replace-what-you-touch, so a rerun on the
same input leaves every output unchanged.

``backfill_stage_one``, ``merge_catalog`` and ``merge_candle_store`` bring a
table up to date by recomputing only the partitions that new data touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekit.functions.times import floor_div
from candlekit.operators import candles as C
from candlekit.operators import catalog as K
from candlekit.operators import restage as R
from candlekit.plans import store
from candlekit.sources import candle_log as CL
from candlekit.sources import quote_feed as QF
from candlekit.sources import quote_log as QL
from candlekit.tables import CANDLE_COLUMNS

CATALOG_BUCKETS = 16
# Candles are dealt out to a log's files by slots of this length, in milliseconds.
SLOT_MS = 10 * 60_000
LOGGED_QUOTES = "msg_key string, payload string, log_time timestamp, seq bigint, day date, source string"
LOGGED_CANDLES = (
    "msg_key string, payload string, topic string, log_partition int, log_offset bigint, log_time timestamp, "
    "day date, source string"
)


def publish_quotes(quotes: DataFrame, path: str, source: str) -> None:
    """Append the quotes of one input to a keyed log folder, in seq order
    within an instrument. A rerun on the same ``source`` adds nothing."""
    records = lambda rows: QL.quote_records(rows, ["day", "source"])
    store.append(quotes.select("isin", "ts", "seq", "price"), path, source, "ts", ["isin", "seq"], finish=records)


def _with_offsets(candles: DataFrame) -> DataFrame:
    """Released candles with their partition (that of their quotes if ``candles`` has
    it, else 0), and as offset the window end in milliseconds times a million plus
    the rank among the partition's candles of that millisecond."""
    if "log_partition" not in candles.columns:
        candles = candles.withColumn("log_partition", F.lit(0))
    # Both follow from the window end; a table dealt out by them need not be again.
    dealt = [c for c in candles.columns if c in ("day", "slot")]
    candles = candles.select("isin", "window_end", "open_ts", "close_ts", "open", "high", "low", "close", "log_partition", *dealt)
    order = ["isin", "open_ts", "close_ts", "open", "high", "low", "close"]
    rank = F.row_number().over(Window.partitionBy("log_partition", "window_end", *dealt).orderBy(*order))
    return candles.withColumn("log_offset", F.unix_millis("window_end") * 1_000_000 + rank)


def _as_records(candles: DataFrame) -> DataFrame:
    place = [c for c in candles.columns if c in ("day", "source")]
    records = CL.candle_records(candles, ["log_partition", "log_offset", *place])
    return records.select("msg_key", "payload", F.lit("candles").alias("topic"), "log_partition", "log_offset", "log_time", *place)


def candle_log_records(candles: DataFrame) -> DataFrame:
    """Released candles as records with a log identity: topic, partition and offset.
    So they read back like any landed candle log."""
    return _as_records(_with_offsets(candles))


def publish_candles(candles: DataFrame, path: str, source: str) -> None:
    """Append released candles to a keyed candle log folder. A rerun on the same
    ``source`` adds nothing.

    One exchange serves both the offsets and the files."""
    needed = [c for c in candles.columns if c not in ("window_start", "n")]
    slots = candles.select(*needed, floor_div(F.unix_millis("window_end"), SLOT_MS).alias("slot"))
    store.append(slots, path, source, "window_end", ["isin", "log_offset"], _with_offsets, together="slot", finish=_as_records)


def read_candle_folder(spark: SparkSession, path: str) -> DataFrame:
    return store.read_table(spark, path, LOGGED_CANDLES).drop("day", "source")


def run_candle_job(spark: SparkSession, frames: DataFrame, out_dir: str, source: str, duration_ms: int = 60_000) -> DataFrame:
    """The whole candle job in batch. Returns the stage-two store.

    The quotes of each ``source`` stay in the quote log; candles are released
    from the whole log, so they replace those of earlier runs."""
    quotes, rejects = QF.decode(frames)
    store.write_table(rejects, os.path.join(out_dir, "quote_rejects"))

    quote_log = os.path.join(out_dir, "quote_log")
    publish_quotes(quotes, quote_log, source)
    logged = (
        store.read_table(spark, quote_log, LOGGED_QUOTES)
        .select(
            F.col("msg_key").alias("isin"),
            F.col("log_time").alias("ts"),
            "seq",
            F.get_json_object("payload", "$.price").cast("double").alias("price"),
        )
    )

    # The feed is one log partition: stream time runs over all quotes.
    released = C.release(logged, duration_ms, scope=[])
    candle_log = os.path.join(out_dir, "candle_log")
    publish_candles(released, candle_log, "released")

    # The job has written each record of this log once.
    candles, candle_rejects = CL.read_candles(read_candle_folder(spark, candle_log), repeated=False)
    store.write_table(candle_rejects, os.path.join(out_dir, "candle_log_rejects"))
    stage2 = R.rewindow(candles, duration_ms)
    store_path = os.path.join(out_dir, "store")
    store.overwrite_partitions(store.with_day(stage2, "window_start"), store_path, ["day"], ["isin", "window_start"])
    return store.read_table(spark, store_path).select(*CANDLE_COLUMNS)


def backfill_stage_one(
    spark: SparkSession, quotes: DataFrame, table: str, first_day, last_day, duration_ms: int = 60_000
) -> DataFrame:
    """Recompute the stage-one table for UTC days ``first_day``..``last_day``
    from all quotes (so windows crossing midnight are complete) and replace
    only those day partitions."""
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    rows = C.release(quotes, duration_ms)
    chosen = store.with_day(rows, "window_start").filter(F.col("day").between(first, last))
    store.overwrite_partitions(chosen, table, ["day"], ["isin", "window_start"])
    return (
        store.read_table(spark, table, chosen.schema)
        .filter(F.col("day").between(first, last))
        .select(*CANDLE_COLUMNS)
    )


def _bucket() -> "F.Column":
    return F.pmod(F.hash("isin"), F.lit(CATALOG_BUCKETS))


def build_catalog_state(events: DataFrame, path: str) -> None:
    """Deciding event per instrument, bucketed by instrument hash so a merge
    rewrites only the buckets it touches."""
    state = K.latest_events(events).withColumn("bucket", _bucket())
    store.overwrite_partitions(state, path, ["bucket"], ["isin"])


def merge_catalog(spark: SparkSession, events: DataFrame, path: str, run_dir: str) -> DataFrame:
    """Merge new events into the catalog state in place: touched buckets are
    recomputed from their stored rows plus the new events and replaced."""
    incoming = K.latest_events(events).withColumn("bucket", _bucket())
    current = store.read_table(spark, path, incoming.schema)
    touched = incoming.select("bucket").distinct()
    existing = current.join(F.broadcast(touched), on="bucket", how="left_semi")
    merged = K.latest_events(existing.drop("bucket").unionByName(incoming.drop("bucket"))).withColumn(
        "bucket", _bucket()
    )
    staged = store.stage(spark, merged, run_dir)
    store.overwrite_partitions(staged, path, ["bucket"], ["isin"])
    return K.listed(store.read_table(spark, path, incoming.schema))


def build_candle_store(candles: DataFrame, path: str, duration_ms: int = 60_000) -> None:
    rows = R.rewindow(candles, duration_ms)
    store.overwrite_partitions(store.with_day(rows, "window_start"), path, ["day"], ["isin", "window_start"])


def merge_candle_store(
    spark: SparkSession, all_candles: DataFrame, new_candles: DataFrame, path: str, run_dir: str,
    duration_ms: int = 60_000,
) -> DataFrame:
    """Bring the stage-two store up to date with ``new_candles``.

    A candle at time t changes windows starting in [t - D - 1, t + 1], so the
    days of those starts are touched. They are recomputed from the candles
    within a day of them and replaced; other days are left as they are. If
    ``all_candles`` is a table partitioned by ``day``, only those days are read.
    """
    D = F.expr(f"INTERVAL {duration_ms} MILLISECONDS")
    one_ms = F.expr("INTERVAL 1 MILLISECOND")
    touched = (
        new_candles.select(
            F.explode(
                F.sequence(
                    F.to_date(F.col("window_end") - D - one_ms),
                    F.to_date(F.col("window_end") + one_ms),
                )
            ).alias("day")
        )
        .distinct()
    )
    # One row per touched day: bounded by the days the data spans.
    around = touched.select(F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("day")).distinct()
    if "day" not in all_candles.columns:
        all_candles = all_candles.withColumn("day", F.to_date("window_end"))
    near = all_candles.filter(F.col("day").isin([row["day"] for row in around.collect()])).drop("day")
    rows = store.with_day(R.rewindow(near, duration_ms), "window_start").join(
        F.broadcast(touched), on="day", how="left_semi"
    )
    staged = store.stage(spark, rows, run_dir)
    store.overwrite_partitions(staged, path, ["day"], ["isin", "window_start"])
    return store.read_table(spark, path, rows.schema).select(*CANDLE_COLUMNS)


def build_retained_store(spark: SparkSession, candles: DataFrame, path: str, run_dir: str, duration_ms: int = 60_000) -> DataFrame:
    """Build the stage-two store, then expire its old windows and free their
    storage: days on which every window has expired are removed, days on which some
    have are rewritten, and the files of all others stay as they are."""
    candles = store.stage(spark, candles, run_dir)
    build_candle_store(candles, path, duration_ms)
    stored = store.read_table(spark, path)
    kept = store.stage(spark, R.retain(stored, candles).select(*stored.columns), run_dir)
    count = lambda rows, name: rows.groupBy("day").agg(F.count(F.lit(1)).alias(name))
    # One row for each day.
    days = count(stored, "before").join(count(kept, "after"), "day", "left").collect()
    shrunk = [d["day"] for d in days if d["after"] and d["after"] < d["before"]]
    if shrunk:
        store.overwrite_partitions(kept.filter(F.col("day").isin(shrunk)), path, ["day"], ["isin", "window_start"])
    store.remove_partitions(spark, path, "day", [d["day"] for d in days if not d["after"]])
    return store.read_table(spark, path, stored.schema).select(*CANDLE_COLUMNS)
