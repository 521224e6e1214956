"""Alerts on large price moves, as a stream over the quote log."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.plans import store
from candlekit.sources import quote_log as QL
from candlekit.streaming import jobs as ST

WATCHED = "log_partition int, isin string, seq bigint, ts bigint, price double"
FOUND = f"{WATCHED}, base_ts bigint, base_price double, alert boolean"
ALERTS = "log_partition int, seq bigint, isin string, ts timestamp, price double, base_ts timestamp, base_price double, change double"


def watch(span_us: int, least_change: float):
    """A function over quotes that come by partition, instrument and ``seq``.

    It returns the quotes that raise an alert, with their base, and those that can
    still be the base of a later quote. The latter come back in the next batch, marked
    ``known``. Only an instrument's quotes of the last ``span_us`` are held.
    """
    columns = [field.split()[0] for field in FOUND.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, recent = None, deque()
        left = lambda: [(*key, *quote, quote[1], quote[2], False) for quote in recent]
        for rows in batches:
            found = []
            for partition, isin, seq, ts, price, known in rows.itertuples(index=False, name=None):
                if (partition, isin) != key:
                    found += left()
                    key, recent = (partition, isin), deque()
                # Late, or read a second time.
                if recent and (ts < recent[-1][1] or seq <= recent[-1][0]):
                    continue
                recent.append((seq, ts, price))
                while recent[0][1] < ts - span_us:
                    recent.popleft()
                _, base_ts, base_price = recent[0]
                if not known and abs(price / base_price - 1) >= least_change:
                    found.append((partition, isin, seq, ts, price, base_ts, base_price, True))
                    recent = deque([recent[-1]])
            yield pd.DataFrame(found, columns=columns)
        yield pd.DataFrame(left(), columns=columns)

    return run


def price_alerts(spark: SparkSession, log_dir: str, out_dir: str, files_per_batch: int | None = None,
                 available_now: bool = True, span_ms: int = 1_800_000, least_change: float = 0.05):
    """Append an alert each time an instrument's price has moved by ``least_change``
    since the first quote of the last ``span_ms``, or since its latest alert.

    Each instrument is watched separately in each log partition. A partition's records
    must arrive in order. Quotes behind an earlier one, and prices of zero or less, are
    ignored. Between batches the table ``watched`` keeps the quotes that can still be a
    base, so neither batch boundaries nor restarts change the alerts."""
    records = ST.read_stream(spark, log_dir, "quote_log", files_per_batch)
    watched = os.path.join(out_dir, "watched")

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        quotes, rejects = QL.read_quotes(df)
        number = F.lit(batch_id).cast("long").alias("batch")
        store.overwrite_partitions(rejects.select("*", number), os.path.join(out_dir, "quote_log_rejects"), ["batch"])
        fresh = quotes.where("price > 0").select("log_partition", "isin", "seq", F.unix_micros("ts").alias("ts"), "price", F.lit(False).alias("known"))
        known = ST.left_by_last_batch(s, watched, f"{WATCHED}, batch bigint, slot int", batch_id).withColumn("known", F.lit(True))
        # Known quotes come first, also before copies of older records.
        rows = known.unionByName(fresh).repartition("log_partition", "isin")
        rows = rows.sortWithinPartitions("log_partition", "isin", F.desc("known"), "seq")
        found = store.stage(s, rows.mapInPandas(watch(span_ms * 1000, least_change), FOUND), out_dir)
        time = lambda c: F.timestamp_micros(c).alias(c)
        change = (F.col("price") / F.col("base_price") - 1).alias("change")
        alerts = found.where("alert").select("log_partition", "seq", "isin", time("ts"), "price", time("base_ts"), "base_price", change, number)
        store.overwrite_partitions(alerts, os.path.join(out_dir, "alerts"), ["batch"])
        ST.leave_for_next_batch(found.where("NOT alert").drop("base_ts", "base_price", "alert"), watched, batch_id)

    return ST._run(records.writeStream.foreachBatch(batch), os.path.join(out_dir, "_checkpoint"), available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_table(spark, os.path.join(out_dir, "alerts"), f"{ALERTS}, batch bigint").drop("batch")
