"""Streaming forms of the jobs, on Structured Streaming with checkpoints.

Each stream reads a folder of landed Parquet files with an explicit schema
and keeps its progress in a checkpoint folder, so a stopped query resumes
where it left off. Micro-batches are written with ``foreachBatch`` into
partitions that include the batch id, by dynamic partition overwrite: when a
batch is replayed after a failure it rewrites its own partitions instead of
appending twice. Steps that must see earlier batches use the batch operators on
what a batch touches: the catalog and the candle store on their archived input,
stage one on the quotes of the last window length. So a stream ends with exactly
the rows of the batch job whatever the batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.functions.ohlc import ohlc_aggregates
from candlekit.operators import candles as C
from candlekit.plans import candle_job as J
from candlekit.plans import store
from candlekit.sources import candle_log as CL
from candlekit.sources import instrument_feed as IF
from candlekit.sources import quote_feed as QF
from candlekit.sources import quote_log as QL
from candlekit.tables import CANDLE_COLUMNS, CANDLES, QUOTES, SCHEMAS

RELEASED = f"{CANDLES}, batch bigint"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                own_folder: bool = False) -> DataFrame:
    """A stream over what has landed of ``table`` in ``folder``, single files as well
    as folders of files, or over every Parquet file below ``folder`` when it is a
    log this library writes."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if own_folder:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder if own_folder else os.path.join(folder, f"{table}*.parquet"))


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _archive_schema(rows: DataFrame) -> T.StructType:
    return T.StructType([*rows.schema.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])


def _append_batch(df: DataFrame, path: str, batch_id: int, day_col: str) -> None:
    """Idempotent append: the batch owns partitions (day, batch)."""
    out = store.with_day(df, day_col).withColumn("batch", F.lit(batch_id).cast("long"))
    store.overwrite_partitions(out, path, ["day", "batch"])


def left_by_last_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that the batch before ``batch_id`` left with ``leave_for_next_batch``."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema).drop("batch", "slot")
    rows = store.read_table(spark, path, schema)
    return rows.filter((F.col("slot") == (batch_id - 1) % 2) & (F.col("batch") == batch_id - 1)).drop("batch", "slot")


def leave_for_next_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Keep rows for the next batch. Batches alternate between two slots, so one that
    is run again still finds what the one before it left."""
    marked = rows.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("slot", F.lit(batch_id % 2))
    store.overwrite_partitions(marked, path, ["slot"])


def ingest_quote_feed(spark: SparkSession, frames_dir: str, out_dir: str, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Decode the quote feed continuously into the quote table and quarantine.

    Rows repeated whole are dropped by seq across batches (kept in the
    checkpoint's state store; use the RocksDB provider on a cluster).
    """
    frames = read_stream(spark, frames_dir, "quote_frames", files_per_batch).dropDuplicates(["seq"])

    def batch(df: DataFrame, batch_id: int) -> None:
        quotes, rejects = QF.decode(df)
        _append_batch(quotes, os.path.join(out_dir, "quotes"), batch_id, "ts")
        store.overwrite_partitions(
            rejects.withColumn("batch", F.lit(batch_id).cast("long")), os.path.join(out_dir, "quote_rejects"), ["batch"]
        )

    return _run(frames.writeStream.foreachBatch(batch), os.path.join(out_dir, "_checkpoint"), available_now)


def instrument_catalog(spark: SparkSession, frames_dir: str, out_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Keep the catalog current: each batch's events are merged into the
    bucketed catalog state; deletes remove rows, older events never win."""
    frames = read_stream(spark, frames_dir, "instrument_frames", files_per_batch)
    state = os.path.join(out_dir, "catalog_state")

    def batch(df: DataFrame, batch_id: int) -> None:
        events, rejects = IF.decode(df)
        store.overwrite_partitions(
            rejects.withColumn("batch", F.lit(batch_id).cast("long")),
            os.path.join(out_dir, "instrument_rejects"),
            ["batch"],
        )
        if not _exists(df.sparkSession, state):
            J.build_catalog_state(events, state)
        else:
            J.merge_catalog(df.sparkSession, events, state, out_dir)

    return _run(frames.writeStream.foreachBatch(batch), os.path.join(out_dir, "_checkpoint"), available_now)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def candle_stage2(spark: SparkSession, log_dir: str, out_dir: str, table: str = "candle_log",
                  files_per_batch: int | None = None, available_now: bool = True, own_folder: bool = False,
                  due_path: str | None = None):
    """Keep the stage-two store current from the candle log: each batch's
    candles are archived, then the days they touch are recomputed and
    replaced.

    ``due_path`` names the table of candles that stage one has not passed yet. At
    the end of the input the store also gets these; a later run takes them from the
    table or the log anew, so they never count twice."""
    records = read_stream(spark, log_dir, table, files_per_batch, own_folder)
    archive = os.path.join(out_dir, "candles")
    store_path = os.path.join(out_dir, "store")

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        candles, rejects = CL.read_candles(df)
        store.overwrite_partitions(
            rejects.withColumn("batch", F.lit(batch_id).cast("long")),
            os.path.join(out_dir, "candle_log_rejects"),
            ["batch"],
        )
        _append_batch(candles, archive, batch_id, "window_end")
        archived = store.read_table(s, archive, _archive_schema(candles))
        fresh = archived.filter(F.col("batch") == batch_id).drop("day", "batch")
        J.merge_candle_store(s, archived.drop("batch").distinct(), fresh, store_path, out_dir)

    query = _run(records.writeStream.foreachBatch(batch), os.path.join(out_dir, "_checkpoint"), available_now)
    if available_now and due_path is not None and _exists(spark, due_path):
        due = CL.read_candles(store.read_table(spark, due_path, SCHEMAS["candle_log"]))[0]
        counted = os.path.join(out_dir, "counted_due")
        changed = due
        if _exists(spark, counted):
            changed = due.unionByName(store.read_table(spark, counted, due.schema))
        changed = store.stage(spark, changed, out_dir)
        everything = due.withColumn("day", F.to_date("window_end"))
        if _exists(spark, archive):
            everything = everything.unionByName(store.read_table(spark, archive, _archive_schema(due)).drop("batch").distinct())
        J.merge_candle_store(spark, everything, changed, store_path, out_dir)
        store.write_table(due, counted)
    return query


def candle_stage1(spark: SparkSession, log_dir: str, out_dir: str, files_per_batch: int | None = None,
                  available_now: bool = True, table: str = "quote_log", duration_ms: int = 60_000, own_folder: bool = False):
    """Stage one over the quote log (or the quote feed, as one partition) as a
    stream. A partition's records must arrive in order.

    Each batch reads its new records and the quotes of the last window length,
    which the batch before kept, and appends to the candle log the windows that
    stream time has passed; no later quote can count in them. Windows that end
    exactly at stream time wait in the table ``due``, replaced by each batch: they
    are complete unless another quote of that very millisecond arrives.

    The kept quotes and the position in the log alternate between two slots, so a
    batch that is run again finds what the one before it left."""
    feed = table == "quote_frames"
    scope = [] if feed else ["log_partition"]
    position = "seq" if feed else "log_offset"
    records = read_stream(spark, log_dir, table, files_per_batch, own_folder)
    kept_path, place_path = os.path.join(out_dir, "kept_quotes"), os.path.join(out_dir, "positions")
    key = "".join(f"{c} int, " for c in scope)
    kept_schema = f"isin string, ts timestamp, seq bigint, price double, {key}stream_time timestamp, batch bigint, slot int"
    place_schema = f"{key}position bigint, stream_time timestamp, batch bigint, slot int"

    def with_partition(rows: DataFrame, places: DataFrame) -> DataFrame:
        # One row for each log partition.
        places = F.broadcast(places)
        return rows.join(places, on=scope, how="left") if scope else rows.join(places, how="left")

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        places = left_by_last_batch(s, place_path, place_schema, batch_id).withColumnRenamed("stream_time", "before")
        fresh = with_partition(df, places).filter(F.col("position").isNull() | (F.col(position) > F.col("position"))).select(*df.columns)
        quotes, rejects = QF.decode(fresh) if feed else QL.read_quotes(fresh)
        store.overwrite_partitions(
            rejects.withColumn("batch", F.lit(batch_id).cast("long")),
            os.path.join(out_dir, f"{table}_rejects"),
            ["batch"],
        )
        new = with_partition(C.with_stream_time(quotes, scope), places).withColumn("stream_time", F.greatest("stream_time", "before"))
        columns = ["isin", "ts", "seq", "price", *scope, "stream_time"]
        timed = store.stage(s, new.select(*columns).unionByName(left_by_last_batch(s, kept_path, kept_schema, batch_id).select(*columns)), out_dir)

        read = fresh.groupBy(*scope).agg(F.max(position).alias("position")).withColumn("stream_time", F.lit(None).cast("timestamp"))
        heard = timed.groupBy(*scope).agg(F.lit(None).cast("long").alias("position"), F.max("stream_time").alias("stream_time"))
        known = places.withColumnRenamed("before", "stream_time").unionByName(read).unionByName(heard)
        now = store.stage(s, known.groupBy(*scope).agg(F.max("position").alias("position"), F.max("stream_time").alias("stream_time")), out_dir)

        passed = with_partition(now.select(*scope, F.col("stream_time").alias("after")), places.select(*scope, "before"))
        released, due, kept = C.release_next(timed, passed, duration_ms, scope)
        store.overwrite_partitions(released.select(*CANDLE_COLUMNS, F.lit(batch_id).cast("long").alias("batch")), os.path.join(out_dir, "released"), ["batch"])
        J.publish_candles(released, os.path.join(out_dir, "candle_log"), f"batch-{batch_id}")
        store.write_table(J.candle_log_records(due), os.path.join(out_dir, "due"))
        store.write_table(due.select(*CANDLE_COLUMNS), os.path.join(out_dir, "due_candles"))
        times = timed.select("stream_time").distinct()
        store.overwrite_partitions(times.withColumn("batch", F.lit(batch_id).cast("long")), os.path.join(out_dir, "stream_times"), ["batch"])
        leave_for_next_batch(kept, kept_path, batch_id)
        leave_for_next_batch(now, place_path, batch_id)

    return _run(records.writeStream.foreachBatch(batch), os.path.join(out_dir, "_checkpoint"), available_now)


def minute_ohlc(spark: SparkSession, log_dir: str, out_dir: str, lateness: str = "10 minutes",
                files_per_batch: int | None = None, available_now: bool = True):
    """Per-minute candles over the quote log as a stream. A minute is written
    once the watermark (largest quote time seen minus ``lateness``) passes
    its end; quotes later than that are dropped by the watermark."""
    records = read_stream(spark, log_dir, "quote_log", files_per_batch).dropDuplicates(QL.RECORD_KEY)
    decoded = QL.classify(records)
    quotes = decoded.filter(F.col("reason").isNull()).select(
        F.col("msg_key").alias("isin"), F.col("log_time").alias("ts"), F.col("log_offset").alias("seq"), "price"
    )
    bars = (
        quotes.withWatermark("ts", lateness)
        .groupBy("isin", F.window("ts", "1 minute").alias("w"))
        .agg(*ohlc_aggregates())
        .select(
            "isin",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open", "high", "low", "close", "n",
            F.to_date(F.col("w.start")).alias("day"),
        )
    )
    writer = (
        bars.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("day")
        .option("path", os.path.join(out_dir, "minute_bars"))
    )
    return _run(writer, os.path.join(out_dir, "_checkpoint"), available_now)


def read_quote_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_table(spark, os.path.join(out_dir, "quotes"), QUOTES).select("isin", "ts", "seq", "price")


def read_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    from candlekit.operators import catalog as K

    return K.listed(store.read_table(spark, os.path.join(out_dir, "catalog_state")))


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_table(spark, os.path.join(out_dir, "store"), CANDLES).select(*CANDLE_COLUMNS)


def read_released(spark: SparkSession, out_dir: str) -> DataFrame:
    """Released candles with the ``batch`` that released them; null for those
    that end exactly at stream time."""
    passed = store.read_table(spark, os.path.join(out_dir, "released"), RELEASED)
    due = store.read_table(spark, os.path.join(out_dir, "due_candles"), CANDLES)
    return passed.unionByName(due.withColumn("batch", F.lit(None).cast("long")))
