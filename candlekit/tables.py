"""Schemas of the landed inputs and of the tables the jobs produce.

Every read uses an explicit schema: nothing is inferred, so a changed or
corrupt file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE_FRAMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

INSTRUMENT_FRAMES = QUOTE_FRAMES

KEYED_LOG = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("isin", T.StringType()),
    ]
)

SCHEMAS = {
    "quote_frames": QUOTE_FRAMES,
    "instrument_frames": INSTRUMENT_FRAMES,
    "quote_log": KEYED_LOG,
    "candle_log": KEYED_LOG,
    "lookup_requests": LOOKUP_REQUESTS,
}

QUOTES = "isin string, ts timestamp, seq bigint, price double"
LOG_QUOTES = "isin string, ts timestamp, seq bigint, log_partition int, price double"
CANDLES = (
    "isin string, window_start timestamp, window_end timestamp, open_ts timestamp, "
    "close_ts timestamp, open double, high double, low double, close double, n bigint"
)
CANDLE_COLUMNS = [
    "isin", "window_start", "window_end", "open_ts", "close_ts",
    "open", "high", "low", "close", "n",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
