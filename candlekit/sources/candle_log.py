"""The keyed candle log: one JSON candle per record, keyed by instrument.

Payload times are epoch seconds (any JSON number form); prices are numbers,
strings holding a number, or null. Records that cannot become candles are
quarantined with the first reason that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions import json_values as J
from candlekit.functions.times import epoch_seconds_to_ts, ts_to_epoch_seconds

# Payload field names of the candle log and of the lookup service's answer.
PRICE_FIELDS = {"open": "openPrice", "high": "highPrice", "low": "lowPrice", "close": "closingPrice"}
TIME_FIELDS = {"window_start": "openTimestamp", "window_end": "closeTimestamp"}


def classify(log: DataFrame) -> DataFrame:
    df = J.with_object(log, "payload", "__obj")
    for name, field in {**TIME_FIELDS, **PRICE_FIELDS}.items():
        df = J.with_value(df, "__obj", f"$.{field}", f"__{name}")
    for name in PRICE_FIELDS:
        df = J.with_number(df, f"__{name}", f"__{name}_num")

    def any_of(cols):
        return reduce(lambda a, b: a | b, cols)

    for name in TIME_FIELDS:
        number = F.when(F.col(f"__{name}_kind") == "number", F.col(f"__{name}_text"))
        df = df.withColumn(f"__{name}_time", epoch_seconds_to_ts(number))
    no_window = any_of([F.col(f"__{n}_time").isNull() for n in TIME_FIELDS])
    bad_price = any_of([F.col(f"__{n}_num_status") == "bad" for n in PRICE_FIELDS])
    not_finite = any_of([F.col(f"__{n}_num_status") == "not_finite" for n in PRICE_FIELDS])
    reason = (
        F.when(F.col("msg_key").isNull(), F.lit("no_key"))
        .when(F.col("payload").isNull(), F.lit("no_value"))
        .when(F.col("__obj").isNull(), F.lit("malformed"))
        .when(no_window, F.lit("no_window"))
        .when(bad_price, F.lit("bad_price"))
        .when(not_finite, F.lit("not_finite"))
    )
    computed = {"reason": reason}
    for n in TIME_FIELDS:
        computed[n] = F.col(f"__{n}_time")
    for n in PRICE_FIELDS:
        computed[n] = F.col(f"__{n}_num")
    return J.settle(df, computed, log.columns)


def read_candles(log: DataFrame, repeated: bool = True) -> tuple[DataFrame, DataFrame]:
    """(candles, rejects) of a landed candle log; a record is one row however
    often it was landed. Replays under new offsets stay separate rows. A log that is
    not ``repeated`` has each record once, so copies are not looked for.

    candles: isin, window_start, window_end, open, high, low, close, ts
    (send time), seq (offset), log_partition.
    rejects: log_partition, log_offset, msg_key, payload, reason.
    """
    candles = classify(log.distinct() if repeated else log).filter(F.col("reason").isNull()).select(
        F.col("msg_key").alias("isin"),
        "window_start",
        "window_end",
        "open",
        "high",
        "low",
        "close",
        F.col("log_time").alias("ts"),
        F.col("log_offset").alias("seq"),
        "log_partition",
    )
    # Only rejected records are compared with each other.
    rejects = classify(log).filter(F.col("reason").isNotNull()).select(*log.columns, "reason").distinct().select(
        "log_partition", "log_offset", "msg_key", "payload", "reason"
    )
    return candles, rejects


def candle_payload(open_ts="open_ts", close_ts="close_ts") -> "F.Column":
    """JSON object of a candle in the log's and the service's format: times
    as epoch seconds with nine fraction digits, prices as numbers, nulls kept."""
    return F.struct(
        ts_to_epoch_seconds(F.col(open_ts)).alias("openTimestamp"),
        ts_to_epoch_seconds(F.col(close_ts)).alias("closeTimestamp"),
        F.col("open").alias("openPrice"),
        F.col("high").alias("highPrice"),
        F.col("low").alias("lowPrice"),
        F.col("close").alias("closingPrice"),
    )


def candle_records(candles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed candle log records: msg_key = isin (the window is not in the
    key), payload = JSON candle, log_time = window end;
    columns named in ``keep`` stay."""
    payload = F.to_json(candle_payload(), {"ignoreNullFields": "false"})
    return candles.select(
        F.col("isin").alias("msg_key"),
        payload.alias("payload"),
        F.col("window_end").alias("log_time"),
        *(keep or []),
    )
