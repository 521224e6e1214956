"""The keyed quote log: records keyed by instrument with a JSON quote value.

Reading turns records into typed quotes and quarantines the rest with the
first reason that applies. Publishing appends quotes as keyed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions import json_values as J

RECORD_KEY = ["topic", "log_partition", "log_offset"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: rows repeated whole share topic, partition, offset.

    The exchange this needs is on the record identity, so it spreads evenly
    however skewed the instruments are.
    """
    return log.distinct()


def classify(log: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the decoded ``price``."""
    df = J.with_object(log, "payload", "__obj")
    df = J.with_value(df, "__obj", "$.price", "__p")
    df = J.with_number(df, "__p", "price")
    reason = (
        F.when(F.col("msg_key").isNull(), F.lit("no_key"))
        .when(F.col("payload").isNull(), F.lit("no_value"))
        .when(F.col("__obj").isNull(), F.lit("malformed"))
        .when(F.col("price_status") == "absent", F.lit("no_price"))
        .when(F.col("price_status") == "bad", F.lit("bad_price"))
        .when(F.col("price_status") == "not_finite", F.lit("not_finite"))
    )
    return J.settle(df, {"reason": reason, "price": F.col("price")}, log.columns)


def read_quotes(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of a landed quote log.

    quotes: isin (the record key, verbatim), ts (log time), seq (offset),
    log_partition, price. The payload's own isin is ignored.
    rejects: log_partition, log_offset, msg_key, payload, reason.
    """
    quotes = classify(distinct_records(log)).filter(F.col("reason").isNull()).select(
        F.col("msg_key").alias("isin"),
        F.col("log_time").alias("ts"),
        F.col("log_offset").alias("seq"),
        "log_partition",
        "price",
    )
    # Only rejected records are compared with each other.
    rejects = distinct_records(classify(log).filter(F.col("reason").isNotNull()).select(*log.columns, "reason")).select(
        "log_partition", "log_offset", "msg_key", "payload", "reason"
    )
    return quotes, rejects


def quote_records(quotes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed log records of quotes: msg_key = isin, payload = JSON quote;
    columns named in ``keep`` stay."""
    payload = F.to_json(F.struct(F.col("isin").alias("isin"), F.col("price").alias("price")))
    return quotes.select(
        F.col("isin").alias("msg_key"),
        payload.alias("payload"),
        F.col("ts").alias("log_time"),
        "seq",
        *(keep or []),
    )
