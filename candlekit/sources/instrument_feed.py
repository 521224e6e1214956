"""The instrument feed: ``{"type":"ADD"|"DELETE","data":{"isin","description"}}``.

Decoding yields valid ADD and DELETE events and a quarantine of the rest,
each with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions import json_values as J

# The only event types; case matters.
EVENT_TYPES = ["ADD", "DELETE"]


def classify(frames: DataFrame) -> DataFrame:
    df = J.with_object(frames, "payload", "__obj")
    df = J.with_value(df, "__obj", "$.type", "__t")
    df = J.with_value(df, "__obj", "$.data", "__d")
    df = J.with_value(df, "__obj", "$.data.isin", "__i")
    df = J.with_value(df, "__obj", "$.data.description", "__s")
    reason = (
        F.when(F.col("__obj").isNull(), F.lit("malformed"))
        .when(F.col("__t_kind").isin("missing", "null"), F.lit("no_type"))
        .when(
            (F.col("__t_kind") != "string") | ~F.col("__t_text").isin(*EVENT_TYPES),
            F.lit("bad_type"),
        )
        .when(F.col("__d_kind") != "object", F.lit("no_data"))
        .when(F.col("__i_kind") != "string", F.lit("no_instrument"))
        .when(F.col("__s_kind") != "string", F.lit("no_description"))
        .when(F.col("ts").isNull(), F.lit("no_time"))
    )
    return J.settle(
        df,
        {
            "reason": reason,
            "isin": F.col("__i_text"),
            "type": F.col("__t_text"),
            "description": F.col("__s_text"),
        },
        frames.columns,
    )


def decode(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects); rows repeated whole count once.

    events: isin, ts, seq, type, description (verbatim).
    rejects: seq, ts, payload, reason.
    """
    decoded = classify(frames.distinct())
    events = decoded.filter(F.col("reason").isNull()).select(
        "isin", "ts", "seq", "type", "description"
    )
    rejects = decoded.filter(F.col("reason").isNotNull()).select("seq", "ts", "payload", "reason")
    return events, rejects
