"""Aggregates that build a candle, as mergeable parts.

Each output field is the value at the extreme of an ordering key: open is the
price with the lowest ``seq``, close the price with the highest, high the
largest price, and so on. Written this way every field merges exactly: two
partial results combine by comparing their keys. That lets the sliding-window
operator compute a window from two halves (see ``operators.sliding``), and lets
Spark's hash aggregate combine map-side partials before the shuffle.

``min_by``/``max_by`` ignore rows whose key is null, which is how "last
non-null value" is expressed: the key is ``seq`` only where the value is set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """One candle field: ``value`` taken where ``key`` is lowest or highest."""

    name: str
    value: Column
    key: Column
    highest: bool

    def only(self, chosen: Column) -> Part:
        """The same field over the ``chosen`` rows alone."""
        key = F.when(chosen, self.key)
        return Part(self.name, key if self.value is self.key else self.value, key, self.highest)

    def over_rows(self, window=None) -> list[Column]:
        """The field and its key, aggregated over rows (or a window frame)."""
        pick = F.max_by if self.highest else F.min_by
        extreme = F.max if self.highest else F.min
        if self.value is self.key:
            # The value is its own key (high, low): one aggregate serves both.
            value = extreme(self.key)
            if window is not None:
                value = value.over(window)
            return [value.alias(self.name), value.alias(self.name + "__key")]
        value, key = pick(self.value, self.key), extreme(self.key)
        if window is not None:
            value, key = value.over(window), key.over(window)
        return [value.alias(self.name), key.alias(self.name + "__key")]

    def merged(self, window=None) -> list[Column]:
        """The field and its key, merged from partial results of ``over_rows``
        (or those in a window frame)."""
        pick = F.max_by if self.highest else F.min_by
        extreme = F.max if self.highest else F.min
        value, key = pick(F.col(self.name), F.col(self.name + "__key")), extreme(self.name + "__key")
        if window is not None:
            value, key = value.over(window), key.over(window)
        return [value.alias(self.name), key.alias(self.name + "__key")]


def quote_parts(price: str = "price", seq: str = "seq") -> list[Part]:
    """Open and close by arrival order, high and low by price."""
    p, s = F.col(price), F.col(seq)
    return [
        Part("open", p, s, highest=False),
        Part("high", p, p, highest=True),
        Part("low", p, p, highest=False),
        Part("close", p, s, highest=True),
    ]


def carry_parts(fill_close: bool = False) -> list[Part]:
    """Merge of candle records in arrival order, latest winning.

    open, high and low are the last non-null values; close is the last
    record's close (or the last non-null close with ``fill_close``); close_ts
    is the window end of the last record with a non-null close; open_ts is
    the window start of the last record.
    """
    seq = F.col("seq")

    def last_set(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), seq)

    return [
        Part("open", F.col("open"), last_set("open"), highest=True),
        Part("high", F.col("high"), last_set("high"), highest=True),
        Part("low", F.col("low"), last_set("low"), highest=True),
        Part("close", F.col("close"), last_set("close") if fill_close else seq, highest=True),
        Part("close_ts", F.col("window_end"), last_set("close"), highest=True),
        Part("open_ts", F.col("window_start"), seq, highest=True),
    ]


def ohlc_aggregates(price: str = "price", seq: str = "seq") -> list[Column]:
    """Plain candle aggregates for ``groupBy(...).agg(...)``."""
    p, s = F.col(price), F.col(seq)
    return [
        F.min_by(p, s).alias("open"),
        F.max(p).alias("high"),
        F.min(p).alias("low"),
        F.max_by(p, s).alias("close"),
        F.count(F.lit(1)).alias("n"),
    ]
