"""Time conversions shared by the jobs.

Windows are computed on whole milliseconds since the epoch (``LongType``), so
window arithmetic is exact integer arithmetic. Log payloads carry epoch
seconds as decimal numbers; these are converted through ``DECIMAL`` so that
digits are never rounded through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE


def to_ms(ts: Column) -> Column:
    """Whole milliseconds since the epoch; finer digits are dropped (floor)."""
    return F.unix_millis(ts)


def from_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def floor_div(x: Column, width: int) -> Column:
    """Integer floor division that is exact for negative values as well."""
    return ((x - F.pmod(x, F.lit(width))) / F.lit(width)).cast("long")


def epoch_seconds_to_ts(text: Column) -> Column:
    """Timestamp from epoch seconds given as number text (any JSON number form).

    The value is truncated to the microsecond. Text that is no number, and times
    outside the years 1 to 9999, give null.
    """
    seconds = text.try_cast("decimal(38,9)")
    within = seconds.between(F.lit(-62_135_596_800), F.lit(253_402_300_799))
    micros = F.floor(F.when(within, seconds) * F.lit(1_000_000))
    return F.timestamp_micros(micros.cast("long"))


def ts_to_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds as DECIMAL(20,9): rendered by ``to_json`` as a plain
    decimal with nine fraction digits, the log's and the service's format."""
    micros = F.unix_micros(ts).cast("decimal(20,0)")
    return (micros / F.lit(1_000_000)).cast("decimal(20,9)")
