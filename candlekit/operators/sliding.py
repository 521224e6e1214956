"""Data-anchored sliding windows, computed with running aggregates.

A window ``[s, s + D]`` (both ends inclusive, whole milliseconds) starts at a
candidate time that the data defines. Each item (a quote, or a candle being
re-windowed) counts in the windows whose start lies in its interval
``[lo, hi]``; for an ordinary item at time ``t`` that is ``[t - D, t]``.

Spark's range frames recompute a sliding frame per row and keep one whole
instrument in one task. Instead, time is cut into blocks of ``L = D + 1`` ms.
An interval of length ``D`` touches at most two blocks, and for a window
starting in block ``k``:

* part B: items whose ``lo`` lies in block ``k`` count when ``lo <= s``;
* part A: items whose ``lo`` lies in block ``k - 1`` count when ``hi >= s``.

Both are running aggregates over the ends of the intervals, in one direction
each. Neighbouring blocks are dealt out together, so most items are sent once, and
that one exchange serves all steps; a hot instrument is still split into many
tasks. The blocks of long windows are cut instead, into stretches: a running
aggregate within each stretch, merged with the totals of the block's others.
Items with a shorter interval (quotes that arrived late, see
``operators.lateness``) are exact in both parts, unless the interval ends inside the
block in which it begins. Such intervals are cut into aligned cells of time, and a
window start takes what the few cells that contain it hold; items and starts are never
paired. Cells of one width lie within those of the next, so rows sorted once by the
cells around them serve every width.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions.ohlc import Part
from candlekit.functions.times import floor_div

# Blocks longer than this are cut into stretches of this length, in milliseconds.
STRETCH_MS = 300_000

# Whole blocks of shorter windows are dealt out together up to this length, in milliseconds.
AREA_MS = 16 * 60_000

# Widths of the cells that inner intervals are cut into grow by this factor.
CELL_RATIO = 8


def has_stretches(duration_ms: int) -> bool:
    """Whether the blocks of windows of this length are cut into stretches."""
    return duration_ms > 2 * STRETCH_MS


def sliding_aggregate(
    items: DataFrame,
    keys: list[str],
    duration_ms: int,
    parts: list[Part],
    payload: list[str],
    late_items: bool = False,
) -> DataFrame:
    """Aggregate ``parts`` over data-anchored windows of ``duration_ms``.

    ``items`` holds ``keys``, ``payload`` columns (read by ``parts``), ``lo``
    and ``hi`` (the window starts an item counts in, ms) and the candidate
    window starts that the item contributes: ``start_left`` (``lo`` or null) and
    ``start_right`` (``hi + 1`` or null). Equal starts are one window; windows
    without any counted item are dropped.

    With ``late_items=False`` every item must satisfy ``hi - lo == D``.

    Returns ``keys``, ``start_ms``, ``n`` and one column per part.
    """
    L = duration_ms + 1
    # Late items may reach over several stretches of their block, so it stays whole.
    stretches = has_stretches(duration_ms) and not late_items
    widths = _cell_widths(L) if late_items else []
    points = _points(items, keys, L, payload, stretches, widths)

    block = [*keys, "area", "k"]
    # From the widest cell around a row to the narrowest: the same order as that of ``at``.
    cells = [f"cell_{level}" for level in reversed(range(1, len(widths)))]
    numbers = {f"cell_{level}": floor_div(F.col("at"), w) for level, w in enumerate(widths) if level}
    # Sorted before anything is worked out, so that the sort holds no more than the points.
    rows = points.withColumns(numbers).sortWithinPartitions(*block, *cells, "at")
    onwards = Window.partitionBy(*block).orderBy(*cells, "at")
    up_to = onwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_start = F.max(F.when(F.col("is_start"), F.col("at"))).over(onwards.rowsBetween(Window.unboundedPreceding, -1))
    # Of equal starts, the first stands for all.
    first = F.coalesce(earlier_start < F.col("at"), F.lit(True))
    rows = rows.select("*", *_found(parts, F.col("onward"), "b", up_to), (F.col("is_start") & first).alias("is_window"))
    found = ["b"]
    for level in range(len(widths)):
        around = Window.partitionBy(*block, *cells[: len(cells) + 1 - level], *([] if level else ["at"]))
        rows = rows.select("*", *_found(parts, F.col("level") == level, f"in_{level}", around))
        found.append(f"in_{level}")

    # What the second sort holds: the windows with one result each, and what still counts.
    rows = rows.filter("is_window OR back").select(*block, "at", *payload, "back", "is_window", *_best(parts, found, "b"))
    behind = Window.partitionBy(*block).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.sortWithinPartitions(*block, F.desc("at")).select("*", *_found(parts, F.col("back"), "a", behind)).filter("is_window")
    found = ["a", "b"]
    if stretches:
        rows = rows.join(_other_stretches(points, keys, parts), on=[*keys, "k", "area"], how="left")
        found += ["a_others", "b_others"]
    return rows.select(*keys, F.col("at").alias("start_ms"), _count(found).alias("n"), *[_pick(p, found) for p in parts]).filter(F.col("n") > 0)


def _points(items: DataFrame, keys: list[str], L: int, payload: list[str], stretches: bool, widths: list[int]) -> DataFrame:
    """The two ends of each item's interval, dealt out by ``keys`` and area of time.

    ``at`` is ``lo``, from which on the item counts (``onward``), or ``hi + 1``, before
    which it counts (``back``). An interval that ends inside its block has a row for
    each of its cells instead, with the place of the cell's width in ``widths`` as
    ``level``. ``is_start`` marks candidate window starts.

    An area is a stretch of a block, or several whole blocks: then most items have
    both ends in one area and are sent there once.
    """
    lo, hi = F.col("hi") - F.col("span"), F.col("hi")
    # Most intervals are equally long and give the same starts, which takes no room when sent.
    given = [F.col(c).isNotNull().alias(c) for c in ("start_left", "start_right")]
    items = items.select(*keys, *payload, "hi", (hi - F.col("lo")).alias("span"), *given)
    k = floor_div(lo, L)
    counts, to_block_end = lo <= hi, hi >= _block_end(lo, L)

    def point(k, at, onward, back, start, level=F.lit(None)):
        return F.struct(k.alias("k"), at.alias("at"), onward.alias("onward"), back.alias("back"), start.alias("is_start"), level.cast("int").alias("level"))

    no = F.lit(False)
    ends = F.array(
        point(k, lo, counts & to_block_end, no, F.col("start_left")),
        point(floor_div(hi + 1, L), hi + 1, no, counts & (floor_div(hi, L) == k + 1), F.col("start_right")),
    )
    if widths:
        inner = F.transform(_cells(lo, hi, widths), lambda cell: point(k, cell["at"], no, no, no, cell["level"]))
        ends = F.when(counts & ~to_block_end, F.concat(ends, inner)).otherwise(ends)
    used = F.col("onward") | F.col("back") | F.col("level").isNotNull() | F.col("is_start")
    if stretches:
        points = items.select(*keys, *payload, F.inline(ends)).filter(used)
        return points.withColumn("area", floor_div(F.col("at"), STRETCH_MS)).repartition(*keys, "k", "area")
    width = max(1, AREA_MS // L) * L
    areas = F.array_distinct(F.array(floor_div(lo, width), floor_div(hi + 1, width)))
    sent = items.select("*", F.explode(areas).alias("area")).repartition(*keys, "area")
    return sent.select(*keys, *payload, "area", F.inline(ends)).filter(used & (floor_div(F.col("at"), width) == F.col("area")))


def _found(parts: list[Part], flag: Column, out: str, window=None) -> list[Column]:
    """The parts and the number of the rows with ``flag``, over rows or a window frame.

    Each is a column of its own, named after ``out``: Spark then leaves out those that
    nobody reads, and merges the others by hashing."""
    chosen = [replace(p.only(flag), name=f"{out}_{p.name}") for p in parts]
    count = F.count_if(flag)
    return [*[c for p in chosen for c in p.over_rows(window)], (count if window is None else count.over(window)).alias(f"{out}_n")]


def _merged(parts: list[Part], found: str, out: str, window=None) -> list[Column]:
    """Results of ``_found`` merged, over rows or a window frame."""
    held = [Part(f"{out}_{p.name}", F.col(f"{found}_{p.name}"), F.col(f"{found}_{p.name}__key"), p.highest) for p in parts]
    count = F.sum(f"{found}_n")
    return [*[c for p in held for c in p.over_rows(window)], (count if window is None else count.over(window)).alias(f"{out}_n")]


def _count(found: list[str]) -> Column:
    return sum((F.coalesce(F.col(f"{f}_n"), F.lit(0)) for f in found), F.lit(0)).cast("long")


def _keys(part: Part, found: list[str]) -> list[Column]:
    # A value that is its own key is held once.
    return [F.col(f"{f}_{part.name}" if part.value is part.key else f"{f}_{part.name}__key") for f in found]


def _extreme(part: Part, found: list[str]) -> Column:
    keys = _keys(part, found)
    return (F.greatest if part.highest else F.least)(*keys) if len(keys) > 1 else keys[0]


def _best(parts: list[Part], found: list[str], out: str) -> list[Column]:
    """The results in one row as a single one, in the form that ``_found`` gives."""
    picked = [c for p in parts for c in (_pick(p, found).alias(f"{out}_{p.name}"), _extreme(p, found).alias(f"{out}_{p.name}__key"))]
    return [*picked, _count(found).alias(f"{out}_n")]


def _pick(part: Part, found: list[str]) -> Column:
    """A part's value from that of the results in one row whose key decides."""
    keys, best = _keys(part, found), _extreme(part, found)
    return F.coalesce(*[F.when(key == best, F.struct(F.col(f"{f}_{part.name}").alias("v"))) for f, key in zip(found, keys)])["v"].alias(part.name)


def _other_stretches(points: DataFrame, keys: list[str], parts: list[Part]) -> DataFrame:
    """For each stretch, what its block's other stretches add to its windows."""
    totals = points.groupBy(*keys, "k", "area").agg(*_found(parts, F.col("onward"), "b"), *_found(parts, F.col("back"), "a"))
    block = Window.partitionBy(*keys, "k")
    before = block.orderBy("area").rowsBetween(Window.unboundedPreceding, -1)
    after = block.orderBy(F.desc("area")).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*keys, "k", "area", *_merged(parts, "b", "b_others", before), *_merged(parts, "a", "a_others", after))


def _block_end(lo: Column, L: int) -> Column:
    """Last window start of the block in which ``lo`` lies."""
    return (floor_div(lo, L) + 1) * F.lit(L) - 1


def _cell_widths(L: int) -> list[int]:
    widths = [1]
    while widths[-1] * CELL_RATIO <= L:
        widths.append(widths[-1] * CELL_RATIO)
    return widths


def _cells(lo: Column, hi: Column, widths: list[int]) -> Column:
    """Cut ``[lo, hi]`` into the widest aligned cells: structs of ``level``, the
    place of the width in ``widths``, and ``at``, where the cell begins."""

    def cut(first: Column, end: Column, level: int) -> Column:
        cells = F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(cells, lambda i: F.struct(F.lit(level).alias("level"), (i * widths[level]).alias("at")))

    bounds = [(floor_div(lo + F.lit(w - 1), w), floor_div(hi + 1, w)) for w in widths]
    parts = []
    for level, (first, end) in enumerate(bounds):
        if level + 1 == len(widths):
            parts.append(cut(first, end, level))
            continue
        wider_first, wider_end = (x * CELL_RATIO for x in bounds[level + 1])
        has_wider = wider_first < wider_end
        parts.append(cut(first, F.when(has_wider, wider_first).otherwise(end), level))
        parts.append(cut(F.when(has_wider, wider_end).otherwise(end), end, level))
    return F.concat(*parts)


def quote_items(quotes: DataFrame, duration_ms: int, time_col: str = "ts") -> DataFrame:
    """Items of plain sliding windows: each quote time ``t`` defines the
    windows starting at ``t - D`` and ``t + 1`` and counts in ``[t - D, t]``."""
    t = F.unix_millis(F.col(time_col))
    D = F.lit(duration_ms)
    return quotes.select(
        "*",
        (t - D).alias("lo"),
        t.alias("hi"),
        (t - D).alias("start_left"),
        (t + 1).alias("start_right"),
    )


def to_candles(windows: DataFrame, duration_ms: int, keys: list[str]) -> DataFrame:
    """Shape window aggregates as candle rows with timestamps."""
    start = F.timestamp_millis(F.col("start_ms"))
    end = F.timestamp_millis(F.col("start_ms") + F.lit(duration_ms))
    return windows.select(
        *keys,
        start.alias("window_start"),
        end.alias("window_end"),
        start.alias("open_ts"),
        end.alias("close_ts"),
        "open",
        "high",
        "low",
        "close",
        "n",
    )
