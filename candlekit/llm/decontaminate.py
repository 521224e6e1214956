"""Search for benchmark items in texts, also with other numbers and names.

Words become templates: numbers, names and units turn into typed placeholders,
whose original words are the template's slots. Windows of eight template words
are hashed and joined with those of the benchmark. Matches on one alignment of
a text and an item form a passage; it counts if it is long enough and its slots
are consistent, each value of the item standing for one value of the text and
the other way round. Windows with too many slots to say much, and items shorter
than a window, are compared word for word.

Before the join, texts drop windows that a bit set of the benchmark's hashes
rules out. The bit set has a fixed size whatever the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.arrays import hash_spans, list_array, mix, slices, text_buffers, window_hashes
from candlekit.llm.hash_filter import hash_filter, may_hold

WINDOW = 8
#: Bytes of text that are turned into templates at a time.
SLICE = 1 << 20
#: Words that a passage must have; all but one of the item's if it is shorter.
PASSAGE_WORDS = 13
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms pound pounds ounce ounces "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years meter meters metre metres degree degrees percent dollar dollars cent cents euro euros mph kmh"
).split()

_BYTE = np.arange(256)
_DIGIT = (_BYTE >= 48) & (_BYTE < 58)
_WORD = _DIGIT | ((_BYTE >= 65) & (_BYTE < 91)) | ((_BYTE >= 97) & (_BYTE < 123)) | (_BYTE >= 128)
_STOP = np.isin(_BYTE, [10, 33, 46, 58, 63])
_UPPER = np.array([chr(point).isupper() for point in range(0x10000)])
NUMBER, NAME, UNIT = (np.uint64(x) for x in (101, 102, 103))


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(x.encode()) for x in words])
    return np.sort(hash_spans(data, np.append(0, ends[:-1]), ends))


def fold_case(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with the case of all letters folded, and where each begins.
    Folding changes the length of some letters, but never the number of words."""
    texts = [data[a:b].tobytes().decode("utf-8", "surrogateescape").casefold() for a, b in zip(edges[:-1], edges[1:])]
    folded = [x.encode("utf-8", "surrogateescape") for x in texts]
    return np.frombuffer(b"".join(folded), np.uint8), np.append(0, np.cumsum([len(x) for x in folded], dtype=np.int64))


def word_spans(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word. A point or comma between digits belongs to
    the number; words never cross texts."""
    inside, digit = _WORD[data], _DIGIT[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[edges] = True
    inside[1:-1] |= ((data[1:-1] == 46) | (data[1:-1] == 44)) & digit[:-2] & digit[2:] & ~edge[1:-2] & ~edge[2:-1]
    starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | edge[:-1]))
    return starts, np.flatnonzero(inside & (np.append(~inside[1:], True) | edge[1:])) + 1


def capitals(data: np.ndarray) -> np.ndarray:
    """Which bytes begin an upper-case letter of any alphabet."""
    wide = np.append(data, np.zeros(2, np.uint8)).astype(np.int32)
    out = _UPPER[data]
    out[data >= 128] = False
    two, three = np.flatnonzero((data >= 0xC2) & (data < 0xE0)), np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    out[two] = _UPPER[(wide[two] & 31) << 6 | wide[two + 1] & 63]
    out[three] = _UPPER[(wide[three] & 15) << 12 | (wide[three + 1] & 63) << 6 | wide[three + 2] & 63]
    return out


def _running(marked: np.ndarray) -> np.ndarray:
    """How many of the bytes before each place are marked."""
    out = np.zeros(len(marked) + 1, np.int32)
    np.cumsum(marked, out=out[1:])
    return out


def template(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its hash with case folded, the same with placeholders for
    numbers and units, whether it is written like a name, whether it begins a
    sentence, and where it starts. ``edges`` are the byte offsets at which texts
    begin, and the end of the last.

    A word is written like a name if only its first letter is in upper case and
    others follow.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, dtype=bool), np.zeros(0, dtype=bool), np.zeros(0, np.int64)
    starts, ends = word_spans(data, edges)
    folded, folded_edges = fold_case(data, edges)
    words = hash_spans(folded, *word_spans(folded, folded_edges))
    capital = capitals(data)
    upper = _running(capital)
    letters = _running((data & 0xC0) != 0x80)
    stops = _running(_STOP[data])
    other = _running(~_DIGIT[data] & _WORD[data])
    previous = np.append(0, ends[:-1])
    opening = (stops[starts] > stops[previous]) | (np.searchsorted(edges, starts, side="right") != np.searchsorted(edges, previous - 1, side="right"))
    opening[:1] = True
    marks = words.copy()
    marks[np.isin(words, _UNIT_HASHES)] = UNIT
    marks[other[ends] == other[starts]] = NUMBER
    return words, marks, capital[starts] & (upper[ends] - upper[starts] == 1) & (letters[ends] - letters[starts] > 1), opening, starts


_UNIT_HASHES = _hash_words(UNITS)


def _in_windows(marked: np.ndarray) -> np.ndarray:
    """How many words of each window are marked."""
    total = np.append(0, np.cumsum(marked))
    return total[WINDOW:] - total[:-WINDOW]


def template_windows(text: Column, bits=None, short: Sequence[int] | None = None) -> Column:
    """Windows of each text that ``bits`` lets through (all without it): their
    hashes, first words, and the words in their slots.

    A window with names has one hash with the names as slots and one with the
    names as words, which also fits a copy in other case. A capitalised word that
    begins a sentence may be a name or not, so its windows have hashes for both;
    ``opened`` tells those that take it for a name. Where numbers and units fill
    more than half of a window, its hash is that of the words themselves; names
    are slots only while at most half of the window is.

    A text of fewer than eight words is one window of all its words. With
    ``short``, texts have windows of these widths instead, each once, to be
    compared with such short texts. Null texts have none.
    """

    @F.arrow_udf("array<struct<hash: bigint, at: int, slots: array<bigint>, n_words: int, opened: boolean>>")
    def find(column: pa.Array) -> pa.Array:
        data, offsets = text_buffers(column)
        allowed = None if bits is None else bits.value
        lengths, hashes, places, slots, sizes, totals, opened = [], [], [], [], [], [], []
        for a, b in slices(offsets, SLICE):
            own, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            words, plain, name, opening, starts = template(own, edges)
            cuts = np.searchsorted(starts, edges)
            text_of = np.repeat(np.arange(b - a), np.diff(cuts))
            whole = text_of[WINDOW - 1 :] == text_of[: max(0, len(words) - WINDOW + 1)]
            found = []
            before = np.zeros(len(words), dtype=bool)
            for names in (before, name & ~opening, name):
                marks = np.where(names, NAME, plain)
                slot = marks <= UNIT
                hashed = window_hashes(marks, WINDOW)
                crowded = _in_windows(slot) > WINDOW // 2
                if names is before:
                    keep = whole.copy()
                    hashed[crowded] = window_hashes(words, WINDOW)[crowded]
                else:
                    keep = whole & ~crowded & (_in_windows(names & ~before) > 0)
                if allowed is not None:
                    keep &= may_hold(allowed, hashed)
                at = np.flatnonzero(keep)
                found.append((at, hashed[at], slot[at[:, None] + np.arange(WINDOW)], np.full(len(at), names is name)))
                before = names
            for width in range(1, WINDOW) if short is None else short:
                hashed = window_hashes(words, width)
                at = np.flatnonzero(text_of[width - 1 :] == text_of[: len(hashed)])
                if short is None:
                    at = at[np.diff(cuts)[text_of[at]] == width]
                if allowed is not None:
                    at = at[may_hold(allowed, hashed[at])]
                at = at[np.unique(mix(hashed[at] + text_of[at].astype(np.uint64)), return_index=True)[1]]
                found.append((at, hashed[at], np.zeros((len(at), WINDOW), dtype=bool), np.zeros(len(at), dtype=bool)))
            at, hashed, marked, taken = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            at, hashed, marked = at[order], hashed[order], marked[order]
            opened.append(taken[order])
            lengths.append(np.bincount(text_of[at], minlength=b - a))
            hashes.append(hashed.view(np.int64))
            places.append(at - cuts[text_of[at]])
            totals.append(np.diff(cuts)[text_of[at]])
            slots.append(words[(at[:, None] + np.arange(WINDOW))[marked]].view(np.int64))
            sizes.append(marked.sum(axis=1))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        fields = pa.StructArray.from_arrays(
            [
                pa.array(join(hashes, np.int64)),
                pa.array(join(places, np.int32)),
                list_array(join(slots, np.int64), join(sizes, np.int64), pa.int64()),
                pa.array(join(totals, np.int32)),
                pa.array(join(opened, bool)),
            ],
            ["hash", "at", "slots", "n_words", "opened"],
        )
        ends = np.append(0, np.cumsum(join(lengths, np.int64))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), fields)

    return find(text)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each document and item that share a passage: ``doc_id,
    item_id, n_words`` (of the longest passage), ``item_share`` and ``exact``
    (no slot differs).

    Null and empty texts and items match nothing. Rows with equal ids count as
    one document. Items of fewer than eight words are found where a text holds
    all their words in a row, unchanged; very short ones also stand in ordinary
    text, which ``n_words`` tells.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.explode(template_windows(F.col(item_text))).alias("item"))
    items = items.select("item_id", "item", F.col("item.hash").alias("hash"))
    bits = hash_filter(items, "hash")
    short = sorted(row[0] for row in items.where(F.col("item.n_words") < WINDOW).select("item.n_words").distinct().collect())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.explode(template_windows(F.col(text_col), bits, short)).alias("own"))
    texts = texts.select("doc_id", "own", F.col("own.hash").alias("hash"))
    both = F.arrays_zip(F.col("item.slots").alias("item_slots"), F.col("own.slots").alias("slots"))
    # A word that begins a sentence may differ without being a name, so each
    # alignment also counts without the windows that take such words for names.
    firm = ~F.col("item.opened") & ~F.col("own.opened")
    reading = lambda rows: F.struct(
        F.size(F.collect_set(F.when(rows, F.col("item.at")))).alias("n_windows"),
        F.array_distinct(F.flatten(F.collect_set(F.when(rows, both)))).alias("pairs"),
    )
    passages = (
        texts.join(items, "hash")
        .groupBy("doc_id", "item_id", (F.col("own.at") - F.col("item.at")).alias("shift"))
        .agg(F.max("item.n_words").alias("item_words"), F.array(reading(firm), reading(F.lit(True))).alias("readings"))
        .select("doc_id", "item_id", "item_words", F.inline("readings"))
        .where("n_windows > 0")
        .withColumn("n_words", F.least(F.col("n_windows") + WINDOW - 1, "item_words"))
    )
    one_to_one = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda x: x[side]))) == F.size("pairs")
    return (
        passages.where(F.col("n_words") >= F.least(F.lit(PASSAGE_WORDS), F.col("item_words") - 1))
        .where(one_to_one("item_slots") & one_to_one("slots"))
        .withColumn("exact", F.forall("pairs", lambda x: x["item_slots"] == x["slots"]))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_words", "exact", "item_words")).alias("best"))
        .select("doc_id", "item_id", "best.n_words", (F.col("best.n_words") / F.col("best.item_words")).alias("item_share"), "best.exact")
    )
