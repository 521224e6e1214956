"""Toxicity scores by a factorization machine over hashed terms.

The terms of a text are its words and the beginnings of its words, so that other
forms of an insult count as well, hashed into a fixed number of slots. A
factorization machine gives each term a weight and a short vector; the product
of two vectors is the weight of the two terms together. It so learns that, say,
an insult next to the mention of a group weighs more than either of them.

The machine learns from a sample of labelled texts of bounded size. Spark finds
their terms and scores all texts; only the terms of the sample and the finished
weights, whose sizes are parameters, pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.llm.arrays import LOWER, hash_spans, list_array, mix, slices, text_buffers

SLOTS = 1 << 20
#: Bytes of each word's beginnings that are terms, besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Labelled texts of each class to learn from, about.
TRAINING_DOCS = 5000
#: Terms that get weights: those that say most about the label in the sample.
TERMS = 4096
#: Least evidence of a term (likelihood ratio, in nats) to get a weight.
LEAST_EVIDENCE = 6.0
FACTORS = 8
EPOCHS = 40
SLICE = 1 << 20

_BYTE = np.arange(256)
_LETTER = ((_BYTE >= 65) & (_BYTE < 91)) | ((_BYTE >= 97) & (_BYTE < 123)) | (_BYTE >= 128)


def terms(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the terms of each text, each once, ascending, joined; and their
    number for each text. Case is folded for A-Z and the letters of Latin-1.
    With ``wanted``, a mask of slots, others are left out."""
    n = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(n, np.int64)
    low = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    low[accented] += 32
    inside = _LETTER[low]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | edge[:-1]))
    ends = np.flatnonzero(inside & (np.append(~inside[1:], True) | edge[1:])) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    opening = np.lib.stride_tricks.sliding_window_view(np.append(low, np.zeros(8, np.uint8)), 8)[starts].view("<u8").ravel()
    hashed = [(text, hash_spans(low, starts, ends))]
    for width in BEGINNINGS:
        longer = ends - starts > width
        begun = opening[longer] & np.uint64((1 << 8 * width) - 1)
        hashed.append((text[longer], mix(begun * np.uint64(2 * width + 1))))
    found = []
    for text, values in hashed:
        slot = (values & np.uint64(SLOTS - 1)).astype(np.int64)
        if wanted is not None:
            keep = wanted[slot]
            text, slot = text[keep], slot[keep]
        found.append(text * SLOTS + slot)
    keys = np.unique(np.concatenate(found))
    return (keys % SLOTS).astype(np.int32), np.bincount(keys // SLOTS, minlength=n)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def text_terms(column: pa.Array) -> pa.Array:
    """Slots of the distinct terms of each whole text."""
    data, offsets = text_buffers(column)
    parts = [terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets, SLICE)]
    flat, counts = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int32), np.zeros(0, np.int64))
    return list_array(flat, counts, pa.int32())


@dataclass(frozen=True)
class Machine:
    """``slots`` are those of the terms that have ``weights`` and ``factors``,
    ascending."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of the label for texts with these terms, all known."""
        row, text = np.searchsorted(self.slots, slots), np.repeat(np.arange(len(counts)), counts)
        total = lambda values: np.bincount(text, values, minlength=len(counts))
        margin = self.bias + total(self.weights[row])
        for factor in self.factors.T:
            margin += (total(factor[row]) ** 2 - total(factor[row] ** 2)) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit(slots: np.ndarray, counts: np.ndarray, labels: np.ndarray, log_odds: float = 0.0, seed: int = 3) -> Machine:
    """Fit the machine to texts given by their terms, with labels 0 and 1.

    ``log_odds`` is added to the bias; it makes up for a sample that holds more
    texts of one class than the corpus does."""
    text = np.repeat(np.arange(len(counts)), counts)
    toxic, seen = np.bincount(slots, labels[text], minlength=SLOTS), np.bincount(slots, minlength=SLOTS)
    share = labels.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(toxic * np.log(toxic / seen / share)) + np.nan_to_num((seen - toxic) * np.log((1 - toxic / seen) / (1 - share)))
    chosen = np.argsort(-gain, kind="stable")[:TERMS]
    chosen = np.sort(chosen[gain[chosen] >= LEAST_EVIDENCE])
    size = len(chosen)
    place = np.full(SLOTS, size, np.int32)
    place[chosen] = np.arange(size)
    keep = place[slots] < size
    text, column = text[keep], place[slots[keep]]
    cuts = np.searchsorted(text, np.arange(len(counts) + 1))

    rng = np.random.default_rng(seed)
    values = [np.zeros(1), np.zeros(size), rng.normal(0, 0.01, (size, FACTORS))]
    means, squares, step = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(counts))
        for a in range(0, len(order), 256):
            batch = order[a : a + 256]
            x = np.zeros((len(batch), size))
            for i, doc in enumerate(batch):
                x[i, column[cuts[doc] : cuts[doc + 1]]] = 1
            bias, weights, factors = values
            sums = x @ factors
            margin = bias + x @ weights + (sums**2 - x @ factors**2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels[batch]) / len(batch)
            pull = x.T @ error
            slopes = [error.sum(keepdims=True), pull + 1e-4 * weights, x.T @ (error[:, None] * sums) - pull[:, None] * factors + 1e-3 * factors]
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    bias, weights, factors = values
    return Machine(chosen, float(bias[0]) + log_odds, weights, factors)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = TRAINING_DOCS) -> Machine | None:
    """Learn from the labelled documents, or from about ``per_class`` of each
    class, picked by a hash of the id, where it has more.

    Rows without id or label are left out. A document with several labels counts
    as toxic if one of them says so. Without labels of both classes nothing can
    be learned, and the result is None.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max((F.col(label_col) > 0).cast("int")).alias("label"))
    sizes = {row["label"]: row["n"] for row in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    share = {label: min(1.0, per_class / n) for label, n in sizes.items()}
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.when(F.col("label") == 1, share[1]).otherwise(share[0]) * 1_000_000)
    # About twice ``per_class`` ids and labels.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    sample = texts.select("label", text_terms("text").alias("terms")).toArrow()
    found = sample.column("terms").combine_chunks()
    own = sample.column("label").to_numpy().astype(np.float64)
    if len(set(own.tolist())) < 2:
        return None
    counts = found.value_lengths().to_numpy(zero_copy_only=False)
    return fit(found.flatten().to_numpy(), counts, own, float(np.log(share[0] / share[1])))


def toxicity(text: Column, machine: Machine | None) -> Column:
    """Probability from 0 to 1 that a text is toxic.

    Null and empty texts get the score of a text without known terms; without a
    machine every text has 0.
    """

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        data, offsets = text_buffers(column)
        if machine is None:
            return pa.array(np.zeros(len(column)))
        known = np.zeros(SLOTS, dtype=bool)
        known[machine.slots] = True
        parts = [machine.scores(*terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], known)) for a, b in slices(offsets, SLICE)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
