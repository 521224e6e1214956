"""Language identification with hyperdimensional letter profiles.

Every letter class has a random vector of +1 and -1. A letter trigram is the
product of its three letter vectors, rotated by their place; a text is the sum
of its trigrams' vectors, and a language the sum of its texts' unit vectors. A
text gets the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.llm.arrays import list_array, slices, text_buffers

DIMENSIONS = 512
CLASSES = 64
UNKNOWN = "und"
#: Labelled documents learned from for each language, about.
TRAINING_DOCS = 4000
SLICE = 1 << 20


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of each code point: 0 for all but letters, 1 to 26 for a to z in
    either case, and 27 to 63 for all other letters, dealt by code point."""
    classes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = ord(char.lower()[0])
            classes[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower % 37
    return classes


LETTERS = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    """Vectors of the trigrams with these codes, six bits for each letter."""
    first, second = np.roll(LETTERS, 2, axis=1), np.roll(LETTERS, 1, axis=1)
    return first[codes >> 12] * second[codes >> 6 & 63] * LETTERS[codes & 63]


def text_vectors(texts: list[str]) -> np.ndarray:
    """Unit vector of each text, all zeros if it has no letter.

    Runs of other characters count as one break, with one before and one after
    the text."""
    points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts) + 1), np.append(lengths + 1, 1))
    letter = _letter_classes()[points]
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = (letter[1:] > 0) | (letter[:-1] > 0)
    letter, text = letter[keep].astype(np.int32), text[keep]
    codes = (letter[:-2] << 12) | (letter[1:-1] << 6) | letter[2:]
    text = text[1:-1]
    within = (letter[1:-1] > 0) & (text < len(texts))
    codes, text = codes[within], text[within]
    used = np.zeros(CLASSES**3, dtype=bool)
    used[codes] = True
    found = np.flatnonzero(used)
    place = np.zeros(CLASSES**3, np.int64)
    place[found] = np.arange(len(found))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = max(1, (8 << 20) // max(1, len(found)))
    vectors = _trigram_vectors(found).astype(np.float32)
    for a in range(0, len(texts), step):
        low, high = np.searchsorted(text, [a, a + step])
        b = min(len(texts), a + step)
        cells = (text[low:high] - a) * len(found) + place[codes[low:high]]
        out[a:b] = np.bincount(cells, minlength=(b - a) * len(found)).reshape(b - a, -1).astype(np.float32) @ vectors
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def _batches(column: pa.Array):
    _, offsets = text_buffers(column)
    for a, b in slices(offsets, SLICE):
        yield text_vectors([x or "" for x in column[a:b].to_pylist()])


@F.arrow_udf(T.ArrayType(T.FloatType()))
def text_vector(column: pa.Array) -> pa.Array:
    """Hyperdimensional vector of each text."""
    rows = [x for x in _batches(column)]
    flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
    return list_array(flat, np.full(len(column), DIMENSIONS), pa.float32())


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """A unit vector for each language of ``labelled``.

    Learns from all rows with a text and a language, or from about
    ``per_language`` of them, picked by a hash of the text, where a language has
    more. Vectors are averaged by Spark; the driver gets one for each language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return {}
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(min(1.0, per_language / r["count"]))) for r in counts])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sums = (
        picked.select("lang", F.posexplode(text_vector("text")).alias("at", "x"))
        .groupBy("lang", "at")
        .agg(F.sum("x").alias("x"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("xs"))
    )
    out = {}
    for row in sums.collect():
        vector = np.array([x["x"] for x in row["xs"]], np.float32)
        if (size := np.linalg.norm(vector)) > 0:
            out[row["lang"]] = vector / size
    return out


def predict_language(text: Column, languages: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score``, the cosine with that language from 0 to 1.

    A null text and one without letters are ``und`` with score 0; so is every
    text if no language was learned. Equal scores go to the first name.
    """
    names = sorted(languages)
    matrix = np.stack([languages[x] for x in names], axis=1) if names else None

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for vectors in _batches(column):
            if matrix is None:
                vectors = np.zeros_like(vectors)
            cosines = vectors @ matrix if matrix is not None else np.zeros((len(vectors), 1))
            best = cosines.argmax(axis=1)
            known = vectors.any(axis=1)
            langs += [names[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), known.tolist())]
            scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64))
        score = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return predict(text)
