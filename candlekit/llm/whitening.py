"""Whitening of embeddings, fitted and applied once for each distinct vector.

Entries are taken on a grid of whole numbers, so equal vectors are found exactly.
Rows with the same grid vector are grouped; their number is the weight of the
vector in the mean and in the covariance, which every task adds up for its own
vectors as one matrix product. Each distinct vector is projected once, and a join
brings the result back to the rows.

The driver gets sums whose size depends on the length of the vectors only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.llm.arrays import list_array
from candlekit.plans.store import stage
from candlekit.session import run_folder

#: Steps of the grid for each unit of an entry, and the grid place of 0.
GRID, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Entries farther out than this are moved to it.
LARGEST = float(1 << 30)
#: Components with less than this share of the largest variance are left out.
LEAST_VARIANCE = 1e-12
ROWS = 4096


def grid_vector(vector: Column) -> Column:
    """The vector on the grid; null if it is null or has an entry that is null,
    infinite or not a number."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    place = lambda c: F.floor(F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)) * GRID) + OFFSET
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(entries, place))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Grid vectors as rows; missing entries at the end of short ones are 0."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.full((len(column), width), OFFSET, np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _total(distinct: DataFrame, size: int, add: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sum over all distinct vectors of ``add(vectors, weights)``, which returns
    ``size`` numbers for a batch. Every task sums its own, and Spark the tasks'."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                part = batch.slice(a, ROWS)
                own = add(_matrix(part.column("x"), width), part.column("n").to_numpy(zero_copy_only=False))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["at", "value"])

    parts = distinct.select("x", "n").mapInArrow(sums, f"at int, value {kind}")
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[row["at"]] = row["value"]
    return out


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS) -> DataFrame:
    """``rows`` with a struct ``white`` for each that has a usable vector; others
    are left out, and repeated rows stay.

    ``white`` holds ``n`` (usable rows), ``deviation`` (squared distance of the
    grid vector from the mean, times n squared, exact; null if too large for a
    long), ``whitened`` and ``explained`` (for each component, by falling
    variance, its value and share of the total variance) and ``identity_error``
    (largest distance of the covariance of all ``whitened`` from the identity).

    Components without variance cannot be whitened and are left out, so equal
    vectors have none. Vectors shorter than the longest count as if they ended in
    zeros. An existing column ``white`` is replaced.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "whitening")
    key = F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))
    usable = rows.withColumn("x", grid_vector(F.col(vector)))
    distinct = stage(spark, usable.where(F.col("x").isNotNull()).groupBy("x").agg(F.count(F.lit(1)).alias("n")), folder)

    size = distinct.agg(F.max(F.size("x")).alias("width"), F.sum("n").alias("n")).first()
    width, n = size["width"] or 0, size["n"] or 0
    sums = _total(distinct, width, lambda x, w: w @ x, width, "long") if width else np.zeros(0, np.int64)
    # The mean is a whole number and a rest below one, so that centring is exact.
    whole = sums // max(n, 1)
    rest = (sums - n * whole) / max(n, 1)

    def products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (x - whole) - rest
        return ((centred * weights[:, None]).T @ centred).ravel()

    covariance = _total(distinct, width * width, products, width, "double").reshape(width, width) / max(n, 1)
    variances, vectors = np.linalg.eigh((covariance + covariance.T) / 2) if width else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max(initial=0)]
    explained = variances[order] / max(np.trace(covariance), np.finfo(float).tiny)
    projection = vectors[:, order] / np.sqrt(variances[order])
    kept = len(order)

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def project(column: pa.Array) -> pa.Array:
        deviations, whitened = [], []
        for a in range(0, len(column), ROWS):
            x = _matrix(column[a : a + ROWS], width)
            off = n * (x - whole) - (sums - n * whole)
            fits = ((((x - whole) - rest) * n) ** 2).sum(axis=1) < 9.2e18
            deviations.append(pa.array((off**2).sum(axis=1), mask=~fits))
            whitened.append(((x - whole) - rest) @ projection)
        flat = np.concatenate(whitened).ravel() if whitened else np.zeros(0)
        fields = [pa.concat_arrays(deviations) if deviations else pa.array([], pa.int64()), list_array(flat, np.full(len(column), kept), pa.float64())]
        return pa.StructArray.from_arrays(fields, ["deviation", "whitened"])

    white = stage(spark, distinct.select(key.alias("key"), "n", project("x").alias("white")).select("key", "n", "white.*"), folder)
    error = _identity_error(white, kept, n)
    shares = F.array(*[F.lit(float(x)) for x in explained]).cast(T.ArrayType(T.DoubleType()))
    found = white.select(
        F.col("key").alias("_key"),
        F.struct(F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error")).alias("white"),
    )
    own = rows.drop("white").withColumn("x", grid_vector(F.col(vector))).where(F.col("x").isNotNull())
    return own.withColumn("_key", key).drop("x").join(found, "_key").drop("_key")


def _identity_error(white: DataFrame, kept: int, n: int) -> float:
    """Largest entry of the covariance of ``whitened`` minus the identity."""
    if not kept:
        return 0.0
    value = lambda i: F.element_at("whitened", i + 1)
    means = white.agg(*[(F.sum(value(i) * F.col("n")) / n).alias(f"m{i}") for i in range(kept)]).first()
    centred = [value(i) - F.lit(means[i]) for i in range(kept)]
    pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
    covariance = white.agg(*[(F.sum(centred[i] * centred[j] * F.col("n")) / n).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return float(max(abs(covariance[k] - (i == j)) for k, (i, j) in enumerate(pairs)))
