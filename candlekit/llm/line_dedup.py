"""Removal of lines that earlier documents already hold.

The hashes of all lines seen so far lie in sorted runs, kept in levels like the
files of a log-structured store. A run is a table bucketed and sorted by the
hash, so a new batch finds its known lines by a merge join that does not move
the runs. Lines that no run holds become a run of their own; when a level has
``fan_in`` runs they are merged into one run of the next level.

Batches arrive in ascending order of document id, so the first holder of a line
is the document with the smallest id.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.plans.store import stage
from candlekit.session import run_folder

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["high", "low"]
LAST_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineRuns:
    """Sorted runs of line hashes, each hash with the first document that held it."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Take a batch of ``high, low, doc`` and return ``high, low, owner``
        for each hash that more than one document holds so far."""
        known = lines.groupBy(*HASH).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        known = known.withColumn("owner", F.lit(None).cast("long"))
        for name in (name for level in self.levels for name in level):
            run = self.spark.table(name).select(*HASH, F.col("owner").alias("held"))
            known = known.join(run.hint("merge"), HASH, "left").withColumn("owner", F.coalesce("owner", "held")).drop("held")
        known = stage(self.spark, known, self.folder)
        self._push(0, known.where("owner is null").select(*HASH, F.col("first").alias("owner")))
        return known.where("owner is not null or first < last").select(*HASH, F.coalesce("owner", "first").alias("owner"))

    def _push(self, level: int, rows: DataFrame) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        name = f"line_run_{uuid.uuid4().hex}"
        writer = rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        writer.format("parquet").option("path", os.path.join(self.folder, name)).saveAsTable(name)
        self.levels[level].append(name)
        if len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            merged = self.spark.table(full[0])
            for other in full[1:]:
                merged = merged.unionByName(self.spark.table(other))
            self._push(level + 1, merged)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")

    def close(self) -> None:
        """Take the runs of this object out of the catalog."""
        for name in (name for level in self.levels for name in level):
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = 4, fan_in: int = 3
) -> DataFrame:
    """``docs`` with columns ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and stands in two or
    more documents stays only in the one with the smallest id, where all its
    copies stay. Null and empty texts count as one empty line. Rows with equal
    ids count as one document, rows without an id as one that comes last. An
    empty table gives an empty result. Columns of ``docs`` named like a new one
    are replaced.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line_dedup")
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    whole = F.coalesce(F.col(text_col), F.lit(""))
    cuts = docs.agg(F.percentile_approx(doc, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    lines = (
        docs.select(doc.alias("doc"), F.xxhash64(whole).alias("row_hash"), F.posexplode(F.split(whole, "\n")).alias("at", "line"))
        .select("doc", "row_hash", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc", "row_hash", "at", F.xxhash64("key").alias("high"), F.hash("key").alias("low"), batch_of(F.col("doc"), cuts).alias("batch"))
    )
    lines = stage(spark, lines, folder)
    runs = LineRuns(spark, folder, fan_in)
    dropped = None
    for number in range(len(cuts) + 1):
        own = lines.where(F.col("batch") == number)
        held = stage(spark, own.join(runs.add(own), HASH).where("doc <> owner").select("doc", "row_hash", "at"), folder)
        dropped = held if dropped is None else dropped.unionByName(held)
    runs.close()
    dropped = dropped.groupBy("doc", "row_hash").agg(F.collect_set("at").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), F.xxhash64(whole).alias("row_hash"), whole.alias("whole"))
    rows = rows.join(dropped, ["doc", "row_hash"], "left").withColumn("lines", F.split("whole", "\n"))
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    kept = F.when(F.col("gone").isNull(), F.col("whole")).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    own = [c for c in docs.columns if c not in {"kept_text", "n_lines", "n_dropped"}]
    return rows.select(
        *[F.col("row")[c].alias(c) for c in own],
        kept.alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
    )


def batch_of(doc: Column, cuts: list[int]) -> Column:
    """Number of the batch, by the ids at which batches end."""
    return sum([F.when(doc > cut, 1).otherwise(0) for cut in cuts], F.lit(0))
