"""Writing tables: partitioned Parquet with replace-only-what-you-touch.

Parquet has no atomic upsert. Jobs here write by dynamic partition overwrite:
a run replaces exactly the partitions its output touches and leaves the rest,
so a rerun on the same input rewrites the same files with the same rows.
Merges first stage their result under the run folder, then replace the
touched partitions from the staged copy (a table is never read and
overwritten by the same plan).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables are written and read over the network; this codec makes them smaller than the default.
CODEC = "zstd"


def with_day(df: DataFrame, ts_col: str, out: str = "day") -> DataFrame:
    return df.withColumn(out, F.to_date(F.col(ts_col)))


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str] | None = None,
    render: Callable[[DataFrame], DataFrame] | None = None, together: str | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Replace the partitions of ``path`` present in ``df``; keep the others.

    Rows are clustered by partition before writing so each task writes few
    files, and a large partition is split over several tasks. Rows are sorted
    within files so min/max statistics prune lookups. ``render`` adds what can be
    worked out once the rows are where they are written: row by row, or over the rows
    that are equal in the column ``together``, which then go to one task. ``finish``
    works row by row on the sorted rows, so that no sort has to hold long texts.
    """
    out = df.repartition(together) if together else df.hint("rebalance", *[c for c in partition_cols if c in df.columns])
    if render:
        out = render(out)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    if finish:
        out = finish(out)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def remove_partitions(spark: SparkSession, path: str, column: str, values: list) -> None:
    """Remove whole partitions of a table, files and all. Only for partitions that
    the same run has written. One that is gone already is no error."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for value in values:
        files.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{column}={value}"), True)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with intermediate tables. Only for one that the same run has
    made, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def stage(spark: SparkSession, df: DataFrame, run_dir: str) -> DataFrame:
    """Write ``df`` to a new folder under ``run_dir`` and read it back. This
    cuts the lineage (a retried task recomputes from the staged files) and
    lets a job overwrite a table it has read."""
    path = os.path.join(run_dir, "_staged", uuid.uuid4().hex)
    df.write.option("compression", CODEC).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table; one that may have no rows yet needs its ``schema``."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def append(
    df: DataFrame, path: str, source: str, day_col: str, sort_cols: list[str],
    render: Callable[[DataFrame], DataFrame] = lambda rows: rows, together: str | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append rows to a log folder by day and ``source``, the name of the input
    or batch that they come from. Writing the same source again replaces its
    own files, so nothing is lost and nothing is written twice. ``render``, ``together``
    and ``finish`` are as for ``overwrite_partitions``; ``render`` keeps the column
    ``day``, ``finish`` also ``source``."""
    named = lambda rows: render(rows).withColumn("source", F.lit(source))
    overwrite_partitions(with_day(df, day_col), path, ["day", "source"], sort_cols, named, together, finish)


def source_name(location: str) -> str:
    """A folder name that stands for an input location."""
    return "input-" + hashlib.sha256(location.encode()).hexdigest()[:16]
