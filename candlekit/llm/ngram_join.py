"""Groups of documents whose sets of word 5-grams have a Jaccard of 0.8 or more.

A document is a point: its shingles are hashed into groups, and the counts of
the groups are its coordinates. Two sets share at most the sum of the lesser
coordinates, which rules out most pairs before any set is looked at. Counts are
kept in unary, two bits for a group, with the sum of what lies beyond; large
sets, of which much lies beyond, also have whole counts.

The index over the points has pages instead of overlapping boxes. Linked sets of
sizes a and b differ in at most (a + b) / 9 shingles, hence in at most as many
fine groups. So if each set is entered under one group more than that, picked
in an order that both share, linked sets meet on some page. Full groups come
first, because unrelated texts with a passage in common seldom agree on one.

Pages of copies can be huge, so pairs within them are not listed. Each set is
first compared with the first set of a few of its pages, which joins most
groups of copies. Pages that still hold several components compare their sets
with the one that most links lead to, often the original of a group. On pages
still open after that, all pairs between components are compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.arrays import LOWER, hash_spans, list_array, mix, slices, text_buffers, window_hashes, word_spans
from candlekit.llm.hash_filter import hash_filter, may_hold
from candlekit.plans.store import remove_folder, stage
from candlekit.session import run_folder

WIDTH = 5
#: Groups of the whole counts, and the least size of a set that has them.
GROUPS = 128
LARGE_SET = 1024
#: Groups of the unary counts.
BIT_GROUPS = 512
FIRST_PAGES = 8


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer than five
    words is one shingle, one without words has none."""
    data, offsets = text_buffers(column)
    for a, b in slices(offsets):
        own, edges = LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
        starts, ends = word_spans(own, edges)
        words = hash_spans(own, starts, ends)
        cuts = np.searchsorted(starts, edges)
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield np.unique(window_hashes(words[low:high], min(WIDTH, max(high - low, 1))))


def set_id(shingles: np.ndarray) -> int:
    """64-bit id of a set: equal sets have equal ids."""
    return int(mix(np.array([mix(shingles + np.uint64(1)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def pages(shingles: np.ndarray) -> np.ndarray:
    """Pages of the index under which a set is entered.

    Sizes fall into classes that double. A set is entered in its own class, and
    in the next one if a larger linked set may be there. ``most`` is how many
    shingles it can differ in from a linked set of that class. Where a set has
    too few filled groups, it is entered under finer groups too; two linked sets
    that both lack groups meet there, and otherwise they meet before.
    """
    n = len(shingles)
    if n == 0:
        return np.zeros(0, np.int64)
    out = []
    own = n.bit_length() - 1
    largest = n * 5 // 4
    for kind in range(own, largest.bit_length()):
        most = (n + min(largest, (2 << kind) - 1)) // 9
        if most == 0:
            continue
        level, groups = 0, max(1, (2 << kind) // 3)
        while True:
            group = (shingles >> np.uint64(20)) % np.uint64(groups) if level < 3 else np.arange(n, dtype=np.uint64)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
            keys = mix(np.add.reduceat(mix(shingles[order]), starts) + np.uint64(kind * 64 + level))
            sizes = np.diff(np.append(starts, n))
            out.append(keys[np.lexsort((keys, -sizes))[: most + 1]])
            if len(starts) > most:
                break
            level, groups = level + 1, groups * 8
    return np.unique(np.concatenate(out)).view(np.int64) if out else np.zeros(0, np.int64)


def group_bits(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts of finer groups in unary, one bit for the first shingle and one
    for the second, and the number of shingles beyond the second.

    The bits that two sets share, and the lesser of the numbers beyond, add up to
    no less than the sum of the lesser counts."""
    counts = np.bincount(((shingles >> np.uint64(7)) & np.uint64(BIT_GROUPS - 1)).view(np.int64), minlength=BIT_GROUPS)
    return np.packbits(np.concatenate((counts > 0, counts > 1))).view(np.int64), int(np.maximum(counts - 2, 0).sum())


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, points, bits, beyond, entries = [], [], [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            ids.append(set_id(shingles))
            large = len(shingles) >= LARGE_SET
            points.append(np.bincount((shingles & np.uint64(GROUPS - 1)).view(np.int64), minlength=GROUPS)[: GROUPS * large])
            unary, more = group_bits(shingles)
            bits.append(unary)
            beyond.append(more)
            entries.append(pages(shingles))
        flat = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc"),
                batch.column("key"),
                pa.array(sizes, pa.int64()),
                pa.array(ids, pa.int64()),
                list_array(flat(points).astype(np.int32), np.fromiter(map(len, points), np.int64, len(points)), pa.int32()),
                list_array(flat(bits), np.full(len(bits), BIT_GROUPS // 32), pa.int64()),
                pa.array(beyond, pa.int32()),
                list_array(flat(entries), np.fromiter(map(len, entries), np.int64, len(entries)), pa.int64()),
            ],
            ["doc", "key", "n", "node", "point", "bits", "beyond", "pages"],
        )


def _verified(texts: DataFrame, profiles: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """The pairs ``a, b`` of set ids whose sets are similar enough.

    One text of each wanted set is cut into shingles again; ``key`` finds it."""
    spark = texts.sparkSession
    pairs = stage(spark, pairs, folder)
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    keys = profiles.select("node", "key").join(wanted, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key"))
    bits = hash_filter(keys, "key")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            rows = []
            for row in np.flatnonzero(may_hold(bits.value, keys)).tolist():
                if keys[row] not in seen:
                    seen.add(keys[row])
                    rows.append(row)
            if rows:
                found = list(shingle_sets(batch.column("text").take(pa.array(rows))))
                shingles = list_array(np.concatenate(found).view(np.int64), np.fromiter(map(len, found), np.int64, len(found)), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(map(set_id, found), pa.int64()), shingles], ["node", "shingles"])

    # Both joins read the one shuffle that removes repeated sets.
    known = texts.select("key", "text").mapInArrow(sets, "node bigint, shingles array<bigint>")
    known = known.join(wanted, "node", "left_semi").dropDuplicates(["node"])
    left = known.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = known.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    linked = pairs.join(left, "a").join(right, "b").where(9 * shared >= 4 * (F.size("x") + F.size("y")))
    return stage(spark, linked.select("a", "b"), folder)


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, label`` for every node of the edges ``a, b``; nodes that paths
    connect have the same label.

    Each round every node moves to the least node next to it. Ids are hashes, so
    a round leaves at most a fixed share of the nodes and few rounds suffice.
    """
    spark = edges.sparkSession
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node"))
    while True:
        edges = stage(spark, edges.where("a <> b").distinct(), folder)
        if edges.isEmpty():
            return labels
        both = edges.union(edges.select("b", "a"))
        parents = stage(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), folder)
        to = lambda name: parents.select(F.col("a").alias(name), F.col("parent").alias(f"{name}_parent"))
        labels = labels.join(to("label"), "label", "left").select("node", F.coalesce("label_parent", "label").alias("label"))
        labels = stage(spark, labels, folder)
        edges = edges.join(to("a"), "a").join(to("b"), "b").select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b"))


def _near(a: str, b: str):
    """Whether the sizes and points of two sets allow enough shared shingles."""
    common = [F.bit_count(F.get(f"{a}.bits", i).bitwiseAND(F.get(f"{b}.bits", i))) for i in range(BIT_GROUPS // 32)]
    coarse = sum(common, F.least(f"{a}.beyond", f"{b}.beyond"))
    shared = F.aggregate(F.zip_with(f"{a}.point", f"{b}.point", lambda p, q: F.least(p, q)), F.lit(0), lambda x, y: x + y)
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    unknown = (F.size(f"{a}.point") == 0) | (F.size(f"{b}.point") == 0)
    return (9 * F.least(f"{a}.n", f"{b}.n") >= 4 * sizes) & (9 * coarse >= 4 * sizes) & (unknown | (9 * shared >= 4 * sizes))


def _open(members: DataFrame) -> DataFrame:
    """Pages that hold sets of more than one component."""
    return members.groupBy("page").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("page")


def _likely_on(pages: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that are on some of ``pages``, each with those of its pages, and a
    few others that the join with ``pages`` rules out."""
    bits = hash_filter(pages, "page")

    @F.arrow_udf("array<bigint>")
    def likely(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy(zero_copy_only=False)
        keep = may_hold(bits.value, flat)
        sums = np.append(0, np.cumsum(keep))
        ends = np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)))
        return list_array(flat[keep], np.diff(sums[ends]), pa.int64())

    # Spark would work out a deterministic function twice, for the filter and for its
    # rows, and each task would need two Python workers.
    found = likely.asNondeterministic()("pages").alias("pages")
    return sets.select("node", "n", "point", "bits", "beyond", found).where("size(pages) > 0")


def _between(some: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets on one page that may be linked and are not yet in
    one component."""
    apart = (F.col("x.page") == F.col("y.page")) & (F.col("x.label") != F.col("y.label"))
    pairs = some.alias("x").join(others.alias("y"), apart & _near("x", "y"))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _merge(labels: DataFrame, members: DataFrame, links: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Labels of all linked sets, and the members with theirs, after new links."""
    label = lambda name: labels.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
    links = links.join(label("a"), "a", "left").join(label("b"), "b", "left")
    links = links.select(F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b"))
    moved = components(links, folder).select(F.col("node").alias("label"), F.col("label").alias("root"))
    follow = lambda rows: rows.join(moved, "label", "left").withColumn("label", F.coalesce("root", "label")).drop("root")
    known = labels.unionByName(moved.select(F.col("label").alias("node"), "label").join(labels, "node", "left_anti"))
    return stage(links.sparkSession, follow(known), folder), follow(members)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``, one row for each row of ``docs``.

    ``component_id`` is the least id that links lead to, the document itself
    included. Words are compared with A-Z in lower case. Null and empty texts
    have no shingles and are linked with nothing. Rows without an id keep their
    links but never name a group. Repeated rows are in one group.
    """
    spark = docs.sparkSession
    results = run_folder(spark, "ngram_join")
    folder = os.path.join(results, "steps")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    profiles = texts.mapInArrow(_profiles, "doc bigint, key bigint, n bigint, node bigint, point array<int>, bits array<bigint>, beyond int, pages array<bigint>")
    profiles = stage(spark, profiles, results)
    sets = profiles.where("n > 0")

    some = sets.select("node", "doc", "n", F.explode(F.slice("pages", 1, FIRST_PAGES)).alias("page"))
    first = some.groupBy("page").agg(F.min(F.struct("doc", "node", "n")).alias("first"))
    pairs = some.join(first, "page").where("node <> first.node and 9 * least(n, first.n) >= 4 * (n + first.n)")
    pairs = pairs.select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct()
    links = _verified(texts, sets, pairs, folder)
    labels = components(links, folder)

    labelled = sets.join(labels, "node", "left").select(F.coalesce("label", "node").alias("label"), F.explode("pages").alias("page"))
    open_pages = stage(spark, _open(labelled), folder)
    degrees = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count("*").alias("degree"))
    # Copies are one set. They are merged before the sets are dealt by page, so that
    # no page receives a large group of them.
    once = _likely_on(open_pages, sets).dropDuplicates(["node"])
    members = once.select("node", "n", "point", "bits", "beyond", F.explode("pages").alias("page")).join(open_pages, "page", "left_semi")
    members = members.join(degrees, "node", "left").join(labels, "node", "left")
    members = members.withColumn("label", F.coalesce("label", "node")).withColumn("degree", F.coalesce("degree", F.lit(0)))
    members = stage(spark, members, folder)

    hubs = members.groupBy("page").agg(F.max(F.struct("degree", "node", "n", "point", "bits", "beyond", "label")).alias("hub")).select("page", "hub.*")
    links = _verified(texts, sets, _between(members, hubs), folder)
    labels, members = _merge(labels, members, links, folder)

    largest = members.groupBy("page", "label").count().groupBy("page")
    largest = largest.agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count("*").alias("labels"))
    members = members.join(largest.where("labels > 1"), "page")
    links = _verified(texts, sets, _between(members.where("label <> largest"), members), folder)
    labels, _ = _merge(labels, members, links, folder)

    nodes = sets.groupBy("node").agg(F.min("doc").alias("doc")).join(labels, "node", "left")
    nodes = stage(spark, nodes.select("node", "doc", F.coalesce("label", "node").alias("root")), results)
    remove_folder(spark, folder)
    groups = nodes.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = nodes.join(groups, "root").select("node", "component_id")
    return profiles.select("doc", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )
