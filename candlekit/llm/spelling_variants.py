"""Groups of words that differ by one letter, found by walking a trie in joins.

All words form a trie, which is stored as a table of edges: a node, the letters
of the edge and, where a word ends, that word. The frontier is a table of states
(word, position in it, node, edits so far). Each level is one join of the
frontier with the edges that leave its nodes, in which a word without an edit may
take one. A state that ends with its word after one edit is a pair of neighbours.

Two words that differ by one letter share their first half or their last half. So
every word starts at the node of its first half, and once more, reversed, at that
of its last half; near the root, where a node has many edges, nothing is walked.
Edges get longer with depth, so very long words need few levels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.arrays import text_buffers
from candlekit.plans.store import stage
from candlekit.session import run_folder

#: Runs of a-z and the characters U+00C0 to U+00FF, in UTF-8.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent as a variant its usual form must be.
FORM_RATIO = 5
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
END = "$"


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of the whole texts with A-Z lower-cased, and how often they occur.
    Null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {word.decode(): n for word, n in found.items() if len(word) - word.count(b"\xc3") >= least_letters}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                found.update(WORD.findall(data[a:b].tobytes().lower()))
                if len(found) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    words = docs.select(text).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def depths(first: int, longest: int) -> list[int]:
    """Depths of the trie's nodes: each letter at first, then in longer steps."""
    out = [first]
    while out[-1] <= longest:
        out.append(max(out[-1] + 1, out[-1] * 7 // 5))
    return out


def _node(depth: int | Column) -> Column:
    return F.xxhash64("reversed", F.substring("letters", F.lit(1), F.lit(depth) if isinstance(depth, int) else depth))


def _letters(start: Column, length: Column | int) -> Column:
    return F.substring("letters", start + 1, F.lit(length) if isinstance(length, int) else length)


def neighbours(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """All ordered pairs ``word, near`` of distinct words, of at least
    ``least_letters`` each, that differ by exactly one inserted, deleted or
    replaced letter."""
    spark = words.sparkSession
    folder = run_folder(spark, "spelling_variants")
    both = F.inline(F.array(*[F.struct(F.lit(back).alias("reversed"), side.alias("letters")) for back, side in ((False, F.col("word")), (True, F.reverse("word")))]))
    walks = stage(spark, words.select("word", both).select("word", "reversed", F.concat("letters", F.lit(END)).alias("letters"), F.length("letters").alias("length")), folder)
    longest = walks.agg(F.max("length")).first()[0]
    if longest is None:
        return words.select("word", F.col("word").alias("near"))

    levels = depths(least_letters // 2, longest)
    state = ["word", "reversed", "letters", "position", "node", "edits"]
    frontier, pairs = None, []
    for depth, below in zip(levels, levels[1:]):
        width = below - depth
        edges = (
            walks.where(F.col("length") >= depth)
            .select(
                _node(depth).alias("node"),
                _letters(F.lit(depth), width).alias("edge"),
                F.when(F.col("length") >= below, _node(below)).alias("child"),
                F.when(F.col("length") < below, F.col("word")).alias("near"),
            )
            .distinct()
        )
        half = F.floor(F.col("length") / 2)
        starting = walks.where(half.between(depth, below - 1)).select(
            "word", "reversed", "letters", F.lit(depth).alias("position"), _node(depth).alias("node"), F.lit(0).alias("edits")
        )
        here = starting if frontier is None else frontier.unionByName(starting)

        size = F.length("edge")
        own, shorter = _letters(F.col("position"), size), _letters(F.col("position"), size - 1)
        replaced = (F.length(own) == size) & (F.levenshtein(own, "edge", 1) == 1)
        inserted = (F.length(shorter) == size - 1) & (F.levenshtein(shorter, "edge", 1) == 1)
        step = lambda taken, letters, edits: F.when(taken, F.struct(letters.alias("letters_read"), F.lit(edits).alias("edits_now")))
        moves = F.array_compact(F.array(step(own == F.col("edge"), size, 0), step(replaced, size, 1), step(inserted, size - 1, 1)))
        unedited = here.where("edits = 0").join(edges, "node").select("*", F.inline(moves))
        edited = (
            here.where("edits = 1")
            .withColumn("edge", _letters(F.col("position"), width))
            .join(edges, ["node", "edge"])
            .select(*unedited.columns[: len(unedited.columns) - 2], F.length("edge").alias("letters_read"), F.lit(1).alias("edits_now"))
        )
        moved = unedited.unionByName(edited).select(
            "word", "reversed", "letters", (F.col("position") + F.col("letters_read")).alias("position"), F.col("child").alias("node"), F.col("edits_now").alias("edits"), "near"
        )
        ended = (F.col("edits") == 1) & (F.col("position") == F.length("letters"))
        reached = stage(spark, moved.where(F.col("near").isNull() | ended), folder)
        pairs.append(reached.where(F.col("near").isNotNull()).select("word", "near"))
        frontier = reached.where(F.col("near").isNull()).select(*state)
    found = reduce(DataFrame.unionByName, pairs)
    # A word finds those with one more letter, and so is found by them.
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """The usual form of each word of ``word, n``, which must be distinct.

    Returns ``word, form, root, n, n_near, form_n``. The form is the most frequent
    of the ``n_near`` words that differ by one letter (of equals the first in
    code-point order) if it occurs at least five times as often, else null. The
    root is where the forms lead to, from one to the next. An empty table gives
    an empty one.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling_variants")
    words = stage(spark, words.select("word", "n"), folder)
    near = neighbours(words, least_letters).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    usual = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")
    )
    forms = stage(spark, forms.withColumn("root", F.coalesce("form", "word")), folder)

    # Counts grow fivefold from form to form, so chains are short; each pass
    # doubles the part of its chain that a word has followed.
    followed, most = 1, forms.agg(F.max("n")).first()[0] or 0
    while FORM_RATIO**followed <= most:
        onwards = forms.where("root != word").select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stage(spark, forms.join(onwards, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next"), folder)
        followed *= 2
    return forms.select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of at least six letters that occur five times or more in the texts,
    with their usual forms; see ``group_variants``."""
    return group_variants(count_words(docs, text))
