"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document; the ledger stores what was measured
and one bit for each rule that failed. A policy is a versioned mask of bits, so
changing a policy, comparing two, or asking what one rule costs needs bitwise
operations on the ledger and never another look at the texts.

Words are runs of characters other than ``\\x20`` and ``\\x09``-``\\x0D``. Null and
empty texts have no words and fail the ``few_words`` rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

#: Rule name and the condition under which a document fails it; the position in
#: this list is the rule's bit and never changes.
RULES = [
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("duplicate_lines", "10 * n_dup_lines > 3 * n_text_lines"),
    ("exclamations", "10 * n_exclamations > 3 * n_words"),
    ("word_length", "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)"),
    ("stutter", "10 * n_stutters > 3 * n_words"),
]
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}

#: The rules that each version of the policy enforces.
POLICIES = {
    1: ["few_words", "repeated_words"],
    2: ["few_words", "repeated_words", "symbols", "exclamations", "word_length", "stutter"],
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_text_lines", "n_exclamations", "n_stutters"]


def mask(rules: list[str]) -> int:
    return reduce(lambda bits, name: bits | BITS[name], rules, 0)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.filter(F.split(whole, WORD_BREAK), lambda w: w != "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "").alias("lines"),
        (F.size(F.split(whole, SYMBOLS)) - 1).alias("n_symbols"),
        (F.size(F.split(whole, "!")) - 1).alias("n_exclamations"),
    )
    last = F.size("words") - REPEAT_WINDOW
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(REPEAT_WINDOW)])
    rows = rows.withColumn(
        "windows",
        F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window)).otherwise(
            F.array().cast("array<bigint>")
        ),
    )
    # Most texts repeat no window; only the others sort theirs to find where.
    rows = rows.withColumn(
        "sorted",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    same = lambda x, i: (F.get("sorted", i)["hash"] == x["hash"])
    repeated = F.filter("sorted", lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | (i > 0) & same(x, F.greatest(i - 1, F.lit(0))))
    covered = F.flatten(F.transform(repeated, lambda x: F.sequence(x["at"], x["at"] + REPEAT_WINDOW - 1)))
    return rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("sorted").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_text_lines"),
        F.col("n_exclamations").cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1)))).cast("long").alias("n_stutters"),
    )


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its columns other than the text, the measurements
    and ``failed_bits``. A column of ``docs`` named like one of these gives way."""
    bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.when(F.expr(condition), F.lit(BITS[name])).otherwise(F.lit(0)).cast("long") for name, condition in RULES],
    )
    own = [c for c in docs.columns if c not in {text, "failed_bits", *MEASURES}]
    return _measured(docs, text).select(*[F.col("row")[c].alias(c) for c in own], *MEASURES, bits.alias("failed_bits"))


def passes(version: int, failed_bits: str = "failed_bits") -> Column:
    """Whether a document passes every rule of a policy version."""
    return F.col(failed_bits).bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def policy_ablation(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents
    that the policy would gain without it.

    The ledger is first counted by its bits, of which there are at most as many
    values as sets of rules, so the comparison costs one pass and a tiny shuffle.
    An empty ledger gives each rule zeros.
    """
    enforced = mask(POLICIES[version])
    counts = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(enforced)).alias("bits")).agg(F.count("*").alias("n"))
    sums = [
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(BITS[name])) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == BITS[name], F.col("n"))), F.lit(0)).alias("n_gained_without"),
        )
        for name in POLICIES[version]
    ]
    return counts.agg(F.array(*sums).alias("x")).select(F.inline("x"))
