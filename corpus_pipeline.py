"""Preparation of a document table for training, in stages.

Each stage takes the session, the documents that the stage before it kept, and
the data folder; ``run`` applies them all, writing each result as Parquet in the
cluster's shared folder before the next stage reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm import byte_bpe, decontaminate, language_id, line_dedup, ngram_join
from candlekit.llm.queries import RANK_FILE
from candlekit.plans.store import stage
from candlekit.session import run_folder
from candlekit.tables import table_path


#: Least cosine with a learned language. Held-out documents of known languages
#: with twenty letters or more have 0.21 at least, texts in other scripts about 0.1.
LEAST_SCORE = 0.15
#: Shorter texts have low scores in their own language too.
TWENTY_LETTERS = r"(?:\p{L}\P{L}*+){20}"

LEAST_LEAKED_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those in none of the languages that
    the labelled ones are in. Without labels, all documents with letters stay."""
    languages = language_id.learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.predict_language(F.col("text"), languages))
    known = (F.col("_found.score") >= LEAST_SCORE) | ~F.col("text").rlike(TWENTY_LETTERS)
    return found.where((F.col("_found.lang") != language_id.UNKNOWN) & known).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that earlier documents hold, and documents that keep no word."""
    kept = line_dedup.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    text = {"text": F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))}
    text["n_chars"] = F.length(text["text"]).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[text.get(c, F.col(c)).alias(c) for c in docs.columns])


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key of its own for each row, in a written table, so
    that every later read sees the same keys. Ids may be null or repeated."""
    return stage(spark, docs.withColumn("_row", F.monotonically_increasing_id()), run_folder(spark, "corpus_pipeline"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    rows = with_row_keys(spark, docs)
    groups = ngram_join.similar_groups(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    ranked = groups.join(rows.select("_row", "doc_id"), "_row")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Items of a few words
    are part of ordinary texts too, so passages shorter than five words don't count."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows = with_row_keys(spark, docs)
    leaks = decontaminate.find_benchmark_passages(rows, benchmark, "_row").where(F.col("n_words") >= LEAST_LEAKED_WORDS).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    ranks = byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_bpe.encode_documents(docs, ranks).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("known languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, function in STAGES:
        docs = stage(spark, function(spark, docs, data_dir), folder)
    return docs
