"""The corpus operators applied to the tables of a data folder.

Each function takes the session and a folder that holds ``documents``,
``benchmark`` or ``pages`` as Parquet, and returns one row for each document or
page, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm import byte_bpe, decontaminate, language_id, license_scan, line_dedup, ngram_join
from candlekit.llm import quality_rules, secret_scan, token_counts, toxicity, web_archive, whitening
from candlekit.session import run_folder
from candlekit.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _ranks(spark: SparkSession, folder: str | None):
    return byte_bpe.load_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def held_out(doc_id: str = "doc_id"):
    """Documents that no model learns from: a fifth, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept of each document after removing those that earlier ones hold."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the documents not held out."""
    docs = _table(spark, data_dir, "documents")
    languages = language_id.learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.predict_language(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def line_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    text = F.col("text")
    counts = token_counts.section_token_counts(text, token_counts.line_starts(text), _ranks(spark, tokenizer_dir))
    found = _table(spark, data_dir, "documents").select("doc_id", counts.alias("line_tokens"))
    return found.select("doc_id", F.aggregate("line_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"), "line_tokens")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each document, with their spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", license_scan.find_licences(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_distinct("notices.licence").alias("licences"), "notices")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also re-parameterised."""
    return decontaminate.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document by shared word 5-grams."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of each document and of what they decode to."""
    ranks = _ranks(spark, tokenizer_dir)
    ids = byte_bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    folder = os.path.join(run_folder(spark, "web_archive"), "packages")
    web_archive.write_archive(_table(spark, data_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: numbers by kind, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    spans = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("found", lambda x: x["kind"].isin(secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(spans(base), 256).alias("base_sha256"),
        spans(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str, policy: int = 2) -> DataFrame:
    """Measurements of each document and whether it passes the quality policy."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(1)).alias("base_failed"), quality_rules.passes(policy).alias("kept"), "failed_bits",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main whitened components of each embedding, one row for each."""
    white = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    parts = F.posexplode(F.arrays_zip("white.whitened", "white.explained")).alias("at", "part")
    return white.select("vec_id", "white", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "white.n", "white.deviation", "part.whitened", "part.explained", "white.identity_error"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    machine = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
