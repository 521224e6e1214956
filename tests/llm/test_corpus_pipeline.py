"""Stages of the corpus pipeline on small tables built here."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "The people of the town went to the market in the morning and bought bread and fruit there"
RUSSIAN = "Мы живём в большом городе, где каждый день происходит что-то новое и интересное"


def test_documents_with_letters_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None), (2, RUSSIAN, None), (3, "12 + 3", None), (4, None, None)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_documents_in_no_labelled_language_are_dropped(spark):
    rows = [(1, ENGLISH, "en"), (2, ENGLISH + " again", None), (3, RUSSIAN, None), (4, "Hm.", None), (5, "12 + 3", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2, 4}


def test_rows_with_null_or_repeated_ids_are_kept_or_dropped_one_by_one(spark, tmp_path):
    other = "A quiet river runs past the old mill and the children like to swim there when the summer days are long"
    rows = [(7, ENGLISH, "a"), (7, ENGLISH, "a"), (7, other, "b"), (None, other, "b"), (None, RUSSIAN, "c"), (None, RUSSIAN, "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted((r.lang, r.doc_id) for r in kept.collect()) == [("a", 7), ("b", 7), ("c", None)]
    spark.createDataFrame([(1, other)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.lang for r in clean.collect()) == ["a", "a", "c", "c"]
