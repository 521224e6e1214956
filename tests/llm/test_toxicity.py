"""Toxicity scores of invented texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from candlekit.llm import toxicity

SCHEMA = "doc_id long, text string, label string, id string"


def made_up_rows(n, seed):
    """Invented texts. A made-up insult is toxic only next to a made-up group."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(400)]
    for i in range(n):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        text = rng.choices(words, k=rng.randint(5, 60)) + ["Blorgs"] * insult + ["zubbians,"] * group
        rng.shuffle(text)
        yield i, " ".join(text), int(insult and group)


def test_pairs_of_terms_are_learned(spark):
    rows = list(made_up_rows(1500, 8))
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (1, None)], "doc_id long, toxic int")
    machine = toxicity.learn_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), machine).alias("score")).collect()}
    assert all(0 <= x <= 1 for x in scores.values())
    right = [(scores[i] >= 0.5) == y for i, _, y in rows if i % 5 == 0]
    assert np.mean(right) > 0.97


def test_whole_texts_nulls_and_missing_labels(spark):
    clean, rude = "a quiet day by the river", "you blorg"
    rows = [(i, clean if i % 2 else rude, "x", "y") for i in range(200)]
    rows += [(900, None, "x", "y"), (901, "", "x", "y"), (902, (clean + " ") * 20_000 + rude, "x", "y"), (902, rude.upper(), "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, toxic int")
    machine = toxicity.learn_toxicity(docs, labels)
    score = lambda model, table: [r.score for r in table.where("doc_id >= 900").orderBy("doc_id", F.length("text")).select(toxicity.toxicity(F.col("text"), model).alias("score")).collect()]
    null, empty, shouted, _ = score(machine, docs)
    assert null == empty < shouted and shouted > 0.5
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 0")) is None
    assert toxicity.learn_toxicity(docs.limit(0), labels) is None
    assert score(None, docs) == [0.0] * 4
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), machine)).collect() == []
