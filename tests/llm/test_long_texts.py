"""Texts of a megabyte take seconds, with the results of short ones."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from candlekit.llm import byte_bpe, secret_scan, token_counts

SECONDS = 60


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(rank_path):
    with open(rank_path, "rb") as file:
        return token_counts._encoding(file.read())[0]


def rows(spark, texts, column):
    started = time.monotonic()
    found = [r[0] for r in spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1).select(column).collect()]
    assert time.monotonic() - started < SECONDS
    return found


def test_repeated_letters_encode_as_usual(spark, rank_path, encoding):
    texts = ["a" * 1_000_000, "aab" * 50_000, "=" * 100_001, " " * 50_000 + "x", "é" * 50_000]
    found = rows(spark, texts, byte_bpe.encode(F.col("text"), byte_bpe.load_ranks(spark, rank_path)))
    assert found == [encoding.encode_ordinary(x) for x in texts]


def test_pieces_of_few_letters_encode_as_usual(rank_path, encoding):
    """Few letters give many overlapping pairs, and merges that lead to others of
    lower rank."""
    rng = random.Random(2)
    with open(rank_path, "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    assert vocabulary.hasty.any()
    for letters in ("ab", "aeth", "etaoinshr", "éèaß", "=-_"):
        texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(300)]
        ids, counts = vocabulary.encode(texts, byte_bpe.regex.compile(byte_bpe.SPLIT_PATTERN))
        want = [encoding.encode_ordinary(x) for x in texts]
        assert ids.tolist() == [i for x in want for i in x] and counts.tolist() == [len(x) for x in want]


def test_many_short_lines_have_their_tokens(spark, rank_path, encoding):
    text = "ab\n" * 300_000
    ranks = byte_bpe.load_ranks(spark, rank_path)
    column = token_counts.section_token_counts(F.col("text"), token_counts.line_starts(F.col("text")), ranks)
    found = rows(spark, [text, "é\n\nb", None], column)
    assert len(found[0]) == 300_001 and sum(found[0]) == len(encoding.encode_ordinary(text))
    assert [len(x) for x in found[1:]] == [3, 1]


def test_many_secrets_are_told_from_the_strings_around_them(spark):
    """The credentials are made up for the test."""
    rng = random.Random(3)
    key = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=32))
    text = "".join(f'password = "{key()}"\nsession cookie {key()}\n' for _ in range(2000))
    (found,) = rows(spark, [text], secret_scan.find_secrets(F.col("text")))
    assigned = [m.span() for m in re.finditer(r'password = "\w+', text)]
    assert [(x.start, x.end) for x in found if x.kind == "assign"] == assigned
    novel = [(x.start, x.end) for x in found if x.kind == "novel"]
    assert novel == [(m.start(1), m.end(1)) for m in re.finditer(r"cookie (\w+)", text)]
