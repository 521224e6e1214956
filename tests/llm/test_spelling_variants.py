"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from candlekit.llm import spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def made_up_words():
    """Random words with variants, chains of variants, repeated letters and a
    very long pair."""
    rng = random.Random(1)
    letters, words = "abcdé", {}
    for _ in range(150):
        word = "".join(rng.choice(letters) for _ in range(rng.choice([6, 6, 7, 8, 9, 12, 15])))
        words[word] = rng.randint(5, 400)
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(word))
            other = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]])
            if len(other) >= 6:
                words.setdefault(other, rng.choice([5, 50, 2000]))
                word = other
    return words | {"a" * k: 5 ** (k - 5) for k in range(6, 11)} | {"z" * 100: 5, "z" * 60 + "y" + "z" * 39: 25}


def expected(words):
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_forms_and_roots_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words()
    found = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected(words)


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Colour colour COLOUR,colours", None, "", "colour\ncolour été123étéété Éééééé éééééé " * 3, "short words"]
    docs = spark.createDataFrame([(x, 1, 2) for x in texts], "text string, word int, n int")
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), x or "") for x in texts]
    counts = Counter(w for x in lowered for w in re.findall("[a-zÀ-ÿ]+", x) if len(w) >= 6)
    for least in (1, 5):
        found = {r.word: r.n for r in spelling_variants.count_words(docs, least_count=least).collect()}
        assert found == {w: n for w, n in counts.items() if n >= least}


@pytest.mark.parametrize("texts", [[], [None], ["one two three"]])
def test_without_frequent_words_there_are_no_rows(spark, texts):
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    assert spelling_variants.spelling_variants(docs).collect() == []
