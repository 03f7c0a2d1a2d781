"""Spelling groups against a comparison of all pairs of made-up words."""

import random

import pytest

from feedpulse.llm import spelling_variants
from feedpulse.llm.spelling_variants import group_spellings, word_counts


def is_near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute(counts):
    forms = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word] = (form, n, len(near), counts[form] if form else None)
    out = []
    for word, (form, *rest) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out.append((word, form, root, *rest))
    return sorted(out)


@pytest.fixture(scope="module")
def counts():
    """Words over few letters, so that most have several near ones, with frequencies that make long chains."""
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(700)}
    return {w: 2 ** rng.randint(0, 12) for w in sorted(words)} | {"x" * 300: 5, "x" * 299: 10, "x" * 150 + "y" + "x" * 149: 2}


@pytest.mark.parametrize("list_words", [1, 32])
def test_groups_equal_comparison_of_all_pairs(spark, counts, list_words, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LIST_WORDS", list_words)
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")]
    found = group_spellings(spark.createDataFrame(rows, "word string, n long, near string").repartition(3))
    assert sorted(map(tuple, found.collect())) == brute(counts)


def test_word_counts(spark):
    texts = ["Hello hello, HELLO-World! World", None, "", "ÉCOLE école hello_world world WORLD", "÷×÷×÷ naïve " * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(2)
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"hello": 4, "world": 5, "÷×÷×÷": 3, "naïve": 3}


def test_empty_table(spark):
    assert group_spellings(word_counts(spark.createDataFrame([], "text string"))).count() == 0
