"""Spelling variants against a comparison of all pairs of made-up words."""

import random
from collections import Counter

import pytest

from qualitas.llm.spelling_variants import RUN, count_words, group_spellings, one_edit_apart


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    forms, out = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = others[0] if others and -others[0][0] >= 2 * n else None
        forms[word] = form and form[1]
        out[word] = [forms[word], None, n, len(others), form and -form[0]]
    for word, row in out.items():
        row[1] = word
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("classes, chunk_rows", [(4, 1024), (3, 8), (5, 20)])
def test_all_pairs(shared_spark, classes, chunk_rows):
    rng = random.Random(classes)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcdeéÉßz") for _ in range(rng.randint(1, 9)))
        n = rng.choice([3, 5, 40, 200])
        for _ in range(6):
            counts[word] = n
            at, n = rng.randrange(len(word) + 1), max(1, n // rng.choice([1, 2, 3]))
            word = word[:at] + rng.choice(["", *"abcxyé"]) + word[at + rng.randint(0, 1) :] or "a"
    counts["l" * 5000], counts["l" * 4999 + "m"] = 9, 3
    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 0) for w in counts] + [(None, 5, 0), ("", 5, 0)]
    words = shared_spark.createDataFrame(rows, "word string, n long, root int")
    got = {r[0]: tuple(r[1:]) for r in group_spellings(words, classes, chunk_rows).collect()}
    assert got == expected(counts)


def test_one_edit():
    words = ["", "a", "b", "ab", "ba", "abc", "abd", "acb", "aabc"]
    for a in words:
        for b in words:
            if len(a) <= len(b) <= len(a) + 1:
                assert one_edit_apart(a, b) == near(a, b)


def test_counts(shared_spark, texts):
    documents = shared_spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = Counter(RUN.findall("".join(c.lower() if c.isascii() else c for c in "\n".join(t or "" for _, t in texts))))
    got = {r.word: r.n for r in count_words(documents, 4, 2).collect()}
    assert got == {w: n for w, n in found.items() if len(w) >= 4 and n >= 2}


def test_no_words(shared_spark):
    assert group_spellings(shared_spark.createDataFrame([], "word string, n long")).count() == 0
