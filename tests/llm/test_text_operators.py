"""Operators on texts against brute-force versions over small made-up documents."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from qualitas.llm.benchmark_overlap import remove_benchmark_passages
from qualitas.llm.components import connected_components
from qualitas.llm.near_duplicates import near_duplicate_groups
from qualitas.llm.quality_rules import judge_quality
from qualitas.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(shared_spark, texts):
    # n_words clashes with a column that operators add.
    rows = [(i, t, "extra", -1) for i, t in texts]
    return shared_spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int").repartition(3)


def test_repeated_passages(documents, texts):
    got = {(r.doc_id, r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(documents, 5).collect()}
    seen, expected = {}, {}
    for i, text in sorted(texts, key=lambda t: (t[0] is None, t[0])):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 4):
            key = tuple(words[a : a + 5])
            if seen.setdefault(key, (i, a)) != (i, a):
                gone[a : a + 5] = [True] * 5
        expected[i] = (len(words), [w for w, g in zip(words, gone) if not g], text)
    assert {g[0] for g in got} == set(expected)
    for i, text, n_words, n_removed in got:
        n, kept, before = expected[i]
        assert (n_words, n_removed, WORD.findall(text or "")) == (n, n - len(kept), kept)
        if n_removed == 0:
            assert text == before


def test_repeated_passages_of_rows_that_share_an_id(shared_spark):
    long = " ".join(f"long{i}" for i in range(4000))
    short = " ".join(f"short{i}" for i in range(30))
    rows = [(1, short), (5, long), (5, short), (5, short + " " + long), (7, long)]
    documents = shared_spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(documents).collect())
    assert got == [(1, 30, 0), (5, 30, 30), (5, 4000, 0), (5, 4030, 30), (7, 4000, 4000)]


def test_near_duplicates(documents, texts):
    got = near_duplicate_groups(documents).collect()
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if None not in (a, b) and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)


def test_components_of_a_chain_and_a_star(shared_spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 60)]
    links = shared_spark.createDataFrame(chain + star + [(None, 3), (5, 5)], "a long, b long")
    got = dict(tuple(r) for r in connected_components(links).collect())
    assert {got[i] for i in range(101, 141)} == {100}
    assert {got[i] for i in range(8, 60)} == {7}


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_benchmark_passages(shared_spark, documents, texts, block):
    items = [(1, texts[3][1]), (2, "TWO, words!"), (3, None), (10, "...")]
    benchmark = shared_spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, text in items:
        words = split(text)
        for a in range(max(0, len(words) - 9) or bool(words)):
            windows[tuple(words[a : a + 10])].add(str(i))
    expected = {}
    for i, text in texts:
        words, found = split(text), set()
        hit = [False] * len(words)
        for key, ids in windows.items():
            for a in range(len(words) - len(key) + 1):
                if tuple(words[a : a + len(key)]) == key:
                    hit[a : a + len(key)] = [True] * len(key)
                    found |= ids
        expected[i] = (len(words), sum(hit), sorted(found), [w for w, h in zip(words, hit) if not h])
    for r in remove_benchmark_passages(documents, benchmark, block=block).collect():
        assert (r.n_words, r.n_hit, r["items"], split(r.text)) == expected[r.doc_id]
        assert r.source == "extra"


def test_quality_counts(documents, texts):
    expected = {}
    for i, text in texts:
        words = WORD.findall(text or "")
        runs = [tuple(words[a : a + 3]) for a in range(len(words) - 2)]
        count = defaultdict(int)
        for run in runs:
            count[run] += 1
        expected[i] = (len(words), len({a + k for a, run in enumerate(runs) if count[run] > 1 for k in range(3)}))
    for r in judge_quality(documents).collect():
        assert (r.n_words, r.n_repeat_words) == expected[r.doc_id]


def test_empty_tables(shared_spark, documents):
    nothing = documents.where(F.lit(False))
    benchmark = shared_spark.createDataFrame([], "item_id long, text string")
    assert remove_repeated_passages(nothing).count() == 0
    assert near_duplicate_groups(nothing).count() == 0
    assert judge_quality(nothing).count() == 0
    assert remove_benchmark_passages(documents, benchmark).where("n_hit > 0").count() == 0
