"""Duplicate flags against a brute-force reading of the rule."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from qualitas.operators import duplicates
from qualitas.operators.duplicates import flag_duplicates

ROWS = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "a", "b"]), st.sampled_from([None, 0.5, 1.5])),
    max_size=25,
)


def _key(v):
    return (v is not None, v)


@settings(max_examples=25, deadline=None)
@given(rows=ROWS)
def test_first_copy_kept(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, x string, y double")
    out = [tuple(r) for r in flag_duplicates(df, ["id"], keep="first").collect()]
    assert len(out) == len(rows)
    groups = defaultdict(list)
    for r in out:
        groups[r[0]].append(r)
    for members in groups.values():
        kept = [r for r in members if not r[3]]
        assert len(kept) == 1
        smallest = min(members, key=lambda r: (_key(r[1]), _key(r[2])))
        assert kept[0][1:3] == smallest[1:3]


@settings(max_examples=25, deadline=None)
@given(rows=ROWS)
def test_none_kept_when_repeated(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, x string, y double")
    out = [tuple(r) for r in flag_duplicates(df, ["id", "x"], keep="none").collect()]
    counts = defaultdict(int)
    for r in rows:
        counts[(r[0], r[1])] += 1
    assert Counter(out) == Counter(r + (counts[(r[0], r[1])] > 1,) for r in rows)


def test_example_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a")]
    df = spark.createDataFrame(rows, "k bigint, v string")
    first = Counter(tuple(r) for r in flag_duplicates(df, ["k", "v"], keep="first").collect())
    assert first == Counter([(1, "a", False), (1, "a", True), (1, "b", False), (None, "a", False), (None, "a", True)])
    none = Counter(tuple(r) for r in flag_duplicates(df, ["k", "v"], keep="none").collect())
    assert none == Counter([(1, "a", True), (1, "a", True), (1, "b", False), (None, "a", True), (None, "a", True)])


def test_copies_are_written_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK", 4)
    df = spark.createDataFrame([(1, "a")] * 11 + [(1, "b")] + [(2, "c")] * 4, "id bigint, x string")
    got = Counter(tuple(r) for r in flag_duplicates(df, ["id"]).collect())
    assert got == {(1, "a", False): 1, (1, "a", True): 10, (1, "b", True): 1, (2, "c", False): 1, (2, "c", True): 3}
