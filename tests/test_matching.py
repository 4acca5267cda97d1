"""Registration matching: candidates, prior fit, and agreement with exact clusters."""

import pytest

from qualitas.operators import matching, patients
from qualitas.sources.tables import read_table


def test_prior_fit_recovers_share():
    # 10 pairs with strong evidence among 1000 possible pairs: about 1% match.
    prior = matching.fit_prior({20.0: 10, -10.0: 50}, all_pairs=1000)
    assert prior == pytest.approx(0.01, rel=0.05)


def test_all_pairs_and_earlier_names_are_candidates(spark):
    # Made-up people: 1, 2 and 3 are one person, whom 1 first registered as under another surname.
    rows = [
        (1, "ann", "old", "1980-01-01", "1000"),
        (1, "ann", "lee", "1980-01-01", "1000"),
        (2, "ann", "lee", "1980-01-01", "2000"),
        (3, "anna", "old", "1980-01-01", None),
        (4, "ann", "lee", "1990-01-01", "3000"),
        (5, None, "lee", None, "1000"),
    ]
    regs = spark.createDataFrame(rows, "pnum long, given_name string, family_name string, birth_date string, postcode string")
    assert {tuple(r) for r in matching.candidate_pairs(regs).collect()} == {(1, 2), (1, 3)}


def test_a_placeholder_birth_date_pairs_few(spark):
    # Made-up people of one surname, all with the date that stands for an unknown one.
    names = [f"{a}{b}{c}" for a in "abcdefghij" for b in "aeiou" for c in "klmnopqrstuvwxyzabcd"]
    rows = [(i, name, "lee", "1900-01-01", str(i)) for i, name in enumerate(names)] + [(5000, "bako", "lee", "1900-01-01", None)]
    regs = spark.createDataFrame(rows, "pnum long, given_name string, family_name string, birth_date string, postcode string")
    pairs = {tuple(r) for r in matching.candidate_pairs(regs).collect()}
    assert len(names) == 1000 and len(pairs) < 1000 * 999 / 2 / 5
    assert (names.index("bak"), 5000) in pairs


def test_exact_duplicates_score_as_matches(spark, data_dir):
    import os

    root = os.path.join(data_dir, "sf0.1")
    table = read_table(spark, root, "patients")
    scored = matching.match_model(table).collect()
    clusters = {r[0]: r[1] for r in patients.identity_clusters(table).collect()}
    same = [r for r in scored if clusters.get(r[0]) is not None and clusters.get(r[0]) == clusters.get(r[1])]
    assert same and all(r["match_probability"] > 0.5 for r in same)
    differ = [r for r in scored if r["birth_date"] == 0 and r["sex"] == 0]
    assert all(r["match_probability"] < 0.5 for r in differ)
    m, u = scored[0]["m"], scored[0]["u"]
    assert all(m[f] > u[f] for f in ("given_name", "family_name", "birth_date"))


def test_no_candidates_gives_no_rows(spark):
    import datetime

    from qualitas.sources.tables import SCHEMAS

    stamp = datetime.datetime(2024, 1, 1)
    # Two made-up registrations of different people: no blocking key is shared.
    rows = [
        (1, "S01", "Ann", "Lee", "F", "1980-01-01", None, "1000", None, "Consented", stamp, stamp, None),
        (2, "S02", "Bo", "Kim", "M", "1990-02-02", None, "2000", None, "Consented", stamp, stamp, None),
    ]
    table = spark.createDataFrame(rows, SCHEMAS["patients"])
    assert matching.match_model(table).count() == 0
