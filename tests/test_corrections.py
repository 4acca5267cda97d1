"""Lists of failing values per site, on small made-up tables worked out by hand and on the odd tables."""

import datetime
import os

from qualitas.operators.corrections import correction_lists, enrolling_sites
from qualitas.operators.dictionary import Rule

EARLY, LATE = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)


def rule(variable, required=False, data_type=None, low=None, high=None):
    return Rule("visits", variable, False, required, data_type, None, low, high)


def test_site_of_the_latest_row(spark):
    made = [
        (1, "A", EARLY), (1, "B", LATE), (2, "C", LATE), (2, "B", LATE), (2, None, LATE), (3, None, LATE), (3, "A", EARLY),
        (4, "A", None), (4, "Z", EARLY), (5, "B", None), (5, "A", None), (None, "A", LATE),
    ]
    patients = spark.createDataFrame(made, "pnum long, site_code string, updated_at timestamp")
    assert dict(map(tuple, enrolling_sites(patients).collect())) == {1: "B", 2: "B", 3: None, 4: "Z", 5: "A"}


def test_failing_values_of_each_patient(spark):
    patients = spark.createDataFrame([(1, "A", EARLY), (1, "A", EARLY), (2, None, EARLY)], "pnum long, site_code string, updated_at timestamp")
    made = [(1, "x", "50"), (1, "x", "50"), (1, None, "5"), (1, " ", None), (2, "y", "many"), (3, None, None), (None, None, None)]
    visits = spark.createDataFrame(made, "pnum long, ward string, dose string")
    rules = [rule("ward", required=True), rule("dose", data_type="numeric", low="1", high="10"), rule("absent", required=True)]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in correction_lists({"visits": visits, "unchecked": visits}, rules, patients).collect()}
    assert found["A", 1, "visits", "ward", "Completeness"] == (2, " ")
    rows, example = found["A", 1, "visits", "dose", "Accuracy"]
    assert rows >= 2 and example == "50"
    assert found[None, 2, "visits", "dose", "Validity"] == (1, "many")
    assert {key[1] for key in found} == {1, 2}
