"""Hand-derived scores on small flag sets, one per scoring rule."""

import datetime

import pytest

from qualitas.operators import cells
from qualitas.operators.flags import cell_flags_from_tables, dup_flags_from_tables

DAY = datetime.date(2024, 1, 31)
T, F_ = True, False


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def by_table(df, *cols):
    return {r["table_name"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module")
def dup_f1(spark):
    visits = spark.createDataFrame(
        [(1, F_), (1, T), (2, F_), (3, F_), (3, None), (None, T)], "pnum bigint, is_duplicate boolean"
    )
    labs = spark.createDataFrame([(1, F_), (1, T), (4, F_), (4, T)], "pnum bigint, is_duplicate boolean")
    return dup_flags_from_tables({"visits": visits, "labs": labs}, "pnum", DAY)


@pytest.fixture(scope="module")
def f3(spark):
    person = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, None, 1)], "pnum bigint, dob int, sex int")
    consent = spark.createDataFrame([(1, 1), (4, 0)], "pnum bigint, signed int")
    tables = {"person": person, "consent": consent}
    return cell_flags_from_tables(tables, "Completeness", "pnum", DAY).unionByName(
        cell_flags_from_tables(tables, "Accuracy", "pnum", DAY)
    )


def test_completeness_and_accuracy(f3):
    comp = by_table(cells.completeness_by_table(f3), "passed_cells", "total_cells")
    assert comp == {"person": (4.0, 6), "consent": (1.0, 2)}
    acc = by_table(cells.accuracy_by_table(f3), "passed_cells", "total_cells")
    assert acc == {"person": (4.0, 6), "consent": (1.0, 2)}
    c = cells.completeness_overall(f3).collect()[0]
    assert (c["n_entities"], c["n_variables"], c["passed_cells"]) == (4, 3, 5.0)
    a = cells.accuracy_overall(f3).collect()[0]
    assert a["passed_cells"] == 10.0 and a["score"] == pytest.approx(10 / 12 * 100)


def test_entity_matrix_mean_is_overall(f3):
    matrix = cells.entity_matrix(f3)
    for dim, expected in (("Completeness", 5 / 12), ("Accuracy", 10 / 12)):
        values = [r["value"] for r in matrix.where(matrix.dimension == dim).collect()]
        assert len(values) == 12
        assert sum(values) / len(values) == pytest.approx(expected)


@pytest.fixture(scope="module")
def f4(spark):
    visits = spark.createDataFrame(
        [(1, 1, 1), (1, 0, 1), (2, None, 2), (3, 0, 0), (None, 0, 0)], "pnum bigint, day int, site int"
    )
    labs = spark.createDataFrame([(1, 1), (4, 0), (4, 1)], "pnum bigint, result int")
    return cell_flags_from_tables({"visits": visits, "labs": labs}, "Validity", "pnum", DAY)


def test_validity_bounds(f4):
    ent = cells.validity_by_entity(f4)
    visits = ent.where(ent.table_name == "visits")
    lower = {(r["pnum"], r["variable"]): (r["lower"], r["upper"]) for r in visits.collect()}
    assert lower[(1, "day")] == (0, 1) and lower[(2, "day")] == (1, 1) and lower[(3, "site")] == (0, 0)
    table = by_table(cells.validity_by_table(f4, ent), "passed_lower", "passed_upper", "total_cells")
    assert table == {"visits": (3, 4, 6), "labs": (1, 2, 2)}
    overall = cells.validity_overall(ent).collect()[0]
    assert (overall["n_entities"], overall["n_variables"]) == (4, 3)
    assert (overall["passed_lower"], overall["passed_upper"]) == (8, 10)


def test_repeated_key_refuses_overall(spark):
    person = spark.createDataFrame([(1, 1), (1, 0), (2, 1)], "pnum bigint, dob int")
    flags = cell_flags_from_tables({"person": person}, "Completeness", "pnum", DAY)
    assert cells.completeness_overall(flags).count() == 0
    assert by_table(cells.completeness_by_table(flags), "passed_cells", "total_cells") == {"person": (2.0, 3)}


def test_null_keys_in_two_tables_are_one_entity(spark):
    a = spark.createDataFrame([(None, 1), (1, 1)], "pnum bigint, x int")
    b = spark.createDataFrame([(None, 0)], "pnum bigint, y int")
    flags = cell_flags_from_tables({"a": a, "b": b}, "Completeness", "pnum", DAY)
    overall = cells.completeness_overall(flags).collect()[0]
    assert (overall["n_entities"], overall["n_variables"], overall["passed_cells"]) == (2, 2, 2.0)


def test_nan_flag_is_blank_and_two_adds_two(spark):
    t = spark.createDataFrame([(1, float("nan"), 2.0), (2, None, 1.0)], "pnum bigint, x double, y double")
    flags = cell_flags_from_tables({"t": t}, "Accuracy", "pnum", DAY)
    assert by_table(cells.accuracy_by_table(flags), "passed_cells", "total_cells") == {"t": (3.0, 4)}
    overall = cells.accuracy_overall(flags).collect()[0]
    assert overall["passed_cells"] == 5.0


def test_bad_inputs_are_rejected(spark):
    with pytest.raises(ValueError):
        cell_flags_from_tables({}, "Completeness")
    no_key = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        cell_flags_from_tables({"t": no_key}, "Completeness")
    text_flag = spark.createDataFrame([(1, "1")], "pnum bigint, x string")
    with pytest.raises(ValueError):
        cell_flags_from_tables({"t": text_flag}, "Completeness")
