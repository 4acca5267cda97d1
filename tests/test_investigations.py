"""Jobs that look for causes of bad data, on small made-up tables worked out by hand."""

import datetime
import math

import pytest

from qualitas.operators.deliveries import declared_scope_scores, delivery_check, staleness
from qualitas.operators.failures import failure_follow_up, joint_failures, numbered_variables, patient_states
from qualitas.operators.labs import site_disagreement
from qualitas.operators.ordering import number_rows, running_totals
from qualitas.operators.suggestions import suggest_rules
from qualitas.plans import flag_scores, registry_jobs
from qualitas.sources import storage
from qualitas.sources.tables import SCHEMAS

Q1, Q2, Q3 = (datetime.date(2024, m, 31) for m in (1, 3, 5))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def cells(spark, made):
    """(snapshot, dimension, table, patient, variable, flag) as flag rows."""
    made = [(d, dim, t, p, i, v, f) for i, (d, dim, t, p, v, f) in enumerate(made)]
    return spark.createDataFrame(made, SCHEMAS["cell_flags"])


def test_places_and_totals_of_groups_that_span_tasks(spark):
    made = [(g, v, v % 5) for g in ("a", None) for v in range(3000)] + [("b", None, 1), ("b", 7, None)]
    df = spark.createDataFrame(made, "g string, v int, n int").repartition(7)
    got = {(r.g, r.v): r.position for r in number_rows(df, ["g"], ["v"]).collect()}
    assert got == {(g, v): v for g in ("a", None) for v in range(3000)} | {("b", None): 0, ("b", 7): 1}
    totals = {(r.g, r.v): r.total for r in running_totals(df, ["g"], ["v"], "n").collect()}
    assert totals[None, 2999] == totals["a", 2999] == 6000 and totals["a", 7] == 13 and totals["b", 7] == 1


def test_sites_with_other_units(spark):
    at = datetime.datetime(2024, 1, 1)
    made = [("GLU", "here", str(x)) for x in (4, 5, 6, 7)] + [("GLU", "there", f"{x}e1") for x in (4, 5, 6)] + [("GLU", None, "5"), ("NA", "here", "1")]
    made += [("GLU", "here", "high"), ("GLU", "here", None)]
    labs = spark.createDataFrame(
        [(i, 1, t, v, None, None, None, at, at, s, "final", None) for i, (t, s, v) in [*enumerate(made), (0, made[0])]], SCHEMAS["lab_results"]
    )
    got = {(r.test_code, r.lab_site): (r.site_values, r.other_values, r.distance) for r in site_disagreement(labs).collect()}
    assert got == {("GLU", "here"): (4, 4, 0.75), ("GLU", "there"): (3, 5, 1.0), ("GLU", None): (1, 7, pytest.approx(5 / 7)), ("NA", "here"): (1, 0, None)}


def test_joint_failures(spark):
    made = []
    for patient, failing in {1: "ab", 2: "ab", 3: "a", 4: "bc", None: "abc"}.items():
        made += [(Q1, "Completeness", "t", patient, v, 0.0 if v in failing else 1.0) for v in "abc"]
    # Blank values fail, but not under Validity; a second row of the same patient counts once.
    made += [(Q1, "Validity", "t", 1, "a", None), (Q1, "Accuracy", "t", 1, "a", math.nan), (Q1, "Completeness", "t", 1, "a", 0.0), (Q2, "Validity", "t", 1, "a", 0.0)]
    got = {(r.dimension_a, r.variable_a, r.variable_b): tuple(r)[7:] for r in joint_failures(cells(spark, made)).collect()}
    assert got == {
        ("Accuracy", "a", "a"): (1, 3, 1, pytest.approx(1 / 3)), ("Accuracy", "a", "b"): (1, 3, 1, pytest.approx(1 / 3)),
        ("Completeness", "a", "b"): (3, 3, 2, 0.5), ("Completeness", "b", "c"): (3, 1, 1, pytest.approx(1 / 3)),
    }


def test_follow_up(spark):
    before, now = {1: 0, 2: 0, 3: 0, 4: 1, 6: 1}, {1: 1, 2: 0, 4: 0, 5: 0, 7: 1}
    made = [(d, "Validity", "t", p, "v", float(f)) for d, state in ((Q1, before), (Q3, now)) for p, f in state.items()]
    made += [(Q3, "Validity", "t", 1, "v", None), (Q1, "Validity", "t", None, "v", 0.0), (Q2, "Accuracy", "t", 1, "v", 0.0)]
    assert rows(failure_follow_up(cells(spark, made))) == [(Q3, Q1, "Validity", "t", "v", 1, 1, 1, 1, 1)]


def test_follow_up_holds_few_rows_for_a_patient_with_many_variables(spark):
    names = [f"v{i:03}" for i in range(129)] + [None]
    made = [(d, "Validity", "t", p, v, float(d == Q1 or v != "v063")) for d in (Q1, Q3) for p in (1, 2) for v in names]
    flags = cells(spark, made)
    assert patient_states(flags, numbered_variables(flags)).count() == 2 * 2 * 3
    got = {r.variable: tuple(r)[5:] for r in failure_follow_up(flags).collect()}
    assert got == {v: (0, 0, 0, 2 * (v == "v063"), 0) for v in names}


def test_delivery(spark):
    declared = [
        (Q1, "Validity", "t", ["b", "a", "b", None]), (Q1, "Validity", "gone", ["x"]), (Q1, "Validity", "free", None), (Q1, "Uniqueness", "t", None)
    ]
    made = [(Q1, "Validity", "t", 1, "a", 1.0), (Q1, "Validity", "t", 1, "A", 1.0), (Q1, "Validity", "free", 1, "z", 1.0), (Q1, "Validity", "new", None, "z", 1.0)]
    dup = spark.createDataFrame([(Q1, "t", None, 1, None), (Q1, "t", None, 1, None)], SCHEMAS["dup_flags"])
    checked = delivery_check(spark.createDataFrame(declared, SCHEMAS["snapshot_tables"]), dup, cells(spark, made))
    assert {tuple(r)[1:3]: tuple(r)[3:] for r in checked.collect()} == {
        ("Validity", "t"): ("delivered", 2, ["b"], ["A"]), ("Validity", "gone"): ("missing", 0, ["x"], []),
        ("Validity", "free"): ("delivered", 1, [], []), ("Validity", "new"): ("undeclared", 1, [], []), ("Uniqueness", "t"): ("delivered", 1, [], []),
    }


def test_scores_on_the_declared_scope(spark, sf001):
    made = [(Q1, d, "t", p, v, f) for d in ("Completeness", "Validity", "Accuracy") for p, v, f in ((1, "a", 1.0), (2, "a", 0.0))]
    made += [(Q2, "Accuracy", "t", 1, "a", 1.0), (Q2, "Accuracy", "t", 1, "a", 1.0)]
    declared = [(Q1, d, t, ["a", "b", "b", None]) for d in ("Completeness", "Validity") for t in ("t", "gone")] + [(Q1, "Accuracy", "t", None)]
    scores = declared_scope_scores(spark.createDataFrame(declared, SCHEMAS["snapshot_tables"]), cells(spark, made))
    assert {r.dimension: tuple(r)[2:] for r in scores.collect()} == {
        "Completeness": (2, 4, 3, 1.0, 12.5), "Validity": (2, 4, 3, 7.0, 87.5), "Accuracy": (2, 1, 0, 1.0, 50.0),
    }
    nothing = spark.createDataFrame([], SCHEMAS["snapshot_tables"])
    same = declared_scope_scores(nothing, flag_scores.read_table(spark, sf001, "cell_flags"))
    got = {(r.snapshot_date, r.dimension): pytest.approx(r.score) for r in same.collect()}
    overall = flag_scores.scorecard(spark, sf001).where("table_name is null and dimension <> 'Uniqueness'").collect()
    assert got == {(r.snapshot_date, r.dimension): r.score for r in overall}


def test_staleness(spark):
    made = [(Q1, "Validity", "t", p, "v", 1.0) for p in (1, 2, 3, None)] + [(Q2, "Validity", "t", None, "v", 1.0)]
    day = lambda text: datetime.datetime.fromisoformat(text)
    patients = spark.createDataFrame([(1, day("2024-01-31T23:59")), (2, day("2024-01-01")), (4, day("2024-09-01")), (None, day("2024-09-01"))], "pnum long, updated_at timestamp_ntz")
    labs = spark.createDataFrame([(2, day("2024-02-01")), (3, day("2024-02-01")), (2, day("2024-02-01"))], "pnum long, received_at timestamp_ntz")
    got = rows(staleness(spark.createDataFrame([], SCHEMAS["dup_flags"]), cells(spark, made), patients, labs))
    assert got == [(Q1, 3, 3, 1, 1, 1, pytest.approx(100 / 3)), (Q2, 0, 3, 3, 0, 0, None)]


def test_suggested_rules(spark):
    made = [(i, f"{i}.5" if i else "n/a", "yes" if i % 2 else "NO", f"2024-01-{i % 28 + 1:02}", f"https://x.example/{i}", "AB"[i % 2], f"note {i}", None, [i], math.nan) for i in range(60)]
    made += [(None, " ", "", None, None, None, None, None, None, 2.0)]
    columns = "id long, size string, flag string, day string, url string, kind string, note string, none string, list array<int>, dose double"
    got = {r.variable: tuple(r)[2:] for r in suggest_rules("t", spark.createDataFrame(made, columns)).collect()}
    day = datetime.date(2024, 1, 1)
    assert got == {
        "id": (True, "numeric", None, 0.0, 59.0, None, None), "size": (True, "numeric", None, 1.5, 59.5, None, None),
        "flag": (True, "boolean", None, None, None, None, None), "day": (True, "date", None, None, None, day, day.replace(day=28)),
        "url": (True, "link", None, None, None, None, None), "kind": (True, "dropdown", ["A", "B"], None, None, None, None),
        "note": (True, "string", None, None, None, None, None), "none": (False, None, None, None, None, None, None),
        "list": (True, None, None, None, None, None, None), "dose": (False, "numeric", None, 2.0, 2.0, None, None),
    }
    empty = suggest_rules("t", spark.createDataFrame([], "a string, b int"))
    assert rows(empty) == [("t", "a", False, *[None] * 6), ("t", "b", False, *[None] * 6)]


def test_merged_extracts_are_published_together(spark, sf001, tmp_path):
    out = str(tmp_path / "merged")
    registry_jobs.merge_duplicate_patients(spark, sf001, out)
    version = storage.current_version(spark, out)
    ids = spark.read.parquet(f"{version}/replaced_ids")
    assert ids.count() > 0
    for name in ("patients", "lab_results"):
        merged = spark.read.parquet(f"{version}/{name}")
        assert merged.join(ids, merged.pnum == ids.replaced).count() == 0
    # A version that lacks its marker is not read.
    spark.range(1).write.parquet(f"{out}/version-000002/patients")
    assert storage.current_version(spark, out) == version


def test_manifest_keeps_other_dates(spark, tmp_path):
    def deliver(folder, made):
        cells(spark, made).write.parquet(str(tmp_path / folder / "cell_flags.parquet"))
        spark.createDataFrame([], SCHEMAS["dup_flags"]).write.parquet(str(tmp_path / folder / "dup_flags.parquet"))
        return str(tmp_path / folder)

    out = str(tmp_path / "store")
    both = deliver("both", [(d, "Accuracy", "t", p, "v", 1.0) for d in (Q1, Q2) for p in (1, 1)])
    again = deliver("again", [(Q2, "Accuracy", "t", p, "v", 1.0) for p in (1, 2, 3)])
    assert [(r[0], r.records, r.refused) for r in sorted(flag_scores.snapshot_manifest(spark, both, out).collect())] == [(Q1, 2, True), (Q2, 2, True)]
    assert [(r[0], r.records, r.refused) for r in flag_scores.snapshot_manifest(spark, again, out).collect()] == [(Q2, 3, False)]
    stored = spark.read.parquet(f"{out}/manifest")
    assert sorted((r.snapshot_date, r.records) for r in stored.collect()) == [(Q1, 2), (Q2, 3)]
