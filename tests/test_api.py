"""Flag makers, dictionary application and snapshot loading on small tables."""

import datetime

from qualitas.operators import dictionary as D
from qualitas.operators.flags import cell_flags_from_tables
from qualitas.operators import cells
from qualitas.sources.snapshots import load_snapshot, write_report


def test_flag_makers(spark):
    # Made-up registrations with blanks and misspellings.
    df = spark.createDataFrame(
        [(1, "F", "2020-01-31", "45"), (2, " ", "2020-02-30", "x"), (3, None, None, "130")],
        "pnum bigint, sex string, born string, age string",
    )
    pop = {r["pnum"]: r["sex"] for r in D.flag_populated(df, "pnum", ["sex"]).collect()}
    assert pop == {1: 1, 2: 0, 3: 0}
    typ = {r["pnum"]: (r["born"], r["age"]) for r in D.flag_type(df, "pnum", {"born": "date", "age": "numeric"}).collect()}
    assert typ == {1: (1, 1), 2: (0, 0), 3: (1, 1)}
    dd = {r["pnum"]: r["sex"] for r in D.flag_allowed_values(df, "pnum", {"sex": ["F", "M"]}).collect()}
    assert dd == {1: 1, 2: 1, 3: 1}
    rng = {r["pnum"]: r["age"] for r in D.flag_range(df, "pnum", {"age": ("0", "110")}, {"age": "numeric"}).collect()}
    assert rng == {1: 1, 2: 1, 3: 0}


def test_apply_dictionary_feeds_scoring(spark, sf001):
    from qualitas.sources.tables import read_raw, read_table

    tables = read_raw(spark, sf001)
    rules = D.load_rules(read_table(spark, sf001, "data_dictionary"))
    flags = D.apply_dictionary(tables, "pnum", rules)
    assert set(flags) == {"Completeness", "Validity", "Accuracy"}
    # Wide flags of one table stack into long form and score like delivered flags.
    wide = flags["Completeness"]["patients"]
    long = cell_flags_from_tables({"patients": wide}, "Completeness", "pnum")
    table = cells.completeness_by_table(long).collect()[0]
    assert table["total_cells"] == tables["patients"].count() * (len(wide.columns) - 1)
    assert "pnum" not in wide.columns[1:]


def test_load_snapshot_and_write_report(spark, sf001, tmp_path):
    day = datetime.date(2024, 9, 30)
    snap = load_snapshot(spark, sf001, day, "Validity")
    assert {r[0] for r in snap.select("snapshot_date").distinct().collect()} == {day}
    assert {r[0] for r in snap.select("dimension").distinct().collect()} == {"Validity"}
    uniq = load_snapshot(spark, sf001, day, "Uniqueness")
    assert uniq.count() > 0
    paths = write_report({"counts": snap.groupBy("snapshot_date").count()}, str(tmp_path))
    assert spark.read.parquet(paths["counts"]).count() == 1
