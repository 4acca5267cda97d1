"""Small hand-worked cases: reruns, shuffled input, empty tables and untyped rules."""

import datetime
import math
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.functions import checks
from qualitas.operators import cells, profile
from qualitas.operators.duplicates import flag_duplicates
from qualitas.operators.patients import present
from qualitas.plans import registry_jobs
from qualitas.sources import storage


def test_rewritten_table_keeps_no_old_partition(spark, tmp_path):
    rows = spark.createDataFrame([(1, "clean"), (2, "held")], "id int, state string")
    storage.write_table_partitioned(rows, str(tmp_path / "t"), ["state"])
    storage.write_table_partitioned(rows.where("id = 1"), str(tmp_path / "t"), ["state"])
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1


def test_one_row_per_identifier_stays_unflagged_after_a_shuffle(spark):
    rows = spark.range(30_000).select((F.col("id") % 12_000).alias("key"), (F.col("id") % 7).cast("string").alias("value"))
    flagged = flag_duplicates(rows.repartition(13), ["key"])
    assert flagged.count() == 30_000
    assert flagged.where("NOT is_duplicate").groupBy("key").count().where("count = 1").count() == 12_000


def test_variables_of_a_table_without_keys_count(spark):
    day = datetime.date(2025, 1, 1)
    rows = [(day, "Validity", "a", 1, 1, "x", 1.0), (day, "Validity", "b", None, 1, "y", 0.0)]
    names = "snapshot_date date, dimension string, table_name string, pnum long, record_no long, variable string, flag double"
    flags = spark.createDataFrame(rows, names)
    overall = cells.validity_overall(cells.validity_by_entity(flags), cell_flags=flags).first()
    assert (overall.n_entities, overall.n_variables, overall.passed_lower) == (1, 2, 2)
    assert cells.entity_matrix(flags).count() == 2


def test_profile_of_an_empty_table(spark):
    got = profile.column_profile("t", spark.createDataFrame([], "a int, b string")).collect()
    assert sorted((r.column_name, r.rows, r.distinct_values) for r in got) == [("a", 0, 0), ("b", 0, 0)]


def test_profile_groups_the_values_of_one_column_at_a_time(spark, tmp_path, capsys):
    made = [(0.0, "x"), (-0.0, " "), (math.nan, "x "), (None, None)]
    spark.createDataFrame(made, "a double, b string").write.parquet(f"{tmp_path}/t")
    got = profile.column_profile("t", spark.read.parquet(f"{tmp_path}/t"))
    capsys.readouterr()
    got.explain()
    assert sorted(re.findall("ReadSchema: struct<(.*?)>", capsys.readouterr().out)) == ["a:double", "b:string"]
    assert sorted(tuple(r) for r in got.collect()) == [("t", "a", 4, 2, 0, 1, None, None), ("t", "b", 4, 1, 1, 3, 1, 2)]


def test_untyped_date_rule(spark):
    rows = spark.createDataFrame([("2020-05-05",), ("1900-01-01",), ("soon",)], "d string")
    rule = checks.range_sql("d", T.StringType(), None, "1950-01-01", None)
    assert [r[0] for r in rows.select(F.expr(rule)).collect()] == [True, False, True]


def test_white_space_is_no_name(spark):
    rows = spark.createDataFrame([("\t",), ("\u00a0\n",), ("x",), (None,)], "n string")
    assert [r[0] for r in rows.select(present(F.col("n"))).collect()] == [False, False, True, False]


def test_patients_of_two_deliveries(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/patients.parquet").where("pnum is not null").limit(1).drop("pnum", "updated_at")

    def deliver(name, registrations):
        keys = spark.createDataFrame(registrations, "pnum long, updated_at timestamp_ntz")
        rows.crossJoin(keys).write.mode("overwrite").parquet(f"{tmp_path}/{name}/patients.parquet")
        result = registry_jobs.patients_latest(spark, f"{tmp_path}/{name}", f"{tmp_path}/out")
        return {(r.pnum, r.updated_at.year, r.source_rows) for r in result.collect()}

    old, new = datetime.datetime(2020, 1, 1), datetime.datetime(2024, 1, 1)
    assert deliver("one", [(1, old), (1, old), (2, new), (None, old)]) == {(1, 2020, 2), (2, 2024, 1)}
    both = {(1, 2024, 3), (2, 2024, 2)}
    second = [(1, new), (2, old), (None, new), (None, new)]
    assert deliver("two", second) == both
    assert deliver("two", second) == both
    assert spark.read.parquet(f"{tmp_path}/out/set_aside").count() == 3
    assert deliver("one", [(2, old), (2, old)]) == {(1, 2024, 3), (2, 2024, 3)}
    assert deliver("three", [(3, new), (4, old)]) == {(1, 2024, 3), (2, 2024, 3), (3, 2024, 1), (4, 2020, 1)}
    assert deliver("three", [(4, new)]) == {(1, 2024, 3), (2, 2024, 3), (3, 2024, 1), (4, 2024, 1)}
