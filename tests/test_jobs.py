"""Stored jobs: reruns replace, merges are idempotent, the stream resumes."""

import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, same_rows, sql_text
from qualitas.plans import registry_jobs
from qualitas.sources import storage
from qualitas.sources.tables import SCHEMAS, read_table
from qualitas.streaming import lab_feed


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_tables_are_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "labs")
    first = _rows(registry_jobs.lab_results_latest(spark, sf001, out))
    second = _rows(registry_jobs.lab_results_latest(spark, sf001, out))
    ok, msg = same_rows(first, second)
    assert ok, msg
    assert len({r[0] for r in first}) == len(first)
    out = str(tmp_path / "patients")
    first = _rows(registry_jobs.patients_latest(spark, sf001, out))
    second = _rows(registry_jobs.patients_latest(spark, sf001, out))
    ok, msg = same_rows(first, second)
    assert ok, msg
    set_aside = spark.read.parquet(f"{out}/set_aside")
    assert set_aside.where(F.col("pnum").isNotNull()).count() == 0


def test_partial_version_is_ignored(spark, sf001, tmp_path):
    table = str(tmp_path / "curated")
    labs = read_table(spark, sf001, "lab_results")
    registry_jobs.lab_results_latest(spark, sf001, table)
    # A stopped merge leaves a version folder without a commit marker.
    labs.limit(3).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/version-000002"
    )
    assert storage.current_version(spark, table).endswith("version-000001")
    again = registry_jobs.lab_results_latest(spark, sf001, table)
    assert again.count() == labs.select("result_id").distinct().count()


def test_stream_resumes_and_updates_late_days(spark, sf001, tmp_path):
    labs = read_table(spark, sf001, "lab_results")
    patients = read_table(spark, sf001, "patients")
    feed, out = tmp_path / "feed", str(tmp_path / "stream")
    # The feed arrives in two files; the second also holds late rows of days already seen.
    early = labs.where(F.col("result_id") % 2 == 0)
    late = labs.where(F.col("result_id") % 2 == 1)
    early.write.parquet(str(feed / "part1"))
    schema = SCHEMAS["lab_results"]
    lab_feed.start_daily_quality(spark, str(feed / "*"), schema, out).awaitTermination()
    after_first = _rows(lab_feed.read_daily(spark, out, patients))
    late.write.parquet(str(feed / "part2"))
    lab_feed.start_daily_quality(spark, str(feed / "*"), schema, out).awaitTermination()
    final = _rows(lab_feed.read_daily(spark, out, patients))
    expected = duckdb_rows(sf001, sql_text("lab_stream_daily_quality"), ["lab_results", "patients"])
    ok, msg = same_rows(final, expected)
    assert ok, msg
    assert sum(r[1] for r in after_first) < sum(r[1] for r in final)
    # A third run with nothing new changes nothing.
    lab_feed.start_daily_quality(spark, str(feed / "*"), schema, out).awaitTermination()
    ok, msg = same_rows(_rows(lab_feed.read_daily(spark, out, patients)), expected)
    assert ok, msg
    # Patients who are registered later match the messages that came before.
    everyone = labs.select("pnum").distinct()
    unmatched = sum(r["unmatched"] for r in lab_feed.read_daily(spark, out, everyone).collect())
    assert unmatched == labs.where("pnum is null or pnum = 999999999").count() < sum(r[5] for r in final)


def test_approximate_entity_counts(spark, sf001):
    from qualitas.plans import flag_scores

    approx = {(r[0], r[1], r[2]): r[3] for r in flag_scores.approx_distinct_entities(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT snapshot_date, 'Uniqueness', table_name, count(DISTINCT pnum) FROM '{sf001}/dup_flags.parquet' GROUP BY ALL
        UNION ALL
        SELECT snapshot_date, dimension, table_name, count(DISTINCT pnum) FROM '{sf001}/cell_flags.parquet' GROUP BY ALL
    """).fetchall()
    assert len(exact) == len(approx)
    for d, dim, t, n in exact:
        got = approx[(d, dim, t)]
        if n < 100:
            assert got == n
        else:
            assert abs(got - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_error(spark, sf001):
    from qualitas.plans import registry_jobs as jobs

    got = {r[0]: r for r in jobs.approx_lab_value_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    values = con.execute(f"""
        SELECT test_code, list(CAST(value_text AS DOUBLE)) FROM '{sf001}/lab_results.parquet'
        WHERE regexp_full_match(value_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        GROUP BY test_code
    """).fetchall()
    assert set(got) == {t for t, _ in values}
    for test, vals in values:
        n = len(vals)
        row = got[test]
        assert row[1] == n
        for q, v in zip((0.05, 0.5, 0.95), row[2:]):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= q * n + 0.01 * n + 1
            assert at_or_below >= q * n - 0.01 * n - 1


def test_foreign_folder_is_refused(spark, sf001, tmp_path):
    foreign = tmp_path / "someone_elses"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("kept")
    with pytest.raises(ValueError):
        registry_jobs.lab_results_latest(spark, sf001, str(foreign))
    assert (foreign / "notes.txt").read_text() == "kept"
