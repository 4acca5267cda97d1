"""Jobs over the lab feed and the patient registrations."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.checks import date_text
from qualitas.operators import labs, matching, merging, patients
from qualitas.sources import storage
from qualitas.sources.tables import SCHEMAS, read_raw, read_table
from qualitas.streaming import lab_feed

KEY = "pnum"


def lab_orphan_results(spark: SparkSession, root: str) -> DataFrame:
    """Lab messages with no registered patient, by site and reason."""
    return labs.orphan_results(read_table(spark, root, "lab_results"), read_table(spark, root, "patients"), KEY)


def lab_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Messages received more than 72 hours after collection, per test and month."""
    return labs.late_arrivals(read_table(spark, root, "lab_results"))


def lab_value_out_of_reference(spark: SparkSession, root: str) -> DataFrame:
    """Numeric values outside the reference interval sent with them, per test."""
    return labs.out_of_reference(read_table(spark, root, "lab_results"))


def lab_corrections_summary(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent and corrected results per laboratory site."""
    return labs.corrections_summary(read_table(spark, root, "lab_results"))


def approx_lab_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of numeric values per test."""
    return labs.value_quantiles(read_table(spark, root, "lab_results"))


def lab_results_latest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert lab messages into the curated latest-result table and return it.

    The curated table lives under the session's shared folder; merging the
    same feed again leaves its content unchanged.
    """
    incoming = read_table(spark, root, "lab_results")
    target = storage.claim(spark, out_dir or storage.job_dir(spark, "lab_results_latest", root))
    return storage.merge_versioned(spark, incoming, target, labs.latest_results)


def patients_latest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert registrations into the current-patient table by patient id.

    Each source folder is one delivery.  Loading it again extends it: patients that
    it no longer holds stay, with the number of source rows they last had there.
    Rows without a patient id are set aside for review and can't be told apart, so
    loading a delivery again replaces those of its own and keeps those of all others.
    """
    extract = read_table(spark, root, "patients")
    target = storage.claim(spark, out_dir or storage.job_dir(spark, "patients_latest", root))
    delivery = f"from-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"
    storage.write_table(extract.where(F.col(KEY).isNull()), f"{target}/set_aside/delivery={delivery}")
    incoming = patients.latest_registrations(extract, KEY)
    order = [F.col("updated_at")]
    current = storage.merge_versioned(
        spark, incoming, f"{target}/current", lambda df: labs.latest_versions(df, KEY, order)
    )
    # Counts of each load are kept under the number of the version it led to; the last load with a patient counts.
    load = storage.current_version(spark, f"{target}/current").rpartition("-")[2]
    storage.write_table(incoming.select(KEY, F.col("source_rows").alias("n")), f"{target}/source_rows/delivery={delivery}-{load}")
    source = F.substring("delivery", 1, len(delivery)).alias("source")
    last = spark.read.parquet(f"{target}/source_rows").groupBy(KEY, source).agg(F.max_by("n", "delivery").alias("n"))
    totals = last.groupBy(KEY).agg(F.sum("n").alias("total"))
    joined = current.join(totals, KEY, "left").withColumn("source_rows", F.coalesce("total", "source_rows"))
    return joined.select(*current.columns)


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids that belong to one person by equal names and birth date."""
    return patients.identity_clusters(read_table(spark, root, "patients"), KEY)


def merge_duplicate_patients(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Give everyone registered more than once a single id in all raw extracts; report what changed.

    The merged extracts and the map of replaced ids (``replaced``, ``kept``) are published together
    as one version in ``out_dir``, so that no reader finds some extracts merged and others not.
    """
    out = storage.claim(spark, out_dir or storage.job_dir(spark, "merge_duplicate_patients", root))
    raw = read_raw(spark, root)
    clusters = patients.identity_clusters(raw["patients"], KEY)
    ids = clusters.where(F.col(KEY) != F.col("cluster_id")).select(
        F.col(KEY).alias(merging.REPLACED), F.col("cluster_id").alias(merging.KEPT)
    ).checkpoint()
    merged = {name: merging.without_copies(merging.with_kept_ids(df, ids, KEY)) for name, df in raw.items()}
    version = storage.publish_together(spark, merged | {"replaced_ids": ids}, out)

    marked = read_table(spark, root, "data_dictionary").where("is_identifier").select("table_name", "variable").distinct().collect()
    reports = []
    for name, before in raw.items():
        after = spark.read.schema(before.schema).parquet(f"{version}/{name}")
        identifiers = [r["variable"] for r in marked if r["table_name"] == name and r["variable"] in before.columns]
        reports.append(merging.merge_report(name, before, after, ids, identifiers, KEY))
    return reduce(DataFrame.unionByName, reports)


def lab_site_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Laboratories whose values for a test are distributed unlike all others': wrong units or calibration."""
    return labs.site_disagreement(read_table(spark, root, "lab_results"))


def patient_match_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn how far one person's registrations differ; score candidate id pairs."""
    return matching.match_model(read_table(spark, root, "patients"), KEY)


def date_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Cross-table date checks: diagnosis before birth or after death, treatment end before start."""
    registry = read_table(spark, root, "patients")
    diagnoses = read_table(spark, root, "diagnoses")
    treatments = read_table(spark, root, "treatments")

    def valid(name: str):
        return F.when(date_text(F.col(name)), F.to_date(F.col(name), "yyyy-MM-dd"))

    life = registry.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max(valid("birth_date")).alias("birth"), F.min(valid("death_date")).alias("death")
    )
    dated = diagnoses.select(KEY, valid("diagnosis_date").alias("d")).where(F.col("d").isNotNull())
    per_diag = dated.join(life, KEY)
    before_birth = per_diag.agg(
        F.lit("diagnosis_before_birth").alias("rule"),
        F.count_if(F.col("birth").isNotNull()).alias("checked_rows"),
        F.count_if(F.col("d") < F.col("birth")).alias("violating_rows"),
    )
    after_death = per_diag.agg(
        F.lit("diagnosis_after_death").alias("rule"),
        F.count_if(F.col("death").isNotNull()).alias("checked_rows"),
        F.count_if(F.col("d") > F.col("death")).alias("violating_rows"),
    )
    spans = treatments.select(valid("start_date").alias("s"), valid("end_date").alias("e"))
    end_first = spans.agg(
        F.lit("treatment_end_before_start").alias("rule"),
        F.count_if(F.col("s").isNotNull() & F.col("e").isNotNull()).alias("checked_rows"),
        F.count_if(F.col("e") < F.col("s")).alias("violating_rows"),
    )
    out = before_birth.unionByName(after_death).unionByName(end_first)
    return out.select(
        "rule",
        F.col("checked_rows").cast("bigint").alias("checked_rows"),
        F.col("violating_rows").cast("bigint").alias("violating_rows"),
    )


def feed_glob(root: str, name: str) -> str:
    """A glob naming one table's file or folder, as a streaming source path.

    The file source watches a folder; a glob over the table's own name keeps
    the stream to that table while new files matching it are picked up.
    """
    return f"{root.rstrip('/')}/{name}.parquet*"


def lab_stream_daily_quality(
    spark: SparkSession, root: str, out_dir: str | None = None, feed: str | None = None
) -> DataFrame:
    """Run the lab feed stream to the end of the available data; return daily counts.

    The stream's checkpoint and outputs live in ``out_dir`` (by default under
    the session's shared folder), so a second run resumes where the first
    stopped.  ``feed`` names another folder of lab messages to watch.
    """
    out_dir = storage.claim(spark, out_dir or storage.job_dir(spark, "lab_stream_daily_quality", root))
    registered = read_table(spark, root, "patients")
    query = lab_feed.start_daily_quality(
        spark, feed or feed_glob(root, "lab_results"), SCHEMAS["lab_results"], out_dir
    )
    query.awaitTermination()
    return lab_feed.read_daily(spark, out_dir, registered)
