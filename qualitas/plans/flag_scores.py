"""Jobs over delivered flag snapshots (``dup_flags``, ``cell_flags``).

Each function takes a SparkSession and the folder holding the tables and
returns one DataFrame.  Most are lazy: nothing runs until the caller acts on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.operators import cells, deliveries, failures, results, uniqueness
from qualitas.sources import storage
from qualitas.sources.snapshots import write_report
from qualitas.sources.tables import read_table

KEY = "pnum"


def _dup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dup_flags")


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_flags")


# ------------------------------------------------------------------ uniqueness


def record_uniqueness_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of records not flagged duplicate, per snapshot and table."""
    return uniqueness.record_uniqueness_by_table(_dup(spark, root))


def record_uniqueness_overall(spark: SparkSession, root: str) -> DataFrame:
    """Dataset record uniqueness per snapshot: summed counts, not a mean of scores."""
    return uniqueness.record_uniqueness_overall(uniqueness.record_uniqueness_by_table(_dup(spark, root)))


def duplicated_entities_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Patients with at least one duplicate-flagged record in a table."""
    return uniqueness.duplicated_entities_by_table(_dup(spark, root), KEY)


def entity_uniqueness_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of a table's patients without a duplicate-flagged record."""
    return uniqueness.entity_uniqueness_by_table(_dup(spark, root), KEY)


def duplicated_entities(spark: SparkSession, root: str) -> DataFrame:
    """Patients flagged duplicate in any table of a snapshot."""
    return uniqueness.duplicated_entities(_dup(spark, root), KEY)


def entity_uniqueness_overall(spark: SparkSession, root: str) -> DataFrame:
    """Dataset patient uniqueness, largest-table and union populations."""
    return uniqueness.entity_uniqueness_overall(_dup(spark, root), KEY)


def duplicate_entity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Patients that became, stayed or stopped being duplicates between snapshots."""
    return uniqueness.duplicate_entity_changes(_dup(spark, root), KEY)


def suspect_duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate flags that cannot be right: lone records flagged, no first copy."""
    return uniqueness.suspect_duplicate_flags(_dup(spark, root), KEY)


# ------------------------------------------------- completeness, validity, accuracy


def completeness_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of filled completeness cells per snapshot and table."""
    return cells.completeness_by_table(_cells(spark, root))


def completeness_overall(spark: SparkSession, root: str) -> DataFrame:
    """Filled share of the patient-by-variable grid; absent patients fail."""
    return cells.completeness_overall(_cells(spark, root), KEY)


def accuracy_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of accurate cells per snapshot and table; blanks fail."""
    return cells.accuracy_by_table(_cells(spark, root))


def accuracy_overall(spark: SparkSession, root: str) -> DataFrame:
    """Accurate share of the patient-by-variable grid; blank and absent cells pass."""
    return cells.accuracy_overall(_cells(spark, root), KEY)


def validity_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Record-level validity rolled up to patients, at both bounds."""
    return cells.validity_by_entity(_cells(spark, root), KEY).select(
        "snapshot_date", "table_name", KEY, "variable",
        F.col("lower").cast("int").alias("lower"), F.col("upper").cast("int").alias("upper"),
    )


def validity_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid patient-variable cells per table, at both bounds."""
    flags = _cells(spark, root)
    return cells.validity_by_table(flags, cells.validity_by_entity(flags, KEY), KEY)


def validity_overall(spark: SparkSession, root: str) -> DataFrame:
    """Valid share of the patient-by-variable grid; absent patients pass."""
    flags = _cells(spark, root)
    return cells.validity_overall(cells.validity_by_entity(flags, KEY), KEY, flags)


def entity_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The filled patient-by-variable grid of each dimension, in long form."""
    return cells.entity_matrix(_cells(spark, root), KEY)


def variable_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Variables scored per snapshot, dimension and table."""
    return cells.variable_catalog(_cells(spark, root))


def variable_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each variable scored on its own, to find the fields that pull scores down."""
    return cells.variable_scores(_cells(spark, root), KEY)


def worst_variables(spark: SparkSession, root: str) -> DataFrame:
    """The ten lowest-scoring variables per snapshot and dimension."""
    return results.worst_variables(cells.variable_scores(_cells(spark, root), KEY))


# -------------------------------------------------------------------- reports


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Table and overall scores of all four dimensions per snapshot."""
    return results.scorecard(results.scored_table(_dup(spark, root), _cells(spark, root), KEY))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Patients, tables and variables behind each score, with provenance labels."""
    return results.dataset_summary(
        _dup(spark, root), _cells(spark, root), read_table(spark, root, "snapshot_sources"), KEY
    )


def table_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Passing and failing share of each table score, for bar charts."""
    return results.table_status_breakdown(scorecard(spark, root))


def overall_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Qualified and Non-qualified share of each overall score, for donuts."""
    return results.overall_status_breakdown(scorecard(spark, root))


def score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every score with its change since the previous snapshot."""
    return results.score_trend(scorecard(spark, root))


def entity_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and patient, failures in each dimension."""
    return results.entity_failure_profile(_dup(spark, root), _cells(spark, root), KEY)


def worst_entities(spark: SparkSession, root: str) -> DataFrame:
    """The hundred patients with the most failures per snapshot."""
    return results.worst_entities(results.entity_failure_profile(_dup(spark, root), _cells(spark, root), KEY), KEY)


def entity_coverage_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of a dimension's patients that each table covers."""
    return results.entity_coverage_by_table(_dup(spark, root), _cells(spark, root), KEY)


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based patient counts per snapshot, dimension and table."""
    return results.approx_distinct_entities(_dup(spark, root), _cells(spark, root), KEY)


def snapshot_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Size, variables, key gaps, repeated keys and odd flags of each flag table.

    The manifest is stored by ``snapshot_date``, so that a refusal can be explained later.  Checking
    a snapshot again replaces its own rows only.  Returns the stored rows of the snapshots in ``root``.
    """
    out = storage.claim(spark, out_dir or storage.job_dir(spark, "snapshot_manifest", root))
    manifest = results.snapshot_manifest(_dup(spark, root), _cells(spark, root), KEY)
    path = write_report({"manifest": manifest}, out)["manifest"]
    checked = _dup(spark, root).select("snapshot_date").union(_cells(spark, root).select("snapshot_date")).distinct()
    stored = spark.read.schema(manifest.schema).parquet(path).select(*manifest.columns)
    return stored.join(checked, "snapshot_date", "left_semi")


# ------------------------------------------------------------------ what failures have in common


def joint_failures(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of variables that fail for the same patients, which points to one shared cause."""
    return failures.joint_failures(_cells(spark, root), KEY)


def failure_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """How many failing cells were fixed, persist or are new since the previous snapshot."""
    return failures.failure_follow_up(_cells(spark, root), KEY)


# ------------------------------------------------------------------ deliveries


def snapshot_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Tables and variables that a snapshot lacks, or holds beyond what was declared."""
    return deliveries.delivery_check(read_table(spark, root, "snapshot_tables"), _dup(spark, root), _cells(spark, root))


def declared_scope_scores(spark: SparkSession, root: str) -> DataFrame:
    """Overall scores that also count the variables of empty and undelivered tables."""
    return deliveries.declared_scope_scores(read_table(spark, root, "snapshot_tables"), _cells(spark, root), KEY)


def snapshot_staleness(spark: SparkSession, root: str) -> DataFrame:
    """How far each scored snapshot lags behind the registry and the lab feed."""
    registry, labs = read_table(spark, root, "patients"), read_table(spark, root, "lab_results")
    return deliveries.staleness(_dup(spark, root), _cells(spark, root), registry, labs, KEY)
