"""Jobs over the raw extracts checked against the data dictionary.

The raw extracts (``patients``, ``diagnoses``, ``treatments``,
``lab_results``) repeat patients on many rows, so uniqueness is scored on the
dictionary's identifier, validity is rolled up per patient, and completeness
and accuracy are scored per table only (the entity grid is undefined when keys
repeat).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.checks import percent
from qualitas.operators import dictionary as D
from qualitas.operators import profile
from qualitas.operators.duplicates import flag_duplicates
from qualitas.operators.suggestions import suggest_rules
from qualitas.sources import storage
from qualitas.sources.tables import read_raw, read_table

KEY = "pnum"
COUNT_COLUMNS = ["table_name", "variable", "rows", "passed", "failed"]
KINDS = {"Completeness": ["populated"], "Validity": ["type", "dropdown"], "Accuracy": ["range"]}


def _inputs(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], list[D.Rule]]:
    tables = read_raw(spark, root)
    rules = D.load_rules(read_table(spark, root, "data_dictionary"))
    return tables, rules


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- check counts


def populated_check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filled cells per required column of the raw extracts."""
    tables, rules = _inputs(spark, root)
    return D.check_counts(tables, rules, ["populated"]).select(*COUNT_COLUMNS)


def type_check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells matching their declared type (numeric, date, link, boolean, string)."""
    tables, rules = _inputs(spark, root)
    counts = D.check_counts(tables, rules, ["type"])
    return counts.select("table_name", "variable", "data_type", "rows", "passed", "failed")


def allowed_values_check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dropdown cells holding one of their allowed values."""
    tables, rules = _inputs(spark, root)
    return D.check_counts(tables, rules, ["dropdown"]).select(*COUNT_COLUMNS)


def range_check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and dates within their inclusive dictionary bounds."""
    tables, rules = _inputs(spark, root)
    return D.check_counts(tables, rules, ["range"]).select(*COUNT_COLUMNS)


# ---------------------------------------------------------- row-level flags


FLAG_PREFIX = "flag_"


def flag_tables(tables: Mapping[str, DataFrame], rules: list[D.Rule]) -> dict[tuple[str, str], DataFrame]:
    """Wide 0/1 flag tables per (dimension, table), keyed like the source rows.

    Each carries the key and the table's identifier columns under their own
    names, then one ``flag_<variable>`` column per checked variable.
    """
    out = {}
    for name, df in tables.items():
        table_rules = D.rules_for(rules, name, df)
        ids = D.identifier(rules, name, df)
        keep = ([KEY] if KEY in df.columns and KEY not in ids else []) + ids
        for dim in ("Completeness", "Validity", "Accuracy"):
            checks = D.table_checks(df, table_rules, KINDS[dim])
            if checks:
                out[(dim, name)] = df.select(
                    *[F.col(f"`{c}`") for c in keep],
                    *[c.passes.cast("int").alias(FLAG_PREFIX + c.rule.variable) for c in checks],
                )
    return out


def write_flag_tables(flags: Mapping[tuple[str, str], DataFrame], out_dir: str) -> dict[tuple[str, str], str]:
    """Write each flag table to ``<out_dir>/<dimension>/<table>``; return the paths."""
    paths = {(dim, name): f"{out_dir}/{dim.lower()}/{name}" for (dim, name) in flags}
    storage.run_concurrently(
        [lambda df=df, path=paths[k]: storage.write_table(df, path) for k, df in flags.items()]
    )
    return paths


def flag_table_counts(dim: str, name: str, flags: DataFrame) -> DataFrame:
    """Passed and total cells per variable of one wide flag table."""
    checked = [c for c in flags.columns if c.startswith(FLAG_PREFIX)]
    stats = flags.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(f"`{c}`") == 1).alias(f"p{i}") for i, c in enumerate(checked)],
    )
    entries = F.array(*[
        F.struct(F.lit(c[len(FLAG_PREFIX):]).alias("variable"), F.col(f"p{i}").alias("passed"))
        for i, c in enumerate(checked)
    ])
    return stats.select("total", F.explode(entries).alias("e")).select(
        F.lit(dim).alias("dimension"),
        F.lit(name).alias("table_name"),
        F.col("e.variable").alias("variable"),
        F.col("e.passed").cast("bigint").alias("passed"),
        F.col("total").cast("bigint").alias("total"),
    )


def dictionary_flags(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run every dictionary rule, store the row-level flags, count passes per rule.

    The flag tables are written under the session's shared folder and the
    counts are read back from them, so the stored flags and the reported
    counts cannot disagree.
    """
    tables, rules = _inputs(spark, root)
    out_dir = storage.claim(spark, out_dir or storage.job_dir(spark, "dictionary_flags", root))
    flags = flag_tables(tables, rules)
    paths = write_flag_tables(flags, out_dir)
    return union_all([
        flag_table_counts(dim, name, spark.read.schema(flags[(dim, name)].schema).parquet(path))
        for (dim, name), path in paths.items()
    ])


# ----------------------------------------------------------------- profiles


def dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Raw columns without a rule, and rules without a column or table."""
    tables = read_raw(spark, root)
    return profile.dictionary_coverage(spark, tables, read_table(spark, root, "data_dictionary"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, distinct values and lengths of every raw column."""
    return union_all([profile.column_profile(n, df) for n, df in read_raw(spark, root).items()])


def exact_repeat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row repeats per raw extract."""
    return union_all([profile.exact_repeat_rows(n, df) for n, df in read_raw(spark, root).items()])


# ------------------------------------------------------------------- scores


def raw_record_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose dictionary identifier is not an earlier row's, per extract."""
    tables, rules = _inputs(spark, root)
    parts = []
    for name, df in tables.items():
        ids = D.identifier(rules, name, df)
        if not ids:
            continue
        stats = identifier_counts(df, ids)
        parts.append(stats.select(F.lit(name).alias("table_name"), "unique_records", "total_records"))
    per_table = union_all(parts)
    overall = per_table.agg(
        F.lit(None).cast("string").alias("table_name"),
        F.sum("unique_records").alias("unique_records"),
        F.sum("total_records").alias("total_records"),
    )
    out = per_table.unionByName(overall)
    return out.select(
        "table_name",
        F.col("unique_records").cast("bigint").alias("unique_records"),
        F.col("total_records").cast("bigint").alias("total_records"),
        percent(F.col("unique_records"), F.col("total_records")).alias("score"),
    )


def identifier_counts(df: DataFrame, ids: list[str]) -> DataFrame:
    """Distinct identifier tuples and rows of one table, as one row."""
    per_id = df.groupBy(*ids).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.count(F.lit(1)).alias("unique_records"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_records"),
    )


def duplicate_flagged(tables: Mapping[str, DataFrame], rules: list[D.Rule]) -> dict[str, DataFrame]:
    """Each table with ``is_duplicate`` on its identifier, first copy kept."""
    out = {}
    for name, df in tables.items():
        ids = D.identifier(rules, name, df)
        if ids:
            out[name] = flag_duplicates(df, ids, keep="first")
    return out


def raw_entity_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Patients without a duplicated record, per extract and for the dataset."""
    tables, rules = _inputs(spark, root)
    parts, flagged_keys = [], []
    for name, df in duplicate_flagged(tables, rules).items():
        per_key = df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(F.col("is_duplicate").cast("int")).alias("dup"))
        parts.append(
            per_key.agg(
                F.count_if(F.col("dup") == 0).alias("unique_entities"),
                F.count(F.lit(1)).alias("total_entities"),
            ).select(F.lit(name).alias("table_name"), "unique_entities", "total_entities")
        )
        flagged_keys.append(per_key.where(F.col("dup") == 1).select(KEY))
    per_table = union_all(parts)
    # The dataset row: the largest table's entities, less every entity flagged
    # in any table.  Both inputs are single-row aggregates, combined by a union.
    duplicated = union_all(flagged_keys).distinct().agg(F.count(F.lit(1)).alias("dup"))
    largest = per_table.agg(F.max("total_entities").alias("largest"))
    parts_overall = largest.select("largest", F.lit(0).cast("bigint").alias("dup")).unionByName(
        duplicated.select(F.lit(None).cast("bigint").alias("largest"), "dup")
    )
    overall = parts_overall.agg(F.max("largest").alias("largest"), F.sum("dup").alias("dup")).select(
        F.lit(None).cast("string").alias("table_name"),
        (F.col("largest") - F.col("dup")).alias("unique_entities"),
        F.col("largest").alias("total_entities"),
    )
    out = per_table.unionByName(overall)
    return out.select(
        "table_name",
        F.col("unique_entities").cast("bigint").alias("unique_entities"),
        F.col("total_entities").cast("bigint").alias("total_entities"),
        percent(F.col("unique_entities"), F.col("total_entities")).alias("score"),
    )


def _cell_totals(tables, rules, dimension: str) -> DataFrame:
    """Per table: passed cells and rows times checked variables of one dimension."""
    counts = D.check_counts(tables, rules, KINDS[dimension])
    return counts.groupBy("table_name").agg(
        F.sum("passed").cast("bigint").alias("passed"),
        F.sum("rows").cast("bigint").alias("total"),
    ).withColumn("score", percent(F.col("passed"), F.col("total")))


def raw_completeness_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of required raw cells that are filled, per extract."""
    tables, rules = _inputs(spark, root)
    return _cell_totals(tables, rules, "Completeness")


def raw_accuracy_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw cells within their dictionary bounds, per extract."""
    tables, rules = _inputs(spark, root)
    return _cell_totals(tables, rules, "Accuracy")


def _validity_rollups(tables, rules) -> DataFrame:
    parts = []
    for name, df in tables.items():
        chosen = D.table_checks(df, D.rules_for(rules, name, df), KINDS["Validity"])
        if not chosen or KEY not in df.columns:
            continue
        rolled = D.entity_rollup(df, chosen, KEY)
        parts.append(
            rolled.agg(
                F.coalesce(F.sum("lower"), F.lit(0)).alias("passed_lower"),
                F.coalesce(F.sum("upper"), F.lit(0)).alias("passed_upper"),
                (F.count(F.lit(1)) * F.lit(len(chosen))).alias("total"),
            ).select(F.lit(name).alias("table_name"), "passed_lower", "passed_upper", "total")
        )
    return union_all(parts)


def raw_validity_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid patient-variable cells per extract, at both roll-up bounds."""
    tables, rules = _inputs(spark, root)
    out = _validity_rollups(tables, rules)
    return out.select(
        "table_name",
        F.col("passed_lower").cast("bigint").alias("passed_lower"),
        F.col("passed_upper").cast("bigint").alias("passed_upper"),
        F.col("total").cast("bigint").alias("total"),
        percent(F.col("passed_lower"), F.col("total")).alias("score_lower"),
        percent(F.col("passed_upper"), F.col("total")).alias("score_upper"),
    )


def raw_validity_overall(spark: SparkSession, root: str) -> DataFrame:
    """Dataset validity of the raw extracts over the patient-by-variable grid.

    Each patient's rows are rolled up per variable (lower: all rows valid,
    upper: any row valid); a patient with no row in a table passes that
    table's variables, as in the overall validity of delivered flags.  The
    grid is counted, not built: per table only key counts and sums travel.
    """
    tables, rules = _inputs(spark, root)
    per_table, keys = [], []
    for name, df in tables.items():
        chosen = D.table_checks(df, D.rules_for(rules, name, df), KINDS["Validity"])
        if KEY not in df.columns:
            continue
        keys.append(df.where(F.col(KEY).isNotNull()).select(KEY))
        if not chosen:
            continue
        rolled = D.entity_rollup(df, chosen, KEY)
        per_table.append(
            rolled.agg(
                F.coalesce(F.sum("lower"), F.lit(0)).alias("lower"),
                F.coalesce(F.sum("upper"), F.lit(0)).alias("upper"),
                (F.count(F.lit(1)) * F.lit(len(chosen))).alias("present_cells"),
                F.lit(len(chosen)).alias("variables"),
            )
        )
    sums = union_all(per_table).agg(
        F.sum("lower").alias("lower"),
        F.sum("upper").alias("upper"),
        F.sum("present_cells").alias("present_cells"),
        F.sum("variables").alias("n_variables"),
    )
    entities = union_all(keys).distinct().agg(F.count(F.lit(1)).alias("n_entities"))
    # Two single-row aggregates combined by a union, not a join.
    both = sums.select(
        F.lit(None).cast("bigint").alias("n_entities"), "n_variables", "lower", "upper", "present_cells"
    ).unionByName(
        entities.select(
            "n_entities",
            *[F.lit(None).cast("bigint").alias(c) for c in ("n_variables", "lower", "upper", "present_cells")],
        )
    ).agg(*[F.max(c).alias(c) for c in ("n_entities", "n_variables", "lower", "upper", "present_cells")])
    cells_total = F.col("n_entities") * F.col("n_variables")
    absent = cells_total - F.col("present_cells")
    lower = (F.col("lower") + absent).cast("bigint")
    upper = (F.col("upper") + absent).cast("bigint")
    return both.select(
        F.col("n_entities").cast("bigint").alias("n_entities"),
        F.col("n_variables").cast("bigint").alias("n_variables"),
        lower.alias("passed_lower"),
        upper.alias("passed_upper"),
        percent(lower, cells_total).alias("score_lower"),
        percent(upper, cells_total).alias("score_upper"),
    )


def raw_entity_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, required raw cells and how many of them are missing."""
    tables, rules = _inputs(spark, root)
    parts = []
    for name, df in tables.items():
        if KEY not in df.columns:
            continue
        required = D.table_checks(df, D.rules_for(rules, name, df), ["populated"])
        missing = sum((F.when(c.passes, 0).otherwise(1) for c in required), F.lit(0))
        per_key = df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
            (F.count(F.lit(1)) * F.lit(len(required))).alias("required_cells"),
            F.sum(missing).alias("missing_cells"),
        )
        parts.append(per_key)
    merged = union_all(parts).groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("tables_present"),
        F.sum("required_cells").cast("bigint").alias("required_cells"),
        F.sum("missing_cells").cast("bigint").alias("missing_cells"),
    )
    return merged.withColumn(
        "score", percent(F.col("required_cells") - F.col("missing_cells"), F.col("required_cells"))
    )


def site_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of required registration fields per enrolling site."""
    tables, rules = _inputs(spark, root)
    patients = tables["patients"]
    required = D.table_checks(patients, D.rules_for(rules, "patients", patients), ["populated"])
    passed = sum((F.when(c.passes, 1).otherwise(0) for c in required), F.lit(0))
    per_site = patients.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(passed).alias("passed")
    )
    total = F.col("rows") * F.lit(len(required))
    return per_site.select(
        "site_code",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("passed").cast("bigint").alias("passed"),
        total.cast("bigint").alias("total"),
        percent(F.col("passed"), total).alias("score"),
    )


# ------------------------------------------------------------ lab duplicates


def lab_duplicate_flags_first(spark: SparkSession, root: str) -> DataFrame:
    """Every lab message, flagged when an earlier message has its identifier."""
    tables, rules = _inputs(spark, root)
    labs = tables["lab_results"]
    return flag_duplicates(labs, D.identifier(rules, "lab_results", labs), keep="first")


def lab_duplicate_flags_none(spark: SparkSession, root: str) -> DataFrame:
    """Every lab message, flagged when its identifier occurs more than once."""
    tables, rules = _inputs(spark, root)
    labs = tables["lab_results"]
    return flag_duplicates(labs, D.identifier(rules, "lab_results", labs), keep="none")


def suggest_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """A first draft of dictionary rules for every raw column, from its values."""
    return union_all(storage.run_concurrently([partial(suggest_rules, name, df) for name, df in read_raw(spark, root).items()]))
