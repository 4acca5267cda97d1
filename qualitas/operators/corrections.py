"""Failing values of raw extracts, listed for the sites that can correct them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import dictionary as D


def enrolling_sites(patients: DataFrame, key: str = "pnum") -> DataFrame:
    """(key, site_code): the site of each patient's row with the latest ``updated_at``.

    Of rows equally late the smallest site code counts, a missing one only if
    all of them lack it.  Rows without a time come before all others.
    """
    site = F.col("site_code")
    age = F.coalesce(-F.unix_micros(F.col("updated_at").cast("timestamp")), F.lit(2**63 - 1))
    first = F.min(F.struct(age.alias("age"), site.isNull().alias("missing"), site.alias("site_code")))
    per_patient = patients.where(F.col(key).isNotNull()).groupBy(key).agg(first.alias("row"))
    return per_patient.select(key, "row.site_code")


def failing_values(table_name: str, df: DataFrame, rules: Sequence[D.Rule], key: str = "pnum") -> DataFrame | None:
    """One row per patient, variable and dimension with failing cells in a table; None without checks.

    ``failing_rows`` counts the patient's rows whose cell fails, repeats
    included.  ``example_value`` is the smallest failing value as text, NULL if
    all of them are missing.  Rows without a patient are left out.
    """
    checks = D.table_checks(df, D.rules_for(rules, table_name, df))
    if not checks:
        return None
    failures = F.array(*[
        F.when(
            ~F.coalesce(c.passes, F.lit(False)),
            F.struct(
                F.lit(c.rule.variable).alias("variable"),
                F.lit(c.dimension).alias("dimension"),
                F.col(f"`{c.rule.variable}`").cast("string").alias("value"),
            ),
        )
        for c in checks
    ])
    cells = df.where(F.col(key).isNotNull()).select(key, F.explode(F.array_compact(failures)).alias("cell"))
    return cells.groupBy(key, F.lit(table_name).alias("table_name"), "cell.variable", "cell.dimension").agg(
        F.count(F.lit(1)).alias("failing_rows"), F.min("cell.value").alias("example_value")
    )


def correction_lists(tables: Mapping[str, DataFrame], rules: Sequence[D.Rule], patients: DataFrame, key: str = "pnum") -> DataFrame:
    """The failing values of all tables with the site that enrolled the patient.

    Patients that the registry does not know belong to no site and are left out.
    """
    parts = [part for name, df in tables.items() if (part := failing_values(name, df, rules, key)) is not None]
    if not parts:
        raise ValueError("no rule applies to any of the tables")
    failures = parts[0]
    for part in parts[1:]:
        failures = failures.unionByName(part)
    return failures.join(enrolling_sites(patients, key), key).select(
        "site_code", key, "table_name", "variable", "dimension", "failing_rows", "example_value"
    )
