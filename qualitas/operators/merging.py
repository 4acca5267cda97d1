"""One id per person across all extracts, from a map of replaced ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLACED, KEPT = "replaced", "kept"


def with_kept_ids(df: DataFrame, ids: DataFrame, key: str = "pnum") -> DataFrame:
    """``df`` with every id that ``ids`` (replaced, kept) lists replaced; all others stay, NULL included."""
    columns = [F.coalesce(KEPT, key).alias(key) if c == key else F.col(f"`{c}`") for c in df.columns]
    return df.join(ids, F.col(key) == F.col(REPLACED), "left").select(*columns)


def without_copies(df: DataFrame) -> DataFrame:
    """One of each set of rows that are equal in every column."""
    return df.dropDuplicates()


def merge_report(name: str, before: DataFrame, after: DataFrame, ids: DataFrame, identifiers: list[str], key: str = "pnum") -> DataFrame:
    """What replacing ids changed in one table.

    ``clashing_identifiers`` counts the identifiers (the combined columns ``identifiers``) that more
    than one of the rows left over holds: records of two registrations that people have to sort out.
    """
    replaced = ids.select(F.col(REPLACED), F.lit(1).alias("changes"))
    rows = before.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(replaced, F.col(key) == F.col(REPLACED), "left")
    old = rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("n") * F.col("changes")), F.lit(0)).alias("rekeyed_rows"),
        F.count(key).alias("patients_before"),
    )
    new = after.agg(F.count(F.lit(1)).alias("merged_rows"), F.count_distinct(key).alias("patients_after"))
    held = after.groupBy(*identifiers).count() if identifiers else after.limit(0).select(F.lit(0).alias("count"))
    clashes = held.agg(F.count_if(F.col("count") > 1).alias("clashing_identifiers"))
    # Three tables of one row each.
    named = [t.withColumn("table_name", F.lit(name)) for t in (old, new, clashes)]
    return named[0].join(named[1], "table_name").join(named[2], "table_name").select(
        "table_name", "rows", "rekeyed_rows", "merged_rows", "patients_before", "patients_after", "clashing_identifiers"
    )
