"""Wide flag tables to the long flag form the scoring operators read.

Flag sets are often delivered as one wide table per source table: the entity
key plus one 0/1 column per variable (or ``is_duplicate`` for uniqueness).
These helpers stack such a set into the long form

    dup flags:  (snapshot_date, table_name, <key>, record_no, is_duplicate)
    cell flags: (snapshot_date, dimension, table_name, <key>, record_no, variable, flag)

so one set of operators scores any number of tables in one job.  Each wide
row becomes one record; ``unpivot`` keeps NULL flags, which stay blank.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from qualitas.sources.tables import require_flag_schema

# Upper bound on the (table, variable) pairs read to the driver to pivot.


def _check_tables(tables: Mapping[str, DataFrame]) -> None:
    if not tables:
        raise ValueError("no flag tables given")


def dup_flags_from_tables(
    tables: Mapping[str, DataFrame],
    key: str = "pnum",
    snapshot_date: datetime.date | None = None,
) -> DataFrame:
    """Stack per-table duplicate flags (key plus ``is_duplicate``) into one table."""
    _check_tables(tables)
    parts = []
    for name, df in tables.items():
        require_flag_schema(df, key, ["is_duplicate"])
        parts.append(
            df.select(
                F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                F.lit(name).alias("table_name"),
                F.col(key).alias(key),
                F.monotonically_increasing_id().alias("record_no"),
                F.col("is_duplicate").cast("boolean").alias("is_duplicate"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def variables_of(df: DataFrame, key: str) -> list[str]:
    """A wide flag table's variables: every column but the key, in column order."""
    return [c for c in df.columns if c != key]


def cell_flags_from_tables(
    tables: Mapping[str, DataFrame],
    dimension: str,
    key: str = "pnum",
    snapshot_date: datetime.date | None = None,
) -> DataFrame:
    """Stack per-table wide 0/1 flags of one dimension into long cell flags.

    Every column but the key is a variable, so the same column name in two
    tables makes two variables.  Flags must be numeric or boolean.
    """
    _check_tables(tables)
    parts = []
    for name, df in tables.items():
        variables = variables_of(df, key)
        require_flag_schema(df, key, variables)
        for v in variables:
            if not isinstance(df.schema[v].dataType, (NumericType, BooleanType)):
                raise ValueError(f"{name}.{v} is not a numeric or boolean flag")
        base = df.select(
            F.col(key).alias(key),
            F.monotonically_increasing_id().alias("record_no"),
            *[F.col(f"`{v}`").cast("double").alias(v) for v in variables],
        )
        if variables:
            long = base.unpivot([key, "record_no"], variables, "variable", "flag")
        else:
            long = base.select(key, "record_no", F.lit(None).cast("string").alias("variable"), F.lit(None).cast("double").alias("flag")).where(F.lit(False))
        parts.append(
            long.select(
                F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                F.lit(dimension).alias("dimension"),
                F.lit(name).alias("table_name"),
                key,
                "record_no",
                "variable",
                "flag",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def variable_positions(
    flag_sets: Mapping[str, Mapping[str, DataFrame]],
    spark,
    key: str = "pnum",
    table: str | None = None,
) -> DataFrame:
    """Scored variables of wide flag tables, in column order, from schemas alone.

    ``flag_sets`` maps a dimension to its tables.  The key and
    ``is_duplicate`` are not variables, so uniqueness lists none.  No data is
    read: the list comes from the DataFrame schemas.
    """
    rows = [
        (dim, name, position, column)
        for dim, tables in flag_sets.items()
        for name, df in tables.items()
        if table is None or name == table
        for position, column in enumerate(c for c in variables_of(df, key) if c != "is_duplicate")
    ]
    return spark.createDataFrame(rows, "dimension string, table_name string, position int, variable string")


def wide_tables(cell_flags: DataFrame, key: str = "pnum") -> dict[str, DataFrame]:
    """Long cell flags of one snapshot and dimension back to wide tables.

    One row per record with one flag column per variable.  The variable list
    of each table is schema-sized, so it is read once and passed to ``pivot``.
    """
    pairs = cell_flags.select("table_name", "variable").distinct().collect()
    by_table: dict[str, list[str]] = {}
    for r in pairs:
        by_table.setdefault(r["table_name"], []).append(r["variable"])
    out = {}
    for name, variables in sorted(by_table.items()):
        rows = cell_flags.where(F.col("table_name") == F.lit(name))
        out[name] = (
            rows.groupBy(key, "record_no").pivot("variable", sorted(variables)).agg(F.first("flag")).drop("record_no")
        )
    return out
