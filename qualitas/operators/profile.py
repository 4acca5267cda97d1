"""Profiles of raw tables: per-column statistics, whole-row repeats, rule coverage."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DatetimeType, NumericType, StringType, StructField, StructType

from qualitas.functions import checks as C


def _profile_value(field: StructField) -> tuple[Column, Column]:
    """A column's value (NULL for NULL and NaN), and the length of that value ``v``."""
    c, dtype = F.col(C.quote(field.name)), field.dataType
    no_length = F.lit(None).cast("int")
    if isinstance(dtype, StringType):
        return c, F.char_length("v")
    if isinstance(dtype, ArrayType):
        return c, F.array_size("v")
    if C._is_float(dtype):
        return F.when(~F.isnan(c), c), no_length
    if isinstance(dtype, (NumericType, DatetimeType, BooleanType)):
        return c, no_length
    return c.cast("string"), no_length


def _profile_of_column(name: str, df: DataFrame, field: StructField) -> DataFrame:
    value, length = _profile_value(field)
    per_value = df.select(value.alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("v").rlike(C.BLANK_PATTERN) if isinstance(field.dataType, StringType) else F.lit(False)
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("v").alias("distinct_values"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    ).select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, blanks, distinct values and lengths of every column.

    Each column is read and grouped by value on its own, so a task holds the
    distinct values of one column only, in their own type.  An empty extract
    has its rows here too.
    """
    return reduce(DataFrame.unionAll, [_profile_of_column(name, df, f) for f in df.schema.fields])


def exact_repeat_rows(name: str, df: DataFrame) -> DataFrame:
    """Whole-row repeats: rows, distinct rows and the largest copy count.

    Grouping by every column treats NULL as NULL and NaN as NaN; copies of
    one row are combined map-side, so a row repeated very often stays cheap.
    """
    copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    stats = copies.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("n").alias("most_copies"),
    )
    return stats.select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.coalesce("most_copies", F.lit(0)).cast("bigint").alias("most_copies"),
    )


def dictionary_coverage(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    dictionary: DataFrame,
) -> DataFrame:
    """Columns with no rule, rules with no column, and rules for unknown tables.

    Both sides are schema-sized: the column list comes from the table schemas
    and the rules from the dictionary; the comparison is a full outer join.
    """
    schema = StructType([StructField("table_name", StringType()), StructField("variable", StringType())])
    columns = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], schema
    ).withColumn("has_column", F.lit(True))
    known = spark.createDataFrame([(name,) for name in tables], "table_name string").withColumn(
        "known_table", F.lit(True)
    )
    rules = dictionary.select("table_name", "variable").distinct().withColumn("has_rule", F.lit(True))
    both = columns.join(rules, ["table_name", "variable"], "full").join(known, "table_name", "left")
    issue = (
        F.when(F.col("has_column") & F.col("has_rule").isNull(), "no_rule")
        .when(F.col("has_rule") & F.col("has_column").isNull() & F.col("known_table").isNotNull(), "no_column")
        .when(F.col("has_rule") & F.col("known_table").isNull(), "no_table")
    )
    return both.select("table_name", "variable", issue.alias("issue")).where(F.col("issue").isNotNull())
