"""Places of rows in an order, without gathering a group in one task.

A window function sends all rows of a group to one task, which takes long where one group holds a
large share of the table.  Here the rows are dealt out by ranges of the order, so that a large group
spans many tasks; each task numbers what it has, and the sizes of earlier ranges are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import shared_dir


def _in_ranges(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``df`` dealt out by ranges of the order, with each row's range and its line number there."""
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    return ranges.withColumns({"_part": F.spark_partition_id(), "_line": F.monotonically_increasing_id()}).checkpoint()


def _with_earlier_ranges(lines: DataFrame, group: list[str], *sizes: Column) -> DataFrame:
    """``lines`` with ``_before``: the sum of ``_size`` over the earlier ranges of the row's group."""
    per_range = lines.groupBy(*group, "_part").agg(*sizes)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    renamed = per_range.select(*(F.col(c).alias(f"_of_{c}") for c in (*group, "_part")), *(c for c in per_range.columns if c not in (*group, "_part")))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*group, "_part")])
    return lines.join(renamed, same)


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str = "position") -> DataFrame:
    """``df`` with each row's place in its group, from 0, by the columns ``order`` (NULLs first).

    NULL is a group like any other.  Rows that are equal in all these columns are numbered in any
    order, and lie in one task.  The rows are checkpointed, so that reading them again gives the
    same places.
    """
    lines = _in_ranges(df, group, order)
    sized = _with_earlier_ranges(lines, group, F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_size"))
    return sized.select(*df.columns, (F.col("_line") - F.col("_first") + F.col("_before")).alias(name))


def running_totals(df: DataFrame, group: list[str], order: list[str], amount: str, name: str = "total") -> DataFrame:
    """``df`` with the sum of ``amount`` over the rows of its group up to and with this one, by ``order``.

    NULL is a group like any other.  The rows should differ in ``order`` within their group, else
    equal rows are added up in any order.
    """
    lines = _in_ranges(df, group, order)
    here = Window.partitionBy(*group, "_part").orderBy("_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = _with_earlier_ranges(lines.withColumn("_here", F.sum(amount).over(here)), group, F.sum(amount).alias("_size"))
    return sized.select(*df.columns, (F.col("_here") + F.col("_before")).alias(name))
