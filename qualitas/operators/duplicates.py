"""Row-level duplicate flags on an identifier (single or composite).

``keep='first'`` flags every row of an identifier but its first, where rows are
ordered by ``order_by`` (NULLs first) and exact copies are interchangeable.
``keep='none'`` flags every row whose identifier occurs more than once.
NULL identifier values equal each other.

Neither reading uses a window over the identifier: a window sends all rows of
one identifier to one task, and a placeholder or NULL identifier can hold a
large share of a table.  Instead the first row of each identifier is found with
a partial aggregate (``min`` of a struct) and joined back.  Adaptive execution
splits a skewed join partition across tasks, which it cannot do for a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BLOCK = 1_000_000


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], renamed: Sequence[str]):
    cond = None
    for col, other in zip(cols, renamed):
        term = left[col].eqNullSafe(right[other])
        cond = term if cond is None else cond & term
    return cond


def flag_duplicates(
    df: DataFrame,
    id_cols: Sequence[str],
    order_by: Sequence[str] | None = None,
    keep: str = "first",
    flag: str = "is_duplicate",
) -> DataFrame:
    """Return ``df`` with a boolean ``flag`` column marking repeated identifiers.

    ``order_by`` defaults to the non-identifier columns in table order, which
    makes the first row well defined up to exact copies.
    """
    id_cols = list(id_cols)
    if not id_cols:
        raise ValueError("an identifier needs at least one column")
    missing = [c for c in id_cols if c not in df.columns]
    if missing:
        raise ValueError(f"identifier columns not in table: {missing}")
    renamed = [f"_qualitas_id{i}" for i in range(len(id_cols))]
    if keep == "none":
        counts = df.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("_qualitas_n"))
        counts = counts.select(*[F.col(c).alias(r) for c, r in zip(id_cols, renamed)], "_qualitas_n")
        joined = df.join(counts, _null_safe_on(df, counts, id_cols, renamed), "left")
        return joined.select(*[df[c] for c in df.columns], (F.col("_qualitas_n") > 1).alias(flag))
    if keep != "first":
        raise ValueError(f"keep must be 'first' or 'none', not {keep!r}")
    rest = [c for c in df.columns if c not in id_cols]
    order = [*(order_by or []), *(c for c in rest if c not in (order_by or []))]
    # Equal rows are counted, not told apart by a row number: the result then
    # does not depend on how the input is partitioned or ordered.
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_qualitas_n"))
    place = F.struct(*[F.col(c) for c in order]) if order else F.struct(F.lit(0))
    firsts = copies.groupBy(*id_cols).agg(F.min(place).alias("_qualitas_first"))
    firsts = firsts.select(*[F.col(c).alias(r) for c, r in zip(id_cols, renamed)], "_qualitas_first")
    joined = copies.withColumn("_qualitas_place", place).join(
        firsts, _null_safe_on(copies, firsts, id_cols, renamed), "inner"
    )
    is_first = F.col("_qualitas_place").eqNullSafe(F.col("_qualitas_first"))
    # A row may be there a billion times: its copies are counted out in blocks, so that no array
    # is longer than ``BLOCK``.
    n, start = F.col("_qualitas_n"), F.col("_qualitas_start")
    block = F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(BLOCK).cast("long"))).alias("_qualitas_start")
    blocks = joined.select(*[copies[c] for c in df.columns], is_first.alias("_qualitas_is_first"), "_qualitas_n", block)
    copy = F.explode(F.sequence(start, F.least(n, start + (BLOCK - 1)))).alias("_qualitas_copy")
    each = blocks.select(*df.columns, "_qualitas_is_first", copy)
    return each.select(*df.columns, (~(F.col("_qualitas_is_first") & (F.col("_qualitas_copy") == 1))).alias(flag))
