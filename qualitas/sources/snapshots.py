"""Loading one flag snapshot and storing dated result tables.

Flag deliveries are kept as two long tables partitioned or filtered by
``snapshot_date``; loading a snapshot is a filter that Spark pushes into the
Parquet scan (and prunes partitions with, when the folder is partitioned).
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.sources.storage import run_concurrently, write_partitions
from qualitas.sources.tables import read_table


def load_snapshot(spark: SparkSession, root: str, date: datetime.date, dimension: str) -> DataFrame:
    """The flags of one dimension in one snapshot, in long form.

    Uniqueness comes from ``dup_flags``, the other dimensions from ``cell_flags``.
    """
    if dimension == "Uniqueness":
        flags = read_table(spark, root, "dup_flags")
    else:
        flags = read_table(spark, root, "cell_flags").where(F.col("dimension") == F.lit(dimension))
    return flags.where(F.col("snapshot_date") == F.lit(date))


def write_report(results: Mapping[str, DataFrame], root: str, partition: str = "snapshot_date") -> dict[str, str]:
    """Store each named result under ``root/<name>``, partitioned by date.

    A rerun replaces only the dates it holds; returns the paths written.
    """
    paths = {name: f"{root.rstrip('/')}/{name}" for name in results}
    run_concurrently(
        [lambda df=df, path=paths[name]: write_partitions(df, path, [partition]) for name, df in results.items()]
    )
    return paths
