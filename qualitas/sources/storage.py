"""Where jobs write, and how they write so that reruns and restarts are safe.

Outputs live under a shared folder that every executor can reach: the
session's ``spark.checkpoint.dir``.  A local session without one gets a fresh
temporary folder; a cluster session without one is refused, because a
machine-local folder would lose data when an executor goes away.

Partitioned results are written with dynamic partition overwrite: a rerun
replaces only the partitions it produces, and Spark's commit protocol moves a
partition into place only when the whole job succeeds, so a stopped run leaves
no partial or doubled partition behind.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

OUTPUT_FOLDER = "qualitas-store"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if missing.

    Also makes sure ``DataFrame.checkpoint()`` writes there: a folder named
    only in the session conf is handed to the SparkContext as well.
    """
    context = spark.sparkContext
    existing = context._jsc.sc().getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not existing.isDefined():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if existing.isDefined():
        return existing.get().rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="qualitas-")
    context.setCheckpointDir(folder)
    return folder


MARKER = "_qualitas_output"


def claim(spark: SparkSession, folder: str) -> str:
    """Mark ``folder`` as this library's output, refusing anyone else's data.

    Reruns replace earlier results in place, so a job only writes into a
    folder that is new, empty, already carries this library's marker, or lies
    in the library's own area of the shared folder.
    """
    fs, hpath, jvm = _filesystem(spark, folder)
    marker = jvm.org.apache.hadoop.fs.Path(hpath, MARKER)
    own_area = folder.startswith(f"{shared_dir(spark)}/{OUTPUT_FOLDER}/")
    if not own_area and fs.exists(hpath) and not fs.exists(marker) and len(fs.listStatus(hpath)) > 0:
        raise ValueError(f"{folder} holds files this library did not write; choose another output folder")
    if not fs.exists(marker):
        fs.mkdirs(hpath)
        fs.create(marker, True).close()
    return folder


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one source folder."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{OUTPUT_FOLDER}/{job}/{tag}"


def run_concurrently(tasks: Sequence[Callable[[], object]], threads: int = 4) -> list[object]:
    """Run independent Spark actions from a few threads; results in task order.

    Spark's scheduler accepts jobs from several threads at once, so small
    independent writes overlap instead of queueing behind each other.  The
    first failure is raised after all tasks have finished.
    """
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_table_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the whole table at ``path`` with ``df``, laid out by partition.

    Static, whatever the session says: partitions that ``df`` lacks go too.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions that ``df`` holds, atomically per job."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


# ---------------------------------------------------------------- versioned tables
#
# A curated table that is merged into (upserted) cannot be overwritten while it
# is being read.  Each merge therefore writes a complete new version folder
# ``version-NNNNNN`` beside the old ones; a version counts only once Spark's
# commit has written its ``_SUCCESS`` marker, so a merge stopped half-way is
# ignored and simply redone by the next run.

VERSION_PREFIX = "version-"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, table_path: str) -> tuple[list[int], list[int]]:
    """(all version numbers, committed version numbers) under ``table_path``."""
    fs, hpath, jvm = _filesystem(spark, table_path)
    if not fs.exists(hpath):
        return [], []
    seen, committed = [], []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        number = int(name[len(VERSION_PREFIX):])
        seen.append(number)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            committed.append(number)
    return sorted(seen), sorted(committed)


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest committed version, or None for a new table."""
    _, committed = _versions(spark, table_path)
    if not committed:
        return None
    return f"{table_path}/{VERSION_PREFIX}{committed[-1]:06d}"


def write_next_version(spark: SparkSession, df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the next version of the table; return it read back."""
    seen, _ = _versions(spark, table_path)
    target = f"{table_path}/{VERSION_PREFIX}{(seen[-1] + 1 if seen else 1):06d}"
    write_table(df, target)
    return spark.read.parquet(target)


def merge_versioned(spark: SparkSession, incoming: DataFrame, table_path: str, reduce) -> DataFrame:
    """Merge ``incoming`` into the versioned table at ``table_path``.

    ``reduce`` maps the union of the current version and ``incoming`` to the
    new content (for example, the latest row per key).  Merging the same input
    twice gives the same content, so reruns are idempotent.  Returns the new
    version read back from storage.
    """
    existing = current_version(spark, table_path)
    combined = incoming
    if existing is not None:
        combined = spark.read.schema(incoming.schema).parquet(existing).unionByName(incoming)
    return write_next_version(spark, reduce(combined), table_path)


def publish_together(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> str:
    """Write several tables as one new version under ``path``; return the version's folder.

    The version counts only once all tables are complete, so readers of ``current_version``
    see either all of them as they were or all of them anew.
    """
    seen, _ = _versions(spark, path)
    target = f"{path}/{VERSION_PREFIX}{(seen[-1] + 1 if seen else 1):06d}"
    run_concurrently([lambda df=df, name=name: write_table(df, f"{target}/{name}") for name, df in tables.items()])
    fs, folder, jvm = _filesystem(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), True).close()
    return target
