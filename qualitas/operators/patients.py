"""Patient registrations: current rows per patient id and people under two ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from qualitas.operators.labs import latest_versions
from qualitas.sources.storage import shared_dir


def latest_registrations(patients: DataFrame, key: str = "pnum") -> DataFrame:
    """One row per non-NULL id: the newest registration, plus ``source_rows``.

    ``source_rows`` counts the extract rows of the id, repeats included.  The
    newest row is found with a partial ``max`` aggregate, and the count rides
    along as a tie-free extra field.
    """
    rows = patients.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    latest = latest_versions(rows, key, [F.col("updated_at")])
    return latest.join(counts, key)


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, trimmed, inner white-space runs collapsed."""
    def norm(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).lower().split())
    return names.map(norm)


def present(col: Column) -> Column:
    """Holds more than white space, by the same notion of white space as ``name_key``."""
    return col.isNotNull() & col.rlike(r"(?U)[^\s\x1c-\x1f]")


def match_keys(patients: DataFrame, key: str = "pnum") -> DataFrame:
    """(id, match key) pairs of registrations with name and birth date present."""
    usable = patients.where(
        F.col(key).isNotNull()
        & present(F.col("given_name"))
        & present(F.col("family_name"))
        & present(F.col("birth_date"))
    )
    match = F.concat_ws(
        "\u0001", name_key(F.col("given_name")), name_key(F.col("family_name")), F.trim(F.col("birth_date"))
    )
    return usable.select(key, match.alias("match_key")).distinct()


def connected_components(edges: DataFrame, node: str, group: str) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` links nodes to groups (a bipartite graph); two nodes are connected
    when they share a group, transitively.  Labels are propagated node to group
    to node with min-aggregates until none changes.  Each round's labels are
    checkpointed to the session's shared checkpoint folder, which cuts the
    lineage and lets a lost executor recover from the last round.  A round is
    two shuffles of the edge list, and min is a partial aggregate, so a very
    large group does not sit in one task.
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        group_label = edges.join(labels, node).groupBy(group).agg(F.min("label").alias("label"))
        new = edges.join(group_label, group).groupBy(node).agg(F.min("label").alias("label")).checkpoint()
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), node)
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def identity_clusters(patients: DataFrame, key: str = "pnum") -> DataFrame:
    """Ids registered for one person: components of equal name-and-birth-date keys."""
    edges = match_keys(patients, key)
    labels = connected_components(edges, key, "match_key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select(key, F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint").alias("cluster_size"))
    )
