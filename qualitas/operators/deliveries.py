"""Checks of flag snapshots as delivered: are they complete, and are they still up to date?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.functions.checks import percent
from qualitas.operators import cells

SNAP, DIM, TABLE = "snapshot_date", "dimension", "table_name"
UNIQUENESS = "Uniqueness"


def delivery_check(declared: DataFrame, dup_flags: DataFrame, cell_flags: DataFrame) -> DataFrame:
    """Every table that a snapshot should hold or does hold, and the variables in which the two differ.

    ``declared`` has a row per snapshot, dimension and table with its ``variables``; their order and
    repetition don't matter, and without a list the variables are not compared.
    """
    wanted = declared.groupBy(SNAP, DIM, TABLE).agg(F.collect_list("variables").alias("lists"))
    wanted = wanted.withColumn("declared", F.when(F.size("lists") > 0, F.array_compact(F.flatten("lists")))).drop("lists")
    uniqueness = dup_flags.select(SNAP, F.lit(UNIQUENESS).alias(DIM), TABLE, "record_no", F.lit(None).cast("string").alias("variable"))
    rows = uniqueness.unionByName(cell_flags.select(SNAP, DIM, TABLE, "record_no", "variable"))
    records = rows.groupBy(SNAP, DIM, TABLE).agg(F.count_distinct("record_no").alias("records"))
    variables = rows.groupBy(SNAP, DIM, TABLE).agg(F.collect_set("variable").alias("delivered"))
    found = wanted.withColumn("is_declared", F.lit(True)).join(records.join(variables, [SNAP, DIM, TABLE]), [SNAP, DIM, TABLE], "full")

    missing, undeclared = F.col("records").isNull(), F.col("is_declared").isNull()
    compared = (F.col(DIM) != UNIQUENESS) & F.col("declared").isNotNull()
    none = F.array().cast("array<string>")
    delivered = F.coalesce("delivered", none)
    return found.select(
        SNAP, DIM, TABLE,
        F.when(missing, "missing").when(undeclared, "undeclared").otherwise("delivered").alias("status"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.when(compared, F.sort_array(F.array_except("declared", delivered))).otherwise(none).alias("missing_variables"),
        F.when(compared, F.sort_array(F.array_except(delivered, "declared"))).otherwise(none).alias("extra_variables"),
    )


def declared_scope_scores(declared: DataFrame, cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    """Overall scores on every variable that a snapshot should hold, delivered or not.

    A variable without any cell acts like a column of an empty table: every patient lacks it, which
    fails completeness and passes validity and accuracy.  Refused snapshots have no row.
    """
    variable = [SNAP, DIM, TABLE, "variable"]
    wanted = declared.where(F.col(DIM) != UNIQUENESS).select(SNAP, DIM, TABLE, F.explode("variables").alias("variable"))
    absent = wanted.where("variable is not null").distinct().join(cell_flags.select(*variable).distinct(), variable, "left_anti")
    absent = absent.groupBy(SNAP, DIM).agg(F.count(F.lit(1)).alias("undelivered_variables"))
    by_entity_flags = cell_flags.where(F.col(DIM).isin(*cells.ENTITY_GRAIN))
    delivered = cells.summed_by_scope(by_entity_flags, cells.entity_summary(by_entity_flags, key), key).union(
        cells.validity_by_scope(cell_flags, cells.validity_by_entity(cell_flags, key), key)
    )
    found = delivered.where(F.col(TABLE).isNull()).join(absent, [SNAP, DIM], "left").fillna(0, ["undelivered_variables"])
    added = F.when(F.col(DIM) == "Completeness", 0).otherwise(F.col("undelivered_variables") * F.col("n_entities"))
    found = found.withColumns({
        "passed_cells": (F.col("passed_cells") + added).cast("double"), "n_variables": F.col("n_variables") + F.col("undelivered_variables")
    })
    score = percent(F.col("passed_cells"), F.col("n_entities") * F.col("n_variables")).alias("score")
    return found.select(SNAP, DIM, "n_entities", "n_variables", "undelivered_variables", "passed_cells", score)


def staleness(dup_flags: DataFrame, cell_flags: DataFrame, patients: DataFrame, labs: DataFrame, key: str = "pnum") -> DataFrame:
    """How many of each snapshot's patients are new, gone, or have news since then.

    Registrations and lab messages are reduced to one row per patient, with the day of the latest
    news, which is compared with all snapshots that the patient is in.
    """
    scored = dup_flags.select(SNAP, key).union(cell_flags.select(SNAP, key))
    dates = scored.select(SNAP).distinct()
    scored = scored.where(F.col(key).isNotNull()).distinct()
    news = patients.select(key, F.to_date("updated_at").alias("day"), F.lit(True).alias("registered")).union(
        labs.select(key, F.to_date("received_at"), F.lit(False))
    )
    news = news.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("day").alias("day"), F.max("registered").alias("registered")).where("registered")
    registered = news.count()
    per_date = scored.join(news, key, "left").groupBy(SNAP).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count("registered").alias("still"),
        F.count_if(F.col("day") > F.col(SNAP)).alias("changed"),
    )
    found = dates.join(per_date, SNAP, "left").fillna(0)
    return found.select(
        SNAP,
        F.col("scored").alias("scored_patients"),
        F.lit(registered).cast("long").alias("registered_patients"),
        (F.lit(registered) - F.col("still")).cast("long").alias("unscored_patients"),
        (F.col("scored") - F.col("still")).alias("removed_patients"),
        F.col("changed").alias("changed_patients"),
        percent(F.col("changed"), F.col("scored")).alias("stale_share"),
    )
