"""Completeness, validity and accuracy scores from cell flags.

Input is a long cell-flag table, one row per cell:
``(snapshot_date, dimension, table_name, <key>, record_no, variable, flag)``.
A record is ``(snapshot_date, dimension, table_name, record_no)`` and holds one
row per variable of its table.  ``flag`` is 1 for pass and 0 for fail; NULL and
NaN are blank.

The three dimensions treat gaps differently:

==========================  ============  ==========  ==========
                            Completeness  Validity    Accuracy
==========================  ============  ==========  ==========
rows per entity             one           many        one
blank flag, table score     fails         passes      fails
blank flag, overall score   fails         passes      passes
entity absent from a table  fails         passes      passes
row with NULL key           one entity    dropped     one entity
==========================  ============  ==========  ==========

Overall scores are shares of the entity-by-variable grid over all tables of a
dimension.  The grid is never built to score it: with ``N`` entities, ``V``
variables, ``P`` the sum of non-blank flags and ``K`` their count,
``passed = P + fill * (N*V - K)``, so only keys and partial sums are shuffled.
Completeness and accuracy refuse a snapshot where a table holds one key on two
records, since the grid is then undefined; such snapshots get no overall row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions.checks import clean_flag, percent

SNAP = "snapshot_date"
DIM = "dimension"
TABLE = "table_name"
VAR = "variable"

ENTITY_GRAIN = ("Completeness", "Accuracy")


def of_dimension(cell_flags: DataFrame, dimension: str) -> DataFrame:
    """Rows of one dimension; the filter reaches the Parquet scan."""
    return cell_flags.where(F.col(DIM) == F.lit(dimension))


def _flag_value(flag: str = "flag") -> Column:
    return clean_flag(F.col(flag))


# ---------------------------------------------------------------- per table


def summed_by_table(flags: DataFrame) -> DataFrame:
    """Sum of non-blank flags over all cells, per snapshot, dimension, table.

    Used by completeness and accuracy.  Blanks add 0 but stay in the
    denominator, and a flag of 2 adds 2; flags are summed, never tested.
    """
    agg = flags.groupBy(SNAP, DIM, TABLE).agg(
        F.coalesce(F.sum(_flag_value()), F.lit(0.0)).alias("passed_cells"),
        F.count(F.lit(1)).alias("total_cells"),
    )
    return agg.withColumn("score", percent(F.col("passed_cells"), F.col("total_cells")))


def completeness_by_table(cell_flags: DataFrame) -> DataFrame:
    return summed_by_table(of_dimension(cell_flags, "Completeness")).drop(DIM)


def accuracy_by_table(cell_flags: DataFrame) -> DataFrame:
    return summed_by_table(of_dimension(cell_flags, "Accuracy")).drop(DIM)


# ------------------------------------------------------------- entity grids


def entity_summary(flags: DataFrame, key: str = "pnum") -> DataFrame:
    """One row per snapshot, dimension, table and key (NULL is one key).

    ``repeated`` is true when the key sits on more than one record of the
    table: two records differ in ``record_no`` exactly when min and max do,
    which keeps the test a partial aggregate instead of a distinct.
    """
    return flags.groupBy(SNAP, DIM, TABLE, key).agg(
        (F.min("record_no") != F.max("record_no")).alias("repeated"),
        F.coalesce(F.sum(_flag_value()), F.lit(0.0)).alias("p"),
        F.count(_flag_value()).alias("k"),
        F.count(F.lit(1)).alias("cells"),
    )


def summed_by_table_from(summary: DataFrame) -> DataFrame:
    """Table scores of ``summed_by_table`` from an ``entity_summary``.

    Lets one job derive table and overall scores from a single aggregate of
    the flags instead of scanning them twice.
    """
    agg = summary.groupBy(SNAP, DIM, TABLE).agg(
        F.sum("p").alias("passed_cells"),
        F.sum("cells").alias("total_cells"),
    )
    return agg.withColumn("score", percent(F.col("passed_cells"), F.col("total_cells")))


def variable_counts(flags: DataFrame) -> DataFrame:
    """Distinct (table, variable) pairs per snapshot and dimension."""
    return (
        flags.select(SNAP, DIM, TABLE, VAR)
        .distinct()
        .groupBy(SNAP, DIM)
        .agg(F.count(F.lit(1)).alias("n_variables"))
    )


def summed_overall(flags: DataFrame, key: str = "pnum", summary: DataFrame | None = None) -> DataFrame:
    """Overall completeness or accuracy per snapshot and dimension.

    Keys are aligned across tables (NULL being one entity); blank or absent
    cells take the dimension's fill value.  Refused snapshots are left out.
    ``summary`` may pass an ``entity_summary`` of ``flags`` already built.
    """
    per_table = summary if summary is not None else entity_summary(flags, key)
    per_entity = per_table.groupBy(SNAP, DIM, key).agg(
        F.max(F.col("repeated").cast("int")).alias("repeated"),
        F.sum("p").alias("p"),
        F.sum("k").alias("k"),
    )
    per_scope = per_entity.groupBy(SNAP, DIM).agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.max("repeated").alias("refused"),
        F.sum("p").alias("p"),
        F.sum("k").alias("k"),
    )
    out = per_scope.where(F.col("refused") == 0).join(variable_counts(flags), [SNAP, DIM])
    cells = F.col("n_entities") * F.col("n_variables")
    fill = F.when(F.col(DIM) == "Completeness", F.lit(0.0)).otherwise(F.lit(1.0))
    passed = F.col("p") + fill * (cells - F.col("k")).cast("double")
    return out.select(
        SNAP,
        DIM,
        F.col("n_entities").cast("bigint").alias("n_entities"),
        F.col("n_variables").cast("bigint").alias("n_variables"),
        passed.alias("passed_cells"),
        percent(passed, cells).alias("score"),
    )


def completeness_overall(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    return summed_overall(of_dimension(cell_flags, "Completeness"), key).drop(DIM)


def accuracy_overall(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    return summed_overall(of_dimension(cell_flags, "Accuracy"), key).drop(DIM)


def refused_snapshots(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    """Snapshot and dimension pairs whose entity grid is undefined."""
    flags = cell_flags.where(F.col(DIM).isin(*ENTITY_GRAIN))
    return (
        entity_summary(flags, key)
        .where(F.col("repeated"))
        .select(SNAP, DIM)
        .distinct()
    )


# ------------------------------------------------- tables and dataset in one go


def for_each_scope(df: DataFrame) -> DataFrame:
    """Every row twice: for its own table, and with a NULL table for the whole dataset.

    One aggregate then gives table and overall figures, instead of one scan for each.
    """
    others = [c for c in df.columns if c != TABLE]
    return df.select(*others, F.explode(F.array(F.col(TABLE), F.lit(None).cast("string"))).alias(TABLE))


def variables_by_scope(cell_flags: DataFrame) -> DataFrame:
    """Number of variables per snapshot, dimension and table, and per dataset (NULL table)."""
    named = cell_flags.select(SNAP, DIM, TABLE, VAR).distinct()
    return for_each_scope(named).groupBy(SNAP, DIM, TABLE).agg(F.count(F.lit(1)).alias("n_variables"))


def _with_variables(variables: DataFrame, sums: DataFrame) -> DataFrame:
    sums = sums.withColumnsRenamed({SNAP: "_snap", DIM: "_dim", TABLE: "_table"})
    same = (F.col(SNAP) == F.col("_snap")) & (F.col(DIM) == F.col("_dim")) & F.col(TABLE).eqNullSafe(F.col("_table"))
    return variables.join(sums, same, "left").drop("_snap", "_dim", "_table")


def summed_by_scope(flags: DataFrame, summary: DataFrame, key: str = "pnum") -> DataFrame:
    """Completeness and accuracy of each table and, with a NULL table, of the dataset.

    The figures are those of ``summed_by_table`` and ``summed_overall``; refused snapshots have no
    row for the dataset.  ``summary`` is the ``entity_summary`` of ``flags``.
    """
    entities = for_each_scope(summary).groupBy(SNAP, DIM, TABLE, key).agg(
        F.max(F.col("repeated").cast("int")).alias("repeated"), F.sum("p").alias("p"), F.sum("k").alias("k"), F.sum("cells").alias("cells")
    )
    sums = entities.groupBy(SNAP, DIM, TABLE).agg(
        F.count(F.lit(1)).alias("n_entities"), F.max("repeated").alias("refused"),
        F.sum("p").alias("p"), F.sum("k").alias("k"), F.sum("cells").alias("cells"),
    )
    found = _with_variables(variables_by_scope(flags), sums)
    whole = F.col(TABLE).isNull()
    total = F.when(whole, F.col("n_entities") * F.col("n_variables")).otherwise(F.col("cells"))
    absent = F.when(whole & (F.col(DIM) != "Completeness"), total - F.col("k")).otherwise(F.lit(0))
    return found.where(~whole | (F.col("refused") == 0)).select(
        SNAP, DIM, TABLE, "n_entities", "n_variables", (F.col("p") + absent).alias("passed_cells"), total.alias("total_cells")
    )


def validity_by_scope(cell_flags: DataFrame, by_entity: DataFrame, key: str = "pnum") -> DataFrame:
    """Validity of each table and, with a NULL table, of the dataset, at the lower bound.

    The figures are those of ``validity_by_table`` and ``validity_overall``, from one aggregate per
    snapshot, table and entity.
    """
    per_table = by_entity.groupBy(SNAP, TABLE, key).agg(F.sum("lower").alias("lower"), F.count(F.lit(1)).alias("k"))
    entities = for_each_scope(per_table).groupBy(SNAP, TABLE, key).agg(F.sum("lower").alias("lower"), F.sum("k").alias("k"))
    sums = entities.groupBy(SNAP, F.lit("Validity").alias(DIM), TABLE).agg(
        F.count(F.lit(1)).alias("n_entities"), F.sum("lower").alias("lower"), F.sum("k").alias("k")
    )
    found = _with_variables(variables_by_scope(of_dimension(cell_flags, "Validity")), sums).fillna(0, ["n_entities", "lower", "k"])
    total = F.col("n_entities") * F.col("n_variables")
    absent = F.when(F.col(TABLE).isNull(), total - F.col("k")).otherwise(F.lit(0))
    return found.select(SNAP, DIM, TABLE, "n_entities", "n_variables", (F.col("lower") + absent).alias("passed_cells"), total.alias("total_cells"))


# ----------------------------------------------------------------- validity


def validity_by_entity(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    """Roll record-level validity flags up to one value per entity and variable.

    ``lower`` is 1 when none of the entity's records has the flag exactly 0;
    ``upper`` is 1 when at least one record's flag is not 0.  Blank flags count
    as valid.  Rows with a NULL key are dropped.
    """
    ok = F.when(F.col("flag") == 0, F.lit(0)).otherwise(F.lit(1))
    return (
        of_dimension(cell_flags, "Validity")
        .where(F.col(key).isNotNull())
        .groupBy(SNAP, TABLE, key, VAR)
        .agg(F.min(ok).alias("lower"), F.max(ok).alias("upper"))
    )


def validity_table_sizes(cell_flags: DataFrame, by_entity: DataFrame, key: str = "pnum") -> DataFrame:
    """Per snapshot and validity table: distinct non-NULL keys and distinct variables."""
    keys = by_entity.select(SNAP, TABLE, key).distinct().groupBy(SNAP, TABLE).agg(
        F.count(F.lit(1)).alias("n_keys")
    )
    variables = (
        of_dimension(cell_flags, "Validity")
        .select(SNAP, TABLE, VAR)
        .distinct()
        .groupBy(SNAP, TABLE)
        .agg(F.count(F.lit(1)).alias("n_vars"))
    )
    return variables.join(keys, [SNAP, TABLE], "left").select(
        SNAP, TABLE, F.coalesce("n_keys", F.lit(0)).alias("n_keys"), "n_vars"
    )


def validity_by_table(cell_flags: DataFrame, by_entity: DataFrame, key: str = "pnum") -> DataFrame:
    """Share of valid entity-variable cells per table, at both bounds.

    The denominator is distinct keys times distinct variables of the table, so
    each entity weighs the same whatever its number of records.
    """
    sums = by_entity.groupBy(SNAP, TABLE).agg(
        F.sum("lower").alias("passed_lower"),
        F.sum("upper").alias("passed_upper"),
    )
    sizes = validity_table_sizes(cell_flags, by_entity, key)
    agg = sizes.join(sums, [SNAP, TABLE], "left")
    total = (F.col("n_keys") * F.col("n_vars")).cast("bigint")
    lower = F.coalesce(F.col("passed_lower"), F.lit(0)).cast("bigint")
    upper = F.coalesce(F.col("passed_upper"), F.lit(0)).cast("bigint")
    return agg.select(
        SNAP,
        TABLE,
        lower.alias("passed_lower"),
        upper.alias("passed_upper"),
        total.alias("total_cells"),
        percent(lower, total).alias("score_lower"),
        percent(upper, total).alias("score_upper"),
    )


def validity_overall(by_entity: DataFrame, key: str = "pnum", cell_flags: DataFrame | None = None) -> DataFrame:
    """Share of valid cells in the entity grid; absent entities pass.

    With ``cell_flags`` the variables are those delivered, also of tables whose
    records all lack a key and which ``by_entity`` therefore does not hold.
    """
    delivered = by_entity if cell_flags is None else cell_flags.where(F.col(DIM) == "Validity")
    n_entities = (
        by_entity.select(SNAP, key).distinct().groupBy(SNAP).agg(F.count(F.lit(1)).alias("n_entities"))
    )
    sums = by_entity.groupBy(SNAP).agg(
        F.sum("lower").alias("lower"),
        F.sum("upper").alias("upper"),
        F.count(F.lit(1)).alias("k"),
    )
    n_variables = (
        delivered.select(SNAP, TABLE, VAR).distinct().groupBy(SNAP).agg(F.count(F.lit(1)).alias("n_variables"))
    )
    out = n_variables.join(n_entities, SNAP, "left").join(sums, SNAP, "left").fillna(0, ["n_entities", "lower", "upper", "k"])
    cells = F.col("n_entities") * F.col("n_variables")
    absent = cells - F.col("k")
    lower = (F.col("lower") + absent).cast("bigint")
    upper = (F.col("upper") + absent).cast("bigint")
    return out.select(
        SNAP,
        F.col("n_entities").cast("bigint").alias("n_entities"),
        F.col("n_variables").cast("bigint").alias("n_variables"),
        lower.alias("passed_lower"),
        upper.alias("passed_upper"),
        percent(lower, cells).alias("score_lower"),
        percent(upper, cells).alias("score_upper"),
    )


# ------------------------------------------------------------------ matrix


def entity_matrix(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    """The full entity-by-variable grid of each dimension, gaps filled, long form.

    Completeness and accuracy take the flag (blank and absent cells filled with
    0 or 1); validity takes the lower-bound roll-up, absent cells 1.  Refused
    snapshot and dimension pairs are left out.  Each entity of a dimension is
    joined with the dimension's (small, schema-sized) variable list and the
    list exploded; the known cells are then joined in.  The mean of
    ``value * 100`` is the overall score.
    """
    entity_cells = cell_flags.where(F.col(DIM).isin(*ENTITY_GRAIN)).select(
        SNAP, DIM, key, TABLE, VAR, _flag_value().alias("value")
    )
    validity_cells = validity_by_entity(cell_flags, key).select(
        SNAP, F.lit("Validity").alias(DIM), key, TABLE, VAR, F.col("lower").cast("double").alias("value")
    )
    cells = entity_cells.unionByName(validity_cells)
    refused = refused_snapshots(cell_flags, key)
    cells = cells.join(refused, [SNAP, DIM], "left_anti")
    entities = cells.select(SNAP, DIM, key).distinct()
    # One row per snapshot and dimension holding its variable list; the list
    # is schema-sized, so each entity joins one small row and explodes it.
    variable_lists = (
        cell_flags.select(SNAP, DIM, TABLE, VAR)
        .distinct()
        .groupBy(SNAP, DIM)
        .agg(F.collect_list(F.struct(TABLE, VAR)).alias("_vars"))
    )
    grid = (
        entities.join(variable_lists, [SNAP, DIM])
        .select(SNAP, DIM, key, F.explode("_vars").alias("_v"))
        .select(SNAP, DIM, key, F.col(f"_v.{TABLE}").alias(TABLE), F.col(f"_v.{VAR}").alias(VAR))
    )
    # NULL-safe on the key, so a NULL key aligns with itself.
    matched = grid.alias("g").join(
        cells.alias("c"),
        (F.col(f"g.{SNAP}") == F.col(f"c.{SNAP}"))
        & (F.col(f"g.{DIM}") == F.col(f"c.{DIM}"))
        & (F.col(f"g.{TABLE}") == F.col(f"c.{TABLE}"))
        & (F.col(f"g.{VAR}") == F.col(f"c.{VAR}"))
        & F.col(f"g.{key}").eqNullSafe(F.col(f"c.{key}")),
        "left",
    )
    fill = F.when(F.col(f"g.{DIM}") == "Completeness", F.lit(0.0)).otherwise(F.lit(1.0))
    return matched.select(
        F.col(f"g.{SNAP}").alias(SNAP),
        F.col(f"g.{DIM}").alias(DIM),
        F.col(f"g.{key}").alias(key),
        F.col(f"g.{TABLE}").alias(TABLE),
        F.col(f"g.{VAR}").alias(VAR),
        F.coalesce(F.col("c.value"), fill).alias("value"),
    )


# ---------------------------------------------------------------- variables


def variable_scores(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    """Score of each variable on its own, per snapshot, dimension and table."""
    summed = (
        cell_flags.where(F.col(DIM).isin(*ENTITY_GRAIN))
        .groupBy(SNAP, DIM, TABLE, VAR)
        .agg(
            F.coalesce(F.sum(_flag_value()), F.lit(0.0)).alias("passed"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    by_entity = validity_by_entity(cell_flags, key)
    sums = by_entity.groupBy(SNAP, TABLE, VAR).agg(F.sum("lower").cast("double").alias("passed"))
    # Every variable of a validity table is scored over all its keys.
    validity_vars = of_dimension(cell_flags, "Validity").select(SNAP, TABLE, VAR).distinct()
    sizes = validity_table_sizes(cell_flags, by_entity, key).select(SNAP, TABLE, "n_keys")
    rolled = validity_vars.join(sizes, [SNAP, TABLE]).join(sums, [SNAP, TABLE, VAR], "left").select(
        SNAP,
        F.lit("Validity").alias(DIM),
        TABLE,
        VAR,
        F.coalesce("passed", F.lit(0.0)).alias("passed"),
        F.col("n_keys").cast("bigint").alias("total"),
    )
    out = summed.unionByName(rolled)
    return out.withColumn("score", percent(F.col("passed"), F.col("total")))


def variable_catalog(cell_flags: DataFrame) -> DataFrame:
    """Variables scored per snapshot, dimension and table, with record counts."""
    per_var = cell_flags.groupBy(SNAP, DIM, TABLE, VAR).agg(
        F.count(F.lit(1)).alias("cells")
    )
    records = (
        cell_flags.select(SNAP, DIM, TABLE, "record_no")
        .distinct()
        .groupBy(SNAP, DIM, TABLE)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return per_var.join(records, [SNAP, DIM, TABLE]).select(SNAP, DIM, TABLE, VAR, "n_records")
