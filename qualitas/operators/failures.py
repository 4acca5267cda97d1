"""Which variables fail together, and what became of failing cells by the next snapshot.

A cell is one variable of one patient.  It fails if any of the patient's rows has flag 0 or, except
under Validity, a blank flag.  Rows without a patient id belong to no cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.functions.checks import blank_flag

SNAP, DIM, TABLE, VAR = "snapshot_date", "dimension", "table_name", "variable"
VARIABLE = [DIM, TABLE, VAR]


def is_failing() -> Column:
    """Whether a row's flag makes its cell fail."""
    return F.when(blank_flag(F.col("flag")), F.col(DIM) != "Validity").otherwise(F.col("flag") == 0)


def _pairs_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(snapshot, a, b, patients) for all pairs of variables that fail together in a batch of patients.

    The table of patients by variables, holding 0 and 1, times itself counts all pairs at once.
    """
    for batch in batches:
        dates = batch["snapshot_date"].dictionary_encode()
        of_date = dates.indices.to_numpy()
        size = np.diff(batch["variables"].offsets.to_numpy())
        variable, column = np.unique(batch["variables"].flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(batch.num_rows), size)
        for date in range(len(dates.dictionary)):
            rows = np.flatnonzero(of_date == date)
            mine = of_date[owner] == date
            fails = np.zeros((len(rows), len(variable)), np.float32)
            fails[np.searchsorted(rows, owner[mine]), column[mine]] = 1
            together = fails.T @ fails
            a, b = np.nonzero(together)
            yield pa.RecordBatch.from_arrays(
                [dates.dictionary.take(pa.array(np.full(len(a), date))), *map(pa.array, (variable[a], variable[b], together[a, b].astype(np.int64)))],
                names=["snapshot_date", "a", "b", "patients"],
            )


def joint_failures(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    """Pairs of variables that fail for the same patients, with the share of patients they have in common.

    Each pair appears once, first the variable that sorts first.  Only counts of pairs per batch of
    patients are shuffled, never the pairs of a single patient.
    """
    failing = cell_flags.where(F.col(key).isNotNull() & is_failing())
    variable = F.xxhash64(*VARIABLE)
    names = failing.select(variable.alias("id"), F.struct(*VARIABLE).alias("name")).distinct()
    patients = failing.groupBy(SNAP, key).agg(F.collect_set(variable).alias("variables")).select(SNAP, "variables")
    counted = patients.mapInArrow(_pairs_in_batches, f"{SNAP} date, a long, b long, patients long")
    counted = counted.groupBy(SNAP, "a", "b").agg(F.sum("patients").alias("patients")).checkpoint()
    alone = counted.where("a = b")
    pairs = counted.where("a < b").withColumnRenamed("patients", "both")
    for side in "ab":
        own = alone.select(SNAP, F.col("a").alias(side), F.col("patients").alias(f"n_{side}"))
        pairs = pairs.join(own, [SNAP, side]).join(names.select(F.col("id").alias(side), F.col("name").alias(f"name_{side}")), side)
    in_order = F.col("name_a") < F.col("name_b")
    first, second = (F.when(in_order, F.col(f"name_{x}")).otherwise(F.col(f"name_{y}")) for x, y in ("ab", "ba"))
    n_first, n_second = (F.when(in_order, F.col(f"n_{x}")).otherwise(F.col(f"n_{y}")) for x, y in ("ab", "ba"))
    shown = pairs.select(SNAP, "both", first.alias("one"), second.alias("two"), n_first.alias("patients_a"), n_second.alias("patients_b"))
    return shown.select(
        SNAP,
        *(F.col(f"{s}.{c}").alias(f"{n}_{x}") for s, x in (("one", "a"), ("two", "b")) for c, n in ((DIM, "dimension"), (TABLE, "table"), (VAR, "variable"))),
        "patients_a",
        "patients_b",
        F.col("both").alias("patients_both"),
        (F.col("both") / (F.col("patients_a") + F.col("patients_b") - F.col("both"))).alias("overlap"),
    )


def numbered_variables(cell_flags: DataFrame) -> DataFrame:
    """Every variable's place among the bits of its dimension: a block, and one of 64 bits in it."""
    number = F.row_number().over(Window.partitionBy(DIM).orderBy("name")) - 1
    variables = cell_flags.where(F.col(DIM).isNotNull()).select(DIM, F.struct(TABLE, VAR).alias("name")).distinct()
    return variables.withColumn("number", number).select(
        DIM, "name", F.expr("number div 64").alias("block"), F.expr("shiftleft(1L, number % 64)").alias("bit")
    )


def patient_states(cell_flags: DataFrame, variables: DataFrame, key: str = "pnum") -> DataFrame:
    """Which variables each patient has in a snapshot, and which of them fail, as bits."""
    rows = cell_flags.where(F.col(key).isNotNull()).select(SNAP, DIM, F.struct(TABLE, VAR).alias("name"), key, is_failing().alias("fails"))
    bits = rows.join(F.broadcast(variables), [DIM, "name"])
    return bits.groupBy(SNAP, DIM, "block", key).agg(
        F.bit_or("bit").alias("present"), F.bit_or(F.when(F.col("fails"), F.col("bit")).otherwise(0)).alias("failing")
    )


def failure_follow_up(cell_flags: DataFrame, key: str = "pnum") -> DataFrame:
    """What became of failing cells between consecutive snapshots, per variable.

    Every state counts for its own snapshot and as the state before the next one, so one aggregate
    by patient sees both.  A patient's cells are bits of a few numbers: an aggregate with a row for
    every cell would need many times the memory.
    """
    dates = cell_flags.select(DIM, SNAP).distinct()
    in_time = Window.partitionBy(DIM).orderBy(SNAP)
    dates = dates.select(DIM, SNAP, F.lag(SNAP).over(in_time).alias("previous_date"), F.lead(SNAP).over(in_time).alias("next_date"))
    variables = numbered_variables(cell_flags)

    states = patient_states(cell_flags, variables, key).join(F.broadcast(dates.drop("previous_date")), [DIM, SNAP])
    nothing = F.lit(0).cast("long")
    periods = F.array(
        F.struct(F.col(SNAP).alias("period"), "present", "failing", nothing.alias("was_present"), nothing.alias("was_failing")),
        F.struct(F.col("next_date").alias("period"), nothing.alias("present"), nothing.alias("failing"), F.col("present").alias("was_present"), F.col("failing").alias("was_failing")),
    )
    both = states.select(DIM, "block", key, F.explode(periods).alias("s")).select(DIM, "block", key, "s.*").where("period is not null")
    both = both.groupBy(DIM, "block", "period", key).agg(*(F.bit_or(c).alias(c) for c in ("present", "failing", "was_present", "was_failing")))
    outcomes = {
        "fixed": "was_failing & present & ~failing",
        "persisting": "was_failing & failing",
        "departed": "was_failing & ~present",
        "broken": "failing & was_present & ~was_failing",
        "arrived": "failing & ~was_present",
    }
    outcome = both.select(
        DIM, "block", F.col("period").alias(SNAP), F.expr("present | was_present").alias("either"), *(F.expr(e).alias(c) for c, e in outcomes.items())
    )
    cells = outcome.join(F.broadcast(variables), [DIM, "block"]).where("either & bit != 0")
    counted = cells.groupBy(SNAP, DIM, "name").agg(*(F.count_if(F.expr(f"{c} & bit != 0")).alias(c) for c in outcomes))
    compared = dates.where("previous_date is not null").drop("next_date")
    return counted.join(compared, [DIM, SNAP]).select(SNAP, "previous_date", DIM, "name.*", *outcomes)
