"""Properties of the scores on the sf0.01 tables, and shape of the plans."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from qualitas.operators import cells
from qualitas.plans import flag_scores
from qualitas.sources.tables import read_table


@pytest.fixture(scope="module")
def flags(spark, sf001):
    return read_table(spark, sf001, "dup_flags"), read_table(spark, sf001, "cell_flags")


def test_matrix_mean_equals_overall_scores(spark, flags):
    _, cell_flags = flags
    sums = defaultdict(lambda: [0.0, 0])
    for r in cells.entity_matrix(cell_flags).groupBy("snapshot_date", "dimension").agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")
    ).collect():
        sums[(r[0], r[1])] = [r["s"], r["n"]]
    overall = {}
    for r in cells.completeness_overall(cell_flags).collect():
        overall[(r[0], "Completeness")] = r["score"]
    for r in cells.accuracy_overall(cell_flags).collect():
        overall[(r[0], "Accuracy")] = r["score"]
    for r in cells.validity_overall(cells.validity_by_entity(cell_flags)).collect():
        overall[(r[0], "Validity")] = r["score_lower"]
    assert set(overall) == set(sums)
    for k, score in overall.items():
        s, n = sums[k]
        assert s / n * 100 == pytest.approx(score)


def test_lower_bound_never_exceeds_upper(flags):
    _, cell_flags = flags
    by_entity = cells.validity_by_entity(cell_flags)
    assert by_entity.where(F.col("lower") > F.col("upper")).count() == 0
    table = cells.validity_by_table(cell_flags, by_entity)
    assert table.where(F.col("score_lower") > F.col("score_upper")).count() == 0


@pytest.mark.parametrize(
    "name", ["scorecard", "completeness_overall", "validity_overall", "accuracy_overall", "entity_matrix"]
)
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(flag_scores, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    if name.endswith("_overall"):
        assert "FullOuter" not in plan
