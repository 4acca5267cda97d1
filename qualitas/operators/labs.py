"""Quality measures of a laboratory result feed.

Lab messages arrive many per patient, are re-sent as exact repeats, and are
corrected by re-sending a result id with a later receipt time.  Everything here
is a grouped aggregate or an equi-join on a key, so it scales with the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions.checks import numeric_text, percent
from qualitas.operators.ordering import running_totals

PLACEHOLDER_PNUM = 999999999  # specimens that matched no patient carry this id
LATE_HOURS = 72


def delay_hours(collected: Column, received: Column) -> Column:
    """Hours from collection to receipt, as a fraction; works on zone-free timestamps."""
    return F.timestamp_diff("MICROSECOND", collected, received) / F.lit(3_600_000_000.0)


def is_late(collected: Column, received: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", collected, received) > F.lit(LATE_HOURS * 3_600_000_000)


def registered_keys(patients: DataFrame, key: str = "pnum") -> DataFrame:
    """Distinct registered patient ids, with a marker column for joins."""
    return patients.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_registered", F.lit(True))


def match_reason(labs: DataFrame, patients: DataFrame, key: str = "pnum") -> DataFrame:
    """``labs`` with ``reason``: no_pnum, placeholder, unregistered or NULL (matched).

    Rows whose reason needs no lookup (NULL or placeholder id, a hot key in a
    large feed) bypass the join; only the other rows are matched against the
    registered ids.
    """
    known = labs.where(F.col(key).isNull() | (F.col(key) == PLACEHOLDER_PNUM)).withColumn(
        "reason", F.when(F.col(key).isNull(), F.lit("no_pnum")).otherwise(F.lit("placeholder"))
    )
    keyed = labs.where(F.col(key).isNotNull() & (F.col(key) != PLACEHOLDER_PNUM))
    looked_up = keyed.join(registered_keys(patients, key), key, "left").select(
        *labs.columns, F.when(F.col("_registered").isNull(), F.lit("unregistered")).alias("reason")
    )
    return known.select(*labs.columns, "reason").unionByName(looked_up)


def orphan_results(labs: DataFrame, patients: DataFrame, key: str = "pnum") -> DataFrame:
    """Messages that cannot be tied to a registered patient, by site and reason."""
    orphans = match_reason(labs, patients, key).where(F.col("reason").isNotNull())
    return orphans.groupBy("lab_site", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("result_id").alias("distinct_results"),
    )


def late_arrivals(labs: DataFrame) -> DataFrame:
    """Late messages per test and month of collection."""
    collected, received = F.col("collected_at"), F.col("received_at")
    out = labs.groupBy("test_code", F.trunc(collected, "month").alias("collected_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late(collected, received)).alias("late_rows"),
        F.max(delay_hours(collected, received)).alias("max_delay_hours"),
    )
    return out.withColumn("late_share", percent(F.col("late_rows"), F.col("rows")))


def out_of_reference(labs: DataFrame) -> DataFrame:
    """Numeric values below or above the reference interval sent with them."""
    text = F.col("value_text")
    numeric = numeric_text(text)
    value = F.when(numeric, text.cast("double"))
    low, high = F.col("ref_low"), F.col("ref_high")
    interval = numeric & low.isNotNull() & high.isNotNull() & ~F.isnan(low) & ~F.isnan(high)
    out = labs.groupBy("test_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(numeric).alias("numeric_rows"),
        F.count_if(interval).alias("with_interval"),
        F.count_if(interval & (value < low)).alias("below"),
        F.count_if(interval & (value > high)).alias("above"),
    )
    return out.withColumn("out_share", percent(F.col("below") + F.col("above"), F.col("with_interval")))


def corrections_summary(labs: DataFrame) -> DataFrame:
    """How often results are re-sent or corrected, per laboratory site.

    A result's correction counts (distinct rows, distinct values) are taken
    over all its rows and attributed to every site its rows name.
    """
    distinct_rows = labs.groupBy(*labs.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_result = distinct_rows.groupBy("result_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("value_text")).alias("values"),
    )
    per_site_result = distinct_rows.groupBy("lab_site", "result_id").agg(
        F.sum("copies").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
    )
    joined = per_site_result.join(per_result, "result_id")
    out = joined.groupBy("lab_site").agg(
        F.count(F.lit(1)).alias("results"),
        F.sum("messages").alias("messages"),
        F.sum("distinct_messages").alias("distinct_messages"),
        F.count_if(F.col("versions") >= 2).alias("corrected_results"),
        F.count_if(F.col("values") >= 2).alias("value_changed"),
    )
    return out.select(
        "lab_site",
        F.col("results").cast("bigint").alias("results"),
        F.col("messages").cast("bigint").alias("messages"),
        F.col("distinct_messages").cast("bigint").alias("distinct_messages"),
        (F.col("messages") - F.col("distinct_messages")).cast("bigint").alias("resent"),
        F.col("corrected_results").cast("bigint").alias("corrected_results"),
        F.col("value_changed").cast("bigint").alias("value_changed"),
    )


def value_quantiles(labs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of numeric values per test.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across partitions.
    """
    text = F.col("value_text")
    values = labs.where(numeric_text(text)).select("test_code", text.cast("double").alias("v"))
    out = values.groupBy("test_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return out.select(
        "test_code",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def site_disagreement(labs: DataFrame) -> DataFrame:
    """How differently each laboratory's numeric values of a test are distributed from all others'.

    ``distance`` is the largest difference between the two cumulative shares
    (the Kolmogorov-Smirnov distance), from 0 to 1; units mixed up at one
    laboratory bring it close to 1.  Re-sent copies of a message count once.

    The laboratory's own share changes only at its own values.  Between two of
    them the others' share only rises, so the distance is greatest at one of its
    values or just before one, and each laboratory needs only its own values and
    the running counts of the whole test there.
    """
    messages = labs.groupBy(*labs.columns).agg(F.count(F.lit(1)).alias("copies"))
    values = messages.where(numeric_text(F.col("value_text"))).select(
        "test_code", "lab_site", F.col("value_text").cast("double").alias("value")
    )
    at_site = values.groupBy("test_code", "lab_site", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    at_test = at_site.groupBy("test_code", "value").agg(F.sum("n").alias("test_n"))
    of_site = running_totals(at_site, ["test_code", "lab_site"], ["value"], "n", "site_up_to")
    of_test = running_totals(at_test, ["test_code"], ["value"], "test_n", "test_up_to")
    site_sizes = at_site.groupBy("test_code", "lab_site").agg(F.sum("n").alias("site_values"))
    test_sizes = at_site.groupBy("test_code").agg(F.sum("n").alias("test_values"))
    sizes = site_sizes.join(test_sizes, "test_code").withColumn("other_values", F.col("test_values") - F.col("site_values"))
    sizes = sizes.withColumnRenamed("lab_site", "site")

    steps = of_site.join(of_test, ["test_code", "value"]).join(
        sizes.withColumnRenamed("test_code", "test"), (F.col("test_code") == F.col("test")) & F.col("lab_site").eqNullSafe(F.col("site"))
    )

    def apart(site: Column, test: Column) -> Column:
        return F.abs(site / F.col("site_values") - F.try_divide(test - site, F.col("other_values")))

    up_to = apart(F.col("site_up_to"), F.col("test_up_to"))
    before = apart(F.col("site_up_to") - F.col("n"), F.col("test_up_to") - F.col("test_n"))
    return steps.groupBy("test_code", "lab_site").agg(
        F.first("site_values").alias("site_values"),
        F.first("other_values").alias("other_values"),
        F.max(F.greatest(up_to, before)).alias("distance"),
    )


def latest_versions(messages: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``, columns unchanged.

    ``max`` over a struct that leads with the ordering values is a partial
    aggregate, so even a key with very many versions is reduced map-side.
    The remaining columns break exact ties deterministically.
    """
    cols = messages.columns
    pick = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols]))
    latest = messages.groupBy(key).agg(pick.alias("_m"))
    return latest.select(*[F.col(f"_m.{c}").alias(c) for c in cols])


def latest_results(labs: DataFrame) -> DataFrame:
    """Latest message per result id; on equal receipt time a correction wins."""
    order = [F.col("received_at"), (F.col("result_status") == "corrected")]
    return latest_versions(labs, "result_id", order)
