"""Daily quality counts over the lab message feed, as a Structured Streaming job.

The feed is read with ``readStream`` from a Parquet folder.  Each micro-batch
is handled in ``foreachBatch``:

1. its rows are stored under ``rows/received_month=<m>/batch=<id>``
   (overwriting that batch's folders, so a batch replayed after a restart
   replaces itself instead of doubling), and
2. the daily counts of every day the batch touched are recomputed from the
   stored rows of those days' months only; the new version of the daily
   table keeps the other days as they were and takes the recomputed ones.

Distinct counts (results, whole-row repeats) are therefore exact per day, late
rows update the day they belong to, and the streaming checkpoint makes a
restart resume after the last committed batch without losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.checks import numeric_text
from qualitas.operators.labs import is_late, match_reason
from qualitas.sources.storage import current_version, write_next_version, write_partitions

DAY = "received_day"
MONTH = "received_month"


def daily_counts(feed: DataFrame) -> DataFrame:
    """Daily counts over stored feed rows (one row per UTC day of receipt)."""
    per_day = feed.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("result_id").alias("distinct_results"),
        F.count_if(numeric_text(F.col("value_text"))).alias("numeric_values"),
        F.count_if(is_late(F.col("collected_at"), F.col("received_at"))).alias("late"),
    )
    distinct_rows = (
        feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n")).groupBy(DAY).agg(F.count(F.lit(1)).alias("d"))
    )
    return per_day.join(distinct_rows, DAY).select(
        DAY, "messages", "distinct_results", (F.col("messages") - F.col("d")).alias("resent"), "numeric_values", "late"
    )


def patient_counts(feed: DataFrame, key: str = "pnum") -> DataFrame:
    """Messages per day and patient id, to be matched with the registry when the counts are read."""
    return feed.groupBy(DAY, key).agg(F.count(F.lit(1)).alias("n"))


COUNTS = {"daily": daily_counts, "by_patient": patient_counts}


def start_daily_quality(
    spark: SparkSession,
    feed_dir: str,
    schema,
    out_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
):
    """Start the stream; returns the StreamingQuery.

    ``out_dir`` holds ``rows/`` (stored feed rows by month and batch), ``daily/`` and
    ``by_patient/`` (versioned counts per day) and ``checkpoint/``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(feed_dir).withColumn(DAY, F.to_date(F.col("received_at")))
    rows_dir = f"{out_dir}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn(MONTH, F.date_format(DAY, "yyyy-MM")).withColumn("batch", F.lit(batch_id))
        # Dynamic overwrite replaces only this batch's (month, batch) folders,
        # so a replayed batch replaces itself.  Rebalancing by month writes few
        # files per month; adaptive execution still splits a month too large
        # for one task.
        write_partitions(staged.hint("rebalance", MONTH), rows_dir, [MONTH, "batch"])
        touched = staged.select(DAY, MONTH).distinct().collect()
        months = sorted({r[MONTH] for r in touched})
        days = spark.createDataFrame([(r[DAY],) for r in touched], f"{DAY} date")
        # Only the months this batch touched are read back: partition pruning
        # keeps the work proportional to the batch, not to the whole feed.
        stored = spark.read.parquet(rows_dir).where(F.col(MONTH).isin(*months)).drop(MONTH, "batch")
        stored = stored.join(F.broadcast(days), DAY, "left_semi")
        for name, count in COUNTS.items():
            fresh = count(stored)
            current = current_version(spark, f"{out_dir}/{name}")
            if current is not None:
                kept = spark.read.parquet(current).join(F.broadcast(days), DAY, "left_anti")
                fresh = kept.select(*fresh.columns).unionByName(fresh)
            write_next_version(spark, fresh, f"{out_dir}/{name}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(spark: SparkSession, out_dir: str, patients: DataFrame, key: str = "pnum") -> DataFrame:
    """The latest daily counts, with the messages of patients who are not registered now.

    A patient may be registered after the first messages arrive, so these are counted here and
    not when a batch comes in.  Counts without a version are rebuilt from the stored rows: this
    covers a stop between storing a batch and committing its counts when no later batch arrives
    to replay it.
    """
    found = {}
    for name, count in COUNTS.items():
        current = current_version(spark, f"{out_dir}/{name}")
        if current is None:
            found[name] = write_next_version(spark, count(spark.read.parquet(f"{out_dir}/rows").drop(MONTH, "batch")), f"{out_dir}/{name}")
        else:
            found[name] = spark.read.parquet(current)
    unmatched = match_reason(found["by_patient"], patients, key).where("reason is not null").groupBy(DAY).agg(F.sum("n").alias("unmatched"))
    cols = ["messages", "distinct_results", "resent", "numeric_values", "unmatched", "late"]
    daily = found["daily"].drop("unmatched").join(unmatched, DAY, "left").withColumn("unmatched", F.coalesce("unmatched", F.lit(0)))
    return daily.select(F.col(DAY).cast("date").alias(DAY), *[F.col(c).cast("bigint").alias(c) for c in cols])
