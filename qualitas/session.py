"""A SparkSession configured for the quality jobs.

Adaptive execution re-plans joins and aggregations from measured sizes: it
broadcasts a join side only once its shuffle output is measured below the
threshold, splits skewed join partitions (a placeholder key can hold a large
share of a table), and coalesces small shuffle partitions.  Timestamps are
read as UTC so day boundaries do not move with the driver's zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "qualitas", **conf: str) -> SparkSession:
    """Get or create a session with the settings above, plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
