"""A SparkSession configured for the loads and reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for load stamps, adaptive execution for
# runtime broadcast decisions, partition coalescing and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # MIN/MAX/COUNT over Parquet answered from file footers (max surrogate ids).
    "spark.sql.parquet.aggregatePushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key != "spark.sql.ansi.enabled":
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "loomhouse", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
