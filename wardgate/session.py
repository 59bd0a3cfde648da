"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every run and micro-batch generates the same code, which overflows the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the INT96 default, this type has statistics that let readers skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("wardgate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which all feeds assume for naive timestamps and day and month boundaries."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
