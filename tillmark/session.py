"""Spark session setup with recommended settings for these jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let adaptive query execution (AQE) choose between a size-based broadcast and splitting skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every expression adds significant overhead to short-running reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_settings_lock = Lock()


def build_session(
    app_name: str = "tillmark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `settings` override the recommended settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object], defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, e.g. while a streaming query copies them at startup.

    The `defaults` apply only to keys that are not already set in the session.
    """
    with _settings_lock:
        original_settings = {
            name: spark.conf.get(name, None) for name in (*settings, *defaults)
        }
        for name, value in original_settings.items():
            spark.conf.set(name, settings.get(name) or value or defaults[name])
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
