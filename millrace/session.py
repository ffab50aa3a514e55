"""SparkSession setup and configuration helpers for the CLI and tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, task startup and codegen cost more than opening and listing files.
_LOCAL_MODE_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("millrace").config(map=_COMMON_SETTINGS)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_MODE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_setting_as_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as `16m`, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | None) -> Iterator[None]:
    """Temporarily override a session setting within a `with` block. A value of None leaves it unchanged."""
    previous_value = spark.conf.get(key, None)
    if value is not None:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
