"""Streaming ingestion of session shards into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.layers.raw import compute_control_totals, write_by_day
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.store import Table, TableStore
from millrace.streaming.jobs import StreamJob
from millrace.streaming.replay import replay

LANDED_SESSIONS = Table("landed_sessions", partition_by="event_date")


def land(store: TableStore, batch: DataFrame) -> None:
    write_by_day(store, LANDED_SESSIONS, batch, "shard_suffix", append=True)


LANDING = StreamJob((WEB_SESSIONS,), lambda df: df, land)


def stream_raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream sessions into a raw table across restarts and return its control totals per shard and day."""
    return compute_control_totals(
        replay(spark, source_dir, LANDING).read(LANDED_SESSIONS),
        "shard_suffix",
        "event_date",
    )
