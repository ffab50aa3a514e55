"""Replay of stored exports through a streaming job, to simulate late data and restarts.

A replay copies the exports into separate deliveries. A plain backfill from a source folder of many
files needs no copy: start the job with that folder as its `inbox`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from millrace.sources.folders import Folder
from millrace.sources.scratch import create_scratch_folder, scratch_scope
from millrace.sources.store import TableStore, collect_partition_values
from millrace.streaming.jobs import StreamJob

DEFAULT_NUM_DELIVERIES = 3


def replay(
    spark: SparkSession,
    source_dir: str,
    job: StreamJob,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> TableStore:
    """Split the job's inputs into deliveries, process them in arrival order, and return the resulting store.

    The job stops after each delivery and restarts from its checkpoint for the next.
    """
    root = create_scratch_folder(spark, "stream")
    with scratch_scope():
        work_dir = Folder(spark, create_scratch_folder(spark, "deliveries"))
        for export in job.inputs:
            df, staging_path = export.read(spark, source_dir), export.path(
                f"{work_dir.path}/waiting"
            )
            _with_delivery_index(
                df, export.arrival_day, num_deliveries
            ).write.partitionBy("delivery").parquet(staging_path)
            if not work_dir.names(f"{export.path('waiting')}/delivery=0"):
                df.limit(0).write.parquet(f"{staging_path}/delivery=0")

        for delivery_index in range(num_deliveries):
            for folder in work_dir.names(f"waiting/*/delivery={delivery_index}"):
                work_dir.rename(folder, folder.replace("waiting", "inbox", 1))
            job.start(spark, f"{work_dir.path}/inbox", root).awaitTermination()
    return TableStore(spark, root)


def _with_delivery_index(
    df: DataFrame, arrival_day: str, num_deliveries: int
) -> DataFrame:
    """Add a zero-based `delivery` index that splits the arrival days into equal ranges. Null dates get index 0."""
    day = expr(arrival_day).cast("string")
    days = sorted(collect_partition_values(df, day) - {None})
    boundaries = (
        {days[len(days) * i // num_deliveries] for i in range(1, num_deliveries)}
        if days
        else set()
    )
    boundary_flags = (
        when(day >= boundary, 1).otherwise(0) for boundary in sorted(boundaries)
    )
    return df.withColumn("delivery", sum(boundary_flags, lit(0)))
