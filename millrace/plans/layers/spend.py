"""Cleaned ad spend records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.channels import normalise_text, spend_channel_group
from millrace.plans.layers.raw import RAW_SPEND
from millrace.sources.exports import AD_SPEND
from millrace.sources.store import TableStore

SPEND_VIEW = "staged_spend"


def build_spend_view(raw_spend: DataFrame) -> DataFrame:
    """Normalise the channel name of each spend record and add its channel group."""
    cleaned = raw_spend.withColumn("channel", normalise_text("channel"))
    return cleaned.select(
        "spend_date",
        "channel",
        spend_channel_group("channel").alias("channel_group"),
        "daily_spend_usd",
    )


def read_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_spend_view(AD_SPEND.read(spark, source_dir))


def staged_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return a view over the raw spend table with normalised channel names and channel groups."""
    store = TableStore.temporary(spark)
    store.publish(RAW_SPEND, AD_SPEND.read(spark, source_dir))
    build_spend_view(store.read(RAW_SPEND)).createOrReplaceTempView(SPEND_VIEW)
    return spark.table(SPEND_VIEW)
