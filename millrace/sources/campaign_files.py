"""Reader and strict parser for the manually maintained campaign CSV files.

Spark's CSV reader is too permissive: it pads short records, drops extra fields and treats an
unclosed quote as text. A malformed line would then enter the campaign history permanently, so each
line is validated against a strict record regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    row_number,
    substr,
    try_to_timestamp,
    when,
)

# The fields of a record, in file order.
TEXT_FIELDS = ("campaign_name", "channel", "owner", "budget_tier")
FIELDS = (*TEXT_FIELDS, "updated_at")

# Possessive quantifiers never backtrack, so matching is linear in the length of the line.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(FIELDS)) + r"\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in a folder as (file_name, line_no, line) rows.

    A large file is read in several splits, so the line number is the row number within the split plus
    the line count of all preceding splits.
    """
    split_keys = ["file_name", "file_block_start"]
    text_df = spark.read.text(folder, pathGlobFilter="*.csv")
    lines_df = text_df.select(
        *(f"_metadata.{name}" for name in split_keys),
        "value",
        monotonically_increasing_id().alias("id"),
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    ) - col("lines")
    splits_df = (
        lines_df.groupBy(split_keys)
        .agg(count("*").alias("lines"))
        .withColumn("lines_before", line_offset)
    )
    numbered_df = lines_df.withColumn(
        "place", row_number().over(Window.partitionBy(split_keys).orderBy("id"))
    )
    return numbered_df.join(splits_df, split_keys).selectExpr(
        "file_name", "lines_before + place AS line_no", "value AS line"
    )


def parse_campaign_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty, non-header lines into a `valid` flag and typed fields, which are null for invalid lines."""
    fields_df = lines_df.filter("line_no > 1 AND line != ''").select(
        "file_name",
        "line_no",
        "line",
        col("line").rlike(_RECORD_PATTERN).alias("is_record"),
        *(
            _unquote(regexp_extract("line", _RECORD_PATTERN, idx)).alias(name)
            for idx, name in enumerate(FIELDS, 1)
        ),
    )
    raw_ts = col("updated_at")
    parsed_ts = when(
        raw_ts.rlike(_TIMESTAMP_PATTERN),
        try_to_timestamp(concat(raw_ts, lit("Z")), lit("yyyy-MM-dd HH:mm:ssX")),
    )
    is_valid = col("is_record") & (raw_ts.isNull() | parsed_ts.isNotNull())
    return fields_df.select(
        "file_name",
        "line_no",
        "line",
        is_valid.alias("valid"),
        *(when(is_valid, col(name)).alias(name) for name in TEXT_FIELDS),
        when(is_valid, parsed_ts).alias("updated_at"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
