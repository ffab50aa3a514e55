"""Filtering a large table by a set of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from millrace.operators.dedupe import join_null_safe

# IDs are also tracked by range bucket, each spanning about a day for time-based IDs. Bucket numbers wrap
# around, so the set of buckets stays bounded for any number of keys.
_KEY_BUCKET_EXPR = "pmod({} DIV 65536, 4096)"


class KeySet:
    """A DataFrame's keys, with pruning statistics collected in one pass. Matching is null-safe.

    `partitions` holds the distinct `partition_by` values as strings: one per day or month, regardless of row count.
    Matching shuffles the table unless the key set is small enough for Spark to broadcast. Match on a narrow
    projection first, then read full rows only from the matching partitions.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], partition_by: str | None = None
    ):
        self._keys = df.select(*keys)
        id_cols = [name for name, dtype in self._keys.dtypes if dtype == "bigint"]
        partitions, *ranges = df.agg(
            expr(f"collect_set(array(string({partition_by or 'NULL'})))"),
            *(
                expr(
                    f"struct(min({name}), max({name}), collect_set({_KEY_BUCKET_EXPR.format(name)}))"
                )
                for name in id_cols
            ),
        ).first()
        self.is_empty = not partitions
        self.partitions = {value for (value,) in partitions}
        self._id_ranges = dict(zip(id_cols, ranges, strict=True))

    def within_range(self, df: DataFrame) -> DataFrame:
        """Prefilter, without a shuffle, to rows whose IDs are null or within this set's ranges and buckets."""
        for name, (min_id, max_id, buckets) in self._id_ranges.items():
            in_buckets = expr(
                f"{_KEY_BUCKET_EXPR.format(name)} IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
            df = df.filter(
                col(name).between(min_id, max_id) & in_buckets | isnull(name)
            )
        return df

    def keep_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        return join_null_safe(
            self.within_range(df), self._keys, self._keys.columns, "left_semi"
        )
