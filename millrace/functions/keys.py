"""Surrogate keys. A key is null if any of its parts is null, so that not-null tests catch the row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    shiftrightunsigned,
    unix_micros,
    xxhash64,
)

from millrace.functions import ColumnOrName, as_column


def concat_key_parts(*parts: ColumnOrName) -> Column:
    """Concatenate parts into an unhashed key, which is as unique as its MD5 digest and cheaper to compute."""
    return concat(*(as_column(part).cast("string") for part in parts))


def session_key(visitor_id: ColumnOrName, visit_id: ColumnOrName) -> Column:
    """Hash the visitor and visit ids into a key. There is no separator, so ('12', 345) and ('123', 45) collide."""
    return md5(concat_key_parts(visitor_id, visit_id))


def channel_date_key(date: ColumnOrName, group: ColumnOrName) -> Column:
    return md5(concat_key_parts(date, group))


def version_id(name: ColumnOrName, valid_from: ColumnOrName) -> Column:
    """Hash `name` and `valid_from` into a deterministic id, so a rebuilt history has the same ids in any time zone."""
    return md5(concat_key_parts(unix_micros(valid_from), lit("|"), name))


def draw(*parts: ColumnOrName) -> Column:
    """Hash the parts to a deterministic uniform value in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*parts), 11) / 2.0**53
