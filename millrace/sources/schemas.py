"""Schema validation for Parquet files. Without it, Spark would silently read a missing field as null."""

from __future__ import annotations

import json
import sys
from collections.abc import Collection, Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import md5
from pyspark.sql.types import ArrayType, DataType, StructType

from millrace.errors import FieldMismatchError
from millrace.operators.frames import create_small_dataframe

# Pickle the task function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many files, opening each one is faster than launching tasks to group them by schema.
_SMALL_FILE_COUNT = 4


def iter_leaf_fields(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the dotted path and data type of each leaf field."""
    if isinstance(data_type, ArrayType):
        yield from iter_leaf_fields(data_type.elementType, path)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_fields(field.dataType, (*path, field.name))
    else:
        yield ".".join(path), data_type


def validate_file_schemas(
    spark: SparkSession, files: Collection[str], expected_schema: StructType
) -> None:
    """Raise `FieldMismatchError` for the first file URI with a missing field or a type mismatch.

    Field order and extra fields are ignored.
    """
    for file in sorted(
        files
        if len(files) <= _SMALL_FILE_COUNT
        else _select_one_file_per_schema(spark, files)
    ):
        for field_path, reason in _find_schema_mismatches(
            expected_schema, spark.read.parquet(unquote(file)).schema
        ):
            raise FieldMismatchError(file, field_path, reason)


def _find_schema_mismatches(
    expected: DataType, actual: DataType | None, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    if actual is None:
        yield ".".join(path), "missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            expected.elementType, actual.elementType, path
        )
    elif isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            yield from _find_schema_mismatches(
                field.dataType, actual_types.get(field.name), (*path, field.name)
            )
    elif expected != actual:
        yield ".".join(path), "type"


def _select_one_file_per_schema(
    spark: SparkSession, files: Collection[str]
) -> list[str]:
    """Read footers on the executors and return one file per distinct schema, plus any that PyArrow cannot read."""
    files_df = create_small_dataframe(spark, ([file] for file in files), "file string")
    schemas_df = files_df.mapInArrow(_read_file_schemas, "file string, layout string")
    return [
        row[1] for row in schemas_df.groupBy(md5("layout")).agg(F.min("file")).collect()
    ]


def _read_file_schemas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_schema_key(file: str) -> str:
        try:
            schema = pq.read_schema(file.replace("s3a://", "s3://"))
        except (OSError, pa.ArrowException):
            return file
        return json.dumps([(field.name, str(field.type)) for field in schema])

    for batch in batches:
        yield batch.append_column(
            "layout",
            pa.array(map(get_schema_key, batch["file"].to_pylist()), pa.string()),
        )
