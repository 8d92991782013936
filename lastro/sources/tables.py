"""Readers for the input tables, each a ``<name>.parquet`` file or directory in the data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from lastro import files
from lastro.operators.items import cast_item_types
from lastro.schema import POSITION_FIELDS, TABLE_SCHEMAS

_ROW_GROUP_BYTES = 128 << 20
_LEAST_TASK_BYTES = 384 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read the Parquet schema, treating timestamps without a time zone as UTC instants."""
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if field.dataType == TimestampNTZType()
                else field
            )
            for field in spark.read.parquet(path).schema
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def estimate_parallelism(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for an input of this size, capped at the default parallelism."""
    return max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(size_bytes / _LEAST_TASK_BYTES),
        ),
    )


def repartition_for_parsing(
    df: DataFrame, file_count: int, size_bytes: int, *partition_cols: str
) -> DataFrame:
    """Repartition the input only if it has too few row groups to use the available cores."""
    num_partitions = estimate_parallelism(df.sparkSession, size_bytes)
    if file_count * 2 <= num_partitions and size_bytes <= file_count * _ROW_GROUP_BYTES:
        return df.repartition(num_partitions, *partition_cols)
    return df


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic records, repartitioning if needed to parse their payloads in parallel."""
    file_count, size_bytes = files.get_disk_usage(
        spark, table_path(data_dir, "topic_records")
    )
    return repartition_for_parsing(
        read_table(spark, data_dir, "topic_records"),
        file_count,
        size_bytes,
        *POSITION_FIELDS,
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receivable_events")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lifecycle_docs")


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event store and cast its numeric fields."""
    return cast_item_types(read_table(spark, data_dir, "event_store"))


def read_lookup_keys(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return the distinct non-null receivable or client keys in the lookup requests."""
    return (
        read_table(spark, data_dir, "lookup_requests")
        .select(column)
        .dropna()
        .distinct()
    )
