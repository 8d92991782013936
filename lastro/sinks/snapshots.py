"""Periodic snapshots that can be rewritten independently of each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro import files
from lastro.session import make_timestamped_name


def write_snapshots(df: DataFrame, base_dir: str, period_col: str) -> None:
    """Write one snapshot per value of ``period_col``. They are committed together once all are written."""
    run_numbers = [
        int(run_dir.split("_")[0])
        for run_dir in files.list_committed_dirs(df.sparkSession, base_dir)
    ]
    run_dir = make_timestamped_name(f"{max(run_numbers, default=0) + 1:09d}")
    df.withColumn("snapshot", F.col(period_col)).write.partitionBy("snapshot").parquet(
        f"{base_dir}/{run_dir}"
    )


def read_snapshots(
    spark: SparkSession, base_dir: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest committed snapshot for each period."""
    latest_paths = {
        snapshot: f"{base_dir}/{run_dir}/{snapshot}"
        for run_dir in files.list_committed_dirs(spark, base_dir)
        for snapshot in files.list_dir(spark, f"{base_dir}/{run_dir}")
        if snapshot.startswith("snapshot=")
    }
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("recursiveFileLookup", "true").parquet(*latest_paths.values())
