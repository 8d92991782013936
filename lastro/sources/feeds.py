"""Input feeds for streaming jobs: Kafka, landing directories and table replays."""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lastro import files
from lastro.functions.columns import array_bisect_left
from lastro.schema import POSITION_FIELDS, TABLE_SCHEMAS
from lastro.session import get_conf_bytes, make_timestamped_name
from lastro.sources.tables import (
    read_table,
    repartition_for_parsing,
    read_parquet_schema,
    table_path,
)

# Session config key for the size of a micro-batch, in bytes of Parquet input.
BATCH_BYTES_KEY = "spark.lastro.batchBytes"
_DEFAULT_BATCH_BYTES = "16g"


def _no_pending_batches() -> bool:
    return False


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with its trigger settings and source metadata.

    ``trigger_seconds`` is the processing-time trigger interval; without it the job processes the
    available data and stops. ``file_count`` and ``size`` describe the entire input of a bounded
    feed. ``row_count``, if set, lets an interval-triggered job stop once it has read all rows.
    ``deliver`` releases the next slice of an ordered replay and returns whether there was one.
    ``producer`` is the running upstream query that writes the rows; the job stops when it does.
    """

    rows: DataFrame
    trigger_seconds: float | None = None
    file_count: int | None = None
    size: int | None = None
    row_count: int | None = None
    deliver: Callable[[], bool] = _no_pending_batches
    producer: StreamingQuery | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def is_one_batch(self) -> bool:
        """Whether the feed is bounded and fits in a single micro-batch."""
        return (
            self.size is not None
            and self.size <= get_batch_bytes(self.spark)
            and self.deliver is _no_pending_batches
        )

    def for_parsing(self, partition_cols: Sequence[str] = POSITION_FIELDS) -> DataFrame:
        """Return the rows, repartitioned if the backlog has too few files to use the available cores."""
        if self.size is None:
            return self.rows
        return repartition_for_parsing(
            self.rows, self.file_count, self.size, *partition_cols
        )


def build_kafka_options(
    servers: str, topics: Sequence[str], overrides: Mapping[str, str]
) -> dict[str, str]:
    """Build Kafka source options that by default start at the earliest offsets and tolerate data loss."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        **overrides,
    }


def from_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return messages.select(
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("received_at"),
    )


def create_kafka_feed(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> Feed:
    """Create a single feed from several Kafka topics. Requires Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(servers, topics, options or {})
    )
    return Feed(from_kafka_rows(reader.load()))


def get_batch_bytes(spark: SparkSession) -> int:
    return get_conf_bytes(spark, BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES)


def _slice_count(spark: SparkSession, size_bytes: int) -> int:
    return math.ceil(size_bytes / get_batch_bytes(spark))


def landing_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> Feed:
    """Stream a Parquet landing directory as an unbounded feed, in batches of whole files, oldest first."""
    return Feed(table_feed(spark, path, schema, options).rows)


def table_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> Feed:
    """Stream a static Parquet file or directory in place, recording its size so jobs can adapt to it."""
    file_count, size_bytes = files.get_disk_usage(spark, path)
    options = dict(options or {})
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(get_batch_bytes(spark)))
    reader = spark.readStream.schema(
        schema or read_parquet_schema(spark, path)
    ).options(**options)
    # The file source requires a directory or a glob, so convert a single file's path to a glob.
    source_path = (
        re.sub(r"[^/]+$", r"{\g<0>}", path) if files.is_file(spark, path) else path
    )
    return Feed(reader.parquet(source_path), file_count=file_count, size=size_bytes)


def create_ordered_feed(
    spark: SparkSession,
    path: str,
    order_by: str,
    replay_dir: str,
    min_batches: int = 2,
    schema: StructType | str | None = None,
) -> Feed:
    """Replay a Parquet table in batches ordered by a non-null numeric or timestamp column.

    The table is staged in ``replay_dir``, range-partitioned into slices at quantiles of the column.
    Slices are moved to the stream's inbox one at a time, so ordering does not depend on file
    modification times. Equal values go to the same slice. Reusing the directory resumes with the
    remaining slices, followed by any files added to the table since, which are ordered separately.
    """
    schema = schema or read_parquet_schema(spark, path)
    source_feed = table_feed(
        spark, path, schema, {"maxBytesPerTrigger": str(2**63 - 1)}
    )
    staging_dir = f"{replay_dir}/staging"
    inbox_dir = f"{replay_dir}/inbox"

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        load_dir = f"{staging_dir}/{batch_id:09d}"
        if files.list_committed_dirs(spark, load_dir):
            return
        num_slices = max(min_batches, _slice_count(spark, source_feed.size), 2)
        sort_key = F.col(order_by).cast("double")
        if bounds := batch.agg(
            F.percentile_approx(
                sort_key, [n / num_slices for n in range(1, num_slices)]
            )
        ).first()[0]:
            sliced = batch.withColumn(
                "slice", array_bisect_left(F.lit(bounds), sort_key, len(bounds))
            )
            sliced.write.partitionBy("slice").parquet(
                f"{load_dir}/{make_timestamped_name('slices')}"
            )

    # This query's checkpoint tracks which files have been staged.
    writer = source_feed.rows.writeStream.foreachBatch(stage_batch).option(
        "checkpointLocation", f"{replay_dir}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    def release_next_slice() -> bool:
        for load_id in files.list_dir(spark, staging_dir):
            slices_dir = f"{staging_dir}/{load_id}/{files.list_committed_dirs(spark, f'{staging_dir}/{load_id}')[0]}"
            names = files.list_dir(spark, slices_dir)
            if pending := [
                int(name.removeprefix("slice="))
                for name in names
                if name.startswith("slice=")
            ]:
                files.move(
                    spark,
                    f"{slices_dir}/slice={min(pending)}",
                    f"{inbox_dir}/{load_id}_{min(pending):09d}",
                )
                return True
        return False

    files.make_dirs(spark, inbox_dir)
    stream_df = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(inbox_dir)
    )
    return Feed(
        stream_df,
        file_count=source_feed.file_count,
        size=source_feed.size,
        deliver=release_next_slice,
    )


def replay_table(spark: SparkSession, data_dir: str, name: str) -> Feed:
    """Replay a table from ``data_dir`` as a feed, for jobs that do not depend on input order."""
    return table_feed(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))


def replay_table_in_order(
    spark: SparkSession,
    data_dir: str,
    name: str,
    order_by: str,
    out_dir: str,
    min_batches: int = 2,
    columns: Sequence[str] | None = None,
) -> Feed:
    """Replay a table from ``data_dir`` using ``create_ordered_feed``, staging it under ``out_dir``.

    Pass the ``columns`` the job needs in addition to ``order_by`` to avoid copying the rest.
    """
    df = read_table(spark, data_dir, name)
    schema = (df.select(order_by, *columns) if columns else df).schema
    return create_ordered_feed(
        spark,
        table_path(data_dir, name),
        order_by,
        f"{out_dir}/replay",
        min_batches,
        schema,
    )
