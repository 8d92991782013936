"""Utilities for reading a corpus and processing its texts in size-bounded blocks."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro import files
from lastro.functions.columns import alias_columns
from lastro.llm.words import changes, offsets
from lastro.session import materialize, settings_applied
from lastro.sources.tables import (
    repartition_for_parsing,
    table_path,
    estimate_parallelism,
)

BLOCK_BYTES = 8 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Upstream shuffle files are no longer needed once a result has been written to shared storage.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    path = table_path(data_dir, table_name)
    return repartition_for_parsing(
        spark.read.parquet(path), *files.get_disk_usage(spark, path)
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_key(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text for use as a join key. Null and empty texts have the same key."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32)).alias(
        "text_key"
    )


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def with_generator_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so the optimiser cannot inline them into the lambdas that use them."""
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns.

    Also sets the session's Arrow batch size to about one block, unless it is already configured.
    Spark's default is eight times larger, and both the JVM and the Python worker would retain
    buffers of that size.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "7m")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns
    )


def corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_group_count(spark: SparkSession, total_bytes: int, group_bytes: int) -> int:
    """Return a group count that allows at most ``group_bytes`` of text per group and keeps the cores busy."""
    return max(
        math.ceil(total_bytes / group_bytes), estimate_parallelism(spark, total_bytes)
    )


def slice_batch_evenly(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of similar total size, each exceeding ``max_size`` by at most one row."""
    row_offsets = offsets(row_sizes + 1)
    starts = np.flatnonzero(
        changes(
            row_offsets[:-1]
            * math.ceil(row_offsets[-1] / max_size)
            // max(row_offsets[-1], 1)
        )
    )
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], len(batch)])
    )


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of up to roughly ``BLOCK_BYTES`` of text."""
    for batch in batches:
        yield from slice_batch_evenly(
            batch, pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        )


def split_texts_into_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        block["text"]
        for block in split_into_blocks([pa.record_batch({"text": texts.fill_null("")})])
    )


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block of rows. The ``text`` column must not contain nulls."""

    def process_partition(batches):
        for block in split_into_blocks(batches):
            yield from func(block)

    return rows.mapInArrow(process_partition, schema)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and have Spark clean up its upstream shuffle files."""
    with settings_applied(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows.select("*"))
