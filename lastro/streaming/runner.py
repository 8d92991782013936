"""Run checkpointed streaming queries with a ``foreachBatch`` handler."""

import json
import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lastro import files
from lastro.session import settings_applied
from lastro.sinks.tables import KeyedTable, Table
from lastro.sources.feeds import Feed, table_feed
from lastro.sources.tables import estimate_parallelism

log = logging.getLogger(__name__)

# Takes a micro-batch and a batch label (an idempotency key, stable across retries); may return counts.
BatchHandler = Callable[[DataFrame, str], Mapping[str, int] | None]

_POLL_SECONDS = 0.1
_BATCH_METRICS_SCHEMA = "batch_id bigint, seconds double, counts map<string, bigint>"
_INPUT_BYTES_PER_PARTITION = 32 << 20
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamRun:
    """Metrics reported by the batch handler, persisted per batch in ``ledger``, a checkpoint subdirectory.

    ``totals`` covers the current run only. ``last_progress`` holds Spark's most recent progress reports
    from before the query stopped.
    """

    spark: SparkSession
    ledger: str
    totals: Counter = field(default_factory=Counter)
    last_progress: list = field(default_factory=list)

    def record(
        self, batch_id: int, elapsed_seconds: float, counts: Mapping[str, int]
    ) -> None:
        log.info("batch %d: %s", batch_id, counts)
        self.totals.update(counts)
        if not files.exists(self.spark, path := f"{self.ledger}/{batch_id}.json"):
            files.write_text(
                self.spark,
                path,
                json.dumps(
                    {"batch_id": batch_id, "seconds": elapsed_seconds, "counts": counts}
                ),
            )

    def batches(self) -> DataFrame:
        """Return one row of ``batch_id``, ``seconds`` and ``counts`` per batch recorded under this checkpoint."""
        paths = [self.ledger] if files.exists(self.spark, self.ledger) else []
        return self.spark.read.schema(_BATCH_METRICS_SCHEMA).json(paths)

    def lifetime_totals(self) -> Counter:
        """Return cumulative counts since the checkpoint was created, across failures and restarts."""
        sums = (
            self.batches()
            .select(F.explode("counts"))
            .groupBy("key")
            .agg(F.sum("value"))
        )
        return Counter(dict(sorted(sums.collect())))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within a ``with`` block so that multiple writes compute it only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _build_stream_settings(feed: Feed) -> dict[str, str]:
    """Default to RocksDB if no state store provider is set, and cap shuffle partitions by input size when known.

    Partitions are sized here because adaptive query execution cannot coalesce them in a stateful stream.
    """
    conf = feed.spark.conf
    settings = (
        {} if conf.get(_STATE_PROVIDER_KEY, None) else dict(_ROCKSDB_STATE_SETTINGS)
    )
    if feed.size is not None:
        num_partitions = max(
            estimate_parallelism(feed.spark, feed.size),
            math.ceil(feed.size / _INPUT_BYTES_PER_PARTITION),
        )
        settings["spark.sql.shuffle.partitions"] = str(
            min(num_partitions, int(conf.get("spark.sql.shuffle.partitions")))
        )
    return settings


def _start_query(
    feed: Feed, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    interval = (
        f"{round(feed.trigger_seconds * 1000)} milliseconds"
        if feed.trigger_seconds
        else None
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with settings_applied(feed.spark, _build_stream_settings(feed)):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def _await_termination(query: StreamingQuery, feed: Feed) -> None:
    """Wait until the query or its producer terminates, or a backlog of known size is consumed; propagate failures."""
    rows_per_batch = {}
    # Poll queries with a processing-time trigger, since a blocking JVM call cannot be interrupted cleanly.
    while feed.trigger_seconds and query.isActive:
        time.sleep(_POLL_SECONDS)
        if feed.producer and not feed.producer.isActive:
            feed.producer.awaitTermination()
            return
        if feed.row_count is not None and (progress := query.lastProgress):
            rows_per_batch[progress.batchId] = progress.numInputRows
            if sum(rows_per_batch.values()) >= feed.row_count:
                return
            if not progress.numInputRows:
                # Either the file was empty or a previous run consumed the remaining rows; only the source can tell which.
                query.processAllAvailable()
                return
    query.awaitTermination()


def run_stream(
    feed: Feed,
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    output_mode: str = "append",
) -> StreamRun:
    """Pass each micro-batch of ``stream``, which derives from ``feed``, to ``handler``.

    Returns when a bounded feed is exhausted, or earlier if other code in the session stops the query.
    If the handler raises, the batch fails with that error and is retried with the same label on
    restart.
    """
    run = StreamRun(feed.spark, f"{checkpoint_dir}/counts")
    query_id = Future()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a batch label.
        if counts := handler(batch, f"{query_id.result()}_{batch_id}"):
            run.record(batch_id, time.perf_counter() - start_time, counts)

    feed.deliver()
    while True:
        query = _start_query(
            feed,
            stream.writeStream.outputMode(output_mode).foreachBatch(on_batch),
            checkpoint_dir,
        )
        if not query_id.done():
            query_id.set_result(query.id)
        try:
            _await_termination(query, feed)
        finally:
            query.stop()
        run.last_progress = query.recentProgress
        if not feed.deliver():
            return run


@contextmanager
def relayed(feed: Feed, stream: DataFrame, folder: str) -> Iterator[Feed]:
    """Stage a stream to Parquet exactly once and yield it as a feed, so a second stateful operator can be chained."""
    path = f"{folder}/rows"
    producer = _start_query(
        feed,
        stream.writeStream.format("parquet").option("path", path),
        f"{folder}/checkpoint",
    )
    try:
        if not feed.trigger_seconds:
            producer.awaitTermination()
        staged_feed = table_feed(feed.spark, path, stream.schema)
        yield replace(feed, rows=staged_feed.rows, row_count=None, producer=producer)
    finally:
        producer.stop()


def write_batch_idempotently(
    table: Table, batch: DataFrame, batch_label: str
) -> DataFrame:
    """Write a batch once and return the written rows.

    An already written batch is only evaluated against the no-op sink, which commits the streaming state.
    """
    if table.has(batch_label):
        batch.write.format("noop").mode("append").save()
    return table.append(batch, batch_label)


def _make_write_handler(table: Table) -> BatchHandler:
    def handle_batch(batch: DataFrame, batch_label: str) -> None:
        write_batch_idempotently(table, batch, batch_label)

    return handle_batch


def append_stream(
    feed: Feed, stream: DataFrame, out_dir: str, table_name: str
) -> DataFrame:
    """Append each row of a stream to a table exactly once, and return the table's rows."""
    table = Table(feed.spark, f"{out_dir}/{table_name}", stream.schema)
    run_stream(feed, stream, _make_write_handler(table), f"{out_dir}/checkpoint")
    return table.read()


def upsert_stream(
    feed: Feed, updates: DataFrame, keys: Sequence[str], out_dir: str, table_name: str
) -> tuple[DataFrame, StreamRun]:
    """Upsert a streaming aggregation's updated rows after each batch; return the table's rows and the run metrics."""
    table = KeyedTable(feed.spark, f"{out_dir}/{table_name}", keys, updates.schema)
    run = run_stream(
        feed, updates, _make_write_handler(table), f"{out_dir}/checkpoint", "update"
    )
    return table.read(), run
