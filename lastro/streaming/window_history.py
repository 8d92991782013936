"""Event-time ingestion into a store keyed by id and timestamp, with one document per id and window."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.config import JobConfig
from lastro.functions.times import parse_rfc3339, window_start_seconds
from lastro.operators.decode import add_keys_from_json_paths
from lastro.operators.latest import get_latest_per_key
from lastro.schema import ARRIVAL_ORDER, RECEIVABLE_ID
from lastro.session import resolve_output_dir, materialize
from lastro.sinks.connectors import write_to_connector
from lastro.sinks.tables import KeyedTable
from lastro.sources.feeds import Feed
from lastro.streaming.intake import dead_letter_table, make_validating_handler
from lastro.streaming.runner import StreamRun, run_stream

_ITEM_KEY = [RECEIVABLE_ID, "sort_key"]
_WINDOW_KEY = [RECEIVABLE_ID, "window_start"]
_DOCUMENT_SCHEMA = """
    doc_id string, id_recebivel string, window_start bigint, window_end bigint, event_count bigint,
    history_count bigint, total_event_count bigint,
    records array<struct<received_at: timestamp, topic: string, partition_no: int,
                         record_offset: bigint, payload: string>>"""


class WindowHistoryJob:
    """Index each event-time window's raw records with the cumulative count of stored events at its end.

    The sort key path must point to the event's RFC 3339 timestamp. Late records are never dropped:
    a record that falls in an old window also updates the history counts of later windows.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark = spark
        self.config = config
        self.store = KeyedTable(
            spark,
            config.store,
            _ITEM_KEY,
            merge=lambda df: get_latest_per_key(df, _ITEM_KEY, ARRIVAL_ORDER),
        )
        self.index = KeyedTable(spark, config.index, _WINDOW_KEY, _DOCUMENT_SCHEMA)
        self.dead_letters = dead_letter_table(spark, config.dead_letters)

    def run(self, feed: Feed | None = None) -> StreamRun:
        """Ingest ``feed``, which defaults to the configured source."""
        feed = feed or self.config.open_feed(self.spark)
        stream = (
            add_keys_from_json_paths(
                feed.for_parsing(), self.config.id_path, self.config.sort_key_path
            )
            .drop("document")
            .withColumn("event_time", parse_rfc3339("sort_key"))
            .withColumn(
                "reason",
                F.coalesce(
                    "reason", F.when(F.col("event_time").isNull(), "bad_timestamp")
                ),
            )
            .withColumn(
                "window_start",
                window_start_seconds("event_time", self.config.window_seconds) * 1000,
            )
        )
        return run_stream(
            feed,
            stream,
            make_validating_handler(self.dead_letters, self.process),
            self.config.checkpoint,
        )

    def process(self, events: DataFrame, batch_label: str) -> Mapping[str, int]:
        """Upsert a batch's valid events into the store, then write the affected documents."""
        affected_keys = self.store.upsert(
            get_latest_per_key(events.drop("record_key"), _ITEM_KEY, ARRIVAL_ORDER),
            batch_label,
        )
        documents = self.index.upsert(
            self._changed_documents(events, affected_keys), batch_label
        )
        if self.config.index_connector:
            write_to_connector(documents, self.config.index_connector)
        return {"documents_written": documents.count()}

    def _changed_documents(
        self, events: DataFrame, affected_keys: DataFrame
    ) -> DataFrame:
        """Rebuild the documents whose counts changed, fetching payloads only for those documents."""
        changed_counts = materialize(self._changed_counts(events, affected_keys))
        indexed_records = self.index.lookup(
            changed_counts, crowded=True, by="doc_id"
        ).select(*_WINDOW_KEY, "records")
        incoming_records = events.select(
            *_WINDOW_KEY, F.array(F.struct(*ARRIVAL_ORDER, "payload")).alias("records")
        )
        aggregates = [
            F.max(name).alias(name)
            for name in changed_counts.columns
            if name not in _WINDOW_KEY
        ]
        return (
            changed_counts.unionByName(
                indexed_records.union(incoming_records), allowMissingColumns=True
            )
            .groupBy(*_WINDOW_KEY)
            .agg(
                *aggregates,
                F.sort_array(F.flatten(F.collect_list("records"))).alias("records"),
            )
            .select(*changed_counts.columns, "records")
        )

    def _changed_counts(self, events: DataFrame, affected_keys: DataFrame) -> DataFrame:
        stored_items = self.store.lookup(
            affected_keys, crowded=True, without=["payload"]
        ).select(*_WINDOW_KEY, "sort_key")
        indexed_counts = self.index.lookup(
            affected_keys, crowded=True, without=["records"]
        )
        windows = (
            stored_items.unionByName(
                events.select(*_WINDOW_KEY, "record_offset"), allowMissingColumns=True
            )
            .unionByName(
                indexed_counts.select(*_WINDOW_KEY, "event_count", "history_count"),
                allowMissingColumns=True,
            )
            .groupBy(*_WINDOW_KEY)
            .agg(
                F.count("sort_key").alias("items"),
                F.count("record_offset").alias("arrivals"),
                (
                    F.coalesce(F.max("event_count"), F.lit(0))
                    + F.count("record_offset")
                ).alias("event_count"),
                F.max("history_count").alias("before"),
            )
            # After aggregation, the running sum processes only one narrow row per window.
            .withColumn(
                "history_count",
                F.sum("items").over(
                    Window.partitionBy(RECEIVABLE_ID).orderBy("window_start")
                ),
            )
        )
        window_end = F.col("window_start") + self.config.window_seconds * 1000
        return windows.filter("arrivals > 0 or history_count != before").select(
            F.concat_ws("_", RECEIVABLE_ID, window_end).alias("doc_id"),
            *_WINDOW_KEY,
            window_end.alias("window_end"),
            "event_count",
            "history_count",
            (F.col("event_count") + F.col("history_count")).alias("total_event_count"),
        )

    def counts(self) -> DataFrame:
        """Return the indexed documents without the ``records`` column."""
        return self.index.read().select(
            "doc_id",
            *_WINDOW_KEY,
            "window_end",
            "event_count",
            "history_count",
            "total_event_count",
        )


def window_history_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Index one document per receivable and event-time window, with its cumulative event count."""
    job_config = (
        JobConfig.load(config) if config else JobConfig.bundled("window_history")
    )
    job = WindowHistoryJob(
        spark,
        job_config.replaying(
            data_dir, resolve_output_dir(spark, out_dir, "window_history")
        ),
    )
    job.run()
    return job.counts()
