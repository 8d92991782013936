"""Search index feed: a snapshot of each updated receivable's document at the end of every window."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.config import JobConfig
from lastro.functions.times import window_start_seconds
from lastro.operators.fold import build_document_columns
from lastro.operators.latest import get_latest_per_key
from lastro.plans.documents import conform_to_mapping
from lastro.schema import (
    BASE_FIELDS,
    DOCUMENT_FIELDS,
    OPERATIONS,
    RECEIVABLE_ID,
    SCHEDULING,
    TABLE_SCHEMAS,
    WINDOW_BOUNDS,
)
from lastro.session import resolve_output_dir
from lastro.sinks.connectors import write_to_connector
from lastro.sinks.tables import WRITE_NO, KeyedTable
from lastro.sources.feeds import Feed, replay_table_in_order
from lastro.streaming.lifecycle import (
    LifecycleJob,
    latest_item_aggregates,
    build_seeded_replay_config,
)


class IndexFeedJob(LifecycleJob):
    """Upsert per-window document snapshots into the ``feed`` table and the latest snapshot into the index.

    Batches must arrive in ``received_at`` order. All sinks receive valid or null dates, and window
    bounds in milliseconds.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        if config.index_seed or config.keep_every_operation:
            raise ValueError(
                "the feed needs an index that starts empty and a store keyed by type"
            )
        super().__init__(spark, config)
        schema = TABLE_SCHEMAS["lifecycle_docs"]
        self.feed = KeyedTable(
            spark, f"{config.index}_feed", [RECEIVABLE_ID, "window_start"], schema
        )
        self.index = KeyedTable(
            spark,
            config.index,
            [RECEIVABLE_ID],
            schema,
            lambda df: _get_latest_documents(df, WRITE_NO),
        )

    def keeps_state(self, feed: Feed) -> bool:
        """Disable streaming state: it only exposes items as of the end of a batch, not their prior values."""
        return False

    def process(self, events: DataFrame, batch_label: str) -> Mapping[str, int]:
        # Write the store last so that a retried batch starts from the same items.
        events = events.drop("record_key", "payload")
        documents = self.feed.upsert(self._window_documents(events), batch_label)
        self.index.upsert(_get_latest_documents(documents), batch_label)
        if self.config.index_connector:
            write_to_connector(
                self.index.lookup(documents), self.config.index_connector
            )
        self.write_store(events, batch_label)
        return {"documents_written": documents.count()}

    def _window_documents(self, events: DataFrame) -> DataFrame:
        """Build a document snapshot for each receivable and window with new events.

        Stored items count toward their original arrival window. Records are first aggregated to one row per window.
        """
        window_seconds = self.config.window_seconds
        new_events = events.withColumns(
            {
                "window_start": window_start_seconds("received_at", window_seconds),
                "window_events": F.lit(1),
                "is_new": F.lit(True),
            }
        )
        latest_aggs = latest_item_aggregates()
        running_window = Window.partitionBy(RECEIVABLE_ID).orderBy("window_start")
        snapshots = (
            new_events.unionByName(self.store.lookup(events), allowMissingColumns=True)
            .groupBy(RECEIVABLE_ID, "window_start")
            .agg(
                *(agg.alias(name) for name, agg in latest_aggs.items()),
                F.sum("window_events").cast("int").alias("quantidade_eventos"),
                F.bool_or("is_new").alias("is_new"),
            )
            .withColumns(
                {
                    name: F.last(name, ignorenulls=True).over(running_window)
                    for name in latest_aggs
                }
            )
            .filter("is_new")
        )
        base = F.col(SCHEDULING.name)
        entries = {
            op: F.when(
                F.col(op.name).isNotNull(),
                F.struct(*(f"{op.name}.{name}" for name in op.entry_fields)),
            )
            for op in OPERATIONS
        }
        bounds = {"window_end": F.col("window_start") + window_seconds}
        documents = snapshots.withColumns(
            {name: base[name] for name in BASE_FIELDS}
            | build_document_columns(base, entries)
            | bounds
        )
        return conform_to_mapping(documents).select(*DOCUMENT_FIELDS, *WINDOW_BOUNDS)


def _get_latest_documents(documents: DataFrame, *tiebreakers: str) -> DataFrame:
    return get_latest_per_key(
        documents, [RECEIVABLE_ID], ["window_start", *tiebreakers]
    )


def index_upsert_feed_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Stream per-window documents for updated receivables to the search index and return the feed table."""
    out_dir = resolve_output_dir(spark, out_dir, "index_feed")
    job = IndexFeedJob(
        spark,
        replace(build_seeded_replay_config(data_dir, out_dir, config), index_seed=None),
    )
    job.run(
        replay_table_in_order(spark, data_dir, "topic_records", "received_at", out_dir)
    )
    return job.feed.read().select(RECEIVABLE_ID, *WINDOW_BOUNDS, *DOCUMENT_FIELDS[1:])
