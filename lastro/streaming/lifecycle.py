"""Main streaming job: ingest the topics into the keyed event store and update the document index.

Each batch is decoded, rejected records go to the dead-letter table, and valid events are upserted
into the store. Only then are the affected receivables' documents rebuilt from their stored history.

Each item holds its arrival metadata and its key's record count for that arrival window. Merging
items is order-independent, so late records are never dropped and the result does not depend on
batch boundaries.

Files do not support point lookups, so a multi-batch stream also keeps each receivable's three latest
items (one per event type) in Spark's keyed state, making batch cost independent of store size. Items
written to the store by other sources are loaded into that state once. For a single-batch backlog, or
a store with unbounded items per receivable, the same documents are built directly from the store.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro import files
from lastro.config import JobConfig
from lastro.functions.events import is_type
from lastro.functions.money import finite_or_null
from lastro.functions.payloads import ATTRIBUTE_SCHEMA, members, typed_attributes
from lastro.functions.times import window_start_seconds
from lastro.operators.decode import (
    column_name,
    decode,
    add_keys_from_json_paths,
    rejection_reason,
)
from lastro.operators.fold import (
    INDEX_FIELDS,
    paginate_entries,
    finalize_documents,
    build_documents_from_history,
    build_documents_from_items,
)
from lastro.operators.items import (
    ITEM_FIELDS,
    OPERATION_KEY,
    TYPE_KEY,
    item_columns,
    cast_item_types,
    with_item_key,
)
from lastro.operators.joins import join_lookup
from lastro.operators.latest import get_latest_per_key
from lastro.plans.documents import conform_to_mapping
from lastro.schema import (
    ARRIVAL_ORDER,
    BASE_FIELDS,
    EVENT_FIELDS,
    EVENT_TYPES,
    OPERATIONS,
    RECEIVABLE_ID,
    TABLE_SCHEMAS,
    EVENT_TYPE,
    WINDOW_BOUNDS,
)
from lastro.session import (
    resolve_output_dir,
    materialize,
    run_concurrently,
    make_timestamped_name,
)
from lastro.sinks.connectors import write_to_connector
from lastro.sinks.tables import KeyedTable
from lastro.sources.feeds import Feed
from lastro.sources.tables import table_path
from lastro.streaming.intake import (
    dead_letter_table,
    validate_and_route_batch,
    make_validating_handler,
)
from lastro.streaming.runner import StreamRun, cached, run_stream

# Ingestion metadata stored with each event. Null for items that predate the stream.
_TRACKING_FIELDS = {
    "received_at": "timestamp",
    "topic": "string",
    "partition_no": "int",
    "record_offset": "bigint",
    "window_start": "bigint",
    "window_events": "bigint",
}
_DOCUMENT_INPUT_FIELDS = (
    EVENT_TYPE,
    *BASE_FIELDS,
    "event_ts",
    *(name for op in OPERATIONS for name in op.entry_fields),
)


def latest_item_aggregates() -> dict[str, Column]:
    """Return aggregates, keyed by event type name, that select the latest item's document input fields."""
    return {
        event_type.name: F.max_by(
            F.struct(*_DOCUMENT_INPUT_FIELDS),
            F.when(is_type(event_type), F.struct(*ARRIVAL_ORDER)),
        )
        for event_type in EVENT_TYPES
    }


def _payload_if_rejected() -> Column:
    return F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")


class LifecycleJob:
    """Ingest events using the fixed event schema.

    Documents use '' and 0 for missing values, and epoch seconds for window bounds.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark = spark
        self.config = config
        keys = self.store_key()
        column_types = {
            **dict.fromkeys(keys, "string"),
            **self.item_layout(),
            **_TRACKING_FIELDS,
        }
        item_schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in column_types.items()
        )
        self.store = KeyedTable(
            spark, config.store, keys, item_schema, self._merge_items
        )
        self.index = KeyedTable(
            spark, config.index, [RECEIVABLE_ID], TABLE_SCHEMAS["lifecycle_docs"]
        )
        self.dead_letters = dead_letter_table(spark, config.dead_letters)
        self._handed_over = f"{config.checkpoint}/stored_items"

    def run(self, feed: Feed | None = None) -> StreamRun:
        """Prepare the tables and ingest ``feed``, which defaults to the configured source."""
        self.prepare()
        feed = feed or self.config.open_feed(self.spark)
        records = self.decode(feed.for_parsing())
        checkpoint_dir = self.config.checkpoint
        if not self.keeps_state(feed):
            return run_stream(
                feed,
                records,
                make_validating_handler(self.dead_letters, self.process),
                checkpoint_dir,
            )

        def handle_batch(batch: DataFrame, batch_label: str) -> Mapping[str, int]:
            # Spark 4.1 cannot read back a cached batch containing only state rows unless it is projected first.
            with cached(
                batch.withColumn("is_record", F.col("latest").isNull())
            ) as cached_batch:
                items = cached_batch.select(RECEIVABLE_ID, F.inline("latest"))
                input_records = cached_batch.filter("is_record").select(
                    *records.columns
                )
                return validate_and_route_batch(
                    self.dead_letters,
                    partial(self.process, items=items),
                    input_records,
                    batch_label,
                )

        stream = records.unionByName(
            self._latest_items(records), allowMissingColumns=True
        )
        return run_stream(feed, stream, handle_batch, checkpoint_dir, "update")

    def documents(self) -> DataFrame:
        """Return all indexed documents with the ``lifecycle_docs`` schema."""
        documents = self.index.read()
        if "ultima_atualizacao" in documents.columns:
            return documents
        return documents.withColumn("ultima_atualizacao", F.lit(None).cast("string"))

    def items(self) -> DataFrame:
        """Return all stored items with the columns of the fixed event schema."""
        return self.to_events(self.store.read())

    def prepare(self) -> None:
        """Initialize a new store and index from their seeds, leaving existing tables unchanged."""

        def seed_store() -> None:
            if (path := self.config.store_seed) and self.store.is_new:
                items = self.seed_items(
                    self.spark.read.schema(TABLE_SCHEMAS["event_store"]).parquet(path)
                )
                null_metadata = {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in _TRACKING_FIELDS.items()
                }
                self.store.seed(
                    items.withColumns(null_metadata), files.size(self.spark, path)
                )

        def seed_index() -> None:
            if (path := self.config.index_seed) and self.index.is_new:
                documents = self.spark.read.schema(
                    TABLE_SCHEMAS["lifecycle_docs"]
                ).parquet(path)
                self.index.seed(documents, files.size(self.spark, path))

        run_concurrently(self.spark, seed_store, seed_index)

    def process(
        self, events: DataFrame, batch_label: str, items: DataFrame | None = None
    ) -> Mapping[str, int]:
        """Upsert a batch's accepted events, then rebuild their documents from ``items``, or from the store if omitted."""
        updated_items = self.write_store(
            events.drop("record_key", "payload"), batch_label
        )
        if items is None:
            items = self.to_events(
                self.store.lookup(updated_items, crowded=not self.is_keyed_by_type())
            )
        return {
            "documents_written": self.write_documents(
                updated_items, items, batch_label
            ).count()
        }

    def write_store(self, events: DataFrame, batch_label: str) -> DataFrame:
        """Upsert the latest event per key, with the key's record count for that event's window."""
        windowed = events.withColumn(
            "window_start",
            window_start_seconds("received_at", self.config.window_seconds),
        )
        # Count rows have null arrival columns and are never selected as latest, so they can share the events' shuffle.
        counts = windowed.groupBy(*self.store.keys, "window_start").agg(
            F.count("*").alias("_count")
        )
        latest_count = F.max_by(
            "_count", F.when(F.col("_count").isNotNull(), F.col("window_start"))
        )
        combined = windowed.unionByName(counts, allowMissingColumns=True)
        latest_events = get_latest_per_key(
            combined, self.store.keys, ARRIVAL_ORDER, window_events=latest_count
        ).drop("_count")
        return self.store.upsert(self.to_items(latest_events), batch_label)

    def write_documents(
        self, updated_items: DataFrame, items: DataFrame, batch_label: str
    ) -> DataFrame:
        """Build documents from ``items`` for the receivables in ``updated_items`` and upsert them."""
        latest_activity = F.max("activity")
        latest_window_aggs = {
            "quantidade_eventos": latest_activity["events"].cast("int"),
            "window_start": latest_activity["window_start"],
            "window_end": latest_activity["window_start"] + self.config.window_seconds,
        }
        # Union to avoid a join: activity rows have no event type, so they do not affect the other aggregates.
        combined = items.unionByName(
            self._activity(updated_items), allowMissingColumns=True
        )
        documents = self.index.upsert(
            self.fold(combined, latest_window_aggs), batch_label
        )
        if self.config.index_connector:
            write_to_connector(
                conform_to_mapping(documents), self.config.index_connector
            )
        return documents

    def fold(self, items: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Build index rows only for receivables with activity, since the state also emits backfilled ones."""
        if self.is_keyed_by_type():
            documents = build_documents_from_items(items, **aggregates)
        else:
            documents = build_documents_from_history(
                items, [*ARRIVAL_ORDER, "event_ts"], **aggregates
            )
        return self.finish(documents.filter(F.col("window_start").isNotNull()))

    def _activity(self, updated_items: DataFrame) -> DataFrame:
        """Count records per updated receivable and window, starting at the batch's earliest window.

        Parquet predicate pushdown skips older writes.
        """
        min_window_start = updated_items.agg(F.min("window_start")).first()[0]
        recent_versions = (
            self.store.versions()
            .filter(F.col("window_start") >= min_window_start)
            .join(updated_items, RECEIVABLE_ID, "left_semi")
        )
        activity = F.struct("window_start", F.sum("window_events").alias("events"))
        return (
            recent_versions.groupBy(RECEIVABLE_ID, "window_start")
            .agg(activity.alias("activity"))
            .drop("window_start")
        )

    def keeps_state(self, feed: Feed) -> bool:
        """Return whether the query is stateful. The first run decides, as a checkpoint is tied to one query plan."""
        if files.exists(self.spark, f"{self.config.checkpoint}/metadata"):
            return files.exists(self.spark, self._handed_over)
        return self.is_keyed_by_type() and not feed.is_one_batch

    def _latest_items(self, records: DataFrame) -> DataFrame:
        """Aggregate the stream to each receivable's ``latest`` item per type, with partial aggregation before the shuffle."""
        new_events = self.to_events(
            self.to_items(records.filter(F.col("reason").isNull()))
        )
        new_events = new_events.select(
            RECEIVABLE_ID, *_DOCUMENT_INPUT_FIELDS, *ARRIVAL_ORDER
        )
        self._hand_over(new_events.columns)
        staging_reader = self.spark.readStream.schema(new_events.schema).option(
            "recursiveFileLookup", "true"
        )
        latest_aggs = latest_item_aggregates().values()
        return (
            new_events.union(staging_reader.parquet(self._handed_over))
            .groupBy(RECEIVABLE_ID)
            .agg(
                F.array_compact(F.array(*latest_aggs)).alias("latest"),
                F.count("received_at").alias("arrivals"),
            )
            .filter("arrivals > 0")
            .drop("arrivals")
        )

    def _hand_over(self, columns: list[str]) -> None:
        """Stage stored items for loading into state: the full store on the first run, then only new backfills."""
        files.make_dirs(self.spark, self._handed_over)
        last_staged_write = max(
            map(int, files.list_dir(self.spark, self._handed_over)), default=-1
        )
        pending_items = self.to_events(
            self.store.versions(after=last_staged_write)
        ).select(*columns)
        if last_staged_write >= 0:
            pending_items = pending_items.filter(F.col("received_at").isNull())
        if last_staged_write < 0 or not pending_items.isEmpty():
            temp_path = f"{self.config.checkpoint}/{make_timestamped_name('items')}"
            pending_items.write.parquet(temp_path)
            files.move(
                self.spark, temp_path, f"{self._handed_over}/{self.store.last_write}"
            )

    def _merge_items(self, versions: DataFrame) -> DataFrame:
        """Return the latest item per key, summing its window's record counts across batches.

        Each write contains at most one row per key, so hot keys do not cause skew here.
        """
        key_window = Window.partitionBy(*self.store.keys)
        return (
            versions.withColumn(
                "age",
                F.row_number().over(
                    key_window.orderBy(*map(F.desc, ["window_start", *ARRIVAL_ORDER]))
                ),
            )
            .withColumn(
                "window_events",
                F.sum("window_events").over(key_window.orderBy(F.desc("window_start"))),
            )
            .filter(F.col("age") == 1)
            .drop("age")
        )

    def store_key(self) -> tuple[str, ...]:
        return OPERATION_KEY if self.config.keep_every_operation else TYPE_KEY

    def is_keyed_by_type(self) -> bool:
        """Return whether the store holds one item per event type, which bounds the items per receivable."""
        return not self.config.keep_every_operation

    def item_layout(self) -> dict[str, str]:
        """Return the names and data types of an item's event columns."""
        return {column_name(name): dtype for name, dtype in self._fields().items()}

    def decode(self, records: DataFrame) -> DataFrame:
        """Decode records into store key, event and arrival columns. Rejected records keep a ``reason`` and their payload."""
        events = decode(records, self._fields()).withColumn(
            "reason", rejection_reason()
        )
        record_columns = [
            *ARRIVAL_ORDER,
            "reason",
            "record_key",
            _payload_if_rejected(),
        ]
        return with_item_key(
            events.select(*item_columns(self._fields()), *record_columns),
            self.store.keys,
        )

    def seed_items(self, raw_items: DataFrame) -> DataFrame:
        """Convert items from a pre-existing store to this job's schema."""
        return with_item_key(cast_item_types(raw_items), self.store.keys)

    def to_items(self, events: DataFrame) -> DataFrame:
        """Convert decoded events to the store schema."""
        return events

    def to_events(self, items: DataFrame) -> DataFrame:
        """Convert stored items to the fixed event schema used to build documents."""
        return items

    def finish(self, documents: DataFrame) -> DataFrame:
        """Format aggregated documents for the index."""
        return finalize_documents(documents)

    def _fields(self) -> dict[str, str]:
        return {**ITEM_FIELDS, **self.config.added_fields}


class PagedLifecycleJob(LifecycleJob):
    """Retain every operation and paginate indexed documents so that no row is too large for a task.

    Operations are assigned to pages in store key order. Page 1 exists even if there are no operations.
    The remaining document fields are repeated on every page.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        if config.index_seed:
            raise ValueError("an index of pages starts empty; leave index_seed unset")
        super().__init__(spark, replace(config, keep_every_operation=True))
        self.index = KeyedTable(
            spark,
            config.index,
            [RECEIVABLE_ID, "page_no"],
            f"{TABLE_SCHEMAS['lifecycle_docs']}, page_no int",
        )

    def fold(self, items: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        items = materialize(items)
        array_columns = [op.entries for op in OPERATIONS]
        # Column pruning removes the unpaginated arrays from the plan, so they are never collected.
        documents = materialize(super().fold(items, aggregates).drop(*array_columns))
        pages = paginate_entries(
            items.filter(is_type(*OPERATIONS)),
            [EVENT_TYPE, "item_key"],
            self.config.page_entries,
        )
        without_operations = documents.filter(
            sum(F.col(op.count) for op in OPERATIONS) == 0
        )
        empty_pages = without_operations.withColumns(
            {"page_no": F.lit(1), **dict.fromkeys(array_columns, F.array())}
        )
        all_pages = join_lookup(
            pages, documents, RECEIVABLE_ID, ["page_no"]
        ).unionByName(empty_pages)
        return all_pages.withColumn("page_no", F.col("page_no").cast("int"))


class GenericLifecycleJob(LifecycleJob):
    """Ingest schemaless events, extracting the key from two JSON paths and storing every JSON field.

    Documents use nulls for missing values, and epoch milliseconds for window bounds.
    """

    def store_key(self) -> tuple[str, ...]:
        return (RECEIVABLE_ID, "sort_key")

    def is_keyed_by_type(self) -> bool:
        return self.config.sort_key_path == f"$.{EVENT_TYPE}"

    def item_layout(self) -> dict[str, str]:
        return {"attributes": f"map<string, {ATTRIBUTE_SCHEMA}>"}

    def decode(self, records: DataFrame) -> DataFrame:
        keyed_records = add_keys_from_json_paths(
            records, self.config.id_path, self.config.sort_key_path
        )
        return keyed_records.withColumn("payload", _payload_if_rejected())

    def seed_items(self, raw_items: DataFrame) -> DataFrame:
        raise ValueError(
            "a store without a schema starts empty; leave store_seed unset"
        )

    def to_items(self, events: DataFrame) -> DataFrame:
        return (
            events.withColumn("members", members("document"))
            .withColumn("attributes", typed_attributes("members"))
            .drop("document", "members")
        )

    def to_events(self, items: DataFrame) -> DataFrame:
        def extract_field(name: str, dtype: str) -> Column:
            if dtype == "string":
                return F.col(f"attributes.{name}.string_value")
            number = F.col(f"attributes.{name}.number_value")
            return (
                finite_or_null(number)
                if dtype == "double"
                else F.when(F.rint(number) == number, number.try_cast(dtype))
            )

        fields = {
            column_name(name): extract_field(name, dtype)
            for name, dtype in EVENT_FIELDS.items()
            if name != RECEIVABLE_ID
        }
        return items.withColumns(
            {**fields, EVENT_TYPE: F.coalesce(fields[EVENT_TYPE], "sort_key")}
        )

    def finish(self, documents: DataFrame) -> DataFrame:
        bounds_ms = {bound: F.col(bound) * 1000 for bound in WINDOW_BOUNDS}
        return documents.withColumns(bounds_ms).select(*INDEX_FIELDS)


def build_seeded_replay_config(
    data_dir: str, out_dir: str, config: str | None = None
) -> JobConfig:
    """Build a config that replays the records in ``data_dir`` into copies of its store and index."""
    return (
        JobConfig.load(config) if config else JobConfig.bundled("lifecycle")
    ).replaying(
        data_dir,
        out_dir,
        store_seed=table_path(data_dir, "event_store"),
        index_seed=table_path(data_dir, "lifecycle_docs"),
    )


def lifecycle_stream_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Stream the topics into copies of the store and the index; return the documents written."""
    job = LifecycleJob(
        spark,
        build_seeded_replay_config(
            data_dir, resolve_output_dir(spark, out_dir, "lifecycle"), config
        ),
    )
    job.run()
    return job.index.changes()


def operation_keyed_stream_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Stream the topics into a copy of the store that retains every operation; return the paginated documents."""
    job_config = build_seeded_replay_config(
        data_dir, resolve_output_dir(spark, out_dir, "operation_keyed"), config
    )
    job = PagedLifecycleJob(spark, replace(job_config, index_seed=None))
    job.run()
    return job.index.read().select(RECEIVABLE_ID, "page_no", *INDEX_FIELDS[1:])


def generic_lifecycle_stream_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Stream the topics without a schema into an empty store and index; return the documents."""
    job_config = JobConfig.load(config) if config else JobConfig.bundled("generic")
    job = GenericLifecycleJob(
        spark,
        job_config.replaying(data_dir, resolve_output_dir(spark, out_dir, "generic")),
    )
    job.run()
    return job.index.read().select(*INDEX_FIELDS)
