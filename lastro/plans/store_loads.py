"""Bulk loads into the event store: upserting topic records and backfilling from the archive.

Source tables in ``data_dir`` are never modified. Each job maintains its own copy under ``out_dir``,
and a later run with the same ``out_dir`` updates that copy.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import files
from lastro.config import JobConfig
from lastro.functions.columns import non_empty
from lastro.functions.events import is_type, event_amount
from lastro.operators.decode import decode_valid_events, column_name
from lastro.operators.fold import rebuild_documents
from lastro.operators.items import (
    ITEM_FIELDS,
    OPERATION_KEY,
    TYPE_KEY,
    archive_to_items,
    item_columns,
    with_item_key,
)
from lastro.operators.latest import get_latest_per_key
from lastro.schema import (
    ARRIVAL_ORDER,
    BALANCE_FIELDS,
    EVENT_FIELDS,
    NEGOTIATION,
    ORIGINAL_AMOUNT,
    RECEIVABLE_ID,
)
from lastro.session import resolve_output_dir, run_concurrently
from lastro.sinks.tables import KeyedTable
from lastro.sources.tables import (
    read_archive,
    read_documents,
    read_items,
    read_records,
    table_path,
)


def upsert_records(
    items: DataFrame,
    records: DataFrame,
    keys: Sequence[str] = TYPE_KEY,
    added_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``items`` with ``records`` upserted. The last record to arrive per key replaces the whole item.

    ``keys`` may include any item columns and ``item_key``. ``added_fields`` extends the event
    schema; these fields are null for items written without them. The ``writes`` column counts the
    incoming records for each key, and ``was_stored`` flags keys that already existed.
    """
    fields = {**ITEM_FIELDS, **(added_fields or {})}
    incoming_items = decode_valid_events(records, fields).select(
        *item_columns(fields), *ARRIVAL_ORDER
    )
    # Existing items get null arrival columns, so they sort before every incoming record.
    existing_items = items.drop("writes", "was_stored", "item_key", *ARRIVAL_ORDER)
    return get_latest_per_key(
        with_item_key(
            incoming_items.unionByName(existing_items, allowMissingColumns=True), keys
        ),
        keys,
        ARRIVAL_ORDER,
        writes=F.count("received_at"),
        was_stored=F.bool_or(F.col("received_at").isNull()),
    ).drop(*ARRIVAL_ORDER)


def _upsert_into_store_copy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    keys: Sequence[str],
    added_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    store = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'store_load')}/store", keys
    )
    items = read_items(spark, data_dir) if store.is_new else store.read()
    return store.replace(
        upsert_records(items, read_records(spark, data_dir), keys, added_fields)
    )


def _source_column() -> Column:
    return F.when(F.col("writes") > 0, "topic").otherwise("store").alias("source")


def store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the topic records into the store, last write winning per receivable and type."""
    action = (
        F.when(F.col("writes") == 0, "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    non_key_columns = [
        column_name(field) for field in EVENT_FIELDS if field not in TYPE_KEY
    ]
    merged = _upsert_into_store_copy(spark, data_dir, out_dir, TYPE_KEY)
    return merged.select(*TYPE_KEY, action.alias("action"), "writes", *non_key_columns)


def history_store_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: Sequence[str] = OPERATION_KEY,
) -> DataFrame:
    """Merge the topic records into a store keyed by operation too, so none overwrites another."""
    version_count = F.col("writes") + F.col("was_stored").cast("int")
    merged = _upsert_into_store_copy(spark, data_dir, out_dir, keys)
    return merged.select(
        *keys,
        _source_column(),
        version_count.alias("versions"),
        event_amount().alias("amount"),
    )


def store_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Upsert records with the config's added fields and return the store's negotiations with those fields."""
    added_fields = (
        JobConfig.load(config) if config else JobConfig.bundled("discount_rate")
    ).added_fields
    merged = _upsert_into_store_copy(spark, data_dir, out_dir, TYPE_KEY, added_fields)
    return merged.filter(is_type(NEGOTIATION)).select(
        RECEIVABLE_ID,
        _source_column(),
        non_empty(NEGOTIATION.identifier).alias(NEGOTIATION.identifier),
        NEGOTIATION.amount,
        *added_fields,
    )


def backfill(events: DataFrame, store: KeyedTable, index: KeyedTable) -> DataFrame:
    """Insert archived events whose keys are missing from the store, and rebuild the receivables' documents.

    The archive is older than the store, so existing items take precedence. Every receivable in the
    archive is rebuilt, which also recovers from a run that failed between the two writes.
    """
    archived_items = with_item_key(archive_to_items(events), store.keys)
    previously_indexed = index.read().select(
        RECEIVABLE_ID, F.lit(True).alias("had_document")
    )
    latest_items = get_latest_per_key(archived_items, store.keys, ["event_id"]).drop(
        "event_id"
    )
    inserted_items = store.upsert(
        latest_items.join(store.read(), list(store.keys), "left_anti")
    )
    rebuilt_documents = index.upsert(rebuild_documents(store.lookup(archived_items)))
    inserted_counts = inserted_items.groupBy(RECEIVABLE_ID).agg(
        F.count("*").cast("int").alias("items_added")
    )
    return (
        rebuilt_documents.join(inserted_counts, RECEIVABLE_ID, "left")
        .join(previously_indexed, RECEIVABLE_ID, "left")
        .fillna({"items_added": 0, "had_document": False})
        .select(
            RECEIVABLE_ID,
            "items_added",
            F.col("quantidade_eventos").alias("store_items"),
            ORIGINAL_AMOUNT,
            *BALANCE_FIELDS,
            "had_document",
        )
    )


def lifecycle_backfill_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the store from the archive and rebuild the documents of the affected receivables."""
    out_dir = resolve_output_dir(spark, out_dir, "backfill")
    store = KeyedTable(spark, f"{out_dir}/store", TYPE_KEY)
    index = KeyedTable(spark, f"{out_dir}/index", [RECEIVABLE_ID])
    run_concurrently(
        spark,
        lambda: store.seed(
            read_items(spark, data_dir),
            files.size(spark, table_path(data_dir, "event_store")),
        ),
        lambda: index.seed(
            read_documents(spark, data_dir),
            files.size(spark, table_path(data_dir, "lifecycle_docs")),
        ),
    )
    return backfill(read_archive(spark, data_dir), store, index)
