"""Diagnose discrepancies between the index and the event store, and repair the index from the store."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.columns import alias_columns, matching_condition_names
from lastro.functions.documents import listed, listed_count, listed_total
from lastro.functions.events import is_type, event_amount, event_operation_id
from lastro.functions.money import round_to_cents, amounts_differ, exact
from lastro.functions.times import (
    parse_rfc3339,
    seconds_between,
    window_bound_to_timestamp,
)
from lastro.operators.fold import rebuild_documents
from lastro.schema import (
    AVAILABLE_BALANCE,
    BALANCE_FIELDS,
    CANCELLATION,
    COUNT_FIELDS,
    NEGOTIATION,
    OPERATIONS,
    ORIGINAL_AMOUNT,
    PAYMENT_ID,
    RECEIVABLE_ID,
    EVENT_TYPE,
    OperationType,
)
from lastro.session import resolve_output_dir
from lastro.sinks.tables import KeyedTable, Table
from lastro.sources.tables import read_documents, read_items, read_table


def unbacked(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Return documents whose receivable has no items in the event store."""
    return documents.join(items, RECEIVABLE_ID, "left_anti")


def documents_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with no stored events, e.g. after the store is wiped or fails."""
    orphan_documents = unbacked(
        read_documents(spark, data_dir), read_table(spark, data_dir, "event_store")
    )
    return orphan_documents.select(
        RECEIVABLE_ID,
        PAYMENT_ID,
        ORIGINAL_AMOUNT,
        AVAILABLE_BALANCE,
        "quantidade_eventos",
        "ultima_atualizacao",
    )


def unindexed(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Return the event count, event types and latest event time of each stored receivable with no document."""
    return (
        items.join(documents, RECEIVABLE_ID, "left_anti")
        .groupBy(RECEIVABLE_ID)
        .agg(
            F.count("*").cast("int").alias("store_events"),
            F.sort_array(F.collect_set(EVENT_TYPE)).alias("event_types"),
            F.max(parse_rfc3339("event_ts")).alias("last_event_time"),
        )
    )


def events_without_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receivables that were stored but never indexed, which document-level checks cannot detect."""
    return unindexed(
        read_documents(spark, data_dir), read_table(spark, data_dir, "event_store")
    )


def find_inconsistent_documents(documents: DataFrame) -> DataFrame:
    """Return documents whose balance, totals, counts and operation arrays are inconsistent."""
    cancellation_sum, negotiation_sum = map(listed_total, OPERATIONS)
    cancellation_count, negotiation_count = map(listed_count, OPERATIONS)
    original, cancelled, negotiated = map(
        exact, (ORIGINAL_AMOUNT, CANCELLATION.total, NEGOTIATION.total)
    )
    violations = {
        "balance": amounts_differ(
            exact(AVAILABLE_BALANCE), original - cancelled - negotiated
        ),
        "cancel_sum": amounts_differ(cancelled, cancellation_sum),
        "negotiation_sum": amounts_differ(negotiated, negotiation_sum),
        "cancel_length": F.coalesce(CANCELLATION.count, F.lit(0)) != cancellation_count,
        "negotiation_length": F.coalesce(NEGOTIATION.count, F.lit(0))
        != negotiation_count,
    }
    return documents.filter(reduce(operator.or_, violations.values())).select(
        RECEIVABLE_ID,
        matching_condition_names(violations).alias("problems"),
        F.col(AVAILABLE_BALANCE).alias("stated_balance"),
        round_to_cents(original - cancellation_sum - negotiation_sum).alias(
            "listed_balance"
        ),
    )


def document_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for internal consistency."""
    return find_inconsistent_documents(read_documents(spark, data_dir))


def find_operation_mismatches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Find operations that are missing from one side, duplicated in the document or different in amount.

    Only receivables on both sides are compared. The sides are joined once, on receivable ID,
    and operations are matched within that partitioning.
    """

    def build_operation(
        event_type: Column, operation_id: Column, amount: Column, is_stored: bool
    ) -> Column:
        fields = {
            EVENT_TYPE: event_type,
            "operation_id": operation_id,
            "amount": F.coalesce(amount, F.lit(0.0)),
        }
        return F.struct(*alias_columns(fields), F.lit(is_stored).alias("is_stored"))

    def get_document_operations(op_type: OperationType) -> Column:
        return F.zip_with(
            listed(op_type, op_type.identifier),
            listed(op_type, op_type.amount),
            lambda operation_id, amount: build_operation(
                F.lit(op_type.name), operation_id, amount, is_stored=False
            ),
        )

    store_operation = F.when(
        is_type(*OPERATIONS),
        build_operation(
            F.col(EVENT_TYPE), event_operation_id(), event_amount(), is_stored=True
        ),
    )
    store_operations = items.groupBy(RECEIVABLE_ID).agg(
        F.collect_list(store_operation).alias("stored")
    )
    is_stored = F.col("is_stored")
    mismatch_type = (
        F.when(F.col("doc_amount").isNull(), "only_in_store")
        .when(F.col("store_amount").isNull(), "only_in_document")
        .when(F.col("doc_entries") > 1, "repeated")
        .when(amounts_differ(exact("doc_amount"), exact("store_amount")), "amount")
    )
    operation_key = [RECEIVABLE_ID, EVENT_TYPE, "operation_id"]
    return (
        documents.select(
            RECEIVABLE_ID,
            F.concat(*map(get_document_operations, OPERATIONS)).alias("listed"),
        )
        .join(store_operations, RECEIVABLE_ID)
        .select(RECEIVABLE_ID, F.inline(F.concat("listed", "stored")))
        .dropna(subset=["operation_id"])
        .groupBy(*operation_key)
        .agg(
            F.count_if(~is_stored).cast("int").alias("doc_entries"),
            F.sum(F.when(~is_stored, F.col("amount"))).alias("doc_amount"),
            F.sum(F.when(is_stored, F.col("amount"))).alias("store_amount"),
        )
        .select(
            *operation_key,
            mismatch_type.alias("difference"),
            "doc_entries",
            "doc_amount",
            "store_amount",
        )
        .dropna(subset=["difference"])
    )


def document_item_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each document's individual operations against the event store."""
    return find_operation_mismatches(
        read_documents(spark, data_dir), read_items(spark, data_dir)
    )


def find_stale_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Find documents with stored items whose event time is at or after the end of the document's last window."""
    window_ends = documents.select(
        RECEIVABLE_ID, window_bound_to_timestamp("window_end").alias("folded_until")
    )
    return (
        items.select(RECEIVABLE_ID, parse_rfc3339("event_ts").alias("event_time"))
        .join(window_ends, RECEIVABLE_ID)
        .filter(F.col("event_time") >= F.col("folded_until"))
        .groupBy(RECEIVABLE_ID, "folded_until")
        .agg(
            F.count("*").cast("int").alias("newer_items"),
            F.max("event_time").alias("last_event_time"),
        )
        .withColumn("lag_seconds", seconds_between("folded_until", "last_event_time"))
    )


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents built before their latest stored event, which indicates a race between writes."""
    return find_stale_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "event_store")
    )


def compute_repairs(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Return the changes that sync the index with the store, each as an ``action`` and the rebuilt document.

    The action is ``insert``, ``replace`` or ``delete``. Delete rows contain only the receivable ID.
    """
    rebuilt = rebuild_documents(items)
    amount_fields = (ORIGINAL_AMOUNT, *BALANCE_FIELDS)
    entry_counts = [
        listed_count(op_type).alias(op_type.entries) for op_type in OPERATIONS
    ]
    index_state = documents.select(
        RECEIVABLE_ID,
        F.struct(*amount_fields, *COUNT_FIELDS, *entry_counts).alias("claimed"),
    )
    indexed = F.col("claimed")
    mismatches = [
        amounts_differ(exact(indexed[name]), exact(name)) for name in amount_fields
    ]
    for op_type in OPERATIONS:
        mismatches.append(
            F.coalesce(indexed[op_type.count], F.lit(0)) != F.col(op_type.count)
        )
        mismatches.append(indexed[op_type.entries] != F.col(op_type.count))
    action = (
        F.when(indexed.isNull(), "insert")
        .when(F.col(AVAILABLE_BALANCE).isNull(), "delete")
        .when(reduce(operator.or_, mismatches), "replace")
    )
    return (
        rebuilt.join(index_state, RECEIVABLE_ID, "full")
        .select(*rebuilt.columns, action.alias("action"))
        .dropna(subset=["action"])
    )


def repair_index(
    documents: DataFrame, items: DataFrame, index: KeyedTable, out_dir: str
) -> DataFrame:
    """Repair the documents from the store items, overwrite ``index`` with the result, and return the changes.

    The changes and the removed documents are saved to tables under ``out_dir``.
    """
    changes = Table(index.spark, f"{out_dir}/changes").replace(
        compute_repairs(documents, items)
    )
    is_delete = F.col("action") == "delete"

    # Back up removed documents first, so that a failure between the writes cannot lose them.
    removed = documents.join(changes.filter(is_delete), RECEIVABLE_ID, "left_semi")
    KeyedTable(index.spark, f"{out_dir}/removed", [RECEIVABLE_ID]).upsert(removed)
    unchanged = documents.join(changes, RECEIVABLE_ID, "left_anti")
    index.replace(
        unchanged.unionByName(changes.filter(~is_delete).drop("action")), index.size()
    )
    return changes.select(
        RECEIVABLE_ID, "action", ORIGINAL_AMOUNT, *BALANCE_FIELDS, *COUNT_FIELDS
    )


def document_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the index from the store, back up removed documents, and return the changes."""
    out_dir = resolve_output_dir(spark, out_dir, "repair")
    index = KeyedTable(spark, f"{out_dir}/index", [RECEIVABLE_ID])
    documents = read_documents(spark, data_dir) if index.is_new else index.read()
    return repair_index(documents, read_items(spark, data_dir), index, out_dir)
