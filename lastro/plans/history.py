"""Reconstruct each receivable from its full archived event history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import is_type, normalised_type, event_operation_id
from lastro.operators.fold import (
    PAGE_ENTRIES,
    paginate_entries,
    build_documents_from_history,
)
from lastro.operators.latest import VERSION_KEY, get_latest_per_key
from lastro.schema import (
    BASE_FIELDS,
    DOCUMENT_FIELDS,
    EVENT_TYPES,
    OPERATIONS,
    ORIGINAL_AMOUNT,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir
from lastro.sinks.tables import KeyedTable
from lastro.sources.tables import read_archive

_ENTRY_FIELDS = tuple(name for op_type in OPERATIONS for name in op_type.entry_fields)


def _drop_null_receivable_ids(events: DataFrame) -> DataFrame:
    return events.filter(F.col(RECEIVABLE_ID).isNotNull())


def _get_latest_versions(events: DataFrame, *fields: str) -> DataFrame:
    versions = events.select(
        RECEIVABLE_ID,
        EVENT_TYPE,
        event_operation_id().alias("operation_id"),
        "event_id",
        *fields,
    )
    return get_latest_per_key(versions, VERSION_KEY, ["event_id"])


def full_history(events: DataFrame, normalise_types: bool = False) -> DataFrame:
    """Build one document per receivable with the latest version of each operation.

    ``normalise_types`` also includes events whose type is padded or in upper case. A document's
    operation arrays must fit in a single row; ``paginate_history`` has no such limit.
    """
    events = _drop_null_receivable_ids(events)
    if normalise_types:
        events = events.withColumn(EVENT_TYPE, normalised_type())
    # Union in the distinct event IDs to avoid a join. They have no event type, so they only affect the count.
    event_ids = events.select(
        RECEIVABLE_ID, F.col("event_id").alias("counted")
    ).distinct()
    combined = _get_latest_versions(events, *BASE_FIELDS, *_ENTRY_FIELDS).unionByName(
        event_ids, allowMissingColumns=True
    )
    documents = build_documents_from_history(
        combined, ["event_id"], quantidade_eventos=F.count("counted").cast("int")
    )
    return documents.select(*DOCUMENT_FIELDS)


def lifecycle_full_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the archive into a table of nested lifecycle documents."""
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'full_history')}/documents",
        [RECEIVABLE_ID],
    )
    return table.replace(full_history(read_archive(spark, data_dir)))


def paginate_history(events: DataFrame, page_entries: int = PAGE_ENTRIES) -> DataFrame:
    """Split the operation arrays of ``full_history`` into pages of at most ``page_entries`` operations.

    Concatenating a receivable's pages in order reproduces its two arrays, so even a heavily
    skewed receivable can be written and read in parallel.
    """
    operations = _get_latest_versions(
        _drop_null_receivable_ids(events).filter(is_type(*OPERATIONS)), *_ENTRY_FIELDS
    )
    event_id_bounds = F.min("event_id").alias("first_event_id"), F.max(
        "event_id"
    ).alias("last_event_id")
    return paginate_entries(operations, ["event_id"], page_entries, *event_id_bounds)


def lifecycle_history_pages(
    spark: SparkSession, data_dir: str, page_entries: int = PAGE_ENTRIES
) -> DataFrame:
    """List every receivable's cancellations and negotiations in pages of bounded size."""
    return paginate_history(read_archive(spark, data_dir), page_entries)


def coalesce_base_fields(events: DataFrame) -> DataFrame:
    """Return each base field's first non-null value across a receivable's scheduling events, by event time.

    Fields are selected independently, so values may come from different partial events.
    ``conflicting`` is true when the scheduling events have different amounts.
    """
    fields = (*BASE_FIELDS, "event_time")
    sort_key = F.struct(F.col("event_time").isNull(), "event_time", "event_id")

    def get_first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)

    scheduling_events = (
        _drop_null_receivable_ids(events)
        .filter(is_type(SCHEDULING))
        .select(RECEIVABLE_ID, "event_id", *fields)
    )
    return (
        scheduling_events.distinct()
        .groupBy(RECEIVABLE_ID)
        .agg(
            *map(get_first_non_null, fields),
            F.min_by("event_id", sort_key).alias("first_event_id"),
            F.count("*").alias("schedulings"),
            (~F.min(ORIGINAL_AMOUNT).eqNullSafe(F.max(ORIGINAL_AMOUNT))).alias(
                "conflicting"
            ),
        )
    )


def first_scheduled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each receivable's base fields from its partial scheduling events."""
    return coalesce_base_fields(read_archive(spark, data_dir))


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count events per receivable by normalised type; ``respelled`` counts those that match only once normalised."""
    normalised = F.col("normalised")
    is_known_type = normalised.isin([event_type.name for event_type in EVENT_TYPES])
    return (
        _drop_null_receivable_ids(events)
        .select(RECEIVABLE_ID, "event_id", EVENT_TYPE)
        .distinct()
        .withColumn("normalised", normalised_type())
        .groupBy(RECEIVABLE_ID)
        .agg(
            *[
                F.count_if(normalised == event_type.name).alias(event_type.name)
                for event_type in EVENT_TYPES
            ],
            (F.count("*") - F.count_if(is_known_type)).alias("other_events"),
            F.count("*").alias("total_events"),
            F.count_if(is_known_type & (normalised != F.col(EVENT_TYPE))).alias(
                "respelled"
            ),
        )
    )


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each receivable's events by type, ignoring case and padding."""
    return count_events_by_type(read_archive(spark, data_dir))
