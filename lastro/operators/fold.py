"""Aggregate a receivable's events into its lifecycle document.

Base fields come from the scheduling event and are null if there is none. Each operation becomes an
array entry. The balance is the original amount minus both totals, rounded to cents, and may be
negative. Other event types contribute only to the extra ``aggregates`` passed by the caller.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.columns import alias_columns
from lastro.functions.events import is_type, sum_for_type
from lastro.functions.money import Amount, round_to_cents, exact
from lastro.functions.times import (
    parse_rfc3339,
    format_utc_timestamp,
    window_start_seconds,
)
from lastro.operators.running import with_running_aggregates
from lastro.schema import (
    AVAILABLE_BALANCE,
    BASE_FIELDS,
    CANCELLATION,
    CODE_FIELDS,
    DOCUMENT_FIELDS,
    DUE_DATE,
    NEGOTIATION,
    OPERATIONS,
    ORIGINAL_AMOUNT,
    PAYMENT_ID,
    RECEIVABLE_ID,
    SCHEDULING,
    WINDOW_SECONDS,
    EventType,
    OperationType,
)

PAGE_ENTRIES = 1_000
INDEX_FIELDS = (*DOCUMENT_FIELDS, "event_ts", "window_start", "window_end")


def balance_columns(
    original: Amount, cancelled: Amount, negotiated: Amount
) -> list[Column]:
    """Return the available balance and both totals, rounded to cents, from three exact amounts."""
    return [
        round_to_cents(original - cancelled - negotiated).alias(AVAILABLE_BALANCE),
        round_to_cents(cancelled).alias(CANCELLATION.total),
        round_to_cents(negotiated).alias(NEGOTIATION.total),
    ]


def collect_entries(op_type: OperationType, sort_key: Column) -> Column:
    """Collect a group's operations of one type into an array, ordered by ``sort_key``."""
    sortable_entry = F.struct(
        sort_key.alias("place"), F.struct(*op_type.entry_fields).alias("entry")
    )
    return F.sort_array(F.collect_list(F.when(is_type(op_type), sortable_entry)))[
        "entry"
    ]


def paginate_entries(
    operations: DataFrame, order_by: Sequence[str], page_size: int, *aggregates: Column
) -> DataFrame:
    """Split each receivable's two entry arrays into numbered pages of at most ``page_size`` operations in total."""
    numbered_df = with_running_aggregates(
        operations, [RECEIVABLE_ID], order_by, sums={"entry_no": F.lit(1)}
    )
    page_no = F.expr(f"(entry_no - 1) div {page_size} + 1").alias("page_no")
    entry_arrays = [
        collect_entries(op_type, F.col("entry_no")).alias(op_type.entries)
        for op_type in OPERATIONS
    ]
    return numbered_df.groupBy(RECEIVABLE_ID, page_no).agg(*aggregates, *entry_arrays)


def _base_fields_struct(events: DataFrame) -> Column:
    return F.struct(
        *[name for name in (*BASE_FIELDS, "event_ts") if name in events.columns]
    )


def _aggregate_documents(
    events: DataFrame, base_fields: Column, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    return (
        events.groupBy(RECEIVABLE_ID)
        .agg(base_fields.alias("_base"), *alias_columns(agg_exprs))
        .select(RECEIVABLE_ID, "_base.*", *agg_exprs)
    )


def build_documents_from_history(
    events: DataFrame, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Build documents from any number of events per receivable. Retries must already be deduplicated.

    ``order_by`` selects the latest scheduling event and sorts the entry arrays. Totals are rounded to cents.
    """
    sort_key = F.struct(*order_by)
    base_fields = F.max_by(
        _base_fields_struct(events), F.when(is_type(SCHEDULING), sort_key)
    )
    agg_exprs = {}
    balance = exact(base_fields[ORIGINAL_AMOUNT])
    for op_type in OPERATIONS:
        amount = sum_for_type(op_type, op_type.amount)
        agg_exprs[op_type.entries] = collect_entries(op_type, sort_key)
        agg_exprs[op_type.count] = F.count_if(is_type(op_type)).cast("int")
        agg_exprs[op_type.total] = round_to_cents(amount)
        balance -= amount
    return _aggregate_documents(
        events,
        base_fields,
        {**agg_exprs, AVAILABLE_BALANCE: round_to_cents(balance), **aggregates},
    )


def build_documents_from_items(items: DataFrame, **aggregates: Column) -> DataFrame:
    """Build documents from at most one item per receivable and type, so no collect or sum is needed."""

    def first_of_type(event_type: EventType, fields: Column) -> Column:
        return F.first(F.when(is_type(event_type), fields), ignorenulls=True)

    base_fields = first_of_type(SCHEDULING, _base_fields_struct(items))
    entries = {
        op_type: first_of_type(op_type, F.struct(*op_type.entry_fields))
        for op_type in OPERATIONS
    }
    return _aggregate_documents(
        items,
        base_fields,
        {**build_document_columns(base_fields, entries), **aggregates},
    )


def build_document_columns(
    base_fields: Column, entries: Mapping[OperationType, Column]
) -> dict[str, Column]:
    """Build the entry arrays, counts, totals and balance from the scheduling fields and one nullable entry per type."""
    columns = {}
    balance = exact(base_fields[ORIGINAL_AMOUNT])
    for op_type, entry in entries.items():
        columns[op_type.entries] = F.when(entry.isNotNull(), F.array(entry)).otherwise(
            F.array()
        )
        columns[op_type.count] = entry.isNotNull().cast("int")
        columns[op_type.total] = F.coalesce(entry[op_type.amount], F.lit(0.0))
        balance -= exact(entry[op_type.amount])
    return {**columns, AVAILABLE_BALANCE: round_to_cents(balance)}


def finalize_documents(documents: DataFrame, *extra_fields: str) -> DataFrame:
    """Project documents to the main index schema, filling nulls with '' or 0 and adding the write timestamp."""
    defaults = {
        **dict.fromkeys((PAYMENT_ID, DUE_DATE, "event_ts"), ""),
        **dict.fromkeys((*CODE_FIELDS, ORIGINAL_AMOUNT), 0),
    }
    written_at = format_utc_timestamp(F.current_timestamp()).alias("ultima_atualizacao")
    return documents.fillna(defaults).select(*INDEX_FIELDS, written_at, *extra_fields)


def rebuild_documents(items: DataFrame) -> DataFrame:
    """Rebuild index documents from the event store alone, whether it is keyed by type or also by ``item_key``.

    Since there is no stream, the event count is the number of items and the window is derived
    from the latest item's timestamp.
    """
    last_window_start = F.max(
        window_start_seconds(parse_rfc3339("event_ts"), WINDOW_SECONDS)
    )
    activity_aggs = {
        "quantidade_eventos": F.count("*").cast("int"),
        "window_start": F.coalesce(last_window_start, F.lit(0)),
        "window_end": F.coalesce(last_window_start + WINDOW_SECONDS, F.lit(0)),
    }
    if "item_key" in items.columns:
        return finalize_documents(
            build_documents_from_history(items, ["event_ts"], **activity_aggs)
        )
    return finalize_documents(build_documents_from_items(items, **activity_aggs))
