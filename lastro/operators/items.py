"""Conversions for items, the representation of events in the keyed event store.

An item has typed codes and amounts, and keeps its dates and timestamp as the original strings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.columns import is_non_empty, non_empty
from lastro.functions.events import store_key_type
from lastro.functions.money import parse_stored_amount, parse_stored_code
from lastro.functions.times import format_utc_timestamp
from lastro.operators.decode import column_name
from lastro.schema import (
    AMOUNT_FIELDS,
    CLIENT_CODE,
    CODE_FIELDS,
    EVENT_FIELDS,
    EVENT_TYPES,
    OPERATIONS,
    RECEIVABLE_ID,
    EVENT_TYPE,
)

ITEM_FIELDS = {**EVENT_FIELDS, CLIENT_CODE: "string"}

# With TYPE_KEY a second cancellation overwrites the first; with OPERATION_KEY both are kept.
TYPE_KEY = (RECEIVABLE_ID, EVENT_TYPE)
OPERATION_KEY = (RECEIVABLE_ID, EVENT_TYPE, "item_key")


def cast_item_types(raw_items: DataFrame) -> DataFrame:
    """Parse numbers stored as strings. Unparseable amounts become 0 and unparseable codes become null."""
    return raw_items.withColumns(
        {
            **{name: parse_stored_code(name) for name in CODE_FIELDS},
            **{name: parse_stored_amount(name) for name in AMOUNT_FIELDS},
        }
    )


def cast_items_to_text(items: DataFrame) -> DataFrame:
    """Cast items to the all-string ``event_store`` schema. This is the inverse of ``cast_item_types``."""
    column_names = [column_name(field_name) for field_name in ITEM_FIELDS]
    aligned_df = items.withColumns(
        {name: F.lit(None) for name in column_names if name not in items.columns}
    )
    return aligned_df.select(*[F.col(name).cast("string") for name in column_names])


def item_columns(fields: Mapping[str, str] = ITEM_FIELDS) -> list[Column]:
    """Return the item columns for a decoded event. Empty strings become null; zeros are preserved."""

    def normalize_column(name: str, dtype: str) -> Column:
        if dtype != "string":
            return F.col(name)
        return (store_key_type() if name == EVENT_TYPE else non_empty(name)).alias(name)

    return [
        normalize_column(column_name(field_name), dtype)
        for field_name, dtype in fields.items()
    ]


def archive_to_items(events: DataFrame) -> DataFrame:
    """Convert archived events that have a receivable id to items, keeping ``event_id``."""
    date_strings = {
        event_type.date: F.col(event_type.date).cast("string")
        for event_type in EVENT_TYPES
    }
    return (
        events.filter(is_non_empty(RECEIVABLE_ID))
        .withColumns({**date_strings, "event_ts": format_utc_timestamp("event_time")})
        .select(*item_columns(), "event_id")
    )


def with_item_key(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``item_key`` if it is in ``keys``, using the operation id and falling back to the timestamp string."""
    if "item_key" not in keys:
        return items
    candidate_cols = [*(op_type.identifier for op_type in OPERATIONS), "event_ts"]
    return items.withColumn(
        "item_key", F.coalesce(*map(non_empty, candidate_cols), F.lit(""))
    )
