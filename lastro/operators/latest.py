"""Deduplicate to the latest row per key.

Uses an aggregate rather than a ranking window, so each task partially aggregates its own rows and
a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.columns import alias_columns
from lastro.functions.events import (
    balance_delta,
    is_type,
    event_amount,
    event_operation_id,
)
from lastro.functions.money import total
from lastro.schema import EVENT_TYPES, RECEIVABLE_ID, SCHEDULING, EVENT_TYPE

VERSION_KEY = (RECEIVABLE_ID, EVENT_TYPE, "operation_id")

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus named aggregates over all of the key's rows.

    Tied rows must be identical. Nulls sort lowest, but a single ``order_by`` column must not contain nulls.
    """
    dtypes = dict(df.dtypes)
    value_cols = [name for name in dtypes if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and all(
        dtypes[name] in _FIXED_WIDTH_TYPES for name in value_cols
    ):
        # Fixed-width buffers let Spark use hash aggregation instead of sort aggregation.
        return grouped.agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_cols],
            *alias_columns(aggregates),
        )
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return grouped.agg(latest_row, *alias_columns(aggregates)).select(
        *keys, "_winner.*", *aggregates
    )


def get_event_versions(events: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return archived events that affect a balance, each with its ``operation_id`` and ``amount``."""
    return events.filter(
        F.col(RECEIVABLE_ID).isNotNull() & is_type(*EVENT_TYPES)
    ).select(
        RECEIVABLE_ID,
        EVENT_TYPE,
        event_operation_id().alias("operation_id"),
        "event_id",
        event_amount().alias("amount"),
        *extra_cols,
    )


def get_current_events(events: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return archived events with retries deduplicated and corrections applied.

    Keeps each receivable's latest scheduling event and the latest version of each of its
    cancellations and negotiations, by ``event_id``, along with any ``extra_cols``.
    """
    return get_latest_per_key(
        get_event_versions(events, *extra_cols), VERSION_KEY, ["event_id"]
    )


def compute_current_balances(events: DataFrame, *scheduling_fields: str) -> DataFrame:
    """Return each receivable's exact ``balance`` and the named fields of its latest scheduling event."""
    scheduling_cols = [
        F.when(is_type(SCHEDULING), F.col(name)).alias(name)
        for name in scheduling_fields
    ]
    return (
        get_current_events(events, *scheduling_cols)
        .groupBy(RECEIVABLE_ID)
        .agg(
            total(balance_delta()).alias("balance"),
            *[F.max(name).alias(name) for name in scheduling_fields],
        )
    )
