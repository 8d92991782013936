"""Column expressions that depend on the event type. Types are matched exactly unless stated otherwise."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.columns import non_empty
from lastro.functions.money import Amount, round_to_cents, exact, total
from lastro.schema import (
    EVENT_TYPES,
    OPERATIONS,
    SCHEDULING,
    EVENT_TYPE,
    UNKNOWN_TYPE,
    EventType,
)

_EVENT_TYPE_BY_LABEL = dict(zip(("scheduled", "cancelled", "negotiated"), EVENT_TYPES))


def is_type(*kinds: EventType) -> Column:
    return F.col(EVENT_TYPE).isin([kind.name for kind in kinds])


def value_by_type(
    get_value: Callable[[EventType], object], kinds: Sequence[EventType] = EVENT_TYPES
) -> Column:
    """Return the value for the row's event type, or null if the type is not in ``kinds``."""
    first_kind, *other_kinds = kinds
    case_expr = F.when(is_type(first_kind), get_value(first_kind))
    for kind in other_kinds:
        case_expr = case_expr.when(is_type(kind), get_value(kind))
    return case_expr


def event_amount() -> Column:
    """Select the amount column that corresponds to the row's event type."""
    return value_by_type(lambda kind: F.col(kind.amount))


def event_operation_id() -> Column:
    """Return the cancellation or negotiation id, or null for other event types."""
    return value_by_type(lambda kind: F.col(kind.identifier), OPERATIONS)


def event_topic() -> Column:
    return value_by_type(lambda kind: kind.topic)


def store_key_type() -> Column:
    """Return the event type, defaulting to ``UNKNOWN_TYPE`` because store keys cannot be null or empty."""
    return F.coalesce(non_empty(EVENT_TYPE), F.lit(UNKNOWN_TYPE))


def normalised_type() -> Column:
    """Return the event type, trimmed and lowercased."""
    return F.lower(F.trim(EVENT_TYPE))


def balance_delta(amount_col: str = "amount") -> Amount:
    """Return the signed balance change: scheduling events add the amount and operations subtract it."""
    return exact(
        F.when(is_type(SCHEDULING), F.col(amount_col)).otherwise(-F.col(amount_col))
    )


def sum_for_type(kind: EventType, amount_col: str = "amount") -> Amount:
    """Return the exact sum of the amounts for one event type."""
    return total(
        exact(amount_col).each(lambda component: F.when(is_type(kind), component))
    )


def event_type_totals() -> list[Column]:
    """Return the ``scheduled``, ``cancelled`` and ``negotiated`` sums of ``amount``, rounded to cents."""
    return [
        round_to_cents(sum_for_type(kind)).alias(label)
        for label, kind in _EVENT_TYPE_BY_LABEL.items()
    ]


def event_type_counts() -> list[Column]:
    """Return the ``scheduled_count``, ``cancelled_count`` and ``negotiated_count`` aggregates."""
    return [
        F.count_if(is_type(kind)).alias(f"{label}_count")
        for label, kind in _EVENT_TYPE_BY_LABEL.items()
    ]
