"""Allocate requests in order, capping each at its receivable's remaining balance.

The balance after a request is the opening balance minus the cumulative requested amount, floored
at zero. This lets a single running sum replace sequential processing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.events import is_type
from lastro.functions.money import (
    CENTS_TOTAL_TYPE,
    HALF_CENT,
    Amount,
    to_rounded_amount,
)
from lastro.operators.running import with_running_aggregates
from lastro.schema import AVAILABLE_BALANCE, OPERATIONS, RECEIVABLE_ID


def rounded_amount_when(amount: Amount, condition: Column) -> Column:
    """Return a column with the amount in whole cents where the condition is true, and null otherwise."""
    return F.when(condition, amount.cast(CENTS_TOTAL_TYPE).alias("amount"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests and add ``asked``: the amount in whole cents, or null for an invalid request."""
    is_valid = is_type(*OPERATIONS) & (F.col("valor_solicitado") >= HALF_CENT)
    return requests.distinct().withColumn(
        "asked", rounded_amount_when(to_rounded_amount("valor_solicitado"), is_valid)
    )


def opening_balance_cents() -> Column:
    """Return a document's available balance in whole cents, or zero if it is null or negative."""
    return rounded_amount_when(
        to_rounded_amount(F.greatest(AVAILABLE_BALANCE, F.lit(0.0))), F.lit(True)
    )


def allocate_requests(requests: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``granted``, ``remaining`` and ``in_full`` to requests that have an ``asked`` column.

    ``available`` is the receivable's balance before its first request. It is forward-filled from
    any row that has it, so only the first row of each receivable needs it. A request that
    lacks either amount is granted 0 and has a null ``remaining``.
    """
    requested = Amount.held_in("asked")
    with_totals = with_running_aggregates(
        requests,
        [RECEIVABLE_ID],
        order_by,
        maxima={"_available": F.col("available")},
        sums_before={"_fine": requested.fine, "_vast": requested.vast},
    )
    requested_before = Amount(
        F.coalesce("_fine", F.lit(0)), F.coalesce("_vast", F.lit(0.0))
    ).cast(CENTS_TOTAL_TYPE)
    with_balance = with_totals.select(
        "*", (Amount.held_in("_available") - requested_before).alias("_left")
    )
    balance = Amount.held_in("_left")
    in_full = F.col("in_full")
    granted = requested.only_if(in_full) + balance.only_if(
        ~in_full & (balance.as_double() > 0)
    )
    return with_balance.withColumns(
        {
            "available": F.col("_available"),
            "in_full": (balance - requested).as_double() >= 0,
        }
    ).select(
        *requests.columns,
        "in_full",
        rounded_amount_when(granted, F.lit(True)).alias("granted"),
        rounded_amount_when(
            (balance - requested).only_if(in_full), in_full.isNotNull()
        ).alias("remaining"),
    )
