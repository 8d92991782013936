"""Evaluate a batch of cancellation and negotiation requests against document balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.money import Amount
from lastro.operators.allocate import (
    allocate_requests,
    deduplicate_requests,
    opening_balance_cents,
)
from lastro.schema import RECEIVABLE_ID, EVENT_TYPE
from lastro.sources.tables import read_documents, read_table


def evaluate_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each request's ``status``, granted amount and remaining balance, allocating in request order."""
    opening_balances = documents.select(
        RECEIVABLE_ID, opening_balance_cents().alias("available")
    ).join(requests.select(RECEIVABLE_ID).distinct(), RECEIVABLE_ID, "left_semi")
    # The opening balance has a null timestamp and sorts first, which avoids joining it to every request.
    ledger = (
        deduplicate_requests(requests)
        .drop("valor_solicitado")
        .unionByName(opening_balances, allowMissingColumns=True)
    )
    allocations = allocate_requests(ledger, ["requested_at", "request_id"]).dropna(
        subset=["request_id"]
    )
    granted = Amount.held_in("granted").as_double()
    status = (
        F.when(F.col("asked").isNull(), "invalid")
        .when(F.col("available").isNull(), "unknown")
        .when(F.col("in_full"), "full")
        .when(granted == 0, "exhausted")
        .otherwise("partial")
    )
    return allocations.select(
        "request_id",
        RECEIVABLE_ID,
        EVENT_TYPE,
        status.alias("status"),
        granted.alias("granted"),
        Amount.held_in("remaining").as_double().alias("remaining"),
    )


def capped_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant requests in order, capping each at the remaining balance to prevent over-allocation."""
    return evaluate_requests(
        read_table(spark, data_dir, "allocation_requests"),
        read_documents(spark, data_dir),
    )
