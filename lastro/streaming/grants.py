"""Streaming allocation of requests against account balances that persist across micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import is_type
from lastro.functions.money import CENTS_TOTAL_TYPE, Amount
from lastro.functions.times import utc_date, format_utc_timestamp
from lastro.operators.allocate import (
    allocate_requests,
    deduplicate_requests,
    rounded_amount_when,
    opening_balance_cents,
)
from lastro.operators.joins import join_lookup
from lastro.operators.messages import message_columns
from lastro.schema import OPERATIONS, RECEIVABLE_ID, EVENT_TYPE
from lastro.session import resolve_output_dir, materialize, run_concurrently
from lastro.sinks.tables import KeyedTable, Table
from lastro.sources.feeds import Feed, replay_table_in_order
from lastro.sources.tables import read_documents
from lastro.streaming.runner import run_stream

_GRANTED_COLUMNS = {
    event_type: f"granted_{event_type.name}" for event_type in OPERATIONS
}
_AMOUNT_COLUMNS = ("opening", *_GRANTED_COLUMNS.values(), "closing")
_COUNTER_COLUMNS = ("requests", "refused", "last_request_id")
_AMOUNT_TYPE = f"struct<fine: {CENTS_TOTAL_TYPE}, vast: double>"
_ACCOUNT_SCHEMA = ", ".join(
    [
        f"{RECEIVABLE_ID} string",
        *[f"{name} {_AMOUNT_TYPE}" for name in _AMOUNT_COLUMNS],
        *[f"{name} bigint" for name in _COUNTER_COLUMNS],
    ]
)


def _as_double(name: str) -> Column:
    return Amount.held_in(name).as_double()


def _aggregate_accounts(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate accounts and entries into one account per receivable. Entries may omit columns."""

    def sum_or_zero(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    cancelled, negotiated = (
        Amount.held_in(name).each(sum_or_zero).cast(CENTS_TOTAL_TYPE)
        for name in _GRANTED_COLUMNS.values()
    )
    # Once an account has processed a request, it keeps its opening balance even if the document changes.
    opening = F.max_by(
        "opening",
        F.when(F.col("opening").isNotNull(), F.coalesce("requests", F.lit(0))),
    )
    amounts = (
        Amount.held_in(opening),
        cancelled,
        negotiated,
        Amount.held_in(opening) - cancelled - negotiated,
    )
    return (
        accounts.unionByName(entries, allowMissingColumns=True)
        .groupBy(RECEIVABLE_ID)
        .agg(
            *[
                rounded_amount_when(amount, opening.isNotNull()).alias(name)
                for name, amount in zip(_AMOUNT_COLUMNS, amounts)
            ],
            sum_or_zero("requests").alias("requests"),
            sum_or_zero("refused").alias("refused"),
            F.max("last_request_id").alias("last_request_id"),
        )
    )


def _build_ledger_entries(allocations: DataFrame) -> DataFrame:
    return allocations.select(
        RECEIVABLE_ID,
        *[
            F.when(is_type(event_type), F.col("granted")).alias(name)
            for event_type, name in _GRANTED_COLUMNS.items()
        ],
        F.lit(1).alias("requests"),
        (_as_double("granted") == 0).cast("long").alias("refused"),
        F.col("request_id").alias("last_request_id"),
    )


def build_grant_messages(allocations: DataFrame) -> DataFrame:
    """Build an event message for each positive grant, using the standard key and routing for its type."""
    payload_fields = [
        RECEIVABLE_ID,
        EVENT_TYPE,
        format_utc_timestamp("requested_at").alias("timestamp"),
    ]
    for event_type in OPERATIONS:
        type_fields = {
            event_type.identifier: F.concat(F.lit("request-"), "request_id"),
            event_type.date: utc_date("requested_at"),
            event_type.amount: _as_double("granted"),
        }
        payload_fields += [
            F.when(is_type(event_type), value).alias(name)
            for name, value in type_fields.items()
        ]
    return allocations.filter(_as_double("granted") > 0).select(
        "request_id", *message_columns(payload_fields)
    )


def process_requests(feed: Feed, documents: DataFrame, out_dir: str) -> DataFrame:
    """Allocate requests in ``request_id`` order and return the accounts. Batches must arrive in that order.

    Opening balances come from the receivables' documents. Grants are written to ``grants`` as messages.
    Unprocessable requests are quarantined in ``set_aside`` with the reason ``invalid``, ``unknown``
    (no document) or ``stale`` (duplicate or late: at or below the account's last request ID).
    """
    spark = feed.spark
    accounts_table = KeyedTable(
        spark, f"{out_dir}/accounts", [RECEIVABLE_ID], _ACCOUNT_SCHEMA
    )
    grants_table = Table(spark, f"{out_dir}/grants")
    quarantine_table = KeyedTable(spark, f"{out_dir}/set_aside", ["request_id"])
    opening_balances = documents.select(
        RECEIVABLE_ID, opening_balance_cents().alias("opening")
    )
    reason = (
        F.when(F.col("asked").isNull(), "invalid")
        .when(F.col("available").isNull(), "unknown")
        .when(F.col("request_id") <= F.col("last_request_id"), "stale")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        # Accounts are committed last, so a retried batch starts from the same state.
        if accounts_table.has(label):
            return
        requests = materialize(deduplicate_requests(batch))
        lookup_keys = (
            requests.filter(F.col("asked").isNotNull()).select(RECEIVABLE_ID).distinct()
        )
        prior_accounts = materialize(
            _aggregate_accounts(
                accounts_table.lookup(lookup_keys),
                opening_balances.join(lookup_keys, RECEIVABLE_ID, "left_semi"),
            )
        )
        balances = prior_accounts.select(
            RECEIVABLE_ID, F.col("closing").alias("available"), "last_request_id"
        )
        enriched_requests = join_lookup(
            requests, balances, RECEIVABLE_ID, ["request_id"], "left"
        )
        allocations = allocate_requests(
            enriched_requests.filter(reason.isNull()), ["request_id"]
        )
        rejected = enriched_requests.filter(reason.isNotNull()).select(
            *requests.columns, reason.alias("reason")
        )
        run_concurrently(
            spark,
            lambda: grants_table.append(build_grant_messages(allocations), label),
            lambda: quarantine_table.upsert(rejected.drop("asked"), label),
        )
        accounts_table.upsert(
            _aggregate_accounts(prior_accounts, _build_ledger_entries(allocations)),
            label,
        )

    run_stream(feed, feed.rows, process_batch, f"{out_dir}/checkpoint")
    return accounts_table.read().select(
        RECEIVABLE_ID,
        *[_as_double(name).alias(name) for name in _AMOUNT_COLUMNS],
        "requests",
        "refused",
    )


def stream_capped_allocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the allocation requests as a stream and emit an event for each grant."""
    out_dir = resolve_output_dir(spark, out_dir, "allocation")
    feed = replay_table_in_order(
        spark, data_dir, "allocation_requests", "request_id", out_dir
    )
    return process_requests(feed, read_documents(spark, data_dir), out_dir)
