"""Maintain receivable balances from streaming state, without event store lookups.

The job chains two streaming queries. The first tracks the latest version of each operation and
turns a correction into two ledger entries: a reversal of the old amount and a posting of the new one.
No built-in aggregation exposes the value it replaced, so that step uses pandas. The second query sums
the entries per receivable. The first is keyed by a hash of the operation and the second is
pre-aggregated, so even a receivable with a large share of all operations causes no data skew.
"""

import math

import pandas
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from lastro import files
from lastro.functions.events import is_type
from lastro.functions.money import exact, total
from lastro.operators.fold import balance_columns
from lastro.operators.latest import VERSION_KEY, get_event_versions
from lastro.schema import (
    OPERATIONS,
    ORIGINAL_AMOUNT,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir
from lastro.sources.feeds import Feed, replay_table
from lastro.streaming.runner import relayed, upsert_stream

_LEDGER_ENTRY_SCHEMA = (
    "id_recebivel string, tipo_evento string, event_id bigint, amount double, sign int"
)
_SHARD_STATE_SCHEMA = (
    "operations array<string>, event_ids array<bigint>, amounts array<double>"
)
_SHARD_DTYPES = {"operation": object, "event_id": "int64", "amount": "float64"}
_INPUT_BYTES_PER_SHARD = 128 << 10
_LIVE_SHARD_COUNT = 1 << 20


def _build_operation_entries(versions: DataFrame, shards: int) -> DataFrame:
    """Emit each operation's new version with ``sign`` 1, after the version it supersedes with ``sign`` -1.

    State is grouped into shards of about a thousand operations to avoid a Python call per operation.
    Each task deduplicates its input first, so a heavily retried operation cannot overload a shard.
    """
    entry_columns = [RECEIVABLE_ID, EVENT_TYPE, "event_id", "amount"]

    # Both functions are nested so they are serialized by value and executors don't need this package.
    def deduplicate_versions(pdf):
        return pdf.sort_values(
            "event_id", ascending=False, kind="stable"
        ).drop_duplicates("operation")

    def update_shard_state(_shard, pdf_iter, state):
        incoming = deduplicate_versions(
            pandas.concat(map(deduplicate_versions, pdf_iter))
        ).set_index("operation")[entry_columns]
        previous = pandas.DataFrame(
            dict(zip(_SHARD_DTYPES, state.get if state.exists else ([], [], [])))
        )
        previous = previous.astype(_SHARD_DTYPES).set_index("operation")
        matched_keys = incoming.index.intersection(previous.index)
        updates = incoming.drop(
            matched_keys[
                incoming.event_id[matched_keys] <= previous.event_id[matched_keys]
            ]
        )
        superseded = updates[[RECEIVABLE_ID, EVENT_TYPE]].join(previous, how="inner")
        if len(updates):
            new_state = pandas.concat(
                [updates[previous.columns], previous.drop(superseded.index)]
            ).reset_index()
            state.update(tuple(new_state[name].tolist() for name in _SHARD_DTYPES))
            yield pandas.concat(
                [superseded.assign(sign=-1), updates.assign(sign=1)], ignore_index=True
            )

    # Identify each operation by 128 bits of a SHA-256 digest to keep the state small.
    operation_hash = F.substring(F.sha2(F.to_json(F.struct(*VERSION_KEY)), 256), 1, 32)
    keyed_versions = versions.fillna({"amount": 0.0}).select(
        operation_hash.alias("operation"), *entry_columns
    )
    return (
        keyed_versions.mapInPandas(
            lambda pdf_iter: map(deduplicate_versions, pdf_iter), keyed_versions.schema
        )
        .withColumn("shard", F.pmod(F.xxhash64("operation"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            update_shard_state,
            _LEDGER_ENTRY_SCHEMA,
            _SHARD_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def build_ledger_entries(events: DataFrame, shards: int) -> DataFrame:
    """Return ledger entries for all scheduling events and for new or corrected operations."""
    versions = get_event_versions(events)
    scheduling_entries = (
        versions.where(is_type(SCHEDULING))
        .drop("operation_id")
        .withColumn("sign", F.lit(1))
    )
    return _build_operation_entries(
        versions.where(is_type(*OPERATIONS)), shards
    ).unionByName(scheduling_entries)


def aggregate_balance_updates(ledger_entries: DataFrame) -> DataFrame:
    """Aggregate a stream of ledger entries into a balance per receivable, regardless of arrival order."""
    original_amount = F.max_by("amount", F.when(is_type(SCHEDULING), F.col("event_id")))
    signed_amount = exact(F.col("amount") * F.col("sign"))
    return ledger_entries.groupBy(RECEIVABLE_ID).agg(
        original_amount.alias(ORIGINAL_AMOUNT),
        *balance_columns(
            exact(original_amount),
            *[
                total(signed_amount.only_if(is_type(event_type)))
                for event_type in OPERATIONS
            ],
        ),
        *[
            F.sum(F.col("sign") * is_type(event_type).cast("int"))
            .cast("int")
            .alias(event_type.count)
            for event_type in OPERATIONS
        ],
        F.max("event_id").alias("last_event_id"),
    )


def _resolve_shard_count(feed: Feed, out_dir: str, shards: int | None) -> int:
    """Return the shard count, which is fixed on the first run because the state is partitioned by it."""
    marker_dir = f"{out_dir}/shards"
    if saved_counts := [
        name for name in files.list_dir(feed.spark, marker_dir) if name.isdigit()
    ]:
        return int(saved_counts[0])
    if shards is None:
        shards = (
            _LIVE_SHARD_COUNT
            if feed.size is None
            else math.ceil(max(feed.size, 1) / _INPUT_BYTES_PER_SHARD)
        )
    files.write_text(feed.spark, f"{marker_dir}/{shards}", "")
    return shards


def state_balances(feed: Feed, out_dir: str, shards: int | None = None) -> DataFrame:
    """Upsert each batch's changed balances into a table and return the table's rows.

    Set ``shards`` to about one per thousand operations expected over the job's lifetime.
    """
    with relayed(
        feed,
        build_ledger_entries(feed.rows, _resolve_shard_count(feed, out_dir, shards)),
        f"{out_dir}/bookings",
    ) as ledger_feed:
        return upsert_stream(
            ledger_feed,
            aggregate_balance_updates(ledger_feed.rows),
            [RECEIVABLE_ID],
            out_dir,
            "balances",
        )[0]


def stream_state_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each receivable's balance from streaming state, handling retries and corrections."""
    return state_balances(
        replay_table(spark, data_dir, "receivable_events"),
        resolve_output_dir(spark, out_dir, "state_balances"),
    )
