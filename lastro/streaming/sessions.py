"""Sessionization of client activity.

Spark's built-in session window sorts all of a client's events in one task, and must either drop late
rows or re-emit every session in each batch. This stream instead keeps one aggregate per client and
*slot*, a tumbling window the length of the session gap. Events in a slot always belong to the same
session, so sessions are built by merging slots. The number of slots per client per day is bounded
regardless of event volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.config import minutes_to_seconds
from lastro.functions.events import event_type_counts
from lastro.functions.times import MICROS_PER_SECOND, micros_between
from lastro.schema import CLIENT_CODE
from lastro.session import resolve_output_dir
from lastro.sinks.tables import KeyedTable
from lastro.sources.feeds import Feed, replay_table
from lastro.streaming.runner import run_stream, write_batch_idempotently
from lastro.streaming.time_windows import aggregate_by_window

_SLOT_KEY = (CLIENT_CODE, "window_start")
_SESSION_ROW_SCHEMA = f"""
    {CLIENT_CODE} string, window_start timestamp,
    session struct<session_start: timestamp, session_end: timestamp, event_count: bigint,
                   scheduled_count: bigint, cancelled_count: bigint, negotiated_count: bigint>"""


def aggregate_activity_slots(
    events: DataFrame, gap_minutes: float, lateness: str | None = None
) -> DataFrame:
    """Compute the first and last event times and the event counts per client and slot."""
    aggregates = [
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *event_type_counts(),
    ]
    return aggregate_by_window(
        events.dropna(subset=[CLIENT_CODE]),
        CLIENT_CODE,
        "event_time",
        gap_minutes,
        aggregates,
        lateness=lateness,
    )


def compute_changed_sessions(slots: DataFrame, gap_minutes: float) -> DataFrame:
    """Merge slots into sessions and return one row per slot for sessions containing a ``changed`` slot.

    A new session starts only when inactivity exceeds the gap. The row for a session's first slot holds
    the ``session`` struct; the others hold null, overwriting any session that previously started there.
    """
    gap_micros = minutes_to_seconds(gap_minutes) * MICROS_PER_SECOND
    client_window = Window.partitionBy(CLIENT_CODE).orderBy("window_start")
    is_new_session = (
        micros_between(F.lag("last_time").over(client_window), "first_time")
        > gap_micros
    )
    session = F.struct(
        F.min("first_time").alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max("last_time")) + gap_micros).alias(
            "session_end"
        ),
        *[F.sum(name).alias(name) for name in slots.columns if name.endswith("_count")],
    )
    return (
        slots.withColumn("session_no", F.count_if(is_new_session).over(client_window))
        .groupBy(CLIENT_CODE, "session_no")
        .agg(
            session.alias("session"),
            F.collect_list("window_start").alias("slots"),
            F.bool_or("changed").alias("changed"),
        )
        .filter("changed")
        .select(
            CLIENT_CODE,
            "session",
            F.posexplode(F.sort_array("slots")).alias("place", "window_start"),
        )
        .select(
            *_SLOT_KEY, F.when(F.col("place") == 0, F.col("session")).alias("session")
        )
    )


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the sessions as of the last completed batch. Safe to call while the stream is running."""
    table = KeyedTable(spark, f"{out_dir}/sessions", _SLOT_KEY, _SESSION_ROW_SCHEMA)
    return (
        table.read()
        .filter(F.col("session").isNotNull())
        .select(CLIENT_CODE, "session.*")
    )


def client_sessions(
    feed: Feed, out_dir: str, gap_minutes: float = 5, lateness: str | None = None
) -> DataFrame:
    """Upsert the changed slots and sessions after every batch; return the result of ``read_sessions``."""
    updates = aggregate_activity_slots(feed.rows, gap_minutes, lateness)
    slots_table = KeyedTable(feed.spark, f"{out_dir}/slots", _SLOT_KEY)
    sessions_table = KeyedTable(feed.spark, f"{out_dir}/sessions", _SLOT_KEY)

    def handle_batch(batch: DataFrame, batch_label: str) -> None:
        updated_slots = write_batch_idempotently(
            slots_table, batch.withColumn("batch", F.lit(batch_label)), batch_label
        )
        client_slots = slots_table.lookup(updated_slots).withColumn(
            "changed", F.col("batch") == batch_label
        )
        sessions_table.upsert(
            compute_changed_sessions(client_slots, gap_minutes), batch_label
        )

    run_stream(feed, updates, handle_batch, f"{out_dir}/checkpoint", "update")
    return read_sessions(feed.spark, out_dir)


def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: float = 5,
) -> DataFrame:
    """Sessionize each client's events, starting a new session after more than ``gap_minutes`` of inactivity."""
    out_dir = resolve_output_dir(spark, out_dir, "client_sessions")
    return client_sessions(
        replay_table(spark, data_dir, "receivable_events"), out_dir, gap_minutes
    )
