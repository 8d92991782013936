"""Alerts based on stream-stream joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import is_type
from lastro.functions.times import seconds_between, window_start_seconds
from lastro.schema import (
    CANCELLATION,
    CLIENT_CODE,
    ORIGINAL_AMOUNT,
    RECEIVABLE_ID,
    SCHEDULING,
    EventType,
)
from lastro.session import resolve_output_dir
from lastro.sources.feeds import Feed, replay_table
from lastro.streaming.runner import append_stream


def join_quick_cancellations(
    events: DataFrame, within_seconds: int = 300, lateness: str | None = None
) -> DataFrame:
    """Join each scheduling event to its receivable's cancellations up to ``within_seconds`` later.

    The join key includes a time bucket, and each cancellation is matched against its own bucket and
    the previous one. This spreads hot keys across partitions and compares only nearby events.
    ``lateness`` is the watermark delay; without it, state for both sides is kept indefinitely.
    """

    def prepare_join_side(
        event_type: EventType, prefix: str, *columns: str
    ) -> DataFrame:
        id_col = f"{prefix}_event_id"
        time_col = f"{prefix}_at"
        df = (
            events.filter(is_type(event_type))
            .dropna(subset=[RECEIVABLE_ID, "event_time"])
            .select(
                F.col("event_id").alias(id_col),
                F.col("event_time").alias(time_col),
                RECEIVABLE_ID,
                *columns,
            )
        )
        return (
            df.withWatermark(time_col, lateness) if lateness else df
        ).dropDuplicates([id_col, time_col])

    schedulings = prepare_join_side(
        SCHEDULING, "scheduled", CLIENT_CODE, ORIGINAL_AMOUNT
    ).withColumn("slot", window_start_seconds("scheduled_at", within_seconds))
    cancel_bucket = window_start_seconds("cancel_at", within_seconds)
    cancellations = (
        prepare_join_side(CANCELLATION, "cancel", CANCELLATION.amount)
        .withColumnRenamed(RECEIVABLE_ID, "cancelled")
        .withColumn(
            "searched_slot",
            F.explode(F.array(cancel_bucket, cancel_bucket - within_seconds)),
        )
    )
    deadline = F.col("scheduled_at") + F.expr(f"INTERVAL {within_seconds} SECONDS")
    join_condition = (
        (F.col(RECEIVABLE_ID) == F.col("cancelled"))
        & (F.col("slot") == F.col("searched_slot"))
        & F.col("cancel_at").between(F.col("scheduled_at"), deadline)
    )
    return schedulings.join(cancellations, join_condition).select(
        "scheduled_event_id",
        "cancel_event_id",
        RECEIVABLE_ID,
        CLIENT_CODE,
        ORIGINAL_AMOUNT,
        CANCELLATION.amount,
        seconds_between("scheduled_at", "cancel_at").alias("seconds_after"),
    )


def quick_cancellations(
    feed: Feed, out_dir: str, within_seconds: int = 300, lateness: str | None = None
) -> DataFrame:
    """Append each match from ``join_quick_cancellations`` to the alerts table exactly once."""
    return append_stream(
        feed,
        join_quick_cancellations(feed.rows, within_seconds, lateness),
        out_dir,
        "alerts",
    )


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on receivables that are cancelled within five minutes of being scheduled."""
    out_dir = resolve_output_dir(spark, out_dir, "quick_cancellations")
    return quick_cancellations(
        replay_table(spark, data_dir, "receivable_events"), out_dir
    )
