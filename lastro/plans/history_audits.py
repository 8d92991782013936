"""Audit how overwrites and out-of-order events in the archive would affect keyed stores and windowing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import balance_delta, is_type, event_amount, sum_for_type
from lastro.functions.money import Amount, round_to_cents, exact, total
from lastro.functions.times import seconds_between, utc_date
from lastro.operators.items import TYPE_KEY
from lastro.operators.joins import join_lookup
from lastro.operators.latest import get_current_events
from lastro.operators.running import with_running_aggregates
from lastro.schema import (
    CANCELLATION,
    NEGOTIATION,
    OPERATIONS,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
)
from lastro.sources.tables import read_archive


def compute_overwrite_loss(events: DataFrame) -> DataFrame:
    """Compute the operation counts and amounts lost when a store keeps only the latest event of each type."""
    lost_counts = {
        op_type: F.greatest(F.count_if(is_type(op_type)) - 1, F.lit(0))
        for op_type in OPERATIONS
    }
    lost_cancelled, lost_negotiated = (
        sum_for_type(op_type)
        - exact(F.max_by("amount", F.when(is_type(op_type), F.col("event_id"))))
        for op_type in OPERATIONS
    )
    receivable_totals = (
        get_current_events(events)
        .groupBy(RECEIVABLE_ID)
        .agg(
            lost_counts[CANCELLATION].alias("lost_cancellations"),
            lost_counts[NEGOTIATION].alias("lost_negotiations"),
            (lost_cancelled + lost_negotiated).alias("lost"),
            total(balance_delta()).alias("balance"),
        )
    )
    return receivable_totals.filter(
        F.col("lost_cancellations") + F.col("lost_negotiations") > 0
    ).select(
        RECEIVABLE_ID,
        "lost_cancellations",
        "lost_negotiations",
        round_to_cents("lost").alias("lost_amount"),
        round_to_cents("balance").alias("true_balance"),
        round_to_cents(Amount.held_in("balance") + Amount.held_in("lost")).alias(
            "stored_balance"
        ),
    )


def store_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the balance error of a store keyed only by receivable and event type."""
    return compute_overwrite_loss(read_archive(spark, data_dir))


def find_stale_overwrites(events: DataFrame) -> DataFrame:
    """Return store keys whose latest event by arrival order is not the latest by event time."""
    latest_by_event_time = F.max(F.struct("event_time", "event_id"))
    return (
        events.select(*TYPE_KEY, "event_id", "event_time")
        .dropna()
        .distinct()
        .groupBy(*TYPE_KEY)
        .agg(
            F.max("event_id").alias("arrival_event_id"),
            latest_by_event_time["event_id"].alias("time_event_id"),
            seconds_between(
                F.max_by("event_time", "event_id"), latest_by_event_time["event_time"]
            ).alias("seconds_behind"),
            F.count("*").alias("versions"),
        )
        .filter(F.col("arrival_event_id") != F.col("time_event_id"))
    )


def out_of_order_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store keys where last-write-wins by arrival order retains a stale event."""
    return find_stale_overwrites(read_archive(spark, data_dir))


def find_orphan_operations(events: DataFrame) -> DataFrame:
    """Return operations that arrived before their receivable's first scheduling event, or without one."""
    events = events.filter(F.col(RECEIVABLE_ID).isNotNull())
    scheduling_id = F.when(is_type(SCHEDULING), F.col("event_id"))
    never_scheduled = F.col("scheduling_id").isNull()
    # Join back only the receivables with orphan operations, which are usually a small set.
    affected_receivables = (
        events.groupBy(RECEIVABLE_ID)
        .agg(
            F.min(scheduling_id).alias("scheduling_id"),
            F.min_by("received_at", scheduling_id).alias("scheduled_at"),
            F.min(F.when(is_type(*OPERATIONS), F.col("event_id"))).alias(
                "first_operation"
            ),
        )
        .filter(F.col("first_operation").isNotNull())
        .filter(never_scheduled | (F.col("first_operation") < F.col("scheduling_id")))
    )
    operations = events.filter(is_type(*OPERATIONS)).select(
        "event_id",
        RECEIVABLE_ID,
        EVENT_TYPE,
        event_amount().alias("amount"),
        "received_at",
    )
    return (
        join_lookup(
            operations.distinct(), affected_receivables, RECEIVABLE_ID, ["event_id"]
        )
        .filter(never_scheduled | (F.col("event_id") < F.col("scheduling_id")))
        .select(
            "event_id",
            RECEIVABLE_ID,
            EVENT_TYPE,
            "amount",
            F.when(never_scheduled, "never_scheduled")
            .otherwise("arrived_early")
            .alias("status"),
            seconds_between("received_at", "scheduled_at").alias("wait_seconds"),
        )
    )


def orphan_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancellations and negotiations with no preceding scheduling event."""
    return find_orphan_operations(read_archive(spark, data_dir))


def compute_daily_lateness(events: DataFrame) -> DataFrame:
    """Measure lag behind the running maximum event time per arrival date, showing what a watermark would drop."""
    arrivals = events.select(
        "event_id", utc_date("received_at").alias("arrival_date"), "event_time"
    ).distinct()
    lag = F.col("lag")
    return (
        with_running_aggregates(
            arrivals, [], ["event_id"], maxima={"newest": F.col("event_time")}
        )
        .withColumn("lag", seconds_between("event_time", "newest"))
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag.isNull()).alias("untimed"),
            F.count_if(lag > 0).alias("out_of_order"),
            F.count_if(lag > 60).alias("late_1_minute"),
            F.count_if(lag > 600).alias("late_10_minutes"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per day that exceed the allowed lateness."""
    return compute_daily_lateness(read_archive(spark, data_dir))
