"""Portfolio trends by client, day and cohort, computed from the event archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.columns import alias_columns
from lastro.functions.events import balance_delta, is_type, event_type_totals
from lastro.functions.money import round_to_cents, total, sum_to_cents
from lastro.functions.sketches import estimate_union_count, distinct_sketch
from lastro.functions.times import SECONDS_PER_DAY, epoch_day, seconds_between, utc_date
from lastro.operators.latest import (
    compute_current_balances,
    get_current_events,
    get_latest_per_key,
)
from lastro.schema import (
    CANCELLATION,
    CLIENT_CODE,
    EVENT_TYPES,
    NEGOTIATION,
    PAYMENT_ID,
    PRODUCT_CODE,
    RECEIVABLE_ID,
    SCHEDULING,
)
from lastro.session import resolve_output_dir
from lastro.sinks.tables import Table
from lastro.sources.tables import read_archive

HORIZON_HOURS = (1, 24, 168, 720)

_BASELINE_DAYS = 28


def get_top_clients(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` clients by available balance, with their share of the total across all clients."""
    client_balances = (
        compute_current_balances(events, CLIENT_CODE)
        .filter(F.col(CLIENT_CODE).isNotNull())
        .groupBy(CLIENT_CODE)
        .agg(
            F.count("*").alias("receivables"),
            round_to_cents(total("balance")).alias("total_disponivel"),
        )
    )
    portfolio_total = client_balances.agg(sum_to_cents("total_disponivel")).scalar()
    sort_order = [F.desc("total_disponivel"), CLIENT_CODE]
    return (
        client_balances.orderBy(*sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
        .withColumn("share", F.try_divide("total_disponivel", portfolio_total))
    )


def top_clients_by_balance(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Rank the top ``size`` clients by available balance."""
    return get_top_clients(read_archive(spark, data_dir), size)


def compute_daily_movement(events: DataFrame) -> DataFrame:
    """Compute the totals by event type and the closing balance for each product and day."""
    cumulative_window = Window.partitionBy(PRODUCT_CODE).orderBy("event_date")
    return (
        get_current_events(
            events, PRODUCT_CODE, utc_date("event_time").alias("event_date")
        )
        .filter(F.col("event_date").isNotNull())
        .groupBy(PRODUCT_CODE, "event_date")
        .agg(
            F.count("*").alias("event_count"),
            *event_type_totals(),
            total(balance_delta()).alias("net"),
        )
        .withColumn("closing_balance", round_to_cents(total("net", cumulative_window)))
        .drop("net")
    )


def daily_portfolio_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily amounts scheduled, cancelled and negotiated per product."""
    return compute_daily_movement(read_archive(spark, data_dir))


def compute_weekly_cohorts(
    events: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Count receivables cancelled or negotiated within each horizon, by week of first scheduling.

    A row is ``complete`` once the archive extends to the end of the cohort week plus the horizon.
    """
    first_event_times = (
        events.filter(F.col(RECEIVABLE_ID).isNotNull() & is_type(*EVENT_TYPES))
        .groupBy(RECEIVABLE_ID)
        .agg(
            *[
                F.min(F.when(is_type(t), F.col("event_time"))).alias(t.name)
                for t in EVENT_TYPES
            ]
        )
        .filter(F.col(SCHEDULING.name).isNotNull())
    )
    horizon_seconds = F.col("horizon_hours").cast("long") * 3600
    outcomes = {"cancelled": CANCELLATION, "negotiated": NEGOTIATION}
    outcome_counts = {
        name: F.count_if(
            seconds_between(SCHEDULING.name, event_type.name) <= horizon_seconds
        )
        for name, event_type in outcomes.items()
    }
    week_end = (F.unix_date("cohort_week").cast("long") + 7) * SECONDS_PER_DAY
    archive_end = events.agg(F.unix_seconds(F.max("received_at"))).scalar()
    return (
        first_event_times.withColumn(
            "cohort_week", F.trunc(utc_date(SCHEDULING.name), "week")
        )
        .withColumn("horizon_hours", F.explode(F.lit(list(horizon_hours))))
        .groupBy("cohort_week", "horizon_hours")
        .agg(F.count("*").alias("receivables"), *alias_columns(outcome_counts))
        .withColumn("complete", week_end + horizon_seconds <= archive_end)
    )


def cancellation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes for weekly cohorts of new receivables after 1 hour, 1 day, 7 days and 30 days."""
    return compute_weekly_cohorts(read_archive(spark, data_dir))


def detect_cancellation_spikes(
    events: DataFrame, min_count: int = 5, factor: float = 3
) -> DataFrame:
    """Find days when a client's cancellations reach ``min_count`` and exceed ``factor`` times its 28-day mean.

    The archive's first 28 days lack a full baseline and are never flagged.
    """
    cancellation_versions = events.filter(is_type(CANCELLATION)).select(
        RECEIVABLE_ID,
        CANCELLATION.identifier,
        "event_id",
        CLIENT_CODE,
        epoch_day("event_time").alias("day"),
        CANCELLATION.amount,
    )
    daily_totals = (
        get_latest_per_key(
            cancellation_versions,
            [RECEIVABLE_ID, CANCELLATION.identifier],
            ["event_id"],
        )
        .dropna(subset=[CLIENT_CODE, "day"])
        .groupBy(CLIENT_CODE, "day")
        .agg(
            F.count("*").alias("cancellations"),
            sum_to_cents(CANCELLATION.amount).alias("total_cancelado"),
        )
    )
    baseline_window = (
        Window.partitionBy(CLIENT_CODE).orderBy("day").rangeBetween(-_BASELINE_DAYS, -1)
    )
    first_day = events.agg(epoch_day(F.min("received_at"))).scalar()
    daily_count = F.col("cancellations")
    prior_count = F.col("previous_28_days")
    return (
        daily_totals.withColumn(
            "previous_28_days",
            F.coalesce(F.sum(daily_count).over(baseline_window), F.lit(0)),
        )
        .filter(
            (daily_count >= min_count)
            & (daily_count * _BASELINE_DAYS > prior_count * factor)
        )
        .filter(F.col("day") >= first_day + _BASELINE_DAYS)
        .select(
            CLIENT_CODE,
            F.date_from_unix_date("day").alias("event_date"),
            daily_count,
            prior_count,
            "total_cancelado",
        )
    )


def client_cancellation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a client's cancellations spike above its trailing baseline."""
    return detect_cancellation_spikes(read_archive(spark, data_dir))


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build daily event counts and HyperLogLog sketches of receivable and payment IDs."""
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            distinct_sketch(RECEIVABLE_ID).alias("receivable_sketch"),
            distinct_sketch(PAYMENT_ID).alias("payment_sketch"),
        )
    )


def estimate_distinct_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct receivables and payments in an inclusive date range from ``build_daily_sketches`` output."""
    return daily_sketches.filter(F.col("event_date").between(start_date, end_date)).agg(
        estimate_union_count("receivable_sketch").alias("receivables"),
        estimate_union_count("payment_sketch").alias("payments"),
    )


def estimate_rolling_distinct(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct receivables and payments per day and over the rolling 7 days ending on that day."""
    is_current_day = F.col("days_later") == 0

    def get_current_day_value(column):
        return F.max(F.when(is_current_day, column))

    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            get_current_day_value(F.col("event_count")).alias("event_count"),
            get_current_day_value(F.hll_sketch_estimate("receivable_sketch")).alias(
                "receivables"
            ),
            get_current_day_value(F.hll_sketch_estimate("payment_sketch")).alias(
                "payments"
            ),
            estimate_union_count("receivable_sketch").alias("receivables_7d"),
            estimate_union_count("payment_sketch").alias("payments_7d"),
        )
        .filter(F.col("event_count").isNotNull())
    )


def approx_daily_distinct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate the number of active receivables and payments."""
    table = Table(
        spark, f"{resolve_output_dir(spark, out_dir, 'daily_distinct')}/summaries"
    )
    return estimate_rolling_distinct(
        table.replace(build_daily_sketches(read_archive(spark, data_dir)))
    )
