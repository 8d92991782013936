"""Balance history: running balances, first overdrafts and month-end snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.events import balance_delta, is_type
from lastro.functions.money import Amount, round_to_cents, exact, total
from lastro.functions.times import utc_date
from lastro.operators.fold import balance_columns
from lastro.operators.latest import (
    VERSION_KEY,
    get_current_events,
    get_event_versions,
    get_latest_per_key,
)
from lastro.operators.running import with_running_aggregates
from lastro.schema import (
    OPERATIONS,
    ORIGINAL_AMOUNT,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir
from lastro.sinks.snapshots import read_snapshots, write_snapshots
from lastro.sources.tables import read_archive


def _build_ledger(events: DataFrame) -> DataFrame:
    """Return current events with ``seq`` and ``balance_after``. The scheduling event sorts first, with ``seq`` 0.

    Starting the running sum from it avoids joining the original amount to every operation.
    """
    is_operation = is_type(*OPERATIONS)
    delta = balance_delta()
    return with_running_aggregates(
        get_current_events(events, "event_time").drop("operation_id"),
        [RECEIVABLE_ID],
        [is_operation, F.col("event_time").isNull(), "event_time", "event_id"],
        sums={"seq": is_operation.cast("int"), "fine": delta.fine, "vast": delta.vast},
    ).withColumn("balance_after", round_to_cents(Amount(F.col("fine"), F.col("vast"))))


def build_statements(events: DataFrame) -> DataFrame:
    """Return every operation, numbered in event-time order, with its receivable's running balance."""
    return (
        _build_ledger(events)
        .filter(F.col("seq") > 0)
        .select(
            RECEIVABLE_ID,
            F.col("seq").cast("int"),
            "event_id",
            EVENT_TYPE,
            "event_time",
            "amount",
            "balance_after",
        )
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receivable's available balance after every cancellation and negotiation."""
    return build_statements(read_archive(spark, data_dir))


def find_first_overdrafts(events: DataFrame) -> DataFrame:
    """Return the first operation that leaves a negative balance, for each receivable with an original amount."""
    seq = F.col("seq")
    overdraft_seq = F.when((seq > 0) & (F.col("balance_after") < 0), seq)
    return (
        _build_ledger(events)
        .groupBy(RECEIVABLE_ID)
        .agg(
            F.max(F.when(seq == 0, F.col("amount"))).alias(ORIGINAL_AMOUNT),
            F.min_by(
                F.struct("event_id", EVENT_TYPE, "event_time", "balance_after"),
                overdraft_seq,
            ).alias("first"),
            (F.max(seq) - F.min(overdraft_seq)).alias("later_operations"),
            F.max_by("balance_after", seq).alias("final_balance"),
        )
        .dropna(subset=[ORIGINAL_AMOUNT, "later_operations"])
        .select(
            RECEIVABLE_ID,
            ORIGINAL_AMOUNT,
            "first.*",
            "later_operations",
            "final_balance",
        )
    )


def first_overdraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first operation that overdrew each receivable's original amount."""
    return find_first_overdrafts(read_archive(spark, data_dir))


def _month_received() -> Column:
    return F.trunc(utc_date("received_at"), "month")


def compute_point_in_time_balances(events: DataFrame) -> DataFrame:
    """Compute each receivable's balance as of each month end, using only the rows received by then.

    History is scanned once rather than once per month: a correction contributes its delta from the
    previous version, the deltas are accumulated, and months without activity are forward-filled.
    Each window partition holds at most one row per month.
    """
    month = _month_received()
    all_months = events.agg(F.collect_set(month)).scalar()
    monthly_versions = get_latest_per_key(
        get_event_versions(events, month.alias("month")),
        [*VERSION_KEY, "month"],
        ["event_id"],
    )

    version_window = Window.partitionBy(*VERSION_KEY).orderBy("month")
    effective_versions = monthly_versions.withColumn(
        "known", F.max_by("amount", "event_id").over(version_window)
    )
    with_previous_df = effective_versions.withColumn(
        "replaced", F.lag("known").over(version_window)
    )
    delta = exact("known") - exact("replaced")
    monthly_deltas = with_previous_df.groupBy(RECEIVABLE_ID, "month").agg(
        F.max(F.when(is_type(SCHEDULING), F.col("known"))).alias(ORIGINAL_AMOUNT),
        F.bool_or(is_type(SCHEDULING)).alias("rescheduled"),
        *[
            total(delta.only_if(is_type(op_type))).alias(op_type.name)
            for op_type in OPERATIONS
        ],
    )

    receivable_window = Window.partitionBy(RECEIVABLE_ID).orderBy("month")
    running_totals = monthly_deltas.select(
        RECEIVABLE_ID,
        "month",
        F.lead("month").over(receivable_window).alias("next_change"),
        F.max_by(ORIGINAL_AMOUNT, F.when(F.col("rescheduled"), F.col("month")))
        .over(receivable_window)
        .alias(ORIGINAL_AMOUNT),
        *[
            total(op_type.name, receivable_window).alias(op_type.name)
            for op_type in OPERATIONS
        ],
    )
    valid_to = F.col("next_change")
    effective_months = F.filter(
        "calendar",
        lambda m: (m >= F.col("month")) & (valid_to.isNull() | (m < valid_to)),
    )
    return running_totals.withColumn("calendar", all_months).select(
        F.explode(effective_months).alias("month_start"),
        RECEIVABLE_ID,
        ORIGINAL_AMOUNT,
        *balance_columns(
            exact(ORIGINAL_AMOUNT),
            *[Amount.held_in(op_type.name) for op_type in OPERATIONS],
        ),
    )


def month_end_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date | str] | None = None,
) -> DataFrame:
    """Write a point-in-time balance snapshot for each month end, and return all snapshots.

    ``months``, given as month start dates, restricts which snapshots are written or overwritten.
    """
    snapshot_dir = f"{resolve_output_dir(spark, out_dir, 'month_end')}/snapshots"
    events = read_archive(spark, data_dir)
    if months is None:
        balances = compute_point_in_time_balances(events)
    else:
        target_months = [date.fromisoformat(str(month_start)) for month_start in months]
        events_to_date = events.filter(
            _month_received() <= max(target_months, default=date(1970, 1, 1))
        )
        balances = compute_point_in_time_balances(events_to_date).filter(
            F.col("month_start").isin(target_months)
        )
    write_snapshots(balances, snapshot_dir, "month_start")
    return read_snapshots(spark, snapshot_dir, balances.schema)
