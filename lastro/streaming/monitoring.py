"""Stream monitoring: global running totals, and throughput and latency per topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from lastro.config import minutes_to_seconds
from lastro.functions.columns import is_non_empty
from lastro.functions.events import is_type, sum_for_type
from lastro.functions.money import round_to_cents
from lastro.functions.times import parse_rfc3339, micros_between
from lastro.operators.decode import decode, get_event_fields
from lastro.schema import AMOUNT_FIELDS, EVENT_TYPES, RECEIVABLE_ID, EVENT_TYPE
from lastro.session import resolve_output_dir
from lastro.sinks.tables import Table
from lastro.sources.feeds import Feed, replay_table
from lastro.streaming.runner import run_stream, upsert_stream
from lastro.streaming.time_windows import aggregate_by_window

log = logging.getLogger(__name__)

LATE_AFTER_MS = 60_000

_GROSS_TOTALS = ("total_original", "total_cancelado", "total_negociado")


class ProgressLogger(StreamingQueryListener):
    """Log each batch's throughput, state row count and number of rows dropped by the watermark."""

    def onQueryStarted(self, event) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        log.info(
            "batch %d: %d rows at %.0f a second, %d in state, %d dropped as late",
            progress.batchId,
            progress.numInputRows,
            progress.processedRowsPerSecond,
            sum(state.numRowsTotal for state in progress.stateOperators),
            sum(state.numRowsDroppedByWatermark for state in progress.stateOperators),
        )

    def onQueryTerminated(self, event) -> None:
        log.info("stream %s %s", event.id, "failed" if event.exception else "stopped")


def global_totals(feed: Feed, out_dir: str) -> DataFrame:
    """Overwrite a single-row table of cumulative counts and gross amounts after every batch."""
    is_accepted = is_non_empty(RECEIVABLE_ID)
    totals = (
        decode(feed.for_parsing(), get_event_fields(EVENT_TYPE, *AMOUNT_FIELDS))
        .withColumn(EVENT_TYPE, F.when(is_accepted, F.col(EVENT_TYPE)))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_accepted).alias("rejected"),
            *[
                F.count_if(is_type(event_type)).alias(event_type.name)
                for event_type in EVENT_TYPES
            ],
            (F.count_if(is_accepted) - F.count_if(is_type(*EVENT_TYPES))).alias(
                "other_events"
            ),
            *[
                round_to_cents(sum_for_type(event_type, event_type.amount)).alias(name)
                for name, event_type in zip(_GROSS_TOTALS, EVENT_TYPES)
            ],
            F.max("received_at").alias("last_received_at"),
        )
    )
    totals_table = Table(feed.spark, f"{out_dir}/totals", totals.schema)

    def write_totals(batch: DataFrame, _batch_label: str) -> None:
        totals_table.replace(batch)

    run_stream(feed, totals, write_totals, f"{out_dir}/checkpoint", "complete")
    return totals_table.read()


def stream_global_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running message counts and gross amounts over all topic records."""
    return global_totals(
        replay_table(spark, data_dir, "topic_records"),
        resolve_output_dir(spark, out_dir, "global_totals"),
    )


def topic_rates(
    feed: Feed, out_dir: str, window_minutes: float = 0.25, lateness: str | None = None
) -> DataFrame:
    """Compute volume, rejection counts and delivery latency per topic and arrival window."""
    is_accepted = is_non_empty(RECEIVABLE_ID)
    records = (
        decode(feed.for_parsing(), get_event_fields("timestamp"))
        .withColumn(
            "delay",
            F.when(
                is_accepted, micros_between(parse_rfc3339("event_ts"), "received_at")
            ),
        )
        .withColumn("delay_ms", F.expr("(delay - pmod(delay, 1000)) div 1000"))
    )
    metrics = [
        (F.count("*") / minutes_to_seconds(window_minutes)).alias("records_per_second"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
        F.count_if(~is_accepted).alias("rejected"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.col("delay_ms") > LATE_AFTER_MS).alias("late_records"),
    ]
    rates = aggregate_by_window(
        records, "topic", "received_at", window_minutes, metrics, lateness=lateness
    )
    renamed_rates = rates.drop("window_end").withColumnsRenamed(
        {"window_start": "interval_start", "event_count": "records"}
    )
    return upsert_stream(
        feed, renamed_rates, ["topic", "interval_start"], out_dir, "rates"
    )[0]


def stream_topic_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor records per second, rejections and delivery latency per topic in 15-second windows."""
    return topic_rates(
        replay_table(spark, data_dir, "topic_records"),
        resolve_output_dir(spark, out_dir, "topic_rates"),
    )
