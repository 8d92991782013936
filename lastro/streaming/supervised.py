"""Run the lifecycle job with validation, metrics collection or a simulated failure and restart."""

import time
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.config import JobConfig
from lastro.functions.columns import non_empty
from lastro.functions.money import round_to_cents, exact, total
from lastro.plans.consistency import ValidationResult, validate
from lastro.schema import (
    AVAILABLE_BALANCE,
    CANCELLATION,
    NEGOTIATION,
    ORIGINAL_AMOUNT,
    PAYMENT_ID,
    RECEIVABLE_ID,
)
from lastro.session import resolve_output_dir
from lastro.sinks.reports import write_json_record
from lastro.sources.feeds import Feed, replay_table_in_order
from lastro.streaming.lifecycle import LifecycleJob, build_seeded_replay_config

_RUN_METRICS_SCHEMA = """
    records_read bigint, records_rejected bigint, documents_created bigint, total_cancelado double,
    total_negociado double, total_disponivel double, unique_payments bigint,
    avg_events_per_document double, duration_seconds double, events_per_second double,
    documents_per_second double"""

# Connector options are excluded from the run report because they may contain credentials.
_RECORDED_SETTINGS = (
    "source_format",
    "source",
    "topics",
    "window_minutes",
    "store",
    "index",
)


def ingest_and_validate(spark: SparkSession, config: JobConfig) -> ValidationResult:
    """Ingest all available records, then validate the resulting documents against the store."""
    job = LifecycleJob(spark, replace(config, trigger_seconds=None))
    job.run()
    documents = job.index.changes()
    return validate(
        documents,
        job.store.lookup(documents),
        config.reports,
        skipped_rules=config.skipped_rules,
    )


def ingest_then_validate_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Ingest all available records, stop, and validate the output.

    A document counts only its last window's events, so ``content_errors`` excludes the ``event_count`` rule.
    """
    job_config = build_seeded_replay_config(
        data_dir, resolve_output_dir(spark, out_dir, "ingest_and_validate"), config
    )
    return ingest_and_validate(spark, job_config).report.select(
        RECEIVABLE_ID,
        "doc_events",
        "store_events",
        "store_cancellations",
        "store_negotiations",
        F.array_size(F.array_remove("errors", "event_count")).alias("content_errors"),
        "consistency_check",
    )


def measure_ingest(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Time an ingestion into new tables, save its settings and metrics as JSON, and return the metrics."""
    job = LifecycleJob(spark, replace(config, trigger_seconds=None))
    start_time = time.perf_counter()
    run = job.run()
    elapsed = time.perf_counter() - start_time
    totals = run.lifetime_totals()
    batches = sorted(run.batches().collect())
    # After a restart the metrics include earlier runs, so the duration must include them too.
    duration = max(elapsed, sum(batch.seconds for batch in batches))

    original, cancelled, negotiated = (
        total(exact(name))
        for name in (ORIGINAL_AMOUNT, CANCELLATION.total, NEGOTIATION.total)
    )
    document_metrics = job.index.changes().agg(
        F.count("*").alias("documents_created"),
        round_to_cents(cancelled).alias("total_cancelado"),
        round_to_cents(negotiated).alias("total_negociado"),
        round_to_cents(original - cancelled - negotiated).alias("total_disponivel"),
        F.count_distinct(non_empty(PAYMENT_ID)).alias("unique_payments"),
        F.avg("quantidade_eventos").alias("avg_events_per_document"),
    )
    metrics = {
        name: totals[name] for name in ("records_read", "records_rejected")
    } | document_metrics.first().asDict()
    report = {
        **metrics,
        "duration_seconds": duration,
        "events_per_second": metrics["records_read"] / duration,
        "documents_per_second": metrics["documents_created"] / duration,
        "settings": {name: getattr(config, name) for name in _RECORDED_SETTINGS},
        "batches": [
            {"batch_id": batch.batch_id, "seconds": batch.seconds, **batch.counts}
            for batch in batches
        ],
    }
    return spark.read.schema(_RUN_METRICS_SCHEMA).json(
        write_json_record(spark, report, config.reports, "ingest")
    )


def stream_run_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report metrics for a full ingestion into an empty store and index."""
    out_dir = resolve_output_dir(spark, out_dir, "measured_ingest")
    return measure_ingest(
        spark, JobConfig.bundled("lifecycle").replaying(data_dir, out_dir)
    )


class _FaultInjectionJob(LifecycleJob):
    """Lifecycle job that fails after writing a batch to the store but before writing it to the index."""

    def __init__(
        self, spark: SparkSession, config: JobConfig, batches_before_failure: int
    ):
        super().__init__(spark, config)
        self._batches_left = batches_before_failure
        self.stopped = False

    def write_documents(
        self, affected_keys: DataFrame, items: DataFrame, batch_label: str
    ) -> DataFrame:
        if not self._batches_left:
            self.stopped = True
            raise InterruptedError(
                "planned stop between the store write and the document write"
            )
        self._batches_left -= 1
        return super().write_documents(affected_keys, items, batch_label)


def simulate_restart(
    config: JobConfig, feed: Feed, batches_before_failure: int = 1
) -> LifecycleJob:
    """Ingest ``batches_before_failure`` batches, fail during the next, then finish in a new job and return it."""
    failing_job = _FaultInjectionJob(feed.spark, config, batches_before_failure)
    try:
        failing_job.run(feed)
    except StreamingQueryException:
        if not failing_job.stopped:
            raise
    restarted_job = LifecycleJob(feed.spark, config)
    restarted_job.run(feed)
    return restarted_job


def lifecycle_restart_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt ingestion between the store and index writes, restart it, and read back both tables."""
    out_dir = resolve_output_dir(spark, out_dir, "restart")
    feed = replay_table_in_order(
        spark, data_dir, "topic_records", "received_at", out_dir, min_batches=4
    )
    job = simulate_restart(
        replace(build_seeded_replay_config(data_dir, out_dir), index_seed=None), feed
    )
    item_counts = (
        job.store.read()
        .groupBy(RECEIVABLE_ID)
        .agg(F.count("*").cast("int").alias("store_items"))
    )
    return (
        job.index.read()
        .join(item_counts, RECEIVABLE_ID, "left")
        .select(
            RECEIVABLE_ID,
            "store_items",
            AVAILABLE_BALANCE,
            "window_start",
            "quantidade_eventos",
        )
    )
