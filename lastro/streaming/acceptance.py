"""End-to-end acceptance test for a deployment: publish an archive, ingest it and validate the output."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import files
from lastro.config import JobConfig
from lastro.operators.fold import finalize_documents
from lastro.plans.consistency import ValidationResult, validate
from lastro.plans.exports import build_replay_messages, find_unroutable_events
from lastro.schema import BALANCE_FIELDS, ORIGINAL_AMOUNT, RECEIVABLE_ID, EVENT_TYPE
from lastro.session import resolve_output_dir, make_timestamped_name
from lastro.sinks.reports import write_json_record
from lastro.sinks.tables import Table
from lastro.sources.tables import read_archive, read_table, table_path
from lastro.streaming.lifecycle import LifecycleJob

TOTAL_EVENTS = "quantidade_eventos_total"


class AcceptanceRun(LifecycleJob):
    """An ingestion job with its own topics, store and index under ``out_dir``. Documents include a total event count."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(
            spark, JobConfig.bundled("lifecycle").replaying(out_dir, out_dir)
        )
        self.out_dir = out_dir

    def publish(self, events: DataFrame) -> None:
        """Publish routable events to the topics and quarantine the rest. No-op if already published."""
        topics_path = table_path(self.out_dir, "topic_records")
        if files.exists(self.spark, topics_path):
            return
        unroutable = Table(self.spark, f"{self.out_dir}/unroutable").replace(
            find_unroutable_events(events)
        )
        write_json_record(
            self.spark,
            {"unroutable": unroutable.count()},
            self.config.reports,
            "publish",
        )
        # All messages share one arrival time, so the offsets (event IDs) alone determine which is latest.
        metadata_exprs = (
            "0 as partition_no",
            "event_id as record_offset",
            "current_timestamp() as received_at",
        )
        staging_dir = f"{self.out_dir}/{make_timestamped_name('messages')}"
        messages = build_replay_messages(events).selectExpr(
            "topic", "record_key", "payload", *metadata_exprs
        )
        messages.write.partitionBy("topic").parquet(staging_dir)
        files.move(self.spark, staging_dir, topics_path)

    def published(self) -> DataFrame:
        """Return the message count per receivable in a ``published`` column."""
        messages = read_table(self.spark, self.out_dir, "topic_records")
        return messages.groupBy(F.col("record_key").alias(RECEIVABLE_ID)).agg(
            F.count("*").alias("published")
        )

    def fold(self, items: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        return super().fold(
            items, {**aggregates, TOTAL_EVENTS: F.count(EVENT_TYPE).cast("int")}
        )

    def finish(self, documents: DataFrame) -> DataFrame:
        return finalize_documents(documents, TOTAL_EVENTS)

    def validate(self) -> ValidationResult:
        """Validate each published receivable's output using its total event count; save the report and counts."""
        documents = self._counted_documents().withColumn(
            "quantidade_eventos", F.col(TOTAL_EVENTS)
        )
        result = validate(
            documents,
            self.items(),
            self.config.reports,
            self.published().select(RECEIVABLE_ID),
        )
        counts = {
            "checked": result.checked,
            "passed": result.checked - result.failed,
            "failed": result.failed,
        }
        write_json_record(self.spark, counts, self.config.reports, "acceptance")
        return result

    def summary(self, validation: ValidationResult) -> DataFrame:
        """Return the event counts, document amounts and validation status of each published receivable."""
        return (
            self.published()
            .join(validation.report, RECEIVABLE_ID)
            .join(self._counted_documents(), RECEIVABLE_ID, "left")
            .select(
                RECEIVABLE_ID,
                "published",
                "store_events",
                TOTAL_EVENTS,
                ORIGINAL_AMOUNT,
                *BALANCE_FIELDS,
                "consistency_check",
            )
        )

    def _counted_documents(self) -> DataFrame:
        documents = self.documents()
        return (
            documents.withColumn(TOTAL_EVENTS, F.lit(None).cast("int"))
            if self.index.is_new
            else documents
        )


def end_to_end_acceptance_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archive, ingest the messages into an empty store and index, and validate using total event counts."""
    run = AcceptanceRun(spark, resolve_output_dir(spark, out_dir, "acceptance"))
    run.publish(read_archive(spark, data_dir))
    run.run()
    return run.summary(run.validate())
