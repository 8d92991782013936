"""Stream ingestion: route records without a valid key to a dead-letter table and deduplicate producer retries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.operators.decode import decode, get_event_fields, rejection_reason
from lastro.operators.joins import join_lookup
from lastro.schema import POSITION_FIELDS, RECEIVABLE_ID, TABLE_SCHEMAS
from lastro.session import resolve_output_dir, run_concurrently
from lastro.sinks.reports import write_json_record
from lastro.sinks.tables import Table
from lastro.sources.feeds import Feed, replay_table, replay_table_in_order
from lastro.streaming.runner import BatchHandler, cached, run_stream

_RECORD_COLUMNS = (*POSITION_FIELDS, "record_key", "received_at", "payload")


def dead_letter_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, f"{TABLE_SCHEMAS['topic_records']}, reason string")


def validate_and_route_batch(
    dead_letters: Table,
    handle_accepted: BatchHandler,
    batch: DataFrame,
    batch_label: str,
) -> Mapping[str, int]:
    """Write records with a rejection ``reason`` to ``dead_letters`` and pass the rest to ``handle_accepted``.

    Expects a cached batch. Returns record counts, rejection counts per reason and the handler's counts.
    Nothing is written for an empty batch.
    """
    is_rejected = F.col("reason").isNotNull()
    counts_by_reason = dict(batch.groupBy("reason").count().collect())
    accepted_count = counts_by_reason.pop(None, 0)

    def write_dead_letters() -> None:
        if counts_by_reason:
            dead_letters.append(
                batch.filter(is_rejected).select(*_RECORD_COLUMNS, "reason"),
                batch_label,
            )

    def process_accepted() -> Mapping[str, int] | None:
        return (
            handle_accepted(batch.filter(~is_rejected).drop("reason"), batch_label)
            if accepted_count
            else None
        )

    _, handler_counts = run_concurrently(
        batch.sparkSession, write_dead_letters, process_accepted
    )
    return {
        "records_read": accepted_count + sum(counts_by_reason.values()),
        "records_rejected": sum(counts_by_reason.values()),
        **{
            f"rejected_{reason}": count
            for reason, count in sorted(counts_by_reason.items())
        },
        **(handler_counts or {}),
    }


def make_validating_handler(
    dead_letters: Table, handle_accepted: BatchHandler
) -> BatchHandler:
    """Return a handler that caches each batch and applies ``validate_and_route_batch`` to it."""

    def handle_batch(batch: DataFrame, batch_label: str) -> Mapping[str, int]:
        with cached(batch):
            return validate_and_route_batch(
                dead_letters, handle_accepted, batch, batch_label
            )

    return handle_batch


def split_dead_letters(feed: Feed, out_dir: str) -> DataFrame:
    """Write valid records to ``accepted`` and invalid ones, with a rejection reason, to ``dead_letters``."""
    accepted_table = Table(feed.spark, f"{out_dir}/accepted")
    dead_letters = dead_letter_table(feed.spark, f"{out_dir}/dead_letters")

    def write_accepted(records: DataFrame, batch_label: str) -> None:
        accepted_table.append(records, batch_label)

    stream = decode(feed.for_parsing(), get_event_fields()).select(
        *_RECORD_COLUMNS, RECEIVABLE_ID, rejection_reason().alias("reason")
    )
    run = run_stream(
        feed,
        stream,
        make_validating_handler(dead_letters, write_accepted),
        f"{out_dir}/checkpoint",
    )
    write_json_record(
        feed.spark, run.lifetime_totals(), f"{out_dir}/reports", "rejections"
    )
    return dead_letters.read().select(*_RECORD_COLUMNS, "reason")


def dead_letter_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the topic records into valid records and dead letters; return the dead letters."""
    return split_dead_letters(
        replay_table(spark, data_dir, "topic_records"),
        resolve_output_dir(spark, out_dir, "dead_letters"),
    )


def drop_retries(feed: Feed, out_dir: str) -> DataFrame:
    """Deduplicate by topic and payload, keeping the first arrival no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state stores the
    first arrival's position, keyed by topic and the payload's SHA-256 digest. Each batch contains its
    input records plus that position for each duplicated digest. Payloads are never stored in state.
    Records with a null payload are never treated as duplicates.
    """
    output_table = Table(
        feed.spark, f"{out_dir}/passed", TABLE_SCHEMAS["topic_records"]
    )
    digest = F.concat(F.unhex(F.sha2("payload", 256)), F.col("topic").cast("binary"))
    records = feed.for_parsing().withColumn("digest", digest)
    # Order by batch time first so that a later batch cannot displace a record that was already emitted.
    arrival_order = F.struct(
        "batch_time", "received_at", "partition_no", "record_offset"
    )
    duplicate_digests = (
        records.filter(F.col("payload").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(F.min(arrival_order).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .selectExpr(
            "digest",
            "first.partition_no as first_partition",
            "first.record_offset as first_offset",
        )
    )
    has_duplicates = F.col("first_offset").isNotNull()
    is_first = (F.col("partition_no") == F.col("first_partition")) & (
        F.col("record_offset") == F.col("first_offset")
    )

    def handle_batch(batch: DataFrame, batch_label: str) -> Mapping[str, int]:
        with cached(batch):
            input_records = batch.filter(~has_duplicates).select(*records.columns)
            first_positions = batch.filter(has_duplicates).select(
                *duplicate_digests.columns
            )
            deduplicated = join_lookup(
                input_records, first_positions, "digest", POSITION_FIELDS, "left"
            ).filter(~has_duplicates | is_first)
            input_count = input_records.count()
            output_count = output_table.append(
                deduplicated.select(*_RECORD_COLUMNS), batch_label
            ).count()
        return {
            "records_read": input_count,
            "copies_removed": input_count - output_count,
        }

    stream = records.unionByName(duplicate_digests, allowMissingColumns=True)
    run = run_stream(feed, stream, handle_batch, f"{out_dir}/checkpoint", "update")
    write_json_record(
        feed.spark, run.lifetime_totals(), f"{out_dir}/reports", "retries"
    )
    return output_table.read().select(
        *POSITION_FIELDS, "record_key", "payload", "received_at"
    )


def stream_retry_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate topic records caused by producer retries."""
    out_dir = resolve_output_dir(spark, out_dir, "retry_dedup")
    return drop_retries(
        replay_table_in_order(spark, data_dir, "topic_records", "received_at", out_dir),
        out_dir,
    )
