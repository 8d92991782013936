"""Data quality audits of topic records: schema drift, required fields, routing, offset gaps and hot keys."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.columns import is_non_empty, matching_condition_names
from lastro.functions.events import value_by_type, is_type, event_amount, event_topic
from lastro.functions.payloads import json_type, members, extract_string
from lastro.functions.times import parse_rfc3339, parse_iso_date
from lastro.operators.decode import (
    decode_valid_events,
    decode,
    get_event_fields,
    parse_documents,
)
from lastro.schema import (
    AMOUNT_FIELDS,
    EVENT_FIELDS,
    EVENT_TYPES,
    POSITION_FIELDS,
    RECEIVABLE_ID,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir, make_timestamped_name
from lastro.sources.tables import read_records, read_table

_OFFSET_BLOCK_BITS = 16


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the frequency, first and last seen times, and status of each field and JSON type per topic.

    A field is ``extra`` if it is not in the fixed schema, and ``mistyped`` if its JSON type does not match.
    """
    # The outer explode keeps one row per empty object, so it still counts in the share denominator.
    occurrences = (
        parse_documents(records)
        .select(
            "topic",
            "received_at",
            F.explode(F.array(members("document"))).alias("members"),
        )
        .filter(F.col("members").isNotNull())
        .select(
            "topic",
            "received_at",
            F.posexplode_outer("members").alias("place", "member", "value"),
        )
    )
    field_stats = occurrences.groupBy(
        "topic", "member", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("objects"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    numeric_fields = [
        name for name, data_type in EVENT_FIELDS.items() if data_type != "string"
    ]
    expected_type = F.when(F.col("member").isin(numeric_fields), "number").otherwise(
        "string"
    )
    status = (
        F.when(~F.col("member").isin(list(EVENT_FIELDS)), "extra")
        .when(F.col("json_type").isin("null", expected_type), "ok")
        .otherwise("mistyped")
    )
    share = F.col("records") / F.sum("objects").over(Window.partitionBy("topic"))
    return (
        field_stats.withColumns({"share": share, "status": status})
        .filter(F.col("member").isNotNull())
        .select(
            "topic",
            "member",
            "json_type",
            "records",
            "share",
            "first_seen",
            "last_seen",
            "status",
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling the fields and JSON types observed on each topic."""
    return profile_payload_fields(read_records(spark, data_dir))


def validate_fields(records: DataFrame) -> DataFrame:
    """Return the records that have a receivable ID, each with its list of failed validation rules.

    An event needs a known type, an RFC 3339 timestamp, and its type's amount (a positive number),
    date (yyyy-MM-dd) and ID (a non-empty string). Values are not trimmed or case-folded.
    """
    fields = get_event_fields(
        EVENT_TYPE,
        "timestamp",
        *AMOUNT_FIELDS,
        *(event_type.date for event_type in EVENT_TYPES),
    )
    # Decode IDs as variants; otherwise a numeric ID would be coerced to a string and pass validation.
    fields |= {event_type.identifier: "variant" for event_type in EVENT_TYPES}
    is_known_type = F.coalesce(is_type(*EVENT_TYPES), F.lit(False))
    violations = {
        "bad_type": ~is_known_type,
        "bad_timestamp": parse_rfc3339("event_ts").isNull(),
        "bad_amount": is_known_type & (F.coalesce(event_amount(), F.lit(0.0)) <= 0),
        "bad_date": is_known_type
        & parse_iso_date(value_by_type(lambda t: F.col(t.date))).isNull(),
        "missing_reference": is_known_type
        & ~is_non_empty(
            extract_string(value_by_type(lambda t: F.col(t.identifier)), "$")
        ),
    }
    return decode_valid_events(records, fields).select(
        *records.columns,
        RECEIVABLE_ID,
        EVENT_TYPE,
        matching_condition_names(violations).alias("problems"),
    )


def payload_field_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each event's required fields and return the quarantined events.

    Both outputs are written in one pass, as the partitions ``outcome=passed`` and ``outcome=quarantined``.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'field_validation')}/{make_timestamped_name('checked')}"
    validated = validate_fields(read_records(spark, data_dir))
    outcome = F.when(F.array_size("problems") == 0, "passed").otherwise("quarantined")
    validated.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    written = spark.read.schema(f"{validated.schema.toDDL()}, outcome string").parquet(
        path
    )
    return written.filter(F.col("outcome") == "quarantined").select(
        *POSITION_FIELDS, RECEIVABLE_ID, EVENT_TYPE, "problems"
    )


def audit_routing(records: DataFrame) -> DataFrame:
    """Count records with the wrong key or topic per topic partition. These may be consumed out of order."""
    has_receivable_id = is_non_empty(RECEIVABLE_ID)
    return (
        decode(records, get_event_fields(EVENT_TYPE))
        .groupBy("topic", "partition_no")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~has_receivable_id).alias("unreadable"),
            F.count_if(has_receivable_id & F.col("record_key").isNull()).alias(
                "key_missing"
            ),
            F.count_if(
                has_receivable_id & (F.col("record_key") != F.col(RECEIVABLE_ID))
            ).alias("key_mismatch"),
            F.count_if(has_receivable_id & (F.col("topic") != event_topic())).alias(
                "wrong_topic"
            ),
        )
        .withColumn(
            "topic_share",
            F.col("records") / F.sum("records").over(Window.partitionBy("topic")),
        )
    )


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that messages are keyed by receivable ID and sent to the topic for their event type."""
    return audit_routing(read_records(spark, data_dir))


def find_offset_gaps(
    records: DataFrame, block_bits: int = _OFFSET_BLOCK_BITS
) -> DataFrame:
    """Return the missing offset ranges between records in each topic partition.

    Gaps are detected within blocks of ``2 ** block_bits`` offsets and between adjacent
    blocks, so no task has to sort a whole partition.
    """
    offsets = records.select(
        "topic",
        "partition_no",
        F.shiftright("record_offset", block_bits).alias("block"),
        "record_offset",
        "received_at",
    )

    def find_gaps(ranges: DataFrame, *extra_partition_cols: str) -> DataFrame:
        offset_window = Window.partitionBy(
            "topic", "partition_no", *extra_partition_cols
        ).orderBy("first.offset")
        prev_offset = F.col("before.offset")
        next_offset = F.col("first.offset")
        return (
            ranges.withColumn("before", F.lag("last").over(offset_window))
            .filter(next_offset - prev_offset > 1)
            .select(
                "topic",
                "partition_no",
                (prev_offset + 1).alias("first_missing"),
                (next_offset - 1).alias("last_missing"),
                (next_offset - prev_offset - 1).alias("missing_count"),
                F.col("before.at").alias("before_at"),
                F.col("first.at").alias("after_at"),
            )
        )

    def make_bound(offset: Column, received_at: Column) -> Column:
        return F.struct(offset.alias("offset"), received_at.alias("at"))

    bound = make_bound(F.col("record_offset"), F.col("received_at"))
    blocks = offsets.groupBy("topic", "partition_no", "block").agg(
        make_bound(
            F.min("record_offset"), F.min_by("received_at", "record_offset")
        ).alias("first"),
        make_bound(
            F.max("record_offset"), F.max_by("received_at", "record_offset")
        ).alias("last"),
    )
    return find_gaps(
        offsets.withColumns({"first": bound, "last": bound}), "block"
    ).unionByName(find_gaps(blocks))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offsets missing from each topic partition, since the stream silently ignores this data loss."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every key with at least ``min_share`` of its topic's keyed records, and none below half that.

    The error of a frequent-items sketch is at most 3.5 * record count / capacity. The sketch is sized
    to keep the error below a quarter of ``min_share``. Only sketches are shuffled, never raw keys.
    """
    top_keys = F.expr(
        f"approx_top_k(record_key, {math.ceil(2 / min_share)}, {math.ceil(20 / min_share)})"
    )
    return (
        records.filter(F.col("record_key").isNotNull())
        .groupBy("topic")
        .agg(top_keys.alias("top"), F.count("*").alias("topic_total"))
        .select(
            "topic",
            F.inline("top").alias("record_key", "estimated_records"),
            "topic_total",
        )
        .filter(F.col("estimated_records") >= 0.75 * min_share * F.col("topic_total"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message keys that account for roughly 1% or more of their topic's keyed records."""
    return find_hot_keys(read_table(spark, data_dir, "topic_records"))
