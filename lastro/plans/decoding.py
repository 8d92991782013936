"""Decode raw topic records into typed events, keys and attributes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.columns import is_non_empty
from lastro.functions.events import event_amount, event_operation_id
from lastro.functions.money import try_parse_amount
from lastro.functions.payloads import (
    json_type,
    members,
    extract_scalar,
    typed_attribute,
)
from lastro.functions.times import parse_rfc3339
from lastro.operators.decode import (
    column_name,
    decode,
    get_event_fields,
    parse_documents,
)
from lastro.schema import (
    AMOUNT_FIELDS,
    EVENT_FIELDS,
    OPERATIONS,
    POSITION_FIELDS,
    RECEIVABLE_ID,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir
from lastro.sinks.tables import Table
from lastro.sources.tables import read_archive, read_records, read_table
from lastro.sources.topic_folders import read_topic_folders, write_topic_folders

KEY_PATHS = {
    "aggregation_id": "$.id_recebivel",
    "sort_key": "$.tipo_evento",
    "channel": "$.origem.canal",
    "first_tag": "$.etiquetas[0]",
}


def decode_typed_events(records: DataFrame) -> DataFrame:
    """Return each record's topic position and fixed-schema fields; malformed payloads decode to nulls."""
    return decode(records).select(
        *POSITION_FIELDS,
        "is_object",
        *map(column_name, EVENT_FIELDS),
        parse_rfc3339("event_ts").alias("event_time"),
    )


def decode_fixed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into the 16 typed event fields."""
    return decode_typed_events(read_records(spark, data_dir))


def extract_path_keys(
    records: DataFrame, paths: Mapping[str, str] = KEY_PATHS
) -> DataFrame:
    """Extract one string column per named JSON path, null if the value is missing or not a scalar.

    ``paths`` must include ``aggregation_id`` and ``sort_key``; ``keyed`` is true when both are non-empty.
    """
    key_columns = [
        extract_scalar("document", "payload", path).alias(name)
        for name, path in paths.items()
    ]
    has_keys = is_non_empty("aggregation_id") & is_non_empty("sort_key")
    return (
        parse_documents(records)
        .select(*POSITION_FIELDS, *key_columns)
        .withColumn("keyed", has_keys)
    )


def json_path_keys(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = KEY_PATHS
) -> DataFrame:
    """Extract grouping and sort keys from every payload using JSON paths."""
    return extract_path_keys(read_records(spark, data_dir), paths)


def explode_attributes(records: DataFrame) -> DataFrame:
    """Explode each payload into one row per top-level field, typed as string, number, boolean or JSON text."""
    return (
        parse_documents(records)
        .select(
            *POSITION_FIELDS, F.explode(members("document")).alias("attribute", "value")
        )
        .withColumn("value_type", json_type("value"))
        .withColumn("typed", typed_attribute(F.col("value"), F.col("value_type")))
        .select(*POSITION_FIELDS, "attribute", "typed.*")
    )


def dynamic_attribute_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every top-level payload field into a typed store attribute."""
    return explode_attributes(read_records(spark, data_dir))


def topic_folders_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each topic to a JSON Lines folder and load the folders as one event table."""
    out_dir = resolve_output_dir(spark, out_dir, "topic_folders")
    topics_dir = write_topic_folders(
        read_table(spark, data_dir, "topic_records"), out_dir
    )
    events, quarantined = read_topic_folders(spark, topics_dir)
    Table(spark, f"{out_dir}/quarantine").replace(quarantined)
    return events


def build_event_timeline(
    archive: DataFrame, raw_items: DataFrame, records: DataFrame
) -> DataFrame:
    """Union archive, store and topic events under a common typed schema.

    Only archive rows are deduplicated; an event present in two sources appears in both.
    """

    def to_timeline(
        source: str, events: DataFrame, event_time: Column, *extra_columns: str
    ) -> DataFrame:
        return events.filter(is_non_empty(RECEIVABLE_ID)).select(
            F.lit(source).alias("source"),
            RECEIVABLE_ID,
            EVENT_TYPE,
            event_time.alias("event_time"),
            event_operation_id().alias("operation_id"),
            event_amount().alias("amount"),
            *extra_columns,
        )

    store_events = raw_items.withColumns(
        {name: try_parse_amount(name) for name in AMOUNT_FIELDS}
    )
    topic_events = decode(
        records,
        get_event_fields(
            EVENT_TYPE,
            "timestamp",
            *AMOUNT_FIELDS,
            *(op_type.identifier for op_type in OPERATIONS),
        ),
    )
    parsed_event_time = parse_rfc3339("event_ts")
    return (
        to_timeline("archive", archive, F.col("event_time"), "event_id")
        .distinct()
        .drop("event_id")
        .unionByName(to_timeline("store", store_events, parsed_event_time))
        .unionByName(to_timeline("topic", topic_events, parsed_event_time))
    )


def event_sources_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write archive, store and topic events to a single timeline table."""
    timeline = build_event_timeline(
        read_archive(spark, data_dir),
        read_table(spark, data_dir, "event_store"),
        read_records(spark, data_dir),
    )
    return Table(
        spark, f"{resolve_output_dir(spark, out_dir, 'timeline')}/timeline"
    ).replace(timeline)
