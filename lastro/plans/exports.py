"""Export archived events as topic messages and key-value store items."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lastro.functions.columns import is_non_empty
from lastro.functions.events import event_topic
from lastro.functions.times import format_utc_timestamp
from lastro.operators.decode import column_name
from lastro.operators.items import TYPE_KEY, archive_to_items
from lastro.operators.latest import get_latest_per_key
from lastro.operators.messages import message_columns, to_sparse_json
from lastro.schema import CLIENT_CODE, EVENT_FIELDS, RECEIVABLE_ID, EVENT_TYPE
from lastro.session import resolve_output_dir, run_concurrently, make_timestamped_name
from lastro.sinks.connectors import write_to_connector, to_kafka_rows
from lastro.sinks.reports import write_json_record
from lastro.sinks.tables import Table
from lastro.sources.tables import read_archive


def _is_routable() -> Column:
    return is_non_empty(RECEIVABLE_ID) & event_topic().isNotNull()


def find_unroutable_events(events: DataFrame) -> DataFrame:
    """Return distinct events that lack a receivable ID for the message key or a known type for topic routing."""
    return events.filter(~_is_routable()).distinct()


def build_replay_messages(events: DataFrame) -> DataFrame:
    """Build one message per routable event, sorted by topic, receivable and ``event_id``.

    The sort uses range partitioning, so a receivable too large for one task spans consecutive partitions.
    """
    payload_fields = [
        name
        for name in events.columns
        if name not in ("event_id", "received_at", "event_time")
    ]
    payload_fields.append("timestamp")
    topic, key, payload = message_columns(payload_fields)
    non_null_count = F.expr(
        " + ".join(f"int(`{name}` is not null)" for name in payload_fields)
    )
    return (
        events.filter(_is_routable())
        .drop("received_at")
        .distinct()
        .select("*", topic, key)
        .orderBy("topic", "record_key", "event_id")
        .withColumn("timestamp", format_utc_timestamp("event_time"))
        .select(
            "event_id",
            "topic",
            "record_key",
            payload,
            non_null_count.alias("member_count"),
        )
    )


def event_publish_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    connector: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the archive as keyed JSON messages for replay, partitioned by topic.

    If a ``connector`` (e.g. Kafka) is given, messages are also published to it. Tasks publish in
    parallel, so a receivable that spans several tasks keeps its order only in the file output.
    """
    out_dir = resolve_output_dir(spark, out_dir, "publish")
    events = read_archive(spark, data_dir)
    messages = build_replay_messages(events)
    messages_dir = f"{out_dir}/{make_timestamped_name('messages')}"
    observation = Observation()
    unroutable = find_unroutable_events(events).observe(
        observation, F.count("*").alias("unroutable")
    )
    run_concurrently(
        spark,
        lambda: messages.write.partitionBy("topic").parquet(messages_dir),
        lambda: Table(spark, f"{out_dir}/unroutable").replace(unroutable),
    )
    if connector:
        write_to_connector(to_kafka_rows(messages), connector)
    write_json_record(
        spark, {"messages": messages_dir, **observation.get}, out_dir, "publish"
    )
    return (
        spark.read.schema(messages.schema)
        .parquet(messages_dir)
        .select(*messages.columns)
    )


def sparse_items(events: DataFrame) -> DataFrame:
    """Encode the latest event per receivable and type as ``item_json``, with only non-empty string values."""
    latest = get_latest_per_key(
        archive_to_items(events).drop(CLIENT_CODE), TYPE_KEY, ["event_id"]
    )
    attributes = [
        F.col(column_name(field)).cast("string").alias(field)
        for field in sorted(EVENT_FIELDS)
    ]
    return latest.select(to_sparse_json(attributes).alias("item_json"))


def describe_items(items: DataFrame) -> DataFrame:
    """Extract the key and sorted attribute names from each ``item_json``."""
    attributes = F.col("item")
    return items.withColumn(
        "item", F.from_json("item_json", "map<string,string>")
    ).select(
        attributes[RECEIVABLE_ID].alias(RECEIVABLE_ID),
        attributes[EVENT_TYPE].alias(EVENT_TYPE),
        F.sort_array(F.map_keys(attributes)).alias("attributes"),
        "item_json",
    )


def sparse_item_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the archive as sparse store items in JSON Lines files."""
    items_dir = f"{resolve_output_dir(spark, out_dir, 'sparse_items')}/{make_timestamped_name('items')}"
    sparse_items(read_archive(spark, data_dir)).write.text(items_dir)
    return describe_items(spark.read.schema("item_json string").text(items_dir))
