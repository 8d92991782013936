"""Topic dumps: one directory of JSON Lines files per topic, named ``topic=<name>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import files
from lastro.functions.columns import is_non_empty
from lastro.operators.decode import decode, get_event_fields, rejection_reason
from lastro.schema import (
    EVENT_TYPES,
    PAYMENT_ID,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
    EventType,
)
from lastro.session import materialize, make_timestamped_name


def get_folder_fields(event_type: EventType) -> dict[str, str]:
    """Return the declared schema for an event type's topic directory."""
    type_fields = (
        (event_type.amount, event_type.date)
        if event_type is SCHEDULING
        else (event_type.identifier, event_type.amount)
    )
    return get_event_fields(PAYMENT_ID, EVENT_TYPE, *type_fields)


def write_topic_folders(records: DataFrame, parent_dir: str) -> str:
    """Write one line per non-null payload to a new directory under ``parent_dir`` and return its path."""
    dump_dir = f"{parent_dir}/{make_timestamped_name('topics')}"
    line = F.regexp_replace("payload", r"[\r\n]", " ")
    records.filter(F.col("payload").isNotNull()).select(
        "topic", line
    ).write.partitionBy("topic").text(dump_dir)
    return dump_dir


def _read_folder(
    spark: SparkSession, dump_dir: str, event_type: EventType
) -> DataFrame:
    path = f"{dump_dir}/topic={event_type.topic}"
    lines = spark.read.schema("payload string").text(
        [path] if files.exists(spark, path) else []
    )
    return decode(
        lines.withColumn("topic", F.lit(event_type.topic)),
        get_folder_fields(event_type),
    )


def read_topic_folders(
    spark: SparkSession, dump_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read a topic dump and return its valid events, unioned by name, and its rejected non-blank lines.

    Each topic is read with its own schema, so a misrouted record loses its type-specific fields.
    Lines are parsed once and reused for both results.
    """
    parsed, *other_dfs = [
        _read_folder(spark, dump_dir, event_type) for event_type in EVENT_TYPES
    ]
    for topic_df in other_dfs:
        parsed = parsed.unionByName(topic_df, allowMissingColumns=True)
    parsed = materialize(
        parsed.withColumn(
            "payload", F.when(~is_non_empty(RECEIVABLE_ID), F.col("payload"))
        )
    )
    rejected = parsed.filter(~is_non_empty(RECEIVABLE_ID)).select(
        "topic", "payload", rejection_reason().alias("reason")
    )
    return parsed.filter(is_non_empty(RECEIVABLE_ID)).drop(
        "payload", "is_object"
    ), rejected.filter(F.col("reason") != "empty")
