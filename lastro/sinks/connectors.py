"""Write to external systems through Spark connectors, which must be on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_to_connector(df: DataFrame, connector_config: Mapping[str, str]) -> None:
    """Append ``df`` to a data source using the ``format`` and options in ``connector_config``.

    Delivery is at-least-once, so a document index should be configured to upsert by ``id_recebivel``.
    """
    options = dict(connector_config)
    df.write.format(options.pop("format")).options(**options).mode("append").save()


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert keyed messages to the schema expected by Spark's Kafka sink."""
    return messages.select(
        "topic", F.col("record_key").alias("key"), F.col("payload").alias("value")
    )
