"""Cluster clients into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import is_type
from lastro.schema import (
    CANCELLATION,
    CLIENT_CODE,
    EVENT_TYPES,
    NEGOTIATION,
    ORIGINAL_AMOUNT,
    RECEIVABLE_ID,
    SCHEDULING,
)
from lastro.session import resolve_output_dir, materialize
from lastro.sinks.tables import Table
from lastro.sources.tables import read_archive

FEATURE_COLUMNS = ("log_mean_amount", "cancel_rate", "negotiation_rate")

_CLIENTS_PER_PARTITION = 200_000
_ROUNDING_DIGITS = 9


def build_client_features(events: DataFrame) -> DataFrame:
    """Compute each client's log mean receivable amount, cancellation rate and negotiation rate."""
    latest_scheduling = F.max_by(
        F.struct(CLIENT_CODE, ORIGINAL_AMOUNT),
        F.when(is_type(SCHEDULING), F.col("event_id")),
    )
    return (
        events.filter(F.col(RECEIVABLE_ID).isNotNull() & is_type(*EVENT_TYPES))
        .groupBy(RECEIVABLE_ID)
        .agg(
            latest_scheduling.alias("scheduling"),
            F.max(is_type(CANCELLATION).cast("int")).alias("cancelled"),
            F.max(is_type(NEGOTIATION).cast("int")).alias("negotiated"),
        )
        .select("scheduling.*", "cancelled", "negotiated")
        .filter(F.col(CLIENT_CODE).isNotNull() & (F.col(ORIGINAL_AMOUNT) > 0))
        .groupBy(CLIENT_CODE)
        .agg(
            F.log(F.avg(ORIGINAL_AMOUNT)).alias("log_mean_amount"),
            F.avg("cancelled").alias("cancel_rate"),
            F.avg("negotiated").alias("negotiation_rate"),
        )
    )


def segment_clients(
    features: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each client a ``segment`` by running k-means on the standardised features.

    Seeded initialisation depends on the partitioning, so rows are first repartitioned and sorted by client.
    """
    features = materialize(features)
    stats = features.agg(
        F.count("*"),
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS],
    ).first()
    num_clients, *moments = stats
    if not num_clients:
        return features.withColumn("segment", F.lit(0))
    scaled = [
        (
            F.round((F.col(name) - mean) / stddev, _ROUNDING_DIGITS)
            if round(stddev, _ROUNDING_DIGITS)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    ]
    points = (
        features.repartition(1 + num_clients // _CLIENTS_PER_PARTITION, CLIENT_CODE)
        .sortWithinPartitions(CLIENT_CODE)
        .withColumn("features", array_to_vector(F.array(*scaled)))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's client count and centroid, in unscaled feature units."""
    centroid = [F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("clients"), *centroid)


def client_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster the clients by receivable amount, cancellation rate and negotiation rate."""
    out_dir = resolve_output_dir(spark, out_dir, "client_segments")
    segmented = segment_clients(
        build_client_features(read_archive(spark, data_dir)), segments
    )
    Table(spark, f"{out_dir}/segments").replace(summarize_segments(segmented))
    return segmented
