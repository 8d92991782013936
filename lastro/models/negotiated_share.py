"""Predict the share of a new receivable that will be negotiated early and therefore needs funding."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import is_type, sum_for_type
from lastro.models.propensity import backtest, clamp, get_first_schedulings
from lastro.operators.latest import get_current_events
from lastro.schema import NEGOTIATION, ORIGINAL_AMOUNT, RECEIVABLE_ID, SCHEDULING
from lastro.session import resolve_output_dir
from lastro.sources.tables import read_archive


def build_share_examples(events: DataFrame) -> DataFrame:
    """Return each receivable's first scheduling, if its amount is positive, with the negotiated ``actual_share``."""
    negotiated_totals = (
        get_current_events(events.filter(is_type(NEGOTIATION)))
        .groupBy(RECEIVABLE_ID)
        .agg(sum_for_type(NEGOTIATION).as_double().alias("negotiated"))
    )
    share = F.coalesce("negotiated", F.lit(0.0)) / F.col(ORIGINAL_AMOUNT)
    return (
        get_first_schedulings(events.filter(is_type(SCHEDULING)))
        .filter(F.col(ORIGINAL_AMOUNT) > 0)
        .join(negotiated_totals, RECEIVABLE_ID, "left")
        .withColumn("actual_share", clamp(share, 0.0, 1.0))
    )


def negotiated_share_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: date | str = "2025-03-01",
) -> DataFrame:
    """Train a negotiated share model on the receivables scheduled before ``split``, and score the rest."""
    out_dir = resolve_output_dir(spark, out_dir, "negotiated_share")
    return backtest(
        build_share_examples(read_archive(spark, data_dir)),
        "actual_share",
        "predicted_share",
        split,
        out_dir,
    )
