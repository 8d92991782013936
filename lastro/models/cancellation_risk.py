"""Predict the probability that a newly scheduled receivable will be cancelled."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import is_type
from lastro.functions.times import parse_rfc3339, parse_iso_date
from lastro.models.propensity import (
    backtest,
    get_first_schedulings,
    fit,
    latest_model_path,
    predict,
    save_model,
)
from lastro.operators.decode import decode_valid_events, get_event_fields
from lastro.schema import (
    CANCELLATION,
    CLIENT_CODE,
    DUE_DATE,
    ORIGINAL_AMOUNT,
    POSITION_FIELDS,
    PRODUCT_CODE,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir, materialize_and_measure
from lastro.sources.feeds import Feed, replay_table
from lastro.sources.tables import read_archive
from lastro.streaming.runner import append_stream


def build_cancellation_examples(events: DataFrame) -> DataFrame:
    """Return each receivable's first scheduling event, labelled with whether it ``was_cancelled`` at any time."""
    was_cancelled = F.max(is_type(CANCELLATION).cast("int"))
    return get_first_schedulings(
        events.filter(is_type(SCHEDULING, CANCELLATION)), was_cancelled=was_cancelled
    )


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: date | str = "2025-03-01",
) -> DataFrame:
    """Train a cancellation risk model on the receivables scheduled before ``split``, and score the rest."""
    examples = build_cancellation_examples(read_archive(spark, data_dir))
    return backtest(
        examples,
        "was_cancelled",
        "risk",
        split,
        resolve_output_dir(spark, out_dir, "cancellation_risk"),
    )


def score_schedulings(feed: Feed, model: PipelineModel, out_dir: str) -> DataFrame:
    """Append the ``risk`` of every scheduling message to a table, and return the table's rows."""
    fields = {
        **get_event_fields(
            EVENT_TYPE,
            "timestamp",
            PRODUCT_CODE,
            "modalidade",
            ORIGINAL_AMOUNT,
            DUE_DATE,
        ),
        CLIENT_CODE: "string",
    }
    schedulings = (
        decode_valid_events(feed.for_parsing(), fields)
        .filter(is_type(SCHEDULING))
        .withColumns(
            {
                "event_time": parse_rfc3339("event_ts"),
                DUE_DATE: parse_iso_date(DUE_DATE),
            }
        )
    )
    scores = predict(model, schedulings, "risk").select(
        *POSITION_FIELDS, RECEIVABLE_ID, "risk"
    )
    return append_stream(feed, scores, out_dir, "scores")


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score scheduling messages as they arrive, with a model trained on the whole archive.

    A resumed run reuses its original model, so identical messages get identical scores.
    """
    out_dir = resolve_output_dir(spark, out_dir, "risk_scoring")
    if not (model_path := latest_model_path(spark, out_dir)):
        examples, num_examples = materialize_and_measure(
            build_cancellation_examples(read_archive(spark, data_dir)), F.count("*")
        )
        model_path = save_model(
            spark, fit(examples, "was_cancelled", num_examples), out_dir
        )
    return score_schedulings(
        replay_table(spark, data_dir, "topic_records"),
        PipelineModel.load(model_path),
        out_dir,
    )
