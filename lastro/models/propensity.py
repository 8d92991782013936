"""A shared model that predicts any label between 0 and 1 from a receivable's scheduling event.

It is a logistic regression over hashed features, so the model size is bounded regardless of the number
of clients, and unseen or missing values need no special handling. A fractional label is expanded
into a positive and a negative example weighted by the fraction (Papke and Wooldridge, 1996).
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import files
from lastro.functions.columns import alias_columns
from lastro.functions.events import is_type
from lastro.functions.times import utc_date
from lastro.schema import (
    CLIENT_CODE,
    DUE_DATE,
    ORIGINAL_AMOUNT,
    PRODUCT_CODE,
    RECEIVABLE_ID,
    SCHEDULING,
)
from lastro.session import materialize_and_measure, make_timestamped_name
from lastro.sinks.reports import write_json_record

log = logging.getLogger(__name__)

INPUT_FIELDS = (
    PRODUCT_CODE,
    "modalidade",
    CLIENT_CODE,
    ORIGINAL_AMOUNT,
    DUE_DATE,
    "event_time",
)

# The number of weights is fixed regardless of the data; clients whose hashes collide share a weight.
NUM_FEATURES = 1 << 17
# Train until the loss or its gradient converges to this relative tolerance, with no iteration limit.
_TOLERANCE = 1e-3
_NO_ITERATION_LIMIT = 2**31 - 1
# The L2 penalty in units of examples: a client's effect becomes noticeable after about ten receivables.
_PRIOR_PRECISION = 3.0
_TYPICAL_AMOUNT = 100.0
_TYPICAL_TERM_DAYS = 90


def get_first_schedulings(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the input fields of each scheduled receivable's first scheduling, plus aggregates over all its rows."""
    first_scheduling = F.min_by(
        F.struct(*INPUT_FIELDS), F.when(is_type(SCHEDULING), F.col("event_id"))
    )
    return (
        events.filter(F.col(RECEIVABLE_ID).isNotNull())
        .groupBy(RECEIVABLE_ID)
        .agg(first_scheduling.alias("first"), *alias_columns(aggregates))
        .filter(F.col("first").isNotNull())
        .select(RECEIVABLE_ID, "first.*", *aggregates)
    )


def _feature_columns() -> dict[str, Column]:
    has_amount = F.coalesce(F.col(ORIGINAL_AMOUNT) > 0, F.lit(False))
    log_amount = F.when(
        has_amount, clamp(F.log(ORIGINAL_AMOUNT) - F.log(F.lit(_TYPICAL_AMOUNT)), -5, 5)
    )
    term_days = F.coalesce(
        F.datediff(DUE_DATE, utc_date("event_time")), F.lit(_TYPICAL_TERM_DAYS)
    )
    return {
        "_product": F.col(PRODUCT_CODE).cast("string"),
        "_modality": F.col("modalidade").cast("string"),
        "_client": F.col(CLIENT_CODE),
        "_no_amount": F.when(~has_amount, 1.0),
        "_size": log_amount,
        "_size_band": F.floor(log_amount).cast("string"),
        "_term": clamp(term_days, 0, 365) / _TYPICAL_TERM_DAYS - 1,
    }


def clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def fit(
    examples: DataFrame,
    label_col: str,
    num_examples: int,
    num_features: int = NUM_FEATURES,
) -> PipelineModel:
    """Train on ``num_examples`` examples that contain the ``INPUT_FIELDS`` and a label from 0 to 1.

    Save and reload the model before predicting. The fitted model's training summary references the
    session, which Spark 4.1 cannot serialize to executors once it has used an ``Observation``.
    """
    features = _feature_columns()
    weighted_examples = examples.select(
        *alias_columns(features),
        F.expr(
            f"stack(2, 1d, double({label_col}), 0d, 1d - {label_col}) as (label, weight)"
        ),
    ).filter(F.col("weight") > 0)
    # A pseudocount of 0.5 per class keeps the intercept finite, even with very few examples.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) as label", "0.5d as weight"
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / (num_examples + 1),
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_NO_ITERATION_LIMIT,
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )


def predict(model: PipelineModel, df: DataFrame, prediction_col: str) -> DataFrame:
    """Add a prediction column to a batch or stream, rounded to six decimals to mask noise from parallel sums."""
    scored = model.transform(df.withColumns(_feature_columns()))
    return scored.select(
        *df.columns, F.round(vector_to_array("probability")[1], 6).alias(prediction_col)
    )


def save_model(spark: SparkSession, model: PipelineModel, out_dir: str) -> str:
    """Save a model under a new timestamped name, and return the path to pass to ``PipelineModel.load``."""
    path = f"{out_dir}/models/{make_timestamped_name('model')}"
    model.save(path)
    files.write_text(spark, f"{path}/_SUCCESS", "")
    return path


def latest_model_path(spark: SparkSession, out_dir: str) -> str | None:
    """Return the path of the latest committed model under ``out_dir``, or None if there is none."""
    names = files.list_committed_dirs(spark, f"{out_dir}/models")
    return f"{out_dir}/models/{names[-1]}" if names else None


def compute_holdout_errors(
    scored: DataFrame, label_col: str, prediction_col: str, is_holdout: Column
) -> dict:
    """Compute the holdout MSE of the model and of a baseline that predicts each product's training mean."""
    label = F.col(label_col)
    holdout_label = F.when(is_holdout, label)
    training_label = F.when(~is_holdout, label)
    product_stats = scored.groupBy(PRODUCT_CODE).agg(
        F.avg(training_label).alias("trained_mean"),
        F.count(holdout_label).alias("rows"),
        F.avg(holdout_label).alias("mean"),
        F.var_pop(holdout_label).alias("variance"),
        F.sum(F.when(is_holdout, (label - F.col(prediction_col)) ** 2)).alias(
            "model_error"
        ),
    )
    overall_mean = scored.agg(F.avg(training_label)).scalar()
    baseline = F.coalesce(
        F.when(F.col(PRODUCT_CODE).isNotNull(), F.col("trained_mean")), overall_mean
    )
    baseline_error = F.col("rows") * (
        F.col("variance") + (F.col("mean") - baseline) ** 2
    )
    errors = product_stats.withColumn("baseline_error", baseline_error).agg(
        F.sum("rows").alias("held_out_rows"),
        F.try_divide(F.sum("model_error"), F.sum("rows")).alias("model_mse"),
        F.try_divide(F.sum("baseline_error"), F.sum("rows")).alias("baseline_mse"),
    )
    return errors.first().asDict()


def backtest(
    examples: DataFrame,
    label_col: str,
    prediction_col: str,
    split: date | str,
    out_dir: str,
) -> DataFrame:
    """Train on the examples scheduled before the UTC date ``split``, and score the rest.

    The model and a report comparing its error with the baseline's are saved under ``out_dir``.
    """
    spark = examples.sparkSession
    is_holdout = utc_date("event_time") >= date.fromisoformat(str(split))
    examples, training_count = materialize_and_measure(
        examples.filter(F.col("event_time").isNotNull()), F.count_if(~is_holdout)
    )
    model = fit(examples.filter(~is_holdout), label_col, training_count)
    path = save_model(spark, model, out_dir)
    scored = predict(PipelineModel.load(path), examples, prediction_col)
    errors = compute_holdout_errors(scored, label_col, prediction_col, is_holdout)
    log.info("%s: %s", prediction_col, errors)
    training_info = {
        "model": path,
        "training_rows": training_count,
        "iterations": model.stages[-1].summary.totalIterations,
    }
    write_json_record(spark, training_info | errors, f"{out_dir}/reports", "errors")
    return scored.filter(is_holdout).select(RECEIVABLE_ID, label_col, prediction_col)
