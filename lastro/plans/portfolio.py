"""Compute portfolio metrics from the document index."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.columns import non_empty
from lastro.functions.money import HALF_CENT, sum_to_cents
from lastro.functions.sketches import estimate_distinct_count
from lastro.functions.times import parse_iso_date
from lastro.schema import (
    AVAILABLE_BALANCE,
    CANCELLATION,
    CODE_FIELDS,
    DUE_DATE,
    NEGOTIATION,
    ORIGINAL_AMOUNT,
    PAYMENT_ID,
    PRODUCT_CODE,
    RECEIVABLE_ID,
)
from lastro.sources.tables import read_documents

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_TOTAL_SOURCE_COLUMNS = {
    "total_original": ORIGINAL_AMOUNT,
    "total_disponivel": AVAILABLE_BALANCE,
    "total_cancelado": CANCELLATION.total,
    "total_negociado": NEGOTIATION.total,
}


def _total_columns(*names: str) -> list[Column]:
    return [sum_to_cents(_TOTAL_SOURCE_COLUMNS[name]).alias(name) for name in names]


def compute_portfolio_metrics(documents: DataFrame) -> DataFrame:
    """Return one row with the document count, totals, means and approximate distinct receivable and payment counts."""
    return documents.agg(
        F.count("*").alias("document_count"),
        *_total_columns(*_TOTAL_SOURCE_COLUMNS),
        F.avg(AVAILABLE_BALANCE).alias("media_disponivel"),
        F.avg("quantidade_eventos").alias("media_eventos"),
        estimate_distinct_count(RECEIVABLE_ID).alias("recebiveis_unicos"),
        estimate_distinct_count(PAYMENT_ID).alias("pagamentos_unicos"),
    )


def portfolio_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index summary metrics printed by the ``report`` command."""
    return compute_portfolio_metrics(read_documents(spark, data_dir))


def compute_product_totals(documents: DataFrame) -> DataFrame:
    """Roll up totals by product, partner product and modality; ``depth`` is a row's number of grouping columns."""
    return (
        documents.rollup(*CODE_FIELDS)
        .agg(
            (len(CODE_FIELDS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("document_count"),
            F.count_distinct(non_empty(PAYMENT_ID)).alias("payments"),
            *_total_columns(
                "total_original",
                "total_cancelado",
                "total_negociado",
                "total_disponivel",
            ),
            F.avg(AVAILABLE_BALANCE).alias("media_disponivel"),
        )
        .selectExpr("depth", "* except (depth)")
    )


def portfolio_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the portfolio by product, partner product and modality, with subtotals and a grand total."""
    return compute_product_totals(read_documents(spark, data_dir))


def aggregate_by_maturity_band(documents: DataFrame, as_of: date) -> DataFrame:
    """Aggregate positive balances by modality and maturity band (days from ``as_of`` to the due date)."""
    days_to_maturity = F.col("days")
    band = (
        F.when(days_to_maturity.isNull(), "unknown")
        .when(days_to_maturity < 0, "past_due")
        .when(days_to_maturity <= 30, "0_30")
        .when(days_to_maturity <= 60, "31_60")
        .when(days_to_maturity <= 90, "61_90")
        .otherwise("over_90")
    )
    return (
        documents.filter(F.col(AVAILABLE_BALANCE) >= HALF_CENT)
        .withColumn("days", F.datediff(parse_iso_date(DUE_DATE), F.lit(as_of)))
        .groupBy("modalidade", band.alias("band"))
        .agg(
            F.count("*").alias("receivables"),
            *_total_columns("total_disponivel"),
            (
                F.sum(days_to_maturity * F.col(AVAILABLE_BALANCE))
                / F.sum(AVAILABLE_BALANCE)
            ).alias("weighted_days"),
        )
    )


def maturity_schedule(
    spark: SparkSession, data_dir: str, as_of: date | str = "2025-07-01"
) -> DataFrame:
    """Break down the available balance by modality and maturity band."""
    return aggregate_by_maturity_band(
        read_documents(spark, data_dir), date.fromisoformat(str(as_of))
    )


def compute_balance_quantiles(documents: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute each product's exact min and max balance, and quantiles with relative rank error ``1 / accuracy``."""
    approx_quantiles = F.percentile_approx(
        AVAILABLE_BALANCE, list(QUANTILES.values()), accuracy
    )
    return (
        documents.filter(F.col(AVAILABLE_BALANCE).isNotNull())
        .groupBy(PRODUCT_CODE)
        .agg(
            F.count("*").alias("document_count"),
            F.min(AVAILABLE_BALANCE).alias("minimum"),
            F.max(AVAILABLE_BALANCE).alias("maximum"),
            *[approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the available balance per product."""
    return compute_balance_quantiles(read_documents(spark, data_dir))
