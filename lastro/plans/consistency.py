"""Reconcile each document against its receivable's stored events."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lastro.functions.columns import alias_columns, matching_condition_names
from lastro.functions.documents import listed_count
from lastro.functions.events import is_type, event_amount, sum_for_type
from lastro.functions.money import (
    TOLERANCE,
    Amount,
    round_to_cents,
    amounts_differ,
    exact,
)
from lastro.schema import (
    CANCELLATION,
    NEGOTIATION,
    ORIGINAL_AMOUNT,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir
from lastro.sinks.reports import write_json_lines
from lastro.sources.tables import read_documents, read_items, read_lookup_keys

log = logging.getLogger(__name__)

# Minimum fraction of documents that must pass in local and production environments.
SUCCESS_RATE_TARGETS = {"meets_local": 0.95, "meets_production": 0.99}

_STORE_COUNT_COLUMNS = ("store_events", "store_cancellations", "store_negotiations")


def _aggregate_store_metrics(items: DataFrame) -> DataFrame:
    return (
        items.select(
            RECEIVABLE_ID,
            EVENT_TYPE,
            F.coalesce(event_amount(), F.lit(0.0)).alias("amount"),
        )
        .groupBy(RECEIVABLE_ID)
        .agg(
            F.count("*").cast("int").alias("store_events"),
            F.count_if(is_type(CANCELLATION)).cast("int").alias("store_cancellations"),
            F.count_if(is_type(NEGOTIATION)).cast("int").alias("store_negotiations"),
            F.max(F.when(is_type(SCHEDULING), F.col("amount"))).alias("store_original"),
            sum_for_type(CANCELLATION).alias("store_cancelled"),
            sum_for_type(NEGOTIATION).alias("store_negotiated"),
        )
    )


def build_comparison_rules(tolerance: Decimal = TOLERANCE) -> dict[str, Column]:
    """Return each rule's failure condition, in report order, for documents that have stored items."""
    event_count, cancellation_count, negotiation_count = map(
        F.col, _STORE_COUNT_COLUMNS
    )
    original_amount = F.col("store_original")
    cancelled, negotiated = map(Amount.held_in, ("store_cancelled", "store_negotiated"))
    return {
        "event_count": ~event_count.eqNullSafe(F.col("quantidade_eventos")),
        "cancel_count": ~cancellation_count.eqNullSafe(F.col(CANCELLATION.count)),
        "negotiation_count": ~negotiation_count.eqNullSafe(F.col(NEGOTIATION.count)),
        "original_value": original_amount.isNotNull()
        & ~original_amount.eqNullSafe(F.col(ORIGINAL_AMOUNT)),
        "cancel_total": (cancellation_count > 0)
        & amounts_differ(exact(CANCELLATION.total), cancelled, tolerance),
        "negotiation_total": (negotiation_count > 0)
        & amounts_differ(exact(NEGOTIATION.total), negotiated, tolerance),
        "cancel_list": F.col("listed_cancellations") != cancellation_count,
        "negotiation_list": F.col("listed_negotiations") != negotiation_count,
    }


def _error_details() -> Column:
    """Return the document and store values compared by each rule in a document's ``errors``."""
    compared_cols = {
        "no_events": ("quantidade_eventos", "store_events"),
        "event_count": ("quantidade_eventos", "store_events"),
        "cancel_count": (CANCELLATION.count, "store_cancellations"),
        "negotiation_count": (NEGOTIATION.count, "store_negotiations"),
        "original_value": (ORIGINAL_AMOUNT, "store_original"),
        "cancel_total": (
            round_to_cents(exact(CANCELLATION.total)),
            round_to_cents("store_cancelled"),
        ),
        "negotiation_total": (
            round_to_cents(exact(NEGOTIATION.total)),
            round_to_cents("store_negotiated"),
        ),
        "cancel_list": ("listed_cancellations", "store_cancellations"),
        "negotiation_list": ("listed_negotiations", "store_negotiations"),
    }
    finding_schema = "struct<rule_name: string, doc_value: double, store_value: double>"
    findings = [
        F.when(
            F.array_contains("errors", rule),
            F.struct(F.lit(rule), *cols).cast(finding_schema),
        )
        for rule, cols in compared_cols.items()
    ]
    return F.array_compact(F.array(*findings)).alias("findings")


def reconcile(
    documents: DataFrame,
    items: DataFrame,
    ids: DataFrame | None = None,
    tolerance: Decimal = TOLERANCE,
    skipped_rules: Sequence[str] = (),
) -> DataFrame:
    """Return the failed rules and compared values per document, or per id if distinct ``ids`` are given.

    ``no_document`` and ``no_events`` short-circuit the remaining rules, as there is nothing to compare.
    """
    rules = build_comparison_rules(tolerance)
    if unknown_rules := set(skipped_rules) - set(rules):
        raise ValueError(
            f"only {', '.join(rules)} can be skipped, not {', '.join(sorted(unknown_rules))}"
        )
    docs_to_check = documents.withColumns(
        {
            "document_exists": F.lit(True),
            "listed_cancellations": listed_count(CANCELLATION),
            "listed_negotiations": listed_count(NEGOTIATION),
        }
    )
    if ids is not None:
        # Semi-joins let Spark broadcast a small id list, avoiding a full shuffle of either table.
        docs_to_check = ids.join(
            docs_to_check.join(ids, RECEIVABLE_ID, "left_semi"), RECEIVABLE_ID, "left"
        )
        items = items.join(ids, RECEIVABLE_ID, "left_semi")
    errors = (
        F.when(~F.col("document_exists"), F.lit(["no_document"]))
        .when(F.col("store_events") == 0, F.lit(["no_events"]))
        .otherwise(
            matching_condition_names(
                {
                    name: condition & F.lit(name not in skipped_rules)
                    for name, condition in rules.items()
                }
            )
        )
    )
    return (
        docs_to_check.join(_aggregate_store_metrics(items), RECEIVABLE_ID, "left")
        .fillna({"document_exists": False, **dict.fromkeys(_STORE_COUNT_COLUMNS, 0)})
        .withColumn("errors", errors)
        .select(
            RECEIVABLE_ID,
            "document_exists",
            F.when(F.array_size("errors") == 0, "OK")
            .otherwise("ERROR")
            .alias("consistency_check"),
            "errors",
            F.col("quantidade_eventos").alias("doc_events"),
            "store_events",
            F.col(CANCELLATION.count).alias("doc_cancellations"),
            "store_cancellations",
            F.col(NEGOTIATION.count).alias("doc_negotiations"),
            "store_negotiations",
            _error_details(),
        )
    )


def _is_failed() -> Column:
    return F.col("consistency_check") == "ERROR"


@dataclass(frozen=True)
class ValidationResult:
    """A saved reconciliation report with its checked and failed counts."""

    report: DataFrame
    checked: int
    failed: int

    @property
    def exit_code(self) -> int:
        return 1 if self.failed else 0

    def __str__(self) -> str:
        return f"checked {self.checked}, passed {self.checked - self.failed}, failed {self.failed}"


def validate(
    documents: DataFrame,
    items: DataFrame,
    report_dir: str,
    ids: DataFrame | None = None,
    skipped_rules: Sequence[str] = (),
) -> ValidationResult:
    """Reconcile, save the report as JSON under a timestamped name, and return it with its counts."""
    observation = Observation()
    checks = reconcile(documents, items, ids, skipped_rules=skipped_rules).observe(
        observation,
        F.count("*").alias("checked"),
        F.count_if(_is_failed()).alias("failed"),
    )
    report = write_json_lines(checks, report_dir, "validation")
    validation = ValidationResult(report, **observation.get)
    log.log(logging.WARNING if validation.failed else logging.INFO, "%s", validation)
    return validation


def consistency_check_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every document against its stored events and save the report."""
    report_dir = resolve_output_dir(spark, out_dir, "consistency")
    validation = validate(
        read_documents(spark, data_dir), read_items(spark, data_dir), report_dir
    )
    return validation.report.drop("document_exists", "findings")


def consistency_listed_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the requested receivables, save the full report, and return the failures."""
    validation = validate(
        read_documents(spark, data_dir),
        read_items(spark, data_dir),
        resolve_output_dir(spark, out_dir, "consistency"),
        read_lookup_keys(spark, data_dir, RECEIVABLE_ID),
    )
    return validation.report.filter(_is_failed()).select(
        RECEIVABLE_ID, "document_exists", "store_events", "errors"
    )


def consistency_findings_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the report and return one row per rule violation, with the document and store values."""
    report_dir = resolve_output_dir(spark, out_dir, "consistency")
    validation = validate(
        read_documents(spark, data_dir), read_items(spark, data_dir), report_dir
    )
    return validation.report.select(RECEIVABLE_ID, F.inline("findings"))


def summarize_checks(checks: DataFrame) -> DataFrame:
    """Compute failure counts and success rates per rule and overall (``any``), and check the rates against the targets."""
    failure_conditions = {
        rule: F.array_contains("errors", rule)
        for rule in ("no_events", *build_comparison_rules())
    }
    failure_conditions["any"] = F.array_size("errors") > 0
    counts = checks.agg(
        F.count("*").alias("documents"),
        *alias_columns(
            {
                rule: F.count_if(condition)
                for rule, condition in failure_conditions.items()
            }
        ),
    )
    success_rate = F.try_divide(F.col("documents") - F.col("failed"), "documents")
    return counts.unpivot(
        "documents", list(failure_conditions), "rule_name", "failed"
    ).select(
        "rule_name",
        "documents",
        "failed",
        success_rate.alias("success_rate"),
        *alias_columns(
            {
                name: success_rate >= target
                for name, target in SUCCESS_RATE_TARGETS.items()
            }
        ),
    )


def consistency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reconciliation of all documents per rule and overall."""
    return summarize_checks(
        reconcile(read_documents(spark, data_dir), read_items(spark, data_dir))
    )
