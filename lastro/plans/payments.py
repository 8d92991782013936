"""Aggregate receivables by originating payment and group linked payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.columns import is_non_empty
from lastro.functions.money import round_to_cents, total, sum_to_cents
from lastro.operators.components import connected_components
from lastro.operators.joins import join_lookup
from lastro.operators.latest import compute_current_balances
from lastro.schema import DUE_DATE, ORIGINAL_AMOUNT, PAYMENT_ID, RECEIVABLE_ID
from lastro.session import materialize
from lastro.sources.tables import read_archive

MAX_RECEIVABLES_PER_PAYMENT = 6


def compute_payment_totals(
    events: DataFrame, max_receivables: int = MAX_RECEIVABLES_PER_PAYMENT
) -> DataFrame:
    """Aggregate receivable counts, amounts and due dates by the payment ID in their latest scheduling event."""
    return (
        compute_current_balances(events, PAYMENT_ID, ORIGINAL_AMOUNT, DUE_DATE)
        .filter(is_non_empty(PAYMENT_ID))
        .groupBy(PAYMENT_ID)
        .agg(
            F.count("*").alias("receivables"),
            (F.count("*") <= max_receivables).alias("within_limit"),
            sum_to_cents(ORIGINAL_AMOUNT).alias("total_original"),
            round_to_cents(total("balance")).alias("total_disponivel"),
            F.min(DUE_DATE).alias("first_due"),
            F.max(DUE_DATE).alias("last_due"),
        )
    )


def payment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receivables per payment and check that each payment has between one and six."""
    return compute_payment_totals(read_archive(spark, data_dir))


def group_linked_payments(events: DataFrame) -> DataFrame:
    """Group payments into connected components linked by shared receivables.

    Each receivable links its payments to their minimum ID (the anchor) rather than pairwise.
    Only receivables with multiple payments produce edges, and each is counted once, at its anchor.
    """
    pairs = materialize(
        events.filter(is_non_empty(RECEIVABLE_ID) & is_non_empty(PAYMENT_ID))
        .select(RECEIVABLE_ID, PAYMENT_ID)
        .distinct()
    )
    anchors = materialize(
        pairs.groupBy(RECEIVABLE_ID).agg(
            F.min(PAYMENT_ID).alias("anchor"), (F.count("*") > 1).alias("moved")
        )
    )
    edges = join_lookup(pairs, anchors.filter("moved"), RECEIVABLE_ID, [PAYMENT_ID])
    components = connected_components(
        edges.select(F.col("anchor").alias("a"), F.col(PAYMENT_ID).alias("b"))
    )

    payments = materialize(
        anchors.select(F.col("anchor").alias(PAYMENT_ID), F.lit(1).alias("anchored"))
        .unionByName(edges.select(PAYMENT_ID, F.lit(0).alias("anchored")))
        .groupBy(PAYMENT_ID)
        .agg(F.sum("anchored").alias("anchored"))
        .join(components.withColumnRenamed("node", PAYMENT_ID), PAYMENT_ID, "left")
    )
    is_linked = F.col("component").isNotNull()
    linked_payments = payments.filter(is_linked)
    groups = linked_payments.groupBy("component").agg(
        F.min(PAYMENT_ID).alias("group_id"),
        F.count("*").alias("group_payments"),
        F.sum("anchored").alias("group_receivables"),
    )
    singletons = payments.filter(~is_linked).select(
        PAYMENT_ID,
        F.col(PAYMENT_ID).alias("group_id"),
        F.lit(1).alias("group_payments"),
        F.col("anchored").alias("group_receivables"),
    )
    return (
        join_lookup(linked_payments, groups, "component", [PAYMENT_ID])
        .select(*singletons.columns)
        .unionByName(singletons)
    )


def payment_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payments that must be reconciled together because receivables moved between them."""
    return group_linked_payments(read_archive(spark, data_dir))
