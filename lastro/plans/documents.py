"""Query the document index by ID, balance, recency or nested operations, and draw random samples."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.columns import non_empty
from lastro.functions.documents import listed, combined_operations
from lastro.functions.money import HALF_CENT, round_to_cents, exact
from lastro.functions.times import (
    EPOCH_MILLIS_THRESHOLD,
    parse_utc_timestamp,
    parse_iso_date,
    window_bound_to_timestamp,
)
from lastro.schema import (
    AVAILABLE_BALANCE,
    BALANCE_FIELDS,
    CANCELLATION,
    COUNT_FIELDS,
    DUE_DATE,
    NEGOTIATION,
    OPERATIONS,
    ORIGINAL_AMOUNT,
    PAYMENT_ID,
    PRODUCT_CODE,
    RECEIVABLE_ID,
    EVENT_TYPE,
    WINDOW_BOUNDS,
)
from lastro.sources.tables import read_documents, read_table


def explode_operations(documents: DataFrame) -> DataFrame:
    """Explode the cancellation and negotiation arrays into one row per entry, with its array position."""
    return documents.select(
        RECEIVABLE_ID, PAYMENT_ID, PRODUCT_CODE, F.inline(combined_operations())
    ).select(
        RECEIVABLE_ID,
        EVENT_TYPE,
        "entry_no",
        PAYMENT_ID,
        PRODUCT_CODE,
        "operation_id",
        parse_iso_date("operation_date").alias("operation_date"),
        "amount",
        "motivo",
    )


def document_items_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents' cancellations and negotiations into one ledger."""
    return explode_operations(read_documents(spark, data_dir))


def get_requested_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a ``found`` flag and any matching document per requested ID, normalised across writer formats."""
    requested_ids = (
        requests.dropna(subset=[RECEIVABLE_ID])
        .groupBy(RECEIVABLE_ID)
        .agg(F.count("*").alias("requests"))
    )
    # The semi-join lets Spark broadcast a small ID list, which the outer join alone would not allow.
    matched = documents.join(requested_ids, RECEIVABLE_ID, "left_semi").withColumn(
        "indexed", F.lit(True)
    )
    return requested_ids.join(matched, RECEIVABLE_ID, "left").select(
        RECEIVABLE_ID,
        "requests",
        F.col("indexed").isNotNull().alias("found"),
        non_empty(PAYMENT_ID).alias(PAYMENT_ID),
        non_empty(DUE_DATE).alias(DUE_DATE),
        ORIGINAL_AMOUNT,
        F.round(AVAILABLE_BALANCE, 2).alias(AVAILABLE_BALANCE),
        CANCELLATION.entries,
        NEGOTIATION.entries,
        window_bound_to_timestamp("window_end").alias("window_end"),
    )


def document_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the documents of the requested receivables and flag those not found."""
    return get_requested_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "lookup_requests")
    )


def get_document_page(
    documents: DataFrame, size: int = 10, after: str | None = None
) -> DataFrame:
    """Return a page of documents by ID using keyset pagination; ``after`` is the previous page's last ID."""
    remaining = (
        documents
        if after is None
        else documents.filter(F.col(RECEIVABLE_ID) > str(after))
    )
    return remaining.orderBy(RECEIVABLE_ID).limit(size)


def document_page(
    spark: SparkSession, data_dir: str, size: int = 10, after: str | None = None
) -> DataFrame:
    """Read one page of full documents from the index."""
    return get_document_page(read_documents(spark, data_dir), size, after)


def find_overdrawn_documents(documents: DataFrame) -> DataFrame:
    """Return documents with a negative balance, each with its likely ``cause``."""
    excess = round_to_cents(
        exact(CANCELLATION.total) + exact(NEGOTIATION.total) - exact(ORIGINAL_AMOUNT)
    )
    cause = (
        F.when(F.col(AVAILABLE_BALANCE) > -HALF_CENT, "residue")
        .when(F.coalesce(ORIGINAL_AMOUNT, F.lit(0.0)) == 0, "no_base")
        .when(F.col("excess") > 0, "over_allocated")
        .otherwise("inconsistent")
    )
    return (
        documents.filter(F.col(AVAILABLE_BALANCE) < 0)
        .select(
            RECEIVABLE_ID,
            PAYMENT_ID,
            ORIGINAL_AMOUNT,
            *BALANCE_FIELDS,
            excess.alias("excess")
        )
        .withColumn("cause", cause)
    )


def overdrawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List negative balances, distinguishing over-allocation from a missing original amount or rounding error."""
    return find_overdrawn_documents(read_documents(spark, data_dir))


def find_documents_with_cancellations(documents: DataFrame) -> DataFrame:
    """Return the cancelled share and latest dated cancellation of documents with a positive cancellation count."""

    def to_sortable_entry(entry: Column, position: Column) -> Column:
        return F.struct(
            parse_iso_date(entry[CANCELLATION.date]).alias("date"),
            position,
            entry["motivo"].alias("motivo"),
        )

    cancelled_share = F.when(
        F.col(ORIGINAL_AMOUNT) > 0, F.col(CANCELLATION.total) / F.col(ORIGINAL_AMOUNT)
    )
    return (
        documents.filter(F.col(CANCELLATION.count) > 0)
        .withColumn(
            "latest", F.array_max(F.transform(CANCELLATION.entries, to_sortable_entry))
        )
        .select(
            RECEIVABLE_ID,
            PAYMENT_ID,
            ORIGINAL_AMOUNT,
            CANCELLATION.count,
            CANCELLATION.total,
            cancelled_share.alias("cancelled_share"),
            F.col("latest.date").alias("last_date"),
            F.when(F.col("latest.date").isNotNull(), F.col("latest.motivo")).alias(
                "last_motivo"
            ),
        )
    )


def documents_with_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that have cancellations."""
    return find_documents_with_cancellations(read_documents(spark, data_dir))


def newest(documents: DataFrame, size: int = 10) -> DataFrame:
    """Return the most recently updated documents; those without a valid update timestamp sort last."""
    sort_order = [
        parse_utc_timestamp("ultima_atualizacao").desc_nulls_last(),
        RECEIVABLE_ID,
    ]
    output_columns = [
        RECEIVABLE_ID,
        PAYMENT_ID,
        ORIGINAL_AMOUNT,
        *BALANCE_FIELDS,
        "quantidade_eventos",
        *COUNT_FIELDS,
    ]
    return (
        documents.select(*output_columns, "ultima_atualizacao")
        .orderBy(*sort_order)
        .limit(size)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def newest_documents(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """List the most recently updated documents."""
    return newest(read_documents(spark, data_dir), size)


def sample_documents(documents: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Take the documents with the lowest seeded ID hashes, giving a uniform sample independent of file layout."""
    return documents.orderBy(
        F.xxhash64(F.lit(seed), RECEIVABLE_ID), RECEIVABLE_ID
    ).limit(size)


def document_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of documents, each with its stored event count."""
    sample = sample_documents(read_documents(spark, data_dir), size, seed)
    event_counts = (
        read_table(spark, data_dir, "event_store")
        .join(sample, RECEIVABLE_ID, "left_semi")
        .groupBy(RECEIVABLE_ID)
        .agg(F.count("*").cast("int").alias("store_events"))
    )
    return (
        sample.select(RECEIVABLE_ID, AVAILABLE_BALANCE, "quantidade_eventos")
        .join(event_counts, RECEIVABLE_ID, "left")
        .fillna({"store_events": 0})
    )


def find_mapping_violations(documents: DataFrame) -> DataFrame:
    """Report values that a search index would reject or misinterpret, per document and date field.

    Dates must be valid and formatted as yyyy-MM-dd, and window bounds must be epoch milliseconds.
    """

    def build_check(
        field: str, problem: str, values: Column, is_invalid: Callable[[Column], Column]
    ) -> Column:
        invalid_values = F.filter(values, is_invalid).cast("array<string>")
        return F.struct(
            F.lit(field).alias("field"),
            F.lit(problem).alias("problem"),
            invalid_values.alias("faulty"),
        )

    dates_by_field = {
        DUE_DATE: F.array(DUE_DATE),
        **{op_type.date: listed(op_type, op_type.date) for op_type in OPERATIONS},
    }
    checks = []
    for field, date_strings in dates_by_field.items():
        checks.append(
            build_check(field, "empty", date_strings, lambda date_str: date_str == "")
        )
        checks.append(
            build_check(
                field,
                "bad_date",
                date_strings,
                lambda date_str: (date_str != "") & parse_iso_date(date_str).isNull(),
            )
        )
    for field in WINDOW_BOUNDS:
        checks.append(
            build_check(field, "unset", F.array(field), lambda bound: bound <= 0)
        )
        checks.append(
            build_check(
                field,
                "seconds",
                F.array(field),
                lambda bound: bound.between(1, EPOCH_MILLIS_THRESHOLD - 1),
            )
        )
    return (
        documents.select(RECEIVABLE_ID, F.inline(F.array(*checks)))
        .withColumns(
            {"occurrences": F.array_size("faulty"), "example": F.array_min("faulty")}
        )
        .filter(F.col("occurrences") > 0)
        .drop("faulty")
    )


def index_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document values that the index's date field mappings would reject or misinterpret."""
    return find_mapping_violations(read_documents(spark, data_dir))


def conform_to_mapping(documents: DataFrame) -> DataFrame:
    """Set invalid dates to null and convert window bounds to milliseconds to pass ``find_mapping_violations``."""

    def nullify_invalid_date(date_str: Column) -> Column:
        return F.when(parse_iso_date(date_str).isNotNull(), date_str)

    def make_date_cleaner(field: str) -> Callable[[Column], Column]:
        return lambda entry: entry.withField(field, nullify_invalid_date(entry[field]))

    return documents.withColumns(
        {
            DUE_DATE: nullify_invalid_date(F.col(DUE_DATE)),
            **{
                op_type.entries: F.transform(
                    op_type.entries, make_date_cleaner(op_type.date)
                )
                for op_type in OPERATIONS
            },
            **{
                bound: F.unix_millis(window_bound_to_timestamp(bound))
                for bound in WINDOW_BOUNDS
            },
        }
    )


def index_ready_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every document to the index's date field mappings."""
    return conform_to_mapping(read_documents(spark, data_dir))
