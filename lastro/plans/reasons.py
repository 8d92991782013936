"""Word search and exact-match aggregation over free-text cancellation reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.money import sum_to_cents
from lastro.functions.text import normalize_search_term, words
from lastro.schema import CANCELLATION, RECEIVABLE_ID
from lastro.sources.tables import read_documents

# Portuguese terms for fraud, duplicate charge and dispute.
SUSPECT_TERMS = ("fraude", "duplicidade", "contestação")

# A search index does not store longer text as an exact-match keyword.
MAX_KEYWORD_LENGTH = 256


def search_reasons(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return cancellations whose reason contains any term as a whole word, ignoring case and Unicode form."""
    normalized_terms = [normalize_search_term(term) for term in terms]
    matches = F.filter("words", lambda word: word.isin(normalized_terms))
    return (
        documents.select(
            RECEIVABLE_ID, F.posexplode(CANCELLATION.entries).alias("place", "entry")
        )
        .withColumn("words", words("entry.motivo"))
        .filter(F.arrays_overlap("words", F.lit(normalized_terms)))
        .withColumn("matches", matches)
        .select(
            RECEIVABLE_ID,
            (F.col("place") + 1).alias("entry_no"),
            f"entry.{CANCELLATION.identifier}",
            f"entry.{CANCELLATION.amount}",
            F.sort_array(F.array_distinct("matches")).alias("terms"),
            F.array_size("matches").alias("hits"),
        )
    )


def reason_word_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SUSPECT_TERMS
) -> DataFrame:
    """Find cancellations whose reason contains any of the given terms."""
    return search_reasons(read_documents(spark, data_dir), terms)


def compute_reason_totals(documents: DataFrame) -> DataFrame:
    """Aggregate cancellations by exact reason. Missing and overlong reasons are grouped under null."""
    entries = documents.select(
        RECEIVABLE_ID, F.explode(CANCELLATION.entries).alias("entry")
    ).filter(F.col("entry").isNotNull())
    reason_keyword = F.when(
        F.length("entry.motivo") <= MAX_KEYWORD_LENGTH, F.col("entry.motivo")
    )
    return (
        entries.groupBy(reason_keyword.alias("motivo"))
        .agg(
            F.count("*").alias("cancellations"),
            F.count_distinct(RECEIVABLE_ID).alias("receivables"),
            sum_to_cents(f"entry.{CANCELLATION.amount}").alias("total_cancelado"),
        )
        .withColumn(
            "share", F.col("cancellations") / entries.agg(F.count("*")).scalar()
        )
    )


def cancellation_reason_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents' cancellations by their exact reason, with counts and amounts."""
    return compute_reason_totals(read_documents(spark, data_dir))
