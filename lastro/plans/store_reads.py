"""Event store queries: lookups by receivable and by client, and summary statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro import files
from lastro.functions.events import is_type, event_amount
from lastro.functions.money import round_to_cents, exact, try_parse_amount, total
from lastro.operators.items import TYPE_KEY
from lastro.operators.joins import join_lookup
from lastro.schema import (
    AMOUNT_FIELDS,
    CLIENT_CODE,
    CODE_FIELDS,
    EVENT_TYPES,
    PAYMENT_ID,
    RECEIVABLE_ID,
    EVENT_TYPE,
)
from lastro.session import resolve_output_dir
from lastro.sinks.tables import KeyedTable
from lastro.sources.tables import read_items, read_lookup_keys, read_table, table_path

_MIN_CLIENT_BUCKETS = 4


def get_stored_histories(items: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the items for each of the distinct ``ids``. An unmatched ID gets one row with ``found`` false."""
    # The semi-join allows a small ID list to be broadcast, which the outer join alone would not.
    matched_items = items.join(ids, RECEIVABLE_ID, "left_semi")
    history_count = (
        F.count(EVENT_TYPE).over(Window.partitionBy(RECEIVABLE_ID)).cast("int")
    )
    return ids.join(matched_items, RECEIVABLE_ID, "left").select(
        *TYPE_KEY,
        F.col(EVENT_TYPE).isNotNull().alias("found"),
        PAYMENT_ID,
        "event_ts",
        *CODE_FIELDS,
        *AMOUNT_FIELDS,
        history_count.alias("history_count"),
    )


def store_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored history of the requested receivables."""
    return get_stored_histories(
        read_items(spark, data_dir), read_lookup_keys(spark, data_dir, RECEIVABLE_ID)
    )


def build_client_index(
    items: DataFrame, path: str, estimated_bytes: int = 0
) -> KeyedTable:
    """Write items with a non-null client code to an index bucketed and sorted by client."""
    index = KeyedTable(
        items.sparkSession,
        path,
        (CLIENT_CODE, *TYPE_KEY),
        least_buckets=_MIN_CLIENT_BUCKETS,
    )
    index.replace(items.filter(F.col(CLIENT_CODE).isNotNull()), estimated_bytes)
    return index


def client_items(index: KeyedTable, clients: DataFrame) -> DataFrame:
    """Return the items for the given clients, reading only their index buckets."""
    matched_items = index.lookup(clients, crowded=True)
    items = matched_items.select(
        *TYPE_KEY, CLIENT_CODE, PAYMENT_ID, "event_ts", event_amount().alias("amount")
    )
    counts = items.groupBy(CLIENT_CODE).agg(F.count("*").alias("client_items"))
    return join_lookup(items, counts, CLIENT_CODE, TYPE_KEY).select(
        *items.columns, "client_items"
    )


def client_index_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a secondary index by client and use it to look up the requested clients' items."""
    path = f"{resolve_output_dir(spark, out_dir, 'client_index')}/by_client"
    store_bytes = files.size(spark, table_path(data_dir, "event_store"))
    index = build_client_index(read_items(spark, data_dir), path, store_bytes)
    return client_items(index, read_lookup_keys(spark, data_dir, CLIENT_CODE))


def summarize_store_by_type(raw_items: DataFrame) -> DataFrame:
    """Aggregate item counts and amounts by exact event type, plus a grand total row with a null type."""
    amounts = raw_items.select(EVENT_TYPE, event_amount().alias("text")).withColumn(
        "amount", try_parse_amount("text")
    )
    per_type = amounts.groupBy(EVENT_TYPE).agg(
        F.count("*").alias("item_count"),
        # The store holds one item per receivable and type.
        F.count("*").alias("receivables"),
        F.count_if(is_type(*EVENT_TYPES) & F.col("text").isNull()).alias(
            "missing_amounts"
        ),
        (F.count("text") - F.count("amount")).alias("unreadable_amounts"),
        total(exact("amount")).alias("total_amount"),
    )
    count_columns = ("item_count", "missing_amounts", "unreadable_amounts")
    grand_total = per_type.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns],
        total("total_amount").alias("total_amount"),
    ).withColumn("receivables", raw_items.agg(F.count_distinct(RECEIVABLE_ID)).scalar())
    return per_type.unionByName(grand_total, allowMissingColumns=True).withColumn(
        "total_amount", round_to_cents("total_amount")
    )


def store_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store's items and its missing and unparseable amounts."""
    return summarize_store_by_type(read_table(spark, data_dir, "event_store"))
