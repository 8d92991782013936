"""Tumbling and sliding windows over arrival time, processing time and event time.

Each is a streaming aggregation in update mode whose changed windows are upserted into a table.
Without ``lateness`` there is no watermark: late rows are kept and every window stays in the on-disk
state. Long-running jobs should set it (e.g. ``"1 day"``) so that expired windows are evicted.

Windows that collect their events are split into *pages* of adjacent offsets or ids, both in the state and
in the ``pages`` table, so a hot key's window spans many rows. Only ``merge_window_pages`` combines them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.config import minutes_to_seconds
from lastro.functions.events import (
    is_type,
    event_type_counts,
    event_type_totals,
    event_amount,
)
from lastro.functions.money import sum_to_cents
from lastro.functions.payloads import extract_id
from lastro.operators.decode import (
    decode_valid_events,
    get_event_fields,
    parse_documents,
)
from lastro.schema import (
    AMOUNT_FIELDS,
    ARRIVAL_ORDER,
    CLIENT_CODE,
    EVENT_TYPES,
    ORIGINAL_AMOUNT,
    PRODUCT_CODE,
    RECEIVABLE_ID,
    SCHEDULING,
    EVENT_TYPE,
    WINDOW_BOUNDS,
)
from lastro.session import resolve_output_dir
from lastro.sinks.reports import write_json_record
from lastro.sinks.tables import KeyedTable
from lastro.sources.feeds import Feed, replay_table, replay_table_in_order
from lastro.sources.tables import read_table
from lastro.streaming.runner import (
    StreamRun,
    cached,
    run_stream,
    upsert_stream,
    write_batch_idempotently,
)

PAGE_ENTRIES = 1_024

_RECEIVABLE_WINDOW_KEY = (RECEIVABLE_ID, "window_start")
_MOST_ROW_BYTES = 2_000_000_000
_ENTRY_OVERHEAD_BYTES = 128


def _time_window(
    time: str, window_minutes: float, slide_minutes: float | None = None
) -> Column:
    window_duration, slide_duration = (
        f"{minutes_to_seconds(minutes)} seconds"
        for minutes in (window_minutes, slide_minutes or window_minutes)
    )
    return F.window(time, window_duration, slide_duration)


def _window_bound_columns() -> list[Column]:
    return [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]


def aggregate_by_window(
    df: DataFrame,
    key: str,
    time: str,
    window_minutes: float,
    aggregates: Sequence[Column] = (),
    slide_minutes: float | None = None,
    lateness: str | None = None,
    page: Column | None = None,
) -> DataFrame:
    """Group by ``key``, epoch-aligned window of ``time`` and optional ``page``.

    Returns the window bounds, ``event_count`` and ``aggregates`` for each group.
    """
    if lateness:
        df = df.withWatermark(time, lateness)
    window = _time_window(time, window_minutes, slide_minutes)
    page_columns = [] if page is None else [page.alias("page")]
    aggregated = df.groupBy(key, window, *page_columns).agg(
        F.count("*").alias("event_count"), *aggregates
    )
    return aggregated.select(key, *_window_bound_columns(), *aggregated.columns[2:])


def _page_number(column_name: str) -> Column:
    return F.expr(f"`{column_name}` div {PAGE_ENTRIES}")


def merge_window_pages(pages: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Merge each window's pages into one row of sorted ``entries``, failing if it exceeds the row size limit."""
    estimated_bytes = F.sum(
        F.col("entry_bytes") + F.array_size("entries") * _ENTRY_OVERHEAD_BYTES
    )
    checked_pages = pages.withColumn(
        "fits",
        estimated_bytes.over(Window.partitionBy(key, *WINDOW_BOUNDS))
        <= _MOST_ROW_BYTES,
    )
    error_message = F.format_string(
        "a window of %s is too large for one row; read its pages instead", key
    )
    entries = F.flatten(
        F.collect_list(
            F.when(F.col("fits"), F.col("entries")).otherwise(
                F.raise_error(error_message)
            )
        )
    )
    return checked_pages.groupBy(key, *WINDOW_BOUNDS).agg(
        F.sum(F.array_size("entries")).alias("event_count"),
        F.sort_array(entries).alias("entries"),
        *aggregates,
    )


def arrival_windows(
    feed: Feed, out_dir: str, window_minutes: float = 0.25, lateness: str | None = None
) -> DataFrame:
    """Return the event count and ordered raw payloads per receivable and ``received_at`` window."""
    records = decode_valid_events(feed.for_parsing(), get_event_fields())
    page = F.xxhash64("topic", "partition_no", _page_number("record_offset"))
    aggregates = [
        F.collect_list(F.struct(*ARRIVAL_ORDER, "payload")).alias("entries"),
        F.sum(F.octet_length("payload")).alias("entry_bytes"),
    ]
    updates = aggregate_by_window(
        records,
        RECEIVABLE_ID,
        "received_at",
        window_minutes,
        aggregates,
        lateness=lateness,
        page=page,
    )
    timestamped_updates = updates.withColumn("processing_time", F.current_timestamp())
    pages, _ = upsert_stream(
        feed, timestamped_updates, [*_RECEIVABLE_WINDOW_KEY, "page"], out_dir, "pages"
    )
    windows = merge_window_pages(
        pages, RECEIVABLE_ID, F.max("processing_time").alias("processing_time")
    )
    return windows.withColumn("entries", F.col("entries.payload")).withColumnRenamed(
        "entries", "payloads"
    )


def stream_arrival_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_minutes: float = 0.25,
) -> DataFrame:
    """Group the topic records per receivable in 15-second arrival windows."""
    out_dir = resolve_output_dir(spark, out_dir, "arrival_windows")
    return arrival_windows(
        replay_table(spark, data_dir, "topic_records"), out_dir, window_minutes
    )


def wall_clock_windows(
    feed: Feed, out_dir: str, window_minutes: float = 0.25
) -> DataFrame:
    """Return event counts and amounts by type per receivable and processing-time window.

    Each record gets its batch's start timestamp, which is checkpointed, so a retried batch falls in
    the same window. Processing time only advances, so past windows are evicted from the state.
    Events are summarized rather than collected because an entire backlog can fall into one window.
    """
    events = decode_valid_events(
        feed.for_parsing(), get_event_fields(EVENT_TYPE, *AMOUNT_FIELDS)
    ).withColumns({"amount": event_amount(), "seen_at": F.current_timestamp()})
    aggregates = [*event_type_counts(), *event_type_totals()]
    windows = aggregate_by_window(
        events,
        RECEIVABLE_ID,
        "seen_at",
        window_minutes,
        aggregates,
        lateness="1 minute",
    )
    timestamped_updates = windows.withColumn("processing_time", F.current_timestamp())
    return upsert_stream(
        feed, timestamped_updates, _RECEIVABLE_WINDOW_KEY, out_dir, "windows"
    )[0]


def stream_wall_clock_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_seconds: float = 15,
) -> DataFrame:
    """Window the topic records by processing time, triggering every 15 seconds until all are read."""
    backlog_count = read_table(spark, data_dir, "topic_records").count()
    feed = replace(
        replay_table(spark, data_dir, "topic_records"),
        trigger_seconds=trigger_seconds,
        row_count=backlog_count,
    )
    return wall_clock_windows(
        feed, resolve_output_dir(spark, out_dir, "wall_clock_windows")
    )


def event_time_windows(
    feed: Feed, out_dir: str, window_minutes: float = 0.25, lateness: str | None = None
) -> DataFrame:
    """Return the ordered, distinct events per receivable and ``event_time`` window.

    Duplicate rows share a page, so ``collect_set`` deduplicates them without additional state.
    """
    event = F.struct(
        "event_id",
        EVENT_TYPE,
        F.timestamp_micros(F.unix_micros("event_time")).alias("event_time"),
        *AMOUNT_FIELDS,
    )
    sortable_event = F.struct(F.unix_micros("event_time"), event.alias("event"))
    max_type_bytes = F.coalesce(F.max(F.octet_length(EVENT_TYPE)), F.lit(0)).cast(
        "long"
    )
    entries = F.collect_set(sortable_event)
    aggregates = [
        entries.alias("entries"),
        (F.array_size(entries) * max_type_bytes).alias("entry_bytes"),
    ]
    events = feed.rows.dropna(subset=[RECEIVABLE_ID, "event_time"])
    page = _page_number("event_id")
    updates = aggregate_by_window(
        events,
        RECEIVABLE_ID,
        "event_time",
        window_minutes,
        aggregates,
        lateness=lateness,
        page=page,
    )
    pages, _ = upsert_stream(
        feed, updates, [*_RECEIVABLE_WINDOW_KEY, "page"], out_dir, "pages"
    )
    windows = merge_window_pages(pages, RECEIVABLE_ID)
    return windows.withColumn("entries", F.col("entries.event")).withColumnRenamed(
        "entries", "window_events"
    )


def stream_event_time_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_minutes: float = 0.25,
) -> DataFrame:
    """Group the archived events per receivable in 15-second event-time windows."""
    out_dir = resolve_output_dir(spark, out_dir, "event_time_windows")
    return event_time_windows(
        replay_table(spark, data_dir, "receivable_events"), out_dir, window_minutes
    )


def watermarked_windows(
    feed: Feed, out_dir: str, window_minutes: float = 0.25, lateness: str = "1 minute"
) -> DataFrame:
    """Return ``event_count`` and the number of dropped ``late_rows`` per receivable and event-time window.

    A window is evicted from the state once event time is ``lateness`` past its end. Spark does not
    expose the late rows it drops, so each batch also includes the window of every input row: rows whose
    window the aggregation did not update were late. A summary is written under ``reports``.
    """
    events = feed.rows.select(RECEIVABLE_ID, "event_time").dropna()
    window_counts = aggregate_by_window(
        events, RECEIVABLE_ID, "event_time", window_minutes, lateness=lateness
    )
    input_windows = events.select(
        RECEIVABLE_ID, _time_window("event_time", window_minutes)
    ).select(RECEIVABLE_ID, *_window_bound_columns())
    key_columns = [RECEIVABLE_ID, *WINDOW_BOUNDS]

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.max("event_count").alias("event_count"),
            F.sum("late_rows").alias("late_rows"),
        )

    schema = f"{window_counts.schema.toDDL()}, late_rows bigint"
    table = KeyedTable(
        feed.spark, f"{out_dir}/windows", key_columns, schema, merge_counts
    )

    def process_batch(batch: DataFrame, batch_label: str) -> Mapping[str, int]:
        event_count = F.max("event_count")
        windows = batch.groupBy(*key_columns).agg(
            F.coalesce(event_count, F.lit(0)).alias("event_count"),
            F.when(event_count.isNull(), F.count("*")).otherwise(0).alias("late_rows"),
        )
        return {
            "rows_dropped": write_batch_idempotently(table, windows, batch_label)
            .agg(F.sum("late_rows"))
            .first()[0]
            or 0
        }

    stream = window_counts.unionByName(input_windows, allowMissingColumns=True)
    run = run_stream(feed, stream, process_batch, f"{out_dir}/checkpoint", "update")
    write_json_record(
        feed.spark,
        {"lateness": lateness, **_get_lateness_metrics(run)},
        f"{out_dir}/reports",
        "lateness",
    )
    return table.read()


def _get_lateness_metrics(run: StreamRun) -> dict:
    batches = [
        {"batch_id": batch.batch_id, **batch.counts}
        for batch in sorted(run.batches().collect())
    ]
    metrics = {
        "rows_dropped": sum(batch["rows_dropped"] for batch in batches),
        "batches": batches,
    }
    for progress in run.last_progress:
        for state_operator in progress.stateOperators:
            metrics |= {
                "watermark": progress.eventTime.get("watermark"),
                "windows_open": state_operator.numRowsTotal,
            }
    return metrics


def stream_watermarked_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = "1 minute",
) -> DataFrame:
    """Count the archived events in event-time windows with bounded state, dropping late events."""
    out_dir = resolve_output_dir(spark, out_dir, "watermarked_windows")
    columns = [RECEIVABLE_ID, "event_time"]
    feed = replay_table_in_order(
        spark,
        data_dir,
        "receivable_events",
        "event_id",
        out_dir,
        min_batches=4,
        columns=columns,
    )
    return (
        watermarked_windows(feed, out_dir, lateness=lateness)
        .filter(F.col("event_count") > 0)
        .drop("late_rows")
    )


def client_rollup(
    feed: Feed, out_dir: str, window_minutes: float = 5, lateness: str | None = None
) -> DataFrame:
    """Return the count, sum and mean of scheduled amounts per client and event-time window."""
    scheduling_events = feed.rows.filter(
        is_type(SCHEDULING) & F.col(CLIENT_CODE).isNotNull()
    )
    aggregates = [
        sum_to_cents(ORIGINAL_AMOUNT).alias("soma_valores"),
        F.avg(ORIGINAL_AMOUNT).alias("media_valor"),
    ]
    rollup = aggregate_by_window(
        scheduling_events,
        CLIENT_CODE,
        "event_time",
        window_minutes,
        aggregates,
        lateness=lateness,
    ).drop("window_end")
    updates = rollup.withColumnsRenamed(
        {"window_start": "janela_tempo", "event_count": "total_recebiveis"}
    )
    return upsert_stream(
        feed, updates, [CLIENT_CODE, "janela_tempo"], out_dir, "rollup"
    )[0]


def stream_client_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum each client's newly scheduled amounts in 5-minute windows."""
    return client_rollup(
        replay_table(spark, data_dir, "receivable_events"),
        resolve_output_dir(spark, out_dir, "client_rollup"),
    )


def sliding_totals(
    feed: Feed,
    out_dir: str,
    window_minutes: float = 60,
    slide_minutes: float = 15,
    lateness: str | None = None,
) -> DataFrame:
    """Sum the scheduled, cancelled and negotiated amounts per product and sliding event-time window."""
    events = feed.rows.filter(is_type(*EVENT_TYPES)).withColumn(
        "amount", event_amount()
    )
    totals = aggregate_by_window(
        events,
        PRODUCT_CODE,
        "event_time",
        window_minutes,
        event_type_totals(),
        slide_minutes,
        lateness,
    )
    return upsert_stream(
        feed, totals, [PRODUCT_CODE, "window_start"], out_dir, "totals"
    )[0]


def stream_sliding_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain totals per product in one-hour windows that slide every 15 minutes."""
    return sliding_totals(
        replay_table(spark, data_dir, "receivable_events"),
        resolve_output_dir(spark, out_dir, "sliding_totals"),
    )


def path_keyed_windows(
    feed: Feed,
    out_dir: str,
    id_path: str,
    window_minutes: float,
    payload: str = "payload",
    time: str = "received_at",
    event_id: str = "record_offset",
    lateness: str | None = None,
) -> DataFrame:
    """Window any stream of JSON messages, keyed by the string or integer at ``id_path``.

    ``payload``, ``time`` and ``event_id`` are column names in the feed. Rows missing a valid id or
    a timestamp are rejected, and their count is written under ``reports``.
    """
    keyed_events = parse_documents(feed.for_parsing([event_id]), payload).select(
        extract_id("document", payload, id_path).alias("aggregation_id"), time, event_id
    )
    is_valid = F.col("aggregation_id").isNotNull() & F.col(time).isNotNull()
    aggregates = [
        F.collect_list(F.struct(event_id)).alias("entries"),
        F.lit(0).alias("entry_bytes"),
    ]
    updates = aggregate_by_window(
        keyed_events.filter(is_valid),
        "aggregation_id",
        time,
        window_minutes,
        aggregates,
        lateness=lateness,
        page=_page_number(event_id),
    )
    pages_table = KeyedTable(
        feed.spark,
        f"{out_dir}/pages",
        ["aggregation_id", "window_start", "page"],
        updates.schema,
    )

    def process_batch(batch: DataFrame, batch_label: str) -> Mapping[str, int]:
        with cached(batch):
            pages_table.upsert(
                batch.filter(F.col("rejected").isNull()).drop("rejected"), batch_label
            )
            rows_read, rows_rejected = batch.agg(
                F.count("rejected"), F.count_if("rejected")
            ).first()
        return {"rows_read": rows_read, "rows_rejected": rows_rejected}

    stream = updates.unionByName(
        keyed_events.select((~is_valid).alias("rejected")), allowMissingColumns=True
    )
    run = run_stream(feed, stream, process_batch, f"{out_dir}/checkpoint", "update")
    write_json_record(
        feed.spark, run.lifetime_totals(), f"{out_dir}/reports", "rejections"
    )
    return merge_window_pages(pages_table.read(), "aggregation_id").select(
        "aggregation_id",
        *[F.unix_millis(bound).alias(bound) for bound in WINDOW_BOUNDS],
        "event_count",
        F.array_compact(F.col("entries")[event_id]).alias("event_ids"),
    )


def stream_other_schema_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_path: str = "$.k",
    window_minutes: float = 5,
) -> DataFrame:
    """Window the ``events`` table, which has a different schema, by an id in its ``props`` column."""
    out_dir = resolve_output_dir(spark, out_dir, "path_keyed_windows")
    feed = replay_table(spark, data_dir, "events")
    return path_keyed_windows(
        feed,
        out_dir,
        id_path,
        window_minutes,
        payload="props",
        time="ts",
        event_id="event_id",
    )
