"""Count-based tumbling and sliding windows.

Keyed state would route all of a large client's events through one task. Instead, each batch is
numbered with a parallel running count, and only each client's last window is kept in a state table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.events import balance_delta, is_type, event_amount
from lastro.functions.money import round_to_cents, total
from lastro.functions.times import seconds_between
from lastro.operators.joins import join_lookup
from lastro.operators.latest import get_latest_per_key
from lastro.operators.running import with_running_aggregates
from lastro.schema import AMOUNT_FIELDS, CANCELLATION, CLIENT_CODE, EVENT_TYPE
from lastro.session import resolve_output_dir, materialize, materialize_and_measure
from lastro.sinks.tables import KeyedTable, Table
from lastro.sources.feeds import Feed, replay_table_in_order
from lastro.streaming.runner import run_stream

_STATE_COLUMNS = ("seen", "last_seen_id", "recent", "recent_count")


def _assign_event_numbers(
    batch: DataFrame,
    key: str,
    state_table: KeyedTable,
    on_stale: Callable[[DataFrame], object],
) -> DataFrame:
    """Assign ``event_no`` to the batch's new events and union them with the buffered events for the same keys."""

    def number_events(events: DataFrame, offset: Column) -> DataFrame:
        numbered = with_running_aggregates(
            events, [key], ["event_id"], sums={"event_no": F.lit(1)}
        )
        return numbered.select(
            *batch.columns,
            (F.col("event_no") + offset).alias("event_no"),
            F.lit(True).alias("is_new"),
        )

    if state_table.is_new:
        return number_events(batch.distinct(), F.lit(0))
    state = materialize(state_table.lookup(batch))
    joined = join_lookup(
        batch.distinct(),
        state.select(key, "seen", "last_seen_id"),
        key,
        ["event_id"],
        "left",
    )
    is_unseen = F.col("last_seen_id").isNull() | (
        F.col("event_id") > F.col("last_seen_id")
    )
    joined, stale_count = materialize_and_measure(joined, F.count_if(~is_unseen))
    if stale_count:
        on_stale(joined.filter(~is_unseen).drop("seen"))
    buffered_events = state.select(
        key, F.inline("recent"), F.lit(False).alias("is_new")
    )
    return number_events(
        joined.filter(is_unseen), F.coalesce("seen", F.lit(0))
    ).unionByName(buffered_events)


def _build_count_windows(
    numbered: DataFrame, key: str, size: int, slide: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate each window containing an input event, adding its state columns and whether it ``closes`` in this batch."""
    event_no = F.col("event_no")
    window_end = F.col("window_end")
    first_window_end = event_no + F.pmod(-event_no, F.lit(slide))
    window_ends = F.array(
        *[first_window_end + offset for offset in range(0, size, slide)]
    )
    event = F.struct(
        *[name for name in numbered.columns if name not in (key, "is_new")]
    )
    return (
        numbered.withColumn("window_end", F.explode(window_ends))
        .filter(window_end - event_no < size)
        .groupBy(key, "window_end")
        .agg(
            *aggregates,
            F.bool_or(F.col("is_new") & (event_no == window_end)).alias("closes"),
            F.max(event_no).alias("seen"),
            F.max("event_id").alias("last_seen_id"),
            F.collect_list(event).alias("recent"),
            F.count("*").alias("recent_count"),
        )
    )


def count_windows(
    feed: Feed,
    events: DataFrame,
    key: str,
    size: int,
    slide: int,
    aggregates: Sequence[Column],
    out_dir: str,
) -> DataFrame:
    """Aggregate each key's last ``size`` events (or all, if it has fewer) after every ``slide`` events.

    ``events`` must derive from ``feed``, whose batches must be in ``event_id`` order per key. Rows at
    or below a key's last seen ID are duplicate or late, and are quarantined in the ``set_aside`` table.
    ``window_end`` is the sequence number of a window's last event.
    """
    if not 1 <= slide <= size:
        raise ValueError("slide must be at least 1 and at most size")
    template_df = events.withColumns(
        {"event_no": F.lit(0).cast("long"), "is_new": F.lit(True)}
    )
    output_schema = (
        _build_count_windows(template_df, key, size, slide, aggregates)
        .drop("closes", *_STATE_COLUMNS)
        .schema
    )
    windows_table = Table(feed.spark, f"{out_dir}/windows", output_schema)
    state_table = KeyedTable(feed.spark, f"{out_dir}/tails", [key])
    quarantine_table = Table(feed.spark, f"{out_dir}/set_aside")

    def process_batch(batch: DataFrame, label: str) -> None:
        # State is committed last, so a retried batch starts from the same state.
        if not state_table.has(label):
            numbered = _assign_event_numbers(
                batch,
                key,
                state_table,
                lambda stale: quarantine_table.append(stale, label),
            )
            windows = materialize(
                _build_count_windows(numbered, key, size, slide, aggregates)
            )
            windows_table.append(
                windows.filter("closes").select(*output_schema.names), label
            )
            state_table.upsert(
                get_latest_per_key(
                    windows.select(key, *_STATE_COLUMNS),
                    [key],
                    ["seen", "recent_count"],
                ),
                label,
            )

    run_stream(feed, events, process_batch, f"{out_dir}/checkpoint")
    return windows_table.read()


def run_client_count_windows(feed: Feed, out_dir: str, size: int = 10) -> DataFrame:
    """Compute the net amount and time span of each complete tumbling window of ``size`` events per client."""
    events = feed.rows.filter(F.col(CLIENT_CODE).isNotNull()).select(
        CLIENT_CODE,
        "event_id",
        "received_at",
        EVENT_TYPE,
        event_amount().alias("amount"),
    )
    aggregates = [
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        round_to_cents(total(balance_delta())).alias("net_amount"),
        seconds_between(F.min("received_at"), F.max("received_at")).alias(
            "span_seconds"
        ),
    ]
    windows = count_windows(feed, events, CLIENT_CODE, size, size, aggregates, out_dir)
    return windows.select(
        CLIENT_CODE,
        F.expr(f"window_end div {size}").alias("window_no"),
        *windows.columns[2:],
    )


def stream_count_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Replay the archive and emit a tumbling window for every ``size`` events per client."""
    out_dir = resolve_output_dir(spark, out_dir, "count_windows")
    columns = [CLIENT_CODE, "received_at", EVENT_TYPE, *AMOUNT_FIELDS]
    feed = replay_table_in_order(
        spark, data_dir, "receivable_events", "event_id", out_dir, columns=columns
    )
    return run_client_count_windows(feed, out_dir, size)


def run_sliding_cancellation_windows(
    feed: Feed, out_dir: str, size: int = 20, slide: int = 5
) -> DataFrame:
    """Compute the mean and top three amounts of each client's last ``size`` cancellations, sliding by ``slide``."""
    amount_col = CANCELLATION.amount
    events = (
        feed.rows.filter(is_type(CANCELLATION))
        .select(CLIENT_CODE, "event_id", amount_col)
        .dropna()
    )
    aggregates = [
        F.max("event_id").alias("event_id"),
        F.count("*").cast("int").alias("window_size"),
        F.avg(amount_col).alias("mean_amount"),
        F.slice(F.sort_array(F.collect_list(amount_col), asc=False), 1, 3).alias(
            "top_amounts"
        ),
    ]
    windows = count_windows(feed, events, CLIENT_CODE, size, slide, aggregates, out_dir)
    return windows.withColumnRenamed("window_end", "event_no")


def stream_sliding_count_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 20,
    slide: int = 5,
) -> DataFrame:
    """Replay the archive and summarize each client's last ``size`` cancellations, sliding by ``slide``."""
    out_dir = resolve_output_dir(spark, out_dir, "sliding_count_windows")
    columns = [CLIENT_CODE, EVENT_TYPE, CANCELLATION.amount]
    feed = replay_table_in_order(
        spark, data_dir, "receivable_events", "event_id", out_dir, columns=columns
    )
    return run_sliding_cancellation_windows(feed, out_dir, size, slide)
