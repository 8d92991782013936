"""Tests for side outputs, late data handling and time semantics in the streaming jobs."""

import json
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lastro.session import settings_applied
from lastro.sinks.tables import KeyedTable, Table
from lastro.streaming.alerts import quick_cancellations
from lastro.streaming.count_windows import (
    run_client_count_windows,
    run_sliding_cancellation_windows,
)
from lastro.streaming.grants import process_requests
from lastro.streaming.intake import (
    dead_letter_records,
    drop_retries,
    stream_retry_dedup,
)
from lastro.streaming.monitoring import global_totals
from lastro.streaming.sessions import client_sessions, read_sessions
from lastro.streaming.state_balances import state_balances
from lastro.streaming.time_windows import (
    arrival_windows,
    client_rollup,
    event_time_windows,
    path_keyed_windows,
    sliding_totals,
    stream_wall_clock_windows,
    stream_watermarked_windows,
    watermarked_windows,
)
from tests.builders import (
    LandingFolder,
    archive,
    at,
    cancelled,
    create_df,
    read_rows,
    records,
    scheduled,
    write_rows,
    write_tables,
)
from tests.compare import collect_by_key, collect_rows, read_saved_json


@pytest.fixture
def topics(tmp_path):
    return LandingFolder(tmp_path / "topics", "topic_records")


@pytest.fixture
def events(tmp_path):
    return LandingFolder(tmp_path / "events", "receivable_events")


def make_scheduled_events(*seconds: float) -> list[dict]:
    return archive(
        *[
            scheduled("r", 1.0, codigo_cliente="c", event_time=at(second))
            for second in seconds
        ]
    )


def test_every_record_is_accepted_or_dead_lettered_and_counted(
    spark, awkward_dir, out_dir
):
    rejected = dead_letter_records(spark, awkward_dir, out_dir).collect()
    accepted = Table(spark, f"{out_dir}/accepted").read().collect()
    offsets = [row["record_offset"] for row in read_rows(awkward_dir, "topic_records")]
    assert sorted(row.record_offset for row in rejected + accepted) == sorted(offsets)
    (counts,) = read_saved_json(out_dir, "reports/rejections_*.json")
    assert (
        Counter(f"rejected_{row.reason}" for row in rejected).items() <= counts.items()
    )


def test_duplicates_are_removed_and_counted_after_restart(spark, topics, out_dir):
    drop_retries(topics.feed(spark, records((5, "a"), (1, "a"), None)), out_dir)
    deduplicated_df = drop_retries(
        topics.feed(spark, records("a", "a ", None, first_offset=9)), out_dir
    )
    assert dict(deduplicated_df.select("record_offset", "payload").collect()) == {
        1: "a",
        2: None,
        10: "a ",
        11: None,
    }
    assert [
        report["copies_removed"]
        for report in read_saved_json(out_dir, "reports/*.json")
    ] == [1, 2]


def test_totals_are_published_after_every_batch(spark, topics, out_dir):
    for count in (1, 2):
        totals_df = global_totals(
            topics.feed(spark, records(scheduled("r", 2.5), first_offset=count)),
            out_dir,
        )
        assert totals_df.select("records", "total_original").collect() == [
            (count, 2.5 * count)
        ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_watermarked_windows_include_all_on_time_rows(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_id = defaultdict(list)
    on_time_counts = Counter()
    all_counts = Counter()
    max_event_time = datetime(1970, 1, 1, tzinfo=UTC)
    for row in read_rows(data_dir, "receivable_events"):
        if row["event_time"]:
            rows_by_id[row["event_id"]].append(row)
    for _, (row, *duplicates) in sorted(rows_by_id.items()):
        if row["id_recebivel"] is not None:
            window_key = (
                row["id_recebivel"],
                datetime.fromtimestamp(row["event_time"].timestamp() // 15 * 15, UTC),
            )
            all_counts[window_key] += 1 + len(duplicates)
            on_time_counts[window_key] += (1 + len(duplicates)) * (
                max_event_time - row["event_time"] < timedelta(minutes=1)
            )
        max_event_time = max(max_event_time, row["event_time"])

    windows = collect_by_key(
        stream_watermarked_windows(spark, data_dir, out_dir),
        "id_recebivel",
        "window_start",
    )
    actual_counts = Counter(
        {window_key: row["event_count"] for window_key, row in windows.items()}
    )
    assert (
        on_time_counts <= actual_counts <= all_counts
        and min(actual_counts.values()) >= 1
    )
    (report,) = read_saved_json(out_dir, "reports/lateness_*.json")
    assert report["rows_dropped"] == all_counts.total() - actual_counts.total() > 0
    assert (
        len(report["batches"]) >= 4 and report["windows_open"] < len(actual_counts) / 2
    )


@pytest.mark.parametrize(("lateness", "dropped"), [("1 minute", 2), ("10 minutes", 0)])
def test_watermark_persists_across_restarts(spark, events, out_dir, lateness, dropped):
    watermarked_windows(
        events.feed(spark, make_scheduled_events(0, 300)), out_dir, lateness=lateness
    )
    windows_df = watermarked_windows(
        events.feed(spark, make_scheduled_events(1, 2, 241, 301)),
        out_dir,
        lateness=lateness,
    )
    counts = (
        windows_df.orderBy("window_start").select("event_count", "late_rows").collect()
    )
    assert counts == [(3 - dropped, dropped), (1, 0), (2, 0)]
    assert [
        report["rows_dropped"] for report in read_saved_json(out_dir, "reports/*.json")
    ] == [0, dropped]


@pytest.mark.parametrize(
    "job", [event_time_windows, client_rollup, sliding_totals, client_sessions]
)
def test_events_beyond_allowed_lateness_are_dropped(spark, events, out_dir, job):
    recent_event, late_event = make_scheduled_events(86_400, 0)
    initial_rows = job(
        events.feed(spark, [recent_event]), out_dir, lateness="1 hour"
    ).collect()
    assert (
        sorted(
            job(events.feed(spark, [late_event]), out_dir, lateness="1 hour").collect()
        )
        == sorted(initial_rows)
        != []
    )


def test_arrival_window_is_reemitted_when_updated(spark, topics, out_dir):
    later_record, earlier_record = records(
        (9, scheduled("r", 1)), (2, scheduled("r", 2))
    )
    (first,) = arrival_windows(
        topics.feed(spark, [later_record]), out_dir, lateness="1 minute"
    ).collect()
    (second,) = arrival_windows(
        topics.feed(spark, [earlier_record]), out_dir, lateness="1 minute"
    ).collect()
    assert second.payloads == [earlier_record["payload"], later_record["payload"]]
    assert second.processing_time > first.processing_time


def test_wall_clock_windows_use_processing_time_and_count_each_record_once(
    spark, tmp_path, out_dir
):
    input_records = records(
        scheduled("a", 10.0),
        cancelled("a", "c", 4.0),
        {"id_recebivel": "b"},
        "made-up junk",
    )
    data_dir = write_tables(tmp_path, topic_records=input_records)
    start_time = datetime.now(UTC)
    stream_wall_clock_windows(spark, data_dir, out_dir)
    windows = collect_by_key(
        stream_wall_clock_windows(spark, data_dir, out_dir), "id_recebivel"
    )
    summaries = {
        key: (row["event_count"], row["scheduled"], row["cancelled"])
        for key, row in windows.items()
    }
    assert summaries == {"a": (2, 10.0, 4.0), "b": (1, 0.0, 0.0)}
    window = windows["a"]
    assert (
        max(start_time, window["window_start"])
        <= window["processing_time"]
        < window["window_end"]
    )
    assert window["window_end"] - window["window_start"] == timedelta(seconds=15)


def test_late_event_merges_two_sessions(spark, events, out_dir):
    first_event, last_event, late_event = make_scheduled_events(0, 600, 300)
    assert (
        client_sessions(events.feed(spark, [first_event, last_event]), out_dir).count()
        == 2
    )
    (session,) = collect_rows(
        client_sessions(events.feed(spark, [late_event]), out_dir)
    )
    assert (
        session["session_start"],
        session["session_end"],
        session["event_count"],
    ) == (at(0), at(900), 3)


def test_path_keyed_windows_count_rejected_rows(spark, topics, out_dir):
    feed = topics.feed(
        spark, records({"a": {"b": 7}}, {"a": {"b": "7"}}, {"a": {"b": 7.5}}, None)
    )
    windows_df = path_keyed_windows(feed, out_dir, "$.a.b", 1)
    assert windows_df.select("aggregation_id", "event_ids").collect() == [("7", [0, 1])]
    assert read_saved_json(out_dir, "reports/*.json") == [
        {"rows_read": 4, "rows_rejected": 2}
    ]


@pytest.mark.parametrize("sliding", [False, True])
def test_count_windows_keep_state_and_deduplicate_across_batches(
    spark, events, out_dir, sliding
):
    rows = archive(
        *[
            cancelled("r", None, float(amount), codigo_cliente="c")
            for amount in range(1, 10)
        ]
    )
    for batch in (rows[:2], rows[1:2], rows[:4], rows[3:]):
        feed = events.feed(spark, batch)
        windows_df = (
            run_sliding_cancellation_windows(feed, out_dir, 5, 2)
            if sliding
            else run_client_count_windows(feed, out_dir, 4)
        )
    skipped_df = (
        Table(spark, f"{out_dir}/set_aside").read().select("last_seen_id", "event_id")
    )
    assert sorted(skipped_df.collect()) == [(2, 1), (2, 2), (2, 2), (4, 4)]
    if sliding:
        assert sorted(windows_df.select("event_no", "mean_amount").collect()) == [
            (2, 1.5),
            (4, 2.5),
            (6, 4.0),
            (8, 6.0),
        ]
    else:
        assert sorted(windows_df.select("window_no", "net_amount").collect()) == [
            (1, -10.0),
            (2, -26.0),
        ]


def test_correction_replaces_amount_when_versions_arrive_out_of_order(
    spark, events, out_dir
):
    versions = [cancelled("r", "c", amount) for amount in (30.0, 10.0, None)]
    scheduled_event, original, corrected, null_correction = archive(
        scheduled("r", 100.0), *versions
    )
    for batch, num_shards, balance in (
        ([corrected], 2, -10.0),
        ([scheduled_event, original], 7, 90.0),
        ([null_correction], None, 100.0),
    ):
        (row,) = state_balances(
            events.feed(spark, batch), out_dir, num_shards
        ).collect()
        assert (row.valor_disponivel, row.quantidade_cancelamentos) == (balance, 1)


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_quick_cancellations_five_minute_bounds_are_inclusive(
    spark, events, out_dir, lateness
):
    delays = (-0.000001, 0, 150, 300, 300.000001)
    *cancellations, scheduled_event = archive(
        *[cancelled("r", None, 1.0, event_time=at(299 + delay)) for delay in delays],
        scheduled("r", 9.0, event_time=at(299)),
    )
    quick_cancellations(events.feed(spark, cancellations), out_dir, lateness=lateness)
    alerts_df = quick_cancellations(
        events.feed(spark, [scheduled_event, *cancellations]),
        out_dir,
        lateness=lateness,
    )
    assert sorted(row.seconds_after for row in alerts_df.collect()) == [0, 150, 300]


def test_grants_are_emitted_once_and_invalid_requests_are_quarantined(
    spark, tmp_path, out_dir
):
    request_specs = [
        ("r", "cancelado", 70.0),
        ("absent", "cancelado", 1.0),
        ("r", "negociado", 50.0),
        ("r", "cancelado", 10.0),
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": at(0),
            "id_recebivel": receivable_id,
            "tipo_evento": event_type,
            "valor_solicitado": amount,
        }
        for n, (receivable_id, event_type, amount) in enumerate(
            [*request_specs, ("r", "cancelado", 0.004)]
        )
    ]
    landing_folder = LandingFolder(tmp_path / "requests", "allocation_requests")
    # By the second run the document reflects the first grant, which must not be deducted twice.
    for batch, balance in ((requests[:2], 100.0), (requests, 30.0)):
        documents_df = create_df(
            spark,
            "lifecycle_docs",
            [{"id_recebivel": "r", "valor_disponivel": balance}],
        )
        accounts_df = process_requests(
            landing_folder.feed(spark, batch), documents_df, out_dir
        )

    assert accounts_df.collect() == [("r", 100.0, 70.0, 30.0, 0.0, 3, 1)]
    first, second = sorted(Table(spark, f"{out_dir}/grants").read().collect())
    assert first.record_key == second.record_key == "r"
    assert (first.topic, json.loads(first.payload)["valor_cancelado"]) == (
        "recebiveis-cancelados",
        70,
    )
    assert (second.topic, json.loads(second.payload)["valor_negociado"]) == (
        "recebiveis-negociados",
        30,
    )
    quarantined_df = KeyedTable(spark, f"{out_dir}/set_aside", ["request_id"]).read()
    assert sorted(quarantined_df.select("request_id", "reason").collect()) == [
        (0, "stale"),
        (1, "unknown"),
        (4, "invalid"),
    ]


def test_counts_are_exact_beyond_spark_progress_history_limit(
    spark, topics, out_dir, file_by_file
):
    for offset in range(4):
        feed = topics.feed(spark, records("made-up junk", first_offset=offset))
    with settings_applied(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        path_keyed_windows(feed, out_dir, "$.a", 1)
    assert read_saved_json(out_dir, "reports/*.json") == [
        {"rows_read": 4, "rows_rejected": 4}
    ]


def test_counts_are_exact_after_failure(
    spark, tmp_path, out_dir, file_by_file, monkeypatch
):
    for offset in (0, 2, 4):
        write_rows(
            tmp_path / "topic_records.parquet" / f"{offset}.parquet",
            "topic_records",
            records("", "", first_offset=offset),
        )
    original_save = Table._save

    def failing_save(table, df, part):
        original_save(table, df, part)
        if part.label.endswith("_2"):
            raise OSError("made-up failure")

    monkeypatch.setattr(Table, "_save", failing_save)
    with pytest.raises(StreamingQueryException):
        dead_letter_records(spark, str(tmp_path), out_dir)
    assert dead_letter_records(spark, str(tmp_path), out_dir).count() == 6
    assert read_saved_json(out_dir, "reports/*.json") == [
        {"records_read": 6, "records_rejected": 6, "rejected_empty": 6}
    ]


def test_ordered_replay_ingests_files_added_between_runs(spark, tmp_path, out_dir):
    landing_folder = LandingFolder(tmp_path / "topic_records.parquet", "topic_records")
    for offset, payloads in ((0, "abb"), (3, "bcd")):
        landing_folder.drop(records(*payloads, first_offset=offset))
        deduplicated_df = stream_retry_dedup(spark, str(tmp_path), out_dir)
    assert sorted(deduplicated_df.select("record_offset", "payload").collect()) == [
        (0, "a"),
        (1, "b"),
        (4, "c"),
        (5, "d"),
    ]


def test_wall_clock_windows_continue_after_empty_file(
    spark, tmp_path, out_dir, file_by_file
):
    landing_folder = LandingFolder(tmp_path / "topic_records.parquet", "topic_records")
    for rows in (
        [],
        records(scheduled("a", 1.0)),
        [],
        records(scheduled("b", 1.0), first_offset=1),
    ):
        landing_folder.drop(rows)
        time.sleep(0.02)
    windows_df = stream_wall_clock_windows(
        spark, str(tmp_path), out_dir, trigger_seconds=0.5
    )
    assert sorted(windows_df.select("id_recebivel", "event_count").collect()) == [
        ("a", 1),
        ("b", 1),
    ]


def test_large_window_is_stored_in_pages_and_reassembled(
    spark, topics, out_dir, monkeypatch
):
    monkeypatch.setattr("lastro.streaming.time_windows.PAGE_ENTRIES", 4)
    input_records = records(*[(n / 10, scheduled("r", n)) for n in range(14)])
    (window,) = arrival_windows(
        topics.feed(spark, input_records[::-1]), out_dir
    ).collect()
    assert (window.event_count, window.payloads) == (
        14,
        [record["payload"] for record in input_records],
    )
    assert sorted(
        len(page.entries) for page in Table(spark, f"{out_dir}/pages").read().collect()
    ) == [2, 4, 4, 4]

    monkeypatch.setattr("lastro.streaming.time_windows._MOST_ROW_BYTES", 2000)
    with pytest.raises(Exception, match="too large for one row"):
        arrival_windows(topics.feed(spark, []), out_dir).collect()


def read_balances(spark, out_dir: str):
    return KeyedTable(
        spark, f"{out_dir}/balances", ["id_recebivel"], "id_recebivel string"
    ).read()


@pytest.mark.parametrize(
    ("job", "read", "rows"),
    [(client_sessions, read_sessions, 2), (state_balances, read_balances, 1)],
)
def test_results_are_readable_while_stream_is_running(
    spark, events, out_dir, job, read, rows
):
    feed = replace(
        events.feed(spark, make_scheduled_events(0, 10, 900)), trigger_seconds=0.2
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, feed, out_dir)
        deadline = time.monotonic() + 120
        try:
            while (
                read(spark, out_dir).isEmpty()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.5)
            assert read(spark, out_dir).count() == rows and spark.streams.active
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == rows
