"""Tests for the tables written by the ingest jobs."""

import json
from dataclasses import asdict, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lastro.cli import main
from lastro.config import JobConfig
from lastro.plans.documents import find_mapping_violations
from lastro.plans.store_loads import backfill
from lastro.streaming.acceptance import AcceptanceRun, end_to_end_acceptance_job
from lastro.streaming.index_feed import IndexFeedJob
from lastro.streaming.lifecycle import (
    GenericLifecycleJob,
    LifecycleJob,
    PagedLifecycleJob,
    build_seeded_replay_config,
)
from lastro.streaming.supervised import (
    ingest_and_validate,
    lifecycle_restart_job,
    stream_run_report_job,
)
from lastro.streaming.window_history import WindowHistoryJob, window_history_job
from tests.builders import (
    LandingFolder,
    archive,
    at,
    cancelled,
    create_df,
    negotiated,
    records,
    scheduled,
    write_rows,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    measure_io_bytes,
    collect_rows,
    read_saved_json,
)


@pytest.fixture
def inbox(tmp_path):
    return LandingFolder(tmp_path / "inbox", "topic_records")


@pytest.fixture
def settings(inbox, out_dir):
    return lambda name, **overrides: inbox.config(name, out_dir, **overrides)


def list_parquet_files(out_dir: str) -> set[Path]:
    return {
        path
        for name in ("store", "index", "dead_letters")
        for path in Path(out_dir, name).rglob("*.parquet")
    }


def test_ingest_merges_seeded_history_and_preserves_untouched_documents(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path,
        topic_records=records(
            cancelled("old", "c1", 30.0),
            cancelled("baseless", "c2", 100.0),
            "made-up junk",
        ),
        event_store=[
            scheduled("old", "100.0", codigo_produto="n/d", id_pagamento="p1")
        ],
        lifecycle_docs=[
            {"id_recebivel": receivable_id, "valor_disponivel": 5.0}
            for receivable_id in ("old", "untouched")
        ],
    )
    job = LifecycleJob(spark, build_seeded_replay_config(data_dir, out_dir))
    run = job.run()

    documents = collect_by_key(job.index.read(), "id_recebivel")
    balances = {
        receivable_id: document["valor_disponivel"]
        for receivable_id, document in documents.items()
    }
    assert balances == {"old": 70.0, "baseless": -100.0, "untouched": 5.0}
    assert (documents["old"]["id_pagamento"], documents["old"]["codigo_produto"]) == (
        "p1",
        0,
    )
    assert (
        documents["baseless"]["id_pagamento"],
        documents["baseless"]["valor_original"],
    ) == ("", 0.0)
    assert (
        documents["old"]["ultima_atualizacao"].endswith("Z")
        and documents["untouched"]["ultima_atualizacao"] is None
    )
    assert run.totals == {
        "records_read": 3,
        "records_rejected": 1,
        "rejected_malformed": 1,
        "documents_written": 2,
    }
    assert [row.payload for row in job.dead_letters.read().collect()] == [
        "made-up junk"
    ]


@pytest.mark.parametrize(
    ("keep_every", "balance", "ids"),
    [(False, 9000, ["c2"]), (True, 8000, ["c1", "c2"])],
)
def test_store_key_determines_whether_operations_are_overwritten(
    spark, inbox, settings, keep_every, balance, ids
):
    events = [
        scheduled("r", 10000),
        cancelled("r", "c1", 1000),
        cancelled("r", "c2", 500),
        negotiated("r", "n1", 500),
    ]
    inbox.drop(records(*events, events[2]))
    job = LifecycleJob(spark, settings("lifecycle", keep_every_operation=keep_every))
    job.run()
    (document,) = collect_rows(job.index.read())
    assert (document["valor_disponivel"], document["quantidade_eventos"]) == (
        balance,
        5,
    )
    assert [entry["id_cancelamento"] for entry in document["cancelamentos"]] == ids


def test_window_aggregates_accumulate_across_runs_and_compactions(
    spark, inbox, settings, monkeypatch
):
    monkeypatch.setattr("lastro.sinks.tables.Table.most_parts", 2)
    arrivals = [(20, 1.0), (16, 2.0), (3, 3.0), (29, 4.0), (30, 5.0)]
    expected = [(15, 1, 1.0), (15, 2, 1.0), (15, 2, 1.0), (15, 3, 4.0), (30, 1, 5.0)]
    for offset, (
        (seconds, amount),
        (window_start, count, original_amount),
    ) in enumerate(zip(arrivals, expected)):
        inbox.drop(records((seconds, scheduled("r", amount)), first_offset=offset))
        job = LifecycleJob(spark, settings("lifecycle"))
        assert job.run().totals["records_read"] == 1
        (document,) = (
            job.index.read()
            .select("window_start", "quantidade_eventos", "valor_original")
            .collect()
        )
        assert document == (at(window_start).timestamp(), count, original_amount)


def test_batch_spanning_multiple_windows_stores_one_row_per_key(spark, inbox, settings):
    inbox.drop(records(*[cancelled("pooled", f"c{n}", 1.0) for n in range(200)]))
    job = LifecycleJob(spark, settings("lifecycle"))
    job.run()
    written_df = spark.read.parquet(f"{job.config.store}/*")
    assert written_df.select("id_cancelamento", "window_events").collect() == [
        ("c199", 5)
    ]


def test_replayed_or_empty_batch_is_noop(spark, inbox, settings, out_dir):
    inbox.drop(records(scheduled("r", 1.0), "made-up junk"))
    LifecycleJob(spark, settings("lifecycle")).run()
    files_before = list_parquet_files(out_dir)
    for commit_file in ("0", ".0.crc"):
        Path(out_dir, "checkpoint", "commits", commit_file).unlink()
    inbox.drop([])
    run = LifecycleJob(spark, settings("lifecycle")).run()
    assert [
        batch.counts["records_read"] for batch in sorted(run.batches().collect())
    ] == [2, 0]
    assert run.totals["records_read"] == run.lifetime_totals()["records_read"] == 2
    assert list_parquet_files(out_dir) == files_before


def test_write_failure_fails_run_and_skips_validation(spark, inbox, settings, out_dir):
    inbox.drop(records(scheduled("r", 1.0)))
    config = settings("lifecycle", index_connector={"format": "no-such-connector"})
    with pytest.raises(StreamingQueryException):
        ingest_and_validate(spark, config)
    assert not Path(config.reports).exists()

    valid_config = replace(
        config, index_connector={"format": "json", "path": f"{out_dir}/sent"}
    )
    validation = ingest_and_validate(spark, valid_config)
    assert (validation.checked, validation.exit_code) == (1, 0)
    assert [
        document["valor_disponivel"]
        for document in read_saved_json(out_dir, "sent/*.json")
    ] == [1.0]


def test_store_schema_evolves_to_include_configured_field(spark, inbox, settings):
    inbox.drop(records(negotiated("before", "n1", 1.0, taxa_desconto=9.0)))
    LifecycleJob(spark, settings("lifecycle")).run()
    inbox.drop(
        records(negotiated("after", "n2", 1.0, taxa_desconto=1.5), first_offset=1)
    )
    job = LifecycleJob(spark, settings("discount_rate"))
    job.run()
    assert dict(job.store.read().select("id_recebivel", "taxa_desconto").collect()) == {
        "before": None,
        "after": 1.5,
    }


def test_generic_store_uses_json_path_keys_and_preserves_all_fields(
    spark, inbox, settings
):
    event = {
        "head": {"id": "r"},
        "kinds": ["agendado"],
        "valor_original": 7,
        "note": "12",
        "urgent": True,
        "gap": None,
    }
    event["long"] = 2**53 + 1
    inbox.drop(
        records(
            event, {"head": {"id": "r"}}, {"head": {"id": 5}, "kinds": ["agendado"]}
        )
    )
    job = GenericLifecycleJob(
        spark, settings("generic", id_path="$.head.id", sort_key_path="$.kinds[0]")
    )
    job.run()

    (item,) = job.store.read().collect()
    non_null_values = {
        name: [value for value in attr if value is not None]
        for name, attr in item.attributes.items()
    }
    assert non_null_values == {
        "head": ["json", '{"id":"r"}'],
        "kinds": ["json", '["agendado"]'],
        "valor_original": ["number", 7.0],
        "note": ["string", "12"],
        "urgent": ["boolean", True],
        "gap": ["json", "null"],
        "long": ["number", 2.0**53, "9007199254740993"],
    }
    (document,) = job.documents().collect()
    assert (
        document.id_recebivel,
        document.valor_disponivel,
        document.ultima_atualizacao,
    ) == ("r", 7.0, None)
    assert sorted(row.reason for row in job.dead_letters.read().collect()) == [
        "missing_id",
        "missing_sort_key",
    ]


def test_late_record_rewrites_only_its_own_and_later_windows(spark, inbox, settings):
    def make_event(minute: int, **extra_fields) -> dict:
        return {
            "id_recebivel": "r",
            "timestamp": f"2025-07-01T00:{minute:02d}:00Z",
            **extra_fields,
        }

    inbox.drop(records(make_event(0), make_event(6, version=1), make_event(20)))
    WindowHistoryJob(spark, settings("window_history")).run()
    late_records = records(make_event(7), make_event(6, version=2), first_offset=3)
    inbox.drop(late_records)
    job = WindowHistoryJob(spark, settings("window_history"))

    assert job.run().totals["documents_written"] == 2
    documents = job.index.read().orderBy("window_start").collect()
    assert [
        (document.event_count, document.history_count) for document in documents
    ] == [(1, 1), (3, 3), (1, 4)]
    assert [record.payload for record in documents[1].records[1:]] == [
        record["payload"] for record in late_records
    ]
    assert (
        collect_by_key(job.store.read(), "sort_key")["2025-07-01T00:06:00Z"]["payload"]
        == late_records[1]["payload"]
    )


def test_config_file_sets_replay_key_paths_and_window_size(
    spark, settings, tmp_path, out_dir
):
    input_records = records(
        *[
            {"ref": "r", "meta": {"at": f"1970-01-01T00:00:{second:02d}Z"}}
            for second in (0, 29, 30)
        ]
    )
    config_path = tmp_path / "job.json"
    overrides = {
        "id_path": "$.ref",
        "sort_key_path": "$.meta.at",
        "window_minutes": 0.5,
    }
    config_path.write_text(json.dumps(asdict(settings("window_history", **overrides))))
    documents_df = window_history_job(
        spark,
        write_tables(tmp_path, topic_records=input_records),
        out_dir,
        str(config_path),
    )
    counts = documents_df.select("doc_id", "event_count", "history_count").collect()
    assert sorted(counts) == [("r_30000", 2, 2), ("r_60000", 1, 3)]


def test_restart_job_replays_interrupted_batch_and_is_idempotent(
    spark, small_dir, out_dir, monkeypatch
):
    stored_batch_ids = []
    original_write_store = LifecycleJob.write_store

    def spy_write_store(job, events, label):
        stored_batch_ids.append(int(label.rpartition("_")[2]))
        return original_write_store(job, events, label)

    monkeypatch.setattr(LifecycleJob, "write_store", spy_write_store)
    lifecycle_restart_job(spark, small_dir, out_dir)
    files_before = list_parquet_files(out_dir)
    assert_matches_sql(
        lifecycle_restart_job(spark, small_dir, out_dir),
        lifecycle_restart_job,
        small_dir,
    )
    assert stored_batch_ids == [0, 1, 1, 2, 3]
    assert list_parquet_files(out_dir) == files_before


def test_run_report_is_saved_with_settings_and_batch_metrics(
    spark, awkward_dir, out_dir
):
    report_df = stream_run_report_job(spark, awkward_dir, out_dir)
    assert_matches_sql(report_df, stream_run_report_job, awkward_dir)
    (metrics,), (saved_report,) = collect_rows(report_df), read_saved_json(
        out_dir, "reports/ingest_2*.json"
    )
    assert (
        metrics.items() <= saved_report.items()
        and saved_report["settings"]["window_minutes"] == 0.25
    )
    assert metrics["events_per_second"] * metrics["duration_seconds"] == pytest.approx(
        metrics["records_read"]
    )
    assert (
        sum(batch["documents_written"] for batch in saved_report["batches"])
        == metrics["documents_created"]
    )


def test_incremental_batch_io_is_independent_of_store_size(
    spark, tmp_path, as_if_large
):
    io_bytes = []
    for size in (5_000, 50_000):
        run_dir = tmp_path / str(size)
        write_rows(
            run_dir / "seed.parquet",
            "event_store",
            [scheduled(f"r{n}", f"{n}.5") for n in range(size)],
        )
        inbox = LandingFolder(run_dir / "inbox", "topic_records")
        config = inbox.config(
            "lifecycle", str(run_dir), store_seed=str(run_dir / "seed.parquet")
        )
        inbox.drop(records(scheduled("first", 1.0)))
        LifecycleJob(spark, config).run()
        inbox.drop(
            records(
                *[cancelled(f"r{n}", "c", 0.5) for n in range(400)], first_offset=100
            )
        )
        job = LifecycleJob(spark, config)
        io_bytes.append(measure_io_bytes(spark, run_dir / "events", job.run))
        balances = dict(
            job.index.read().select("id_recebivel", "valor_disponivel").collect()
        )
        assert balances == {"first": 1.0, **{f"r{n}": n for n in range(400)}}
    assert min(io_bytes[0]) > 0 and io_bytes[1] == pytest.approx(io_bytes[0], rel=0.1)


def test_state_includes_backfill_and_is_rebuilt_for_new_checkpoint(
    spark, inbox, settings, out_dir
):
    def ingest_and_get_balance(event: dict, offset: int, **overrides) -> float:
        inbox.drop(records(event, first_offset=offset))
        job = LifecycleJob(spark, settings("lifecycle", **overrides))
        job.run()
        return job.index.read().first().valor_disponivel

    assert ingest_and_get_balance(cancelled("r", "c", 30.0), 0) == -30
    job = LifecycleJob(spark, settings("lifecycle"))
    backfill(
        create_df(spark, "receivable_events", archive(scheduled("r", 100.0))),
        job.store,
        job.index,
    )
    assert ingest_and_get_balance(negotiated("r", "n", 5.0), 1) == 65
    inbox.path += "_anew"
    assert (
        ingest_and_get_balance(
            negotiated("r", "n", 6.0), 2, checkpoint=f"{out_dir}/anew"
        )
        == 64
    )


def test_paged_index_lists_all_operations_within_page_size_limit(
    spark, inbox, settings
):
    first_batch = [
        scheduled("r", 100.0),
        *[cancelled("r", f"c{n}", 1.0) for n in range(4)],
        scheduled("quiet", 7.0),
    ]
    inbox.drop(records(*first_batch))
    PagedLifecycleJob(spark, settings("lifecycle", page_entries=2)).run()
    inbox.drop(
        records(
            negotiated("r", "n", 10.0),
            cancelled("r", "c0", 3.0),
            first_offset=len(first_batch),
        )
    )
    job = PagedLifecycleJob(spark, settings("lifecycle", page_entries=2))
    job.run()
    id_columns = "cancelamentos.id_cancelamento", "negociacoes.id_negociacao"
    pages_df = job.index.read().select(
        "id_recebivel",
        "page_no",
        "valor_disponivel",
        "quantidade_cancelamentos",
        *id_columns,
    )
    assert sorted(pages_df.collect()) == [
        ("quiet", 1, 7.0, 0, [], []),
        ("r", 1, 84.0, 4, ["c0", "c1"], []),
        ("r", 2, 84.0, 4, ["c2", "c3"], []),
        ("r", 3, 84.0, 4, [], ["n"]),
    ]


def test_search_index_config_sends_valid_documents_and_passes_validation(
    spark, inbox, settings, out_dir
):
    assert (
        JobConfig.bundled("search_index").index_connector["es.mapping.id"]
        == "id_recebivel"
    )
    inbox.drop(
        records(
            scheduled("r", 9.0),
            (100, cancelled("r", "c", 4.0, data_cancelamento="soon")),
        )
    )
    config = settings(
        "search_index", index_connector={"format": "parquet", "path": f"{out_dir}/sent"}
    )
    assert ingest_and_validate(spark, config).exit_code == 0
    assert ingest_and_validate(
        spark, replace(config, skipped_rules=())
    ).report.first().errors == ["event_count"]
    sent_df = spark.read.parquet(f"{out_dir}/sent")
    assert sent_df.count() == 1 and find_mapping_violations(sent_df).isEmpty()


def test_batch_after_backfill_rewrites_only_affected_documents(spark, inbox, settings):
    def backfill_event(event: dict) -> None:
        job = LifecycleJob(spark, settings("lifecycle"))
        backfill(
            create_df(spark, "receivable_events", archive(event)), job.store, job.index
        )

    backfill_event(scheduled("r", 100.0))
    inbox.drop(records(cancelled("r", "c", 30.0)))
    LifecycleJob(spark, settings("lifecycle")).run()
    backfill_event(negotiated("r", "n", 5.0))
    inbox.drop(records(scheduled("other", 1.0), first_offset=1))
    job = LifecycleJob(spark, settings("lifecycle"))
    assert job.run().totals["documents_written"] == 1
    assert dict(
        job.index.read().select("id_recebivel", "valor_disponivel").collect()
    ) == {"r": 65.0, "other": 1.0}


def test_feed_keeps_one_document_per_window_across_batches_and_failure(
    spark, inbox, settings, tmp_path, out_dir
):
    write_rows(
        tmp_path / "seed.parquet",
        "event_store",
        [scheduled("r", "100", data_vencimento="2025-02-30")],
    )
    sink = {"format": "json", "path": f"{out_dir}/sent"}
    config = settings(
        "search_index", store_seed=str(tmp_path / "seed.parquet"), index_connector=sink
    )
    inbox.drop(
        records((1, cancelled("r", "c1", 10.0)), (16, negotiated("r", "n", 5.0)))
    )
    IndexFeedJob(spark, config).run()
    second_batch = (17, cancelled("r", "c2", 20.0, data_cancelamento="soon")), (
        31,
        scheduled("r", 50.0),
    )
    inbox.drop(records(*second_batch, first_offset=2))
    with pytest.raises(StreamingQueryException):
        IndexFeedJob(
            spark, replace(config, index_connector={"format": "no-such-connector"})
        ).run()
    job = IndexFeedJob(spark, config)
    job.run()

    feed_df = job.feed.read()
    start_ms = at(0).timestamp() * 1000
    windows_df = feed_df.select(
        "window_start",
        "quantidade_eventos",
        "valor_disponivel",
        "cancelamentos.id_cancelamento",
    )
    assert sorted(windows_df.collect()) == [
        (start_ms, 1, 90, ["c1"]),
        (start_ms + 15e3, 2, 75, ["c2"]),
        (start_ms + 30e3, 1, 25, ["c2"]),
    ]
    assert find_mapping_violations(feed_df).isEmpty()
    assert [
        document["valor_disponivel"]
        for document in read_saved_json(out_dir, "sent/*.json")
    ] == [85, 25]


def test_acceptance_run_passes_then_detects_corrupted_document(
    spark, tmp_path, out_dir
):
    out_of_order_event = cancelled("r", "c2", 2.004, received_at=at(-99))
    events = archive(
        scheduled("r", 10.0),
        cancelled("r", "c1", 1.0),
        out_of_order_event,
        scheduled("", 1.0),
    )
    result_df = end_to_end_acceptance_job(
        spark, write_tables(tmp_path, receivable_events=events * 2), out_dir
    )
    assert result_df.collect() == [("r", 3, 2, 2, 10.0, 8.0, 2.004, 0.0, "OK")]
    assert read_saved_json(out_dir, "reports/*.json") == [
        {"unroutable": 1},
        {"checked": 1, "passed": 1, "failed": 0},
    ]
    index = AcceptanceRun(spark, out_dir).index
    index.upsert(index.read().replace(2.004, 3.0))
    assert main(["accept", "--out", out_dir]) == 1
