"""Tests for batch job outputs, rerun behaviour and parameters."""

import json
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lastro.plans.allocation import capped_allocation
from lastro.plans.balances import month_end_balances
from lastro.plans.consistency import consistency_listed_ids, reconcile
from lastro.plans.decoding import json_path_keys, topic_folders_load
from lastro.plans.discrepancies import document_repair
from lastro.plans.documents import (
    document_page,
    index_ready_documents,
    find_mapping_violations,
    explode_operations,
)
from lastro.plans.exports import event_publish_job, sparse_item_export
from lastro.plans.history import full_history, paginate_history
from lastro.plans.portfolio import aggregate_by_maturity_band
from lastro.plans.reasons import search_reasons
from lastro.plans.store_loads import (
    history_store_merge,
    lifecycle_backfill_job,
    store_schema_evolution,
    store_upsert,
)
from lastro.plans.store_reads import build_client_index
from lastro.plans.topic_audits import payload_field_validation
from lastro.schema import EVENT_FIELDS, TOPICS
from lastro.sinks.tables import KeyedTable, Table
from lastro.sources.tables import read_archive, read_documents, read_items
from tests.builders import (
    archive,
    at,
    cancelled,
    create_df,
    read_rows,
    records,
    scheduled,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_saved_json,
)

EVENT_TYPES = ("agendado", "cancelado", "negociado")


def to_message_fields(row: dict) -> dict:
    """Convert an archived row to the non-null fields of its message payload."""
    fields = {
        name: value
        for name, value in row.items()
        if name not in ("event_id", "received_at", "event_time")
    }
    fields["timestamp"] = (
        row["event_time"] and f"{row['event_time']:%Y-%m-%dT%H:%M:%SZ}"
    )
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return {
        name: str(value) if isinstance(value, date) else value
        for name, value in non_null_fields.items()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_messages_match_archive_and_preserve_order(
    spark, request, as_if_large, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    events = {row["event_id"]: row for row in read_rows(data_dir, "receivable_events")}
    routable = {
        event_id: row
        for event_id, row in events.items()
        if row["id_recebivel"] and row["tipo_evento"] in EVENT_TYPES
    }

    connector = {"format": "json", "path": f"{out_dir}/sent"}
    messages = collect_by_key(
        event_publish_job(spark, data_dir, out_dir, connector), "event_id"
    )
    assert messages.keys() == routable.keys()
    for event_id, message in messages.items():
        fields = to_message_fields(routable[event_id])
        assert (
            json.loads(message["payload"]) == fields and "\n" not in message["payload"]
        )
        assert (message["record_key"], message["member_count"]) == (
            fields["id_recebivel"],
            len(fields),
        )
        assert message["topic"] == TOPICS[EVENT_TYPES.index(fields["tipo_evento"])]
    for topic in TOPICS:
        paths = sorted(Path(out_dir).glob(f"messages_*/topic={topic}/*.parquet"))
        written_keys = [
            (row["record_key"], row["event_id"])
            for path in paths
            for row in pq.read_table(path).to_pylist()
        ]
        assert written_keys == sorted(written_keys) != []
    assert read_saved_json(out_dir, "publish_*.json")[0]["unroutable"] == len(
        events
    ) - len(routable)
    assert len(read_saved_json(out_dir, "sent/*.json")) == len(routable)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sparse_item_export_round_trips_latest_event_per_key(
    spark, request, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for row in sorted(
        read_rows(data_dir, "receivable_events"), key=lambda row: row["event_id"]
    ):
        item = {
            name: value
            for name, value in to_message_fields(row).items()
            if name in EVENT_FIELDS and value != ""
        }
        if "id_recebivel" in item:
            expected[
                item["id_recebivel"], item.setdefault("tipo_evento", "unknown")
            ] = item

    items = collect_by_key(
        sparse_item_export(spark, data_dir, out_dir), "id_recebivel", "tipo_evento"
    )
    assert items.keys() == expected.keys() and len(
        read_saved_json(out_dir, "items_*/part-*")
    ) == len(expected)
    parsers = {"string": str, "int": int, "double": float}
    for key, item in items.items():
        attributes = json.loads(item["item_json"])
        assert item["attributes"] == sorted(attributes) and all(
            isinstance(value, str) for value in attributes.values()
        )
        assert {
            name: parsers[EVENT_FIELDS[name]](value)
            for name, value in attributes.items()
        } == expected[key]


def test_allocation_matches_sequential_processing(spark, awkward_dir, as_if_large):
    def round_to_cents(amount) -> Decimal:
        return Decimal(repr(amount or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    documents = read_rows(awkward_dir, "lifecycle_docs")
    balances = {
        row["id_recebivel"]: max(round_to_cents(row["valor_disponivel"]), 0)
        for row in documents
    }
    requests = {
        (row["requested_at"], row["request_id"]): row
        for row in read_rows(awkward_dir, "allocation_requests")
    }
    allocations = collect_by_key(capped_allocation(spark, awkward_dir), "request_id")
    for (_, request_id), row in sorted(requests.items()):
        receivable_id = row["id_recebivel"]
        requested = round_to_cents(row["valor_solicitado"])
        expected = (0.0, None)
        if (
            row["tipo_evento"] in EVENT_TYPES[1:]
            and requested > 0
            and receivable_id in balances
        ):
            granted = min(requested, balances[receivable_id])
            balances[receivable_id] -= granted
            expected = (float(granted), float(balances[receivable_id]))
        assert (
            allocations[request_id]["granted"],
            allocations[request_id]["remaining"],
        ) == expected


@pytest.mark.parametrize(
    "job", [store_upsert, history_store_merge, store_schema_evolution]
)
def test_store_merge_is_idempotent(spark, awkward_dir, out_dir, job):
    snapshots = []
    for _ in range(2):
        job(spark, awkward_dir, out_dir)
        snapshots.append(
            collect_rows(Table(spark, f"{out_dir}/store").read().drop("was_stored"))
        )
    first_run, second_run = (
        Counter(frozenset(item.items()) for item in snapshot) for snapshot in snapshots
    )
    assert first_run == second_run
    assert {"codigo_cliente", "motivo", "event_ts"} < snapshots[0][0].keys()
    assert {item["tipo_evento"] for item in snapshots[0]} > set(EVENT_TYPES)


def test_backfill_is_idempotent_and_preserves_unaffected_documents(
    spark, small_dir, out_dir
):
    backfilled = collect_by_key(
        lifecycle_backfill_job(spark, small_dir, out_dir), "id_recebivel"
    )
    assert {
        row.items_added
        for row in lifecycle_backfill_job(spark, small_dir, out_dir).collect()
    } == {0}
    before = collect_by_key(read_documents(spark, small_dir), "id_recebivel")
    after = collect_by_key(
        KeyedTable(spark, f"{out_dir}/index", ["id_recebivel"]).read(), "id_recebivel"
    )
    assert after.keys() == before.keys() | backfilled.keys()
    assert all(after[key] == before[key] for key in before.keys() - backfilled.keys())
    assert all(
        after[key]["valor_disponivel"] == row["valor_disponivel"]
        for key, row in backfilled.items()
    )


def test_document_repair_is_idempotent(spark, sample_dir, out_dir):
    actions = dict(
        document_repair(spark, sample_dir, out_dir)
        .select("id_recebivel", "action")
        .collect()
    )
    assert set(actions.values()) == {"insert", "replace", "delete"}
    assert document_repair(spark, sample_dir, out_dir).count() == 0

    before = collect_by_key(read_documents(spark, sample_dir), "id_recebivel")
    index_df, removed_df = (
        KeyedTable(spark, f"{out_dir}/{name}", ["id_recebivel"]).read()
        for name in ("index", "removed")
    )
    after = collect_by_key(index_df, "id_recebivel")
    assert collect_by_key(removed_df, "id_recebivel") == {
        key: before[key] for key in before.keys() - after.keys()
    }
    assert all(after[key] == before[key] for key in before.keys() - actions.keys())
    checks = reconcile(index_df, read_items(spark, sample_dir)).collect()
    assert not [row for row in checks if row.id_recebivel in actions and row.errors]


def test_rerunning_a_month_overwrites_only_its_snapshot(spark, tmp_path, out_dir):
    def write_history(subdir: str, amount: float) -> str:
        rows = archive(
            scheduled("r", amount),
            cancelled("r", "c", 1.0, received_at=at(40 * 86_400)),
        )
        return write_tables(tmp_path / subdir, receivable_events=rows)

    month_end_balances(spark, write_history("first", 10.0), out_dir)
    snapshots_df = month_end_balances(
        spark, write_history("second", 20.0), out_dir, months=["2025-08-01"]
    )
    balances = sorted(snapshots_df.select("month_start", "valor_disponivel").collect())
    assert balances == [(date(2025, 7, 1), 10.0), (date(2025, 8, 1), 19.0)]


def test_topic_folders_load_quarantines_invalid_lines(spark, tmp_path, out_dir):
    topic_records = records('{"id_recebivel":\r\n"r"}', "made-up junk", "{}", " ", None)
    data_dir = write_tables(tmp_path, topic_records=topic_records)
    assert [
        row.id_recebivel
        for row in topic_folders_load(spark, data_dir, out_dir).collect()
    ] == ["r"]
    quarantined_df = (
        Table(spark, f"{out_dir}/quarantine").read().select("payload", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        ("made-up junk", "malformed"),
        ("{}", "missing_id"),
    ]


def test_field_validation_writes_passed_and_quarantined_partitions(
    spark, tmp_path, out_dir
):
    valid_event = scheduled(
        "good",
        1.0,
        id_pagamento="p",
        data_vencimento="2025-08-01",
        timestamp="2025-07-01T00:00:00Z",
    )
    topic_records = records(valid_event, {**valid_event, "valor_original": 0})
    payload_field_validation(
        spark, write_tables(tmp_path, topic_records=topic_records), out_dir
    )
    for outcome, record, errors in zip(
        ("passed", "quarantined"), topic_records, ([], ["bad_amount"])
    ):
        partition_df = spark.read.parquet(f"{out_dir}/checked_*/outcome={outcome}")
        assert partition_df.select("payload", "problems").collect() == [
            (record["payload"], errors)
        ]


def test_listed_ids_report_includes_passing_ids(spark, sample_dir, out_dir):
    failure_count = consistency_listed_ids(spark, sample_dir, out_dir).count()
    report = read_saved_json(out_dir, "validation_2*/*.json")
    listed_ids = {
        row["id_recebivel"] for row in read_rows(sample_dir, "lookup_requests")
    } - {None}
    assert sorted(row["id_recebivel"] for row in report) == sorted(listed_ids)
    assert (
        0
        < failure_count
        == sum(row["consistency_check"] == "ERROR" for row in report)
        < len(report)
    )


def test_client_index_lookup_prunes_files_and_returns_all_attributes(
    spark, sample_dir, out_dir
):
    items_df = read_items(spark, sample_dir)
    client_code = items_df.select("codigo_cliente").dropna().first()[0]
    index = build_client_index(items_df, out_dir)
    matched_df = index.lookup(
        create_df(spark, "lookup_requests", [{"codigo_cliente": client_code}])
    )
    assert len(matched_df.inputFiles()) < len(index.read().inputFiles())
    assert_same_rows(
        collect_rows(matched_df.select(*items_df.columns)),
        collect_rows(items_df.filter(items_df.codigo_cliente == client_code)),
    )


def test_concatenated_pages_match_full_history(spark, awkward_dir, as_if_large):
    events_df = read_archive(spark, awkward_dir)
    pages = sorted(
        collect_rows(paginate_history(events_df, page_entries=7)),
        key=lambda page: page["page_no"],
    )
    assert (
        max(len(page["cancelamentos"] + page["negociacoes"]) for page in pages)
        == 7
        < pages[-1]["page_no"]
    )
    for receivable_id, document in collect_by_key(
        full_history(events_df), "id_recebivel"
    ).items():
        for column in ("cancelamentos", "negociacoes"):
            paged_entries = [
                entry
                for page in pages
                if page["id_recebivel"] == receivable_id
                for entry in page[column]
            ]
            assert paged_entries == document[column]


@pytest.mark.parametrize(("normalise_types", "balance"), [(False, -3.0), (True, 7.0)])
def test_event_type_is_normalised_only_when_enabled(spark, normalise_types, balance):
    rows = archive(
        scheduled("r", 10.0, tipo_evento="AGENDADO "), cancelled("r", "c", 3.0)
    )
    (document,) = full_history(
        create_df(spark, "receivable_events", rows), normalise_types
    ).collect()
    assert (document.valor_disponivel, document.quantidade_eventos) == (balance, 2)


def test_index_ready_documents_conform_to_mapping_and_preserve_valid_values(
    spark, awkward_dir
):
    documents_df = read_documents(spark, awkward_dir)
    index_ready_df = index_ready_documents(spark, awkward_dir)
    assert index_ready_df.dtypes == documents_df.dtypes
    assert (
        find_mapping_violations(index_ready_df).count()
        == 0
        < find_mapping_violations(documents_df).count()
    )
    assert_same_rows(
        collect_rows(explode_operations(index_ready_df)),
        collect_rows(explode_operations(documents_df)),
    )
    after = collect_by_key(index_ready_df, "id_recebivel")
    for key, document in collect_by_key(documents_df, "id_recebivel").items():
        assert after[key]["window_end"] == (
            at(15).timestamp() * 1000 if (document["window_end"] or 0) > 0 else None
        )
        assert after[key]["data_vencimento"] in (document["data_vencimento"], None)


def test_pagination_returns_each_document_once(spark, awkward_dir):
    seen_ids = []
    while page := document_page(
        spark, awkward_dir, size=20, after=seen_ids[-1] if seen_ids else None
    ).collect():
        seen_ids += [document.id_recebivel for document in page]
    assert seen_ids == sorted(
        row["id_recebivel"] for row in read_rows(awkward_dir, "lifecycle_docs")
    )


def test_json_key_paths_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        topic_records=records({"head": {"id": 7}, "steps": ["a", {"name": "b"}]}),
    )
    keys_df = json_path_keys(
        spark, data_dir, {"aggregation_id": "$.head.id", "sort_key": "$.steps[1].name"}
    )
    assert keys_df.select("aggregation_id", "sort_key", "keyed").collect() == [
        ("7", "b", True)
    ]


def test_search_terms_and_maturity_reference_date_are_configurable(spark):
    document = {
        "id_recebivel": "r",
        "valor_disponivel": 1.0,
        "data_vencimento": "2025-07-01",
    }
    documents_df = create_df(
        spark,
        "lifecycle_docs",
        [{**document, "cancelamentos": [{"motivo": "devolução, fraude"}]}],
    )
    assert search_reasons(documents_df, ["DEVOLUÇÃO"]).first().terms == ["devolução"]
    assert (
        aggregate_by_maturity_band(documents_df, date(2025, 7, 2)).first().band
        == "past_due"
    )
