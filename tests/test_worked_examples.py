"""Batch job tests with small inputs and hand-calculated results, covering nulls, ties and boundary values."""

from datetime import date

import pytest

from lastro.catalog import jobs
from lastro.operators.components import connected_components
from tests.builders import (
    archive,
    at,
    cancelled,
    negotiated,
    records,
    scheduled,
    write_tables,
)
from tests.compare import collect_rows, read_saved_json

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its rows as sorted tuples, nulls first."""

    def run_job(job_name: str, *job_args, **tables: list[dict]) -> list[tuple]:
        rows = [
            tuple(row.values())
            for row in collect_rows(
                jobs()[job_name](spark, write_tables(tmp_path, **tables), *job_args)
            )
        ]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job


def document(receivable_id: str, **fields) -> dict:
    return {"id_recebivel": receivable_id, **fields}


# "r" is rescheduled to 100. Its operations in event-time order: n for 60, c1 corrected to 40 (same timestamp as n),
# c2 for 0.01, one with a null ID for -5, and one with a null event time.
LEDGER_EVENTS = archive(
    scheduled("r", 1.0),
    cancelled("r", "c1", 99.0),
    cancelled("r", "untimed", None, event_time=None),
    negotiated("r", "n", 60.0, event_time=at(10)),
    cancelled("r", "c1", 40.0, event_time=at(10)),
    negotiated("r", None, -5.0, event_time=at(30)),
    cancelled("r", "c2", 0.01, event_time=at(20)),
    scheduled(
        "r",
        100.0,
        id_pagamento="p",
        codigo_cliente="b",
        data_vencimento=date(2025, 9, 1),
    ),
    cancelled("baseless", "c", 3.0),
    cancelled(None, "c", 7.0),
    scheduled("even", 5.0, id_pagamento="p", codigo_cliente="a"),
    cancelled("even", "c", 5.004, id_pagamento="other"),
)


def test_running_balance(run):
    assert run("running_balance", receivable_events=LEDGER_EVENTS * 2) == [
        ("baseless", 1, 9, "cancelado", at(9), 3.0, -3.0),
        ("even", 1, 12, "cancelado", at(12), 5.004, 0.0),
        ("r", 1, 4, "negociado", at(10), 60.0, 40.0),
        ("r", 2, 5, "cancelado", at(10), 40.0, 0.0),
        ("r", 3, 7, "cancelado", at(20), 0.01, -0.01),
        ("r", 4, 6, "negociado", at(30), -5.0, 4.99),
        ("r", 5, 3, "cancelado", None, None, 4.99),
    ]


def test_first_overdraft(run):
    assert run("first_overdraft", receivable_events=LEDGER_EVENTS) == [
        ("r", 100.0, 7, "cancelado", at(20), -0.01, 2, 4.99)
    ]


def test_store_overwrite_loss(run):
    assert run("store_overwrite_loss", receivable_events=LEDGER_EVENTS) == [
        ("r", 2, 1, 100.0, 4.99, 104.99)
    ]


def test_payment_fanout(run):
    fanout_events = [
        scheduled(f"s{n}", None, id_pagamento="q", event_id=50 + n) for n in range(7)
    ]
    assert run(
        "payment_fanout", receivable_events=LEDGER_EVENTS + archive(*fanout_events)
    ) == [
        ("p", 2, True, 105.0, 4.99, date(2025, 9, 1), date(2025, 9, 1)),
        ("q", 7, False, 0.0, 0.0, None, None),
    ]


def test_top_clients_by_balance(run):
    balances = [("b", 3.0), ("a", 1.0), ("a", 2.0), ("c", -2.0), (None, 50.0)]
    events = archive(
        *[
            scheduled(f"r{n}", amount, codigo_cliente=client)
            for n, (client, amount) in enumerate(balances)
        ]
    )
    expected = [(1, "a", 2, 3.0, 0.75), (2, "b", 1, 3.0, 0.75)]
    assert run("top_clients_by_balance", 2, receivable_events=events) == expected


def test_daily_portfolio_movement(run):
    events = archive(
        scheduled("r", 10.0, codigo_produto=1, event_time=at(DAY - 1)),
        cancelled("r", "c", 4.0, codigo_produto=1, event_time=at(DAY)),
        negotiated("r", "n", 1.0),
        negotiated("r", "untimed", 2.0, event_time=None),
    )
    assert run("daily_portfolio_movement", receivable_events=events) == [
        (None, date(2025, 7, 1), 1, 0.0, 0.0, 1.0, -1.0),
        (1, date(2025, 7, 1), 1, 10.0, 0.0, 0.0, 10.0),
        (1, date(2025, 7, 2), 1, 0.0, 4.0, 0.0, 6.0),
    ]


def test_late_event_audit(run):
    lags = (0, 0, 60, 60.5, 600, 601)
    events = archive(
        *[{"event_time": at(1000 - lag)} for lag in lags],
        {"event_time": None, "received_at": at(DAY)},
    )
    assert run("late_event_audit", receivable_events=events * 2) == [
        (date(2025, 7, 1), 6, 0, 4, 3, 1, 601.0),
        (date(2025, 7, 2), 1, 1, 0, 0, 0, None),
    ]


def test_orphan_operations(run):
    cancellation = cancelled("r", "c", 2.0)
    scheduled_event = scheduled("r", 9.0, received_at=at(3.5))
    events = archive(
        cancellation,
        cancellation,
        scheduled_event,
        cancellation,
        scheduled_event,
        negotiated("R", "n", None),
        cancelled(None, "c", 1.0),
    )
    assert run("orphan_operations", receivable_events=events * 2) == [
        (1, "r", "cancelado", 2.0, "arrived_early", 2.5),
        (2, "r", "cancelado", 2.0, "arrived_early", 1.5),
        (6, "R", "negociado", None, "never_scheduled", None),
    ]


def test_out_of_order_overwrites(run):
    event_times = [
        ("late", at(9)),
        ("late", at(9)),
        ("late", at(1.5)),
        ("late", None),
        ("tied", at(4)),
        ("tied", at(4)),
    ]
    events = archive(
        *[
            document(receivable_id, tipo_evento="any", event_time=ts)
            for receivable_id, ts in event_times
        ]
    )
    assert run("out_of_order_overwrites", receivable_events=events * 2) == [
        ("late", "any", 3, 2, 7.5, 3)
    ]


def test_event_type_counts(run):
    event_types = ["agendado", " AGENDADO ", "Cancelado", "negociado\t", "", None]
    events = archive(
        *[document("r", tipo_evento=event_type) for event_type in event_types]
    )
    assert run("event_type_counts", receivable_events=events * 2) == [
        ("r", 2, 1, 0, 3, 6, 2)
    ]


def test_first_scheduled_fields(run):
    events = archive(
        scheduled("r", 9.0, event_time=None, modalidade=4),
        scheduled("r", None, event_time=at(5), id_pagamento=""),
        scheduled("r", 0.0, event_time=at(5), id_pagamento="p"),
    )
    expected = ("r", "", None, None, 4, 0.0, None, at(5), 2, 3, True)
    assert run("first_scheduled_fields", receivable_events=events * 2) == [expected]


def test_cancellation_cohorts(run):
    events = archive(
        *[scheduled(receivable_id, 1.0, event_time=at(0)) for receivable_id in "abc"],
        scheduled("b", 1.0, event_time=at(30 * DAY)),
        cancelled("a", "c", None, event_time=at(HOUR)),
        cancelled("b", "c", 1.0, event_time=at(HOUR + 1)),
        negotiated("c", "n", 1.0, event_time=at(-5)),
        cancelled("baseless", "c", 1.0, received_at=at(7 * DAY)),
    )
    week_start = date(2025, 6, 30)
    assert run("cancellation_cohorts", receivable_events=events) == [
        (week_start, 1, 3, 1, 1, True),
        (week_start, 24, 3, 2, 1, True),
        (week_start, 168, 3, 2, 1, False),
        (week_start, 720, 3, 2, 1, False),
    ]


def test_client_cancellation_spikes(run):
    # 28 * 6 exceeds 3 * 55 but not 3 * 56, and day 0 is outside the 28-day lookback window for day 29.
    daily_counts = [
        ("spike", 0, 55),
        ("spike", 28, 6),
        ("level", 0, 56),
        ("level", 28, 6),
        ("few", 28, 4),
        ("early", 27, 9),
    ]
    daily_counts += [("faded", 0, 99), ("faded", 29, 5)]
    events = [
        cancelled(
            client,
            f"{day}-{n}",
            1.5 if n else None,
            codigo_cliente=client,
            event_time=at(day * DAY),
        )
        for client, day, count in daily_counts
        for n in range(count)
    ]
    assert run(
        "client_cancellation_spikes", receivable_events=archive(*events, *events)
    ) == [
        ("faded", date(2025, 7, 30), 5, 0, 6.0),
        ("spike", date(2025, 7, 29), 6, 55, 7.5),
    ]


@pytest.mark.parametrize("edges_per_task", [1, 100], ids=["contracted", "at_once"])
def test_payment_link_groups(run, monkeypatch, edges_per_task):
    monkeypatch.setattr(connected_components, "__defaults__", (edges_per_task,))
    edges = [
        ("1", "c"),
        ("1", "b"),
        ("2", "b"),
        ("2", "a"),
        ("3", "a"),
        ("3", "Z"),
        ("4", "x"),
        ("", "x"),
        ("", "a"),
    ]
    events = archive(
        *[
            document(receivable_id, id_pagamento=payment_id)
            for receivable_id, payment_id in [*edges, ("4", ""), ("1", "")]
        ]
    )
    expected = [*((payment_id, "Z", 4, 3) for payment_id in "Zabc"), ("x", "x", 1, 1)]
    assert run("payment_link_groups", receivable_events=events) == expected


def test_document_item_diff(run):
    def make_document_with_cancellations(receivable_id: str, *entries: tuple) -> dict:
        return document(
            receivable_id,
            cancelamentos=[
                {"id_cancelamento": cancellation_id, "valor_cancelado": amount}
                for cancellation_id, amount in entries
            ],
        )

    documents = [
        make_document_with_cancellations("close", ("c", 1.01), (None, 5.0)),
        make_document_with_cancellations("off", ("c", 1.011)),
        make_document_with_cancellations("twice", ("c", 0.5), ("c", 0.5)),
        make_document_with_cancellations("other", ("d", None)),
        make_document_with_cancellations("unstored", ("c", 1.0)),
    ]
    items = [
        cancelled(receivable_id, "c", "1.0")
        for receivable_id in ("close", "off", "twice", "unindexed")
    ]
    items.append(cancelled("other", "c", "n/d"))
    assert run("document_item_diff", lifecycle_docs=documents, event_store=items) == [
        ("off", "cancelado", "c", "amount", 1, 1.011, 1.0),
        ("other", "cancelado", "c", "only_in_store", 0, None, 0.0),
        ("other", "cancelado", "d", "only_in_document", 1, 0.0, None),
        ("twice", "cancelado", "c", "repeated", 2, 1.0, 1.0),
    ]


def test_stale_documents(run):
    end_seconds = int(at(15).timestamp())
    window_ends = {
        "seconds": end_seconds,
        "millis": end_seconds * 1000 + 1,
        "fresh": end_seconds + 2,
        "unset": 0,
    }
    timestamps = [
        "2025-07-01T00:00:15Z",
        "2025-06-30T21:00:16.5-03:00",
        "2025-07-02 00:00:00",
    ]
    items = [
        document(receivable_id, tipo_evento=ts, event_ts=ts)
        for receivable_id in window_ends
        for ts in timestamps
    ]
    documents = [
        document(receivable_id, window_end=window_end)
        for receivable_id, window_end in window_ends.items()
    ]
    assert run("stale_documents", lifecycle_docs=documents, event_store=items) == [
        ("millis", at(15.001), 1, at(16.5), 1.499),
        ("seconds", at(15), 2, at(16.5), 1.5),
    ]


def test_unmatched_documents_and_events(run):
    items = [
        document("both", tipo_evento="x"),
        scheduled("A", "1", event_ts="2025-07-01T00:00:02Z"),
        document("A", tipo_evento="Z"),
    ]
    tables = {
        "lifecycle_docs": [document("both"), document("a", id_pagamento="")],
        "event_store": items,
    }
    assert run("documents_without_events", **tables) == [
        ("a", "", None, None, None, None)
    ]
    assert run("events_without_document", **tables) == [
        ("A", 2, ["Z", "agendado"], at(2))
    ]


def test_document_balance_check(run):
    common_fields = {
        "valor_original": 10.0,
        "cancelamentos": [{"valor_cancelado": 2.0}] * 2,
        "quantidade_cancelamentos": 2,
    }
    documents = [
        document("blank"),
        document(
            "close", valor_total_cancelado=4.01, valor_disponivel=6.0, **common_fields
        ),
        document(
            "off",
            valor_total_cancelado=4.02,
            valor_disponivel=6.0,
            quantidade_negociacoes=1,
            **common_fields,
        ),
    ]
    expected = ("off", ["balance", "cancel_sum", "negotiation_length"], 6.0, 6.0)
    assert run("document_balance_check", lifecycle_docs=documents) == [expected]


def test_overdrawn_documents(run):
    cases = {
        "zero": (0.0, 1.0),
        "tiny": (-0.004, 1.0),
        "base": (-0.005, 0.0),
        "over": (-1.0, 1.0),
        "odd": (-1.0, 1.996),
    }
    documents = [
        document(
            receivable_id,
            valor_disponivel=balance,
            valor_original=original_amount,
            valor_total_cancelado=2.0,
        )
        for receivable_id, (balance, original_amount) in cases.items()
    ]
    assert [
        (row[0], *row[-2:])
        for row in run("overdrawn_documents", lifecycle_docs=documents)
    ] == [
        ("base", 2.0, "no_base"),
        ("odd", 0.0, "inconsistent"),
        ("over", 1.0, "over_allocated"),
        ("tiny", 1.0, "residue"),
    ]


def test_documents_with_cancellations(run):
    dates_and_reasons = [
        ("2025-07-02", "first"),
        ("2025-07-02", "tied"),
        ("2025-13-01", "no date"),
        ("2025-07-01", "older"),
    ]
    entries = [
        {"data_cancelamento": day, "motivo": reason}
        for day, reason in dates_and_reasons
    ]
    documents = [
        document(
            "a",
            quantidade_cancelamentos=1,
            valor_original=8.0,
            valor_total_cancelado=2.0,
            cancelamentos=entries,
        ),
        document(
            "b",
            quantidade_cancelamentos=3,
            valor_original=0.0,
            valor_total_cancelado=2.0,
        ),
        document("c", cancelamentos=entries),
    ]
    assert run("documents_with_cancellations", lifecycle_docs=documents) == [
        ("a", None, 8.0, 1, 2.0, 0.25, date(2025, 7, 2), "tied"),
        ("b", None, 0.0, 3, 2.0, None, None, None),
    ]


def test_cancellation_reason_totals(run):
    entries = [
        {"motivo": reason, "valor_cancelado": 1.0}
        for reason in ("", "é" * 256, "é" * 257, None)
    ]
    assert run(
        "cancellation_reason_totals",
        lifecycle_docs=[document("r", cancelamentos=[*entries, None])],
    ) == [
        (None, 2, 1, 2.0, 0.5),
        ("", 1, 1, 1.0, 0.25),
        ("é" * 256, 1, 1, 1.0, 0.25),
    ]


def test_store_census(run):
    items = [
        scheduled("a", "1e1"),
        scheduled("b", "1,5"),
        scheduled("c", None),
        scheduled("a", "7") | {"tipo_evento": "AGENDADO"},
    ]
    assert run("store_census", event_store=items) == [
        (None, 4, 3, 1, 1, 10.0),
        ("AGENDADO", 1, 1, 0, 0, 0.0),
        ("agendado", 3, 3, 1, 1, 10.0),
    ]


def test_consistency_rules_summary_and_findings(run, out_dir):
    counts = {
        "quantidade_eventos": 3,
        "quantidade_cancelamentos": 1,
        "quantidade_negociacoes": 1,
    }
    valid_fields = {
        "valor_original": 9.0,
        "valor_total_cancelado": 2.01,
        "cancelamentos": [{}],
        "negociacoes": [{}],
        **counts,
    }
    violations = {
        "no_events": {},
        "event_count": {"quantidade_eventos": 2},
        "cancel_count": {"quantidade_cancelamentos": None},
        "negotiation_count": {"quantidade_negociacoes": 0},
        "original_value": {"valor_original": 9.001},
        "cancel_total": {"valor_total_cancelado": 2.011},
        "negotiation_total": {"valor_total_negociado": -0.02},
        "cancel_list": {"cancelamentos": None},
        "negotiation_list": {"negociacoes": [{}, {}]},
    }
    receivable_ids = [*violations, *(f"right{n}" for n in range(11))]
    stored_events = [
        (
            scheduled(receivable_id, "9"),
            cancelled(receivable_id, "c", "2"),
            negotiated(receivable_id, "n", "n/d"),
        )
        for receivable_id in receivable_ids[1:]
    ]
    tables = {
        "lifecycle_docs": [
            document(receivable_id, **valid_fields | violations.get(receivable_id, {}))
            for receivable_id in receivable_ids
        ],
        "event_store": [item for items in stored_events for item in items],
    }
    expected = [
        ("any", 20, 9, 0.55, False, False),
        *((rule, 20, 1, 0.95, True, False) for rule in sorted(violations)),
    ]
    assert run("consistency_summary", **tables) == expected
    errors = {
        row[0]: row[2]
        for row in run("consistency_check_job", out_dir, **tables)
        if row[1] == "ERROR"
    }
    assert errors == {rule: [rule] for rule in violations}
    (saved_findings,) = [
        row["findings"]
        for row in read_saved_json(out_dir, "*/*.json")
        if row["errors"] == ["cancel_total"]
    ]
    assert saved_findings == [
        {"rule_name": "cancel_total", "doc_value": 2.01, "store_value": 2.0}
    ]
    doc_and_store_values = [
        (3, 0),
        (2, 3),
        (None, 1),
        (0, 1),
        (9.001, 9),
        (2.01, 2),
        (-0.02, 0),
        (0, 1),
        (2, 1),
    ]
    expected = sorted(
        (rule, rule, *values) for rule, values in zip(violations, doc_and_store_values)
    )
    assert run("consistency_findings_report", **tables) == expected


def test_topic_offset_gaps(run):
    partition_offsets = [(0, 5), (0, 6), (0, 8), (0, 200_000), (1, 7)]
    input_records = [
        row | {"partition_no": partition, "record_offset": offset}
        for row, (partition, offset) in zip(records(*[None] * 5), partition_offsets)
    ]
    assert [
        row[1:] for row in run("topic_offset_gaps", topic_records=input_records)
    ] == [
        (0, 7, 7, 1, at(1), at(2)),
        (0, 9, 199_999, 199_991, at(2), at(3)),
    ]


def test_payload_schema_drift(run):
    input_records = records(
        {"modalidade": "1", "Motivo": []},
        '{"modalidade": 1, "modalidade": null}',
        "[1]",
        {"modalidade": "2"},
        {},
    )
    assert [
        row[1:] for row in run("payload_schema_drift", topic_records=input_records)
    ] == [
        ("Motivo", "array", 1, 0.25, at(0), at(0), "extra"),
        ("modalidade", "null", 1, 0.25, at(1), at(1), "ok"),
        ("modalidade", "string", 2, 0.5, at(0), at(3), "mistyped"),
    ]


def test_topic_routing_audit(run):
    input_records = records(
        scheduled("r", 1),
        cancelled("r", "c", 1),
        document("r", tipo_evento="CANCELADO"),
        scheduled("", 1),
    )
    keyed_records = [
        row | {"record_key": key}
        for row, key in zip(input_records, ("r", None, "R", None))
    ]
    assert run("topic_routing_audit", topic_records=keyed_records) == [
        ("recebiveis-agendados", 0, 4, 1, 1, 1, 1, 1.0)
    ]
