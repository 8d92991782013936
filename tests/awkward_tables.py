"""Test tables full of edge cases and invalid data. All values, including the corrupt ones, are synthetic."""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

from lastro.schema import TOPICS
from tests.builders import at, write_tables

SECONDS_PER_DAY = 86_400

IDS = (
    ["pooled"] * 25
    + [f"r{number}" for number in range(50)]
    + ["R1", " r1", "", "é", "\U0001f600", "\uff5e"]
)
TYPES = ["agendado", "cancelado", "negociado"] * 6 + [
    "AGENDADO",
    " cancelado ",
    "liquidado",
    "unknown",
    "",
]
PAYMENTS = [f"p{number}" for number in range(400)] + [""] * 20
CLIENTS = ["c1"] * 5 + ["c2", "c3", "C1", ""]
OPERATIONS = [f"o{number}" for number in range(40)] + [""]
CODES = [0, 1, 2, 204]
AMOUNTS = [
    0.0,
    0.004,
    0.01,
    0.1,
    0.2,
    10.0,
    10.01,
    33.333333333333,
    -7.25,
    100.0,
    1234.56,
]
AMOUNT_TEXTS = [
    "10",
    "10.01",
    "100.0",
    "-3",
    "1e3",
    ".5",
    "0",
    "",
    "n/d",
    "1.250,40",
    " 5",
    "NaN",
    "1e999",
    "5d",
]
CODE_TEXTS = ["204", "-1", "0", "007", "2.5", "P17", "", "8589934592", " 3"]
DATES = [
    "2025-07-01",
    "2025-06-30",
    "2025-07-31",
    "2025-08-01",
    "2025-09-29",
    "2025-09-30",
    "2024-02-29",
]
DATE_TEXTS = DATES * 2 + [
    "",
    "2025-02-30",
    "2025-7-1",
    "14/08/2025",
    "2025-07-01 ",
    "2025-07-01\n",
    "2025-07-01T00",
]
TIME_TEXTS = [
    *[
        f"2025-07-01T00:{minute:02d}:{second:02d}Z"
        for minute in (0, 4, 5, 11)
        for second in (0, 15, 59)
    ],
    "2025-06-30T21:00:15-03:00",
    "2025-07-01T05:45:00.25+05:45",
    "2025-07-01t00:00:01.123456z",
    "2025-07-01T00:00:00",
    "2025-07-01 00:00:00Z",
    "2025-07-01T24:00:00Z",
    "2025-13-41T00:00:00Z",
    "ontem",
    "",
]
REASONS = [
    "Fraude!",
    "antifraude",
    "fraude2",
    "fraude, FRAUDE e_duplicidade",
    "contestacao",
    "CONTESTAÇÃO",
    unicodedata.normalize("NFD", "contestação \U0001f91d"),
    'com "aspas"\ne quebra',
    "\U0001f600" * 256,
    "x " * 200 + "fraude",
    " ",
    "",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\n",
    "<evento/>",
    "[]",
    '[{"id_recebivel": "r1"}]',
    "null",
    "417",
    '"r1"',
    "{}",
    "{'id_recebivel': 'r1'}",
    '{"id_recebivel": "r1"} junk',
    '{"id_recebivel": "r1"}{"id_recebivel": "r2"}',
    '{"id_recebivel": "r1"}]',
    '{"id_recebivel": "r1", "tipo_evento": "agen',
    '{"ID_RECEBIVEL": "r1"}',
    '{"id_recebivel": "r1", "id_recebivel": null}',
    '{"id_recebivel": "", "id_recebivel": "r2", "tipo_evento": "agendado", "modalidade": 1, "modalidade": "x"}',
    '{"id_recebivel": 17, "tipo_evento": "agendado", "id_pagamento": 5, "timestamp": "2025-07-01T00:00:00Z"}',
    '{"id_recebivel": "r3", "tipo_evento": true, "motivo": {"a": [1, 2]}, "valor_original": {"v": 1}}',
]
PROPS = [
    '{"k": 1}',
    '{"k": "1"}',
    '{"k": -2}',
    '{"k": ""}',
    '{"k": 1.5}',
    '{"k": 2.0}',
    '{"k": true}',
    '{"k": 1',
    "{}",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values, null_probability: float = 0.12):
        return None if self.random() < null_probability else self.choice(values)

    def event(self, amounts, codes, dates) -> dict:
        """Generate every field regardless of event type, to catch jobs that read another type's fields."""
        return {
            "id_recebivel": self.maybe(IDS, 0.04),
            "tipo_evento": self.maybe(TYPES, 0.04),
            "id_pagamento": self.maybe(PAYMENTS, 0.5),
            "codigo_cliente": self.maybe(CLIENTS),
            "motivo": self.maybe(REASONS),
            **{
                name: self.maybe(OPERATIONS)
                for name in ("id_cancelamento", "id_negociacao")
            },
            **{
                name: self.maybe(codes)
                for name in ("codigo_produto", "codigo_produto_parceiro", "modalidade")
            },
            **{
                name: self.maybe(amounts)
                for name in ("valor_original", "valor_cancelado", "valor_negociado")
            },
            **{
                name: self.maybe(dates)
                for name in ("data_vencimento", "data_cancelamento", "data_negociacao")
            },
        }


def _generate_topic_records(rng: _RandomDataGenerator) -> list[dict]:
    payloads = MALFORMED_PAYLOADS * 2
    for _ in range(400):
        event = rng.event(
            [*AMOUNTS, 7, "5.5", True], [*CODES, *CODES, "204", 2.5, 2**33], DATE_TEXTS
        )
        event["timestamp"] = rng.maybe(TIME_TEXTS)
        event["origem"] = rng.maybe(
            [{"canal": "app"}, {"canal": 7}, {"canal": {"a": 1}}, [], "loja"], 0.5
        )
        event["etiquetas"] = rng.maybe(
            [["a", "b"], [], [None], [2.5], [False], {"0": "a"}], 0.5
        )
        payload_fields = {
            name: value
            for name, value in event.items()
            if value is not None or rng.random() < 0.3
        }
        payloads.append(
            json.dumps(
                payload_fields,
                indent=rng.choice([None, None, 1]),
                ensure_ascii=rng.random() < 0.5,
            )
        )
    payloads += rng.choices(payloads, k=120)
    rng.shuffle(payloads)
    offsets = sorted(
        rng.sample([*range(700), *range(2**18 - 20, 2**18 + 20), 2**40], len(payloads))
    )
    return [
        {
            "record_key": rng.maybe(IDS),
            "payload": payload,
            "topic": rng.choice(TOPICS),
            "partition_no": rng.randrange(2),
            "record_offset": offset,
            "received_at": at(
                rng.randrange(16) * 5 + rng.choice([0, 0, 0.0005, 4.999999])
            ),
        }
        for offset, payload in zip(offsets, payloads)
    ]


def _generate_receivable_events(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for sequence_number in sorted(rng.sample(range(5_000), 900)):
        day_offset = rng.choice(
            [-181, -150, -122, -121, -61]
            if rng.random() < 0.2
            else [-181 + sequence_number // 1_700 * 31]
        )
        event_time = at(
            day_offset * SECONDS_PER_DAY
            + rng.choice([-1, 0, 0.5, 14, 15, 300, 300.000001, 600, 1200, 3600, 3601])
        )
        rows.append(
            {
                **rng.event(
                    AMOUNTS, CODES, [date.fromisoformat(text) for text in DATES]
                ),
                # Large enough that consecutive ids collide if cast to double.
                "event_id": 2**56 + sequence_number,
                "received_at": event_time + timedelta(seconds=rng.choice([0, 2, 90])),
                "event_time": rng.maybe([event_time], 0.06),
            }
        )
    return rng.sample(rows * 2, 1_100)


def _generate_event_store(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            **rng.event(AMOUNT_TEXTS, CODE_TEXTS, DATE_TEXTS),
            "event_ts": rng.maybe(TIME_TEXTS),
        }
        for _ in range(170)
    ]
    rows_by_key = {(row["id_recebivel"], row["tipo_evento"]): row for row in rows}
    return [row for key, row in rows_by_key.items() if None not in key]


def _generate_lifecycle_docs(
    rng: _RandomDataGenerator, store_items: list[dict]
) -> list[dict]:
    def generate_entries(receivable_id: str, *fields: str):
        stored_ids = [
            item[fields[0]]
            for item in store_items
            if item["id_recebivel"] == receivable_id
        ]
        entries = [
            {
                **rng.event(AMOUNTS, CODES, DATE_TEXTS),
                fields[0]: rng.choice([*stored_ids, "o1"]),
            }
            for _ in range(rng.choice([0, 0, 1, 1, 4]))
        ]
        return rng.maybe(
            [[rng.maybe([{name: entry[name] for name in fields}]) for entry in entries]]
        )

    epoch_seconds = int(at(15).timestamp())
    count_columns = (
        "quantidade_eventos",
        "quantidade_cancelamentos",
        "quantidade_negociacoes",
    )
    return [
        {
            **rng.event(AMOUNTS, CODES, DATE_TEXTS),
            "id_recebivel": receivable_id,
            "cancelamentos": generate_entries(
                receivable_id,
                "id_cancelamento",
                "data_cancelamento",
                "valor_cancelado",
                "motivo",
            ),
            "negociacoes": generate_entries(
                receivable_id, "id_negociacao", "data_negociacao", "valor_negociado"
            ),
            "valor_disponivel": rng.maybe([*AMOUNTS, -1e-13, -0.5, -100.0]),
            **{
                name: rng.maybe(AMOUNTS)
                for name in ("valor_total_cancelado", "valor_total_negociado")
            },
            **{name: rng.maybe([0, 1, 1, 2]) for name in count_columns},
            **{
                name: rng.maybe([0, -5, epoch_seconds, epoch_seconds * 1000])
                for name in ("window_start", "window_end")
            },
            "ultima_atualizacao": rng.maybe(TIME_TEXTS),
        }
        for receivable_id in ["pooled", *rng.sample(sorted(set(IDS) - {"pooled"}), 45)]
    ]


def _generate_allocation_requests(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": at(rng.randrange(30)),
            "id_recebivel": rng.maybe(IDS),
            "tipo_evento": rng.maybe(TYPES[1:3] * 12 + TYPES),
            "valor_solicitado": rng.maybe([*AMOUNTS, 0.005, 1.005, 2.675]),
        }
        for request_id in rng.sample(range(2_000), 350)
    ]
    return rng.sample(rows * 2, 450)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = _RandomDataGenerator(seed)
    store_items = _generate_event_store(rng)
    naive_timestamps = [datetime(2024, 3, 10, 2, minute) for minute in (0, 4, 5, 30)]
    return write_tables(
        folder,
        topic_records=_generate_topic_records(rng),
        receivable_events=_generate_receivable_events(rng),
        event_store=store_items,
        lifecycle_docs=_generate_lifecycle_docs(rng, store_items),
        allocation_requests=_generate_allocation_requests(rng),
        lookup_requests=[
            {
                "lookup_id": lookup_id,
                "id_recebivel": rng.maybe([*IDS, "absent"]),
                "codigo_cliente": rng.maybe(["c1", "c3", "", "absent"], 0.7),
            }
            for lookup_id in range(70)
        ],
        events=[
            {
                "event_id": rng.randrange(90),
                "ts": rng.maybe(naive_timestamps),
                "props": rng.maybe(PROPS),
            }
            for _ in range(150)
        ],
    )
