"""The data model: event types, event fields and the layouts of the tables.

Column names are the Portuguese ones used on the wire. A payment (``id_pagamento``) of a client
(``codigo_cliente``) is split into receivables (``id_recebivel``). A receivable is scheduled and
may then be cancelled or negotiated, in part and repeatedly; those two are its *operations*.
"""

from dataclasses import dataclass

RECEIVABLE_ID = "id_recebivel"
PAYMENT_ID = "id_pagamento"
CLIENT_CODE = "codigo_cliente"
PRODUCT_CODE = "codigo_produto"
EVENT_TYPE = "tipo_evento"
ORIGINAL_AMOUNT = "valor_original"
AVAILABLE_BALANCE = "valor_disponivel"
DUE_DATE = "data_vencimento"


@dataclass(frozen=True)
class EventType:
    """An event type with its topic and the names of the fields that it must carry."""

    name: str
    topic: str
    amount: str
    date: str
    identifier: str


@dataclass(frozen=True)
class OperationType(EventType):
    """An event type that draws on the balance, with its fields in the life-cycle document."""

    entries: str
    total: str
    count: str
    remarks: tuple[str, ...] = ()

    @property
    def entry_fields(self) -> tuple[str, ...]:
        return (self.identifier, self.date, self.amount, *self.remarks)


SCHEDULING = EventType(
    name="agendado",
    topic="recebiveis-agendados",
    amount=ORIGINAL_AMOUNT,
    date=DUE_DATE,
    identifier=PAYMENT_ID,
)
CANCELLATION = OperationType(
    name="cancelado",
    topic="recebiveis-cancelados",
    amount="valor_cancelado",
    date="data_cancelamento",
    identifier="id_cancelamento",
    entries="cancelamentos",
    total="valor_total_cancelado",
    count="quantidade_cancelamentos",
    remarks=("motivo",),
)
NEGOTIATION = OperationType(
    name="negociado",
    topic="recebiveis-negociados",
    amount="valor_negociado",
    date="data_negociacao",
    identifier="id_negociacao",
    entries="negociacoes",
    total="valor_total_negociado",
    count="quantidade_negociacoes",
)
OPERATIONS = (CANCELLATION, NEGOTIATION)
EVENT_TYPES = (SCHEDULING, *OPERATIONS)
TOPICS = tuple(kind.topic for kind in EVENT_TYPES)
UNKNOWN_TYPE = "unknown"

CODE_FIELDS = (PRODUCT_CODE, "codigo_produto_parceiro", "modalidade")
AMOUNT_FIELDS = tuple(kind.amount for kind in EVENT_TYPES)

# The fixed event schema: JSON member and its type. As a column, ``timestamp`` is ``event_ts``.
EVENT_FIELDS = {
    RECEIVABLE_ID: "string",
    PAYMENT_ID: "string",
    EVENT_TYPE: "string",
    "timestamp": "string",
    PRODUCT_CODE: "int",
    "codigo_produto_parceiro": "int",
    "modalidade": "int",
    ORIGINAL_AMOUNT: "double",
    DUE_DATE: "string",
    "id_cancelamento": "string",
    "data_cancelamento": "string",
    "valor_cancelado": "double",
    "motivo": "string",
    "id_negociacao": "string",
    "data_negociacao": "string",
    "valor_negociado": "double",
}

# A record's place in its topic, and the total order in which records count as having arrived.
POSITION_FIELDS = ("topic", "partition_no", "record_offset")
ARRIVAL_ORDER = ("received_at", *POSITION_FIELDS)

WINDOW_SECONDS = 15
WINDOW_BOUNDS = ("window_start", "window_end")

# What a document takes from its receivable's scheduling, and what it derives from the operations.
BASE_FIELDS = (PAYMENT_ID, *CODE_FIELDS, ORIGINAL_AMOUNT, DUE_DATE)
BALANCE_FIELDS = (AVAILABLE_BALANCE, CANCELLATION.total, NEGOTIATION.total)
COUNT_FIELDS = (CANCELLATION.count, NEGOTIATION.count)
DOCUMENT_FIELDS = (
    RECEIVABLE_ID,
    *BASE_FIELDS,
    CANCELLATION.entries,
    NEGOTIATION.entries,
    *BALANCE_FIELDS,
    "quantidade_eventos",
    *COUNT_FIELDS,
)

TABLE_SCHEMAS = {
    "topic_records": """
        record_key string, payload string, topic string, partition_no int, record_offset bigint,
        received_at timestamp""",
    "receivable_events": """
        event_id bigint, received_at timestamp, id_recebivel string, id_pagamento string,
        codigo_cliente string, tipo_evento string, event_time timestamp, codigo_produto int,
        codigo_produto_parceiro int, modalidade int, valor_original double, data_vencimento date,
        id_cancelamento string, data_cancelamento date, valor_cancelado double, motivo string,
        id_negociacao string, data_negociacao date, valor_negociado double""",
    "event_store": """
        id_recebivel string, tipo_evento string, id_pagamento string, codigo_cliente string,
        event_ts string, codigo_produto string, codigo_produto_parceiro string, modalidade string,
        valor_original string, data_vencimento string, id_cancelamento string,
        data_cancelamento string, valor_cancelado string, motivo string, id_negociacao string,
        data_negociacao string, valor_negociado string""",
    "lifecycle_docs": """
        id_recebivel string, id_pagamento string, codigo_produto int, codigo_produto_parceiro int,
        modalidade int, valor_original double, data_vencimento string,
        cancelamentos array<struct<id_cancelamento: string, data_cancelamento: string,
                                   valor_cancelado: double, motivo: string>>,
        negociacoes array<struct<id_negociacao: string, data_negociacao: string,
                                 valor_negociado: double>>,
        valor_disponivel double, valor_total_cancelado double, valor_total_negociado double,
        quantidade_eventos int, quantidade_cancelamentos int, quantidade_negociacoes int,
        event_ts string, window_start bigint, window_end bigint, ultima_atualizacao string""",
    "allocation_requests": """
        request_id bigint, requested_at timestamp, id_recebivel string, tipo_evento string,
        valor_solicitado double""",
    "lookup_requests": "lookup_id bigint, id_recebivel string, codigo_cliente string",
}
