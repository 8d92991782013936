"""Builders for small test rows and tables."""

import json
import re
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lastro.config import JobConfig
from lastro.schema import TABLE_SCHEMAS
from lastro.sources.feeds import Feed, landing_feed

START_TIME = datetime(2025, 7, 1, tzinfo=UTC)

_GENERIC_EVENTS_SCHEMA = pa.schema(
    {"event_id": pa.int64(), "ts": pa.timestamp("us"), "props": pa.string()}
)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


@cache
def arrow_schema(name: str) -> pa.Schema:
    if name == "events":
        return _GENERIC_EVENTS_SCHEMA
    schema_ddl = re.sub(
        r"array<struct<(.*?)>>", r"struct(\1)[]", TABLE_SCHEMAS[name], flags=re.DOTALL
    )
    connection = duckdb.connect()
    connection.sql(
        f"create table layout ({schema_ddl.replace(':', '').replace(' timestamp', ' timestamptz')})"
    )
    return pa.table(connection.table("layout")).schema


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(name)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in (*TABLE_SCHEMAS, "events"):
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


class LandingFolder:
    """A landing folder that tests populate one Parquet file at a time."""

    def __init__(self, folder: Path, name: str):
        self.path = str(folder)
        self._name = name
        self._drops = 0

    def config(self, name: str, out_dir: str, **overrides) -> JobConfig:
        """Return a bundled configuration that reads this folder and writes under ``out_dir``."""
        return JobConfig.bundled(name).replaying(
            "", out_dir, source_format="folder", source=self.path, **overrides
        )

    def drop(self, rows: list[dict]) -> None:
        self._drops += 1
        write_rows(Path(self.path, f"{self._drops}.parquet"), self._name, rows)

    def feed(self, spark, rows: list[dict]) -> Feed:
        """Write ``rows`` to a new file and open the folder as a feed, as a restarted job would."""
        self.drop(rows)
        return landing_feed(spark, self.path, TABLE_SCHEMAS.get(self._name))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema(name)))


def records(*payloads, first_offset: int = 0) -> list[dict]:
    """Build topic records one second apart from strings, dicts or ``(seconds, payload)`` tuples."""
    rows = []
    for offset, payload in enumerate(payloads, first_offset):
        seconds, payload = payload if isinstance(payload, tuple) else (offset, payload)
        rows.append(
            {
                "payload": (
                    json.dumps(payload) if isinstance(payload, dict) else payload
                ),
                "topic": "recebiveis-agendados",
                "partition_no": 0,
                "record_offset": offset,
                "received_at": at(seconds),
            }
        )
    return rows


def archive(*events: dict) -> list[dict]:
    """Build archived events with ids starting at 1 and timestamps one second apart, unless overridden."""
    return [
        {
            "event_id": event_id,
            "received_at": at(event_id),
            "event_time": at(event_id),
            **event,
        }
        for event_id, event in enumerate(events, 1)
    ]


def scheduled(receivable_id: str, amount, **extra_fields) -> dict:
    return {
        "id_recebivel": receivable_id,
        "tipo_evento": "agendado",
        "valor_original": amount,
        **extra_fields,
    }


def cancelled(
    receivable_id: str, cancellation_id: str | None, amount, **extra_fields
) -> dict:
    operation_fields = {"id_cancelamento": cancellation_id, "valor_cancelado": amount}
    return {
        "id_recebivel": receivable_id,
        "tipo_evento": "cancelado",
        **operation_fields,
        **extra_fields,
    }


def negotiated(
    receivable_id: str, negotiation_id: str | None, amount, **extra_fields
) -> dict:
    operation_fields = {"id_negociacao": negotiation_id, "valor_negociado": amount}
    return {
        "id_recebivel": receivable_id,
        "tipo_evento": "negociado",
        **operation_fields,
        **extra_fields,
    }
