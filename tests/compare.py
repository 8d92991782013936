"""Helpers for comparing Spark results with DuckDB results or with each other."""

import contextlib
import io
import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from lastro.catalog import load_reference_sql


def _normalize_value(value, name: str = ""):
    if isinstance(value, dict):
        return {key: _normalize_value(item, key) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if name == "json_value" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def collect_rows(df) -> list[dict]:
    return _normalize_value(df.toArrow().to_pylist())


def collect_by_key(df, *key_cols: str) -> dict:
    """Collect a DataFrame into a dict of rows indexed by the key columns. Keys must be unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.sql("set timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return _normalize_value(pa.table(connection.sql(sql)).to_pylist())


def _alike(left, right) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, dict):
        return list(left) == list(right) and all(
            _alike(left[key], right[key]) for key in left
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(map(_alike, left, right))
    if isinstance(left, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def _sort_key(row: dict):
    scalars = [value for value in row.values() if not isinstance(value, list | dict)]
    non_floats = [repr(value) for value in scalars if not isinstance(value, float)]
    return (
        non_floats,
        [round(value, 6) for value in scalars if isinstance(value, float)],
        repr(row),
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _alike(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, job, data_dir: str) -> None:
    """Assert that a result matches the job's reference SQL, ignoring columns that depend on wall-clock time."""
    timing_cols = {
        "lifecycle_stream_job": ["ultima_atualizacao"],
        "stream_arrival_windows": ["processing_time"],
        "stream_run_report_job": [
            "duration_seconds",
            "events_per_second",
            "documents_per_second",
        ],
    }
    assert_same_rows(
        collect_rows(result_df.drop(*timing_cols.get(job.__name__, []))),
        query_duckdb(data_dir, load_reference_sql(job)),
    )


def read_saved_json(directory: str, pattern: str) -> list[dict]:
    """Read records from the JSON Lines files matching a glob pattern, oldest file first."""
    paths = sorted(
        Path(directory).glob(pattern), key=lambda path: path.stat().st_mtime_ns
    )
    return [
        json.loads(line)
        for path in paths
        for line in path.read_text().split("\n")
        if line
    ]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_io_bytes(spark, log_dir: Path, action) -> tuple[int, int]:
    """Run an action and return its input bytes and shuffle write bytes, read from a dedicated event log."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    task_metrics = [
        event["Task Metrics"]
        for event in read_saved_json(log_dir, "log")
        if "Task Metrics" in event
    ]
    bytes_read = sum(metrics["Input Metrics"]["Bytes Read"] for metrics in task_metrics)
    return bytes_read, sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
