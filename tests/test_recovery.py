"""Test that streaming jobs produce correct tables regardless of batch boundaries and failure points."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lastro.catalog import load_reference_sql, jobs
from lastro.schema import TABLE_SCHEMAS
from lastro.sinks.tables import Table
from tests.builders import read_rows, write_rows
from tests.compare import assert_matches_sql

JOBS = jobs()
RESUMABLE_JOBS = sorted(
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("lastro.streaming") and load_reference_sql(job)
)
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def dealt_dir(awkward_dir, tmp_path_factory):
    """Split the edge-case tables round-robin into files so that duplicates and corrections span batches."""
    data_dir = tmp_path_factory.mktemp("dealt")
    for name in (*TABLE_SCHEMAS, "events"):
        rows = read_rows(awkward_dir, name)
        for part in range(NUM_BATCHES):
            write_rows(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                rows[part::NUM_BATCHES],
            )
    return str(data_dir)


@pytest.fixture
def small_batches(file_by_file, monkeypatch):
    monkeypatch.setattr(
        "lastro.sources.feeds._slice_count", lambda _spark, _size: NUM_BATCHES
    )


@pytest.fixture
def failing_second_batch(monkeypatch):
    """Inject one failure after each write in the second batch has been committed."""
    original_write = Table._write

    def failing_write(table, rows, first, last, label="", buckets=1):
        written = original_write(table, rows, first, last, label, buckets)
        if label.endswith("_1") or (not label and last == 2):
            raise OSError("made-up failure after a write")
        return written

    monkeypatch.setattr(Table, "_write", failing_write)


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_recovers_after_each_write(
    spark, dealt_dir, out_dir, as_if_large, small_batches, failing_second_batch, name
):
    for failures in itertools.count():
        try:
            result_df = JOBS[name](spark, dealt_dir, out_dir)
            break
        except StreamingQueryException as error:
            assert "made-up failure" in str(error) and failures < 3
    assert failures > 0
    assert (
        len(list(Path(out_dir, "checkpoint", "commits").glob("[0-9]*")))
        >= NUM_BATCHES - 1
    )
    assert_matches_sql(result_df, JOBS[name], dealt_dir)
