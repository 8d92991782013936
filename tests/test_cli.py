import json
import re
from dataclasses import asdict

import pytest

from lastro.cli import MONITORING_JOBS, main
from lastro.config import JobConfig
from lastro.streaming.lifecycle import LifecycleJob
from tests.builders import (
    LandingFolder,
    archive,
    cancelled,
    create_df,
    records,
    scheduled,
    write_tables,
)
from tests.compare import read_saved_json


@pytest.fixture
def inbox(tmp_path):
    inbox = LandingFolder(tmp_path / "inbox", "topic_records")
    inbox.drop(
        records(
            *[
                scheduled(receivable_id, 100.0, timestamp="2025-07-01T00:00:00Z")
                for receivable_id in "ab"
            ],
            "made-up junk"
        )
    )
    return inbox


@pytest.fixture
def config(spark, inbox, tmp_path, out_dir):
    path = tmp_path / "job.json"
    path.write_text(json.dumps(asdict(inbox.config("lifecycle", out_dir))))
    return str(path)


def test_validation_exits_with_1_when_a_document_fails(config, inbox, out_dir, capsys):
    assert main(["ingest-and-validate", "--config", config]) == 0
    assert "checked 2, passed 2, failed 0" in capsys.readouterr().out

    # This event falls in a later window, so the document's event count is 1 while the store has 2 events.
    inbox.drop(records(cancelled("a", "c1", 30.0), first_offset=60))
    assert main(["ingest-and-validate", "--config", config]) == 1
    assert main(["validate", "--config", config]) == 1
    assert "checked 2, passed 1, failed 1" in capsys.readouterr().out
    assert main(["validate", "--config", config, "--ids", "b", "b"]) == 0
    assert main(["validate", "--config", config, "--ids", "absent"]) == 1
    assert read_saved_json(out_dir, "reports/validation_*/*.json")[-1]["errors"] == [
        "no_document"
    ]


def test_validate_samples_a_data_directory(spark, sample_dir, out_dir, capsys):
    assert (
        main(["validate", "--data", sample_dir, "--sample", "50", "--reports", out_dir])
        == 1
    )
    assert "checked 50," in capsys.readouterr().out


@pytest.mark.parametrize("job", ["lifecycle", "generic"])
def test_report_and_validate_before_and_after_ingestion(config, job, capsys):
    assert main(["report", "--config", config, "--job", job]) == 0
    assert "The index is empty." in capsys.readouterr().out
    for command in ("ingest", "validate", "report"):
        assert main([command, "--config", config, "--job", job]) == 0
    stdout = capsys.readouterr().out
    assert (
        re.search(r"total_disponivel +200\.00\n", stdout)
        and "place=2  id_recebivel=b" in stdout
    )


@pytest.mark.parametrize("job", ["lifecycle", "generic"])
def test_export_writes_a_valid_data_directory(config, job, tmp_path, capsys):
    data_dir = str(tmp_path / "exported")
    assert main(["ingest", "--config", config, "--job", job]) == 0
    assert main(["export", "--config", config, "--job", job, "--data", data_dir]) == 0
    assert main(["validate", "--data", data_dir]) == 0
    assert "checked 2, passed 2" in capsys.readouterr().out


def test_ingestion_resumes_after_backfill_and_repair(
    spark, config, inbox, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="no store"):
        main(["repair", "--config", config])
    main(["ingest", "--config", config])
    backfill_dir = write_tables(
        tmp_path, receivable_events=archive(scheduled("a", 5.0), scheduled("old", 50.0))
    )
    main(["backfill", "--config", config, "--data", backfill_dir])

    inconsistent_docs = [
        {"id_recebivel": receivable_id, "valor_disponivel": 1.0}
        for receivable_id in ("b", "unbacked")
    ]
    LifecycleJob(spark, JobConfig.load(config)).index.upsert(
        create_df(spark, "lifecycle_docs", inconsistent_docs)
    )
    main(["repair", "--config", config])
    assert '{"delete": 1, "replace": 1}' in capsys.readouterr().out

    inbox.drop(records(cancelled("old", "c1", 20.0), first_offset=9))
    main(["ingest", "--config", config])
    documents_df = LifecycleJob(spark, JobConfig.load(config)).documents()
    assert dict(documents_df.select("id_recebivel", "valor_disponivel").collect()) == {
        "a": 100,
        "b": 100,
        "old": 30,
    }


def test_measure_prints_metrics(config, capsys):
    assert main(["measure", "--config", config]) == 0
    assert re.search(
        r"records_read +3\nrecords_rejected +1\ndocuments_created +2\n",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("name", MONITORING_JOBS)
def test_watch_runs_on_the_configured_source(config, tmp_path, name, capsys):
    assert (
        main(["watch", name, "--config", config, "--out", str(tmp_path / "watch")]) == 0
    )
    assert capsys.readouterr().out.count("\n|") >= 2


def test_run_passes_parameters_and_saves_the_result(spark, small_dir, out_dir):
    assert (
        main(
            [
                "run",
                "newest_documents",
                "--data",
                small_dir,
                "--set",
                "size=3",
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(out_dir).count() == 3


def test_invalid_arguments_fail_fast(small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no parameter sise"):
        main(["run", "newest_documents", "--data", small_dir, "--set", "sise=3"])
    with pytest.raises(SystemExit):
        main(["ingest", "--config", str(tmp_path / "absent.json")])
    assert "absent.json" in capsys.readouterr().err


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert re.search(
        r"^store_upsert +Merge the topic records", capsys.readouterr().out, re.MULTILINE
    )
