from dataclasses import replace
from types import SimpleNamespace

import pytest

from lastro.config import JobConfig, minutes_to_seconds
from lastro.schema import TOPICS
from lastro.session import shared_folder
from lastro.sinks.connectors import to_kafka_rows
from lastro.sources.feeds import (
    from_kafka_rows,
    build_kafka_options,
    replay_table_in_order,
)
from lastro.streaming.runner import run_stream, upsert_stream
from tests.builders import LandingFolder, create_df, read_rows, records, write_tables
from tests.compare import collect_rows


def test_kafka_rows_round_trip_through_topic_records(spark):
    kafka_df = spark.sql(
        """select binary('r1') as key, binary('{"motivo":"ação"}') as value, 't' as topic, 2 as partition,
                  9L as offset, timestamp_seconds(5) as timestamp, 0 as timestampType"""
    )
    records_df = from_kafka_rows(kafka_df)
    assert records_df.dtypes == create_df(spark, "topic_records", []).dtypes
    assert collect_rows(to_kafka_rows(records_df)) == [
        {"topic": "t", "key": "r1", "value": '{"motivo":"ação"}'}
    ]


def test_kafka_options_subscribe_to_all_topics():
    options = build_kafka_options("broker:9092", TOPICS, {"startingOffsets": "latest"})
    assert options["subscribe"].split(",") == list(TOPICS)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )


def test_ordered_replay_delivers_all_rows_in_ascending_batches(
    spark, awkward_dir, out_dir
):
    feed = replay_table_in_order(
        spark, awkward_dir, "receivable_events", "event_id", out_dir, min_batches=5
    )
    batches = []
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def collect_event_ids(batch_df, _label):
        batches.append(sorted(row.event_id for row in batch_df.collect()))

    run_stream(
        feed, feed.rows.select("event_id"), collect_event_ids, f"{out_dir}/checkpoint"
    )
    assert len(batches) == 5
    assert sum(batches, []) == sorted(
        row["event_id"] for row in read_rows(awkward_dir, "receivable_events")
    )
    assert (
        spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        and not spark.streams.active
    )


@pytest.mark.parametrize(("source_format", "partitions"), [("table", 1), ("folder", 8)])
def test_state_partitions_are_reduced_only_for_bounded_source(
    spark, tmp_path, out_dir, source_format, partitions
):
    inbox = LandingFolder(tmp_path / "inbox", "topic_records")
    inbox.drop(records("a"))
    feed = replace(
        inbox.config("lifecycle", out_dir), source_format=source_format
    ).open_feed(spark)
    _, run = upsert_stream(
        feed, feed.rows.groupBy("topic").count(), ["topic"], out_dir, "counts"
    )
    assert run.last_progress[0].stateOperators[0].numShufflePartitions == partitions


def test_parquet_source_reads_only_configured_topics(spark, tmp_path, out_dir):
    rows = [
        {**row, "topic": topic}
        for row, topic in zip(records("a", "b"), [TOPICS[1], "other"])
    ]
    data_dir = write_tables(tmp_path, topic_records=rows)
    config = JobConfig.bundled("lifecycle").replaying(data_dir, out_dir, topics=TOPICS)
    feed = config.open_feed(spark)
    run = run_stream(
        feed,
        feed.rows,
        lambda batch_df, _label: {"rows": batch_df.count()},
        config.checkpoint,
    )
    assert run.totals == {"rows": 1}


@pytest.mark.parametrize(
    ("minutes", "seconds"), [(0.25, 15), (0.26, 15), (2.05, 123), (5, 300)]
)
def test_window_sizes_are_truncated_to_whole_seconds(minutes, seconds):
    assert minutes_to_seconds(minutes) == seconds


@pytest.mark.parametrize(
    "fault",
    [
        {"window_minutes": 0.01},
        {"source_format": "csv"},
        {"topics": []},
        {"added_fields": {"a": "date"}},
    ],
)
def test_invalid_config_is_rejected(fault):
    with pytest.raises(ValueError):
        replace(JobConfig.bundled("lifecycle"), **fault)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
