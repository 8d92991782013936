from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lastro import files
from lastro.sinks.tables import KeyedTable, Table
from tests.compare import get_query_plan


def pairs(spark, keys: range, value: int):
    return spark.range(keys.start, keys.stop, 1, 1).select(
        F.col("id").alias("key"), F.lit(value).alias("value")
    )


def test_append_with_duplicate_label_skips_write_and_returns_original_rows(
    spark, out_dir
):
    Table(spark, out_dir).append(pairs(spark, range(2), 1), "batch-0")
    reopened = Table(spark, out_dir)
    assert dict(reopened.append(pairs(spark, range(5), 2), "batch-0").collect()) == {
        0: 1,
        1: 1,
    }
    assert reopened.read().count() == 2


def test_failed_write_is_not_committed_and_can_be_retried(spark, out_dir):
    table = Table(spark, out_dir)
    table.append(pairs(spark, range(2), 1))
    failing_df = pairs(spark, range(9), 2).filter(
        F.assert_true(F.col("key") < 5, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df, "batch-1")
    reopened = Table(spark, out_dir)
    assert reopened.read().count() == 2
    reopened.append(pairs(spark, range(9), 2), "batch-1")
    assert reopened.read().count() == 11


def test_concurrent_writers_are_detected(spark, out_dir):
    for writer in [Table(spark, out_dir), Table(spark, out_dir)]:
        writer.append(pairs(spark, range(1), 1))
    with pytest.raises(RuntimeError, match="two writers"):
        Table(spark, out_dir)


def test_reading_unwritten_table_requires_schema(spark, out_dir):
    assert KeyedTable(spark, out_dir, ["key"], "key bigint").read().columns == ["key"]
    with pytest.raises(FileNotFoundError):
        Table(spark, out_dir).read()


def test_replace_supersedes_previous_rows_without_deleting_files(spark, out_dir):
    table = Table(spark, out_dir)
    previous_df = table.append(pairs(spark, range(3), 1))
    table.replace(pairs(spark, range(1), 2))
    assert dict(Table(spark, out_dir).read().collect()) == {0: 2}
    assert previous_df.count() == 3 and len(table.superseded()) == 1


def test_upserts_persist_after_compaction_and_loss_of_superseded_dirs(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["key"])
    table.most_parts = 3
    table.seed(pairs(spark, range(20), 0))
    expected_changes = {}
    for value in range(1, 7):
        table.upsert(pairs(spark, range(value, value + 3), value))
        expected_changes |= dict.fromkeys(range(value, value + 3), value)
    for superseded_dir in table.superseded():
        Path(superseded_dir, "_SUCCESS").unlink()

    reopened = KeyedTable(spark, out_dir, ["key"])
    reopened.seed(pairs(spark, range(99), 9))
    assert len(list(Path(out_dir).glob("*/_SUCCESS"))) <= 3
    assert sorted(reopened.read().collect()) == sorted(
        {**dict.fromkeys(range(20), 0), **expected_changes}.items()
    )
    assert dict(reopened.changes().collect()) == expected_changes


@pytest.mark.parametrize("crowded", [False, True])
def test_lookup_prunes_buckets(spark, out_dir, crowded):
    table = KeyedTable(spark, out_dir, ["key"])
    table.seed(pairs(spark, range(500), 0), size=16 * table.bucket_bytes)
    table.upsert(pairs(spark, range(1), 1))
    matched_df = KeyedTable(spark, out_dir, ["key"]).lookup(
        pairs(spark, range(-1, 2), 9), crowded
    )
    assert sorted(matched_df.collect()) == [(0, 1), (1, 0)]
    assert len(matched_df.inputFiles()) <= 4 < 16 < len(table.read().inputFiles())


def test_read_after_small_upsert_does_not_shuffle(spark, out_dir):
    def with_null_key(df):
        return df.withColumn("key", F.nullif("key", F.lit(0)))

    table = KeyedTable(spark, out_dir, ["key"])
    table.seed(with_null_key(pairs(spark, range(3), 0)))
    table.upsert(with_null_key(pairs(spark, range(2), 1)))
    assert "hashpartitioning" not in get_query_plan(table.read())
    assert table.read().orderBy("key").collect() == [(None, 1), (1, 1), (2, 0)]


def test_empty_bucketed_table_can_be_reopened(spark, out_dir):
    KeyedTable(spark, out_dir, ["key"], least_buckets=4).replace(
        pairs(spark, range(0), 0)
    )
    assert KeyedTable(spark, out_dir, ["key"]).read().columns == ["key", "value"]


def test_schema_retains_column_missing_from_later_write(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["key"])
    table.seed(pairs(spark, range(3), 0))
    table.upsert(pairs(spark, range(2), 1).withColumn("added", F.lit("x")))
    table.upsert(pairs(spark, range(1), 2))
    assert sorted(KeyedTable(spark, out_dir, ["key"]).read().collect()) == [
        (0, 2, None),
        (1, 1, "x"),
        (2, 0, None),
    ]


def test_directory_listing_handles_special_characters(spark, tmp_path):
    base_dir = tmp_path / "odd [1] {a,b} é*"
    assert (
        files.list_dir(spark, str(base_dir))
        == files.list_committed_dirs(spark, str(base_dir))
        == []
    )
    for name in ("done/_SUCCESS", "open/part"):
        files.write_text(spark, f"{base_dir}/{name}", "")
    assert files.list_dir(spark, str(base_dir)) == ["done", "open"]
    assert files.list_committed_dirs(spark, str(base_dir)) == ["done"]
