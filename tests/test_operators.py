"""Test the shared operators against naive implementations, and their handling of a hot key with half the rows."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lastro.operators.components import connected_components
from lastro.operators.joins import join_lookup, salted_join
from lastro.operators.latest import get_latest_per_key
from lastro.operators.running import with_running_aggregates
from lastro.session import settings_applied
from tests.compare import assert_same_rows, get_query_plan, collect_rows

NUM_ROWS = 4_000


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "case when id % 2 = 0 then 'hot' when id % 31 > 0 then concat('k', id % 400) end as key",
        "if(id % 3 = 0, null, id % 2) as time",
        "if(id % 7 = 0 or id < 2000, null, hash(id) % 100) as value",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(200).selectExpr(
        "if(id = 0, 'hot', concat('k', id)) as key", "id as detail"
    )


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per_key", "whole_table"])
def test_running_aggregates_match_window_functions(skewed, as_if_large, keys):
    order_by = [F.col("time").isNull(), "time", "id"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = skewed.withColumns(
        {"sum": F.sum("value").over(window), "max": F.max("value").over(window)}
    )
    expected = expected.withColumn(
        "before", F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    actual = with_running_aggregates(
        skewed,
        keys,
        order_by,
        *({name: F.col("value")} for name in ("sum", "max", "before")),
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_running_aggregates_distribute_hot_key_with_tied_timestamps(
    spark, skewed, as_if_large
):
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_max_partition_size(
                with_running_aggregates(
                    skewed, ["key"], ["time", "id"], sums={"n": F.lit(1)}
                )
            )
            < NUM_ROWS / 4
        )


def test_running_aggregates_shuffle_input_once(skewed, as_if_large):
    plan = get_query_plan(
        with_running_aggregates(skewed, ["key"], ["id"], sums={"n": F.lit(1)})
    )
    shuffled_columns = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert sum("value" in columns for columns in shuffled_columns) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = salted_join(skewed, lookup, "key", ["id"], how, rows_per_salt=50)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup, "key", how))
    )


def test_salted_join_distributes_hot_key(skewed, lookup, as_if_large):
    assert get_max_partition_size(skewed.join(lookup, "key", "left")) >= NUM_ROWS / 2
    assert (
        get_max_partition_size(
            salted_join(skewed, lookup, "key", ["id"], "left", rows_per_salt=20)
        )
        < NUM_ROWS / 3
    )


@pytest.mark.parametrize(("threshold", "shuffles"), [("1MB", False), ("1k", True)])
def test_join_lookup_broadcasts_only_below_size_threshold(
    spark, skewed, lookup, threshold, shuffles
):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "SortMergeJoin"
            in get_query_plan(join_lookup(skewed, lookup, "key", ["id"]))
        ) == shuffles


@pytest.mark.parametrize(
    "columns",
    [["value"], ["value", "string(id) as text"]],
    ids=["fixed_width", "with_text"],
)
def test_get_latest_per_key_returns_entire_latest_row(skewed, columns):
    df = skewed.selectExpr("key", "id", *columns)
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_same_rows(
        collect_rows(get_latest_per_key(df, ["key"], ["id"])),
        collect_rows(ranked_df.filter("rank = 1").drop("rank")),
    )


@pytest.mark.parametrize("edges_per_task", [20, 10_000], ids=["contracted", "at_once"])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)] + [
        ("hub", f"spoke{n}") for n in range(200)
    ]
    edges += [
        (f"t{rng.randrange(300)}", f"t{rng.randrange(300)}") for _ in range(170)
    ] + [("self", "self")]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges * 2])
    )
    actual = defaultdict(list)
    for node, component in connected_components(edges_df, edges_per_task).collect():
        actual[component].append(node)
    expected = {nodes for nodes in component_by_node.values() if len(nodes) > 1}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
