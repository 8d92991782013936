"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from lastro.catalog import jobs
from lastro.operators.decode import decode_valid_events, add_keys_from_json_paths
from lastro.plans.documents import overdrawn_documents
from lastro.plans.history_audits import store_overwrite_loss
from lastro.sources.tables import read_table
from tests.compare import get_query_plan

BATCH_JOBS = {
    name: job
    for name, job in jobs().items()
    if job.__module__.startswith("lastro.plans")
}
READ_ONLY_JOBS = sorted(
    name for name, job in BATCH_JOBS.items() if "out_dir" not in job.__annotations__
)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_joins_or_python_udfs(spark, small_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_query_plan(BATCH_JOBS[name](spark, small_dir)),
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert re.search(
        r"PushedFilters: .*LessThan\(valor_disponivel",
        get_query_plan(overdrawn_documents(spark, small_dir)),
    )
    assert re.search(
        r"PushedFilters: .*In\(tipo_evento",
        get_query_plan(store_overwrite_loss(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_hot_keys",
        "consistency_summary",
        "document_balance_check",
        "document_item_diff",
        "index_mapping_check",
        "store_overwrite_loss",
        "topic_offset_gaps",
    ],
)
def test_unused_text_columns_are_pruned(spark, small_dir, name):
    assert not re.search(
        "ReadSchema: .*(payload|motivo)",
        get_query_plan(BATCH_JOBS[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("document_balance_check", 0),
        ("index_mapping_check", 0),
        ("reason_word_search", 0),
        ("document_item_diff", 2),
        ("events_without_document", 2),
        ("stale_documents", 2),
        ("store_overwrite_loss", 2),
    ],
)
def test_no_unnecessary_shuffles(spark, small_dir, as_if_large, name, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_query_plan(BATCH_JOBS[name](spark, small_dir)),
                re.MULTILINE,
            )
        )
        == shuffles
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_query_plan(store_overwrite_loss(spark, small_dir))
    assert "partial_max_by" in plan and "Window" not in plan and "Sort" not in plan


def test_filters_do_not_reparse_payloads(spark, small_dir):
    records_df = read_table(spark, small_dir, "topic_records")
    for df in (
        decode_valid_events(records_df),
        add_keys_from_json_paths(records_df, "$.a", "$.b").filter("sort_key = 'x'"),
    ):
        assert not re.search("Condition : .*(from_json|parseJson)", get_query_plan(df))
