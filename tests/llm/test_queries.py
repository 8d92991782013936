"""End-to-end job tests: comparison with reference SQL where possible, plus edge-case and empty tables."""

import pytest

from lastro.catalog import load_reference_sql
from lastro.llm import queries
from tests.builders import read_rows
from tests.compare import assert_same_rows, collect_rows, query_duckdb

JOBS_WITH_EXPECTED_SQL = [
    queries.contamination_report,
    queries.repeat_removal_report,
    queries.rule_verdicts,
    queries.language_model_scores,
]
CLASSIFIER_THRESHOLDS = {
    queries.toxicity_scores: queries.TOXICITY_THRESHOLD,
    queries.quality_scores: queries.QUALITY_THRESHOLD,
}
OTHER_JOBS = [
    queries.document_classes,
    queries.packed_documents,
    queries.document_token_counts,
    queries.archived_pages,
]


def assert_expected_columns_match(spark, job, data_dir):
    expected = query_duckdb(data_dir, load_reference_sql(job))
    assert_same_rows(collect_rows(job(spark, data_dir).select(*expected[0])), expected)


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
def test_matches_reference_sql_on_sample_tables(spark, sample_dir, job):
    assert_expected_columns_match(spark, job, sample_dir)


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
def test_matches_reference_sql_on_edge_case_tables(
    spark, odd_corpus, as_if_large, small_blocks, job
):
    assert_expected_columns_match(spark, job, odd_corpus)


@pytest.mark.parametrize("job", CLASSIFIER_THRESHOLDS)
def test_classifiers_score_all_edge_case_rows(spark, odd_corpus, job):
    rows = collect_rows(job(spark, odd_corpus))
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(row["doc_id"]) for row in read_rows(odd_corpus, "documents")
    )
    assert all(
        0 <= row["score"] <= 1
        and row["predicted"] == (row["score"] >= CLASSIFIER_THRESHOLDS[job])
        for row in rows
    )
    assert all(row["score"] == 0 for row in rows if row["doc_id"] in (1, 2, 3))
    assert all(row["held_out"] for row in rows if row["doc_id"] is None)


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_EXPECTED_SQL, *CLASSIFIER_THRESHOLDS, *OTHER_JOBS]
)
def test_returns_no_rows_on_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
