"""Results must be recomputable from the input data and shared storage alone."""

from collections import Counter

import pytest

from lastro.llm import queries


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_classes,
        queries.packed_documents,
        queries.contamination_report,
        queries.language_model_scores,
        queries.repeat_removal_report,
        queries.archived_pages,
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, odd_corpus, as_if_large, query
):
    result_df = query(spark, odd_corpus)
    expected = Counter(result_df.collect())
    simulate_executor_loss(spark)
    assert expected and Counter(result_df.collect()) == expected
