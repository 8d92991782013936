"""Compare sketch-based estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import fsum
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from lastro.plans.documents import document_sample, sample_documents
from lastro.plans.portfolio import (
    QUANTILES,
    approx_balance_quantiles,
    portfolio_report_job,
)
from lastro.plans.topic_audits import approx_hot_keys, find_hot_keys
from lastro.plans.trends import approx_daily_distinct, estimate_distinct_between
from lastro.sinks.tables import Table
from tests.builders import read_rows
from tests.compare import collect_by_key, collect_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def known(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def about(rows: list[dict], column: str):
    return pytest.approx(len(set(known(rows, column))), rel=0.05, abs=2)


def test_portfolio_report_metrics(spark, data_dir):
    documents = read_rows(data_dir, "lifecycle_docs")
    sum_columns = {
        "total_original": "valor_original",
        "total_disponivel": "valor_disponivel",
        "total_cancelado": "valor_total_cancelado",
        "total_negociado": "valor_total_negociado",
    }
    expected = {
        "document_count": len(documents),
        **{
            metric: round(fsum(known(documents, column)), 2)
            for metric, column in sum_columns.items()
        },
        "media_disponivel": pytest.approx(fmean(known(documents, "valor_disponivel"))),
        "media_eventos": pytest.approx(fmean(known(documents, "quantidade_eventos"))),
        "recebiveis_unicos": about(documents, "id_recebivel"),
        "pagamentos_unicos": about(documents, "id_pagamento"),
    }
    assert collect_rows(portfolio_report_job(spark, data_dir)) == [expected]


def test_approx_distinct_counts_by_day_week_and_date_range(spark, data_dir, out_dir):
    events_by_day = defaultdict(list)
    for row in read_rows(data_dir, "receivable_events"):
        if row["event_time"]:
            events_by_day[row["event_time"].date()].append(row)

    daily_estimates = collect_by_key(
        approx_daily_distinct(spark, data_dir, out_dir), "event_date"
    )
    assert daily_estimates.keys() == events_by_day.keys()
    for day, rows in events_by_day.items():
        week_rows = [
            row
            for days_ago in range(7)
            for row in events_by_day.get(day - timedelta(days_ago), [])
        ]
        expected = [
            about(window_rows, column)
            for window_rows in (rows, week_rows)
            for column in ("id_recebivel", "id_pagamento")
        ]
        assert list(daily_estimates[day].values()) == [day, len(rows), *expected]

    february_rows = [
        row for day, rows in events_by_day.items() if day.month == 2 for row in rows
    ]
    estimate_df = estimate_distinct_between(
        Table(spark, f"{out_dir}/summaries").read(), date(2025, 2, 1), date(2025, 2, 28)
    )
    assert tuple(estimate_df.first()) == (
        about(february_rows, "id_recebivel"),
        about(february_rows, "id_pagamento"),
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    balances_by_product = defaultdict(list)
    for row in read_rows(data_dir, "lifecycle_docs"):
        if row["valor_disponivel"] is not None:
            balances_by_product[row["codigo_produto"]].append(row["valor_disponivel"])

    quantiles_by_product = collect_by_key(
        approx_balance_quantiles(spark, data_dir), "codigo_produto"
    )
    assert quantiles_by_product.keys() == balances_by_product.keys()
    for product, row in quantiles_by_product.items():
        values = sorted(balances_by_product[product])
        assert (row["document_count"], row["minimum"], row["maximum"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_hot_key_estimates_are_within_error_bounds(spark, data_dir):
    keyed_records = [
        row
        for row in read_rows(data_dir, "topic_records")
        if row["record_key"] is not None
    ]
    key_counts = Counter((row["topic"], row["record_key"]) for row in keyed_records)
    topic_totals = Counter(known(keyed_records, "topic"))
    hot_keys = collect_by_key(approx_hot_keys(spark, data_dir), "topic", "record_key")
    assert (
        hot_keys.keys()
        >= {
            key
            for key, count in key_counts.items()
            if count >= 0.01 * topic_totals[key[0]]
        }
        != set()
    )
    for key, row in hot_keys.items():
        assert row["topic_total"] == topic_totals[key[0]]
        assert (
            abs(row["estimated_records"] - key_counts[key])
            <= 0.005 * row["topic_total"]
            <= key_counts[key]
        )


def test_hot_key_threshold_boundaries_with_high_cardinality(spark):
    key_expr = "case when id % 100 = 0 then 'one percent' when id % 201 = 1 then 'under half' else string(id) end"
    records_df = spark.range(400_000).selectExpr(
        "'t' as topic", f"{key_expr} as record_key"
    )
    assert [row.record_key for row in find_hot_keys(records_df).collect()] == [
        "one percent"
    ]


def test_sample_returns_unmodified_documents_with_item_counts(spark, data_dir):
    documents = {
        row["id_recebivel"]: row for row in read_rows(data_dir, "lifecycle_docs")
    }
    item_counts = Counter(known(read_rows(data_dir, "event_store"), "id_recebivel"))
    sample = collect_by_key(document_sample(spark, data_dir), "id_recebivel")
    assert len(sample) == min(50, len(documents))
    for receivable_id, row in sample.items():
        assert row.pop("store_events") == item_counts[receivable_id]
        assert row == {column: documents[receivable_id][column] for column in row}


def test_sampling_is_deterministic_and_uniform(spark):
    documents_df = spark.range(1000).select(
        F.format_string("%03d", "id").alias("id_recebivel")
    )

    def get_sampled_ids(df, seed: int) -> set[str]:
        return {row.id_recebivel for row in sample_documents(df, 100, seed).collect()}

    sampled_ids = get_sampled_ids(documents_df, 0)
    subset_df = documents_df.filter(
        F.col("id_recebivel").isin(sampled_ids) | F.col("id_recebivel").endswith("7")
    )
    assert (
        get_sampled_ids(subset_df.repartition(3), 0)
        == sampled_ids
        != get_sampled_ids(documents_df, 1)
    )
    bucket_counts = Counter(
        receivable_id[0]
        for seed in range(20)
        for receivable_id in get_sampled_ids(documents_df, seed)
    )
    assert all(150 < bucket_counts[digit] < 250 for digit in "0123456789")
