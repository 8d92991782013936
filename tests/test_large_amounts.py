"""Test that amounts too large for decimals are counted in full while normal amounts keep cent precision."""

import pytest

from lastro.functions.money import sum_to_cents
from lastro.plans.allocation import capped_allocation
from lastro.plans.balances import first_overdraft, month_end_balances, running_balance
from lastro.plans.consistency import consistency_check_job
from lastro.plans.store_reads import store_census
from lastro.streaming.grants import stream_capped_allocation
from tests.builders import archive, at, cancelled, scheduled, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    requests = [
        ("small", 1e26),
        ("small", 1e300),
        ("vast", 0.01),
        ("vast", 4e29),
        ("vast", 1e300),
        ("vast", 5.0),
    ]
    counts = {
        "quantidade_eventos": 1,
        "quantidade_cancelamentos": 1,
        "quantidade_negociacoes": 0,
        "cancelamentos": [{}],
    }
    return write_tables(
        tmp_path_factory.mktemp("large_amounts"),
        receivable_events=archive(
            scheduled("small", 100.0),
            cancelled("small", "c", 1e18),
            scheduled("vast", 2e18),
            cancelled("vast", "c", 5.0),
        ),
        event_store=[cancelled("small", "c", "5e18"), cancelled("vast", "c", "5e18")],
        lifecycle_docs=[
            {
                "id_recebivel": "small",
                "valor_disponivel": 100.0,
                "valor_total_cancelado": 0.0,
                **counts,
            },
            {
                "id_recebivel": "vast",
                "valor_disponivel": 8e29,
                "valor_total_cancelado": 5e18,
                **counts,
            },
        ],
        allocation_requests=[
            {
                "request_id": n,
                "requested_at": at(n),
                "id_recebivel": receivable_id,
                "tipo_evento": "cancelado",
                "valor_solicitado": amount,
            }
            for n, (receivable_id, amount) in enumerate(requests)
        ],
    )


def test_balances(spark, data_dir):
    expected = {"small": 100 - 1e18, "vast": 2e18 - 5}
    assert (
        dict(
            running_balance(spark, data_dir)
            .select("id_recebivel", "balance_after")
            .collect()
        )
        == expected
    )
    assert (
        dict(
            month_end_balances(spark, data_dir)
            .select("id_recebivel", "valor_disponivel")
            .collect()
        )
        == expected
    )
    assert [row.id_recebivel for row in first_overdraft(spark, data_dir).collect()] == [
        "small"
    ]


def test_consistency_check_and_store_totals(spark, data_dir):
    errors = dict(
        consistency_check_job(spark, data_dir)
        .select("id_recebivel", "errors")
        .collect()
    )
    assert errors == {"small": ["cancel_total"], "vast": []}
    assert {row.total_amount for row in store_census(spark, data_dir).collect()} == {
        1e19
    }


def test_allocation(spark, data_dir):
    assert [
        row[3:] for row in sorted(capped_allocation(spark, data_dir).collect())
    ] == [
        ("partial", 100.0, 0.0),
        ("exhausted", 0.0, 0.0),
        ("full", 0.01, 8e29),
        ("full", 4e29, 4e29),
        ("partial", 4e29, 0.0),
        ("exhausted", 0.0, 0.0),
    ]
    accounts = sorted(stream_capped_allocation(spark, data_dir).collect())
    assert accounts == [
        ("small", 100.0, 100.0, 0.0, 0.0, 2, 1),
        ("vast", 8e29, 8e29, 0.0, 0.0, 4, 1),
    ]


def test_sum_preserves_cents_when_large_amounts_cancel_out(spark):
    amounts_df = spark.sql(
        "select explode(array(1.7e308d, 0.01d, 1.7e308d, -1.7e308d, 0.02d, -1.7e308d)) as x"
    )
    assert amounts_df.agg(sum_to_cents("x")).first()[0] == 0.03
