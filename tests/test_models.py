"""Evaluate the models on held-out receivables against baselines recomputed with pandas."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from lastro.models.cancellation_risk import (
    cancellation_risk_model,
    score_schedulings,
    stream_risk_scoring,
)
from lastro.models.negotiated_share import negotiated_share_model
from lastro.models.propensity import NUM_FEATURES, latest_model_path
from lastro.models.segments import (
    FEATURE_COLUMNS,
    client_segments,
    build_client_features,
    segment_clients,
)
from lastro.sinks.tables import Table
from lastro.sources.tables import read_archive
from tests.builders import (
    LandingFolder,
    archive,
    read_rows,
    records,
    scheduled,
    write_tables,
)
from tests.compare import read_saved_json

TRAIN_TEST_CUTOFF = pd.Timestamp("2025-03-01", tz="UTC")


def load_events_by_type(data_dir: str) -> dict[str, pd.DataFrame]:
    """Load archived events grouped by event type, in arrival order."""
    events = pd.read_parquet(f"{data_dir}/receivable_events.parquet").dropna(
        subset="id_recebivel"
    )
    return dict(list(events.sort_values("event_id").groupby("tipo_evento")))


def schedulings(events: dict, keep: str) -> pd.DataFrame:
    examples = (
        events["agendado"]
        .drop_duplicates("id_recebivel", keep=keep)
        .set_index("id_recebivel")
    )
    labels = {
        event_type: examples.index.isin(events[event_type].id_recebivel) * 1
        for event_type in ("cancelado", "negociado")
    }
    return examples.assign(**labels)


def predict_product_means(
    train_df: pd.DataFrame, label_col: str, products: pd.Series
) -> pd.Series:
    return products.map(train_df.groupby("codigo_produto")[label_col].mean()).fillna(
        train_df[label_col].mean()
    )


def assert_beats_product_mean_baseline(
    result_df, examples: pd.DataFrame, label_col: str, out_dir: str
) -> None:
    train_df = examples[examples.event_time < TRAIN_TEST_CUTOFF]
    test_df = examples[examples.event_time >= TRAIN_TEST_CUTOFF].sort_index()
    scores = result_df.toPandas().set_index("id_recebivel").sort_index()
    actual, predicted = (scores[name] for name in scores.columns)
    assert list(scores.index) == list(test_df.index) and np.allclose(
        actual, test_df[label_col]
    )
    model_mse = ((predicted - actual) ** 2).mean()
    baseline_mse = (
        (predict_product_means(train_df, label_col, test_df.codigo_produto) - actual)
        ** 2
    ).mean()
    assert predicted.between(0, 1).all() and model_mse < baseline_mse
    (report,) = read_saved_json(out_dir, "reports/errors_*.json")
    assert (report["model_mse"], report["baseline_mse"]) == pytest.approx(
        (model_mse, baseline_mse)
    )
    assert (
        report["iterations"] > 0
        and PipelineModel.load(report["model"]).stages[-1].numFeatures == NUM_FEATURES
    )


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_cancellation_risk_beats_baseline_without_data_leakage(
    spark, sample_dir, tmp_path, out_dir
):
    examples = schedulings(load_events_by_type(sample_dir), "first")
    risks_df = cancellation_risk_model(spark, sample_dir, out_dir)
    assert_beats_product_mean_baseline(risks_df, examples, "cancelado", out_dir)

    first_event_ids = examples[
        examples.event_time >= TRAIN_TEST_CUTOFF
    ].event_id.to_dict()
    rows = read_rows(sample_dir, "receivable_events")
    past_events = [
        row
        for row in rows
        if first_event_ids.get(row["id_recebivel"], row["event_id"]) == row["event_id"]
    ]
    leak_free_df = cancellation_risk_model(
        spark, write_tables(tmp_path, receivable_events=past_events[::-1])
    )
    assert dict(leak_free_df.select("id_recebivel", "risk").collect()) == dict(
        risks_df.select("id_recebivel", "risk").collect()
    )


def test_negotiated_share_beats_baseline(spark, sample_dir, out_dir):
    events = load_events_by_type(sample_dir)
    latest = events["negociado"].drop_duplicates(
        ["id_recebivel", "id_negociacao"], keep="last"
    )
    examples = schedulings(events, "first").query("valor_original > 0")
    share = (
        (latest.groupby("id_recebivel").valor_negociado.sum() / examples.valor_original)
        .fillna(0)
        .clip(0, 1)
    )
    result_df = negotiated_share_model(spark, sample_dir, out_dir)
    assert_beats_product_mean_baseline(
        result_df, examples.assign(share=share), "share", out_dir
    )


def test_streaming_scores_beat_product_mean_baseline_auc(spark, sample_dir):
    messages = []
    for record in read_rows(sample_dir, "topic_records"):
        try:
            messages.append({**record, **json.loads(record["payload"])})
        except (TypeError, ValueError):
            continue
    events = pd.DataFrame(
        [message for message in messages if message.get("id_recebivel")]
    )
    scored = events[events.tipo_evento == "agendado"].merge(
        stream_risk_scoring(spark, sample_dir).toPandas(), how="outer"
    )
    assert (
        len(scored) == (events.tipo_evento == "agendado").sum()
        and scored.risk.between(0, 1).all()
    )
    assert scored.groupby("payload").risk.nunique().max() == 1

    is_cancelled = scored.id_recebivel.isin(
        events[events.tipo_evento == "cancelado"].id_recebivel
    )
    baseline = predict_product_means(
        schedulings(load_events_by_type(sample_dir), "first"),
        "cancelado",
        scored.codigo_produto,
    )
    assert area_under_roc(scored.risk, is_cancelled) > area_under_roc(
        baseline, is_cancelled
    )


def test_saved_model_scores_edge_cases_and_resumes(
    spark, awkward_dir, tmp_path, out_dir
):
    cancellation_risk_model(spark, awkward_dir, out_dir)
    model = PipelineModel.load(latest_model_path(spark, out_dir))
    outlier = scheduled("b", 1e300, codigo_produto=999, data_vencimento="9999-01-01")
    edge_cases = [scheduled("a", None), outlier, scheduled("c", "x")]
    inbox = LandingFolder(tmp_path / "inbox", "topic_records")
    for first_offset in (0, 3):
        scores_df = score_schedulings(
            inbox.feed(spark, records(*edge_cases, first_offset=first_offset)),
            model,
            out_dir,
        )
    risks = [row.risk for row in scores_df.orderBy("record_offset").collect()]
    assert risks[:3] == risks[3:] and all(0 <= risk <= 1 for risk in risks)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_segments_beat_quartile_baselines_and_are_deterministic(
    spark, request, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    receivables = schedulings(load_events_by_type(data_dir), "last").query(
        "valor_original > 0"
    )
    features = receivables.groupby("codigo_cliente")[
        ["valor_original", "cancelado", "negociado"]
    ].mean()
    features["valor_original"] = np.log(features.valor_original)

    clients = (
        client_segments(spark, data_dir, out_dir)
        .toPandas()
        .set_index("codigo_cliente")
        .sort_index()
    )
    assert np.allclose(clients[list(FEATURE_COLUMNS)], features) and set(
        clients.segment
    ) == {0, 1, 2, 3}
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(cluster_labels: pd.Series) -> float:
        return (
            ((scaled - scaled.groupby(cluster_labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled.groupby(clients.segment).mean().to_numpy()
    nearest_centroid = (
        ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == clients.segment).mean() >= 0.95
    for name in scaled:
        assert compute_inertia(clients.segment) <= compute_inertia(
            pd.qcut(scaled[name].rank(method="first"), 4, False)
        )

    profiles_df = Table(spark, f"{out_dir}/segments").read()
    assert (
        dict(profiles_df.select("segment", "clients").collect())
        == clients.segment.value_counts().to_dict()
    )
    rerun_df = segment_clients(
        build_client_features(read_archive(spark, data_dir).repartition(7)).repartition(
            3
        )
    )
    assert (
        dict(rerun_df.select("codigo_cliente", "segment").collect())
        == clients.segment.to_dict()
    )


def test_clients_with_identical_features_share_one_segment(spark, tmp_path):
    rows = archive(*[scheduled(f"r{n}", 5.0, codigo_cliente=f"c{n}") for n in range(3)])
    clients_df = client_segments(spark, write_tables(tmp_path, receivable_events=rows))
    assert [row.segment for row in clients_df.collect()] == [0] * 3
