import math
import os
from collections import Counter
from itertools import product

import numpy as np
import pytest

from lastro.llm.language_model import (
    PitmanYorPrior,
    fit_language_model,
    score_documents,
)
from lastro.llm.queries import language_model_scores
from lastro.llm.seating import sample_table_counts, log_stirling
from tests.compare import collect_by_key
from tests.llm.corpora import documents, build_edge_case_rows


def rising_factorial(base: float, step: float, count: int) -> float:
    return math.prod(base + step * i for i in range(count))


def compute_table_count_weights(num_customers: int, discount: float) -> Counter:
    """Compute the weight of each table count by enumerating all Chinese restaurant process (CRP) seating arrangements."""
    arrangements = [((1,), 1.0)]
    for _ in range(num_customers - 1):
        with_new_table = [((*sizes, 1), weight) for sizes, weight in arrangements]
        arrangements = with_new_table + [
            (
                (*sizes[:table], size + 1, *sizes[table + 1 :]),
                weight * (size - discount),
            )
            for sizes, weight in arrangements
            for table, size in enumerate(sizes)
        ]
    weights = Counter()
    for sizes, weight in arrangements:
        weights[len(sizes)] += weight
    return weights


def compute_exact_predictions(
    texts: list[str], prior: PitmanYorPrior
) -> dict[tuple[str, str], float]:
    """Compute the posterior mean of each P(word | context) over all seating arrangements of the hierarchical CRP."""
    bigram_counts = Counter(
        bigram
        for text in texts
        for bigram in zip(["", *text.split()], [*text.split(), ""])
    )
    vocab = sorted({word for _, word in bigram_counts})
    predictions, evidence = Counter(), 0.0
    for child_state in product(
        *(
            compute_table_count_weights(count, prior.discount).items()
            for count in bigram_counts.values()
        )
    ):
        table_counts = Counter(
            {bigram: count for bigram, (count, _) in zip(bigram_counts, child_state)}
        )
        context_tables, context_counts = (
            {u: sum(counts[u, w] for w in vocab) for u in vocab}
            for counts in (table_counts, bigram_counts)
        )
        parent_counts = [sum(table_counts[u, w] for u in vocab) for w in vocab]
        weight = math.prod(factor for _, factor in child_state) / rising_factorial(
            prior.parent_strength, 1, sum(parent_counts)
        )
        weight *= math.prod(
            rising_factorial(prior.strength, prior.discount, count)
            for count in context_tables.values()
        )
        for parent_state in product(
            *(
                compute_table_count_weights(count, prior.parent_discount).items()
                for count in parent_counts
            )
        ):
            num_parent_tables = sum(count for count, _ in parent_state)
            joint = weight * math.prod(
                factor / (len(vocab) + 1) ** count for count, factor in parent_state
            )
            joint *= rising_factorial(
                prior.parent_strength, prior.parent_discount, num_parent_tables
            )
            evidence += joint
            base_mass = (
                prior.parent_strength + prior.parent_discount * num_parent_tables
            ) / (len(vocab) + 1)
            for u, (w, num_customers, (count, _)) in product(
                vocab, zip(vocab, parent_counts, parent_state)
            ):
                parent_prob = (
                    num_customers - prior.parent_discount * count + base_mass
                ) / (prior.parent_strength + sum(parent_counts))
                backoff_mass = (
                    prior.strength + prior.discount * context_tables[u]
                ) * parent_prob
                discounted_count = (
                    bigram_counts[u, w] - prior.discount * table_counts[u, w]
                )
                predictions[u, w] += (
                    joint
                    * (discounted_count + backoff_mass)
                    / (prior.strength + context_counts[u])
                )
    return {bigram: total / evidence for bigram, total in predictions.items()}


def test_sampled_table_counts_match_crp_distribution():
    weights = {
        num_tables: weight * 1.7**num_tables
        for num_tables, weight in compute_table_count_weights(6, 0.6).items()
    }
    samples = sample_table_counts(
        np.full(100_000, 6), np.full(100_000, 1.7), 0.6, np.random.default_rng(0)
    )
    for num_tables, weight in weights.items():
        assert np.mean(samples == num_tables) == pytest.approx(
            weight / sum(weights.values()), abs=0.006
        )


@pytest.mark.parametrize("weight", [0.01, 3.0, 100.0, 600.0, 1e5])
def test_mean_table_count_matches_expectation_for_large_counts(weight):
    log_weights = log_stirling(0.8, 1000)[1000] + np.arange(1001) * np.log(weight)
    expected = np.average(
        np.arange(1001), weights=np.exp(log_weights - log_weights.max())
    )
    samples = sample_table_counts(
        np.full(5000, 1000), np.full(5000, weight), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(expected, rel=0.03)


def test_sampled_predictions_approximate_exact_posterior(spark):
    texts = ["a a a b a b", "b a", "a b"]
    prior = PitmanYorPrior(0.5, 1.0, 0.5, 1.0)
    model = fit_language_model(documents(spark, texts, 1), prior, burn_in=1, samples=12)
    exact_probs = compute_exact_predictions(texts, prior)
    eval_texts = ["", "a", "b", "a a", "b b", "b a b"]
    scores = collect_by_key(
        score_documents(documents(spark, eval_texts, 1), model), "doc_id"
    )
    for doc_id, text in enumerate(eval_texts):
        expected = sum(
            math.log10(exact_probs[bigram])
            for bigram in zip(["", *text.split()], [*text.split(), ""])
        )
        assert scores[doc_id]["score"] == pytest.approx(
            expected, abs=0.04 * scores[doc_id]["n_tokens"]
        )


def test_scores_are_independent_of_block_size_and_temp_tables_are_removed(
    spark, monkeypatch, tmp_path
):
    # Use an isolated directory, since the configured one may hold temporary tables from other sessions.
    monkeypatch.setattr("lastro.session.shared_folder", lambda _: str(tmp_path))
    texts = [text for _, text in build_edge_case_rows()]
    model = fit_language_model(
        documents(spark, texts[::2]), burn_in=1, samples=1, tile_bytes=25_000
    )
    assert model.summary.side == 3
    baseline_scores = collect_by_key(
        score_documents(documents(spark, texts, 1), model), "doc_id"
    )
    monkeypatch.setattr("lastro.llm.corpus.BLOCK_BYTES", 500)
    monkeypatch.setattr("lastro.llm.parcels.FAN_OUT", 4)
    assert (
        collect_by_key(score_documents(documents(spark, texts, 4), model), "doc_id")
        == baseline_scores
    )
    assert os.listdir(tmp_path / "lastro") == []


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    model = fit_language_model(documents(spark, []), burn_in=0, samples=1)
    (row,) = score_documents(documents(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.score, row.unigram_score) == (3, 0, 0.0, 0.0)


def test_held_out_perplexity_is_lower_than_unigram_baseline(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    model_score, baseline_score, num_tokens = (
        held_out_df.groupBy().sum("score", "base_score", "n_tokens").first()
    )
    assert 10 ** (-model_score / num_tokens) < 0.75 * 10 ** (
        -baseline_score / num_tokens
    )
