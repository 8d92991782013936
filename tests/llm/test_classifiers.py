"""Tests for the toxicity and quality classifiers. The insults and surrounding sentences are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lastro.llm import quality_classifier
from lastro.llm.labelled import LabelledExamples, sample_labelled_examples
from lastro.llm.queries import quality_scores, toxicity_scores, sample_training_examples
from lastro.llm.string_kernel import DECAY, NystromFeatureMap
from lastro.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lastro.llm.words import TokenizedTexts
from tests.builders import read_rows
from tests.compare import collect_by_key
from tests.llm.corpora import INSULTS, documents, generate_text, write_corpus


def brute_force_kernel(left: str, right: str) -> float:
    def extract_features(string):
        padded, weights = f"^{string}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += DECAY ** (k - i)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    right_features = extract_features(right)
    return sum(
        weight * right_features.get(key, 0)
        for key, weight in extract_features(left).items()
    )


def count_held_out_outcomes(scores_df, data_dir: str, label_col: str) -> Counter:
    scores = collect_by_key(scores_df, "doc_id")
    labels = [
        label
        for label in read_rows(data_dir, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    return Counter(
        (label[label_col], scores[label["doc_id"]]["predicted"]) for label in labels
    )


@pytest.fixture(scope="module")
def sentence_model():
    clean = [generate_text(seed, 12) for seed in range(300)]
    toxic = [
        f"{generate_text(seed, 5)} {INSULTS[seed % 3]}, {generate_text(seed + 99, 6)}"
        for seed in range(300, 345)
    ]
    return fit_toxicity(
        LabelledExamples(pa.array(clean + toxic), np.arange(345) >= 300)
    )


def test_nystrom_features_match_exact_kernel_on_landmarks():
    landmarks = ["nitwit", "banana", "é", "wit", "wit"]
    others = ["n-itwit", "aaaa", "😀é", "zzz"]
    feature_map = NystromFeatureMap(landmarks)
    expected = [
        [brute_force_kernel(string, landmark) for landmark in landmarks]
        for string in landmarks + others
    ]
    assert feature_map.embed(landmarks + others) @ feature_map.embed(
        landmarks
    ).T == pytest.approx(np.array(expected), abs=1e-4)


def test_detects_obfuscated_insults_anywhere_in_text(spark, sentence_model):
    obfuscated = [
        "BLOCKHEAD!",
        "blockkhead",
        "bloc7khead",
        "blokhead",
        "n.i.t.w.i.t",
        "n i t w i t",
        "dimmwittted",
    ]
    toxic = [f"{generate_text(1, 8)} kalo {word} kalo" for word in obfuscated] + [
        f"{generate_text(2, 50_000)} nitwit"
    ]
    clean = [generate_text(3, 50_000), "ahead of the clock", "z" * 999, "", None]
    scores = collect_by_key(
        score_toxicity(documents(spark, toxic + clean), sentence_model), "doc_id"
    )
    assert [scores[doc_id]["score"] >= 0.5 for doc_id in sorted(scores)] == [
        True
    ] * len(toxic) + [False] * len(clean)
    assert scores[len(toxic) - 1]["segment"] == "nitwit"


def test_detects_insult_in_text_without_spaces():
    rng = np.random.default_rng(0)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x5E00, 60))) for _ in range(140)]
    model = fit_toxicity(
        LabelledExamples(
            pa.array([f"笨蛋笨蛋{text}" for text in texts[:20]] + texts[20:]),
            np.arange(140) < 20,
        )
    )
    assert (
        model.margins([f"笨蛋笨蛋{texts[99][:9]}", texts[99][:13]]) > 0
    ).tolist() == [True, False]


def test_drops_only_toxic_rows(spark, sentence_model):
    docs_df = documents(spark, [(1, "kalo nitwit"), (1, "kalo mine"), (None, None)])
    assert set(drop_toxic(docs_df, sentence_model).collect()) == {
        row for row in docs_df.collect() if row.text != "kalo nitwit"
    }


@pytest.mark.parametrize("labels", [[True, True], [False, False]])
def test_single_class_training_set_predicts_non_toxic(labels):
    model = fit_toxicity(
        LabelledExamples(pa.array(["kalo nitwit", ""]), np.array(labels))
    )
    assert model.margins(["nitwit"]) < 0


def test_toxicity_recall_and_specificity_on_held_out_set(spark, large_dir):
    confusion = count_held_out_outcomes(
        toxicity_scores(spark, large_dir), large_dir, "toxic"
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 49 * confusion[0, 1]
    )


def test_quality_recall_and_specificity_on_held_out_set(spark, large_dir):
    confusion = count_held_out_outcomes(
        quality_scores(spark, large_dir), large_dir, "quality"
    )
    assert (
        confusion[1, 1] > 49 * confusion[1, 0] and confusion[0, 0] > 9 * confusion[0, 1]
    )


def test_context_vectors_sum_neighbour_index_vectors(spark, small_blocks):
    texts = [generate_text(seed, 200) for seed in range(9)] + ["alone", "", None]
    tokenized = TokenizedTexts(pa.array(texts))
    positions = quality_classifier.index_positions()
    vectors = quality_classifier.build_word_vectors(documents(spark, texts))
    expected = np.zeros_like(vectors)
    for slots in tokenized.per_text(quality_classifier.word_slots(tokenized)):
        for word, neighbour in [*zip(slots, slots[1:]), *zip(slots[1:], slots)]:
            for sign, position in zip((1, 1, -1, -1), positions[:, neighbour]):
                expected[word, position] += sign
    assert np.allclose(
        vectors,
        expected / np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1),
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert quality_classifier.fit_temperature(3 * logits, labels) == pytest.approx(
        3, rel=0.06
    )


def test_sampling_respects_limits_without_truncating_texts(spark):
    texts = [generate_text(seed, 20) for seed in range(50)]
    docs_df = documents(spark, texts)
    labels_df = spark.range(99).selectExpr("id as doc_id", "id % 2 as toxic")
    sample = sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=10)
    assert [
        texts.index(text) % 2 == 1 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    assert len(sample.labels) == 10
    assert (
        300
        < sum(
            map(
                len,
                sample_labelled_examples(
                    docs_df, labels_df, "toxic", max_bytes=500
                ).texts.to_pylist(),
            )
        )
        <= 500
    )


def test_training_examples_exclude_held_out_documents(spark, tmp_path):
    # Only doc 12 is held out: the CRC-32 of "12" is a multiple of 5, while those of "1" and "2" are not.
    data_dir = write_corpus(tmp_path, labels=[(1, 1, 0), (2, 1, 1), (12, 1, 1)])
    docs_df = documents(spark, [(1, "one"), (2, "two"), (12, "twelve")])
    assert sorted(
        sample_training_examples(docs_df, data_dir, "toxic").texts.to_pylist()
    ) == ["one", "two"]
