"""Score toxicity with a subsequence string-kernel support vector machine (SVM).

A single insult makes a sentence or document toxic, regardless of its length. Each labelled text is
therefore a bag of short *segments* (its words), and its margin is the maximum segment margin (Andrews,
Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning", 2002). Training
first selects the segments that explain the toxic labels. It then alternates between fitting the SVM
on Nystroem features and mining hard negatives, which are added as both examples and landmarks.

The kernel tolerates gaps and insertions within a segment. Letters spelled out one by one, as in
"f.o.o.l" or "f o o l", are joined into a segment first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm.corpus import text_or_empty, split_texts_into_blocks
from lastro.llm.labelled import LabelledExamples
from lastro.llm.near_duplicates import KMER_WORDS, kmer_sequences, sketch_buckets
from lastro.llm.string_kernel import NystromFeatureMap, select_subsequence_features
from lastro.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, changes

NUM_LANDMARKS = 768
MAX_TOXIC_SEGMENTS = 4000
SEGMENT_CHARACTERS = 24

_MIN_SPELLED_OUT_LETTERS = 3
_STEM_LENGTHS = (4, 5, 6, 7)
_LABEL_NOISE = 0.01
_MINING_PASSES = 3
_NEGATIVES_PER_PASS = 1500
_PENALTY = 50.0
_NEWTON_STEPS = 30
_LOG_ODDS_PER_MARGIN = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM, with its weighted sum over landmarks collapsed into one weight per subsequence."""

    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, segments: Sequence[str]) -> np.ndarray:
        margins = np.full(len(segments), self.bias)
        for segment_ids, feature_ids, values in select_subsequence_features(
            segments, self.subsequences
        ):
            np.add.at(margins, segment_ids, values * self.weights[feature_ids])
        return margins


def fit_toxicity(
    examples: LabelledExamples,
    num_landmarks: int = NUM_LANDMARKS,
    max_toxic_segments: int = MAX_TOXIC_SEGMENTS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on labelled sentences or longer texts, as returned by ``sample_labelled_examples``.

    The SVM is trained on a random sample of at most ``max_toxic_segments`` distinct toxic segments.
    If no segment distinguishes the toxic examples from the clean ones, every text is classified as clean.
    """
    rng = np.random.default_rng(seed)
    segments, text_ids, segment_ids = segment_bags(examples.texts)
    positive_ids = _select_toxic_segments(examples, segments, text_ids, segment_ids)
    clean_ids = np.setdiff1d(segment_ids[~examples.labels[text_ids]], positive_ids)
    model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1.0)
    if not len(positive_ids) or not len(clean_ids):
        return model

    frequent_ids = clean_ids[
        np.argsort(-np.bincount(segment_ids)[clean_ids], kind="stable")[
            :_NEGATIVES_PER_PASS
        ]
    ]
    negative_ids = rng.permutation(
        np.union1d(frequent_ids, rng.choice(clean_ids, _NEGATIVES_PER_PASS))
    )
    toxic_segments = list(segments[rng.permutation(positive_ids)[:max_toxic_segments]])
    for passes_left in reversed(range(_MINING_PASSES)):
        nystrom = NystromFeatureMap(
            [*toxic_segments[: num_landmarks // 2], *segments[negative_ids]][
                :num_landmarks
            ]
        )
        labels = np.repeat([1.0, -1.0], [len(toxic_segments), len(negative_ids)])
        *weights, bias = fit_svm(
            nystrom.embed([*toxic_segments, *segments[negative_ids]]), labels
        )
        model = ToxicityModel(
            nystrom.subsequences,
            nystrom.subsequence_weights(np.array(weights)),
            float(bias),
        )
        if passes_left:
            margins = pd.Series(model.margins(segments[clean_ids]), clean_ids)
            mined_ids = np.union1d(
                negative_ids, margins.nlargest(_NEGATIVES_PER_PASS).index
            )
            negative_ids = mined_ids[
                np.argsort(-margins[mined_ids].to_numpy(), kind="stable")
            ]
    return model


def toxicity(model: ToxicityModel) -> Column:
    """Score the full ``text``, returning a struct column of ``score`` (0 to 1) and the most toxic ``segment``.

    The decision boundary is at 0.5. A null text, or one without words, scores 0 and has a null segment.
    """

    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _score_texts(model, texts)

    return F.arrow_udf(score_texts, "score double, segment string")(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``segment`` for every input row, including null and duplicate ids."""
    return docs.select("doc_id", toxicity(model).alias("toxicity")).select(
        "doc_id", "toxicity.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns."""
    return docs.where(toxicity(model)["score"] < threshold)


def segment_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct segments, and the distinct (text index, segment index) pairs as two arrays.

    Words longer than ``SEGMENT_CHARACTERS`` are split into segments with 50% overlap.
    """
    segment_to_id = {}
    pairs = [np.zeros(0, np.int64)]
    row_offset = 0
    for block in split_texts_into_blocks(texts):
        tokens = TokenizedTexts(block, ALPHANUMERIC_TABLE)
        text_ids = np.repeat(
            np.arange(row_offset, row_offset + len(block)), tokens.counts
        )
        vocab = np.array(
            [word.decode(errors="replace").lower() for word in tokens.vocabulary],
            object,
        )
        lengths = np.fromiter(map(len, vocab), np.int32, len(vocab))[tokens.codes]
        prefix_ids = np.array(
            [
                segment_to_id.setdefault(word[:SEGMENT_CHARACTERS], len(segment_to_id))
                for word in vocab
            ],
            np.int64,
        )

        starts = np.flatnonzero(changes(text_ids, lengths == 1))
        ends = np.append(starts, len(text_ids))[1:]
        is_spelled_out = (lengths[starts] == 1) & (
            ends - starts >= _MIN_SPELLED_OUT_LETTERS
        )
        long_words = np.flatnonzero(lengths > SEGMENT_CHARACTERS)
        extra_pairs = [
            text_ids[start] << 32
            | segment_to_id.setdefault(segment, len(segment_to_id))
            for start, end in [
                *zip(starts[is_spelled_out], ends[is_spelled_out]),
                *zip(long_words, long_words + 1),
            ]
            for segment in _overlapping_segments(
                "".join(vocab[tokens.codes[start:end]])
            )
        ]
        block_pairs = np.sort(
            np.append(
                text_ids << 32 | prefix_ids[tokens.codes],
                np.array(extra_pairs, np.int64),
            )
        )
        pairs.append(block_pairs[changes(block_pairs)])
        row_offset += len(block)
    pairs = np.concatenate(pairs)
    return (
        np.array(list(segment_to_id), object),
        (pairs >> 32).astype(np.int32),
        pairs.astype(np.int32),
    )


def fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a squared-hinge SVM to +1/-1 labels by Newton's method in the primal; return the weights, then the bias."""
    features = np.column_stack([features, np.ones(len(labels))])
    solution = np.zeros(features.shape[1])

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / _PENALTY + np.sum(
            np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ solution) < 1
        support = features[is_support]
        target = np.linalg.solve(
            support.T @ support + np.eye(len(solution)) / _PENALTY,
            support.T @ labels[is_support],
        )
        candidate = min(
            (solution + (target - solution) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if objective(candidate) > objective(solution) * (1 - 1e-4):
            break
        solution = candidate
    return solution


def _overlapping_segments(word: str) -> list[str]:
    step = SEGMENT_CHARACTERS // 2
    return [
        word[start : start + SEGMENT_CHARACTERS]
        for start in range(0, max(len(word) - step, 1), step)
    ]


def _select_toxic_segments(
    examples: LabelledExamples,
    segments: np.ndarray,
    text_ids: np.ndarray,
    segment_ids: np.ndarray,
) -> np.ndarray:
    """Return the indices of the segments that explain the toxic labels.

    A segment's score is the highest toxicity log-likelihood ratio of the segment or one of its prefixes.
    Segments are selected if they exceed the chance threshold for this number of segments. A toxic text
    with no such segment contributes its top-scoring one, provided that exceeds half the threshold.
    Near-duplicate texts are downweighted to count as one example.
    """
    if not len(segments):
        return np.zeros(0, int)
    sequences = (
        kmer_sequences(block, KMER_WORDS)
        for block in split_texts_into_blocks(examples.texts)
    )
    buckets = np.vstack(
        [sketch_buckets(kmers, sketches=8, kmers_per_sketch=2) for kmers in sequences]
    )
    _, bucket_ids, bucket_sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    bag_sizes = np.bincount(text_ids, minlength=len(examples.labels))
    labels = examples.labels
    toxic_share = (bag_sizes[labels].sum() + 1) / (bag_sizes.sum() + 2)
    text_weights = np.where(
        labels,
        np.log((1 - _LABEL_NOISE) / toxic_share),
        np.log(_LABEL_NOISE / (1 - toxic_share)),
    )
    text_weights /= bucket_sizes[bucket_ids].max(axis=1)

    def score_prefixes(length: int) -> np.ndarray:
        prefix_ids, prefixes = pd.factorize(
            np.array([segment[:length] for segment in segments], object)
        )
        pairs = np.sort(prefix_ids[segment_ids] << 32 | text_ids)
        pairs = pairs[changes(pairs)]
        return np.bincount(
            pairs >> 32, text_weights[pairs.astype(np.int32)], len(prefixes)
        )[prefix_ids]

    exact_scores = score_prefixes(SEGMENT_CHARACTERS)
    threshold = np.log(len(segments))
    scores = np.where(
        exact_scores > 0,
        np.max([exact_scores, *map(score_prefixes, _STEM_LENGTHS)], axis=0),
        -np.inf,
    )
    _, top_ids = _top_segment_per_text(
        text_ids[labels[text_ids]], segment_ids[labels[text_ids]], scores
    )
    return np.union1d(
        np.flatnonzero(scores > threshold), top_ids[scores[top_ids] > threshold / 2]
    )


def _top_segment_per_text(
    text_ids: np.ndarray, segment_ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the texts with segments and of each one's top-scoring segment (the first on ties)."""
    is_text_start = changes(text_ids)
    max_scores = np.maximum.reduceat(scores[segment_ids], np.flatnonzero(is_text_start))
    top_indices = np.flatnonzero(
        scores[segment_ids] == max_scores[np.cumsum(is_text_start) - 1]
    )
    top_indices = top_indices[changes(text_ids[top_indices])]
    return text_ids[top_indices], segment_ids[top_indices]


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    segments, text_ids, segment_ids = segment_bags(texts)
    margins = model.margins(segments)
    text_ids, segment_ids = _top_segment_per_text(text_ids, segment_ids, margins)
    scores = np.zeros(len(texts))
    top_segments = np.full(len(texts), None)
    scores[text_ids], top_segments[text_ids] = (
        1 + np.tanh(_LOG_ODDS_PER_MARGIN / 2 * margins[segment_ids])
    ) / 2, segments[segment_ids]
    return pa.StructArray.from_arrays(
        [pa.array(scores), pa.array(top_segments, pa.string())], ["score", "segment"]
    )
