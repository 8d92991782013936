"""Score document quality with a small neural network over random-indexing word vectors.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors
of its neighbours across the corpus (Sahlgren, "An introduction to random indexing", 2005), so
each task can compute partial sums that Spark then merges. A document's word vectors are pooled, and
a two-layer network, calibrated by temperature scaling (Guo et al., "On calibration of modern neural
networks", 2017), maps the pooled features to a probability.

Words are hashed into a fixed number of slots, so the embedding table has the same size for any
corpus. Only words with the same shape can collide, so a rare word's slot still encodes its case
and punctuation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lastro.llm.corpus import (
    split_into_blocks,
    select_id_and_text,
    map_blocks,
    split_texts_into_blocks,
)
from lastro.llm.labelled import LabelledExamples
from lastro.llm.words import TokenizedTexts, ngram_hashes, word_hashes

DIMENSIONS = 64
HIDDEN_UNITS = 32

# A word's shape is defined by the classes of its first and last bytes. Unlisted bytes form one extra class.
_BYTE_CLASSES = (
    bytes(range(97, 123)) + bytes(range(128, 256)),
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:'\")",
)
_NUM_SHAPES = (len(_BYTE_CLASSES) + 1) ** 2
_SLOTS_PER_SHAPE = 2048
_NUM_SLOTS = _NUM_SHAPES * _SLOTS_PER_SHAPE
_INDEX_SIGNS = (1, 1, -1, -1)
_TABLE_PARTS = 200
_PART_SCHEMA = "part long, sums binary"
_REPEAT_LENGTHS = (1, 2, 5)
_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(
            (features - self.centre) / self.scale @ self.layers[0] + self.layers[1]
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self.hidden(features) @ self.layers[2] + self.layers[3]
        ) / self.temperature

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(self.logits(features) / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build an L2-normalized context vector per slot from all words in ``docs`` (13 MB for any corpus size)."""
    partial_sums = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(_compute_context_sums, _PART_SCHEMA)
    )
    merged_sums = (
        partial_sums.repartition("part")
        .mapInArrow(_merge_partial_sums, _PART_SCHEMA)
        .toArrow()
    )
    vectors = np.zeros(
        (_TABLE_PARTS, _NUM_SLOTS // _TABLE_PARTS, DIMENSIONS), np.float32
    )
    for part, buffer in zip(
        merged_sums["part"].to_pylist(), merged_sums["sums"].to_pylist()
    ):
        vectors[part].flat = np.frombuffer(buffer, np.int64)
    vectors = vectors.swapaxes(0, 1).reshape(_NUM_SLOTS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fit_quality(
    examples: LabelledExamples, vectors: np.ndarray, seed: int = 0
) -> QualityModel:
    """Train on 80% of the examples and fit the temperature on the rest. With no examples, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    features = pooled_features(examples.texts, vectors)
    labels = examples.labels.astype(float)
    calibration_indices, train_indices = np.split(
        rng.permutation(len(labels)), [int(len(labels) * _CALIBRATION_FRACTION)]
    )
    network = train_network(features[train_indices], labels[train_indices], rng)
    temperature = fit_temperature(
        network.logits(features[calibration_indices]), labels[calibration_indices]
    )
    return QualityModel(
        vectors, Network(network.centre, network.scale, network.layers, temperature)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the full-text quality ``score`` for each row, including those with null or duplicate ids.

    Null texts and texts with no words score 0.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network

    def score_block(block):
        features = pooled_features(block["text"], broadcast_vectors.value)
        scores = np.where(features.any(axis=1), network.probabilities(features), 0.0)
        yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    return map_blocks(
        select_id_and_text(docs), score_block, "doc_id long, score double"
    )


def pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors.

    Repetition rates and log word count are appended, because pooling discards that information.
    """
    features = np.zeros((len(texts), 2 * DIMENSIONS + 2 + len(_REPEAT_LENGTHS)))
    row = 0
    for block in split_texts_into_blocks(texts):
        words = TokenizedTexts(block)
        for slots, hashes in zip(
            words.per_text(word_slots(words)), words.per_text(words.hashes())
        ):
            if len(slots):
                unique_slots, counts = np.unique(slots, return_counts=True)
                embeddings = vectors[unique_slots]
                weights = (counts / len(slots)).astype(np.float32)
                mean = weights @ embeddings
                std = np.sqrt(np.maximum(weights @ embeddings**2 - mean**2, 0))
                hash_arrays = [
                    hashes,
                    *(
                        np.sort(ngram_hashes(hashes, length))
                        for length in _REPEAT_LENGTHS
                    ),
                ]
                repetition_rates = [
                    np.count_nonzero(values[1:] == values[:-1]) / len(slots)
                    for values in hash_arrays
                ]
                features[row] = np.concatenate(
                    [mean, std, repetition_rates, [np.log1p(len(slots))]]
                )
            row += 1
    return features


def word_slots(words: TokenizedTexts) -> np.ndarray:
    """Return each word's row index in the embedding table."""
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    first_class, last_class = (
        byte_to_class[np.fromiter((word[index] for word in words.vocabulary), np.uint8)]
        for index in (0, -1)
    )
    shapes = first_class * (len(_BYTE_CLASSES) + 1) + last_class
    return (
        shapes * _SLOTS_PER_SHAPE
        + (word_hashes(words.vocabulary) % _SLOTS_PER_SHAPE).astype(int)
    )[words.codes]


def index_positions() -> np.ndarray:
    """Return the positions of the four non-zero entries in each slot's index vector."""
    return np.random.default_rng(0).integers(
        DIMENSIONS, size=(len(_INDEX_SIGNS), _NUM_SLOTS), dtype=np.uint8
    )


def train_network(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Train the network by minimizing cross-entropy with Adam."""
    num_features = features.shape[1]
    layers = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        *np.zeros((2, HIDDEN_UNITS)),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), layers)
    network = Network(features.mean(axis=0), features.std(axis=0) + 0.01, layers)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        inputs = (features[batch_indices] - network.centre) / network.scale
        hidden = network.hidden(features[batch_indices])
        logit_grad = (
            network.probabilities(features[batch_indices]) - labels[batch_indices]
        ) / _BATCH
        hidden_grad = np.outer(logit_grad, layers[2]) * (1 - hidden**2)
        gradients = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(),
        )
        for layer, gradient, first_moment, second_moment in zip(
            layers, gradients, first_moments, second_moments
        ):
            gradient = gradient + _WEIGHT_DECAY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
            layer -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes cross-entropy. Return 1 if there are no examples.

    Labels use add-one smoothing; otherwise a few easy examples would drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    smoothed_labels = (labels * len(labels) + 1) / (len(labels) + 2)
    temperatures = np.geomspace(0.2, 20, 201)
    scaled_logits = logits / temperatures[:, None]
    return float(
        temperatures[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - smoothed_labels * scaled_logits).sum(
                    axis=1
                )
            )
        ]
    )


def _compute_context_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_NUM_SLOTS * DIMENSIONS, np.int64)
    positions = index_positions()
    for block in split_into_blocks(batches):
        words = TokenizedTexts(block["text"])
        slots, (_, bigram_starts) = word_slots(words), words.runs(2)
        left = slots[bigram_starts]
        right = slots[bigram_starts + 1]
        for word, neighbour in ((left, right), (right, left)):
            for sign, position in zip(_INDEX_SIGNS, positions):
                np.add.at(sums, word * DIMENSIONS + position[neighbour], sign)
    sums_by_part = {
        part: sums.reshape(_NUM_SLOTS, DIMENSIONS)[part::_TABLE_PARTS]
        for part in range(_TABLE_PARTS)
    }
    yield from _to_record_batches(sums_by_part)


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums_by_part = {}
    for batch in batches:
        for part, partial_sums in zip(batch["part"].to_pylist(), batch["sums"]):
            sums_by_part[part] = sums_by_part.get(part, 0) + np.frombuffer(
                partial_sums.as_buffer(), np.int64
            )
    yield from _to_record_batches(sums_by_part)


def _to_record_batches(sums_by_part: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"part": [part], "sums": [sums.tobytes()]})
        for part, sums in sums_by_part.items()
    )
