"""The gap-weighted subsequence kernel on short strings, and its Nystroem approximation.

Two strings are similar if they share subsequences. Each occurrence is weighted by ``DECAY`` to the
power of the number of characters it skips (Lodhi et al., "Text classification using string kernels",
2002), so an insertion or deletion weakens a match instead of breaking it. Strings are padded with start
and end markers to capture prefixes and suffixes, and the kernel is normalized to 1 for equal strings.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from lastro.llm.words import changes, offsets

SUBSEQUENCE_LENGTH = 3
DECAY = 0.6

_CODE_POINT_BITS = 21
_ENTRY_BATCH_SIZE = 1 << 18
_MIN_EIGENVALUE = 1e-6


def subsequence_features(
    strings: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield L2-normalized sparse feature vectors as batches of (string indices, subsequence codes, weights).

    Strings must not be empty. Strings of the same length are processed together.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    for length in np.unique(lengths).tolist():
        positions = np.array(list(combinations(range(length + 2), SUBSEQUENCE_LENGTH)))
        gap_weights = DECAY ** (
            positions[:, -1] - positions[:, 0] + 1 - SUBSEQUENCE_LENGTH
        )
        length_group = np.flatnonzero(lengths == length)
        for string_indices in np.array_split(
            length_group,
            min(
                len(length_group),
                -(-len(length_group) * len(positions) // _ENTRY_BATCH_SIZE),
            ),
        ):
            padded = "".join(
                [f"\x02{strings[index]}\x03" for index in string_indices.tolist()]
            )
            code_points = (
                np.frombuffer(padded.encode("utf-32-le"), "<u4")
                .reshape(len(string_indices), -1)
                .astype(np.int64)
            )
            codes = sum(
                code_points[:, positions[:, i]] << _CODE_POINT_BITS * i
                for i in range(SUBSEQUENCE_LENGTH)
            )
            order = np.argsort(codes, axis=1)
            codes = np.take_along_axis(codes, order, 1).ravel()
            rows = np.repeat(np.arange(len(string_indices)), len(positions))
            run_starts = np.flatnonzero(changes(rows, codes))
            rows = rows[run_starts]
            weights = np.add.reduceat(gap_weights[order].ravel(), run_starts)
            yield string_indices[rows], codes[run_starts], weights / np.sqrt(
                np.bincount(rows, weights**2)
            )[rows]


class NystromFeatureMap:
    """Maps strings to vectors whose dot products approximate the kernel and are exact for the landmarks.

    The map is ``K(x, landmarks) @ K(landmarks, landmarks) ** -0.5`` (Williams and Seeger, "Using the
    Nystroem method to speed up kernel machines", 2001).
    """

    def __init__(self, landmarks: Sequence[str]):
        landmark_indices, codes, weights = map(
            np.concatenate, zip(*subsequence_features(landmarks))
        )
        order = np.argsort(codes, kind="stable")
        # Inverted index from each subsequence to the landmarks that contain it and its weight in each.
        self._owners = landmark_indices[order]
        self._weights = weights[order]
        self._count = len(landmarks)
        self.subsequences, self._sizes = np.unique(codes, return_counts=True)
        self._starts = offsets(self._sizes)[:-1]
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(landmarks))
        above_cutoff = eigenvalues > _MIN_EIGENVALUE
        self._whitening = eigenvectors[:, above_cutoff] / np.sqrt(
            eigenvalues[above_cutoff]
        )

    def kernel(self, strings: Sequence[str]) -> np.ndarray:
        kernel = np.zeros((len(strings), self._count))
        for string_indices, feature_indices, weights in select_subsequence_features(
            strings, self.subsequences
        ):
            for row_entries in np.split(
                np.arange(len(string_indices)), np.flatnonzero(changes(string_indices))
            )[1:]:
                sizes = self._sizes[feature_indices[row_entries]]
                postings = np.arange(sizes.sum()) + np.repeat(
                    self._starts[feature_indices[row_entries]] - offsets(sizes)[:-1],
                    sizes,
                )
                products = (
                    np.repeat(weights[row_entries], sizes) * self._weights[postings]
                )
                kernel[string_indices[row_entries[0]]] = np.bincount(
                    self._owners[postings], products, self._count
                )
        return kernel

    def embed(self, strings: Sequence[str]) -> np.ndarray:
        return self.kernel(strings) @ self._whitening

    def subsequence_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the weights that express ``embed(x) @ coefficients`` as a sum over the subsequences of ``x``."""
        return np.add.reduceat(
            self._weights * (self._whitening @ coefficients)[self._owners], self._starts
        )


def select_subsequence_features(
    strings: Sequence[str], subsequences: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Filter ``subsequence_features`` to ``subsequences``, replacing each code with its index in that array."""
    index = pd.Index(subsequences)
    for string_indices, codes, weights in subsequence_features(strings):
        feature_indices = index.get_indexer(codes)
        yield string_indices[feature_indices >= 0], feature_indices[
            feature_indices >= 0
        ], weights[feature_indices >= 0]
