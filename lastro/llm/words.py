"""Tokenize blocks of texts into numpy arrays and hash word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    all_bytes = bytes(range(256))
    return bytes(
        _SPACE if byte in separators else byte
        for byte in (all_bytes.lower() if lower_case else all_bytes)
    )


PRESERVE_CASE_TABLE = _build_translation_table(WHITE_SPACE, lower_case=False)
LOWERCASE_TABLE = _build_translation_table(WHITE_SPACE, lower_case=True)
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)


def offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive spans with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Return each text as UTF-8 ``bytes``, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def _split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and each text's start offset in it followed by the total word count."""
    raw = encode_utf8(texts)
    text_starts = offsets([len(text) + 1 for text in raw])
    raw = np.frombuffer(
        b" ".join([b"", *raw, b""]).translate(translation_table), np.uint8
    )
    in_word = raw != _SPACE
    starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    ends = np.flatnonzero(in_word[1:] < in_word[:-1])
    buffers = [
        None,
        pa.py_buffer(offsets(np.subtract(ends, starts, out=ends))),
        pa.py_buffer(raw[in_word]),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, text_starts)


class TokenizedTexts:
    """The words of a block of texts, flattened and dictionary-encoded.

    ``codes`` holds each word's index in ``vocabulary``, the distinct words as bytes. Text ``i`` has
    ``counts[i]`` words starting at offset ``bounds[i]``. Per-word computations run once per
    vocabulary entry, since the vocabulary is much smaller than the total word count.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE):
        words, self.bounds = _split_words(texts, translation_table)
        # Arrow's default allocator would retain the hash table's memory, so numpy could not reuse it.
        encoded = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word."""
        return word_hashes(self.vocabulary)[self.codes]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every n-gram of ``size`` words within a single text."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        text_ids = np.repeat(np.arange(len(ngram_counts), dtype=np.int32), ngram_counts)
        return (
            text_ids,
            np.arange(len(text_ids)) + (self.bounds - offsets(ngram_counts))[text_ids],
        )

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return [values[start:end] for start, end in zip(self.bounds, self.bounds[1:])]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers for each text."""
        return np.diff(offsets(values)[self.bounds])


def word_hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chain(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash, using the SplitMix64 multipliers."""
    mixed = left * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 32
    mixed += right
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 29
    return mixed


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` hashes, using recursive doubling."""
    if size == 1:
        return hashes
    shift = size // 2
    half_hashes = ngram_hashes(hashes, size - shift)
    return chain(half_hashes[:-shift], half_hashes[shift:])
