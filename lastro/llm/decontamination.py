"""Detect benchmark contamination in training documents using winnowing fingerprints.

The fingerprint of a window of words is the minimum hash of its k-grams (Schleimer, Wilkerson and
Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Adjacent windows usually
select the same k-gram, so there are few distinct fingerprints. Identical windows always select the
same one, so no shared span at least one window long is missed.

Training fingerprints are matched against the benchmark in two stages. A fixed-size Bloom filter
discards nearly all of them map-side. The rest are expanded to their source windows and joined with
the benchmark windows on fingerprint and passage text, so the result is exact for any benchmark size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.corpus import (
    text_or_empty,
    select_id_and_text,
    map_blocks,
    settle,
    text_key,
)
from lastro.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    chain,
    changes,
    ngram_hashes,
)
from lastro.operators.joins import join_lookup

WINDOW_WORDS = 10
GRAM_WORDS = 6
BLOOM_FILTER_BITS = 1 << 26

_WINDOW_BATCH_SIZE = 20_000
_WINDOW_SCHEMA = "fingerprint long, passage binary, start long, length long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    sieve_bits: int = BLOOM_FILTER_BITS,
) -> DataFrame:
    """Find the spans of each document that match benchmark text.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole
    item if it is shorter. ``spans`` are the maximal runs of document words covered by matching windows,
    as ``start`` and exclusive ``end``. Null and empty texts have no words. Items with a null id still
    match but are omitted from ``item_ids``, and duplicate ids are listed once.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    id_type = dict(items.dtypes)["item_id"]
    extract_windows = partial(_extract_benchmark_windows, window_words, gram_words)
    benchmark_windows = settle(
        map_blocks(items, extract_windows, f"item_id {id_type}, {_WINDOW_SCHEMA}")
    )
    lengths = [
        row.length for row in benchmark_windows.select("length").distinct().collect()
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows, sieve_bits)
    )

    schema = f"doc_id long, n_words long, text_key binary, {_WINDOW_SCHEMA}"
    scan_results = settle(
        map_blocks(
            select_id_and_text(docs, text_key()),
            partial(_extract_candidate_windows, lengths, gram_words, bloom_filter),
            schema,
        )
    )
    join_key = F.struct("fingerprint", "passage").alias("window")
    candidates = scan_results.filter(F.col("passage").isNotNull()).select(
        "text_key", "start", "length", join_key
    )
    hits = join_lookup(
        candidates, benchmark_windows.select(join_key, "item_id").distinct(), "window"
    )

    doc_stats = scan_results.filter(F.col("passage").isNull()).select(
        "doc_id", "text_key", "n_words"
    )
    return join_lookup(
        doc_stats, _aggregate_hits_by_text(hits), "text_key", how="left"
    ).select(
        *doc_stats.columns,
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all input columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, **options)
        .filter("n_hit > 0")
        .select("text_key")
        .distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), text_key())
    return join_lookup(
        keyed_docs, contaminated_keys, "text_key", how="left_anti"
    ).select("document.*")


def winnow(hashes: np.ndarray, length: int, gram_words: int) -> np.ndarray:
    """Return the fingerprint (minimum k-gram hash) of each sliding window of ``length`` words."""
    gram_hashes = ngram_hashes(hashes, min(gram_words, length))
    num_windows = max(len(hashes) - length + 1, 0)
    return reduce(
        np.minimum,
        (
            gram_hashes[shift : shift + num_windows]
            for shift in range(max(length - gram_words, 0) + 1)
        ),
    )


def _aggregate_hits_by_text(hits: DataFrame) -> DataFrame:
    """For each text, collect the matching item ids, count the matched words and merge them into spans."""
    windows = F.collect_set(F.struct("start", "length"))
    positions = F.flatten(
        F.transform(
            windows, lambda hit: F.sequence(hit.start, hit.start + hit.length - 1)
        )
    )
    hits_by_text = hits.groupBy("text_key").agg(
        F.sort_array(F.array_distinct(positions)).alias("places"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    next_positions = F.transform("places", lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except("places", next_positions).alias("start"),
        F.array_except(next_positions, "places").alias("end"),
    )
    return hits_by_text.select(
        "text_key", "item_ids", F.size("places").alias("n_hit"), spans.alias("spans")
    )


def _build_window_batches(
    metadata: pa.RecordBatch,
    words: TokenizedTexts,
    length: int,
    row_indices: np.ndarray,
    positions: np.ndarray,
    fingerprints: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the windows at ``positions``, with their passage text and source row's ``metadata``."""
    for batch_start in range(0, len(positions), _WINDOW_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        window_tokens = words.vocabulary[
            words.codes[positions[batch_slice, None] + np.arange(length)]
        ]
        columns = {
            "fingerprint": fingerprints[batch_slice].view(np.int64),
            "passage": pa.array(map(b" ".join, window_tokens.tolist()), pa.binary()),
            "start": positions[batch_slice] - words.bounds[row_indices[batch_slice]],
            "length": np.full(len(window_tokens), length),
        }
        yield pa.record_batch(
            {
                name: metadata[name].take(row_indices[batch_slice])
                for name in metadata.column_names
            }
            | columns
        )


def _extract_benchmark_windows(
    window_words: int, gram_words: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(block["text"], ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    lengths = np.minimum(words.counts, window_words)
    for length in set(lengths.tolist()) - {0}:
        row_indices, positions = words.runs(length)
        row_indices, positions = (
            row_indices[lengths[row_indices] == length],
            positions[lengths[row_indices] == length],
        )
        fingerprints = chain(winnow(hashes, length, gram_words)[positions], length)
        yield from _build_window_batches(
            block.select(["item_id"]),
            words,
            length,
            row_indices,
            positions,
            fingerprints,
        )


def _build_bloom_filter(windows: DataFrame, num_bits: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the fingerprints, aggregated in Spark as one 64-bit word per row.

    ``num_bits`` must be a power of two.
    """
    word_index = F.shiftright(F.pmod("fingerprint", F.lit(num_bits)), 6).alias("cell")
    bitmasks = windows.groupBy(word_index).agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))")
    )
    indices, values = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[indices] = values
    return bitset.view(np.uint64)


def _extract_candidate_windows(
    lengths: list[int], gram_words: int, sieve: Broadcast, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document with null window columns, plus one per window that passes the Bloom filter."""
    words = TokenizedTexts(block["text"], ALPHANUMERIC_TABLE)
    hashes, bitset = words.hashes(), sieve.value
    doc_columns = {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "text_key": block["text_key"],
    }
    nulls = pa.nulls(len(block), pa.int64())
    null_window = {
        "fingerprint": nulls,
        "passage": pa.nulls(len(block), pa.binary()),
        "start": nulls,
        "length": nulls,
    }
    yield pa.record_batch(doc_columns | null_window)
    for length in lengths:
        row_indices, positions = words.runs(length)
        min_hashes = winnow(hashes, length, gram_words)[positions]
        run_starts = np.flatnonzero(changes(min_hashes))
        fingerprints = chain(min_hashes[run_starts], length)
        passes_filter = (
            bitset[(fingerprints >> 6) % len(bitset)] >> (fingerprints & 63) & 1 == 1
        )
        is_candidate = np.repeat(
            passes_filter, np.diff(np.append(run_starts, len(min_hashes)))
        )
        candidates = (
            row_indices[is_candidate],
            positions[is_candidate],
            chain(min_hashes[is_candidate], length),
        )
        yield from _build_window_batches(
            pa.record_batch(doc_columns), words, length, *candidates
        )
