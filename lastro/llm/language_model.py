"""A hierarchical Pitman-Yor bigram language model, fitted by Gibbs sampling.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the tokens that follow it. Each table contributes one customer to a shared parent restaurant,
whose base distribution is uniform over the vocabulary plus one unknown word (Teh, "A hierarchical
Bayesian language model based on Pitman-Yor processes", 2006).

The model is never collected onto one machine. Its *cells*, one per (context, word) pair, are
hash-partitioned on both keys into a square grid of *tiles*, so a frequent word is spread across a
row or column of tiles. The vocabulary is partitioned into the same number of *shards*. A Gibbs sweep
alternates between two steps:

* shards sum each restaurant's table counts, resample the parent's table counts, and draw two Gamma
  variables per word, given which all cells are conditionally independent;
* tiles resample each cell's table count. Singleton cells always have one table and are skipped.

Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    corpus_bytes,
    choose_group_count,
    settle,
)
from lastro.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    deliver,
    map_blocks_to_messages,
    send_to_self,
    send,
)
from lastro.llm.seating import sample_table_counts
from lastro.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    chain,
    offsets,
    word_hashes,
)
from lastro.session import scratch_folder, settings_applied

TILE_BYTES = 14 << 20
UNIGRAM_SMOOTHING = 0.1

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Hyperparameters of the context and parent processes. Discounts are between 0 and 1; strengths are positive."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0

    def new_parent_table(self, parent_tables: int, vocabulary_size: int) -> float:
        """Return the weight of opening a new parent table for a given word."""
        return (self.parent_strength + self.parent_discount * parent_tables) / (
            vocabulary_size + 1
        )


@dataclass(frozen=True)
class ModelSummary:
    """Global model parameters and counts. ``parents`` holds the parent's (customers, tables) per sample."""

    prior: PitmanYorPrior
    side: int
    tokens: int
    vocabulary_size: int
    parents: tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class LanguageModel:
    parts: DataFrame
    summary: ModelSummary


def fit_language_model(
    docs: DataFrame,
    prior: PitmanYorPrior = PitmanYorPrior(),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    tile_bytes: int = TILE_BYTES,
) -> LanguageModel:
    """Fit the model on all tokens, keeping ``samples`` Gibbs samples after ``burn_in`` sweeps.

    The chain starts with one table per cell. Null texts are treated as empty and contribute only an
    end-of-text token. Rows are not deduplicated. If the corpus is empty, every token is out of vocabulary.
    """
    spark = docs.sparkSession
    side = math.isqrt(choose_group_count(spark, corpus_bytes(docs), tile_bytes) - 1) + 1
    num_partitions = side * side
    with scratch_folder(spark, "language_model") as scratch_dir:
        bigrams = map_blocks_to_messages(docs, partial(_count_bigrams, side))
        cells = _materialize_messages(
            deliver(bigrams, num_partitions, partial(_merge_cells, side)),
            f"{scratch_dir}/cells",
        )
        words = _materialize_messages(
            deliver(_filter_by_kind(cells, "uses"), num_partitions, _merge_words),
            f"{scratch_dir}/words",
        )
        num_tokens, vocabulary_size = _sum_counters(words)

        retained_samples, parent_samples = [], []
        state, parent_totals = _filter_by_kind(cells, "shared"), (0, vocabulary_size)
        for sweep in range(burn_in + samples):
            cell_updates = deliver(
                state,
                num_partitions,
                partial(
                    _sample_cell_tables, prior, side, parent_totals[0], seed, sweep
                ),
            )
            new_table = prior.new_parent_table(parent_totals[1], vocabulary_size)
            parent_updates = deliver(
                cell_updates.union(words),
                num_partitions,
                partial(_sample_parent_tables, prior, new_table, seed, sweep),
            )
            sweep_output = _materialize_messages(
                parent_updates, f"{scratch_dir}/sweep_{sweep}"
            )
            state, parent_totals = _filter_by_kind(cells, "shared").union(
                _filter_by_kind(sweep_output, "weights")
            ), _sum_counters(sweep_output)
            if sweep >= burn_in:
                retained_samples.append(
                    _filter_by_kind(
                        sweep_output, f"cell_seating_{sweep}", f"word_seating_{sweep}"
                    )
                )
                parent_samples.append(parent_totals)

        model_messages = reduce(
            DataFrame.union,
            retained_samples,
            _filter_by_kind(cells, "single", "shared").union(words),
        )
        parts = settle(
            deliver(
                model_messages,
                num_partitions,
                partial(_combine_samples, range(burn_in, burn_in + samples)),
            )
        )
    return LanguageModel(
        parts,
        ModelSummary(prior, side, num_tokens, vocabulary_size, tuple(parent_samples)),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, passes: int = 2
) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score``
    and ``perplexity``.

    ``score`` is the text's log10 probability, with each token's probability averaged over the Gibbs
    samples. ``unigram_score`` is a baseline from a unigram model with add-0.1 smoothing. Null and
    empty texts are scored as a single end-of-text token; null and duplicate ids are preserved.

    Word and bigram lookups are deduplicated within each block. Each of the ``passes`` scores one hash
    bucket of documents and cleans up its shuffle files before the next begins.
    """
    summary = model.summary
    num_partitions = choose_group_count(
        docs.sparkSession, corpus_bytes(docs) // passes, TILE_BYTES
    )

    def score_bucket(bucket: int) -> DataFrame:
        bucket_docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == bucket)
        requests = map_blocks_to_messages(
            bucket_docs, partial(_send_lookup_requests, summary.side)
        ).union(model.parts)
        responses = deliver(
            requests,
            summary.side**2,
            partial(_serve_lookup_requests, len(summary.parents)),
        )
        return settle(
            deliver(
                responses,
                num_partitions,
                partial(_score_block, summary),
                _SCORES_SCHEMA,
            )
        )

    scores = reduce(DataFrame.union, map(score_bucket, range(passes)))
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


def _materialize_messages(messages: DataFrame, path: str) -> DataFrame:
    spark = messages.sparkSession
    with settings_applied(spark, SHUFFLE_CLEANUP_CONF):
        messages.write.partitionBy("kind").parquet(path, compression="none")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def _filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.where(F.col("kind").isin(*kinds))


def _sum_counters(messages: DataFrame) -> tuple[int, int]:
    first, second = messages.agg(
        F.sum(F.get("tally", 0)), F.sum(F.get("tally", 1))
    ).first()
    return first or 0, second or 0


def _tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's vocabulary hashes, each token's vocabulary index, and the token count per text.

    The end-of-text token is the empty string and is also the context of the next text's first token.
    The vocabulary is sorted by descending frequency because small indices compress well.
    """
    words = TokenizedTexts(block["text"], LOWERCASE_TABLE)
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.argsort(frequency_order).astype(np.int32)
    return (
        word_hashes([*words.vocabulary, b""])[frequency_order],
        ranks[codes],
        words.counts + 1,
    )


def _bigram_codes(codes: np.ndarray, vocabulary_size: int) -> np.ndarray:
    return np.roll(codes, 1).astype(np.int64) * vocabulary_size + codes


def _shard_ids(hashes: np.ndarray, side: int) -> np.ndarray:
    return (hashes % (side * side)).astype(np.int32)


def _tile_ids(
    context_shards: np.ndarray, word_shards: np.ndarray, side: int
) -> np.ndarray:
    return context_shards % side * side + word_shards % side


def _cell_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a 48-bit hash key per cell, wide enough to distinguish the roughly one million cells in a tile."""
    return (chain(contexts, words) >> 16).astype(np.int64)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _index_cell_words(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cells' distinct word hashes and the indices of each cell's context and word in that array."""
    unique_words, indices = np.unique(
        np.concatenate([contexts, words]), return_inverse=True
    )
    return unique_words, indices[: len(contexts)], indices[len(contexts) :]


def _count_bigrams(
    side: int, number: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    hashes, codes, _ = _tokenize_block(block)
    bigrams, counts = np.unique(_bigram_codes(codes, len(hashes)), return_counts=True)
    (contexts, words), shards = np.divmod(bigrams, len(hashes)), _shard_ids(
        hashes, side
    )
    yield send(
        "pairs",
        number,
        _tile_ids(shards[contexts], shards[words], side),
        hashes[contexts],
        hashes[words],
        counts,
    )


def _merge_cells(side: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    contexts, words, counts = inbox.open("pairs")
    keys, key_indices = np.unique(_cell_keys(contexts, words), return_inverse=True)
    source_indices = np.empty(len(keys), np.int64)
    source_indices[key_indices] = np.arange(len(key_indices))
    contexts, words, counts = (
        contexts[source_indices],
        words[source_indices],
        _sum_by_index(key_indices, counts, len(keys)),
    )
    is_singleton = counts == 1
    yield send_to_self("single", inbox.address, keys[is_singleton])
    yield send_to_self(
        "shared",
        inbox.address,
        contexts[~is_singleton],
        words[~is_singleton],
        counts[~is_singleton],
    )

    unique_words, context_indices, word_indices = _index_cell_words(contexts, words)
    word_stats = [
        _sum_by_index(*args, len(unique_words))
        for args in (
            (word_indices, counts),
            (context_indices, is_singleton),
            (word_indices, is_singleton),
        )
    ]
    yield send(
        "uses", inbox.address, _shard_ids(unique_words, side), unique_words, *word_stats
    )


def _merge_words(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Aggregate each word's frequency and its singleton cell counts, both as context and as predicted word."""
    hashes, *word_stats = inbox.open("uses")
    hashes, indices = np.unique(hashes, return_inverse=True)
    counts, *singleton_counts = (
        _sum_by_index(indices, stat, len(hashes)) for stat in word_stats
    )
    yield send_to_self(
        "vocabulary",
        inbox.address,
        hashes,
        counts,
        *singleton_counts,
        tally=(counts.sum(), len(hashes)),
    )


def _sample_cell_tables(
    prior: PitmanYorPrior,
    side: int,
    parent_customers: int,
    seed: int,
    sweep: int,
    inbox: Inbox,
) -> Iterator[pa.RecordBatch]:
    contexts, words, counts = inbox.open("shared")
    unique_words, context_indices, word_indices = _index_cell_words(contexts, words)
    shards, table_counts = _shard_ids(unique_words, side), np.ones(
        len(counts), np.int64
    )
    if "weights" in inbox:
        context_weights, word_weights = (
            weight.astype(float) for weight in inbox.answers("weights", shards)
        )
        new_table = (
            context_weights[context_indices]
            * word_weights[word_indices]
            / (prior.parent_strength + parent_customers)
        )
        table_counts = sample_table_counts(
            counts,
            new_table,
            prior.discount,
            np.random.default_rng([seed, sweep, 0, inbox.address]),
        )
    yield send_to_self(f"cell_seating_{sweep}", inbox.address, table_counts)
    totals = [
        _sum_by_index(indices, table_counts, len(unique_words))
        for indices in (context_indices, word_indices)
    ]
    yield send("tables", inbox.address, shards, unique_words, *totals)


def _sample_parent_tables(
    prior: PitmanYorPrior, new_table: float, seed: int, sweep: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    yield inbox.forward(f"cell_seating_{sweep}")
    if "vocabulary" not in inbox:
        return
    rng = np.random.default_rng([seed, sweep, 1, inbox.address])
    hashes, counts, context_tables, customers = inbox.open("vocabulary")
    if "tables" in inbox:
        received_hashes, context_totals, word_totals = inbox.open("tables")
        indices = np.searchsorted(hashes, received_hashes)
        context_tables += _sum_by_index(indices, context_totals, len(hashes))
        customers += _sum_by_index(indices, word_totals, len(hashes))
    table_counts = sample_table_counts(
        customers, np.full(len(hashes), new_table), prior.parent_discount, rng
    )
    counters = (customers.sum(), table_counts.sum())
    yield send_to_self(
        f"word_seating_{sweep}",
        inbox.address,
        counts - context_tables,
        counts - customers,
        table_counts,
        tally=counters,
    )
    if "tables" in inbox:
        context_weights = rng.gamma(
            prior.strength / prior.discount + context_tables, prior.discount
        ).astype(np.float32)
        word_weights = rng.gamma(
            customers - prior.parent_discount * table_counts + new_table
        ).astype(np.float32)
        yield send(
            "weights",
            inbox.address,
            inbox.senders("tables"),
            context_weights[indices],
            word_weights[indices],
        )


def _combine_samples(sweeps: range, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Combine the retained Gibbs samples into the model's cell and word lookup data.

    Cells store their count and their number of tables beyond the first, summed over samples. Words
    store each sample separately, with context tables and parent customers encoded as differences from
    the word's count. Keys are delta-encoded.
    """
    if "single" in inbox:
        (singleton_keys,), (contexts, words, counts) = inbox.open("single"), inbox.open(
            "shared"
        )
        extra_tables = sum(
            inbox.open(f"cell_seating_{sweep}")[0] - 1 for sweep in sweeps
        )
        keys = np.append(singleton_keys, _cell_keys(contexts, words))
        cell_columns = np.append(np.ones_like(singleton_keys), counts), np.append(
            np.zeros_like(singleton_keys), extra_tables
        )
        order = np.argsort(keys)
        yield send_to_self(
            "cells",
            inbox.address,
            _delta_encode(keys[order]),
            *(column[order] for column in cell_columns),
        )
    if "vocabulary" in inbox:
        hashes, counts, *_ = inbox.open("vocabulary")
        sample_columns = [
            column for sweep in sweeps for column in inbox.open(f"word_seating_{sweep}")
        ]
        yield send_to_self(
            "words", inbox.address, _delta_encode(hashes), counts, *sample_columns
        )


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    return np.ediff1d(keys, to_begin=keys[:1])


def _send_lookup_requests(
    side: int, number: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    hashes, codes, lengths = _tokenize_block(block)
    bigrams, _ = np.unique(_bigram_codes(codes, len(hashes)), return_counts=True)
    (contexts, words), shards, doc_ids = (
        np.divmod(bigrams, len(hashes)),
        _shard_ids(hashes, side),
        block["doc_id"],
    )
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    yield send_to_self(
        "block",
        number,
        doc_ids.fill_null(0).to_numpy(),
        null_mask,
        lengths,
        codes,
        shards,
    )
    yield send("words_asked", number, shards, hashes)
    tiles = _tile_ids(shards[contexts], shards[words], side)
    yield send(
        "cells_asked", number, tiles, _cell_keys(hashes[contexts], hashes[words])
    )


def _serve_lookup_requests(samples: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Respond with the model's statistics for each requested word and cell, or zeros for unseen keys."""
    yield inbox.forward("block")
    for kind, num_columns in (("words", 1 + 3 * samples), ("cells", 2)):
        if f"{kind}_asked" not in inbox:
            continue
        key_deltas, *columns = (
            inbox.open(kind)
            if kind in inbox
            else [np.zeros(0, np.int64)] * (1 + num_columns)
        )
        indices = pd.Index(np.cumsum(key_deltas)).get_indexer(
            *inbox.open(f"{kind}_asked")
        )
        responses = [np.append(column, 0)[indices] for column in columns]
        yield send(kind, inbox.address, inbox.senders(f"{kind}_asked"), *responses)


def _score_block(summary: ModelSummary, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    prior = summary.prior
    samples = len(summary.parents)
    doc_ids, null_mask, lengths, codes, shards = inbox.open("block")
    bigrams, bigram_indices = np.unique(
        _bigram_codes(codes, len(shards)), return_inverse=True
    )
    contexts, words = np.divmod(bigrams, len(shards))
    counts, *sample_columns = inbox.answers("words", shards)
    bigram_counts, extra_tables = inbox.answers(
        "cells", _tile_ids(shards[contexts], shards[words], summary.side)
    )

    weight = bigram_counts - prior.discount * (
        (bigram_counts > 0) + extra_tables / samples
    )
    for sample, (parent_customers, parent_tables) in enumerate(summary.parents):
        *count_deltas, table_counts = sample_columns[3 * sample : 3 * sample + 3]
        context_tables, customers = counts - count_deltas
        new_table = prior.new_parent_table(parent_tables, summary.vocabulary_size)
        parent_probs = (
            customers - prior.parent_discount * table_counts + new_table
        ) / (prior.parent_strength + parent_customers)
        weight += (
            (prior.strength + prior.discount * context_tables)[contexts]
            * parent_probs[words]
            / samples
        )
    # A word occurs equally often as a context and as a token, so its unigram count is also its context count.
    bigram_log_probs = np.log10(weight / (prior.strength + counts[contexts]))
    smoothed_total = summary.tokens + UNIGRAM_SMOOTHING * (summary.vocabulary_size + 1)
    unigram_log_probs = np.log10((counts + UNIGRAM_SMOOTHING) / smoothed_total)

    doc_starts = offsets(lengths)[:-1]
    yield pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=null_mask),
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0)[codes], doc_starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(unigram_log_probs[codes], doc_starts),
            "score": np.add.reduceat(bigram_log_probs[bigram_indices], doc_starts),
        }
    )
