"""Tokenize documents and bin-pack them into as few training sequences as possible, splitting only oversized ones.

Chunks are randomly assigned to bounded-size shards, so every shard follows the corpus's length
distribution regardless of sources and duplicates. Each shard is packed by an island-model genetic
algorithm, with one Spark group per island. Between epochs, a shuffle migrates each island's best
packing to the next island in a ring.
"""

import math
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from lastro.llm.bin_evolution import Island
from lastro.llm.corpus import (
    corpus_bytes,
    choose_group_count,
    select_id_and_text,
    map_blocks,
    settle,
)
from lastro.llm.parcels import (
    Inbox,
    deliver,
    map_blocks_to_messages,
    send_to_self,
    reply_indices,
    send,
)
from lastro.llm.words import TokenizedTexts, offsets, encode_utf8, word_hashes
from lastro.session import materialize_and_measure

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_GROUP_BYTES = 24 << 20
_WORD_BATCH_SIZE = 500
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_POPULATION_SCHEMA = (
    "shard long, island int, lengths array<long>, packing array<long>, cost double"
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Parameters for the genetic search. ``generations`` is per island and per epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 20
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (unsigned 32-bit, little-endian).
    A null or empty text yields only ``end_id``; null and duplicate ids pass through. ``tokenizer_file``
    is read on the driver. Set ``by_word`` for a tokenizer that drops whitespace and encodes words
    independently: each distinct word in the corpus is then tokenized once, which is several times faster.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    if not by_word:
        return map_blocks(
            select_id_and_text(docs),
            partial(_chunk_whole_texts, definition, capacity, end_id),
            schema,
        )
    groups = choose_group_count(docs.sparkSession, corpus_bytes(docs), _GROUP_BYTES)
    encoded = deliver(
        map_blocks_to_messages(docs, partial(_emit_distinct_words, groups)),
        groups,
        partial(_encode_group, definition),
    )
    return deliver(encoded, groups, partial(_chunk_block, capacity, end_id), schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    replaced and all others are preserved. Sequences are filled contiguously from offset 0.
    """
    length = F.col("length").cast("long")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    items = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), validated_length.alias("length")
    )
    items, num_items = materialize_and_measure(
        items.withColumn("number", F.monotonically_increasing_id()), F.count("*")
    )
    num_shards = max(1, math.ceil(num_items / config.shard_pieces))
    items = items.withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(num_shards)))

    packings = _find_best_packings(items, num_shards, capacity, config)
    bin_assignments = packings.select(
        "shard", F.posexplode("packing").alias("item", "bin")
    )
    item_index = (
        F.row_number().over(Window.partitionBy("shard").orderBy("length", "number")) - 1
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("shard", "bin").orderBy("item")
    )
    return (
        items.withColumn("item", item_index)
        .join(bin_assignments.hint("merge"), ["shard", "item"])
        .select(
            "piece.*",
            (F.shiftleft("shard", 32) + F.col("bin")).alias("sequence_id"),
            (cumulative_length - F.col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the start ``offsets`` of its chunks."""
    grouped_chunks = packed_chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped_chunks.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def encode_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> pa.Array:
    """Return the token ids of each word. Words are batched into one text to amortize per-call overhead."""
    ids, token_offsets = array("I"), []
    for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
        prefixed_words = [
            f" {word.decode(errors='replace')}"
            for word in words[batch_start : batch_start + _WORD_BATCH_SIZE]
        ]
        encoding = tokenizer.encode("".join(prefixed_words), add_special_tokens=False)
        word_starts = offsets(list(map(len, prefixed_words)))[:-1]
        token_offsets.append(
            len(ids)
            + np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        )
        ids.extend(encoding.ids)
    return pa.LargeListArray.from_arrays(
        np.concatenate([*token_offsets, [len(ids)]]), np.array(ids, _TOKEN_ID_DTYPE)
    )


def _build_chunk_batch(
    capacity: int, end_id: int, doc_ids: pa.Array, encoded: Iterable[Sequence[int]]
) -> pa.RecordBatch:
    chunks = []
    for doc_id, token_ids in zip(doc_ids.to_pylist(), encoded, strict=True):
        ids = np.append(token_ids, end_id).astype(_TOKEN_ID_DTYPE)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return pa.record_batch(list(map(list, zip(*chunks))), _CHUNK_SCHEMA)


def _chunk_whole_texts(
    definition: Broadcast, capacity: int, end_id: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    encode = partial(
        Tokenizer.from_str(definition.value).encode, add_special_tokens=False
    )
    encoded = (
        encode(text.decode(errors="replace")).ids for text in encode_utf8(block["text"])
    )
    yield _build_chunk_batch(capacity, end_id, block["doc_id"], encoded)


def _emit_distinct_words(
    groups: int, number: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Send each distinct word, terminated by a space, to the group that tokenizes it."""
    words = TokenizedTexts(block["text"])
    doc_ids = block["doc_id"]
    group_ids = (word_hashes(words.vocabulary) % groups).astype(np.int32)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    yield send_to_self(
        "block",
        number,
        doc_ids.fill_null(0).to_numpy(),
        null_mask,
        words.bounds,
        words.codes,
        group_ids,
    )
    word_bytes = np.frombuffer(b" ".join([*words.vocabulary, b""]), np.uint8)
    yield send(
        "words",
        number,
        np.repeat(group_ids, np.fromiter(map(len, words.vocabulary), int) + 1),
        word_bytes,
    )


def _encode_group(definition: Broadcast, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    yield inbox.forward("block")
    if "words" in inbox:
        (word_bytes,) = inbox.open("words")
        words = TokenizedTexts(pa.array([word_bytes.tobytes()]))
        encoded = encode_words(
            Tokenizer.from_str(definition.value), words.vocabulary
        ).take(words.codes)
        senders = inbox.senders("words")[word_bytes == ord(" ")]
        lengths = encoded.value_lengths().to_numpy()
        yield send("lengths", inbox.address, senders, lengths)
        yield send(
            "ids", inbox.address, np.repeat(senders, lengths), encoded.values.to_numpy()
        )


def _chunk_block(capacity: int, end_id: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    doc_ids, null_mask, bounds, codes, group_ids = inbox.open("block")
    encoded = [[]] * len(doc_ids)
    if "ids" in inbox:
        replies = pa.LargeListArray.from_arrays(
            offsets(*inbox.open("lengths")), *inbox.open("ids")
        )
        word_tokens = replies.take(reply_indices(group_ids)[codes])
        encoded = np.split(
            word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[bounds[1:-1]]
        )
    yield _build_chunk_batch(
        capacity, end_id, pa.array(doc_ids, mask=null_mask), encoded
    )


def _find_best_packings(
    items: DataFrame, num_shards: int, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    """Return the best packing found for each shard: one bin index per chunk, ordered by chunk length."""
    population = (
        items.groupBy("shard")
        .agg(F.sort_array(F.collect_list("length")).alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
    )
    # Set the partition count explicitly: islands are CPU-heavy but small, so AQE would coalesce them into one task.
    num_partitions = min(
        num_shards * config.islands,
        int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    for epoch in range(config.epochs):
        islands = population.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        population = islands.applyInArrow(
            _make_breed_fn(capacity, config, epoch), _POPULATION_SCHEMA
        )
    return settle(
        population.groupBy("shard").agg(
            F.min(F.struct("cost", "packing"))["packing"].alias("packing")
        )
    )


def _make_breed_fn(capacity: int, config: GeneticSearchConfig, epoch: int):
    def evolve_island(population: pa.Table) -> pa.Table:
        shard_id = population["shard"][0].as_py()
        island_id = population["island"][0].as_py()
        lengths = population["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard_id, island_id, epoch]),
        )
        if epoch:
            packings = [packing.values.to_numpy() for packing in population["packing"]]
        else:
            packings = island.founders(config.population)
        packings = island.evolve(packings, config.population, config.generations)
        target_islands = [(island_id + 1) % config.islands] + [island_id] * len(
            packings
        )
        packings = [packings[0], *packings]
        return pa.table(
            {
                "shard": [shard_id] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(target_islands),
                "packing": packings,
                "cost": list(map(island.cost, packings)),
            }
        )

    return evolve_island
