import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lastro.llm.bin_evolution import Island
from lastro.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    tokenize_and_chunk,
    encode_words,
    pack_chunks,
)
from lastro.llm.queries import packed_documents
from tests.builders import read_rows
from tests.compare import collect_rows
from tests.llm.corpora import documents, build_edge_case_rows


def count_tokens_per_sequence(chunks: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == token_counts[chunk["sequence_id"]]
        token_counts[chunk["sequence_id"]] += chunk["length"]
    return list(token_counts.values())


def generate_triplet_items(num_bins: int) -> np.ndarray:
    """Generate item triplets that exactly fill ``num_bins`` bins of capacity 1,000, a hard case for greedy packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
def test_chunks_match_tokenizer_and_pack_into_fewest_sequences(
    spark, tokenizer_dir, small_blocks, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = Counter()
    for doc in read_rows(data_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk_tokens = token_ids[start : start + 2048]
            expected[
                doc["doc_id"],
                chunk_index,
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens),
            ] += 1
    chunks = collect_rows(packed_documents(spark, data_dir))
    assert Counter(tuple(chunk.values())[:5] for chunk in chunks) == expected
    token_counts = count_tokens_per_sequence(chunks)
    assert max(token_counts) <= 2048 and len(token_counts) == math.ceil(
        sum(token_counts) / 2048
    )


def test_batch_encoding_matches_per_word_encoding_under_unicode_normalization(
    tokenizer_dir,
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    rng = random.Random(0)
    # Synthetic words mixing letters, combining marks, characters that compose or decompose, and Unicode spaces.
    parts = [
        *"aE's1İΣ😀\u0301\u0323\u0344\u0f73\u0f72\u1100\u1161\u212b\u0958\xa0\u2003\x85\x00",
        "<|endoftext|>",
    ]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(20_000)]
    batch_encoded = encode_words(tokenizer, list(map(str.encode, words))).to_pylist()
    assert batch_encoded == [
        tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]


def test_texts_without_tokens_yield_only_eos_token(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr("lastro.llm.corpus.BLOCK_BYTES", 1)
    monkeypatch.setattr("lastro.llm.packing._GROUP_BYTES", 2)
    docs_df = documents(spark, [None, " ", "\xa0", "\xa0 !"])
    chunks_df = tokenize_and_chunk(
        docs_df, f"{tokenizer_dir}/word_bpe_49k.json", end_id=7, by_word=True
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(chunks_df.collect())
    ] == [[7], [7], [7], [256, 7]]


def test_packed_sequences_decode_to_original_texts(spark, tokenizer_dir, small_blocks):
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [text for _, text in build_edge_case_rows()]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), tokenizer_path, capacity=256, end_id=50256
    )
    packed_df = pack_chunks(chunks_df, 256, GeneticSearchConfig(shard_pieces=100))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    token_ids = defaultdict(list)
    for chunk in sorted(packed_df.collect()):
        token_ids[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    decoded = Tokenizer.from_file(tokenizer_path).decode_batch(
        list(token_ids.values()), skip_special_tokens=False
    )
    assert decoded == [f"{text or ''}<|endoftext|>" for text in texts]


def test_offspring_are_valid_packings_and_crossover_inherits_donor_bin():
    island = Island(generate_triplet_items(40), 1000, np.random.default_rng(1))
    receiver, donor = island.founders(2)

    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    for _ in range(20):
        crossover_child = island.crossover(receiver, donor)
        assert get_bins(crossover_child) & (get_bins(donor) - get_bins(receiver))
        for child in (crossover_child, island.mutate(receiver)):
            assert (
                child.min() == 0
                and 0 < island.loads(child).min()
                and island.loads(child).max() <= 1000
            )


def test_genetic_search_improves_on_initial_population_for_hard_case(spark):
    lengths = generate_triplet_items(100)
    initial_population = Island(lengths, 1000, np.random.default_rng(0)).founders(12)
    chunks_df = spark.createDataFrame(
        [(int(length), "x", "x") for length in lengths],
        "length int, shard string, offset string",
    )
    packed_rows = collect_rows(
        pack_chunks(chunks_df, 1000, GeneticSearchConfig(generations=150))
    )
    assert list(packed_rows[0]) == ["length", "shard", "sequence_id", "offset"]
    token_counts = count_tokens_per_sequence(packed_rows)
    assert max(token_counts) <= 1000 and 100 <= len(token_counts) < min(
        packing.max() + 1 for packing in initial_population
    )


def test_rejects_chunk_larger_than_capacity(spark):
    with pytest.raises(Exception, match="lengths must be 1 to 10"):
        pack_chunks(spark.createDataFrame([(11,)], "length int"), 10)
