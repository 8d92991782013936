import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lastro.llm.alignment import banded_edit_distance, within_edit_distance
from lastro.llm.near_duplicates import (
    drop_near_duplicates,
    kmer_sequences,
    find_near_duplicate_clusters,
    sketch_buckets,
)
from lastro.llm.queries import document_classes
from tests.builders import read_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    build_edge_case_rows,
    generate_words,
    split_words,
)


def edit_distance(left, right) -> int:
    right, offsets = np.array(right), np.arange(len(right) + 1)
    row = offsets
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def brute_force_classes(texts: list[str]) -> list[int]:
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    kmers = [
        [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
        for words in tokenized
    ]
    kmer_sets, cluster_ids = list(map(set, kmers)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        max_length = max(len(kmers[i]), len(kmers[j]))
        is_candidate = (
            cluster_ids[i] != cluster_ids[j]
            and 5 * sum(kmer in kmer_sets[j] for kmer in kmers[i]) >= 4 * max_length
        )
        if is_candidate and 5 * edit_distance(kmers[i], kmers[j]) <= max_length:
            target_id, source_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.random()}"
        ] * rng.randint(0, 1)
    return words


def collect_class_ids(clusters_df) -> list[int]:
    return [row.class_id for row in sorted(clusters_df.collect())]


@pytest.mark.parametrize("strip", [3, 2048])
def test_banded_edit_distance_matches_full_matrix(monkeypatch, strip):
    monkeypatch.setattr("lastro.llm.alignment._STRIP_COLUMNS", strip)
    monkeypatch.setattr("lastro.llm.alignment._FIRST_BAND", 1)
    rng = np.random.default_rng(0)
    for _ in range(1500):
        left, right = (rng.integers(3, size=rng.integers(25)) for _ in range(2))
        distance = edit_distance(left, right)
        band = abs(len(left) - len(right)) + int(rng.integers(12))
        banded_distance = banded_edit_distance(left, right, band)
        assert (
            banded_distance == distance
            if distance <= band
            else banded_distance >= distance
        )
        assert within_edit_distance(left, right, band) == (distance <= band)


def test_sketches_are_sensitive_to_order_and_repetition():
    prefix = generate_words(1, 300)
    suffix = generate_words(2, 300)
    texts = [
        prefix + suffix,
        apply_random_edits(prefix + suffix, 2, random.Random(0)),
        suffix + prefix,
        (prefix + suffix) * 2,
    ]
    original, *variants = sketch_buckets(
        kmer_sequences(pa.array(map(" ".join, texts)), 5), 400, 4
    )
    edited_similarity, swapped_similarity, doubled_similarity = (
        np.mean(original == buckets) for buckets in variants
    )
    assert (
        edited_similarity > 0.8
        and swapped_similarity < 0.2
        and doubled_similarity < 0.2
    )


def test_clusters_match_brute_force_on_variants_edit_chains_and_boilerplate(
    spark, as_if_large, small_blocks
):
    rng = random.Random(1)
    variants = [
        apply_random_edits(generate_words(1, 120), rng.randint(0, 9), rng)
        for _ in range(60)
    ]
    edit_chain = [generate_words(2, 150)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, rng))
    boilerplate = [
        generate_words(3, 70) + generate_words(100 + i // 2, 22 + i % 2)
        for i in range(40)
    ]
    swapped = [
        generate_words(4, 80) + generate_words(5, 80),
        generate_words(5, 80) + generate_words(4, 80),
    ]
    texts = [" ".join(words) for words in variants + edit_chain + boilerplate + swapped]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 20 < len(set(expected)) < 60
    assert (
        collect_class_ids(
            find_near_duplicate_clusters(documents(spark, texts), slice_kmers=700)
        )
        == expected
    )


def test_clusters_match_brute_force_on_sample_documents(spark, small_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_class_ids(document_classes(spark, small_dir)) == brute_force_classes(
        texts
    )


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    long_text = dict(build_edge_case_rows())[10]
    rows = [
        *build_edge_case_rows(),
        (12, f"new start {long_text[:90_000]} and {long_text[90_000:]} end"),
        (13, "ONE"),
    ]
    docs_df = documents(spark, rows)
    assignments = find_near_duplicate_clusters(docs_df).collect()
    assert len(assignments) == len(rows)
    duplicates = {
        (row.doc_id, row.class_id) for row in assignments if row.doc_id != row.class_id
    }
    assert duplicates == {(2, 1), (3, 1), (None, 1), (12, 10), (13, 4)}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row for row in rows if row[0] not in (2, 3, 12, 13)} - {(None, None)}
    assert sorted(map(repr, expected)) == sorted(
        repr((row.doc_id, row.text)) for row in deduplicated_df.collect()
    )
