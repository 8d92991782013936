"""Cluster near duplicates with Order MinHash and verify them with banded alignment.

Each text is represented as a sequence of k-mers (shingles of ``kmer_words`` words). A sketch selects
the few occurrence-labelled k-mers with the smallest hashes and keeps them in text order, so two texts
share a sketch only if those k-mers match in value, occurrence number and order (Marcais et al.,
"Locality-sensitive hashing for the edit distance", 2019). Texts with a common sketch share an LSH
*bucket*. They are connected by an edge if their similarity, 1 - edit distance / length of the longer
k-mer sequence, meets the threshold. A *cluster* (the ``class`` column) is a connected component.

Bucket sizes are not capped and candidate pairs are not materialized, yet the clusters are the same
as those from comparing all pairs in each bucket:

1. Each text is aligned with one *pivot*, the most connected text in its buckets. This resolves
   nearly all of a group of duplicates, regardless of its size.
2. A text can match another cluster only if enough of its k-mers occur in other clusters. This
   filters out texts that only share boilerplate.
3. If a bucket still contains multiple clusters, the texts outside its largest cluster are compared
   with all its texts, in bounded-size tiles that emit only the edges that merge clusters.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.alignment import within_edit_distance
from lastro.llm.corpus import (
    split_into_blocks,
    text_or_empty,
    select_id_and_text,
    map_blocks,
    settle,
    text_key,
)
from lastro.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    chain,
    changes,
    offsets,
    ngram_hashes,
)
from lastro.operators.components import connected_components
from lastro.operators.joins import join_lookup

KMER_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
KMERS_PER_SKETCH = 4
SLICE_KMERS = 200_000

_HASH_BATCH_SIZE = 1 << 21
_EPSILON = 1e-9


def find_near_duplicate_clusters(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_key`` for each input row. See ``cluster_texts``.

    ``class_id`` is the smallest id in the cluster, and is null only if all its ids are null.
    ``class_key`` uniquely identifies a cluster even when ids are null or duplicated.
    """
    doc_keys = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key())
    return join_lookup(
        settle(doc_keys), cluster_texts(docs, **options), "text_key"
    ).select("doc_id", "class_id", "class_key")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    canonical_keys = cluster_texts(docs, **options).filter(
        F.col("text_key") == F.col("class_key")
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id")
    keyed_docs = docs.select(
        F.struct("*").alias("document"), sort_key.alias("order"), text_key()
    )
    distinct_docs = keyed_docs.groupBy("text_key").agg(
        F.min_by("document", "order").alias("document")
    )
    return distinct_docs.join(
        canonical_keys.hint("merge"), "text_key", "left_semi"
    ).select("document.*")


def cluster_texts(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    kmer_words: int = KMER_WORDS,
    sketches: int = SKETCHES,
    kmers_per_sketch: int = KMERS_PER_SKETCH,
    slice_kmers: int = SLICE_KMERS,
) -> DataFrame:
    """Map each distinct ``text_key`` to the ``class_id`` and ``class_key`` of its cluster's lowest-id document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``kmer_words``
    words yields a single k-mer, so null, empty and blank texts form one cluster. With the defaults,
    texts whose k-mer sets have a Jaccard index of 0.8 share no bucket with probability 3e-6.
    """
    sketch_fn = partial(_sketch_block, kmer_words, sketches, kmers_per_sketch)
    schema = "doc_id long, text_key binary, kmers long, buckets array<long>"
    texts = settle(
        map_blocks(select_id_and_text(docs, text_key()), sketch_fn, schema)
        .groupBy("text_key", "kmers", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_buckets = texts.select("node", "kmers", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = settle(join_lookup(node_buckets, bucket_sizes, "bucket", ["node"]))
    candidates = settle(
        members.groupBy("node").agg(
            F.sum("size").alias("reach"), F.first("kmers").alias("kmers")
        )
    )
    contents = settle(
        docs.groupBy(text_key())
        .agg(F.first(text_or_empty()).alias("text"))
        .join(
            texts.join(candidates.hint("merge"), "node", "left_semi").hint("merge"),
            "text_key",
        )
        .select("node", "text")
    )
    find_edges = partial(
        _find_verified_edges, contents, kmer_words, similarity, slice_kmers
    )

    clusters = _merge_clusters(
        candidates.select("node", F.col("node").alias("class")),
        find_edges(_build_pivot_groups(members, candidates)),
    )
    unresolved = _find_multi_cluster_buckets(
        members.join(clusters.hint("merge"), "node")
    )
    overlapping_nodes = _filter_by_kmer_overlap(
        contents, unresolved, kmer_words, similarity
    )
    unresolved = _find_multi_cluster_buckets(
        unresolved.join(overlapping_nodes.hint("merge"), "node", "left_semi")
    )
    clusters = _merge_clusters(clusters, find_edges(unresolved))

    clustered = texts.join(clusters.hint("merge"), "node", "left").withColumn(
        "class", F.coalesce("class", "node")
    )
    min_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    canonical_docs = clustered.groupBy("class").agg(
        min_doc["doc_id"].alias("class_id"), min_doc["text_key"].alias("class_key")
    )
    return join_lookup(clustered, canonical_docs, "class", ["node"]).select(
        "text_key", "class_id", "class_key"
    )


def kmer_sequences(texts: pa.Array, kmer_words: int) -> list[np.ndarray]:
    """Return the ordered k-mer hashes of each text. Short texts are padded to yield one k-mer."""
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    kmers = ngram_hashes(hashes, kmer_words)
    return [
        (
            kmers[start : end - kmer_words + 1]
            if end - start >= kmer_words
            else ngram_hashes(
                np.pad(hashes[start:end], (0, kmer_words - (end - start))), kmer_words
            )
        )
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


def order_min_hash(
    kmers: np.ndarray, multipliers: np.ndarray, kmers_per_sketch: int
) -> np.ndarray:
    """Return one sketch per hash function: the k-mers with the smallest hashes, in text order."""
    order = np.argsort(kmers, kind="stable")
    positions = np.arange(len(kmers), dtype=np.uint64)
    occurrence = np.empty_like(positions)
    occurrence[order] = positions - np.maximum.accumulate(
        positions * changes(kmers[order])
    )
    labelled_kmers = chain(kmers, occurrence)

    num_selected = min(kmers_per_sketch, len(kmers))
    step = max(1, _HASH_BATCH_SIZE // len(kmers))
    signature = np.zeros((len(multipliers), kmers_per_sketch), np.uint64)
    for start in range(0, len(multipliers), step):
        min_indices = np.argpartition(
            np.outer(multipliers[start : start + step], labelled_kmers),
            num_selected - 1,
        )[:, :num_selected]
        signature[start : start + step, :num_selected] = labelled_kmers[
            np.sort(min_indices)
        ]
    return signature


def sketch_buckets(
    sequences: list[np.ndarray], sketches: int, kmers_per_sketch: int
) -> np.ndarray:
    """Return one row of LSH bucket ids per sequence."""
    multipliers = chain(np.arange(1, sketches + 1, dtype=np.uint64), 0) | 1
    signatures = np.stack(
        [order_min_hash(kmers, multipliers, kmers_per_sketch) for kmers in sequences]
    )
    buckets = np.tile(multipliers, (len(sequences), 1))
    for position in range(kmers_per_sketch):
        buckets = chain(buckets, signatures[:, :, position])
    return buckets.view(np.int64)


def _sketch_block(
    kmer_words: int, sketches: int, kmers_per_sketch: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sequences = kmer_sequences(block["text"], kmer_words)
    buckets = pa.array(list(sketch_buckets(sequences, sketches, kmers_per_sketch)))
    lengths = pa.array(map(len, sequences))
    yield block.drop_columns("text").append_column("kmers", lengths).append_column(
        "buckets", buckets
    )


def _build_pivot_groups(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group texts by pivot and mark each pivot as the only probe in its group."""
    scored_members = members.select("bucket", "node").join(
        candidates.hint("merge"), "node"
    )
    bucket_pivots = scored_members.groupBy("bucket").agg(
        F.max(F.struct("reach", "node", "kmers")).alias("leader")
    )
    node_pivots = (
        join_lookup(members, bucket_pivots, "bucket", ["node"])
        .groupBy("node", "kmers")
        .agg(F.max("leader").alias("pivot"))
    )
    endpoints = F.array(F.struct("node", "kmers"), F.col("pivot").dropFields("reach"))
    return (
        node_pivots.filter(F.col("node") != F.col("pivot.node"))
        .select(F.col("pivot.node").alias("bucket"), F.inline(endpoints))
        .distinct()
        .withColumns(
            {"class": F.col("node"), "probe": F.col("node") == F.col("bucket")}
        )
        .transform(settle)
    )


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets, marking those outside the largest cluster as probes."""
    members = members.select("bucket", "node", "kmers", "class")
    multi_cluster_buckets = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            F.max(F.struct("count", "class"))["class"].alias("largest"),
        )
        .filter("classes > 1")
    )
    is_probe = F.col("class") != F.col("largest")
    return settle(
        join_lookup(members, multi_cluster_buckets, "bucket", ["node"]).select(
            *members.columns, is_probe.alias("probe")
        )
    )


def _filter_by_kmer_overlap(
    contents: DataFrame, members: DataFrame, kmer_words: int, similarity: float
) -> DataFrame:
    """Return nodes that share at least a ``similarity`` fraction of their k-mers with members of other clusters."""

    def extract_kmers(block):
        sequences = [
            kmers.view(np.int64) for kmers in kmer_sequences(block["text"], kmer_words)
        ]
        yield block.drop_columns("text").append_column("sequence", pa.array(sequences))

    nodes = members.select("node", "class", "kmers").distinct()
    schema = "node long, class long, kmers long, sequence array<long>"
    sequences = settle(
        map_blocks(nodes.join(contents.hint("merge"), "node"), extract_kmers, schema)
    )
    kmers = sequences.select(
        "node", "class", "kmers", F.explode("sequence").alias("kmer")
    )
    shared_kmers = (
        kmers.groupBy("kmer")
        .agg((F.min("class") != F.max("class")).alias("shared"))
        .filter("shared")
    )
    overlap_counts = (
        join_lookup(kmers, shared_kmers.select("kmer"), "kmer", ["node"], "left_semi")
        .groupBy("node", "kmers")
        .count()
    )
    return settle(
        overlap_counts.filter(
            F.col("count") >= similarity * F.col("kmers") - _EPSILON
        ).select("node")
    )


def _find_verified_edges(
    contents: DataFrame,
    kmer_words: int,
    similarity: float,
    slice_kmers: int,
    members: DataFrame,
) -> DataFrame:
    """Compare each bucket's probes with all its members and return the edges ``(a, b)`` between clusters.

    Probes and members are each split into slices; a tile pairs one probe slice with one member slice.
    """
    slice_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("probe"), F.col("kmers"))) / slice_kmers).alias(
            "height"
        ),
        F.ceil(F.sum("kmers") / slice_kmers).alias("width"),
    )
    height, width = F.col("height"), F.col("width")
    tile_row = F.pmod(F.xxhash64("node"), height)
    tile_col = F.pmod(F.xxhash64("node"), width)
    member_tiles = F.sequence(tile_col, height * width - 1, width)
    probe_tiles = F.sequence(tile_row * width, (tile_row + 1) * width - 1)
    tiles = (
        join_lookup(members, slice_counts, "bucket", ["node"])
        .withColumn(
            "tile",
            F.explode(
                F.when(
                    F.col("probe"), F.array_union(member_tiles, probe_tiles)
                ).otherwise(member_tiles)
            ),
        )
        .withColumn(
            "probe", F.col("probe") & (F.floor(F.col("tile") / width) == tile_row)
        )
        .join(contents.hint("merge"), "node")
        .select("bucket", "tile", "class", "probe", "text")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, kmer_words, similarity), "a long, b long"
    )


def _compare_tiles(
    kmer_words: int, similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members():
        for block in split_into_blocks(batches):
            columns = (
                block[name].to_pylist() for name in ("bucket", "tile", "class", "probe")
            )
            yield from zip(*columns, kmer_sequences(block["text"], kmer_words))

    for _, tile in groupby(iter_members(), itemgetter(0, 1)):
        _, _, cluster_ids, is_probe, sequences = zip(*tile)
        if edges := list(
            _find_tile_edges(
                np.array(cluster_ids), np.flatnonzero(is_probe), sequences, similarity
            )
        ):
            yield pa.record_batch(list(np.array(edges).T), ["a", "b"])


def _find_tile_edges(
    cluster_ids: np.ndarray,
    probe_indices: np.ndarray,
    sequences: tuple[np.ndarray, ...],
    similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield edges and merge clusters in place, aligning only cross-cluster pairs with enough k-mer overlap."""
    lengths = np.array(list(map(len, sequences)))
    bounds = offsets(lengths)
    codes = pa.array(np.concatenate(sequences)).dictionary_encode().indices.to_numpy()
    for probe in probe_indices:
        in_probe = np.zeros(len(codes), bool)
        in_probe[codes[bounds[probe] : bounds[probe + 1]]] = True
        overlap_counts = np.minimum(
            np.add.reduceat(in_probe[codes], bounds[:-1], dtype=np.int32),
            lengths[probe],
        )
        max_lengths = np.maximum(lengths, lengths[probe])
        max_edits = ((1 - similarity) * max_lengths + _EPSILON).astype(int)
        for candidate in np.flatnonzero(
            (max_lengths - overlap_counts <= max_edits)
            & (cluster_ids != cluster_ids[probe])
        ):
            already_merged = cluster_ids[candidate] == cluster_ids[probe]
            if not already_merged and within_edit_distance(
                sequences[probe], sequences[candidate], int(max_edits[candidate])
            ):
                yield cluster_ids[probe], cluster_ids[candidate]
                cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[probe]


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges`` and return each node's updated cluster."""
    components = connected_components(
        edges.select(F.col("a").cast("string"), F.col("b").cast("string"))
    )
    cluster_mapping = components.select(
        F.col("node").cast("long").alias("class"), F.col("component").cast("long")
    )
    relabelled = join_lookup(clusters, cluster_mapping, "class", ["node"], "left")
    return settle(
        relabelled.select("node", F.coalesce("component", "class").alias("class"))
    )
