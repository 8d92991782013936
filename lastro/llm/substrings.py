"""Find and remove repeated passages with prefix-partitioned, word-level suffix trees.

The full suffix tree is never materialized. Prefixes are extended until the suffixes under each
fit in a task's memory, and each prefix's subtree is built independently (Mansour et al., "ERA:
efficient serial and parallel suffix tree construction for very long strings", 2011). An internal
node at least ``min_words`` deep represents a repeat, and all its leaves but the earliest are duplicates.

The trees are sparse: they store the text of only those suffixes at which a maximal repeat can
start, as selected by ``suffix_sieve``. Identical suffixes share one leaf across all documents.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastro.llm.corpus import (
    with_generator_columns,
    choose_group_count,
    select_id_and_text,
    settle,
    text_key,
    extract_words,
)
from lastro.llm.suffix_sieve import find_candidate_suffixes
from lastro.llm.words import encode_utf8
from lastro.operators.joins import join_lookup
from lastro.session import materialize_and_measure

MIN_WORDS = 20
GROUP_BYTES = 10 << 20

_PREFIXES_PER_GROUP = 4


def find_maximal_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur earlier in the corpus.

    Each row is a span of ``length`` words at word offset ``start`` in document ``(doc_id, text_key)`` that
    also occurs at ``source_start`` in ``source_doc_id``. If one repeat starts inside another, they are
    returned as overlapping spans. Words are delimited by ASCII whitespace and compared without normalization.

    Occurrences are ordered by ``(doc_id, start)``, with null ids last. Duplicate rows therefore do not
    count as copies of each other, and each reports its own repeats. Null and empty texts have no repeats.
    Each task holds about ``group_bytes`` of text.
    """
    occurrences = settle(
        _extract_suffixes(
            docs, settle(find_candidate_suffixes(docs, min_words, group_bytes))
        )
    )
    first_occurrences = occurrences.groupBy("suffix").agg(F.min("place").alias("first"))
    leaves, total_bytes = materialize_and_measure(
        first_occurrences, F.sum(F.octet_length("suffix"))
    )
    n_groups = choose_group_count(docs.sparkSession, total_bytes, group_bytes)
    subtrees = (
        with_prefixes(leaves, min_words, group_bytes // _PREFIXES_PER_GROUP)
        .select(
            "suffix",
            "first",
            _leaf_key(),
            F.pmod(F.xxhash64("prefix"), F.lit(n_groups)).alias("group"),
        )
        .groupBy("group")
    )
    position_type = leaves.schema["first"].dataType
    schema = (
        StructType()
        .add("leaf", "binary")
        .add("first", position_type)
        .add("depth", "long")
        .add("source", position_type)
    )
    leaf_matches = subtrees.applyInArrow(_match_leaves, schema)

    # A leaf's first occurrence repeats the prefix it shares with an earlier leaf; later occurrences repeat the first.
    is_first = F.col("place") == F.col("first")
    source = F.when(is_first, F.col("source")).otherwise(F.col("first"))
    repeats = join_lookup(
        occurrences.select("text_key", "place", "length", _leaf_key()),
        leaf_matches,
        "leaf",
    ).select(
        "place.doc_id",
        "text_key",
        "place.start",
        F.when(is_first, F.col("depth")).otherwise(F.col("length")).alias("length"),
        source["doc_id"].alias("source_doc_id"),
        source["start"].alias("source_start"),
    )
    return repeats.filter(F.col("length") >= min_words)


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_maximal_repeats``, keeping the first occurrence of each passage.

    Returns one row per input row: the original ``document`` as a struct, ``n_words``, ``n_removed`` and
    ``kept_text``. Remaining words keep their preceding whitespace, and a null text stays null.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "text_key").alias(
        "identity"
    )
    repeats = settle(find_maximal_repeats(docs, min_words, group_bytes))
    spans = repeats.groupBy(join_key).agg(
        F.collect_set(F.array("start", "length")).alias("spans")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"), "doc_id", text_key()
    ).select("document", join_key)
    joined = join_lookup(keyed_docs, spans, "identity", how="left")
    # Mark as nondeterministic, or a downstream filter evaluates the UDF twice, in a second Python worker per task.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text binary"
    ).asNondeterministic()
    return joined.select(
        "document", remove_spans_udf("document.text", "spans").alias("cut")
    ).select(
        "document",
        "cut.n_words",
        "cut.n_removed",
        F.coalesce(F.col("cut.kept_text").cast("string"), "document.text").alias(
            "kept_text"
        ),
    )


def with_prefixes(leaves: DataFrame, min_words: int, most_bytes: int) -> DataFrame:
    """Add a ``prefix`` column that assigns each ``suffix`` to a subtree.

    A prefix doubles in length while the suffixes sharing it exceed ``most_bytes``. The length is capped at
    ``min_words`` so that no repeat's node is split; ``suffix_sieve`` bounds the leaf count at that depth.
    """
    depth = 1
    prefixed = leaves.withColumn("prefix", F.substring_index("suffix", " ", 1))
    while depth < min_words:
        prefix_sizes = prefixed.groupBy("prefix").agg(
            F.sum(F.octet_length("suffix")).alias("load")
        )
        oversized, n_oversized = materialize_and_measure(
            prefix_sizes.filter(F.col("load") > most_bytes), F.count("*")
        )
        if not n_oversized:
            break
        depth = min(2 * depth, min_words)
        next_prefix = F.when(F.col("load").isNull(), F.col("prefix")).otherwise(
            F.substring_index("suffix", " ", depth)
        )
        prefixed = (
            join_lookup(prefixed, oversized, "prefix", ["suffix"], "left")
            .withColumn("prefix", next_prefix)
            .drop("load")
        )
    return prefixed


def internal_nodes(suffixes: Sequence[bytes]) -> Iterator[tuple[int, list[int]]]:
    """Build a suffix tree bottom-up. Suffixes must be distinct and have a space after every word.

    Yields each internal node's depth in words and, for each of its children, the minimum index in
    ``suffixes`` among the leaves under that child. The stack holds the path to the last leaf inserted.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    stack = [(0, [])]
    for leaf, next_leaf in zip(order, [*order[1:], None]):
        branch_depth = (
            0
            if next_leaf is None
            else _count_common_prefix_words(suffixes[leaf], suffixes[next_leaf])
        )
        while stack[-1][0] > branch_depth:
            depth, children = stack.pop()
            children.append(leaf)
            yield depth, children
            leaf = min(children)
        if stack[-1][0] < branch_depth:
            stack.append((branch_depth, []))
        stack[-1][1].append(leaf)


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return left.count(b" ", 0, min_length - (diff_bits.bit_length() + 7) // 8)


def _leaf_key() -> Column:
    return text_key(F.col("suffix")).alias("leaf")


def _extract_suffixes(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    def build_suffix_struct(start: Column, length: Column) -> Column:
        position = F.struct(
            F.col("doc_id").isNull().alias("no_id"), "doc_id", start.alias("start")
        )
        suffix = F.concat(
            F.array_join(F.slice("words", start + 1, length), " "), F.lit(" ")
        )
        return F.struct(
            position.alias("place"), length.alias("length"), suffix.alias("suffix")
        )

    texts = with_generator_columns(
        join_lookup(select_id_and_text(docs, text_key()), candidates, "text_key"),
        words=extract_words("text"),
    )
    return texts.select(
        "text_key", F.inline(F.zip_with("starts", "lengths", build_suffix_struct))
    )


def _match_leaves(leaves: pa.Table) -> pa.Table:
    """Find each leaf's deepest ancestor with an earlier leaf, and return that ancestor's depth and earliest position."""
    leaves = leaves.sort_by(
        [
            (pc.field("first", name), "ascending")
            for name in ("no_id", "doc_id", "start")
        ]
    )
    depths = [0] * len(leaves)
    sources = list(range(len(leaves)))
    for depth, children in internal_nodes(
        encode_utf8(leaves["suffix"].combine_chunks())
    ):
        earliest_leaf, *later_leaves = sorted(children)
        for leaf in later_leaves:
            depths[leaf], sources[leaf] = depth, earliest_leaf
    first_positions = leaves["first"]
    return pa.table(
        {
            "leaf": leaves["leaf"],
            "first": first_positions,
            "depth": depths,
            "source": first_positions.take(sources),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Count each text's words and remove its spans. ``kept_text`` is null for texts with no spans."""
    n_words, n_removed, kept_texts = [], [], []
    for text, text_spans in zip(encode_utf8(texts), spans.to_pylist()):
        words = re.findall(rb"\s*\S+", text.rstrip()) if text_spans else text.split()
        for start, length in text_spans or ():
            words[start : start + length] = [b""] * length
        n_words.append(len(words))
        n_removed.append(words.count(b"") if text_spans else 0)
        kept_texts.append(b"".join(words).lstrip() if text_spans else None)
    columns = [
        pa.array(n_words, pa.int64()),
        pa.array(n_removed, pa.int64()),
        pa.array(kept_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
