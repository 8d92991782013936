import random

import pytest
from pyspark.sql import functions as F

from lastro.llm.substrings import (
    internal_nodes,
    find_maximal_repeats,
    remove_repeats,
    with_prefixes,
)
from tests.llm.corpora import documents, generate_text


def find_duplicate_windows(
    texts: list[list[str]], window_size: int
) -> set[tuple[int, int]]:
    first_occurrences = {}
    positions = [
        (doc_id, start)
        for doc_id, words in enumerate(texts)
        for start in range(len(words) - window_size + 1)
    ]
    return {
        (doc_id, start)
        for doc_id, start in positions
        if first_occurrences.setdefault(
            tuple(texts[doc_id][start : start + window_size]), (doc_id, start)
        )
        != (doc_id, start)
    }


def test_internal_nodes_are_branching_common_prefixes():
    suffixes = [b"a b c d ", b"a b ", b"x y ", b"a b c e ", b"a bb ", b"a b c dd "]
    nodes = [(depth, sorted(children)) for depth, children in internal_nodes(suffixes)]
    assert nodes == [(3, [0, 3, 5]), (2, [0, 1]), (1, [0, 4])]


@pytest.mark.parametrize("most_leaves", [3, 256])
def test_repeats_match_source_and_exactly_cover_duplicate_windows(
    spark, small_blocks, monkeypatch, most_leaves
):
    monkeypatch.setattr("lastro.llm.suffix_sieve.MOST_LEAVES", most_leaves)
    rng = random.Random(0)
    texts = [rng.choices("abc", [6, 2, 1], k=rng.randint(0, 150)) for _ in range(60)]
    covered_windows = set()
    for row in find_maximal_repeats(
        documents(spark, list(map(" ".join, texts))), min_words=9, group_bytes=2500
    ).collect():
        assert (row.source_doc_id, row.source_start) < (row.doc_id, row.start)
        source_words = texts[row.source_doc_id][row.source_start :]
        assert (
            texts[row.doc_id][row.start :][: row.length] == source_words[: row.length]
        )
        covered_windows.update(
            (row.doc_id, start)
            for start in range(row.start, row.start + row.length - 8)
        )
    assert covered_windows == find_duplicate_windows(texts, 9)


def test_maximal_repeat_length_equals_node_depth(spark):
    texts = [
        f"x {generate_text(1, 30)} end",
        f"y y {generate_text(1, 90)}",
        f"{generate_text(1, 60)} z",
    ]
    repeats_df = find_maximal_repeats(documents(spark, texts)).drop("text_key")
    assert sorted(map(tuple, repeats_df.collect())) == [
        (1, 2, 30, 0, 1),
        (2, 0, 60, 1, 2),
    ]


def test_prefixes_extend_only_until_subtrees_fit_size_limit(spark):
    suffixes = [f"the {'same old ' * (i % 2)}w{i} more words " for i in range(40)] + [
        "rare words here "
    ]
    prefixed_df = with_prefixes(
        spark.createDataFrame(list(zip(suffixes)), "suffix string"), 20, most_bytes=100
    )
    size_by_prefix = dict(
        prefixed_df.groupBy("prefix").agg(F.sum(F.length("suffix"))).collect()
    )
    assert (
        max(size_by_prefix.values()) <= 100
        and {"rare", "the w0", "the same old w1"} <= size_by_prefix.keys()
    )


def test_remove_repeats_preserves_first_occurrence_whitespace_and_other_columns(spark):
    rows = [
        (1, " a b c "),
        (2, "x\ny  a b\tc\n\nz"),
        (3, "a b c"),
        (4, None),
        (5, "a b d"),
    ]
    docs_df = documents(spark, rows)
    result = sorted(
        remove_repeats(docs_df, min_words=3).collect(),
        key=lambda row: row.document.doc_id,
    )
    expected = [
        (3, 0, " a b c "),
        (6, 3, "x\ny\n\nz"),
        (3, 3, ""),
        (0, 0, None),
        (3, 0, "a b d"),
    ]
    assert [row[1:] for row in result] == expected
    assert [row.document for row in result] == docs_df.orderBy("doc_id").collect()
