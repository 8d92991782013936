import numpy as np
import pyarrow as pa
import pytest

from lastro.llm.decontamination import (
    BLOOM_FILTER_BITS,
    drop_contaminated,
    find_contamination,
    winnow,
)
from lastro.llm.words import TokenizedTexts
from tests.compare import collect_by_key
from tests.llm.corpora import documents, generate_words, generate_text

BENCHMARK_ITEM_WORDS = [f"q{i}" for i in range(30)]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [("long", " ".join(BENCHMARK_ITEM_WORDS)), ("short", "Tiny item")],
        "item_id string, text string",
    )


def test_winnowing_has_expected_fingerprint_density():
    min_hashes = winnow(
        TokenizedTexts(pa.array([generate_text(0, 20_000)])).hashes(), 10, 6
    )
    assert len(np.unique(min_hashes)) / len(min_hashes) == pytest.approx(
        2 / 6, abs=0.02
    )


@pytest.mark.parametrize("sieve_bits", [BLOOM_FILTER_BITS, 64])
def test_detects_only_spans_of_at_least_window_length(
    spark, benchmark, small_blocks, sieve_bits
):
    cases = [(start, size) for start in range(18) for size in (9, 10, 12)]
    texts = [
        " ".join(
            generate_words(start, start)
            + BENCHMARK_ITEM_WORDS[start : start + size]
            + generate_words(size, 7)
        )
        for start, size in cases
    ]
    results = collect_by_key(
        find_contamination(documents(spark, texts), benchmark, sieve_bits=sieve_bits),
        "doc_id",
    )
    for doc_id, (start, size) in enumerate(cases):
        assert results[doc_id]["spans"] == (
            [{"start": start, "end": start + size}] if size >= 10 else []
        )


def test_merges_matches_into_maximal_spans(spark, benchmark):
    text = f"{' '.join(BENCHMARK_ITEM_WORDS[:11])} TINY-item gap {', '.join(BENCHMARK_ITEM_WORDS[15:])}"
    (row,) = find_contamination(documents(spark, [text]), benchmark).collect()
    assert (list(map(tuple, row.spans)), row.n_hit, row.item_ids) == (
        [(0, 13), (14, 29)],
        28,
        ["long", "short"],
    )


def test_drops_only_contaminated_rows(spark, benchmark):
    docs_df = documents(
        spark,
        [(1, "a tiny item"), (1, "tiny"), (2, None), (2, None), (None, "item tiny")],
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "None",
        "None",
        "item tiny",
        "tiny",
    ]
