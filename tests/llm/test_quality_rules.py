"""Tests for rule-based quality filtering. The low-quality texts are synthetic test data."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro.llm.quality_rules import apply_quality_rules, build_language_profiles
from lastro.llm.queries import rule_verdicts
from tests.builders import read_rows
from tests.compare import collect_by_key, get_query_plan
from tests.llm.corpora import documents, generate_words, generate_text

EDGE_CASE_TEXTS = {
    100: generate_text(100, 300).upper(),
    101: " ".join(f"{word}###" for word in generate_words(101, 300)),
    102: " ".join(f"the {word}x the" for word in generate_words(102, 200)),
    103: generate_text(103, 12).upper(),
    104: f"Él said: {generate_text(104, 200)}, 42 times.\nThe the end",
}


def jensen_shannon_distance(left, right) -> float:
    p = np.array(left) / sum(left)
    q = np.array(right) / sum(right)
    return np.sqrt(
        sum(np.sum(x[x > 0] * np.log2(2 * x[x > 0] / (p + q)[x > 0])) for x in (p, q))
        / 2
    )


def character_class(character: str) -> int:
    predicates = [
        str.isspace,
        str.islower,
        str.isupper,
        str.isdigit,
        ".,;:?'\"()-".__contains__,
        bool,
    ]
    return next(i for i, predicate in enumerate(predicates) if predicate(character))


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        *((seed, generate_text(seed, 200)) for seed in range(30)),
        *EDGE_CASE_TEXTS.items(),
    ]
    rows += [
        (seed, " ".join(word[::-1] + "o" for word in generate_words(seed, 200)))
        for seed in range(200, 230)
    ]
    rows += [(230, generate_text(230, 600)), (300, generate_text(300, 600))]
    lang = F.when(F.col("doc_id") < 200, "xx").when(F.col("doc_id") < 300, "yy")
    docs_df = documents(spark, rows).withColumn("lang", lang)
    profiles_df = build_language_profiles(docs_df)
    return collect_by_key(profiles_df, "lang"), collect_by_key(
        apply_quality_rules(docs_df, profiles_df), "doc_id"
    )


def test_distances_match_brute_force(judged):
    profiles, results = judged
    profile = profiles["xx"]
    assert set(profile["common_words"][:7]) == {
        "the",
        "of",
        "and",
        "to",
        "in",
        "a",
        "is",
    }
    for doc_id in (100, 101, 102, 104):
        char_counts = np.bincount(
            list(map(character_class, EDGE_CASE_TEXTS[doc_id])), minlength=6
        )
        assert results[doc_id]["character_distance"] == pytest.approx(
            jensen_shannon_distance(char_counts, profile["characters"])
        )
        word_counts = Counter(EDGE_CASE_TEXTS[doc_id].lower().split())
        common_counts = [word_counts[word] for word in profile["common_words"]]
        frequencies = profile["word_shares"]
        expected = jensen_shannon_distance(
            [*common_counts, word_counts.total() - sum(common_counts)],
            [*frequencies, 1 - sum(frequencies)],
        )
        assert results[doc_id]["word_distance"] == pytest.approx(expected)


def test_rejects_divergent_texts_even_if_base_rules_pass(judged):
    _, results = judged
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {
        100,
        101,
        102,
        230,
    }
    assert not any(results[doc_id]["base_failed"] for doc_id in (100, 101, 230))


def test_short_texts_skip_distance_checks_and_null_language_uses_pooled_profile(judged):
    profiles, results = judged
    assert [
        results[103][name] for name in ("character_distance", "word_distance", "kept")
    ] == [None, None, True]
    assert set(profiles) == {"xx", "yy", ""} and results[300]["word_distance"] > 0


def test_rules_agree_with_labels_and_use_no_python_udfs(spark, sample_dir):
    result_df = rule_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(result_df)
    )
    results = collect_by_key(result_df, "doc_id")
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if not results[label["doc_id"]]["base_failed"]
    ]
    confusion = Counter(
        (label["quality"], results[label["doc_id"]]["kept"]) for label in labels
    )
    assert (
        confusion[1, True] > 99 * confusion[1, False]
        and confusion[0, False] > 4 * confusion[0, True]
    )
