"""Document quality rules based on counts and language profiles, using only built-in Spark functions.

Each document has two histograms: one over character classes, and one over the language's most common
short words plus an "other" bin. Each is compared with the language profile by Jensen-Shannon
distance. Short texts have more sampling noise, so the thresholds widen as a text gets shorter, and
the check is skipped below a minimum length.

All per-document metrics are computed within the row, without exploding and regrouping the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.llm.corpus import (
    WORD_PATTERN,
    with_generator_columns,
    text_or_empty,
    settle,
)
from lastro.operators.joins import join_lookup

COMMON_WORDS = 24
# Short words approximate a language's function words, whose frequency does not depend on the topic.
SHORT_WORD_LETTERS = 4
MIN_REFERENCE_DOCUMENTS = 20

_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{M}]+"
# Character classes other than whitespace and lowercase or caseless letters. Anything else is a symbol.
_RARER_CLASSES = (r"\p{Lu}+", r"\p{N}+", r"[.,;:?'\"()\-]+")
_NUM_CHARACTER_CLASSES = len(_RARER_CLASSES) + 3
_REPEAT_NGRAM_SIZE = 5
_ANY_LANGUAGE = _ANY_LONG_WORD = ""


@dataclass(frozen=True)
class QualityThresholds:
    least_words: int = 10
    most_repeated_percent: int = 20
    character_distance: float = 0.2
    least_characters_judged: int = 100
    word_distance: float = 0.3
    least_words_judged: int = 50


def build_language_profiles(
    docs: DataFrame, min_documents: int = MIN_REFERENCE_DOCUMENTS
) -> DataFrame:
    """Build a profile per ``lang`` from all documents: ``characters``, ``common_words`` and ``word_shares``.

    Each character class's share is the median across documents, which is robust to outliers. The row
    with an empty ``lang`` pools all languages. It is also the fallback for a null ``lang`` and for
    languages with fewer than ``min_documents`` texts.
    """
    texts = docs.select(_language_or_default(), text_or_empty().alias("text")).filter(
        F.col("text") != ""
    )
    lang_and_fallback = F.explode(
        F.array_distinct(F.array("lang", F.lit(_ANY_LANGUAGE)))
    ).alias("lang")

    # Round the shares to limit each median's aggregation state to about a thousand counts.
    medians = [
        F.median(F.round(F.col("shares")[i], 3)) for i in range(_NUM_CHARACTER_CLASSES)
    ]
    character_profiles = (
        with_generator_columns(
            _with_character_histogram(texts),
            shares=_normalize_counts(F.col("characters")),
        )
        .select(lang_and_fallback, "shares")
        .groupBy("lang")
        .agg(F.array(*medians).alias("characters"), F.count("*").alias("texts"))
        .filter((F.col("texts") >= min_documents) | (F.col("lang") == _ANY_LANGUAGE))
    )

    word = F.col("word")
    word_counts = settle(
        texts.select("lang", F.explode(_split_on_spaces()).alias("word"))
        .filter(word != "")
        .groupBy(
            "lang",
            F.when(_is_short(word), word).otherwise(_ANY_LONG_WORD).alias("word"),
        )
        .count()
        .select(lang_and_fallback, F.lower(word).alias("word"), "count")
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    word_profiles = (
        word_counts.filter(word.rlike(r"^\p{L}+$"))
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("count"), "word")
            ),
        )
        .filter(F.col("rank") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
        .join(totals.hint("merge"), "lang")
    )
    top_words = F.coalesce("common", F.array())
    word_shares = F.transform(
        top_words["count"], lambda count: count / F.col("n_words")
    ).alias("word_shares")
    profiles = character_profiles.join(word_profiles.hint("merge"), "lang", "left")
    return settle(
        profiles.select(
            "lang", "characters", top_words["word"].alias("common_words"), word_shares
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute counts, distances and pass/fail flags for each row of ``doc_id``, ``text`` and ``lang``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by 5-grams that repeat within the text.
    ``base_failed`` flags too few words or too much repetition; ``kept`` also requires both distances
    to be within their thresholds. A distance is null, and passes, if the text is too short or there is
    no profile. Null and empty texts have no words and fail. Null and duplicate ids pass through.
    """
    profile_lookup = profiles.select(
        "lang", F.struct("characters", "common_words", "word_shares").alias("reference")
    )
    fallback_profile = (
        profile_lookup.filter(F.col("lang") == _ANY_LANGUAGE)
        .agg(F.first("reference"))
        .scalar()
    )
    df = join_lookup(
        docs.select("doc_id", text_or_empty().alias("text"), _language_or_default()),
        profile_lookup,
        "lang",
        how="left",
    )

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    profile = F.coalesce("reference", fallback_profile)
    df = with_generator_columns(
        _with_character_histogram(df),
        words=F.array_remove("parts", ""),
        lines=lines,
        norm=profile,
    )
    padded = F.concat(
        F.lit(" "),
        F.lower(F.array_join(F.filter("words", _is_short), "  ")),
        F.lit(" "),
    )
    df = with_generator_columns(
        df, hashed_runs=_hash_ngrams(F.col("words")), padded=padded
    )
    candidate_ngrams = _candidate_duplicate_ngrams(F.col("words"), F.col("hashed_runs"))
    df = with_generator_columns(
        df,
        repeats=candidate_ngrams,
        uses=F.transform("norm.common_words", _count_occurrences),
    )

    n_words = F.size("words").cast("long")
    n_characters = F.col("n_characters")
    class_histograms = F.col("characters"), F.col("norm.characters")
    word_histograms = _append_remainder(F.col("uses"), n_words), _append_remainder(
        F.col("norm.word_shares"), F.lit(1.0)
    )
    df = with_generator_columns(
        df,
        n_repeat_words=_count_repeated_words(F.col("repeats")).cast("long"),
        character_distance=F.when(
            n_characters >= thresholds.least_characters_judged,
            jensen_shannon(*class_histograms),
        ),
        word_distance=F.when(
            n_words >= thresholds.least_words_judged, jensen_shannon(*word_histograms)
        ),
    )
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.most_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.least_words) | is_repetitive
    passes_character_check = _is_within_threshold(
        "character_distance",
        thresholds.character_distance,
        _NUM_CHARACTER_CLASSES,
        n_characters,
    )
    passes_word_check = _is_within_threshold(
        "word_distance", thresholds.word_distance, COMMON_WORDS, n_words
    )
    return df.select(
        "doc_id",
        n_words.alias("n_words"),
        (n_characters - F.col("characters")[0]).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("rest", r"[^#*$%&|<>]+", ""))
        .cast("long")
        .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & passes_character_check & passes_word_check).alias("kept"),
        "character_distance",
        "word_distance",
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two histograms, or null if either sums to 0."""

    def kl_term(share: Column, other: Column) -> Column:
        return F.when(share == 0, 0.0).otherwise(
            share * F.log2(2 * share / (share + other))
        )

    def js_term(p: Column, q: Column) -> Column:
        return (kl_term(p, q) + kl_term(q, p)) / 2

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(_normalize_counts(left), _normalize_counts(right), js_term)
            )
        )
    )


def _array_sum(values: Column, finish=None) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value, finish)


def _normalize_counts(counts: Column) -> Column:
    return _array_sum(
        counts,
        lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
    )


def _append_remainder(values: Column, total: Column) -> Column:
    return F.array_append(values, F.greatest(total - _array_sum(values), F.lit(0.0)))


def _is_within_threshold(
    distance_col: str, threshold: float, n_bins: int, sample_size: Column
) -> Column:
    """Check a distance with a wide margin for sampling noise, which adds about ``n_bins / (5.5 * sample_size)`` to its square."""
    return F.coalesce(
        F.col(distance_col) ** 2
        <= threshold**2 + F.try_divide(F.lit(n_bins / 2), sample_size),
        F.lit(True),
    )


def _language_or_default() -> Column:
    return F.coalesce("lang", F.lit(_ANY_LANGUAGE)).alias("lang")


def _split_on_spaces() -> Column:
    """Split ``text`` into words, with empty strings between adjacent spaces. A single-character split avoids a regex search."""
    return F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " ")


def _is_short(word: Column) -> Column:
    return F.length(word) <= SHORT_WORD_LETTERS


def _with_character_histogram(texts: DataFrame) -> DataFrame:
    """Add the ``characters`` histogram. ``rest`` omits whitespace and lowercase or caseless letters, so it is cheap to scan."""
    remaining_text = F.regexp_replace(
        F.regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""), _PLAIN_LETTERS, ""
    )
    texts = with_generator_columns(
        texts,
        parts=_split_on_spaces(),
        rest=remaining_text,
        n_characters=F.length("text"),
    )
    n_word_chars = F.col("n_characters") - F.size("parts") + 1
    n_remaining = F.length("rest")
    class_counts = [
        n_remaining - F.length(F.regexp_replace("rest", pattern, ""))
        for pattern in _RARER_CLASSES
    ]
    n_symbols = F.length(F.regexp_replace("rest", "|".join(_RARER_CLASSES), ""))
    return with_generator_columns(
        texts,
        characters=F.array(
            F.col("n_characters") - n_word_chars,
            n_word_chars - n_remaining,
            *class_counts,
            n_symbols
        ),
    )


def _count_occurrences(word: Column) -> Column:
    without_word = F.replace(
        "padded", F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")
    )
    return (F.octet_length("padded") - F.octet_length(without_word)) / (
        F.octet_length(word) + 2
    )


def _hash_ngrams(words: Column) -> Column:
    """Return one long per n-gram, sorted: a hash of three of its words in the upper 32 bits, its position in the lower."""

    def hash_ngram(first_word: Column, position: Column) -> Column:
        sampled_words = (
            first_word,
            F.get(words, position + _REPEAT_NGRAM_SIZE // 2),
            F.get(words, position + (_REPEAT_NGRAM_SIZE - 1)),
        )
        return F.shiftleft(F.hash(*sampled_words).cast("long"), 32) + position

    return F.sort_array(
        F.transform(
            F.slice(
                words, 1, F.greatest(F.size(words) - _REPEAT_NGRAM_SIZE + 1, F.lit(0))
            ),
            hash_ngram,
        )
    )


def _candidate_duplicate_ngrams(words: Column, hashed_ngrams: Column) -> Column:
    """Return the text and position of n-grams that share a hash, sorted so that duplicates are adjacent."""

    def has_duplicate_hash(entry: Column, index: Column) -> Column:
        prev_diff, next_diff = (
            F.shiftright(entry.bitwiseXOR(F.get(hashed_ngrams, index + step)), 32)
            for step in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def extract_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, position + 1, _REPEAT_NGRAM_SIZE), " ").alias(
                "run"
            ),
            position.alias("place"),
        )

    return F.sort_array(
        F.transform(F.filter(hashed_ngrams, has_duplicate_hash), extract_ngram)
    )


def _count_repeated_words(ngrams: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return (entry["run"] == F.get(ngrams, index - 1)["run"]) | (
            entry["run"] == F.get(ngrams, index + 1)["run"]
        )

    starts = F.filter(ngrams, is_duplicate)["place"]
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
