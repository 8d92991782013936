from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from lastro.llm.queries import document_token_counts
from lastro.llm.token_counts import (
    build_automaton,
    load_tiktoken_vocabulary,
    count_pieces,
    count_tokens,
    build_wordpiece_vocabulary,
)
from tests.builders import read_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents


def count_greedy_tokens(word: bytes, vocabulary, max_token_length: int) -> int:
    start = token_count = 0
    while start < len(word):
        candidates = vocabulary.continuing if start else vocabulary.opening
        start = next(
            end
            for end in range(min(len(word), start + max_token_length), start, -1)
            if word[start:end] in candidates
        )
        token_count += 1
    return token_count


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), max_size=14),
    st.text("ab", min_size=1, max_size=12),
)
def test_automaton_token_count_matches_wordpiece(pieces, word):
    tokens = WordPiece(
        {piece: token_id for token_id, piece in enumerate([*pieces, "[UNK]"])},
        unk_token="[UNK]",
    ).tokenize(word)
    expected = sum(token.value != "[UNK]" for token in tokens)
    assert (
        count_pieces(
            word.encode(), *build_automaton(build_wordpiece_vocabulary(pieces))
        )
        == expected
    )


def test_out_of_vocabulary_word_counts_as_one_token(spark):
    vocabulary = build_wordpiece_vocabulary(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    counts_df = count_tokens(documents(spark, ["abcdz abcd b", None]), vocabulary)
    assert sorted(map(tuple, counts_df.collect())) == [(0, 3, 6, 2), (1, 0, 0, 0)]


def test_document_token_counts_match_greedy_tokenization(
    spark, small_dir, odd_corpus, tokenizer_dir
):
    vocabulary = load_tiktoken_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    max_token_length = max(map(len, vocabulary.opening | vocabulary.continuing))
    for data_dir in (small_dir, odd_corpus):
        expected = []
        for doc in read_rows(data_dir, "documents"):
            counts = [
                count_greedy_tokens(word, vocabulary, max_token_length)
                for word in (doc["text"] or "").encode().split()
            ]
            expected.append(
                {
                    "doc_id": doc["doc_id"],
                    "n_words": len(counts),
                    "n_tokens": sum(counts),
                    "n_unknown": 0,
                }
            )
        assert_same_rows(collect_rows(document_token_counts(spark, data_dir)), expected)
