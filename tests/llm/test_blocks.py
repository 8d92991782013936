"""Tests for the tokenization, block splitting and message passing shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm.corpus import split_texts_into_blocks
from lastro.llm.parcels import deliver, map_blocks_to_messages, send_to_self, send
from lastro.llm.words import LOWERCASE_TABLE, TokenizedTexts, ngram_hashes
from tests.llm.corpora import ascii_lower, documents, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉ \n\x0b 😀", max_size=12), max_size=6))
def test_tokenization_matches_regex(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), LOWERCASE_TABLE)
    actual = [
        [word.decode() for word in tokenized.vocabulary[codes]]
        for codes in tokenized.per_text(tokenized.codes)
    ]
    assert actual == [split_words(ascii_lower(text)) for text in texts]
    assert len(tokenized.runs(2)[1]) == sum(max(len(words) - 1, 0) for words in actual)


def test_ngram_hashes_match_only_for_equal_ngrams():
    letters = np.random.default_rng(0).choice(["a", "b"], 3000).tolist()
    hashes = TokenizedTexts(pa.array([" ".join(letters)])).hashes()
    for size in (1, 2, 5, 11, 20):
        ngrams = [
            tuple(letters[start : start + size])
            for start in range(len(letters) - size + 1)
        ]
        fingerprints = ngram_hashes(hashes, size).tolist()
        assert (
            len(set(ngrams))
            == len(set(fingerprints))
            == len(set(zip(ngrams, fingerprints, strict=True)))
        )


def test_blocks_have_bounded_size_and_preserve_all_texts(small_blocks):
    texts = ["x" * size for size in (0, 900, 900, 900, 9000, 1, 0, 1500)]
    blocks = [block.to_pylist() for block in split_texts_into_blocks(pa.array(texts))]
    assert [text for block in blocks for text in block] == texts
    assert all(sum(map(len, block[:-1])) <= 2000 for block in blocks)


@pytest.mark.parametrize(
    ("fan_out", "groups"),
    [(4096, 9), (3, 2), (3, 9)],
    ids=["direct", "mixed", "pooled"],
)
def test_responses_preserve_request_order(
    spark, small_blocks, monkeypatch, fan_out, groups
):
    monkeypatch.setattr("lastro.llm.parcels.FAN_OUT", fan_out)

    def send_requests(block_id, block):
        values = np.random.default_rng(block_id).integers(-5, 2**40, 500)
        destinations = values % (9 if block["doc_id"][0].as_py() % 2 else 2)
        requests = send("question", block_id, destinations, values)
        assert len(requests) <= fan_out
        return requests, send_to_self("memory", block_id, destinations, values)

    def handle_requests(inbox):
        yield inbox.forward("memory")
        if "question" in inbox:
            yield send(
                "reply",
                inbox.address,
                inbox.senders("question"),
                inbox.open("question")[0] / 2 + inbox.address,
            )

    def check_responses(inbox):
        destinations, values = inbox.open("memory")
        yield pa.record_batch(
            {
                "right": inbox.answers("reply", destinations)[0]
                == values / 2 + destinations
            }
        )

    responses_df = deliver(
        map_blocks_to_messages(documents(spark, ["x" * 1999] * 12), send_requests),
        groups,
        handle_requests,
    )
    assert deliver(responses_df, groups, check_responses, "right boolean").groupBy(
        "right"
    ).count().collect() == [(True, 6000)]
