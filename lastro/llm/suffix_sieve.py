"""Select and truncate the candidate suffixes to insert into a suffix tree.

A maximal repeat of at least ``min_words`` words starts with an n-gram of that size that occurs more than
once and is not always preceded by the same word. Only suffixes starting with such an n-gram are kept, each
truncated where its n-grams stop repeating or the next candidate begins. All other suffixes would be
leaves of shallow nodes or redundant, and pruning them avoids shuffling the text once per word.

N-grams are compared by hash. On a collision both are kept, which adds work but does not change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lastro.llm.corpus import corpus_bytes, choose_group_count
from lastro.llm.parcels import (
    Inbox,
    deliver,
    map_blocks_to_messages,
    send_to_self,
    send,
)
from lastro.llm.words import TokenizedTexts, changes, ngram_hashes, encode_utf8

# Suffixes sharing an n-gram more frequent than this are truncated where they diverge, so they form one leaf.
MOST_LEAVES = 256

_TEXT_START = 0


def find_candidate_suffixes(
    docs: DataFrame, min_words: int, group_bytes: int
) -> DataFrame:
    """Return the ``starts`` and ``lengths`` of candidate suffixes, in words, for each ``text_key`` that has any."""
    groups = choose_group_count(docs.sparkSession, corpus_bytes(docs), group_bytes)
    ngram_messages = map_blocks_to_messages(
        docs, partial(_emit_distinct_windows, min_words, groups)
    )
    repeat_messages = deliver(ngram_messages, groups, _count_windows)
    schema = "text_key binary, starts array<long>, lengths array<long>"
    return deliver(
        repeat_messages, groups, partial(_choose_suffixes, min_words), schema
    ).distinct()


def _emit_distinct_windows(
    min_words: int, groups: int, number: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct n-gram in the block with its count and, if it never varies, the preceding word's hash."""
    words = TokenizedTexts(block["text"])
    hashes, (rows, positions) = words.hashes(), words.runs(min_words)
    prev_hashes = np.where(
        positions == words.bounds[rows], _TEXT_START, hashes[positions - 1]
    )
    codes, distinct_hashes = pd.factorize(ngram_hashes(hashes, min_words)[positions])
    is_first = changes(np.maximum.accumulate(codes))
    first_positions = positions[is_first].astype(np.int32)
    common_prev_hashes = prev_hashes[is_first]
    common_prev_hashes[codes[prev_hashes != common_prev_hashes[codes]]] = _TEXT_START

    duplicate_positions = positions[~is_first]
    keys = np.frombuffer(b"".join(encode_utf8(block["text_key"])), np.uint8)
    yield send_to_self(
        "block",
        number,
        keys,
        words.bounds,
        duplicate_positions,
        duplicate_positions - first_positions[codes[~is_first]],
    )
    short_hashes = (distinct_hashes >> 32).astype(np.uint32)
    counts = np.bincount(codes).astype(np.int32)
    yield send(
        "windows",
        number,
        distinct_hashes.astype(np.uint32) % groups,
        short_hashes,
        common_prev_hashes,
        counts,
        first_positions,
    )


def _count_windows(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Reply to each block with its repeated n-grams, their total counts, and whether the preceding word varies."""
    yield inbox.forward("block")
    if "windows" not in inbox:
        return
    short_hashes, prev_hashes, counts, positions = inbox.open("windows")
    codes, _ = pd.factorize(short_hashes)
    reference_prev_hashes = np.empty_like(prev_hashes)
    reference_prev_hashes[codes] = prev_hashes
    is_left_diverse = (
        np.bincount(
            codes,
            (prev_hashes != reference_prev_hashes[codes])
            | (prev_hashes == _TEXT_START),
        )
        > 0
    )
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_repeated = totals > 1
    replies = (
        positions[is_repeated],
        totals[is_repeated],
        is_left_diverse[codes[is_repeated]],
    )
    yield send(
        "repeated", inbox.address, inbox.senders("windows")[is_repeated], *replies
    )


def _choose_suffixes(min_words: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    if "repeated" not in inbox:
        return
    keys, bounds, duplicate_positions, offsets_from_first = inbox.open("block")
    positions, *replies = inbox.open("repeated")
    totals = np.zeros(bounds[-1] + 1, np.int64)
    is_left_diverse = np.zeros(bounds[-1] + 1, bool)
    for target, reply in zip((totals, is_left_diverse), replies):
        target[positions] = reply
        target[duplicate_positions] = target[duplicate_positions - offsets_from_first]

    prev_totals = np.roll(totals, 1)
    is_start = (totals > 0) & (
        is_left_diverse | (prev_totals > MOST_LEAVES) & (prev_totals != totals)
    )
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(is_start | (totals == 0))
    lengths = stops[np.searchsorted(stops, starts, "right")] - starts + min_words - 1
    rows = np.searchsorted(bounds, starts, "right") - 1
    list_offsets = np.append(np.flatnonzero(changes(rows)), len(rows)).astype(np.int32)
    yield pa.record_batch(
        {
            "text_key": pa.array(
                map(bytes, keys.reshape(len(bounds) - 1, -1)[rows[list_offsets[:-1]]]),
                pa.binary(),
            ),
            "starts": pa.ListArray.from_arrays(list_offsets, starts - bounds[rows]),
            "lengths": pa.ListArray.from_arrays(list_offsets, lengths),
        }
    )
