"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

The vocabulary is a trie with failure links (Song et al., "Fast WordPiece tokenization", 2021). When
the next byte does not continue the match, a node's link points to where matching resumes once the
longest pieces have been popped off the front. Only the pop count is stored, so no byte is read twice
and no token is allocated.
"""

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lastro.llm.corpus import select_id_and_text, map_blocks
from lastro.llm.words import WHITE_SPACE, TokenizedTexts

# Nodes have integer ids. A word's first piece is matched from root 0, and continuation pieces from root 1.
_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
UNKNOWN = 0


class Vocabulary(NamedTuple):
    """The word-initial and continuation pieces of a WordPiece vocabulary."""

    opening: frozenset[bytes]
    continuing: frozenset[bytes]


def build_wordpiece_vocabulary(
    pieces: Iterable[str], continuation_prefix: str = "##"
) -> Vocabulary:
    """Build a vocabulary from a list in which continuation pieces start with ``continuation_prefix``."""
    initial_pieces, continuation_pieces = set(), set()
    for piece in pieces:
        (
            continuation_pieces
            if piece.startswith(continuation_prefix)
            else initial_pieces
        ).add(piece.removeprefix(continuation_prefix).encode())
    return Vocabulary(frozenset(initial_pieces), frozenset(continuation_pieces))


def load_tiktoken_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` file. Single bytes and tokens with a leading space can start a word."""
    tokens = [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]
    initial_pieces = {token[1:] for token in tokens if token.startswith(b" ")} | {
        token for token in tokens if len(token) == 1
    }
    return Vocabulary(
        frozenset(initial_pieces),
        frozenset(token for token in tokens if token[:1] not in WHITE_SPACE),
    )


def build_automaton(
    vocabulary: Vocabulary,
) -> tuple[dict[int, int], list[int], list[int]]:
    """Return the trie's edges, keyed by ``node << 8 | byte``, and each node's failure link and pop count."""
    edges = {}
    children = [[], []]
    terminal_nodes = set()
    for root, pieces in zip((_WORD_START, _INSIDE_WORD), vocabulary):
        for piece in sorted(pieces):
            node = root
            for byte in piece:
                if node << 8 | byte not in edges:
                    edges[node << 8 | byte] = len(children)
                    children[node].append((byte, len(children)))
                    children.append([])
                node = edges[node << 8 | byte]
            terminal_nodes.add(node)

    failure_links = [_NOWHERE] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_WORD_START, _INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent]:
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _INSIDE_WORD, 1
                continue
            fallback = failure_links[parent]
            n_popped = pop_counts[parent]
            while fallback != _NOWHERE and fallback << 8 | byte not in edges:
                fallback, n_popped = (
                    failure_links[fallback],
                    n_popped + pop_counts[fallback],
                )
            if fallback != _NOWHERE:
                failure_links[node], pop_counts[node] = (
                    edges[fallback << 8 | byte],
                    n_popped,
                )
    return edges, failure_links, pop_counts


def count_pieces(
    word: bytes, edges: dict[int, int], failure_links: list[int], pop_counts: list[int]
) -> int:
    """Return the number of pieces in a word, or ``UNKNOWN`` if greedy matching fails."""
    node, n_pieces = _WORD_START, 0
    for byte in word:
        while (next_node := edges.get(node << 8 | byte)) is None:
            node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
            if node == _NOWHERE:
                return UNKNOWN
        node = next_node
    while node > _INSIDE_WORD:
        node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
    return n_pieces if node == _INSIDE_WORD else UNKNOWN


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Words are delimited by ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null and empty texts count 0; null and duplicate ids pass through.
    No shuffle is needed, and the broadcast size depends only on the vocabulary.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        build_automaton(vocabulary)
    )

    def count_block_tokens(block):
        words = TokenizedTexts(block["text"])
        automaton = broadcast_automaton.value
        piece_counts = np.array(
            [count_pieces(word, *automaton) for word in words.vocabulary], np.int64
        )[words.codes]
        n_unknown = words.totals(piece_counts == UNKNOWN)
        counts = {
            "n_words": words.counts,
            "n_tokens": words.totals(piece_counts) + n_unknown,
            "n_unknown": n_unknown,
        }
        yield pa.record_batch({"doc_id": block["doc_id"]} | counts)

    return map_blocks(
        select_id_and_text(docs),
        count_block_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )
