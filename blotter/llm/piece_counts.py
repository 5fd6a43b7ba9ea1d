"""Token counts: how many word pieces a text has, without building the pieces.

Words are split greedily, the longest vocabulary entry first.  The automaton is a trie
of the vocabulary.  Where a word leaves the trie, a failure link leads to the node from
which matching goes on, and a number stored with the link says how many pieces that
completes.  So each byte is read once, and a word's count is a sum of stored numbers.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens

#: Words longer than this are matched one at a time, the others side by side.
LONG_WORD = 200


class Automaton(NamedTuple):
    """``steps``: sorted keys node * 256 + byte, with the ``children`` they lead to; by node, the failure link and the pieces it completes."""

    steps: np.ndarray
    children: np.ndarray
    links: np.ndarray
    pieces: np.ndarray


def read_vocabulary(file: str) -> list[bytes]:
    """The tokens of a rank file: a base64 token and its rank per line."""
    with open(file, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build(vocabulary: list[bytes]) -> Automaton:
    """The automaton of a vocabulary; each single byte counts as an entry."""
    trie: dict[int, int] = {}
    entries, parents, symbols = {0: False}, [0], [0]
    for entry in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
        node = 0
        for symbol in entry:
            child = trie.setdefault(node * 256 + symbol, len(parents))
            if child == len(parents):
                parents.append(node)
                symbols.append(symbol)
            node = child
        entries[node] = True
    depth = np.zeros(len(parents), np.int64)
    for node in range(1, len(parents)):  # a parent's number is lower than its children's
        depth[node] = depth[parents[node]] + 1
    links, pieces = [0] * len(parents), [0] * len(parents)
    for node in np.argsort(depth, kind="stable")[1:].tolist():
        if entries.get(node):
            pieces[node] = 1
            continue
        at, symbol, done = links[parents[node]], symbols[node], pieces[parents[node]]
        while (child := trie.get(at * 256 + symbol)) is None:
            done += pieces[at]
            at = links[at]
        links[node], pieces[node] = child, done
    keys = np.array(sorted(trie), np.int64)
    return Automaton(keys, np.array([trie[k] for k in keys.tolist()], np.int64), np.array(links), np.array(pieces))


def _count_long(word: bytes, automaton: Automaton) -> int:
    steps, children, links, pieces = automaton
    node = count = 0
    for symbol in word:
        while True:
            key = node * 256 + symbol
            at = steps.searchsorted(key)
            if at < len(steps) and steps[at] == key:
                node = children[at]
                break
            count += int(pieces[node])
            node = links[node]
    while node:
        count += int(pieces[node])
        node = links[node]
    return count


def count_pieces(words: list[bytes], automaton: Automaton) -> np.ndarray:
    """How many pieces each word has."""
    steps, children, links, pieces = automaton
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = np.zeros(len(words), np.int64)
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        counts[i] = _count_long(words[i], automaton)
    short = np.flatnonzero(lengths <= LONG_WORD)
    short = short[np.argsort(-lengths[short], kind="stable")]
    data = np.frombuffer(b"".join(words[i] for i in short.tolist()), np.uint8)
    size = lengths[short]
    begins, node, done = np.cumsum(size) - size, np.zeros(len(short), np.int64), np.zeros(len(short), np.int64)
    for step in range(int(size[0]) if len(size) else 0):
        going = np.arange(np.searchsorted(-size, -step))  # the words with more than ``step`` bytes
        symbol = data[begins[going] + step].astype(np.int64)
        while len(going):
            key = node[going] * 256 + symbol
            at = np.minimum(np.searchsorted(steps, key), len(steps) - 1)
            found = steps[at] == key
            node[going[found]] = children[at[found]]
            going, symbol = going[~found], symbol[~found]
            done[going] += pieces[node[going]]
            node[going] = links[node[going]]
    while node.any():
        done += pieces[node]
        node = links[node]
    counts[short] = done
    return counts


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per document: doc_id, n_words, n_pieces.

    A word is a run of anything but ASCII white space, matched with a space before it.  Null
    and empty texts have no words.  Repeated rows get a row each; other columns are ignored.
    """
    automaton = build(vocabulary)

    def work(part, texts):
        words = tokens.find_spans(texts, tokens.NOT_SPACE)
        _, first, inverse = np.unique(tokens.hash_spans(texts, words.starts, words.ends), return_index=True, return_inverse=True)
        data = texts.data.tobytes()
        distinct = [b" " + data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        sums = np.concatenate([[0], np.cumsum(count_pieces(distinct, automaton)[inverse])])
        return {"doc_id": part["doc_id"], "n_words": np.diff(words.bounds), "n_pieces": np.diff(sums[words.bounds])}

    return tokens.map_texts(docs, "doc_id long, n_words long, n_pieces long", work, doc_id=F.col("doc_id").cast("long"))
