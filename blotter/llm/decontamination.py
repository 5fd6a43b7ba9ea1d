"""Benchmark decontamination: finds test items in documents, with some words changed.

An item may differ from a passage by an error budget of k word edits.  Cut into k + 1
pieces, at least one piece must then stand in the passage unchanged.  Pieces are looked up
by hash among all words of a text.  Around each hit, Myers' bit-parallel algorithm gives
the smallest edit distance between the item and any passage there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens

#: Word edits allowed for each ten words of an item.
EDITS_PER_TEN_WORDS = 1
#: A piece is found by its first words; their number is the largest of these that fits.
PROBES = (8, 5, 3, 2, 1)
#: Shorter items stand in many documents by chance; such a match does not drop a document.
LEAST_WORDS = 8
#: Items searched in one pass over the documents.
BLOCK_ITEMS = 50_000


class Items(NamedTuple):
    """Test items: ids, word hashes, budgets; and by length what hashes of consecutive words stand for.

    ``probes`` gives items and offsets; ``whole`` gives short items, which allow no edit.
    """

    ids: list[int]
    words: list[np.ndarray]
    budgets: list[int]
    probes: dict[int, dict[int, list[tuple[int, int]]]]
    whole: dict[int, dict[int, list[int]]]


def _words(texts: tokens.Texts) -> tuple[tokens.Spans, np.ndarray]:
    texts = texts.lower()
    words = tokens.find_spans(texts, tokens.ALPHANUMERIC)
    return words, tokens.hash_spans(texts, words.starts, words.ends)


def index_items(rows: list[tuple[int, str | None]], least_words: int = 1) -> Items:
    """Split items of at least ``least_words`` words into pieces and index them."""
    spans, hashes = _words(tokens.read_texts(pa.array([text for _, text in rows], pa.string())))
    items = Items([], [], [], {}, {})
    for (item_id, _), start, end in zip(rows, spans.bounds[:-1], spans.bounds[1:], strict=True):
        if end - start < least_words:
            continue
        own = hashes[start:end]
        budget = len(own) * EDITS_PER_TEN_WORDS // 10
        items.ids.append(item_id)
        items.words.append(own)
        items.budgets.append(budget)
        if not budget:
            items.whole.setdefault(len(own), {}).setdefault(int(tokens.hash_windows(own, len(own))[0]), []).append(len(items.ids) - 1)
            continue
        for piece in np.array_split(np.arange(len(own)), budget + 1):
            size = next(p for p in PROBES if p <= len(piece))
            key = int(tokens.hash_windows(own[piece[0] : piece[0] + size], size)[0])
            items.probes.setdefault(size, {}).setdefault(key, []).append((len(items.ids) - 1, int(piece[0])))
    return items


def closest_passage(item: list[int], text: list[int]) -> tuple[int, int]:
    """The smallest number of word edits between the item and any passage of the text, and where the first such passage ends.

    Bit i of ``up`` and ``down`` says that the distance grows or falls between the item's first i and i + 1 words.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance, 0
    for end, word in enumerate(text, 1):
        same = masks.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        grows, falls = down | ~(level | up) & full, up & level
        distance += bool(grows & top) - bool(falls & top)
        grows, falls = grows << 1, falls << 1
        up, down = (falls | ~(level | grows)) & full, grows & level
        best = min(best, (distance, end))
    return best


def _find(texts: tokens.Texts, items: Items, lookups: list[dict[int, tokens.Lookup]]) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, edits and end word of each item found in each text."""
    words, hashes = _words(texts)
    rows, seen = words.rows(), {}
    for size, lookup in lookups[1].items():
        at, which = lookup(tokens.hash_windows(hashes, size))
        inside = at + size <= words.bounds[rows[at] + 1]
        at, which = at[inside], which[inside]
        _, first = np.unique(rows[at] * len(lookup.known) + which, return_index=True)
        for place, key in zip(at[first].tolist(), lookup.known[which[first]].tolist(), strict=True):
            yield from ((int(rows[place]), item, 0, int(place + size - words.bounds[rows[place]])) for item in items.whole[size][key])
    for size, lookup in lookups[0].items():
        at, which = lookup(tokens.hash_windows(hashes, size))
        for place, key in zip(at.tolist(), lookup.known[which].tolist(), strict=True):
            row = int(rows[place])
            for item, offset in items.probes[size][key] if place + size <= words.bounds[row + 1] else ():
                seen.setdefault((row, item), set()).add(place - offset)
    for (row, item), starts in seen.items():
        own, budget = items.words[item], items.budgets[item]
        low, high = words.bounds[row], words.bounds[row + 1]
        best, done = (budget + 1, 0), -1
        for start in sorted(starts):  # near hits share a stretch of text
            begin, end = max(low, start - budget, done - len(own) - 2 * budget), min(high, start + len(own) + budget)
            if end > done:
                edits, stop = closest_passage(own.tolist(), hashes[begin:end].tolist())
                best, done = min(best, (edits, int(begin - low) + stop)), end
        if best[0] <= budget:
            yield row, item, *best


def _blocks(benchmark: DataFrame, least_words: int = 1) -> Iterator[Items]:
    """The benchmark's items with an id and a text, in blocks of about BLOCK_ITEMS."""
    named = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = named.count() // BLOCK_ITEMS + 1
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield index_items([tuple(r) for r in rows], least_words)


def _lookups(items: Items) -> list[dict[int, tokens.Lookup]]:
    return [{size: tokens.Lookup(np.array(list(keys), np.uint64)) for size, keys in by_size.items()} for by_size in (items.probes, items.whole)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item that a document holds: doc_id, item_id, edits, end_word.

    ``edits`` is the smallest number of word edits between the item and a passage of the
    document, ``end_word`` the number of words up to the passage's end.  Case, punctuation and
    white space don't count.  Items with fewer than ten words must stand there word for word.
    Items without id, without text or without words are not searched.  Null documents hold nothing.  Repeated documents and
    items get a row each.  The benchmark is searched in blocks of about BLOCK_ITEMS items.
    """
    found = None
    for items in _blocks(benchmark):
        leaks = _search(docs, items)
        found = leaks if found is None else found.union(leaks)
    return found


def _search(docs: DataFrame, items: Items) -> DataFrame:
    lookups = _lookups(items)

    def work(part: pa.RecordBatch, texts: tokens.Texts) -> dict:
        found = list(_find(texts, items, lookups))
        rows, which, edits, ends = (np.array(x, np.int64) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
        return {"doc_id": part["doc_id"].take(pa.array(rows)), "item_id": np.array(items.ids, np.int64)[which], "edits": edits, "end_word": ends}

    return tokens.map_texts(docs, "doc_id long, item_id long, edits long, end_word long", work, doc_id=F.col("doc_id").cast("long"))


def _without(docs: DataFrame, items: Items) -> DataFrame:
    lookups = _lookups(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tokens.slices(batch):
                kept = np.ones(part.num_rows, bool)
                kept[[row for row, *_ in _find(texts, items, lookups)]] = False
                yield part.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of at least ``least_words`` words, with all their columns.

    Each row is judged by its own text, also if it shares its doc_id or has none.
    """
    for items in _blocks(benchmark, least_words):
        docs = _without(docs, items)
    return docs
