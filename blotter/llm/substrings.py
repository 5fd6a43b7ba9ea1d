"""Substring dedup: removes passages that also stand earlier in the corpus.

A window is a fixed number of consecutive words.  A count-min sketch says which windows
can be repeated at all, so only those are compared exactly:

1.  Each window is stood for by its anchor, the piece of it with the lowest hash.  Equal
    windows have equal anchors, so an anchor's count is never below its windows' counts.
    Tasks sketch the anchors they read; the merged sketch overestimates every count.
2.  Windows whose anchor is estimated repeated are grouped by their words (a 64-bit hash of
    all words and 32 bits of the anchor's), and all but the first of equals are marked.
3.  Marks go back to their documents, where the words they cover are cut out.

The sketch has a fixed size.  If a corpus overfills it, more windows are compared; the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import tokens

WINDOW = 20
#: Words in an anchor.
PIECE = 8
#: The sketch has two rows of 2**SKETCH_BITS cells, merged in parts of 2**PART_BITS.
SKETCH_BITS, PART_BITS = 27, 20
#: Windows compared in one group, and words of the documents put together in one, about.
GROUP_WINDOWS, GROUP_WORDS = 4_000_000, 3_000_000

_NO_ID = np.iinfo(np.int64).max


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The lowest or highest of every ``size`` consecutive values."""
    reach = 1
    while reach * 2 <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def _words(texts: tokens.Texts) -> tuple[tokens.Spans, np.ndarray]:
    words = tokens.find_spans(texts, tokens.NOT_SPACE)
    return words, tokens.hash_spans(texts, words.starts, words.ends)


def _anchors(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, their anchors, and the anchor of every place that is one (once a place)."""
    whole = tokens.whole_windows(bounds, window)
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    pieces = tokens.hash_windows(hashes, min(PIECE, window))
    lowest = _extreme(pieces, window - min(PIECE, window) + 1, np.minimum)
    # a piece is an anchor if it is the lowest of any window that holds it
    reach = len(pieces) - len(lowest)
    padded = np.zeros(len(lowest) + 2 * reach, np.uint64)
    padded[reach : reach + len(lowest)] = np.where(whole, lowest, 0)
    chosen = _extreme(padded, reach + 1, np.maximum) == pieces
    return np.flatnonzero(whole), lowest[whole], pieces[chosen]


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return (anchors >> np.uint64(32 * row)) & np.uint64((1 << SKETCH_BITS) - 1)


def _sketch(docs: DataFrame, window: int) -> tuple[np.ndarray, int, int]:
    """Bits of the cells counted twice or more, by row; how many windows and words there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n_windows, n_words = [], 0, 0
            for _, texts in tokens.slices(batch):
                words, hashes = _words(texts)
                starts, _, anchors = _anchors(hashes, words.bounds, window)
                found.append(anchors)
                n_windows, n_words = n_windows + len(starts), n_words + len(hashes)
            parts, cells = [-1], [np.array([n_windows, n_words], np.int64).tobytes()]
            anchors = np.concatenate(found) if found else np.zeros(0, np.uint64)
            for row in range(2):
                at = np.sort(_cells(anchors, row))
                edges = np.searchsorted(at, np.arange((1 << SKETCH_BITS - PART_BITS) + 1, dtype=np.uint64) << np.uint64(PART_BITS))
                low = (at & np.uint64((1 << PART_BITS) - 1)).astype(np.uint32)
                for part in np.flatnonzero(np.diff(edges)).tolist():
                    parts.append(row << SKETCH_BITS - PART_BITS | part)
                    cells.append(low[edges[part] : edges[part + 1]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(cells, pa.binary())], ["part", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        sums = np.zeros(2, np.int64)
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                if part < 0:
                    sums += np.frombuffer(cells, np.int64)
                    continue
                seen = once.setdefault(part, np.zeros(1 << PART_BITS, np.uint8))
                at = np.frombuffer(cells, np.uint32)
                again = at[1:][at[1:] == at[:-1]]
                seen[at] = np.minimum(seen[at] + 1, 2)
                seen[again] = 2
        made = [(part, np.packbits(seen == 2).tobytes()) for part, seen in once.items()] + [(-1, sums.tobytes())]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in made], pa.int32()), pa.array([x[1] for x in made], pa.binary())], ["part", "cells"])

    schema = "part int, cells binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition(max(16, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "part").mapInArrow(merge, schema)
    bits, sums = np.zeros((2 << SKETCH_BITS - PART_BITS, 1 << PART_BITS - 3), np.uint8), np.zeros(2, np.int64)
    for row in merged.toLocalIterator():
        if row.part < 0:
            sums += np.frombuffer(row.cells, np.int64)
        else:
            bits[row.part] = np.frombuffer(row.cells, np.uint8)
    return bits.reshape(2, -1), int(sums[0]), int(sums[1])


def _later(keys: list[np.ndarray], *place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of windows with equal keys: one of the first (as a list of places), and which stand at a later place."""
    order = np.lexsort((*reversed(place), *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    first = order[new]
    own = first[np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = np.logical_or.reduce([p[order] != p[own] for p in place])
    return first, later


_MARKS = ("ids", np.int64), ("digests", np.int64), ("starts", np.uint32)


def _packed(group: np.ndarray, columns: dict[str, np.ndarray], name: str) -> pa.RecordBatch:
    """A row per group with its entries of each column in one binary value."""
    order = np.argsort(group, kind="stable")
    groups, edges = np.unique(group[order], return_index=True)
    edges = [*edges.tolist(), len(order)]
    made = [pa.array(groups.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        made.append(pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary()))
    return pa.RecordBatch.from_arrays(made, [name, *columns])


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _digest() -> Column:
    """Tells rows apart, also those with the same id or none; only equal ones share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = (), window: int = WINDOW, by_row: bool = False) -> DataFrame:
    """Cut out every word covered by a window whose words also start earlier.

    Earlier means under a smaller doc_id, or in the same document before.  Windows are judged
    on the input.  Returns a row per document: doc_id, n_words, n_removed, text (what is left,
    with the white space after each kept word) and ``carried``, a struct of the columns named
    in ``carry``.  Null texts are empty.  Rows that share a doc_id count as one document, as do
    rows without one, which come after all others; so equal rows keep the same words.  With
    ``by_row``, such rows are documents of their own unless their texts are equal too.
    """
    spark = docs.sparkSession
    bits, n_windows, n_words = _sketch(docs, window)
    shared = spark.sparkContext.broadcast(bits)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_groups, n_places = (max(tasks, total // size) | 1 for total, size in ((n_windows, GROUP_WINDOWS), (n_words, GROUP_WORDS)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = shared.value
        for batch in batches:
            for part, texts in tokens.slices(batch):
                words, hashes = _words(texts)
                starts, anchors, _ = _anchors(hashes, words.bounds, window)
                for row in range(2):
                    cells = _cells(anchors, row)
                    again = (sketch[row][cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & 1 > 0
                    starts, anchors = starts[again], anchors[again]
                if not len(starts):
                    continue
                keys = tokens.hash_windows(hashes, window)[starts]
                row = words.rows()[starts]
                ids, digests, starts = *(part[c].to_numpy(zero_copy_only=False)[row] for c in ("doc_id", "digest")), starts - words.bounds[row]
                # what starts later than an equal window of the same slice needs no comparison
                first, later = _later([keys], ids, *[digests] * by_row, starts)
                marks = {"ids": ids, "digests": digests, "starts": starts.astype(np.uint32)}
                tied = ~later
                tied[first] = True
                rest = np.flatnonzero(tied)
                extra = (anchors >> np.uint64(16)).astype(np.uint32)
                group = (tokens.mix(keys) % np.uint64(n_groups)).astype(np.int64)
                yield _packed(group[rest], {"keys": keys[rest], "extra": extra[rest], **{k: v[rest] for k, v in marks.items()}}, "group")
                if later.any():
                    spread = (tokens.mix(digests[later].view(np.uint64)) % np.uint64(n_groups)).astype(np.int64)
                    none = np.zeros(0, np.uint8)
                    known = _packed(spread, {k: v[later] for k, v in marks.items()}, "group")
                    empty = pa.array([none.tobytes()] * known.num_rows, pa.binary())
                    yield pa.RecordBatch.from_arrays([known["group"], empty, empty, *(known[k] for k, _ in _MARKS)], ["group", "keys", "extra", *marks])

    def compare(table: pa.Table) -> pa.Table:
        judged = np.array([len(x) > 0 for x in table["keys"].to_pylist()], bool)
        open_, known = table.filter(pa.array(judged)), table.filter(pa.array(~judged))
        marks = {name: _unpacked(open_, name, kind) for name, kind in _MARKS}
        _, later = _later([_unpacked(open_, "keys", np.uint64), _unpacked(open_, "extra", np.uint32)], marks["ids"], *[marks["digests"]] * by_row, marks["starts"])
        marks = {name: np.concatenate([marks[name][later], _unpacked(known, name, kind)]) for name, kind in _MARKS}
        return pa.Table.from_batches([_packed(np.mod(marks["digests"], n_places), {name: marks[name] for name in ("digests", "starts")}, "place")])

    binary = lambda *names: ", ".join(f"{n} binary" for n in names)
    columns = [name for name, _ in _MARKS]
    marks = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), _digest().alias("digest"), "text")
        .mapInArrow(candidates, "group int, " + binary("keys", "extra", *columns))
        .groupBy("group").applyInArrow(compare, "place int, " + binary("digests", "starts"))
    )

    def cut(texts: pa.Table, marked: pa.Table) -> pa.Table:
        marks = {name: _unpacked(marked, name, kind) for name, kind in _MARKS[1:]}
        order = np.argsort(marks["digests"])
        marks = {name: values[order] for name, values in marks.items()}
        made = []
        for batch in texts.to_batches():
            for part, own in tokens.slices(batch):
                words, hashes = _words(own)
                digests, cover = part["digest"].to_numpy(), np.zeros(len(hashes) + 1, np.int64)
                low, high = np.searchsorted(marks["digests"], digests), np.searchsorted(marks["digests"], digests, "right")
                for r in np.flatnonzero(high > low).tolist():
                    starts = marks["starts"][low[r] : high[r]].astype(np.int64) + words.bounds[r]
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + window, -1)
                gone = np.cumsum(cover[:-1]) > 0
                # a removed word goes with the white space after it
                ends = np.append(words.starts[1:], len(own.data))
                last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
                ends[last] = own.offsets[1:][np.diff(words.bounds) > 0]
                change = np.zeros(len(own.data) + 1, np.int8)
                np.add.at(change, words.starts[gone], 1)
                np.add.at(change, ends[gone], -1)
                kept = np.cumsum(change[:-1], dtype=np.int8) == 0
                offsets = np.concatenate([[0], np.cumsum(tokens.count_in(kept, own.offsets))])
                left = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(own.data[kept].tobytes()))
                made.append(pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(words.bounds)), pa.array(tokens.count_in(gone, words.bounds)), left, part["carried"]],
                    ["doc_id", "n_words", "n_removed", "text", "carried"],
                ))
        return pa.Table.from_batches(made)

    doc_id = F.col("doc_id").cast("long")
    picked = docs.select(doc_id.alias("doc_id"), _digest().alias("digest"), "text", F.struct(*(F.col(c) for c in carry or ("doc_id",))).alias("carried"))
    place = F.pmod("digest", F.lit(n_places)).cast("int").alias("place")
    schema = f"doc_id long, n_words long, n_removed long, text string, carried {picked.schema['carried'].dataType.simpleString()}"
    return picked.groupBy(place).cogroup(marks.groupBy("place")).applyInArrow(cut, schema)
