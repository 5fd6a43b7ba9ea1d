"""Packing: documents as token sequences that fill a model's context window.

A task packs the documents it reads in shards.  Documents longer than the window fill
windows of their own; what is left of each document is a tail.  Combinations of up to
four tail lengths that fill a window are enumerated, and non-negative least squares says
how often to use each so that together they meet the shard's length histogram.  Rounded
down, these counts give sequences of whole tails.  The other tails are cut to fill the
remaining gaps and further windows.  A shard's last tokens go to sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens

WINDOW = 4096
END_ID = 2
#: Lengths are rounded up to a 64th of the window when combinations are enumerated.
UNITS = 64
#: Tokens that a task gathers before it packs them, and words whose ids it remembers.
SHARD_TOKENS = 4_000_000
CACHED_WORDS = 400_000

_LETTERS = tokens.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
#: Marks that no tokenizer joins with a letter beside them; ' may begin an ending, | may belong to a special token.
_MARKS = tokens.byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=1)
def _combinations() -> np.ndarray:
    """Each way to fill the window with up to four lengths, as a column of counts by length."""
    found = [c for n in range(1, 5) for c in _parts(UNITS, n, UNITS)]
    counts = np.zeros((UNITS + 1, len(found)))
    for column, parts in enumerate(found):
        np.add.at(counts[:, column], list(parts), 1)
    return counts


def _parts(total: int, n: int, most: int) -> Iterator[tuple[int, ...]]:
    if n == 1:
        if 0 < total <= most:
            yield (total,)
        return
    for first in range(min(most, total - n + 1), 0, -1):
        for rest in _parts(total - first, n - 1, first):
            yield (first, *rest)


def repeat_counts(histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """How often to use each combination: least squares over the histogram, never below 0.

    Multiplicative updates keep every count non-negative and lower the squared error each step.
    """
    ways = _combinations()
    wanted, counts = ways.T @ histogram, np.full(ways.shape[1], histogram.sum() / ways.sum())
    for _ in range(steps):
        counts *= wanted / np.maximum(ways.T @ (ways @ counts), 1e-9)
    return counts


def pack(lengths: np.ndarray, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Place documents of the given lengths in sequences.

    Returns arrays with an entry per piece: document, start in it, length, sequence, and offset there.
    """
    pieces: list[tuple[np.ndarray, ...]] = []
    whole, tail = lengths // window, lengths % window
    document = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    pieces.append((document, start, np.full(len(document), window), np.arange(len(document)), np.zeros(len(document), np.int64)))
    used = len(document)

    unit = -(-tail * UNITS // window)
    queues = [list(np.flatnonzero(unit == u)) if u else [] for u in range(UNITS + 1)]
    ways, filled = _combinations(), []
    counts = repeat_counts(np.bincount(unit[unit > 0], minlength=UNITS + 1).astype(float)) if tail.any() else np.zeros(ways.shape[1])
    for way in np.argsort(-counts, kind="stable"):
        if (times := int(counts[way] + 0.5)) == 0:
            break
        parts = np.flatnonzero(ways[:, way])
        times = min([times, *(len(queues[u]) // int(ways[u, way]) for u in parts)])
        filled += [[queues[u].pop() for u in parts for _ in range(int(ways[u, way]))] for _ in range(times)]
    rest = sum(int(tail[x]) for queue in queues for x in queue)
    gaps = [window - int(tail[sequence].sum()) for sequence in filled]
    while sum_gaps_exceed(gaps, rest):  # give back sequences until what is left over fills all gaps
        gaps.pop()
        back = filled.pop()
        rest += int(tail[back].sum())
        for x in back:
            queues[unit[x]].append(x)

    for n, sequence in enumerate(filled):
        own = np.array(sequence)
        ends = np.cumsum(tail[own])
        pieces.append((own, whole[own] * window, tail[own], np.full(len(own), used + n), ends - tail[own]))

    left = np.array([x for queue in queues for x in queue], np.int64)
    after = rest - sum(gaps)
    room = np.array(gaps + [window] * (after // window) + [1 << b for b in range(window.bit_length() - 1, -1, -1) if (after % window) >> b & 1], np.int64)
    if len(left):
        ends, room_ends = np.cumsum(tail[left]), np.cumsum(room)
        cuts = np.unique(np.concatenate([[0], ends, room_ends]))
        begin, length = cuts[:-1], np.diff(cuts)
        which, where = np.searchsorted(ends, begin, "right"), np.searchsorted(room_ends, begin, "right")
        from_start = begin - (ends - tail[left])[which]
        filled_before = np.array(window - np.array(gaps + [window] * (len(room) - len(gaps))), np.int64)
        pieces.append((left[which], whole[left[which]] * window + from_start, length, used + where, filled_before[where] + begin - (room_ends - room)[where]))
    names = ("document", "start", "length", "sequence", "offset")
    return {name: np.concatenate(part).astype(np.int64) for name, part in zip(names, zip(*pieces, strict=True), strict=True)}


def sum_gaps_exceed(gaps: list[int], rest: int) -> bool:
    """Whether the gaps hold more tokens than are left to fill them."""
    return bool(gaps) and sum(gaps) > rest


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def token_ids(texts: tokens.Texts, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' token ids one after another, and how many each text has.

    The tokenizer must ignore white space and case, and part words from punctuation.  Then
    texts can be cut there, and each distinct part is encoded once.
    """
    tokenizer, known = _tokenizer(definition)
    if b"<|" not in texts.data.tobytes():  # case counts in special tokens only
        texts = texts.lower()
    words = tokens.find_spans(texts, tokens.NOT_SPACE)
    letter, mark = _LETTERS[texts.data], _MARKS[texts.data]
    cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    edges = np.zeros((2, len(texts.data) + 1), bool)
    edges[:, cuts] = edges[0, words.starts] = edges[1, words.ends] = True
    starts, ends = map(np.flatnonzero, edges)
    words = tokens.Spans(starts, ends, np.searchsorted(starts, texts.offsets))
    hashes, first, inverse = np.unique(tokens.hash_spans(texts, words.starts, words.ends), return_index=True, return_inverse=True)
    keys, data = hashes.tolist(), texts.data.tobytes()
    if new := [i for i, k in enumerate(keys) if k not in known]:
        if len(known) > CACHED_WORDS:
            known.clear()
            new = range(len(keys))
        starts, ends = words.starts[first].tolist(), words.ends[first].tolist()
        for i, made in zip(new, tokenizer.encode_batch_fast([data[starts[i] : ends[i]].decode() for i in new], add_special_tokens=False), strict=True):
            known[keys[i]] = array("I", made.ids).tobytes()
    encoded = [known[k] for k in keys]
    flat = np.frombuffer(b"".join(encoded), "<u4")
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    begins = np.cumsum(sizes) - sizes
    n = sizes[inverse]
    ends = np.cumsum(n)
    at = np.arange(n.sum()) + np.repeat(begins[inverse] - (ends - n), n)
    return flat[at], np.diff(np.concatenate([[0], ends])[words.bounds])


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenize every document, close it with ``end_id`` and pack all into sequences.

    Returns a row per piece: doc_id, start (tokens of the document before it), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id and offset in the sequence.  Null and empty
    texts hold ``end_id`` only.  Repeated rows are packed as often as they occur.  The file is
    read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 36
        doc_ids, ids, sizes, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            flat, lengths, names = np.concatenate(ids), np.concatenate(sizes), pa.chunked_array(doc_ids, pa.int64()).combine_chunks()
            found = pack(lengths, window)
            begins = np.cumsum(lengths) - lengths
            order = np.lexsort((found["offset"], found["sequence"]))
            for at in np.array_split(order, len(flat) // 500_000 + 1):
                document, start, length = (found[k][at] for k in ("document", "start", "length"))
                spans = zip((begins[document] + start).tolist(), length.tolist(), strict=True)
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(document)), pa.array(start), pa.array(length), pa.array([flat[a : a + n].tobytes() for a, n in spans], pa.binary()),
                    pa.array(lengths[document]), pa.array(sequences + found["sequence"][at]), pa.array(found["offset"][at]),
                ], [x.split(" ")[0] for x in SCHEMA.split(", ")])
            sequences += int(found["sequence"].max()) + 1

        for batch in batches:
            for part, texts in tokens.slices(batch):
                flat, n = token_ids(texts, definition)
                ids.append(np.insert(flat, np.cumsum(n), end_id).astype("<u4"))
                sizes.append(n + 1)
                doc_ids.append(part["doc_id"])
                held += len(ids[-1])
                if held >= SHARD_TOKENS:
                    yield from packed()
                    doc_ids, ids, sizes, held = [], [], [], 0
        if doc_ids:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
