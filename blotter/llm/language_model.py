"""Language-model scores: a hierarchical Pitman-Yor model of words, the words before them, and their letters.

Each word is drawn in a restaurant that belongs to the word before it.  These restaurants share
the corpus's restaurant as their parent, which draws new words letter by letter: from
restaurants for the last three letters, whose parents are those for the last two, the last one
and none.  A text has a restaurant of its own on top, where its words return.  So frequent
phrases and words are judged by their counts, new words by their spelling, and the chances of
all possible next words add up to 1.

Seatings are sampled: in every sweep each restaurant's customers are seated anew, its tables
become customers of the parent, and predictive probabilities use the averages.  All draws are
made from hashes of the words, so results don't depend on how the corpus is cut.  While tables
are drawn, the parent's chances come from the words' counts.

There are ``PRECEDING`` restaurants for preceding words; frequent words mostly have their own,
rare ones share.  These and the letters' restaurants are few, whatever the corpus, and are sent
to all tasks.  The words are not: each chunk of documents asks for the counts and tables of its
own words, and answers come back to the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import tokens
from .tables import written

#: Added to each count in the plain unigram score.
SMOOTHING = 0.1
#: Discounts of the restaurants for preceding words, the corpus, a text, and letters; their concentration.
PAIR_DISCOUNT, WORD_DISCOUNT, LETTER_DISCOUNT, CONCENTRATION = 0.8, 0.6, 0.5, 1.0
#: Gibbs sweeps: in all, and those averaged.
#: The concentration of a document's restaurant, where each word has one table.
TEXT_CONCENTRATION = 300.0
SWEEPS, AVERAGED = 8, 5
#: Restaurants for preceding words, and the power of its customers that such a one's tables come to, about.
PRECEDING, TABLE_POWER = 4096, 0.8
#: Bytes of chunks that a writer holds in memory.
ROW_GROUP_BYTES = 8 << 20
#: Tokens in a chunk, and pairs of words compared in one group, about.
CHUNK_TOKENS, GROUP_PAIRS = 1_000_000, 1_000_000

#: A context is 14 bits: 6 of the last letter's class, 5 of that before, 3 of that before.
#: Each level's restaurant is the context without this many low bits.
DROPPED_BITS = (14, 8, 3, 0)
CONTEXTS, SYMBOLS, END = 1 << 14, 257, 256
#: The token that ends a document: a word without letters.
END_HASH = np.uint64(0x5EED)
MERGE_PARTS = 16


def _letter_classes() -> np.ndarray:
    """a-z have a class each, other bytes share some; 0 stands for the start of a word."""
    byte = np.arange(SYMBOLS)
    classes = np.where(byte >= 0x80, 32 + (byte & 31), 28 + (byte & 3))
    classes[0x30:0x3A] = 27
    classes[0x61:0x7B] = np.arange(1, 27)
    classes[END] = 0
    return classes


_CLASSES = _letter_classes()


def spell(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each letter of each word, and its end, as context * SYMBOLS + symbol."""
    symbols = np.full(len(letters) + len(lengths), END)
    symbols[np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)] = letters
    classes = np.concatenate([np.zeros(3, np.int64), _CLASSES[symbols]])
    one, two, three = classes[2:-1], classes[1:-2], classes[:-3]
    two = np.where(one > 0, two & 31, 0)
    return (one << 8 | two << 3 | np.where(two > 0, three & 7, 0)) * SYMBOLS + symbols


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables serve each dish, given its customers and the weight of a new table.

    Customers sit down one by one at first, later in groups of up to a sixteenth of those seated.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    while len(left):
        n, t = seated[left], tables[left]
        group = np.minimum(customers[left] - n, np.maximum(n // 16, 1))
        tables[left] += rng.binomial(group, opening[left] / (opening[left] + n - discount * t))
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables


def train_letters(counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """The probability of each symbol in each context, averaged over sampled seatings."""
    rng, d = np.random.default_rng(seed), LETTER_DISCOUNT
    cells = np.flatnonzero(counts)
    context, symbol = cells // SYMBOLS, cells % SYMBOLS
    chances = [np.full((CONTEXTS >> bits, SYMBOLS), 1 / SYMBOLS) for bits in DROPPED_BITS]
    totals, average = [np.ones(CONTEXTS >> bits) for bits in DROPPED_BITS], np.zeros((CONTEXTS, SYMBOLS))
    for sweep in range(SWEEPS):
        places, customers, seatings = cells, counts[cells], []
        for level in reversed(range(len(DROPPED_BITS))):
            context, symbol = places // SYMBOLS, places % SYMBOLS
            drop = DROPPED_BITS[level - 1] - DROPPED_BITS[level] if level else 0
            parent = chances[level - 1][context >> drop, symbol] if level else np.full(len(places), 1 / SYMBOLS)
            tables = seat(customers, (CONCENTRATION + d * totals[level][context]) * parent, d, rng)
            totals[level] = np.bincount(context, tables, CONTEXTS >> DROPPED_BITS[level])
            seatings.append((context, symbol, customers, tables))
            places, inverse = np.unique((context >> drop) * SYMBOLS + symbol, return_inverse=True)
            customers = np.bincount(inverse, tables, len(places)).astype(np.int64)
        for level, (context, symbol, customers, tables) in enumerate(reversed(seatings)):
            guests = CONCENTRATION + np.bincount(context, customers, CONTEXTS >> DROPPED_BITS[level])
            drop = DROPPED_BITS[level - 1] - DROPPED_BITS[level] if level else 0
            parent = chances[level - 1][np.arange(len(guests)) >> drop] if level else np.full((1, SYMBOLS), 1 / SYMBOLS)
            chances[level] = ((CONCENTRATION + d * totals[level]) / guests)[:, None] * parent
            chances[level][context, symbol] += (customers - d * tables) / guests[context]
        if sweep >= SWEEPS - AVERAGED:
            average += chances[-1] / AVERAGED
    return average.astype(np.float32)


def seat_by_hash(customers: np.ndarray, opening: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Like ``seat``, but each dish draws from its own key, whatever dishes are beside it."""
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    left, step = np.flatnonzero(customers > 1), sweep << 16
    while len(left):
        n, t, step = seated[left], tables[left], step + 1
        group = np.minimum(customers[left] - n, np.maximum(n // 16, 1))
        chance = (tokens.mix(keys[left] + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) * 2.0**-53
        tables[left] += np.floor(group * (opening[left] / (opening[left] + n - discount * t)) + chance).astype(np.int64)
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables


def _packed(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Compress numbers: their lowest bytes first, then the next ones, which are mostly 0."""
    numbers = np.ascontiguousarray(numbers.astype(kind))
    by_rank = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(by_rank.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    """What ``_packed`` compressed."""
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    by_rank = np.frombuffer(pa.decompress(data[8:], n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(by_rank.T).view(kind).ravel()


def _numbers(*data: bytes) -> np.ndarray:
    """Counts or places that were packed, one after another."""
    return np.concatenate([_unpacked(x, "<u4").astype(np.int64) for x in data])


def _text(*data: bytes) -> np.ndarray:
    """Letters that were packed, one after another."""
    return np.concatenate([_unpacked(x, "u1") for x in data])


def _hashes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hashes of words that lie one after another."""
    ends = np.cumsum(lengths)
    return np.where(lengths > 0, tokens.hash_spans(tokens.Texts(letters, ends[-1:]), ends - lengths, ends), END_HASH)


def _places(words: np.ndarray) -> np.ndarray:
    """The restaurants for what follows these words."""
    return (words % np.uint64(PRECEDING)).astype(np.int64)


def _pairs(places: np.ndarray, row_sizes: np.ndarray, row_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word of the texts with the restaurant of the word before it: distinct pairs, and which one each is.

    ``places`` has the restaurant of each known word.  Before a text's first word comes the end of another text.
    """
    before = np.empty(len(row_words), np.int64)
    before[1:] = places[row_words[:-1]]
    before[np.cumsum(row_sizes) - row_sizes] = int(END_HASH) % PRECEDING
    return np.unique(row_words * PRECEDING + before, return_inverse=True)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Large rows one by one, so that only one is held as Python objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


_CHUNK = ("places", "letters", "lengths", "learned", "row_sizes", "row_words")


def _chunks(docs: DataFrame, learn: Column) -> DataFrame:
    """Documents as numbers of the chunk's words; with those words, and how often learning texts use them."""

    def made(parts: list[tuple], number: int) -> pa.RecordBatch:
        n_docs = sum(len(p[0]) for p in parts)
        first_doc = np.cumsum([0] + [len(p[0]) for p in parts])
        first_byte = np.cumsum([0] + [len(p[2].data) for p in parts])
        data = np.concatenate([p[2].data for p in parts])
        learns = np.concatenate([p[1] for p in parts])
        rows = np.concatenate([p[3].rows() + at for p, at in zip(parts, first_doc, strict=False)] + [np.arange(n_docs)])
        starts = np.concatenate([p[3].starts + at for p, at in zip(parts, first_byte, strict=False)] + [np.zeros(n_docs, np.int64)])
        ends = np.concatenate([p[3].ends + at for p, at in zip(parts, first_byte, strict=False)] + [np.zeros(n_docs, np.int64)])
        words, first, which = np.unique(np.concatenate([p[4] for p in parts] + [np.full(n_docs, END_HASH)]), return_index=True, return_inverse=True)
        lengths = (ends - starts)[first]
        letters = data[np.arange(lengths.sum()) + np.repeat(starts[first] - (np.cumsum(lengths) - lengths), lengths)]
        order = np.argsort(rows, kind="stable")  # each text's end comes after its words
        row_sizes, row_words = np.bincount(rows, minlength=n_docs), which[order]
        learned = np.bincount(which, learns[rows], len(words))
        binary = (_packed(_places(words)), _packed(letters, "u1"), *map(_packed, (lengths, learned, row_sizes, row_words)))
        ids = pa.concat_arrays([p[0] for p in parts])
        lists = [pa.ListArray.from_arrays(pa.array([0, n_docs], pa.int32()), x) for x in (ids, pa.array(learns))]
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(row_words)]), *lists, *(pa.array([x], pa.binary()) for x in binary)], ["chunk", "n_tokens", "doc_ids", "learns", *_CHUNK])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part, texts in tokens.slices(batch):
                texts = texts.lower()
                words = tokens.find_spans(texts, tokens.NOT_SPACE)
                parts.append((part["doc_id"], part["learn"].to_numpy(zero_copy_only=False), texts, words, tokens.hash_spans(texts, words.starts, words.ends)))
                held += len(words.starts)
                if held >= CHUNK_TOKENS:
                    yield made(parts, number)
                    number, parts, held = number + 1, [], 0
        if parts:
            yield made(parts, number)

    schema = "chunk long, n_tokens long, doc_ids array<long>, learns array<boolean>, " + ", ".join(f"{n} binary" for n in _CHUNK)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), "text").mapInArrow(run, schema)


def _cut(words: np.ndarray, n_groups: int) -> list[tuple[int, int, int]]:
    """Cut sorted hashes into ranges: group, start and end of each that has any."""
    edges = [*np.searchsorted(words, np.array([(g << 64) // n_groups for g in range(n_groups)], np.uint64)).tolist(), len(words)]
    return [(g, a, b) for g, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]


def _take(letters: np.ndarray, lengths: np.ndarray, some: np.ndarray) -> np.ndarray:
    """The letters of some of the words that lie one after another."""
    starts, own = (np.cumsum(lengths) - lengths)[some], lengths[some]
    return letters[np.arange(own.sum()) + np.repeat(starts - (np.cumsum(own) - own), own)]


def _letter_cells(chunks: DataFrame, n_groups: int) -> DataFrame:
    """The counts of ``_letter_counts``, as rows with some of the places in its arrays and the numbers there.

    Each group's counts are shuffled before they are added up.  So a task has one Python worker, and not a
    second one that waits for the first and keeps its memory for later stages.
    """
    size = CONTEXTS * SYMBOLS
    parts = pa.schema([("part", pa.int32()), ("cells", pa.binary()), ("times", pa.binary())])

    def dealt(cells: np.ndarray, times: np.ndarray) -> list[dict]:
        own = ((part, cells % MERGE_PARTS == part) for part in range(MERGE_PARTS))
        return [{"part": part, "cells": _packed(cells[some]), "times": _packed(times[some], "<i8")} for part, some in own if some.any()]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            letters, lengths, learned = _text(row["letters"]), _numbers(row["lengths"]), _numbers(row["learned"])
            known = np.flatnonzero(learned)
            if len(known):
                letters, lengths, learned = _take(letters, lengths, known), lengths[known], learned[known]
                ends = np.append(0, np.cumsum(lengths))
                made = [(g, _packed(letters[ends[a] : ends[b]], "u1"), _packed(lengths[a:b]), _packed(learned[a:b])) for g, a, b in _cut(_hashes(letters, lengths), n_groups)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made, strict=True)], ["part", "letters", "lengths", "learned"])

    def distinct(table: pa.Table) -> pa.Table:
        letters, lengths, learned = _text(*table["letters"].to_pylist()), *(_numbers(*table[k].to_pylist()) for k in ("lengths", "learned"))
        words = _hashes(letters, lengths)
        first = np.unique(words, return_index=True)[1]
        cells, times = np.unique(spell(_take(letters, lengths, first), lengths[first]), return_counts=True)
        guests = np.bincount(_places(words), learned, PRECEDING)
        some = np.flatnonzero(guests)
        return pa.Table.from_pylist(dealt(np.concatenate([cells, size + some]), np.concatenate([times, guests[some]]).astype(np.int64)), parts)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + PRECEDING, np.int64)
        for batch in batches:
            for cells, times in zip(batch["cells"].to_pylist(), batch["times"].to_pylist(), strict=True):
                total[_numbers(cells)] += _unpacked(times, "<i8")
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pylist(dealt(cells, total[cells]), parts)

    schema = "part int, cells binary, times binary"
    asked = chunks.select("letters", "lengths", "learned").mapInArrow(ask, "part long, letters binary, lengths binary, learned binary")
    return asked.groupBy("part").applyInArrow(distinct, schema).repartition(MERGE_PARTS, "part").mapInArrow(combine, schema)


def _letter_counts(chunks: DataFrame, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each symbol follows each context in the learned words, each word once; and the customers of each preceding word's restaurant."""
    size = CONTEXTS * SYMBOLS
    total = np.zeros(size + PRECEDING, np.int64)
    for row in _letter_cells(chunks, n_groups).toLocalIterator():
        total[_numbers(row.cells)] += _unpacked(row.times, "<i8")
    return total[:size], total[size:]


def _word_seats(chunks: DataFrame, chances: np.ndarray, guests: np.ndarray, n_types: int, n_groups: int) -> DataFrame:
    """For each chunk and group of words: the seats of these words and their pairs; and once a group its totals.

    ``seated`` and ``paired`` are customers less the discount of their tables, in the corpus's
    restaurant and in those of preceding words.
    """
    logs = chunks.sparkSession.sparkContext.broadcast(np.log(chances).reshape(-1))
    n_tokens = int(guests.sum())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            letters, (lengths, places, row_sizes, row_words) = _text(row["letters"]), (_numbers(row[k]) for k in ("lengths", "places", "row_sizes", "row_words"))
            pairs, which = _pairs(places, row_sizes, row_words)
            times = np.bincount(which, np.repeat(np.array(row["learns"], bool), row_sizes), len(pairs))
            ends, pair_ends = np.append(0, np.cumsum(lengths)), np.searchsorted(pairs, np.arange(len(lengths) + 1) * PRECEDING)
            preceding, sizes = pairs % PRECEDING, np.diff(pair_ends)
            made = [
                (row["chunk"], g, _packed(letters[ends[a] : ends[b]], "u1"), *map(_packed, (lengths[a:b], sizes[a:b], preceding[pair_ends[a] : pair_ends[b]], times[pair_ends[a] : pair_ends[b]])))
                for g, a, b in _cut(_hashes(letters, lengths), n_groups)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made, strict=True)], ["chunk", "part", "letters", "lengths", "sizes", "preceding", "times"])

    def answer(table: pa.Table) -> pa.Table:
        letters, (lengths, sizes, preceding, times) = _text(*table["letters"].to_pylist()), (_numbers(*table[k].to_pylist()) for k in ("lengths", "sizes", "preceding", "times"))
        distinct, first, which = np.unique(_hashes(letters, lengths), return_index=True, return_inverse=True)
        own_letters = logs.value[spell(_take(letters, lengths, first), lengths[first])].astype(np.float64)
        spelled = np.add.reduceat(own_letters, np.cumsum(lengths[first] + 1) - lengths[first] - 1).astype(np.float32)
        pairs, own = np.unique(np.repeat(which, sizes) * PRECEDING + preceding, return_inverse=True)
        customers = np.bincount(own, times, len(pairs)).astype(np.int64)
        word, place = np.divmod(pairs, PRECEDING)
        counts = np.bincount(word, customers, len(distinct))
        drawn = np.exp(spelled.astype(float))
        usual = (np.maximum(counts - WORD_DISCOUNT, 0) + (CONCENTRATION + WORD_DISCOUNT * n_types) * drawn) / (CONCENTRATION + n_tokens)
        opening = (CONCENTRATION + PAIR_DISCOUNT * guests[place] ** TABLE_POWER) * usual[word]
        keys = tokens.mix(distinct[word] + place.astype(np.uint64))
        tables, upper, above = np.zeros(len(pairs)), np.zeros(len(distinct)), np.zeros(len(distinct))
        for sweep in range(SWEEPS - AVERAGED, SWEEPS):
            seats = seat_by_hash(customers, opening, PAIR_DISCOUNT, keys, sweep)
            moved = np.bincount(word, seats, len(distinct)).astype(np.int64)
            tables += seats / AVERAGED
            upper += moved / AVERAGED
            above += seat_by_hash(moved, (CONCENTRATION + WORD_DISCOUNT * n_types) * drawn, WORD_DISCOUNT, distinct, sweep) / AVERAGED
        n_words, n_pairs = (np.array([int.from_bytes(x[:8], "little") for x in table[k].to_pylist()]) for k in ("lengths", "preceding"))

        def cut(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
            ends = np.cumsum(lengths)
            return pa.array([_packed(values[a:b], values.dtype.str) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)], pa.binary())

        once = lambda x, empty: pa.array([x] + [empty] * (len(n_words) - 1))
        return pa.table({
            "chunk": table["chunk"], "part": table["part"], "counts": cut(counts.astype(np.int64)[which], n_words), "spelled": cut(spelled[which], n_words),
            "seated": cut((upper - WORD_DISCOUNT * above).astype(np.float32)[which], n_words), "paired": cut((customers - PAIR_DISCOUNT * tables).astype(np.float32)[own], n_pairs),
            "customers": once(float(upper.sum()), 0.0), "tables": once(float(above.sum()), 0.0), "opened": once(np.bincount(place, tables, PRECEDING).tobytes(), b""),
        })

    asked = chunks.select("chunk", "learns", *(k for k in _CHUNK if k != "learned")).mapInArrow(
        ask, "chunk long, part long, letters binary, lengths binary, sizes binary, preceding binary, times binary"
    )
    schema = "chunk long, part long, counts binary, spelled binary, seated binary, paired binary, customers double, tables double, opened binary"
    return asked.groupBy("part").applyInArrow(answer, schema)


def _opened(seats: DataFrame) -> np.ndarray:
    """The tables in each preceding word's restaurant, added up over all groups of words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PRECEDING)
        for batch in batches:
            for x in batch["opened"].to_pylist():
                total += np.frombuffer(x) if x else 0
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["opened"])

    return np.frombuffer(seats.select("opened").mapInArrow(add, "opened binary").repartition(1).mapInArrow(add, "opened binary").first().opened)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model of those for which ``learn`` is true.

    Tokens are words (A-Z lower-cased, parted by ASCII white space) and one end per text.
    Returns a row per document: doc_id, learned, n_tokens, n_known (tokens that the learning
    texts hold), train_tokens, base_score (log10 probability under smoothed word counts) and
    score (the model's log10 probability).  Null texts are empty: one end.  Repeated rows get
    a row each and count as often as they occur; where ``learn`` is null, it is false.
    """
    chunks = written(_chunks(docs, learn), "chunks", **{"parquet.block.size": ROW_GROUP_BYTES})
    n_tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    n_groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_tokens // GROUP_PAIRS)
    letters, guests = _letter_counts(chunks, n_groups)
    n_tokens, n_types = int(guests.sum()), int(letters.reshape(-1, SYMBOLS)[:, END].sum())  # each word ends once
    seats = written(_word_seats(chunks, train_letters(letters), guests, n_types, n_groups), "word-seats")
    customers, tables = (x or 0.0 for x in seats.agg(F.sum("customers"), F.sum("tables")).first())
    opened = _opened(seats)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("part")
        counts, spelled, seated, paired = (np.concatenate([_unpacked(x, t) for x in found[k].to_pylist()]).astype(float) for k, t in (("counts", "<i8"), ("spelled", "<f4"), ("seated", "<f4"), ("paired", "<f4")))
        base = np.log10((counts + SMOOTHING) / (n_tokens + SMOOTHING * (n_types + 1)))
        new = (CONCENTRATION + WORD_DISCOUNT * tables) / (CONCENTRATION + customers)  # the share of spelled words
        row = texts.to_pylist()[0]
        sizes, words = (_numbers(row[k]) for k in ("row_sizes", "row_words"))
        pairs, which = _pairs(_numbers(row["places"]), sizes, words)
        word, place = np.divmod(pairs, PRECEDING)
        passed = (CONCENTRATION + PAIR_DISCOUNT * opened[place]) / (CONCENTRATION + guests[place])
        counted = (paired / (CONCENTRATION + guests[place]) + passed * seated[word] / (CONCENTRATION + customers))[which]
        n, rows, starts = len(sizes), np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        keys = rows * len(counts) + words
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        before = np.empty(len(words), np.int64)  # how often the text had the word before
        before[order] = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
        distinct = np.cumsum(before == 0) - (before == 0)
        guest, served = np.arange(len(words)) - starts[rows], distinct - distinct[starts][rows]
        free = TEXT_CONCENTRATION + WORD_DISCOUNT * served
        with np.errstate(divide="ignore"):  # logarithms, as the spelling of a long word is too rare for a number
            chance = np.logaddexp(np.log(np.where(before > 0, before - WORD_DISCOUNT, 0) + free * counted), np.log(free * passed[which] * new) + spelled[words])
        total = lambda x: np.bincount(rows, x, n)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "learned": row["learns"], "n_tokens": sizes,
            "n_known": total((counts > 0)[words]).astype(np.int64), "train_tokens": np.full(n, n_tokens), "base_score": total(base[words]),
            "score": total((chance - np.log(TEXT_CONCENTRATION + guest)) / np.log(10)),
        })

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = chunks.select("chunk", "doc_ids", "learns", "places", "row_sizes", "row_words")
    return texts.groupBy("chunk").cogroup(seats.drop("opened").groupBy("chunk")).applyInArrow(score, schema)
