"""Spelling variants: words of the corpus that differ by one letter, grouped by their common form.

All words within one edit of each other are found without comparing all words:

1.  A word of length m is cut in three pieces.  An edit changes one of them, so two near words
    agree in the other two.  Each word is sent to the groups of words that agree with it, once
    for each piece, as one of length m and as the shorter of a pair whose longer has m + 1.
2.  A task takes many groups at once and builds a bit-sliced index: for each position and
    letter, a bitset of the words that have this letter there.  All words then run through
    their letters together.  One bitset holds the words without an error so far, three hold
    those with one error: a replaced letter (same position), a dropped one (the position
    before) and an added one (the position after).

The error is placed where two words first differ, so each pair is found in one group only.
A group's words differ in a third of their letters at most, which bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens
from .tables import written

LEAST_LENGTH, LEAST_COUNT = 7, 2
#: A word's form occurs at least so many times as often.
TIMES = 10
#: Words whose groups are searched together, and 64-bit cells of a table of bitsets.
TOGETHER, TABLE_CELLS = 512, 1 << 18
#: Text whose words are counted together.
COUNTED_BYTES = 8 << 20

_LATIN = 0xC3  # the first of the two bytes of U+00C0 to U+00FF
_LETTERS = tokens.byte_set((0x41, 0x5A), (0x61, 0x7A), (_LATIN, _LATIN))


def find_words(texts: tokens.Texts, least_length: int) -> tuple[tokens.Spans, np.ndarray]:
    """The longest runs of letters up to U+00FF, and which of them have ``least_length`` letters."""
    latin = texts.data == _LATIN
    marked = texts.data.copy()
    marked[1:][latin[:-1]] = _LATIN
    words = tokens.find_spans(tokens.Texts(marked, texts.offsets), _LETTERS)
    before = np.zeros(len(latin) + 1, np.int64)
    np.cumsum(latin, out=before[1:])
    letters = words.ends - words.starts - (before[words.ends] - before[words.starts])
    return words, letters >= least_length


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """How often each word of at least ``least_length`` letters occurs: columns word, n."""

    def count(part: pa.RecordBatch, texts: tokens.Texts) -> dict:
        texts = texts.lower()
        words, long_enough = find_words(texts, least_length)
        found = tokens.span_strings(texts, words.starts[long_enough], words.ends[long_enough]).value_counts()
        return {"word": found.field("values").cast(pa.string()), "n": found.field("counts")}

    return tokens.map_texts(docs, "word string, n long", count, slice_bytes=COUNTED_BYTES).groupBy("word").agg(F.sum("n").alias("n"))


def _index(letters: np.ndarray, alphabet: int) -> np.ndarray:
    """For each letter, the bitset of the words that have it at one position."""
    has = np.zeros((alphabet, -(-len(letters) // 64) * 64), bool)
    has[letters, np.arange(len(letters))] = True
    return np.packbits(has, axis=1, bitorder="little").view(np.uint64)


def near_words(windows: np.ndarray, group: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of the same group that differ by one edit in their free piece.

    ``windows`` has a row per word: the letters of the piece, one before and one after it.
    Of two words that differ in length, one is ``longer``; words of the same length are only
    compared if both are.  Returns the words that are near any, how many, and the first such.
    """
    known, codes = np.unique(windows, return_inverse=True)
    codes = codes.reshape(windows.shape)
    long_words = np.packbits(np.append(longer, np.zeros(-len(longer) % 64, bool)), bitorder="little").view(np.uint64)
    found = []
    for some in np.array_split(np.arange(len(group)), 1 + len(group) * len(long_words) // TABLE_CELLS):
        mates = np.zeros((len(some), len(long_words) * 64), bool)
        mates[:, : len(group)] = group[some, None] == group
        same = np.packbits(mates, axis=1, bitorder="little").view(np.uint64)
        replaced, dropped, added = (np.zeros_like(same) for _ in range(3))
        before, here = (_index(codes[:, p], len(known)) for p in (0, 1))
        for place in range(1, windows.shape[1] - 1):
            after = _index(codes[:, place + 1], len(known))
            letter = codes[some, place]
            fits, fits_after = here[letter], after[letter]
            fails = same & ~fits
            replaced = replaced & fits | fails
            dropped = dropped & before[letter] | fails
            added = (added | fails) & fits_after
            same &= fits
            before, here = here, after
        near = np.where(longer[some, None], replaced & long_words | dropped & ~long_words, added & long_words)
        count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        hit = np.flatnonzero(count)
        cell = (near[hit] != 0).argmax(axis=1)
        bits = near[hit, cell]
        found.append((some[hit], count[hit], cell * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted groups and search them, some whole groups of one piece length at a time."""

    def searched(part: pa.Table) -> pa.RecordBatch:
        part = part.sort_by([("n", "descending"), ("word", "ascending")])  # so the first word found is the commonest
        windows = np.frombuffer(b"".join(part["letters"].to_pylist()), np.uint8).reshape(len(part), -1)
        group = part["agree"].combine_chunks().dictionary_encode().indices.to_numpy()
        word, count, first = near_words(windows, group, part["longer"].to_numpy())
        names, form = part["word"].combine_chunks(), pa.array(first)
        return pa.RecordBatch.from_arrays([names.take(pa.array(word)), pa.array(count), names.take(form), part["n"].combine_chunks().take(form)], ["word", "n_near", "form", "form_n"])

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        agree, size = rows["agree"].combine_chunks(), rows["size"].to_numpy()
        begins = np.append(0, 1 + np.flatnonzero(pc.not_equal(agree[1:], agree[:-1]).to_numpy(zero_copy_only=False)))
        sizes = np.append(1 + np.flatnonzero(np.diff(size)), len(rows))
        start, last = 0, begins[-1]
        while start < last:
            enough = begins[min(np.searchsorted(begins, start + TOGETHER), len(begins) - 1)]
            end = min(enough, sizes[np.searchsorted(sizes, start, "right")])
            if end == last and end - start < TOGETHER and size[start] == size[-1]:
                break
            yield searched(rows.slice(start, end - start))
            start = end
        held = rows.slice(start)
    if held:
        yield searched(held)


def find_near(words: DataFrame) -> DataFrame:
    """For each word with others one edit away: how many, and the commonest of them.

    ``words`` has distinct words and their counts: word, n.  Returns word, n_near, form, form_n.
    The first in code-point order wins a tie.
    """
    pieces = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra"))
    pieces = pieces.select("*", F.expr("length(word) + extra").alias("m"), F.explode(F.array(*map(F.lit, range(3)))).alias("piece"))
    pieces = pieces.select("*", F.expr("int(piece * m div 3)").alias("a"), F.expr("int((piece + 1) * m div 3)").alias("b"))
    padded = F.concat(F.lit("\0"), "word", F.lit("\0\0"))
    groups = pieces.select(
        F.expr("b - a").alias("size"),
        F.expr("concat(m, '.', piece, '.', left(word, a), substring(word, b - extra + 1))").alias("agree"),
        F.encode(padded.substr(F.expr("a + 1"), F.expr("b - a + 2")), "ISO-8859-1").alias("letters"),
        F.expr("extra = 0").alias("longer"), "word", "n",
    )
    found = groups.repartition("agree").sortWithinPartitions("size", "agree").mapInArrow(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken."""
    links = written(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = written(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
    return links.drop("moved")


def group_spellings(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """Give each word of the texts its commoner form and the last form that it leads to.

    Words are the longest runs of ASCII letters and U+00C0 to U+00FF, with A-Z in lower case.
    Those with at least ``least_length`` letters and ``least_count`` occurrences get a row:

    * n: occurrences in all texts;
    * n_near: words with a row that differ by one added, dropped or replaced letter;
    * form, form_n: the commonest of these, if it occurs ``times`` as often, else null;
    * root: the form's form and so on to the last; the word itself if it has no form.

    Null texts have no words; an empty table gives no rows.  Repeated rows count as often as
    they occur.
    """
    words = written(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    near = words.join(find_near(words), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n"))), "near-words")
    roots = _last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
