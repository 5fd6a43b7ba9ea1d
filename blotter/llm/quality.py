"""Quality rules: which documents are prose worth training on.

Two plain rules reject very short texts and texts that repeat themselves.  Beyond
them, gradient-boosted trees over document statistics decide, trained on labelled
documents.  More symbols, repeated lines or repeated passages can only lower a
document's score: those features are monotonic in the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import boosting, tokens

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A document stays if the trees give it at least this probability of being good.
THRESHOLD = 0.5
#: Labelled documents that the trees are fitted on, at most; others are not read.
TRAINING_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features whose growth never raises the score, by their place in ``features``.
MONOTONIC = {2: -1, 3: -1, 4: -1}

_SYMBOLS = tokens.byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_NOT_NEWLINE = ~tokens.byte_set((0x0A, 0x0A))
_FIRST_BYTES = ~tokens.byte_set((0x80, 0xBF))
_UPPER, _LOWER, _DIGITS = tokens.byte_set((0x41, 0x5A)), tokens.byte_set((0x61, 0x7A)), tokens.byte_set((0x30, 0x39))
_MARKS = tokens.byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash equals another of the same row, and whether an earlier one."""
    hashes = tokens.mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    again, earlier = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    earlier[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | earlier, earlier


def statistics(texts: tokens.Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts named in COUNTS and the trees' features, for every text."""
    data, offsets = texts
    words = tokens.find_spans(texts, tokens.NOT_SPACE)
    rows, n = words.rows(), np.diff(words.bounds)
    in_word = tokens.NOT_SPACE[data]
    hashes = tokens.hash_spans(texts, words.starts, words.ends)

    lines = tokens.find_spans(texts, _NOT_NEWLINE)
    worded = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_rows = lines.rows()[worded]
    _, earlier = _repeats(tokens.hash_spans(texts, lines.starts[worded], lines.ends[worded]), line_rows)

    whole = np.flatnonzero(tokens.whole_windows(words.bounds, WINDOW))
    again, _ = _repeats(tokens.hash_windows(hashes, WINDOW)[whole], rows[whole])
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, whole[again], 1)
    np.add.at(cover, whole[again] + WINDOW, -1)

    count = lambda table: tokens.count_in(table[data], offsets)
    counts = dict(zip(COUNTS, (
        n, tokens.count_in(in_word & _FIRST_BYTES[data], offsets), count(_SYMBOLS),
        np.bincount(line_rows[earlier], minlength=len(n)), tokens.count_in(np.cumsum(cover[:-1]) > 0, words.bounds),
    ), strict=True))
    n_lines, some = np.bincount(line_rows, minlength=len(n)), np.maximum(n, 1)
    chars = np.maximum(counts["word_chars"], 1)
    features = np.stack([
        np.log1p(n), chars / some, counts["n_symbols"] / some, counts["n_dup_lines"] / np.maximum(n_lines, 1), counts["n_repeat_words"] / some,
        count(_UPPER) / np.maximum(count(_UPPER) + count(_LOWER), 1), count(_DIGITS) / chars, count(_MARKS) / some, n_lines / some,
        1 - np.bincount(rows, _repeats(hashes, rows)[1], len(n)) / some,
    ], axis=1)
    return counts, features


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> boosting.Forest:
    """Fit the trees to labelled documents (``labels``: doc_id, quality 0 or 1).

    Uses at most ``max_rows`` labels, those with the lowest hash of their id.  Labels
    that are null or have no document are left out.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = tokens.map_texts(
        texts, "features array<double>, quality int",
        lambda part, t: {"features": pa.array(list(statistics(t)[1]), pa.list_(pa.float64())), "quality": part["quality"]},
        quality=F.col("quality").cast("int"),
    ).toPandas()
    if rows.empty:
        return boosting.fit(np.zeros((0, 10)), np.zeros(0), MONOTONIC)
    x, y = np.stack(rows["features"]), rows["quality"].to_numpy(float)
    order = np.lexsort([*x.T, y])  # the same trees whatever order the rows come in
    return boosting.fit(x[order], y[order], MONOTONIC)


def judge(texts: tokens.Texts, forest: boosting.Forest) -> dict[str, np.ndarray]:
    """Each text's counts, whether a plain rule rejects it, its score, and whether it stays."""
    counts, features = statistics(texts)
    n = counts["n_words"]
    failed = (n < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * n)
    score = forest.probability(features)
    return {**counts, "base_failed": failed, "score": score, "kept": ~failed & (score >= THRESHOLD)}


def score_quality(docs: DataFrame, forest: boosting.Forest) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept and score.

    Null texts are empty and fail.  Repeated rows get a row each; other columns are ignored.
    """
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, score double"
    return tokens.map_texts(docs, schema, lambda part, texts: {"doc_id": part["doc_id"], **judge(texts, forest)}, doc_id=F.col("doc_id").cast("long"))


def keep_good(docs: DataFrame, forest: boosting.Forest) -> DataFrame:
    """The documents that stay, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tokens.slices(batch):
                yield part.filter(pa.array(judge(texts, forest)["kept"]))

    return docs.mapInArrow(run, docs.schema)
