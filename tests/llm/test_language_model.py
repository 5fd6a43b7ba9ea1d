"""Language-model scores against plain counts, and against them on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import language_model


def test_base_scores(docs, rows, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 3000)
    own = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(w for i, text in rows if i is not None and i % 3 for w in own(text))
    n, v = sum(counts.values()), len(counts)
    got = sorted(map(tuple, language_model.score_texts(docs, F.col("doc_id") % 3 > 0).collect()), key=repr)
    want = sorted(((i, bool(i is not None and i % 3), len(own(t)), sum(counts[w] > 0 for w in own(t)), n, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own(t))) for i, t in rows), key=repr)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want])
    assert all(g[6] <= 0 and math.isfinite(g[6]) for g in got)


def test_letters_are_a_distribution():
    words = np.frombuffer("thethenthatäx".encode(), np.uint8)
    cells = language_model.spell(words, np.array([3, 4, 4, 3, 0]))
    counts = np.bincount(cells, minlength=language_model.CONTEXTS * language_model.SYMBOLS)
    chances = language_model.train_letters(counts)
    assert chances.sum(axis=1) == pytest.approx(np.ones(len(chances)), abs=1e-4)
    assert chances.reshape(-1)[cells[1]] > 0.3  # h after t at a word's start


def test_held_out_texts_are_likelier_than_by_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_model.score_texts(docs, F.col("doc_id") % 10 > 0).where("not learned").toPandas()
    assert found.score.sum() / found.n_tokens.sum() > found.base_score.sum() / found.n_tokens.sum() + 0.1


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(none, F.lit(True)).count() == 0


def test_scores_do_not_depend_on_the_cut(docs, monkeypatch):
    score = lambda: {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 3 > 0).collect()}
    whole = score()
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 500)
    monkeypatch.setattr(language_model, "GROUP_PAIRS", 300)
    assert score() == pytest.approx(whole, rel=1e-6)


def test_word_order_counts(spark):
    # made-up sentences in which each word has a usual one after it
    texts = [(i, "the old river runs to the wide sea " * 3) for i in range(200)]
    asked = [(1000, "the old river runs to the wide sea"), (1001, "sea wide the to runs river old the")]
    found = language_model.score_texts(spark.createDataFrame(texts + asked, "doc_id long, text string"), F.col("doc_id") < 1000)
    scores = {r.doc_id: r.score for r in found.where("doc_id >= 1000").collect()}
    assert scores[1000] > scores[1001] + 2


def test_next_words_add_up_to_one(docs, monkeypatch):
    """Seats add up to what the discounts leave, so with the parents' shares all next words have the chance 1."""
    m = language_model
    monkeypatch.setattr(m, "CHUNK_TOKENS", 3000)
    chunks = m._chunks(docs, F.lit(True)).cache()
    letters, guests = m._letter_counts(chunks, 3)
    seats = m._word_seats(chunks, m.train_letters(letters), guests, 50, 3).cache()
    opened, paired, seated = m._opened(seats), {}, {}
    words = {}
    for r in chunks.collect():
        pairs, _ = m._pairs(*(m._numbers(r[k]) for k in ("places", "row_sizes", "row_words")))
        words[r.chunk] = m._hashes(m._text(r.letters), m._numbers(r.lengths)), *np.divmod(pairs, m.PRECEDING)
    found = seats.orderBy("part").collect()
    for chunk, (own, which, preceding) in words.items():
        rows = [r for r in found if r.chunk == chunk]
        seated |= dict(zip(own.tolist(), np.concatenate([m._unpacked(r.seated, "<f4") for r in rows]).tolist()))
        paired |= dict(zip(zip(own[which].tolist(), preceding.tolist()), np.concatenate([m._unpacked(r.paired, "<f4") for r in rows]).tolist()))
    customers, tables = (sum(r[k] for r in found) for k in ("customers", "tables"))
    assert sum(seated.values()) == pytest.approx(customers - m.WORD_DISCOUNT * tables, rel=1e-4)
    assert customers == pytest.approx(opened.sum())
    by_restaurant = np.bincount([place for _, place in paired], list(paired.values()), m.PRECEDING)
    assert by_restaurant == pytest.approx(guests - m.PAIR_DISCOUNT * opened, rel=1e-4, abs=1e-3)


def test_unseen_long_words_have_a_finite_score(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, "q" * 100_000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") == 1).collect()}
    assert -1e6 < scores[2] < -1000


def test_letters_are_counted_with_one_python_worker_a_task(docs, capsys):
    """Between two Python steps there is a shuffle, so that no task holds the memory of both."""
    language_model._letter_cells(language_model._chunks(docs, F.lit(True)).cache(), 3).explain()
    steps = [line for line in capsys.readouterr().out.split("InMemoryTableScan")[0].splitlines() if "InArrow" in line or "Exchange" in line]
    python = ["InArrow" in line for line in steps]
    assert sum(python) == 3 and not any(a and b for a, b in zip(python, python[1:], strict=False))
