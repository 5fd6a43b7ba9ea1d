"""Substring dedup against a plain version that compares all windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.llm import substrings, tokens

from .conftest import invented


def plain(rows, window):
    found, words = {}, {i: (text or "").split() for i, text in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            found.setdefault(tuple(words[i][k : k + window]), (i, k))
    kept = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - window + 1) if found[tuple(own[k : k + window])] != (i, k) for j in range(k, k + window)}
        kept[i] = (len(own), len(gone), [w for j, w in enumerate(own) if j not in gone])
    return kept


@pytest.mark.parametrize("window", [3, 8, 20])
def test_repeats_are_removed(spark, window):
    rows = [(i, text) for i, text in invented(80, seed=window) if i is not None]
    docs = spark.createDataFrame([(i, text, "x", i) for i, text in rows], "doc_id long, text string, place string, n_words long").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in substrings.remove_repeats(docs, window=window).collect()}
    want = plain(rows, window)
    assert sum(n for _, n, _ in want.values()) > 100
    assert got == want


def test_columns_are_carried_and_white_space_kept(spark):
    text = "a b c  d\n e"
    docs = spark.createDataFrame([(2, text, "x"), (1, f"{text}\n", "y"), (3, f"new {text} end ", None), (None, None, "z")], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.carried.source) for r in substrings.remove_repeats(docs, carry=("source",), window=5).collect()}
    assert got == {1: ("a b c  d\n e\n", "y"), 2: ("", "x"), 3: ("new end ", None), None: ("", "z")}


def test_equal_rows_keep_the_same_words(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "x a b c d"), (2, "a b c d")], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in substrings.remove_repeats(docs, window=4).collect())
    assert got == [(1, 0), (1, 0), (1, 4), (2, 4)]


def test_rows_that_share_an_id_can_be_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d f"), (None, "g h i j k"), (None, "g h i j l")], "doc_id long, text string")
    got = substrings.remove_repeats(docs, window=4, by_row=True).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 0), ("1", 4), ("None", 0), ("None", 4)]


def test_rows_and_windows_are_spread_over_groups(spark, monkeypatch):
    # made-up texts that share one phrase, between words of their own, and have no id
    phrases = [[f"common{n}x{k}" for k in range(8)] for n in range(100)]
    phrase = " ".join(min(phrases, key=lambda p: tokens.hash_windows(tokens.hash_words(p), 8)[0]))  # the anchor of most windows that hold it
    rows = [(None, f"{' '.join(f'a{i}x{k}' for k in range(12))} {phrase} {' '.join(f'b{i}x{k}' for k in range(12))}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kind, sizes = type(docs), []
    grouped = kind.groupBy

    def seen(df, *columns):
        held = F.sum(F.length("keys") / 8) if "keys" in df.columns else F.count("*")
        if "keys" in df.columns or "carried" in df.columns:
            sizes.append([r.n for r in grouped(df, *columns).agg(held.alias("n")).collect()])
        return grouped(df, *columns)

    monkeypatch.setattr(kind, "groupBy", seen)
    found = substrings.remove_repeats(docs)
    monkeypatch.undo()
    assert found.where("n_removed > 0").count() == 0
    assert len(sizes) == 2 and all(max(n) < sum(n) / 2 for n in sizes)


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
