"""Benchmark search against plain edit distances."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from blotter.llm import decontamination


def plain(item, text):
    """The least edit distance between the item and any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (word != other)))
    return min(row)


@given(st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3), max_size=60))
def test_edit_distance(item, text):
    assert decontamination.closest_passage(item, text)[0] == plain(item, text)


def test_leaks(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(400)}"
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 3, 8, 9, 15, 40, 90])))) for k in range(30)]
    docs = []
    for i in range(300):  # made-up documents; most hold an item with a few words edited
        text = [word() for _ in range(rng.randrange(60))]
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        at = rng.randrange(len(text) + 1)
        docs.append((i, ",\n".join(text[:at] + [w.upper() for w in words] + text[at:])))
    docs += [(300, None), (301, ""), (302, items[3][1] + " ! " + items[4][1])]
    odd = [(90, None), (91, "never found"), (92, " !"), (None, "an item without an id that nobody can name here")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + odd, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(*frames).collect()}
    want = {}
    for i, text in docs:
        own = (text or "").lower().replace("\n", " ").replace(",", " ").replace("!", " ").split()
        for k, item in items:
            if (edits := plain(item.split(), own)) <= len(item.split()) // 10:
                want[i, k] = edits
    assert len(want) > 100 and any(want.values())
    assert got == want
    assert decontamination.drop_leaking(*frames, least_words=1).count() == len(docs) - len({i for i, _ in want})


def test_rows_with_items_are_dropped_whatever_their_id(spark):
    item = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(None, f"so {item}"), (None, "fine"), (1, item), (1, "good")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.text for r in decontamination.drop_leaking(docs, benchmark).collect()) == ["fine", "good"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b c d e f g h i")], none.schema)
    assert decontamination.find_leaks(none, one).count() == decontamination.find_leaks(one, none).count() == 0


def test_short_items_drop_no_document(spark):
    docs = spark.createDataFrame([(1, "we say the cat sat there"), (2, "one two three four five six seven eight nine"), (None, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The cat sat."), (2, "two three four five six seven eight nine")], "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_leaks(docs, items).collect())) == [(1, 1, 0, 5), (2, 2, 0, 9)]
    assert {r.doc_id for r in decontamination.drop_leaking(docs, items).collect()} == {1, None}
