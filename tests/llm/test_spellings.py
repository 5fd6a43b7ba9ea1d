"""Spelling variants against a plain version that compares all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from blotter.llm import spellings


def differ_by_one(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain(texts, least_length, least_count, times):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [x for x in counts if differ_by_one(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def altered(rng, word, letters):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i + 1 :]])


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spellings, "TOGETHER", 40)
    monkeypatch.setattr(spellings, "TABLE_CELLS", 64)
    rng = random.Random(5)
    texts = [None, "", "×" * 9, "Straße straßen " * 3, "naïveté naïvete " * 2, "aaaaaaa aaaaaaaa aaaaaaaaa " * 2, "漢abcdefg漢 abcdefg", "x" * 3000 + " " + "x" * 3001 + " "]
    texts += [texts[-1], "quokkas " * 300 + "quokkass " * 25 + "quokkasss " * 2]
    for letters in ("ab", "abcde", "aéÿz"):  # few letters give many near words, and runs of one letter
        for _ in range(12):
            word = "".join(rng.choice(letters) for _ in range(rng.randrange(7, 20)))
            family = [(word, 300)]
            family += [(altered(rng, rng.choice(family)[0], letters), rng.choice([2, 2, 3, 25, 40])) for _ in range(15)]
            texts += [" ".join([w.upper() if w.isascii() and n == 3 else w] * n) for w, n in family]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long").repartition(5)
    for least, count, times in ((7, 2, 10), (3, 1, 2)):
        got = {tuple(r) for r in spellings.group_spellings(docs, least, count, times).collect()}
        want = plain(texts, least, count, times)
        assert len(want) > 300 and sum(r[1] is not None for r in want) > 50 and any(r[1] != r[2] for r in want if r[1])
        assert got == want


def test_empty_table(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
