"""The audit of sources against a plain version over whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from blotter.llm import source_terms, tokens


def plain(rows, least, top):
    count, documents, groups = Counter(), Counter(), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        for w, n in found.items():
            count[lang, source, w] += n
            documents[lang, w] += 1
    out = set()
    for lang, sources in groups.items():
        kept = sorted(w for (x, w), n in documents.items() if x == lang and n >= least)

        def shares(n):
            total = sum(n)
            return [1 + 1_000_000_000 * (x + 1) // (total + len(kept)) for x in n]

        own = {s: [count[lang, s, w] for w in kept] for s in sources}
        usual = shares([sum(own[s][i] for s in sources) for i in range(len(kept))])
        part = {s: shares(n) for s, n in own.items()}
        for s in sources:
            pairs = [(-sum((p - q) * (p - q) // q for p, q in zip(part[s], part[t], strict=True)), t.encode()) for t in sources if t != s]
            terms = [(-((p - q) * (p - q) // q), w.encode()) for p, q, w, n in zip(part[s], usual, kept, own[s], strict=True) if n and p > q]
            out |= {(lang, s, "pair", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])}
    return out


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_terms, "TABLE_CELLS", 50)
    monkeypatch.setattr(source_terms, "SORTED_BYTES", 2000)
    rng = random.Random(3)
    words = ["a", "The", "the", "été", "漢字", "longer" * 2, "longer" * 3, "longerlongex", "q" * 70, "q" * 80, "q" * 79 + "r", *(f"{a}{b}" for a in "bcdf" for b in "aeiou")]
    rows = [(None, None, None), ("", "en", "only empty"), ("12 3", "xx", "s1"), (None, "xx", "s2"), ("the the", "en", None), ("Alone", "one", "s")]
    for _ in range(300):
        rows.append((rng.choice([" ", ", ", "7"]).join(rng.choices(words, k=rng.choice([1, 5, 40]))), rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s2", "é", "z" * 9])))
    rows += rows[:40]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    got = [tuple(r) for r in source_terms.audit_sources(docs, top_terms=12).collect()]
    want = plain(rows, 3, 12)
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[2] for r in want} == {"pair", "term"} and ("xx", "s1", "pair", "s2", 0, 1) in want


def test_pointer_sort_orders_by_bytes():
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.choice([1, 2, 7, 8, 9, 16, 17, 63, 64, 65, 90]))) for _ in range(600)]
    words += [w + "a" for w in words] + words[:200]
    texts = tokens.Texts(np.frombuffer(" ".join(words).encode(), np.uint8), np.array([0, len(" ".join(words).encode())]))
    found = tokens.find_spans(texts, source_terms.LETTERS)
    order, differs = source_terms.sort_pointers(texts.data, found.starts, found.ends)
    got = [texts.data[found.starts[i] : found.ends[i]].tobytes() for i in order]
    assert got == sorted(w.encode() for w in words)
    assert differs.tolist() == [i == 0 or got[i] != got[i - 1] for i in range(len(got))]


def test_empty_table(spark):
    assert source_terms.audit_sources(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
