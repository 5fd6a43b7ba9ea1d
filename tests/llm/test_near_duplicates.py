"""Near-duplicate groups against a plain version that compares all pairs."""

from __future__ import annotations

import random
import re

import pytest

from blotter.llm import near_duplicates
from blotter.llm.components import connected_components

from .conftest import invented


def plain(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    ids = sorted(sets)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


@pytest.mark.parametrize("size", [2, 5])
def test_groups(spark, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 4)
    rng = random.Random(size)
    rows = [(i, text) for i, text in invented(40) if i is not None]
    word = lambda: f"w{rng.randrange(5000)}"
    for origin in range(6):  # made-up families of copies with some words changed, and copies of copies
        family = [[word() for _ in range(rng.choice([12, 60, 150]))]]
        for _ in range(25):
            copy = [word() if rng.random() < 0.03 else w for w in rng.choice(family)]
            family.append(copy)
        rows += [(1000 + 100 * origin + k, " ".join(w)) for k, w in enumerate(family)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, text, i) for i, text in rows], "doc_id long, text string, component long").repartition(4)
    got = sorted(map(tuple, near_duplicates.group_duplicates(docs, size).collect()))
    want = plain(rows, size, 80)
    assert len({c for _, _, c, _ in want}) < len(want) - 50
    assert got == want


def test_blocks_of_a_large_bucket_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 50)
    bucket = [(1, 400, i, max(i, 100), 100, 299) for i in range(400)]  # 101 nodes are connected, the others are alone
    blocks = near_duplicates._blocks(spark.createDataFrame(bucket, "band long, n long, b long, component long, largest long, outside long")).collect()
    groups = {}
    for r in blocks:
        groups.setdefault((r.asking, r.told), ([], []))[r.asks].append(r.b)
    assert max(len(told) + len(asking) for told, asking in groups.values()) < 200
    met = [(a, b) for told, asking in groups.values() for a in asking for b in told]
    assert len(met) == len(set(met)) == 299 * 400


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "h i j k l m n"), (2, "A b c d e f g"), (None, "a b c d e f g"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.group_duplicates(docs).collect()}
    assert got == {(1, 1, True), (2, 1, False), (None, None, True), (3, 3, True)}
    assert sorted(str(r.doc_id) for r in near_duplicates.keep_one_of_each(docs).collect()) == ["1", "2", "3"]


def test_empty_table(spark):
    assert near_duplicates.group_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, *((7, k) for k in range(20, 60)), (5, 5), (3, 2), (2, 3)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 7 for k in [7, *range(20, 60)]}, 2: 2, 3: 2}
