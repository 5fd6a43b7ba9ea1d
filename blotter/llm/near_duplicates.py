"""MinHash near-dedup with sequential Bayesian verification.

Documents are sets of word shingles.  Equal sets are one node.  Nodes that share a band of
their MinHash signature are candidates.  Signatures are compared a batch at a time, and a
pair is dropped as soon as the posterior probability that it is similar enough falls below
the chosen miss probability.  What survives is verified on the full shingle sets.

A group of n copies would give n * n pairs, so candidates are checked in steps that stop
when everything in a band's bucket is connected:

1.  Each node with the first node of each of its buckets; of these pairs only the likeliest
    is verified at first, and the others only where their ends are still apart.
2.  In buckets that still hold several components, the nodes outside the largest one are
    compared with all nodes of other components, in blocks.  A task compares the full sets
    of two blocks at once and returns one link for each component found, not the pairs.

So every candidate pair is verified unless its ends are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens
from .components import connected_components, with_links
from .tables import written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: At a similarity of 0.8, 30 bands of 5 hashes miss a pair with a probability of 7e-6.
BANDS, BAND_HASHES = 30, 5
#: The posterior probability of being similar enough below which a pair is dropped.
MISS_PROBABILITY = 1e-6
#: Nodes of a bucket in a block, about; two blocks are compared at once.
BLOCK_NODES = 1000

_rng = np.random.default_rng(80_05)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * BAND_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32)


def _shingles(texts: tokens.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as row numbers and hashes, ordered by row."""
    texts = texts.lower()
    words = tokens.find_spans(texts, tokens.NOT_SPACE)
    hashes, n = tokens.hash_spans(texts, words.starts, words.ends), np.diff(words.bounds)
    at = np.flatnonzero(tokens.whole_windows(words.bounds, size))
    rows, found = [words.rows()[at]], [tokens.hash_windows(hashes, size)[at]]
    for length in range(1, size):  # a shorter text is one shingle
        short = np.flatnonzero(n == length)
        if len(short):
            rows.append(short)
            found.append(~tokens.hash_windows(hashes, length)[words.bounds[short]])
    row, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's number of shingles, a 128-bit digest of the set, and its signature."""

    def work(part: pa.RecordBatch, texts: tokens.Texts) -> dict:
        rows, hashes = _shingles(texts, size)
        bounds = np.searchsorted(rows, np.arange(part.num_rows + 1))
        some = np.flatnonzero(np.diff(bounds))
        signatures = np.zeros((part.num_rows, BANDS * BAND_HASHES), np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        if len(some):
            for k, (factor, mask) in enumerate(zip(_FACTORS, _MASKS, strict=True)):
                signatures[some, k] = np.minimum.reduceat((short ^ mask) * factor, bounds[some])
        digest = lambda h: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)])[bounds]).view(np.int64)
        bands = signatures.reshape(part.num_rows, BANDS, BAND_HASHES).astype(np.uint64)
        keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_HASHES):
            keys = tokens.mix(keys * np.uint64(0x100000001B3) + bands[:, :, k])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1).view(np.int64)))
        small = tokens.mix(signatures.astype(np.uint64)).astype(np.uint8)  # equal hashes stay equal, others are with probability 1/256
        return {
            "doc_id": part["doc_id"], "n_shingles": np.diff(bounds), "digest": digest(tokens.mix(hashes)), "digest2": digest(tokens.mix(~hashes)),
            "bands": lists, "signature": pa.array([x.tobytes() for x in small], pa.binary()),
        }

    schema = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, signature binary"
    return tokens.map_texts(docs, schema, work, doc_id=F.col("doc_id").cast("long"))


def _least_matches(n: int, similarity: float) -> int:
    """The fewest equal hashes of ``n`` with which a pair may still be similar enough.

    With a uniform prior, the posterior probability of a match rate above t after m matches
    of n is that of at most m successes in n + 1 trials with chance t.
    """
    rate, total = similarity + (1 - similarity) / 256, 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
        if total >= MISS_PROBABILITY:
            return m
    return n


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that signatures don't rule out, with the number of equal hashes."""
    steps = [(end, _least_matches(end, percent / 100)) for end in range(BAND_HASHES * 6, BANDS * BAND_HASHES + 1, BAND_HASHES * 6)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("one", "other"))
            left, matches, start = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
            for end, least in steps:
                matches[left] += (one[left, start:end] == other[left, start:end]).sum(axis=1)
                left, start = left[matches[left] >= least], end
            at = pa.array(left)
            yield pa.RecordBatch.from_arrays([batch["a"].take(at), batch["b"].take(at), pa.array(matches[left])], ["a", "b", "matches"])

    signed = lambda node, name: nodes.select(F.col("doc_id").alias(node), F.col("signature").alias(name))
    return pairs.join(signed("a", "one"), "a").join(signed("b", "other"), "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long, matches long")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 100):
                batch = whole.slice(begin, 100)
                (rows, hashes), (rows2, hashes2) = (_shingles(tokens.read_texts(batch[c]), size) for c in ("one", "other"))
                n = np.bincount(rows, minlength=batch.num_rows) + np.bincount(rows2, minlength=batch.num_rows)
                row, found = np.concatenate([rows, rows2]), np.concatenate([hashes, hashes2])
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                common = np.bincount(row[1:][(row[1:] == row[:-1]) & (found[1:] == found[:-1])], minlength=batch.num_rows)
                good = pa.array((100 * common >= percent * (n - common)) & (common > 0))
                yield pa.RecordBatch.from_arrays([batch["a"].filter(good), batch["b"].filter(good)], ["a", "b"])

    text = lambda node, name: texts.select(F.col("doc_id").alias(node), F.col("text").alias(name))
    return pairs.select("a", "b").join(text("a", "one"), "a").join(text("b", "other"), "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _blocks(buckets: DataFrame) -> DataFrame:
    """The nodes that ask for links and those that are told to them, in pairs of blocks.

    Each node outside a bucket's largest component meets each node of the bucket in one pair.
    """
    count = lambda nodes: F.ceil(nodes / BLOCK_NODES).cast("int")
    own = lambda blocks: F.pmod(F.xxhash64("b"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    asking, told = count(F.col("outside")), count(F.col("n"))
    columns = ["band", "b", "component", "asks", "asking", "told"]
    asks = buckets.where("component <> largest").withColumn("asks", F.lit(True)).withColumn("asking", own(asking)).withColumn("told", every(told))
    others = buckets.withColumn("asks", F.lit(False)).withColumn("asking", every(asking)).withColumn("told", own(told))
    return others.select(columns).union(asks.select(columns))


def _links_across(buckets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links from nodes outside a bucket's largest component to nodes of other components.

    A node gets one link to each component that it is near to in a block.
    """

    def compare(table: pa.Table) -> pa.Table:
        asked = table["asks"].to_numpy()
        ids, components = table["b"].to_numpy(), table["component"].to_numpy()
        rows, hashes = _shingles(tokens.read_texts(table["text"]), size)
        n = np.bincount(rows, minlength=len(ids))
        bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
        own = ~asked[rows]
        order = np.argsort(hashes[own])
        known, owners = hashes[own][order], rows[own][order]
        found = []
        for x in np.flatnonzero(asked).tolist():
            mine = hashes[bounds[x] : bounds[x + 1]]
            low, high = np.searchsorted(known, mine), np.searchsorted(known, mine, "right")
            times = high - low
            at = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
            common = np.bincount(owners[at], minlength=len(ids))
            good = np.flatnonzero((common > 0) & (100 * common >= percent * (n + n[x] - common)) & (components != components[x]))
            found += [(ids[x], ids[y]) for y in good[np.unique(components[good], return_index=True)[1]].tolist()]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return _blocks(buckets).join(texts, "b").groupBy("band", "asking", "told").applyInArrow(compare, "a long, b long")


def group_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of shingles (lower-case A-Z) have at least ``percent``
    of their union in common.  ``component_id`` is the smallest doc_id reachable by links.
    ``kept`` marks the document that stays of each group.  A text shorter than a shingle is
    one shingle; texts without words are linked with nothing.  Repeated rows get a row each;
    rows under one doc_id are in one group.  Rows without doc_id are linked with nothing,
    have no component and are kept.
    """
    sets = written(_sets(docs, shingle_words), "shingle-sets")
    distinct = ["n_shingles", "digest", "digest2"]
    named = sets.where("doc_id is not null and n_shingles > 0")
    first = named.groupBy(*distinct).agg(F.min("doc_id").alias("node"))
    nodes = written(named.groupBy("doc_id", *distinct).agg(F.first("bands").alias("bands"), F.first("signature").alias("signature")).join(first.withColumnRenamed("node", "doc_id"), ["doc_id", *distinct]), "nodes")

    bands = nodes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("b"))
    shared = bands.groupBy("band").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = written(bands.join(shared, "band"), "buckets")
    likely = written(_likely(members.where("a < b").select("a", "b").distinct(), nodes, percent), "likely-pairs")

    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        return written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi"), "candidate-texts")

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """The pairs whose ends are not connected yet."""
        group = lambda node: groups.select(F.col("node").alias(node), F.col("component").alias(f"group_{node}"))
        joined = pairs.join(group("a"), "a", "left").join(group("b"), "b", "left")
        return joined.where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b")

    texts = texts_of(likely)
    best = likely.groupBy("b").agg(F.max(F.struct("matches", -F.col("a"))).alias("best")).select((-F.col("best.col2")).alias("a"), "b")
    groups = connected_components(_verified(best, texts, shingle_words, percent))
    groups = with_links(groups, _verified(apart(likely, groups), texts, shingle_words, percent))

    labelled = members.where("n > 2").select("band", "n", "b").join(groups.withColumnRenamed("node", "b"), "b", "left").select("band", "n", "b", F.coalesce("component", "b").alias("component"))
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("components")).where("components > 1")
    mixed = written(labelled.join(largest.select("band", F.col("most.component").alias("largest"), F.col("most.n").alias("most")), "band").withColumn("outside", F.col("n") - F.col("most")).drop("most"), "mixed-buckets")
    if not mixed.isEmpty():
        texts = docs.select(F.col("doc_id").cast("long").alias("b"), "text").join(mixed.select("b").distinct(), "b", "left_semi")
        groups = with_links(groups, _links_across(mixed, written(texts, "candidate-texts"), shingle_words, percent))

    repeated = named.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id").join(named, "doc_id").join(first, distinct)
    same_id = repeated.select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a <> b")
    if not same_id.isEmpty():
        groups = with_links(groups, same_id)
    found = sets.join(first, distinct, "left").join(groups, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest doc_id.

    Rows are judged one by one, also those that share a doc_id or have none.
    """
    number = "row"
    while number in map(str.lower, docs.columns):
        number += "_"
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = group_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle_words, percent).select(F.col("doc_id").alias(number), "component_id")
    members = written(groups.join(rows.select(number, F.col("doc_id").cast("long").alias("id")), number), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", number)).alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = members.join(first, "component_id").where(F.col(number) != F.col("first")[number]).select(number)
    return rows.join(dropped, number, "left_anti").select(docs.columns)
