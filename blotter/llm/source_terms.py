"""Source divergence audit: how the words of each source differ from those of the others.

Words are counted by sorting pointers.  A task keeps its texts in one buffer and sorts
pointers to the starts of their words by the bytes that follow, eight at a time: pointers
that agree so far form a run, and only runs with more than one pointer are sorted further.
Equal runs are the terms.  A run's pointers say in how many documents its term stands, and
how often in each source.  Spark adds up the counts of all tasks.

From the counts come smoothed shares of each term, and from these a chi-square distance
between sources and the terms that each source uses more than its language does.  Shares
are whole billionths, so that results are exact and don't depend on the order of sums.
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

LETTERS = tokens.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: A term is kept if it stands in so many documents of its language.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Text whose words are sorted together, and cells of a table of sources by terms.
SORTED_BYTES, TABLE_CELLS = 8 << 20, 1 << 20
#: Longer words are compared as whole once so many bytes agree.
DEEPEST = 64


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort words by their bytes: their order, and where a word differs from the one before it.

    Words must not hold the byte 0.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def piece(words: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(ends[words] - starts[words] - depth, 0, 8)
        key = eight[np.minimum(starts[words] + depth, len(data))].astype(np.uint64)
        shift = (8 * (8 - np.maximum(left, 1))).astype(np.uint64)
        return np.where(left > 0, key >> shift << shift, np.uint64(0))

    keys = piece(np.arange(len(starts)), 0)
    order = np.argsort(keys)
    keys = keys[order]
    differs = np.ones(len(order), bool)
    differs[1:] = keys[1:] != keys[:-1]
    for depth in range(8, DEEPEST + 8, 8):
        run = np.cumsum(differs) - 1
        longer = ends[order] - starts[order] > depth
        open_runs = np.bincount(run, longer, minlength=1) > 0
        at = np.flatnonzero((open_runs & (np.bincount(run, minlength=1) > 1))[run])
        if not len(at):
            break
        words, run = order[at], run[at]
        if depth < DEEPEST:
            keys = piece(words, depth)
            sort = np.lexsort((keys, run))
            changed = keys[sort][1:] != keys[sort][:-1]
        else:
            whole = [data[a:b].tobytes() for a, b in zip(starts[words].tolist(), ends[words].tolist(), strict=True)]
            runs = run.tolist()
            sort = np.array(sorted(range(len(at)), key=lambda i: (runs[i], whole[i])))
            changed = np.array([whole[a] != whole[b] for a, b in zip(sort[1:].tolist(), sort[:-1].tolist(), strict=True)], bool)
        order[at] = words[sort]
        differs[at[1:]] |= changed
    return order, differs


def _count_slice(part: pa.RecordBatch, texts: tokens.Texts) -> dict:
    """Counts of each term in each (lang, source) of some documents; an empty term names each such group."""
    texts = texts.lower()
    words = tokens.find_spans(texts, LETTERS)
    langs, sources = (part[c].dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    by_group = np.argsort(group, kind="stable")
    place = np.empty(len(group), np.int64)
    place[by_group] = np.arange(len(group))
    group = group[by_group]

    order, differs = sort_pointers(texts.data, words.starts, words.ends)
    first = order[differs]
    at = np.sort((np.cumsum(differs) - 1) * len(group) + place[words.rows()[order]])
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    begins = np.flatnonzero(new)
    term, own = np.divmod(at[begins], max(1, len(group)))
    own = group[own]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (own[1:] != own[:-1])
    runs = np.flatnonzero(new)
    count = np.diff(np.append(begins[runs], len(at)))
    documents = np.diff(np.append(runs, len(begins)))

    present = np.unique(group)
    own = np.concatenate([present, own[runs]])
    names = pa.concat_arrays([pa.array([""], pa.large_string()), tokens.span_strings(texts, words.starts[first], words.ends[first])])
    lang, source = np.divmod(own, max(1, len(sources.dictionary)))
    nothing = np.zeros(len(present), np.int64)
    return {
        "lang": langs.dictionary.take(pa.array(lang)),
        "source": sources.dictionary.take(pa.array(source)),
        "term": names.take(pa.array(np.concatenate([nothing, term[runs] + 1]))).cast(pa.string()),
        "n": np.concatenate([nothing, count]),
        "documents": np.concatenate([nothing, documents]),
    }


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each term stands in each source, and in how many documents.

    Terms are the longest runs of ASCII letters and characters beyond ASCII, with A-Z in lower
    case.  Columns: lang, source, term, n, documents.  Each (lang, source) also has a row with
    an empty term and no counts, so that sources without words are known.  Nulls in text, lang
    and source count as empty; repeated rows count as often as they occur.
    """
    filled = {c: F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source")}
    parts = tokens.map_texts(docs, "lang string, source string, term string, n long, documents long", _count_slice, slice_bytes=SORTED_BYTES, **filled)
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: str, total: str) -> F.Column:
    """A term's smoothed share in billionths, from 1."""
    return F.expr(f"1 + cast(cast(1000000000 as decimal(10)) * cast({count} + 1 as decimal(19)) div greatest({total} + terms, 1) as bigint)")


def _distances(key: tuple, table: pa.Table) -> pa.Table:
    """Distances between all sources of a language over some of its terms.

    Rows without a term give each source's share of a term that it does not have.
    """
    is_source = pc.is_null(table["term"])
    heads, rows = table.filter(is_source), table.filter(pc.invert(is_source))
    sources = heads["source"].combine_chunks()
    terms = rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(heads["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(rows["source"].combine_chunks(), sources).to_numpy(), terms.indices.to_numpy()] = rows["share"].to_numpy()
    sums = np.zeros((len(sources), len(sources)), np.int64)
    for i, own in enumerate(shares):
        sums[i] = ((own - shares) ** 2 // shares).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([key[0].as_py()], pa.string()).take(pa.array(np.zeros(len(one), np.int64)))
    return pa.table({"lang": lang, "source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)), "value": sums[one, other]})


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source with the others of its language.

    A language keeps the terms that stand in at least ``least_documents`` of its documents.
    Returns rows (lang, source, part, item, value, rank), largest value first in each source:

    * part ``pair``: the chi-square distance from each other source (0 without kept terms);
    * part ``term``: the ``top_terms`` terms that the source uses more than its language does.

    Ties are ranked by item.  An empty table gives no rows.  The result has a row for each two
    sources of a language.
    """
    counts = written(count_terms(docs), "term-counts")
    words = counts.where("term != ''")
    kept = words.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).drop("documents")
    kept = written(kept, "lang-terms")
    used = written(words.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("in_source_total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("in_lang_total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    sizes = groups.groupBy("lang").agg(F.expr(f"1 + count(*) * max(terms) div {TABLE_CELLS}").alias("blocks"))
    groups = written(groups.join(sizes, "lang"), "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("n", "in_source_total"))
    heads = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), _share("0L", "in_source_total").alias("share"))
    cells = shares.select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "source", "term", "share").union(heads)
    pairs = cells.groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    more = shares.withColumn("usual", _share("in_lang", "in_lang_total")).where("share > usual")
    more = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value"))
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)")
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top_terms))
