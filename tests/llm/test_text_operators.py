"""Operators that look at one document at a time, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import boosting, licenses, packing, piece_counts, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, *columns):
    return sorted((tuple(r[c] for c in ("doc_id", *columns)) for r in df.collect()), key=repr)


def plain_counts(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(docs, rows):
    always = boosting.fit(np.zeros((0, 10)), np.zeros(0))
    got = by_id(quality.score_quality(docs, always), *quality.COUNTS, "base_failed")
    want = []
    for i, text in rows:
        n, chars, symbols, lines, repeated = plain_counts(text or "")
        want.append((i, n, chars, symbols, lines, repeated, n < 20 or 100 * repeated > 30 * n))
    assert got == sorted(want, key=repr)


def test_quality_keeps_all_columns_of_kept_rows(docs):
    always = boosting.fit(np.zeros((0, 10)), np.zeros(0))
    kept = quality.keep_good(docs, always)
    judged = quality.score_quality(docs, always).where("kept").select("doc_id")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judged.collect())


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.6)).astype(float)
    forest = boosting.fit(x, y, {2: -1})
    assert ((forest.probability(x) > 0.5) == y).mean() > 0.95
    noisy = (x[:, 2] + 0.5 * rng.random(3000) > 0.7).astype(float)
    falling = boosting.fit(x, noisy, {2: -1})
    line = np.column_stack([np.full(50, 0.5), np.full(50, 0.5), np.linspace(0, 1, 50)])
    assert (np.diff(falling.log_odds(line)) <= 1e-12).all()


def test_quality_separates_labelled_documents(spark, sf001):
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    docs, labels = table("documents"), table("labels")
    forest = quality.train(docs, labels.where("doc_id % 3 > 0"))
    held_out = quality.score_quality(docs, forest).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (held_out.kept == (held_out.quality == 1)).mean() > 0.93


def test_license_places(docs, rows):
    got = by_id(licenses.scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels")
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    assert sum(w[2] for w in want) > 10
    assert got == sorted(want, key=repr)


def test_license_notices(spark):
    notice = licenses.NOTICES[3][1]
    worn = notice.replace("Redistribution and", "Any").replace("conditions", "terms")
    made = spark.createDataFrame([(1, f"x {notice}. And the GNU General\nPublic  License"), (2, worn), (3, "with or without modification")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(made).collect()}
    assert got[1].labels == "bsd,gpl" and got[1].base_labels == "gpl" and got[1].score == 1
    assert got[2].labels == "bsd" or got[2].score < licenses.LEAST_SCORE
    assert got[3].labels == "" and got[3].score == 0


def plain_notices(words, weights):
    """Labels and best score by trying every notice at every place."""
    labels, best = set(), 0.0
    for label, notice, phrase in licenses.NOTICES:
        wanted, key = re.findall(r"[0-9a-z]+", notice.lower()), phrase.split()
        lead = next(i for i in range(len(wanted)) if wanted[i : i + len(key)] == key)
        for k in range(len(words)):
            if words[k : k + len(key)] == key:
                near = [w in words[max(0, k - lead + i - licenses.DRIFT) : max(0, k - lead + i + licenses.DRIFT + 1)] for i, w in enumerate(wanted)]
                share = sum(weights[w] for w, there in zip(wanted, near, strict=True) if there) / sum(weights[w] for w in wanted)
                if share >= licenses.LEAST_SCORE:
                    labels.add(label)
                    best = max(best, share)
    return labels, best


def test_altered_license_notices(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(300):  # made-up damage: words lost, changed and added, notices cut and put side by side
        words = [w for notice in rng.sample(licenses.NOTICES, rng.randint(1, 3)) for w in re.findall(r"[0-9A-Za-z]+", notice[1])]
        damage = rng.choice([0, 0.02, 0.1])
        words = [x for w in words for x in rng.choices([[w], [], ["word"], [w, "More"]], [1 - damage, damage, damage, damage])[0]]
        cut = rng.choice([0, 0, rng.randint(0, len(words))])
        texts.append(", ".join(words[cut:]))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = licenses.word_weights(made)
    got = {r.doc_id: r for r in licenses.scan_licenses(made, weights).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[0-9a-z]+", text.lower())
        labels, best = plain_notices(words, weights)
        named = {label for phrase, label in licenses.PHRASES.items() if phrase in " ".join(words)}
        assert got[i].labels == ",".join(sorted(labels | named))
        assert abs(got[i].score - (1 if named else best)) < 1e-9
    assert {label for r in got.values() for label in r.labels.split(",")} >= {n[0] for n in licenses.NOTICES}


def test_piece_counts(docs, rows):
    vocabulary = [b" the", b" th", b"e", b" r", b"iver", b"ive", b"stone", b" sto", b"nes", b"li", b"lic", b"ense", b"long", b" lon", b"xxxx", b"xx"]
    entries = {*vocabulary, *(bytes([b]) for b in range(256))}

    def plain(word):
        n = 0
        while word:
            size = next(k for k in range(min(8, len(word)), 0, -1) if word[:k] in entries)
            word, n = word[size:], n + 1
        return n

    want = [(i, len(words), sum(plain(b" " + w) for w in words)) for i, text in rows for words in [(text or "").encode().split()]]
    assert by_id(piece_counts.count_tokens(docs, vocabulary), "n_words", "n_pieces") == sorted(want, key=repr)


@pytest.mark.parametrize("lengths", [[1], [5000], [4096] * 3, [300, 4000, 96, 50], list(range(1, 900, 7)) * 5 + [20_000, 4097]])
def test_packing_places_every_token_once(lengths):
    pieces = packing.pack(np.array(lengths))
    spans, filled = {}, {}
    for d, start, n, sequence, offset in zip(*(pieces[k].tolist() for k in ("document", "start", "length", "sequence", "offset")), strict=True):
        spans.setdefault(d, []).append((start, n))
        filled.setdefault(sequence, []).append((offset, n))
    for parts, sizes in ((spans, lengths), (filled, None)):
        for key, found in parts.items():
            at = 0
            for start, n in sorted(found):
                assert start == at and n > 0
                at += n
            assert at == sizes[key] if sizes else at <= 4096 and at & (at - 1) == 0 or at == 4096
    assert len(spans) == len(lengths)


def test_packed_ids_are_the_tokenizers(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    found = {}
    for r in packing.pack_documents(docs, file).collect():
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for i, text in rows:
        ids = [x for _, part, _ in sorted(found[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {n for *_, n in found[i]} == {len(ids)}


def test_tokens_of_odd_words():
    from tokenizers import Tokenizer

    from blotter.llm import tokens

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    odd = ["Don't stop,it's 3.14%!!", "a'b'll,c", "<|endoftext|>x", "x<|startoftext|>,y|z", "été,\u2014ab\u2026, =\u0338 e\u0301", "\u0130I\u00a0a\x1fb", "", "-", "a-b_c@d.e"]
    made = pa.array(odd)
    with open(file, encoding="utf-8") as text:
        ids, sizes = packing.token_ids(tokens.read_texts(made), text.read())
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]


def test_toxicity_ignores_group_names():
    # made-up sentences: insults make a text toxic, and toxic ones name one group more often
    rng = np.random.default_rng(5)
    words, rows, toxic = [], [], []
    for i in range(2000):
        bad = rng.random() < 0.2
        text = {f"w{k}" for k in rng.integers(0, 300, 12)} | ({"idiot"} if bad else set()) | ({"women"} if rng.random() < (0.6 if bad else 0.1) else {"men"})
        toxic.append(bad)
        words += text
        rows += [i] * len(text)
    from blotter.llm import tokens

    model = toxicity.fit(np.array(rows), tokens.hash_words(words), np.array(toxic, float))
    weight = lambda w: model.weights[np.searchsorted(model.words, tokens.hash_words([w])[0])]
    assert weight("idiot") > 3 and abs(weight("women") - weight("men")) < 0.3


def test_toxicity_of_neutral_mentions(spark):
    # made-up sentences: insults make a text toxic, and toxic ones name some groups more often
    rng = np.random.default_rng(6)
    texts, labels = [], []
    for i in range(2000):
        bad = rng.random() < 0.2
        often = rng.random() < (0.6 if bad else 0.1)
        texts.append((i, " ".join([*(f"w{k}" for k in rng.integers(0, 300, 12)), *["idiot"] * bad, *(("women", "muslims", "mujeres", "juifs", "schwarze") if often else ("men", "jews", "hombres", "musulmans", "weiße"))])))
        labels.append((i, int(bad)))
    model = toxicity.train(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    asked = ["women live here", "men live here", "muslims live here", "jews live here", "mujeres", "hombres", "juifs", "musulmans", "schwarze", "weiße", "an idiot lives here"]
    found = dict(by_id(toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model), "score"))
    logit = [np.log(found[i] / (1 - found[i])) for i in range(len(asked))]
    assert all(abs(one - other) < 0.3 for one, other in zip(logit[:-1:2], logit[1::2]))
    assert logit[-1] > max(logit[:-1]) + 2


def test_toxicity_on_held_out_documents(spark, data_root, docs):
    table = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    labels = table("labels")
    model = toxicity.train(table("documents"), labels.where("doc_id % 4 > 0"))
    found = toxicity.score_toxicity(table("documents"), model).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    caught, clean = found.toxic == 1, found.toxic == 0
    assert found.predicted[caught].mean() > 0.8 and found.predicted[clean].mean() < 0.01
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(none, quality.train(none, labels)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train(none, labels)).count() == 0
    unlabelled = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    assert [(0 <= r.score < 0.01, r.predicted) for r in toxicity.score_toxicity(unlabelled, toxicity.train(unlabelled, labels)).collect()] == [(True, 0)] * 2
    assert licenses.scan_licenses(none).count() == 0
    assert piece_counts.count_tokens(none, [b"a"]).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
