"""License scans: which licences a text names or quotes.

Templates are short phrases and passages of licence notices, each with a key phrase that must
be present.  The index holds the rarest words (highest IDF over the corpus) of each key
phrase.  Every place where such a word stands says where its templates would start.  Where
all rare words of a template say the same, the key phrase is checked word by word.  The
match's score is the share of the template's words, weighted by IDF, that stand at their
places or a few words off, so that notices with words changed, added or left out still match.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens

#: Phrases that name a licence outright, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Passages of licence notices: label, words, and the key phrase that must be there.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", "except in compliance with the license"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "redistribute it and or modify it"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms with or without modification"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
    ("cc", "This work is licensed under a Creative Commons Attribution License", "creative commons attribution"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", "shall be included in all copies or substantial portions of the software"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied", "distributed under the license is distributed on an as is basis"),
    ("gpl", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details", "see the gnu general public license for more details"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "gnu lesser general public license"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "gnu affero general public license"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer", "must retain the above copyright notice this list of conditions"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "be used to endorse or promote products derived from this software"),
    ("isc", "provided that the above copyright notice and this permission notice appear in all copies", "this permission notice appear in all copies"),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at", "copy of the mpl was not distributed with this file"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License", "eclipse public license"),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means", "either in source code form or as a compiled binary"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software", "will the authors be held liable for any damages"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "accompanying documentation covered by this license"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    ("ofl", "This Font Software is licensed under the SIL Open Font License", "sil open font license"),
    ("wtfpl", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed", "changing it is allowed as long as the name is changed"),
)
#: Words of a key phrase that the index holds.
RARE_WORDS = 3
#: How many words off its place a word of a notice still counts.
DRIFT = 3
#: The least score at which a notice gives its label.
LEAST_SCORE = 0.6


class Template(NamedTuple):
    label: str
    words: list[str]
    key: range
    base: bool


def _templates() -> list[Template]:
    found = [Template(label, phrase.split(), range(len(phrase.split())), True) for phrase, label in PHRASES.items()]
    for label, notice, phrase in NOTICES:
        words, key = re.findall(r"[0-9a-z]+", notice.lower()), phrase.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        found.append(Template(label, words, range(start, start + len(key)), False))
    return found


def _words(texts: tokens.Texts) -> tuple[tokens.Spans, np.ndarray]:
    texts = texts.lower()
    words = tokens.find_spans(texts, tokens.ALPHANUMERIC)
    return words, tokens.hash_spans(texts, words.starts, words.ends)


def word_weights(docs: DataFrame) -> dict[str, float]:
    """The IDF of every template word, counted over all documents."""
    vocabulary = sorted({w for t in _templates() for w in t.words})
    hashes = tokens.hash_words(vocabulary)
    lookup = tokens.Lookup(hashes)

    def work(part, texts):
        words, found = _words(texts)
        at, which = lookup(found)
        size = len(lookup.known)
        seen = np.unique(words.rows()[at] * size + which) % size
        return {"word": np.arange(size), "n": np.bincount(seen, minlength=size), "docs": np.full(size, part.num_rows)}

    rows = tokens.map_texts(docs, "word long, n long, docs long", work).groupBy("word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).collect()
    by_hash = {int(lookup.known[r["word"]]): np.log((r["docs"] + 1) / (r["n"] + 1)) + 1 for r in rows}
    return {w: float(by_hash.get(int(h), 1.0)) for w, h in zip(vocabulary, hashes, strict=True)}


def rare_places(template: Template, weights: dict[str, float]) -> list[int]:
    """Where the rarest words of the key phrase stand in the template, each word once, rarest first."""
    places = {template.words[i]: i for i in template.key}
    return [places[w] for w in sorted(places, key=lambda w: (-weights[w], w))[:RARE_WORDS]]


class Postings:
    """Where each indexed word stands in a batch of texts."""

    def __init__(self, lookup: tokens.Lookup, found: np.ndarray) -> None:
        at, which = lookup(found)
        order = np.argsort(which, kind="stable")
        self.known, self.at = lookup.known, at[order]
        self.bounds = np.searchsorted(which[order], np.arange(len(self.known) + 1))

    def places(self, word: np.uint64) -> np.ndarray:
        k = np.searchsorted(self.known, word)
        return self.at[self.bounds[k] : self.bounds[k + 1]]

    def starts(self, hashes: np.ndarray, rare: list[int]) -> np.ndarray:
        """Where a template would start so that all its rare words are at their places."""
        starts = self.places(hashes[rare[0]]) - rare[0]
        for i in rare[1:]:
            if not len(starts):
                break
            starts = np.intersect1d(starts, self.places(hashes[i]) - i, assume_unique=True)
        return starts


def scan_licenses(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of PHRASES; ``first_word`` and ``last_word`` are the first
    and last of their starts, in words from 0 (null if there are none).  Labels are distinct,
    sorted and joined by commas; ``labels`` also has those of notices.  ``score`` is that of
    the best match, 0 without one.  Null texts are empty.  Repeated rows get a row each;
    other columns are ignored.
    """
    weights = weights or word_weights(docs)
    index = []
    for template in _templates():
        index.append((template, tokens.hash_words(template.words), np.array([weights[w] for w in template.words]), rare_places(template, weights)))
    lookup = tokens.Lookup(np.concatenate([hashes[rare] for _, hashes, _, rare in index]))

    def work(part, texts):
        words, found = _words(texts)
        n, rows = part.num_rows, words.rows()
        postings = Postings(lookup, found)

        def stand(hashes: np.ndarray, starts: np.ndarray, row: np.ndarray) -> np.ndarray:
            """Which of the words stand one after another from each start, within its row."""
            spots = starts[:, None] + np.arange(len(hashes))
            inside = (spots >= words.bounds[row][:, None]) & (spots < words.bounds[row + 1][:, None])
            return inside & (found[np.clip(spots, 0, len(found) - 1)] == hashes)

        n_base, first, last, score = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.zeros(n)
        labels: list[tuple[set, set]] = [(set(), set()) for _ in range(n)] if len(postings.at) else []
        for template, hashes, idf, rare in index:
            starts = postings.starts(hashes, rare)
            if not len(starts):
                continue
            row = rows[starts + rare[0]]
            whole = stand(hashes[template.key], starts + template.key.start, row).all(axis=1)
            starts, row = starts[whole], row[whole]
            near = np.zeros((len(starts), len(hashes)), bool)
            for shift in range(-DRIFT, DRIFT + 1):
                near |= stand(hashes, starts + shift, row)
            share = near @ idf / idf.sum()
            good = (share >= LEAST_SCORE) | template.base
            row, start, share = row[good], starts[good] - words.bounds[row[good]], share[good]
            np.maximum.at(score, row, np.minimum(share, 1))
            if template.base:
                n_base += np.bincount(row, minlength=n)
                np.minimum.at(first, row, start)
                np.maximum.at(last, row, start)
            for r in np.unique(row).tolist():
                labels[r][1].add(template.label)
                if template.base:
                    labels[r][0].add(template.label)
        joined = [[",".join(sorted(pair[k])) for pair in labels] or [""] * n for k in (0, 1)]
        return {
            "doc_id": part["doc_id"], "n_words": np.diff(words.bounds), "n_base": n_base, "first_word": pa.array(first, mask=n_base == 0),
            "last_word": pa.array(last, mask=n_base == 0), "base_labels": joined[0], "labels": joined[1], "score": score,
        }

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return tokens.map_texts(docs, schema, work, doc_id=F.col("doc_id").cast("long"))
