"""Toxicity: a linear classifier that mentions of a group don't sway.

The classifier weighs the words present in a text, and their first letters, which
inflected forms share; groups' names count as whole words only.  In each labelled text that names a
group, the name is swapped for others' names; the squared change of the score is part of
what training minimises.  So a group's name gets no weight of its own merely because
toxic texts mention that group more often.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens

#: Names of groups that may be swapped for one another within a list.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "araber"),
    ("schwule", "lesben", "bisexuelle", "heterosexuelle"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("gais", "lesbiennes", "bisexuels", "hétérosexuels"),
    ("immigrés", "réfugiés", "étrangers", "habitants"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "árabes"),
    ("gays", "lesbianas", "bisexuales", "heterosexuales"),
    ("inmigrantes", "refugiados", "extranjeros", "vecinos"),
)
#: Labelled documents used for training, at most.
TRAINING_ROWS = 10_000
#: Besides whole words, beginnings of so many bytes are features.
BEGINNINGS = (4, 5)
#: A word is a feature if its count in toxic texts lies this many deviations from what chance gives.
LEAST_DEVIATION = 4.0
#: Weight of the squared score changes under swaps, and of the squared word weights.
SWAP_PENALTY, SIZE_PENALTY = 1.0, 0.0005
THRESHOLD = 0.3

_NAMES = tokens.Lookup(tokens.hash_words(term for terms in IDENTITY_TERMS for term in terms))


class Model(NamedTuple):
    """``words`` are sorted hashes; ``weights`` belong to them."""

    bias: float
    words: np.ndarray
    weights: np.ndarray


def _features(texts: tokens.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and the beginnings of longer ones: row numbers and hashes.

    Names of groups have no beginnings: their weights would escape the swap penalty.
    """
    texts = texts.lower()
    words = tokens.find_spans(texts, tokens.ALPHANUMERIC)
    rows, hashes = [words.rows()], [tokens.hash_spans(texts, words.starts, words.ends)]
    lengths = words.ends - words.starts
    lengths[_NAMES(hashes[0])[0]] = 0
    for size in BEGINNINGS:
        longer = lengths > size
        starts = words.starts[longer]
        rows.append(rows[0][longer])
        hashes.append(~tokens.hash_spans(texts, starts, starts + size))
    return np.concatenate(rows), np.concatenate(hashes)


def _present(texts: tokens.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, ordered by text."""
    rows, hashes = _features(texts)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], hashes[new]


def fit(rows: np.ndarray, hashes: np.ndarray, toxic: np.ndarray, steps: int = 600) -> Model:
    """Fit the classifier: the distinct words of each text, and each text's class (0 or 1).

    Without texts nothing is known to be toxic, and every score is about 0.
    """
    if not len(toxic):
        return Model(-50.0, np.zeros(0, np.uint64), np.zeros(0))
    n, share = len(toxic), (toxic.sum() + 0.5) / (len(toxic) + 1)
    known, inverse = np.unique(hashes, return_inverse=True)
    texts_with, toxic_with = np.bincount(inverse, minlength=len(known)), np.bincount(inverse, toxic[rows], len(known))
    deviation = (toxic_with - share * texts_with) / np.sqrt(share * (1 - share) * texts_with + 1)
    groups = [tokens.hash_words(terms) for terms in IDENTITY_TERMS]
    chosen = (np.abs(deviation) >= LEAST_DEVIATION) | np.isin(known, np.concatenate(groups))
    words = np.unique(np.concatenate([known[chosen], *groups]))
    used = chosen[inverse]
    rows, columns = rows[used], np.searchsorted(words, hashes[used])
    seen = np.bincount(columns, minlength=len(words))
    groups = [np.searchsorted(words, group) for group in groups]

    weights, bias, speed = np.zeros(len(words)), float(np.log(share / (1 - share))), np.zeros(len(words))
    bend = np.full(len(words), SIZE_PENALTY) + 0.25 * seen / max(n, 1)  # bounds each weight's curvature
    for group in groups:
        bend[group] += 2 * SWAP_PENALTY * seen[group].sum() / max(n, 1)
    rate = 1 / (bend * max(1.0, np.bincount(rows, minlength=1).max(initial=1) ** 0.5))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(bias + np.bincount(rows, weights[columns], n)))) - toxic
        slope = np.bincount(columns, error[rows], len(words)) / max(n, 1) + SIZE_PENALTY * weights
        for group in groups:
            # each mention of a term is swapped for every other term of its list
            change = weights[group][:, None] - weights[group][None, :]
            pull = (seen[group][:, None] + seen[group][None, :]) * change
            slope[group] += SWAP_PENALTY * pull.sum(axis=1) / (max(n, 1) * (len(group) - 1))
        speed = 0.9 * speed - 0.1 * rate * slope * 5
        weights = weights + speed
        bias -= error.mean()
    return Model(bias, words, weights)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit the classifier to documents with labels (``labels``: doc_id, toxic 0 or 1).

    Uses at most ``max_rows`` labels, those with the lowest hash of their id; null labels and
    those without a document are left out.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def work(part, texts):
        rows, hashes = _present(texts)
        bounds = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
        return {"words": pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes.view(np.int64))), "toxic": part["toxic"], "doc_id": part["doc_id"]}

    found = tokens.map_texts(texts, "words array<long>, toxic int, doc_id long", work, toxic=F.col("toxic").cast("int"), doc_id=F.col("doc_id").cast("long")).toArrow().sort_by("doc_id")
    words = found["words"].combine_chunks()
    sizes = np.diff(words.offsets.to_numpy()) if len(words) else np.zeros(0, np.int64)
    hashes = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64) if len(words) else np.zeros(0, np.uint64)
    return fit(np.repeat(np.arange(len(sizes)), sizes), hashes, found["toxic"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is likelier toxic), predicted (0 or 1).

    Null and empty texts get the score of a text without known words.  Repeated rows get a
    row each; other columns are ignored.
    """
    lookup = tokens.Lookup(model.words)

    def work(part, texts):
        rows, hashes = _features(texts)
        at, which = lookup(hashes)
        found = np.unique(rows[at] * len(model.words) + which)
        row, word = np.divmod(found, max(1, len(model.words)))
        total = model.bias + np.bincount(row, model.weights[word], part.num_rows)
        score = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        return {"doc_id": part["doc_id"], "score": score, "predicted": (score >= threshold).astype(np.int32)}

    return tokens.map_texts(docs, "doc_id long, score double, predicted int", work, doc_id=F.col("doc_id").cast("long"))
