"""The queries' digests and folds against plain versions, on a small folder of tables with odd characters."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from blotter.llm import queries

from .conftest import invented

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents; some end in characters that only look like white space or line ends."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text) for i, text in invented(40) if i is not None]
    rows += [(1000 + k, f"some words {c}") for k, c in enumerate("\x85 \xa0\x1c　")] + [(1010, " \x85 "), (1011, " ")]
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(rows)


def fold(i, folds):
    return zlib.crc32(str(i).encode()) % folds


def test_repeated_passages(spark, tables):
    folder, texts = tables
    seen, want = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()} == want


def test_held_out_folds(spark, tables):
    folder, texts = tables
    assert {r.doc_id: r.held_out for r in queries.document_toxicity(spark, folder).collect()} == {i: fold(i, 4) == 2 for i in texts}
    assert {r.doc_id: r.held_out for r in queries.document_likelihood(spark, folder).collect()} == {i: fold(i, 10) == 0 for i in texts}


def test_packed_ids(spark, tables):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    folder, texts = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    for r in queries.packed_sequences(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
