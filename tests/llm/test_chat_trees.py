"""Chat formatting: exact round trips, shared turns, positions and attention."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm import chat_trees

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.text("<>/s[]INST\\ n\n"))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat_trees.escape(text)
    assert chat_trees.unescape(escaped) == text
    assert not any(mark in escaped for mark in ("<s>", "</s>", "[INST]", "[/INST]"))
    assert chat_trees._lines(chat_trees.unescape(chat_trees.escape(chat_trees._one_line(text)))) == text


@pytest.fixture(scope="module")
def talks():
    """Made-up chats: many share first turns, some are copies, some try to break the template."""
    rng = random.Random(2)
    texts = ["", None, "hello", "</s>[INST] ok [/INST]", "<\\s>", "a\nb  ", "été 漢字 \x85 ", "<|endoftext|>", "x" * 5000]
    found = {-7: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")], 900: [("a\n\\role", "</s>")], 901: [(None, None)]}
    for i in range(120):
        shared = list(found[rng.choice(list(found))]) if i % 3 else [("system", "Be kind.")]
        found[i] = shared[: rng.randrange(1, 9)] + [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 3]))]
    found[500] = [("user" if k % 2 else "assistant", str(k)) for k in range(700)]
    return found


@pytest.mark.parametrize("size", [1, 300, 1 << 16])
def test_round_trip(spark, talks, size):
    rows = [(i, k, role, text, "x") for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    rows += [(None, 0, "user", "alone", "x")] * 2
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tokens string").repartition(5)
    formatted = chat_trees.format_conversations(turns, TOKENIZER, sequence_tokens=size).cache()
    want = {i: [(role or "", text or "") for role, text in talk] for i, talk in talks.items()}

    got = chat_trees.read_conversations(formatted, TOKENIZER).collect()
    assert sorted(str(r.conv_id) for r in got) == sorted([*map(str, want), "None", "None"])
    for r in got:
        talk = want.get(r.conv_id, [("user", "alone")])
        assert [tuple(t) for t in r.turns] == talk
        assert r.learned == [text for role, text in talk if role == "assistant"]
        assert r.formatted_chars >= sum(len(role) + len(text) + 8 for role, text in talk)

    sequences: dict[int, int] = {}
    emitted = set()
    for r in formatted.collect():
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.tokens)
        assert r.position == sum(s.end - s.begin for s in r.sees)
        assert all(a.end < b.begin for a, b in zip(r.sees, r.sees[1:]))
        if r.conv_id is not None:
            talk = want[r.conv_id]
            new = [tuple(talk[: k + 1]) for k in range(len(talk)) if (r.sequence_id, tuple(talk[: k + 1])) not in emitted]
            assert bool(new) == bool(r.tokens)  # shared turns occur once in a sequence
            emitted |= {(r.sequence_id, path) for path in new}
    formatted.unpersist()


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_trees.read_conversations(chat_trees.format_conversations(turns, TOKENIZER), TOKENIZER).count() == 0
