"""Chat formatting: conversations as prefix trees of tokens.

Conversations that begin with the same turns share these turns' tokens.  Spark sorts the
conversations by the hashes of their turns, which puts those that share turns beside each
other, and a task walks through them depth-first: it keeps the turns of the last conversation,
and each conversation adds only what comes after the turns it shares with that.  What it adds
starts at the position where the shared turns end, and attends to the intervals where its
ancestors lie in the sequence.

A turn is formatted as ``<s>`` role, line break, text ``</s>``.  Strings in a text or role that
look like a control string get a backslash after their first character; one more if they have
some already.  Taking one backslash away restores them.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
#: Marks of this template and of others in wide use, with the backslashes that tell them from real ones.
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
#: A sequence takes further conversations until it has so many tokens.
SEQUENCE_TOKENS = 1 << 16
#: Conversations formatted together.
TOGETHER = 256

_SPANS = "array<struct<begin:int,end:int>>"
_PAIRS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
SCHEMA = f"conv_id long, n_turns long, sequence_id long, offset int, position int, tokens array<int>, sees {_SPANS}, learn {_SPANS}"
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), _PAIRS, _PAIRS]


def escape(text: str) -> str:
    """Change control strings in a text so that none is left."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Restore a text that ``escape`` changed."""
    return _ESCAPED.sub(r"\1\2", text)


def _one_line(role: str) -> str:
    """Write line breaks in a role as ``\\n``."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _lines(role: str) -> str:
    """Restore a role that ``_one_line`` changed."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.lru_cache(maxsize=2)
def _pieces(definition: str) -> list[bytes]:
    """The bytes of each token.

    A byte-level vocabulary writes bytes as characters: printable ones of Latin-1 stand for
    themselves, the others for characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = _tokenizer(definition)
    named = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode() for token in named]


def order_conversations(turns: DataFrame) -> DataFrame:
    """Put each conversation in a row, and those that begin alike beside each other.

    Only conversations whose first turn occurs in others are sorted; the rest stay where the
    shuffle by conversation left them.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    turn = F.struct("turn", F.xxhash64("role", "text").alias("hash"), "role", "text")
    known = turns.where("conv_id is not null")
    firsts = known.groupBy("conv_id").agg(F.min(F.struct("turn", F.xxhash64("role", "text").alias("hash"))).alias("first")).select("conv_id", "first.hash")
    shared = firsts.join(firsts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "hash", "left_semi").select("conv_id")

    def talks(rows: DataFrame) -> DataFrame:
        return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    alike = talks(known.join(shared, "conv_id", "left_semi")).withColumn("path", F.expr("transform(turns, t -> t.hash)"))
    alike = alike.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path")
    others = talks(known.join(shared, "conv_id", "left_anti")).union(turns.where("conv_id is null").select("conv_id", F.array(turn)))
    return others.union(alike).select("conv_id", *(F.expr(f"transform(turns, t -> t.{c})").alias(c) for c in ("role", "text")))


class _Turn(NamedTuple):
    """A turn of the conversation at hand, where its tokens lie, and where those to learn lie."""

    said: tuple[str, str]
    begin: int
    end: int
    learn: tuple[int, int] | None


def _merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join intervals that touch."""
    found: list[tuple[int, int]] = []
    for begin, end in spans:
        if found and found[-1][1] == begin:
            begin = found.pop()[0]
        found.append((begin, end))
    return found


def _common(one: list, other: list) -> int:
    """How many first items two lists share."""
    return next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), min(len(one), len(other)))


def _batch(rows: list[tuple], types: list[pa.DataType], schema: str) -> pa.RecordBatch:
    """A batch of rows with the given types, and column names from a Spark schema."""
    names = [x.split(" ")[0] for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def format_conversations(turns: DataFrame, tokenizer_file: str, learn_from: str = "assistant", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Format conversations as token sequences that hold shared first turns once.

    ``turns`` has a row per turn: conv_id, turn, role, text.  The tokenizer must be a byte-level
    one, which restores every text exactly.  Returns a row per conversation with the tokens that it adds to its sequence:

    * sequence_id, offset: where these tokens go; a sequence has no gaps;
    * position: the position id of the first of them; the others count up from there;
    * sees: the intervals of the sequence that they attend to, besides what precedes them in the row;
    * learn: the intervals of the whole conversation under the loss mask, which are the texts of
      ``learn_from``; those before ``offset`` were already given by the conversation that added them.

    So the tokens of a conversation are those in ``sees`` and then its own; one that equals
    another adds none.  A sequence that has ``sequence_tokens`` takes no further conversation.
    Rows of a sequence follow each other in the result.

    Null roles and texts are empty.  Turns with the same number are ordered by a hash, repeated
    rows are kept, and each row without conv_id is a conversation of its own.  A conversation is
    formatted by one task and has to fit in its memory.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        sequence, size = TaskContext.get().partitionId() << 36, 0
        path: list[_Turn] = []
        known: dict[str, list[int]] = {}

        def encode(texts: Iterable[str]) -> None:
            new = [t for t in dict.fromkeys(texts) if t not in known]
            known.update(zip(new, (e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))

        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part, rows = batch.slice(start, TOGETHER), []
                talks = [list(zip(r, t, strict=True)) for r, t in zip(part["role"].to_pylist(), part["text"].to_pylist(), strict=True)]
                known.clear()
                encode([END, *(f"{BEGIN}{escape(_one_line(role))}\n" for talk in talks for role, _ in talk), *(escape(text) for talk in talks for _, text in talk)])
                for conv_id, talk in zip(part["conv_id"].to_pylist(), talks, strict=True):
                    if size >= sequence_tokens:
                        sequence, size, path = sequence + 1, 0, []
                    del path[_common(talk, [t.said for t in path]) :]
                    offset, own, sees = size, [], _merge((t.begin, t.end) for t in path)
                    for role, text in talk[len(path) :]:
                        head, body = known[f"{BEGIN}{escape(_one_line(role))}\n"], known[escape(text)]
                        own += head + body + known[END]
                        end = size + len(head) + len(body)
                        path.append(_Turn((role, text), size, offset + len(own), (size + len(head), end) if role == learn_from else None))
                        size = offset + len(own)
                    rows.append((conv_id, len(talk), sequence, offset, sum(b - a for a, b in sees), own, sees, [t.learn for t in path if t.learn]))
                yield _batch(rows, _TYPES, SCHEMA)

    return order_conversations(turns).mapInArrow(run, SCHEMA)


def read_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read conversations back from their sequences: what ``format_conversations`` returned, in its order.

    Returns conv_id, turns (array of role and text), learned (the texts under the loss mask) and
    formatted_chars (characters of the whole conversation with its marks).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    result = "conv_id long, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars long"
    types = [pa.int64(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.list_(pa.string()), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(definition)
        current, sequence = None, []
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                rows = []
                for row in batch.slice(start, TOGETHER).to_pylist():
                    if row["sequence_id"] != current:
                        current, sequence = row["sequence_id"], []
                    own = [pieces[i] for i in row["tokens"]]
                    sequence += own
                    between = lambda spans: (b"".join(sequence[s["begin"] : s["end"]]) for s in spans)
                    text = b"".join([*between(row["sees"]), *own]).decode()
                    turns = [{"role": _lines(unescape(role)), "text": unescape(said)} for role, said in _TURN.findall(text)]
                    rows.append((row["conv_id"], turns, [unescape(x.decode()) for x in between(row["learn"])], len(text)))
                yield _batch(rows, types, result)

    return formatted.select("conv_id", "sequence_id", "tokens", "sees", "learn").mapInArrow(run, result)
