"""Flags, literal coercion, text canonicalisation and repeatable split hashing."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_int(c: str | Column) -> Column:
    """1 for true, 0 for false and for null (a plain cast would keep the null)."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def to_flag(c: str | Column) -> Column:
    """Boolean from the text ``true`` or ``false`` in any case, null from any other text."""
    text = F.lower(F.trim(_col(c)))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def coerce_value(df: DataFrame, column: str, value: Any) -> Column:
    """Literal for comparing ``column`` with ``value``.

    Callers often pass text for typed columns (``"2019"`` for an integer
    year, ``"true"`` for a flag).  Text is converted to the column's type
    with ``try_cast``, so text that does not convert becomes null and matches
    nothing instead of raising.  Flags are ``true`` or ``false`` in any case.  Other
    values stay as they are, so ``2015.5`` is compared as a number and never
    truncated to the column's integer type.
    """
    dtype = df.schema[column].dataType
    if isinstance(value, str) and not isinstance(dtype, T.StringType):
        if isinstance(dtype, T.BooleanType):
            return to_flag(F.lit(value))
        return F.lit(value).try_cast(dtype)
    return F.lit(value)


def canonical_text(c: str | Column) -> Column:
    """Trim, make every run of Unicode white space (non-breaking space too) one space, upper-case."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def to_int(c: str | Column) -> Column:
    """Integer from text, null when the text is not an integer."""
    return _col(c).try_cast(T.IntegerType())


def to_double(c: str | Column) -> Column:
    """Double from text, null when the text is not a number."""
    return _col(c).try_cast(T.DoubleType())


def split_bucket(key: str | Column, seed: int) -> Column:
    """Repeatable bucket 0..99 of a row key.

    The first eight hex digits of ``md5('<seed>:<key>')`` read as an
    unsigned integer, modulo 100.  Unlike ``randomSplit`` this does not
    depend on partitioning or row order, so a row always lands on the same
    side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)


def is_train(key: str | Column, seed: int = 100, train_pct: int = 70) -> Column:
    """True when the key's split bucket is below ``train_pct``."""
    return split_bucket(key, seed) < F.lit(train_pct)
