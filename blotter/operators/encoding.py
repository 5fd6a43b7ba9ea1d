"""Category dictionaries: integer codes 0..k-1 for the distinct values of a column.

Codes follow the ascending order of the values themselves (text by code
points, numbers numerically), so they are repeatable and new data can be
coded with the same dictionary.  Dictionaries are built with a distributed
numbering and joined back with a broadcast only when their measured size is
below a limit; larger dictionaries take an ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import flag_to_int
from blotter.operators.ranking import number_rows
from blotter.storage import materialize

# Dictionaries up to this many bytes are broadcast to the join; the size is
# measured on the materialised dictionary before deciding.
BROADCAST_BYTES = 32 << 20


def category_dictionary(df: DataFrame, column: str, code_name: str | None = None) -> DataFrame:
    """``(column, code)`` for the distinct non-null values, numbered 0.. in ascending order."""
    code_name = code_name or f"{column}_code"
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return number_rows(values, [F.col(column).asc()], name=code_name, start=0)


def category_dictionaries(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Dictionaries for several columns from one pass over ``df``.

    Each row is unpivoted into one entry per column (the value kept in its
    own typed field), the distinct non-null entries are gathered with a
    partial aggregation and materialised, and each column's dictionary is
    numbered from that small set.
    """
    cols = list(columns)
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("_name"), *[
            (F.col(other) if other == c else F.lit(None).cast(df.schema[other].dataType)).alias(other) for other in cols
        ])
        for c in cols
    ]))
    pairs = df.select(entries.alias("_e")).select("_e.*")
    present = F.lit(False)
    for c in cols:
        present = present | ((F.col("_name") == c) & F.col(c).isNotNull())
    values = materialize(pairs.filter(present).distinct())
    return {
        c: number_rows(values.filter(F.col("_name") == c).select(c), [F.col(c).asc()], name=f"{c}_code", start=0)
        for c in cols
    }


def join_dictionary(df: DataFrame, dictionary: DataFrame, column: str, max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Inner-join ``df`` to a dictionary on ``column``; rows with a null or unknown value drop out.

    The dictionary is broadcast only when it takes at most ``max_broadcast_bytes``:
    the text of its values, and 32 bytes a row for the rest.
    """
    measured = dictionary.agg(F.sum(F.octet_length(F.col(column).cast("string")) + 32)).first()[0]
    small = (measured or 0) <= max_broadcast_bytes
    return df.join(F.broadcast(dictionary) if small else dictionary, column, "inner")


def encode_category(df: DataFrame, column: str, dictionary: DataFrame | None = None,
                    code_name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Add ``<column>_code`` from a dictionary of the column's values.

    Returns ``(encoded, dictionary)``; pass the dictionary back in to code
    other data the same way.  Rows whose value is null (or not in a given
    dictionary) are dropped.
    """
    code_name = code_name or f"{column}_code"
    dictionary = dictionary if dictionary is not None else category_dictionary(df, column, code_name)
    return join_dictionary(df, dictionary, column), dictionary


def prepare_features(
    df: DataFrame,
    columns: Sequence[tuple[str, str]] = (
        ("primary_type", "primary_type_code"),
        ("district", "district_code"),
        ("location_description", "location_code"),
        ("description", "description_code"),
    ),
    flags: Sequence[tuple[str, str]] = (("domestic", "domestic_flag"), ("arrest", "arrest_flag")),
    dictionaries: dict[str, DataFrame] | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Encode category columns as integer codes and flags as 1/0.

    Returns the coded rows and the dictionaries used, keyed by column.
    """
    dictionaries = dict(dictionaries or {})
    missing = [c for c, _ in columns if c not in dictionaries]
    if missing:
        built = category_dictionaries(df, missing)
        codes = dict(columns)
        dictionaries.update({c: d.withColumnRenamed(f"{c}_code", codes[c]) for c, d in built.items()})
    out = df
    for column, code in columns:
        out, dictionaries[column] = encode_category(out, column, dictionaries[column], code)
    for column, flag in flags:
        out = out.withColumn(flag, flag_to_int(column))
    return out, dictionaries
