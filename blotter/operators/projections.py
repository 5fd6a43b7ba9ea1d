"""Projections to column names or SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project to column names or SQL expressions, in list order; an empty list returns ``df``."""
    return df.selectExpr(*columns) if columns else df
