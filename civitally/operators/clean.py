"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.numeric import plain_number


def non_null_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Non-null cells per column (per group), in one aggregate."""
    return df.groupBy(*by).agg(*[F.count(c).alias(c) for c in cols])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove columns that are null in every row (one aggregate; only counts reach the driver)."""
    counts = non_null_counts(df, df.columns).first().asDict()
    return df.select(*[c for c in df.columns if counts[c] > 0])


def drop_null_rows(df: DataFrame, how: str = "all", subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how=how, subset=list(subset) if subset else None)


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text to double; anything that is not a plain number becomes null."""
    return df.withColumns({c: plain_number(c) for c in cols})


def filter_all_nonzero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep a row only when every listed measure is non-zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != 0)
    return df.where(cond)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Exact whole-value repair of typos and synonyms; other values pass through."""
    return df.replace(dict(mapping), subset=[col])
