"""Sorting and bag unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]], tie_break: Sequence[str] = ()) -> DataFrame:
    """Order by (column, 'asc' | 'desc') pairs with nulls last, then by tie-break columns ascending.

    A total order makes the output the same on every run, whatever the partitioning.
    """
    order = [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last() for c, d in keys]
    return df.orderBy(*order, *[F.col(c).asc_nulls_last() for c in tie_break])


def union_sources(frames: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Bag union by column name with a column naming each row's source; absent columns are null, nothing removed."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
