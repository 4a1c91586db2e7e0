"""Reshaping: pivots with explicit values, melts, explodes and tag lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt_metrics(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
                 name_col: str = "title", value_col: str = "value",
                 titles: Mapping[str, str] | None = None) -> DataFrame:
    """Wide to long: one ``(title, value)`` row per measure column."""
    values = list(values or [c for c in df.columns if c not in ids])
    titles = titles or {}
    renamed = df.select(*ids, *[F.col(c).alias(titles.get(c, c)) for c in values])
    return renamed.unpivot(list(ids), [titles.get(c, c) for c in values], name_col, value_col)


def crosstab_counts(df: DataFrame, row: str, column: str, values: Sequence[str], total: str = "Total") -> DataFrame:
    """Count matrix with zero fill and a row total."""
    out = df.groupBy(row).agg(*[F.count_if(F.col(column) == v).alias(v) for v in values])
    return out.withColumn(total, sum((F.col(v) for v in values), F.lit(0)))


def explode_list(df: DataFrame, col: str, out: str, position: str | None = None) -> DataFrame:
    """One row per element, other columns repeated; an empty or null list leaves one null row."""
    if position:
        return df.select("*", F.posexplode_outer(col).alias(position, out)).withColumn(
            position, (F.col(position) + 1).cast("int"))
    return df.select("*", F.explode_outer(col).alias(out))


def split_tags(c: Column | str, sep: str = ";", default: str | None = "Unknown") -> Column:
    """Tag text to an array of space-trimmed pieces; null text gives the single default tag."""
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.transform(F.split(c, sep), lambda x: F.trim(x))
    if default is None:
        return pieces
    return F.when(c.isNull(), F.array(F.lit(default))).otherwise(pieces)


def kept_tags(tags: Column, allowed: Sequence[str]) -> Column:
    """Only the allowed tags, compared exactly; repeats are kept."""
    return F.filter(tags, lambda x: x.isin(*allowed))


def tag_counts(tags: Column, allowed: Sequence[str]) -> dict[str, Column]:
    """Per allowed tag, how many times it occurs in the array (without exploding rows)."""
    def count_of(tag: str) -> Column:
        return F.size(F.filter(tags, lambda x: x == F.lit(tag)))

    return {t: count_of(t) for t in allowed}


def transpose_metrics(df: DataFrame, title: str = "title", value: str = "value") -> DataFrame:
    """(title, value) rows to one row with a column per title, columns sorted by title.

    The titles are read first (a small distinct list), then one conditional
    aggregate builds the row.
    """
    titles = sorted(r[0] for r in df.select(title).where(F.col(title).isNotNull()).distinct().collect())
    return df.agg(*[F.first(F.when(F.col(title) == t, F.col(value)), ignorenulls=True).alias(t) for t in titles])
