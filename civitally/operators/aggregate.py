"""Aggregations: row totals, headline figures, grouped counts, coverage and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_total(cols: Sequence[Column | str]) -> Column:
    """Sum across columns, skipping nulls; all-null gives 0."""
    out = F.lit(0.0)
    for c in cols:
        out = out + F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))
    return out


def coverage_pct(part, whole) -> Column:
    """Share of a population reached, as a truncated integer percentage; null for a zero population.

    Divides first and multiplies after in floating point (so 29 of 100 gives 28).
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return (F.try_divide(p.cast("double"), w.cast("double")) * 100.0).cast("long")


def reconcile(expected: Column, actual: Column, what: str) -> Column:
    """Pass ``actual`` through, failing the job when it differs from ``expected``."""
    return F.when(expected == actual, actual).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not reconcile: expected "), expected.cast("string"),
                               F.lit(", got "), actual.cast("string")))
    )


def override_metrics(df: DataFrame, overrides: Mapping[str, object]) -> DataFrame:
    """Publish hand-supplied figures instead of computed ones (or beside them when new)."""
    return df.withColumns({k: F.lit(v) for k, v in overrides.items()})


def derive_metrics(
    totals: DataFrame,
    formulas: Sequence[tuple[str, str, str]],
    group_keys: Sequence[str],
    kpi_col: str = "kpi",
    value_col: str = "total",
) -> DataFrame:
    """Named figures as sums of named metrics.

    ``formulas`` lists (kpi, theme, metric) triples; a metric may appear under
    several spellings.  A KPI with no matching metric in a group is null.  The
    matching is one conditional aggregate over the totals, so no join is needed.
    """
    kpis = list(dict.fromkeys(k for k, _, _ in formulas))
    conds = {}
    for kpi, theme, metric in formulas:
        c = (F.col("theme") == theme) & (F.col("metric") == metric)
        conds[kpi] = c if kpi not in conds else (conds[kpi] | c)
    wide = totals.groupBy(*group_keys).agg(
        *[F.sum(F.when(conds[k], F.col(value_col))).alias(f"_kpi_{i}") for i, k in enumerate(kpis)]
    )
    pairs = F.array(*[F.struct(F.lit(k).alias(kpi_col), F.col(f"_kpi_{i}").alias("value"))
                      for i, k in enumerate(kpis)])
    return wide.select(*group_keys, F.inline(pairs))


def unassigned_residual(total: DataFrame, assigned: DataFrame, measure: str) -> DataFrame:
    """Grand total minus what was attributed to areas, as one row; negative when rows credit several areas."""
    spark = total.sparkSession
    whole = total.agg(F.coalesce(F.sum(measure), F.lit(0)).alias("t")).select("t").scalar()
    parts = assigned.agg(F.coalesce(F.sum(measure), F.lit(0)).alias("a")).select("a").scalar()
    return spark.range(1).select(whole.alias("total"), parts.alias("assigned"), (whole - parts).alias("residual"))
