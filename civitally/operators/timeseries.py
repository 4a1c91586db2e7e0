"""Time series: week buckets with gap filling, running totals, month buckets and bursts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions.dates import week_ending


def resample_weekly(
    df: DataFrame,
    ts: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    end_day: str = "FRI",
    out: str = "week_ending",
) -> DataFrame:
    """Aggregate rows into weeks ending on ``end_day`` (labelled with that day).

    The aggregate runs partially on every task before the shuffle, so the
    shuffle carries at most one row per (task, series, week).
    """
    keyed = df.where(F.col(ts).isNotNull()).withColumn(out, week_ending(ts, end_day))
    return keyed.groupBy(*by, out).agg(*[expr.alias(name) for name, expr in measures.items()])


def fill_periods(
    df: DataFrame,
    period: str,
    fill: Mapping[str, object],
    by: Sequence[str] = (),
    step: str = "7 days",
) -> DataFrame:
    """Add the missing periods between each series' first and last period, with fill values.

    ``df`` has one row per series and period.  Each row is repeated for the
    empty periods up to the next row, so the input is read once and not joined.
    """
    gap = F.expr(f"interval {step}")
    last = F.lead(period).over(Window.partitionBy(*by).orderBy(period)) - gap
    rows = df.where(F.col(period).isNotNull()).withColumn("_last", F.coalesce(last, F.col(period)))
    spread = rows.withColumn("_period", F.explode(F.sequence(period, "_last", gap)))
    others = [F.when(F.col("_period") == F.col(period), F.col(c)).alias(c) for c in df.columns if c not in (*by, period)]
    return spread.select(*by, F.col("_period").alias(period), *others).fillna(dict(fill))


def running_total(
    df: DataFrame,
    order: str,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Cumulative sums from the first period (nulls add nothing).

    Callers aggregate first, so the window sees one row per series and period;
    with ``by`` the window is partitioned per series.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.coalesce(F.sum(src).over(w), F.lit(0)) for out, src in measures.items()})


def bursts(df: DataFrame, by: Sequence[str], ts: str, max_gap_seconds: int) -> DataFrame:
    """Maximal runs per series in which each row is at most ``max_gap_seconds`` after the previous one.

    A window over each series marks run starts and numbers them with a
    running count; one aggregate then gives start, end and size.
    """
    w = Window.partitionBy(*by).orderBy(ts)
    gap_us = F.timestamp_diff("MICROSECOND", F.lag(ts).over(w), F.col(ts))
    starts = df.withColumn("_new", F.when(gap_us.isNull() | (gap_us > max_gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_run").agg(
        F.min(ts).alias("start"), F.max(ts).alias("end"), F.count(F.lit(1)).alias("articles")
    ).drop("_run")
