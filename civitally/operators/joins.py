"""Joins: applied/funded pairing and map layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def pair_outer(
    df: DataFrame,
    keys: Sequence[str],
    stage_col: str,
    value_col: str,
    left: str = "APPLIED",
    right: str = "FUNDED",
    names: tuple[str, str] = ("applied", "funded"),
) -> DataFrame:
    """Pair two stages of a long table; a missing side counts as 0.

    Expressed as one grouped conditional aggregate, which is the full outer
    join of the two sides without a second shuffle.
    """
    return df.where(F.col(stage_col).isin(left, right)).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col(stage_col) == left, F.col(value_col))), F.lit(0.0)).alias(names[0]),
        F.coalesce(F.sum(F.when(F.col(stage_col) == right, F.col(value_col))), F.lit(0.0)).alias(names[1]),
    )


def pair_matched(
    df: DataFrame,
    keys: Sequence[str],
    stage_col: str,
    value_col: str,
    left: str = "APPLIED",
    right: str = "FUNDED",
    names: tuple[str, str] = ("applied", "funded"),
) -> DataFrame:
    """Pair two stages, keeping only keys present on both sides; values rounded half to even."""
    paired = df.where(F.col(stage_col).isin(left, right)).groupBy(*keys).agg(
        F.sum(F.when(F.col(stage_col) == left, F.col(value_col))).alias("_l"),
        F.sum(F.when(F.col(stage_col) == right, F.col(value_col))).alias("_r"),
        F.count_if(F.col(stage_col) == left).alias("_nl"),
        F.count_if(F.col(stage_col) == right).alias("_nr"),
    )
    return paired.where((F.col("_nl") > 0) & (F.col("_nr") > 0)).select(
        *keys,
        F.bround(F.coalesce("_l", F.lit(0.0)), 0).cast("long").alias(names[0]),
        F.bround(F.coalesce("_r", F.lit(0.0)), 0).cast("long").alias(names[1]),
    )


def layout_join(layout_cells: DataFrame, facts: DataFrame, key: str = "code", fact_key: str = "ward_code") -> DataFrame:
    """Attach a measure to map cells by area code; codes without a cell do not appear."""
    return layout_cells.join(facts.withColumnRenamed(fact_key, key), on=key, how="left")
