"""Prefix filtering: sets that overlap enough must share one of their rarest members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rarest_members(sets: DataFrame, members: str, n: str) -> DataFrame:
    """A row for each of the ``n`` (SQL) rarest members of every distinct set, as ``piece`` beside the other columns.

    Members are ordered by the number of sets that hold them.  If two sets lack at
    most ``n - 1`` of each other's members, their rows have a piece in common.

    A few thousand rows can meet in millions of pairs, so the rows are spread over
    a stated number of tasks: Spark would merge them into one by their size.
    """
    others = [c for c in sets.columns if c != members]
    # Outer, since Spark would otherwise look for empty sets beforehand, and make every row's members again for that.
    single = sets.select(*others, F.explode_outer(members).alias("piece")).where(F.col("piece").isNotNull())
    often = single.groupBy("piece").agg(F.count(F.lit(1)).alias("_n"))
    ordered = single.join(often, "piece").groupBy(*others).agg(F.array_sort(F.collect_list(F.struct("_n", "piece"))).alias("_all"))
    rarest = ordered.select(*others, F.explode(F.expr(f"slice(_all, 1, {n}).piece")).alias("piece"))
    return rarest.repartition(4 * sets.sparkSession.sparkContext.defaultParallelism, "piece")
