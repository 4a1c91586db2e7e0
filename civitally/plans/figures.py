"""Dashboard figures worked out from a table of formulas and from figures supplied by hand.

A formula row names a source of one figure: a theme and metric of the grant
returns, or another figure.  Rows of a term are alternatives, terms add up, and
``divisor`` terms divide what the ``part`` terms add up to.  ``supplied`` rows hold
figures per workbook and unit that take the place of computed ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from civitally.plans.grants import PROGRAMMES, STRANDS, metric_totals, strand_of
from civitally.session import checkpoint_root, job_folder
from civitally.sources.published import PublishedTables
from civitally.sources.tables import read_table

UNITS = [*PROGRAMMES, *STRANDS]


@dataclass
class Formulas:
    """Figures by name with their formula rows, in an order in which each can be worked out."""

    rows: dict[str, list[Row]]
    levels: list[list[str]]  # a figure uses figures of earlier levels only
    circular: list[str]


def ordered_formulas(figures: DataFrame) -> Formulas:
    """Read the formulas; they are a configuration of some hundred rows, however many figures are supplied."""
    rows = {r.figure: [] for r in figures.select("figure").distinct().collect()}
    for row in figures.where("role <> 'supplied'").orderBy("figure", "term", "choice").collect():
        rows[row.figure].append(row)
    levels, waiting = [], sorted(rows)
    while ready := [f for f in waiting if not any(r.uses in waiting for r in rows[f])]:
        levels.append(ready)
        waiting = [f for f in waiting if f not in ready]
    return Formulas(rows, levels, waiting)


def _sum(terms: list[Column]) -> Column:
    """Sum without nulls; null if nothing else is there."""
    return F.when(F.coalesce(*terms).isNotNull(), sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(0.0))) if terms else F.lit(None).cast("double")


def dashboard_figures(totals: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per workbook, unit and figure: ``workbook, unit, figure, computed, value, circular``.

    Units are the programmes and the strands.  ``value`` is the supplied figure, or
    else the computed one.  Figures whose formulas lead into a circle are flagged,
    and null even if supplied.  All sums that formulas name are taken in one
    aggregate over the row totals of the returns.
    """
    formulas = ordered_formulas(figures)
    names = sorted(formulas.rows)
    number = {name: i for i, name in enumerate(names)}
    leaves = list(dict.fromkeys((r.theme, r.metric) for own in formulas.rows.values() for r in own if r.uses is None and r.theme is not None))
    holds = lambda theme, metric: (F.col("theme") == theme) & (F.lit(True) if metric is None else F.col("metric") == metric)
    units = F.explode(F.array_compact(F.array(F.when(F.col("programme").isin(*PROGRAMMES), F.col("programme")), strand_of(F.col("programme")))))
    named = totals.where(F.col("theme").isin(*{theme for theme, _ in leaves}))
    sums = named.select("workbook", units.alias("unit"), "theme", "metric", "total").groupBy("workbook", "unit").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(F.when(holds(*leaf), F.col("total"))).alias(f"leaf_{i}") for i, leaf in enumerate(leaves)])

    by_hand = figures.where("role = 'supplied'")
    supplied = by_hand.where("value is not null").groupBy("workbook", "unit").agg(
        F.map_from_entries(F.collect_list(F.struct("figure", "value"))).alias("_supplied"))
    workbooks = totals.select("workbook").unionByName(by_hand.select("workbook")).distinct()
    wide = workbooks.select("workbook", F.explode(F.array(*map(F.lit, UNITS))).alias("unit")).join(
        sums, ["workbook", "unit"], "left").join(supplied, ["workbook", "unit"], "left")

    def worth(row: Row) -> Column:
        if row.uses is not None:
            return F.col(f"value_{number[row.uses]}") if row.uses in number else F.lit(None).cast("double")
        return F.lit(None).cast("double") if row.theme is None else F.col(f"leaf_{leaves.index((row.theme, row.metric))}")

    def computed(name: str) -> Column:
        terms: dict[str, dict[int, list[Column]]] = {"part": {}, "divisor": {}}
        for row in formulas.rows[name]:
            terms[row.role].setdefault(row.term, []).append(worth(row))
        part, divisor = ([F.coalesce(*choices) for choices in terms[role].values()] for role in ("part", "divisor"))
        return F.try_divide(_sum(part), _sum(divisor)) if divisor else _sum(part)

    for level in formulas.levels:
        wide = wide.withColumns({f"computed_{number[f]}": computed(f) for f in level})
        wide = wide.withColumns({f"value_{number[f]}": F.coalesce(F.try_element_at("_supplied", F.lit(f)), F.col(f"computed_{number[f]}")) for f in level})
    nothing = F.lit(None).cast("double")
    cells = [F.struct(
        F.lit(f).alias("figure"), (nothing if f in formulas.circular else F.col(f"computed_{number[f]}")).alias("computed"),
        (nothing if f in formulas.circular else F.col(f"value_{number[f]}")).alias("value"), F.lit(f in formulas.circular).alias("circular")) for f in names]
    return wide.select("workbook", "unit", F.inline(F.array(*cells)))


def dashboard_figures_publish(totals: DataFrame, figures: DataFrame, output_dir: str) -> DataFrame:
    """Publish all figures as a wide table (a column per figure, by name) and the names of circular ones; return them as rows."""
    checkpoint_root(totals.sparkSession)
    found = dashboard_figures(totals, figures).checkpoint()
    names = sorted(r.figure for r in found.select("figure").distinct().collect())
    wide = found.groupBy("workbook", "unit").agg(*[F.max(F.when(F.col("figure") == f, F.col("value"))).alias(f) for f in names])
    PublishedTables(os.path.join(output_dir, "figures")).publish(wide)
    PublishedTables(os.path.join(output_dir, "circular_figures")).publish(found.where("circular").select("figure").distinct())
    return found


def run_dashboard_figures_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_figures_publish(metric_totals(read_table(spark, data_dir, "grant_sheets")), read_table(spark, data_dir, "dashboard_figures"),
                                     job_folder(spark, "dashboard-figures"))
