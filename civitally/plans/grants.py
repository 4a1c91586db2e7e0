"""Grant-programme returns: sheet cleaning, period totals and the per-theme, ward, strand and diversity tables.

Input is one row per spreadsheet row of every workbook sheet (all cells as
text): ``workbook, sheet, row_num, THEME, METRIC, PERIOD_1..PERIOD_8, NOTES``.
Loops over sheets, themes and strands in a spreadsheet workflow become
grouping columns here, so each report is one plan over all workbooks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.formatting import number_label
from civitally.functions.numeric import is_plain_number, plain_number
from civitally.functions.text import diversity_slug, programme_key, rstrip_ws, sanitize_header, stage_labels, theme_slug
from civitally.operators.aggregate import row_total
from civitally.operators.fuzzy import best_labels_per_reference, rows_of_best_labels
from civitally.operators.joins import pair_matched, pair_outer
from civitally.session import checkpoint_root, job_folder
from civitally.sources.files import write_csv
from civitally.sources.schemas import PERIOD_COLUMNS
from civitally.sources.tables import read_table

# Funding strands and their programmes, in column order (first, second, third).
STRANDS = {
    "project": ["spark", "build_project", "kindle"],
    "revenue": ["build_revenue", "flourish", "keystone"],
}
PROGRAMMES = [p for ps in STRANDS.values() for p in ps]

# Themes whose metric is a free-text ward name.
WARD_THEMES = ["WARDS - APPLICANT BASED", "WARDS - FUNDED", "WARDS - RECEIVING ACTIVITY"]

# Demographic themes; each appears as '<theme> - APPLIED' and '<theme> - FUNDED'.
DEMOGRAPHICS = ["AGE", "DISABILITY", "SEX", "GENDER REGISTERED AT BIRTH", "ETHNIC ORIGIN",
                "SEXUAL ORIENTATION", "RELIGIOUS BELIEF", "CARER"]
STAGES = ["APPLIED", "FUNDED"]
DEMOGRAPHIC_THEMES = [f"{d} - {s}" for d in DEMOGRAPHICS for s in STAGES]

# Landing-page figures as sums of named metrics: (kpi, theme, metric).
LANDING_FORMULAS = [
    ("funding_awarded", "FUNDING", "Amount awarded to individuals (£)"),
    ("funding_awarded", "FUNDING", "Amount awarded to organisations (£)"),
    ("engagement", "REACH", "In-person audience"),
    ("engagement", "REACH", "Participants"),
    ("workforce", "CONTRIBUTION TO WORKFORCE", "Total"),
]
MONEY_KPIS = ["funding_awarded"]


def strand_of(programme: Column) -> Column:
    out = F.lit(None).cast("string")
    for strand, progs in reversed(list(STRANDS.items())):
        out = F.when(programme.isin(*progs), F.lit(strand)).otherwise(out)
    return out


def is_blank(df_cols=("THEME", "METRIC")) -> Column:
    return F.col(df_cols[0]).isNull() & F.col(df_cols[1]).isNull()


def cleaned_rows(sheets: DataFrame) -> DataFrame:
    """Non-blank rows with cleaned programme, theme and metric, period cells kept as text."""
    return sheets.where(~is_blank()).select(
        "workbook", "sheet", programme_key("sheet").alias("programme"), "row_num",
        stage_labels("THEME").alias("theme"), rstrip_ws("METRIC").alias("metric"), *PERIOD_COLUMNS)


def metric_totals(sheets: DataFrame) -> DataFrame:
    """One row per non-blank spreadsheet row with the total of its numeric period cells (no shuffle)."""
    rows = cleaned_rows(sheets)
    return rows.select("workbook", "programme", "row_num", "theme", "metric",
                       row_total([plain_number(c) for c in PERIOD_COLUMNS]).alias("total"))


def run_grant_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_totals(read_table(spark, data_dir, "grant_sheets"))


def workbook_returns(sheets: DataFrame) -> DataFrame:
    """Rows of the funding programmes' sheets with every period as a number, and their total."""
    periods = [plain_number(c).alias(c) for c in PERIOD_COLUMNS]
    rows = cleaned_rows(sheets).where(F.col("programme").isin(*PROGRAMMES))
    return rows.select("workbook", "programme", "row_num", "theme", "metric", *periods,
                       row_total([plain_number(c) for c in PERIOD_COLUMNS]).alias("total"))


def fund_of(workbook: str) -> Column:
    """The part of a workbook's name from 'fund' on, or the whole name."""
    name = F.regexp_extract(workbook, "(?s)fund.*", 0)
    return F.when(name != "", name).otherwise(F.col(workbook))


def _figures(totals: DataFrame, wards: DataFrame) -> DataFrame:
    """Figures by fund, programme, theme and label; ward figures are labelled by ward code, however the ward is spelt."""
    by_ward = ward_tables(totals, wards).select(
        "workbook", "programme", F.col("metric").alias("theme"), F.col("ward_code").alias("label"), F.col("value").cast("double"))
    others = totals.where(F.col("theme").isNotNull() & F.col("metric").isNotNull() & ~F.col("theme").isin(*WARD_THEMES)).select(
        "workbook", "programme", "theme", F.col("metric").alias("label"), F.col("total").alias("value"))
    return by_ward.unionByName(others).select(fund_of("workbook").alias("fund"), "programme", "theme", "label", "value")


def round_comparison(previous: DataFrame, current: DataFrame, wards: DataFrame) -> DataFrame:
    """Each fund's figures in two rounds of returns: the change, and what is new, gone or kept.

    Both rounds are row totals as ``metric_totals`` gives them.  A side without
    any row for a label is null, which a sum of 0 is not.  Both are made once, since
    ward and other figures come from the same rows.
    """
    checkpoint_root(wards.sparkSession)
    previous, current = previous.checkpoint(), current.select("workbook", "programme", "theme", "metric", "total").checkpoint()
    both = _figures(previous, wards).withColumn("_now", F.lit(False)).unionByName(
        _figures(current, wards).withColumn("_now", F.lit(True)))
    sums = both.groupBy("fund", "programme", "theme", "label").agg(
        F.sum(F.when(~F.col("_now"), F.col("value"))).alias("previous"), F.sum(F.when(F.col("_now"), F.col("value"))).alias("current"))
    status = F.when(F.col("previous").isNull(), "new").when(F.col("current").isNull(), "gone").otherwise("kept")
    return sums.withColumns({"change": F.col("current") - F.col("previous"), "status": status})


def with_strand(totals: DataFrame) -> DataFrame:
    return totals.withColumn("strand", strand_of(F.col("programme")))


def _written(report: DataFrame, job: str, keys: list[str]) -> DataFrame:
    """Write a report as CSV, one folder per value of ``keys``, and return its rows."""
    folder = job_folder(report.sparkSession, job)
    report = report.checkpoint()  # computed once, for the files and for the caller
    write_csv(report, folder, keys)
    return report


# --------------------------------------------------------------------------- keys and labels

def programme_keys(sheets: DataFrame) -> DataFrame:
    """Each raw sheet name with its programme key, strand and row count."""
    counts = sheets.groupBy("workbook", "sheet").agg(F.count(F.lit(1)).alias("rows"))
    prog = programme_key("sheet")
    return counts.select("workbook", "sheet", prog.alias("programme"), strand_of(prog).alias("strand"), "rows")


def run_programme_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return programme_keys(read_table(spark, data_dir, "grant_sheets"))


def stage_of(theme: Column) -> Column:
    return F.when(theme.contains("- APPLIED"), "APPLIED").when(theme.contains("- FUNDED"), "FUNDED")


def base_theme_of(theme: Column) -> Column:
    stage = stage_of(theme)
    return F.when(stage.isNull(), theme).otherwise(
        rstrip_ws(F.replace(theme, F.concat(F.lit("- "), stage), F.lit(""))))


def grant_label_cleaning(sheets: DataFrame) -> DataFrame:
    """Each distinct raw theme label with its normalised theme, base theme, stage, slug and kind."""
    raw = sheets.select(F.col("THEME").alias("raw_theme")).where(F.col("raw_theme").isNotNull()).distinct()
    theme = stage_labels("raw_theme")
    out = raw.select("raw_theme", theme.alias("theme")).withColumns({
        "stage": stage_of(F.col("theme")), "base_theme": base_theme_of(F.col("theme")),
        "slug": theme_slug("theme")})
    kind = (F.when(F.col("theme").isin(*WARD_THEMES), "ward")
            .when(F.col("stage").isNotNull() & F.col("base_theme").isin(*DEMOGRAPHICS), "demographic")
            .otherwise("plain"))
    return out.select("raw_theme", "theme", "base_theme", "stage", "slug", kind.alias("kind"))


def run_grant_label_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_label_cleaning(read_table(spark, data_dir, "grant_sheets"))


# --------------------------------------------------------------------------- audits

AUDITED_COLUMNS = ["THEME", "METRIC", *PERIOD_COLUMNS, "NOTES"]


def empty_column_report(sheets: DataFrame) -> DataFrame:
    """Non-null cells per sheet and column, flagging columns empty in that sheet (one aggregate)."""
    counts = sheets.groupBy("workbook", "sheet").agg(*[F.count(c).alias(c) for c in AUDITED_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in AUDITED_COLUMNS])
    return counts.select("workbook", "sheet", F.inline(rows)).withColumn("empty", F.col("non_null") == 0)


def run_empty_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_column_report(read_table(spark, data_dir, "grant_sheets"))


def numeric_coercion_audit(sheets: DataFrame) -> DataFrame:
    """Per sheet and period column: non-null cells, numeric cells, junk cells and the numeric sum."""
    aggs = []
    for i, c in enumerate(PERIOD_COLUMNS, start=1):
        aggs += [F.count(c).alias(f"c{i}"), F.count_if(is_plain_number(c)).alias(f"n{i}"),
                 F.coalesce(F.sum(plain_number(c)), F.lit(0.0)).alias(f"s{i}")]
    wide = sheets.groupBy("workbook", "sheet").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("period"), F.col(f"c{i}").alias("cells"),
                              F.col(f"n{i}").alias("numeric"), F.col(f"s{i}").alias("numeric_sum"))
                     for i in range(1, len(PERIOD_COLUMNS) + 1)])
    out = wide.select("workbook", "sheet", F.inline(rows))
    return out.select("workbook", "sheet", "period", "cells", "numeric",
                      (F.col("cells") - F.col("numeric")).alias("junk"), "numeric_sum")


def run_numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_coercion_audit(read_table(spark, data_dir, "grant_sheets"))


def judged_rows(sheets: DataFrame) -> DataFrame:
    """Every sheet row, its cells included, with its programme, first failing reason, junk cell count and acceptance."""
    prog = programme_key("sheet")
    junk = sum((F.when(F.col(c).isNotNull() & ~is_plain_number(c), 1).otherwise(0) for c in PERIOD_COLUMNS),
               F.lit(0))
    reason = (F.when(is_blank(), "blank").when(F.col("THEME").isNull(), "no_theme")
              .when(F.col("METRIC").isNull(), "no_metric").when(~prog.isin(*PROGRAMMES), "unknown_programme")
              .when(junk > 0, "junk_value"))
    out = sheets.select("*", prog.alias("programme"), reason.alias("reason"), junk.cast("int").alias("junk_cells"))
    return out.withColumn("accepted", F.col("reason").isNull() | (F.col("reason") == "junk_value"))


def grant_sheet_validation(sheets: DataFrame) -> DataFrame:
    """The verdict on every sheet row, without its cells."""
    return judged_rows(sheets).select("workbook", "sheet", "row_num", "programme", "reason", "junk_cells", "accepted")


def run_grant_sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_sheet_validation(read_table(spark, data_dir, "grant_sheets"))


def period_values(sheets: DataFrame) -> DataFrame:
    """Long table of period cells: one row per non-null cell of a non-blank row, with its number or null."""
    rows = cleaned_rows(sheets)
    cells = F.array(*[F.struct(F.lit(i).alias("period"), F.col(c).alias("raw"))
                      for i, c in enumerate(PERIOD_COLUMNS, start=1)])
    long = rows.select("workbook", "programme", "row_num", "theme", "metric", F.inline(cells))
    return long.where(F.col("raw").isNotNull()).withColumn("value", plain_number("raw"))


def run_grant_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_values(read_table(spark, data_dir, "grant_sheets"))


def programme_period_series(sheets: DataFrame) -> DataFrame:
    """Every period of every non-blank row with its number and the running total across periods.

    Running totals are computed inside each row's array of values, so there is
    no window and no shuffle.
    """
    rows = cleaned_rows(sheets)
    values = F.array(*[plain_number(c) for c in PERIOD_COLUMNS])
    series = F.transform(values, lambda v, i: F.struct(
        (i + 1).cast("int").alias("period"), v.alias("value"),
        F.aggregate(F.slice(values, 1, i + 1), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
        .alias("running_total")))
    return rows.select("workbook", "programme", "row_num", "theme", "metric", F.inline(series))


def run_programme_period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return programme_period_series(read_table(spark, data_dir, "grant_sheets"))


# --------------------------------------------------------------------------- theme tables

def plain_theme_rows(totals: DataFrame) -> DataFrame:
    excluded = WARD_THEMES + DEMOGRAPHIC_THEMES
    return totals.where(F.col("theme").isNotNull() & ~F.col("theme").isin(*excluded))


def theme_tables(totals: DataFrame) -> DataFrame:
    """Rounded mean value per metric of each plain theme, with the theme's row total (sum of rounded values)."""
    per_metric = plain_theme_rows(totals).groupBy("workbook", "programme", "theme", "metric").agg(
        F.bround(F.avg("total"), 0).cast("long").alias("value"))
    theme = Window.partitionBy("workbook", "programme", "theme")
    return per_metric.withColumn("row_total", F.sum("value").over(theme)).select(
        "workbook", "programme", "theme", theme_slug("theme").alias("theme_slug"),
        sanitize_header("metric").alias("metric"), "value", F.col("row_total").cast("long"))


def run_grant_theme_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(theme_tables(metric_totals(read_table(spark, data_dir, "grant_sheets"))), "theme-tables",
                    ["workbook", "programme", "theme_slug"])


def theme_catalog(totals: DataFrame) -> DataFrame:
    """Distinct cleaned themes per workbook and programme with row and distinct-metric counts."""
    return totals.where(F.col("theme").isNotNull()).groupBy("workbook", "programme", "theme").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("metric").alias("metrics"))


def run_theme_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return theme_catalog(metric_totals(read_table(spark, data_dir, "grant_sheets")))


def metric_pivot_wide(totals: DataFrame) -> DataFrame:
    """Wide theme tables: a column per metric (sanitised name) and ``row_total``.

    Metric names are found first (one small aggregate to the driver); names
    that collide with each other or with the table's own columns, once case is
    ignored, get a numbered suffix, and metrics whose sanitised names are equal
    are added up.
    """
    table = theme_tables(totals)
    metrics = [r[0] for r in table.select("metric").where(F.col("metric").isNotNull()).distinct()
               .orderBy("metric").collect()]
    seen = dict.fromkeys(["workbook", "programme", "theme", "theme_slug", "row_total"], 1)
    aliases = []
    for m in metrics:
        n = seen.get(m.lower(), 0) + 1
        seen[m.lower()] = n
        aliases.append(m if n == 1 else f"{m}__{n}")
    return table.groupBy("workbook", "programme", "theme", "theme_slug").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("value"))).alias(a) for m, a in zip(metrics, aliases)],
        F.max("row_total").alias("row_total"))


def run_metric_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_pivot_wide(metric_totals(read_table(spark, data_dir, "grant_sheets")))


# --------------------------------------------------------------------------- wards

def ward_rows(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("theme").isin(*WARD_THEMES))


def ward_label_matches(totals: DataFrame, wards: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Best free-text label per (workbook, programme, ward theme, ward) at or above the threshold."""
    return best_labels_per_reference(ward_rows(totals), ["workbook", "programme", "theme"], "metric",
                                     wards, "ward_code", "ward_name", threshold)


def ward_label_matching(totals: DataFrame, wards: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Every ward for every ward-theme group, with its best label and score (null below the threshold)."""
    groups = ward_rows(totals).select("workbook", "programme", "theme").distinct()
    codes = wards.agg(F.collect_list("ward_code")).scalar()
    grid = groups.select("*", F.explode(codes).alias("ward_code"))
    best = ward_label_matches(totals, wards, threshold).withColumnRenamed("metric", "best_label")
    return grid.join(best, ["workbook", "programme", "theme", "ward_code"], "left").select(
        "workbook", "programme", "theme", "ward_code", "best_label", "score")


def run_ward_label_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_label_matching(metric_totals(read_table(spark, data_dir, "grant_sheets")),
                               read_table(spark, data_dir, "wards"))


def ward_tables(totals: DataFrame, wards: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Each ward's rounded value per workbook, programme and ward theme (repeated labels repeat the ward).

    The few rows of ward themes are read several times, so they are cleaned once.
    """
    checkpoint_root(totals.sparkSession)
    rows = ward_rows(totals).select("workbook", "programme", "theme", "metric", "total").checkpoint()
    best = rows_of_best_labels(rows, ["workbook", "programme", "theme"], "metric", wards, "ward_code", "ward_name", threshold)
    return best.select(
        "workbook", "programme", "ward_code", F.col("theme").alias("metric"), F.col("metric").alias("ward_name"),
        F.bround("total", 0).cast("long").alias("value"))


def run_grant_ward_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ward_tables(metric_totals(read_table(spark, data_dir, "grant_sheets")), read_table(spark, data_dir, "wards"))
    return _written(tables.withColumn("theme_slug", theme_slug("metric")), "ward-tables",
                    ["workbook", "programme", "theme_slug"]).drop("theme_slug")


# --------------------------------------------------------------------------- strands

def strand_summary(totals: DataFrame) -> DataFrame:
    """Programme totals side by side per (workbook, strand, theme, metric), with the strand total.

    One conditional aggregate replaces a join per programme.
    """
    rows = with_strand(totals).where(F.col("strand").isNotNull() & F.col("theme").isNotNull()
                                     & F.col("metric").isNotNull())
    position = F.lit(None).cast("int")
    for progs in STRANDS.values():
        for i, p in enumerate(progs):
            position = F.when(F.col("programme") == p, F.lit(i)).otherwise(position)
    rows = rows.withColumn("_pos", position)
    names = ["first_total", "second_total", "third_total"]
    out = rows.groupBy("workbook", "strand", "theme", "metric").agg(
        *[F.coalesce(F.sum(F.when(F.col("_pos") == i, F.col("total"))), F.lit(0.0)).alias(n)
          for i, n in enumerate(names)])
    return out.withColumn("strand_total", F.col("first_total") + F.col("second_total") + F.col("third_total"))


def run_grant_strand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(strand_summary(metric_totals(read_table(spark, data_dir, "grant_sheets"))), "strand-summaries",
                    ["workbook", "strand"])


def staged_rows(totals: DataFrame) -> DataFrame:
    """Rows of staged themes with ``stage`` and ``base_theme``."""
    return totals.withColumn("stage", stage_of(F.col("theme"))).where(F.col("stage").isNotNull()).withColumn(
        "base_theme", base_theme_of(F.col("theme")))


def diversity_report(totals: DataFrame) -> DataFrame:
    """Applied against funded per strand, demographic theme and category; both sides non-zero."""
    rows = with_strand(staged_rows(totals)).where(
        F.col("strand").isNotNull() & F.col("theme").isin(*DEMOGRAPHIC_THEMES))
    pooled = rows.groupBy("workbook", "strand", F.col("base_theme").alias("theme"), "metric").agg(
        F.coalesce(F.sum(F.when(F.col("stage") == "APPLIED", F.col("total"))), F.lit(0.0)).cast("long").alias("applied"),
        F.coalesce(F.sum(F.when(F.col("stage") == "FUNDED", F.col("total"))), F.lit(0.0)).cast("long").alias("funded"))
    return pooled.where((F.col("applied") != 0) & (F.col("funded") != 0))


def run_grant_diversity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = diversity_report(metric_totals(read_table(spark, data_dir, "grant_sheets")))
    return _written(report.withColumn("theme_slug", diversity_slug("theme")), "diversity",
                    ["workbook", "strand", "theme_slug"]).drop("theme_slug")


def applied_funded_by_programme(totals: DataFrame) -> DataFrame:
    """Applied and funded totals per programme and staged theme; a missing side is 0."""
    rows = staged_rows(totals).withColumnRenamed("theme", "_t").withColumnRenamed("base_theme", "theme")
    return pair_outer(rows, ["workbook", "programme", "theme", "metric"], "stage", "total")


def run_applied_funded_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    return applied_funded_by_programme(metric_totals(read_table(spark, data_dir, "grant_sheets")))


def applied_funded_matched(totals: DataFrame) -> DataFrame:
    """As ``applied_funded_by_programme`` but only categories on both sides, rounded half to even."""
    rows = staged_rows(totals).withColumnRenamed("theme", "_t").withColumnRenamed("base_theme", "theme")
    return pair_matched(rows, ["workbook", "programme", "theme", "metric"], "stage", "total")


def run_applied_funded_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return applied_funded_matched(metric_totals(read_table(spark, data_dir, "grant_sheets")))


# --------------------------------------------------------------------------- landing figures

def landing_kpis(totals: DataFrame) -> DataFrame:
    """Funding awarded, audience engagement and workforce per workbook and strand, from named metrics.

    One conditional aggregate per workbook; a figure with no matching row is null.
    """
    rows = with_strand(totals)
    kpis = list(dict.fromkeys(k for k, _, _ in LANDING_FORMULAS))
    aggs, cells = [], []
    for s in STRANDS:
        for k in kpis:
            cond = F.lit(False)
            for kk, theme, metric in LANDING_FORMULAS:
                if kk == k:
                    cond = cond | ((F.col("theme") == theme) & (F.col("metric") == metric))
            name = f"{s}__{k}"
            aggs.append(F.sum(F.when((F.col("strand") == s) & cond, F.col("total"))).alias(name))
            cells.append(F.struct(F.lit(s).alias("strand"), F.lit(k).alias("kpi"), F.col(name).alias("value")))
    wide = rows.groupBy("workbook").agg(*aggs)
    return wide.select("workbook", F.inline(F.array(*cells)))


def run_landing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_kpis(metric_totals(read_table(spark, data_dir, "grant_sheets")))


def number_labels(kpis: DataFrame) -> DataFrame:
    """Landing figures printed with English thousands separators; money figures with a pound sign."""
    money = F.col("kpi").isin(*MONEY_KPIS)
    label = F.when(money, number_label("value", prefix="£")).otherwise(number_label("value"))
    return kpis.withColumn("label", label)


def run_number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_labels(run_landing_kpis(spark, data_dir))
