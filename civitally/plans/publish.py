"""Publishing jobs: run a family of reports over an input folder and write each as CSV.

Each job takes an input folder, an output folder (and an as-of date where a
report needs one), publishes every output as a new version (see
``sources.published``), and returns a manifest DataFrame of what it wrote.  Re-running on the same input writes the
same files and returns the same manifest.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civitally.functions.formatting import animated_label
from civitally.functions.text import diversity_slug, theme_slug
from civitally.operators.reshape import transpose_metrics
from civitally.plans import activity, festival, grants, press
from civitally.session import checkpoint_root, job_folder
from civitally.sources import schemas
from civitally.sources.files import scan_csv, scan_keyed_layouts
from civitally.sources.published import PublishedTables
from civitally.sources.tables import distinct_rows, read_distinct, read_table
from civitally.sources.workbook import read_grant_workbooks
from civitally.streaming.changelog import ChangeLog


def _manifest(df: DataFrame, output: str, keys: dict) -> DataFrame:
    counts = df.groupBy(*keys.values()).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.lit(output).alias("output"), *[F.col(v).alias(k) for k, v in keys.items()], "rows")


# --------------------------------------------------------------------------- grant returns

def grant_returns_publish(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Theme tables, ward tables and strand summaries written per workbook, programme (or strand) and theme slug."""
    sheets = read_table(spark, input_dir, "grant_sheets")
    wards = read_table(spark, input_dir, "wards")

    checkpoint_root(spark)
    # Cells are cleaned once; each output is materialised once, then written and counted from the checkpoint.
    totals = grants.metric_totals(sheets).checkpoint()
    themes = grants.theme_tables(totals).checkpoint()
    ward_tab = grants.ward_tables(totals, wards).withColumn("theme_slug", theme_slug("metric")).checkpoint()
    strands = grants.strand_summary(totals).checkpoint()

    PublishedTables(os.path.join(output_dir, "theme_tables")).publish(themes, ["workbook", "programme", "theme_slug"])
    PublishedTables(os.path.join(output_dir, "ward_tables")).publish(ward_tab, ["workbook", "programme", "theme_slug"])
    PublishedTables(os.path.join(output_dir, "strand_summaries")).publish(strands, ["workbook", "strand"])

    m1 = _manifest(themes, "theme_table", {"workbook": "workbook", "programme": "programme", "theme_slug": "theme_slug"})
    m2 = _manifest(ward_tab, "ward_table", {"workbook": "workbook", "programme": "programme", "theme_slug": "theme_slug"})
    m3 = _manifest(strands, "strand_summary", {"workbook": "workbook", "programme": "strand"}).withColumn(
        "theme_slug", F.lit(None).cast("string")).select("output", "workbook", "programme", "theme_slug", "rows")
    return m1.unionByName(m2).unionByName(m3)


def run_grant_returns_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_returns_publish(spark, data_dir, job_folder(spark, "grant_returns_publish"))


def diversity_publish(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """One applied-versus-funded table per workbook, strand and demographic theme."""
    report = grants.diversity_report(grants.metric_totals(read_table(spark, input_dir, "grant_sheets")))
    checkpoint_root(spark)
    report = report.withColumn("theme_slug", diversity_slug("theme")).checkpoint()
    PublishedTables(os.path.join(output_dir, "diversity")).publish(report, ["workbook", "strand", "theme_slug"])
    return report.groupBy("workbook", "strand", "theme_slug").agg(F.count(F.lit(1)).alias("rows"))


def run_diversity_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return diversity_publish(spark, data_dir, job_folder(spark, "diversity_publish"))


def _published(report: DataFrame, output: str, unit: str, theme: str, label: str, measures: list[str]) -> DataFrame:
    """The figures of a report, one row each."""
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(output).alias("output"), "workbook", F.col(unit).alias("unit"), F.col(theme).alias("theme"),
                         F.col(label).alias("label"), F.inline(figures))


# Where each grant table is published, and its folders.
GRANT_GROUPS = {
    "theme_tables": ["workbook", "programme", "theme_slug"],
    "ward_tables": ["workbook", "programme", "theme_slug"],
    "strand_summaries": ["workbook", "strand"],
    "diversity": ["workbook", "strand", "theme_slug"],
}


def grant_tables(totals: DataFrame, wards: DataFrame) -> dict[str, DataFrame]:
    """Theme, ward and diversity tables and strand summaries of row totals."""
    return {
        "theme_tables": grants.theme_tables(totals),
        "ward_tables": grants.ward_tables(totals, wards).withColumn("theme_slug", theme_slug("metric")),
        "strand_summaries": grants.strand_summary(totals),
        "diversity": grants.diversity_report(totals).withColumn("theme_slug", diversity_slug("theme")),
    }


def grant_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the grant tables."""
    totals_of = ["first_total", "second_total", "third_total", "strand_total"]
    return (_published(tables["theme_tables"], "theme", "programme", "theme", "metric", ["value"])
            .unionByName(_published(tables["ward_tables"], "ward", "programme", "metric", "ward_code", ["value"]))
            .unionByName(_published(tables["strand_summaries"], "strand", "strand", "theme", "metric", totals_of))
            .unionByName(_published(tables["diversity"], "diversity", "strand", "theme", "metric", ["applied", "funded"])))


def _publish_grant_tables(tables: dict[str, DataFrame], output_dir: str, replaces: DataFrame | None = None) -> None:
    for name, df in tables.items():
        PublishedTables(os.path.join(output_dir, name)).publish(df, GRANT_GROUPS[name], replaces)


def grant_files_publish(spark: SparkSession, input_dir: str, wards: DataFrame, output_dir: str) -> DataFrame:
    """Publish every grant table from a folder of ``.xlsx`` returns; one row per published figure.

    Theme, ward and diversity tables and strand summaries are written as CSV,
    one folder per table.  Workbooks are decoded once, each table is computed once.
    """
    checkpoint_root(spark)
    totals = grants.workbook_returns(read_grant_workbooks(spark, input_dir)).select(
        "workbook", "programme", "row_num", "theme", "metric", "total").checkpoint()
    tables = {name: df.checkpoint() for name, df in grant_tables(totals, wards).items()}
    _publish_grant_tables(tables, output_dir)
    return grant_figures(tables)


def grant_corrections_publish(sheets: DataFrame, redeliveries: DataFrame, wards: DataFrame, output_dir: str) -> DataFrame:
    """Bring the grant tables up to date with corrected workbooks; one row per figure that changed.

    A workbook's highest delivery replaces it as a whole.  The first run publishes
    the tables of ``sheets``; then only the tables of workbooks with a delivery
    newer than any applied before are written, and those that it leaves empty are
    gone.  A delivery applied again, or an older one that arrives late, changes
    nothing.  ``previous`` and ``current`` are a figure's sums before and after all
    deliveries, null where it has none.
    """
    spark = sheets.sparkSession
    checkpoint_root(spark)
    newest = redeliveries.groupBy("workbook").agg(F.max("delivery").alias("delivery")).checkpoint()
    corrected = redeliveries.join(newest, ["workbook", "delivery"], "left_semi")
    replaced = sheets.join(newest, "workbook", "left_semi")
    applied = ChangeLog(os.path.join(output_dir, "applied_deliveries"), ["workbook"], order="delivery")
    if not applied.exists(spark):
        _publish_grant_tables(grant_tables(grants.metric_totals(sheets).checkpoint(), wards), output_dir)
    before = {name: df.checkpoint() for name, df in grant_tables(grants.metric_totals(replaced).checkpoint(), wards).items()}
    after = {name: df.checkpoint() for name, df in grant_tables(grants.metric_totals(corrected).checkpoint(), wards).items()}

    known = applied.read(spark, newest.schema).withColumnRenamed("delivery", "_applied")
    new = newest.join(known, "workbook", "left").where(F.col("_applied").isNull() | (F.col("delivery") > F.col("_applied"))).drop("_applied").checkpoint()
    if new.limit(1).count():
        _publish_grant_tables({name: df.join(new, "workbook", "left_semi") for name, df in after.items()}, output_dir, replaces=new)
    applied.append(new)

    both = grant_figures(before).withColumn("_now", F.lit(False)).unionByName(grant_figures(after).withColumn("_now", F.lit(True)))
    sums = both.groupBy("output", "workbook", "unit", "theme", "label", "measure").agg(
        F.sum(F.when(~F.col("_now"), F.col("value"))).alias("previous"), F.sum(F.when(F.col("_now"), F.col("value"))).alias("current"))
    same = F.coalesce(F.abs(F.col("current") - F.col("previous")) <= 1e-6, F.col("current").isNull() & F.col("previous").isNull())
    return sums.where(~same)


def run_grant_corrections_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_corrections_publish(*[read_table(spark, data_dir, t) for t in ("grant_sheets", "grant_redeliveries", "wards")],
                                     job_folder(spark, "grant-corrections"))


# --------------------------------------------------------------------------- ward maps

MAPPED_THEMES = ["WARDS - APPLICANT BASED", "WARDS - FUNDED"]
MAPPED_COVERAGE = ["total_engagements", "pupil_engagements", "percent_of_schools_in_ward_engaged"]


def ward_map_figures(ward_values: DataFrame, coverage: DataFrame) -> DataFrame:
    """Figures of every ward map: grants per workbook and programme, and school engagement over all of them."""
    keys = [F.col("metric").alias("map"), "workbook", "programme", "ward_code"]
    granted = ward_values.where(F.col("metric").isin(*MAPPED_THEMES)).groupBy(*keys).agg(F.sum("value").alias("value"))
    columns = F.array(*[F.struct(F.lit(c).alias("map"), F.col(c).cast("long").alias("value")) for c in MAPPED_COVERAGE])
    engaged = coverage.select("ward_code", F.inline(columns)).withColumns({"workbook": F.lit("all"), "programme": F.lit("all")})
    return granted.unionByName(engaged)


def ward_maps(layouts: DataFrame, figures: DataFrame) -> DataFrame:
    """Every map on every cell of every layout; a cell whose ward has no figure is null.

    A map's figures are one value per ward, so they travel as one row that is
    spread over the cells.
    """
    cells = layouts.agg(F.collect_list(F.struct("layout", "code", "n", "q", "r", "colour"))).scalar()
    maps = figures.groupBy("map", "workbook", "programme").agg(
        F.map_from_entries(F.collect_list(F.struct("ward_code", "value"))).alias("_by_ward"))
    spread = maps.withColumn("c", F.explode(cells))
    return spread.select("c.layout", "map", "workbook", "programme", "c.code", "c.n", F.substring("c.n", 1, 3).alias("label"),
                         "c.q", "c.r", "c.colour", F.try_element_at("_by_ward", F.col("c.code")).alias("value"))


def ward_map_publish(spark: SparkSession, layout_dir: str, input_dir: str, output_dir: str) -> DataFrame:
    """Lay grants and school engagement per ward out on the maps of ``layout_dir``, one CSV folder per map."""
    checkpoint_root(spark)
    wards = read_table(spark, input_dir, "wards")
    values = grants.ward_tables(grants.metric_totals(read_table(spark, input_dir, "grant_sheets")), wards)
    coverage = activity.ward_engagement_coverage(read_distinct(spark, input_dir, "school_activity"),
                                                 read_table(spark, input_dir, "schools"), wards)
    maps = ward_maps(scan_keyed_layouts(spark, layout_dir), ward_map_figures(values, coverage)).checkpoint()
    PublishedTables(output_dir).publish(maps, ["map", "workbook", "programme"])
    return maps


# --------------------------------------------------------------------------- festival

PRESS_COLUMNS = ["news_date", "medium", "news_headline", "custom_tags", "uv", "audience_reach"]
# Columns of the school headlines that are no figures.
NO_FIGURES = ["percentage_engaged", "earliest_date", "date_build"]


def festival_reports(read: Callable[[str], DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """Every festival report by output name; ``read`` gives an input table by name.

    Articles and activities feed several reports, so they are prepared once.
    Fails if the region tags of the articles do not reconcile with the monthly totals.
    """
    arts = press.articles(read("press_feed"), read("press_archive"), PRESS_COLUMNS).checkpoint()
    check = press.region_total_reconcile(arts).first()
    if not check["ok"]:
        raise ValueError(f"region tag totals do not reconcile: {check['expected']} != {check['actual']}")
    act = distinct_rows(read("school_activity")).checkpoint()
    schools, wards = read("schools"), read("wards")
    return {
        "event_headlines": festival.event_headlines(distinct_rows(read("event_returns")), distinct_rows(read("ticket_sales"))),
        "weekly_engagement": activity.weekly_engagement(act),
        "school_engagement_counts": activity.school_engagement_counts(act, schools),
        "ward_engagement_coverage": activity.ward_engagement_coverage(act, schools, wards),
        "school_headlines": activity.school_headlines(act, schools, wards, as_of),
        "volunteer_headlines": festival.volunteer_headlines(distinct_rows(read("volunteer_shifts"))),
        "media_by_medium": press.media_by_medium(arts),
        "media_monthly_regions": press.media_monthly_regions(arts),
        "media_headlines": press.media_headlines(arts),
        "social_channel_summary": festival.social_channel_summary(distinct_rows(read("social_weekly"))),
    }


def festival_publish(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Write every festival report to its own CSV folder; fail first if region tag totals do not reconcile."""
    checkpoint_root(spark)
    rows = []
    for name, df in festival_reports(lambda table: read_table(spark, input_dir, table), as_of or dt.date.today()).items():
        seen = Observation()
        PublishedTables(os.path.join(output_dir, name)).publish(df.observe(seen, F.count(F.lit(1)).alias("rows")))
        rows.append((name, seen.get["rows"]))
    return spark.createDataFrame(rows, "output string, rows bigint")


def run_festival_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return festival_publish(spark, data_dir, job_folder(spark, "festival_publish"))


def headline_figures(reports: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the headline reports with its dashboard label."""
    titled = {"volunteer_headlines": "value", "media_headlines": "value", "social_channel_summary": "total"}
    out = None
    for name in ("event_headlines", "school_headlines", *titled):
        df = reports[name]
        if name in titled:
            rows = df.select("title", F.col(titled[name]).cast("double").alias("value"))
        else:
            figures = [F.struct(F.lit(c).alias("title"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in NO_FIGURES]
            rows = df.select(F.inline(F.array(*figures)))
        rows = rows.select(F.lit(name).alias("report"), "title", "value", animated_label("value").alias("label"))
        out = rows if out is None else out.unionByName(rows)
    return out


def festival_files_publish(spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Write every festival report from a folder of CSV inputs, ``<table>.csv`` each; one row per headline figure."""
    checkpoint_root(spark)

    def read(table: str) -> DataFrame:
        return scan_csv(spark, os.path.join(input_dir, f"{table}.csv"), schemas.TABLES[table])

    reports = {name: df.checkpoint() for name, df in festival_reports(read, as_of or dt.date.today()).items()}
    for name, df in reports.items():
        PublishedTables(os.path.join(output_dir, name)).publish(df)
    return headline_figures(reports)


def headline_row(*figures: DataFrame) -> DataFrame:
    """Tables of (title, value) rows as one row with a column per title, as a headline banner reads them."""
    return transpose_metrics(reduce(DataFrame.unionByName, [f.select("title", F.col("value").cast("double")) for f in figures]))


def run_festival_headline_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return headline_row(festival.run_volunteer_headlines(spark, data_dir), press.run_media_headlines(spark, data_dir))
