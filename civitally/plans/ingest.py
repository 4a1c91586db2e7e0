"""Ingest jobs: read raw inputs with declared schemas, validate, write clean tables and quarantines.

Each job takes an input folder and an output folder, writes a clean table
(partitioned where readers filter by a column) and a quarantine table of the
rows it refused, and returns the clean (or validation) table as written.
Writes overwrite, so a re-run replaces the previous output.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.dates import month_label
from civitally.plans import activity, festival, grants, press
from civitally.session import job_folder
from civitally.sources.tables import read_distinct, read_table


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` as parquet and return what was written, with ``df``'s column order and types."""
    if partition_by:
        # Each task writes its partition values one after another (one open file at a time).
        df_sorted = df.sortWithinPartitions(*partition_by)
    else:
        df_sorted = df
    writer = df_sorted.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.option("basePath", path).parquet(path)
    read_types = {f.name: f.dataType.simpleString() for f in back.schema.fields}
    # Partition values come back with inferred types; cast those (and only those) to the written type.
    return back.select(*[F.col(f.name) if read_types[f.name] == f.dataType.simpleString()
                         else F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def grant_workbook_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Long table of period values, written per programme, with a per-column report of non-numeric cells."""
    sheets = read_table(spark, input_dir, "grant_sheets")
    write_table(grants.numeric_coercion_audit(sheets), os.path.join(output_dir, "non_numeric_cells"))
    return write_table(grants.period_values(sheets), os.path.join(output_dir, "period_values"), ["programme"])


def run_grant_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_workbook_ingest(spark, data_dir, job_folder(spark, "grant_workbook_ingest"))


def grant_sheet_validation(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Every sheet row with its verdict; refused rows go to a quarantine table with their reason."""
    sheets = read_table(spark, input_dir, "grant_sheets")
    verdicts = grants.grant_sheet_validation(sheets)
    write_table(verdicts.where(~F.col("accepted")), os.path.join(output_dir, "quarantine"))
    accepted = grants.judged_rows(sheets).where("accepted")
    write_table(grants.metric_totals(accepted), os.path.join(output_dir, "metric_totals"))
    return verdicts


def run_grant_sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return grant_sheet_validation(spark, data_dir, job_folder(spark, "grant_sheet_validation"))


def press_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean article table partitioned by publication month; undated rows quarantined."""
    clean, quarantine = press.clean_articles(read_table(spark, input_dir, "press_feed"),
                                             read_table(spark, input_dir, "press_archive"))
    write_table(quarantine, os.path.join(output_dir, "quarantine"))
    written = write_table(clean.withColumn("month", month_label("news_date")), os.path.join(output_dir, "articles"),
                          ["month"])
    return written.drop("month")


def run_press_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_ingest(spark, data_dir, job_folder(spark, "press_ingest"))


def activity_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Typed activity log; undated rows quarantined."""
    typed, quarantine = activity.activity_ingest(read_distinct(spark, input_dir, "school_activity"))
    write_table(quarantine, os.path.join(output_dir, "quarantine"))
    return write_table(typed, os.path.join(output_dir, "activities"))


def run_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ingest(spark, data_dir, job_folder(spark, "activity_ingest"))


def social_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validated weekly platform figures partitioned by platform; invalid rows quarantined."""
    valid, quarantine = festival.social_ingest(read_distinct(spark, input_dir, "social_weekly"))
    write_table(quarantine, os.path.join(output_dir, "quarantine"))
    return write_table(valid, os.path.join(output_dir, "weekly"), ["platform"])


def run_social_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return social_ingest(spark, data_dir, job_folder(spark, "social_ingest"))


def event_returns_validation(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Event returns split into accepted rows and a quarantine of rejected rows with their reason."""
    verdicts = festival.event_returns_validation(read_distinct(spark, input_dir, "event_returns"),
                                                 read_table(spark, input_dir, "wards"))
    accepted = write_table(verdicts.where("accepted"), os.path.join(output_dir, "accepted"))
    rejected = write_table(verdicts.where(~F.col("accepted")), os.path.join(output_dir, "quarantine"))
    return accepted.unionByName(rejected)


def run_event_returns_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_returns_validation(spark, data_dir, job_folder(spark, "event_returns_validation"))
