"""Volunteer recruitment: how many people have reached each stage, by ward and by week."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.dates import week_ending
from civitally.operators.timeseries import fill_periods, running_total
from civitally.session import checkpoint_root, job_folder
from civitally.sources.published import PublishedTables
from civitally.sources.tables import read_table

STAGES = ["created", "applied", "offered", "confirmed", "rejected"]


def volunteers_by_stage(log: DataFrame) -> DataFrame:
    """One row per volunteer: when each stage was first reached, and the latest known ward (``UNKNOWN`` without any)."""
    located = F.when(F.col("ward_code").isNotNull(), F.col("changed_at"))
    return log.groupBy("volunteer_id").agg(
        F.coalesce(F.max_by("ward_code", located), F.lit("UNKNOWN")).alias("ward_code"),
        *[F.min(F.when(F.col("status") == s, F.col("changed_at"))).alias(s) for s in STAGES])


def recruitment_by_ward(volunteers: DataFrame) -> DataFrame:
    """Volunteers of each ward who ever reached each stage."""
    return volunteers.groupBy("ward_code").agg(*[F.count(s).alias(s) for s in STAGES])


def recruitment_by_week(volunteers: DataFrame, log: DataFrame) -> DataFrame:
    """Volunteers who had reached each stage by the end of each week (Saturday to Friday) that the log spans."""
    ends = log.agg(F.min("changed_at").alias("low"), F.max("changed_at").alias("high")).select(
        F.explode(F.array("low", "high")).alias("at"), F.lit(None).cast("string").alias("stage"))
    reached = volunteers.select(F.inline(F.array(*[F.struct(F.col(s).alias("at"), F.lit(s).alias("stage")) for s in STAGES])))
    weekly = reached.unionByName(ends).where("at is not null").groupBy(week_ending("at").alias("week_ending")).agg(
        *[F.count_if(F.col("stage") == s).alias(f"new_{s}") for s in STAGES])
    filled = fill_periods(weekly, "week_ending", {f"new_{s}": 0 for s in STAGES})
    return running_total(filled, "week_ending", {s: f"new_{s}" for s in STAGES}).select("week_ending", *STAGES)


def volunteer_recruitment_publish(log: DataFrame, output_dir: str) -> DataFrame:
    """Publish both tables as one CSV folder each, and return their rows: ``output, label`` and a count per stage."""
    checkpoint_root(log.sparkSession)
    volunteers = volunteers_by_stage(log).checkpoint()
    tables = {"by_ward": recruitment_by_ward(volunteers).withColumnRenamed("ward_code", "label"),
              "by_week": recruitment_by_week(volunteers, log).withColumn("label", F.date_format("week_ending", "yyyy-MM-dd"))}
    rows = None
    for name, table in tables.items():
        table = table.select("label", *[F.col(s).cast("long").alias(s) for s in STAGES]).checkpoint()
        PublishedTables(os.path.join(output_dir, name)).publish(table.coalesce(1))
        own = table.select(F.lit(name).alias("output"), "*")
        rows = own if rows is None else rows.unionByName(own)
    return rows


def run_volunteer_recruitment_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return volunteer_recruitment_publish(read_table(spark, data_dir, "volunteer_log"), job_folder(spark, "volunteer-recruitment"))
