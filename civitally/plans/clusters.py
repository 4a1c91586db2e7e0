"""Spelling-variant clusters of school and ward names across the register, the activity log and grant sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.lists import list_items
from civitally.functions.text import rstrip_ws
from civitally.operators.fuzzy import similarity_clusters
from civitally.plans.grants import WARD_THEMES, cleaned_rows
from civitally.sources.tables import read_distinct, read_table

THRESHOLD = 90


def school_label_clusters(schools: DataFrame, activity: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Every school name of the register and the log, with its cluster (smallest label) and register flag."""
    register = schools.select(F.col("school_name").alias("label")).distinct()
    logged = activity.select(F.explode(list_items("schools")).alias("label"))
    nodes = register.unionByName(logged).distinct()
    clusters = similarity_clusters(nodes, "label", threshold)
    flagged = register.withColumn("in_register", F.lit(True))
    return clusters.join(flagged, "label", "left").select(
        "label", "cluster", F.coalesce("in_register", F.lit(False)).alias("in_register"))


def run_school_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return school_label_clusters(read_table(spark, data_dir, "schools"), read_distinct(spark, data_dir, "school_activity"))


def ward_label_clusters(wards: DataFrame, sheets: DataFrame, activity: DataFrame,
                        threshold: int = THRESHOLD) -> DataFrame:
    """Every spelling of a ward name with its cluster and, when the cluster holds exactly one official name, its code."""
    official = wards.select(F.col("ward_name").alias("label"), "ward_code")
    from_sheets = cleaned_rows(sheets).where(F.col("theme").isin(*WARD_THEMES)).select(
        rstrip_ws("metric").alias("label"))
    from_log = activity.select(F.explode(list_items("wards")).alias("label"))
    nodes = official.select("label").unionByName(from_sheets).unionByName(from_log).where(
        F.col("label").isNotNull()).distinct()
    clusters = similarity_clusters(nodes, "label", threshold)
    codes = clusters.join(official, "label").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("_n"), F.first("ward_code").alias("_code"))
    return clusters.join(codes, "cluster", "left").select(
        "label", "cluster", F.when(F.col("_n") == 1, F.col("_code")).alias("ward_code"))


def run_ward_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_label_clusters(read_table(spark, data_dir, "wards"), read_table(spark, data_dir, "grant_sheets"),
                               read_distinct(spark, data_dir, "school_activity"))
