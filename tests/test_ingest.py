"""Ingest jobs: clean rows plus quarantined rows account for every distinct input row; re-runs replace output."""

import os
import tempfile

from pyspark.sql import functions as F

from civitally.plans import ingest
from civitally.sources.tables import read_distinct, read_table

from compare import rows_of


def test_press_ingest_splits_every_article(spark, data_root):
    odd = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    clean = ingest.press_ingest(spark, odd, out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    feed_ids = read_table(spark, odd, "press_feed").select("article_id").distinct().count()
    archive_rows = read_table(spark, odd, "press_archive").distinct().count()
    assert clean.count() + quarantine.count() == feed_ids + archive_rows
    assert clean.where(F.col("news_date").isNull()).count() == 0
    assert clean.where(F.col("headline") == "").count() == 0
    first = rows_of(clean.toPandas())
    again = ingest.press_ingest(spark, odd, out)
    assert rows_of(again.toPandas()) == first


def test_activity_and_event_ingest(spark, data_root):
    odd = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    typed = ingest.activity_ingest(spark, odd, os.path.join(out, "a"))
    quarantine = spark.read.parquet(os.path.join(out, "a", "quarantine"))
    assert typed.count() + quarantine.count() == read_distinct(spark, odd, "school_activity").count()
    assert typed.select("activity_id").distinct().count() == typed.count()
    verdicts = ingest.event_returns_validation(spark, odd, os.path.join(out, "e"))
    assert verdicts.count() == read_distinct(spark, odd, "event_returns").count()
    assert verdicts.where(F.col("accepted") != F.col("reason").isNull()).count() == 0


def test_a_refused_row_is_not_totalled_beside_an_accepted_one(spark):
    """Each row is judged by its own cells, also if another row has its number."""
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [("a", "Spark 2024", 2, "REACH", "People", "5"), ("a", "Spark 2024", 2, "REACH", None, "7")]
    spark.createDataFrame(rows, "workbook string, sheet string, row_num long, THEME string, METRIC string, PERIOD_1 string").write.parquet(
        os.path.join(folder, "grant_sheets.parquet"))
    ingest.grant_sheet_validation(spark, folder, os.path.join(folder, "out"))
    assert [r.total for r in spark.read.parquet(os.path.join(folder, "out", "metric_totals")).collect()] == [5]
