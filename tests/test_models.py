"""Learned fills: held-out accuracy beats always guessing the most common value, and every gap gets a value."""

from pyspark.sql import functions as F

from civitally.plans import models, press


def test_medium_imputer_beats_majority(spark, sf001):
    arts = press.read_articles(spark, sf001)
    out = models.medium_imputer(arts)
    known = press.repair_medium(arts).withColumn("medium", F.trim("medium")).where(F.col("medium").isNotNull())
    majority = known.groupBy("medium").count().agg(F.max("count")).first()[0] / known.count()
    row = out.agg(F.count("*"), F.count("predicted_medium"), F.first("holdout_accuracy")).first()
    assert row[0] == arts.where(F.col("medium").isNull()).count() and row[1] == row[0]
    assert row[2] > majority


def test_region_tagger_fills_every_untagged_article(spark, sf001):
    arts = press.read_articles(spark, sf001)
    out = models.region_tagger(arts)
    assert out.where(F.col("predicted_region").isNull()).count() == 0
    assert set(r[0] for r in out.select("predicted_region").distinct().collect()) <= set(models.PREDICTED_REGIONS)
    tagged = arts.where(F.exists(F.transform(F.split("custom_tags", ";"), lambda x: F.trim(x)),
                                 lambda x: x.isin(*models.PREDICTED_REGIONS)))
    assert out.count() + tagged.count() == arts.count()


def test_region_tagger_learns_every_region_of_an_article(spark):
    tags = ["Local; National"] * 100 + ["National"] * 40 + [None]
    rows = [(i, "feed", "Gazette", None, t, "Town hall opens", 10.0, 10.0) for i, t in enumerate(tags)]
    arts = spark.createDataFrame(rows, "article_id long, source string, outlet string, news_date timestamp_ntz, custom_tags string, "
                                       "news_headline string, audience_reach double, uv double")
    out = models.region_tagger(arts).collect()
    assert [(r.article_id, r.predicted_region, r.holdout_accuracy) for r in out] == [(140, "National", 1.0)]
