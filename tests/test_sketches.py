"""Approximate reports against exact answers computed with Spark on the same tables."""

from pyspark.sql import functions as F

from civitally.functions.dates import week_ending
from civitally.functions.text import headline_key
from civitally.plans import activity, press


def test_schools_engaged_approx(spark, sf001):
    got = {r["week_ending"]: r["schools"] for r in activity.run_schools_engaged_approx(spark, sf001).collect()}
    items = activity.run_school_list_explode(spark, sf001).where(F.col("school_name").isNotNull() & F.col("date").isNotNull())
    exact = {r[0]: r[1] for r in items.groupBy(week_ending("date")).agg(F.count_distinct("school_name")).collect()}
    assert set(got) == set(exact)
    for week, n in exact.items():
        assert got[week] == n if n < 100 else abs(got[week] - n) <= 0.05 * n


def test_distinct_headlines_approx(spark, sf001):
    got = {r["month"]: r["distinct_headlines"] for r in press.run_press_distinct_headlines_approx(spark, sf001).collect()}
    arts = press.read_articles(spark, sf001).where(F.col("news_date").isNotNull())
    exact = {r[0]: r[1] for r in arts.groupBy(F.date_format("news_date", "yyyy-MM")).agg(
        F.count_distinct(headline_key("news_headline"))).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert got[month] == n if n < 100 else abs(got[month] - n) <= 0.05 * n


def test_reach_quantiles_and_top_outlets(spark, sf001):
    arts = press.repair_medium(press.in_window(press.read_articles(spark, sf001))).where(F.col("medium").isNotNull())
    values = {}
    for r in arts.select("medium", "audience_reach").collect():
        v = r["audience_reach"]
        if v is not None and v == v:
            values.setdefault(r["medium"], []).append(v)
    for r in press.run_press_reach_quantiles_approx(spark, sf001).collect():
        vals = sorted(values[r["medium"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    feed = spark.read.parquet(f"{sf001}/press_feed.parquet")
    total = feed.count()
    exact = {r[0]: r[1] for r in feed.groupBy("outlet").count().collect()}
    listed = {r["outlet"]: r["est_count"] for r in press.run_press_top_outlets_approx(spark, sf001).collect()}
    assert 1 <= len(listed) <= 20
    assert all(o in listed for o, c in exact.items() if c >= 0.05 * total)
    assert all(abs(c - exact[o]) <= 0.005 * total for o, c in listed.items())
