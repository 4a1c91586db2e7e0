"""Press coverage reports over the current feed and the older archive.

An *article* is, for the feed, the latest version of each article id (later
deliveries are corrections); for the archive, each distinct row.  Both feeds
are kept even where ids overlap.  Reports use the reporting window on the
publication date unless they say otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.dates import month_label, month_start
from civitally.functions.formatting import compact_label
from civitally.functions.numeric import nan_to_null, sum0
from civitally.functions.text import headline_key, trim_ws
from civitally.operators.aggregate import reconcile
from civitally.operators.graph import connected_components
from civitally.operators.overlap import overlapping
from civitally.operators.reshape import kept_tags, split_tags, tag_counts
from civitally.session import checkpoint_root
from civitally.sources.schemas import PRESS_FEED
from civitally.sources.tables import read_distinct, read_table

# Reporting window on news_date, both ends inclusive.
WINDOW_START = "2021-01-01 00:00:00"
WINDOW_END = "2024-01-31 00:00:00"

# Exact whole-value repairs of the medium column (typos and synonyms).
MEDIUM_REPAIRS = {
    "Newspaper": "Print",
    "Magazine": "Print",
    "Broadcat": "Broadcast",
    "Pdf": "Online",
    "Online ": "Online",
    "Onine": "Online",
    "Newletter": "Newsletter",
}

# Region tags, in the column order of the month-by-region table.
REGIONS = ["International", "Local", "National", "Regional", "Unknown"]

# Hand-supplied headline figure (editorial articles are counted outside the feeds).
EDITORIAL_ARTICLES = 2172

FEED_COLUMNS = [f.name for f in PRESS_FEED.fields]


def _version(feed: DataFrame, pick) -> DataFrame:
    """One row per article id: the version chosen by ``pick`` (F.max / F.min) on ingested_at.

    A single grouped aggregate with map-side partial aggregation; the struct
    orders by ingested_at first, and rows equal there are exact copies.  Only
    the columns ``feed`` carries are kept, so callers that select a few
    columns first read only those from the scan.
    """
    cols = feed.columns
    others = [c for c in cols if c not in ("article_id", "ingested_at")]
    chosen = feed.groupBy("article_id").agg(pick(F.struct("ingested_at", *others)).alias("_v"))
    return chosen.select("article_id", *[F.col(f"_v.{c}").alias(c) for c in ["ingested_at", *others]]).select(*cols)


def latest_versions(feed: DataFrame) -> DataFrame:
    """Each article id's row with the greatest ingested_at (corrections replace earlier versions)."""
    return _version(feed, F.max)


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Each article id's row with the smallest ingested_at (its first delivery)."""
    return _version(feed, F.min)


def articles(feed: DataFrame, archive: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Articles of both feeds with a ``source`` column ('feed' / 'archive').

    With ``columns``, only those columns (plus article_id) are kept: the feed
    is pruned before its per-id aggregate, so the scan reads just them; the
    archive is de-duplicated on whole rows first, since a repeat is a repeat
    of every column.
    """
    if columns is not None:
        feed = feed.select("article_id", "ingested_at", *[c for c in columns if c in feed.columns])
    current = latest_versions(feed).withColumn("source", F.lit("feed"))
    older = archive.dropDuplicates()
    if columns is not None:
        older = older.select("article_id", *[c for c in columns if c in archive.columns])
    older = older.withColumn("source", F.lit("archive"))
    out = current.unionByName(older, allowMissingColumns=True)
    return out if columns is None else out.select("article_id", "source", *columns)


def read_articles(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return articles(read_table(spark, data_dir, "press_feed"), read_table(spark, data_dir, "press_archive"), columns)


def in_window(df: DataFrame, col: str = "news_date") -> DataFrame:
    """Rows inside the reporting window (null dates drop)."""
    return df.where(F.col(col).between(F.lit(WINDOW_START).cast("timestamp_ntz"),
                                       F.lit(WINDOW_END).cast("timestamp_ntz")))


def repair_medium(df: DataFrame) -> DataFrame:
    return df.replace(MEDIUM_REPAIRS, subset=["medium"])


def region_tags(df: DataFrame) -> DataFrame:
    """Add ``regions``: the kept region tags of each article (null tag text counts as 'Unknown')."""
    return df.withColumn("regions", kept_tags(split_tags("custom_tags"), REGIONS))


# --------------------------------------------------------------------------- medium counts

def media_by_medium(arts: DataFrame) -> DataFrame:
    """Articles with a headline per repaired medium inside the window."""
    kept = repair_medium(in_window(arts)).where(F.col("medium").isNotNull())
    return kept.groupBy("medium").agg(F.count("news_headline").alias("count"))


def run_media_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_by_medium(read_articles(spark, data_dir, ["news_date", "medium", "news_headline"]))


def sorted_media_counts(counts: DataFrame) -> DataFrame:
    """Medium counts ranked largest first, ties by medium; one row per medium, so the window is tiny."""
    w = Window.orderBy(F.desc("count"), F.asc("medium"))
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "medium", "count").orderBy("position")


def run_sorted_media_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_media_counts(run_media_by_medium(spark, data_dir))


def press_monthly_by_medium(arts: DataFrame) -> DataFrame:
    """Articles and articles with a headline per calendar month and repaired medium; empty months left out."""
    kept = repair_medium(in_window(arts)).where(F.col("medium").isNotNull())
    return kept.groupBy(month_start("news_date").alias("month"), "medium").agg(
        F.count(F.lit(1)).alias("articles"), F.count("news_headline").alias("headlines"))


def run_press_monthly_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_monthly_by_medium(read_articles(spark, data_dir, ["news_date", "medium", "news_headline"]))


# --------------------------------------------------------------------------- region tags

def media_monthly_regions(arts: DataFrame) -> DataFrame:
    """Month-by-region tag counts with a reconciled Total.

    Tags are counted per article inside arrays, so no row is exploded; each
    month's Total is checked against its kept-tag count and the job fails on
    a difference.
    """
    tagged = region_tags(in_window(arts))
    counts = tag_counts(F.col("regions"), REGIONS)
    monthly = tagged.groupBy(month_label("news_date").alias("month")).agg(
        *[F.sum(expr).cast("long").alias(r) for r, expr in counts.items()],
        F.sum(F.size("regions")).cast("long").alias("_kept"),
    )
    total = sum((F.col(r) for r in REGIONS), F.lit(0))
    out = monthly.where(F.col("_kept") > 0).withColumn("Total", reconcile(F.col("_kept"), total, "region tag total"))
    return out.select("month", *REGIONS, "Total")


def run_media_monthly_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_monthly_regions(read_articles(spark, data_dir, ["news_date", "custom_tags"]))


def press_tag_explode(arts: DataFrame) -> DataFrame:
    """One row per kept region tag of each article in the window."""
    tagged = region_tags(in_window(arts))
    return tagged.select("article_id", "source", month_label("news_date").alias("month"),
                         F.explode("regions").alias("region"))


def run_press_tag_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_tag_explode(read_articles(spark, data_dir, ["news_date", "custom_tags"]))


def region_total_reconcile(arts: DataFrame) -> DataFrame:
    """Expected (exploded tag rows) against actual (sum of monthly Totals); fails when they differ."""
    spark = arts.sparkSession
    expected = press_tag_explode(arts).agg(F.count(F.lit(1))).scalar()
    actual = media_monthly_regions(arts).agg(sum0("Total")).scalar()
    ok = expected == actual
    return spark.range(1).select(
        expected.alias("expected"), actual.cast("long").alias("actual"),
        F.when(ok, ok).otherwise(F.raise_error(F.lit("region tag totals do not reconcile"))).alias("ok"))


def run_region_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_total_reconcile(read_articles(spark, data_dir, ["news_date", "custom_tags"]))


def media_headlines(arts: DataFrame, editorial_articles: int = EDITORIAL_ARTICLES) -> DataFrame:
    """Twelve headline figures as (title, value) rows.

    Article measures are aggregated before any tag is split, then combined
    with the region totals; both are one-row aggregates.
    """
    kept = region_tags(in_window(arts)).select(
        "news_headline", nan_to_null("uv").alias("uv"), nan_to_null("audience_reach").alias("reach"), "regions")
    counts = tag_counts(F.col("regions"), REGIONS)
    one = kept.agg(
        F.count("news_headline").alias("media"),
        F.max("uv").cast("long").alias("uv_max"),
        F.max("reach").cast("long").alias("reach_max"),
        F.coalesce(F.sum("reach"), F.lit(0.0)).cast("long").alias("reach_sum"),
        F.coalesce(F.sum("uv"), F.lit(0.0)).cast("long").alias("uv_sum"),
        *[F.coalesce(F.sum(expr), F.lit(0)).cast("long").alias(f"r_{r}") for r, expr in counts.items()],
    )
    rows = [
        ("Total media", F.col("media")),
        ("UV Max", F.col("uv_max")),
        ("Reach", F.col("reach_max")),
        ("Total media - Local", F.col("r_Local")),
        ("Total media - Regional", F.col("r_Regional")),
        ("Total media - National", F.col("r_National")),
        ("Total media - International", F.col("r_International")),
        ("Total media - Unknown", F.col("r_Unknown")),
        ("Total audience reach", F.col("reach_sum")),
        ("Total unique views", F.col("uv_sum")),
        ("Total estimated circulation", F.col("reach_sum") + F.col("uv_sum")),
        ("Total editorial articles", F.lit(editorial_articles).cast("long")),
    ]
    pairs = F.array(*[F.struct(F.lit(t).alias("title"), v.cast("long").alias("value")) for t, v in rows])
    return one.select(F.inline(pairs))


def run_media_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_headlines(read_articles(spark, data_dir, ["news_date", "news_headline", "uv", "audience_reach", "custom_tags"]))


# --------------------------------------------------------------------------- unions and overlap

def press_union_sources(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Every row of both feeds inside the window, columns matched by name; nothing removed."""
    union = in_window(feed).withColumn("source", F.lit("feed")).unionByName(
        in_window(archive).withColumn("source", F.lit("archive")), allowMissingColumns=True)
    return union.select("source", "article_id", "news_date", "ingested_at", "outlet", "medium", "news_headline",
                        "custom_tags", "uv", "audience_reach", "source_note")


def run_press_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_union_sources(read_table(spark, data_dir, "press_feed"), read_table(spark, data_dir, "press_archive"))


def feed_archive_overlap(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Articles on both feeds, one row per archive row, with per-field agreement flags (null equals null)."""
    f = latest_versions(feed).alias("f")
    a = archive.dropDuplicates().alias("a")
    j = f.join(a, F.col("f.article_id") == F.col("a.article_id"), "inner")

    def same(c):
        return F.col(f"f.{c}").eqNullSafe(F.col(f"a.{c}"))

    return j.select(
        F.col("f.article_id").alias("article_id"), F.col("a.news_date").alias("archive_news_date"),
        same("news_date").alias("same_date"), same("outlet").alias("same_outlet"),
        same("medium").alias("same_medium"), same("news_headline").alias("same_headline"),
        same("custom_tags").alias("same_tags"), same("audience_reach").alias("same_reach"))


def run_feed_archive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_archive_overlap(read_table(spark, data_dir, "press_feed"), read_table(spark, data_dir, "press_archive"))


# --------------------------------------------------------------------------- outlets

def outlet_monthly_running(arts: DataFrame) -> DataFrame:
    """Articles per outlet and month with the outlet's running total (window over monthly rows only)."""
    monthly = arts.where(F.col("news_date").isNotNull()).groupBy(
        "outlet", month_start("news_date").alias("month")).agg(F.count(F.lit(1)).alias("articles"))
    w = Window.partitionBy("outlet").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_articles", F.sum("articles").over(w))


def run_outlet_monthly_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_monthly_running(read_articles(spark, data_dir, ["news_date", "outlet"]))


def outlet_rank_by_reach(arts: DataFrame, top: int = 10) -> DataFrame:
    """Top outlets per month by total reach (ties by outlet), ranked from 1."""
    reach = arts.where(F.col("news_date").isNotNull()).groupBy(
        month_label("news_date").alias("month"), "outlet").agg(
        F.coalesce(F.sum(nan_to_null("audience_reach")), F.lit(0.0)).alias("reach"))
    w = Window.partitionBy("month").orderBy(F.desc("reach"), F.asc("outlet"))
    ranked = reach.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("month", "rank", "outlet", "reach")


def run_outlet_rank_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_rank_by_reach(read_articles(spark, data_dir, ["news_date", "outlet", "audience_reach"]))


def compact_number_labels(arts: DataFrame) -> DataFrame:
    """Each outlet's total reach with a compact label (1.5k, 2.5M)."""
    reach = arts.groupBy("outlet").agg(
        F.coalesce(F.sum(nan_to_null("audience_reach")), F.lit(0.0)).cast("long").alias("reach"))
    return reach.withColumn("label", compact_label("reach"))


def run_compact_number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_number_labels(read_articles(spark, data_dir, ["outlet", "audience_reach"]))


def press_top_outlets(feed: DataFrame, top: int = 20) -> DataFrame:
    """Heaviest outlets by row count.

    Counting is a grouped aggregate with map-side combining, so the hot
    outlet never concentrates raw rows in one task; only the per-outlet counts
    are shuffled, and the top of that small table is kept.
    """
    counts = feed.groupBy("outlet").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("outlet")).limit(top)


def run_press_top_outlets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_top_outlets(read_table(spark, data_dir, "press_feed"))


def press_duplicate_headlines(arts: DataFrame) -> DataFrame:
    """Headline keys (trimmed, collapsed, lower-cased) carried by two or more distinct articles."""
    keyed = arts.withColumn("headline_key", headline_key("news_headline")).where(F.col("headline_key").isNotNull())
    out = keyed.groupBy("headline_key").agg(
        F.count_distinct("article_id").alias("articles"), F.count_distinct("outlet").alias("outlets"),
        F.min("news_date").alias("first_date"))
    return out.where(F.col("articles") >= 2)


def run_press_duplicate_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_duplicate_headlines(read_articles(spark, data_dir, ["news_headline", "outlet", "news_date"]))


def press_distinct_headlines_approx(arts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct headline keys per month (mergeable HLL sketches, exact for small months)."""
    keyed = arts.where(F.col("news_date").isNotNull()).withColumn("k", headline_key("news_headline"))
    return keyed.groupBy(month_label("news_date").alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_k)), F.lit(0)).alias("distinct_headlines"))


def run_press_distinct_headlines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_distinct_headlines_approx(read_articles(spark, data_dir, ["news_date", "news_headline"]))


def press_reach_quantiles_approx(arts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of reach per repaired medium.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with rank error at most n / accuracy.
    """
    kept = repair_medium(in_window(arts)).where(F.col("medium").isNotNull()).withColumn(
        "reach", nan_to_null("audience_reach")).where(F.col("reach").isNotNull())
    q = F.percentile_approx("reach", [0.5, 0.9], accuracy)
    return kept.groupBy("medium").agg(F.count("reach").alias("n"), q.alias("_q")).select(
        "medium", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def run_press_reach_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_reach_quantiles_approx(read_articles(spark, data_dir, ["news_date", "medium", "audience_reach"]))


# --------------------------------------------------------------------------- arrival and bursts

def press_late_arrivals(feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per publication month: articles, those arriving more than ``late_days`` after publication, longest delay."""
    first = first_arrivals(feed).where(F.col("news_date").isNotNull())
    delay_us = F.timestamp_diff("MICROSECOND", F.col("news_date"), F.col("ingested_at"))
    return first.withColumn("_d", delay_us).groupBy(month_label("news_date").alias("month")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("_d") > late_days * 86_400_000_000).alias("late"),
        (F.max("_d") / 86_400_000_000.0).alias("max_delay_days"))


def run_press_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return press_late_arrivals(read_table(spark, data_dir, "press_feed"))


def outlet_bursts(df: DataFrame, gap_hours: int = 2, ts: str = "news_date") -> DataFrame:
    """Maximal runs of articles per outlet with gaps of at most ``gap_hours`` (inclusive).

    Runs are first found inside (outlet, day) slices, so a hot outlet's rows
    are spread over many tasks; the per-slice runs (far fewer rows) are then
    stitched across day boundaries by a second, small window pass.
    """
    gap_us = gap_hours * 3_600_000_000
    sliced = df.select("outlet", F.col(ts).alias("t")).where(F.col("t").isNotNull()).withColumn(
        "_day", F.to_date("t"))
    w = Window.partitionBy("outlet", "_day").orderBy("t")
    prev = F.lag("t").over(w)
    new_run = F.when(prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col("t")) > gap_us), 1).otherwise(0)
    numbered = sliced.withColumn("_new", new_run).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = numbered.groupBy("outlet", "_day", "_run").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("articles"))
    w2 = Window.partitionBy("outlet").orderBy("start")
    prev_end = F.lag("end").over(w2)
    stitched = runs.withColumn(
        "_new", F.when(prev_end.isNull() | (F.timestamp_diff("MICROSECOND", prev_end, F.col("start")) > gap_us), 1)
        .otherwise(0)).withColumn("_burst", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("outlet", "_burst").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("articles").cast("long").alias("articles")
    ).drop("_burst")


def run_press_outlet_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_bursts(first_arrivals(read_table(spark, data_dir, "press_feed")))


# --------------------------------------------------------------------------- clean article table

def clean_articles(feed: DataFrame, archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed article table and the quarantined rows (null news_date).

    Returns (clean, quarantine).  Medium repaired then trimmed, headline trimmed
    (empty to null), tags split and trimmed with empty pieces removed.
    """
    arts = articles(feed, archive)
    quarantine = arts.where(F.col("news_date").isNull())
    kept = repair_medium(arts.where(F.col("news_date").isNotNull()))
    tags = F.filter(F.transform(F.split("custom_tags", ";"), lambda x: F.trim(x)), lambda x: x != "")
    clean = kept.select(
        "article_id", "source", "news_date", "ingested_at", "outlet",
        F.trim("medium").alias("medium"), trim_ws("news_headline").alias("headline"),
        tags.alias("tags"), nan_to_null("uv").alias("uv"), nan_to_null("audience_reach").alias("audience_reach"))
    return clean, quarantine


def run_press_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = clean_articles(read_table(spark, data_dir, "press_feed"), read_table(spark, data_dir, "press_archive"))
    return clean


# --------------------------------------------------------------------------- near copies

def _readings(texts: DataFrame, text: str, share: float) -> DataFrame:
    """A row for the text itself and for the text without any one word of at most ``share`` of its length, as digests.

    Each reading is made in a row of its own, from words that are split once per text.
    """
    words = texts.withColumn("_words", F.split(text, " "))
    left_out = words.select("*", F.explode(F.sequence(F.lit(0), F.size("_words"))).alias("_i")).where(
        (F.col("_i") == 0) | (F.length(F.get("_words", F.col("_i") - 1)) <= F.length(text) * share))
    rest = F.concat(F.slice("_words", F.lit(1), F.col("_i") - 1), F.slice("_words", F.col("_i") + 1, F.size("_words")))
    return left_out.select("id", F.md5(F.when(F.col("_i") == 0, F.col(text)).otherwise(F.array_join(rest, " "))).alias("reading"))


def near_duplicate_clusters(arts: DataFrame, share: float = 0.1) -> DataFrame:
    """Clusters of articles whose headlines are near copies, closed transitively and named by their smallest headline.

    Two headlines are near copies if they read the same, case and spacing
    aside, once at most one word is left out of each: a word added, dropped,
    misspelt or replaced.  The word may hold at most ``share`` of its headline,
    so short headlines that differ in their subject stay apart.

    All headlines that share a reading are near copies of each other, so each
    is linked to the smallest one alone: no pairs are compared and none is missed.
    """
    checkpoint_root(arts.sparkSession)
    keyed = arts.withColumn("headline_key", headline_key("news_headline")).where(F.col("headline_key").isNotNull()).select(
        "article_id", "source", "outlet", "news_date", "headline_key", F.md5("headline_key").alias("id")).checkpoint()
    readings = _readings(keyed.select("id", "headline_key").distinct(), "headline_key", share).checkpoint()
    shared = readings.groupBy("reading").agg(F.min("id").alias("dst"), F.max("id").alias("_max")).where("dst < _max")
    links = readings.join(shared, "reading").where("id <> dst").select(F.col("id").alias("src"), "dst").distinct().checkpoint()
    components = connected_components(links.select(F.col("src").alias("id")), links)
    grouped = keyed.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    clusters = grouped.groupBy("component").agg(
        F.min("headline_key").alias("cluster"), F.count(F.lit(1)).alias("cluster_articles"),
        F.count_distinct("outlet").alias("cluster_outlets"))
    return grouped.join(clusters, "component").select(
        "article_id", "source", "outlet", "news_date", "headline_key", "cluster", "cluster_articles", "cluster_outlets")


def run_press_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_clusters(read_articles(spark, data_dir, ["news_headline", "outlet", "news_date"]))


# --------------------------------------------------------------------------- pickup of press releases

def headline_words(headline: str) -> Column:
    """The distinct runs of letters and digits in a headline, in lower case."""
    return F.array_distinct(F.array_remove(F.split(F.lower(headline), r"[^\p{L}\p{N}]+"), ""))


def _word_sets(headlines: DataFrame, text: str) -> DataFrame:
    return headlines.select(F.xxhash64(text).alias("id"), F.transform(headline_words(text), lambda w: F.xxhash64(w)).alias("members"))


def release_pickup(releases: DataFrame, arts: DataFrame) -> DataFrame:
    """Per press release, the coverage that copied its headline: articles, outlets, first date and audience reach.

    An article picks a release up if three fifths of all words in the two
    headlines are in both, and it isn't dated before the release.  Only headlines
    with several of their rarer words in common are compared.
    """
    issued = releases.select(F.col("article_id").alias("release_id"), F.col("news_date").alias("issued"), "news_headline")
    covered = arts.select("outlet", "news_date", nan_to_null("audience_reach").alias("reach"), F.col("news_headline").alias("copy")).where(
        "copy is not null and news_date is not null")
    met = overlapping(_word_sets(issued.where("news_headline is not null"), "news_headline").distinct(), _word_sets(covered, "copy"))
    worded = issued.withColumns({"few_id": F.xxhash64("news_headline"), "words": headline_words("news_headline")})
    pairs = worded.join(met, "few_id").join(covered.withColumn("many_id", F.xxhash64("copy")), "many_id").where("news_date >= issued")
    copied = headline_words("copy")
    picked = pairs.where(5 * F.size(F.array_intersect("words", copied)) >= 3 * F.size(F.array_union("words", copied))).groupBy("release_id").agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("outlet").alias("outlets"), F.min("news_date").alias("first_date"),
        F.sum("reach").alias("audience_reach"))
    return issued.select("release_id").join(picked, "release_id", "left").fillna(0, ["articles", "outlets", "audience_reach"])


def run_press_release_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["news_date", "outlet", "news_headline", "audience_reach"]
    wire = read_distinct(spark, data_dir, "press_wire")
    others = wire.where("kind <> 'release'").select(*columns).unionByName(read_articles(spark, data_dir, columns).select(*columns))
    return release_pickup(wire.where("kind = 'release'"), others)
