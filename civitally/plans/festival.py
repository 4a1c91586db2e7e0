"""Festival returns: events and tickets, volunteers, social media and the ward hex map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.dates import week_ending
from civitally.functions.numeric import sum0
from civitally.operators.joins import layout_join
from civitally.operators.timeseries import fill_periods, running_total
from civitally.sources.tables import read_distinct, read_table

# Hand-supplied figures published beside the computed ones.
TOTAL_EVENTS = 1069
CONFIRMED_VOLUNTEERS = 1008

PLATFORMS = ["twitter", "instagram", "facebook", "linkedin"]


# --------------------------------------------------------------------------- events

def event_headlines(returns: DataFrame, tickets: DataFrame, total_events: int = TOTAL_EVENTS) -> DataFrame:
    """One row: events (a given figure), in-person and online attendance, ticket orders and tickets.

    Ticket figures follow the published definition: orders count snapshot
    rows with tickets, and tickets add every snapshot although they are
    running totals (see ``ticket_weekly_series`` for the flow view).
    """
    spark = returns.sparkSession
    att = returns.agg(sum0("in_person").alias("ip"), sum0("online").alias("on"))
    tix = tickets.agg(F.count("tickets").alias("o"), sum0("tickets").alias("t"))
    return spark.range(1).select(
        F.lit(total_events).cast("long").alias("total_events"),
        att.select("ip").scalar().cast("long").alias("total_in_person_attendances"),
        att.select("on").scalar().cast("long").alias("total_online_attendances"),
        tix.select("o").scalar().cast("long").alias("total_ticket_orders"),
        tix.select("t").scalar().cast("long").alias("total_tickets_sold"),
    )


def run_event_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_headlines(read_distinct(spark, data_dir, "event_returns"), read_distinct(spark, data_dir, "ticket_sales"))


def event_returns_validation(returns: DataFrame, wards: DataFrame) -> DataFrame:
    """Each distinct return with ``accepted`` and the first failing reason."""
    codes = wards.select(F.col("ward_code").alias("_code")).distinct()
    j = returns.join(codes, returns["ward_code"] == codes["_code"], "left")
    reason = (
        F.when(F.col("ward_code").isNull(), "null_ward")
        .when(F.col("ward_code") == "UNKNOWN", "unknown_ward")
        .when(F.col("_code").isNull(), "unlisted_ward")
        .when(F.col("events").isNull() | F.col("in_person").isNull() | F.col("online").isNull(), "null_measure")
    )
    return j.select("return_id", "ward_code", "events", "in_person", "online",
                    reason.isNull().alias("accepted"), reason.alias("reason"))


def run_event_returns_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_returns_validation(read_distinct(spark, data_dir, "event_returns"), read_table(spark, data_dir, "wards"))


def layout_cells(layout: DataFrame) -> DataFrame:
    """One row per cell of every hex-map layout."""
    return layout.select("layout", F.inline("hexes"))


def ward_layout_cells(layout: DataFrame, wards: DataFrame) -> DataFrame:
    """One row per layout cell as stored, flagged when its code is an official ward code."""
    codes = wards.select(F.col("ward_code").alias("_code")).distinct()
    cells = layout_cells(layout)
    return cells.join(codes, cells["code"] == codes["_code"], "left").select(
        "layout", "code", "n", "label", "q", "r", "colour", F.col("_code").isNotNull().alias("in_wards"))


def run_ward_layout_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_layout_cells(read_table(spark, data_dir, "ward_layout"), read_table(spark, data_dir, "wards"))


def ward_hex_map(layout: DataFrame, returns: DataFrame) -> DataFrame:
    """In-person attendance per ward attached to every layout cell, with a three-letter label."""
    per_ward = returns.where(F.col("ward_code").isNotNull()).groupBy("ward_code").agg(
        F.sum("in_person").alias("value"))
    j = layout_join(layout_cells(layout), per_ward, key="code", fact_key="ward_code")
    return j.select("layout", "code", "n", "label", "q", "r", "colour",
                    F.substring("n", 1, 3).alias("short_label"), F.col("value").cast("long").alias("value"))


def run_ward_hex_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_hex_map(read_table(spark, data_dir, "ward_layout"), read_distinct(spark, data_dir, "event_returns"))


# --------------------------------------------------------------------------- tickets and volunteers

def ticket_weekly_series(tickets: DataFrame) -> DataFrame:
    """Weekly tickets and orders sold from running-total snapshots per box office.

    New sales are differences between consecutive snapshots of a box office
    (a null tickets value is skipped and the next snapshot compares with the
    last known value).  The window is per box office; weeks are then summed
    across box offices, gaps filled and accumulated.
    """
    w = Window.partitionBy("box_office").orderBy("event_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_t = F.last("tickets", ignorenulls=True).over(before)
    prev_o = F.last("orders", ignorenulls=True).over(before)
    flows = tickets.select(
        "event_date",
        (F.col("tickets") - F.coalesce(prev_t, F.lit(0))).alias("new_tickets"),
        (F.col("orders") - F.coalesce(prev_o, F.lit(0))).alias("new_orders"),
    )
    weekly = flows.groupBy(week_ending("event_date").alias("week_ending")).agg(
        sum0("new_tickets").alias("tickets"), sum0("new_orders").alias("orders"))
    filled = fill_periods(weekly, "week_ending", {"tickets": 0, "orders": 0})
    out = running_total(filled, "week_ending", {"cumulative_tickets": "tickets", "cumulative_orders": "orders"})
    return out.select("week_ending", *[F.col(c).cast("long").alias(c) for c in
                                       ["tickets", "orders", "cumulative_tickets", "cumulative_orders"]])


def run_ticket_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_weekly_series(read_distinct(spark, data_dir, "ticket_sales"))


def volunteer_headlines(shifts: DataFrame, confirmed_volunteers: int = CONFIRMED_VOLUNTEERS) -> DataFrame:
    """Three (title, value) rows: confirmed volunteers (given), shifts and hours completed."""
    one = shifts.agg(sum0("volunteer_shifts").alias("s"), sum0("volunteer_hours").alias("h"))
    rows = F.array(
        F.struct(F.lit("Total confirmed volunteers").alias("title"), F.lit(float(confirmed_volunteers)).alias("value")),
        F.struct(F.lit("Total volunteer shifts completed").alias("title"), F.col("s").cast("double").alias("value")),
        F.struct(F.lit("Total volunteer hours completed").alias("title"), F.col("h").cast("double").alias("value")),
    )
    return one.select(F.inline(rows))


def run_volunteer_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return volunteer_headlines(read_distinct(spark, data_dir, "volunteer_shifts"))


def volunteer_weekly_series(shifts: DataFrame) -> DataFrame:
    """Weekly shifts and hours across teams (weeks ending Friday), gaps filled, with running totals."""
    weekly = shifts.groupBy(week_ending("date").alias("week_ending")).agg(
        sum0("volunteer_shifts").alias("shifts"), F.coalesce(F.sum("volunteer_hours"), F.lit(0.0)).alias("hours"),
        sum0("volunteer_event_shifts").alias("event_shifts"),
        F.coalesce(F.sum("volunteer_event_hours"), F.lit(0.0)).alias("event_hours"))
    filled = fill_periods(weekly, "week_ending", {"shifts": 0, "hours": 0.0, "event_shifts": 0, "event_hours": 0.0})
    out = running_total(filled, "week_ending", {"cumulative_shifts": "shifts", "cumulative_hours": "hours"})
    return out.select("week_ending", F.col("shifts").cast("long"), F.col("hours").cast("double"),
                      F.col("event_shifts").cast("long"), F.col("event_hours").cast("double"),
                      F.col("cumulative_shifts").cast("long"), F.col("cumulative_hours").cast("double"))


def run_volunteer_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return volunteer_weekly_series(read_distinct(spark, data_dir, "volunteer_shifts"))


# --------------------------------------------------------------------------- social media

def social_channel_summary(social: DataFrame) -> DataFrame:
    """Four measures summed per platform: a row per measure, a column per platform, and a total.

    One aggregate of conditional sums (no pivot discovery job), then rows.
    """
    measures = [("Audience last", "audience_last"), ("Total engagements", "engagements_total"),
                ("Total audience gained", "audience_gained_total"), ("Total impressions", "impressions_total")]
    one = social.agg(*[
        F.coalesce(F.sum(F.when(F.col("platform") == p, F.col(m))), F.lit(0)).alias(f"{m}__{p}")
        for _, m in measures for p in PLATFORMS])
    rows = F.array(*[
        F.struct(F.lit(title).alias("title"), *[F.col(f"{m}__{p}").cast("long").alias(p) for p in PLATFORMS],
                 sum((F.col(f"{m}__{p}") for p in PLATFORMS), F.lit(0)).cast("long").alias("total"))
        for title, m in measures])
    return one.select(F.inline(rows))


def run_social_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return social_channel_summary(read_distinct(spark, data_dir, "social_weekly"))


def social_weekly_growth(social: DataFrame) -> DataFrame:
    """Per account and platform week: engagements with running total and audience change since the previous week present."""
    w = Window.partitionBy("account", "platform").orderBy("week_ending")
    cum = F.coalesce(F.sum("engagements_total").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    return social.select(
        "account", "platform", "week_ending", F.col("engagements_total").alias("engagements"),
        cum.cast("long").alias("cumulative_engagements"), "audience_last",
        (F.col("audience_last") - F.lag("audience_last").over(w)).alias("audience_change"))


def run_social_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return social_weekly_growth(read_distinct(spark, data_dir, "social_weekly"))


def latest_levels(social: DataFrame) -> DataFrame:
    """Per account and platform: latest week with a follower level, that level and weeks reported."""
    return social.groupBy("account", "platform").agg(
        F.max_by("audience_last", F.when(F.col("audience_last").isNotNull(), F.col("week_ending"))).alias("audience_last"),
        F.max(F.when(F.col("audience_last").isNotNull(), F.col("week_ending"))).alias("latest_week"),
        F.count_distinct("week_ending").alias("weeks_reported"))


def social_latest_levels(social: DataFrame) -> DataFrame:
    """Per platform: sum of each account's latest follower level, beside the sum over every week."""
    latest = latest_levels(social).groupBy("platform").agg(
        F.count("audience_last").alias("accounts"), sum0("audience_last").alias("audience_last_latest"))
    summed = social.groupBy("platform").agg(sum0("audience_last").alias("audience_last_summed"))
    return latest.join(summed, "platform").select(
        "platform", "accounts", F.col("audience_last_latest").cast("long"), F.col("audience_last_summed").cast("long"))


def run_social_latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return social_latest_levels(read_distinct(spark, data_dir, "social_weekly"))


def social_ingest(social: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid weekly rows with a week index per account and platform, and the quarantined rows."""
    valid = F.col("platform").isin(*PLATFORMS) & (F.dayofweek("week_ending") == 1)
    good = social.where(valid)
    w = Window.partitionBy("account", "platform")
    out = good.withColumn(
        "week_index", (F.datediff("week_ending", F.min("week_ending").over(w)) / 7).cast("int"))
    cols = ["account", "platform", "week_ending", "week_index", "audience_last", "engagements_total",
            "audience_gained_total", "impressions_total"]
    return out.select(*cols), social.where(~valid | valid.isNull())


def run_social_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return social_ingest(read_distinct(spark, data_dir, "social_weekly"))[0]
