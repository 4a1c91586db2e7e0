"""School activity reports: weekly engagement, per-school counts, ward coverage and headlines.

The activity log holds one row per activity with a date, a pupil count, a
claimed school count and two list-text columns naming the schools and wards
involved.  Repeated deliveries of an activity are exact copies and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions import dates
from civitally.functions.formatting import percent_label
from civitally.functions.lists import list_items, parse_list_text
from civitally.functions.numeric import nan_to_null, sum0
from civitally.operators.aggregate import coverage_pct
from civitally.operators.fuzzy import nearest_reference
from civitally.operators.reshape import explode_list
from civitally.operators.timeseries import fill_periods, resample_weekly, running_total
from civitally.session import checkpoint_root
from civitally.sources.tables import read_distinct, read_table

# Figures published by hand beside the computed ones (they come from returns
# that are not in the log).
UNIQUE_SCHOOLS = 228
TOTAL_SCHOOL_ENGAGEMENTS = 501


def clean_activity(activity: DataFrame) -> DataFrame:
    """Distinct activity rows with NaN pupil counts turned into null."""
    return activity.withColumn("pupil_count", nan_to_null("pupil_count"))


def typed_activity(activity: DataFrame) -> DataFrame:
    """Typed activity rows: NaN pupils to null, list text to arrays (None items kept as nulls), calendar day."""
    return activity.select(
        "activity_id", "date", F.to_date("date").alias("day"), nan_to_null("pupil_count").alias("pupil_count"),
        "school_count", parse_list_text("schools").alias("schools"), parse_list_text("wards").alias("wards"))


def activity_ingest(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with a date, quarantined rows without one)."""
    return typed_activity(activity.where(F.col("date").isNotNull())), activity.where(F.col("date").isNull())


def run_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ingest(read_distinct(spark, data_dir, "school_activity"))[0]


# --------------------------------------------------------------------------- weekly series

def weekly_engagement(activity: DataFrame) -> DataFrame:
    """Weekly pupil and school engagements (weeks ending Friday), empty weeks as 0, with running totals."""
    weekly = resample_weekly(
        clean_activity(activity), "date",
        {"_pupils": F.sum("pupil_count"), "school_engagements": sum0("school_count")},
    ).withColumn("pupil_engagements", F.coalesce(F.col("_pupils").cast("long"), F.lit(0))).drop("_pupils")
    filled = fill_periods(weekly, "week_ending", {"pupil_engagements": 0, "school_engagements": 0})
    out = running_total(filled, "week_ending", {
        "cumulative_pupil_engagements": "pupil_engagements",
        "cumulative_school_engagements": "school_engagements",
    })
    return out.select(
        "week_ending",
        F.col("pupil_engagements").cast("long").alias("pupil_engagements"),
        F.col("cumulative_pupil_engagements").cast("long").alias("cumulative_pupil_engagements"),
        F.col("school_engagements").cast("long").alias("school_engagements"),
        F.col("cumulative_school_engagements").cast("long").alias("cumulative_school_engagements"),
    )


def run_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_engagement(read_distinct(spark, data_dir, "school_activity"))


def date_labels(weekly: DataFrame) -> DataFrame:
    """Week labels in the dashboard's date styles."""
    w = F.col("week_ending")
    return weekly.select(
        w, dates.iso_label(w).alias("iso"), dates.long_label(w).alias("long"),
        dates.ordinal_label(w).alias("ordinal"), dates.month_year_label(w).alias("month_year"),
        dates.year_label(w).alias("year"),
    )


def run_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_labels(run_weekly_engagement(spark, data_dir))


def decimal_year_series(weekly: DataFrame) -> DataFrame:
    """Cumulative pupils against the week as a fractional year (a chart axis)."""
    return weekly.select("week_ending", dates.decimal_year("week_ending").alias("date_decimal"),
                         "cumulative_pupil_engagements")


def run_decimal_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return decimal_year_series(run_weekly_engagement(spark, data_dir))


# --------------------------------------------------------------------------- schools

def school_items(activity: DataFrame) -> DataFrame:
    """One row per school named in each activity (position 1-based); empty or missing lists give one null row."""
    parsed = clean_activity(activity).select(
        "activity_id", "date", "pupil_count", parse_list_text("schools").alias("_items"))
    return explode_list(parsed, "_items", "school_name", position="position").select(
        "activity_id", "date", "pupil_count", "position", "school_name")


def run_school_list_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return school_items(read_distinct(spark, data_dir, "school_activity"))


def school_engagement_counts(activity: DataFrame, schools: DataFrame) -> DataFrame:
    """Engagements per school name, with the register's ward (a name held by two schools gives two rows)."""
    names = activity.select(F.explode(list_items("schools")).alias("school_name"))
    counts = names.groupBy("school_name").agg(F.count(F.lit(1)).alias("count_of_engagements"))
    register = schools.select("school_name", "ward_name", "ward_code")
    return counts.join(register, on="school_name", how="left").select(
        "school_name", "count_of_engagements", "ward_name", "ward_code")


def run_school_engagement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return school_engagement_counts(read_distinct(spark, data_dir, "school_activity"),
                                    read_table(spark, data_dir, "schools"))


def school_first_engagement(activity: DataFrame) -> DataFrame:
    """First and last engagement date, engagements and distinct weeks active per named school."""
    items = school_items(activity).where(F.col("school_name").isNotNull() & F.col("date").isNotNull())
    return items.groupBy("school_name").agg(
        F.min(F.to_date("date")).alias("first_date"),
        F.max(F.to_date("date")).alias("last_date"),
        F.count(F.lit(1)).alias("engagements"),
        F.count_distinct(dates.week_ending("date")).alias("weeks_active"),
    )


def run_school_first_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return school_first_engagement(read_distinct(spark, data_dir, "school_activity"))


def schools_engaged_approx(activity: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct schools per week (HLL sketch; exact while a week holds few names).

    The sketch stays in its exact coupon mode for small counts and has about
    0.8% relative error at ``lg_k`` 14.  Sketches are merged across tasks, so
    no task holds the week's names.
    """
    items = school_items(activity).where(F.col("school_name").isNotNull() & F.col("date").isNotNull())
    return items.groupBy(dates.week_ending("date").alias("week_ending")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("school_name", lg_k)).alias("schools"))


def run_schools_engaged_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return schools_engaged_approx(read_distinct(spark, data_dir, "school_activity"))


# --------------------------------------------------------------------------- wards

def ward_labels_with_pupils(activity: DataFrame) -> DataFrame:
    """Each ward item of each activity with the activity's whole pupil count (null as 0)."""
    return clean_activity(activity).select(
        "date", F.coalesce("pupil_count", F.lit(0.0)).alias("pupils"),
        F.explode(list_items("wards")).alias("label"))


def activity_ward_canonical(activity: DataFrame, wards: DataFrame) -> DataFrame:
    """Closest official ward for every distinct free-text ward label of the log (no cut-off)."""
    labels = ward_labels_with_pupils(activity).select("label")
    return nearest_reference(labels, "label", wards, "ward_code", "ward_name")


def run_activity_ward_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ward_canonical(read_distinct(spark, data_dir, "school_activity"),
                                   read_table(spark, data_dir, "wards"))


def ward_pupils(activity: DataFrame, wards: DataFrame) -> DataFrame:
    """Untruncated pupils credited per ward code.

    Pupils are summed per distinct label first, once, so the fuzzy match and its
    join see one row per label rather than one per activity.
    """
    checkpoint_root(activity.sparkSession)
    per_label = ward_labels_with_pupils(activity).groupBy("label").agg(F.sum("pupils").alias("pupils")).checkpoint()
    canon = nearest_reference(per_label, "label", wards, "ward_code", "ward_name").select("label", "ward_code")
    return per_label.join(canon, on="label").groupBy("ward_code").agg(F.sum("pupils").alias("pupils"))


def ward_engagement_coverage(activity: DataFrame, schools: DataFrame, wards: DataFrame) -> DataFrame:
    """Per ward: schools engaged, their engagements, schools in the ward, pupils and percent engaged."""
    counts = school_engagement_counts(activity, schools).where(F.col("ward_code").isNotNull())
    engaged = counts.groupBy("ward_code").agg(
        F.count(F.lit(1)).alias("schools_engaged"), F.sum("count_of_engagements").alias("total_engagements"))
    in_ward = schools.where(F.col("ward_code").isNotNull()).groupBy("ward_code").agg(
        F.count(F.lit(1)).alias("count_of_schools"))
    pupils = ward_pupils(activity, wards)
    out = (wards.select("ward_code", F.col("ward_name").alias("ward"))
           .join(engaged, "ward_code", "left").join(in_ward, "ward_code", "left").join(pupils, "ward_code", "left"))
    out = out.fillna({"schools_engaged": 0, "total_engagements": 0, "count_of_schools": 0, "pupils": 0.0})
    return out.select(
        "ward_code", "ward",
        F.col("schools_engaged").cast("long").alias("schools_engaged"),
        F.col("total_engagements").cast("long").alias("total_engagements"),
        F.col("count_of_schools").cast("long").alias("count_of_schools"),
        F.col("pupils").cast("long").alias("pupil_engagements"),
        F.when(F.col("count_of_schools") > 0, coverage_pct("schools_engaged", "count_of_schools"))
        .alias("percent_of_schools_in_ward_engaged"),
    )


def run_ward_engagement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_engagement_coverage(read_distinct(spark, data_dir, "school_activity"),
                                    read_table(spark, data_dir, "schools"), read_table(spark, data_dir, "wards"))


def weekly_engagement_by_ward(activity: DataFrame, wards: DataFrame) -> DataFrame:
    """Weekly pupils credited per ward (weeks ending Friday), gaps filled per ward, with running totals."""
    items = ward_labels_with_pupils(activity).where(F.col("date").isNotNull())
    per_label_week = items.groupBy("label", dates.week_ending("date").alias("week_ending")).agg(
        F.sum("pupils").alias("pupils"))
    canon = activity_ward_canonical(activity, wards).select("label", "ward_code")
    weekly = per_label_week.join(canon, "label").groupBy("ward_code", "week_ending").agg(
        F.sum("pupils").alias("pupils"))
    filled = fill_periods(weekly, "week_ending", {"pupils": 0.0}, by=["ward_code"])
    out = running_total(filled, "week_ending", {"cumulative_pupils": "pupils"}, by=["ward_code"])
    return out.select("ward_code", "week_ending", F.col("pupils").cast("double"),
                      F.col("cumulative_pupils").cast("double"))


def run_weekly_engagement_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_engagement_by_ward(read_distinct(spark, data_dir, "school_activity"),
                                     read_table(spark, data_dir, "wards"))


# --------------------------------------------------------------------------- headline

def school_headlines(
    activity: DataFrame,
    schools: DataFrame,
    wards: DataFrame,
    as_of: dt.date | None = None,
    unique_schools: int = UNIQUE_SCHOOLS,
    total_school_engagements: int = TOTAL_SCHOOL_ENGAGEMENTS,
) -> DataFrame:
    """One-row schools headline.

    Each figure is a one-row aggregate over its own input, combined as scalar
    subqueries into a single row.
    """
    as_of = as_of or dt.date.today()
    spark = activity.sparkSession
    register = schools.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col("ward_name").isNull()).alias("no_ward"))
    pupils = clean_activity(activity).agg(F.sum("pupil_count").alias("p"),
                                          F.min(F.to_date("date")).alias("first"))
    unassigned = school_engagement_counts(activity, schools).where(F.col("ward_code").isNull()).agg(
        sum0("count_of_engagements").alias("e"))
    ward_total = ward_engagement_coverage(activity, schools, wards).agg(sum0("pupil_engagements").alias("w"))
    n_register = register.select("n").scalar()
    pupil_total = pupils.select("p").scalar()
    return spark.range(1).select(
        n_register.alias("schools_in_register"),
        register.select("no_ward").scalar().alias("schools_not_assigned_to_ward"),
        F.coalesce(pupil_total.cast("long"), F.lit(0)).alias("total_pupil_engagements"),
        F.lit(total_school_engagements).cast("long").alias("total_school_engagements"),
        F.lit(unique_schools).cast("long").alias("unique_schools"),
        percent_label(F.lit(unique_schools), n_register).alias("percentage_engaged"),
        unassigned.select("e").scalar().cast("long").alias("engagements_schools_not_assigned"),
        (F.coalesce(pupil_total, F.lit(0.0)) - ward_total.select("w").scalar()).cast("long")
        .alias("engagements_pupils_not_assigned"),
        F.date_format(pupils.select("first").scalar(), "yyyy-MM-dd").alias("earliest_date"),
        F.lit(as_of.isoformat()).alias("date_build"),
    )


def run_school_headlines(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return school_headlines(read_distinct(spark, data_dir, "school_activity"),
                            read_table(spark, data_dir, "schools"), read_table(spark, data_dir, "wards"), as_of)


# --------------------------------------------------------------------------- scorecard

def ward_scorecard(activity: DataFrame, schools: DataFrame, wards: DataFrame, ward_values: DataFrame,
                   returns: DataFrame) -> DataFrame:
    """One row per ward: grant ward values by theme, school coverage, pupils reached and event attendance.

    ``ward_values`` is the published grant ward table (ward_code, metric = ward
    theme, value).  Every input is reduced to one row per ward before the joins.
    """
    themes = {"applicant_based": "WARDS - APPLICANT BASED", "funded": "WARDS - FUNDED",
              "receiving_activity": "WARDS - RECEIVING ACTIVITY"}
    grant = ward_values.groupBy("ward_code").agg(
        *[F.sum(F.when(F.col("metric") == t, F.col("value"))).alias(k) for k, t in themes.items()])
    coverage = ward_engagement_coverage(activity, schools, wards).select(
        "ward_code", "schools_engaged", "count_of_schools", "pupil_engagements")
    events = returns.where(F.col("ward_code").isNotNull()).groupBy("ward_code").agg(
        F.sum("in_person").alias("in_person"), F.sum("online").alias("online"))
    out = wards.select("ward_code", "ward_name").join(grant, "ward_code", "left").join(
        coverage, "ward_code", "left").join(events, "ward_code", "left")
    zero = ["applicant_based", "funded", "receiving_activity", "in_person", "online"]
    out = out.select("ward_code", "ward_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero[:3]],
                     "schools_engaged", "count_of_schools", "pupil_engagements",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero[3:]])
    return out.withColumn("pupils_per_funded", F.try_divide(F.col("pupil_engagements").cast("double"),
                                                            F.when(F.col("funded") != 0, F.col("funded").cast("double"))))


def run_ward_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    from civitally.plans.grants import metric_totals, ward_tables

    wards = read_table(spark, data_dir, "wards")
    values = ward_tables(metric_totals(read_table(spark, data_dir, "grant_sheets")), wards)
    return ward_scorecard(read_distinct(spark, data_dir, "school_activity"), read_table(spark, data_dir, "schools"),
                          wards, values, read_distinct(spark, data_dir, "event_returns"))
