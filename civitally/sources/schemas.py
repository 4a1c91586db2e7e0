"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a malformed
file fails at read time instead of silently changing column types.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WARDS = _struct(("ward_code", StringType()), ("ward_name", StringType()))

SCHOOLS = _struct(
    ("school_name", StringType()),
    ("postcode", StringType()),
    ("ward_name", StringType()),
    ("ward_code", StringType()),
)

HEX_CELL = _struct(
    ("code", StringType()),
    ("n", StringType()),
    ("label", StringType()),
    ("q", IntegerType()),
    ("r", IntegerType()),
    ("colour", StringType()),
)

WARD_LAYOUT = _struct(("layout", StringType()), ("hexes", ArrayType(HEX_CELL, True)))

PERIOD_COLUMNS = [f"PERIOD_{i}" for i in range(1, 9)]

GRANT_SHEETS = _struct(
    ("workbook", StringType()),
    ("sheet", StringType()),
    ("row_num", LongType()),
    ("THEME", StringType()),
    ("METRIC", StringType()),
    *[(c, StringType()) for c in PERIOD_COLUMNS],
    ("NOTES", StringType()),
)

SCHOOL_ACTIVITY = _struct(
    ("activity_id", LongType()),
    ("date", TimestampNTZType()),
    ("pupil_count", DoubleType()),
    ("school_count", LongType()),
    ("schools", StringType()),
    ("wards", StringType()),
)

PRESS_FEED = _struct(
    ("article_id", LongType()),
    ("news_date", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
    ("outlet", StringType()),
    ("medium", StringType()),
    ("news_headline", StringType()),
    ("custom_tags", StringType()),
    ("uv", DoubleType()),
    ("audience_reach", DoubleType()),
)

PRESS_ARCHIVE = _struct(
    ("article_id", LongType()),
    ("news_date", TimestampNTZType()),
    ("outlet", StringType()),
    ("medium", StringType()),
    ("news_headline", StringType()),
    ("custom_tags", StringType()),
    ("audience_reach", DoubleType()),
    ("source_note", StringType()),
)

SOCIAL_WEEKLY = _struct(
    ("account", StringType()),
    ("platform", StringType()),
    ("week_ending", DateType()),
    ("audience_last", LongType()),
    ("engagements_total", LongType()),
    ("audience_gained_total", LongType()),
    ("impressions_total", LongType()),
)

EVENT_RETURNS = _struct(
    ("return_id", LongType()),
    ("ward_code", StringType()),
    ("events", LongType()),
    ("in_person", LongType()),
    ("online", LongType()),
)

TICKET_SALES = _struct(
    ("box_office", StringType()),
    ("event_date", DateType()),
    ("orders", LongType()),
    ("tickets", LongType()),
)

VOLUNTEER_SHIFTS = _struct(
    ("team", StringType()),
    ("date", DateType()),
    ("volunteer_shifts", LongType()),
    ("volunteer_hours", DoubleType()),
    ("volunteer_event_shifts", LongType()),
    ("volunteer_event_hours", DoubleType()),
    ("cumulative_volunteer_shifts", LongType()),
    ("cumulative_volunteer_hours", DoubleType()),
    ("cumulative_volunteer_event_shifts", LongType()),
    ("cumulative_volunteer_event_hours", DoubleType()),
)

GRANT_REDELIVERIES = _struct(("delivery", LongType()), *[(f.name, f.dataType) for f in GRANT_SHEETS.fields])

DASHBOARD_FIGURES = _struct(
    ("figure", StringType()),
    ("role", StringType()),
    ("workbook", StringType()),
    ("unit", StringType()),
    ("term", LongType()),
    ("choice", LongType()),
    ("theme", StringType()),
    ("metric", StringType()),
    ("uses", StringType()),
    ("value", DoubleType()),
)

PRESS_WIRE = _struct(
    ("article_id", LongType()),
    ("kind", StringType()),
    ("news_date", TimestampNTZType()),
    ("outlet", StringType()),
    ("news_headline", StringType()),
    ("audience_reach", DoubleType()),
)

VOLUNTEER_LOG = _struct(
    ("volunteer_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("status", StringType()),
    ("ward_code", StringType()),
)

TABLES = {
    "wards": WARDS,
    "schools": SCHOOLS,
    "ward_layout": WARD_LAYOUT,
    "grant_sheets": GRANT_SHEETS,
    "school_activity": SCHOOL_ACTIVITY,
    "press_feed": PRESS_FEED,
    "press_archive": PRESS_ARCHIVE,
    "social_weekly": SOCIAL_WEEKLY,
    "event_returns": EVENT_RETURNS,
    "ticket_sales": TICKET_SALES,
    "volunteer_shifts": VOLUNTEER_SHIFTS,
    "grant_redeliveries": GRANT_REDELIVERIES,
    "dashboard_figures": DASHBOARD_FIGURES,
    "press_wire": PRESS_WIRE,
    "volunteer_log": VOLUNTEER_LOG,
}

# Columns whose equality identifies a row: two rows equal there are copies of
# each other, so de-duplicating on them is the same as an exact-row distinct
# but shuffles only the key.
ROW_KEYS = {
    "school_activity": ["activity_id"],
    "press_feed": ["article_id", "ingested_at"],
    "social_weekly": ["account", "platform", "week_ending"],
    "event_returns": ["return_id"],
    "ticket_sales": ["box_office", "event_date"],
    "volunteer_shifts": ["date", "team"],
    "grant_sheets": ["workbook", "sheet", "row_num"],
}
