"""Column functions on small invented inputs, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from civitally.functions import dates
from civitally.functions.fuzzy import label_score, match_form, sorted_form
from civitally.functions.lists import list_items, parse_list_text
from civitally.functions.numeric import plain_number
from civitally.functions.text import headline_key, programme_key, stage_labels, theme_slug
from civitally.operators.aggregate import coverage_pct, row_total


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_plain_number_rejects_junk(spark):
    vals = ["3", " 7 ", "4.5", "-2e3", ".5", "n/a", "1,200", "1d", "NaN", "£300", "", None, "0.5.1"]
    assert one_col(spark, vals, plain_number) == [3.0, 7.0, 4.5, -2000.0, 0.5] + [None] * 8


def test_period_totals(spark):
    df = spark.createDataFrame([("3", "n/a", "4.5"), (None, None, None), ("1,200", "1d", "NaN")], "a string, b string, c string")
    got = [r[0] for r in df.select(row_total([plain_number(c) for c in "abc"])).collect()]
    assert got == [7.5, 0.0, 0.0]


def test_labels_and_slugs(spark):
    assert one_col(spark, ["AGE (APPLIED) ", "WARDS - FUNDED\t", None], stage_labels) == ["AGE - APPLIED", "WARDS - FUNDED", None]
    assert one_col(spark, ["AGE - APPLIED", "Film/Digital (x)"], theme_slug) == ["age_applied", "film_digital_x"]
    assert one_col(spark, ["Build Project 2024 ", "Spark 2024", "Build Revenue 2024\t"], programme_key) == [
        "build_project", "spark", "build_revenue"]


def test_list_text(spark):
    # Made-up list text in the shapes the activity log uses.
    vals = ["['a', \"St Ann's\"]", "[]", "plain", None, "['x', None, 'y']"]
    assert one_col(spark, vals, parse_list_text) == [["a", "St Ann's"], [], ["plain"], None, ["x", None, "y"]]
    assert one_col(spark, vals, list_items) == [["a", "St Ann's"], [], ["plain"], [], ["x", "y"]]


def test_week_ending_friday(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 6, 23, 0),), (dt.datetime(2023, 1, 21),), (dt.datetime(2023, 1, 7),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(dates.week_ending("t")).collect()]
    assert got == [dt.date(2023, 1, 6), dt.date(2023, 1, 27), dt.date(2023, 1, 13)]


def test_date_labels(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 6),), (dt.date(2023, 1, 11),), (dt.date(2023, 1, 22),)], "d date")
    got = df.select(dates.long_label("d"), dates.ordinal_label("d"), dates.decimal_year("d")).collect()
    assert [r[0] for r in got] == ["6 January 2023", "11 January 2023", "22 January 2023"]
    assert [r[1] for r in got] == ["6th Jan 2023", "11th Jan 2023", "22nd Jan 2023"]
    assert got[0][2] == 2023 + 5 / 365


def test_fuzzy_scores(spark):
    df = spark.createDataFrame([("Oak and Elm", "Oak & Elm"), ("Marsh North", "Marsh South"), ("", "x"), ("elm oak", "Oak Elm")],
                               "a string, b string")
    f = df.select(match_form("a").alias("fa"), match_form("b").alias("fb"))
    got = [r[0] for r in f.select(label_score("fa", sorted_form("fa"), "fb", sorted_form("fb"))).collect()]
    assert got[0] == 100.0
    assert abs(got[1] - 81.818) < 0.01
    assert got[2] == 0.0
    assert got[3] == 100.0


def test_coverage_truncates(spark):
    df = spark.createDataFrame([(2, 3), (29, 100), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(coverage_pct("a", "b")).collect()] == [66, 28, None]


def test_headline_key(spark):
    assert one_col(spark, ["  Big  NEWS\t", "", "   ", None], headline_key) == ["big news", None, None, None]


def test_list_text_keeps_quoted_text(spark):
    items = ["Foo, None, Bar", "a\xa0b", 'say "hi"', "it's", "back\\slash", None, "", "[x]", "é'\""]
    text = [repr(items), "[]", "['a',]", "['a' 'b']", "St Anne's", None, "[None]"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "i int, t string").select("i", parse_list_text("t").alias("a")).orderBy("i").collect()
    assert [r.a for r in rows] == [items, [], ["a"], ["['a' 'b']"], ["St Anne's"], None, [None]]
