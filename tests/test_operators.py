"""Operators on small invented tables, odd rows included."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from civitally.functions.lists import parse_list_text
from civitally.operators import aggregate, clean, joins, reshape, sets, timeseries
from civitally.sources.files import scan_csv, scan_keyed_layouts, write_csv


def test_pivot_mean_rounded_and_total(spark):
    from civitally.plans.grants import theme_tables

    rows = [("w", "spark", 1, "T", "a", 1.0), ("w", "spark", 2, "T", "a", 4.0), ("w", "spark", 3, "T", "b", 3.5)]
    df = spark.createDataFrame(rows, "workbook string, programme string, row_num long, theme string, metric string, total double")
    got = {r["metric"]: (r["value"], r["row_total"]) for r in theme_tables(df).collect()}
    assert got == {"a": (2, 6), "b": (4, 6)}


def test_wide_tables_have_a_column_for_every_metric(spark):
    from civitally.plans.grants import metric_pivot_wide

    rows = [("w", "spark", 1, "REACH", "Audience", 2.0), ("w", "spark", 2, "REACH", "theme", 3.0), ("w", "spark", 3, "REACH", "audience", 1.4),
            ("x", "kindle", 1, "REACH", "Audience", 5.0), ("x", "kindle", 2, "REACH", "Row_total", None)]
    df = spark.createDataFrame(rows, "workbook string, programme string, row_num long, theme string, metric string, total double")
    wide = metric_pivot_wide(df)
    assert wide.columns == ["workbook", "programme", "theme", "theme_slug", "Audience", "Row_total__2", "audience__2", "theme__2", "row_total"]
    assert {r[0]: r[4:] for r in wide.collect()} == {"w": (2, None, 1, 3, 6), "x": (5, None, None, None, 5)}


def test_pairing(spark):
    rows = [("x", "APPLIED", 5.9), ("y", "APPLIED", 2.0), ("x", "FUNDED", 1.0), ("z", "FUNDED", 3.0)]
    df = spark.createDataFrame(rows, "metric string, stage string, total double")
    outer = {r["metric"]: (r["applied"], r["funded"]) for r in joins.pair_outer(df, ["metric"], "stage", "total").collect()}
    assert outer == {"x": (5.9, 1.0), "y": (2.0, 0.0), "z": (0.0, 3.0)}
    matched = {r["metric"]: (r["applied"], r["funded"]) for r in joins.pair_matched(df, ["metric"], "stage", "total").collect()}
    assert matched == {"x": (6, 1)}
    both_nonzero = [m for m, (a, f) in outer.items() if int(a) != 0 and int(f) != 0]
    assert both_nonzero == ["x"]


def test_weekly_fill_and_running(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 6, 23, 0), 10.0), (dt.datetime(2023, 1, 21), 5.0), (None, 7.0)],
                               "t timestamp_ntz, v double")
    weekly = timeseries.resample_weekly(df, "t", {"v": F.sum("v")})
    filled = timeseries.fill_periods(weekly, "week_ending", {"v": 0.0})
    out = timeseries.running_total(filled, "week_ending", {"cum": "v"}).orderBy("week_ending").collect()
    assert [(r["week_ending"].isoformat(), r["v"], r["cum"]) for r in out] == [
        ("2023-01-06", 10.0, 10.0), ("2023-01-13", 0.0, 10.0), ("2023-01-20", 0.0, 10.0), ("2023-01-27", 5.0, 15.0)]


def test_explode_lists_keeps_empty_rows(spark):
    # Made-up list text in the shapes the activity log uses.
    df = spark.createDataFrame([(1, "['a', \"St Ann's\"]"), (2, "[]"), (3, "plain"), (4, None)], "id long, s string")
    out = reshape.explode_list(df.withColumn("items", parse_list_text("s")), "items", "item").collect()
    assert sorted((r["id"], r["item"]) for r in out) == [(1, "St Ann's"), (1, "a"), (2, None), (3, "plain"), (4, None)]


def test_tags(spark):
    df = spark.createDataFrame([("Local; National",), (None,), ("Arts",), ("Local;Local",), ("local",)], "t string")
    regions = ["International", "Local", "National", "Regional", "Unknown"]
    counts = reshape.tag_counts(reshape.kept_tags(reshape.split_tags("t"), regions), regions)
    got = df.agg(*[F.sum(c).alias(k) for k, c in counts.items()]).first().asDict()
    assert got == {"International": 0, "Local": 3, "National": 1, "Regional": 0, "Unknown": 1}


def test_crosstab_melt_transpose(spark):
    df = spark.createDataFrame([("m1", "a"), ("m1", "b"), ("m2", "a")], "month string, tag string")
    ct = {r["month"]: (r["a"], r["b"], r["Total"]) for r in reshape.crosstab_counts(df, "month", "tag", ["a", "b"]).collect()}
    assert ct == {"m1": (1, 1, 2), "m2": (1, 0, 1)}
    wide = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    long = reshape.melt_metrics(wide, [], titles={"x": "Ex", "y": "Why"})
    assert sorted(tuple(r) for r in long.collect()) == [("Ex", 1.0), ("Why", 2.0)]
    assert reshape.transpose_metrics(long).first().asDict() == {"Ex": 1.0, "Why": 2.0}


def test_cleaning_ops(spark):
    df = spark.createDataFrame([("3", None, "Onine"), (None, None, None), ("x", None, "Print")], "a string, b string, m string")
    assert clean.drop_empty_columns(df).columns == ["a", "m"]
    assert clean.drop_null_rows(df).count() == 2
    assert [r["a"] for r in clean.coerce_numeric(df, ["a"]).collect()] == [3.0, None, None]
    assert [r["m"] for r in clean.recode_values(df, "m", {"Onine": "Online"}).collect()] == ["Online", None, "Print"]
    assert clean.filter_all_nonzero(spark.createDataFrame([(1, 2), (0, 3)], "p long, q long"), ["p", "q"]).count() == 1


def test_sort_union_residual(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", None), ("d", 5)], "k string, n long")
    assert [r["k"] for r in sets.sort_rows(df, [("n", "desc")], ["k"]).collect()] == ["d", "a", "b", "c"]
    u = sets.union_sources({"one": df.select("k"), "two": df.select("n")})
    assert u.count() == 8 and set(u.columns) == {"k", "n", "source"}
    # One activity of 30 pupils credited to two wards.
    total = spark.createDataFrame([(30.0,)], "p double")
    assigned = spark.createDataFrame([("w1", 30.0), ("w2", 30.0)], "w string, p double")
    assert aggregate.unassigned_residual(total, assigned, "p").first()["residual"] == -30.0


def test_derive_and_override(spark):
    totals = spark.createDataFrame([("g", "FUNDING", "A", 1.0), ("g", "FUNDING", "B", 2.0), ("g", "REACH", "C", 5.0)],
                                   "g string, theme string, metric string, total double")
    got = {r["kpi"]: r["value"] for r in aggregate.derive_metrics(
        totals, [("money", "FUNDING", "A"), ("money", "FUNDING", "B"), ("people", "REACH", "Z")], ["g"]).collect()}
    assert got == {"money": 3.0, "people": None}
    assert aggregate.override_metrics(totals, {"total": 9.0}).agg(F.sum("total")).first()[0] == 27.0


def test_csv_round_trip_and_layout(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    at = dt.datetime(2023, 3, 26, 1, 30, 0, 123456)
    df = spark.createDataFrame([("a, b", 'say "hi"', at, 1), (" c\r\nd\n ", None, None, 2)],
                               "name string, note string, at timestamp_ntz, n long")
    write_csv(df, os.path.join(folder, "out"), ["n"])
    back = scan_csv(spark, os.path.join(folder, "out"), df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    cells = {"C1": {"n": "Oakfield", "label": None, "q": 0, "r": 1, "colour": "#fff"}, "C2": {"n": "Elm", "q": 1, "r": 1}}
    path = os.path.join(folder, "layout.json")
    with open(path, "w") as fh:
        json.dump({"layout": "hex", "hexes": cells}, fh, indent=2)
    cells = {r["code"]: r for r in scan_keyed_layouts(spark, path).collect()}
    assert set(cells) == {"C1", "C2"} and cells["C1"]["n"] == "Oakfield" and cells["C2"]["label"] is None
    assert {r["layout"] for r in cells.values()} == {"hex"}


def test_bursts_gap_is_inclusive(spark):
    t0 = dt.datetime(2023, 3, 26, 0, 30)
    rows = [("o", t0), ("o", t0 + dt.timedelta(hours=2)), ("o", t0 + dt.timedelta(hours=4, microseconds=1)),
            ("p", t0), ("o", None)]
    df = spark.createDataFrame(rows, "outlet string, t timestamp_ntz").where(F.col("t").isNotNull())
    got = sorted((r["outlet"], r["articles"]) for r in timeseries.bursts(df, ["outlet"], "t", 7200).collect())
    assert got == [("o", 1), ("o", 2), ("p", 1)]
    from civitally.plans.press import outlet_bursts
    got2 = sorted((r["outlet"], r["articles"]) for r in outlet_bursts(df.withColumnRenamed("t", "news_date")).collect())
    assert got2 == got
