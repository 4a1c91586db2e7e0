"""Publishing jobs write one folder per group, list exactly what they wrote, and re-run to the same result."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.plans import activity, festival, figures, grants, press, publish, volunteers
from civitally.sources import schemas
from civitally.sources.files import write_csv
from civitally.sources.published import PublishedTables
from civitally.sources.tables import read_table

from compare import rows_of


def test_grant_returns_publish_rerun(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    first = rows_of(publish.grant_returns_publish(spark, sf001, out).toPandas())
    second = rows_of(publish.grant_returns_publish(spark, sf001, out).toPandas())
    assert first == second
    theme_groups = [r for r in first if r[0] == "theme_table"]
    schema = "theme string, metric string, value long, row_total long, workbook string, programme string, theme_slug string"
    written = PublishedTables(os.path.join(out, "theme_tables")).read(spark, StructType.fromDDL(schema))
    assert written.count() == sum(r[-1] for r in theme_groups)
    assert written.select("workbook", "programme", "theme_slug").distinct().count() == len(theme_groups)


def test_diversity_publish_lists_nonempty_groups(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    manifest = publish.diversity_publish(spark, sf001, out)
    assert manifest.where(F.col("rows") <= 0).count() == 0
    report = grants.diversity_report(grants.metric_totals(read_table(spark, sf001, "grant_sheets")))
    assert manifest.agg(F.sum("rows")).first()[0] == report.count()


def test_festival_publish(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    manifest = {r["output"]: r["rows"] for r in publish.festival_publish(spark, sf001, out, dt.date(2024, 2, 1)).collect()}
    assert manifest["event_headlines"] == 1 and manifest["school_headlines"] == 1
    assert manifest["social_channel_summary"] == 4 and manifest["media_headlines"] == 12
    assert len(manifest) == 10


def test_festival_from_csv_files(spark, sf001):
    """Reports read from CSV files hold the same figures as those read from the tables."""
    folder = tempfile.mkdtemp(prefix="run-")
    for table in ("event_returns", "ticket_sales", "school_activity", "schools", "wards", "volunteer_shifts", "press_feed",
                  "press_archive", "social_weekly"):
        write_csv(read_table(spark, sf001, table), os.path.join(folder, f"{table}.csv"))
    figures = publish.festival_files_publish(spark, folder, os.path.join(folder, "out"), dt.date(2024, 2, 1)).collect()
    got = {(r["report"], r["title"]): r["value"] for r in figures}
    assert len(got) == len(figures) == 31
    articles = press.read_articles(spark, sf001).replace("", None, ["custom_tags"])  # an empty CSV field is null
    for name, report in (("media_headlines", press.media_headlines(articles)),
                         ("volunteer_headlines", festival.run_volunteer_headlines(spark, sf001))):
        assert {t: v for (n, t), v in got.items() if n == name} == {r["title"]: r["value"] for r in report.collect()}
    schools = activity.run_school_headlines(spark, sf001).first()
    assert all(schools[t] == v for (report, t), v in got.items() if report == "school_headlines")
    assert PublishedTables(os.path.join(folder, "out", "media_headlines")).read(spark, StructType.fromDDL("title string, value long")).count() == 12


def test_ward_maps_hold_every_cell(spark):
    layouts = spark.createDataFrame([("hex", "W1", "Oakfield", 0, 0, None), ("hex", "W9", "Elm", 1, 0, "#fff")],
                                    "layout string, code string, n string, q int, r int, colour string")
    values = spark.createDataFrame([("b", "spark", "W1", "WARDS - FUNDED", 2), ("b", "spark", "W1", "WARDS - FUNDED", 3),
                                    ("b", "spark", "W2", "WARDS - RECEIVING ACTIVITY", 9)],
                                   "workbook string, programme string, ward_code string, metric string, value long")
    coverage = spark.createDataFrame([("W1", 4, 50, None), ("W2", 1, 1, 1)], "ward_code string, total_engagements long, "
                                     "pupil_engagements long, percent_of_schools_in_ward_engaged long")
    maps = publish.ward_maps(layouts, publish.ward_map_figures(values, coverage)).collect()
    assert {(r["map"], r["workbook"], r["code"]): r["value"] for r in maps} == {
        ("WARDS - FUNDED", "b", "W1"): 5, ("WARDS - FUNDED", "b", "W9"): None,
        ("total_engagements", "all", "W1"): 4, ("total_engagements", "all", "W9"): None,
        ("pupil_engagements", "all", "W1"): 50, ("pupil_engagements", "all", "W9"): None,
        ("percent_of_schools_in_ward_engaged", "all", "W1"): None, ("percent_of_schools_in_ward_engaged", "all", "W9"): None}
    assert {r["label"] for r in maps} == {"Oak", "Elm"}


def test_stopped_publication_keeps_former_tables(spark):
    tables = PublishedTables(os.path.join(tempfile.mkdtemp(prefix="run-"), "t"))
    schema = StructType.fromDDL("book string, unit string, n long")
    read = lambda: sorted(map(tuple, tables.read(spark, schema, ["book", "unit"]).collect()))
    assert read() == []
    first = [("a", "x", 1), ("a", "y", 2), ("b", "x", 3), ("c", "x", 4)]
    tables.publish(spark.createDataFrame(first, schema), ["book", "unit"])
    failing = spark.createDataFrame(first, schema).withColumn("n", F.when(F.col("n") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.lit(0)).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        tables.publish(failing, ["book", "unit"])
    assert read() == first
    changed = spark.createDataFrame([("a", "x", 9)], schema)  # "a" loses a table, "b" all of them, "c" stays
    tables.publish(changed, ["book", "unit"], replaces=spark.createDataFrame([("a",), ("b",)], "book string"))
    assert read() == [("a", "x", 9), ("c", "x", 4)]
    tables.publish(spark.createDataFrame(first[:1], schema), ["book", "unit"])
    assert read() == first[:1]


def _sheet(workbook, *rows, **extra):
    """Spreadsheet rows of one sheet, made up for the test: theme, metric, first period."""
    return [{"workbook": workbook, "sheet": "Spark 2024", "row_num": i, "THEME": t, "METRIC": m, "PERIOD_1": v, **extra} for i, (t, m, v) in enumerate(rows)]


def _table(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_corrections_change_only_redelivered_workbooks(spark):
    wards = spark.createDataFrame([("W1", "Oak and Elm")], "ward_code string, ward_name string")
    sheets = _table(spark, _sheet("a", ("REACH", "People", "5"), ("REACH", "Gone", "1"), ("WARDS - FUNDED", "Oak & Elm", "2"), ("SIZE", "m", "3"))
                    + _sheet("b", ("REACH", "People", "7")), schemas.GRANT_SHEETS)
    late = _sheet("a", ("REACH", "People", "6"), delivery=2)
    last = _sheet("a", ("REACH", "People ", "8"), ("WARDS - FUNDED", "oak and elm", "2"), ("SIZE", "m ", "3"), delivery=3)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    table_schema = StructType.fromDDL("theme string, metric string, value long, row_total long, workbook string, programme string, theme_slug string")
    for rows in (last, late + last, late):  # delivered again, and an older delivery after a newer one
        deliveries = _table(spark, rows, schemas.GRANT_REDELIVERIES)
        changed = publish.grant_corrections_publish(sheets, deliveries, wards, out).collect()
        if rows is not late:
            assert {(r.output, r.workbook, r.theme, r.label): (r.previous, r.current) for r in changed if r.output == "theme"} == {
                ("theme", "a", "REACH", "People"): (5, 8), ("theme", "a", "REACH", "Gone"): (1, None)}
            assert not [r for r in changed if r.output == "ward" or r.workbook == "b"]
        themes = PublishedTables(os.path.join(out, "theme_tables")).read(spark, table_schema, publish.GRANT_GROUPS["theme_tables"])
        assert sorted((r.workbook, r.metric, r.value) for r in themes.collect()) == [("a", "People", 8), ("a", "m", 3), ("b", "People", 7)]


def test_figures_from_formulas(spark):
    totals = spark.createDataFrame([("b", "spark", 1, "REACH", "A", 6.0), ("b", "kindle", 2, "REACH", "A", 4.0), ("b", "spark", 3, "REACH", None, 1.0),
                                    ("b", "spark", 4, "COST", "C", 0.0)],
                                   "workbook string, programme string, row_num long, theme string, metric string, total double")
    rule = lambda figure, term, choice=1, role="part", **source: {"figure": figure, "role": role, "workbook": "all", "unit": "all", "term": term, "choice": choice, **source}
    given = lambda figure, value, workbook="b": {"figure": figure, "role": "supplied", "workbook": workbook, "unit": "spark", "term": 0, "choice": 0, "value": value}
    rules = [rule("all", 1, theme="REACH"), rule("a", 1, theme="REACH", metric="none"), rule("a", 1, 2, theme="REACH", metric="A"),
             rule("double", 1, uses="a"), rule("double", 2, uses="a"), rule("double", 3, uses="nowhere"),
             rule("share", 1, uses="a"), rule("share", 2, role="divisor", uses="all"), rule("by zero", 1, uses="a"), rule("by zero", 2, role="divisor", theme="COST"),
             rule("x", 1, uses="y"), rule("y", 1, uses="x"), rule("z", 1, 2, uses="x"), given("x", 3.0), given("a", 60.0), given("hand", 7.0, "other"), given("hand", None)]
    found = figures.dashboard_figures(totals, _table(spark, rules, schemas.DASHBOARD_FIGURES)).collect()
    assert len(found) == 2 * 8 * 9
    got = {r.figure: (r.computed, r.value, r.circular) for r in found if (r.workbook, r.unit) == ("b", "spark")}
    assert got == {"all": (7, 7, False), "a": (6, 60, False), "double": (120, 120, False), "share": (60 / 7, 60 / 7, False), "by zero": (None, None, False),
                   "x": (None, None, True), "y": (None, None, True), "z": (None, None, True), "hand": (None, None, False)}
    got = {(r.workbook, r.unit, r.figure): r.value for r in found}
    assert (got["b", "project", "a"], got["b", "revenue", "a"], got["other", "spark", "hand"]) == (10, None, 7)


def test_recruitment_counts_people_once(spark, sf001):
    log = read_table(spark, sf001, "volunteer_log")
    rows = volunteers.volunteer_recruitment_publish(log, tempfile.mkdtemp(prefix="run-")).collect()
    people = {}
    for r in sorted(log.collect(), key=lambda r: r.changed_at):
        own = people.setdefault(r.volunteer_id, {"ward": "UNKNOWN"})
        own["ward"] = r.ward_code or own["ward"]
        own.setdefault(r.status, r.changed_at)
    by_ward = {r.label: tuple(r)[2:] for r in rows if r.output == "by_ward"}
    assert by_ward == {w: tuple(sum(p["ward"] == w and s in p for p in people.values()) for s in volunteers.STAGES) for w in {p["ward"] for p in people.values()}}
    weeks = sorted((r.label, tuple(r)[2:]) for r in rows if r.output == "by_week")
    first, last = (dt.date.fromisoformat(weeks[i][0]) for i in (0, -1))
    assert first.weekday() == 4 and (last - first).days == 7 * (len(weeks) - 1)
    for label, counts in weeks[:: len(weeks) // 5]:
        end = dt.datetime.fromisoformat(label) + dt.timedelta(days=1)
        assert counts == tuple(sum(s in p and p[s] < end for p in people.values()) for s in volunteers.STAGES)
    assert weeks[-1][1] == tuple(map(sum, zip(*by_ward.values())))


def test_release_pickup_equals_comparing_all(spark, sf001):
    wire = read_table(spark, sf001, "press_wire").distinct()
    releases, others = wire.where("kind = 'release'"), wire.where("kind <> 'release'")
    words = lambda h: frozenset(re.findall(r"[^\W_]+", (h or "").lower()))
    articles = [(words(r.news_headline), r) for r in others.collect() if r.news_date]
    got = {r.release_id: tuple(r)[1:] for r in press.release_pickup(releases, others).collect()}
    assert sum(r[0] for r in got.values()) > len(got)
    for release in releases.collect():
        own = words(release.news_headline)
        found = [a for w, a in articles if w and 5 * len(w & own) >= 3 * len(w | own) and a.news_date >= release.news_date]
        reach = sum(a.audience_reach or 0 for a in found if a.audience_reach == a.audience_reach)
        assert got[release.article_id] == (len(found), len({a.outlet for a in found}), min((a.news_date for a in found), default=None), pytest.approx(reach))


def test_headlines_in_one_row(spark, sf001):
    row = publish.run_festival_headline_row(spark, sf001).collect()
    titled = festival.run_volunteer_headlines(spark, sf001).collect() + press.run_media_headlines(spark, sf001).collect()
    assert [r.asDict() for r in row] == [{r["title"]: float(r["value"]) for r in titled}]


def test_grouped_tables_have_one_file_per_group_and_no_checksum_files(spark, tmp_path):
    from civitally.sources.files import write_csv

    df = spark.range(40).selectExpr("id % 2 as a", "id % 4 as b", "id % 8 as c", "id")
    write_csv(df, str(tmp_path / "out"), ["a", "b", "c"])
    names = [p.name for p in (tmp_path / "out").glob("a=*/b=*/c=*/*")]
    assert len(names) == 8 and all(n.endswith(".csv") and not n.startswith(".") for n in names)
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 40


def test_grouped_tables_keep_odd_names_and_start_no_processes(spark, tmp_path):
    """Groups named with characters that paths cannot hold are read back as they were; making their files starts no process for each."""
    from civitally.sources.files import write_csv

    def started():  # processes and threads since the machine started
        return int(re.search(r"^processes (\d+)", open("/proc/stat").read(), re.M)[1])

    names = ["a/b", "50%", "x=y", "é ü", 'say "hi"', None]
    df = spark.range(600).select(F.get(F.array(*[F.lit(n) for n in names]), F.col("id") % 6).cast("string").alias("name"),
                                 (F.col("id") % 100).alias("part"), F.lit(' 1, "2" ').alias("text"), "id")
    write_csv(df.limit(1), str(tmp_path / "out"), ["name", "part"])
    before = started()
    write_csv(df, str(tmp_path / "out"), ["name", "part"])
    assert started() - before < 600
    assert len(list((tmp_path / "out").glob("name=*/part=*/*.csv"))) == df.select("name", "part").distinct().count()
    schema = "text string, id long, name string, part long"
    written = spark.read.schema(schema).csv(str(tmp_path / "out"), header=True, escape='"')
    assert rows_of(written.select(df.columns).toPandas()) == rows_of(df.toPandas())


def test_large_tables_are_written_as_several_files(spark, tmp_path):
    from civitally.sources.files import write_csv

    write_csv(spark.range(0, 450_000, 1, 1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 450_000
