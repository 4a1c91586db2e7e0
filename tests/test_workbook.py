"""Workbook files decode into cell rows and sheet rows; the workbook built here is made up for the test."""

import os
import tempfile
import tracemalloc
import zipfile

from civitally.plans import grants, publish
from civitally.sources import workbook
from civitally.sources.workbook import WorkbookReader, named_rows, read_grant_workbooks, scan_workbooks

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Spark 2024" sheetId="1" r:id="rId1"/><sheet name="Kindle 2024 " sheetId="2" r:id="rId2"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
</Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>THEME</t></si><si><t>METRIC</t></si><si><t>PERIOD_1</t></si><si><t>PERIOD_2</t></si>
<si><t>AGE (APPLIED) </t></si><si><t>18 - 24</t></si><si><t>n/a</t></si></sst>"""
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>
<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="s"><v>5</v></c><c r="C2"><v>13</v></c><c r="D2" t="s"><v>6</v></c></row>
<row r="4"><c r="A4" t="inlineStr"><is><t>FUNDING</t></is></c><c r="B4" t="str"><f>X</f><v>Total</v></c><c r="D4"><v>2.5</v></c></row>
</sheetData></worksheet>"""
# Without references, rows and cells stand in order.
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
<row><c t="s"><v>4</v></c><c t="s"><v>5</v></c><c><v>1</v></c></row>
</sheetData></worksheet>"""


def make_workbook(path, first_sheet=SHEET1):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", first_sheet)
        z.writestr("xl/worksheets/sheet2.xml", SHEET2)


def test_cells_and_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    make_workbook(os.path.join(folder, "returns_a.xlsx"))
    cells = scan_workbooks(spark, folder)
    assert cells.count() == 4 + 4 + 3 + 3 + 3
    rows = {(r["sheet"], r["row_num"]): r for r in read_grant_workbooks(spark, folder).collect()}
    assert set(rows) == {("Spark 2024", 2), ("Spark 2024", 4), ("Kindle 2024 ", 2)}
    assert rows[("Spark 2024", 2)]["PERIOD_2"] == "n/a" and rows[("Spark 2024", 4)]["METRIC"] == "Total"
    totals = {(r["programme"], r["row_num"]): r["total"] for r in
              grants.metric_totals(read_grant_workbooks(spark, folder)).collect()}
    assert totals == {("spark", 2): 13.0, ("spark", 4): 2.5, ("kindle", 2): 1.0}


def test_rows_leave_the_reader_whole(spark):
    """No cells are shuffled, and of cells below the same name the greatest text counts."""
    folder = tempfile.mkdtemp(prefix="run-")
    make_workbook(os.path.join(folder, "book.xlsx"))
    assert "Exchange" not in read_grant_workbooks(spark, folder)._jdf.queryExecution().toString()
    cells = [(1, "A", " X "), (1, "B", "X"), (1, "C", "Y"), (2, "A", "1"), (2, "B", "2"), (3, "D", "unnamed"), (5, "C", "3")]
    assert list(named_rows(iter(cells), 1, ["Y", "X", "Z"])) == [(2, None, "2", None), (3, None, None, None), (5, "3", None, None)]


def test_large_files_are_split_by_sheet(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("a.xlsx", "b.xlsx", "notes.txt", ".hidden.xlsx"):
        make_workbook(os.path.join(folder, name))
    together, apart = scan_workbooks(spark, folder), scan_workbooks(spark, folder, split_bytes=10)
    assert apart.rdd.getNumPartitions() == 4  # two sheets of two files
    assert sorted(apart.collect()) == sorted(together.collect())
    assert {r.workbook for r in together.select("workbook").distinct().collect()} == {"a.xlsx", "b.xlsx"}
    assert scan_workbooks(spark, os.path.join(folder, "b.xlsx")).count() == together.count() // 2
    assert scan_workbooks(spark, tempfile.mkdtemp(prefix="run-")).count() == 0


def test_small_files_are_shared_out_in_small_portions(spark):
    """Each core gets several portions, so none waits long for the last one."""
    folder = tempfile.mkdtemp(prefix="run-")
    cores = spark.sparkContext.defaultParallelism
    for i in range(4 * cores):
        make_workbook(os.path.join(folder, f"{i}.xlsx"))
    assert scan_workbooks(spark, folder).rdd.getNumPartitions() > 2 * cores


def test_short_and_long_parts_give_the_same_cells(monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "book.xlsx")
    make_workbook(path)
    reader = WorkbookReader(path, "*", 1, 1_000_000)

    def cells():
        return [row for part in reader.partitions() for batch in reader.read(part) for row in batch.to_pylist()]

    short = cells()
    monkeypatch.setattr(workbook, "SHORT_PART", 10)
    assert len(short) == 17 and cells() == short


def test_a_large_sheet_is_read_in_little_memory():
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "large.xlsx")
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="C{i}" t="s"><v>{i % 7}</v></c></row>' for i in range(1, 100_001))
    make_workbook(path, SHEET1.split("<sheetData>")[0] + f"<sheetData>{rows}</sheetData></worksheet>")
    reader = WorkbookReader(path, "*", 1, 10)
    tracemalloc.start()
    cells = sum(batch.num_rows for part in reader.partitions() for batch in reader.read(part))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cells == 200_000 + 6 and peak < 30_000_000


def test_publish_from_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    make_workbook(os.path.join(folder, "returns_a.xlsx"))
    wards = spark.createDataFrame([("W1", "Mill and Bridge")], "ward_code string, ward_name string")
    out = os.path.join(folder, "out")
    rows = publish.grant_files_publish(spark, folder, wards, out).where("value <> 0").collect()
    assert {(r["output"], r["unit"], r["theme"], r["label"], r["measure"], r["value"]) for r in rows} == {
        ("theme", "spark", "FUNDING", "Total", "value", 2.0),
        ("strand", "project", "FUNDING", "Total", "first_total", 2.5), ("strand", "project", "FUNDING", "Total", "strand_total", 2.5),
        ("strand", "project", "AGE - APPLIED", "18 - 24", "first_total", 13.0),
        ("strand", "project", "AGE - APPLIED", "18 - 24", "third_total", 1.0),
        ("strand", "project", "AGE - APPLIED", "18 - 24", "strand_total", 14.0)}
    assert spark.read.option("header", True).csv(os.path.join(out, "strand_summaries", "data")).count() == 2


def test_round_comparison(spark):
    wards = spark.createDataFrame([("W1", "Mill and Bridge")], "ward_code string, ward_name string")
    schema = "workbook string, programme string, row_num long, theme string, metric string, total double"
    before = [("a_fund1.xlsx", "spark", 2, "FUNDING", "Total", 5.0), ("a_fund1.xlsx", "spark", 3, "FUNDING", "total", 0.0),
              ("a_fund1.xlsx", "spark", 4, "WARDS - FUNDED", "mill & bridge", 2.0)]
    now = [("b_fund1.xlsx", "spark", 9, "FUNDING", "Total", 7.0), ("b_fund1.xlsx", "spark", 4, "WARDS - FUNDED", "Mill and Bridge", 3.0),
           ("b_fund1.xlsx", "spark", 5, "REACH", "Audience", 1.0), ("b_fund1.xlsx", "spark", 6, None, "Audience", 1.0)]
    rows = grants.round_comparison(spark.createDataFrame(before, schema), spark.createDataFrame(now, schema), wards).collect()
    assert {(r.fund, r.theme, r.label): (r.previous, r.current, r.change, r.status) for r in rows} == {
        ("fund1.xlsx", "FUNDING", "Total"): (5.0, 7.0, 2.0, "kept"), ("fund1.xlsx", "FUNDING", "total"): (0.0, None, None, "gone"),
        ("fund1.xlsx", "WARDS - FUNDED", "W1"): (2.0, 3.0, 1.0, "kept"), ("fund1.xlsx", "REACH", "Audience"): (None, 1.0, None, "new")}
