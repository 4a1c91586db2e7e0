"""Spreadsheet workbooks (.xlsx) as cell rows, and sheet rows in the grant-return layout.

An .xlsx file is a zip of XML parts, one for each sheet.  :class:`WorkbookSource`
is a Spark data source for them.  Small files are shared out among the tasks;
each sheet of a large file is a task of its own.  A sheet is read row by row, so a
task holds one block of cells and, in compact form, the texts that the sheets of
a file share.

Shared strings, inline strings, cached formula values and sparse cells are
handled; styles and formulas themselves are not read.
"""

from __future__ import annotations

import fnmatch
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from civitally.sources.schemas import GRANT_SHEETS

CELL_SCHEMA = "workbook string, sheet string, row_num long, col string, value string"
SPLIT_BYTES = 8_000_000  # a task reads about this much of zipped small files; larger files are split by sheet
BLOCK_CELLS = 20_000
SHORT_PART = 500_000  # bytes of XML that are parsed at once

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_CELL, _VALUE, _INLINE, _TEXT = (_MAIN + tag for tag in ("c", "v", "is", "t"))
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _text(el: ET.Element) -> str:
    """Plain or partly formatted text, without the reading aids that may stand beside it."""
    if len(el) == 1 and el[0].tag == _TEXT:
        return el[0].text or ""
    return "".join(t.text or "" for path in (_TEXT, f"{_MAIN}r/{_TEXT}") for t in el.findall(path))


def _letters(place: int) -> str:
    """Column letters of the ``place``-th column, from 1."""
    out = ""
    while place:
        place, rest = divmod(place - 1, 26)
        out = chr(65 + rest) + out
    return out


def _place(letters: str) -> int:
    out = 0
    for letter in letters:
        out = 26 * out + ord(letter) - 64
    return out


def _elements(part: IO[bytes], parent: str, tag: str) -> Iterator[ET.Element]:
    """Every ``tag`` directly below ``parent``.

    A short part is parsed at once, which is several times faster.  In a long one
    each element is forgotten once it has been used.
    """
    text = part.read(SHORT_PART + 1)
    if len(text) <= SHORT_PART:
        for holder in ET.fromstring(text).iter(_MAIN + parent):
            yield from holder.iterfind(_MAIN + tag)
        return
    part.seek(0)
    holder = None
    for event, el in ET.iterparse(part, ("start", "end")):
        if event == "start" and el.tag == _MAIN + parent:
            holder = el
        elif event == "end" and el.tag == _MAIN + tag and holder is not None:
            yield el
            holder.clear()


class SharedTexts:
    """The numbered texts of a workbook, end to end in one buffer."""

    def __init__(self, book: zipfile.ZipFile) -> None:
        self.data, self.ends = bytearray(), array("q", [0])
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                for item in _elements(part, "sst", "si"):
                    self.data += _text(item).encode()
                    self.ends.append(len(self.data))

    def __getitem__(self, number: int) -> str:
        return self.data[self.ends[number] : self.ends[number + 1]].decode()


def sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """Name and zip part of every sheet, in the workbook's order."""
    names, targets = set(book.namelist()), {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")):
            target = rel.get("Target", "")
            targets[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    sheets = ET.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}sheets")
    return [(s.get("name"), targets[s.get(_REL)]) for s in sheets if targets.get(s.get(_REL)) in names]


def sheet_cells(part: IO[bytes], shared: SharedTexts) -> Iterator[tuple[int, str, str]]:
    """Row number, column letters and text of every cell that holds something."""
    row_num, letters = 0, {}
    for row in _elements(part, "sheetData", "row"):
        row_num = int(row.get("r") or row_num + 1)  # rows and cells without a reference follow the one before
        column = 0
        for c in row.findall(_CELL):
            ref = _CELL_REF.fullmatch(c.get("r", ""))
            column = _place(ref.group(1)) if ref else column + 1
            if not len(c):
                continue
            kind, v = c.get("t"), c.find(_VALUE)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                inline = c.find(_INLINE)
                value = _text(inline) if inline is not None else None
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            if value:
                if column not in letters:
                    letters[column] = _letters(column)
                yield row_num, letters[column], value


@dataclass
class Sheets(InputPartition):
    """What one task reads: files, each with the zip part of one sheet or None for all sheets."""

    files: list[tuple[str, str | None]]


class WorkbookReader(DataSourceReader):
    def __init__(self, path: str, pattern: str, tasks: int, split_bytes: int, header: int = 0, columns: Sequence[str] = ()) -> None:
        self.path, self.pattern, self.tasks, self.split_bytes = path, pattern, tasks, split_bytes
        self.header, self.columns = header, list(columns)

    def partitions(self) -> list[InputPartition]:
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        listed = [found] if found.is_file else system.get_file_info(fs.FileSelector(path))
        files = sorted((f for f in listed if f.is_file and f.base_name[0] not in "._" and fnmatch.fnmatchcase(f.base_name, self.pattern)),
                       key=lambda f: f.path)
        large = [f.path for f in files if f.size > self.split_bytes]
        small = [f for f in files if f.size <= self.split_bytes]
        out: list[InputPartition] = []
        for file in large:
            with system.open_input_file(file) as content, zipfile.ZipFile(content) as book:
                out += [Sheets([(file, part)]) for _, part in sheet_parts(book)]
        share = min(self.split_bytes, sum(f.size for f in small) / self.tasks)
        task, size = [], 0
        for file in small:
            task.append((file.path, None))
            size += file.size
            if size >= share:
                out.append(Sheets(task))
                task, size = [], 0
        return out + ([Sheets(task)] if task else [])

    def read(self, partition: Sheets | None) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        for file, only in partition.files if partition else []:
            with system.open_input_file(file) as content, zipfile.ZipFile(content) as book:
                shared = SharedTexts(book)
                for sheet, part in sheet_parts(book):
                    if only in (None, part):
                        with book.open(part) as rows:
                            cells = sheet_cells(rows, shared)
                            if self.header:
                                yield from _row_batches(posixpath.basename(file), sheet, named_rows(cells, self.header, self.columns), self.columns)
                            else:
                                yield from _batches(posixpath.basename(file), sheet, cells)


def _batches(workbook: str, sheet: str, cells: Iterator[tuple[int, str, str]]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("workbook", pa.string()), ("sheet", pa.string()), ("row_num", pa.int64()), ("col", pa.string()), ("value", pa.string())])
    block: list[tuple[int, str, str]] = []
    for cell in cells:
        block.append(cell)
        if len(block) == BLOCK_CELLS:
            yield pa.RecordBatch.from_arrays([[workbook] * len(block), [sheet] * len(block), *map(list, zip(*block))], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([[workbook] * len(block), [sheet] * len(block), *map(list, zip(*block))], schema=schema)


def named_rows(cells: Iterator[tuple[int, str, str]], header: int, columns: Sequence[str]) -> Iterator[tuple]:
    """Row number and the texts below the header's ``columns`` of every other row that holds something.

    Of several cells below the same name the greatest text counts; columns that the header lacks are null.
    """
    names: dict[str, str] = {}
    for row_num, row in groupby(cells, lambda cell: cell[0]):
        if row_num == header:
            names = {letters: value.strip(" ") for _, letters, value in row}
            continue
        found: dict[str | None, str] = {}
        for _, letters, value in row:
            name = names.get(letters)
            found[name] = max(value, found.get(name, ""))
        yield row_num, *[found.get(c) for c in columns]


def _row_batches(workbook: str, sheet: str, rows: Iterator[tuple], columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("workbook", pa.string()), ("sheet", pa.string()), ("row_num", pa.int64()), *[(c, pa.string()) for c in columns]])
    while block := list(islice(rows, max(1, BLOCK_CELLS // (len(columns) + 1)))):
        yield pa.RecordBatch.from_arrays([[workbook] * len(block), [sheet] * len(block), *map(list, zip(*block))], schema=schema)


class WorkbookSource(DataSource):
    """``spark.read.format("xlsx")``: one row per cell that holds something.

    With the option ``header`` (the number of the header row, which comes before the
    others) and a schema of ``workbook``, ``sheet``, ``row_num`` and text columns, it
    gives one row per spreadsheet row instead.  Other options: ``glob`` (file names, default ``*.xlsx``), ``tasks`` (how many tasks
    small files are spread over at least) and ``splitBytes`` (see ``SPLIT_BYTES``).
    """

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> str:
        return CELL_SCHEMA

    def reader(self, schema) -> WorkbookReader:
        option = self.options.get
        return WorkbookReader(option("path"), option("glob", "*.xlsx"), int(option("tasks", "1")), int(option("splitBytes", str(SPLIT_BYTES))),
                              int(option("header", "0")), schema.fieldNames()[3:])


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx", split_bytes: int = SPLIT_BYTES,
                   header: int = 0, schema: StructType | None = None) -> DataFrame:
    """Cell rows of every workbook in the folder (or the one file) ``path``, on any file system that Arrow can open.

    With ``header`` and ``schema``, spreadsheet rows with columns named by that row.

    A file that is no readable workbook fails the job.  The source is shipped to
    the Python workers by value, so executors need pyarrow but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(WorkbookSource)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    options = {"glob": glob, "tasks": 4 * spark.sparkContext.defaultParallelism, "splitBytes": split_bytes, "header": header}
    return spark.read.format("xlsx").options(**options).load(full, schema=schema or CELL_SCHEMA)


def read_grant_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Grant-return workbooks in a folder as rows of the grant sheet layout.

    Each sheet is read once and its rows leave the reader whole, so no cells are shuffled.
    """
    return scan_workbooks(spark, path, header=1, schema=GRANT_SHEETS)
