"""File readers and writers: delimited text, keyed JSON layouts, partitioned CSV outputs."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from civitally.sources.schemas import HEX_CELL


UNREADABLE = "unreadable_row"

# In mounted folders (file:) Hadoop would put a checksum file beside each file.  Other stores ignore these settings.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# Texts may hold line breaks, so a file is read by one task; large tables are written as several files.
ROWS_PER_FILE = 200_000

# How fields are written: all quoted, white space as it is.
FIELDS = {"quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def csv_reader(spark: SparkSession, schema: StructType, sep: str = ",") -> DataFrameReader:
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"') \
        .option("multiLine", True).option("mode", "PERMISSIVE")


def scan_csv(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str] | None = None,
             sep: str = ",", date_format: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Headered delimited files with quoted fields, read with a declared schema (never inferred).

    A cell that does not fit its column reads as null.  With ``quarantine``, rows
    that hold such a cell are left out and written there instead, each with its
    text in ``unreadable_row``.
    """
    reader = csv_reader(spark, schema, sep)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if quarantine:
        rows = reader.schema(StructType([*schema.fields, StructField(UNREADABLE, StringType())])).option(
            "columnNameOfCorruptRecord", UNREADABLE).csv(path)
        rows.where(F.col(UNREADABLE).isNotNull()).write.parquet(quarantine)
        df = rows.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
    else:
        df = reader.csv(path)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace ``path`` with headered CSV, every field quoted; one folder per partition value.

    Groups with no rows produce no folder.  A group is written by one task as one
    file; groups are spread over as many tasks as the cluster runs at once.
    """
    writer = df.write.mode("overwrite").options(**PLAIN_FILES, **FIELDS).option("header", True)
    if not partition_by:
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
        return
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    target = folder.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    if target.getScheme() == "file":
        unfinished = df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        unfinished.partitionBy(*partition_by).csv(path)
        _write_mounted_groups(df, target.getPath(), partition_by)
        open(os.path.join(target.getPath(), "_SUCCESS"), "wb").close()
    else:
        # A stated number of tasks, since Spark would merge small ones and leave all files to a few.
        spread = df.repartition(context.defaultParallelism, *[F.col(c) for c in partition_by[:2]])
        spread.write.mode("overwrite").options(**FIELDS).option("header", True).partitionBy(*partition_by).csv(path)


def _write_mounted_groups(df: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    """Write each group below the mounted folder ``root``, laid out as ``partitionBy`` does.

    Hadoop starts a process for the permissions of each folder and file that it makes
    there, which takes far longer than writing a small table.  So Spark makes the lines
    and sorts them by group, and each task writes its groups one after the other.  A file
    gets its name when it is whole; a repeated task writes the same file again.
    """
    names = list(partition_by)
    fields = df.drop(*names).columns
    header = ",".join('"' + c.replace('"', '""') + '"' for c in fields)
    keys = [F.col(c).cast("string").alias(f"key{i}") for i, c in enumerate(names)]
    lines = df.select(*keys, F.to_csv(F.struct(*[F.col(f"`{c}`") for c in fields]), FIELDS).alias("line"))
    by = [f"key{i}" for i in range(len(names))]

    def folder_of(key: tuple) -> str:
        values = [re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in key]
        return os.path.join(root, *[f"{n}={v}" for n, v in zip(names, values)])

    def runs(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Each run of rows of one group: its key, and its lines as one text."""
        *keys, line = batch.columns
        begins = np.arange(len(line)) == 0
        for key in keys:
            codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
            begins[1:] |= codes[1:] != codes[:-1]
        starts = np.flatnonzero(begins)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*starts, len(line)], pa.int32()), line), "\n")
        return zip(*[key.take(pa.array(starts)).to_pylist() for key in keys], texts.to_pylist())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for key, group in groupby((run for batch in batches for run in runs(batch)), lambda run: run[:-1]):
            folder = folder_of(key)
            os.makedirs(folder, exist_ok=True)
            begun = os.path.join(folder, f".{uuid.uuid4().hex}")
            with open(begun, "w", encoding="utf-8", newline="") as out:
                out.write(header + "\n")
                out.writelines(run[-1] + "\n" for run in group)
            os.replace(begun, os.path.join(folder, "part-00000.csv"))
            written += 1
        yield pa.RecordBatch.from_pydict({"files": [written]})

    tasks = df.sparkSession.sparkContext.defaultParallelism
    lines.repartition(tasks, *by).sortWithinPartitions(*by).mapInArrow(write, "files long").agg(F.sum("files")).collect()


def scan_keyed_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Map layouts from JSON files, one row per cell.

    Each file is one document: ``{"layout": name, "hexes": {code: {n, label, q, r, colour}}}``.
    """
    cell = StructType([f for f in HEX_CELL.fields if f.name != "code"])
    document = StructType([StructField("layout", StringType()), StructField("hexes", MapType(StringType(), cell))])
    parsed = spark.read.text(path, wholetext=True).select(F.from_json("value", document).alias("d"))
    return parsed.select("d.layout", F.explode("d.hexes").alias("code", "cell")).select("layout", "code", "cell.*")
