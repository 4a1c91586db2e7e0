"""Published CSV tables that stay readable while, and after, a new version of them is written.

Every publication writes a fresh folder ``data/version=<n>`` and is finished by
one small file, ``finished/<n>``.  Readers take finished versions only, so a run
that stops halfway leaves the former tables as they were.  A publication may
replace the tables of some groups alone (those of a few workbooks, say).  It then
lists them under ``replaced/version=<n>``, also those that it leaves without any
rows.  Nothing is overwritten or removed; folders of old versions may be removed
by hand once no reader needs them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civitally.sources.files import csv_reader, write_csv


class PublishedTables:
    def __init__(self, path: str):
        self.path = path

    def _file(self, spark: SparkSession, *names: str):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, *names))
        return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, spark: SparkSession, folder: str) -> list[int]:
        path, fs = self._file(spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.split("=")[-1]) for n in names if n.split("=")[-1].isdigit())

    def publish(self, df: DataFrame, groups: Sequence[str] = (), replaces: DataFrame | None = None) -> None:
        """Publish ``df`` as a folder per value of ``groups``.

        All former tables give way to it, or with ``replaces`` those of the groups
        whose first column has one of its values.
        """
        spark = df.sparkSession
        version = max(self._versions(spark, "data"), default=0) + 1
        write_csv(df, os.path.join(self.path, "data", f"version={version}"), groups)
        if replaces is not None:
            replaces.select(F.col(groups[0]).cast("string").alias("name")).distinct().write.parquet(
                os.path.join(self.path, "replaced", f"version={version}"))
        path, fs = self._file(spark, "finished", str(version))
        fs.create(path, False).close()

    def read(self, spark: SparkSession, schema: StructType, groups: Sequence[str] = ()) -> DataFrame:
        """The published rows as they stand now.

        ``schema`` has all columns in the order in which they were published, except
        that those of ``groups`` may stand anywhere.
        """
        finished = self._versions(spark, "finished")
        partial = [v for v in self._versions(spark, "replaced") if v in finished]
        whole = max((v for v in finished if v not in partial), default=0)
        current = [v for v in finished if v >= whole]
        if not current:
            return spark.createDataFrame([], schema)
        folders = [os.path.join(self.path, "data", f"version={v}") for v in current]
        versioned = StructType([*schema.fields, StructField("version", LongType())])
        rows = csv_reader(spark, versioned).option("basePath", os.path.join(self.path, "data")).csv(folders)
        later = [v for v in partial if v > whole]
        if later:
            replaced = spark.read.schema("name string, version long").parquet(os.path.join(self.path, "replaced"))
            newest = replaced.where(F.col("version").isin(later)).groupBy("name").agg(F.max("version").alias("_newest"))
            rows = rows.join(newest, F.col(groups[0]).cast("string") == F.col("name"), "left").where(
                F.col("version") == F.coalesce("_newest", F.lit(whole)))
        return rows.select(*schema.fieldNames())
