"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civitally.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a file or a folder of parquet files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Parquet keeps column pruning and predicate pushdown: callers select and
    filter, and Catalyst pushes both into the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Count exact repeat rows once.

    A whole-row distinct is a hash aggregate with every column as key and no
    buffer, which Spark runs with map-side de-duplication before the shuffle.
    (De-duplicating on a row key would keep ``first`` of every other column and
    fall back to a sort-based aggregate.)
    """
    return df.distinct()


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and count exact repeat rows once."""
    return distinct_rows(read_table(spark, data_dir, name), name)
