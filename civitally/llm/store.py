"""Intermediate results that a job reads more than once, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civitally.session import job_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This computes it once, cuts its lineage, and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
