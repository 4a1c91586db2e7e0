"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)``, with the documents that the stage
before it kept.  All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitally.llm.decontaminate import mark_contaminated
from civitally.llm.mixing import mixed_documents
from civitally.llm.near_dedup import without_near_duplicates
from civitally.llm.quality import fit_quality, score_quality
from civitally.llm.queries import tokenizer_file
from civitally.llm.store import written
from civitally.llm.token_files import read_token_files, write_token_files
from civitally.session import job_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    trees = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, trees, with_row=True).where("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return mark_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), with_row=True).where("not contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and list their documents."""
    path = job_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's rows are written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
