"""The operators applied to whole tables: each function takes ``(spark, data_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.collocations import collocations
from civitally.llm.decontaminate import mark_contaminated
from civitally.llm.line_dedup import remove_boilerplate_lines
from civitally.llm.mixing import mix_sources
from civitally.llm.near_dedup import near_duplicates
from civitally.llm.quality import fit_quality, score_quality
from civitally.llm.secrets import find_secrets
from civitally.llm.simhash import simhash_duplicates
from civitally.llm.substring_dedup import remove_repeated_passages
from civitally.llm.token_counts import section_token_counts
from civitally.llm.token_files import read_token_files, write_token_files
from civitally.llm.vector_topk import top_k
from civitally.session import job_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern matches, and all spans."""
    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, _table(spark, data_dir, "labels")))


def page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return remove_boilerplate_lines(_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes into a mix with target weights per source."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files and list the documents as read back."""
    path = job_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage."""
    marked = mark_contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in every section of every document."""
    return section_token_counts(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses to passages repeated anywhere, with a digest of what stays."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its component of documents with close fingerprints."""
    return simhash_duplicates(_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(_table(spark, data_dir, "documents"))
