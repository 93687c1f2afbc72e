"""From raw documents to encoded training text, in five stages.

Every stage works on what the one before it kept. Between stages the
documents are written to the shared folder and read back, so a lost executor
never sends a stage back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm import fertility, mixing, passages, pieces, simhash
from larder.llm.queries import piece_model
from larder.llm.words import stored
from larder.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not read like prose."""
    return fertility.keep_fitting(docs, piece_model())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without words go."""
    cut = passages.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask."""
    return mixing.mix(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document taken."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
