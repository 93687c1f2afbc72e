"""Corpus analyses over a data folder, one function per result.

Each function takes a session and the folder holding the input tables and
reads whole tables. Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names; only the calling process reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm import alignment, attribution, balltree, fertility, language, mixing, packing, passages
from larder.llm import pieces, simhash, toxicity
from larder.llm.words import held_out
from larder.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> bytes:
    return pieces.read_model(vocabulary("piece_bpe_32k.model"))


def vocabulary_bytes(name: str) -> bytes:
    with open(vocabulary(name), "rb") as f:
        return f.read()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 50-byte passages held by earlier documents does to each document."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources to target weights takes of each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).drop("copies", "finish")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    return language.score_texts(docs, held_out(F.col("doc_id"), 5))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts, vocabulary fit and verdict for each document."""
    return fertility.quality_verdicts(read_table(spark, data_dir, "documents"), piece_model())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, against all others."""
    vectors = read_table(spark, data_dir, "embeddings").filter(balltree.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = vectors.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return balltree.top_by_product(vectors, vectors.filter(F.col("id") % 20 == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    out = held_out(F.col("doc_id"), 3)
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(~out)
    scores = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    return pieces.encoding_digests(read_table(spark, data_dir, "documents"), piece_model())


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of each document, from encoding the document once."""
    ranks = attribution.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    return attribution.section_token_counts(read_table(spark, data_dir, "documents"), ranks)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    pieces_ = packing.token_pieces(read_table(spark, data_dir, "documents"), vocabulary_bytes("word_bpe_49k.json"))
    return packing.pack(pieces_)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each document."""
    docs = read_table(spark, data_dir, "documents")
    return alignment.alignment_measures(docs, vocabulary_bytes("byte_bpe_50k.json"), piece_model())
