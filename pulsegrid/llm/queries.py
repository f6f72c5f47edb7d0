"""The text preparation jobs over a folder of tables, each ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.collocations import collocations
from pulsegrid.llm.host_rules import judge_documents
from pulsegrid.llm.language_id import identify_languages
from pulsegrid.llm.lattice_lm import lattice_scores
from pulsegrid.llm.mixing import document_sizes, mix_sizes, repeating_weights
from pulsegrid.llm.ngram_join import ngram_groups
from pulsegrid.llm.packing import packed_documents
from pulsegrid.llm.quality_model import score_documents

WEIGHT_PATTERN = (5.0, 2.0, 1.0)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed documents: good ones have quality and are not toxic."""
    return read(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return ngram_groups(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as possible."""
    return packed_documents(read(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix sources by weight to 150 % of all words, no document more than twice."""
    docs = read(spark, tables_dir, "documents")
    mixed = mix_sizes(document_sizes(docs), repeating_weights(docs, "source", WEIGHT_PATTERN))
    return mixed.select(
        F.col("row_id").alias("doc_id"), "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"),
    )


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge documents by their own measures and by their source's failure rate."""
    return judge_documents(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model trained on heuristic and reviewed labels."""
    return score_documents(read(spark, tables_dir, "documents"), reviews(spark, tables_dir))


def lattice_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a subword lattice; one document in seven is held out."""
    docs = read(spark, tables_dir, "documents")
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return lattice_scores(docs, vocabulary("piece_bpe_32k.model"), train)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most strongly bound phrases of each language."""
    return collocations(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one document in five is held out."""
    docs = read(spark, tables_dir, "documents")
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    return identify_languages(docs, vocabulary("piece_bpe_32k.model"), train)
