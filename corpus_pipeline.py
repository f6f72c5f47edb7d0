"""Prepare a training corpus: filter, de-duplicate, mix and pack documents.

Each stage takes (spark, docs, tables_dir) and works on all rows that the stage
before it kept. ``run`` writes every stage's result as Parquet in the shared
work folder and hands the next stage the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.host_rules import keep_good_documents
from pulsegrid.llm.mixing import repeat_documents, repeating_weights
from pulsegrid.llm.ngram_join import ngram_groups
from pulsegrid.llm.packing import packed_documents
from pulsegrid.llm.quality_model import keep_scored_documents
from pulsegrid.llm.queries import WEIGHT_PATTERN, read, reviews, vocabulary
from pulsegrid.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts that mostly fail."""
    return keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model scores low."""
    return keep_scored_documents(docs, reviews(spark, tables_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows are told apart by id and text, so an id may repeat or be null. Of rows
    equal in both, one stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))
    ids = keyed.groupBy("_key").agg(F.min("doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = ngram_groups(keyed, "_key").join(ids, "_key").groupBy("component_id").agg(first.alias("first")).select("first._key")
    equal = Window.partitionBy("_key").orderBy("doc_id")
    return keyed.join(kept, "_key", "left_semi").withColumn("_nth", F.row_number().over(equal)).where("_nth = 1").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target shares."""
    return repeat_documents(docs, repeating_weights(docs, "source", WEIGHT_PATTERN))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return packed_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
