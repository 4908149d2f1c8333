"""From raw documents to token ids: filter, deduplicate, mix and encode, one stored stage at a time.

    quality    documents that the quality rules reject go
    similar    one document of each class of near duplicates stays
    repeats    passages of 100 bytes that an earlier document holds are cut
    mix        documents repeat or go until the sources have their target weights
    encode     token ids of what is left
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetflow.llm.byte_bpe import encoded_documents, rank_file
from sheetflow.llm.quality_rules import accepted
from sheetflow.llm.repeated_passages import trimmed_documents
from sheetflow.llm.similar_documents import one_per_class
from sheetflow.llm.source_mix import mixed_documents
from sheetflow.llm.storage import store
from sheetflow.session import ship_package


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ship_package(spark)
    return accepted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ship_package(spark)
    return one_per_class(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ship_package(spark)
    return trimmed_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ship_package(spark)
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ship_package(spark)
    return encoded_documents(docs, rank_file()).drop("text")


STAGES = [("quality", quality), ("similar", similar), ("repeats", repeats), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over ``documents``; each is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
