"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept. Its result is written as Parquet and
read again, so an executor lost later costs no work of earlier stages. Every run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoledger.llm.automata import without_repeats
from geoledger.llm.jobs import vocabulary_path
from geoledger.llm.mixing import mixed
from geoledger.llm.packing import pack
from geoledger.llm.quality_rules import keep_good
from geoledger.llm.simhash import one_per_group
from geoledger.llm.words import materialize
from geoledger.session import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 20 or more words that also stand earlier."""
    return without_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in windows of 1,024."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
