"""Prepare a corpus of documents for training, stage by stage.

STAGES lists the stages in order. Each takes the documents that the one before
it left, as (spark, docs, tables_dir), and returns the next ones. `run` writes
every stage's result as Parquet below the session's shared checkpoint folder
and reads it back, so each stage starts from files that every executor can
read. Each run starts from the first stage, in folders of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bpe import encode_documents
from shopflow.llm.lines import drop_boilerplate
from shopflow.llm.mixing import mix_sources, repeat_documents
from shopflow.llm.near import drop_near_duplicates
from shopflow.llm.quality import quality_rules
from shopflow.llm.tables import stored
from shopflow.sources.tables import read_table


def keep_ordinary(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules(docs).where("kept").select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source; `n_chars` follows the text."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_documents(mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_ordinary),
    ("line dedup", cut_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table in `tables_dir`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
