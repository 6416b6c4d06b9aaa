"""From raw documents to token ids, in stages.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps, with the columns of documents (the last one returns token ids). The
result is written and read again before the next stage, so a lost executor
costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookdepth.llm import mixing, repeats, simhash, tokens, toxicity
from bookdepth.llm.common import read_table
from bookdepth.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labels table doesn't find toxic."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    return simhash.first_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their texts without passages that an earlier document has."""
    return repeats.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mixture takes them, in shards with the same mix."""
    return mixing.mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return tokens.encode_documents(docs, tokens.model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table; each result is kept in the shared folder."""
    docs = read_table(spark, folder, "documents")
    out = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
