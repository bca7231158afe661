"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has written.  All but the last return the
columns of ``documents``, with the texts as the stage leaves them; further
columns stay as they are, whatever their names.  Ids must be unique, and rows
without one are left out by the first stage.  A null text counts as empty.  An
empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.llm import queries
from entlens.llm.near_texts import near_text_groups
from entlens.llm.packing import pack_texts
from entlens.llm.quality import fit_quality_forest, rate_quality
from entlens.llm.repeats import remove_repeats
from entlens.llm.secrets import find_secrets, fit_secret_network
from entlens.session import scratch_path


def _with_text(docs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """The documents with the texts in a column of another table in place of their own."""
    renewed = docs.drop("text", "n_chars").join(texts.select("doc_id", F.col(column).alias("text")), "doc_id")
    return renewed.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    forest = fit_quality_forest(docs, queries.table(spark, folder, "labels"))
    return docs.join(rate_quality(docs, forest).filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = near_text_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere."""
    return _with_text(docs, remove_repeats(docs), "kept_text")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mask in place of passwords, keys and tokens."""
    return _with_text(docs, find_secrets(docs, fit_secret_network(docs)), "masked_text")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return pack_texts(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents; each result is written below the checkpoint folder and read again."""
    docs = queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
