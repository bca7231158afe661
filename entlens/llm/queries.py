"""The corpus operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.llm.chats import format_chats
from entlens.llm.importance import draw_like_target
from entlens.llm.licences import find_licences
from entlens.llm.near_texts import near_text_groups
from entlens.llm.neighbours import nearest_vectors
from entlens.llm.packing import pack_texts
from entlens.llm.quality import fit_quality_forest, rate_quality
from entlens.llm.repeats import remove_repeats
from entlens.llm.secrets import find_secrets, fit_secret_network
from entlens.llm.tokens import count_tokens
from entlens.llm.unigram import encode_pieces
from entlens.llm.vectors import near_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and byte-level BPE tokens, and whether it exceeds 1024 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles, directly or through others."""
    return near_text_groups(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses when repeated passages of 35 words go, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept_text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_texts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram pieces of every document, and whether they decode to its text."""
    docs = table(spark, folder, "documents")
    pieces = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return pieces.select("doc_id", "n_tokens", F.crc32("token_ids").alias("ids_crc32"), F.crc32(F.encode("decoded_text", "UTF-8")).alias("text_crc32"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, and their groups."""
    return near_vectors(table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return find_licences(table(spark, folder, "documents"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation once, in its longest form, as a training text."""
    return format_chats(table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, and whether it is worth keeping."""
    docs = table(spark, folder, "documents")
    return rate_quality(docs, fit_quality_forest(docs, table(spark, folder, "labels")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    docs = table(spark, folder, "documents")
    return find_secrets(docs, fit_secret_network(docs)).drop("masked_text")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of a tenth of the documents by likeness to the benchmark texts, with the weights of all."""
    return draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
