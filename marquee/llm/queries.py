"""The corpus operators over the tables of one folder: ``documents`` and ``embeddings``.

Each function takes a session and the folder, applies its operator to every
row, and reduces texts and files to digests that are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_dedup, language_id, line_dedup, mixing, near_duplicates, packing, passage_dedup, quality, sharding, tokens_file, vector_search
from .documents import shared_folder
from .token_ids import vocabulary_path

#: Closes a document in packed sequences and in token files.
PACK_END, FILE_END = 1, 2
SHARDS = 40
#: Bytes that a shard stores for each document beside its text.
ROW_BYTES = 16


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of the ids is held out from learning."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.train(*language_id.sample(docs, ~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mixed = mixing.mix_sources(documents(spark, folder).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "mix.size", "mix.source_size", "mix.target", "mix.copies", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when lines that earlier documents have are dropped."""
    return line_dedup.dedup_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and the verdict of the quality rules for each document."""
    return quality.quality_rules(documents(spark, folder).select("doc_id", "text", "lang")).drop("text", "lang")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(documents(spark, folder), vocabulary_path(), PACK_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the corpus, written and read back."""
    corpus = tokens_file.write_tokens(documents(spark, folder), shared_folder(spark), vocabulary_path(), FILE_END)
    return tokens_file.read_tokens(spark, corpus)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all other vectors for every twentieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.top_k(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its 200-byte strings that occur twice."""
    return byte_dedup.dedup_bytes(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def documents_without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that came before."""
    return passage_dedup.dedup_passages(documents(spark, folder)).select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more; keys alone decide."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.deal_to_shards(sized, "doc_id", SHARDS)
    return placed.select("row.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
