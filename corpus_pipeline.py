"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import language_id, line_dedup, mixing, near_duplicates, packing
from marquee.llm.documents import saved, with_keys
from marquee.llm.token_ids import vocabulary_path

#: How far a text's mean probability must be from chance towards certainty (0.35 with four languages); short or mixed texts stay above it.
CLEAR_LANGUAGE = 2 / 15
END_ID = 1


def least_score(n_languages: int) -> float:
    """Mean probability below which a text is in none of the known languages."""
    chance = 1 / n_languages
    return chance + (1 - chance) * CLEAR_LANGUAGE


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs, and all others as one, so that their names can't clash with its results."""
    return docs.select(*needed, F.struct(*[F.col(c) for c in docs.columns if c not in needed]).alias("others"))


def put_back(result: DataFrame, docs: DataFrame, *needed: str, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""
    return result.select(*[changed.get(c, F.col(c) if c in needed else F.col("others")[c]).alias(c) for c in docs.columns])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or without a clear language, and fills in missing languages.

    Without any labelled text no language is known, and all texts with letters stay as they are.
    """
    model = language_id.train(*language_id.sample(docs, F.lit(True)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(set_aside(docs, "text", "lang"), model)
    sure = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= least_score(len(model.languages))))
    return put_back(sure, docs, "text", "lang", lang=F.coalesce("lang", "lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out of every document but the first that has them; ``n_chars`` follows the text."""
    left = line_dedup.dedup_lines(set_aside(docs, "doc_id", "text"))
    return put_back(left, docs, "doc_id", "text", n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    others = near_duplicates.near_duplicate_groups(docs).where("doc != root").select(F.col("doc").alias("copy"))
    kept = set_aside(docs, "doc_id", "text").join(others, with_keys()[0] == F.col("copy"), "left_anti")
    return put_back(kept, docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share of the words."""
    needed = ("doc_id", "text", "source")
    mixed = mixing.mix_sources(set_aside(docs, *needed)).where("mix.copies > 0")
    return put_back(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))), docs, *needed)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents' tokens into pieces that fill sequences of 2048."""
    return packing.pack(docs, vocabulary_path(), END_ID)


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
