"""Prepare the documents of a corpus for language-model training.

Each stage takes the documents its predecessor kept and returns those that
stay, with the columns of the documents table; mixing repeats those of rare
kinds, and the last one packs them. Stages are written as Parquet
to the session's shared checkpoint folder and read back, so a lost executor
costs at most the running stage.

All stages take empty tables, and columns beyond doc_id, text, source and lang
pass through them under any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import exact_dedup, jaccard_join, language, mixing, packing
from martlet.llm.tables import read_table, saved, with_safe_names

KNOWN = ("doc_id", "text", "source", "lang")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language, and name that of documents without a label.

    Null texts and texts without a letter go. A null ``lang`` becomes the
    predicted one; given labels and repeated rows stay as they are.
    """
    def named(rows: DataFrame) -> DataFrame:
        found = language.identify(rows, language.learn_languages(language.training_rows(rows)), keep=True)
        return found.where(F.col("_lang_pred") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "_lang_pred"))
    return with_safe_names(docs, KNOWN, named)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text: that with the smallest id. Null texts count as empty ones."""
    return with_safe_names(docs, KNOWN, exact_dedup.drop_copies)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id.

    Texts without a word and rows without an id are near copies of nothing.
    """
    dropped = jaccard_join.find_similar(docs).where("not kept").select("doc_id")
    return with_safe_names(docs, KNOWN, lambda rows: rows.join(dropped, "doc_id", "left_anti"))


def sample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents so that sources, languages and topics meet their target shares.

    Null sources and languages form a level each; texts without a word are never sampled.
    """
    return with_safe_names(docs, KNOWN, lambda rows: mixing.repeat_sampled(mixing.sample_to_targets(rows)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.build_sequences(packing.pack_documents(docs, packing.default_tokenizer()))


STAGES = [
    ("language_id", keep_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_one_of_similar),
    ("mix_sources", sample_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences made of the documents of ``sf_dir`` by all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
